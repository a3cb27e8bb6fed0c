"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A found value is checked first (card check digit, valid octets, existing date ...). The
part of it that names a person is written as a pair of numbers in a fixed range, and a
keyed Feistel network permutes that range. So the pseudonym is valid in the same format,
equal values stay equal across all documents, and different ones stay different.
All steps are built-in Spark functions.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What is looked for, in order of precedence. Neither digits nor letters may adjoin.
#: An e-mail name starts where no character of a name comes before and gives none back, so
#: that a long run of letters is read once.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
CARD = r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|\d{4}[ -]?\d{6}[ -]?\d{5}"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
DATE = r"\d{4}-\d{1,2}-\d{1,2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4}"
_BEFORE, _AFTER = r"(?<![\p{L}\p{N}])(?<!\d\.)", r"(?![\p{L}\p{N}]|\.\d)"
#: Matches nothing, so that the search goes on at the next group of digits.
CARD_AHEAD = rf"{_BEFORE}(?=({CARD}){_AFTER})"
#: The pattern for a text is these two around its cards. A time may follow a date after a T.
PATTERN = (rf"{EMAIL}|{_BEFORE}(?:(?:{DATE})(?=[Tt]\d{{2}})|(?:{PHONE}|{SOCIAL}|{DATE}|{ADDRESS}", rf"){_AFTER})")


def _keyed(key: str, *parts: Column) -> Column:
    """A pseudo-random integer of 60 bits."""
    return F.conv(F.substring(F.sha2(F.concat_ws("/", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def feistel(x: Column, y: Column, x_size: Column, y_size: Column, key: str, kind: str) -> Column:
    """Permute the pairs with ``0 <= x < x_size`` and ``0 <= y < y_size``. Each round
    shifts one half by a keyed function of the other, which can be undone."""
    def step(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        moved = _keyed(key, F.lit(kind), i.cast("string"), F.when(even, pair["y"]).otherwise(pair["x"]).cast("string"))
        return F.struct(F.when(even, F.pmod(pair["x"] + moved, x_size)).otherwise(pair["x"]).alias("x"),
                        F.when(even, pair["y"]).otherwise(F.pmod(pair["y"] + moved, y_size)).alias("y"))
    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _padded(value: Column, size) -> Column:
    return F.lpad(value.cast("string"), size, "0")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, everything else in place."""
    place = F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(r"^\d$"), F.substring(digits, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c))
    return F.array_join(place, "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum; a valid number's is a multiple of ten."""
    def weight(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weight), F.lit(0), lambda total, c: total + c)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    n = F.length(digits) - 2  # the first digit names the industry, the last is the check digit
    half = F.floor(n / 2).cast("int")
    body = F.substring(digits, F.lit(2), n)
    sizes = F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), n - half).cast("long")
    pair = feistel(F.substring(body, F.lit(1), half).cast("long"), F.substring(body, half + 1, n - half).cast("long"),
                   *sizes, key, "card")
    # Built once and read twice: with a zero as the check digit, then with the right one.
    made = F.transform(F.array(pair), lambda p: F.concat(F.left(digits, F.lit(1)), _padded(p["x"], half), _padded(p["y"], n - half)))
    whole = F.transform(made, lambda m: F.concat(m, F.pmod(-_check_sum(F.concat(m, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(_check_sum(digits) % 10 == 0, _refill(value, F.get(whole, F.lit(0))))


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    number = F.right(digits, F.lit(10))
    pair = feistel(F.concat(F.substring(number, 2, 2), F.substring(number, 5, 2)).cast("long"),
                   F.substring(number, 7, 4).cast("long"), F.lit(10**4), F.lit(10**4), key, "phone")
    made = F.get(F.transform(F.array(pair), lambda p: F.concat(
        F.substring(digits, F.lit(1), F.length(digits) - 10), F.substring(number, 1, 1), F.left(_padded(p["x"], 4), F.lit(2)),
        F.substring(number, 4, 1), F.right(_padded(p["x"], 4), F.lit(2)), _padded(p["y"], 4))), F.lit(0))
    return _refill(value, made)


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    pair = feistel(F.get(part, F.lit(0)) * 256 + F.get(part, F.lit(1)), F.get(part, F.lit(2)) * 256 + F.get(part, F.lit(3)),
                   F.lit(65536), F.lit(65536), key, "address")
    made = F.get(F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", *(F.pmod(F.floor(p[h] / d), F.lit(256)).cast("string") for h in "xy" for d in (256, 1)))), F.lit(0))
    return F.when(F.forall(part, lambda p: p < 256), made)


def _social(value: Column, key: str) -> Column:
    area, group, serial = (F.substring(value, *at).cast("long") for at in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = area - F.when(area > 666, 2).otherwise(1)  # 898 areas: 1 to 899 without 666
    pair = feistel(place * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999), key, "social")

    def text(p: Column) -> Column:
        index = F.floor(p["x"] / 99)
        return F.concat_ws("-", _padded(index + F.when(index >= 665, 2).otherwise(1), 3), _padded(p["x"] % 99 + 1, 2), _padded(p["y"] + 1, 4))
    return F.when(valid, F.get(F.transform(F.array(pair), text), F.lit(0)))


#: The days of a year, without 29 February, that can only be read day first.
DAY_FIRST = [f"{day:02}/{month:02}" for month in range(1, 13) for day in range(13, calendar.monthrange(2001, month)[1] + 1)]


def _day_first(padded: Column, key: str) -> Column:
    """Dates with the day before the month and above 12 stay such dates, in their century;
    those on 29 February stay on it."""
    year = F.right(padded, F.lit(4)).cast("int")
    early = year <= 2000
    first = F.when(early, 1901).otherwise(2001)
    days = F.array(*map(F.lit, DAY_FIRST))
    usual = feistel(F.array_position(days, F.left(padded, F.lit(5))) - 1, year - first, F.lit(len(DAY_FIRST)),
                    F.when(early, 100).otherwise(99), key, "day first")
    leap_years = F.when(early, 5).otherwise(4), F.when(early, 5).otherwise(6)
    leap = feistel(F.floor((year - first) / 4 / leap_years[1]), F.floor((year - first) / 4) % leap_years[1],
                   *leap_years, key, "leap day")
    made = F.when(F.array_contains(days, F.left(padded, F.lit(5))), F.transform(F.array(usual), lambda p: F.concat(
        F.get(days, p["x"].cast("int")), F.lit("/"), (first + p["y"]).cast("string")))).when(
        padded.startswith("29/02/") & (year % 4 == 0), F.transform(F.array(leap), lambda p: F.concat(
            F.lit("29/02/"), (first + 3 + 4 * (p["x"] * leap_years[1] + p["y"])).cast("string"))))
    return F.when(year.between(1901, 2099), F.get(made, F.lit(0)))


def _date(value: Column, key: str) -> Column:
    """Dates move within 1901-2000 (36,525 days, 75 x 487) or 2001-2099 (36,159 days,
    51 x 709). In the slash form the month comes first, unless it can only be a day."""
    padded = F.regexp_replace(value, r"(?<!\d)(\d)(?!\d)", "0$1")

    def moved(pattern: str) -> Column:
        day = F.try_to_timestamp(padded, F.lit(pattern)).cast("date")
        early = day < F.lit("2001-01-01").cast("date")
        first = F.when(early, F.lit("1901-01-01")).otherwise(F.lit("2001-01-01")).cast("date")
        wide = F.when(early, 487).otherwise(709)
        days = F.datediff(day, first)
        pair = feistel(F.floor(days / wide), days % wide, F.when(early, 75).otherwise(51), wide, key, "date")
        made = F.get(F.transform(F.array(pair), lambda p: F.date_format(F.date_add(first, (p["x"] * wide + p["y"]).cast("int")), pattern)), F.lit(0))
        return F.when(day.between(F.lit("1901-01-01"), F.lit("2099-12-31")), made)
    made = (F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("."), moved("dd.MM.yyyy"))
            .otherwise(F.coalesce(moved("MM/dd/yyyy"), _day_first(padded, key))))
    # A date with a one-digit part is written without leading zeros.
    return F.get(F.transform(F.array(made), lambda m: F.when(F.length(value) < 10, F.regexp_replace(m, r"(?<!\d)0", "")).otherwise(m)), F.lit(0))


def _email(value: Column, key: str) -> Column:
    """Permute the letters and digits before the @ within their kinds, five from the
    front and up to five from the back as the two halves."""
    name = F.substring_index(value, "@", 1)
    alphabet = "0123456789abcdefghijklmnopqrstuvwxyz"

    def shifted(half: Column, other: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("/", F.lit(key), F.lit("email"), i.cast("string"), F.lower(other)), 512)

        def turn(c: Column, at: Column) -> Column:
            moved = F.conv(F.substring(stream, (at % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(c)
            return (F.when(c.rlike("^[0-9]$"), F.char(48 + F.pmod(code - 48 + moved, F.lit(10))))
                    .when(c.rlike("^[a-z]$"), F.char(97 + F.pmod(code - 97 + moved, F.lit(26))))
                    .when(c.rlike("^[A-Z]$"), F.char(65 + F.pmod(code - 65 + moved, F.lit(26)))).otherwise(c))
        return F.array_join(F.transform(F.split(half, ""), turn), "")

    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.left(name, half).alias("x"), F.substring(name, half + 1, F.length(name)).alias("y"))
    pair = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, lambda p, i: F.struct(
        F.when(i % 2 == 0, shifted(p["x"], p["y"], i)).otherwise(p["x"]).alias("x"),
        F.when(i % 2 == 0, p["y"]).otherwise(shifted(p["y"], p["x"], i)).alias("y")))
    return F.get(F.transform(F.array(pair), lambda p: F.concat(p["x"], p["y"], F.substring(value, F.length(name) + 1, F.length(value)))), F.lit(0))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; null if the value fails its check."""
    def matches(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), _email(value, key)).when(matches(PHONE), _phone(value, key))
            .when(matches(SOCIAL), _social(value, key)).when(matches(DATE), _date(value, key))
            .when(matches(ADDRESS), _address(value, key)).otherwise(_card(value, key)))


def _pattern(text: Column) -> Column:
    """What to look for in ``text``: its cards are those candidates, starting at any group
    of digits, whose check digit is right."""
    cards = F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(CARD_AHEAD), F.lit(1))),
                     lambda value: _check_sum(_digits(value)) % 10 == 0)
    return F.concat(F.lit(PATTERN[0]), F.array_join(F.transform(cards, lambda value: F.concat(F.lit("|"), value)), ""), F.lit(PATTERN[1]))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_pseudonyms``.

    E-mail names, phone numbers, social security numbers, card numbers, IPv4 addresses
    and dates are replaced under the secret ``key``. Values that fail their check stay
    as they are. A null text stays null and counts none. Rows are treated where they
    are, each alike; the other columns pass through.
    """
    pattern, found = (unused_name(docs, name) for name in ("_pattern", "_found"))
    values = F.transform(F.regexp_extract_all("text", F.col(pattern), F.lit(0)), lambda value: F.struct(
        value.alias("old"), pseudonym(value, key).alias("new")))
    return (docs.withColumn(pattern, _pattern(F.col("text"))).withColumn(found, values)
            .withColumn("n_pseudonyms", F.coalesce(F.size(F.filter(found, lambda v: v["new"].isNotNull())), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("n_pseudonyms") <= 0, F.col("text")).otherwise(F.array_join(F.transform(
                F.split("text", F.col(pattern)), lambda piece, i: F.concat(piece, F.coalesce(
                    F.get(found, i)["new"], F.get(found, i)["old"], F.lit("")))), "")))
            .withColumn("n_pseudonyms", F.greatest("n_pseudonyms", F.lit(0).cast("long"))).drop(found, pattern))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores until no column has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name
