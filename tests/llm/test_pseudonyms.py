"""All personal values below are made up for the tests."""

import ipaddress
import re
from datetime import datetime

from pyspark.sql import functions as F

from cardwise.llm.pseudonyms import feistel, pseudonymise

KEY = "a key for tests"


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def mapped(spark, values):
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    return [r.text for r in pseudonymise(docs, KEY).orderBy("doc_id").collect()]


def test_network_permutes_its_range(spark):
    pairs = spark.range(75 * 487).select(feistel(F.floor(F.col("id") / 487), F.col("id") % 487, F.lit(75), F.lit(487), KEY, "t").alias("p"))
    row = pairs.agg(F.countDistinct("p"), F.min("p.x"), F.max("p.x"), F.min("p.y"), F.max("p.y")).first()
    assert tuple(row) == (75 * 487, 0, 74, 0, 486)


def test_formats_stay_valid(spark):
    values = ["4539578763621486", "4539 5787 6362 1486", "371449635398431", "42.144.35.254", "078-05-1120", "1984-02-29",
              "02/29/1984", "29.02.1984", "31/12/2010", "+1 (988) 555-2485", "988-555-2485", "jane.doe42@mail8.example.com"]
    got = mapped(spark, values)
    assert all(a != b for a, b in zip(values, got)), got
    shape = lambda v: re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "9", v)))
    assert [shape(a) for i, a in enumerate(values) if i != 3] == [shape(b) for i, b in enumerate(got) if i != 3]
    assert all(luhn(n) for n in got[:3]) and re.sub(" ", "", got[1]) == got[0]
    ipaddress.IPv4Address(got[3])
    for value, pattern in zip(got[5:9], ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%m/%d/%Y")):
        if value != got[8]:
            assert datetime.strptime(value, pattern) == datetime.strptime(got[5], "%Y-%m-%d")
    assert got[10] == re.sub(r"[() ]+", "-", got[9][3:]).strip("-") and got[11].endswith("@mail8.example.com")


def test_values_stay_linked_and_everything_else_in_place(spark):
    text = "Write to a.b7@mail.example.com or a.b7@mail.example.com;\ncall +1 (988) 555-2485. 10.0.0.1, 1.2.3 and 4539578763621486."
    first, second = mapped(spark, [text, "x 10.0.0.1 y"])
    new = re.fullmatch(r"Write to (\S+) or (\S+);\ncall (.{17})\. (\S+), 1\.2\.3 and (\d{16})\.", first)
    assert new and new[1] == new[2] != "a.b7@mail.example.com"
    assert second == f"x {new[4]} y"


def test_invalid_values_and_odd_texts_stay(spark):
    values = ["4539578763621487", "300.1.2.3", "000-12-3456", "2023-02-30", "", None, "no numbers", "12 345", "é" * 3000, "1.2.3.4.5"]
    assert mapped(spark, values) == values
    docs = spark.createDataFrame([(1, None, 7)], "doc_id long, text string, n_chars long")
    assert pseudonymise(docs, KEY).collect()[0].asDict() == {"doc_id": 1, "text": None, "n_chars": 7, "n_pseudonyms": 0}
    assert pseudonymise(docs.limit(0), KEY).collect() == []


def test_cards_behind_other_numbers(spark):
    card, short = "4111 1111 1111 1111", "378282246310005"
    alone, short_alone, *got = mapped(spark, [card, short, f"order 1234 {card}", f"2024 {short}.", f"7 {card} {card} 12 a", f"{card} 2nd"])
    assert alone != card and short_alone != short
    assert got == [f"order 1234 {alone}", f"2024 {short_alone}.", f"7 {alone} {alone} 12 a", f"{alone} 2nd"]


def test_dates_with_times_and_short_parts(spark):
    plain, *got = mapped(spark, ["1985-03-07", "at 1985-03-07T00:00:00Z", "3/7/1985", "7.3.1985"])
    day = datetime.strptime(plain, "%Y-%m-%d")
    assert plain != "1985-03-07"
    assert got == [f"at {plain}T00:00:00Z", f"{day.month}/{day.day}/{day.year}", f"{day.day}.{day.month}.{day.year}"]


def test_long_run_of_letters(spark):
    """One text of a million letters, such as embedded data, with an address behind it."""
    text, alone = mapped(spark, ["QUJD" * 250_000 + " jo.day@mail.example.com", "jo.day@mail.example.com"])
    assert alone != "jo.day@mail.example.com" and text == "QUJD" * 250_000 + " " + alone


def test_slash_dates_stay_apart(spark):
    """Month-first dates and those that can only be read day first keep different pseudonyms."""
    days = spark.sql("select explode(sequence(date'1995-06-01', date'2006-05-31')) as day").selectExpr(
        "date_format(day, 'MM/dd/yyyy') as a", "if(day(day) > 12, date_format(day, 'dd/MM/yyyy'), null) as b")
    docs = days.selectExpr("explode(array(a, b)) as text").where("text is not null").withColumn("doc_id", F.lit(1))
    made = pseudonymise(docs.withColumn("old", F.col("text")), KEY)
    row = made.agg(F.count("*"), F.countDistinct("text"), F.count_if(F.coalesce(
        F.try_to_timestamp("text", F.lit("MM/dd/yyyy")), F.try_to_timestamp("text", F.lit("dd/MM/yyyy"))).isNull()),
        F.count_if(F.col("old") == F.col("text"))).first()
    assert row[0] == row[1] and row[2] == 0 and row[3] < 20


def test_columns_with_any_name_pass_through(spark):
    docs = spark.createDataFrame([(1, "10.0.0.1", "a", "b")], "doc_id long, text string, _found string, _PATTERN string")
    row = pseudonymise(docs, KEY).first()
    assert (row._found, row._PATTERN, row.n_pseudonyms) == ("a", "b", 1)
