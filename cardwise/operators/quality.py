"""Data-quality checks on the raw and cleaned card tables: broken references,
conflicting keys, repeated records, impossible dates, malformed fields, late
arrivals and value outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions import rules
from cardwise.functions import sql_fragments as _q
from cardwise.functions.calendar import date_problem
from cardwise.operators.loading import dealt, distinct_transactions, join_evenly, tasks_needed
from cardwise.operators.ordering import exclusive_running_max
from cardwise.operators.spend import type_key


def orphan_transactions(transactions: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions (each id once) whose card, SSN or branch refers to nothing
    stored, with one flag per reference.

    The unknown keys are found on distinct key sets (an anti-join of the keys
    the transactions use against the keys stored), which are small next to the
    fact table. Transactions are then flagged against those small sets. Repeated
    deliveries are copies with equal flags, so only the orphans are de-duplicated.
    """
    txn = transactions.select("TRANSACTION_ID", "CUST_CC_NO", "CUST_SSN", "BRANCH_CODE")

    def unknown(col, stored, stored_col, flag):
        used = txn.where(F.col(col).isNotNull()).select(col).distinct()
        known = stored.select(F.col(stored_col).alias(col)).distinct()
        return used.join(known, col, "left_anti").withColumn(flag, F.lit(True))

    flagged = txn.join(F.broadcast(unknown("BRANCH_CODE", branches, "BRANCH_CODE", "_ub")), "BRANCH_CODE", "left")
    flagged = join_evenly(flagged, unknown("CUST_CC_NO", customers, "CREDIT_CARD_NO", "_uc"), "CUST_CC_NO", transactions)
    flagged = join_evenly(flagged, unknown("CUST_SSN", customers, "SSN", "_us"), "CUST_SSN", transactions)
    orphans = (flagged.select("TRANSACTION_ID",
                              F.col("_uc").isNull().alias("card_known"),
                              (F.col("CUST_SSN").isNotNull() & F.col("_us").isNull()).alias("ssn_known"),
                              (F.col("BRANCH_CODE").isNotNull() & F.col("_ub").isNull()).alias("branch_known"))
               .where(~(F.col("card_known") & F.col("ssn_known") & F.col("branch_known"))))
    return dealt(orphans, tasks_needed(transactions), "TRANSACTION_ID").dropDuplicates(["TRANSACTION_ID"])


def card_ssn_conflicts(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose SSN is not stored with the card used. The check runs
    on distinct (card, SSN) pairs; only conflicting pairs, a small set, are
    joined back to the transactions."""
    txn = distinct_transactions(transactions).where(F.col("CUST_SSN").isNotNull())
    card_sets = (customers.groupBy(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"))
                 .agg(F.array_sort(F.collect_set("SSN")).alias("card_ssns")))
    pairs = txn.select("CUST_CC_NO", "CUST_SSN").distinct()
    conflicts = (pairs.join(card_sets, "CUST_CC_NO")
                 .where(~F.array_contains("card_ssns", F.col("CUST_SSN"))))
    return (txn.join(conflicts, ["CUST_CC_NO", "CUST_SSN"])
            .select("TRANSACTION_ID", F.col("CUST_CC_NO").alias("CREDIT_CARD_NO"), "CUST_SSN", "card_ssns"))


def duplicate_customer_records(customers: DataFrame) -> DataFrame:
    """SSNs on two or more raw customer rows: rows, distinct versions (NULLs
    equal) and distinct cards."""
    counts = customers.groupBy("SSN").agg(F.count("*").alias("row_count"),
                                          F.countDistinct("CREDIT_CARD_NO").alias("card_count"))
    versions = customers.distinct().groupBy("SSN").agg(F.count("*").alias("distinct_rows"))
    return (counts.where(F.col("row_count") >= 2).join(versions, "SSN")
            .select("SSN", "row_count", "distinct_rows", "card_count"))


def duplicate_transaction_deliveries(raw_transactions: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once and how many versions differ."""
    counts = (raw_transactions.groupBy("TRANSACTION_ID").agg(F.count("*").alias("deliveries"))
              .where(F.col("deliveries") >= 2))
    versions = raw_transactions.distinct().groupBy("TRANSACTION_ID").agg(F.count("*").alias("distinct_versions"))
    return counts.join(versions, "TRANSACTION_ID").select("TRANSACTION_ID", "deliveries", "distinct_versions")


def invalid_transaction_dates(transactions: DataFrame) -> DataFrame:
    """Transactions (each id once) whose parts are not a real date, with why."""
    return (distinct_transactions(transactions)
            .select("TRANSACTION_ID", "YEAR", "MONTH", "DAY", date_problem("YEAR", "MONTH", "DAY").alias("reason"))
            .where(F.col("reason").isNotNull()))


def _field_quality(df: DataFrame, checks: list[tuple[str, object]]) -> DataFrame:
    aggs = [F.count("*").alias("_rows")]
    for name, ok in checks:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(F.col(name).isNotNull() & ~ok).alias(f"{name}__bad"))
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col("_rows").alias("row_count"),
                              F.col(f"{name}__null").alias("null_count"),
                              F.col(f"{name}__bad").alias("invalid_count")) for name, _ in checks])
    return one.select(F.inline(rows))


def customer_field_quality(customers: DataFrame) -> DataFrame:
    """NULL and malformed counts of the raw customer fields lookups rely on;
    values are stripped before their rule is checked."""
    def s(c):
        return rules.strip(c)
    digits = F.regexp_replace(s("CUST_PHONE"), r"[^0-9]", "")
    checks = [
        ("FIRST_NAME", rules.matches(s("FIRST_NAME"), rules.LETTERS)),
        ("LAST_NAME", rules.matches(s("LAST_NAME"), rules.LETTERS)),
        ("CUST_ZIP", rules.matches(s("CUST_ZIP"), rules.ZIP5)),
        ("CUST_STATE", rules.matches(s("CUST_STATE"), rules.STATE2)),
        ("CUST_PHONE", rules.matches(digits, rules.DIGITS10)),
        ("CUST_EMAIL", rules.matches(s("CUST_EMAIL"), rules.EMAIL)),
    ]
    return _field_quality(customers, checks)


def branch_field_quality(branches: DataFrame) -> DataFrame:
    """NULL and malformed counts of raw branch phones, ZIPs and states, checked
    exactly as stored."""
    checks = [
        ("BRANCH_PHONE", rules.matches("BRANCH_PHONE", rules.DIGITS10)),
        ("BRANCH_ZIP", rules.matches("BRANCH_ZIP", rules.ZIP5)),
        ("BRANCH_STATE", rules.matches("BRANCH_STATE", rules.STATE2_UPPER)),
    ]
    return _field_quality(branches, checks)


def late_transactions(transactions: DataFrame, lateness_days: int = 7,
                      n_ranges: int | None = None) -> DataFrame:
    """Transactions dated more than ``lateness_days`` before the latest date of
    any transaction with a smaller id (arrival order). The running maximum is
    computed range by range over the id, never in one global window."""
    txn = (distinct_transactions(transactions)
           .where(date_problem("YEAR", "MONTH", "DAY").isNull())
           .select("TRANSACTION_ID", F.make_date("YEAR", "MONTH", "DAY").alias("txn_date")))
    return late_from_dated(txn, lateness_days, n_ranges)


def late_from_dated(dated: DataFrame, lateness_days: int = 7, n_ranges: int | None = None) -> DataFrame:
    """:func:`late_transactions` over rows of ``TRANSACTION_ID, txn_date``."""
    with_high = exclusive_running_max(dated, "TRANSACTION_ID", "txn_date", "high_date", n_ranges)
    days = F.datediff("high_date", "txn_date")
    return (with_high.where(F.col("high_date").isNotNull() & (days > lateness_days))
            .select("TRANSACTION_ID", "txn_date", "high_date", days.cast("int").alias("days_late")))


def transaction_value_outliers(transactions: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Transactions more than ``threshold`` sample standard deviations from
    their type's mean. Per-type statistics are one row per type."""
    txn = (distinct_transactions(transactions).where(F.col("TRANSACTION_VALUE").isNotNull())
           .withColumn("type", type_key()))
    stats = txn.groupBy(F.col("type").alias("_t")).agg(F.avg("TRANSACTION_VALUE").alias("_mean"),
                                                       F.stddev_samp("TRANSACTION_VALUE").alias("_sd"))
    j = txn.join(stats, F.col("type").eqNullSafe(F.col("_t")))
    return (j.where(F.col("_sd").isNotNull() & (F.col("_sd") > 0)
                    & (F.abs(F.col("TRANSACTION_VALUE") - F.col("_mean")) > threshold * F.col("_sd")))
            .select("TRANSACTION_ID", "type", "TRANSACTION_VALUE",
                    ((F.col("TRANSACTION_VALUE") - F.col("_mean")) / F.col("_sd")).alias("z")))


def inactive_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct (SSN, card) pairs whose card no transaction uses, with the
    latest update time of the pair's rows."""
    used = transactions.select(F.col("CUST_CC_NO").alias("CREDIT_CARD_NO")).distinct()
    return (customers.join(used, "CREDIT_CARD_NO", "left_anti")
            .groupBy("SSN", "CREDIT_CARD_NO").agg(F.max("LAST_UPDATED").alias("last_updated")))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_W = f"WITH {_q.CLEAN_TRANSACTIONS}, {_q.DISTINCT_TRANSACTIONS}"
_VALID = ("CASE WHEN MONTH BETWEEN 1 AND 12 AND YEAR IS NOT NULL AND DAY IS NOT NULL "
          "THEN DAY BETWEEN 1 AND day(last_day(make_date(YEAR, MONTH, 1))) ELSE false END")

ORPHAN_TRANSACTIONS_SQL = f"""{_W},
f AS (SELECT TRANSACTION_ID,
        EXISTS (SELECT 1 FROM card_customers c WHERE c.CREDIT_CARD_NO = t.CUST_CC_NO) AS card_known,
        CUST_SSN IS NOT NULL AND EXISTS (SELECT 1 FROM card_customers c WHERE c.SSN = t.CUST_SSN) AS ssn_known,
        BRANCH_CODE IS NOT NULL AND EXISTS (SELECT 1 FROM bank_branches b WHERE b.BRANCH_CODE = t.BRANCH_CODE)
          AS branch_known
      FROM distinct_transactions t)
SELECT * FROM f WHERE NOT (card_known AND ssn_known AND branch_known)
"""

CARD_SSN_CONFLICTS_SQL = f"""{_W},
cs AS (SELECT CREDIT_CARD_NO, list_sort(list(DISTINCT SSN)) AS card_ssns FROM card_customers GROUP BY 1)
SELECT t.TRANSACTION_ID, t.CUST_CC_NO AS CREDIT_CARD_NO, t.CUST_SSN, cs.card_ssns
FROM distinct_transactions t JOIN cs ON cs.CREDIT_CARD_NO = t.CUST_CC_NO
WHERE t.CUST_SSN IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM card_customers c WHERE c.CREDIT_CARD_NO = t.CUST_CC_NO AND c.SSN = t.CUST_SSN)
"""

DUPLICATE_CUSTOMER_RECORDS_SQL = """
SELECT SSN, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers d WHERE d.SSN = c.SSN)) AS distinct_rows,
       count(DISTINCT CREDIT_CARD_NO) AS card_count
FROM card_customers c GROUP BY SSN HAVING count(*) >= 2
"""

DUPLICATE_TRANSACTION_DELIVERIES_SQL = """
SELECT TRANSACTION_ID, count(*) AS deliveries,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions d WHERE d.TRANSACTION_ID = t.TRANSACTION_ID))
         AS distinct_versions
FROM card_transactions t GROUP BY TRANSACTION_ID HAVING count(*) >= 2
"""

INVALID_TRANSACTION_DATES_SQL = f"""{_W}
SELECT TRANSACTION_ID, YEAR, MONTH, DAY,
       CASE WHEN YEAR IS NULL OR MONTH IS NULL OR DAY IS NULL THEN 'missing'
            WHEN MONTH NOT BETWEEN 1 AND 12 THEN 'month' ELSE 'day' END AS reason
FROM distinct_transactions WHERE NOT ({_VALID})
"""

_CQ = [("FIRST_NAME", "regexp_full_match({s}, '\\pL+')"), ("LAST_NAME", "regexp_full_match({s}, '\\pL+')"),
       ("CUST_ZIP", "regexp_full_match({s}, '[0-9]{{5}}')"), ("CUST_STATE", "regexp_full_match({s}, '[A-Za-z]{{2}}')"),
       ("CUST_PHONE", "regexp_full_match(regexp_replace({s}, '[^0-9]', '', 'g'), '[0-9]{{10}}')"),
       ("CUST_EMAIL", "regexp_full_match({s}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')")]
CUSTOMER_FIELD_QUALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {rule.format(s=_q.strip(c))}) AS invalid_count FROM card_customers"
    for c, rule in _CQ)

_BQ = [("BRANCH_PHONE", "'[0-9]{10}'"), ("BRANCH_ZIP", "'[0-9]{5}'"), ("BRANCH_STATE", "'[A-Z]{2}'")]
BRANCH_FIELD_QUALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {p})) AS invalid_count FROM bank_branches"
    for c, p in _BQ)

LATE_TRANSACTIONS_SQL = f"""{_W},
d AS (SELECT TRANSACTION_ID, make_date(YEAR, MONTH, DAY) AS txn_date FROM distinct_transactions WHERE {_VALID}),
h AS (SELECT *, max(txn_date) OVER (ORDER BY TRANSACTION_ID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS high_date FROM d)
SELECT TRANSACTION_ID, txn_date, high_date, CAST(high_date - txn_date AS INT) AS days_late
FROM h WHERE high_date - txn_date > 7
"""

TRANSACTION_VALUE_OUTLIERS_SQL = f"""{_W},
v AS (SELECT TRANSACTION_ID, {_q.TYPE_KEY} AS type, TRANSACTION_VALUE FROM distinct_transactions
      WHERE TRANSACTION_VALUE IS NOT NULL),
s AS (SELECT type, avg(TRANSACTION_VALUE) AS mu, stddev_samp(TRANSACTION_VALUE) AS sd FROM v GROUP BY type)
SELECT v.TRANSACTION_ID, v.type, v.TRANSACTION_VALUE, (v.TRANSACTION_VALUE - s.mu) / s.sd AS z
FROM v JOIN s ON v.type IS NOT DISTINCT FROM s.type
WHERE s.sd > 0 AND abs(v.TRANSACTION_VALUE - s.mu) > 4 * s.sd
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT SSN, CREDIT_CARD_NO, max(LAST_UPDATED) AS last_updated FROM card_customers c
WHERE NOT EXISTS (SELECT 1 FROM card_transactions t WHERE t.CREDIT_CARD_NO = c.CREDIT_CARD_NO)
GROUP BY SSN, CREDIT_CARD_NO
"""


def customer_contact_issues(customers: DataFrame) -> DataFrame:
    """Customer rows that cannot be reached reliably, with the contact fields
    that are missing or malformed (same rules as the field-quality counts):
    the outreach list behind those counts."""
    def s(c):
        return rules.strip(c)
    digits = F.regexp_replace(s("CUST_PHONE"), r"[^0-9]", "")
    issues = F.array_compact(F.array(
        F.when(~rules.matches(digits, rules.DIGITS10), F.lit("CUST_PHONE")),
        F.when(~rules.matches(s("CUST_EMAIL"), rules.EMAIL), F.lit("CUST_EMAIL")),
        F.when(~rules.matches(s("CUST_ZIP"), rules.ZIP5), F.lit("CUST_ZIP")),
        F.when(~rules.matches(s("CUST_STATE"), rules.STATE2), F.lit("CUST_STATE"))))
    return (customers.select("SSN", "CREDIT_CARD_NO", issues.alias("issues"))
            .where(F.size("issues") > 0).distinct())


def transaction_type_spellings(transactions: DataFrame) -> DataFrame:
    """Every raw spelling of each unified transaction type with its row count,
    to show how far the source drifts from its canonical values."""
    return (transactions.groupBy(type_key().alias("type"), "TRANSACTION_TYPE")
            .agg(F.count("*").alias("row_count")))


CUSTOMER_CONTACT_ISSUES_SQL = f"""
SELECT DISTINCT SSN, CREDIT_CARD_NO, issues FROM (
  SELECT SSN, CREDIT_CARD_NO, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(regexp_replace({_q.strip('CUST_PHONE')}, '[^0-9]', '', 'g'), '[0-9]{{10}}'), false) THEN 'CUST_PHONE' END,
    CASE WHEN NOT coalesce(regexp_full_match({_q.strip('CUST_EMAIL')}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}'), false) THEN 'CUST_EMAIL' END,
    CASE WHEN NOT coalesce(regexp_full_match({_q.strip('CUST_ZIP')}, '[0-9]{{5}}'), false) THEN 'CUST_ZIP' END,
    CASE WHEN NOT coalesce(regexp_full_match({_q.strip('CUST_STATE')}, '[A-Za-z]{{2}}'), false) THEN 'CUST_STATE' END],
    lambda x: x IS NOT NULL) AS issues
  FROM card_customers)
WHERE len(issues) > 0
"""

TRANSACTION_TYPE_SPELLINGS_SQL = f"""
SELECT {_q.TYPE_KEY} AS type, TRANSACTION_TYPE, count(*) AS row_count FROM card_transactions GROUP BY ALL
"""
