"""Spending analytics over cleaned, de-duplicated transactions.

Skew rule used throughout: one card can own a tenth of all transactions and
one branch a twentieth. Transactions are therefore summed per card (or per
branch) first; partial aggregation combines a hot key inside each map task,
so the join to customers or branches sees one row per key, never the raw rows.
Money is summed as decimals and rounded once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions import rules
from cardwise.functions import sql_fragments as _q
from cardwise.functions.calendar import date_problem
from cardwise.functions.money import MONEY, as_money, cents, exact_sum
from cardwise.operators.loading import dealt, distinct_transactions, tasks_needed
from cardwise.operators.ordering import rank_desc

TYPE_COLUMNS = ["bills", "dining", "education", "entertainment", "gas", "grocery",
                "healthcare", "travel"]


def type_key(col: str = "TRANSACTION_TYPE"):
    """Transaction type stripped and lower-cased (``' Bills '`` -> ``bills``)."""
    return F.lower(rules.strip(col))


def card_holders(customers: DataFrame) -> DataFrame:
    """Distinct (card, SSN) pairs of the customer table."""
    return customers.select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"), "SSN").distinct()


def _card_totals(txn: DataFrame, *keys: str) -> DataFrame:
    return (txn.groupBy("CUST_CC_NO", *keys)
            .agg(F.count("*").alias("_n"), exact_sum("TRANSACTION_VALUE").alias("_sum"),
                 F.min("TIMEID").alias("_first"), F.max("TIMEID").alias("_last")))


def customer_spend_summary(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per SSN: cards held, transactions made on those cards, exact total, and
    first and last date key. A card stored under two SSNs counts for both."""
    holders = card_holders(customers)
    per_card = _card_totals(distinct_transactions(transactions))
    per_ssn = (holders.join(per_card, "CUST_CC_NO", "left")
               .groupBy("SSN")
               .agg(F.count("*").alias("card_count"),
                    F.coalesce(F.sum("_n"), F.lit(0)).alias("transaction_count"),
                    F.sum("_sum").alias("_total"),
                    F.min("_first").alias("first_timeid"), F.max("_last").alias("last_timeid")))
    return per_ssn.select("SSN", "card_count", F.col("transaction_count").cast("bigint"),
                          cents("_total").alias("total_value"), "first_timeid", "last_timeid")


def customer_spend_rank(transactions: DataFrame, customers: DataFrame,
                        n_ranges: int | None = None) -> DataFrame:
    """Rank and percent rank of every customer's total (NULL totals left out),
    computed range by range rather than in one global window."""
    summary = customer_spend_summary(transactions, customers).select("SSN", "total_value")
    ranked = rank_desc(summary, "total_value", "spend_rank", "_n", n_ranges)
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("spend_rank") - 1).cast("double") / (F.col("_n") - 1))
    return ranked.select("SSN", "total_value", "spend_rank", pct.alias("percent_rank"))


def customer_type_pivot(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per SSN with its exact spending in each of the eight usual types
    and in all other types together; 0.0 where nothing contributes."""
    txn = distinct_transactions(transactions).withColumn("_type", type_key())
    bucket = F.when(F.col("_type").isin(*TYPE_COLUMNS), F.col("_type")).otherwise(F.lit("other_types"))
    per_card = (txn.groupBy("CUST_CC_NO", bucket.alias("_b"))
                .agg(exact_sum("TRANSACTION_VALUE").alias("_sum")))
    per_ssn = (card_holders(customers).join(per_card, "CUST_CC_NO", "left")
               .groupBy("SSN").pivot("_b", TYPE_COLUMNS + ["other_types"]).agg(F.sum("_sum")))
    return per_ssn.select("SSN", *[F.coalesce(cents(F.col(c)), F.lit(0.0)).alias(c)
                                   for c in TYPE_COLUMNS + ["other_types"]])


def monthly_spend_by_type(transactions: DataFrame) -> DataFrame:
    """Count and exact value per (year, month, unified type)."""
    txn = distinct_transactions(transactions)
    return (txn.groupBy("YEAR", "MONTH", type_key().alias("type"))
            .agg(F.count("*").alias("transaction_count"), exact_sum("TRANSACTION_VALUE").alias("_s"))
            .select("YEAR", "MONTH", "type", "transaction_count", cents("_s").alias("total_value")))


def monthly_bill_totals(transactions: DataFrame) -> DataFrame:
    """Each card's statement figure per calendar month, each transaction once."""
    txn = distinct_transactions(transactions)
    return (txn.groupBy("CUST_CC_NO", "YEAR", "MONTH")
            .agg(F.count("*").alias("line_count"), exact_sum("TRANSACTION_VALUE").alias("_s"))
            .select("CUST_CC_NO", "YEAR", "MONTH", "line_count", cents("_s").alias("total")))


def branch_monthly_totals(transactions: DataFrame) -> DataFrame:
    """Per branch and month: count, exact value, and the branch's rank by value
    within the month (ties share a rank). Each month's window holds one row
    per branch, so its size is bounded by the branch count."""
    txn = distinct_transactions(transactions)
    totals = (txn.groupBy("BRANCH_CODE", "YEAR", "MONTH")
              .agg(F.count("*").alias("transaction_count"), exact_sum("TRANSACTION_VALUE").alias("_s"))
              .withColumn("total_value", cents("_s")))
    w = Window.partitionBy("YEAR", "MONTH").orderBy(F.col("total_value").desc_nulls_last())
    return totals.select("BRANCH_CODE", "YEAR", "MONTH", "transaction_count", "total_value",
                         F.rank().over(w).cast("int").alias("rank_in_month"))


def home_states(customers: DataFrame) -> DataFrame:
    """Distinct (card, home state) pairs; state stripped and upper-cased."""
    return customers.select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"),
                            F.upper(rules.strip("CUST_STATE")).alias("state")).distinct()


def state_spend_by_type(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count and exact value per (home state of the card, unified type)."""
    per_card = (distinct_transactions(transactions)
                .groupBy("CUST_CC_NO", type_key().alias("type"))
                .agg(F.count("*").alias("_n"), exact_sum("TRANSACTION_VALUE").alias("_s")))
    return (home_states(customers).join(per_card, "CUST_CC_NO")
            .groupBy("state", "type")
            .agg(F.sum("_n").alias("transaction_count"), F.sum("_s").alias("_s"))
            .select("state", "type", F.col("transaction_count").cast("bigint"),
                    cents("_s").alias("total_value")))


def out_of_state_spend(transactions: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Per home state: total value and the part spent at branches in other
    states. Sums are per (card, branch) before the joins to both dimensions."""
    per_pair = (distinct_transactions(transactions).where(F.col("TRANSACTION_VALUE").isNotNull())
                .groupBy("CUST_CC_NO", "BRANCH_CODE").agg(exact_sum("TRANSACTION_VALUE").alias("_s")))
    b_states = branches.select("BRANCH_CODE", F.upper(rules.strip("BRANCH_STATE")).alias("b_state")).distinct()
    joined = (per_pair.join(home_states(customers), "CUST_CC_NO")
              .join(b_states, "BRANCH_CODE")
              .where(F.col("state").isNotNull() & F.col("b_state").isNotNull()))
    agg = joined.groupBy(F.col("state").alias("home_state")).agg(
        F.sum("_s").alias("_t"),
        F.sum(F.when(F.col("state") != F.col("b_state"), F.col("_s")).otherwise(F.lit(0).cast(MONEY))).alias("_o"))
    return agg.select("home_state", cents("_t").alias("total_value"), cents("_o").alias("out_of_state_value"),
                      # A decimal quotient would be cut to six places; the share is a double.
                      F.when(F.col("_t") != 0, F.col("_o").cast("double") / F.col("_t").cast("double"))
                      .alias("out_of_state_share"))


def yearly_type_growth(transactions: DataFrame) -> DataFrame:
    """Exact value per (type, year) with the previous year's figure and the
    relative change; the previous year is found by an equi-join on year - 1,
    so a missing year gives NULL rather than an older year."""
    txn = distinct_transactions(transactions).where(
        F.col("YEAR").isNotNull() & F.col("TRANSACTION_VALUE").isNotNull())
    totals = (txn.groupBy(type_key().alias("type"), "YEAR")
              .agg(exact_sum("TRANSACTION_VALUE").alias("_s"))
              .select("type", "YEAR", cents("_s").alias("total_value")))
    prev = totals.select(F.col("type").alias("_pt"), (F.col("YEAR") + 1).alias("_py"),
                         F.col("total_value").alias("prev_total"))
    joined = totals.join(prev, F.col("type").eqNullSafe(F.col("_pt")) & (F.col("YEAR") == F.col("_py")), "left")
    growth = F.when(F.col("prev_total").isNotNull() & (F.col("prev_total") != 0),
                    (F.col("total_value") - F.col("prev_total")) / F.col("prev_total"))
    return joined.select("type", "YEAR", "total_value", "prev_total", growth.alias("growth"))


def top_customers_per_state(transactions: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-spending customers in each home state. Spark plans the
    ``row_number <= k`` filter as a partial per-partition limit before the
    shuffle, so a large state never moves whole."""
    per_card = (distinct_transactions(transactions).groupBy("CUST_CC_NO")
                .agg(exact_sum("TRANSACTION_VALUE").alias("_s")))
    pairs = customers.select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"), "SSN",
                             F.upper(rules.strip("CUST_STATE")).alias("state")).distinct()
    totals = (pairs.join(per_card, "CUST_CC_NO").groupBy("state", "SSN").agg(F.sum("_s").alias("_s"))
              .where(F.col("_s").isNotNull()).withColumn("total_value", cents("_s")))
    w = Window.partitionBy("state").orderBy(F.col("total_value").desc(), F.col("SSN"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("state", "rank", "SSN", "total_value"))


def card_running_balance(transactions: DataFrame) -> DataFrame:
    """Each transaction with its card's cumulative exact spending, in (TIMEID,
    TRANSACTION_ID) order.

    A card's rows are never sorted in one window. They are cut into chunks, one
    per (card, TIMEID); a window over a card's chunk totals (one row per day)
    gives each chunk its offset, and a window inside each chunk finishes the
    running sum. Both windows of a large table are dealt to as many tasks as its rows need.
    """
    tasks = tasks_needed(transactions)
    txn = dealt(distinct_transactions(transactions).where(F.col("TIMEID").isNotNull()).withColumn(
        "_v", as_money("TRANSACTION_VALUE")), tasks, "CUST_CC_NO", "TIMEID")
    chunks = (txn.groupBy("CUST_CC_NO", "TIMEID")
              .agg(F.count("*").alias("_rows"), F.sum("_v").alias("_csum"), F.count("_v").alias("_cnn")))
    before = (Window.partitionBy("CUST_CC_NO").orderBy("TIMEID")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt(chunks, tasks, "CUST_CC_NO").select("CUST_CC_NO", "TIMEID",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                            F.sum("_csum").over(before).alias("_sum_before"),
                            F.coalesce(F.sum("_cnn").over(before), F.lit(0)).alias("_nn_before"))
    inner = (Window.partitionBy("CUST_CC_NO", "TIMEID").orderBy("TRANSACTION_ID")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    position = Window.partitionBy("CUST_CC_NO", "TIMEID").orderBy("TRANSACTION_ID")
    within = txn.select("TRANSACTION_ID", "CUST_CC_NO", "TIMEID",
                        F.row_number().over(position).alias("_pos"),
                        F.sum("_v").over(inner).alias("_run"), F.count("_v").over(inner).alias("_nn"))
    out = within.join(offsets, ["CUST_CC_NO", "TIMEID"])
    total = F.coalesce(F.col("_sum_before"), F.lit(0).cast(MONEY)) + F.coalesce(F.col("_run"), F.lit(0).cast(MONEY))
    return out.select("TRANSACTION_ID", "CUST_CC_NO", "TIMEID",
                      (F.col("_rows_before") + F.col("_pos")).cast("bigint").alias("seq"),
                      F.when(F.col("_nn_before") + F.col("_nn") > 0, cents(total)).alias("running_total"))


def monthly_active_cards(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (year, month): distinct cards, distinct known customers holding them,
    and transactions."""
    per_card = (distinct_transactions(transactions).groupBy("YEAR", "MONTH", "CUST_CC_NO")
                .agg(F.count("*").alias("_n")))
    cards = per_card.groupBy("YEAR", "MONTH").agg(F.count("*").alias("active_cards"),
                                                  F.sum("_n").alias("transaction_count"))
    custs = (per_card.select("YEAR", "MONTH", "CUST_CC_NO").join(card_holders(customers), "CUST_CC_NO")
             .groupBy("YEAR", "MONTH").agg(F.countDistinct("SSN").alias("active_customers")))
    j = cards.join(custs, (cards["YEAR"].eqNullSafe(custs["YEAR"])) & (cards["MONTH"].eqNullSafe(custs["MONTH"])), "left")
    return j.select(cards["YEAR"], cards["MONTH"], "active_cards",
                    F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
                    F.col("transaction_count").cast("bigint"))


def zip_month_activity(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer ZIP, year, month): transactions, active cards and exact value.

    Most cards have few transactions a month, so the table per card is nearly as long as
    the transactions; that of a large table is summed and joined in as many tasks."""
    tasks = tasks_needed(transactions)
    per_card = (dealt(distinct_transactions(transactions), tasks, "CUST_CC_NO", "YEAR", "MONTH")
                .groupBy("CUST_CC_NO", "YEAR", "MONTH")
                .agg(F.count("*").alias("_n"), exact_sum("TRANSACTION_VALUE").alias("_s")))
    zips = customers.select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"), "CUST_ZIP").distinct()
    return (zips.join(dealt(per_card, tasks, "CUST_CC_NO"), "CUST_CC_NO")
            .groupBy("CUST_ZIP", "YEAR", "MONTH")
            .agg(F.sum("_n").cast("bigint").alias("transaction_count"),
                 F.count("*").alias("active_cards"), F.sum("_s").alias("_s"))
            .select("CUST_ZIP", "YEAR", "MONTH", "transaction_count", "active_cards",
                    cents("_s").alias("total_value")))


def branch_customer_reach(transactions: DataFrame) -> DataFrame:
    """Per branch code: distinct cards, distinct SSNs and transactions.

    Each branch's cards and SSNs are reduced to one row each before they are counted. Those
    of a large table are dealt to as many tasks as the transactions need."""
    card, ssn = (F.struct(F.lit(is_card).alias("is_card"), F.col(c).cast("string").alias("holder"))
                 for is_card, c in ((True, "CUST_CC_NO"), (False, "CUST_SSN")))
    seen = distinct_transactions(transactions).select("BRANCH_CODE", F.inline(F.array(card, ssn)))
    keys, tasks = ["BRANCH_CODE", "is_card", "holder"], tasks_needed(transactions)
    once = dealt(seen, tasks and 2 * tasks, *keys).groupBy(*keys).agg(F.count("*").alias("_n"))
    return (once.groupBy("BRANCH_CODE")
            .agg(F.count_if(F.col("is_card") & F.col("holder").isNotNull()).alias("distinct_cards"),
                 F.count_if(~F.col("is_card") & F.col("holder").isNotNull()).alias("distinct_ssns"),
                 F.sum(F.when(F.col("is_card"), F.col("_n"))).alias("transaction_count")))


def branch_rollup_totals(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Totals per branch, rolled up to city, state and a grand total in one
    ``ROLLUP``. Transactions are summed per code before the join, so the
    rollup works on one row per code and location."""
    per_code = (distinct_transactions(transactions).groupBy("BRANCH_CODE")
                .agg(F.count("*").alias("_n"), exact_sum("TRANSACTION_VALUE").alias("_s")))
    locs = branches.select("BRANCH_CODE", "BRANCH_STATE", "BRANCH_CITY").distinct()
    joined = per_code.join(locs, "BRANCH_CODE")
    rolled = (joined.rollup("BRANCH_STATE", "BRANCH_CITY", "BRANCH_CODE")
              .agg(F.sum("_n").alias("transaction_count"), F.sum("_s").alias("_s"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select("BRANCH_STATE", "BRANCH_CITY", "BRANCH_CODE", level.cast("int").alias("level"),
                         F.col("transaction_count").cast("bigint"), cents("_s").alias("total_value"))


def daily_totals_filled(transactions: DataFrame) -> DataFrame:
    """Gap-free daily count and exact value with a seven-day moving average.

    The average needs no ordered window: each day's total is sent to itself
    and the six following dates, and every date averages what it receives.
    The series has no gaps, so a date near the start averages fewer days.
    """
    txn = distinct_transactions(transactions).where(date_problem("YEAR", "MONTH", "DAY").isNull())
    daily = (txn.groupBy(F.make_date("YEAR", "MONTH", "DAY").alias("txn_date"))
             .agg(F.count("*").alias("_n"), exact_sum("TRANSACTION_VALUE").alias("_s")))
    span = daily.agg(F.min("txn_date").alias("_lo"), F.max("txn_date").alias("_hi"))
    dates = span.select(F.explode(F.sequence("_lo", "_hi")).alias("txn_date"), "_lo")
    series = (dates.join(daily, "txn_date", "left")
              .select("txn_date", "_lo", F.coalesce("_n", F.lit(0)).cast("bigint").alias("transaction_count"),
                      F.coalesce(cents("_s"), F.lit(0.0)).alias("total_value")))
    spread = series.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), "txn_date", "total_value")
    sums = (spread.select(F.date_add("txn_date", F.col("_k")).alias("txn_date"), "total_value")
            .groupBy("txn_date").agg(F.sum("total_value").alias("_sum7")))
    days_in = F.least(F.lit(7), F.datediff("txn_date", "_lo") + 1)
    return (series.join(sums, "txn_date")
            .select("txn_date", "transaction_count", "total_value",
                    (F.col("_sum7") / days_in).alias("avg_7d")))


def card_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Share of each first-month cohort of cards active in each later month,
    zero months included, up to the latest month in the data."""
    txn = distinct_transactions(transactions).where(
        F.col("YEAR").isNotNull() & F.col("MONTH").between(1, 12))
    active = txn.select("CUST_CC_NO", (F.col("YEAR") * 12 + F.col("MONTH") - 1).alias("_idx")).distinct()
    cohort = active.groupBy("CUST_CC_NO").agg(F.min("_idx").alias("_cohort"))
    sizes = cohort.groupBy("_cohort").agg(F.count("*").alias("cohort_size"))
    counts = (active.join(cohort, "CUST_CC_NO")
              .groupBy("_cohort", (F.col("_idx") - F.col("_cohort")).alias("months_since"))
              .agg(F.count("*").alias("active_cards")))
    # The latest month in the data, attached through a window over one row per
    # cohort (bounded by the number of months), not a cross join.
    reach = (counts.groupBy("_cohort").agg(F.max(F.col("_cohort") + F.col("months_since")).alias("_m"))
             .withColumn("_latest", F.max("_m").over(Window.partitionBy())))
    grid = (sizes.join(reach, "_cohort")
            .select("_cohort", "cohort_size",
                    F.explode(F.sequence(F.lit(0), F.col("_latest") - F.col("_cohort"))).alias("months_since")))
    return (grid.join(counts, ["_cohort", "months_since"], "left")
            .select((F.col("_cohort") / 12).cast("int").alias("cohort_year"),
                    (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int"), "cohort_size",
                    F.coalesce("active_cards", F.lit(0)).cast("bigint").alias("active_cards"))
            .withColumn("retention", (F.col("active_cards") / F.col("cohort_size")).cast("double")))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_W = f"WITH {_q.CLEAN_CUSTOMERS}, {_q.CLEAN_TRANSACTIONS}, {_q.DISTINCT_TRANSACTIONS}"
_T = _q.TYPE_KEY
_M = _q.money

CUSTOMER_SPEND_SUMMARY_SQL = f"""{_W},
pairs AS (SELECT DISTINCT SSN, CREDIT_CARD_NO FROM card_customers)
SELECT p.SSN, count(DISTINCT p.CREDIT_CARD_NO) AS card_count, count(t.TRANSACTION_ID) AS transaction_count,
       {_M('t.TRANSACTION_VALUE')} AS total_value, min(t.TIMEID) AS first_timeid, max(t.TIMEID) AS last_timeid
FROM pairs p LEFT JOIN distinct_transactions t ON t.CUST_CC_NO = p.CREDIT_CARD_NO
GROUP BY p.SSN
"""

CUSTOMER_SPEND_RANK_SQL = f"""WITH s AS ({CUSTOMER_SPEND_SUMMARY_SQL})
SELECT SSN, total_value, CAST(rank() OVER (ORDER BY total_value DESC) AS INT) AS spend_rank,
       CASE WHEN count(*) OVER () = 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY total_value DESC) - 1) / (count(*) OVER () - 1) END AS percent_rank
FROM s WHERE total_value IS NOT NULL
"""

CUSTOMER_TYPE_PIVOT_SQL = f"""{_W},
pairs AS (SELECT DISTINCT SSN, CREDIT_CARD_NO FROM card_customers),
j AS (SELECT p.SSN, {_T.replace('TRANSACTION_TYPE', 't.TRANSACTION_TYPE')} AS k, t.TRANSACTION_VALUE AS v
      FROM pairs p LEFT JOIN distinct_transactions t ON t.CUST_CC_NO = p.CREDIT_CARD_NO)
SELECT SSN,
""" + ",\n".join(
    f"  coalesce(CAST(round(sum(CAST(v AS DECIMAL(28,6))) FILTER (WHERE k = '{c}'), 2) AS DOUBLE), 0.0) AS {c}"
    for c in TYPE_COLUMNS) + """,
  coalesce(CAST(round(sum(CAST(v AS DECIMAL(28,6))) FILTER (WHERE k IS NULL OR k NOT IN ('bills', 'dining',
    'education', 'entertainment', 'gas', 'grocery', 'healthcare', 'travel')), 2) AS DOUBLE), 0.0) AS other_types
FROM j GROUP BY SSN
"""

MONTHLY_SPEND_BY_TYPE_SQL = f"""{_W}
SELECT YEAR, MONTH, {_T} AS type, count(*) AS transaction_count, {_M('TRANSACTION_VALUE')} AS total_value
FROM distinct_transactions GROUP BY ALL
"""

MONTHLY_BILL_TOTALS_SQL = f"""{_W}
SELECT CUST_CC_NO, YEAR, MONTH, count(*) AS line_count, {_M('TRANSACTION_VALUE')} AS total
FROM distinct_transactions GROUP BY ALL
"""

BRANCH_MONTHLY_TOTALS_SQL = f"""{_W},
g AS (SELECT BRANCH_CODE, YEAR, MONTH, count(*) AS transaction_count, {_M('TRANSACTION_VALUE')} AS total_value
      FROM distinct_transactions GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY YEAR, MONTH ORDER BY total_value DESC NULLS LAST) AS INT) AS rank_in_month
FROM g
"""

STATE_SPEND_BY_TYPE_SQL = f"""{_W},
hs AS (SELECT DISTINCT CREDIT_CARD_NO, upper({_q.strip('CUST_STATE')}) AS state FROM card_customers)
SELECT h.state, {_T.replace('TRANSACTION_TYPE', 't.TRANSACTION_TYPE')} AS type, count(*) AS transaction_count,
       {_M('t.TRANSACTION_VALUE')} AS total_value
FROM distinct_transactions t JOIN hs h ON h.CREDIT_CARD_NO = t.CUST_CC_NO GROUP BY ALL
"""

OUT_OF_STATE_SPEND_SQL = f"""{_W},
hs AS (SELECT DISTINCT CREDIT_CARD_NO, upper({_q.strip('CUST_STATE')}) AS state FROM card_customers),
bs AS (SELECT DISTINCT BRANCH_CODE, upper({_q.strip('BRANCH_STATE')}) AS bstate FROM bank_branches),
j AS (SELECT h.state, b.bstate, CAST(t.TRANSACTION_VALUE AS DECIMAL(28,6)) AS v
      FROM distinct_transactions t JOIN hs h ON h.CREDIT_CARD_NO = t.CUST_CC_NO
      JOIN bs b ON b.BRANCH_CODE = t.BRANCH_CODE
      WHERE t.TRANSACTION_VALUE IS NOT NULL AND h.state IS NOT NULL AND b.bstate IS NOT NULL)
SELECT state AS home_state, CAST(round(sum(v), 2) AS DOUBLE) AS total_value,
       CAST(round(coalesce(sum(v) FILTER (WHERE state <> bstate), 0), 2) AS DOUBLE) AS out_of_state_value,
       CASE WHEN sum(v) <> 0 THEN CAST(coalesce(sum(v) FILTER (WHERE state <> bstate), 0) AS DOUBLE) / CAST(sum(v) AS DOUBLE) END
         AS out_of_state_share
FROM j GROUP BY state
"""

YEARLY_TYPE_GROWTH_SQL = f"""{_W},
g AS (SELECT {_T} AS type, YEAR, {_M('TRANSACTION_VALUE')} AS total_value FROM distinct_transactions
      WHERE YEAR IS NOT NULL AND TRANSACTION_VALUE IS NOT NULL GROUP BY ALL)
SELECT a.type, a.YEAR, a.total_value, b.total_value AS prev_total,
       CASE WHEN b.total_value <> 0 THEN (a.total_value - b.total_value) / b.total_value END AS growth
FROM g a LEFT JOIN g b ON a.type IS NOT DISTINCT FROM b.type AND b.YEAR = a.YEAR - 1
"""

TOP_CUSTOMERS_PER_STATE_SQL = f"""{_W},
ps AS (SELECT DISTINCT CREDIT_CARD_NO, SSN, upper({_q.strip('CUST_STATE')}) AS state FROM card_customers),
g AS (SELECT p.state, p.SSN, {_M('t.TRANSACTION_VALUE')} AS total_value
      FROM distinct_transactions t JOIN ps p ON p.CREDIT_CARD_NO = t.CUST_CC_NO GROUP BY ALL)
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY total_value DESC, SSN) AS INT) AS rank,
       SSN, total_value
FROM g WHERE total_value IS NOT NULL QUALIFY rank <= 3
"""

CARD_RUNNING_BALANCE_SQL = f"""{_W}
SELECT TRANSACTION_ID, CUST_CC_NO, TIMEID,
       row_number() OVER w AS seq,
       CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(28,6))) OVER w, 2) AS DOUBLE) AS running_total
FROM distinct_transactions WHERE TIMEID IS NOT NULL
WINDOW w AS (PARTITION BY CUST_CC_NO ORDER BY TIMEID, TRANSACTION_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MONTHLY_ACTIVE_CARDS_SQL = f"""{_W}
SELECT t.YEAR, t.MONTH, count(DISTINCT t.CUST_CC_NO) AS active_cards,
       (SELECT count(DISTINCT c.SSN) FROM card_customers c WHERE c.CREDIT_CARD_NO IN
          (SELECT u.CUST_CC_NO FROM distinct_transactions u
           WHERE u.YEAR IS NOT DISTINCT FROM t.YEAR AND u.MONTH IS NOT DISTINCT FROM t.MONTH)) AS active_customers,
       count(DISTINCT t.TRANSACTION_ID) AS transaction_count
FROM distinct_transactions t GROUP BY t.YEAR, t.MONTH
"""

ZIP_MONTH_ACTIVITY_SQL = f"""{_W},
z AS (SELECT DISTINCT CREDIT_CARD_NO, CUST_ZIP FROM card_customers)
SELECT z.CUST_ZIP, t.YEAR, t.MONTH, count(*) AS transaction_count, count(DISTINCT t.CUST_CC_NO) AS active_cards,
       {_M('t.TRANSACTION_VALUE')} AS total_value
FROM distinct_transactions t JOIN z ON z.CREDIT_CARD_NO = t.CUST_CC_NO GROUP BY ALL
"""

BRANCH_CUSTOMER_REACH_SQL = f"""{_W}
SELECT BRANCH_CODE, count(DISTINCT CUST_CC_NO) AS distinct_cards, count(DISTINCT CUST_SSN) AS distinct_ssns,
       count(DISTINCT TRANSACTION_ID) AS transaction_count
FROM distinct_transactions GROUP BY BRANCH_CODE
"""

BRANCH_ROLLUP_TOTALS_SQL = f"""{_W},
locs AS (SELECT DISTINCT BRANCH_CODE, BRANCH_STATE, BRANCH_CITY FROM bank_branches),
j AS (SELECT l.BRANCH_STATE, l.BRANCH_CITY, l.BRANCH_CODE, t.TRANSACTION_VALUE
      FROM distinct_transactions t JOIN locs l ON l.BRANCH_CODE = t.BRANCH_CODE)
SELECT BRANCH_STATE, BRANCH_CITY, BRANCH_CODE,
       CAST(CASE grouping(BRANCH_STATE, BRANCH_CITY, BRANCH_CODE) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INT)
         AS level,
       count(*) AS transaction_count, {_M('TRANSACTION_VALUE')} AS total_value
FROM j GROUP BY ROLLUP (BRANCH_STATE, BRANCH_CITY, BRANCH_CODE)
"""

DAILY_TOTALS_FILLED_SQL = f"""{_W},
v AS (SELECT * FROM distinct_transactions
      WHERE CASE WHEN MONTH BETWEEN 1 AND 12 AND YEAR IS NOT NULL
                 THEN DAY BETWEEN 1 AND day(last_day(make_date(YEAR, MONTH, 1))) ELSE false END),
d AS (SELECT make_date(YEAR, MONTH, DAY) AS txn_date, count(*) AS n, {_M('TRANSACTION_VALUE')} AS s FROM v GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY)) AS DATE) AS txn_date FROM d),
series AS (SELECT cal.txn_date, coalesce(d.n, 0) AS transaction_count, coalesce(d.s, 0.0) AS total_value
           FROM cal LEFT JOIN d USING (txn_date))
SELECT txn_date, transaction_count, total_value,
       avg(total_value) OVER (ORDER BY txn_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM series
"""

CARD_COHORT_RETENTION_SQL = f"""{_W},
a AS (SELECT DISTINCT CUST_CC_NO, YEAR * 12 + MONTH - 1 AS idx FROM distinct_transactions
      WHERE YEAR IS NOT NULL AND MONTH BETWEEN 1 AND 12),
c AS (SELECT CUST_CC_NO, min(idx) AS cohort FROM a GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT cohort, cohort_size, unnest(range(0, (SELECT max(idx) FROM a) - cohort + 1)) AS months_since FROM sz),
act AS (SELECT c.cohort, a.idx - c.cohort AS months_since, count(*) AS active_cards FROM a JOIN c USING (CUST_CC_NO)
        GROUP BY 1, 2)
SELECT CAST(g.cohort // 12 AS INT) AS cohort_year, CAST(g.cohort % 12 + 1 AS INT) AS cohort_month,
       CAST(g.months_since AS INT) AS months_since, g.cohort_size, coalesce(act.active_cards, 0) AS active_cards,
       coalesce(act.active_cards, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act USING (cohort, months_since)
"""
