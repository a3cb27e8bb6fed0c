"""Headline reports: counts by type, busiest states and months, biggest
spenders and branch locations, and the two loan rates with their shares.

Top-k reports sort and cut in one ``TakeOrderedAndProject`` step; the rank is
numbered afterwards over the k surviving rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions import sql_fragments as _q
from cardwise.functions.calendar import month_name
from cardwise.functions.money import cents, exact_sum


def _numbered(top: DataFrame, order_cols, name: str = "rank") -> DataFrame:
    """Number the rows of an already cut top-k result 1, 2, 3..."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def transaction_counts_by_type(transactions: DataFrame) -> DataFrame:
    """Rows per lower-cased type (untrimmed), labelled with the smallest
    spelling; every group, largest first."""
    return (transactions.groupBy(F.lower("TRANSACTION_TYPE").alias("_key"))
            .agg(F.min("TRANSACTION_TYPE").alias("TRANSACTION_TYPE"),
                 F.count("*").alias("transaction_count"))
            .select("TRANSACTION_TYPE", "transaction_count")
            .orderBy(F.col("transaction_count").desc(), F.col("TRANSACTION_TYPE").asc_nulls_last()))


def top_states_by_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The k states (grouped ignoring case) with the most customer rows."""
    order = [F.col("customer_count").desc(), F.col("CUST_STATE").asc_nulls_last()]
    top = (customers.groupBy(F.lower("CUST_STATE").alias("_key"))
           .agg(F.min("CUST_STATE").alias("CUST_STATE"), F.count("*").alias("customer_count"))
           .orderBy(*order).limit(k))
    return _numbered(top, order).select("CUST_STATE", "customer_count", "rank")


def top_customers_by_spend(transactions: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest exact total, joining on SSN.

    Transactions are first summed per SSN (partial aggregation absorbs a hot
    customer), then joined to the customer rows. A customer row stored twice
    doubles that SSN's total, as joining the rows directly would.
    """
    per_ssn = (transactions.where(F.col("CUST_SSN").isNotNull())
               .groupBy(F.col("CUST_SSN").alias("SSN"))
               .agg(exact_sum("TRANSACTION_VALUE").alias("_sum"), F.count("*").alias("_n")))
    named = customers.where(F.col("SSN").isNotNull()).select(
        "SSN", "FIRST_NAME", "LAST_NAME",
        F.lower("FIRST_NAME").alias("_f"), F.lower("LAST_NAME").alias("_l"))
    groups = (named.join(per_ssn, "SSN")
              .groupBy("SSN", "_f", "_l")
              .agg(F.min("FIRST_NAME").alias("_first"), F.min("LAST_NAME").alias("_last"),
                   F.sum("_sum").alias("_total"))
              .select("SSN", F.concat("_first", F.lit(" "), "_last").alias("customer_name"),
                      cents("_total").alias("total_value")))
    order = [F.col("total_value").desc_nulls_last(), F.col("SSN").asc()]
    return _numbered(groups.orderBy(*order).limit(k), order).select(
        "SSN", "customer_name", "total_value", "rank")


def top_months_by_volume(transactions: DataFrame, k: int = 3) -> DataFrame:
    """The k calendar months (years pooled) with the most rows, named in English."""
    order = [F.col("transaction_count").desc(), F.col("MONTH").asc_nulls_last()]
    top = (transactions.groupBy("MONTH").agg(F.count("*").alias("transaction_count"))
           .orderBy(*order).limit(k))
    return _numbered(top, order).select("MONTH", month_name("MONTH").alias("month_name"),
                                        "transaction_count", "rank")


def top_branch_locations(transactions: DataFrame, branches: DataFrame, type_name: str = "Healthcare",
                         k: int = 3) -> DataFrame:
    """The k branch city-and-state locations with the largest exact total of one
    transaction type. Transactions are summed per branch code first, so the
    join sees one row per code however busy a branch is."""
    per_code = (transactions.where(F.lower("TRANSACTION_TYPE") == F.lower(F.lit(type_name)))
                .groupBy("BRANCH_CODE").agg(exact_sum("TRANSACTION_VALUE").alias("_sum")))
    joined = per_code.join(branches.select("BRANCH_CODE", "BRANCH_CITY", "BRANCH_STATE"), "BRANCH_CODE")
    groups = (joined.groupBy(F.lower("BRANCH_CITY").alias("_c"), F.lower("BRANCH_STATE").alias("_s"))
              .agg(F.min("BRANCH_CITY").alias("_city"), F.min("BRANCH_STATE").alias("_state"),
                   F.sum("_sum").alias("_total"))
              .select(F.concat("_city", F.lit(", "), "_state").alias("location"),
                      cents("_total").alias("total_value")))
    order = [F.col("total_value").desc_nulls_last(), F.col("location").asc_nulls_last()]
    return _numbered(groups.orderBy(*order).limit(k), order).select("location", "total_value", "rank")


def segment_rate(loans: DataFrame, segment, outcome: str) -> DataFrame:
    """One row: the segment's rows, those with ``Application_Status`` equal to
    ``outcome``, and the unrounded percentage (0.0 for an empty segment). A
    NULL status stays in the denominator."""
    seg = F.coalesce(segment, F.lit(False))
    hit = seg & F.coalesce(F.col("Application_Status") == outcome, F.lit(False))
    return (loans.agg(F.count_if(seg).alias("segment_count"), F.count_if(hit).alias("outcome_count"))
            .select("segment_count", "outcome_count",
                    F.coalesce(F.try_divide(F.col("outcome_count") * F.lit(100.0),
                                            F.col("segment_count")).cast("double"),
                               F.lit(0.0)).alias("rate")))


def self_employed() -> Column:
    """Applicants whose ``Self_Employed`` is exactly ``Yes`` (case-sensitive)."""
    return F.col("Self_Employed") == "Yes"


def married_male() -> Column:
    """Applicants exactly ``Married = 'Yes'`` and ``Gender = 'Male'``."""
    return (F.col("Married") == "Yes") & (F.col("Gender") == "Male")


def self_employed_approval_rate(loans: DataFrame) -> DataFrame:
    """Percentage of ``Self_Employed = 'Yes'`` rows with status ``Y``."""
    return segment_rate(loans, self_employed(), "Y")


def married_male_rejection_rate(loans: DataFrame) -> DataFrame:
    """Percentage of married male rows with status ``N``."""
    return segment_rate(loans, married_male(), "N")


def loan_outcome_shares(loans: DataFrame) -> DataFrame:
    """Approved and rejected shares of both segments, from one pass over the
    loans: ``p`` and ``100 - p``, so the complement includes NULL statuses."""
    se = F.coalesce(self_employed(), F.lit(False))
    mm = F.coalesce(married_male(), F.lit(False))
    status = F.col("Application_Status")
    agg = loans.agg(
        F.count_if(se).alias("se_n"), F.count_if(se & (status == "Y")).alias("se_hit"),
        F.count_if(mm).alias("mm_n"), F.count_if(mm & (status == "N")).alias("mm_hit"))

    def pct(hit, n):
        return F.coalesce(F.try_divide(F.col(hit) * F.lit(100.0), F.col(n)).cast("double"), F.lit(0.0))

    wide = agg.select(pct("se_hit", "se_n").alias("se"), pct("mm_hit", "mm_n").alias("mm"))
    rows = F.array(
        F.struct(F.lit("self_employed").alias("segment"), F.lit("Approved").alias("outcome"),
                 F.col("se").alias("share")),
        F.struct(F.lit("self_employed").alias("segment"), F.lit("Rejected").alias("outcome"),
                 (F.lit(100.0) - F.col("se")).alias("share")),
        F.struct(F.lit("married_male").alias("segment"), F.lit("Rejected").alias("outcome"),
                 F.col("mm").alias("share")),
        F.struct(F.lit("married_male").alias("segment"), F.lit("Approved").alias("outcome"),
                 (F.lit(100.0) - F.col("mm")).alias("share")),
    )
    return wide.select(F.inline(rows)).select("segment", "outcome", F.col("share").cast("double"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating each report directly over the stored tables.


TRANSACTION_COUNTS_BY_TYPE_SQL = """
SELECT min(TRANSACTION_TYPE) AS TRANSACTION_TYPE, count(*) AS transaction_count
FROM card_transactions GROUP BY lower(TRANSACTION_TYPE)
"""

TOP_STATES_BY_CUSTOMERS_SQL = """
SELECT CUST_STATE, customer_count, CAST(row_number() OVER (ORDER BY customer_count DESC, CUST_STATE ASC NULLS LAST) AS INT) AS rank
FROM (SELECT min(CUST_STATE) AS CUST_STATE, count(*) AS customer_count FROM card_customers GROUP BY lower(CUST_STATE))
QUALIFY rank <= 10
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {_q.CLEAN_CUSTOMERS},
g AS (
  SELECT c.SSN, min(c.FIRST_NAME) || ' ' || min(c.LAST_NAME) AS customer_name,
         {_q.money('t.TRANSACTION_VALUE')} AS total_value
  FROM card_transactions t JOIN clean_customers c ON t.CUST_SSN = c.SSN
  GROUP BY c.SSN, lower(c.FIRST_NAME), lower(c.LAST_NAME))
SELECT SSN, customer_name, total_value,
       CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, SSN) AS INT) AS rank
FROM g QUALIFY rank <= 10
"""

TOP_MONTHS_BY_VOLUME_SQL = """
SELECT MONTH,
       CASE WHEN MONTH BETWEEN 1 AND 12 THEN ['January','February','March','April','May','June','July',
            'August','September','October','November','December'][MONTH] END AS month_name,
       transaction_count,
       CAST(row_number() OVER (ORDER BY transaction_count DESC, MONTH ASC NULLS LAST) AS INT) AS rank
FROM (SELECT MONTH, count(*) AS transaction_count FROM card_transactions GROUP BY MONTH)
QUALIFY rank <= 3
"""

TOP_BRANCH_LOCATIONS_SQL = f"""
WITH {_q.CLEAN_BRANCHES},
g AS (
  SELECT min(b.BRANCH_CITY) || ', ' || min(b.BRANCH_STATE) AS location,
         {_q.money('t.TRANSACTION_VALUE')} AS total_value
  FROM card_transactions t JOIN clean_branches b ON t.BRANCH_CODE = b.BRANCH_CODE
  WHERE lower(t.TRANSACTION_TYPE) = 'healthcare'
  GROUP BY lower(b.BRANCH_CITY), lower(b.BRANCH_STATE))
SELECT location, total_value,
       CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, location) AS INT) AS rank
FROM g QUALIFY rank <= 3
"""

SELF_EMPLOYED_APPROVAL_RATE_SQL = """
SELECT count(*) FILTER (WHERE Self_Employed = 'Yes') AS segment_count,
       count(*) FILTER (WHERE Self_Employed = 'Yes' AND Application_Status = 'Y') AS outcome_count,
       coalesce(100.0 * outcome_count / nullif(segment_count, 0), 0.0)::DOUBLE AS rate
FROM loan_applications
"""

MARRIED_MALE_REJECTION_RATE_SQL = """
SELECT count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male') AS segment_count,
       count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male' AND Application_Status = 'N') AS outcome_count,
       coalesce(100.0 * outcome_count / nullif(segment_count, 0), 0.0)::DOUBLE AS rate
FROM loan_applications
"""

LOAN_OUTCOME_SHARES_SQL = f"""
WITH se AS ({SELF_EMPLOYED_APPROVAL_RATE_SQL}), mm AS ({MARRIED_MALE_REJECTION_RATE_SQL})
SELECT 'self_employed' AS segment, 'Approved' AS outcome, rate AS share FROM se
UNION ALL SELECT 'self_employed', 'Rejected', 100.0 - rate FROM se
UNION ALL SELECT 'married_male', 'Rejected', rate FROM mm
UNION ALL SELECT 'married_male', 'Approved', 100.0 - rate FROM mm
"""
