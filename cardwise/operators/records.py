"""Current records: the newest row per card, branch or person, and tables joined to them.

The newest row is the maximum of a struct that starts with the update time, so it is a
partial aggregate: a key with many rows is reduced in each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions import rules
from cardwise.functions import sql_fragments as _q
from cardwise.functions.calendar import valid_date
from cardwise.functions.money import money_total
from cardwise.operators.loading import distinct_transactions, join_evenly
from cardwise.operators.spend import type_key
from cardwise.schemas import CLEAN_CUSTOMER


def newest(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """For each ``key``, ``columns`` of the row with the greatest LAST_UPDATED, NULL counting
    as oldest. Ties go to the row whose columns, compared in order with NULL lowest, are greater."""
    return (rows.groupBy(key).agg(F.max(F.struct("LAST_UPDATED", *columns)).alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in columns]))


def consolidate_customers(customers: DataFrame) -> DataFrame:
    """One master record per SSN from cleaned customer rows: its newest row as a whole, all
    its ``cards`` in order, and the number of rows behind it."""
    columns = CLEAN_CUSTOMER.fieldNames()
    order = ["LAST_UPDATED", "CREDIT_CARD_NO", *(c for c in columns if c not in ("LAST_UPDATED", "CREDIT_CARD_NO", "SSN"))]
    return (customers.groupBy("SSN")
            .agg(F.max(F.struct(*order)).alias("_row"), F.sort_array(F.collect_set("CREDIT_CARD_NO")).alias("cards"),
                 F.count("*").alias("record_count"))
            .select(*[F.col("SSN") if c == "SSN" else F.col("_row")[c].alias(c) for c in columns], "cards", "record_count"))


def transaction_mart(transactions: DataFrame, customers: DataFrame, branches: DataFrame, partitions: int) -> DataFrame:
    """Every transaction once, with its cardholder's and branch's current record.

    ``customers`` and ``branches`` are the raw rows. Cards and branches are unique before
    the joins, which therefore neither lose nor multiply transactions. The result comes in
    ``partitions`` partitions by TRANSACTION_ID, where repeated deliveries meet, ready to
    be stored in as many buckets. There are few branches, so their records go to every task.
    """
    holders = newest(customers, "CREDIT_CARD_NO", "SSN", "CUST_ZIP", "CUST_STATE").select(
        F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"), F.col("SSN").alias("holder_ssn"), F.col("CUST_ZIP").alias("home_zip"),
        F.upper(rules.strip("CUST_STATE")).alias("home_state"))
    places = newest(branches, "BRANCH_CODE", "BRANCH_CITY", "BRANCH_STATE").select(
        "BRANCH_CODE", F.col("BRANCH_CITY").alias("branch_city"), F.upper(rules.strip("BRANCH_STATE")).alias("branch_state"))
    placed = (transactions.select("TRANSACTION_ID", valid_date().alias("txn_date"), type_key().alias("type"),
                                  "TRANSACTION_VALUE", "CUST_CC_NO", "BRANCH_CODE")
              .join(F.broadcast(places), "BRANCH_CODE", "left"))
    return (join_evenly(placed, holders, "CUST_CC_NO", transactions)
            .repartition(partitions, "TRANSACTION_ID").dropDuplicates(["TRANSACTION_ID"])
            .select("TRANSACTION_ID", "txn_date", "type", "TRANSACTION_VALUE", "CUST_CC_NO", "holder_ssn", "home_zip",
                    "home_state", "BRANCH_CODE", "branch_city", "branch_state"))


def multi_state_card_days(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Days on which one card was used at branches in two or more states, with the states,
    the number of transactions that have a state, and their exact total."""
    places = (newest(branches, "BRANCH_CODE", "BRANCH_STATE").where("BRANCH_STATE is not null")
              .select("BRANCH_CODE", F.upper(rules.strip("BRANCH_STATE")).alias("state")))
    dated = (distinct_transactions(transactions)
             .select("CUST_CC_NO", valid_date().alias("txn_date"), "BRANCH_CODE", "TRANSACTION_VALUE")
             .where("txn_date is not null and BRANCH_CODE is not null"))
    return (dated.join(places, "BRANCH_CODE").groupBy("CUST_CC_NO", "txn_date")
            .agg(F.sort_array(F.collect_set("state")).alias("states"), F.count("*").alias("transaction_count"),
                 money_total("TRANSACTION_VALUE").alias("total_value"))
            .where(F.size("states") >= 2))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _first(key: str, table: str, *columns: str) -> str:
    """The newest row per key, found by sorting."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("LAST_UPDATED", *columns))
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


_DATE = "try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE)"

CONSOLIDATE_CUSTOMERS_SQL = f"""
WITH {_q.CLEAN_CUSTOMERS}
SELECT m.*, c.cards, c.record_count
FROM {_first("SSN", "clean_customers", "CREDIT_CARD_NO", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "APT_NO", "STREET_NAME",
             "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "FULL_STREET_ADDRESS")} m
JOIN (SELECT SSN, list_sort(list(DISTINCT CREDIT_CARD_NO)) AS cards, count(*) AS record_count
      FROM clean_customers GROUP BY SSN) c USING (SSN)
"""

TRANSACTION_MART_SQL = f"""
WITH {_q.CLEAN_TRANSACTIONS}, {_q.DISTINCT_TRANSACTIONS}
SELECT t.TRANSACTION_ID, {_DATE} AS txn_date, {_q.TYPE_KEY} AS type, t.TRANSACTION_VALUE, t.CUST_CC_NO,
       c.SSN AS holder_ssn, c.CUST_ZIP AS home_zip, upper({_q.strip('c.CUST_STATE')}) AS home_state,
       t.BRANCH_CODE, b.BRANCH_CITY AS branch_city, upper({_q.strip('b.BRANCH_STATE')}) AS branch_state
FROM distinct_transactions t
LEFT JOIN {_first("CREDIT_CARD_NO", "card_customers", "SSN", "CUST_ZIP", "CUST_STATE")} c ON c.CREDIT_CARD_NO = t.CUST_CC_NO
LEFT JOIN {_first("BRANCH_CODE", "bank_branches", "BRANCH_CITY", "BRANCH_STATE")} b ON b.BRANCH_CODE = t.BRANCH_CODE
"""

MULTI_STATE_CARD_DAYS_SQL = f"""
WITH {_q.CLEAN_TRANSACTIONS}, {_q.DISTINCT_TRANSACTIONS}
SELECT CUST_CC_NO, {_DATE} AS txn_date, list_sort(list(DISTINCT upper({_q.strip('BRANCH_STATE')}))) AS states,
       count(*) AS transaction_count, {_q.money('TRANSACTION_VALUE')} AS total_value
FROM distinct_transactions t JOIN {_first("BRANCH_CODE", "bank_branches", "BRANCH_STATE")} b USING (BRANCH_CODE)
WHERE BRANCH_STATE IS NOT NULL AND {_DATE} IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT upper({_q.strip('BRANCH_STATE')})) >= 2
"""
