"""Erasure of people from every stored table, with all transaction totals kept.

A request names a person by names, ZIP and card suffix. Only one that fits exactly one
social security number erases anybody; the others go back to whoever handles requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.lookups import _ACCEPTED_IDENTITY, _MATCHING_ROWS, match_customers
from cardwise.operators.validation import validate_identity_requests
from cardwise.schemas import CLEAN_TRANSACTION


def identified_people(requests: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """For each accepted request: ``request_id``, the number of ``people`` it fits, and the
    ``SSN`` if that is one."""
    accepted = validate_identity_requests(requests).where("accepted").select("request_id", "first_name", "last_name", "zip", "last4")
    found = (match_customers(accepted, customers, transactions).groupBy("request_id")
             .agg(F.count_distinct("SSN").alias("people"), F.min("SSN").alias("SSN")))
    return accepted.select("request_id").join(found, "request_id", "left").select(
        "request_id", F.coalesce("people", F.lit(0)).alias("people"), F.when(F.col("people") == 1, F.col("SSN")).alias("SSN"))


def erased_people(identified: DataFrame) -> DataFrame:
    """The distinct SSNs to erase."""
    return identified.where("SSN is not null").select("SSN").distinct()


def erased_cards(customers: DataFrame, people: DataFrame) -> DataFrame:
    """Cards stored with erased SSNs only. A card shared with someone who stays is not erased."""
    return (customers.select("CREDIT_CARD_NO", "SSN").join(people.withColumn("_gone", F.lit(True)), "SSN", "left")
            .groupBy("CREDIT_CARD_NO").agg(F.min(F.coalesce("_gone", F.lit(False))).alias("_gone"))
            .where("_gone and CREDIT_CARD_NO is not null").select("CREDIT_CARD_NO"))


def without_people(transactions: DataFrame, people: DataFrame, cards: DataFrame) -> DataFrame:
    """All cleaned transactions, with erased cards and SSNs set to NULL, each on its own."""
    return (transactions
            .join(cards.select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"), F.lit(True).alias("_card")), "CUST_CC_NO", "left")
            .join(people.select(F.col("SSN").alias("CUST_SSN"), F.lit(True).alias("_person")), "CUST_SSN", "left")
            .withColumns({"CUST_CC_NO": F.when(F.col("_card").isNull(), F.col("CUST_CC_NO")),
                          "CUST_SSN": F.when(F.col("_person").isNull(), F.col("CUST_SSN"))})
            .select(*CLEAN_TRANSACTION.fieldNames()))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

ERASE_CUSTOMERS_SQL = (_MATCHING_ROWS.replace("__REQUESTS__", _ACCEPTED_IDENTITY) + """,
people AS (SELECT DISTINCT who FROM (SELECT min(SSN) AS who FROM m GROUP BY request_id HAVING count(DISTINCT SSN) = 1)),
cards AS (SELECT CREDIT_CARD_NO FROM card_customers GROUP BY ALL HAVING bool_and(SSN IN (SELECT who FROM people)))
SELECT * REPLACE (CASE WHEN CUST_CC_NO NOT IN (SELECT CREDIT_CARD_NO FROM cards) THEN CUST_CC_NO END AS CUST_CC_NO,
                  CASE WHEN CUST_SSN NOT IN (SELECT who FROM people) THEN CUST_SSN END AS CUST_SSN)
FROM clean_transactions""")
