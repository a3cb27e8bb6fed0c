"""Card statements that bill every transaction once, however late it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions import sql_fragments as _q
from cardwise.functions.calendar import valid_date
from cardwise.functions.money import money_total
from cardwise.operators.loading import distinct_transactions


def statement_openings(transactions: DataFrame) -> DataFrame:
    """For each card, ``_openings``: its months in order of the first transaction dated in
    each, as structs of that transaction's id and the month.

    A card's open statement is the latest month whose first transaction has arrived, so
    these few entries replace a running maximum over all its transactions. Repeated
    deliveries don't matter to a minimum, and each task reduces a busy card by itself.
    """
    months = (transactions.select("CUST_CC_NO", "TRANSACTION_ID", F.trunc(valid_date(), "month").alias("month"))
              .where("month is not null").groupBy("CUST_CC_NO", "month").agg(F.min("TRANSACTION_ID").alias("first_id")))
    return months.groupBy("CUST_CC_NO").agg(F.sort_array(F.collect_list(F.struct("first_id", "month"))).alias("_openings"))


def card_statements(transactions: DataFrame) -> DataFrame:
    """Every cleaned transaction once, with the statement that bills it.

    A statement closes for good when a transaction of a later month arrives; what arrives
    for a closed month is ``late`` and goes on the card's open statement. Undated
    transactions before the first dated one wait for its statement; a card without any
    date has a NULL ``statement_month``.
    """
    arrived = F.filter("_openings", lambda o: o["first_id"] <= F.col("TRANSACTION_ID"))
    month = F.coalesce(F.array_max(F.transform(arrived, lambda o: o["month"])), F.get("_openings", F.lit(0))["month"])
    billed = (distinct_transactions(transactions).join(statement_openings(transactions), "CUST_CC_NO", "left")
              .select("CUST_CC_NO", month.alias("statement_month"), "TRANSACTION_ID", "TIMEID", "TRANSACTION_TYPE",
                      "TRANSACTION_VALUE", "BRANCH_CODE", valid_date().alias("_date"))
              .withColumn("late", F.coalesce(F.col("_date") < F.col("statement_month"), F.lit(False))).drop("_date"))
    totals = (billed.groupBy("CUST_CC_NO", "statement_month").agg(money_total("TRANSACTION_VALUE").alias("statement_total"))
              .withColumnsRenamed({"CUST_CC_NO": "_card", "statement_month": "_month"}))
    same = F.col("CUST_CC_NO").eqNullSafe(F.col("_card")) & F.col("statement_month").eqNullSafe(F.col("_month"))
    return billed.join(totals, same, "left").drop("_card", "_month")


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

CARD_STATEMENTS_SQL = f"""
WITH {_q.CLEAN_TRANSACTIONS}, {_q.DISTINCT_TRANSACTIONS},
dated AS (SELECT *, date_trunc('month', try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE))::DATE AS dated_in
          FROM distinct_transactions),
running AS (SELECT *, max(dated_in) OVER (PARTITION BY CUST_CC_NO ORDER BY TRANSACTION_ID) AS latest,
                   arg_min(dated_in, TRANSACTION_ID) FILTER (WHERE dated_in IS NOT NULL) OVER (PARTITION BY CUST_CC_NO) AS first_month
            FROM dated),
billed AS (SELECT *, coalesce(latest, first_month) AS statement_month FROM running)
SELECT CUST_CC_NO, statement_month, TRANSACTION_ID, TIMEID, TRANSACTION_TYPE, TRANSACTION_VALUE, BRANCH_CODE,
       coalesce(dated_in < statement_month, false) AS late,
       CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(28,6))) OVER (PARTITION BY CUST_CC_NO, statement_month), 2) AS DOUBLE)
           AS statement_total
FROM billed
"""
