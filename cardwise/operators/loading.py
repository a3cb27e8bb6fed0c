"""Cleaning of raw branch, customer and transaction records as they are loaded.

Each function is a projection: no shuffle, one output row per input row,
repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions import cleaning
from cardwise.functions import sql_fragments as _q
from cardwise.schemas import CLEAN_TRANSACTION


def clean_branches(raw: DataFrame) -> DataFrame:
    """Format branch phones by slicing and repair missing or 4-character ZIPs."""
    return raw.withColumns({
        "BRANCH_ZIP": cleaning.normalize_branch_zip("BRANCH_ZIP"),
        "BRANCH_PHONE": cleaning.slice_phone("BRANCH_PHONE"),
    })


def clean_customers(raw: DataFrame) -> DataFrame:
    """Re-case names, normalise phones and add ``FULL_STREET_ADDRESS`` last."""
    return raw.withColumns({
        "FIRST_NAME": cleaning.title_case("FIRST_NAME"),
        "MIDDLE_NAME": F.lower("MIDDLE_NAME"),
        "LAST_NAME": cleaning.title_case("LAST_NAME"),
        "CUST_PHONE": cleaning.customer_phone("CUST_PHONE"),
        "FULL_STREET_ADDRESS": cleaning.street_address("APT_NO", "STREET_NAME"),
    })


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Rename the card column to ``CUST_CC_NO`` and rebuild ``TIMEID``."""
    out = (raw.withColumnRenamed("CREDIT_CARD_NO", "CUST_CC_NO")
           .withColumn("TIMEID", cleaning.time_id("YEAR", "MONTH", "DAY")))
    return out.select(*CLEAN_TRANSACTION.fieldNames())


#: The most transactions that one task should sort or hold.
TASK_ROWS = 1 << 20


def tasks_needed(txn: DataFrame) -> int | None:
    """The number of partitions that keeps tasks over ``txn`` at ``TASK_ROWS``, or None where
    the session's shuffles have enough."""
    if txn.isStreaming:
        return None
    needed = txn.count() // TASK_ROWS + 1
    return needed if needed > int(txn.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def distinct_transactions(txn: DataFrame) -> DataFrame:
    """One row per ``TRANSACTION_ID``. Repeated deliveries are identical copies,
    so keeping any one is exact. The shuffle is on the id, which spreads evenly
    however skewed cards or branches are; a large table is dealt to more tasks, so
    that none has to sort more rows than fit in its memory."""
    return dealt(txn, tasks_needed(txn), "TRANSACTION_ID").dropDuplicates(["TRANSACTION_ID"])


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` by ``keys`` in ``tasks`` partitions, or as they are without a number."""
    return rows.repartition(tasks, *keys) if tasks else rows


def join_evenly(txn: DataFrame, keyed: DataFrame, key: str, source: DataFrame, how: str = "left") -> DataFrame:
    """Join transactions of the table ``source`` to the rows ``keyed`` by ``key``, in tasks
    that each get a bounded share of a large table.

    One card can own a tenth of all transactions, and those without a value share a NULL.
    Such a key's transactions are dealt to several tasks by their id, and the few rows that
    they join to are copied for each."""
    tasks = tasks_needed(source)
    if not tasks:
        return txn.join(keyed, key, how)
    often = F.broadcast(source.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > TASK_ROWS)
                        .select(key, (F.col("_n") / TASK_ROWS + 1).cast("int").alias("_copies")))
    copies = F.when(F.col(key).isNull(), tasks).otherwise(F.coalesce("_copies", F.lit(1)))
    spread = txn.join(often, key, "left").withColumn("_part", F.pmod(F.xxhash64("TRANSACTION_ID"), copies).cast("int"))
    copied = (keyed.where(F.col(key).isNotNull()).join(often, key, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), copies - 1))))
    return (dealt(spread.drop("_copies"), tasks, key, "_part").join(copied.drop("_copies"), [key, "_part"], how)
            .drop("_part"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the three loads.

LOAD_BRANCHES_SQL = f"WITH {_q.CLEAN_BRANCHES} SELECT * FROM clean_branches"
LOAD_CUSTOMERS_SQL = f"WITH {_q.CLEAN_CUSTOMERS} SELECT * FROM clean_customers"
LOAD_TRANSACTIONS_SQL = f"WITH {_q.CLEAN_TRANSACTIONS} SELECT * FROM clean_transactions"
