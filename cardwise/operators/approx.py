"""Approximate answers with stated error: distinct counts, quantiles, heavy
hitters and a repeatable stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.loading import distinct_transactions
from cardwise.operators.spend import type_key
from cardwise.session import cut_lineage


def approx_distinct_cards_by_branch(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per branch code. With
    ``rsd = 0.01`` the relative standard error is 1%, so a 5% error is a
    five-sigma event. No de-duplication is needed: repeats cannot change a
    distinct count."""
    return (transactions.groupBy("BRANCH_CODE")
            .agg(F.approx_count_distinct("CUST_CC_NO", rsd).alias("_e"))
            .select("BRANCH_CODE", F.greatest(F.col("_e"), F.lit(1)).cast("bigint").alias("est_cards")))


def approx_value_quantiles_by_type(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile value per unified type from Spark's
    quantile sketch; its rank error is at most ``1 / accuracy`` of the group
    (0.01% by default). Each answer is a value present in the group."""
    txn = distinct_transactions(transactions).where(F.col("TRANSACTION_VALUE").isNotNull())
    q = F.percentile_approx("TRANSACTION_VALUE", [0.5, 0.9, 0.99], accuracy)
    return (txn.groupBy(type_key().alias("type"))
            .agg(F.count("*").alias("value_count"), q.alias("_q"))
            .select("type", "value_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def _hash_unit(seed: int, col: str):
    """A repeatable uniform number in [0, 1) per value of ``col``."""
    return (F.xxhash64(F.lit(seed), F.col(col)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / float(1 << 53))


def approx_heavy_cards(transactions: DataFrame, support: float = 0.001) -> DataFrame:
    """Cards with at least ``support`` of all transactions, with their transaction count.

    Each id counts once, however often it was delivered, both for a card and for the
    total. The counts, one row per card, are kept in the shared checkpoint folder, and
    the total is their sum.
    """
    counts = cut_lineage(distinct_transactions(transactions.select("TRANSACTION_ID", "CUST_CC_NO"))
                         .groupBy("CUST_CC_NO").agg(F.count("*").alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= support * total)


def stratified_transaction_sample(transactions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of each unified type.

    Every row is kept when a hash of (seed, TRANSACTION_ID) falls below the
    fraction, so each type's sample size is binomial around ``fraction * n``
    and the same seed always picks the same rows. Copies of an id hash alike,
    so de-duplication runs on the sample only.
    """
    return distinct_transactions(transactions.where(_hash_unit(seed, "TRANSACTION_ID") < fraction))
