"""Which cards are about to fall out of use.

A snapshot describes every card by what was known on one day. Its scores come from a model
that learned on the snapshot one horizon earlier, whose outcome is known by then, so no
score depends on anything later than its own day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.calendar import valid_date
from cardwise.session import cut_lineage

#: Use of the card is counted over these last days and over its whole life.
WINDOWS = (30, 90, 180, 365)
FEATURES = ["log_idle", "log_life", "log_days", *(f"log_days_{w}" for w in WINDOWS), "quiet"]


def card_snapshots(transactions: DataFrame, horizon: int = 90) -> DataFrame:
    """The state of every card on the latest transaction date and one and two horizons
    before it (``age`` 0, 1 and 2), with ``went_unused`` where the outcome is known.

    Only the days on which a card was used count, so a repeated delivery changes nothing,
    and a card with very many transactions is reduced to its days before the shuffle.
    """
    days = (transactions.select("CUST_CC_NO", valid_date().alias("day")).where("day is not null").distinct())
    days = cut_lineage(days)
    ends = (days.agg(F.max("day").alias("last_day"))
            .select(F.explode(F.array(*[F.struct(F.lit(k).alias("age"), F.date_sub("last_day", k * horizon).alias("as_of"))
                                        for k in range(3)])).alias("end")).select("end.*").collect())
    seen = F.col("day") <= F.col("as_of")
    idle = F.datediff("as_of", "last_date")
    dates = F.array(*[F.struct(F.lit(e.age).alias("age"), F.lit(e.as_of).alias("as_of")) for e in ends])
    per_card = (days.withColumn("end", F.explode(dates)).select("CUST_CC_NO", "day", "end.*")
                .groupBy("CUST_CC_NO", "age", "as_of")
                .agg(F.min(F.when(seen, F.col("day"))).alias("first_date"), F.max(F.when(seen, F.col("day"))).alias("last_date"),
                     F.count_if(seen).alias("days"),
                     *[F.count_if(seen & (F.col("day") > F.date_sub("as_of", w))).alias(f"days_{w}") for w in WINDOWS],
                     (F.count_if(~seen & (F.col("day") <= F.date_add("as_of", horizon))) == 0).alias("unused"))
                .where("last_date is not null"))
    life = F.datediff("as_of", "first_date") + 1
    return per_card.select(
        "age", "as_of", "CUST_CC_NO", "last_date", F.when(F.col("age") > 0, F.col("unused")).alias("went_unused"),
        F.log1p(idle).alias("log_idle"), F.log1p(life).alias("log_life"), F.log1p("days").alias("log_days"),
        *[F.log1p(f"days_{w}").alias(f"log_days_{w}") for w in WINDOWS],
        # How likely no use is in the horizon if days of use come at the card's own rate.
        F.exp(-F.col("days") * horizon / (life + horizon)).alias("quiet"))


def card_churn_scores(transactions: DataFrame, horizon: int = 90) -> DataFrame:
    """``as_of, CUST_CC_NO, last_date, score, went_unused`` for the latest transaction date
    and one horizon before. ``score`` is the probability that the card is not used in the
    ``horizon`` days after ``as_of``; without an earlier snapshot to learn from, it assumes
    that days of use go on at the card's own rate."""
    snapshots = cut_lineage(card_snapshots(transactions, horizon))
    scored = []
    for age in (0, 1):
        rows = snapshots.where(F.col("age") == age)
        past = snapshots.where(F.col("age") == age + 1).withColumn("label", F.col("went_unused").cast("double"))
        if past.isEmpty():
            scored.append(rows.withColumn("score", F.col("quiet")))
            continue
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                                 StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                                 LogisticRegression(maxIter=50, regParam=0.001)]).fit(past)
        scored.append(model.transform(rows).withColumn("score", vector_to_array("probability")[1]))
    columns = ["as_of", "CUST_CC_NO", "last_date", "score", "went_unused"]
    return scored[0].select(*columns).unionByName(scored[1].select(*columns))


def churn_ranking_quality(scores: DataFrame) -> float:
    """The area under the ROC curve over the snapshot whose outcome is known."""
    known = scores.where("went_unused is not null").select("score", F.col("went_unused").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(known)
