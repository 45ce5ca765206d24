"""Which active cards will soon go unused.

The past supplies its own answers: on each of several earlier days, what a card had done until
then is known, and so is whether it was used in the days after. A logistic regression learns
from these and scores every card as of the day asked for. All days are summarised in one pass
over the transactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import timeid_date

HORIZON_DAYS = 30
TRAINING_DAYS = 6
FEATURES = ["CHANCE_OF_NONE", "LOG_RECENCY", "LOG_30", "LOG_90", "LOG_365", "LOG_TENURE"]


def card_activity(transactions: DataFrame, as_of: str) -> DataFrame:
    """Per card and reference day (AS_OF: ``as_of``, and days one horizon apart before it), the card's
    use up to that day, and LAPSED: 1.0 if it wasn't used in the horizon after. LAPSED says nothing
    for ``as_of`` itself, since later transactions aren't read."""
    last = dt.datetime.strptime(as_of, "%Y%m%d").date()
    days = F.array(*[F.lit(last - dt.timedelta(days=HORIZON_DAYS * k)) for k in range(TRAINING_DAYS + 1)])
    age = F.date_diff("AS_OF", "USED")
    uses = (transactions.select("CREDIT_CARD_NO", timeid_date(F.col("TIMEID")).alias("USED"))
                        .filter(F.col("USED") <= F.lit(last))
                        .withColumn("AS_OF", F.explode(days)).withColumn("AGE", age)
                        .filter(F.col("AGE") >= -HORIZON_DAYS))
    past = F.col("AGE") >= 0
    seen = uses.groupBy("CREDIT_CARD_NO", "AS_OF").agg(
        F.min(F.when(past, F.col("AGE"))).alias("RECENCY"), F.max(F.when(past, F.col("AGE"))).alias("TENURE"),
        *[F.count_if(past & (F.col("AGE") < n)).alias(f"USES_{n}") for n in (30, 90, 365)],
        (F.count_if(~past) == 0).cast("double").alias("LAPSED")).filter("RECENCY IS NOT NULL")
    expected = (F.col("USES_365") + 0.5) * HORIZON_DAYS / F.least(F.col("TENURE") + HORIZON_DAYS, F.lit(365))
    return seen.select("CREDIT_CARD_NO", "AS_OF", "LAPSED", F.exp(-expected).alias("CHANCE_OF_NONE"),
                       F.log1p("RECENCY").alias("LOG_RECENCY"), F.log1p("TENURE").alias("LOG_TENURE"),
                       *[F.log1p(f"USES_{n}").alias(f"LOG_{n}") for n in (30, 90, 365)])


def train(activity: DataFrame, as_of: str) -> PipelineModel | None:
    """The fitted model, or None if no card was used before the last horizon."""
    past = activity.filter(F.col("AS_OF") < F.to_date(F.lit(as_of), "yyyyMMdd"))
    if past.isEmpty():
        return None
    regression = LogisticRegression(featuresCol="FEATURES", labelCol="LAPSED", regParam=1e-4, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="FEATURES"), regression]).fit(past)


def score(model: PipelineModel | None, activity: DataFrame, as_of: str) -> DataFrame:
    """(CREDIT_CARD_NO, LAPSE_PROBABILITY) of every card used by ``as_of``; without a model, the chance
    of no use at the card's average rate."""
    now = activity.filter(F.col("AS_OF") == F.to_date(F.lit(as_of), "yyyyMMdd"))
    if model is None:
        return now.select("CREDIT_CARD_NO", F.col("CHANCE_OF_NONE").alias("LAPSE_PROBABILITY"))
    learned = model.stages[-1]
    log_odds = F.lit(float(learned.intercept))
    for name, weight in zip(FEATURES, learned.coefficients.toArray().tolist()):
        log_odds = log_odds + F.col(name) * weight
    return now.select("CREDIT_CARD_NO", (1 / (1 + F.exp(-log_odds))).alias("LAPSE_PROBABILITY"))
