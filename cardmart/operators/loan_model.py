"""A loan-approval model: trained on landed applications, applied to feed applications.

Spark ML pipeline: categorical fields are indexed (NULL and unseen values get their own
index) and one-hot encoded; numeric fields get a missing-value indicator and a median
fill; a gradient-boosted tree ensemble gives the approval probability. Training and
scoring run on the executors; the fitted pipeline is saved so it can be reused.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions import utc_date

CATEGORICAL = ["LOAN_PURPOSE", "EMPLOYMENT", "DEPENDENTS", "HOUSING", "APPLICANT_STATE"]
NUMERIC = ["LOAN_AMOUNT", "TERM_MONTHS", "ANNUAL_INCOME", "CREDIT_SCORE", "PRIOR_DEFAULT_NUM",
           "LOAN_TO_INCOME", "APPLIED_MONTH"]


def features(apps: DataFrame) -> DataFrame:
    """Model inputs from application columns (never APPLICATION_ID or CUST_SSN)."""
    out = (apps.withColumn("PRIOR_DEFAULT_NUM", F.col("PRIOR_DEFAULT").cast("double"))
               .withColumn("LOAN_TO_INCOME", F.when(F.col("ANNUAL_INCOME") > 0,
                                                    F.col("LOAN_AMOUNT") / F.col("ANNUAL_INCOME")))
               .withColumn("APPLIED_MONTH", F.month(utc_date(F.col("APPLIED_AT"))).cast("double")))
    for c in NUMERIC:
        out = out.withColumn(c, F.col(c).cast("double")).withColumn(f"{c}_MISSING", F.col(c).isNull().cast("double"))
    return out.withColumn("LABEL", (F.col("APPLICATION_STATUS") == "Approved").cast("double"))


def build_pipeline(seed: int = 7) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_IDX", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_IDX" for c in CATEGORICAL], outputCols=[f"{c}_OHE" for c in CATEGORICAL],
                        handleInvalid="keep")
    imp = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_FILLED" for c in NUMERIC], strategy="median")
    vec = VectorAssembler(inputCols=[f"{c}_OHE" for c in CATEGORICAL] + [f"{c}_FILLED" for c in NUMERIC]
                          + [f"{c}_MISSING" for c in NUMERIC], outputCol="FEATURES")
    gbt = GBTClassifier(featuresCol="FEATURES", labelCol="LABEL", maxIter=40, maxDepth=4, stepSize=0.15,
                        subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[*idx, ohe, imp, vec, gbt])


def train(training_apps: DataFrame, seed: int = 7) -> PipelineModel:
    labelled = features(training_apps.filter(F.col("APPLICATION_STATUS").isin("Approved", "Rejected")))
    return build_pipeline(seed).fit(labelled)


def score(model: PipelineModel, apps: DataFrame) -> DataFrame:
    scored = model.transform(features(apps))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("APPLICATION_ID", p.alias("APPROVAL_PROBABILITY"),
                         F.when(p >= 0.5, "Approved").otherwise("Rejected").alias("PREDICTED_STATUS"))
