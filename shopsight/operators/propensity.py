"""Purchase propensity: from a user's first eight days, will they buy in the next four weeks?

Features come only from session rows dated on days 0 to 7 after the user's first
visit; the label is a purchase on days 8 to 35.  Users need 36 days of observable
future to be eligible.  The newest 14 days of eligible first visits are held out:
the model (Spark ML logistic regression, trained distributedly) learns from the
older users only and scores the held-out ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER = "user_pseudo_id"
FEATURE_DAYS = 7
LABEL_FROM, LABEL_TO = 8, 35
HOLDOUT_DAYS = 14

FEATURES = (
    "f_rows",
    "f_sessions",
    "f_active_days",
    "f_events",
    "f_views",
    "f_carts",
    "f_checkouts",
    "f_purchases",
    "f_revenue",
    "f_last_active_day",
)


def user_examples(sessions: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """Per eligible user: first visit, the features, the label and the data's last date."""
    last = sessions.agg(F.max("event_date").alias("m")).first()["m"]
    if last is None:
        return sessions.sparkSession.createDataFrame([], "user_pseudo_id string"), None
    rows = sessions.where(F.col(USER).isNotNull())
    first = rows.groupBy(USER).agg(F.min("event_date").alias("first_visit"))
    eligible = first.where(F.col("first_visit") <= F.lit(last - dt.timedelta(days=LABEL_TO + 1)))
    dated = rows.join(eligible, USER).withColumn("_age", F.datediff("event_date", "first_visit"))
    early = F.col("_age") <= FEATURE_DAYS
    in_label = F.col("_age").between(LABEL_FROM, LABEL_TO)
    examples = dated.groupBy(USER, "first_visit").agg(
        F.count(F.when(early, F.lit(1))).alias("f_rows"),
        F.count_distinct(F.when(early, F.col("unique_session_id"))).alias("f_sessions"),
        F.count_distinct(F.when(early, F.col("event_date"))).alias("f_active_days"),
        F.sum(F.when(early, F.col("total_events_in_session")).otherwise(0)).alias("f_events"),
        F.sum(F.when(early, F.col("view_item")).otherwise(0)).alias("f_views"),
        F.sum(F.when(early, F.col("add_to_cart")).otherwise(0)).alias("f_carts"),
        F.sum(F.when(early, F.col("begin_checkout")).otherwise(0)).alias("f_checkouts"),
        F.sum(F.when(early, F.col("purchase")).otherwise(0)).alias("f_purchases"),
        F.sum(F.when(early, F.col("revenue")).otherwise(0.0)).alias("f_revenue"),
        F.max(F.when(early, F.col("_age"))).alias("f_last_active_day"),
        F.max(F.when(in_label & (F.col("purchase") == 1), F.lit(1)).otherwise(F.lit(0))).cast("long").alias("label"),
    )
    logged = examples.select(
        USER,
        "first_visit",
        "label",
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES],
    )
    return logged, last


def split_holdout(examples: DataFrame) -> tuple[DataFrame, DataFrame, dt.date | None]:
    """Training users and held-out users (the newest 14 days of eligible first visits)."""
    newest = examples.agg(F.max("first_visit").alias("m")).first()["m"]
    if newest is None:
        return examples, examples, None
    cutoff = newest - dt.timedelta(days=HOLDOUT_DAYS)
    return examples.where(F.col("first_visit") <= F.lit(cutoff)), examples.where(F.col("first_visit") > F.lit(cutoff)), cutoff


def fit(train: DataFrame, kind: str = "logistic") -> PipelineModel:
    """A classifier over the feature columns: standardised logistic regression or boosted trees."""
    if kind == "trees":
        model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=3, seed=7)
    else:
        model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            model,
        ]
    )
    return pipeline.fit(train.withColumn("label", F.col("label").cast("double")))


def score(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Held-out users with their label and purchase probability."""
    scored = model.transform(users.withColumn("label", F.col("label").cast("double")))
    return scored.select(
        USER,
        F.col("label").cast("long").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )
