"""Predicting which ad sessions end in a click.

A session is described by what its impressions say of ad, app, place and
device. These texts are hashed into a fixed number of features for a logistic
regression, so the model's size doesn't grow with the log.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.functions.kpi import measure_conditions
from adspark.operators.kpi import request_day

FEATURES = (
    "advertisersid adcreativeid adplatformproviderid adspacetype adspacetypename appid provincename cityname "
    "client devicetype networkmannername ispname"
).split()


def ad_sessions(log: DataFrame, day: str) -> DataFrame:
    """``(sessionid, scored, clicked, *FEATURES)``: sessions with an impression on ``day`` (scored) or only before it.

    The features are those of an impression on the day, or before it for the
    other sessions, never of a click. Repeated rows of the log change nothing.
    """
    is_kind = measure_conditions("win_flag")
    when, shown = request_day(), is_kind["impressions"]
    told = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in FEATURES])
    sessions = log.groupBy("sessionid").agg(
        F.max(is_kind["clicks"].cast("int")).alias("clicked"),
        F.min(F.when(shown & (when == F.lit(day).cast("date")), told)).alias("now"),
        F.min(F.when(shown & (when < F.lit(day).cast("date")), told)).alias("before"),
    )
    seen = sessions.withColumn("told", F.coalesce("now", "before")).where(F.col("told").isNotNull())
    return seen.select("sessionid", F.col("now").isNotNull().alias("scored"), "clicked", "told.*")


def fit_click_model(sessions: DataFrame, features: int = 1 << 14, regularization: float = 0.02) -> PipelineModel:
    """A model of ``clicked`` over all rows of ``sessions``.

    Two made-up sessions without features, one with a click and one without,
    are added, so that the model also exists for a log without clicks or sessions.
    """
    blank = [F.lit(None).cast("string").alias(c) for c in FEATURES]
    made_up = sessions.sparkSession.range(2).select(F.col("id").cast("int").alias("clicked"), *blank)
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=features)
    model = LogisticRegression(labelCol="clicked", regParam=regularization, standardization=False, maxIter=50)
    return Pipeline(stages=[hasher, model]).fit(sessions.select("clicked", *FEATURES).unionByName(made_up))


def click_probabilities(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """``(sessionid, clicked, click_probability)``, the probability strictly between 0 and 1."""
    chance = vector_to_array("probability")[1]
    inside = F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9))
    return model.transform(sessions).select("sessionid", "clicked", inside.alias("click_probability"))
