"""How likely a shopping conversation is to end in a booking.

A logistic model is learned from what past conversations did before they booked, or
altogether if they did not.  To judge it fairly, conversations are dealt into folds and
each is scored by a model of the other folds; a model of all of them scores new ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.times import epoch_seconds, is_real_time
from lodgeflow.operators.analytics import known_dcx

FOLDS = 5
#: Strength of the penalty on weights, which keeps models of few conversations near the overall share.
PENALTY = 0.002
FEATURES = ["log_requests", "log_answers", "log_seconds", "single_share"]


def conversation_evidence(parsed: DataFrame) -> DataFrame:
    """dcx_id, booked and the features of each conversation that requests availability before it books.

    Rows are first combined to one for each conversation and second, so a crawler's many
    lines cost little, and copies of a line count once.
    """
    known = known_dcx(parsed).where(is_real_time(F.col("generate_time")))
    moments = known.groupBy("dcx_id", "generate_time").agg(
        F.max("is_request").alias("asks"), F.max("is_response").alias("answers"), F.max("is_single").alias("single"),
        F.max("is_booking").alias("books"),
    )
    booked = moments.where("books").groupBy("dcx_id").agg(F.min("generate_time").alias("booked_at"))
    before = moments.join(booked, "dcx_id", "left").where("booked_at is null or generate_time < booked_at")
    seconds = epoch_seconds(F.col("generate_time"))
    counts = before.groupBy("dcx_id").agg(
        F.max(F.col("booked_at").isNotNull()).alias("booked"),
        F.count_if("asks").alias("requests"), F.count_if("answers").alias("answers"), F.count_if("single").alias("single"),
        (F.max(seconds) - F.min(seconds)).alias("seconds"),
    ).where("requests > 0")
    return counts.select(
        "dcx_id", "booked", F.log("requests").alias("log_requests"), F.log1p("answers").alias("log_answers"),
        F.log1p("seconds").alias("log_seconds"), (F.col("single") / F.col("requests")).alias("single_share"),
    )


def fit_likelihood(evidence: DataFrame) -> PipelineModel:
    """A model of the rows of ``conversation_evidence``.

    One booked and one unbooked conversation of half weight are added, so any input gives a
    model, and none is ever certain.
    """
    rows = evidence.select(F.col("booked").cast("double").alias("label"), F.lit(1.0).alias("weight"), *FEATURES)
    added = evidence.sparkSession.createDataFrame([(label, 0.5, *[0.0] * len(FEATURES)) for label in (0.0, 1.0)], rows.schema)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    logistic = LogisticRegression(weightCol="weight", regParam=PENALTY, tol=1e-4, probabilityCol="chances")
    return Pipeline(stages=[assemble, logistic]).fit(rows.unionByName(added))


def score_likelihood(evidence: DataFrame, model: PipelineModel) -> DataFrame:
    """dcx_id, booked and probability for each row of ``conversation_evidence``."""
    return model.transform(evidence).select(
        "dcx_id", "booked", vector_to_array("chances")[1].alias("probability")
    )


def cross_scored(evidence: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``score_likelihood`` of each conversation by a model that was fitted without it."""
    fold = F.pmod(F.xxhash64("dcx_id"), F.lit(folds))
    parts = [
        score_likelihood(evidence.where(fold == k), fit_likelihood(evidence.where(fold != k))) for k in range(folds)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
