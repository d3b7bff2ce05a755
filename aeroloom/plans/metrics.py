"""Score jobs: model metrics over stand-in predictions and the score logs.

The stand-in predictions are "the previous reading predicts the next one"
(persistence forecasts), which give the metric jobs exact, checkable inputs
built from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.functions import columns as C
from aeroloom.functions.columns import location_key
from aeroloom.operators import metrics, sequences
from aeroloom.plans.inputs import DEFAULT_NOW, Inputs
from aeroloom.schemas import TARGETS


def persistence_pairs(air: DataFrame) -> DataFrame:
    """Per site in time order, each reading (but the first) paired with the
    previous reading, per target; pairs with a NULL are dropped."""
    ranked = sequences.ranked_within(air, ["site_code"], ["measurement_datetime"])
    paired = sequences.with_previous(ranked, ["site_code"], TARGETS)
    long = paired.select("site_code", "measurement_datetime", F.explode(F.array(*[
        F.struct(F.lit(t).alias("model"), F.col(t).cast("double").alias("actual"),
                 F.col(f"prev_{t}").cast("double").alias("predicted"))
        for t in TARGETS])).alias("p")).select("site_code", "measurement_datetime", "p.*")
    return long.filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R2 per target of persistence predictions."""
    pairs = persistence_pairs(Inputs(spark, tables_dir).air)
    return metrics.regression_metrics(pairs, ["model"])


def regression_metrics_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R2 per site and target of persistence predictions."""
    pairs = persistence_pairs(Inputs(spark, tables_dir).air)
    return metrics.regression_metrics(pairs, ["site_code", "model"])


def regression_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residuals per target and row, with the range of the actual values."""
    pairs = persistence_pairs(Inputs(spark, tables_dir).air)
    return metrics.residuals(pairs, ["site_code", "measurement_datetime"], ["model"])


def persistence_class_scores(traffic: DataFrame) -> DataFrame:
    """Per location in time order, each valid flow code (but the first)
    with probabilities 0.6 at the previous code and 0.1 elsewhere."""
    coded = (traffic.withColumn("c", C.level_code("traffic_flow"))
             .filter(F.col("c").isNotNull())
             .withColumn("_loc", location_key()))
    ranked = sequences.ranked_within(coded, ["_loc"], ["measurement_datetime"])
    paired = sequences.with_previous(ranked, ["_loc"], ["c"])
    probs = F.array(*[F.when(F.col("prev_c") == i, 0.6).otherwise(0.1) for i in range(5)])
    scored = paired.select(F.col("c").alias("label"), probs.alias("probabilities"))
    return scored.withColumn("predicted", metrics.argmax_index())


def classifier_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and mean cross-entropy of persistence flow predictions."""
    return metrics.classifier_metrics(persistence_class_scores(Inputs(spark, tables_dir).traffic))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of persistence predictions."""
    return metrics.classification_report(
        persistence_class_scores(Inputs(spark, tables_dir).traffic))


def metrics_dashboard(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                      days: int = 10) -> DataFrame:
    """Recent rows of both score logs, rounded for the dashboard."""
    raw = Inputs(spark, tables_dir).raw
    return metrics.recent_scores(raw.classifier_runs, raw.regressor_runs, now, days)


def metric_trend(spark: SparkSession, tables_dir: str, target: str = "no2") -> DataFrame:
    """One regressor target's scores over time, long form."""
    return metrics.metric_series(Inputs(spark, tables_dir).raw.regressor_runs, target)


def metric_trend_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic classifier's accuracy and loss over time, long form."""
    return metrics.classifier_series(Inputs(spark, tables_dir).raw.classifier_runs)
