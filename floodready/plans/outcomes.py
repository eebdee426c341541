"""A flood classifier that learns from what happened, not from the classes the formula gave.

A stored score counts as right about a flood if its ward flooded within the year after it.  The model is
fitted on older scores and tested on a later year; the gap between them is a whole year, so that no
outcome seen in training reaches into the test period.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.plans.common import DEFAULT_AS_OF
from floodready.plans.hindsight import ward_floods
from floodready.plans.model import (FEATURES, TRAINING_ROWS_SQL, TreeParams, classification_metrics, fit, predict, save_model,
                                    training_rows)
from floodready.session import checkpoint_root, work_path
from floodready.sources.tables import Tables

OUTCOME_FEATURES = [*FEATURES, "past_floods"]
YEAR, FIVE_YEARS = 365, 1826  # days
METRICS_SCHEMA = "n_train bigint, n_test bigint, base_rate double, squared_error double, accuracy double, f1 double, roc_auc double"


def outcome_rows(scores: DataFrame, wards: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Training rows with the ward's later floods as ``label``, its earlier ones as ``past_floods`` and their
    ``split``: 'train', 'test', or no row for scores in neither period."""
    checkpoint_root(scores.sparkSession)
    # A ward has at most one entry a day, so these lists are bounded by the calendar.  Stored first, they
    # leave the join free to split a ward that holds much of the score history.
    floods = ward_floods(events).groupBy("ward_id").agg(F.collect_list(F.unix_date("event_date")).alias("floods")).checkpoint()
    until = F.unix_date(F.to_date(F.lit(str(as_of))))
    day = F.unix_date(F.to_date("computed_at"))
    split = (F.when(day.between(until - 2 * YEAR, until - YEAR), "test").when(day < until - 3 * YEAR, "train"))
    # Rows of neither period go before any join.
    dated = scores.where(split.isNotNull())
    rows = training_rows(dated, wards, keep=("ward_id", "computed_at")).join(floods, "ward_id", "left")
    within = lambda low, high: F.coalesce(F.size(F.filter("floods", lambda f: f.between(day + low, day + high))), F.lit(0))
    return rows.select("score_id", *FEATURES, within(-FIVE_YEARS, 0).cast("bigint").alias("past_floods"),
                       (within(1, YEAR) > 0).cast("int").alias("label"), split.alias("split"))


def fit_outcomes(rows: DataFrame, params: TreeParams | None = None) -> tuple:
    """The model fitted on the training rows, if they have both labels, and the test rows with their probability.

    With one label only, that label is every probability; without training rows it is 0.5.
    """
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    labels = [r["label"] for r in train.select("label").distinct().collect()]
    if len(labels) == 2:
        model = fit(train, params, OUTCOME_FEATURES)
        test = predict(model, test)
    else:
        model, test = None, test.withColumn("probability", F.lit(float(labels[0]) if labels else 0.5))
    return model, test.select("score_id", "label", "past_floods", "probability")


def train_outcome_model(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, path: str | None = None,
                        params: TreeParams | None = None) -> DataFrame:
    """Fit and save the outcome model with a row of metrics; the probability of every test row.

    The folder ``path`` (by default a new one) gets the model with its feature list, its ``metrics``, the labelled
    ``rows`` and the ``predictions``.
    """
    path = path or work_path(spark, "models", "outcomes", fresh=True)
    t = Tables(spark, base)
    outcome_rows(t.flood_scores, t.wards, t.flood_events, as_of).write.mode("overwrite").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    model, tested = fit_outcomes(rows, params)
    tested.write.mode("overwrite").parquet(f"{path}/predictions")
    tested = spark.read.schema(tested.schema).parquet(f"{path}/predictions")
    found = tested.agg(F.avg("label").alias("base_rate"), F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("squared_error"))
    metrics = {"n_train": rows.where("split = 'train'").count(), **found.first().asDict()}
    measured = classification_metrics(tested) if tested.limit(1).count() else {"n": 0}
    metrics |= {"n_test": measured.pop("n"), **measured}
    spark.createDataFrame([metrics], METRICS_SCHEMA).write.mode("overwrite").parquet(f"{path}/metrics")
    if model:
        save_model(model, os.path.join(path, "model"), "flood_events", metrics, OUTCOME_FEATURES)
    return tested


# Reference SQL (DuckDB, tables registered as views under their names).

SCORE_OUTCOMES_SQL = f"""
WITH t AS (SELECT r.score_id, f.ward_id, CAST(f.computed_at AS DATE) AS d
           FROM ({TRAINING_ROWS_SQL}) r JOIN flood_scores f ON f.id = r.score_id WHERE f.computed_at IS NOT NULL),
s AS (SELECT *, CASE WHEN d BETWEEN DATE '2026-07-01' - 730 AND DATE '2026-07-01' - 365 THEN 'test'
                     WHEN d < DATE '2026-07-01' - 1095 THEN 'train' END AS split FROM t)
SELECT s.score_id, count(DISTINCT CASE WHEN e.event_date BETWEEN d - 1826 AND d THEN e.event_date END) AS past_floods,
  coalesce(max(CASE WHEN e.event_date BETWEEN d + 1 AND d + 365 THEN 1 ELSE 0 END), 0) AS label, split
FROM s LEFT JOIN flood_events e USING (ward_id) WHERE split IS NOT NULL GROUP BY s.score_id, split
"""
