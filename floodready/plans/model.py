"""Flood-risk classifier: training rows, splits, boosted trees, evaluation, scoring.

Seven features in a fixed order feed a ``Pipeline(VectorAssembler,
GBTClassifier)``.  Training rows come from the whole score history (label 1
for RED_ALERT or WATCH_ZONE), or from a seeded synthetic set when history is
too thin.  Splits and folds are decided by hashing the row key with the seed,
so they do not depend on partitioning.

Note on the labels: they come from the stored class, which was itself derived
from a rule over the same inputs, so the metrics measure how well the trees
recover that rule, not forecasting skill.
"""

from __future__ import annotations

import json
import logging
import math
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.functions.cities import BASELINE_CITIES, baseline_flood_count, city_key
from floodready.functions.numbers import round_half_even
from floodready.functions.scoring import low_lying_pct, readiness_score, risk_class, rule_based_risk, rule_risk_class
from floodready.operators.ordering import with_position
from floodready.plans.features import ward_features
from floodready.session import work_path
from floodready.sources.tables import Tables

log = logging.getLogger(__name__)

FEATURES = ["rainfall_intensity", "mean_elevation", "min_elevation", "low_lying_pct", "drainage_density",
            "flood_events_5yr", "area_km2"]
SEED = 42
MIN_HISTORY_ROWS = 100


class TreeParams:
    """Boosted-tree settings: 200 trees of depth 6, rate 0.05, row and feature sampling 0.8.

    A fit takes all labelled rows, and passes over them about 1,400 times.  A caller who wants a quick trial
    can set ``max_rows``; about so many are then chosen by a seeded hash of their id.
    """

    def __init__(self, trees: int = 200, depth: int = 6, step: float = 0.05, subsample: float = 0.8,
                 feature_fraction: str = "0.8", seed: int = SEED, max_rows: int | None = None):
        self.trees, self.depth, self.step = trees, depth, step
        self.subsample, self.feature_fraction, self.seed = subsample, feature_fraction, seed
        self.max_rows = max_rows


def uniform(key, seed: int, stream: int) -> "F.Column":
    """Uniform [0, 1) from a hash of (key, seed, stream): reproducible on any partitioning."""
    h = F.xxhash64(key, F.lit(seed), F.lit(stream))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


# ---------------------------------------------------------------- training rows

def training_rows(scores: DataFrame, wards: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model training rows from score history rows with complete inputs, labelled by stored class.

    ``keep`` names further columns of the score history to pass on.
    """
    s = scores.where(F.col("rainfall_mm").isNotNull() & F.col("elevation_m").isNotNull()
                     & F.col("drainage_pct").isNotNull() & F.col("flood_events_5yr").isNotNull())
    w = wards.select(F.col("id").alias("ward_id"), F.col("area_km2").alias("ward_area"))
    j = s.join(w, "ward_id", "inner")
    e = F.col("elevation_m").cast("double")
    return j.select(
        F.col("id").alias("score_id"),
        F.col("rainfall_mm").cast("double").alias("rainfall_intensity"),
        e.alias("mean_elevation"),
        (F.lit(0.6) * e).alias("min_elevation"),
        low_lying_pct(e).cast("double").alias("low_lying_pct"),
        (F.col("drainage_pct").cast("double") / F.lit(100.0)).alias("drainage_density"),
        F.col("flood_events_5yr").cast("double").alias("flood_events_5yr"),
        F.coalesce(F.col("ward_area").cast("double"), F.lit(10.0)).alias("area_km2"),
        F.col("risk_class").isin("RED_ALERT", "WATCH_ZONE").cast("int").alias("label"), *keep,
    )


def training_set(spark: SparkSession, base: str) -> DataFrame:
    """Training rows from the whole score history (label 1 for red or watch)."""
    t = Tables(spark, base)
    return training_rows(t.flood_scores, t.wards)


def synthetic_rows(cities: DataFrame, n: int = 5000, seed: int = SEED) -> DataFrame:
    """Seeded uniform feature rows labelled by the rule; flood counts from a uniformly drawn baseline city.

    The baseline cities are taken from ``cities`` (by normalised name), so
    the draw follows the city table the caller supplies.
    """
    spark = cities.sparkSession
    pool = (cities.select(city_key("name").alias("c")).where(F.col("c").isin(*BASELINE_CITIES))
                  .select(F.sort_array(F.collect_list(baseline_flood_count(F.col("c")))).alias("counts")))
    counts = pool.scalar()
    ids = spark.range(n).withColumnRenamed("id", "row_id")

    def u(k):
        return uniform(F.col("row_id"), seed, k)

    k = F.size(counts)
    pick = F.when(k > 0, F.element_at(counts, (F.floor(u(7) * k) + 1).cast("int")))
    rows = ids.select(
        "row_id",
        (F.lit(50.0) + u(1) * F.lit(300.0)).alias("rainfall_intensity"),
        (F.lit(2.0) + u(2) * F.lit(698.0)).alias("mean_elevation"),
        (F.lit(1.0) + u(3) * F.lit(199.0)).alias("min_elevation"),
        (u(4) * F.lit(90.0)).alias("low_lying_pct"),
        (F.lit(0.05) + u(5) * F.lit(0.9)).alias("drainage_density"),
        F.coalesce(pick, F.lit(0)).cast("double").alias("flood_events_5yr"),
        (F.lit(1.0) + u(6) * F.lit(49.0)).alias("area_km2"),
    )
    risk = rule_based_risk(F.col("rainfall_intensity"), F.col("mean_elevation"), F.col("drainage_density"),
                           F.col("flood_events_5yr"))
    return rows.withColumn("label", (risk > F.lit(0.5)).cast("int"))


def synthetic_training_set(spark: SparkSession, base: str, n: int = 5000, seed: int = SEED) -> DataFrame:
    """Seeded synthetic training rows labelled by the rule, for when history is too thin."""
    return synthetic_rows(Tables(spark, base).cities, n, seed)


def choose_training(spark: SparkSession, base: str, caller: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Caller data, else history with >= 100 rows, else synthetic rows; returns (rows, source)."""
    if caller is not None:
        return caller, "caller_supplied"
    hist = training_set(spark, base)
    if hist.limit(MIN_HISTORY_ROWS).count() >= MIN_HISTORY_ROWS:
        return hist, "database"
    log.warning("score history has fewer than %d complete rows; training on synthetic data", MIN_HISTORY_ROWS)
    syn = synthetic_training_set(spark, base).withColumnRenamed("row_id", "score_id")
    return syn, "synthetic"


def training_source(spark: SparkSession, base: str, caller: DataFrame | None = None) -> DataFrame:
    """Which training rows would be used (caller, history or synthetic) and how many."""
    rows, source = choose_training(spark, base, caller)
    return rows.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(source).alias("source"), "rows")


# ---------------------------------------------------------------- splits

def stratified_split_rows(rows: DataFrame, key: str = "score_id", test_fraction: float = 0.2,
                          seed: int = SEED) -> DataFrame:
    """Exact split: within each label, ceil(fraction * n) rows with the smallest seeded hash are 'test'."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    ranked = with_position(rows.withColumn("_h", h),
                           [F.col("label").asc(), F.col("_h").asc(), F.col(key).asc()], "_pos", start=0)
    per_label = ranked.groupBy("label").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    j = ranked.join(F.broadcast(per_label), "label")
    test = (F.col("_pos") - F.col("_first")) < F.ceil(F.col("_n") * F.lit(test_fraction))
    return j.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_h", "_pos", "_first", "_n")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Exact seeded 80/20 train/test split within each label of the training rows."""
    return stratified_split_rows(training_set(spark, base)).select("score_id", "label", "split")


def stratified_split_approx(spark: SparkSession, base: str, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Seeded independent 80/20 sampling within each label."""
    rows = training_set(spark, base)
    u = uniform(F.col("score_id"), seed, 0)
    return rows.select("score_id", "label",
                       F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")).alias("split"))


# ---------------------------------------------------------------- fitting

def make_pipeline(params: TreeParams | None = None, features: list[str] = FEATURES) -> Pipeline:
    """Feature assembler and boosted-tree classifier with the given settings."""
    p = params or TreeParams()
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=p.trees, maxDepth=p.depth,
                        stepSize=p.step, subsamplingRate=p.subsample, featureSubsetStrategy=p.feature_fraction,
                        lossType="logistic", seed=p.seed)
    return Pipeline(stages=[assembler, gbt])


ROWS_PER_PARTITION = 250_000


def fit(rows: DataFrame, params: TreeParams | None = None, features: list[str] = FEATURES) -> PipelineModel:
    """Fit the pipeline on all rows (or ``params.max_rows``), in partitions of about ``ROWS_PER_PARTITION``.

    Boosting runs one distributed pass per tree level and per tree; with
    partitions sized to the data, small training sets do not pay for many
    near-empty tasks on every pass, and large ones still spread out.
    """
    p = params or TreeParams()
    n = rows.count()
    if p.max_rows and n > p.max_rows:
        rows = rows.where(uniform(F.col("score_id"), p.seed, 8) < F.lit(p.max_rows / n))
        n = p.max_rows
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    data = _persisted(rows.select(*features, F.col("label").cast("double").alias("label")).repartition(parts))
    try:
        return make_pipeline(p, features).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``probability`` of label 1 (double) to the rows."""
    out = model.transform(rows)
    return out.withColumn("p1", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction").withColumnRenamed("p1", "probability")


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def train_classifier_rows(rows: DataFrame, params: TreeParams | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split; return the model and its test-row probabilities."""
    split = stratified_split_rows(rows)  # sorted once and kept as a checkpoint
    model = fit(split.where(F.col("split") == "train"), params)
    test = predict(model, split.where(F.col("split") == "test"))
    return model, test.select("score_id", "label", "probability",
                              (F.col("probability") > F.lit(0.5)).cast("int").alias("prediction"))


def train_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Test-row probabilities and predictions of the boosted trees fitted on the training split."""
    _, test = train_classifier_rows(training_set(spark, base))
    return test


# ---------------------------------------------------------------- metrics

def classification_metrics(pred: DataFrame) -> dict:
    """Accuracy, positive-class F1 and exact ROC AUC (ties averaged) from (label, probability)."""
    p = pred.select(F.col("label").cast("int").alias("y"), F.col("probability").alias("s"))
    c = p.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when((F.col("s") > 0.5) == (F.col("y") == 1), 1).otherwise(0)).alias("correct"),
        F.sum(F.when((F.col("s") > 0.5) & (F.col("y") == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("s") > 0.5) & (F.col("y") == 0), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("s") <= 0.5) & (F.col("y") == 1), 1).otherwise(0)).alias("fn"),
        F.sum(F.col("y")).alias("pos")).first()
    n, pos = c["n"] or 0, c["pos"] or 0
    neg = n - pos
    acc = (c["correct"] or 0) / n if n else float("nan")
    tp, fp, fn = c["tp"] or 0, c["fp"] or 0, c["fn"] or 0
    f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
    # Exact area under the ROC curve: no binning, tied scores form one curve point.
    auc = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="yd", metricName="areaUnderROC",
                                        numBins=0).evaluate(p.withColumn("yd", F.col("y").cast("double")))
    auc = auc if pos and neg else float("nan")
    return {"n": n, "accuracy": acc, "f1": f1, "roc_auc": auc}


def fold_of(key, folds: int = 5, seed: int = SEED) -> "F.Column":
    """Seeded fold number of a row key."""
    return F.pmod(F.xxhash64(key, F.lit(seed), F.lit(99)), F.lit(folds)).cast("int")


def cross_validated_f1(rows: DataFrame, params: TreeParams | None = None, folds: int = 5,
                       parallelism: int = 5) -> list[float]:
    """Positive-class F1 of each of the folds, fitted concurrently."""
    data = _persisted(rows.withColumn("_fold", fold_of(F.col("score_id"), folds)))

    def one(k):
        model = fit(data.where(F.col("_fold") != k), params)
        return classification_metrics(predict(model, data.where(F.col("_fold") == k)))["f1"]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(one, range(folds)))
    finally:
        data.unpersist()


def evaluate_rows(rows: DataFrame, params: TreeParams | None = None,
                  cross_validate: bool = True) -> tuple[PipelineModel, dict]:
    """Hold-out fit and metrics, plus (optionally) five-fold F1 run as concurrent fits."""
    rows = _persisted(rows)
    try:
        with ThreadPoolExecutor(max_workers=1) as side:
            cv = side.submit(cross_validated_f1, rows, params) if cross_validate else None
            model, test = train_classifier_rows(rows, params)
            test = _persisted(test)
            m = classification_metrics(test)
            test.unpersist()
            f1s = cv.result() if cv else []
        n_test = m["n"]
        n_total = rows.count()
    finally:
        rows.unpersist()
    metrics = {"n_train": n_total - n_test, "n_test": n_test, "accuracy": round(m["accuracy"], 4),
               "f1": round(m["f1"], 4), "roc_auc": round(m["roc_auc"], 4)}
    if f1s:
        mean = sum(f1s) / len(f1s)
        std = math.sqrt(sum((x - mean) ** 2 for x in f1s) / len(f1s))
        metrics.update(cv_f1_mean=round(mean, 4), cv_f1_std=round(std, 4))
    else:
        metrics.update(cv_f1_mean=None, cv_f1_std=None)
    return model, metrics


METRIC_SCHEMA = ("n_train bigint, n_test bigint, accuracy double, f1 double, roc_auc double, "
                 "cv_f1_mean double, cv_f1_std double")


def evaluate_model(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out accuracy, F1 and ROC AUC plus five-fold F1 mean and spread."""
    _, m = evaluate_rows(training_set(spark, base))
    return spark.createDataFrame([m], METRIC_SCHEMA)


# ---------------------------------------------------------------- model store

def save_model(model: PipelineModel, path: str, source: str, metrics: dict | None = None,
               features: list[str] = FEATURES) -> None:
    """Save the pipeline with a metadata row: feature list, provenance, metrics."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    meta = {"features": features, "source": source, "trained_on_synthetic": source == "synthetic",
            "metrics": metrics or {}}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
        os.path.join(path, "meta"))


def load_model(path: str) -> tuple[PipelineModel, dict] | None:
    """The saved pipeline and its metadata, or None when nothing is saved at ``path``."""
    spark = SparkSession.getActiveSession()
    try:
        model = PipelineModel.load(os.path.join(path, "pipeline"))
        meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
    except Exception:
        return None
    return model, meta


def default_model_path(spark: SparkSession, base: str) -> str:
    """Model folder for a table folder, under the shared checkpoint folder."""
    import hashlib
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return work_path(spark, "models", f"flood-{tag}")


def train_and_store(spark: SparkSession, base: str, path: str, params: TreeParams | None = None,
                    caller: DataFrame | None = None, cross_validate: bool = True) -> tuple[PipelineModel, dict]:
    """Choose training rows, fit, evaluate and save the model with its provenance."""
    rows, source = choose_training(spark, base, caller)
    model, metrics = evaluate_rows(rows, params, cross_validate)
    save_model(model, path, source, metrics)
    meta = {"features": FEATURES, "source": source, "trained_on_synthetic": source == "synthetic", "metrics": metrics}
    return model, meta


def model_for(spark: SparkSession, base: str, path: str | None = None,
              params: TreeParams | None = None) -> tuple[PipelineModel, dict]:
    """Load the saved model, training and saving one first when none exists."""
    path = path or default_model_path(spark, base)
    loaded = load_model(path)
    if loaded is not None:
        return loaded
    return train_and_store(spark, base, path, params, cross_validate=False)


def train_flood_model(spark: SparkSession, base: str, path: str | None = None,
                      params: TreeParams | None = None) -> DataFrame:
    """Train, evaluate and save the flood model; one metrics row (also written beside the model)."""
    path = path or default_model_path(spark, base)
    _, meta = train_and_store(spark, base, path, params)
    m = meta["metrics"]
    row = {"source": meta["source"], **m}
    df = spark.createDataFrame([row], "source string, " + METRIC_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "metrics"))
    return df


def model_store(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Saved model's feature list and provenance (training first when nothing is saved)."""
    path = path or default_model_path(spark, base)
    _, meta = model_for(spark, base, path)
    return spark.createDataFrame([(path, f, i, meta["source"], bool(meta["trained_on_synthetic"]))
                                  for i, f in enumerate(meta["features"])],
                                 "model_path string, feature string, position int, source string, "
                                 "trained_on_synthetic boolean")


def feature_importance(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The saved model's importance per feature, highest first."""
    model, _ = model_for(spark, base, path)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(((f, float(w), i) for i, (f, w) in enumerate(zip(FEATURES, imp))), key=lambda r: (-r[1], r[2]))
    return spark.createDataFrame([(f, w, k + 1) for k, (f, w, _) in enumerate(rows)],
                                 "feature string, importance double, rank int")


# ---------------------------------------------------------------- ward features and scoring

def with_feature_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add missing feature columns with their default values."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(float(value)))
    return df


def predict_risk_rows(model: PipelineModel, meta: dict, features: DataFrame) -> DataFrame:
    """Model probability, class and confidence for feature rows (missing features are 0)."""
    f = with_feature_defaults(features, {c: 0.0 for c in FEATURES})
    f = f.select("ward_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])
    p = predict(model, f)
    prob = round_half_even(F.col("probability"), 4)
    return p.select("ward_id", prob.alias("probability"),
                    F.when(F.col("probability") > 0.5, F.lit("HIGH_RISK")).otherwise(F.lit("LOW_RISK")).alias("risk"),
                    round_half_even(F.lit(2.0) * F.abs(F.col("probability") - F.lit(0.5)), 4).alias("confidence"),
                    F.lit(bool(meta.get("trained_on_synthetic"))).alias("trained_on_synthetic"))


def predict_risk(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Flood probability, class and confidence for every featured ward from the saved model."""
    model, meta = model_for(spark, base, path)
    return predict_risk_rows(model, meta, ward_features(Tables(spark, base)))


# Values a missing feature column takes when scoring wards.
SCORING_DEFAULTS = {"rainfall_intensity": 150.0, "mean_elevation": 50.0, "drainage_capacity": 50.0,
                    "flood_events_5yr": 2.0, "min_elevation": 20.0, "low_lying_pct": 30.0,
                    "drainage_density": 0.5, "area_km2": 10.0}


def score_rows(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Readiness score and model probability for feature rows."""
    f = with_feature_defaults(features, SCORING_DEFAULTS)
    score = readiness_score(F.col("rainfall_intensity"), F.col("mean_elevation"), F.col("drainage_capacity"),
                            F.col("flood_events_5yr"))
    f = f.withColumn("score", score)
    p = predict(model, f.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES}))
    return p.select("ward_id", "score", risk_class("score").alias("risk_class"),
                    round_half_even(F.col("probability"), 4).alias("ml_flood_probability"),
                    F.when(F.col("probability") > 0.5, F.lit("HIGH_RISK")).otherwise(F.lit("LOW_RISK")).alias("ml_risk_class"),
                    round_half_even(F.lit(2.0) * F.abs(F.col("probability") - F.lit(0.5)), 4).alias("confidence"))


def score_wards_with_model(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Readiness score and class plus the model's probability, class and confidence for every featured
    ward."""
    model, _ = model_for(spark, base, path)
    return score_rows(model, ward_features(Tables(spark, base)))


def rule_based_risk_rows(features: DataFrame) -> DataFrame:
    """The unclamped rule risk and class for feature rows (defaults for missing values)."""
    f = features
    rain = F.coalesce(F.col("rainfall_intensity"), F.lit(150.0))
    mean = F.coalesce(F.col("mean_elevation"), F.lit(50.0))
    dens = F.coalesce(F.col("drainage_density"), F.lit(0.5))
    ev = F.coalesce(F.col("flood_events_5yr"), F.lit(2.0))
    risk = rule_based_risk(rain, mean, dens, ev)
    return f.select("ward_id", risk.alias("risk"), rule_risk_class(risk).alias("risk_class"))


def rule_based_risk_job(spark: SparkSession, base: str) -> DataFrame:
    """The rule risk and class of every featured ward, the check on the model."""
    return rule_based_risk_rows(ward_features(Tables(spark, base)))


# Reference SQL (DuckDB, tables registered as views under their names).

TRAINING_ROWS_SQL = """
SELECT f.id AS score_id, CAST(f.rainfall_mm AS DOUBLE) AS rainfall_intensity,
  CAST(f.elevation_m AS DOUBLE) AS mean_elevation, 0.6e0 * CAST(f.elevation_m AS DOUBLE) AS min_elevation,
  CAST(CASE WHEN f.elevation_m <= 0 THEN 95 WHEN f.elevation_m <= 5 THEN 80 WHEN f.elevation_m <= 10 THEN 55
            WHEN f.elevation_m <= 20 THEN 30 WHEN f.elevation_m <= 50 THEN 15 WHEN f.elevation_m <= 100 THEN 5
            ELSE 1 END AS DOUBLE) AS low_lying_pct,
  CAST(f.drainage_pct AS DOUBLE) / 100e0 AS drainage_density,
  CAST(f.flood_events_5yr AS DOUBLE) AS flood_events_5yr,
  coalesce(CAST(w.area_km2 AS DOUBLE), 10e0) AS area_km2,
  CASE WHEN f.risk_class IN ('RED_ALERT', 'WATCH_ZONE') THEN 1 ELSE 0 END AS label
FROM flood_scores f JOIN wards w ON f.ward_id = w.id
WHERE f.rainfall_mm IS NOT NULL AND f.elevation_m IS NOT NULL AND f.drainage_pct IS NOT NULL
  AND f.flood_events_5yr IS NOT NULL
"""
