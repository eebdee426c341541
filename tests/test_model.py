"""Model data preparation, split exactness, metric arithmetic and the save/load round trip."""

import math
import os

import pytest
from pyspark.sql import functions as F

from floodready.functions.scoring import rule_based_risk
from floodready.plans import model


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_training_rows_follow_their_rules(spark, base):
    rows = model.training_set(spark, base)
    bad = rows.where((F.abs(F.col("min_elevation") - 0.6 * F.col("mean_elevation")) > 1e-9)
                     | (F.col("drainage_density") > 1) | F.col("area_km2").isNull())
    assert bad.count() == 0
    assert set(rows.columns) == {"score_id", *model.FEATURES, "label"}


def test_exact_stratified_split(spark, base):
    rows = model.training_set(spark, base)
    split = model.stratified_split_rows(rows)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "test"), 0) == math.ceil(0.2 * n)
    again = model.stratified_split_rows(rows.repartition(3))
    a = {r["score_id"]: r["split"] for r in split.collect()}
    b = {r["score_id"]: r["split"] for r in again.collect()}
    assert a == b


def test_approximate_split_share(spark, base):
    s = model.stratified_split_approx(spark, base)
    for r in s.groupBy("label").agg(F.avg((F.col("split") == "test").cast("double")).alias("p"),
                                    F.count(F.lit(1)).alias("n")).collect():
        assert abs(r["p"] - 0.2) <= 3 * math.sqrt(0.04 / r["n"])


def test_synthetic_rows_laws(spark, base):
    s = model.synthetic_training_set(spark, base, n=2000, seed=7)
    assert s.count() == 2000
    r = s.agg(*[F.min(c).alias(f"lo_{c}") for c in model.FEATURES],
              *[F.max(c).alias(f"hi_{c}") for c in model.FEATURES]).first()
    assert 50 <= r["lo_rainfall_intensity"] and r["hi_rainfall_intensity"] <= 350
    assert 0.05 <= r["lo_drainage_density"] and r["hi_drainage_density"] <= 0.95
    assert set(x[0] for x in s.select("flood_events_5yr").distinct().collect()) <= {2.0, 3.0, 4.0, 5.0}
    risk = rule_based_risk("rainfall_intensity", "mean_elevation", "drainage_density", "flood_events_5yr")
    assert s.where((risk > 0.5).cast("int") != F.col("label")).count() == 0
    same = model.synthetic_training_set(spark, base, n=2000, seed=7).repartition(5)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, same.collect()))


def test_metrics_arithmetic(spark):
    # Made-up predictions: labels and probabilities chosen by hand.
    pred = spark.createDataFrame([(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.7), (0, 0.2), (0, 0.1)],
                                 "label int, probability double")
    m = model.classification_metrics(pred)
    assert m["accuracy"] == pytest.approx(4 / 6)
    assert m["f1"] == pytest.approx(2 * 2 / (2 * 2 + 1 + 1))
    # Pairs (pos, neg) ranked correctly: 0.9 beats all 3; 0.6 beats 2; 0.4 beats 2 -> 7 of 9.
    assert m["roc_auc"] == pytest.approx(7 / 9)


def test_small_model_round_trip(spark, base, tmp_path):
    rows = model.training_set(spark, base)
    params = model.TreeParams(trees=5, depth=3)
    fitted, test = model.train_classifier_rows(rows, params)
    path = str(tmp_path / "m")
    model.save_model(fitted, path, "database", {"accuracy": 1.0})
    loaded, meta = model.load_model(path)
    assert meta["features"] == model.FEATURES and meta["source"] == "database"
    sample = rows.limit(50)
    a = [r["probability"] for r in model.predict(fitted, sample).orderBy("score_id").collect()]
    b = [r["probability"] for r in model.predict(loaded, sample).orderBy("score_id").collect()]
    assert a == b
    assert test.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    weights = loaded.stages[-1].featureImportances.toArray()
    assert len(weights) == len(model.FEATURES) and abs(weights.sum() - 1) < 1e-6 and (weights >= 0).all()


def test_a_fit_takes_the_whole_history(spark, monkeypatch):
    class Counting:
        def fit(self, rows):
            return rows.count()

    monkeypatch.setattr(model, "make_pipeline", lambda *settings: Counting())
    rows = spark.range(2_100_000).selectExpr("id score_id", "1 label", *[f"1.0D {name}" for name in model.FEATURES])
    assert model.fit(rows) == 2_100_000


def test_full_model_meets_the_accuracy_floor(spark, data_root):
    rows = model.training_set(spark, os.path.join(data_root, "sf0.001"))
    _, test = model.train_classifier_rows(rows)          # 200 trees of depth 6, as trained for use
    m = model.classification_metrics(test)
    assert m["accuracy"] >= 0.80
