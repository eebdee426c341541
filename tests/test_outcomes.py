"""Labels from later floods, the split by time, and the model fitted on them."""

import os

import pytest
from compare import assert_same, duck

from floodready.plans import model, outcomes
from floodready.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labels_and_past_floods_equal_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    t = Tables(spark, base)
    rows = outcomes.outcome_rows(t.flood_scores, t.wards, t.flood_events)
    assert assert_same(rows.select("score_id", "past_floods", "label", "split"), duck(base), outcomes.SCORE_OUTCOMES_SQL) > 0


def test_outcome_model_is_saved_with_its_metrics(spark, data_root, tmp_path):
    base, path = os.path.join(data_root, "sf0.01"), str(tmp_path / "m")
    tested = outcomes.train_outcome_model(spark, base, path=path, params=model.TreeParams(trees=10, depth=3, max_rows=1000))
    metrics = spark.read.parquet(f"{path}/metrics").first()
    assert metrics["n_test"] == tested.count() > 500 and tested.where("probability not between 0 and 1").count() == 0
    fitted, meta = model.load_model(f"{path}/model")
    assert meta["features"] == outcomes.OUTCOME_FEATURES and meta["source"] == "flood_events"
    again = model.predict(fitted, spark.read.parquet(f"{path}/rows").where("split = 'test'"))
    assert {r["score_id"]: r["probability"] for r in again.collect()} == {r["score_id"]: r["probability"] for r in tested.collect()}
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_one_label_or_none(spark):
    """Made-up rows: the only known label is the probability of every test row."""
    columns = ", ".join(f"0.0D {name}" for name in model.FEATURES)
    rows = spark.sql(f"select id score_id, {columns}, 0L past_floods, int(id % 2) label, if(id < 4, 'test', 'train') split from range(20)")
    for kept, want in (("split = 'test' or label = 1", 1.0), ("split = 'test' or label = 0", 0.0), ("split = 'test'", 0.5)):
        fitted, tested = outcomes.fit_outcomes(rows.where(kept))
        assert fitted is None and [r["probability"] for r in tested.collect()] == [want] * 4
