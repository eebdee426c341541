"""Jobs that write tables: idempotent reruns, quarantine, file output, report fallback."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from floodready.plans import feeds, intake, live, wards
from floodready.sources.tables import SCHEMAS


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_append_score_history_is_idempotent_per_as_of(spark, base, tmp_path):
    out, quar = str(tmp_path / "history"), str(tmp_path / "quarantine")
    a1, a2 = "2026-07-01 00:00:00", "2026-07-01 06:00:00"
    rows = live.append_score_history(spark, base, as_of=a1, output=out, quarantine=quar).count()
    live.append_score_history(spark, base, as_of=a1, output=out, quarantine=quar)
    live.append_score_history(spark, base, as_of=a2, output=out, quarantine=quar)
    hist = spark.read.parquet(out)
    counts = {r[0]: r[1] for r in hist.groupBy("computed_at").count().collect()}
    assert counts == {dt.datetime(2026, 7, 1): rows, dt.datetime(2026, 7, 1, 6): rows}
    assert hist.where(F.col("score").isNull()).count() == 0
    q = spark.read.parquet(quar)
    assert q.where(F.col("score").isNotNull()).count() == 0


def test_auto_alert_messages_and_numbering(spark, base, tmp_path):
    out = str(tmp_path / "alerts")
    a = live.generate_auto_alerts(spark, base, output=out).orderBy("alert_id").collect()
    assert [r["alert_id"] for r in a] == list(range(100, 100 + len(a)))
    assert all(r["severity"] == ("CRITICAL" if r["risk_class"] == "RED_ALERT" else "WARNING") for r in a)
    r = a[0]
    assert r["message"].startswith("⛔ CRITICAL: " if r["severity"] == "CRITICAL" else "⚠ WARNING: ")
    assert r["message"].endswith(f"/100. Live rainfall: {r['rainfall_mm']:.1f}mm.")
    stored = spark.read.parquet(out)
    assert stored.count() == len(a)
    assert stored.where((F.col("channels") != F.array(F.lit("dashboard"))) | ~F.col("active")).count() == 0


def test_reports_fall_back_to_template(spark, base, tmp_path):
    def generator(prompt):  # a stand-in text generator, made up for this test
        if "WATCH_ZONE" in prompt:
            raise RuntimeError("generator unavailable")
        return "Generated briefing."

    rep = live.generate_ward_reports(spark, base, generator=generator, model_name="test-model",
                                     output=str(tmp_path / "reports"))
    rows = rep.collect()
    assert len(rows) == rep.select("ward_id").distinct().count()
    assert all(r["report_text"] for r in rows)
    for r in rows:
        if r["risk_at_time"] == "WATCH_ZONE":
            assert r["model_used"] == "rule-based-fallback"
        else:
            assert r["model_used"] == "test-model" and r["report_text"] == "Generated briefing."


def test_source_failover_uses_fallback_when_tables_are_missing(spark, tmp_path):
    fallback = spark.createDataFrame(
        [(1, 10, "Ward A", "Pune", 50, "WATCH_ZONE", 120.0, 30.0, 40.0, 2)],
        "ward_id long, score_id long, name string, city string, score int, risk_class string, "
        "rainfall_mm double, elevation_m double, drainage_pct double, flood_events_5yr int")
    got = live.source_failover(spark, str(tmp_path / "nothing-here"), fallback_wards=fallback).collect()
    assert [(r["ward_id"], r["source"]) for r in got] == [(1, "fallback")]


def test_source_failover_reads_tables(spark, base):
    got = live.source_failover(spark, base)
    assert got.where(F.col("source") != "database").count() == 0
    assert got.count() == live.ward_readiness_ranking(spark, base).count()


def test_geojson_collections_per_city(spark, base, tmp_path):
    out = str(tmp_path / "geojson")
    f = feeds.export_drain_geojson(spark, base, output=out)
    n = f.count()
    total = 0
    for path in glob.glob(os.path.join(out, "city=*", "*.txt")):
        for line in open(path, encoding="utf-8"):
            fc = json.loads(line)
            assert fc["type"] == "FeatureCollection"
            for feat in fc["features"]:
                assert feat["geometry"]["type"] == "LineString" and len(feat["geometry"]["coordinates"]) >= 2
                assert "osm_id" in feat["properties"]
            total += len(fc["features"])
    assert total == n


def test_snapshot_and_ingest_write_and_rerun(spark, base, tmp_path):
    snap = str(tmp_path / "snapshot")
    a = wards.materialize_latest_scores(spark, base, output=snap).count()
    b = wards.materialize_latest_scores(spark, base, output=snap).count()
    assert a == b == spark.read.parquet(snap).select("id").distinct().count()
    out, quar = str(tmp_path / "obs"), str(tmp_path / "obs_q")
    first = intake.ingest_rainfall_observations(spark, base, output=out, quarantine=quar).count()
    second = intake.ingest_rainfall_observations(spark, base, output=out, quarantine=quar).count()
    assert first == second == spark.read.parquet(out).select("id").distinct().count()
    reasons = {r[0] for r in spark.read.parquet(quar).select("reason").distinct().collect()}
    assert reasons <= {"negative amount", "unknown station"} and reasons


def test_quarantined_days_are_not_cut_into_a_file_per_task(spark, tmp_path):
    base, quar = str(tmp_path / "tables"), str(tmp_path / "quarantine")
    days = 20  # 100 readings a day, all from a station that no table has
    (spark.range(100 * days).selectExpr("id", "9L station_id", f"timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(int(id % {days})) observed_at",
                                        "cast(1 as decimal(8,2)) rainfall_mm", "24 duration_hrs", "'IMD' source")
          .write.parquet(f"{base}/rainfall_observations.parquet"))
    spark.createDataFrame([], SCHEMAS["rainfall_stations"]).write.parquet(f"{base}/rainfall_stations.parquet")
    assert intake.ingest_rainfall_observations(spark, base, output=str(tmp_path / "clean"), quarantine=quar).count() == 0
    stored = spark.read.parquet(quar)
    assert stored.count() == 100 * days
    assert len(stored.inputFiles()) < days + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ward_detail_for_a_set_of_ids(spark, base):
    every = {r["ward_id"]: tuple(r) for r in live.ward_detail(spark, base).collect()}
    ids = sorted(every)[:5] + [-1]
    by_list = {r["ward_id"]: tuple(r) for r in live.ward_detail(spark, base, ward_ids=ids).collect()}
    by_frame = {r["ward_id"]: tuple(r) for r in live.ward_detail(
        spark, base, ward_ids=spark.createDataFrame([(i,) for i in ids], "id long")).collect()}
    assert by_list == by_frame == {i: every[i] for i in ids if i in every}


def test_filter_wards_parameters(spark, base):
    ranked = live.filter_wards(spark, base)
    rows = ranked.collect()
    city = next(r["city"] for r in rows if r["city"])
    got = live.filter_wards(spark, base, city=city, min_score=30, max_score=60).collect()
    assert got and all(r["city"] == city and 30 <= r["stored_score"] <= 60 for r in got)
    live_bounds = live.filter_wards(spark, base, risk_class_="RED_ALERT", max_score=35, filter_on="live").collect()
    assert all(r["risk_class"] == "RED_ALERT" and r["score"] <= 35 for r in live_bounds)
    ranks = {r["score_id"]: r["rank"] for r in rows}
    assert all(ranks[r["score_id"]] == r["rank"] for r in got)


def test_reruns_leave_one_copy(spark, base, tmp_path):
    tickets, rejected, alerts = (str(tmp_path / name) for name in ("tickets", "rejected", "alerts"))
    for _ in range(2):
        intake.intake_drain_reports(spark, base, output=tickets, quarantine=rejected)
        live.generate_auto_alerts(spark, base, output=alerts)
    stored = spark.read.parquet(tickets)
    assert stored.count() == stored.select("ticket_id").distinct().count() > 0
    stored = spark.read.parquet(alerts)
    assert stored.count() == stored.select("alert_id").distinct().count() > 0


def test_datasets_have_their_own_default_tables(spark, sf001, base):
    alone = intake.ingest_rainfall_observations(spark, sf001, output=False, quarantine=False).count()
    intake.ingest_rainfall_observations(spark, base)
    assert intake.ingest_rainfall_observations(spark, sf001).count() == alone


def test_generator_is_asked_once_per_ward(spark, sf001, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def generator(prompt):  # a stand-in text generator, made up for this test
        calls.add(1)
        return os.urandom(8).hex()

    out = str(tmp_path / "reports")
    returned = {r["ward_id"]: r["report_text"]
                for r in live.generate_ward_reports(spark, sf001, generator=generator, output=out).collect()}
    assert {r["ward_id"]: r["report_text"] for r in spark.read.parquet(out).collect()} == returned
    assert calls.value == len(returned)
