"""Streams equal their batch twins, also when stopped and restarted over growing input."""

import os

import pyarrow.parquet as pq
import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from floodready.functions.cities import city_key
from floodready.functions.scoring import readiness_score, risk_class
from floodready.plans import analytics, intake
from floodready.plans.wards import latest_snapshot
from floodready.sources import feeds as fp
from floodready.sources.tables import Tables
from floodready.streaming import changes, jobs


def split_table(src: str, dst_dir: str, parts: int) -> list[str]:
    """Write a table as ``parts`` Parquet files, in row order, for a file stream to pick up."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def stage(tmp_path, base, table, parts=3):
    """Files of a table split in three; returns (folder streamed from, list of part files elsewhere)."""
    pending = tmp_path / f"{table}-pending"
    live = tmp_path / f"{table}-live"
    pending.mkdir()
    live.mkdir()
    files = split_table(os.path.join(base, f"{table}.parquet"), str(pending), parts)
    return str(live), files


def move_in(files, live):
    for f in files:
        os.link(f, os.path.join(live, os.path.basename(f)))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_daily_rainfall_equals_batch_across_restart(spark, base, tmp_path):
    t = Tables(spark, base)
    live, files = stage(tmp_path, base, "rainfall_observations")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    move_in(files[:2], live)
    jobs.daily_rainfall_stream(spark, live, t.rainfall_stations, out, ckpt).awaitTermination()
    move_in(files[2:], live)
    jobs.daily_rainfall_stream(spark, live, t.rainfall_stations, out, ckpt).awaitTermination()
    jobs.daily_rainfall_stream(spark, live, t.rainfall_stations, out, ckpt).awaitTermination()
    assert rows(jobs.daily_rainfall_final(spark, out)) == rows(analytics.station_daily_rainfall(spark, base))


def test_ingest_stream_equals_batch_without_duplicates(spark, base, tmp_path):
    t = Tables(spark, base)
    live, files = stage(tmp_path, base, "rainfall_observations")
    out, quar, ckpt = str(tmp_path / "out"), str(tmp_path / "quar"), str(tmp_path / "ckpt")
    move_in(files[:1], live)
    for q in jobs.ingest_observations_stream(spark, live, t.rainfall_stations, out, quar, ckpt):
        q.awaitTermination()
    move_in(files[1:], live)
    for _ in range(2):
        for q in jobs.ingest_observations_stream(spark, live, t.rainfall_stations, out, quar, ckpt):
            q.awaitTermination()
    got = spark.read.parquet(out).select(*intake.OBSERVATION_COLUMNS)
    want = intake.ingest_rainfall_observations(spark, base, output=False, quarantine=False)
    assert got.count() == got.select("id").distinct().count()
    assert rows(got) == rows(want)


def test_latest_scores_stream_equals_snapshot(spark, base, tmp_path):
    t = Tables(spark, base)
    live, files = stage(tmp_path, base, "flood_scores")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    move_in(files[:2], live)
    jobs.latest_scores_stream(spark, live, out, ckpt).awaitTermination()
    move_in(files[2:], live)
    jobs.latest_scores_stream(spark, live, out, ckpt).awaitTermination()
    got = jobs.latest_scores_final(spark, out, t.wards)
    timed = t.flood_scores.where(F.col("computed_at").isNotNull())
    want = latest_snapshot(t.wards, timed).select("id", "score", "risk_class", "computed_at")
    assert rows(got.drop("score_id")) == rows(want)


def test_feed_state_and_rescore_alerts_equal_batch(spark, base, tmp_path):
    t = Tables(spark, base)
    live, files = stage(tmp_path, base, "feed_payloads")
    move_in(files[:1], live)
    out1, ck1, out2, ck2 = (str(tmp_path / n) for n in ("o1", "c1", "o2", "c2"))
    snap = latest_snapshot(t.wards, t.flood_scores)
    jobs.feed_state_stream(spark, live, out1, ck1).awaitTermination()
    jobs.rescore_alerts_stream(spark, live, snap, out2, ck2).awaitTermination()
    move_in(files[1:], live)
    for _ in range(2):
        jobs.feed_state_stream(spark, live, out1, ck1).awaitTermination()
        jobs.rescore_alerts_stream(spark, live, snap, out2, ck2).awaitTermination()

    w = fp.parse_weather(t.feed_payloads, distinct=False)
    best = w.groupBy("city_key").agg(F.max_by(F.struct("fetched_at", "rainfall_mm", "forecast_72h",
                                                       "rainfall_24h_mm"), F.struct("fetched_at", "fetch_id")).alias("b"))
    want = best.select(F.col("city_key").alias("city"), "b.fetched_at", "b.rainfall_mm", "b.forecast_72h",
                       "b.rainfall_24h_mm")
    got = jobs.feed_state_final(spark, out1).drop("expired")
    assert rows(got) == rows(want)

    upd = fp.parse_weather(t.feed_payloads).select(F.col("city_key").alias("city"), "fetch_id", "fetched_at",
                                                   "rainfall_mm")
    wards = snap.select(F.col("id").alias("ward_id"), city_key("city").alias("city"), "elevation_m", "drainage_pct",
                        "flood_events_5yr")
    s = readiness_score(F.col("rainfall_mm"), F.col("elevation_m"), F.col("drainage_pct"), F.col("flood_events_5yr"))
    batch = (upd.join(wards, "city").select("fetch_id", "ward_id", "fetched_at", "rainfall_mm", s.alias("score"))
             .withColumn("risk_class", risk_class("score")).where(F.col("risk_class").isin("RED_ALERT", "WATCH_ZONE")))
    got2 = jobs.rescore_alerts_final(spark, out2).select("fetch_id", "ward_id", "fetched_at", "rainfall_mm", "score",
                                                        "risk_class")
    assert rows(got2) == rows(batch)


def test_compacted_log_gives_the_same_result(spark, base, tmp_path):
    t = Tables(spark, base)
    live, files = stage(tmp_path, base, "rainfall_observations")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    snap1, snap2 = str(tmp_path / "snap1"), str(tmp_path / "snap2")
    move_in(files[:1], live)
    jobs.daily_rainfall_stream(spark, live, t.rainfall_stations, out, ckpt).awaitTermination()
    jobs.compact_daily_rainfall(spark, out, snap1)
    move_in(files[1:2], live)
    jobs.daily_rainfall_stream(spark, live, t.rainfall_stations, out, ckpt).awaitTermination()
    jobs.compact_daily_rainfall(spark, out, snap2, previous=snap1)
    move_in(files[2:], live)
    jobs.daily_rainfall_stream(spark, live, t.rainfall_stations, out, ckpt).awaitTermination()
    want = rows(analytics.station_daily_rainfall(spark, base))
    assert rows(jobs.daily_rainfall_final(spark, out, snapshot=snap2)) == want
    assert rows(jobs.daily_rainfall_final(spark, out)) == want


def test_late_reading_is_ingested_once(spark, base, tmp_path):
    t = Tables(spark, base)
    live, files = stage(tmp_path, base, "rainfall_observations", parts=2)
    out, quar, ckpt = str(tmp_path / "out"), str(tmp_path / "quar"), str(tmp_path / "ckpt")
    move_in(files[1:], live)  # the newer half comes first, so the older one is years late
    for _ in range(2):
        for q in jobs.ingest_observations_stream(spark, live, t.rainfall_stations, out, quar, ckpt):
            q.awaitTermination()
        if len(os.listdir(live)) < 2:
            move_in(files[:1], live)
    for q in jobs.ingest_observations_stream(spark, live, t.rainfall_stations, out, quar, ckpt):
        q.awaitTermination()
    want = intake.ingest_rainfall_observations(spark, base, output=False, quarantine=False)
    assert rows(spark.read.parquet(out).select(*intake.OBSERVATION_COLUMNS)) == rows(want)


def test_readings_count_once_however_late(spark, tmp_path):
    """A year-late reading counts; an id delivered again with another day does not, also after a restart."""
    stations = spark.createDataFrame([(1, "Pune ")], "id bigint, city string")
    live, out, clean, quar = (str(tmp_path / name) for name in ("live", "out", "clean", "quar"))
    deliveries = [[(1, 1, "2025-06-01 03:00:00", 5), (2, 1, "2025-06-01 20:00:00", 7), (3, 9, "2025-06-01 03:00:00", 1)],
                  [(1, 1, "2025-06-09 03:00:00", 5), (4, 1, "2024-06-01 03:00:00", 2)], [(4, 1, "2024-06-01 03:00:00", 2)]]
    for rows_of_file in deliveries:
        (spark.createDataFrame([(a, b, t, mm) for a, b, t, mm in rows_of_file], "id long, station_id long, t string, mm int")
              .selectExpr("id", "station_id", "cast(t as timestamp_ntz) observed_at", "cast(mm as decimal(8,2)) rainfall_mm",
                          "cast(null as int) duration_hrs", "cast(null as string) source")
              .coalesce(1).write.mode("append").parquet(live))
        jobs.daily_rainfall_stream(spark, live, stations, out, str(tmp_path / "c1")).awaitTermination()
        for q in jobs.ingest_observations_stream(spark, live, stations, clean, quar, str(tmp_path / "c2")):
            q.awaitTermination()
    assert [(str(day), float(mm), n) for _, day, mm, n in rows(jobs.daily_rainfall_final(spark, out))] == [
        ("2024-06-01", 2.0, 1), ("2025-06-01", 5.0, 1), ("2025-06-02", 7.0, 1)]
    assert [(r[0], str(r[-1])) for r in rows(jobs.ingested_observations(spark, clean))] == [
        (1, "2025-06-01"), (2, "2025-06-01"), (4, "2024-06-01")]
    assert [r["id"] for r in spark.read.parquet(quar).collect()] == [3]


def test_ingest_of_an_empty_table(spark, base, tmp_path):
    for name in ("rainfall_observations", "rainfall_stations"):
        getattr(Tables(spark, base), name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.stream_ingest_observations(spark, str(tmp_path)).count() == 0
    assert jobs.stream_daily_rainfall(spark, str(tmp_path)).count() == 0
    assert intake.ingest_rainfall_observations(spark, str(tmp_path)).count() == 0


def test_class_changes_are_the_same_in_any_order_of_arrival(spark, base, tmp_path):
    t = Tables(spark, base)
    snapshot = str(tmp_path / "snapshot")
    latest_snapshot(t.wards, t.flood_scores).write.parquet(snapshot)
    live, files = stage(tmp_path, base, "feed_payloads", parts=4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for arrived in (files[3:], files[:1], files[2:3], files[1:2], []):
        move_in(arrived, live)
        changes.class_changes_stream(spark, live, spark.read.parquet(snapshot), out, ckpt).awaitTermination()
    final = changes.class_changes_final(spark, out)
    assert assert_same(final, duck(base), changes.CLASS_CHANGES_SQL) > 0


def test_late_payload_takes_back_a_change(spark, tmp_path):
    """Rain of 300 mm, then (late) 0 mm before it: the ward turned red at the second update, not the first."""
    ward = spark.createDataFrame([(1, " Pune", 100, 10, 8, "RED_ALERT"), (2, "pune", None, 10, 8, "SAFE_ZONE")],
                                 "id long, city string, elevation_m int, drainage_pct int, flood_events_5yr int, risk_class string")
    ward.write.parquet(str(tmp_path / "wards"))
    seen = []
    for fetch_id, day, rain in ((7, "2026-03-09", 300), (5, "2025-12-01", 0), (7, "2026-03-09", 300), (6, "2026-03-08", 300)):
        (spark.createDataFrame([(fetch_id, day, f'{{"daily": {{"precipitation_sum": [{rain}]}}}}')], "fetch_id long, day string, payload string")
              .selectExpr("fetch_id", "'weather' feed", "'PUNE' city", "cast(day as timestamp_ntz) fetched_at", "payload")
              .coalesce(1).write.mode("append").parquet(str(tmp_path / "live")))
        changes.class_changes_stream(spark, str(tmp_path / "live"), spark.read.parquet(str(tmp_path / "wards")),
                                     str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
        seen.append([(r.fetch_id, r.old_class, r.new_class) for r in
                     changes.class_changes_final(spark, str(tmp_path / "out")).orderBy("fetched_at").collect()])
    down, up = (5, "RED_ALERT", "WATCH_ZONE"), ("WATCH_ZONE", "RED_ALERT")
    assert seen == [[], [down, (7, *up)], [down, (7, *up)], [down, (6, *up)]]


def test_class_changes_join_only_terms_computed_beforehand(spark):
    """A city's updates meet all its wards, so the pairs must not evaluate the formula from the raw inputs."""
    wards = spark.range(3).selectExpr("id", "'pune' city", "100 elevation_m", "10 drainage_pct", "8 flood_events_5yr",
                                      "'RED_ALERT' risk_class").localCheckpoint()
    steps = spark.range(2).selectExpr("'pune' city", "id fetch_id", "id fetched_at", "300D * id rainfall_mm",
                                      "if(id > 0, 0D, null) rainfall_before").localCheckpoint()
    found = changes.class_changes(steps, wards)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Join") + plan[plan.index("Join"):].index("\n")]
    assert not any(raw in above for raw in ("elevation_m", "drainage_pct", "flood_events_5yr", "rainfall_mm"))
    assert sorted((r.fetch_id, r.ward_id, r.old_class, r.new_class) for r in found.collect()) == [
        (at, ward, *classes) for at, classes in enumerate([("RED_ALERT", "WATCH_ZONE"), ("WATCH_ZONE", "RED_ALERT")]) for ward in range(3)]


def test_repeated_payload_writes_its_alerts_once(spark, tmp_path):
    """The alert table itself has one row per payload and ward, so that readers need not compare all rows."""
    wards = spark.createDataFrame([(1, "pune", 2, 10, 8), (2, "pune", 2, 10, 8)],
                                  "id long, city string, elevation_m int, drainage_pct int, flood_events_5yr int")
    payload = '{"daily": {"precipitation_sum": [300]}}'
    live, out = str(tmp_path / "live"), str(tmp_path / "out")
    for fetch_id in (7, 7, 8):
        (spark.createDataFrame([(fetch_id, payload)], "fetch_id long, payload string")
              .selectExpr("fetch_id", "'weather' feed", "'Pune' city", "timestamp_ntz'2026-03-09 00:00:00' fetched_at", "payload")
              .coalesce(1).write.mode("append").parquet(live))
        jobs.rescore_alerts_stream(spark, live, wards, out, str(tmp_path / "ckpt")).awaitTermination()
    want = [(fetch_id, ward) for fetch_id in (7, 8) for ward in (1, 2)]
    assert sorted((r.fetch_id, r.ward_id) for r in spark.read.parquet(out).collect()) == want
    assert sorted((r.fetch_id, r.ward_id) for r in jobs.rescore_alerts_final(spark, out).collect()) == want


def test_stream_quarantines_days_in_few_files(spark, tmp_path):
    days = 20  # 100 readings a day, all from a station that no table has
    live, clean, quar = (str(tmp_path / name) for name in ("live", "clean", "quar"))
    (spark.range(100 * days).selectExpr("id", "9L station_id", f"timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(int(id % {days})) observed_at",
                                        "cast(1 as decimal(8,2)) rainfall_mm", "24 duration_hrs", "'IMD' source")
          .coalesce(1).write.parquet(live))
    stations = spark.createDataFrame([(1, "Pune")], "id bigint, city string")
    for q in jobs.ingest_observations_stream(spark, live, stations, clean, quar, str(tmp_path / "checkpoint")):
        q.awaitTermination()
    stored = spark.read.parquet(quar)
    assert stored.count() == 100 * days
    assert len(stored.inputFiles()) < days + spark.sparkContext.defaultParallelism
