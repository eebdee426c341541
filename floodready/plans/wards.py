"""Stored score history: latest snapshots, joins to wards and alerts, rankings.

``flood_scores`` is the score history (one row per ward and computation).
The jobs here read it as stored; live rescoring is in ``plans.live``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.operators.latest import newest_per_key, newest_with_ties
from floodready.operators.ordering import with_position
from floodready.plans.common import resolve_output, ts, write_table
from floodready.sources.tables import Tables

SNAPSHOT_COLUMNS = ["id", "name", "city", "lat", "lng", "population", "score", "risk_class", "rainfall_mm",
                    "elevation_m", "drainage_pct", "flood_events_5yr", "ml_probability", "computed_at"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """One newest row per ward: greatest computed_at (nulls last), ties by highest id."""
    return newest_per_key(scores, "ward_id", "computed_at", "id")


def latest_ward_scores(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one newest score row per ward (nulls last, ties by highest id)."""
    s = Tables(spark, base).flood_scores.select("ward_id", "computed_at", "id", "score")
    return latest_scores(s).select("ward_id", F.col("id").alias("score_id"), "computed_at", "score")


def latest_scores_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """All score rows at each ward's newest non-null time."""
    s = Tables(spark, base).flood_scores.select("id", "ward_id", "computed_at")
    return newest_with_ties(s, "ward_id", "computed_at").select(F.col("id").alias("score_id"), "ward_id", "computed_at")


def latest_snapshot(wards: DataFrame, scores: DataFrame) -> DataFrame:
    """The latest-score snapshot: one row per scored ward with its attributes."""
    latest = latest_scores(scores.select("ward_id", "computed_at", "id", "score", "risk_class", "rainfall_mm",
                                         "elevation_m", "drainage_pct", "flood_events_5yr", "ml_probability"))
    w = wards.select("id", "name", "city", F.col("centroid.lat").alias("lat"),
                     F.col("centroid.lon").alias("lng"), "population")
    j = w.join(latest.drop("id").withColumnRenamed("ward_id", "id"), "id", "inner")
    return j.select(*SNAPSHOT_COLUMNS)


def materialize_latest_scores(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Latest-score snapshot; when ``output`` is given it is overwritten whole and read back.

    The id is checked unique on the written table (it is by construction:
    one row per ward from an aggregate, joined to unique ward ids).
    """
    output = resolve_output(spark, output, "latest_ward_scores", base)
    t = Tables(spark, base)
    snap = latest_snapshot(t.wards, t.flood_scores)
    if output:
        write_table(snap, output)
        snap = spark.read.parquet(output)
        dup = snap.groupBy("id").count().where("count > 1").limit(1).count()
        if dup:
            raise ValueError("latest-score snapshot has a repeated ward id")
    return snap


def wards_with_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every score row joined to its ward; unknown wards and unscored wards drop out."""
    t = Tables(spark, base)
    s = t.flood_scores.select(F.col("id").alias("score_id"), "ward_id", "score", "risk_class", "computed_at")
    w = t.wards.select(F.col("id").alias("ward_id"), "name", "city")
    return s.join(w, "ward_id", "inner").select("score_id", "ward_id", "name", "city", "score", "risk_class",
                                                "computed_at")


def alerts_with_wards(spark: SparkSession, base: str) -> DataFrame:
    """Every alert with its ward's name and city."""
    t = Tables(spark, base)
    a = t.flood_alerts.select("id", "ward_id", "severity", "issued_at", "active")
    w = t.wards.select(F.col("id").alias("ward_id"), F.col("name").alias("ward_name"), "city")
    return a.join(w, "ward_id", "inner").select("id", "ward_id", "ward_name", "city", "severity", "issued_at",
                                                "active")


def observations_with_stations(spark: SparkSession, base: str) -> DataFrame:
    """Every observation with its station's code and city (by numeric station id)."""
    t = Tables(spark, base)
    o = t.rainfall_observations.select("id", "station_id", "observed_at", "rainfall_mm")
    s = t.rainfall_stations.select(F.col("id").alias("station_id"), F.col("station_id").alias("station_code"), "city")
    return o.join(s, "station_id", "inner").select("id", "station_id", "station_code", "city", "observed_at",
                                                   "rainfall_mm")


def cities_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Every city with each matching latest ward score, keeping cities without wards."""
    t = Tables(spark, base)
    snap = latest_snapshot(t.wards, t.flood_scores).select(F.col("city").alias("ward_city"),
                                                          F.col("id").alias("ward_id"), "score")
    c = t.cities.select(F.col("id").alias("city_id"), F.col("name").alias("city"))
    return c.join(snap, c["city"] == snap["ward_city"], "left").select("city_id", "city", "ward_id", "score")


def rank_wards(spark: SparkSession, base: str) -> DataFrame:
    """Latest stored scores ranked least ready first."""
    s = Tables(spark, base).flood_scores.select("ward_id", "computed_at", "id", "score")
    latest = latest_scores(s).select("ward_id", "score")
    return with_position(latest, [F.col("score").asc_nulls_last(), F.col("ward_id").asc()], "rank")


def alert_ids(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive alert numbers from 100 over red and watch latest scores in score order."""
    s = Tables(spark, base).flood_scores.select("ward_id", "computed_at", "id", "score", "risk_class")
    latest = latest_scores(s).where(F.col("risk_class").isin("RED_ALERT", "WATCH_ZONE")).select("ward_id", "score")
    return with_position(latest, [F.col("score").asc_nulls_last(), F.col("ward_id").asc()], "alert_id", start=100)


def active_alerts(spark: SparkSession, base: str, as_of=None, limit: int = 20) -> DataFrame:
    """The newest active alerts (a top-k report: ``limit`` rows, 20 by default)."""
    t = Tables(spark, base)
    a = t.flood_alerts.where(F.col("active") == F.lit(True))
    if as_of is not None:
        a = a.where(~(F.col("expires_at") <= ts(as_of)) | F.col("expires_at").isNull())
    a = a.select("id", "ward_id", "severity", "issued_at")
    w = t.wards.select(F.col("id").alias("ward_id"), F.col("name").alias("ward_name"), "city")
    j = a.join(w, "ward_id", "inner")
    top = j.orderBy(F.col("issued_at").desc_nulls_last(), F.col("id").desc()).limit(limit)
    # The top-k is at most ``limit`` rows, so numbering it in one partition is bounded.
    w1 = Window.orderBy(F.col("issued_at").desc_nulls_last(), F.col("id").desc())
    return top.select("id", "ward_name", "city", "severity", "issued_at",
                      F.row_number().over(w1).cast("int").alias("position"))


def alert_expiry_audit(spark: SparkSession, base: str, as_of="2026-07-01 00:00:00") -> DataFrame:
    """Alerts still active although they expired before ``as_of``, with the hours overdue."""
    a = Tables(spark, base).flood_alerts
    a = a.where((F.col("active") == F.lit(True)) & F.col("expires_at").isNotNull()
                & (F.col("expires_at") <= ts(as_of)))
    hours = (F.unix_micros(ts(as_of).cast("timestamp")) - F.unix_micros(F.col("expires_at").cast("timestamp"))) / F.lit(3.6e9)
    return a.select("id", "ward_id", "expires_at", hours.cast("double").alias("hours_overdue"))


# Reference SQL (DuckDB, tables registered as views under their names).

LATEST_ROW_PER_WARD_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ward_id ORDER BY computed_at DESC NULLS LAST, id DESC) AS rn
  FROM flood_scores WHERE ward_id IS NOT NULL) WHERE rn = 1
"""

LATEST_WARD_SCORES_SQL = f"""
SELECT ward_id, id AS score_id, computed_at, score FROM ({LATEST_ROW_PER_WARD_SQL})
"""

LATEST_SCORES_WITH_TIES_SQL = """
SELECT f.id AS score_id, f.ward_id, f.computed_at
FROM flood_scores f
JOIN (SELECT ward_id, max(computed_at) AS m FROM flood_scores
      WHERE ward_id IS NOT NULL AND computed_at IS NOT NULL GROUP BY ward_id) g
  ON f.ward_id = g.ward_id AND f.computed_at = g.m
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT w.id, w.name, w.city, w.centroid.lat AS lat, w.centroid.lon AS lng, w.population, l.score,
       l.risk_class, l.rainfall_mm, l.elevation_m, l.drainage_pct, l.flood_events_5yr, l.ml_probability,
       l.computed_at
FROM wards w JOIN ({LATEST_ROW_PER_WARD_SQL}) l ON l.ward_id = w.id
"""

WARDS_WITH_SCORES_SQL = """
SELECT f.id AS score_id, f.ward_id, w.name, w.city, f.score, f.risk_class, f.computed_at
FROM flood_scores f JOIN wards w ON f.ward_id = w.id
"""

ALERTS_WITH_WARDS_SQL = """
SELECT a.id, a.ward_id, w.name AS ward_name, w.city, a.severity, a.issued_at, a.active
FROM flood_alerts a JOIN wards w ON a.ward_id = w.id
"""

OBSERVATIONS_WITH_STATIONS_SQL = """
SELECT o.id, o.station_id, s.station_id AS station_code, s.city, o.observed_at, o.rainfall_mm
FROM rainfall_observations o JOIN rainfall_stations s ON o.station_id = s.id
"""

CITIES_LEFT_JOIN_SQL = f"""
SELECT c.id AS city_id, c.name AS city, l.id AS ward_id, l.score
FROM cities c LEFT JOIN ({LATEST_SNAPSHOT_SQL}) l ON l.city = c.name
"""

RANK_WARDS_SQL = f"""
SELECT ward_id, score, row_number() OVER (ORDER BY score NULLS LAST, ward_id) AS rank
FROM ({LATEST_ROW_PER_WARD_SQL})
"""

ALERT_IDS_SQL = f"""
SELECT ward_id, score, 99 + row_number() OVER (ORDER BY score NULLS LAST, ward_id) AS alert_id
FROM ({LATEST_ROW_PER_WARD_SQL}) WHERE risk_class IN ('RED_ALERT', 'WATCH_ZONE')
"""

ACTIVE_ALERTS_SQL = """
SELECT * FROM (
  SELECT a.id, w.name AS ward_name, w.city, a.severity, a.issued_at,
         CAST(row_number() OVER (ORDER BY a.issued_at DESC NULLS LAST, a.id DESC) AS INTEGER) AS position
  FROM flood_alerts a JOIN wards w ON a.ward_id = w.id WHERE a.active)
WHERE position <= 20
"""

ALERT_EXPIRY_AUDIT_SQL = """
SELECT id, ward_id, expires_at,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(expires_at)) / 3600000000.0 AS hours_overdue
FROM flood_alerts
WHERE active AND expires_at IS NOT NULL AND expires_at <= TIMESTAMP '2026-07-01 00:00:00'
"""
