"""Rollups: platform and city summaries, monthly rainfall, flood history counts.

All are partial + final hash aggregations.  Averages reported to one place
are taken over exact decimals and rounded half away from zero, as SQL
``ROUND`` on numerics does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.functions.cities import city_key
from floodready.functions.numbers import mean_half_up_1dp
from floodready.plans.common import resolve_output, DEFAULT_AS_OF, FIVE_YEARS_SECONDS, seconds, ts, write_table
from floodready.plans.feeds import CITY_FLOOD_HISTORY_SQL, city_flood_history
from floodready.plans.live import LIVE_ROWS_SQL, live_rows
from floodready.plans.wards import LATEST_SNAPSHOT_SQL, latest_snapshot
from floodready.sources.tables import Tables

RED, WATCH, SAFE = "RED_ALERT", "WATCH_ZONE", "SAFE_ZONE"


def _count_if(cond) -> "F.Column":
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _avg_1dp(c) -> "F.Column":
    """Mean over exact decimals (2 places), rounded to 1 place half away from zero."""
    return mean_half_up_1dp(c.cast("decimal(18,2)"), 2)


def platform_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row platform summary over the latest-score snapshot: wards, cities, class counts, mean score,
    peak rain, drainage alerts (drainage below 30) and population."""
    t = Tables(spark, base)
    s = latest_snapshot(t.wards, t.flood_scores)
    return s.agg(
        F.count(F.lit(1)).cast("long").alias("total_wards"),
        F.countDistinct("city").cast("long").alias("cities"),
        _count_if(F.col("risk_class") == RED).alias("red_alert"),
        _count_if(F.col("risk_class") == WATCH).alias("watch_zone"),
        _count_if(F.col("risk_class") == SAFE).alias("safe_zone"),
        _avg_1dp(F.col("score")).alias("avg_readiness_score"),
        F.max("rainfall_mm").alias("peak_rainfall_mm"),
        _count_if(F.col("drainage_pct") < 30).alias("drainage_alerts"),
        F.sum("population").cast("long").alias("total_population"),
    )


def summary_by_city(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city key over the live rows: ward count, live class counts and mean live score and
    rainfall (1 place, half away from zero)."""
    r = live_rows(Tables(spark, base), as_of).withColumn("ckey", city_key("city")).where(F.col("ckey").isNotNull())
    return r.groupBy(F.col("ckey").alias("city")).agg(
        F.count(F.lit(1)).cast("long").alias("wards"),
        _count_if(F.col("risk_class") == RED).alias("red"),
        _count_if(F.col("risk_class") == WATCH).alias("watch"),
        _count_if(F.col("risk_class") == SAFE).alias("safe"),
        _avg_1dp(F.col("score")).cast("double").alias("avg_score"),
        _avg_1dp(F.col("rainfall_mm")).cast("double").alias("avg_rainfall_mm"),
    )


def city_flood_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stored-score summary per city (as stored), worst average first.

    The ordering runs over one row per city spelling, a small table, so its
    single-partition window is bounded by the number of cities.
    """
    t = Tables(spark, base)
    s = latest_snapshot(t.wards, t.flood_scores)
    g = s.groupBy("city").agg(
        F.count(F.lit(1)).cast("long").alias("total_wards"),
        _count_if(F.col("risk_class") == RED).alias("red_alert"),
        _count_if(F.col("risk_class") == WATCH).alias("watch_zone"),
        _count_if(F.col("risk_class") == SAFE).alias("safe_zone"),
        _avg_1dp(F.col("score")).alias("avg_readiness_score"),
        _avg_1dp(F.col("rainfall_mm")).alias("avg_rainfall_mm"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )
    w = Window.orderBy(F.col("avg_readiness_score").asc_nulls_last(), F.col("city").asc_nulls_last())
    return g.withColumn("order_rank", F.row_number().over(w).cast("long"))


def list_cities(spark: SparkSession, base: str) -> DataFrame:
    """Every city with its state and population, matched ward count, red-alert count and mean stored
    score and rainfall; cities without wards get 0, 0, null, null."""
    t = Tables(spark, base)
    snap = latest_snapshot(t.wards, t.flood_scores).select(F.col("city").alias("ward_city"), "id", "score",
                                                          "risk_class", "rainfall_mm")
    c = t.cities.select(F.col("id").alias("city_id"), "name", "state", "population")
    j = c.join(snap, c["name"] == snap["ward_city"], "left")
    return (j.groupBy("city_id", "name", "state", "population").agg(
        F.count("id").cast("long").alias("wards"),
        _count_if(F.col("risk_class") == RED).alias("red_alert"),
        _avg_1dp(F.col("score")).alias("avg_score"),
        _avg_1dp(F.col("rainfall_mm")).alias("avg_rainfall_mm"))
        .orderBy("name"))


def unique_observations(obs: DataFrame) -> DataFrame:
    """Observation rows with re-delivered ids kept once (re-deliveries are exact copies)."""
    return obs.dropDuplicates(["id"])


def monthly_rainfall(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """Per station city, 12 monthly sums over all years and stations (January first)."""
    t = Tables(spark, base)
    o = unique_observations(t.rainfall_observations.select("id", "station_id", "observed_at", "rainfall_mm"))
    s = t.rainfall_stations.select(F.col("id").alias("station_id"), "city").where(F.col("city").isNotNull())
    if city is not None:
        s = s.where(F.col("city") == F.lit(city))
    j = o.join(s, "station_id", "inner").withColumn("m", F.month("observed_at"))
    g = j.groupBy("city").agg(*[F.sum(F.when(F.col("m") == m, F.col("rainfall_mm"))).alias(f"m{m}")
                                for m in range(1, 13)])
    months = F.array(*[F.coalesce(F.round(F.col(f"m{m}"), 2), F.lit(0)).cast("double") for m in range(1, 13)])
    return g.select("city", months.alias("monthly_mm")).orderBy("city")


def distinct_cities(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct non-empty ward city keys with the five-year flood-report count of each (0 when no
    disaster payload)."""
    t = Tables(spark, base)
    keys = (t.wards.select(city_key("city").alias("city"))
            .where(F.col("city").isNotNull() & (F.col("city") != "")).distinct())
    hist = city_flood_history(t.feed_payloads, as_of).select("city", "flood_events_5yr")
    return keys.join(hist, "city", "left").select(
        "city", F.coalesce("flood_events_5yr", F.lit(0)).cast("long").alias("flood_events_5yr"))


def ward_flood_counts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recorded flood events per ward in the five years (1826.25 days) up to ``as_of``; repeated reports
    count again."""
    e = Tables(spark, base).flood_events.select("ward_id", "event_date")
    d = F.col("event_date").cast("timestamp_ntz")
    e = e.where(F.col("ward_id").isNotNull() & (d >= ts(as_of) - seconds(FIVE_YEARS_SECONDS)) & (d <= ts(as_of)))
    return e.groupBy("ward_id").agg(F.count(F.lit(1)).cast("long").alias("events_5yr"))


def local_day(observed_at) -> "F.Column":
    """Calendar day in India Standard Time (UTC+05:30) of a UTC wall-clock time."""
    return F.to_date(observed_at + F.expr("INTERVAL '05:30' HOUR TO MINUTE"))


def clean_city_observations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Non-negative readings of known stations with a city, as (city key, observed_at, rainfall_mm)."""
    s = stations.select(F.col("id").alias("station_id"), city_key("city").alias("city")).where(F.col("city").isNotNull())
    o = obs.where(F.col("rainfall_mm") >= 0).select("id", "station_id", "observed_at", "rainfall_mm")
    return o.join(s, "station_id", "inner")


def station_daily_rainfall(spark: SparkSession, base: str) -> DataFrame:
    """Rain per city key and local (UTC+05:30) day over the whole observation table: re-deliveries once,
    negative amounts and unknown stations dropped."""
    t = Tables(spark, base)
    o = unique_observations(t.rainfall_observations.select("id", "station_id", "observed_at", "rainfall_mm"))
    j = clean_city_observations(o, t.rainfall_stations)
    return (j.groupBy("city", local_day(F.col("observed_at")).alias("day"))
             .agg(F.sum("rainfall_mm").cast("decimal(18,2)").alias("rainfall_mm"),
                  F.count(F.lit(1)).cast("long").alias("readings")))


# ---------------------------------------------------------------- rainfall sheet

REQUIRED_SHEET_COLUMNS = ["date", "city", "rainfall_mm"]
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def read_rainfall_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rainfall sheet from CSV text, every column as a string."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def parse_rainfall_sheet(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check columns and parse a string-typed sheet: (parsed rows, quarantined rows)."""
    missing = [c for c in REQUIRED_SHEET_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"rainfall sheet lacks required columns: {', '.join(missing)}")
    stations = F.col("stations") if "stations" in raw.columns else F.lit(None).cast("string")
    d = F.when(F.col("date").rlike(ISO_DATE), F.call_function("try_to_date", F.col("date"), F.lit("yyyy-MM-dd")))
    amount = F.when(F.col("rainfall_mm").rlike(PLAIN_NUMBER), F.col("rainfall_mm").cast("double"))
    x = raw.select(F.col("date").alias("raw_date"), "city", F.col("rainfall_mm").alias("raw_rainfall_mm"),
                   stations.alias("stations"), d.alias("date"), amount.alias("rainfall_mm"))
    ok = F.col("date").isNotNull() & F.col("rainfall_mm").isNotNull()
    parsed = x.where(ok).select("date", "city", "rainfall_mm", "stations",
                                F.month("date").alias("month"), F.year("date").alias("year"))
    bad = x.where(~ok).select(
        "raw_date", "city", "raw_rainfall_mm", "stations",
        F.when(F.col("date").isNull(), F.lit("unparseable date")).otherwise(F.lit("unparseable amount")).alias("reason"))
    return parsed, bad


def scan_rainfall_csv(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """The monthly rainfall sheet with its columns checked and its dates and amounts parsed; unparseable
    rows go to ``quarantine``."""
    quarantine = resolve_output(spark, quarantine, "rainfall_sheet_rejected", base)
    parsed, bad = parse_rainfall_sheet(Tables(spark, base).rainfall_monthly_raw)
    if quarantine:
        write_table(bad, quarantine)
    return parsed


def city_peak_rainfall(sheet: DataFrame, cities: DataFrame) -> DataFrame:
    """Largest sheet value per city key, 180 for cities without rows."""
    s = (sheet.withColumn("city", city_key("city")).where(F.col("city").isNotNull())
              .groupBy("city").agg(F.max("rainfall_mm").alias("peak")))
    c = cities.select(city_key("name").alias("city")).distinct()
    return c.join(s, "city", "full").select("city", F.coalesce("peak", F.lit(180.0)).alias("peak_rainfall_mm"))


def peak_rainfall(spark: SparkSession, base: str) -> DataFrame:
    """Largest monthly rainfall per city from the sheet (180 where a city has no rows), the rain feature
    of the model."""
    t = Tables(spark, base)
    parsed, _ = parse_rainfall_sheet(t.rainfall_monthly_raw)
    return city_peak_rainfall(parsed, t.cities)


# Reference SQL (DuckDB, tables registered as views under their names).

def _sql_mean_1dp(expr: str) -> str:
    """DuckDB: exact mean of a 2-place value rounded half away from zero to 1 place."""
    p = f"sum(CAST(({expr}) * 100 AS BIGINT))"
    q = f"(count({expr}) * 10)"
    return f"CAST(CAST(sign({p}) * ((2 * abs({p}) + {q}) // (2 * {q})) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1))"


PLATFORM_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_wards, count(DISTINCT city)::BIGINT AS cities,
  count(*) FILTER (WHERE risk_class = 'RED_ALERT')::BIGINT AS red_alert,
  count(*) FILTER (WHERE risk_class = 'WATCH_ZONE')::BIGINT AS watch_zone,
  count(*) FILTER (WHERE risk_class = 'SAFE_ZONE')::BIGINT AS safe_zone,
  {_sql_mean_1dp("score")} AS avg_readiness_score,
  max(rainfall_mm) AS peak_rainfall_mm,
  count(*) FILTER (WHERE drainage_pct < 30)::BIGINT AS drainage_alerts,
  sum(population)::BIGINT AS total_population
FROM ({LATEST_SNAPSHOT_SQL})
"""

CITY_FLOOD_SUMMARY_SQL = f"""
WITH g AS (
  SELECT city, count(*)::BIGINT AS total_wards,
    count(*) FILTER (WHERE risk_class = 'RED_ALERT')::BIGINT AS red_alert,
    count(*) FILTER (WHERE risk_class = 'WATCH_ZONE')::BIGINT AS watch_zone,
    count(*) FILTER (WHERE risk_class = 'SAFE_ZONE')::BIGINT AS safe_zone,
    {_sql_mean_1dp("score")} AS avg_readiness_score,
    {_sql_mean_1dp("rainfall_mm")} AS avg_rainfall_mm,
    max(score) AS max_score, min(score) AS min_score
  FROM ({LATEST_SNAPSHOT_SQL}) GROUP BY city)
SELECT *, row_number() OVER (ORDER BY avg_readiness_score NULLS LAST, city NULLS LAST)::BIGINT AS order_rank FROM g
"""

LIST_CITIES_SQL = f"""
SELECT c.id AS city_id, c.name, c.state, c.population, count(l.id)::BIGINT AS wards,
  count(*) FILTER (WHERE l.risk_class = 'RED_ALERT')::BIGINT AS red_alert,
  {_sql_mean_1dp("l.score")} AS avg_score,
  {_sql_mean_1dp("l.rainfall_mm")} AS avg_rainfall_mm
FROM cities c LEFT JOIN ({LATEST_SNAPSHOT_SQL}) l ON l.city = c.name
GROUP BY c.id, c.name, c.state, c.population
"""

MONTHLY_RAINFALL_SQL = """
WITH o AS (SELECT DISTINCT ON (id) id, station_id, observed_at, rainfall_mm FROM rainfall_observations),
g AS (SELECT s.city, month(o.observed_at) AS m, sum(o.rainfall_mm) AS t
      FROM o JOIN rainfall_stations s ON o.station_id = s.id WHERE s.city IS NOT NULL GROUP BY 1, 2)
SELECT city, [""" + ", ".join(
    f"CAST(coalesce(round(max(t) FILTER (WHERE m = {m}), 2), 0) AS DOUBLE)" for m in range(1, 13)) + """] AS monthly_mm
FROM g GROUP BY city
"""

WARD_FLOOD_COUNTS_SQL = """
SELECT ward_id, count(*)::BIGINT AS events_5yr FROM flood_events
WHERE ward_id IS NOT NULL
  AND CAST(event_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 00:00:00' - to_seconds(157788000)
  AND CAST(event_date AS TIMESTAMP) <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY ward_id
"""

STATION_DAILY_RAINFALL_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM rainfall_observations),
s AS (SELECT id, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city FROM rainfall_stations)
SELECT s.city, CAST(o.observed_at + INTERVAL 330 MINUTE AS DATE) AS day,
       CAST(sum(o.rainfall_mm) AS DECIMAL(18,2)) AS rainfall_mm, count(*)::BIGINT AS readings
FROM o JOIN s ON o.station_id = s.id
WHERE o.rainfall_mm >= 0 AND s.city IS NOT NULL
GROUP BY 1, 2
"""

RAINFALL_SHEET_SQL = """
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, city, TRY_CAST(rainfall_mm AS DOUBLE) AS rainfall_mm,
       stations, CAST(month(try_strptime(date, '%Y-%m-%d')) AS INTEGER) AS month,
       CAST(year(try_strptime(date, '%Y-%m-%d')) AS INTEGER) AS year
FROM rainfall_monthly_raw
WHERE regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(rainfall_mm, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
"""

PEAK_RAINFALL_SQL = f"""
WITH s AS (SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city, max(rainfall_mm) AS peak
           FROM ({RAINFALL_SHEET_SQL}) WHERE city IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS city FROM cities)
SELECT coalesce(c.city, s.city) AS city, coalesce(s.peak, 180e0) AS peak_rainfall_mm
FROM c FULL JOIN s ON c.city = s.city
"""

DISTINCT_CITIES_SQL = f"""
WITH k AS (SELECT DISTINCT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city FROM wards
           WHERE city IS NOT NULL AND lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) <> ''),
h AS ({CITY_FLOOD_HISTORY_SQL})
SELECT k.city, coalesce(h.flood_events_5yr, 0)::BIGINT AS flood_events_5yr FROM k LEFT JOIN h ON h.city = k.city
"""

SUMMARY_BY_CITY_SQL = f"""
WITH r AS (SELECT *, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS k FROM ({LIVE_ROWS_SQL}))
SELECT k AS city, count(*)::BIGINT AS wards,
  count(*) FILTER (WHERE risk_class = 'RED_ALERT')::BIGINT AS red,
  count(*) FILTER (WHERE risk_class = 'WATCH_ZONE')::BIGINT AS watch,
  count(*) FILTER (WHERE risk_class = 'SAFE_ZONE')::BIGINT AS safe,
  CAST({_sql_mean_1dp("CAST(score AS DECIMAL(18,2))")} AS DOUBLE) AS avg_score,
  CAST({_sql_mean_1dp("CAST(rainfall_mm AS DECIMAL(18,2))")} AS DOUBLE) AS avg_rainfall_mm
FROM r WHERE k IS NOT NULL GROUP BY k
"""
