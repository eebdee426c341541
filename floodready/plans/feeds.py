"""City-level views of the landed feeds: weather, drainage, flood history, elevation.

Each job picks, per city key, the newest usable payload with a ``max_by``
aggregate (partial aggregation absorbs a city that lands most payloads), and
parses only what the answer needs.  Freshness rules follow the feeds' cache
lifetimes: weather, OSM and disaster values hold for 30 minutes, elevation
responses for a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.functions.cities import baseline_drainage, baseline_flood_count, baseline_rain, city_key
from floodready.functions.geo import lines_length_m
from floodready.functions.numbers import clamp, round_half_even
from floodready.functions.scoring import band_elevation, low_lying_pct
from floodready.plans.common import (resolve_output, DEFAULT_AS_OF, ELEVATION_TTL_SECONDS, FEED_TTL_SECONDS,
                                     FIVE_YEARS_SECONDS, seconds, ts, write_table)
from floodready.sources import feeds as fp
from floodready.sources.tables import Tables


def _newest(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Per key the row with the greatest (fetched_at, fetch_id)."""
    order = F.struct("fetched_at", "fetch_id")
    packed = F.struct(*value_cols, "fetched_at", "fetch_id")
    return (df.groupBy(key).agg(F.max_by(packed, order).alias("_n"))
              .select(key, *[F.col(f"_n.{c}").alias(c) for c in value_cols + ["fetched_at", "fetch_id"]]))


# ---------------------------------------------------------------- weather

def city_weather(feeds: DataFrame, cities: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per cities row: today's rain, forecast and 24 h sum from the freshest weather payload, else baseline."""
    # Pick the newest parseable payload per city first; only the winners are read for values.
    # Older payloads are never used, so their time keeps them out of the scan.
    recent = feeds.where(F.col("fetched_at") > ts(as_of) - seconds(FEED_TTL_SECONDS))
    w = fp.feed_of(recent, "weather", as_of).select("city_key", "fetched_at", "fetch_id", "payload")
    newest = _newest(w, "city_key", ["payload"])
    vals = fp.weather_values(fp.parsed_payload(F.col("payload")), F.col("city_key"))
    newest = newest.select("city_key", "fetched_at", "fetch_id", *[c.alias(n) for n, c in vals.items()])
    keys = cities.select(city_key("name").alias("city"))
    j = keys.join(newest, keys["city"] == newest["city_key"], "left")
    fresh = F.col("fetched_at").isNotNull() & (F.col("fetched_at") > ts(as_of) - seconds(FEED_TTL_SECONDS))
    zeros = F.array(F.lit(0.0), F.lit(0.0), F.lit(0.0))
    return j.select(
        "city",
        F.when(fresh, F.col("rainfall_mm")).otherwise(round_half_even(baseline_rain(F.col("city")), 2)).alias("rainfall_mm"),
        F.when(fresh, F.col("forecast_72h")).otherwise(zeros).alias("forecast_72h"),
        F.when(fresh, F.col("rainfall_24h_mm")).alias("rainfall_24h_mm"),
        F.when(fresh, F.lit("feed")).otherwise(F.lit("baseline")).alias("source"),
        F.when(fresh, F.col("fetched_at")).alias("fetched_at"),
    )


def refresh_city_weather(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """City weather snapshot; written to ``output`` when given."""
    output = resolve_output(spark, output, "city_weather", base)
    t = Tables(spark, base)
    df = city_weather(t.feed_payloads, t.cities, as_of)
    if output:
        write_table(df, output)
        return spark.read.parquet(output)
    return df


def parse_forecast(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Every landed weather payload parsed; unparseable ones go to ``quarantine`` when given."""
    quarantine = resolve_output(spark, quarantine, "weather_payloads_rejected", base)
    t = Tables(spark, base)
    if quarantine:
        write_table(fp.unparseable(t.feed_payloads, "weather"), quarantine)
    w = fp.parse_weather(t.feed_payloads)
    return w.select("fetch_id", "city", "fetched_at", "rainfall_mm", "forecast_72h", "rainfall_24h_mm")


def rainfall_24h(spark: SparkSession, base: str) -> DataFrame:
    """Sum of the first 24 hourly precipitation values of every parseable weather payload, to 2 places."""
    return fp.parse_weather(Tables(spark, base).feed_payloads).select("fetch_id", "rainfall_24h_mm")


# ---------------------------------------------------------------- OSM drainage

def city_drainage(feeds: DataFrame, as_of=DEFAULT_AS_OF, waterway_pattern: str | None = None) -> DataFrame:
    """Per city key, drain length and 0-100 score from the newest parseable OSM payload."""
    osm = fp.feed_of(feeds, "osm", as_of).select("city_key", "fetched_at", "fetch_id", "payload")
    newest = _newest(osm, "city_key", ["payload"])
    ways = fp.osm_ways(fp.osm_elements(fp.parsed_payload(F.col("payload"))), waterway_pattern)
    lines = newest.select(F.col("city_key").alias("city"), "fetched_at",
                          F.transform(ways, lambda w: w["geometry"]).alias("lines"))
    measured = lines.select("city", "fetched_at", lines_length_m(F.col("lines")).alias("total_length_m"),
                            F.size("lines").cast("long").alias("line_count"))
    raw_score = clamp(F.col("total_length_m") / F.lit(300000.0) * F.lit(100.0), 0.0, 100.0)
    return measured.select("city", "total_length_m", "line_count", raw_score.alias("raw_score"),
                           round_half_even(raw_score, 2).alias("drainage_score"), "fetched_at")


def city_drainage_score(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                        waterway_pattern: str | None = None) -> DataFrame:
    """Per city key, drain length and 0-100 drainage score from the newest parseable OSM payload at
    ``as_of``."""
    return city_drainage(Tables(spark, base).feed_payloads, as_of, waterway_pattern).drop("raw_score")


def parse_osm_ways(spark: SparkSession, base: str) -> DataFrame:
    """Every OSM way with at least two vertices from the landed payloads, with its position, id,
    waterway tag and vertices."""
    w = fp.parse_osm_ways(Tables(spark, base).feed_payloads)
    return w.select("fetch_id", "position", "osm_id", "waterway", "vertices")


def drain_features(feeds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ways of each city's newest OSM payload as GeoJSON LineString features."""
    osm = fp.feed_of(feeds, "osm", as_of).select("city_key", "fetched_at", "fetch_id", "payload")
    newest = _newest(osm, "city_key", ["payload"])
    ways = newest.select(F.col("city_key").alias("city"),
                         F.explode(fp.osm_ways(fp.osm_elements(fp.parsed_payload(F.col("payload"))))).alias("w"))
    waterway = F.coalesce(F.try_element_at(F.col("w.tags"), F.lit("waterway")), F.lit("unknown"))
    coords = F.transform("w.geometry", lambda p: F.array(p["lon"], p["lat"]))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.col("w.id").alias("osm_id"), waterway.alias("waterway")).alias("properties"),
        F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")).alias("geometry"),
    ), {"ignoreNullFields": "false"})
    return ways.select("city", F.col("w.id").alias("osm_id"), waterway.alias("waterway"), feature.alias("feature"))


def write_feature_collections(features: DataFrame, output: str) -> None:
    """One GeoJSON FeatureCollection file per city under ``output/city=<key>/``.

    Features are grouped per city by the writer's partitioning; each city's
    file is assembled from its own features only.
    """
    fc = features.groupBy("city").agg(F.concat(
        F.lit('{"type":"FeatureCollection","features":['),
        F.array_join(F.sort_array(F.collect_list("feature")), ","),
        F.lit("]}")).alias("value"))
    fc.repartition("city").write.mode("overwrite").partitionBy("city").text(output)


def export_drain_geojson(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Each city's newest OSM drain ways as GeoJSON features; with ``output``, one FeatureCollection
    file per city."""
    df = drain_features(Tables(spark, base).feed_payloads, as_of)
    if output:
        write_feature_collections(df, output)
    return df


# ---------------------------------------------------------------- disaster history

def five_year_count(created: "F.Column", as_of_col) -> "F.Column":
    """Number of created times that are unknown or within five years (1826.25 days) before
    ``as_of_col``."""
    cutoff = as_of_col - seconds(FIVE_YEARS_SECONDS)
    return F.size(F.filter(created, lambda c: c.isNull() | (c >= cutoff))).cast("long")


def city_flood_history(feeds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city key, five-year and total report counts from the newest parseable disaster payload at
    ``as_of``."""
    d = fp.feed_of(feeds, "disaster", as_of).select("city_key", "fetched_at", "fetch_id", "payload")
    newest = _newest(d, "city_key", ["payload"])
    created = fp.created_times(fp.parsed_payload(F.col("payload")))
    return newest.select(F.col("city_key").alias("city"),
                         five_year_count(created, ts(as_of)).alias("flood_events_5yr"),
                         F.size(created).cast("long").alias("total_reports_matched"),
                         "fetched_at")


def flood_history_count(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Five-year flood-report count and total report count per city from its newest disaster payload."""
    return city_flood_history(Tables(spark, base).feed_payloads, as_of)


def parse_disaster_reports(spark: SparkSession, base: str) -> DataFrame:
    """One row per report item of every parseable disaster payload, with creation time and severity
    text."""
    r = fp.parse_disaster_reports(Tables(spark, base).feed_payloads)
    return r.select("fetch_id", "item_index", "city", "created_at", "severity")


def report_created_at(spark: SparkSession, base: str) -> DataFrame:
    """Creation time of every disaster report item (literal dotted date keys, then the top-level date)."""
    return parse_disaster_reports(spark, base).select("fetch_id", "item_index", "created_at")


def recent_major_reports(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, major_only: bool = False) -> DataFrame:
    """Report items created within five years of ``as_of`` or undated; ``major_only`` keeps severities
    mentioning major."""
    r = fp.parse_disaster_reports(Tables(spark, base).feed_payloads)
    keep = F.col("created_at").isNull() | (F.col("created_at") >= ts(as_of) - seconds(FIVE_YEARS_SECONDS))
    if major_only:
        keep = keep & F.lower(F.coalesce(F.col("severity"), F.lit(""))).contains("major")
    return r.where(keep).select("fetch_id", "item_index", "city", "created_at")


def scan_flood_hazard(spark: SparkSession, base: str) -> DataFrame:
    """One row per feature of the landed hazard GeoJSON collections: type, point or rings, year,
    severity, city."""
    return fp.parse_hazard(Tables(spark, base).feed_payloads)


# ---------------------------------------------------------------- elevation

def parse_elevation(spark: SparkSession, base: str) -> DataFrame:
    """Each requested elevation location paired with the returned value at the same position."""
    return fp.parse_elevation(Tables(spark, base).feed_payloads)


def _cell(c) -> "F.Column":
    """0.01-degree cell index of a coordinate (rounded to 2 places, half to even)."""
    return F.rint(round_half_even(c, 2) * F.lit(100.0)).cast("long")


def known_elevation_cells(feeds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per 0.01-degree cell the newest returned elevation still within a day of ``as_of``."""
    recent = feeds.where((F.col("fetched_at") <= ts(as_of))
                         & (F.col("fetched_at") >= ts(as_of) - seconds(ELEVATION_TTL_SECONDS)))
    p = fp.parse_elevation(recent).where(F.col("elevation").isNotNull())
    p = p.select(_cell(F.col("lat")).alias("cell_lat"), _cell(F.col("lng")).alias("cell_lng"), "elevation",
                 F.struct("fetched_at", "fetch_id", (-F.col("position")).alias("neg_pos")).alias("o"))
    return p.groupBy("cell_lat", "cell_lng").agg(F.max_by("elevation", "o").alias("elevation"))


def points_elevation(points: DataFrame, id_col: str, point_col: str, feeds: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Elevation at every point: the known 0.01-degree cell value, else the latitude band.

    Any number of points; each is one equi-join lookup on its cell key, so a batch of points
    costs one join however many there are.
    """
    w = (points.where(F.col(point_col).isNotNull())
               .select(F.col(id_col).alias(id_col), F.col(f"{point_col}.lat").alias("lat"),
                       _cell(F.col(f"{point_col}.lat")).alias("cell_lat"),
                       _cell(F.col(f"{point_col}.lon")).alias("cell_lng")))
    cells = known_elevation_cells(feeds, as_of)
    j = w.join(cells, ["cell_lat", "cell_lng"], "left")
    return j.select(id_col,
                    F.coalesce(F.col("elevation"), band_elevation(F.col("lat"))).alias("elevation_m"),
                    F.when(F.col("elevation").isNotNull(), F.lit("feed")).otherwise(F.lit("fallback")).alias("source"))


def centroid_elevation(wards: DataFrame, feeds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Elevation at every ward centroid (feed cell value, else the latitude band)."""
    return points_elevation(wards.withColumnRenamed("id", "ward_id"), "ward_id", "centroid", feeds, as_of)


def report_location_elevation(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Elevation and estimated low-lying share at every citizen drain-report location.

    Reports from low ground are where a blocked drain floods first; this ranks tickets for
    inspection alongside their ward's readiness.
    """
    t = Tables(spark, base)
    e = points_elevation(t.drain_reports.withColumnRenamed("id", "report_id"), "report_id", "location",
                         t.feed_payloads, as_of)
    return e.select("report_id", "elevation_m", low_lying_pct(F.col("elevation_m")).alias("low_lying_pct"),
                    "source")


def elevation_lookup(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Elevation for every ward centroid from landed responses within a day of ``as_of``, else the
    latitude band."""
    t = Tables(spark, base)
    return centroid_elevation(t.wards, t.feed_payloads, as_of)


def ward_elevation_profile(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ward: centroid elevation, estimated minimum (0.6 of it), low-lying share and the value's
    source."""
    e = elevation_lookup(spark, base, as_of)
    return e.select("ward_id", "elevation_m", (F.lit(0.6) * F.col("elevation_m")).alias("min_elevation"),
                    low_lying_pct(F.col("elevation_m")).alias("low_lying_pct"), "source")


def elevation_band_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Fallback elevation of every ward centroid from the fixed latitude bands."""
    w = Tables(spark, base).wards.where(F.col("centroid").isNotNull())
    return w.select(F.col("id").alias("ward_id"), band_elevation(F.col("centroid.lat")).alias("elevation_m"))


# ---------------------------------------------------------------- as-of freshness

def live_values(feeds: DataFrame) -> DataFrame:
    """What each parseable payload says of the live scoring inputs of its city: ``rain``, ``drain`` or ``created``."""
    wx = fp.feed_of(feeds, "weather")
    wx = wx.select("city_key", "fetched_at", "fetch_id", F.lit("weather").alias("feed"),
                   fp.weather_values(F.col("v"), F.col("city_key"))["rainfall_mm"].alias("rain"),
                   F.lit(None).cast("double").alias("drain"),
                   F.lit(None).cast("array<timestamp_ntz>").alias("created"))
    osm = fp.feed_of(feeds, "osm")
    ways = fp.osm_ways(fp.osm_elements(F.col("v")))
    total = lines_length_m(F.transform(ways, lambda w: w["geometry"]))
    osm = osm.select("city_key", "fetched_at", "fetch_id", F.lit("osm").alias("feed"),
                     F.lit(None).cast("double").alias("rain"),
                     round_half_even(clamp(total / F.lit(300000.0) * F.lit(100.0), 0.0, 100.0), 2).alias("drain"),
                     F.lit(None).cast("array<timestamp_ntz>").alias("created"))
    dis = fp.feed_of(feeds, "disaster")
    dis = dis.select("city_key", "fetched_at", "fetch_id", F.lit("disaster").alias("feed"),
                     F.lit(None).cast("double").alias("rain"), F.lit(None).cast("double").alias("drain"),
                     fp.created_times(F.col("v")).alias("created"))
    return wx.unionByName(osm).unionByName(dis)


def feed_values_asof(feeds: DataFrame, cities: DataFrame) -> DataFrame:
    """For every city and every landed fetch time t: the fresh feed values at t, else baselines.

    Freshness bounds the look-back to 1800 s, so the as-of join becomes an
    equi-join on (city, 30-minute bucket): each payload is offered to its own
    bucket and the next one, and the newest payload no later than t wins.
    """
    ttl = FEED_TTL_SECONDS
    times = feeds.select(F.col("fetched_at").alias("t")).distinct()
    city_list = cities.select(F.collect_set(city_key("name"))).scalar()
    queries = times.select(F.explode(city_list).alias("city"), "t")
    queries = queries.withColumn("bucket", F.floor(F.unix_seconds(F.col("t").cast("timestamp")) / F.lit(ttl)))

    values = live_values(feeds)
    base_bucket = F.floor(F.unix_seconds(F.col("fetched_at").cast("timestamp")) / F.lit(ttl))
    values = values.withColumn("bucket", F.explode(F.array(base_bucket, base_bucket + 1)))

    cond = ((queries["city"] == values["city_key"]) & (queries["bucket"] == values["bucket"])
            & (values["fetched_at"] <= queries["t"])
            & (values["fetched_at"] > queries["t"] - seconds(ttl)))
    j = queries.join(values, cond, "left")
    order = F.struct("fetched_at", "fetch_id")

    def newest_of(feed: str, col: str):
        return F.max_by(F.when(F.col("feed") == feed, F.col(col)),
                        F.when(F.col("feed") == feed, order))

    agg = j.groupBy(queries["city"], queries["t"]).agg(
        newest_of("weather", "rain").alias("rain"),
        F.max(F.when(F.col("feed") == "weather", F.lit(True))).alias("has_rain"),
        newest_of("osm", "drain").alias("drain"),
        F.max(F.when(F.col("feed") == "osm", F.lit(True))).alias("has_drain"),
        newest_of("disaster", "created").alias("created"),
    )
    return agg.select(
        "city", "t",
        F.when(F.col("has_rain"), F.col("rain")).otherwise(baseline_rain(F.col("city"))).alias("rainfall_mm"),
        F.when(F.col("has_drain"), F.col("drain")).otherwise(baseline_drainage(F.col("city"))).alias("drainage_score"),
        F.coalesce(five_year_count(F.col("created"), F.col("t")), F.lit(0).cast("long")).alias("flood_events_5yr"),
    )


def fresh_feed_asof(spark: SparkSession, base: str) -> DataFrame:
    """For every city and every landed fetch time: fresh weather rain, drainage score and flood count,
    else baselines."""
    t = Tables(spark, base)
    return feed_values_asof(t.feed_payloads, t.cities)


def conditions_timeline(feeds: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city the stretches of time in which its three live inputs stay the same, without gaps.

    A value changes when a payload comes and when it expires, so the result grows with the payloads.
    A payload counts for less than 1800 s; each day of a city therefore needs only its own payloads
    and those of the 1800 s before it, and a city with very many payloads spreads over its days.
    """
    ttl = seconds(FEED_TTL_SECONDS)
    names = cities.select(city_key("name").alias("city")).where("city is not null").distinct()
    start = feeds.agg(F.min("fetched_at").alias("t"))
    order = F.struct("t", "fetch_id")
    values = live_values(feeds).select(
        F.col("city_key").alias("city"), F.col("fetched_at").alias("t"), "fetch_id", "feed", "rain", "drain",
        F.coalesce(five_year_count(F.col("created"), F.col("fetched_at")), F.lit(0)).cast("long").alias("floods"))
    values = values.join(names, "city", "left_semi")

    def newest(feed: str, column: str):
        return F.max_by(F.when(F.col("feed") == feed, F.struct("t", F.col(column).alias("value"))),
                        F.when(F.col("feed") == feed, order))

    feeds_and_values = {"weather": "rain", "osm": "drain", "disaster": "floods"}
    moments = (values.unionByName(values.select("city", (F.col("t") + ttl).alias("t")), allowMissingColumns=True)
                     .unionByName(names.crossJoin(F.broadcast(start)), allowMissingColumns=True)  # one row
                     .groupBy("city", "t").agg(*[newest(feed, column).alias(feed) for feed, column in feeds_and_values.items()]))
    # Each moment belongs to its day, and shortly before midnight also to what comes before the next.
    days = F.array_distinct(F.array(F.to_date("t"), F.to_date(F.col("t") + ttl)))
    moments = moments.withColumn("day", F.explode(days))

    day = Window.partitionBy("city", "day").orderBy("t")
    inputs = {"weather": ("rainfall_mm", baseline_rain(F.col("city"))), "osm": ("drainage_score", baseline_drainage(F.col("city"))),
              "disaster": ("flood_events_5yr", F.lit(0).cast("long"))}

    def in_force(feed: str, default):
        held = F.last(feed, ignorenulls=True).over(day)
        return F.when(held["t"] > F.col("t") - ttl, held["value"]).otherwise(default)

    states = moments.select("city", "day", "t", F.struct(
        *[in_force(feed, default).alias(name) for feed, (name, default) in inputs.items()]).alias("now"))
    before = F.coalesce(F.lag("now").over(day), F.struct(*[default.alias(name) for name, default in inputs.values()]))
    changes = (states.withColumn("changed", ~before.eqNullSafe(F.col("now"))).join(F.broadcast(start.toDF("first")))
                     .where((F.to_date("t") == F.col("day")) & (F.col("changed") | (F.col("t") == F.col("first")))))

    # The end of a stretch is the next change, on the same day or on the next day that has one.
    firsts = changes.groupBy("city", "day").agg(F.min("t").alias("first_of_day"))
    firsts = firsts.select("city", "day", F.lead("first_of_day").over(Window.partitionBy("city").orderBy("day")).alias("next_day"))
    return (changes.withColumn("next", F.lead("t").over(day)).join(firsts, ["city", "day"])
                   .select("city", F.col("t").alias("valid_from"), F.coalesce("next", "next_day").alias("valid_to"), "now.*"))


def city_conditions_timeline(spark: SparkSession, base: str) -> DataFrame:
    """The live scoring inputs of every city as a gapless timeline, to explain a score of any moment."""
    t = Tables(spark, base)
    return conditions_timeline(t.feed_payloads, t.cities)


def baseline_tables(spark: SparkSession, base: str) -> DataFrame:
    """Per cities row: baseline rain, drainage score and flood count (the defaults for missing feeds)."""
    c = Tables(spark, base).cities.select(city_key("name").alias("city"))
    return c.select("city", baseline_rain(F.col("city")).alias("rain_mm"),
                    baseline_drainage(F.col("city")).alias("drainage_score"),
                    baseline_flood_count(F.col("city")).alias("flood_count"))


# Reference SQL (DuckDB, tables registered as views under their names).

ELEVATION_BAND_FALLBACK_SQL = """
SELECT id AS ward_id,
  CASE WHEN centroid.lat BETWEEN 12.5 AND 13.5 THEN 6e0 WHEN centroid.lat BETWEEN 18.4 AND 18.7 THEN 550e0
       WHEN centroid.lat BETWEEN 19.0 AND 19.3 THEN 10e0 WHEN centroid.lat BETWEEN 22.4 AND 22.7 THEN 7e0
       WHEN centroid.lat BETWEEN 28.5 AND 29.0 THEN 210e0 ELSE 50e0 END AS elevation_m
FROM wards WHERE centroid IS NOT NULL
"""

BASELINE_TABLES_SQL = """
WITH c AS (SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS city FROM cities)
SELECT city,
  CASE city WHEN 'mumbai' THEN 168e0 WHEN 'pune' THEN 112e0 WHEN 'delhi' THEN 72e0
            WHEN 'chennai' THEN 145e0 WHEN 'kolkata' THEN 158e0 ELSE 150e0 END AS rain_mm,
  CASE city WHEN 'mumbai' THEN 28e0 WHEN 'pune' THEN 56e0 WHEN 'delhi' THEN 34e0
            WHEN 'chennai' THEN 24e0 WHEN 'kolkata' THEN 30e0 ELSE 35e0 END AS drainage_score,
  CASE city WHEN 'mumbai' THEN 4 WHEN 'pune' THEN 2 WHEN 'delhi' THEN 3
            WHEN 'chennai' THEN 5 WHEN 'kolkata' THEN 4 ELSE 0 END AS flood_count
FROM c
"""

WEATHER_PAYLOADS_SQL = """
WITH w AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, city, fetched_at, payload FROM feed_payloads
  WHERE feed = 'weather' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
p AS (
  SELECT fetch_id, city, fetched_at,
         TRY_CAST(json_extract(payload, '$.daily.precipitation_sum') AS DOUBLE[]) AS d,
         TRY_CAST(json_extract(payload, '$.hourly.precipitation') AS DOUBLE[]) AS h,
         lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS k
  FROM w)
SELECT fetch_id, city, fetched_at,
  round(coalesce(d[1], CASE k WHEN 'mumbai' THEN 168e0 WHEN 'pune' THEN 112e0 WHEN 'delhi' THEN 72e0
                              WHEN 'chennai' THEN 145e0 WHEN 'kolkata' THEN 158e0 ELSE 150e0 END), 2) AS rainfall_mm,
  [round(coalesce(d[2], 0e0), 2), round(coalesce(d[3], 0e0), 2), round(coalesce(d[4], 0e0), 2)] AS forecast_72h,
  round(coalesce(list_sum(list_filter(h[1:24], lambda x: x IS NOT NULL)), 0e0), 2) AS rainfall_24h_mm
FROM p
"""

RAINFALL_24H_SQL = f"""
SELECT fetch_id, rainfall_24h_mm FROM ({WEATHER_PAYLOADS_SQL})
"""

DISASTER_REPORTS_SQL = """
WITH p AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, city, fetched_at, payload FROM feed_payloads
  WHERE feed = 'disaster' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
l AS (
  SELECT fetch_id, city, fetched_at,
    CASE WHEN json_type(payload, '$.data') = 'ARRAY' THEN json_extract(payload, '$.data')
         WHEN json_type(payload, '$.results') = 'ARRAY' THEN json_extract(payload, '$.results')
         WHEN json_type(payload, '$.reports') = 'ARRAY' THEN json_extract(payload, '$.reports')
         WHEN json_type(payload, '$.content') = 'ARRAY' THEN json_extract(payload, '$.content') END AS items
  FROM p),
i AS (
  SELECT fetch_id, city, fetched_at, CAST(u.idx - 1 AS INTEGER) AS item_index, u.item
  FROM l, LATERAL (SELECT unnest(CAST(items AS JSON[])) AS item,
                          generate_subscripts(CAST(items AS JSON[]), 1) AS idx) u
  WHERE items IS NOT NULL),
s AS (
  SELECT *,
    CASE WHEN json_type(item, '$.fields') = 'OBJECT' THEN coalesce(
      CASE WHEN json_type(item, '$.fields."date.created"') = 'VARCHAR'
                AND length(json_extract_string(item, '$.fields."date.created"')) > 0
           THEN json_extract_string(item, '$.fields."date.created"') END,
      CASE WHEN json_type(item, '$.fields."date.created.time"') = 'VARCHAR'
                AND length(json_extract_string(item, '$.fields."date.created.time"')) > 0
           THEN json_extract_string(item, '$.fields."date.created.time"') END) END AS from_fields,
    CASE WHEN json_type(item, '$.date') = 'VARCHAR' THEN json_extract_string(item, '$.date') END AS top_date,
    coalesce(
      CASE WHEN json_type(item, '$.disaster.severity') = 'VARCHAR'
           THEN json_extract_string(item, '$.disaster.severity') END,
      CASE WHEN json_type(item, '$.fields."disaster.severity"') = 'VARCHAR'
           THEN json_extract_string(item, '$.fields."disaster.severity"') END,
      CASE WHEN json_type(item, '$.fields."disaster.severity.name"') = 'VARCHAR'
           THEN json_extract_string(item, '$.fields."disaster.severity.name"') END) AS severity
  FROM i)
SELECT fetch_id, item_index, city,
  CASE WHEN regexp_full_match(coalesce(from_fields, top_date),
         '\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?)?(Z|[+-]\\d{2}:?\\d{2})?')
       THEN CAST(TRY_CAST(coalesce(from_fields, top_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
  END AS created_at,
  severity
FROM s
"""

REPORT_CREATED_AT_SQL = f"""
SELECT fetch_id, item_index, created_at FROM ({DISASTER_REPORTS_SQL})
"""

RECENT_REPORTS_SQL = f"""
SELECT fetch_id, item_index, city, created_at FROM ({DISASTER_REPORTS_SQL})
WHERE created_at IS NULL OR created_at >= TIMESTAMP '2026-07-01 00:00:00' - to_seconds(157788000)
"""

CITY_FLOOD_HISTORY_SQL = f"""
WITH n AS (
  SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city, fetch_id, fetched_at,
         row_number() OVER (PARTITION BY lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM feed_payloads
  WHERE feed = 'disaster' AND fetched_at <= TIMESTAMP '2026-07-01 00:00:00'
    AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS ({DISASTER_REPORTS_SQL})
SELECT n.city,
  count(r.item_index) FILTER (WHERE r.created_at IS NULL
                              OR r.created_at >= TIMESTAMP '2026-07-01 00:00:00' - to_seconds(157788000))::BIGINT
    AS flood_events_5yr,
  count(r.item_index)::BIGINT AS total_reports_matched,
  n.fetched_at
FROM n LEFT JOIN r ON r.fetch_id = n.fetch_id
WHERE n.rn = 1
GROUP BY n.city, n.fetched_at
"""

ELEVATION_PAIRS_SQL = """
WITH p AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at, payload FROM feed_payloads
  WHERE feed = 'elevation' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
l AS (
  SELECT fetch_id, fetched_at, CAST(json_extract(payload, '$.locations') AS JSON[]) AS locs,
         CASE WHEN json_type(payload, '$.results') = 'ARRAY'
              THEN CAST(json_extract(payload, '$.results') AS JSON[]) END AS res
  FROM p WHERE json_type(payload, '$.locations') = 'ARRAY'),
x AS (
  SELECT fetch_id, fetched_at, res, u.loc, CAST(u.i - 1 AS INTEGER) AS position
  FROM l, LATERAL (SELECT unnest(locs) AS loc, generate_subscripts(locs, 1) AS i) u)
SELECT fetch_id, position, CAST(json_extract(loc, '$.lat') AS DOUBLE) AS lat,
  CAST(json_extract(loc, '$.lng') AS DOUBLE) AS lng,
  CASE WHEN json_type(res[position + 1], '$.elevation') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
       THEN CAST(json_extract(res[position + 1], '$.elevation') AS DOUBLE) END AS elevation,
  fetched_at
FROM x
"""

OSM_WAYS_SQL = """
WITH p AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, payload FROM feed_payloads
  WHERE feed = 'osm' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.elements') = 'ARRAY'),
x AS (
  SELECT fetch_id, u.el, CAST(u.i - 1 AS INTEGER) AS position
  FROM p, LATERAL (SELECT unnest(CAST(json_extract(payload, '$.elements') AS JSON[])) AS el,
                          generate_subscripts(CAST(json_extract(payload, '$.elements') AS JSON[]), 1) AS i) u)
SELECT fetch_id, position, TRY_CAST(json_extract(el, '$.id') AS BIGINT) AS osm_id,
  coalesce(json_extract_string(el, '$.tags.waterway'), 'unknown') AS waterway,
  list_transform(CAST(json_extract(el, '$.geometry') AS STRUCT(lat DOUBLE, lon DOUBLE)[]),
                 lambda g: {'lon': g.lon, 'lat': g.lat}) AS vertices
FROM x
WHERE json_extract_string(el, '$.type') = 'way' AND json_type(el, '$.geometry') = 'ARRAY'
  AND json_array_length(el, '$.geometry') >= 2
"""

HAZARD_FEATURES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, payload FROM feed_payloads
  WHERE feed = 'hazard' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.features') = 'ARRAY'),
x AS (
  SELECT fetch_id, u.f, CAST(u.i - 1 AS INTEGER) AS position
  FROM p, LATERAL (SELECT unnest(CAST(json_extract(payload, '$.features') AS JSON[])) AS f,
                          generate_subscripts(CAST(json_extract(payload, '$.features') AS JSON[]), 1) AS i) u),
g AS (SELECT *, json_extract_string(f, '$.geometry.type') AS geom_type FROM x)
SELECT fetch_id, position, geom_type,
  CASE WHEN geom_type = 'Point' THEN {'lon': TRY_CAST(json_extract(f, '$.geometry.coordinates[0]') AS DOUBLE),
                                      'lat': TRY_CAST(json_extract(f, '$.geometry.coordinates[1]') AS DOUBLE)} END AS point,
  CASE WHEN geom_type = 'Polygon' THEN list_transform(
         TRY_CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][]),
         lambda r: list_transform(r, lambda c: {'lon': c[1], 'lat': c[2]})) END AS rings,
  TRY_CAST(json_extract(f, '$.properties.year') AS INTEGER) AS year,
  json_extract_string(f, '$.properties.severity') AS severity,
  json_extract_string(f, '$.properties.city') AS city
FROM g
"""

CITY_WEATHER_SQL = f"""
WITH w AS ({WEATHER_PAYLOADS_SQL}),
n AS (
  SELECT *, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS k,
         row_number() OVER (PARTITION BY lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM w WHERE fetched_at <= TIMESTAMP '2026-07-01 00:00:00'),
c AS (SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS city FROM cities),
j AS (
  SELECT c.city, n.rainfall_mm, n.forecast_72h, n.rainfall_24h_mm, n.fetched_at,
         n.fetched_at IS NOT NULL AND n.fetched_at > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1800 SECOND AS fresh
  FROM c LEFT JOIN n ON n.k = c.city AND n.rn = 1)
SELECT city,
  CASE WHEN fresh THEN rainfall_mm
       ELSE CASE city WHEN 'mumbai' THEN 168e0 WHEN 'pune' THEN 112e0 WHEN 'delhi' THEN 72e0
                      WHEN 'chennai' THEN 145e0 WHEN 'kolkata' THEN 158e0 ELSE 150e0 END END AS rainfall_mm,
  CASE WHEN fresh THEN forecast_72h ELSE [0e0, 0e0, 0e0] END AS forecast_72h,
  CASE WHEN fresh THEN rainfall_24h_mm END AS rainfall_24h_mm,
  CASE WHEN fresh THEN 'feed' ELSE 'baseline' END AS source,
  CASE WHEN fresh THEN fetched_at END AS fetched_at
FROM j
"""

CENTROID_ELEVATION_SQL = f"""
WITH e AS ({ELEVATION_PAIRS_SQL}),
k AS (
  SELECT round_even(lat, 2) AS clat, round_even(lng, 2) AS clng, elevation,
         row_number() OVER (PARTITION BY round_even(lat, 2), round_even(lng, 2)
                            ORDER BY fetched_at DESC, fetch_id DESC, position ASC) AS rn
  FROM e
  WHERE elevation IS NOT NULL AND fetched_at <= TIMESTAMP '2026-07-01 00:00:00'
    AND fetched_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 86400 SECOND)
SELECT w.id AS ward_id,
  coalesce(k.elevation,
    CASE WHEN w.centroid.lat BETWEEN 12.5 AND 13.5 THEN 6e0 WHEN w.centroid.lat BETWEEN 18.4 AND 18.7 THEN 550e0
         WHEN w.centroid.lat BETWEEN 19.0 AND 19.3 THEN 10e0 WHEN w.centroid.lat BETWEEN 22.4 AND 22.7 THEN 7e0
         WHEN w.centroid.lat BETWEEN 28.5 AND 29.0 THEN 210e0 ELSE 50e0 END) AS elevation_m,
  CASE WHEN k.elevation IS NOT NULL THEN 'feed' ELSE 'fallback' END AS source
FROM wards w
LEFT JOIN k ON k.rn = 1 AND k.clat = round_even(w.centroid.lat, 2) AND k.clng = round_even(w.centroid.lon, 2)
WHERE w.centroid IS NOT NULL
"""

CITY_DRAINAGE_SQL = """
WITH p AS (
  SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city, fetch_id, fetched_at, payload,
         row_number() OVER (PARTITION BY lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM feed_payloads
  WHERE feed = 'osm' AND fetched_at <= TIMESTAMP '2026-07-01 00:00:00'
    AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
n AS (SELECT * FROM p WHERE rn = 1),
e AS (
  SELECT n.city, u.el FROM n, LATERAL (SELECT unnest(CASE WHEN json_type(payload, '$.elements') = 'ARRAY'
      THEN CAST(json_extract(payload, '$.elements') AS JSON[]) ELSE [] END) AS el) u),
ways AS (
  SELECT city, CAST(json_extract(el, '$.geometry') AS STRUCT(lat DOUBLE, lon DOUBLE)[]) AS g FROM e
  WHERE json_extract_string(el, '$.type') = 'way' AND json_type(el, '$.geometry') = 'ARRAY'
    AND json_array_length(el, '$.geometry') >= 2),
seg AS (
  SELECT city, g[i - 1] AS a, g[i] AS b FROM ways, LATERAL (SELECT unnest(range(2, len(g) + 1)) AS i) u),
len AS (
  SELECT city, sum(2e0 * 6371000e0 * atan2(sqrt(h), sqrt(1e0 - h))) AS total, count(*) AS pairs FROM (
    SELECT city, pow(sin(radians(b.lat - a.lat) / 2e0), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2e0), 2) AS h
    FROM seg) GROUP BY city),
cnt AS (SELECT city, count(*) AS line_count FROM ways GROUP BY city)
SELECT n.city, coalesce(len.total, 0e0) AS total_length_m, coalesce(cnt.line_count, 0)::BIGINT AS line_count,
  round(greatest(0e0, least(100e0, coalesce(len.total, 0e0) / 300000e0 * 100e0)), 2) AS drainage_score,
  n.fetched_at
FROM n LEFT JOIN len ON len.city = n.city LEFT JOIN cnt ON cnt.city = n.city
"""

ELEVATION_PROFILE_SQL = f"""
SELECT ward_id, elevation_m, 0.6e0 * elevation_m AS min_elevation,
  CASE WHEN elevation_m <= 0 THEN 95 WHEN elevation_m <= 5 THEN 80 WHEN elevation_m <= 10 THEN 55
       WHEN elevation_m <= 20 THEN 30 WHEN elevation_m <= 50 THEN 15 WHEN elevation_m <= 100 THEN 5 ELSE 1 END
    AS low_lying_pct,
  source
FROM ({CENTROID_ELEVATION_SQL})
"""

REPORT_LOCATION_ELEVATION_SQL = f"""
WITH e AS ({ELEVATION_PAIRS_SQL}),
k AS (
  SELECT round_even(lat, 2) AS clat, round_even(lng, 2) AS clng, elevation,
         row_number() OVER (PARTITION BY round_even(lat, 2), round_even(lng, 2)
                            ORDER BY fetched_at DESC, fetch_id DESC, position ASC) AS rn
  FROM e
  WHERE elevation IS NOT NULL AND fetched_at <= TIMESTAMP '2026-07-01 00:00:00'
    AND fetched_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 86400 SECOND),
v AS (
  SELECT r.id AS report_id,
    coalesce(k.elevation,
      CASE WHEN r.location.lat BETWEEN 12.5 AND 13.5 THEN 6e0 WHEN r.location.lat BETWEEN 18.4 AND 18.7 THEN 550e0
           WHEN r.location.lat BETWEEN 19.0 AND 19.3 THEN 10e0 WHEN r.location.lat BETWEEN 22.4 AND 22.7 THEN 7e0
           WHEN r.location.lat BETWEEN 28.5 AND 29.0 THEN 210e0 ELSE 50e0 END) AS elevation_m,
    CASE WHEN k.elevation IS NOT NULL THEN 'feed' ELSE 'fallback' END AS source
  FROM drain_reports r
  LEFT JOIN k ON k.rn = 1 AND k.clat = round_even(r.location.lat, 2) AND k.clng = round_even(r.location.lon, 2)
  WHERE r.location IS NOT NULL)
SELECT report_id, elevation_m,
  CASE WHEN elevation_m <= 0 THEN 95 WHEN elevation_m <= 5 THEN 80 WHEN elevation_m <= 10 THEN 55
       WHEN elevation_m <= 20 THEN 30 WHEN elevation_m <= 50 THEN 15 WHEN elevation_m <= 100 THEN 5 ELSE 1 END
    AS low_lying_pct,
  source
FROM v
"""
