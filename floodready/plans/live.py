"""Live readiness: latest stored inputs rescored with current city rain and drainage.

The ranking is the centre of the service: every scored ward, least ready
first.  Wards of the five baseline cities are rescored with the city's
freshest weather and OSM drainage (or their baselines); other wards keep
their stored score unless ``rescore_unknown`` asks for every ward to be
rescored (the detail view does this).

Plan shape: newest-rows aggregate and join-back (one shuffle on the score
history), join to wards, per-city feed values (tiny, broadcast at run time by
adaptive execution), then the score as plain Column arithmetic.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from floodready.functions.cities import baseline_drainage, baseline_rain, city_key, is_baseline_city
from floodready.functions.numbers import round_half_even
from floodready.functions.scoring import (DEFAULT_WEIGHTS, class_colour, composite_risk, readiness_score,
                                          risk_class, risk_components, score_from_composite)
from floodready.operators.latest import newest_per_key, newest_with_ties
from floodready.operators.ordering import with_position
from floodready.plans.common import (DEFAULT_AS_OF, FEED_TTL_SECONDS, resolve_output, run_key, seconds, ts,
                                     write_table)
from floodready.plans.feeds import CITY_DRAINAGE_SQL, CITY_WEATHER_SQL, city_drainage, city_weather
from floodready.plans.wards import LATEST_SNAPSHOT_SQL, latest_snapshot
from floodready.sources.tables import Tables

SCORE_INPUTS = ["rainfall_mm", "elevation_m", "drainage_pct", "flood_events_5yr"]


def city_feed_values(feeds: DataFrame, cities: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city key: live rain (feed or baseline), its source, and the fresh OSM drainage score if any."""
    weather = city_weather(feeds, cities, as_of).select(
        F.col("city").alias("ckey"), F.col("rainfall_mm").alias("city_rain"), F.col("source").alias("rain_source"))
    drain = (city_drainage(feeds.where(F.col("fetched_at") > ts(as_of) - seconds(FEED_TTL_SECONDS)), as_of)
             .select(F.col("city").alias("ckey"), F.col("drainage_score").alias("fresh_drain")))
    return weather.join(drain, "ckey", "full")


def rescore_rows(rows: DataFrame, feed_values: DataFrame, rescore_unknown: bool = False) -> DataFrame:
    """Attach live rain and drainage per ward row and rescore.

    ``rows`` holds ward_id, score_id, name, city, score, risk_class and the
    stored inputs.  Output adds live ``rainfall_mm``, ``drainage_pct``,
    ``score``, ``risk_class`` and ``source``; stored values move to
    ``stored_*`` columns.
    """
    r = rows.withColumn("ckey", city_key("city"))
    j = r.join(feed_values, "ckey", "left")
    rescored = F.lit(True) if rescore_unknown else is_baseline_city(F.col("ckey"))
    rescored = F.coalesce(rescored, F.lit(False))
    rain = F.coalesce(F.col("city_rain"), baseline_rain(F.col("ckey")))
    drain = F.coalesce(F.col("fresh_drain"), baseline_drainage(F.col("ckey")))
    if not rescore_unknown:
        drain = F.when(is_baseline_city(F.col("ckey")), drain).otherwise(
            F.coalesce(F.col("fresh_drain"), F.lit(35.0)))
    live_score = readiness_score(rain, F.col("elevation_m"), drain, F.col("flood_events_5yr"))
    out = j.select(
        "ward_id", "score_id", "name", "city",
        F.col("score").alias("stored_score"), F.col("risk_class").alias("stored_class"),
        F.col("rainfall_mm").alias("stored_rainfall_mm"), "elevation_m", "flood_events_5yr",
        F.when(rescored, rain).otherwise(F.col("rainfall_mm").cast("double")).alias("rainfall_mm"),
        drain.cast("double").alias("drainage_pct"),
        F.when(rescored, live_score).otherwise(F.col("score")).alias("score"),
        F.when(rescored, F.coalesce(F.col("rain_source"), F.lit("baseline"))).otherwise(F.lit("stored")).alias("source"),
        rescored.alias("rescored"),
    )
    return out.withColumn("risk_class", F.when(F.col("rescored"), risk_class("score")).otherwise(F.col("stored_class")))


def latest_rows_with_ties(wards: DataFrame, scores: DataFrame) -> DataFrame:
    """Every score row at its ward's newest time (ties kept), joined to the ward's name and city."""
    s = scores.select("id", "ward_id", "computed_at", "score", "risk_class", *SCORE_INPUTS)
    latest = newest_with_ties(s, "ward_id", "computed_at").withColumnRenamed("id", "score_id")
    w = wards.select(F.col("id").alias("ward_id"), "name", "city")
    return latest.join(w, "ward_id", "inner")


def rank_live(df: DataFrame) -> DataFrame:
    """Adds the 1-based live rank: score ascending (nulls last), then ward and score row."""
    return with_position(df, [F.col("score").asc_nulls_last(), F.col("ward_id").asc(), F.col("score_id").asc()],
                         "rank")


def live_rows(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live rows of every scored ward, in no order."""
    rows = latest_rows_with_ties(t.wards, t.flood_scores)
    return rescore_rows(rows, city_feed_values(t.feed_payloads, t.cities, as_of))


def live_ranking(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live rows of every scored ward with their rank."""
    return rank_live(live_rows(t, as_of))


RANKING_COLUMNS = ["ward_id", "score_id", "name", "city", "rainfall_mm", "drainage_pct", "score", "risk_class", "rank"]


def ward_readiness_ranking(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every scored ward ranked by live readiness, least ready first."""
    return live_ranking(Tables(spark, base), as_of).select(*RANKING_COLUMNS)


def live_rescore(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, rescore_unknown: bool = False) -> DataFrame:
    """Latest rows rescored with city rain and drainage; ``rescore_unknown`` rescores wards of every
    city."""
    t = Tables(spark, base)
    rows = latest_rows_with_ties(t.wards, t.flood_scores)
    live = rescore_rows(rows, city_feed_values(t.feed_payloads, t.cities, as_of), rescore_unknown)
    return live.select("score_id", "ward_id", "rainfall_mm", "drainage_pct", "score", "risk_class", "source")


def filter_wards(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, city: str | None = None,
                 risk_class_: str | None = None, min_score: int | None = None,
                 max_score: int | None = None, filter_on: str = "stored") -> DataFrame:
    """Ranked wards by optional city (exact), live class and score bounds (inclusive).

    Bounds test the stored score by default; ``filter_on="live"`` tests the live score.
    """
    if filter_on not in ("stored", "live"):
        raise ValueError("filter_on must be 'stored' or 'live'")
    r = live_ranking(Tables(spark, base), as_of)
    bounded = F.col("stored_score") if filter_on == "stored" else F.col("score")
    if city is not None:
        r = r.where(F.col("city") == F.lit(city))
    if risk_class_ is not None:
        r = r.where(F.col("risk_class") == F.lit(risk_class_))
    if min_score is not None:
        r = r.where(bounded >= F.lit(min_score))
    if max_score is not None:
        r = r.where(bounded <= F.lit(max_score))
    return r.select("ward_id", "score_id", "city", "stored_score", "score", "risk_class", "rank")


def ward_detail(spark: SparkSession, base: str, ward_ids=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest stored row of each requested ward, always rescored with city rain and drainage.

    ``ward_ids`` is a list or a one-column DataFrame of ids (semi-joined, so
    the set may be large); ``None`` means every ward.
    """
    t = Tables(spark, base)
    snap = latest_snapshot(t.wards, t.flood_scores)
    if ward_ids is not None:
        if isinstance(ward_ids, DataFrame):
            ids = ward_ids.toDF("id")
            snap = snap.join(ids, "id", "left_semi")
        else:
            snap = snap.where(F.col("id").isin(list(ward_ids)))
    rows = snap.select(F.col("id").alias("ward_id"), F.lit(None).cast("long").alias("score_id"), "name", "city",
                       "score", "risk_class", *SCORE_INPUTS)
    live = rescore_rows(rows, city_feed_values(t.feed_payloads, t.cities, as_of), rescore_unknown=True)
    return live.select("ward_id", "rainfall_mm", "drainage_pct", "score", "risk_class")


def source_failover(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                    fallback_wards: DataFrame | None = None) -> DataFrame:
    """The live ranking from the score tables, or from ``fallback_wards`` when they cannot be read.

    ``fallback_wards`` holds ward_id, score_id, name, city, score, risk_class
    and the four stored inputs.  The choice is made when the plan is built; an
    empty result from readable tables is not a failure.
    """
    t = Tables(spark, base)
    try:
        rows = latest_rows_with_ties(t.wards, t.flood_scores)
        source = "database"
    except AnalysisException:
        if fallback_wards is None:
            raise
        rows = fallback_wards
        source = "fallback"
    try:
        feed_values = city_feed_values(t.feed_payloads, t.cities, as_of)
    except AnalysisException:
        feed_values = spark.createDataFrame([], "ckey string, city_rain double, rain_source string, fresh_drain double")
    ranked = rank_live(rescore_rows(rows, feed_values))
    return ranked.select("score_id", "ward_id", "score", F.lit(source).alias("source"))


def score_with_osm(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest stored rows rescored with the city's OSM drainage score in place of the stored value."""
    t = Tables(spark, base)
    snap = latest_snapshot(t.wards, t.flood_scores).withColumn("ckey", city_key("city"))
    osm = city_drainage(t.feed_payloads, as_of).select(F.col("city").alias("ckey"), "raw_score")
    j = snap.join(osm, "ckey", "left")
    drain = F.coalesce(F.col("raw_score"), F.col("drainage_pct").cast("double"), F.lit(50.0))
    score = readiness_score(F.col("rainfall_mm"), F.col("elevation_m"), drain, F.col("flood_events_5yr"))
    return j.select("id", drain.alias("drainage_used"), score.alias("score"), risk_class(score).alias("risk_class"))


# ---------------------------------------------------------------- alerts and reports

CRITICAL_PREFIX = "⛔ CRITICAL"
WARNING_PREFIX = "⚠ WARNING"


def alert_message(severity, name, city, score, rainfall_mm) -> "F.Column":
    """The alert text: severity mark, ward, city, score out of 100 and live rainfall to one place."""
    prefix = F.when(severity == "CRITICAL", F.lit(CRITICAL_PREFIX)).otherwise(F.lit(WARNING_PREFIX))
    return F.concat(prefix, F.lit(": "), F.coalesce(name, F.lit("")), F.lit(", "), F.coalesce(city, F.lit("")),
                    F.lit(" — Score "), score.cast("string"), F.lit("/100. Live rainfall: "),
                    F.coalesce(F.call_function("format_number", rainfall_mm.cast("double"), F.lit("0.0")),
                               F.lit("n/a")), F.lit("mm."))


def generate_auto_alerts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Numbered CRITICAL/WARNING alerts from the live ranking; stored in ``output`` under
    their run, which a rerun replaces."""
    output = resolve_output(spark, output, "auto_alerts", base)
    r = live_rows(Tables(spark, base), as_of)
    kept = r.where(F.col("risk_class").isin("RED_ALERT", "WATCH_ZONE"))
    sev = F.when(F.col("risk_class") == "RED_ALERT", F.lit("CRITICAL")).otherwise(F.lit("WARNING"))
    kept = kept.select("ward_id", "score_id", "name", "city", "score", "risk_class", "rainfall_mm",
                       sev.alias("severity"))
    numbered = with_position(kept, [F.col("score").asc(), F.col("ward_id").asc(), F.col("score_id").asc()],
                             "alert_id", start=100)
    out = numbered.select(
        "alert_id", "ward_id", "severity", "score", "risk_class", "rainfall_mm",
        alert_message(F.col("severity"), F.col("name"), F.col("city"), F.col("score"), F.col("rainfall_mm")).alias("message"),
        ts(as_of).alias("generated_at"))
    if output:
        stored = out.select("alert_id", "ward_id", "severity", "message", F.col("generated_at").alias("issued_at"),
                            F.lit(True).alias("active"), F.array(F.lit("dashboard")).alias("channels"))
        write_table(stored.withColumn("run", F.lit(run_key(as_of))), output, "overwrite", ["run"])
    return out


FALLBACK_MODEL = "rule-based-fallback"


def report_prompt(df: DataFrame) -> "F.Column":
    """The prompt handed to a report generator: ward, city, score, class and the three inputs."""
    return F.format_string(
        "Write a short flood readiness briefing for ward %s in %s. Readiness score %s/100 (%s). "
        "Rainfall %s mm, elevation %s m, drainage %s%%.",
        F.col("name"), F.col("city"), F.col("score"), F.col("risk_class"),
        F.col("rainfall_mm"), F.col("elevation_m"), F.col("drainage_pct"))


def fallback_report() -> "F.Column":
    """The fixed report text used when no generator is given or it fails."""
    return F.format_string(
        "Readiness report for %s, %s: %s of 100 points, risk class %s. "
        "This rests on %s mm of rain, ground at %s m and drains working at %s%%. "
        "Keep drains clear, check pumps and shelters, and follow local advisories.",
        F.coalesce(F.col("name"), F.lit("unknown")), F.coalesce(F.col("city"), F.lit("unknown")),
        F.coalesce(F.col("score").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("risk_class"), F.lit("unclassified")),
        F.coalesce(F.col("rainfall_mm").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("elevation_m").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("drainage_pct").cast("string"), F.lit("n/a")))


def _apply_generator(df: DataFrame, generator, model_name: str) -> DataFrame:
    """Run a caller-supplied ``generator(prompt) -> str`` over Arrow batches; failures give null."""
    def run(batches):
        for pdf in batches:
            texts = []
            for prompt in pdf["prompt"]:
                try:
                    text = generator(prompt)
                except Exception:
                    text = None
                texts.append(text if isinstance(text, str) and text.strip() else None)
            pdf = pdf.assign(generated=texts)
            yield pdf
    schema = StructType(list(df.schema.fields) + [StructField("generated", StringType())])
    out = df.mapInPandas(run, schema)
    return out.withColumn("model_name", F.lit(model_name))


def generate_ward_reports(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, generator=None,
                          model_name: str = "caller-generator", output: str | None = None) -> DataFrame:
    """One readiness report per ranked ward; the template stands in when the generator fails."""
    output = resolve_output(spark, output, "ai_reports", base)
    t = Tables(spark, base)
    r = live_ranking(t, as_of)
    first = newest_per_key(r.select("ward_id", (-F.col("rank")).alias("neg_rank"), "score_id", "name", "city",
                                    "score", "risk_class", "rainfall_mm", "drainage_pct", "elevation_m"),
                           "ward_id", "neg_rank", "score_id")
    rows = first.select("ward_id", "name", "city", "score", "risk_class", "rainfall_mm", "drainage_pct",
                        "elevation_m")
    rows = rows.withColumn("prompt", report_prompt(rows))
    if generator is not None:
        rows = _apply_generator(rows, generator, model_name)
    else:
        rows = rows.withColumn("generated", F.lit(None).cast("string")).withColumn("model_name", F.lit(None).cast("string"))
    out = rows.select(
        "ward_id",
        F.coalesce(F.col("generated"), fallback_report()).alias("report_text"),
        F.when(F.col("generated").isNotNull(), F.col("model_name")).otherwise(F.lit(FALLBACK_MODEL)).alias("model_used"),
        ts(as_of).alias("generated_at"),
        F.col("score").alias("score_at_time"),
        F.col("risk_class").alias("risk_at_time"))
    if output:
        # Read back, as a generator may write another text when it is asked again.
        write_table(out.withColumn("run", F.lit(run_key(as_of))), output, "overwrite", ["run"])
        return (spark.read.schema(out.schema.add("run", "string")).parquet(output)
                     .where(F.col("run") == run_key(as_of)).drop("run"))
    return out


# ---------------------------------------------------------------- score history append

def rescored_history(wards: DataFrame, scores: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The newest stored row per ward rescored as a new history row with components to 4 places."""
    s = scores.where(F.col("computed_at").isNotNull()).select("ward_id", "computed_at", "id", *SCORE_INPUTS)
    latest = newest_per_key(s, "ward_id", "computed_at", "id")
    latest = latest.join(wards.select(F.col("id").alias("ward_id")), "ward_id", "left_semi")
    comps = risk_components(*[F.col(c) for c in SCORE_INPUTS])
    comp = composite_risk(*[F.col(c) for c in SCORE_INPUTS])
    score = score_from_composite(comp)

    def dec4(c):
        return round_half_even(c, 4).cast("decimal(6,4)")

    return latest.select(
        "ward_id", score.alias("score"), risk_class(score).alias("risk_class"), *SCORE_INPUTS,
        dec4(comps["rain"]).alias("rain_risk_component"), dec4(comps["elev"]).alias("elev_risk_component"),
        dec4(comps["drain"]).alias("drain_risk_component"), dec4(comps["hist"]).alias("hist_risk_component"),
        dec4(comp).alias("composite_risk"), ts(as_of).alias("computed_at"), F.lit("v2.0").alias("model_version"))


def append_score_history(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, output: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Rescore every ward from its latest stored inputs as new history rows (the rows returned).

    With ``output``, rows are written partitioned by ``score_date`` and a run
    key derived from ``as_of``; dynamic partition overwrite makes a rerun for
    the same ``as_of`` replace its own rows only.  Rows with a null input go to
    ``quarantine``.
    """
    output = resolve_output(spark, output, "score_history", base)
    quarantine = resolve_output(spark, quarantine, "score_history_quarantine", base)
    t = Tables(spark, base)
    rows = rescored_history(t.wards, t.flood_scores, as_of)
    complete = F.col("score").isNotNull()
    if output or quarantine:
        part = rows.withColumn("score_date", F.to_date("computed_at")).withColumn("run", F.lit(run_key(as_of)))
        if output:
            write_table(part.where(complete), output, "overwrite", ["score_date", "run"])
        if quarantine:
            write_table(part.where(~complete).withColumn("reason", F.lit("null score input")), quarantine,
                        "overwrite", ["score_date", "run"])
    return rows.where(complete)


def risk_components_job(spark: SparkSession, base: str) -> DataFrame:
    """The four clamped risk components of every stored score row's inputs."""
    s = Tables(spark, base).flood_scores
    c = risk_components(*[F.col(c) for c in SCORE_INPUTS])
    return s.select("id", *[v.alias(k) for k, v in c.items()])


def readiness_score_job(spark: SparkSession, base: str, weights=None) -> DataFrame:
    """Composite risk and readiness score of every stored score row under the given weights."""
    w = weights or DEFAULT_WEIGHTS
    s = Tables(spark, base).flood_scores
    comp = composite_risk(*[F.col(c) for c in SCORE_INPUTS], weights=w)
    return s.select("id", comp.alias("composite"), score_from_composite(comp).alias("score"))


def risk_class_job(spark: SparkSession, base: str) -> DataFrame:
    """Readiness score, class and display colour of every stored score row."""
    s = Tables(spark, base).flood_scores
    score = readiness_score(*[F.col(c) for c in SCORE_INPUTS])
    return s.select("id", score.alias("score")).select(
        "id", "score", risk_class("score").alias("risk_class"), class_colour(risk_class("score")).alias("colour"))


# Reference SQL (DuckDB, tables registered as views under their names).

RISK_COMPONENTS_SQL = """
SELECT id,
  CASE WHEN rainfall_mm IS NULL THEN NULL
       ELSE greatest(0e0, least(1e0, (CAST(rainfall_mm AS DOUBLE) - 50e0) / 300e0)) END AS rain,
  CASE WHEN elevation_m IS NULL THEN NULL
       ELSE greatest(0e0, least(1e0, 1e0 - (CAST(elevation_m AS DOUBLE) - 2e0) / 698e0)) END AS elev,
  CASE WHEN drainage_pct IS NULL THEN NULL
       ELSE greatest(0e0, least(1e0, 1e0 - (CAST(drainage_pct AS DOUBLE) - 10e0) / 80e0)) END AS drain,
  CASE WHEN flood_events_5yr IS NULL THEN NULL
       ELSE greatest(0e0, least(1e0, CAST(flood_events_5yr AS DOUBLE) / 8e0)) END AS hist
FROM flood_scores
"""

READINESS_SCORE_SQL = f"""
WITH c AS ({RISK_COMPONENTS_SQL}),
k AS (SELECT id, ((rain * 0.4e0 + elev * 0.3e0) + drain * 0.2e0) + hist * 0.1e0 AS composite FROM c)
SELECT id, composite,
  CASE WHEN composite IS NULL THEN NULL
       ELSE CAST(greatest(5e0, least(95e0, round_even((1e0 - composite) * 100e0, 0))) AS INTEGER) END AS score
FROM k
"""

RISK_CLASS_SQL = f"""
WITH s AS ({READINESS_SCORE_SQL}),
r AS (SELECT id, score, CASE WHEN score IS NULL THEN NULL WHEN score <= 40 THEN 'RED_ALERT'
                             WHEN score <= 70 THEN 'WATCH_ZONE' ELSE 'SAFE_ZONE' END AS risk_class FROM s)
SELECT id, score, risk_class,
  CASE risk_class WHEN 'RED_ALERT' THEN '#ff453a' WHEN 'WATCH_ZONE' THEN '#ff9f0a'
                  WHEN 'SAFE_ZONE' THEN '#32d74b' END AS colour
FROM r
"""

_RAIN_BASELINE_SQL = ("CASE {k} WHEN 'mumbai' THEN 168e0 WHEN 'pune' THEN 112e0 WHEN 'delhi' THEN 72e0 "
                      "WHEN 'chennai' THEN 145e0 WHEN 'kolkata' THEN 158e0 ELSE 150e0 END")
_DRAIN_BASELINE_SQL = ("CASE {k} WHEN 'mumbai' THEN 28e0 WHEN 'pune' THEN 56e0 WHEN 'delhi' THEN 34e0 "
                       "WHEN 'chennai' THEN 24e0 WHEN 'kolkata' THEN 30e0 ELSE 35e0 END")


def _live_rows_sql(latest_rows: str, rescore_all: bool) -> str:
    """DuckDB: latest rows (score_id, ward_id, name, city, score, risk_class, inputs) rescored live."""
    rescored = "true" if rescore_all else (
        "coalesce(r.k IN ('mumbai', 'pune', 'delhi', 'chennai', 'kolkata'), false)")
    drain = (f"coalesce(od.drainage_score, {_DRAIN_BASELINE_SQL.format(k='r.k')})" if rescore_all else
             f"CASE WHEN {rescored} THEN coalesce(od.drainage_score, {_DRAIN_BASELINE_SQL.format(k='r.k')}) "
             "ELSE coalesce(od.drainage_score, 35e0) END")
    return f"""
WITH r AS (SELECT *, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS k FROM ({latest_rows})),
cw AS ({CITY_WEATHER_SQL}),
od AS (SELECT city, drainage_score FROM ({CITY_DRAINAGE_SQL})
       WHERE fetched_at > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1800 SECOND),
j AS (
  SELECT r.*, {rescored} AS rescored,
    coalesce(cw.rainfall_mm, {_RAIN_BASELINE_SQL.format(k='r.k')}) AS city_rain,
    coalesce(cw.source, 'baseline') AS rain_source,
    {drain} AS drain
  FROM r LEFT JOIN cw ON cw.city = r.k LEFT JOIN od ON od.city = r.k),
c AS (
  SELECT *,
    CASE WHEN rescored THEN city_rain ELSE CAST(rainfall_mm AS DOUBLE) END AS live_rain,
    ((greatest(0e0, least(1e0, (city_rain - 50e0) / 300e0)) * 0.4e0
      + greatest(0e0, least(1e0, 1e0 - (CAST(elevation_m AS DOUBLE) - 2e0) / 698e0)) * 0.3e0)
      + greatest(0e0, least(1e0, 1e0 - (drain - 10e0) / 80e0)) * 0.2e0)
      + greatest(0e0, least(1e0, CAST(flood_events_5yr AS DOUBLE) / 8e0)) * 0.1e0 AS composite
  FROM j),
s AS (
  SELECT *,
    CASE WHEN NOT rescored THEN score
         WHEN elevation_m IS NULL OR flood_events_5yr IS NULL THEN NULL
         ELSE CAST(greatest(5e0, least(95e0, round_even((1e0 - composite) * 100e0, 0))) AS INTEGER) END AS live_score
  FROM c)
SELECT ward_id, score_id, name, city, score AS stored_score, live_rain AS rainfall_mm, drain AS drainage_pct,
  live_score AS score,
  CASE WHEN NOT rescored THEN risk_class WHEN live_score IS NULL THEN NULL WHEN live_score <= 40 THEN 'RED_ALERT'
       WHEN live_score <= 70 THEN 'WATCH_ZONE' ELSE 'SAFE_ZONE' END AS risk_class,
  CASE WHEN rescored THEN rain_source ELSE 'stored' END AS source
FROM s
"""


LATEST_ROWS_WITH_TIES_SQL = """
SELECT f.id AS score_id, f.ward_id, w.name, w.city, f.score, f.risk_class, f.rainfall_mm, f.elevation_m,
       f.drainage_pct, f.flood_events_5yr
FROM flood_scores f
JOIN (SELECT ward_id, max(computed_at) AS m FROM flood_scores
      WHERE ward_id IS NOT NULL AND computed_at IS NOT NULL GROUP BY ward_id) t
  ON f.ward_id = t.ward_id AND f.computed_at = t.m
JOIN wards w ON w.id = f.ward_id
"""

LIVE_ROWS_SQL = _live_rows_sql(LATEST_ROWS_WITH_TIES_SQL, rescore_all=False)

LIVE_RANKING_SQL = f"""
SELECT ward_id, score_id, name, city, rainfall_mm, drainage_pct, score, risk_class,
  row_number() OVER (ORDER BY score NULLS LAST, ward_id, score_id) AS rank
FROM ({LIVE_ROWS_SQL})
"""

LIVE_RESCORE_SQL = f"""
SELECT score_id, ward_id, rainfall_mm, drainage_pct, score, risk_class, source FROM ({LIVE_ROWS_SQL})
"""

FILTERED_WARDS_SQL = f"""
SELECT ward_id, score_id, city, stored_score, score, risk_class,
  row_number() OVER (ORDER BY score NULLS LAST, ward_id, score_id) AS rank
FROM ({LIVE_ROWS_SQL})
"""

RANKING_SOURCE_SQL = f"""
SELECT score_id, ward_id, score, 'database' AS source FROM ({LIVE_ROWS_SQL})
"""

WARD_DETAIL_SQL = f"""
SELECT ward_id, rainfall_mm, drainage_pct, score, risk_class FROM ({_live_rows_sql(
    "SELECT id AS ward_id, CAST(NULL AS BIGINT) AS score_id, name, city, score, risk_class, rainfall_mm, "
    "elevation_m, drainage_pct, flood_events_5yr FROM (" + LATEST_SNAPSHOT_SQL + ")", rescore_all=True)})
"""

AUTO_ALERTS_SQL = f"""
SELECT 99 + row_number() OVER (ORDER BY score, ward_id, score_id) AS alert_id, ward_id,
  CASE WHEN risk_class = 'RED_ALERT' THEN 'CRITICAL' ELSE 'WARNING' END AS severity, score, risk_class, rainfall_mm,
  CASE WHEN risk_class = 'RED_ALERT' THEN '⛔ CRITICAL' ELSE '⚠ WARNING' END || ': ' || coalesce(name, '') || ', '
    || coalesce(city, '') || ' — Score ' || CAST(score AS VARCHAR) || '/100. Live rainfall: '
    || coalesce(printf('%.1f', rainfall_mm), 'n/a') || 'mm.' AS message,
  TIMESTAMP '2026-07-01 00:00:00' AS generated_at
FROM ({LIVE_ROWS_SQL}) WHERE risk_class IN ('RED_ALERT', 'WATCH_ZONE')
"""
