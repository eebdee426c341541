"""Looking back: were floods warned of, did scores foretell them, did forecasts come true?

Scores, alerts and floods of a ward are first reduced to one row per calendar day, map-side.  The
window that finds the nearest earlier or later day therefore sorts no more rows per ward than the
calendar has days, however large a share of the history one ward holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.functions.cities import city_key
from floodready.plans.analytics import local_day, unique_observations
from floodready.plans.common import DEFAULT_AS_OF
from floodready.sources import feeds as fp
from floodready.sources.tables import Tables

WARNING_SEVERITIES = ["CRITICAL", "WARNING"]
LEAD_DAYS = [1, 2, 3]
SENTINEL_MM = 9999


def hours_between(earlier: Column, later: Column) -> Column:
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return micros / F.lit(3.6e9)


def ward_floods(events: DataFrame) -> DataFrame:
    """Distinct (ward_id, event_date); several reports of one flood count once."""
    return events.where(F.col("ward_id").isNotNull()).select("ward_id", "event_date").distinct()


def newest_before(floods: DataFrame, rows: DataFrame, time: str, values: list[str]) -> DataFrame:
    """Every flood with ``newest``: the ward's row of greatest (``time``, id) before the flood's day began, or null."""
    row = F.struct(time, "id", *values)
    daily = (rows.where(F.col("ward_id").isNotNull() & F.col(time).isNotNull())
             .groupBy("ward_id", F.to_date(time).alias("day")).agg(F.max(row).alias("row"))
             .withColumn("flood", F.lit(False)))
    asked = floods.select("ward_id", F.col("event_date").alias("day"), F.lit(True).alias("flood"))
    days = (daily.unionByName(asked, allowMissingColumns=True)
            .groupBy("ward_id", "day").agg(F.max("row").alias("row"), F.max("flood").alias("flood")))
    earlier = Window.partitionBy("ward_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("newest", F.last("row", ignorenulls=True).over(earlier)).where("flood")
            .select("ward_id", F.col("day").alias("event_date"), "newest"))


def alerts_by_midnight(alerts: DataFrame, last_day: DataFrame) -> DataFrame:
    """Per ward and day, the newest expiring alert in force as the day began: (ward_id, event_date, running).

    An alert is listed once for each midnight it spans, up to the last recorded flood.
    """
    first = F.date_add(F.to_date("issued_at"), 1)
    last = F.least(F.to_date(F.col("expires_at") - F.expr("INTERVAL 0.000001 SECOND")), F.col("last_day"))
    spans = alerts.crossJoin(F.broadcast(last_day)).where(first <= last)
    # The optimizer may expand days before it filters, so an empty span is held at one day.
    days = F.explode(F.sequence(first, F.greatest(first, last)))
    return (spans.select("ward_id", days.alias("event_date"), F.struct("issued_at", "id").alias("alert"))
            .groupBy("ward_id", "event_date").agg(F.max("alert").alias("running")))


def flood_warning_check(spark: SparkSession, base: str) -> DataFrame:
    """For every recorded ward flood, the stored score and the alert in force when its day began.

    Floods without one keep their row, with nulls; they are the missed warnings.
    """
    t = Tables(spark, base)
    floods = ward_floods(t.flood_events)
    scored = newest_before(floods, t.flood_scores, "computed_at", ["risk_class"]).withColumnRenamed("newest", "score")
    warnings = t.flood_alerts.where(F.upper(F.regexp_replace("severity", r"^\s+|\s+$", "")).isin(WARNING_SEVERITIES)
                                    & F.col("ward_id").isNotNull() & F.col("issued_at").isNotNull())
    lasting = newest_before(floods, warnings.where("expires_at is null"), "issued_at", [])
    last_day = floods.agg(F.max("event_date").alias("last_day"))
    running = alerts_by_midnight(warnings.where("expires_at is not null"), last_day)
    alert = F.greatest(F.struct("newest.issued_at", "newest.id"), F.col("running"))
    began = F.col("event_date").cast("timestamp_ntz")
    return (scored.join(lasting, ["ward_id", "event_date"]).join(running, ["ward_id", "event_date"], "left")
            .withColumn("alert", F.when(F.col("newest").isNull(), F.col("running")).otherwise(alert))
            .select("ward_id", "event_date", F.col("score.id").alias("score_id"), "score.risk_class",
                    hours_between(F.col("score.computed_at"), began).alias("score_age_hours"),
                    F.col("alert.id").alias("alert_id"),
                    hours_between(F.col("alert.issued_at"), began).alias("alert_lead_hours")))


def backtest_scores(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, horizon_days: int = 365) -> DataFrame:
    """Per model version and risk class, the share of scored wards that flooded within ``horizon_days``.

    Only scores whose whole horizon ends by ``as_of`` count, since the outcome of later ones is open.
    """
    t = Tables(spark, base)
    day = F.to_date("computed_at")
    known = F.date_add(day, horizon_days) <= F.to_date(F.lit(str(as_of)))
    scores = (t.flood_scores.where(F.col("ward_id").isNotNull() & known)
              .groupBy("ward_id", F.unix_date(day).alias("day"), "model_version", "risk_class")
              .agg(F.count(F.lit(1)).alias("scored"), F.sum("ml_probability").alias("probability"),
                   F.count("ml_probability").alias("with_probability")))
    floods = ward_floods(t.flood_events).select("ward_id", F.unix_date("event_date").alias("day"),
                                               F.unix_date("event_date").alias("flood_day"))
    # Newest day first, so that the frame only grows and each row is read once.
    later = (Window.partitionBy("ward_id").orderBy(F.col("day").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    outcome = (scores.unionByName(floods, allowMissingColumns=True)
               .withColumn("next_flood", F.min("flood_day").over(later)).where("scored is not null")
               .withColumn("hit", F.coalesce(F.col("next_flood") - F.col("day") <= horizon_days, F.lit(False))))
    return (outcome.groupBy("model_version", "risk_class")
            .agg(F.sum("scored").alias("scored"),
                 F.sum(F.when(F.col("hit"), F.col("scored")).otherwise(0)).alias("flooded"),
                 (F.sum("probability").cast("double") / F.nullif(F.sum("with_probability"), F.lit(0)))
                 .alias("mean_ml_probability"))
            .select("model_version", "risk_class", "scored", "flooded",
                    (F.col("flooded") / F.col("scored")).alias("flood_rate"), "mean_ml_probability"))


def daily_forecasts(feeds: DataFrame) -> DataFrame:
    """(city, day, lead_days, forecast_mm) from each city's newest weather payload of a local day."""
    # The newest payload is chosen by its id; only chosen payloads are carried on and read for values.
    weather = fp.feed_of(feeds, "weather").withColumn("made", local_day(F.col("fetched_at")))
    newest = (weather.groupBy("city_key", "made")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("n")).select("n.fetch_id"))
    chosen = weather.join(newest, "fetch_id", "left_semi").select("fetch_id", "city_key", "made", "payload")
    daily = fp.vget(fp.parsed_payload(F.col("payload")), "$.daily.precipitation_sum", "array<double>")
    leads = F.explode(F.array(*[
        F.struct(F.lit(k).alias("lead_days"), F.try_element_at("daily", F.lit(k + 1)).alias("forecast_mm"))
        for k in LEAD_DAYS]))
    return (chosen.dropDuplicates(["fetch_id"]).select("city_key", "made", daily.alias("daily"))
            .select(F.col("city_key").alias("city"), "made", leads.alias("f")).where("f.forecast_mm is not null")
            .select("city", F.expr("date_add(made, f.lead_days)").alias("day"), "f.lead_days", "f.forecast_mm"))


def daily_gauge_means(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """(city, day, actual_mm): mean 24-hour reading of a city's gauges; sentinel amounts are left out."""
    o = observations.where((F.coalesce("duration_hrs", F.lit(24)) == 24)
                           & (F.col("rainfall_mm") >= 0) & (F.col("rainfall_mm") < SENTINEL_MM))
    o = unique_observations(o.select("id", "station_id", "observed_at", "rainfall_mm"))
    s = stations.select(F.col("id").alias("station_id"), city_key("city").alias("city")).where("city is not null")
    return (o.join(s, "station_id").groupBy("city", local_day(F.col("observed_at")).alias("day"))
            .agg((F.sum("rainfall_mm").cast("double") / F.count(F.lit(1))).alias("actual_mm")))


def verify_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Per city and lead time, how far the landed rain forecasts were from what the gauges recorded."""
    t = Tables(spark, base)
    pairs = daily_forecasts(t.feed_payloads).join(
        daily_gauge_means(t.rainfall_observations, t.rainfall_stations), ["city", "day"])
    error = F.col("forecast_mm") - F.col("actual_mm")
    return pairs.groupBy("city", "lead_days").agg(F.count(F.lit(1)).alias("pairs"), F.avg(error).alias("bias_mm"),
                                                  F.avg(F.abs(error)).alias("mae_mm"))


# Reference SQL (DuckDB, tables registered as views under their names).

FLOOD_WARNINGS_SQL = """
WITH floods AS (SELECT DISTINCT ward_id, event_date, event_date::TIMESTAMP AS t FROM flood_events
                WHERE ward_id IS NOT NULL),
s AS (SELECT f.ward_id, f.event_date, max_by(s.id, (s.computed_at, s.id)) AS score_id,
        max_by(s.risk_class, (s.computed_at, s.id)) AS risk_class, max(s.computed_at) AS computed_at
      FROM floods f JOIN flood_scores s ON s.ward_id = f.ward_id AND s.computed_at < f.t GROUP BY ALL),
a AS (SELECT f.ward_id, f.event_date, max_by(a.id, (a.issued_at, a.id)) AS alert_id, max(a.issued_at) AS issued_at
      FROM floods f JOIN flood_alerts a ON a.ward_id = f.ward_id AND a.issued_at < f.t
        AND (a.expires_at IS NULL OR a.expires_at > f.t) AND upper(trim(a.severity)) IN ('CRITICAL', 'WARNING')
      GROUP BY ALL)
SELECT f.ward_id, f.event_date, score_id, risk_class,
  date_diff('microsecond', computed_at, t) / 3.6e9 AS score_age_hours, alert_id,
  date_diff('microsecond', issued_at, t) / 3.6e9 AS alert_lead_hours
FROM floods f LEFT JOIN s USING (ward_id, event_date) LEFT JOIN a USING (ward_id, event_date)
"""

SCORE_BACKTEST_SQL = """
WITH s AS (
  SELECT *, EXISTS (SELECT 1 FROM flood_events e WHERE e.ward_id = s.ward_id AND e.event_date > s.computed_at::DATE
                    AND e.event_date <= s.computed_at::DATE + 365) AS hit
  FROM flood_scores s WHERE ward_id IS NOT NULL AND computed_at::DATE + 365 <= DATE '2026-07-01')
SELECT model_version, risk_class, count(*) AS scored, count(*) FILTER (WHERE hit) AS flooded,
  count(*) FILTER (WHERE hit) / count(*) AS flood_rate, sum(ml_probability)::DOUBLE / nullif(count(ml_probability), 0) AS mean_ml_probability
FROM s GROUP BY ALL
"""

FORECAST_ERRORS_SQL = r"""
WITH w AS (
  SELECT DISTINCT fetch_id, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city, fetched_at,
    (fetched_at + INTERVAL 330 MINUTE)::DATE AS made, payload::JSON AS p
  FROM feed_payloads WHERE feed = 'weather' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
newest AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY city, made
                                                      ORDER BY fetched_at DESC, fetch_id DESC) = 1),
f AS (SELECT city, made + k::INT AS day, k::INT AS lead_days,
        json_extract_string(p, '$.daily.precipitation_sum[' || k || ']')::DOUBLE AS forecast
      FROM newest, range(1, 4) r(k)),
a AS (SELECT lower(regexp_replace(s.city, '^\s+|\s+$', '', 'g')) AS city,
        (o.observed_at + INTERVAL 330 MINUTE)::DATE AS day, avg(o.rainfall_mm::DOUBLE) AS actual
      FROM (SELECT DISTINCT id, station_id, observed_at, rainfall_mm FROM rainfall_observations
            WHERE coalesce(duration_hrs, 24) = 24 AND rainfall_mm >= 0 AND rainfall_mm < 9999) o
      JOIN rainfall_stations s ON s.id = o.station_id WHERE s.city IS NOT NULL GROUP BY ALL)
SELECT city, lead_days, count(*) AS pairs, avg(forecast - actual) AS bias_mm, avg(abs(forecast - actual)) AS mae_mm
FROM f JOIN a USING (city, day) WHERE forecast IS NOT NULL GROUP BY ALL
"""
