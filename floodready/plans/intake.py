"""Intake and data quality: tickets, alerts, observation ingest, constraint checks.

Intake jobs normalise rows with their declared defaults and route rows that
cannot be accepted to a quarantine table with a reason.  Ingest is
idempotent: re-running it (or restarting it) rewrites the same partitions
with the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.plans.common import append_new, read_written, resolve_output, write_table
from floodready.sources.tables import Tables


def _missing(c: str) -> "F.Column":
    return F.col(c).isNull()


# ---------------------------------------------------------------- drain reports

def drain_tickets(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted tickets and rejected requests from (id, ward_name, city, description, submitted_at, ...)."""
    bad = _missing("ward_name") | _missing("city") | _missing("description")
    ticket = F.concat(F.lit("DR"), F.date_format("submitted_at", "yyyyMMddHHmmss"), F.lit("-"), F.col("id").cast("string"))
    ok = requests.where(~bad).select(
        "id", ticket.alias("ticket_id"), "ward_name", "city", F.lit("SUBMITTED").alias("status"),
        F.lit("MEDIUM").alias("severity"), "submitted_at", F.lit("24-48 hours").alias("expected_response"))
    rejected = requests.where(bad).select("id", "ward_name", "city", "submitted_at",
                                          F.lit("missing ward name, city or description").alias("reason"))
    return ok, rejected


def intake_drain_reports(spark: SparkSession, base: str, output: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Citizen drain reports as stored tickets (ticket id, status, severity, response time); incomplete
    requests go to quarantine."""
    output = resolve_output(spark, output, "drain_tickets", base)
    quarantine = resolve_output(spark, quarantine, "drain_tickets_rejected", base)
    r = Tables(spark, base).drain_reports.select("id", "ward_name", "city", "description", "reporter_name",
                                                 "location", "submitted_at")
    ok, rejected = drain_tickets(r)
    if output:
        append_new(ok, output)
    if quarantine:
        append_new(rejected, quarantine)
    return ok


# ---------------------------------------------------------------- alerts

def normalised_alerts(alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alert rows with declared defaults applied, and the rejected rows with a reason."""
    bad = F.col("ward_id").isNull() | F.col("message").isNull()
    ok = alerts.where(~bad).select(
        "id", "ward_id", F.upper(F.trim(F.col("severity"))).alias("severity"),
        F.coalesce(F.col("active"), F.lit(True)).alias("active"),
        F.coalesce(F.col("channels"), F.array(F.lit("dashboard"))).alias("channels"), "issued_at")
    rejected = alerts.where(bad).select("id", "ward_id", "severity", "issued_at",
                                        F.when(F.col("ward_id").isNull(), F.lit("missing ward"))
                                         .otherwise(F.lit("missing message")).alias("reason"))
    return ok, rejected


def intake_alerts(spark: SparkSession, base: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Stored alerts normalised with their declared defaults; rows without ward or message go to
    quarantine."""
    output = resolve_output(spark, output, "alerts_intake", base)
    quarantine = resolve_output(spark, quarantine, "alerts_rejected", base)
    ok, rejected = normalised_alerts(Tables(spark, base).flood_alerts)
    if output:
        append_new(ok, output)
    if quarantine:
        append_new(rejected, quarantine)
    return ok


# ---------------------------------------------------------------- observations

OBSERVATION_SCHEMA = ("id bigint, station_id bigint, observed_at timestamp_ntz, rainfall_mm decimal(8,2), "
                      "duration_hrs int, source string, obs_date date")
OBSERVATION_COLUMNS = ["id", "station_id", "observed_at", "rainfall_mm", "duration_hrs", "source", "obs_date"]


def classify_observations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Observation rows with declared defaults applied and a ``reason`` (null when valid).

    The station check is a left join against station ids only, a narrow table
    that adaptive execution broadcasts when it is small.
    """
    known = stations.select(F.col("id").alias("station_id"), F.lit(True).alias("_known")).dropDuplicates(["station_id"])
    j = obs.join(known, "station_id", "left")
    reason = (F.when(F.col("rainfall_mm") < 0, F.lit("negative amount"))
               .when(F.col("_known").isNull(), F.lit("unknown station")))
    return j.select(
        "id", "station_id", "observed_at", "rainfall_mm",
        F.coalesce(F.col("duration_hrs"), F.lit(24)).alias("duration_hrs"),
        F.upper(F.trim(F.coalesce(F.col("source"), F.lit("IMD")))).alias("source"),
        F.to_date("observed_at").alias("obs_date"), reason.alias("reason"))


def by_day(rows: DataFrame, parts: int) -> DataFrame:
    """Deal observations over ``parts`` tasks for writing by day.

    Ranges of (day, id) keep each task to a few consecutive days, so there is about one file per day and
    not one per day and task, while a day with very many readings still spreads over several tasks.
    """
    return rows.repartitionByRange(parts, "obs_date", "id")


def ingest_rainfall_observations(spark: SparkSession, base: str, output: str | None = None,
                                 quarantine: str | None = None) -> DataFrame:
    """Clean, deduplicated observations; with ``output`` written partitioned by ``obs_date``.

    Dynamic partition overwrite makes a rerun replace each written day with
    the same rows, so reruns and restarts leave no duplicates.
    """
    output = resolve_output(spark, output, "observations_clean", base)
    quarantine = resolve_output(spark, quarantine, "observations_quarantine", base)
    t = Tables(spark, base)
    rows = classify_observations(t.rainfall_observations.dropDuplicates(["id"]), t.rainfall_stations)
    if output and quarantine:
        rows = rows.persist(StorageLevel.DISK_ONLY)  # both tables come from one classification
    ok = rows.where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if quarantine:
        write_table(by_day(rows.where(F.col("reason").isNotNull()), parts), quarantine, "overwrite", ["obs_date"])
    if output:
        write_table(by_day(ok, parts), output, "overwrite", ["obs_date"])
        rows.unpersist()
        ok = read_written(spark, output, OBSERVATION_SCHEMA).select(*OBSERVATION_COLUMNS)
    return ok


# ---------------------------------------------------------------- constraints

VIOLATION_SCHEMA = "table_name string, row_id string, rule string, column_name string"


def _v(df: DataFrame, table: str, rule: str, column: str, id_col: str = "id") -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(id_col).cast("string").alias("row_id"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _unique_id(df: DataFrame, table: str) -> DataFrame:
    """Ids held by rows that differ; exact copies of one row count once.

    First a count per id (a hash aggregate over one column) finds the ids that
    occur more than once, usually a small set; only their rows are compared
    whole: ``min`` and ``max`` of the row differ exactly when the id holds two
    different rows.
    """
    ids = df.where(F.col("id").isNotNull())
    repeated = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")
    rows = ids.join(repeated, "id", "left_semi")
    row = F.struct(*[F.col(c) for c in df.columns])
    g = rows.groupBy("id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return _v(g.where(F.col("lo") != F.col("hi")), table, "unique", "id")


def _unique_value(df: DataFrame, table: str, column: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.countDistinct("id").alias("n"))
    dup = counts.where(F.col("n") > 1).select(column)
    return _v(df.join(dup, column, "left_semi"), table, "unique", column)


def _foreign_key(df: DataFrame, table: str, column: str, parent: DataFrame) -> DataFrame:
    keys = parent.select(F.col("id").alias(column)).distinct()
    orphans = df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return _v(orphans, table, "foreign_key", column)


def _row_rules(df: DataFrame, table: str, rules: list[tuple]) -> DataFrame:
    """All row-level rules of one table in a single scan: one output row per broken (rule, column)."""
    hits = F.array(*[F.when(_broken(rule, column, limit),
                            F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
                     for rule, column, limit in rules])
    x = df.select(F.col("id").cast("string").alias("row_id"), F.explode(F.array_compact(hits)).alias("h"))
    return x.select(F.lit(table).alias("table_name"), "row_id", "h.rule", "h.column_name")


# Row-level rules per table as (rule, column, limit): NOT NULL columns, text length limits and the
# score range 0..100.
ROW_RULES = {
    "cities": [("not_null", "name", None), ("length", "name", 200)],
    "wards": [("not_null", "name", None), ("length", "name", 200), ("length", "city", 100)],
    "rainfall_stations": [("length", "name", 200), ("length", "city", 100)],
    "rainfall_observations": [("not_null", "observed_at", None), ("not_null", "rainfall_mm", None)],
    "flood_scores": [("not_null", "score", None), ("not_null", "risk_class", None), ("range", "score", (0, 100))],
    "flood_events": [("not_null", "event_date", None), ("length", "city", 100)],
    "drainage_segments": [],
    "flood_alerts": [("not_null", "severity", None)],
    "drain_reports": [("not_null", "ticket_id", None), ("length", "city", 100), ("length", "ticket_id", 30)],
}


def _broken(rule: str, column: str, limit) -> "F.Column":
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "length":
        return F.char_length(c) > limit
    lo, hi = limit
    return (c < lo) | (c > hi)


UNIQUE_VALUES = [("cities", "name"), ("rainfall_stations", "station_id"), ("drain_reports", "ticket_id")]
FOREIGN_KEYS = [("wards", "city_id", "cities"), ("rainfall_observations", "station_id", "rainfall_stations"),
                ("flood_scores", "ward_id", "wards"), ("flood_events", "ward_id", "wards"),
                ("drainage_segments", "ward_id", "wards"), ("flood_alerts", "ward_id", "wards"),
                ("drain_reports", "ward_id", "wards")]


def violations(t: Tables) -> DataFrame:
    """Row rules in one scan per table, then id and value uniqueness, then foreign keys (anti joins)."""
    tables = {name: getattr(t, name) for name in ROW_RULES}
    parts = [_row_rules(tables[name], name, rules) for name, rules in ROW_RULES.items() if rules]
    parts += [_unique_id(df, name) for name, df in tables.items()]
    parts += [_unique_value(tables[name], name, column) for name, column in UNIQUE_VALUES]
    parts += [_foreign_key(tables[name], name, column, tables[parent]) for name, column, parent in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts).distinct()


def validate_tables(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """One row per broken rule; written to ``output`` when given.  Nothing fails."""
    output = resolve_output(spark, output, "violations", base)
    v = violations(Tables(spark, base))
    if output:
        write_table(v, output)
        return spark.read.parquet(output)
    return v



# Reference SQL (DuckDB, tables registered as views under their names).

DRAIN_TICKETS_SQL = """
SELECT id, 'DR' || strftime(submitted_at, '%Y%m%d%H%M%S') || '-' || CAST(id AS VARCHAR) AS ticket_id,
       ward_name, city, 'SUBMITTED' AS status, 'MEDIUM' AS severity, submitted_at,
       '24-48 hours' AS expected_response
FROM drain_reports
WHERE ward_name IS NOT NULL AND city IS NOT NULL AND description IS NOT NULL
"""

NORMALISED_ALERTS_SQL = """
SELECT id, ward_id, upper(trim(severity)) AS severity, coalesce(active, true) AS active,
       coalesce(channels, ['dashboard']) AS channels, issued_at
FROM flood_alerts
WHERE ward_id IS NOT NULL AND message IS NOT NULL
"""

CLEAN_OBSERVATIONS_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM rainfall_observations)
SELECT o.id, o.station_id, o.observed_at, o.rainfall_mm, coalesce(o.duration_hrs, 24) AS duration_hrs,
       upper(trim(coalesce(o.source, 'IMD'))) AS source, CAST(o.observed_at AS DATE) AS obs_date
FROM o
WHERE o.rainfall_mm >= 0 AND o.station_id IN (SELECT id FROM rainfall_stations)
"""

TABLE_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'cities' AS t, id, 'not_null' AS rule, 'name' AS c FROM cities WHERE name IS NULL
  UNION ALL SELECT 'wards', id, 'not_null', 'name' FROM wards WHERE name IS NULL
  UNION ALL SELECT 'rainfall_observations', id, 'not_null', 'observed_at' FROM rainfall_observations WHERE observed_at IS NULL
  UNION ALL SELECT 'rainfall_observations', id, 'not_null', 'rainfall_mm' FROM rainfall_observations WHERE rainfall_mm IS NULL
  UNION ALL SELECT 'flood_scores', id, 'not_null', 'score' FROM flood_scores WHERE score IS NULL
  UNION ALL SELECT 'flood_scores', id, 'not_null', 'risk_class' FROM flood_scores WHERE risk_class IS NULL
  UNION ALL SELECT 'flood_events', id, 'not_null', 'event_date' FROM flood_events WHERE event_date IS NULL
  UNION ALL SELECT 'flood_alerts', id, 'not_null', 'severity' FROM flood_alerts WHERE severity IS NULL
  UNION ALL SELECT 'drain_reports', id, 'not_null', 'ticket_id' FROM drain_reports WHERE ticket_id IS NULL
  UNION ALL SELECT 'cities', id, 'unique', 'id' FROM cities x GROUP BY id HAVING count(DISTINCT x) > 1
  UNION ALL SELECT 'wards', id, 'unique', 'id' FROM wards x GROUP BY id HAVING count(DISTINCT x) > 1
  UNION ALL SELECT 'rainfall_stations', id, 'unique', 'id' FROM rainfall_stations x GROUP BY id HAVING count(DISTINCT x) > 1
  UNION ALL SELECT 'rainfall_observations', id, 'unique', 'id' FROM rainfall_observations x GROUP BY id HAVING count(DISTINCT x) > 1
  UNION ALL SELECT 'flood_scores', id, 'unique', 'id' FROM flood_scores x GROUP BY id HAVING count(DISTINCT x) > 1
  UNION ALL SELECT 'flood_events', id, 'unique', 'id' FROM flood_events x GROUP BY id HAVING count(DISTINCT x) > 1
  UNION ALL SELECT 'drainage_segments', id, 'unique', 'id' FROM drainage_segments x GROUP BY id HAVING count(DISTINCT x) > 1
  UNION ALL SELECT 'flood_alerts', id, 'unique', 'id' FROM flood_alerts x GROUP BY id HAVING count(DISTINCT x) > 1
  UNION ALL SELECT 'drain_reports', id, 'unique', 'id' FROM drain_reports x GROUP BY id HAVING count(DISTINCT x) > 1
  UNION ALL SELECT 'cities', id, 'unique', 'name' FROM cities WHERE name IN (
    SELECT name FROM cities WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) > 1)
  UNION ALL SELECT 'rainfall_stations', id, 'unique', 'station_id' FROM rainfall_stations WHERE station_id IN (
    SELECT station_id FROM rainfall_stations WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(DISTINCT id) > 1)
  UNION ALL SELECT 'drain_reports', id, 'unique', 'ticket_id' FROM drain_reports WHERE ticket_id IN (
    SELECT ticket_id FROM drain_reports WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(DISTINCT id) > 1)
  UNION ALL SELECT 'wards', id, 'foreign_key', 'city_id' FROM wards
    WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM cities WHERE id IS NOT NULL)
  UNION ALL SELECT 'rainfall_observations', id, 'foreign_key', 'station_id' FROM rainfall_observations
    WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM rainfall_stations WHERE id IS NOT NULL)
  UNION ALL SELECT 'flood_scores', id, 'foreign_key', 'ward_id' FROM flood_scores
    WHERE ward_id IS NOT NULL AND ward_id NOT IN (SELECT id FROM wards WHERE id IS NOT NULL)
  UNION ALL SELECT 'flood_events', id, 'foreign_key', 'ward_id' FROM flood_events
    WHERE ward_id IS NOT NULL AND ward_id NOT IN (SELECT id FROM wards WHERE id IS NOT NULL)
  UNION ALL SELECT 'drainage_segments', id, 'foreign_key', 'ward_id' FROM drainage_segments
    WHERE ward_id IS NOT NULL AND ward_id NOT IN (SELECT id FROM wards WHERE id IS NOT NULL)
  UNION ALL SELECT 'flood_alerts', id, 'foreign_key', 'ward_id' FROM flood_alerts
    WHERE ward_id IS NOT NULL AND ward_id NOT IN (SELECT id FROM wards WHERE id IS NOT NULL)
  UNION ALL SELECT 'drain_reports', id, 'foreign_key', 'ward_id' FROM drain_reports
    WHERE ward_id IS NOT NULL AND ward_id NOT IN (SELECT id FROM wards WHERE id IS NOT NULL)
  UNION ALL SELECT 'flood_scores', id, 'range', 'score' FROM flood_scores WHERE score < 0 OR score > 100
  UNION ALL SELECT 'cities', id, 'length', 'name' FROM cities WHERE length(name) > 200
  UNION ALL SELECT 'wards', id, 'length', 'name' FROM wards WHERE length(name) > 200
  UNION ALL SELECT 'rainfall_stations', id, 'length', 'name' FROM rainfall_stations WHERE length(name) > 200
  UNION ALL SELECT 'wards', id, 'length', 'city' FROM wards WHERE length(city) > 100
  UNION ALL SELECT 'rainfall_stations', id, 'length', 'city' FROM rainfall_stations WHERE length(city) > 100
  UNION ALL SELECT 'flood_events', id, 'length', 'city' FROM flood_events WHERE length(city) > 100
  UNION ALL SELECT 'drain_reports', id, 'length', 'city' FROM drain_reports WHERE length(city) > 100
  UNION ALL SELECT 'drain_reports', id, 'length', 'ticket_id' FROM drain_reports WHERE length(ticket_id) > 30
)
SELECT DISTINCT t AS table_name, CAST(id AS VARCHAR) AS row_id, rule, c AS column_name FROM v
"""
