"""Typed scans of the domain tables.

Each table is read from ``<base>/<name>.parquet`` with a declared schema, so a
file that drifts from it fails at scan time instead of deep inside a job.
Column pruning and filter push-down reach the Parquet reader because the scan
is a plain ``spark.read.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT = "struct<lon:double,lat:double>"
LINE = f"array<{POINT}>"
POLYGON = f"array<array<{POINT}>>"

SCHEMAS = {
    "cities": (
        f"id bigint, name string, state string, country string, centroid {POINT}, "
        "area_km2 decimal(10,2), population bigint, created_at timestamp_ntz"
    ),
    "wards": (
        f"id bigint, name string, city_id bigint, city string, ward_number string, centroid {POINT}, "
        f"boundary {POLYGON}, area_km2 decimal(8,4), population int, cached_elevation_m decimal(8,2), "
        "drainage_density decimal(6,2), elevation_source string, elevation_cached_at timestamp_ntz, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "rainfall_stations": (
        f"id bigint, station_id string, name string, city string, location {POINT}, "
        "elevation_m decimal(8,2), active boolean"
    ),
    "rainfall_observations": (
        "id bigint, station_id bigint, observed_at timestamp_ntz, rainfall_mm decimal(8,2), "
        "duration_hrs int, source string"
    ),
    "flood_scores": (
        "id bigint, ward_id bigint, score int, risk_class string, rainfall_mm decimal(8,2), "
        "elevation_m decimal(8,2), drainage_pct decimal(5,2), flood_events_5yr int, "
        "rain_risk_component decimal(6,4), elev_risk_component decimal(6,4), "
        "drain_risk_component decimal(6,4), hist_risk_component decimal(6,4), "
        "composite_risk decimal(6,4), ml_probability decimal(6,4), ml_risk_class string, "
        "computed_at timestamp_ntz, model_version string"
    ),
    "flood_events": (
        "id bigint, ward_id bigint, city string, event_date date, duration_hrs int, severity string, "
        f"rainfall_mm decimal(8,2), affected_area {POLYGON}, deaths int, displaced int, "
        "damage_crores decimal(10,2), source string, notes string"
    ),
    "drainage_segments": (
        f"id bigint, osm_id bigint, ward_id bigint, drain_type string, geometry {LINE}, "
        "capacity_m3h decimal(10,2), condition string, last_inspected date, length_m decimal(10,2)"
    ),
    "flood_alerts": (
        "id bigint, ward_id bigint, severity string, title string, message string, "
        "issued_at timestamp_ntz, expires_at timestamp_ntz, active boolean, issued_by string, "
        "channels array<string>"
    ),
    "drain_reports": (
        f"id bigint, ticket_id string, ward_id bigint, ward_name string, city string, location {POINT}, "
        "description string, reporter_name string, reporter_phone string, severity string, "
        "status string, submitted_at timestamp_ntz, resolved_at timestamp_ntz, notes string"
    ),
    "feed_payloads": "fetch_id bigint, feed string, city string, fetched_at timestamp_ntz, payload string",
    "dem_pixels": "tile string, lon double, lat double, elevation_m double",
    "rainfall_monthly_raw": "date string, city string, rainfall_mm string, stations string",
}


# Declared column defaults: a null in these columns means the default value.
DEFAULTS = {
    "cities": {"country": "'India'"},
    "wards": {"elevation_source": "'opentopodata_srtm30m'"},
    "rainfall_stations": {"active": "true"},
    "rainfall_observations": {"duration_hrs": "24", "source": "'IMD'"},
    "flood_scores": {"model_version": "'v2.0'"},
    "flood_events": {"deaths": "0", "displaced": "0", "source": "'NDMA'"},
    "flood_alerts": {"active": "true", "channels": "array('dashboard')"},
    "drain_reports": {"severity": "'MEDIUM'", "status": "'SUBMITTED'"},
}


def with_declared_defaults(df: DataFrame, name: str) -> DataFrame:
    """Replace nulls in defaulted columns by their declared defaults (columns absent from ``df`` are skipped)."""
    fills = {c: F.coalesce(F.col(c), F.expr(v)) for c, v in DEFAULTS.get(name, {}).items() if c in df.columns}
    return df.withColumns(fills) if fills else df


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, defaults: bool = False) -> DataFrame:
    """Scan one domain table with its declared schema; ``defaults`` fills declared defaults."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return with_declared_defaults(df, name) if defaults else df


class Tables:
    """Lazy accessor for the domain tables under one folder.

    ``Tables(spark, base).wards`` returns a fresh scan each time, so callers
    can prune columns independently and Catalyst keeps push-down per use.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        # Stored times are UTC wall clock; parsing and watermarks read them in the session zone.
        if spark.conf.get("spark.sql.session.timeZone") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
