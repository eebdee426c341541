"""Geospatial ward features: geometry measures, DEM statistics, drainage density.

Ward polygons and drain lines come as coordinate arrays; DEM cells as a long
pixel table.  Lines and pixels are matched to wards with the grid joins of
``operators.spatial``; statistics are grouped per ward with partial
aggregation.  Lengths and areas used for densities are planar after
projection to UTM zone 43N (a parameter), whatever the city's real zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.functions.geo import (DEG2_TO_KM2, line_length_m, planar_length, polygon_area,
                                      polygon_centroid, project_line, project_polygon)
from floodready.functions.cities import city_key
from floodready.functions.numbers import round_half_even
from floodready.functions.scoring import band_elevation, low_lying_pct
from floodready.operators.spatial import lines_meet_polygons, points_in_polygons, segments_of
from floodready.plans.common import resolve_output, DEFAULT_AS_OF, ts, write_table
from floodready.plans.feeds import centroid_elevation
from floodready.sources.tables import Tables

NODATA = -9999.0


def _lines(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("geometry").isNotNull() & (F.size("geometry") >= 2))


def vertex_segments(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive vertex pairs of every drain line."""
    s = segments_of(Tables(spark, base).drainage_segments, "id", "geometry")
    return s.select(F.col("line_id").alias("segment_id"), "position", F.col("x1").alias("lon1"),
                    F.col("y1").alias("lat1"), F.col("x2").alias("lon2"), F.col("y2").alias("lat2"))


def way_length(spark: SparkSession, base: str) -> DataFrame:
    """Haversine length of every drain line."""
    s = _lines(Tables(spark, base).drainage_segments)
    return s.select(F.col("id").alias("segment_id"), line_length_m("geometry").alias("length_m"))


def line_planar_lengths(segments: DataFrame, zone: int = 43, extra: list | None = None) -> DataFrame:
    """Planar length of each line after projection; projected vertices are a column of their own
    so the pairwise sum reads them instead of re-projecting."""
    xy = _lines(segments).select("id", *(extra or []), project_line("geometry", zone).alias("_xy"))
    kept = [c for c in xy.columns if c != "_xy"]
    return xy.select(*kept, planar_length("_xy").alias("length_m"))


def ward_planar_areas(wards: DataFrame, zone: int = 43) -> DataFrame:
    """Planar area in square metres of every ward boundary after projection (holes subtracted)."""
    w = wards.where(F.col("boundary").isNotNull() & (F.size("boundary") > 0))
    xy = w.select("id", project_polygon("boundary", zone).alias("_xy"))
    return xy.select("id", polygon_area("_xy").alias("area_m2"))


def project_geometries(spark: SparkSession, base: str, zone: int = 43) -> DataFrame:
    """Planar line lengths and ward areas after projection to the given UTM zone."""
    t = Tables(spark, base)
    lines = line_planar_lengths(t.drainage_segments, zone).select(
        F.lit("line").alias("kind"), "id", F.col("length_m").alias("measure"))
    wards = ward_planar_areas(t.wards, zone).select(F.lit("ward").alias("kind"), "id", F.col("area_m2").alias("measure"))
    return lines.unionByName(wards)


def ward_centroid_area(spark: SparkSession, base: str) -> DataFrame:
    """Area-weighted centroid in degrees and approximate km2 area of every ward polygon."""
    w = Tables(spark, base).wards.where(F.col("boundary").isNotNull() & (F.size("boundary") > 0))
    c = w.select(F.col("id").alias("ward_id"), polygon_centroid("boundary").alias("c"))
    return c.select("ward_id", F.col("c.x").alias("centroid_lon"), F.col("c.y").alias("centroid_lat"),
                    (F.col("c.area") * F.lit(DEG2_TO_KM2)).alias("area_km2"))


def scan_ward_boundaries(spark: SparkSession, base: str, city: str = "Mumbai") -> DataFrame:
    """One city's wards with their boundary polygons (city matched on the normalised key)."""
    w = Tables(spark, base).wards
    w = w.where((city_key("city") == city_key(F.lit(city))) & F.col("boundary").isNotNull())
    return w.select(F.col("id").alias("ward_id"), F.col("name").alias("ward_name"), "city",
                    F.col("boundary").alias("geometry"))


def low_lying_pct_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated low-lying share of every ward from its cached elevation."""
    w = Tables(spark, base).wards
    return w.select(F.col("id").alias("ward_id"), low_lying_pct("cached_elevation_m").alias("low_lying_pct"))


# ---------------------------------------------------------------- drains in wards

def drain_ward_pairs(segments: DataFrame, wards: DataFrame, cell: float = 0.01) -> DataFrame:
    """Distinct (drain, ward) pairs where the line meets the ward's area (grid spatial join)."""
    pairs = lines_meet_polygons(_lines(segments).select("id", "geometry"), "id", "geometry",
                                wards.select("id", "boundary"), "id", "boundary", cell)
    return pairs.select(F.col("line_id").alias("segment_id"), F.col("poly_id").alias("ward_id"))


def drains_in_wards(spark: SparkSession, base: str) -> DataFrame:
    """Every (drain line, ward) pair where the line meets the ward polygon."""
    t = Tables(spark, base)
    return drain_ward_pairs(t.drainage_segments, t.wards)


def ward_drainage(segments: DataFrame, wards: DataFrame, zone: int = 43) -> DataFrame:
    """Per ward: whole planar length of touching drains, density in km/km2, blocked and line counts."""
    pairs = drain_ward_pairs(segments, wards)
    blocked = (F.lower(F.trim(F.col("condition"))) == "blocked").alias("blocked")
    lines = line_planar_lengths(segments, zone, [blocked]).withColumnRenamed("id", "segment_id")
    areas = ward_planar_areas(wards, zone).withColumnRenamed("id", "ward_id")
    per_ward = (pairs.join(lines, "segment_id", "inner")
                .groupBy("ward_id").agg(F.sum("length_m").alias("total_drain_length"),
                                        F.count(F.when(F.col("blocked"), 1)).cast("long").alias("blocked_count"),
                                        F.count(F.lit(1)).cast("long").alias("line_count")))
    j = per_ward.join(areas, "ward_id", "inner")
    density = F.col("total_drain_length") / ((F.col("area_m2") / F.lit(1e6)) * F.lit(1000.0))
    return j.select("ward_id", "total_drain_length", density.alias("drainage_density"), "blocked_count",
                    "line_count")


def ward_drainage_density(spark: SparkSession, base: str) -> DataFrame:
    """Per ward: whole length of touching drains, density in km per km2 and blocked count."""
    t = Tables(spark, base)
    return ward_drainage(t.drainage_segments, t.wards).select("ward_id", "total_drain_length", "drainage_density",
                                                              "blocked_count")


def written_fitting(values: DataFrame, columns: dict[str, tuple[int, int]], rest: list, output: str | None,
                    quarantine: str | None) -> DataFrame:
    """``values`` with ``columns`` rounded to decimals of (digits, places), and then ``rest``, as written to ``output``.

    A value that is too large for its decimal becomes null; ``quarantine`` gets the rows that have any,
    as they were.
    """
    def fitted(name: str) -> Column:
        digits, places = columns[name]
        return round_half_even(F.col(name), places).try_cast(f"decimal({digits},{places})")

    if output and quarantine:
        values = values.persist(StorageLevel.DISK_ONLY)  # one row per ward, for two tables
    out = values.select("ward_id", *[fitted(name).alias(name) for name in columns], *rest)
    if quarantine:
        write_table(values.where(reduce(Column.__or__, [F.col(name).isNotNull() & fitted(name).isNull() for name in columns])),
                    quarantine)
    if output:
        write_table(out, output)
        values.unpersist()
        return values.sparkSession.read.schema(out.schema).parquet(output)
    return out


def ward_drainage_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, output: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """The ward drainage table (overwritten per run when ``output`` is given).

    Lengths and densities too large for their columns are null there; ``quarantine`` has their wards.
    """
    output = resolve_output(spark, output, "ward_drainage", base)
    quarantine = resolve_output(spark, quarantine, "ward_drainage_oversize", base)
    t = Tables(spark, base)
    d = ward_drainage(t.drainage_segments, t.wards).withColumn(
        "capacity_pct", F.least(F.lit(100.0), F.col("drainage_density") * F.lit(100.0)))
    return written_fitting(d, {"total_drain_length": (10, 2), "drainage_density": (6, 4), "capacity_pct": (5, 2)},
                           [F.col("blocked_count").cast("int").alias("blocked_count"), "line_count", ts(as_of).alias("assessed_at")],
                           output, quarantine)


# ---------------------------------------------------------------- DEM pixels

def valid_pixels(pixels: DataFrame) -> DataFrame:
    """DEM pixels that carry a value (nodata removed)."""
    return pixels.where(F.col("elevation_m") != F.lit(NODATA)).select("lon", "lat", "elevation_m")


def pixel_wards(pixels: DataFrame, wards: DataFrame, cell: float = 0.01) -> DataFrame:
    """Each distinct valid pixel with the ward containing its centre.

    Copies of a pixel from overlapping tiles meet in the same grid cell, so
    they are removed after the join on (cell, lon, lat), which reuses the
    join's partitioning instead of shuffling the pixels again.
    """
    j = points_in_polygons(valid_pixels(pixels), "lon", "lat", wards.select("id", "boundary"), "id", "boundary", cell)
    d = j.groupBy("cx", "cy", "lon", "lat").agg(F.min("poly_id").alias("ward_id"),
                                                F.min("elevation_m").alias("elevation_m"))
    return d.select("lon", "lat", "ward_id", "elevation_m")


def pixels_in_wards(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct valid DEM pixel with the ward whose boundary contains its centre."""
    t = Tables(spark, base)
    return pixel_wards(t.dem_pixels, t.wards)


def zonal_stats(pixels: DataFrame, wards: DataFrame) -> DataFrame:
    """Per ward: mean, min, max, population std, low-lying percentage and count of its pixels."""
    p = pixel_wards(pixels, wards)
    return p.groupBy("ward_id").agg(
        F.avg("elevation_m").alias("mean_elevation"), F.min("elevation_m").alias("min_elevation"),
        F.max("elevation_m").alias("max_elevation"), F.stddev_pop("elevation_m").alias("std_elevation"),
        (F.lit(100.0) * F.count(F.when(F.col("elevation_m") < 10, 1)) / F.count(F.lit(1))).alias("low_lying_pct"),
        F.count(F.lit(1)).cast("long").alias("pixel_count"))


def zonal_elevation(spark: SparkSession, base: str) -> DataFrame:
    """DEM statistics of the valid pixels inside each ward."""
    t = Tables(spark, base)
    return zonal_stats(t.dem_pixels, t.wards)


def ward_terrain_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, output: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """The ward elevation table (overwritten per run when ``output`` is given).

    Elevations too large for their columns are null there; ``quarantine`` has their wards.
    """
    output = resolve_output(spark, output, "ward_elevation", base)
    quarantine = resolve_output(spark, quarantine, "ward_elevation_oversize", base)
    t = Tables(spark, base)
    columns = {**dict.fromkeys(["mean_elevation", "min_elevation", "max_elevation", "std_elevation"], (8, 2)), "low_lying_pct": (5, 2)}
    return written_fitting(zonal_stats(t.dem_pixels, t.wards), columns,
                           ["pixel_count", F.lit("local_cartodem").alias("dem_source"), ts(as_of).alias("processed_at")],
                           output, quarantine)


def ward_terrain(wards: DataFrame, feeds: DataFrame, pixels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ward with a boundary: centroid lookup, else DEM statistics, else the latitude band."""
    lat = F.coalesce(F.col("centroid.lat"), polygon_centroid("boundary")["y"])
    w = wards.where(F.col("boundary").isNotNull()).select(F.col("id").alias("ward_id"), lat.alias("lat"))
    look = centroid_elevation(wards, feeds, as_of).select("ward_id", F.col("elevation_m").alias("look_e"),
                                                          F.col("source").alias("look_src"))
    z = zonal_stats(pixels, wards)
    j = w.join(look, "ward_id", "left").join(z, "ward_id", "left")
    from_feed = F.col("look_src") == "feed"
    from_dem = F.col("mean_elevation").isNotNull()
    band = band_elevation(F.col("lat"))
    e = F.when(from_feed, F.col("look_e")).when(from_dem, F.col("mean_elevation")).otherwise(band)

    def derived(fn_feed, fn_dem):
        return F.when(from_feed, fn_feed(F.col("look_e"))).when(from_dem, fn_dem).otherwise(fn_feed(band))

    return j.select(
        "ward_id", e.alias("mean_elevation"),
        derived(lambda x: F.lit(0.6) * x, F.col("min_elevation")).alias("min_elevation"),
        derived(lambda x: F.lit(0.15) * x, F.col("std_elevation")).alias("std_elevation"),
        derived(lambda x: low_lying_pct(x).cast("double"), F.col("low_lying_pct")).alias("low_lying_pct"),
        F.when(from_feed, F.lit("opentopodata_srtm30m")).when(from_dem, F.lit("local_cartodem"))
         .otherwise(F.lit("synthetic_deterministic")).alias("dem_source"))


def terrain_cascade(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ward terrain from the first available of centroid lookup, DEM statistics or latitude band."""
    t = Tables(spark, base)
    return ward_terrain(t.wards, t.feed_payloads, t.dem_pixels, as_of)


# Reference SQL (DuckDB, tables registered as views under their names).

LOW_LYING_PCT_SQL = """
SELECT id AS ward_id,
  CASE WHEN cached_elevation_m IS NULL THEN NULL WHEN cached_elevation_m <= 0 THEN 95
       WHEN cached_elevation_m <= 5 THEN 80 WHEN cached_elevation_m <= 10 THEN 55
       WHEN cached_elevation_m <= 20 THEN 30 WHEN cached_elevation_m <= 50 THEN 15
       WHEN cached_elevation_m <= 100 THEN 5 ELSE 1 END AS low_lying_pct
FROM wards
"""

VERTEX_SEGMENTS_SQL = """
SELECT id AS segment_id, CAST(i AS INTEGER) AS position,
       geometry[i].lon AS lon1, geometry[i].lat AS lat1, geometry[i + 1].lon AS lon2, geometry[i + 1].lat AS lat2
FROM (SELECT id, geometry, unnest(range(1, len(geometry))) AS i
      FROM drainage_segments WHERE geometry IS NOT NULL AND len(geometry) >= 2)
"""

WARD_BOUNDARIES_SQL = """
SELECT id AS ward_id, name AS ward_name, city, boundary AS geometry FROM wards
WHERE lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) = 'mumbai' AND boundary IS NOT NULL
"""
