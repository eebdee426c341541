"""Jobs that look for what is nearest: the drain beside a citizen's ticket, the gauges around a ward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.functions.geo import EARTH_RADIUS_M, haversine_m, project_line
from floodready.operators.nearest import near_cells, near_targets
from floodready.operators.spatial import points_on_polygons
from floodready.plans.analytics import parse_rainfall_sheet
from floodready.sources.tables import Tables

OPEN_STATUS = ["SUBMITTED", "IN_PROGRESS"]
SAME_DISTANCE_M = 0.001
GAUGES_USED = 3
NO_ID = -2 ** 63           # stands for a null id, which sorts first


# ---------------------------------------------------------------- tickets

def nearest_drains(tickets: DataFrame, segments: DataFrame, zone: int = 43) -> DataFrame:
    """The drain line nearest to each ticket (id, location): id, segment_id, distance_m, drain_blocked.

    Distances are planar metres in UTM ``zone`` to any point of a line.  Of lines within a millimetre
    of the nearest, the lowest id is taken.  Lines of fewer than two vertices are no lines.
    """
    at = tickets.where("location.lon is not null and location.lat is not null").select(
        F.col("id").alias("ticket"), project_line(F.array("location"), zone)[0].alias("p")).select("ticket", "p.x", "p.y")
    blocked = F.coalesce(F.lower(F.trim("condition", F.lit(" \t\r\n"))) == "blocked", F.lit(False))
    lines = segments.where(F.size("geometry") >= 2).select(
        F.col("id").alias("segment_id"), blocked.alias("drain_blocked"), project_line("geometry", zone).alias("line"))
    pieces = F.transform(F.sequence(F.lit(1), F.size("line") - 1), lambda k: F.struct(
        F.element_at("line", k).alias("a"), F.element_at("line", k + 1).alias("b")))
    pieces = lines.select("segment_id", "drain_blocked", F.inline(pieces)).select(
        "segment_id", "drain_blocked", "a", "b",
        *[make(f"a.{d}", f"b.{d}").alias(f"{d}_{end}") for d in ("x", "y") for end, make in (("lo", F.least), ("hi", F.greatest))])

    # Dense places give very many pairs of ticket and piece, so each pass over them adds up to a few numbers
    # where it runs: the least distance by cell, then the lowest line so near.  Only these are shuffled.
    cells, pieces, keys = near_cells(at, "ticket", pieces.withColumn("line", F.coalesce("segment_id", F.lit(NO_ID))),
                                     ["x", "y"], slack=10 * SAME_DISTANCE_M)
    least = (cells.join(pieces, keys).groupBy("ticket", "x", "y", *keys).agg(F.min(to_piece()).alias("least"))
                  .withColumn("limit", F.min("least").over(Window.partitionBy("ticket")) + SAME_DISTANCE_M)
                  .where(F.col("least") <= F.col("limit")))
    lowest = (least.join(pieces, keys).where(to_piece() <= F.col("limit"))
                   .groupBy("ticket", "x", "y").agg(F.min("line").alias("line")))
    best = (lowest.join(pieces, "line").groupBy("ticket")
                  .agg(F.min(F.struct("segment_id", to_piece().alias("distance_m"), "drain_blocked")).alias("best")))
    return best.select(F.col("ticket").alias("id"), "best.*")


def to_piece() -> Column:
    """Distance from the point (x, y) to the straight piece from ``a`` to ``b``."""
    dx, dy = F.col("b.x") - F.col("a.x"), F.col("b.y") - F.col("a.y")
    px, py = F.col("x") - F.col("a.x"), F.col("y") - F.col("a.y")
    along = F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(px * dx + py * dy, dx * dx + dy * dy))), F.lit(0.0))
    return F.hypot(px - along * dx, py - along * dy)


def dispatched_tickets(reports: DataFrame, wards: DataFrame, segments: DataFrame, zone: int = 43) -> DataFrame:
    """Every open ticket with its ward and its nearest drain line.

    The ward is the one that holds the ticket's location (the lowest id on a shared border), else the
    one the ticket was stored with, if it exists.
    """
    status = F.upper(F.trim(F.coalesce("status", F.lit("SUBMITTED")), F.lit(" \t\r\n")))
    tickets = reports.where(status.isin(OPEN_STATUS)).select("id", "ticket_id", "ward_id", "location")
    placed = tickets.select("id", F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))
    holding = (points_on_polygons(placed, "lon", "lat", wards.select(F.col("id").alias("ward"), "boundary"), "ward", "boundary")
               .groupBy("id").agg(F.min("poly_id").alias("holding")))
    known = wards.select(F.col("id").alias("ward_id"), F.col("id").alias("stored"))
    return (tickets.join(holding, "id", "left").join(known, "ward_id", "left").join(nearest_drains(tickets, segments, zone), "id", "left")
                   .select("id", "ticket_id", F.coalesce("holding", "stored").alias("ward_id"),
                           F.when(F.col("holding").isNotNull(), "location").when(F.col("stored").isNotNull(), "stored")
                            .otherwise("none").alias("ward_source"), "segment_id", "distance_m", "drain_blocked"))


def dispatch_drain_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Open citizen tickets for the repair crews: ward, nearest drain line, and whether it is blocked."""
    t = Tables(spark, base)
    return dispatched_tickets(t.drain_reports, t.wards, t.drainage_segments)


# ---------------------------------------------------------------- gauges

def gauge_peaks(stations: DataFrame, sheet: DataFrame) -> DataFrame:
    """The largest monthly rainfall of every gauge with a location: station_id, lon, lat, peak."""
    peaks = sheet.where("stations is not null").groupBy(F.col("stations").alias("code")).agg(F.max("rainfall_mm").alias("peak"))
    codes = stations.where("station_id is not null").groupBy(F.col("station_id").alias("code")).agg(
        F.min(F.struct("id", "location")).alias("s"))
    return (codes.join(peaks, "code").where("s.location.lon is not null and s.location.lat is not null")
                 .select(F.col("s.id").alias("station_id"), "s.location.lon", "s.location.lat", "peak"))


def on_sphere(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Add the place in space (x, y, z in metres) of a point on the earth; near there is near on the ground."""
    lam, phi = F.radians(lon), F.radians(lat)
    return df.withColumns({"x": EARTH_RADIUS_M * F.cos(phi) * F.cos(lam), "y": EARTH_RADIUS_M * F.cos(phi) * F.sin(lam),
                           "z": EARTH_RADIUS_M * F.sin(phi)})


def ward_gauge_peaks(wards: DataFrame, gauges: DataFrame, used: int = GAUGES_USED) -> DataFrame:
    """Estimate each ward's peak monthly rainfall from its ``used`` nearest gauges, the nearer the heavier.

    Weights are the inverse of the squared distance.  A gauge exactly at the ward's centroid decides
    alone.  Equal distances go by the lowest station id.
    """
    at = on_sphere(wards.where("centroid.lon is not null and centroid.lat is not null")
                        .select(F.col("id").alias("ward_id"), F.col("centroid.lon").alias("ward_lon"),
                                F.col("centroid.lat").alias("ward_lat")), "ward_lon", "ward_lat")
    placed = on_sphere(gauges, "lon", "lat")
    placed = placed.select("station_id", "lon", "lat", "peak", *[F.col(d).alias(f"{d}_{end}") for d in "xyz" for end in ("lo", "hi")])
    near = near_targets(at, "ward_id", placed, ["x", "y", "z"], count=used, cell=5000.0)
    distance = haversine_m(F.col("ward_lat"), F.col("ward_lon"), F.col("lat"), F.col("lon"))
    order = F.row_number().over(Window.partitionBy("ward_id").orderBy("distance", "station_id"))
    nearest = (near.select("ward_id", "station_id", "peak", distance.alias("distance")).withColumn("place", order)
                   .where(F.col("place") <= used).withColumn("weight", F.try_divide(F.lit(1.0), F.col("distance") ** 2)))
    first = F.min_by(F.struct("station_id", "distance", "peak"), "place").alias("first")
    found = nearest.groupBy("ward_id").agg(first, F.sum(F.col("peak") * F.col("weight")).alias("total"), F.sum("weight").alias("weights"),
                                           F.min("peak").alias("low"), F.max("peak").alias("high"))
    # Rounding must not take a mean out of the range of what it is a mean of.
    mean = F.greatest("low", F.least("high", F.col("total") / F.col("weights")))
    return found.select("ward_id", F.when(F.col("first.distance") == 0, F.col("first.peak")).otherwise(mean).alias("peak_rainfall_mm"),
                        F.col("first.station_id").alias("nearest_station_id"), F.col("first.distance").alias("nearest_distance_m"))


def ward_gauge_rainfall(spark: SparkSession, base: str) -> DataFrame:
    """Peak monthly rainfall of every ward from the three gauges nearest to it, whatever their city."""
    t = Tables(spark, base)
    sheet, _ = parse_rainfall_sheet(t.rainfall_monthly_raw)
    return ward_gauge_peaks(t.wards, gauge_peaks(t.rainfall_stations, sheet))
