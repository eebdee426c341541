"""Contiguous zones of wards that share a risk class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.operators.components import linked_to_least
from floodready.plans.wards import latest_snapshot
from floodready.sources.tables import Tables

PLACES = 6             # decimal places of a degree to which borders are compared
CELL = 10_000          # length of border, in those units, that is compared at once


def border_edges(wards: DataFrame) -> DataFrame:
    """Edges of the outer rings by the line they lie on: ward_id, slope, offset, low, high.

    ``low`` and ``high`` bound an edge along its line.  Corners are whole numbers, so edges of any
    length on one line get the same slope and offset to the last bit.
    """
    def whole(c: Column) -> Column:
        return F.round(c * 10 ** PLACES).cast("long")

    ring = F.transform(F.try_element_at("boundary", F.lit(1)), lambda p: F.struct(whole(p["lon"]).alias("x"), whole(p["lat"]).alias("y")))
    corners = wards.select(F.col("id").alias("ward_id"), ring.alias("ring")).where(F.size("ring") >= 2)
    edges = corners.select("ward_id", F.inline(F.transform(F.sequence(F.lit(1), F.size("ring") - 1), lambda k: F.struct(
        F.element_at("ring", k).alias("p"), F.element_at("ring", k + 1).alias("q"))))).where("p != q")
    dx, dy = F.col("q.x") - F.col("p.x"), F.col("q.y") - F.col("p.y")
    upright = dx == 0
    return edges.select(
        "ward_id", F.when(upright, float("inf")).otherwise(F.try_divide(dy, dx)).alias("slope"),
        F.when(upright, F.col("p.x").cast("double")).otherwise(F.try_divide(dx * F.col("p.y") - dy * F.col("p.x"), dx)).alias("offset"),
        *[F.when(upright, end("p.y", "q.y")).otherwise(end("p.x", "q.x")).alias(name) for name, end in (("low", F.least), ("high", F.greatest))])


def neighbouring_wards(wards: DataFrame) -> DataFrame:
    """Pairs (a, b) of wards whose outer rings share a stretch of edge; single points don't count."""
    cells = F.sequence(F.floor(F.col("low") / CELL), F.floor((F.col("high") - 1) / CELL))
    one = border_edges(wards).withColumn("cell", F.explode(cells))
    other = one.withColumnsRenamed({"ward_id": "other_id", "low": "other_low", "high": "other_high"})
    shared = F.least("high", "other_high") > F.greatest("low", "other_low")
    return (one.join(other, ["slope", "offset", "cell"]).where(shared & F.expr("ward_id < other_id"))
               .select(F.col("ward_id").alias("a"), F.col("other_id").alias("b")).distinct())


def risk_zones(wards: DataFrame, classes: DataFrame) -> DataFrame:
    """Join neighbouring ``wards`` of one class (id, risk_class) into zones; a ward alone is a zone of one."""
    known = wards.where(F.size("boundary") > 0).select("id", "boundary", "population").join(classes, "id")
    klass = known.select("id", "risk_class")
    links = (neighbouring_wards(known).join(klass.toDF("a", "class_a"), "a").join(klass.toDF("b", "class_b"), "b")
             .where("class_a = class_b").select("a", "b"))
    rows = (known.join(linked_to_least(links).toDF("id", "zone"), "id", "left")
                 .select(F.col("id").alias("ward_id"), "risk_class", F.coalesce("zone", "id").alias("zone_id"), "population"))
    zones = rows.groupBy("zone_id").agg(F.count(F.lit(1)).alias("zone_wards"),
                                        F.coalesce(F.sum("population"), F.lit(0)).alias("zone_population"))
    return rows.join(zones, "zone_id").select("ward_id", "risk_class", "zone_id", "zone_wards", "zone_population")


def map_risk_zones(spark: SparkSession, base: str) -> DataFrame:
    """Zones of neighbouring wards with the same stored risk class, for planning evacuation and pumps."""
    t = Tables(spark, base)
    return risk_zones(t.wards, latest_snapshot(t.wards, t.flood_scores).select("id", "risk_class"))
