"""Nearest-neighbour joins through a pyramid of grid cells.

Targets lie in the cells of a fine grid by their middle; each level above joins eight cells a side into
one.  A cell knows the box around its targets and how many it has.  Points come down from the top: of
the cells below those they are in, they keep only those that may hold one of their nearest targets,
given that every target of a cell lies within its box.  So a point far from everything, or one in a
dense city, meets few targets, and no search distance has to be chosen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodready.session import checkpoint_root

FAN_OUT = 8                # cells a side that one cell of the next level joins
LEVELS = 6


def near_targets(points: DataFrame, point_id: str, targets: DataFrame, dims: list[str], count: int = 1,
                 cell: float = 250.0, slack: float = 0.01) -> DataFrame:
    """Join each point with all targets that may be among its ``count`` nearest ones, and some more.

    ``points`` have a unique ``point_id`` and one column per dimension; ``targets`` have the columns
    ``<dim>_lo`` and ``<dim>_hi`` of their boxes.  Distances are straight lines in these coordinates.
    The caller measures the pairs and picks the nearest; targets further away than the last one by
    up to ``slack`` are still included, so ties can be settled.  Rows with null, infinite or NaN
    coordinates join with nothing.
    """
    front, held, keys = near_cells(points, point_id, targets, dims, count, cell, slack)
    return front.join(held, keys).drop(*keys)


def near_cells(points: DataFrame, point_id: str, targets: DataFrame, dims: list[str], count: int = 1,
               cell: float = 250.0, slack: float = 0.01) -> tuple[DataFrame, DataFrame, list[str]]:
    """The two sides of ``near_targets``, each point once per cell and each target, and the columns to join them on.

    In dense places the joined pairs are many times the rows of both sides.  A caller that can do with
    totals of them joins the sides more than once rather than shuffle or keep the pairs.
    """
    checkpoint_root(targets.sparkSession)
    keys = [f"_{d}" for d in dims]
    bounds = [f"{d}_{end}" for d in dims for end in ("lo", "hi")]
    held = targets.where(finite(bounds)).withColumns(
        {k: F.floor((F.col(f"{d}_lo") + F.col(f"{d}_hi")) / (2 * cell)).cast("long") for k, d in zip(keys, dims)})
    held = held.checkpoint()
    boxes = [(F.min if b.endswith("lo") else F.max)(b).alias(b) for b in bounds]
    levels = [held.groupBy(*keys).agg(*boxes, F.count(F.lit(1)).alias("_n")).checkpoint()]
    for level in range(1, LEVELS + 1):
        above = [F.floor(F.col(k) / FAN_OUT).cast("long") for k in keys]
        if level == LEVELS:  # whatever lies further out belongs to the outermost cells
            above = [F.greatest(F.lit(-1), F.least(F.lit(0), k)) for k in above]
        levels.append(levels[-1].groupBy(*[k.alias(name) for k, name in zip(above, keys)])
                                .agg(*boxes, F.sum("_n").alias("_n")))

    front = points.where(finite(dims)).withColumns({f"{k}_in": F.lit(0).cast("long") for k in keys})
    for level in range(LEVELS, -1, -1):
        inside = [F.lit(0).cast("long") if level == LEVELS else F.floor(F.col(k) / FAN_OUT).cast("long") for k in keys]
        if level == LEVELS - 1:
            inside = [F.greatest(F.lit(-1), F.least(F.lit(0), k)) for k in inside]
        cells = levels[level].withColumns({f"{k}_in": parent for k, parent in zip(keys, inside)})
        if level == LEVELS:
            cells = F.broadcast(cells)  # two cells a dimension
        front = front.join(cells, [f"{k}_in" for k in keys])
        front = nearest_cells(front, point_id, dims, count, slack)
        front = front.drop(*[f"{k}_in" for k in keys], *bounds, "_n").withColumnsRenamed({k: f"{k}_in" for k in keys})
    return front, held.withColumnsRenamed({k: f"{k}_in" for k in keys}), [f"{k}_in" for k in keys]


def finite(columns: list[str]) -> Column:
    return reduce(Column.__and__, [F.abs(F.col(c)) < float("inf") for c in columns])  # false for null, NaN is largest


def nearest_cells(front: DataFrame, point_id: str, dims: list[str], count: int, slack: float) -> DataFrame:
    """Drop the cells of each point whose targets are all further away than ``count`` others."""
    apart = [F.greatest(F.col(f"{d}_lo") - F.col(d), F.col(d) - F.col(f"{d}_hi"), F.lit(0.0)) for d in dims]
    across = [F.greatest(F.abs(F.col(f"{d}_lo") - F.col(d)), F.abs(F.col(f"{d}_hi") - F.col(d))) for d in dims]
    least, most = (F.sqrt(reduce(Column.__add__, [x * x for x in side])) for side in (apart, across))
    nearer = Window.partitionBy(point_id).orderBy("_most").rowsBetween(Window.unboundedPreceding, 0)
    enough = F.min(F.when(F.col("_within") >= count, F.col("_most"))).over(Window.partitionBy(point_id))
    return (front.withColumn("_least", least).withColumn("_most", most)
                 .withColumn("_within", F.sum("_n").over(nearer)).withColumn("_enough", enough)
                 .where(F.col("_enough").isNull() | (F.col("_least") <= F.col("_enough") * (1 + 1e-9) + slack))
                 .drop("_least", "_most", "_within", "_enough"))
