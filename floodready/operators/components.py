"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodready.session import work_path


def linked_to_least(links: DataFrame) -> DataFrame:
    """Replace ``links`` (a, b) by one link from each node to the least node of its component.

    Each step links the larger neighbours of a node to its least one, then the node itself, until
    nothing changes.  The number of links never grows, a node with many neighbours is reduced
    map-side, and the number of steps grows with the logarithm of the component size.  The least
    nodes themselves have no row.  Null nodes and loops are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links)
    while True:
        # Done when every node has one link and no node is linked to and linked on.
        linked = links.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        chained = links.join(linked.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        if linked.where("n > 1").select("a").union(chained).isEmpty():
            return links
        both = links.union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                     .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        links = written(large.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                             .union(least).distinct())


def written(links: DataFrame) -> DataFrame:
    """Links stored in the shared folder and read back, so that each step starts from a table."""
    path = work_path(links.sparkSession, "links", fresh=True)
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)
