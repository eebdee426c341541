"""Consecutive positions over a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order, each row
takes its index within its partition (``monotonically_increasing_id`` keeps
the partition number in the upper bits), and a per-partition count table --
one row per partition, so its size is bounded by the partition count --
supplies the offsets through a broadcast join.  The sorted rows are
checkpointed to the shared checkpoint folder first so that both passes see the
same partitioning, even after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodready.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + 0-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("long"))
                  .drop("_pid", "_mid", "_offset"))
