"""Tables that the text jobs read, and intermediate results they write to the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the cluster's shared checkpoint folder; no two calls give the same one."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what was written, and several
    consumers read one result instead of running the Python work again.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one under ``order``.

    ``order`` must be total for the result to be reproducible.  Rows are range-partitioned, so a
    key that holds a third of the table still spreads over many tasks; only one sum per partition
    passes through a single window.
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_at", F.monotonically_increasing_id()))
    ranged = stored(ranged, "running-total")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
                     .select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(offsets), "_part")  # one row per partition
                  .withColumn(name, F.sum(value).over(within) + F.col("_offset"))
                  .drop("_part", "_at", "_offset"))
