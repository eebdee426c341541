"""Defaults and small helpers shared by the jobs."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from floodready.session import warehouse_path

# Reference time of the jobs when the caller gives none: the end of the data window.
DEFAULT_AS_OF = "2026-07-01 00:00:00"

# Freshness of a feed value (seconds) and of an elevation response.
FEED_TTL_SECONDS = 1800
ELEVATION_TTL_SECONDS = 86400
# Five years as the history count measures them: 1826.25 days.
FIVE_YEARS_SECONDS = int(1826.25 * 86400)


def ts(value) -> Column:
    """A timestamp_ntz literal from text or a datetime."""
    return F.lit(value).cast("timestamp_ntz")


def seconds(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} SECONDS")


def resolve_output(spark, output, name: str, base: str):
    """Where a job writes: ``False`` for nowhere, ``None`` for the session warehouse, else the path given.

    In the warehouse every table folder ``base`` has a folder of its own, so that jobs over different
    data never write to, or read, one table.
    """
    if output is False:
        return None
    if output is None:
        folder = base.rstrip("/")
        key = f"{folder.rpartition('/')[2]}-{hashlib.sha256(folder.encode()).hexdigest()[:8]}"
        return warehouse_path(spark, f"{key}/{name}")
    return output


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet; overwriting a partitioned table replaces only the partitions that ``df`` has."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def read_written(spark, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(df: DataFrame, path: str, key: str = "id") -> None:
    """Append the rows whose ``key`` the table at ``path`` lacks, so that a rerun adds nothing."""
    known = read_written(df.sparkSession, path, df.schema).select(key)
    write_table(df.join(known, key, "left_anti").select(df.columns), path, mode="append")


def run_key(as_of) -> str:
    """The partition value of a run: its reference time as digits."""
    return datetime.fromisoformat(str(as_of)).strftime("%Y%m%d%H%M%S")
