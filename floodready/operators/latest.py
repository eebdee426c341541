"""Newest row per key, with and without ties.

Both forms are aggregations rather than ranking windows, so a key that holds a
large share of all rows is reduced map-side (partial aggregation) instead of
being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, key: str, time_col: str, tie_col: str) -> DataFrame:
    """Exactly one row per non-null ``key``: greatest ``time_col`` (nulls last), ties by greatest ``tie_col``.

    The ordering key ``(time is not null, time, tie)`` leads a struct that
    carries the whole row through ``max``; ``tie_col`` must be unique.
    """
    cols = [c for c in df.columns if c not in (key, time_col, tie_col)]
    packed = F.struct(F.col(time_col).isNotNull().alias("_has_time"), F.col(time_col).alias(time_col),
                      F.col(tie_col).alias(tie_col), *[F.col(c) for c in cols])
    best = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.max(packed).alias("_best")))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [time_col, tie_col] + cols])


def newest_with_ties(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Every row whose ``time_col`` equals its key's greatest non-null time.

    The per-key maximum is a small aggregate; joining back on (key, time)
    spreads a hot key over its distinct times instead of one partition.
    """
    timed = df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    newest = timed.groupBy(key).agg(F.max(time_col).alias(time_col))
    return timed.join(newest, on=[key, time_col], how="inner")
