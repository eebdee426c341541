"""Newest-row operators and global positions on small tables with ties, nulls and repeats."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from floodready.operators.latest import newest_per_key, newest_with_ties
from floodready.operators.ordering import with_position

T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
ROWS = [  # id, ward_id, computed_at, score
    (1, 10, T1, 50), (2, 10, T2, 40), (3, 10, T2, 45),     # two rows share the newest time
    (4, 11, None, 30), (5, 11, T1, 60),                     # a null time sorts last
    (6, 12, None, 20), (7, 12, None, 25),                   # only null times
    (8, None, T2, 10),                                      # no ward
]
SCHEMA = "id bigint, ward_id bigint, computed_at timestamp_ntz, score int"


def test_newest_per_key(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["ward_id"]: r["id"] for r in newest_per_key(df, "ward_id", "computed_at", "id").collect()}
    assert got == {10: 3, 11: 5, 12: 7}


def test_newest_with_ties(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(r["id"] for r in newest_with_ties(df, "ward_id", "computed_at").collect())
    assert got == [2, 3, 5]


def test_positions_match_row_number_for_any_partitioning(spark):
    rows = [(i, (i * 7) % 13 if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k bigint, s int")
    order = [F.col("s").asc_nulls_last(), F.col("k").asc()]
    want = {r["k"]: r["p"] for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    for parts in (1, 3, 8):
        got = {r["k"]: r["rank"] for r in with_position(df.repartition(5), order, partitions=parts).collect()}
        assert got == want
    got = {r["k"]: r["n"] for r in with_position(df, order, "n", start=100).collect()}
    assert got == {k: v + 99 for k, v in want.items()}


def test_ranking_does_not_depend_on_partitioning(spark, data_root):
    import os
    from floodready.plans import live
    base = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in live.ward_readiness_ranking(spark, base).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_class_counts_sum_to_totals(spark, data_root):
    import os
    from floodready.plans import analytics
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        p = analytics.platform_summary(spark, base).first()
        assert p["red_alert"] + p["watch_zone"] + p["safe_zone"] == p["total_wards"]
        for r in analytics.city_flood_summary(spark, base).collect():
            assert r["red_alert"] + r["watch_zone"] + r["safe_zone"] == r["total_wards"]
        for r in analytics.summary_by_city(spark, base).collect():
            assert r["red"] + r["watch"] + r["safe"] <= r["wards"]
