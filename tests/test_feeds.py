"""Feed payload parsing on hand-made payloads (all made up for these tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from floodready.functions.geo import haversine_m
from floodready.plans.feeds import city_drainage, city_flood_history, city_weather, feed_values_asof
from floodready.sources import feeds as fp

SCHEMA = "fetch_id bigint, feed string, city string, fetched_at timestamp_ntz, payload string"
AS_OF = dt.datetime(2026, 7, 1)


def feeds(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_haversine_one_degree(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    assert df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] == pytest.approx(
        111194.927, abs=1e-3)


def test_weather_missing_today_falls_back_to_city_baseline(spark):
    payload = json.dumps({"daily": {"precipitation_sum": [None, 3.5]}, "hourly": {"precipitation": [1.0, None, 2.0]}})
    w = fp.parse_weather(feeds(spark, [(1, "weather", " Mumbai ", AS_OF, payload)])).first()
    assert w["rainfall_mm"] == 168.0
    assert w["forecast_72h"] == [3.5, 0.0, 0.0]
    assert w["rainfall_24h_mm"] == 3.0


def test_weather_freshness_boundary(spark):
    good = json.dumps({"daily": {"precipitation_sum": [12.0]}})
    rows = [(1, "weather", "pune", AS_OF - dt.timedelta(seconds=1799), good),
            (2, "weather", "delhi", AS_OF - dt.timedelta(seconds=1800), good),
            (3, "weather", "chennai", AS_OF, "{truncated"),
            (4, "weather", "kolkata", AS_OF, None)]
    cities = spark.createDataFrame([("Pune",), ("Delhi",), ("Chennai",), ("Kolkata",), ("Elsewhere",)], "name string")
    got = {r["city"]: r for r in city_weather(feeds(spark, rows), cities, AS_OF).collect()}
    assert got["pune"]["rainfall_mm"] == 12.0 and got["pune"]["source"] == "feed"
    assert got["delhi"]["rainfall_mm"] == 72.0 and got["delhi"]["source"] == "baseline"
    assert got["chennai"]["rainfall_mm"] == 145.0
    assert got["kolkata"]["rainfall_mm"] == 158.0
    assert got["elsewhere"]["rainfall_mm"] == 150.0 and got["elsewhere"]["forecast_72h"] == [0.0, 0.0, 0.0]


def test_osm_length_and_score(spark):
    payload = json.dumps({"elements": [
        {"type": "way", "id": 7, "geometry": [{"lat": 19.00, "lon": 72.80}, {"lat": 19.01, "lon": 72.80},
                                              {"lat": 19.01, "lon": 72.81}]},
        {"type": "node", "id": 8},
        {"type": "way", "id": 9, "geometry": [{"lat": 19.0, "lon": 72.8}]}]})
    r = city_drainage(feeds(spark, [(1, "osm", "Mumbai", AS_OF, payload)]), AS_OF).first()
    assert r["total_length_m"] == pytest.approx(2163.25, abs=0.01)
    assert r["drainage_score"] == 0.72
    assert r["line_count"] == 1


def test_disaster_first_list_key_even_if_empty(spark):
    payload = json.dumps({"data": [], "results": [{"date": "2025-01-01"}]})
    items = fp.parse_disaster_reports(feeds(spark, [(1, "disaster", "Pune", AS_OF, payload)]))
    assert items.count() == 0
    payload2 = json.dumps({"data": {"not": "a list"}, "reports": [{"date": "2025-01-01"}]})
    assert fp.parse_disaster_reports(feeds(spark, [(2, "disaster", "Pune", AS_OF, payload2)])).count() == 1


def test_disaster_five_year_count(spark):
    items = [
        {"fields": {"date.created": "2024-06-01T00:00:00+05:30", "disaster.severity.name": "Minor"}},
        {"fields": {"date.created": "2016-06-01T00:00:00Z"}},
        {"fields": {"title": "no date"}},
        {"fields": {"date.created": "sometime in 2020"}, "date": "2025-01-01"},
    ]
    r = city_flood_history(feeds(spark, [(1, "disaster", "Pune", AS_OF, json.dumps({"results": items}))]), AS_OF).first()
    assert r["flood_events_5yr"] == 3 and r["total_reports_matched"] == 4


def test_created_at_parsing_rules(spark):
    items = [
        {"fields": {"date.created": "2021-04-22T00:00:00+05:30"}},
        {"fields": {"date.created": "", "date.created.time": "2017-10-17T00:00:00"}},
        {"date": "2003-11-02"},
        {"fields": {"date.created": "2015-03-06T00:00:00Z"}, "date": "2001-01-01"},
        {"fields": {"date.created": "bad"}, "date": "2001-01-01"},
        {"fields": "not an object", "date": "2002-02-02"},
    ]
    got = [r["created_at"] for r in fp.parse_disaster_reports(
        feeds(spark, [(1, "disaster", "x", AS_OF, json.dumps({"content": items}))])).orderBy("item_index").collect()]
    assert got == [dt.datetime(2021, 4, 21, 18, 30), dt.datetime(2017, 10, 17), dt.datetime(2003, 11, 2),
                   dt.datetime(2015, 3, 6), None, dt.datetime(2002, 2, 2)]


def test_elevation_pairs_by_position(spark):
    payload = json.dumps({"locations": [{"lat": 19.0, "lng": 72.8}, {"lat": 19.1, "lng": 72.9}, {"lat": 1, "lng": 2}],
                          "results": [{"elevation": 11.5}, {"elevation": None}]})
    got = fp.parse_elevation(feeds(spark, [(1, "elevation", "x", AS_OF, payload)])).orderBy("position").collect()
    assert [r["elevation"] for r in got] == [11.5, None, None]


def test_asof_values_fresh_then_baseline(spark):
    t0 = dt.datetime(2026, 1, 1, 10, 0, 0)
    rows = [(1, "weather", "Pune", t0, json.dumps({"daily": {"precipitation_sum": [9.0]}})),
            (2, "osm", "Delhi", t0 + dt.timedelta(seconds=1799), json.dumps({"elements": []})),
            (3, "disaster", "Pune", t0 + dt.timedelta(seconds=3600), json.dumps({"data": []}))]
    cities = spark.createDataFrame([("Pune",)], "name string")
    got = {r["t"]: r for r in feed_values_asof(feeds(spark, rows), cities).collect()}
    assert got[t0]["rainfall_mm"] == 9.0
    assert got[t0 + dt.timedelta(seconds=1799)]["rainfall_mm"] == 9.0
    assert got[t0 + dt.timedelta(seconds=3600)]["rainfall_mm"] == 112.0
    assert all(r["drainage_score"] == 56.0 for r in got.values())


def test_waterway_pattern_selects_drainage_ways(spark):
    payload = json.dumps({"elements": [
        {"type": "way", "id": 1, "tags": {"waterway": "storm_drain"},
         "geometry": [{"lat": 19.0, "lon": 72.8}, {"lat": 19.01, "lon": 72.8}]},
        {"type": "way", "id": 2, "tags": {"waterway": "river"},
         "geometry": [{"lat": 19.0, "lon": 72.8}, {"lat": 19.01, "lon": 72.8}]},
        {"type": "way", "id": 3, "geometry": [{"lat": 19.0, "lon": 72.8}, {"lat": 19.01, "lon": 72.8}]}]})
    f = feeds(spark, [(1, "osm", "Pune", AS_OF, payload)])
    assert city_drainage(f, AS_OF).first()["line_count"] == 3
    assert city_drainage(f, AS_OF, "drain|canal|stream").first()["line_count"] == 1


def test_declared_defaults(spark):
    from floodready.sources.tables import with_declared_defaults
    df = spark.createDataFrame([(1, None, None), (2, 3, "AWS")], "id bigint, duration_hrs int, source string")
    got = [tuple(r) for r in with_declared_defaults(df, "rainfall_observations").orderBy("id").collect()]
    assert got == [(1, 24, "IMD"), (2, 3, "AWS")]


def test_white_space_before_a_json_object_is_allowed(spark):
    # Payloads made up for this test.
    df = spark.createDataFrame([('\n\t {"a": 1}',), ("[1]",), ('"{"',), (None,)], "payload string")
    parsed = df.select(fp.parsed_payload(F.col("payload")).isNotNull().alias("ok")).collect()
    assert [r["ok"] for r in parsed] == [True, False, False, False]
