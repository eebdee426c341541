"""Nearest-neighbour joins against a comparison of all pairs, on places made up for these tests."""

import math
import random

import pytest

from floodready.functions.geo import project_line
from floodready.plans import nearby
from floodready.sources.tables import SCHEMAS, Tables

FAR = [(0.0, 0.0), (77.0, 8.0), (90.0, 28.0)]


def planar(spark, points):
    """UTM places of lon/lat points, by the library's own projection."""
    df = spark.createDataFrame([([{"lon": a, "lat": b} for a, b in points],)], "p array<struct<lon:double,lat:double>>")
    return [(r["x"], r["y"]) for r in df.select(project_line("p").alias("p")).first()["p"]]


def to_segment(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(3)
    made = []
    for k in range(300):
        x, y = (72.8, 19.0) if k % 3 else (77.2, 28.6)
        x, y = x + rng.uniform(-0.1, 0.1), y + rng.uniform(-0.1, 0.1)
        made.append((k, [(x + rng.uniform(-0.003, 0.003) * i, y + 0.002 * i) for i in range(rng.randrange(1, 5))]))
    made += [(300, [(0.0, 0.0), (72.9, 19.1)]), (301, made[5][1]), (302, None), (303, [(72.8, 19.0), (72.8, 19.0)])]
    return made


def test_nearest_drain_equals_all_pairs(spark, lines):
    rng = random.Random(4)
    places = [(72.8 + rng.uniform(-0.2, 0.2), 19.0 + rng.uniform(-0.2, 0.2)) for _ in range(150)] + FAR + [lines[5][1][0]] * 5
    tickets = spark.createDataFrame([(k, {"lon": a, "lat": b}) for k, (a, b) in enumerate(places)] + [(999, None)],
                                    "id long, location struct<lon:double,lat:double>")
    segments = spark.createDataFrame(
        [(k, None if line is None else [{"lon": a, "lat": b} for a, b in line], " Blocked " if k % 2 else None) for k, line in lines],
        "id long, geometry array<struct<lon:double,lat:double>>, condition string")
    got = {r["id"]: r for r in nearby.nearest_drains(tickets, segments).collect()}
    flat = {k: planar(spark, line) for k, line in lines if line and len(line) > 1}
    assert set(got) == set(range(len(places)))
    for k, p in enumerate(planar(spark, places)):
        apart = {s: min(to_segment(p, a, b) for a, b in zip(line, line[1:])) for s, line in flat.items()}
        least = min(apart.values())
        want = min(s for s, d in apart.items() if d <= least + 0.001)
        assert (got[k]["segment_id"], got[k]["drain_blocked"]) == (want, want % 2 == 1), k
        assert got[k]["distance_m"] == pytest.approx(apart[want], abs=1e-3)


def rows_shuffled(plan):
    """Rows that the exchanges of a plan that has run have written."""
    kind = plan.getClass().getSimpleName()
    inner = plan.executedPlan() if kind == "AdaptiveSparkPlanExec" else plan.plan() if kind.endswith("QueryStageExec") else None
    written = plan.metrics().get("shuffleRecordsWritten")
    below = [inner] if inner else [plan.children().apply(i) for i in range(plan.children().size())]
    return (written.get().value() if written.isDefined() else 0) + sum(map(rows_shuffled, below))


def test_dense_places_do_not_shuffle_every_pair(spark):
    rng = random.Random(6)
    spots = [(72.8 + rng.uniform(0, 0.001), 19.0 + rng.uniform(0, 0.001)) for _ in range(400)]
    tickets = spark.createDataFrame([(k, {"lon": a, "lat": b}) for k, (a, b) in enumerate(spots)],
                                    "id long, location struct<lon:double,lat:double>")
    segments = spark.createDataFrame([(k, [{"lon": a, "lat": b}, {"lon": a + 0.002, "lat": b + 0.002}], None) for k, (a, b) in enumerate(spots)],
                                     "id long, geometry array<struct<lon:double,lat:double>>, condition string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large for a broadcast
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    try:
        found = nearby.nearest_drains(tickets, segments)
        assert len(found.collect()) == 400
        assert rows_shuffled(found._jdf.queryExecution().executedPlan()) < 400 * 400 / 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_gauges_equal_all_pairs(spark):
    rng = random.Random(5)
    gauges = [(k, rng.uniform(68, 97), rng.uniform(8, 35), rng.uniform(50, 900)) for k in range(200)]
    gauges += [(200, *gauges[0][1:3], 1.0), (201, 179.9, 0.0, 5.0), (202, -179.9, 0.0, 7.0)]  # a tie, and both sides of the date line
    places = [(rng.uniform(68, 97), rng.uniform(8, 35)) for _ in range(150)] + [gauges[3][1:3], gauges[0][1:3], (180.0, 0.1), (-60.0, -80.0)]
    wards = spark.createDataFrame([(k, {"lon": a, "lat": b}) for k, (a, b) in enumerate(places)] + [(999, None)],
                                  "id long, centroid struct<lon:double,lat:double>")
    df = spark.createDataFrame(gauges, "station_id long, lon double, lat double, peak double")

    def apart(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2
        return 2 * 6371000.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))

    for known in (df, df.limit(2)):
        rows = [tuple(r) for r in known.collect()]
        got = {r["ward_id"]: r for r in nearby.ward_gauge_peaks(wards, known).collect()}
        assert set(got) == set(range(len(places)))
        for k, place in enumerate(places):
            near = sorted((apart(*place, lon, lat), s, peak) for s, lon, lat, peak in rows)[:3]
            weights = [1 / d ** 2 if d else math.inf for d, _, _ in near]
            want = near[0][2] if near[0][0] == 0 else sum(w * g[2] for w, g in zip(weights, near)) / sum(weights)
            assert got[k]["nearest_station_id"] == near[0][1], k
            assert got[k]["peak_rainfall_mm"] == pytest.approx(want) and got[k]["nearest_distance_m"] == pytest.approx(near[0][0])


def test_tickets_get_wards_by_place_then_by_record(spark):
    def square(x):
        return [[{"lon": float(x + a), "lat": float(19 + b)} for a, b in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]]

    wards = spark.createDataFrame([(1, square(70)), (2, square(71)), (3, None)], "id long, boundary array<array<struct<lon:double,lat:double>>>")
    rows = [(1, "a", 3, (70.5, 19.5), "submitted "), (2, "b", 3, (71.0, 19.5), None), (3, "c", 3, (60.0, 0.0), "IN_PROGRESS"),
            (4, "d", 9, None, "SUBMITTED"), (5, "e", 1, (70.5, 19.5), "RESOLVED")]
    reports = spark.createDataFrame(rows, "id long, ticket_id string, ward_id long, location struct<lon:double,lat:double>, status string")
    none = spark.createDataFrame([], SCHEMAS["drainage_segments"])
    got = {r["id"]: (r["ward_id"], r["ward_source"], r["segment_id"]) for r in nearby.dispatched_tickets(reports, wards, none).collect()}
    assert got == {1: (1, "location", None), 2: (1, "location", None), 3: (3, "stored", None), 4: (None, "none", None)}


def test_every_open_ticket_and_ward_has_a_row(spark, data_root):
    base = f"{data_root}/sf0.001"
    t = Tables(spark, base)
    tickets = nearby.dispatch_drain_tickets(spark, base)
    is_open = "upper(trim(coalesce(status, 'SUBMITTED'))) in ('SUBMITTED', 'IN_PROGRESS')"
    assert tickets.count() == t.drain_reports.where(is_open).count() == tickets.select("id").distinct().count()
    assert nearby.ward_gauge_rainfall(spark, base).count() == t.wards.where("centroid is not null").count()
