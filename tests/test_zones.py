"""Risk zones on grids of wards made up for these tests."""

import random

from floodready.plans import zones

WARDS = "id long, boundary array<array<struct<lon:double,lat:double>>>, population int"


def ring(*corners):
    return [[{"lon": float(x), "lat": float(y)} for x, y in (*corners, corners[0])]]


def square(x, y, size=0.005):
    return ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))


def test_zones_equal_flood_fill(spark):
    rng = random.Random(6)
    side = 25
    spots = {(x, y): k for k, (x, y) in enumerate(rng.sample([(x, y) for x in range(side) for y in range(side)], 520))}
    classes = {k: rng.choice(["RED_ALERT", "WATCH_ZONE"]) for k in spots.values()}
    for k in range(side):  # a snake of one class through the grid
        classes.update({spots[x, k]: "SAFE_ZONE" for x in (range(side) if k % 4 == 0 else [side - 1] if k % 4 == 1 else [0] if k % 4 == 3 else range(side))
                        if (x, k) in spots})
    zone = {}
    for start in sorted(spots, key=spots.get):
        todo = [start] if spots[start] not in zone else []
        while todo:
            x, y = todo.pop()
            if spots[x, y] in zone:
                continue
            zone[spots[x, y]] = spots[start]
            todo += [p for p in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)) if p in spots and classes[spots[p]] == classes[spots[start]]]
    wards = spark.createDataFrame([(k, square(72 + x * 0.005, 19 + y * 0.005), None if k % 9 == 0 else k) for (x, y), k in spots.items()], WARDS)
    got = {r["ward_id"]: r for r in zones.risk_zones(wards, spark.createDataFrame(list(classes.items()), "id long, risk_class string")).collect()}
    assert {k: r["zone_id"] for k, r in got.items()} == zone
    for k, r in got.items():
        mine = [w for w in zone if zone[w] == zone[k]]
        assert (r["zone_wards"], r["zone_population"]) == (len(mine), sum(w for w in mine if w % 9))


def test_neighbours_share_a_stretch_of_edge(spark):
    wards = [(1, square(0, 0, 1), 1), (2, square(1, 1, 1), 1), (3, square(1, -0.5, 1), 1),       # 1 and 2 meet in a point
             (4, ring((0, 1), (1, 1), (3, 4), (2, 4)), 1), (5, ring((2, 2.5), (4, 5.5), (4, 0)), 1),  # sloped, of different lengths
             (6, square(10, 10, 0.0000001), 1), (7, [], 1), (8, None, 1), (9, square(-1.0000001, 0, 1), 1)]
    got = zones.neighbouring_wards(spark.createDataFrame(wards, WARDS).where("size(boundary) > 0"))
    assert {tuple(r) for r in got.collect()} == {(1, 3), (1, 4), (1, 9), (4, 5)}
