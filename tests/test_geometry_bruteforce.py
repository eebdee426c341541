"""Geometry measures over the ward and drain tables against independent plain-Python formulas."""

import math
import os
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from floodready.plans import terrain

A, F = 6378137.0, 1 / 298.257223563
K0, LON0 = 0.9996, 75.0


def snyder_utm(lon, lat):
    """Transverse Mercator by the classic power series (Snyder 1987, eqs. 8-9 to 8-13): an
    independent formula, accurate to well under a centimetre within a few degrees of the meridian."""
    e2 = F * (2 - F)
    ep2 = e2 / (1 - e2)
    phi, lam = math.radians(lat), math.radians(lon - LON0)
    n = A / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    a = lam * math.cos(phi)
    m = A * ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * phi
             - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * math.sin(2 * phi)
             + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * math.sin(4 * phi)
             - (35 * e2 ** 3 / 3072) * math.sin(6 * phi))
    x = K0 * n * (a + (1 - t + c) * a ** 3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * a ** 5 / 120)
    y = K0 * (m + n * math.tan(phi) * (a * a / 2 + (5 - t + 9 * c + 4 * c * c) * a ** 4 / 24
                                     + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * a ** 6 / 720))
    return 500000.0 + x, y


def shoelace(ring):
    return sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(ring, ring[1:])) / 2


def haversine(p, q):
    dlat, dlon = math.radians(q["lat"] - p["lat"]), math.radians(q["lon"] - p["lon"])
    h = (math.sin(dlat / 2) ** 2
         + math.cos(math.radians(p["lat"])) * math.cos(math.radians(q["lat"])) * math.sin(dlon / 2) ** 2)
    return 2 * 6371000.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def near_meridian(points):
    return all(abs(p["lon"] - LON0) < 3 for p in points)


def test_projected_lengths_and_areas(spark, base):
    segs = pq.read_table(os.path.join(base, "drainage_segments.parquet")).to_pandas()
    wards = pq.read_table(os.path.join(base, "wards.parquet")).to_pandas()
    got = {(r["kind"], r["id"]): r["measure"] for r in terrain.project_geometries(spark, base).collect()}
    checked = 0
    for s in segs.itertuples():
        g = s.geometry
        if g is None or len(g) < 2 or not near_meridian(g):
            continue
        xy = [snyder_utm(p["lon"], p["lat"]) for p in g]
        want = sum(math.dist(a, b) for a, b in zip(xy, xy[1:]))
        assert got[("line", s.id)] == pytest.approx(want, abs=0.01)
        checked += 1
    for w in wards.itertuples():
        b = w.boundary
        if b is None or len(b) == 0 or not near_meridian([p for r in b for p in r]):
            continue
        rings = [[snyder_utm(p["lon"], p["lat"]) for p in r] for r in b]
        want = abs(shoelace(rings[0])) - sum(abs(shoelace(r)) for r in rings[1:])
        assert got[("ward", w.id)] == pytest.approx(want, rel=1e-6)
        checked += 1
    assert checked > 0


def test_centroids_and_degree_areas(spark, base):
    wards = pq.read_table(os.path.join(base, "wards.parquet")).to_pandas()
    got = {r["ward_id"]: r for r in terrain.ward_centroid_area(spark, base).collect()}
    for w in wards.itertuples():
        if w.boundary is None or len(w.boundary) == 0:
            continue
        # Exact rational arithmetic, so the expected values carry no cancellation error.
        area = mx = my = Fraction(0)
        for i, ring in enumerate(w.boundary):
            pts = [(Fraction(p["lon"]), Fraction(p["lat"])) for p in ring]
            a = shoelace(pts)
            sign = (1 if i == 0 else -1) * (1 if a > 0 else -1)
            area += sign * a
            mx += sign * sum((p[0] + q[0]) * (p[0] * q[1] - q[0] * p[1]) for p, q in zip(pts, pts[1:])) / 6
            my += sign * sum((p[1] + q[1]) * (p[0] * q[1] - q[0] * p[1]) for p, q in zip(pts, pts[1:])) / 6
        r = got[w.id]
        assert r["area_km2"] == pytest.approx(float(area * 12321), rel=1e-6)
        assert r["centroid_lon"] == pytest.approx(float(mx / area), abs=1e-9)
        assert r["centroid_lat"] == pytest.approx(float(my / area), abs=1e-9)


def test_way_lengths(spark, base):
    segs = pq.read_table(os.path.join(base, "drainage_segments.parquet")).to_pandas()
    got = {r["segment_id"]: r["length_m"] for r in terrain.way_length(spark, base).collect()}
    want = {s.id: sum(haversine(p, q) for p, q in zip(s.geometry, s.geometry[1:]))
            for s in segs.itertuples() if s.geometry is not None and len(s.geometry) >= 2}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-9)


def inside(x, y, rings):
    """Even-odd ray test over every ring."""
    odd = False
    for ring in rings:
        for p, q in zip(ring, ring[1:]):
            if (p["lat"] > y) != (q["lat"] > y):
                if x < (q["lon"] - p["lon"]) * (y - p["lat"]) / (q["lat"] - p["lat"]) + p["lon"]:
                    odd = not odd
    return odd


def test_zonal_statistics(spark, base):
    wards = pq.read_table(os.path.join(base, "wards.parquet")).to_pandas()
    pix = pq.read_table(os.path.join(base, "dem_pixels.parquet")).to_pandas()
    pix = pix[pix.elevation_m != -9999].drop_duplicates(["lon", "lat"])
    per_ward = {}
    for w in wards.itertuples():
        if w.boundary is None or len(w.boundary) == 0:
            continue
        xs = [p["lon"] for p in w.boundary[0]]
        ys = [p["lat"] for p in w.boundary[0]]
        box = pix[(pix.lon >= min(xs)) & (pix.lon <= max(xs)) & (pix.lat >= min(ys)) & (pix.lat <= max(ys))]
        vals = [e for x, y, e in zip(box.lon, box.lat, box.elevation_m) if inside(x, y, w.boundary)]
        if vals:
            per_ward[w.id] = vals
    got = {r["ward_id"]: r for r in terrain.zonal_elevation(spark, base).collect()}
    assert got.keys() == per_ward.keys()
    for k, vals in per_ward.items():
        n = len(vals)
        mean = sum(vals) / n
        r = got[k]
        assert r["pixel_count"] == n and r["min_elevation"] == min(vals) and r["max_elevation"] == max(vals)
        assert r["mean_elevation"] == pytest.approx(mean, rel=1e-12)
        assert r["std_elevation"] == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in vals) / n), abs=1e-9)
        assert r["low_lying_pct"] == pytest.approx(100 * sum(v < 10 for v in vals) / n)
