"""Geometry as Column expressions over plain coordinate structs.

Points are ``struct<lon, lat>``, lines ``array<point>`` and polygons
``array<array<point>>`` (outer ring first, then holes; rings closed).  All
measures are built from higher-order functions so they run inside the JVM
over whole columns; no geometry library is needed on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
# Degrees squared to km2 without latitude correction: 111 km per degree, squared.
DEG2_TO_KM2 = 12321.0


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- great circle

def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres, haversine in the atan2 form."""
    d_lat = F.radians(lat2 - lat1)
    d_lon = F.radians(lon2 - lon1)
    s_lat = F.sin(d_lat / F.lit(2.0))
    s_lon = F.sin(d_lon / F.lit(2.0))
    a = s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * s_lon * s_lon
    return F.lit(2.0 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def _pair_sum(points: Column, start: Column, step) -> Column:
    """Running sum of ``step(p_prev, p_next)`` over consecutive points, starting at ``start``."""
    n = F.coalesce(F.size(points), F.lit(0))
    idx = F.when(n >= 2, F.sequence(F.lit(2), n)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(idx, start, lambda acc, i: acc + step(F.element_at(points, i - 1), F.element_at(points, i)))


def line_length_m(points) -> Column:
    """Haversine length of a line of ``struct<lon, lat>`` points, summed in vertex order."""
    return _pair_sum(_c(points), F.lit(0.0),
                     lambda p, q: haversine_m(p["lat"], p["lon"], q["lat"], q["lon"]))


def lines_length_m(lines) -> Column:
    """One running haversine sum over several lines, in line then vertex order."""
    return F.aggregate(_c(lines), F.lit(0.0), lambda acc, line: _pair_sum(
        line, acc, lambda p, q: haversine_m(p["lat"], p["lon"], q["lat"], q["lon"])))


# ---------------------------------------------------------------- transverse Mercator

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563


def _tm_constants(k0: float = 0.9996):
    """Kruger n-series (order 6) constants for the forward transverse Mercator."""
    n = WGS84_F / (2 - WGS84_F)
    n2, n3, n4, n5, n6 = n ** 2, n ** 3, n ** 4, n ** 5, n ** 6
    big_a = WGS84_A / (1 + n) * (1 + n2 / 4 + n4 / 64 + n6 / 256)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    e = math.sqrt(WGS84_F * (2 - WGS84_F))
    return k0 * big_a, alpha, e


def utm_zone_meridian(zone: int) -> float:
    return -183.0 + 6.0 * zone


def _conformal(p: Column, zone: int, e: float) -> Column:
    """First stage per vertex: conformal sphere coordinates struct<xi, eta> (xi', eta')."""
    lam0 = utm_zone_meridian(zone)
    phi = F.radians(p["lat"])
    lam = F.radians(p["lon"] - F.lit(lam0))
    sphi = F.sin(phi)
    t = F.sinh(F.atanh(sphi) - F.lit(e) * F.atanh(F.lit(e) * sphi))
    return F.struct(F.atan2(t, F.cos(lam)).alias("xi"),
                    F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t)).alias("eta"))


def _kruger(c: Column, ka: float, alpha: list) -> Column:
    """Second stage: the Kruger series from (xi', eta') to easting and northing."""
    xi_p, eta_p = c["xi"], c["eta"]
    xi, eta = xi_p, eta_p
    for j, a_j in enumerate(alpha, start=1):
        xi = xi + F.lit(a_j) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a_j) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    return F.struct((F.lit(500000.0) + F.lit(ka) * eta).alias("x"), (F.lit(ka) * xi).alias("y"))


def project_line(points, zone: int = 43) -> Column:
    """Project every lon/lat vertex to UTM ``zone`` (north): array<struct<x, y>> in metres.

    Computed in two array passes so each vertex's conformal coordinates are
    built once and then read as plain fields by the series.
    """
    ka, alpha, e = _tm_constants()
    stage = F.transform(_c(points), lambda p: _conformal(p, zone, e))
    return F.transform(stage, lambda c: _kruger(c, ka, alpha))


def project_polygon(rings, zone: int = 43) -> Column:
    ka, alpha, e = _tm_constants()
    return F.transform(_c(rings), lambda r: F.transform(
        F.transform(r, lambda p: _conformal(p, zone, e)), lambda c: _kruger(c, ka, alpha)))


def planar_length(xy_points) -> Column:
    """Euclidean length of a line of ``struct<x, y>`` points."""
    return _pair_sum(_c(xy_points), F.lit(0.0), lambda p, q: F.hypot(q["x"] - p["x"], q["y"] - p["y"]))


def _ring_signed_area(ring: Column, xf: str, yf: str) -> Column:
    """Shoelace signed area of a closed ring, coordinates shifted to its first vertex."""
    x0 = F.try_element_at(ring, F.lit(1))[xf]
    y0 = F.try_element_at(ring, F.lit(1))[yf]
    twice = _pair_sum(ring, F.lit(0.0), lambda p, q: (p[xf] - x0) * (q[yf] - y0) - (q[xf] - x0) * (p[yf] - y0))
    return twice / F.lit(2.0)


def polygon_area(rings, xf: str = "x", yf: str = "y") -> Column:
    """Area of the outer ring minus the areas of the holes."""
    r = _c(rings)
    outer = F.abs(_ring_signed_area(F.try_element_at(r, F.lit(1)), xf, yf))
    holes = F.aggregate(F.slice(r, 2, F.greatest(F.size(r) - 1, F.lit(0))), F.lit(0.0),
                        lambda acc, h: acc + F.abs(_ring_signed_area(h, xf, yf)))
    return F.when(r.isNull() | (F.size(r) == 0), F.lit(None).cast("double")).otherwise(outer - holes)


def polygon_centroid(rings, xf: str = "lon", yf: str = "lat") -> Column:
    """Area-weighted centroid (holes subtracted): struct<x, y>.

    Coordinates are shifted to the first outer vertex before the moments are
    taken, which keeps the cross products small and the result accurate.
    """
    r = _c(rings)
    x0 = F.try_element_at(F.try_element_at(r, F.lit(1)), F.lit(1))[xf]
    y0 = F.try_element_at(F.try_element_at(r, F.lit(1)), F.lit(1))[yf]

    def ring_moments(ring: Column, sign: Column) -> Column:
        def step(acc, i):
            p = F.element_at(ring, i - 1)
            q = F.element_at(ring, i)
            px, py = p[xf] - x0, p[yf] - y0
            qx, qy = q[xf] - x0, q[yf] - y0
            cross = px * qy - qx * py
            return F.struct((acc["a"] + cross).alias("a"),
                            (acc["mx"] + (px + qx) * cross).alias("mx"),
                            (acc["my"] + (py + qy) * cross).alias("my"))

        n = F.size(ring)
        zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
        m = F.aggregate(F.when(n >= 2, F.sequence(F.lit(2), n)).otherwise(F.array().cast("array<int>")), zero, step)
        # Orient every ring so the outer ring adds and holes subtract.
        orient = F.signum(m["a"]) * sign
        return F.struct((m["a"] * orient).alias("a"), (m["mx"] * orient).alias("mx"), (m["my"] * orient).alias("my"))

    indexed = F.transform(r, lambda ring, i: ring_moments(ring, F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    tot = F.aggregate(indexed, zero, lambda acc, m: F.struct((acc["a"] + m["a"]).alias("a"),
                                                             (acc["mx"] + m["mx"]).alias("mx"),
                                                             (acc["my"] + m["my"]).alias("my")))
    return F.struct((x0 + tot["mx"] / (F.lit(3.0) * tot["a"])).alias("x"),
                    (y0 + tot["my"] / (F.lit(3.0) * tot["a"])).alias("y"),
                    (tot["a"] / F.lit(2.0)).alias("area"))


# ---------------------------------------------------------------- predicates

def polygon_edges(rings) -> Column:
    """All edges of all rings as ``struct<x1, y1, x2, y2>`` (lon/lat)."""
    r = _c(rings)

    def ring_edges(ring):
        n = F.size(ring)
        return F.zip_with(F.slice(ring, 1, F.greatest(n - 1, F.lit(0))),
                          F.slice(ring, 2, F.greatest(n - 1, F.lit(0))),
                          lambda p, q: F.struct(p["lon"].alias("x1"), p["lat"].alias("y1"),
                                                q["lon"].alias("x2"), q["lat"].alias("y2")))

    return F.flatten(F.transform(r, ring_edges))


def point_in_edges(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd ray test of a point against a polygon's edges (holes included)."""
    crossings = F.size(F.filter(edges, lambda e: ((e["y1"] > py) != (e["y2"] > py)) & (
        px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"])))
    return (crossings % 2) == 1


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segment_meets_edges(x1: Column, y1: Column, x2: Column, y2: Column, edges: Column) -> Column:
    """True when segment (x1,y1)-(x2,y2) touches or crosses any edge."""
    def meets(e):
        d1 = _orient(e["x1"], e["y1"], e["x2"], e["y2"], x1, y1)
        d2 = _orient(e["x1"], e["y1"], e["x2"], e["y2"], x2, y2)
        d3 = _orient(x1, y1, x2, y2, e["x1"], e["y1"])
        d4 = _orient(x1, y1, x2, y2, e["x2"], e["y2"])
        boxes = ((F.least(x1, x2) <= F.greatest(e["x1"], e["x2"]))
                 & (F.least(e["x1"], e["x2"]) <= F.greatest(x1, x2))
                 & (F.least(y1, y2) <= F.greatest(e["y1"], e["y2"]))
                 & (F.least(e["y1"], e["y2"]) <= F.greatest(y1, y2)))
        collinear = (d1 == 0) & (d2 == 0) & (d3 == 0) & (d4 == 0)
        return (d1 * d2 <= 0) & (d3 * d4 <= 0) & (~collinear | boxes)

    return F.exists(edges, meets)


def segment_meets_polygon(x1, y1, x2, y2, edges: Column) -> Column:
    """Segment shares a point with the closed polygon area (holes' interiors excluded)."""
    return segment_meets_edges(x1, y1, x2, y2, edges) | point_in_edges(x1, y1, edges)
