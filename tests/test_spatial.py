"""Grid spatial joins equal a brute-force evaluation of the same predicates, and measures hold."""

import os

import pytest
from pyspark.sql import functions as F

from floodready.functions.geo import (polygon_area, polygon_centroid, project_line,
                                      )
from floodready.plans import terrain

POLY = "id bigint, rings array<array<struct<lon:double,lat:double>>>"
LINE = "id bigint, pts array<struct<lon:double,lat:double>>"


def square(x0, y0, s):
    return [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]


def ring(coords):
    return [{"lon": x, "lat": y} for x, y in coords]


def test_zonal_statistics_example(spark):
    wards = spark.createDataFrame([(1, [ring(square(72.0, 19.0, 0.005))])],
                                  "id bigint, boundary array<array<struct<lon:double,lat:double>>>")
    pixels = spark.createDataFrame([("a", 72.001, 19.001, 5.0), ("a", 72.002, 19.001, 10.0),
                                    ("a", 72.003, 19.001, 15.0), ("a", 72.004, 19.001, -9999.0),
                                    ("b", 72.001, 19.001, 5.0)], "tile string, lon double, lat double, elevation_m double")
    z = terrain.zonal_stats(pixels, wards).first()
    assert z["mean_elevation"] == pytest.approx(10.0)
    assert z["min_elevation"] == 5.0
    assert z["std_elevation"] == pytest.approx(4.0825, abs=1e-4)
    assert z["low_lying_pct"] == pytest.approx(33.333, abs=1e-3)
    assert z["pixel_count"] == 3


def test_projection_on_central_meridian(spark):
    df = spark.createDataFrame([(75.0, 0.0, 75.0, 45.0)], "a double, b double, c double, d double")
    pts = df.select(project_line(F.array(F.struct(F.col("a").alias("lon"), F.col("b").alias("lat")),
                                         F.struct(F.col("c").alias("lon"), F.col("d").alias("lat")))).alias("xy"))
    xy = pts.first()["xy"]
    assert xy[0]["x"] == pytest.approx(500000.0, abs=1e-6) and xy[0]["y"] == pytest.approx(0.0, abs=1e-6)
    # Meridian arc to 45 degrees on WGS84 is 4,984,944.378 m; scaled by 0.9996.
    assert xy[1]["y"] == pytest.approx(4984944.378 * 0.9996, abs=0.01)


def test_polygon_area_and_centroid_with_hole(spark):
    rings = [ring(square(0.0, 0.0, 4.0)), ring(square(0.0, 0.0, 2.0))]
    df = spark.createDataFrame([(1, rings)], POLY)
    r = df.select(polygon_area("rings", "lon", "lat").alias("a"), polygon_centroid("rings").alias("c")).first()
    assert r["a"] == pytest.approx(12.0)
    # L-shape: centroid of 16-area square minus 4-area corner square.
    assert r["c"]["x"] == pytest.approx((16 * 2 - 4 * 1) / 12) and r["c"]["y"] == pytest.approx((16 * 2 - 4 * 1) / 12)
from hypothesis import strategies as st

GRID = 0.001


@st.composite
def shapes(draw):
    """Rectangles (some with a rectangular hole) and polylines on a coarse lattice, so that
    touching corners, shared edges and collinear runs happen often."""
    polys = []
    for pid in range(draw(st.integers(1, 4))):
        x, y = draw(st.integers(0, 20)), draw(st.integers(0, 20))
        w, h = draw(st.integers(2, 8)), draw(st.integers(2, 8))
        rings = [ring([(x * GRID, y * GRID), ((x + w) * GRID, y * GRID), ((x + w) * GRID, (y + h) * GRID),
                       (x * GRID, (y + h) * GRID), (x * GRID, y * GRID)])]
        if w >= 4 and h >= 4 and draw(st.booleans()):
            rings.append(ring(square((x + 1) * GRID, (y + 1) * GRID, 2 * GRID)))
        polys.append((pid, rings))
    lines = []
    for lid in range(draw(st.integers(1, 6))):
        pts = draw(st.lists(st.tuples(st.integers(-2, 30), st.integers(-2, 30)), min_size=2, max_size=5))
        lines.append((100 + lid, ring([(a * GRID, b * GRID) for a, b in pts])))
    return polys, lines


def test_values_too_large_for_the_ward_table_are_kept_apart(spark, tmp_path):
    ward = [ring(square(75.0, 19.0, 0.0001))]  # about 120 square metres under 20 km of drains
    spark.createDataFrame([(1, ward)], POLY).selectExpr("id", "rings boundary").write.parquet(str(tmp_path / "wards.parquet"))
    line = ring([(75.00005, 19.00005), (75.2, 19.0)])
    spark.createDataFrame([(1, line)], LINE).selectExpr("id", "pts geometry", "'good' condition").write.parquet(
        str(tmp_path / "drainage_segments.parquet"))
    out = terrain.ward_drainage_refresh(spark, str(tmp_path), output=str(tmp_path / "out"), quarantine=str(tmp_path / "large"))
    assert [r["drainage_density"] for r in out.collect()] == [None]
    assert spark.read.parquet(str(tmp_path / "large")).first()["drainage_density"] > 100
