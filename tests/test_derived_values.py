"""Queries that combine others: every value follows from the parts' own results by the stated rule, in plain Python."""

import os

import pytest
from test_ranking_bruteforce import key, klass, score

from floodready.plans import feeds, live, model, terrain, wards
from floodready.sources.tables import Tables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def table(df, name):
    return {r[name]: r for r in df.collect()}


def low_lying(e):
    return next(share for top, share in ((0, 95), (5, 80), (10, 55), (20, 30), (50, 15), (100, 5), (float("inf"), 1)) if e <= top)


def test_scores_with_osm_drainage(spark, base):
    osm = {r["city"]: r["total_length_m"] for r in feeds.city_drainage_score(spark, base).collect()}
    stored = table(wards.materialize_latest_scores(spark, base, output=False), "id")
    got = table(live.score_with_osm(spark, base), "id")
    assert got.keys() == stored.keys()
    for ward, row in stored.items():
        length = osm.get(key(row["city"]))
        drain = (min(100.0, length / 3000) if length is not None else
                 50.0 if row["drainage_pct"] is None else float(row["drainage_pct"]))
        inputs = [row["rainfall_mm"], row["elevation_m"], row["flood_events_5yr"]]
        want = None if None in inputs else score(float(inputs[0]), float(inputs[1]), drain, inputs[2])
        assert got[ward]["drainage_used"] == pytest.approx(drain) and got[ward]["score"] == want
        assert got[ward]["risk_class"] == (None if want is None else klass(want))


@pytest.fixture(scope="module")
def cascade(spark, base):
    return table(terrain.terrain_cascade(spark, base), "ward_id")


def test_terrain_takes_the_first_source_available(spark, base, cascade):
    looked, measured = (table(f(spark, base), "ward_id") for f in (feeds.elevation_lookup, terrain.zonal_elevation))
    bounded = [r["id"] for r in Tables(spark, base).wards.where("boundary is not null").collect()]
    assert sorted(cascade) == sorted(bounded)
    for ward, row in cascade.items():
        look, zone = looked.get(ward), measured.get(ward)
        values = [row[c] for c in ("mean_elevation", "min_elevation", "std_elevation", "low_lying_pct")]
        if look and look["source"] == "feed" or not zone:
            assert row["dem_source"] == ("opentopodata_srtm30m" if look and look["source"] == "feed" else "synthetic_deterministic")
            e = look["elevation_m"] if look else row["mean_elevation"]
            assert values == pytest.approx([e, 0.6 * e, 0.15 * e, low_lying(e)])
        else:
            assert row["dem_source"] == "local_cartodem"
            assert values == pytest.approx([zone[c] for c in ("mean_elevation", "min_elevation", "std_elevation", "low_lying_pct")])


def test_source_of_training_rows(spark, base, data_root):
    history = model.training_set(spark, base)
    assert tuple(model.training_source(spark, base).first()) == ("database", history.count())
    assert tuple(model.training_source(spark, base, history.limit(7)).first()) == ("caller_supplied", 7)
