"""Centroid elevation lookup equals a plain-Python scan of the elevation responses."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from floodready.plans.feeds import elevation_lookup

BANDS = [(12.5, 13.5, 6.0), (18.4, 18.7, 550.0), (19.0, 19.3, 10.0), (22.4, 22.7, 7.0), (28.5, 29.0, 210.0)]


def band(lat):
    for lo, hi, v in BANDS:
        if lo <= lat <= hi:
            return v
    return 50.0


def known_cells(feeds, as_of):
    best = {}
    for r in feeds.itertuples():
        if r.feed != "elevation" or r.payload is None:
            continue
        t = r.fetched_at.to_pydatetime()
        if not (as_of - dt.timedelta(seconds=86400) <= t <= as_of):
            continue
        try:
            v = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(v, dict):
            continue
        locs, res = v.get("locations") or [], v.get("results")
        for i, loc in enumerate(locs):
            e = res[i].get("elevation") if isinstance(res, list) and i < len(res) and isinstance(res[i], dict) else None
            if not isinstance(e, (int, float)) or isinstance(e, bool):
                continue
            cell = (round(loc["lat"], 2), round(loc["lng"], 2))
            order = (t, r.fetch_id, -i)
            if cell not in best or order > best[cell][0]:
                best[cell] = (order, float(e))
    return {c: e for c, (_, e) in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elevation_lookup_matches_scan(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    feeds = pq.read_table(os.path.join(base, "feed_payloads.parquet")).to_pandas()
    wards = pq.read_table(os.path.join(base, "wards.parquet")).to_pandas()
    times = sorted(feeds[feeds.feed == "elevation"].fetched_at)
    for as_of in (dt.datetime(2026, 7, 1), times[len(times) // 2].to_pydatetime() + dt.timedelta(hours=6)):
        cells = known_cells(feeds, as_of)
        got = {r["ward_id"]: (r["elevation_m"], r["source"]) for r in elevation_lookup(spark, base, as_of).collect()}
        want = {}
        for w in wards.itertuples():
            if w.centroid is None:
                continue
            cell = (round(w.centroid["lat"], 2), round(w.centroid["lon"], 2))
            want[w.id] = (cells[cell], "feed") if cell in cells else (band(w.centroid["lat"]), "fallback")
        assert got == want
        if as_of != dt.datetime(2026, 7, 1):
            assert any(s == "feed" for _, s in got.values())
