"""The live ranking equals a plain-Python evaluation of its rules on the same tables."""

import datetime as dt
import json
import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from floodready.plans import live

BASE_RAIN = {"mumbai": 168.0, "pune": 112.0, "delhi": 72.0, "chennai": 145.0, "kolkata": 158.0}
BASE_DRAIN = {"mumbai": 28.0, "pune": 56.0, "delhi": 34.0, "chennai": 24.0, "kolkata": 30.0}


def key(c):
    return None if c is None else c.strip().lower()


def parse(p):
    try:
        v = json.loads(p) if p is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def hav(a, b):
    la1, lo1, la2, lo2 = a["lat"], a["lon"], b["lat"], b["lon"]
    dlat, dlon = math.radians(la2 - la1), math.radians(lo2 - lo1)
    x = math.sin(dlat / 2) ** 2 + math.cos(math.radians(la1)) * math.cos(math.radians(la2)) * math.sin(dlon / 2) ** 2
    return 2 * 6371000.0 * math.atan2(math.sqrt(x), math.sqrt(1 - x))


def clamp(x):
    return max(0.0, min(1.0, x))


def score(rain, elev, drain, events):
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (rain, elev, drain, events)):
        return None
    c = (clamp((rain - 50) / 300) * 0.4 + clamp(1 - (elev - 2) / 698) * 0.3) + clamp(1 - (drain - 10) / 80) * 0.2
    c = c + clamp(events / 8) * 0.1
    return int(max(5, min(95, round((1 - c) * 100))))


def klass(s):
    return None if s is None else "RED_ALERT" if s <= 40 else "WATCH_ZONE" if s <= 70 else "SAFE_ZONE"


def newest(feeds, feed, as_of):
    best = {}
    for r in feeds.itertuples():
        if r.feed != feed or r.fetched_at > as_of:
            continue
        v = parse(r.payload)
        if v is None:
            continue
        k = key(r.city)
        if k not in best or (r.fetched_at, r.fetch_id) > best[k][0]:
            best[k] = ((r.fetched_at, r.fetch_id), v)
    return {k: (t[0], v) for k, (t, v) in best.items() if (as_of - t[0]).total_seconds() < 1800}


def expected(base, as_of):
    load = lambda t: pq.read_table(os.path.join(base, f"{t}.parquet")).to_pandas()
    scores, wards, feeds = load("flood_scores"), load("wards"), load("feed_payloads")
    s = scores[scores.ward_id.notna() & scores.computed_at.notna()]
    top = s.groupby("ward_id").computed_at.transform("max")
    s = s[s.computed_at == top].merge(wards[["id", "name", "city"]].rename(columns={"id": "ward_id"}), on="ward_id")
    weather = {k: v for k, (_, v) in newest(feeds, "weather", as_of).items()}
    drains = {}
    for k, (_, v) in newest(feeds, "osm", as_of).items():
        total = 0.0
        for el in v.get("elements", []) or []:
            g = el.get("geometry") or [] if isinstance(el, dict) else []
            if isinstance(el, dict) and el.get("type") == "way" and len(g) >= 2:
                for i in range(1, len(g)):
                    total += hav(g[i - 1], g[i])
        drains[k] = round(max(0.0, min(100.0, total / 300000.0 * 100.0)), 2)
    rows = []
    for r in s.itertuples():
        k = key(r.city)
        f = lambda x: None if x is None or pd.isna(x) else float(x)
        if k in BASE_RAIN:
            w = weather.get(k)
            d = ((w.get("daily") or {}) if isinstance(w, dict) else {}).get("precipitation_sum") if w else None
            today = d[0] if isinstance(d, list) and d and d[0] is not None else None
            rain = round(float(today), 2) if today is not None else BASE_RAIN[k]
            drain = drains.get(k, BASE_DRAIN[k])
            sc = score(rain, f(r.elevation_m), drain, f(r.flood_events_5yr))
            cls = klass(sc)
        else:
            rain, drain = f(r.rainfall_mm), drains.get(k, 35.0)
            sc, cls = int(r.score), r.risk_class
        rows.append((int(r.ward_id), int(r.id), r.name, r.city, rain, drain, sc, cls))
    rows.sort(key=lambda x: (x[6] is None, x[6] if x[6] is not None else 0, x[0], x[1]))
    return [x + (i + 1,) for i, x in enumerate(rows)]


def mumbai_fetch_time(base):
    f = pq.read_table(os.path.join(base, "feed_payloads.parquet")).to_pandas()
    f = f[(f.feed == "weather") & (f.city.str.strip().str.lower() == "mumbai")]
    return sorted(f.fetched_at)[len(f) // 2].to_pydatetime() + dt.timedelta(seconds=60)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_matches_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    for as_of in (dt.datetime(2026, 7, 1), mumbai_fetch_time(base)):
        got = [tuple(r) for r in live.ward_readiness_ranking(spark, base, as_of=as_of).orderBy("rank").collect()]
        want = expected(base, as_of)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[:4] == w[:4] and g[6:] == w[6:], (g, w)
            assert g[4] == pytest.approx(w[4]) and g[5] == pytest.approx(w[5])
