"""Feed values as of every fetch time equal a plain-Python scan of all payloads."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from floodready.plans.feeds import city_conditions_timeline, fresh_feed_asof

BASE_RAIN = {"mumbai": 168.0, "pune": 112.0, "delhi": 72.0, "chennai": 145.0, "kolkata": 158.0}
BASE_DRAIN = {"mumbai": 28.0, "pune": 56.0, "delhi": 34.0, "chennai": 24.0, "kolkata": 30.0}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:?\d{2})?$")
FIVE_YEARS = dt.timedelta(days=1826.25)


def parse(p):
    try:
        v = json.loads(p) if p is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def created(item):
    s = None
    f = item.get("fields") if isinstance(item, dict) else None
    if isinstance(f, dict):
        for k in ("date.created", "date.created.time"):
            if isinstance(f.get(k), str) and f[k]:
                s = f[k]
                break
    if s is None and isinstance(item, dict) and isinstance(item.get("date"), str):
        s = item["date"]
    if s is None or not ISO.match(s):
        return None
    t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def items_of(v):
    for k in ("data", "results", "reports", "content"):
        if isinstance(v.get(k), list):
            return v[k]
    return []


def hav(a, b):
    dlat, dlon = math.radians(b["lat"] - a["lat"]), math.radians(b["lon"] - a["lon"])
    x = (math.sin(dlat / 2) ** 2
         + math.cos(math.radians(a["lat"])) * math.cos(math.radians(b["lat"])) * math.sin(dlon / 2) ** 2)
    return 2 * 6371000.0 * math.atan2(math.sqrt(x), math.sqrt(1 - x))


def value(feed, v, key, t):
    if feed == "weather":
        d = (v.get("daily") or {}).get("precipitation_sum") if isinstance(v.get("daily"), dict) else None
        today = d[0] if isinstance(d, list) and d and d[0] is not None else None
        return round(float(today), 2) if today is not None else BASE_RAIN.get(key, 150.0)
    if feed == "osm":
        total = 0.0
        for el in v.get("elements") or []:
            g = (el.get("geometry") or []) if isinstance(el, dict) else []
            if isinstance(el, dict) and el.get("type") == "way" and len(g) >= 2:
                for i in range(1, len(g)):
                    total += hav(g[i - 1], g[i])
        return round(max(0.0, min(100.0, total / 300000.0 * 100.0)), 2)
    return sum(1 for it in items_of(v) if created(it) is None or created(it) >= t - FIVE_YEARS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_timeline_matches_scan(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    feeds = pq.read_table(os.path.join(base, "feed_payloads.parquet")).to_pandas()
    parsed = [(r.feed, r.city.strip().lower(), r.fetched_at.to_pydatetime(), r.fetch_id, parse(r.payload)) for r in feeds.itertuples()]
    cities = {c.strip().lower() for c in pq.read_table(os.path.join(base, "cities.parquet"))["name"].to_pylist()}
    got = {}
    for r in sorted(city_conditions_timeline(spark, base).collect(), key=lambda r: (r["city"], r["valid_from"])):
        got.setdefault(r["city"], []).append(tuple(r)[1:])
    assert got.keys() == cities
    ttl = dt.timedelta(seconds=1800)
    for key in cities:
        mine = [p for p in parsed if p[1] == key and p[4] is not None and p[0] in ("weather", "osm", "disaster")]
        want = []
        for t in sorted({feeds.fetched_at.min().to_pydatetime(), *(p[2] for p in mine), *(p[2] + ttl for p in mine)}):
            now = []
            for feed, default in (("weather", BASE_RAIN.get(key, 150.0)), ("osm", BASE_DRAIN.get(key, 35.0)), ("disaster", 0)):
                fresh = [p for p in mine if p[0] == feed and t - ttl < p[2] <= t]
                best = max(fresh, key=lambda p: (p[2], p[3])) if fresh else None
                now.append(value(feed, best[4], key, best[2]) if best else default)
            if not want or want[-1][2:] != tuple(now):
                want.append((t, None, *now))
        ends = [row[0] for row in want[1:]] + [None]
        assert [row[:2] for row in got[key]] == [(row[0], end) for row, end in zip(want, ends)], key
        assert [row[2:] for row in got[key]] == [pytest.approx(row[2:]) for row in want]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_asof_values_match_scan(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    feeds = pq.read_table(os.path.join(base, "feed_payloads.parquet")).to_pandas()
    cities = pq.read_table(os.path.join(base, "cities.parquet")).to_pandas()
    parsed = [(r.feed, r.city.strip().lower(), r.fetched_at.to_pydatetime(), r.fetch_id, parse(r.payload))
              for r in feeds.itertuples()]
    parsed = [p for p in parsed if p[4] is not None and p[0] in ("weather", "osm", "disaster")]
    times = sorted({t.to_pydatetime() for t in feeds.fetched_at})
    got = {(r["city"], r["t"]): (r["rainfall_mm"], r["drainage_score"], r["flood_events_5yr"])
           for r in fresh_feed_asof(spark, base).collect()}
    keys = [c.strip().lower() for c in cities.name]
    assert len(got) == len(set(keys)) * len(times)
    for key in keys:
        mine = [p for p in parsed if p[1] == key]
        for t in times:
            out = []
            for feed, default in (("weather", BASE_RAIN.get(key, 150.0)), ("osm", BASE_DRAIN.get(key, 35.0)),
                                  ("disaster", 0)):
                cands = [p for p in mine if p[0] == feed and p[2] <= t]
                best = max(cands, key=lambda p: (p[2], p[3])) if cands else None
                fresh = best is not None and (t - best[2]).total_seconds() < 1800
                out.append(value(feed, best[4], key, t) if fresh else default)
            g = got[(key, t)]
            assert g[0] == pytest.approx(out[0]) and g[1] == pytest.approx(out[1]) and g[2] == out[2], (key, t, g, out)
