"""City keys and per-city baseline values.

City text arrives in many spellings ("mumbai", " Pune ", "DELHI\\t"); every
join on city uses one normalised key, ``lower(trim(city))``.  Baselines are
the values used when a feed is missing or stale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Baseline rain (mm), drainage score (0-100) and five-year flood count per city;
# any other city gets 150 mm, 35 and 0.
BASELINE_CITIES = ["mumbai", "pune", "delhi", "chennai", "kolkata"]
BASELINE_RAIN_MM = {"mumbai": 168.0, "pune": 112.0, "delhi": 72.0, "chennai": 145.0, "kolkata": 158.0}
BASELINE_DRAINAGE = {"mumbai": 28.0, "pune": 56.0, "delhi": 34.0, "chennai": 24.0, "kolkata": 30.0}
BASELINE_FLOOD_COUNT = {"mumbai": 4, "pune": 2, "delhi": 3, "chennai": 5, "kolkata": 4}
DEFAULT_RAIN_MM = 150.0
DEFAULT_DRAINAGE = 35.0
DEFAULT_FLOOD_COUNT = 0


def city_key(c) -> Column:
    """Normalised city key: white space (spaces, tabs, new lines) trimmed, lower case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _lookup(mapping: dict, key: Column, default, cast: str) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    m = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(m, key), F.lit(default)).cast(cast)


def baseline_rain(key: Column) -> Column:
    return _lookup(BASELINE_RAIN_MM, key, DEFAULT_RAIN_MM, "double")


def baseline_drainage(key: Column) -> Column:
    return _lookup(BASELINE_DRAINAGE, key, DEFAULT_DRAINAGE, "double")


def baseline_flood_count(key: Column) -> Column:
    return _lookup(BASELINE_FLOOD_COUNT, key, DEFAULT_FLOOD_COUNT, "int")


def is_baseline_city(key: Column) -> Column:
    return key.isin(*BASELINE_CITIES)
