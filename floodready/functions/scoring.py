"""The readiness formula and its companions as Column builders.

One definition serves batch jobs, streams and the model features:

    rain      = clamp((rainfall_mm - 50) / 300)
    elev      = clamp(1 - (elevation_m - 2) / 698)
    drain     = clamp(1 - (drainage_pct - 10) / 80)
    hist      = clamp(flood_events / 8)
    composite = rain*w1 + elev*w2 + drain*w3 + hist*w4      (doubles, left to right)
    score     = min(95, max(5, round_half_even((1 - composite) * 100)))
    class     = RED_ALERT <= 40 < WATCH_ZONE <= 70 < SAFE_ZONE

Low scores are dangerous.  A null or NaN input yields a null component, and a
null component yields a null composite, score and class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodready.functions.numbers import clamp

RED_ALERT = "RED_ALERT"
WATCH_ZONE = "WATCH_ZONE"
SAFE_ZONE = "SAFE_ZONE"

# Display colour per risk class: red, amber, green.
CLASS_COLOURS = {RED_ALERT: "#ff453a", WATCH_ZONE: "#ff9f0a", SAFE_ZONE: "#32d74b"}


@dataclass(frozen=True)
class Weights:
    """Weights of the four risk components; they are not renormalised."""

    rainfall: float = 0.40
    elevation: float = 0.30
    drainage: float = 0.20
    history: float = 0.10


DEFAULT_WEIGHTS = Weights()


def _d(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def rain_risk(rainfall_mm) -> Column:
    return clamp((_d(rainfall_mm) - F.lit(50.0)) / F.lit(300.0), 0.0, 1.0)


def elevation_risk(elevation_m) -> Column:
    return clamp(F.lit(1.0) - (_d(elevation_m) - F.lit(2.0)) / F.lit(698.0), 0.0, 1.0)


def drainage_risk(drainage_pct) -> Column:
    return clamp(F.lit(1.0) - (_d(drainage_pct) - F.lit(10.0)) / F.lit(80.0), 0.0, 1.0)


def history_risk(flood_events) -> Column:
    return clamp(_d(flood_events) / F.lit(8.0), 0.0, 1.0)


def risk_components(rainfall_mm, elevation_m, drainage_pct, flood_events) -> dict[str, Column]:
    """The four clamped components, unrounded doubles."""
    return {
        "rain": rain_risk(rainfall_mm),
        "elev": elevation_risk(elevation_m),
        "drain": drainage_risk(drainage_pct),
        "hist": history_risk(flood_events),
    }


def risk_terms(rainfall_mm, elevation_m, drainage_pct, flood_events,
               weights: Weights = DEFAULT_WEIGHTS) -> dict[str, Column]:
    """The four components times their weights.

    A job that scores many pairs of rain and ward computes each side's terms before the join and adds
    them up after it, by ``composite_of``.
    """
    c = risk_components(rainfall_mm, elevation_m, drainage_pct, flood_events)
    return {"rain": c["rain"] * F.lit(float(weights.rainfall)), "elev": c["elev"] * F.lit(float(weights.elevation)),
            "drain": c["drain"] * F.lit(float(weights.drainage)), "hist": c["hist"] * F.lit(float(weights.history))}


def composite_of(rain, elev, drain, hist) -> Column:
    """The composite risk from its terms, added left to right."""
    return ((rain + elev) + drain) + hist


def composite_risk(rainfall_mm, elevation_m, drainage_pct, flood_events,
                   weights: Weights = DEFAULT_WEIGHTS) -> Column:
    return composite_of(**risk_terms(rainfall_mm, elevation_m, drainage_pct, flood_events, weights))


def score_from_composite(composite: Column) -> Column:
    raw = F.rint((F.lit(1.0) - composite) * F.lit(100.0))
    return F.when(composite.isNull(), F.lit(None)).otherwise(
        F.greatest(F.lit(5.0), F.least(F.lit(95.0), raw))).cast("int")


def readiness_score(rainfall_mm, elevation_m, drainage_pct, flood_events,
                    weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Integer readiness score in [5, 95]; null when any input is null."""
    return score_from_composite(composite_risk(rainfall_mm, elevation_m, drainage_pct, flood_events, weights))


def risk_class(score) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s <= 40, F.lit(RED_ALERT))
            .when(s <= 70, F.lit(WATCH_ZONE))
            .otherwise(F.lit(SAFE_ZONE)))


def class_colour(risk_class_col) -> Column:
    c = F.col(risk_class_col) if isinstance(risk_class_col, str) else risk_class_col
    expr = F.lit(None).cast("string")
    for name, colour in CLASS_COLOURS.items():
        expr = F.when(c == F.lit(name), F.lit(colour)).otherwise(expr)
    return expr


def rule_based_risk(rain, mean_elevation, density, events) -> Column:
    """The model-labelling rule: unclamped, divisor 7 for events, raw density."""
    return (((( _d(rain) - F.lit(50.0)) / F.lit(300.0)) * F.lit(0.4)
             + (F.lit(1.0) - (_d(mean_elevation) - F.lit(2.0)) / F.lit(698.0)) * F.lit(0.3))
            + (F.lit(1.0) - _d(density)) * F.lit(0.2)) + (_d(events) / F.lit(7.0)) * F.lit(0.1)


def rule_risk_class(risk: Column) -> Column:
    return F.when(risk.isNull(), F.lit(None).cast("string")).when(
        risk > F.lit(0.5), F.lit("HIGH_RISK")).otherwise(F.lit("LOW_RISK"))


def low_lying_pct(elevation_m) -> Column:
    """Estimated share of low-lying land from a single elevation figure."""
    e = _d(elevation_m)
    return (F.when(e.isNull(), F.lit(None).cast("int"))
            .when(e <= 0, 95).when(e <= 5, 80).when(e <= 10, 55)
            .when(e <= 20, 30).when(e <= 50, 15).when(e <= 100, 5).otherwise(1))


# Fallback elevation in metres by inclusive latitude band (lat_lo, lat_hi, metres);
# any other latitude gets 50.
LATITUDE_BANDS = [
    (12.5, 13.5, 6.0),
    (18.4, 18.7, 550.0),
    (19.0, 19.3, 10.0),
    (22.4, 22.7, 7.0),
    (28.5, 29.0, 210.0),
]
DEFAULT_BAND_ELEVATION = 50.0


def band_elevation(lat) -> Column:
    lat = _d(lat)
    expr = F.lit(DEFAULT_BAND_ELEVATION)
    for lo, hi, metres in reversed(LATITUDE_BANDS):
        expr = F.when((lat >= F.lit(lo)) & (lat <= F.lit(hi)), F.lit(metres)).otherwise(expr)
    return F.when(lat.isNull(), F.lit(None).cast("double")).otherwise(expr)
