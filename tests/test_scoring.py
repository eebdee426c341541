"""The readiness formula on fixed cases, boundaries, null inputs and monotonicity."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodready.functions.numbers import round_half_even
from floodready.functions.scoring import (band_elevation, composite_risk, low_lying_pct, readiness_score,
                                          risk_class, rule_based_risk)

CASES = [
    # rain, elevation, drainage, events, composite, score, class
    (210, 8, 25, 4, 0.7233, 28, "RED_ALERT"),
    (195, 12, 35, 3, 0.6640, 34, "RED_ALERT"),
    (210, 3, 15, 6, 0.7754, 22, "RED_ALERT"),
    (188, 4, 18, 5, 0.7256, 27, "RED_ALERT"),
    (215, 6, 20, 5, 0.7558, 24, "RED_ALERT"),
    (150, 50, 50, 2, 0.5377, 46, "WATCH_ZONE"),
    (0, 1000, 100, 0, 0.0, 95, "SAFE_ZONE"),
    (350, 2, 10, 8, 1.0, 5, "RED_ALERT"),
    (275, 2, 90, 0, 0.6, 40, "RED_ALERT"),
    (50, 2, 90, 0, 0.3, 70, "WATCH_ZONE"),
    (50, 700, 20, 0, 0.175, 82, "SAFE_ZONE"),   # 82.5 rounds to even
    (50, 700, 40, 0, 0.125, 88, "SAFE_ZONE"),   # 87.5 rounds to even
]


def _score(df):
    c = [F.col(x) for x in ("r", "e", "d", "h")]
    s = readiness_score(*c)
    return df.select(composite_risk(*c).alias("comp"), s.alias("score"), risk_class(s).alias("cls"))


def test_fixed_cases(spark):
    df = spark.createDataFrame([tuple(float(v) for v in c[:4]) for c in CASES], "r double, e double, d double, h double")
    got = _score(df).collect()
    for row, case in zip(got, CASES):
        assert round(row["comp"], 4) == pytest.approx(case[4], abs=1e-4)
        assert row["score"] == case[5]
        assert row["cls"] == case[6]


def test_null_or_nan_input_gives_null_score(spark):
    df = spark.createDataFrame([(None, 5.0, 30.0, 1.0), (100.0, float("nan"), 30.0, 1.0), (100.0, 5.0, 30.0, None)],
                               "r double, e double, d double, h double")
    for row in _score(df).collect():
        assert row["score"] is None and row["cls"] is None


@settings(max_examples=25, deadline=None)
@given(st.floats(0, 500), st.floats(-10, 900), st.floats(0, 100), st.integers(0, 12), st.floats(0.1, 50))
def test_score_bounds_and_monotone(spark, r, e, d, h, step):
    rows = [(r, e, d, float(h)), (r + step, e, d, float(h)), (r, e + step, d, float(h)),
            (r, e, d + step, float(h)), (r, e, d, float(h + 1))]
    s = [x["score"] for x in _score(spark.createDataFrame(rows, "r double, e double, d double, h double")).collect()]
    assert all(5 <= v <= 95 for v in s)
    assert s[1] <= s[0]           # more rain, not more ready
    assert s[2] >= s[0]           # higher ground, not less ready
    assert s[3] >= s[0]           # better drainage, not less ready
    assert s[4] <= s[0]           # more past floods, not more ready


def test_low_lying_and_band(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 5.0, 10.0, 20.0, 50.0, 100.0, 100.01, None)], "e double")
    assert [r[0] for r in df.select(low_lying_pct("e")).collect()] == [95, 80, 55, 30, 15, 5, 1, None]
    lat = spark.createDataFrame([(12.5,), (18.7,), (18.8,), (29.0,), (None,)], "lat double")
    assert [r[0] for r in lat.select(band_elevation("lat")).collect()] == [6.0, 550.0, 50.0, 210.0, None]


def test_rule_based_risk_is_unclamped(spark):
    df = spark.createDataFrame([(500.0, 2.0, 0.0, 14.0)], "r double, e double, d double, h double")
    v = df.select(rule_based_risk("r", "e", "d", "h")).first()[0]
    assert v == pytest.approx((500 - 50) / 300 * 0.4 + 1 * 0.3 + 1 * 0.2 + 14 / 7 * 0.1)


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.125,), (1.005,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [round(2.675, 2), round(0.125, 2), round(-0.125, 2), round(1.005, 2), 2.5]
