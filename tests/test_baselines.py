from floodready.functions.scoring import CLASS_COLOURS
from floodready.plans import baselines


def test_baseline_wards_are_ranked_least_ready_first(spark, sf001):
    rows = sorted(baselines.rank_baseline_wards(spark, sf001).collect(), key=lambda r: r.rank)
    assert [r.rank for r in rows] == list(range(1, 41))
    assert sorted(r.ward_id for r in rows) == list(range(1, 41))
    assert [(r.score, r.ward_id) for r in rows] == sorted((r.score, r.ward_id) for r in rows)
    assert {r.risk_class for r in rows} <= set(CLASS_COLOURS) and {r.source for r in rows} == {"fallback"}


def test_baseline_score_follows_the_formula(spark, sf001):
    # At this time no feed is fresh: Pune has 112 mm and drainage 56.  Ward 16 lies at 560 m, with no flood.
    ward = baselines.rank_baseline_wards(spark, sf001, as_of="1999-01-01 00:00:00").where("ward_id = 16").first()
    risk = 0.4 * (112 - 50) / 300 + 0.3 * (1 - 558 / 698) + 0.2 * (1 - 46 / 80)
    assert (ward.rainfall_mm, ward.drainage_pct, ward.score) == (112.0, 56.0, round((1 - risk) * 100))


def test_unreadable_tables_give_baselines(spark, tmp_path, sf001):
    missing = str(tmp_path)
    assert {(r.name, r.wards) for r in baselines.cities_or_baseline(spark, missing).collect()} == {
        (city, 8) for city in baselines.BASELINE_WARDS}
    assert baselines.monthly_rainfall_or_normals(spark, missing).count() == 5
    assert baselines.cities_or_baseline(spark, sf001).count() == 60
