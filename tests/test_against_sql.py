"""Each query with a reference SQL statement equals DuckDB's answer on the same tables."""

import os

import pytest

from floodready.plans import analytics, baselines, feeds, hindsight, intake, live, model, terrain, wards
from floodready.streaming import changes

from compare import assert_same, duck

CASES = {
    "latest_ward_scores": (wards.latest_ward_scores, wards.LATEST_WARD_SCORES_SQL),
    "latest_scores_with_ties": (wards.latest_scores_with_ties, wards.LATEST_SCORES_WITH_TIES_SQL),
    "materialize_latest_scores": (lambda s, b: wards.materialize_latest_scores(s, b, output=False),
                                  wards.LATEST_SNAPSHOT_SQL),
    "wards_with_scores": (wards.wards_with_scores, wards.WARDS_WITH_SCORES_SQL),
    "alerts_with_wards": (wards.alerts_with_wards, wards.ALERTS_WITH_WARDS_SQL),
    "observations_with_stations": (wards.observations_with_stations, wards.OBSERVATIONS_WITH_STATIONS_SQL),
    "cities_left_join": (wards.cities_left_join, wards.CITIES_LEFT_JOIN_SQL),
    "rank_wards": (wards.rank_wards, wards.RANK_WARDS_SQL),
    "alert_ids": (wards.alert_ids, wards.ALERT_IDS_SQL),
    "active_alerts": (wards.active_alerts, wards.ACTIVE_ALERTS_SQL),
    "alert_expiry_audit": (wards.alert_expiry_audit, wards.ALERT_EXPIRY_AUDIT_SQL),
    "risk_components": (live.risk_components_job, live.RISK_COMPONENTS_SQL),
    "readiness_score": (live.readiness_score_job, live.READINESS_SCORE_SQL),
    "risk_class": (live.risk_class_job, live.RISK_CLASS_SQL),
    "low_lying_pct": (terrain.low_lying_pct_job, terrain.LOW_LYING_PCT_SQL),
    "vertex_segments": (terrain.vertex_segments, terrain.VERTEX_SEGMENTS_SQL),
    "scan_ward_boundaries": (terrain.scan_ward_boundaries, terrain.WARD_BOUNDARIES_SQL),
    "elevation_band_fallback": (feeds.elevation_band_fallback, feeds.ELEVATION_BAND_FALLBACK_SQL),
    "baseline_tables": (feeds.baseline_tables, feeds.BASELINE_TABLES_SQL),
    "parse_forecast": (lambda s, b: feeds.parse_forecast(s, b, quarantine=False), feeds.WEATHER_PAYLOADS_SQL),
    "rainfall_24h": (feeds.rainfall_24h, feeds.RAINFALL_24H_SQL),
    "parse_disaster_reports": (feeds.parse_disaster_reports, feeds.DISASTER_REPORTS_SQL),
    "report_created_at": (feeds.report_created_at, feeds.REPORT_CREATED_AT_SQL),
    "recent_major_reports": (feeds.recent_major_reports, feeds.RECENT_REPORTS_SQL),
    "flood_history_count": (feeds.flood_history_count, feeds.CITY_FLOOD_HISTORY_SQL),
    "distinct_cities": (analytics.distinct_cities, analytics.DISTINCT_CITIES_SQL),
    "parse_elevation": (feeds.parse_elevation, feeds.ELEVATION_PAIRS_SQL),
    "parse_osm_ways": (feeds.parse_osm_ways, feeds.OSM_WAYS_SQL),
    "scan_flood_hazard": (feeds.scan_flood_hazard, feeds.HAZARD_FEATURES_SQL),
    "refresh_city_weather": (lambda s, b: feeds.refresh_city_weather(s, b, output=False), feeds.CITY_WEATHER_SQL),
    "elevation_lookup": (feeds.elevation_lookup, feeds.CENTROID_ELEVATION_SQL),
    "ward_elevation_profile": (feeds.ward_elevation_profile, feeds.ELEVATION_PROFILE_SQL),
    "report_location_elevation": (feeds.report_location_elevation, feeds.REPORT_LOCATION_ELEVATION_SQL),
    "training_set": (model.training_set, model.TRAINING_ROWS_SQL),
    "city_drainage_score": (feeds.city_drainage_score, feeds.CITY_DRAINAGE_SQL),
    "ward_readiness_ranking": (live.ward_readiness_ranking, live.LIVE_RANKING_SQL),
    "live_rescore": (live.live_rescore, live.LIVE_RESCORE_SQL),
    "filter_wards": (live.filter_wards, live.FILTERED_WARDS_SQL),
    "source_failover": (live.source_failover, live.RANKING_SOURCE_SQL),
    "ward_detail": (live.ward_detail, live.WARD_DETAIL_SQL),
    "generate_auto_alerts": (lambda s, b: live.generate_auto_alerts(s, b, output=False), live.AUTO_ALERTS_SQL),
    "summary_by_city": (analytics.summary_by_city, analytics.SUMMARY_BY_CITY_SQL),
    "platform_summary": (analytics.platform_summary, analytics.PLATFORM_SUMMARY_SQL),
    "city_flood_summary": (analytics.city_flood_summary, analytics.CITY_FLOOD_SUMMARY_SQL),
    "list_cities": (analytics.list_cities, analytics.LIST_CITIES_SQL),
    "monthly_rainfall": (analytics.monthly_rainfall, analytics.MONTHLY_RAINFALL_SQL),
    "ward_flood_counts": (analytics.ward_flood_counts, analytics.WARD_FLOOD_COUNTS_SQL),
    "station_daily_rainfall": (analytics.station_daily_rainfall, analytics.STATION_DAILY_RAINFALL_SQL),
    "scan_rainfall_csv": (lambda s, b: analytics.scan_rainfall_csv(s, b, quarantine=False),
                          analytics.RAINFALL_SHEET_SQL),
    "peak_rainfall": (analytics.peak_rainfall, analytics.PEAK_RAINFALL_SQL),
    "intake_drain_reports": (lambda s, b: intake.intake_drain_reports(s, b, output=False, quarantine=False),
                             intake.DRAIN_TICKETS_SQL),
    "intake_alerts": (lambda s, b: intake.intake_alerts(s, b, output=False, quarantine=False),
                      intake.NORMALISED_ALERTS_SQL),
    "validate_tables": (lambda s, b: intake.validate_tables(s, b, output=False), intake.TABLE_VIOLATIONS_SQL),
    "ingest_rainfall_observations": (
        lambda s, b: intake.ingest_rainfall_observations(s, b, output=False, quarantine=False),
        intake.CLEAN_OBSERVATIONS_SQL),
    "flood_warning_check": (hindsight.flood_warning_check, hindsight.FLOOD_WARNINGS_SQL),
    "backtest_scores": (hindsight.backtest_scores, hindsight.SCORE_BACKTEST_SQL),
    "verify_forecasts": (hindsight.verify_forecasts, hindsight.FORECAST_ERRORS_SQL),
    "rainfall_against_normals": (baselines.rainfall_against_normals, baselines.RAINFALL_DEPARTURES_SQL),
    "stream_class_changes": (changes.stream_class_changes, changes.CLASS_CHANGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, base), duck(base), sql)
