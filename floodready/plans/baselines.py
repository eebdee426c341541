"""Built-in climate normals and wards that keep the service answering when tables cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from floodready.functions.cities import city_key
from floodready.plans.analytics import list_cities, monthly_rainfall, parse_rainfall_sheet
from floodready.plans.common import DEFAULT_AS_OF
from floodready.plans.live import city_feed_values, rank_live, rescore_rows
from floodready.sources.tables import Tables

# Normal rainfall in mm, January to December.
MONTHLY_NORMALS_MM = {
    "Mumbai": [0.5, 1.2, 0.3, 1.8, 18.5, 520.4, 840.2, 610.5, 340.1, 65.3, 12.8, 2.1],
    "Pune": [1.1, 0.8, 2.5, 12.4, 35.2, 135.6, 185.3, 120.8, 125.4, 75.2, 18.6, 4.5],
    "Delhi": [18.2, 15.5, 12.8, 8.5, 22.1, 65.4, 210.5, 245.3, 120.6, 15.2, 4.8, 8.1],
    "Chennai": [25.8, 8.5, 5.2, 15.6, 52.3, 45.1, 80.5, 120.2, 118.4, 265.5, 350.2, 140.8],
    "Kolkata": [12.5, 22.8, 32.1, 48.5, 135.2, 280.4, 345.6, 325.1, 285.4, 145.3, 22.5, 5.8],
}
# (elevation in m, floods in five years) of each city's baseline wards; wards are numbered from 1 in this order.
BASELINE_WARDS = {
    "Mumbai": [(12, 4), (12, 3), (10, 4), (18, 2), (45, 1), (22, 2), (35, 1), (50, 1)],
    "Pune": [(550, 1), (530, 1), (560, 2), (545, 2), (540, 2), (555, 1), (548, 2), (560, 0)],
    "Delhi": [(210, 3), (215, 2), (220, 1), (208, 3), (225, 0), (230, 1), (205, 4), (203, 4)],
    "Chennai": [(4, 5), (5, 5), (8, 4), (3, 6), (15, 3), (6, 5), (12, 3), (10, 3)],
    "Kolkata": [(6, 5), (7, 4), (8, 4), (7, 4), (5, 3), (6, 2), (9, 3), (10, 3)],
}


def monthly_normals(spark: SparkSession) -> DataFrame:
    """(city, monthly_mm): the normals in the form of the monthly rainfall rollup."""
    return spark.createDataFrame(list(MONTHLY_NORMALS_MM.items()), "city string, monthly_mm array<double>")


def baseline_wards(spark: SparkSession) -> DataFrame:
    """The baseline wards in the form that rescoring takes; they have no stored score or rain."""
    wards = [(city, *ward) for city, of_city in BASELINE_WARDS.items() for ward in of_city]
    rows = [(n, city, float(elevation), floods) for n, (city, elevation, floods) in enumerate(wards, start=1)]
    w = spark.createDataFrame(rows, "ward_id long, city string, elevation_m double, flood_events_5yr int")
    return w.select("*", F.lit(None).cast("long").alias("score_id"), F.col("city").alias("name"),
                    F.lit(None).cast("int").alias("score"), F.lit(None).cast("string").alias("risk_class"),
                    F.lit(None).cast("double").alias("rainfall_mm"), F.lit(None).cast("double").alias("drainage_pct"))


def rank_baseline_wards(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The live ward ranking over the built-in wards, for when ward or score tables cannot be read."""
    t = Tables(spark, base)
    cities = spark.createDataFrame([(city,) for city in BASELINE_WARDS], "name string")
    ranked = rank_live(rescore_rows(baseline_wards(spark), city_feed_values(t.feed_payloads, cities, as_of)))
    return ranked.select("ward_id", "city", "rainfall_mm", "drainage_pct", "score", "risk_class", "rank",
                         F.lit("fallback").alias("source"))


def cities_or_baseline(spark: SparkSession, base: str) -> DataFrame:
    """(name, wards) of every city, or of the baseline cities when the city or score tables cannot be read."""
    try:
        return list_cities(spark, base).select("name", "wards")
    except AnalysisException:
        return baseline_wards(spark).groupBy(F.col("city").alias("name")).agg(F.count(F.lit(1)).alias("wards"))


def monthly_rainfall_or_normals(spark: SparkSession, base: str) -> DataFrame:
    """The monthly rainfall rollup, or the normals when the observation tables cannot be read."""
    try:
        return monthly_rainfall(spark, base)
    except AnalysisException:
        return monthly_normals(spark)


def rainfall_against_normals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rainfall of the baseline cities against their normals.

    Every city has a row for each month from the first to the last reading of any city; the normal
    stands in where the city has no reading.
    """
    sheet, _ = parse_rainfall_sheet(Tables(spark, base).rainfall_monthly_raw)
    month = F.trunc("date", "month")
    span = sheet.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first is not null")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("start"))
    normals = monthly_normals(spark).select(F.lower("city").alias("city"), F.posexplode("monthly_mm")
                                            .alias("position", "normal_mm"))
    grid = months.join(normals, F.month("start") == F.col("position") + 1)
    readings = (sheet.groupBy(city_key("city").alias("city"), month.alias("start"))
                .agg(F.avg("rainfall_mm").alias("observed")))
    departure = F.lit(100.0) * (F.col("observed") - F.col("normal_mm")) / F.col("normal_mm")
    return grid.join(readings, ["city", "start"], "left").select(
        "city", F.year("start").alias("year"), F.month("start").alias("month"),
        F.coalesce("observed", "normal_mm").alias("rainfall_mm"), "normal_mm", departure.alias("departure_pct"),
        F.when(F.col("observed").isNull(), "normal").otherwise("observed").alias("source"))


# Reference SQL (DuckDB, tables registered as views under their names).

RAINFALL_DEPARTURES_SQL = f"""
WITH normals AS (SELECT lower(c) AS city, m::INT AS month, mm[m]::DOUBLE AS normal_mm
                 FROM (VALUES {", ".join(f"('{c}', {mm})" for c, mm in MONTHLY_NORMALS_MM.items())}) v(c, mm),
                   range(1, 13) r(m)),
sheet AS (SELECT lower(trim(city, E' \\t')) AS city,
            date_trunc('month', try_strptime(date, '%Y-%m-%d')) AS start, try_cast(rainfall_mm AS DOUBLE) AS mm
          FROM rainfall_monthly_raw WHERE regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')),
good AS (SELECT * FROM sheet WHERE start IS NOT NULL AND mm IS NOT NULL),
months AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM good),
seen AS (SELECT city, start, avg(mm) AS mm FROM good GROUP BY ALL)
SELECT n.city, year(m.start)::INT AS year, n.month, coalesce(s.mm, n.normal_mm) AS rainfall_mm, n.normal_mm,
  100 * (s.mm - n.normal_mm) / n.normal_mm AS departure_pct,
  CASE WHEN s.mm IS NULL THEN 'normal' ELSE 'observed' END AS source
FROM months m JOIN normals n ON n.month = month(m.start)
LEFT JOIN seen s ON s.city = n.city AND s.start = m.start
"""
