"""Parsing of landed feed payloads (weather, OSM, disaster, elevation, hazard).

Fetching is not this package's job: responses are landed as rows of
``feed_payloads(fetch_id, feed, city, fetched_at, payload)`` and parsed here
with ``try_parse_json`` into VARIANT values, then read with typed
``try_variant_get`` paths.  A payload that is not a JSON object parses to null
and is skipped (or quarantined by the jobs that must report it); nothing in a
payload can fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodready.functions.cities import baseline_rain, city_key
from floodready.functions.numbers import round_half_even

POINT_LATLON = "struct<lat:double,lon:double>"

# ISO 8601 date or date-time with optional fraction and zone ("Z" or +hh:mm).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:?\d{2})?$"


def vget(v: Column | str, path: str, type_: str) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(type_))


def vsub(v: Column, path: str) -> Column:
    return F.call_function("variant_get", v, F.lit(path))


def vtype(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def parsed_payload(payload: Column) -> Column:
    """VARIANT of a payload that is a JSON object, after any JSON white space, else null."""
    return F.when(F.ltrim(payload, F.lit(" \t\r\n")).startswith("{"), F.call_function("try_parse_json", payload))


def feed_of(feeds: DataFrame, feed: str, as_of=None) -> DataFrame:
    """Rows of one feed with the parsed payload ``v``; unparseable rows removed.

    Re-deliveries (same fetch_id, identical values) are kept here; jobs that need one row per
    fetch remove them after parsing, on the narrow parsed rows.
    """
    df = feeds.where(F.col("feed") == F.lit(feed))
    if as_of is not None:
        df = df.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return (df.withColumn("city_key", city_key("city"))
              .withColumn("v", parsed_payload(F.col("payload")))
              .where(F.col("v").isNotNull()))


def unparseable(feeds: DataFrame, feed: str) -> DataFrame:
    """Payloads of a feed that are not JSON objects, with a reason, for quarantine."""
    return (feeds.where(F.col("feed") == F.lit(feed))
                 .where(parsed_payload(F.col("payload")).isNull())
                 .select("fetch_id", "feed", "city", "fetched_at",
                         F.when(F.col("payload").isNull(), F.lit("null payload"))
                          .otherwise(F.lit("not a JSON object")).alias("reason"))
                 .dropDuplicates(["fetch_id"]))


# ---------------------------------------------------------------- weather

def weather_values(v: Column, key: Column) -> dict[str, Column]:
    """Today's rain, the three-day forecast and the first-day hourly sum of a weather payload."""
    daily = F.coalesce(vget(v, "$.daily.precipitation_sum", "array<double>"), F.array().cast("array<double>"))
    hourly = F.coalesce(vget(v, "$.hourly.precipitation", "array<double>"), F.array().cast("array<double>"))
    today = F.try_element_at(daily, F.lit(1))
    rain = F.coalesce(today, baseline_rain(key))
    forecast = F.array(*[round_half_even(F.coalesce(F.try_element_at(daily, F.lit(i)), F.lit(0.0)), 2)
                         for i in (2, 3, 4)])
    first_day = F.slice(hourly, 1, 24)
    h24 = F.aggregate(first_day, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return {
        "rainfall_mm": round_half_even(rain, 2),
        "forecast_72h": forecast,
        "rainfall_24h_mm": round_half_even(h24, 2),
    }


def parse_weather(feeds: DataFrame, as_of=None, distinct: bool = True) -> DataFrame:
    """Parsed weather rows; with ``distinct`` one per fetch_id (removed after parsing, so the
    shuffle moves the few parsed values rather than the payload text)."""
    w = feed_of(feeds, "weather", as_of)
    vals = weather_values(F.col("v"), F.col("city_key"))
    out = w.select("fetch_id", "city", "city_key", "fetched_at", *[c.alias(n) for n, c in vals.items()])
    return out.dropDuplicates(["fetch_id"]) if distinct else out


# ---------------------------------------------------------------- OSM

OSM_ELEMENT = f"struct<type:string,id:bigint,tags:map<string,string>,geometry:array<{POINT_LATLON}>>"


def osm_elements(v: Column) -> Column:
    """Typed OSM elements; each field is read on its own so one odd element spoils nothing else."""
    return F.transform(vget(v, "$.elements", "array<variant>"), lambda e: F.struct(
        vget(e, "$.type", "string").alias("type"),
        vget(e, "$.id", "bigint").alias("id"),
        vget(e, "$.tags", "map<string,string>").alias("tags"),
        vget(e, "$.geometry", f"array<{POINT_LATLON}>").alias("geometry")))


def osm_ways(elements: Column, waterway_pattern: str | None = None) -> Column:
    """Elements that are ways with at least two vertices, in list order.

    ``waterway_pattern`` optionally keeps only ways whose waterway tag matches the regular
    expression anywhere (for example ``drain|canal|stream``), as a drainage query would select.
    """
    def keep(e):
        ok = (e["type"] == F.lit("way")) & (F.coalesce(F.size(e["geometry"]), F.lit(0)) >= 2)
        if waterway_pattern:
            ok = ok & F.coalesce(F.try_element_at(e["tags"], F.lit("waterway")).rlike(waterway_pattern), F.lit(False))
        return ok
    return F.filter(F.coalesce(elements, F.array().cast(f"array<{OSM_ELEMENT}>")), keep)


def parse_osm_ways(feeds: DataFrame) -> DataFrame:
    """One row per OSM way with >= 2 vertices; position is its index among all elements."""
    w = feed_of(feeds, "osm")
    e = w.select("fetch_id", "city", "city_key", "fetched_at",
                 F.posexplode(osm_elements(F.col("v"))).alias("position", "el"))
    e = e.where((F.col("el.type") == "way") & (F.coalesce(F.size("el.geometry"), F.lit(0)) >= 2))
    # Re-delivered payloads (same fetch_id) are removed after parsing, on the parsed rows.
    return e.dropDuplicates(["fetch_id", "position"]).select(
        "fetch_id", "city", "city_key", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("el.id").alias("osm_id"),
        F.coalesce(F.try_element_at(F.col("el.tags"), F.lit("waterway")), F.lit("unknown")).alias("waterway"),
        F.transform("el.geometry", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("vertices"),
    )


# ---------------------------------------------------------------- elevation

def parse_elevation(feeds: DataFrame) -> DataFrame:
    """Each requested location paired with the result at the same index."""
    w = feed_of(feeds, "elevation")
    w = w.select("fetch_id", "fetched_at",
                 vget(F.col("v"), "$.locations", "array<struct<lat:double,lng:double>>").alias("locs"),
                 vget(F.col("v"), "$.results", "array<variant>").alias("results"))
    x = w.select("fetch_id", "fetched_at", "results", F.posexplode("locs").alias("position", "loc"))
    res = F.try_element_at(F.col("results"), F.col("position") + 1)
    return x.dropDuplicates(["fetch_id", "position"]).select(
        "fetch_id", F.col("position").cast("int").alias("position"),
        F.col("loc.lat").alias("lat"), F.col("loc.lng").alias("lng"),
        F.when(vtype(vsub(res, "$.elevation")).isin("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT")
               | vtype(vsub(res, "$.elevation")).startswith("DECIMAL"),
               vget(res, "$.elevation", "double")).alias("elevation"),
        "fetched_at",
    )


# ---------------------------------------------------------------- disaster

def report_items(v: Column) -> Column:
    """The first of data, results, reports, content that is an array (even empty)."""
    return F.coalesce(*[vget(v, f"$.{k}", "array<variant>") for k in ("data", "results", "reports", "content")])


def _nonempty_string(x: Column) -> Column:
    s = vget(x, "$", "string")
    return F.when((vtype(x) == "STRING") & (F.length(s) > 0), s)


def parse_iso_utc(s: Column) -> Column:
    """ISO 8601 text to a UTC wall-clock timestamp; zone-less text is UTC; failures are null."""
    ok = s.rlike(ISO_TIMESTAMP)
    return F.when(ok, F.call_function("try_to_timestamp", s)).cast("timestamp_ntz")


def item_created_at(item: Column) -> Column:
    fields = vsub(item, "$.fields")
    is_obj = vtype(fields).startswith("OBJECT")
    s1 = _nonempty_string(vsub(item, "$.fields['date.created']"))
    s2 = _nonempty_string(vsub(item, "$.fields['date.created.time']"))
    from_fields = F.when(is_obj, F.coalesce(s1, s2))
    top = vsub(item, "$.date")
    top_s = F.when(vtype(top) == "STRING", vget(top, "$", "string"))
    chosen = F.coalesce(from_fields, top_s)
    return parse_iso_utc(chosen)


def item_severity(item: Column) -> Column:
    nested = vsub(item, "$.disaster.severity")
    f1 = vsub(item, "$.fields['disaster.severity']")
    f2 = vsub(item, "$.fields['disaster.severity.name']")

    def as_str(x):
        return F.when(vtype(x) == "STRING", vget(x, "$", "string"))

    return F.coalesce(as_str(nested), as_str(f1), as_str(f2))


def parse_disaster_reports(feeds: DataFrame, as_of=None, distinct: bool = True) -> DataFrame:
    w = feed_of(feeds, "disaster", as_of)
    x = w.select("fetch_id", "city", "city_key", "fetched_at",
                 F.posexplode(report_items(F.col("v"))).alias("item_index", "item"))
    if distinct:
        x = x.dropDuplicates(["fetch_id", "item_index"])
    return x.select("fetch_id", F.col("item_index").cast("int").alias("item_index"), "city", "city_key",
                    "fetched_at", item_created_at(F.col("item")).alias("created_at"),
                    item_severity(F.col("item")).alias("severity"))


def created_times(v: Column) -> Column:
    """Array of the created time of every report item of a disaster payload."""
    return F.transform(F.coalesce(report_items(v), F.array().cast("array<variant>")), item_created_at)


# ---------------------------------------------------------------- hazard

def parse_hazard(feeds: DataFrame) -> DataFrame:
    w = feed_of(feeds, "hazard")
    x = w.select("fetch_id", F.posexplode(vget(F.col("v"), "$.features", "array<variant>")).alias("position", "f"))
    x = x.dropDuplicates(["fetch_id", "position"])
    gtype = vget(F.col("f"), "$.geometry.type", "string")
    pt = vget(F.col("f"), "$.geometry.coordinates", "array<double>")
    rings = vget(F.col("f"), "$.geometry.coordinates", "array<array<array<double>>>")
    return x.select(
        "fetch_id", F.col("position").cast("int").alias("position"),
        gtype.alias("geom_type"),
        F.when(gtype == "Point", F.struct(F.try_element_at(pt, F.lit(1)).alias("lon"),
                                           F.try_element_at(pt, F.lit(2)).alias("lat"))).alias("point"),
        F.when(gtype == "Polygon", F.transform(rings, lambda r: F.transform(
            r, lambda c: F.struct(F.try_element_at(c, F.lit(1)).alias("lon"),
                                  F.try_element_at(c, F.lit(2)).alias("lat"))))).alias("rings"),
        vget(F.col("f"), "$.properties.year", "int").alias("year"),
        vget(F.col("f"), "$.properties.severity", "string").alias("severity"),
        vget(F.col("f"), "$.properties.city", "string").alias("city"),
    )
