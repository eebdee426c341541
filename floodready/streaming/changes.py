"""Changes of risk class, from the weather feed.

A ward's class at an update depends on that update's rain and on the ward's stored inputs alone, so what
must be kept in order is not the wards but each city's updates: a few numbers per payload.  A stateful
operator keeps them by month and gives every update the one before it.  A payload that arrives late goes
in between two others, and the later of these is given out again with its new predecessor; readers take
the newest answer for each update, which also takes back changes that no longer hold.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from floodready.functions.cities import city_key
from floodready.functions.scoring import RED_ALERT, SAFE_ZONE, WATCH_ZONE, composite_of, risk_terms, score_from_composite
from floodready.plans.feeds import WEATHER_PAYLOADS_SQL
from floodready.plans.wards import LATEST_SNAPSHOT_SQL, latest_snapshot
from floodready.sources.tables import Tables, table_path
from floodready.streaming.jobs import DISK_STATE, FILES_PER_BATCH, run_to_end, stream_paths, trigger, weather_updates

# The state operator runs in Python workers; ship this module with it so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_SCHEMA = "city string, fetch_id bigint, fetched_at bigint, rainfall_mm double, rainfall_before double"
CHANGE_SCHEMA = ("fetch_id bigint, ward_id bigint, fetched_at timestamp_ntz, old_class string, new_class string, "
                 "score int")
MONTH = 30 * 86_400_000_000  # microseconds
CLASSES = (RED_ALERT, WATCH_ZONE, SAFE_ZONE)  # numbered from 1


class UpdatesInOrder(StatefulProcessor):
    """Gives each update of a city the rain of the update before it, by time and then fetch_id.

    The state has one entry for every 30 days, so that an update reads and writes its own entry and at
    most its two neighbours, however long the feed has run.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.months = handle.getValueState("months", "months array<bigint>")
        self.updates = handle.getMapState("updates", "month bigint",
                                          "fetched_at array<bigint>, fetch_id array<bigint>, rainfall_mm array<double>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        months = list(self.months.get()[0]) if self.months.exists() else []
        held: dict[int, list[tuple]] = {}

        def of_month(month: int) -> list[tuple]:
            if month not in held:
                held[month] = list(zip(*self.updates.getValue((month,)))) if self.updates.containsKey((month,)) else []
            return held[month]

        new = set()
        for row in rows:
            update = (row.fetched_at, row.fetch_id, row.rainfall_mm)
            month = row.fetched_at // MONTH
            entries = of_month(month)
            at = bisect_left(entries, update[:2])
            if at < len(entries) and entries[at][:2] == update[:2]:
                continue  # delivered before
            entries.insert(at, update)
            new.add(update)
            if len(entries) == 1:
                insort(months, month)
        changed = {update[0] // MONTH for update in new}

        answers = {}
        for update in new:
            month = update[0] // MONTH
            entries, place = of_month(month), months.index(month)
            at = bisect_left(entries, update[:2])
            before = entries[at - 1] if at else of_month(months[place - 1])[-1] if place else None
            answers[update] = before
            if at + 1 < len(entries):
                answers[entries[at + 1]] = update
            elif place + 1 < len(months):
                answers[of_month(months[place + 1])[0]] = update
        for month in changed:
            self.updates.updateValue((month,), tuple(list(column) for column in zip(*held[month])))
        if changed:
            self.months.update((months,))
        for (fetched_at, fetch_id, rain), before in answers.items():
            yield Row(city=key[0], fetch_id=fetch_id, fetched_at=fetched_at, rainfall_mm=rain,
                      rainfall_before=before[2] if before else None)

    def close(self) -> None:
        pass


def class_changes(steps: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The wards whose class at an update differs from that at the update before it, or, at their city's
    first update, from the stored class.  Wards that lack an input have no score and no changes.

    A city's updates meet all its wards, and few of these pairs are changes.  So a pair only adds up terms
    that each side has ready, and classes are told apart by number; only changes get their names.
    """
    now, before = (risk_terms(rain, "elevation_m", "drainage_pct", "flood_events_5yr") for rain in ("rainfall_mm", "rainfall_before"))
    fixed = ("elev", "drain", "hist")
    stored = F.coalesce(F.array_position(F.array(*map(F.lit, CLASSES)), F.col("risk_class")).cast("int"), F.lit(0))
    wards = snapshot.select(F.col("id").alias("ward_id"), city_key("city").alias("city"), F.col("risk_class").alias("stored_class"),
                            stored.alias("stored"), *[now[term].alias(term) for term in fixed])
    wards = wards.where("city is not null and elev is not null and drain is not null and hist is not null")
    updates = steps.select("city", "fetch_id", F.timestamp_micros("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                           F.col("rainfall_before").isNull().alias("first"), now["rain"].alias("now"),
                           F.coalesce(before["rain"], now["rain"]).alias("before")).where("now is not null and before is not null")

    def composite(rain: str) -> Column:
        return composite_of(F.col(rain), *map(F.col, fixed))

    def number(rain: str) -> Column:
        raw = F.rint((F.lit(1.0) - composite(rain)) * F.lit(100.0))  # the score, but for its bounds
        return F.lit(1) + (raw > 40).cast("int") + (raw > 70).cast("int")

    old = F.when(F.col("first"), F.col("stored")).otherwise(number("before"))
    changed = updates.join(wards, "city").where(old != number("now"))
    names = F.array(*map(F.lit, CLASSES))
    return changed.select("fetch_id", "ward_id", "fetched_at",
                          F.when(F.col("first"), F.col("stored_class")).otherwise(F.get(names, number("before") - 1)).alias("old_class"),
                          F.get(names, number("now") - 1).alias("new_class"), score_from_composite(composite("now")).alias("score"))


def class_changes_stream(spark: SparkSession, source: str, snapshot: DataFrame, output: str, checkpoint: str,
                         once: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start the stream of class changes under ``output``; ``class_changes_final`` reads them.

    ``snapshot`` holds the wards' stored inputs and must be a written table that stays as it is, since late
    payloads are judged by it too.  Each micro-batch has its own folders and replaces them if it is
    repeated after a failure.
    """
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    updates = weather_updates(spark, source, files_per_batch).where("city is not null and fetched_at is not null").select(
        "city", "fetch_id", F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("fetched_at"), "rainfall_mm")
    steps = updates.groupBy("city").transformWithState(UpdatesInOrder(), STEP_SCHEMA, "Update", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output}/steps/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        # Read back, the steps have a known size, by which the join with the wards is planned.
        stored = batch.sparkSession.read.schema(STEP_SCHEMA).parquet(folder)
        class_changes(stored, snapshot).write.mode("overwrite").parquet(f"{output}/changes/batch={batch_id}")

    return trigger(steps.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint),
                   once).start()


def class_changes_final(spark: SparkSession, output: str) -> DataFrame:
    """The changes that hold by all payloads so far: those of each update's newest answer."""
    steps = spark.read.schema(STEP_SCHEMA + ", batch bigint").parquet(f"{output}/steps")
    newest = steps.groupBy("fetch_id").agg(F.max("batch").alias("batch"))
    changes = spark.read.schema(CHANGE_SCHEMA + ", batch bigint").parquet(f"{output}/changes")
    return changes.join(newest, ["fetch_id", "batch"], "left_semi").drop("batch")


def stream_class_changes(spark: SparkSession, base: str) -> DataFrame:
    """Run the stream of class changes over all weather payloads; the changes that hold in the end."""
    t = Tables(spark, base)
    out, checkpoint = stream_paths(spark, "class_changes")
    latest_snapshot(t.wards, t.flood_scores).write.parquet(f"{out}-snapshot")
    run_to_end(class_changes_stream(spark, table_path(base, "feed_payloads"), spark.read.parquet(f"{out}-snapshot"), out,
                                    checkpoint))
    return class_changes_final(spark, out)


# Reference SQL (DuckDB, tables registered as views under their names).

CLASS_CHANGES_SQL = rf"""
WITH u AS (SELECT fetch_id, fetched_at, rainfall_mm, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS k
           FROM ({WEATHER_PAYLOADS_SQL})),
w AS (SELECT id AS ward_id, risk_class AS stored_class, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS k,
        greatest(0e0, least(1e0, 1e0 - (CAST(elevation_m AS DOUBLE) - 2e0) / 698e0)) * 0.3e0 AS elev,
        greatest(0e0, least(1e0, 1e0 - (CAST(drainage_pct AS DOUBLE) - 10e0) / 80e0)) * 0.2e0 AS drain,
        greatest(0e0, least(1e0, CAST(flood_events_5yr AS DOUBLE) / 8e0)) * 0.1e0 AS hist
      FROM ({LATEST_SNAPSHOT_SQL})
      WHERE elevation_m IS NOT NULL AND drainage_pct IS NOT NULL AND flood_events_5yr IS NOT NULL),
s AS (SELECT fetch_id, ward_id, fetched_at, stored_class,
        CAST(greatest(5e0, least(95e0, round_even((1e0 - (((greatest(0e0, least(1e0, (rainfall_mm - 50e0) / 300e0)) * 0.4e0
          + elev) + drain) + hist)) * 100e0, 0))) AS INTEGER) AS score
      FROM u JOIN w USING (k)),
c AS (SELECT *, CASE WHEN score <= 40 THEN 'RED_ALERT' WHEN score <= 70 THEN 'WATCH_ZONE' ELSE 'SAFE_ZONE' END AS new_class
      FROM s),
o AS (SELECT *, coalesce(lag(new_class) OVER (PARTITION BY ward_id ORDER BY fetched_at, fetch_id), stored_class) AS old_class
      FROM c)
SELECT fetch_id, ward_id, fetched_at, old_class, new_class, score FROM o WHERE old_class IS DISTINCT FROM new_class
"""
