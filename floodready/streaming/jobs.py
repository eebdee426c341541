"""Structured Streaming twins of the batch jobs.

Every stream reads a table folder (or file) as a file stream, keeps its own
checkpoint, and writes a sink that survives restarts:

* ``ingest_observations_stream`` -- each micro-batch writes its own folder of the
  clean and the quarantine table; ids seen before are left out, whatever their age.
* ``daily_rainfall_stream``, ``latest_scores_stream``, ``feed_state_stream``
  -- stateful aggregations in update mode.  Each micro-batch's changed rows
  are written under ``batch=<id>`` with overwrite, so a replayed batch
  rewrites the same folder; readers take the newest batch per key.
* ``rescore_alerts_stream`` -- stream-static join, rows keyed by
  (fetch_id, ward_id); payloads seen before are left out, so a key is written once.

The ``*_final`` readers turn the sinks into the job's current result.
``compact_log`` folds a log into a snapshot so that readers skip the batches it
covers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floodready.functions.cities import city_key
from floodready.functions.scoring import composite_of, risk_class, risk_terms, score_from_composite
from floodready.plans.analytics import local_day
from floodready.plans.common import DEFAULT_AS_OF, FEED_TTL_SECONDS, read_written, seconds, ts
from floodready.plans.intake import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, by_day, classify_observations
from floodready.plans.wards import latest_snapshot
from floodready.session import work_path
from floodready.sources import feeds as fp
from floodready.sources.tables import SCHEMAS, Tables, table_path

FILES_PER_BATCH = 200   # a backlog is taken in micro-batches of so many files

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table as a file stream.  A folder streams its files; a single file streams from its
    folder through a file-name filter."""
    r = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        r = r.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return r.parquet(path)


def trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def _batch_log(path: str):
    """foreachBatch writer: each micro-batch overwrites its own ``batch=<id>`` folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_log(spark: SparkSession, path: str, schema: str, snapshot: str | None = None) -> DataFrame:
    """Rows of a batch-keyed log with their ``batch`` column.

    With a ``snapshot`` written by ``compact_log``, the snapshot's rows stand in for every batch
    it covers, and only later ``batch=<id>`` folders are read (partition pruning on ``batch``).
    """
    log = spark.read.schema(schema + ", batch long").parquet(path)
    if snapshot is None:
        return log
    snap = spark.read.schema(schema + ", batch long").parquet(snapshot)
    covered = snap.agg(F.coalesce(F.max("batch"), F.lit(-1))).scalar()
    return snap.unionByName(log.where(F.col("batch") > covered))


def compact_log(spark: SparkSession, path: str, snapshot: str, keys: list[str], schema: str,
                previous: str | None = None) -> None:
    """Write the newest row per key of a log (and of a ``previous`` snapshot) to a new snapshot folder.

    Readers given the snapshot skip the batch folders it covers; nothing is deleted here, so old
    batch folders can be removed by the operator's retention policy once a snapshot exists.
    """
    log = read_log(spark, path, schema, previous)
    cols = spark.createDataFrame([], schema).columns
    values = [c for c in cols if c not in keys]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch"), F.col("batch")).alias("_v"))
    best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + ["batch"]]).write.mode("overwrite").parquet(snapshot)


def _newest_in_log(spark: SparkSession, path: str, keys: list[str], schema: str,
                   snapshot: str | None = None) -> DataFrame:
    log = read_log(spark, path, schema, snapshot)
    cols = spark.createDataFrame([], schema).columns
    values = [c for c in cols if c not in keys]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- observation ingest

def first_deliveries(rows: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose ``key`` the stream has not delivered before, however long ago that was.

    The keys are the stream's state: dealt over the shuffle partitions by their hash and kept on disk,
    so that a micro-batch looks up its own keys alone.  The state never expires; it grows by about 20
    bytes for each row and is saved with the checkpoint, changes only.
    """
    conf = rows.sparkSession.conf
    for name, value in DISK_STATE.items():
        conf.set(name, value)
    return rows.dropDuplicates([key])


def ingest_observations_stream(spark: SparkSession, source: str, stations: DataFrame, output: str, quarantine: str,
                               checkpoint: str, once: bool = True, files_per_batch: int = FILES_PER_BATCH) -> list[StreamingQuery]:
    """Start the observation ingest stream: clean and quarantined rows in folders by micro-batch and day.

    The first delivery of an id counts, even if it is invalid or a later one names another day.  A
    micro-batch that is repeated after a failure replaces its own folder of both tables.
    """
    obs = first_deliveries(read_stream(spark, source, "rainfall_observations", files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = classify_observations(batch, stations).persist()
        parts = batch.sparkSession.sparkContext.defaultParallelism
        good = rows.where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)
        for table, path in ((good, output), (rows.where(F.col("reason").isNotNull()), quarantine)):
            (by_day(table, parts).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("obs_date")
                  .parquet(f"{path}/batch={batch_id}"))
        rows.unpersist()

    return [trigger(obs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once).start()]


def ingested_observations(spark: SparkSession, output: str) -> DataFrame:
    """The clean observations that the ingest stream has written."""
    return read_written(spark, output, OBSERVATION_SCHEMA).select(*OBSERVATION_COLUMNS)


# ---------------------------------------------------------------- daily rainfall

DAILY_SCHEMA = "city string, day date, rainfall_mm decimal(18,2), readings bigint"


def daily_rainfall_stream(spark: SparkSession, source: str, stations: DataFrame, output: str, checkpoint: str,
                          once: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Running totals of rain per city and local day; a day stays open for readings of any age."""
    obs = first_deliveries(read_stream(spark, source, "rainfall_observations", files_per_batch))
    s = stations.select(F.col("id").alias("station_id"), city_key("city").alias("city")).where(F.col("city").isNotNull())
    totals = (obs.where(F.col("rainfall_mm") >= 0).join(s, "station_id")
                 .groupBy("city", local_day(F.col("observed_at")).alias("day"))
                 .agg(F.sum("rainfall_mm").cast("decimal(18,2)").alias("rainfall_mm"), F.count(F.lit(1)).alias("readings")))
    w = totals.writeStream.outputMode("update").foreachBatch(_batch_log(output)).option("checkpointLocation", checkpoint)
    return trigger(w, once).start()


def daily_rainfall_final(spark: SparkSession, output: str, snapshot: str | None = None) -> DataFrame:
    """Current daily totals from the stream's log (and a snapshot, if given)."""
    return _newest_in_log(spark, output, ["city", "day"], DAILY_SCHEMA, snapshot)


def compact_daily_rainfall(spark: SparkSession, output: str, snapshot: str, previous: str | None = None) -> None:
    """Fold the daily-rainfall log into a snapshot folder."""
    compact_log(spark, output, snapshot, ["city", "day"], DAILY_SCHEMA, previous)


# ---------------------------------------------------------------- latest scores

LATEST_SCHEMA = "ward_id bigint, computed_at timestamp_ntz, score_id bigint, score int, risk_class string"


def latest_scores_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         once: bool = True) -> StreamingQuery:
    """Start the stream that keeps the newest score row per ward."""
    s = read_stream(spark, source, "flood_scores")
    s = s.where(F.col("ward_id").isNotNull() & F.col("computed_at").isNotNull())
    best = s.groupBy("ward_id").agg(F.max(F.struct("computed_at", F.col("id").alias("score_id"), "score",
                                                   "risk_class")).alias("b"))
    out = best.select("ward_id", "b.computed_at", "b.score_id", "b.score", "b.risk_class")
    w = out.writeStream.outputMode("update").foreachBatch(_batch_log(output)).option("checkpointLocation", checkpoint)
    return trigger(w, once).start()


def latest_scores_final(spark: SparkSession, output: str, wards: DataFrame, snapshot: str | None = None) -> DataFrame:
    """The latest-score snapshot from the stream's log, for wards present in ``wards``."""
    log = read_log(spark, output, LATEST_SCHEMA, snapshot)
    best = log.groupBy("ward_id").agg(F.max(F.struct("computed_at", "score_id", "score", "risk_class")).alias("b"))
    snap = best.join(wards.select(F.col("id").alias("ward_id")), "ward_id", "left_semi")
    return snap.select(F.col("ward_id").alias("id"), "b.score", "b.risk_class", "b.computed_at", "b.score_id")


# ---------------------------------------------------------------- weather state

FEED_STATE_SCHEMA = ("city string, fetched_at timestamp_ntz, fetch_id bigint, rainfall_mm double, "
                     "forecast_72h array<double>, rainfall_24h_mm double")


def weather_updates(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    f = read_stream(spark, source, "feed_payloads", files_per_batch)
    w = fp.feed_of(f, "weather")
    vals = fp.weather_values(F.col("v"), F.col("city_key"))
    return w.select(F.col("city_key").alias("city"), "fetched_at", "fetch_id", *[c.alias(n) for n, c in vals.items()])


def feed_state_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Per city the newest weather values seen so far; older arrivals and re-deliveries change nothing."""
    u = weather_updates(spark, source)
    best = u.groupBy("city").agg(F.max_by(F.struct("fetched_at", "fetch_id", "rainfall_mm", "forecast_72h",
                                                   "rainfall_24h_mm"),
                                          F.struct("fetched_at", "fetch_id")).alias("b"))
    out = best.select("city", "b.fetched_at", "b.fetch_id", "b.rainfall_mm", "b.forecast_72h", "b.rainfall_24h_mm")
    w = out.writeStream.outputMode("update").foreachBatch(_batch_log(output)).option("checkpointLocation", checkpoint)
    return trigger(w, once).start()


def feed_state_final(spark: SparkSession, output: str, as_of=DEFAULT_AS_OF, snapshot: str | None = None) -> DataFrame:
    """Held weather values per city from the stream's log, with their expiry at ``as_of``."""
    log = read_log(spark, output, FEED_STATE_SCHEMA, snapshot)
    best = log.groupBy("city").agg(F.max_by(F.struct("fetched_at", "rainfall_mm", "forecast_72h", "rainfall_24h_mm"),
                                            F.struct("fetched_at", "fetch_id")).alias("b"))
    return best.select("city", "b.fetched_at", "b.rainfall_mm", "b.forecast_72h", "b.rainfall_24h_mm",
                       (F.col("b.fetched_at") <= ts(as_of) - seconds(FEED_TTL_SECONDS)).alias("expired"))


# ---------------------------------------------------------------- rescore alerts

ALERT_SCHEMA = ("fetch_id bigint, ward_id bigint, fetched_at timestamp_ntz, rainfall_mm double, score int, "
                "risk_class string, severity string")


def rescore_alerts_stream(spark: SparkSession, source: str, snapshot: DataFrame, output: str, checkpoint: str,
                          once: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Each weather update rescores its city's wards; red and watch wards become alert rows.

    There are as many alerts as pairs of an update and an endangered ward, far more than updates.  So
    repeated payloads are dropped before the wards are joined, and a pair only adds up terms that each
    side has ready.
    """
    terms = risk_terms("rainfall_mm", "elevation_m", "drainage_pct", "flood_events_5yr")
    u = first_deliveries(weather_updates(spark, source, files_per_batch), "fetch_id").select(
        "city", "fetch_id", "fetched_at", "rainfall_mm", terms["rain"].alias("rain"))
    wards = snapshot.select(F.col("id").alias("ward_id"), city_key("city").alias("city"),
                            *[terms[term].alias(term) for term in ("elev", "drain", "hist")]).where(F.col("city").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        # Once cached, the updates have a known size: a few are broadcast, which leaves the wards in
        # place; a large backlog is joined by shuffling.
        updates = batch.persist()
        updates.count()
        score = score_from_composite(composite_of(*map(F.col, terms)))
        r = updates.join(wards, "city").select("fetch_id", "ward_id", "fetched_at", "rainfall_mm", score.alias("score"))
        # Red and watch classes are exactly the scores up to 70; filtering on the score keeps the
        # pushed-down condition to one evaluation of the formula.
        r = r.where(F.col("score") <= 70).withColumn("risk_class", risk_class("score"))
        severity = F.when(F.col("risk_class") == "RED_ALERT", F.lit("CRITICAL")).otherwise(F.lit("WARNING"))
        _batch_log(output)(r.withColumn("severity", severity), batch_id)
        updates.unpersist()

    return trigger(u.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once).start()


def rescore_alerts_final(spark: SparkSession, output: str, snapshot: str | None = None) -> DataFrame:
    """Alert rows of the rescoring stream, one per (fetch, ward)."""
    return read_log(spark, output, ALERT_SCHEMA, snapshot).drop("batch")


# ---------------------------------------------------------------- whole-table runs

def run_to_end(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, "streams", name, fresh=True)
    return f"{root}/out", f"{root}/checkpoint"


def stream_ingest_observations(spark: SparkSession, base: str) -> DataFrame:
    """Run the observation ingest stream over the whole table; the clean table it wrote."""
    t = Tables(spark, base)
    out, ckpt = stream_paths(spark, "ingest_observations")
    run_to_end(ingest_observations_stream(spark, table_path(base, "rainfall_observations"), t.rainfall_stations,
                                    out, out + "-quarantine", ckpt))
    return ingested_observations(spark, out)


def stream_daily_rainfall(spark: SparkSession, base: str) -> DataFrame:
    """Run the daily rainfall stream over the whole table; its final daily totals."""
    t = Tables(spark, base)
    out, ckpt = stream_paths(spark, "daily_rainfall")
    run_to_end(daily_rainfall_stream(spark, table_path(base, "rainfall_observations"), t.rainfall_stations, out, ckpt))
    return daily_rainfall_final(spark, out)


def stream_latest_scores(spark: SparkSession, base: str) -> DataFrame:
    """Run the latest-score stream over the whole score history; the snapshot it keeps."""
    t = Tables(spark, base)
    out, ckpt = stream_paths(spark, "latest_scores")
    run_to_end(latest_scores_stream(spark, table_path(base, "flood_scores"), out, ckpt))
    return latest_scores_final(spark, out, t.wards)


def stream_feed_state(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the weather state stream over all payloads; the state held per city."""
    out, ckpt = stream_paths(spark, "feed_state")
    run_to_end(feed_state_stream(spark, table_path(base, "feed_payloads"), out, ckpt))
    return feed_state_final(spark, out, as_of)


def stream_rescore_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Run the rescoring stream over all weather payloads; the alerts it emitted."""
    t = Tables(spark, base)
    out, ckpt = stream_paths(spark, "rescore_alerts")
    latest_snapshot(t.wards, t.flood_scores).write.parquet(out + "-snapshot")  # else every micro-batch makes it anew
    snap = spark.read.parquet(out + "-snapshot")
    run_to_end(rescore_alerts_stream(spark, table_path(base, "feed_payloads"), snap, out, ckpt))
    return rescore_alerts_final(spark, out)
