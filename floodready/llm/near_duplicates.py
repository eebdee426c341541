"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text is the set of its five-word shingles, weighted by how often each occurs (damped).  In a
signature every shingle sends arrivals of a Poisson process, at a rate equal to its weight, to
random registers; a register keeps the shingle that arrived first.  Two texts agree in a register
with the probability Jaccard similarity of their weighted shingles.  A shingle stops as soon as its
next arrival is later than the last one kept, so long texts cost little more than one arrival each.

Texts that agree in all registers of a band are candidates, and the Jaccard similarity of their
shingle sets decides.  First, one leader of each band's bucket is compared with the rest, which
connects large groups of copies.  Documents that share a bucket but no connection after that are
joined exactly, by their rarest shingles, so no bucket is ever multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.llm.storage import read_table, stored
from floodready.llm.text_hashes import Words, mixed, shingles, words_in
from floodready.operators.components import linked_to_least

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 36, 7   # at a similarity of 0.8, one pair in 5,000 shares no band
STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(words: Words, registers: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures (texts x registers) and the number of distinct shingles of each text."""
    n_texts = len(words.bounds) - 1
    text, shingle = shingles(words, SHINGLE_WORDS)
    order = np.argsort(mixed(shingle + text.astype(np.uint64) * STEP))
    text, shingle = text[order], shingle[order]
    first = np.flatnonzero(np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])])
                           if len(text) else np.zeros(0, bool))
    times_seen = np.diff(np.concatenate([first, [len(text)]]))
    text, shingle = text[first], shingle[first]
    distinct = np.bincount(text, minlength=n_texts)

    rate = 1.0 + np.log(times_seen)
    arrival = np.zeros(len(text))
    kept_at = np.full(n_texts * registers, np.inf)
    kept = np.zeros(n_texts * registers, np.uint64)
    draw = shingle
    waiting = shingle
    while len(text):
        draw = mixed(draw + STEP)
        arrival = arrival - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0 ** -53) / rate
        register = text * registers + (mixed(draw ^ STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(kept_at, register, arrival)
        won = kept_at[register] == arrival
        kept[register[won]] = waiting[won]
        latest = kept_at.reshape(n_texts, registers).max(1)
        alive = arrival < latest[text]
        text, waiting, draw, arrival, rate = (x[alive] for x in (text, waiting, draw, arrival, rate))
    return kept.reshape(n_texts, registers), distinct


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_in(batch["text"]):
            signature, distinct = signatures(words, BANDS * BAND_ROWS)
            keys = np.zeros((len(distinct), BANDS), np.uint64)
            for row in range(BAND_ROWS):
                keys = mixed(keys * STEP + signature[:, row::BAND_ROWS])
            keys = mixed(keys + np.arange(BANDS, dtype=np.uint64))[distinct > 0]
            offsets = np.concatenate([[0], np.cumsum(np.where(distinct > 0, BANDS, 0))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(words.first, len(distinct)),
                 batch["digest"].slice(words.first, len(distinct)),
                 pa.array(distinct.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel().view(np.int64)))],
                names=["doc_id", "digest", "size", "buckets"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_in(batch["text"]):
            n_texts = len(words.bounds) - 1
            text, shingle = shingles(words, SHINGLE_WORDS)
            offsets = np.searchsorted(text, np.arange(n_texts + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(words.first, n_texts),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingle.view(np.int64)))],
                names=["doc_id", "shingles"])


def shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The distinct shingles of the documents in ``ids`` (doc_id): doc_id, shingles."""
    sets = (documents.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
                     .mapInArrow(_shingle_sets, "doc_id long, shingles array<long>"))
    return stored(sets.select("doc_id", F.array_distinct("shingles").alias("shingles")), "shingle-sets")


def similar_pairs(sets: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets have a Jaccard similarity of ``least`` or more."""
    both = (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
                 .withColumn("shared", F.size(F.array_intersect("of_a", "of_b"))))
    return both.where(F.col("shared") >= least * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def pairs_by_rare_shingle(sets: DataFrame, components: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) from different ``components`` (doc_id, component) that may be similar enough.

    With shingles in order from rare to common, two sets that share ``least`` of their shingles share
    one of the first few of each.  A passage that many documents quote is common, so documents that
    share nothing else never meet here.
    """
    size = F.size("shingles")
    shingles = sets.select("doc_id", size.alias("size"), F.explode("shingles").alias("shingle"))
    used = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Shingles of one document alone come before all others and lead to no pair.
    alone = shingles.join(used, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle"))
    first = (alone.withColumn("place", place)
                  .where((F.col("place") <= F.col("size") - F.ceil(least * F.col("size") - 1e-9) + 1) & (F.col("n") > 1))
                  .select("shingle", "doc_id", "size", "place").join(components, "doc_id"))
    several = (first.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low != high").select("shingle"))
    first = stored(first.join(several, "shingle", "left_semi"), "rare-shingles")
    other = first.select("shingle", F.col("doc_id").alias("other_id"), F.col("size").alias("other_size"),
                         F.col("place").alias("other_place"), F.col("component").alias("other"))
    # Nothing before the first shingle that two sets share is shared, so what follows must be enough.
    most = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) + 1
    alike = most >= least / (1 + least) * (F.col("size") + F.col("other_size")) - 1e-9
    return (first.join(other, "shingle").where(alike & F.expr("doc_id < other_id and component != other"))
                 .select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")).distinct())


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Give each document (doc_id, text) its class: doc_id, class_id, the least doc_id of the class.

    Documents are in one class if links between texts with a similarity of ``similarity`` or more
    connect them; equal texts always are.  Texts of fewer than five words are one shingle.  A text
    without words (null included) is in a class of its own.  Repeated doc_ids give one row; rows
    with a null doc_id are left out.
    """
    texts = (documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    prints = stored(texts.withColumn("digest", F.md5("text"))
                         .mapInArrow(_band_keys, "doc_id long, digest string, size int, buckets array<long>"), "band-keys")

    # Equal texts meet here; only the first of them is compared with others.
    worded = prints.where("size(buckets) > 0")
    firsts = worded.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    equal = worded.select("doc_id", "digest").join(firsts.where("n > 1"), "digest").select("doc_id", "first")
    members = (worded.join(equal.where("doc_id != first").select("doc_id"), "doc_id", "left_anti")
                     .select(F.explode("buckets").alias("bucket"), "doc_id", "size").distinct())
    links = stored(equal.toDF("a", "b").where("a != b"), "equal-texts")

    leaders = members.groupBy("bucket").agg(F.min(F.struct("doc_id", "size")).alias("leader"))
    # Sets can't be alike enough if one is much larger than the other.
    alike = F.least("size", "leader.size") >= similarity * F.greatest("size", "leader.size")
    pairs = stored(members.join(leaders, "bucket").where(alike & (F.col("doc_id") != F.col("leader.doc_id")))
                          .select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), "candidates")
    sets = shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    links = linked_to_least(links.union(similar_pairs(sets, pairs, similarity)))

    # Buckets that still hold documents without a connection may hide links between those.
    components = stored(members.join(links.toDF("doc_id", "label"), "doc_id", "left")
                               .select("bucket", "doc_id", F.coalesce("label", "doc_id").alias("component")), "members")
    apart = (components.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                       .where("low != high").select("bucket"))
    apart = stored(components.join(apart, "bucket", "left_semi").select("doc_id", "component").distinct(), "apart")
    sets = shingle_sets(texts, apart)
    pairs = stored(pairs_by_rare_shingle(sets, apart, similarity), "rare-pairs")
    links = linked_to_least(links.union(similar_pairs(sets, pairs, similarity)))

    return (prints.select("doc_id").distinct().join(links.toDF("doc_id", "label"), "doc_id", "left")
                  .select("doc_id", F.coalesce("label", "doc_id").alias("class_id")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate classes of all documents, with the size of each class."""
    classes = duplicate_classes(read_table(spark, folder, "documents"))
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size")
