"""Token counts kept in a cache keyed by what was counted and by which tokenizer.

Counting tokens is the slow part of budgeting a corpus, and most of a new crawl was seen before.
The cache holds one row per (tokenizer version, content digest).  A job joins its documents to it,
encodes each distinct missing content once, and appends the new counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.llm.encoding import drops_outer_space, piece_encoder, pieces, read_tokenizer, tokenizer_version
from floodready.llm.storage import read_table, shared_path

CACHE_SCHEMA = "version string, digest string, n_tokens long"


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str, token_limit: int = 2048) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_bytes, n_tokens and whether it is over the limit.

    A null text counts as an empty one, with no bytes and no tokens.  Rows with equal texts share
    one cache entry; every input row, repeated ones included, gets a result row.  The count is of
    the whole text, without begin, end or padding tokens.  Special strings inside a text are
    recognised as the tokenizer does by default.  ``cache_path`` may name a folder that does not
    exist yet.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_path)
    version = tokenizer_version(definition)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    content = normalised_content(F.col("text"), drops_outer_space(definition))
    rows = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                            F.sha2(content, 256).alias("digest"))
    cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("version") == version)

    row_key = F.coalesce("doc_id", F.lit(-1)).alias("row_key")
    missing = (rows.groupBy("digest").agg(F.min(row_key).alias("row_key"))
                   .join(cached, "digest", "left_anti"))
    texts = (documents.select(row_key, content.alias("text")).withColumn("digest", F.sha2("text", 256))
                      .join(missing.hint("shuffle_hash"), ["row_key", "digest"], "left_semi"))
    counted = (texts.select("digest", "text")
                    .mapInArrow(lambda batches: _count(batches, definition), "digest string, n_tokens long"))
    (counted.dropDuplicates(["digest"]).select(F.lit(version).alias("version"), "digest", "n_tokens")
            .write.mode("append").parquet(cache_path))

    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("version") == version)
                   .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return (rows.join(counts, "digest", "left")
                .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit")))


def normalised_content(text: Column, drop_outer_space: bool) -> Column:
    """The form of a text that is digested: null as empty, without outer spaces if those never count."""
    text = F.coalesce(text, F.lit(""))
    return F.trim(text) if drop_outer_space else text


def _count(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    learn = piece_encoder(definition, "count", len)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            texts = [pieces(text) for text in rows["text"].to_pylist()]
            look_up = learn([piece for text in texts for piece in text])
            yield pa.RecordBatch.from_arrays(
                [rows["digest"], pa.array([sum(map(look_up, text)) for text in texts], pa.int64())],
                names=["digest", "n_tokens"])


def document_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None,
                          cache_path: str | None = None) -> DataFrame:
    """Token counts of every document; without a ``cache_path`` the job starts a new cache."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path,
                        cache_path or shared_path(spark, "token-counts"))
