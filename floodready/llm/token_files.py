"""Token ids of a corpus as Parquet files that training jobs can read in part.

Each row holds one document: its id and its token ids with an end id after them.  Files follow
ascending doc_id, so a reader that asks for a range of documents skips other files by their
statistics, other row groups by theirs, and other pages by the page index.  Ids are dictionary
encoded (a vocabulary fits one dictionary page); doc_id is delta encoded.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.llm.encoding import read_tokenizer, text_encoder
from floodready.llm.storage import read_table, shared_path

FILE_SCHEMA = "part int, row long, doc_id long, n_tokens int, ids array<int>"

PARQUET_LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",   # delta encoding where no dictionary pays
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),       # row groups
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write the files to ``path``.

    A null text is empty and leaves only its end id.  Rows that repeat a doc_id are all written, in
    the order of their texts; rows with a null doc_id come first.
    """
    definition = read_tokenizer(tokenizer_path)
    order = [F.col("doc_id").asc_nulls_first(), F.col("text")]
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
              .repartitionByRange(order[0]).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id())
              .mapInArrow(lambda batches: _encode(batches, definition, end_id), FILE_SCHEMA)
              .write.options(**PARQUET_LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the token stream of the files, and a checksum of its ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id, and
    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """
    rows = (read_token_files(spark, path).select("part", "row", "doc_id", "ids")
            .mapInArrow(_checksums, "part int, row long, doc_id long, n_tokens long, ids_crc32 long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (read_token_files(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    earlier = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(F.broadcast(offsets), "part")  # one row per written partition
                .select("doc_id", (F.col("offset") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
                        .alias("start"), "n_tokens", "ids_crc32"))


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = text_encoder(definition, "ids", lambda ids: array("i", ids).tobytes(), b"".join)
    end = array("i", [end_id]).tobytes()
    written = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            packed = [encode(text) + end for text in rows["text"].to_pylist()]
            lengths = np.fromiter((len(ids) // 4 for ids in packed), np.int32, len(packed))
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows["part"], pa.array(np.arange(written, written + rows.num_rows)), rows["doc_id"],
                 pa.array(lengths), pa.ListArray.from_arrays(offsets, ids)],
                names=["part", "row", "doc_id", "n_tokens", "ids"])
            written += rows.num_rows


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        bounds = lists.offsets.to_numpy()
        ids = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
        sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["part"], batch["row"], batch["doc_id"], pa.array(np.diff(bounds), pa.int64()),
             pa.array(sums, pa.int64())],
            names=["part", "row", "doc_id", "n_tokens", "ids_crc32"])


def document_token_index(spark: SparkSession, folder: str, tokenizer_path: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Write the token files of all documents, then index them from what was written."""
    return token_files_of(read_table(spark, folder, "documents"), tokenizer_path, path)


def token_files_of(documents: DataFrame, tokenizer_path: str | None = None, path: str | None = None) -> DataFrame:
    spark = documents.sparkSession
    path = path or shared_path(spark, "token-files")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(documents, tokenizer_path, path)
    return token_index(spark, path)
