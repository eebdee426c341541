"""The best documents for each of many word queries, by the Best Position Algorithm.

A scan of the documents keeps what they hold of the query terms.  Tasks then search these in shards:
each term has a list of documents from the highest impact to the lowest.  A query reads its lists
from the top and looks up each new document in all others at once (direct access).  A list's best
position is the end of its stretch of seen documents without a gap, whether read or looked up.  An
unseen document can't score more than the sum of what follows the best positions; once that is
strictly below the k-th score, the rest is left unread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.llm.storage import read_table, running_total, stored
from floodready.llm.terms import LETTERS_AND_DIGITS, stretches_of, terms_in

TOP = 10
BLOCK_TERMS = 16_384      # query terms taken at once; more queries take further scans
SHARD_PLACES = 1 << 24    # places of (query term, document) that a task holds at once
FIRST_READ = 16           # positions read from each list at first, doubled every time

HELD_TERMS = "doc_id long, n_terms long, terms array<int>, counts array<long>"


def search(documents: DataFrame, queries: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Only documents with a score above 0 are returned; equal scores rank by ascending doc_id.  Null
    texts have no terms.  Every row is a document or a query of its own: rows that repeat a doc_id
    each take a rank, and rows that repeat an item_id each get their own ranks from 1.  Rows with a
    null doc_id are documents like others and come first among equal scores.
    """
    spark = documents.sparkSession
    queries = stored(queries.select("item_id", "text").mapInArrow(
        _query_terms, f"item_id {queries.schema['item_id'].dataType.simpleString()}, terms array<string>")
        .withColumn("query", F.monotonically_increasing_id()).withColumn("n", F.size("terms")), "queries")
    blocks = stored(running_total(queries, [F.col("query")], "n", "total")
                    .withColumn("block", F.floor((F.col("total") - F.col("n")) / block_terms)), "query-blocks")
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for block in sorted(row["block"] for row in blocks.select("block").distinct().toLocalIterator()):
        wanted = {row["query"]: row["terms"] for row in blocks.where(F.col("block") == block).collect()}
        found = found.union(stored(search_block(documents, wanted, top), "found"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", best).where(F.col("rank") <= top).join(queries.select("query", "item_id"), "query")
                 .select("item_id", "rank", "doc_id", "score"))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, n, text, terms in terms_in(batch["text"], LETTERS_AND_DIGITS):
            strings = terms.strings().to_pylist()
            bounds = np.searchsorted(text, np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].slice(row, n),
                 pa.array([sorted(set(strings[a:b])) for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.string()))],
                names=["item_id", "terms"])


def search_block(documents: DataFrame, queries: dict[int, list[str]], top: int) -> DataFrame:
    """Search for ``queries`` (number -> terms); a task returns its ``top`` documents for each of them."""
    terms = sorted({term for wanted in queries.values() for term in wanted})
    number = {term: k for k, term in enumerate(terms)}
    wanted = {query: np.array([number[term] for term in of_query]) for query, of_query in queries.items() if of_query}
    held = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                           .mapInArrow(lambda batches: _held_terms(batches, terms), HELD_TERMS), "held-terms")
    n_docs, length = held.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    return held.where("size(terms) > 0").mapInArrow(
        lambda batches: _search(batches, wanted, weights, n_docs, length, top), "query long, doc_id long, score long")


def _held_terms(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    """Count the terms of each document, and how often it holds each of the sorted query ``terms``."""
    wanted = pa.array(terms, pa.large_string())
    hashes = stretches_of(wanted).hashes()
    order = np.argsort(hashes)
    for batch in batches:
        for row, n, text, found in terms_in(batch["text"], LETTERS_AND_DIGITS):
            first, hashes_found, ids = found.distinct()
            strings = found.take(first).strings()
            at = np.minimum(np.searchsorted(hashes[order], hashes_found), max(len(terms) - 1, 0))
            number = order[at] if len(terms) else np.zeros(len(first), np.int64)
            # Equal hashes can stand for several terms; then the strings decide.
            right = pc.equal(wanted.take(pa.array(number)), strings).to_numpy(zero_copy_only=False)
            unsure = np.flatnonzero(~right & (hashes[number] == hashes_found)) if len(terms) else []
            for k in unsure:
                number[k] = pc.index(wanted, strings[int(k)]).as_py()
                right[k] = number[k] >= 0
            number = np.where(right, number, -1)[ids]
            pairs, counts = np.unique((text * (len(terms) + 1) + number)[number >= 0], return_counts=True)
            doc, term = np.divmod(pairs, len(terms) + 1)
            offsets = pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, n), pa.array(np.bincount(text, minlength=n)),
                 pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts))], names=["doc_id", "n_terms", "terms", "counts"])


class Shard:
    """Impact lists of a stretch of documents, and the position of every document in every list."""

    def __init__(self, rows: pa.RecordBatch, weights: np.ndarray, n_docs: int, length: int):
        counts = np.diff(rows["terms"].offsets.to_numpy())
        doc, term = np.repeat(np.arange(len(counts)), counts), rows["terms"].flatten().to_numpy()
        times = rows["counts"].flatten().to_numpy()
        norm = 10 + 90 * rows["n_terms"].to_numpy() * n_docs // length
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
        order = np.lexsort((-impact, term))
        self.docs, self.impacts = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.position = np.full((len(weights), len(counts)), -1, np.int32)
        self.position[term[order], self.docs] = np.arange(len(doc)) - self.starts[term[order]]

    def best(self, terms: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold the ``top`` of the query ``terms`` with a score of ``least`` or more."""
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        terms, starts, sizes = terms[sizes > 0], starts[sizes > 0], sizes[sizes > 0]
        bases = np.concatenate([[0], np.cumsum(sizes)])
        seen_places = np.zeros(bases[-1], bool)
        best_position = np.zeros(len(terms), np.int64)   # the first place of each list not seen
        seen = np.zeros(self.position.shape[1], bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, step = 0, FIRST_READ
        while True:
            open_lists = np.flatnonzero(best_position < sizes)
            bound = self.impacts[starts[open_lists] + best_position[open_lists]].sum()
            kth = max(np.partition(scores, -top)[-top], least) if len(scores) >= top else least
            if not len(open_lists) or bound < kth:
                return docs, scores
            rows = np.minimum(read + np.arange(step), sizes[:, None] - 1)
            new = np.unique(self.docs[(starts[:, None] + rows).ravel()])
            new = new[~seen[new]]
            seen[new] = True
            at = self.position[terms[:, None], new]
            held = at >= 0
            score = np.where(held, self.impacts[np.where(held, starts[:, None] + at, 0)], 0).sum(0)
            seen_places[(bases[:-1, None] + at)[held]] = True
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, score])
            for k in open_lists:
                gap = np.argmin(seen_places[bases[k] + best_position[k]:bases[k + 1]])
                unseen = not seen_places[bases[k] + best_position[k] + gap]
                best_position[k] = best_position[k] + gap if unseen else sizes[k]
            read, step = read + step, 2 * step


def _search(batches: Iterator[pa.RecordBatch], queries: dict[int, np.ndarray], weights: np.ndarray, n_docs: int,
            length: int, top: int) -> Iterator[pa.RecordBatch]:
    """Search shard after shard; what was found so far is the mark for those that follow."""
    best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query in queries}  # scores, doc_ids
    no_id = np.iinfo(np.int64).min
    for rows in shards(batches, max(SHARD_PLACES // len(weights), 1)):
        shard = Shard(rows, weights, n_docs, length)
        doc_ids = rows["doc_id"].fill_null(no_id).to_numpy()
        for query, terms in queries.items():
            scores, ids = best[query]
            docs, found = shard.best(terms, top, max(int(scores[-1]), 1) if len(scores) == top else 1)
            scores, ids = np.concatenate([scores, found[found > 0]]), np.concatenate([ids, doc_ids[docs[found > 0]]])
            order = np.lexsort((ids, -scores))[:top]
            best[query] = scores[order], ids[order]
    for query, (scores, ids) in best.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids, mask=ids == no_id),
                                          pa.array(scores)], names=["query", "doc_id", "score"])


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in batches of ``size``, the last one smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            taken = batch.slice(0, size - sum(part.num_rows for part in held))
            held.append(taken)
            batch = batch.slice(taken.num_rows)
            if sum(part.num_rows for part in held) == size:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are closest in words to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
