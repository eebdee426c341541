"""Scores of texts under a hashed maximum-entropy language model.

The model predicts a token in two steps: its class from the words before it, then the token within
its class from smoothed corpus counts.  A class is what a word ends in, so every word has one, seen
or not.  Hashed features (the word before, the one before that, and both together) each add a row of
class weights, and a softmax over the classes turns the sum into probabilities.

The weights are trained by gradient steps.  In each step tasks sum the gradient over their share of
the training texts, the sums are added up by row group, and the driver applies the step to the
weights, whose size is fixed.  Word counts stay distributed: tasks hold the most frequent words, of
a fixed number, and rarer ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.llm.storage import read_table, stored
from floodready.llm.text_hashes import BASE, Words, mixed, words_in

CLASSES = 64             # class 0 is the end of a text
ROWS = 1 << 15           # of weights, shared by all hashed features; with fewer, unlike contexts spoil each other's
ROW_GROUPS = 128
STEPS = 3                # each takes its own share of the training texts; together they take all
FREQUENT_WORDS = 1 << 17
BLOCK = 1 << 14          # tokens scored at once
END = np.uint64(0x656E64)
HELD_OUT = "pmod(crc32(coalesce(cast(doc_id as string), '')), 5) = 1"


class Tokens:
    """Tokens of some texts: every text's words, then its end."""

    def __init__(self, words: Words):
        n_texts = len(words.bounds) - 1
        self.text = np.concatenate([words.text_of_word(), np.arange(n_texts)])
        order = np.argsort(self.text, kind="stable")
        self.text = self.text[order]
        self.hash = np.concatenate([words.hashes, np.full(n_texts, END)])[order]
        endings = 1 + mixed(words.last_bytes.astype(np.uint64)) % np.uint64(CLASSES - 1)
        self.kind = np.concatenate([endings, np.zeros(n_texts, np.uint64)])[order].astype(np.int64)

    def features(self) -> np.ndarray:
        """Weight rows of each token's context (tokens x 3)."""
        def earlier(n: int) -> np.ndarray:
            same_text = np.concatenate([np.zeros(n, bool), self.text[n:] == self.text[:-n]])[:len(self.text)]
            return np.where(same_text, np.roll(self.hash, n), np.uint64(n))

        one, two = earlier(1), earlier(2)
        rows = np.stack([one, mixed(two + np.uint64(1)), mixed(one * np.uint64(BASE) + two)], 1)
        return (rows % np.uint64(ROWS)).astype(np.uint16)  # short numbers sort fastest


def class_log_probabilities(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = prior + weights[rows[:, 0]] + weights[rows[:, 1]] + weights[rows[:, 2]]
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word, kind, n = (np.concatenate(part) for part in zip(*held))
        order = np.argsort(word)
        first = np.flatnonzero(np.concatenate([[True], np.diff(word[order]) != 0]))
        return word[order][first], kind[order][first], np.add.reduceat(n[order], first)

    for batch in batches:
        for words in words_in(batch["text"]):
            tokens = Tokens(words)
            held.append((tokens.hash, tokens.kind, np.ones(len(tokens.hash), np.int64)))
            size += len(tokens.hash)
            if size > 1 << 21:
                held = [merged()]
                size = len(held[0][0])
                if size > 1 << 20:
                    yield _counts(*held.pop())
                    size = 0
    if held:
        yield _counts(*merged())


def _counts(word: np.ndarray, kind: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(kind.astype(np.int32)), pa.array(n)],
                                      names=["word", "kind", "n"])


def _gradient(batches: Iterator[pa.RecordBatch], weights: np.ndarray, prior: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over the texts of (predicted - true) class per weight row, with the row's uses at the end."""
    total = np.zeros((ROWS, CLASSES + 1), np.float32)
    for batch in batches:
        for words in words_in(batch["text"]):
            tokens = Tokens(words)
            features = tokens.features()
            for at in range(0, len(features), BLOCK):
                rows, kind = features[at:at + BLOCK], tokens.kind[at:at + BLOCK]
                error = np.ones((len(rows), CLASSES + 1), np.float32)
                error[:, :-1] = np.exp(class_log_probabilities(weights, prior, rows))
                error[np.arange(len(rows)), kind] -= 1
                for column in rows.T:
                    order = np.argsort(column, kind="stable")
                    first = np.flatnonzero(np.concatenate([[True], np.diff(column[order]) != 0]))
                    total[column[order][first]] += np.add.reduceat(error[order], first)
    groups = np.split(total, ROW_GROUPS)
    yield pa.RecordBatch.from_arrays([pa.array(range(ROW_GROUPS), pa.int32()), pa.array([g.tobytes() for g in groups])],
                                     names=["part", "sums"])


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(ROWS // ROW_GROUPS * (CLASSES + 1))
    for sums in group["sums"]:
        total += np.frombuffer(sums, np.float32)
    return pd.DataFrame({"part": group["part"].iloc[:1], "sums": [total.astype(np.float32).tobytes()]})


def train_weights(texts: DataFrame, prior: np.ndarray) -> np.ndarray:
    """Class weights (ROWS x CLASSES) from ``texts`` (doc_id, text), in STEPS gradient steps.

    A step is divided by how often a row was used and how common the class is, as the curvature of
    the softmax is; rows that were rarely used hardly move.
    """
    weights = np.zeros((ROWS, CLASSES), np.float32)
    share = np.exp(prior)
    for step in range(STEPS):
        part = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(STEPS)) == step).select("text")
        sums = (part.mapInArrow(lambda batches, w=weights: _gradient(batches, w, prior), "part int, sums binary")
                    .groupBy("part").applyInPandas(_add_up, "part int, sums binary").collect())  # ROW_GROUPS rows
        if not sums:
            continue
        total = np.concatenate([np.frombuffer(row["sums"], np.float32) for row in sorted(sums)])
        total = total.reshape(ROWS, CLASSES + 1)
        weights = (weights - total[:, :-1] / (3 * (total[:, -1:] * share + 5))).astype(np.float32)
    return weights


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray, prior: np.ndarray, mass: np.ndarray,
           frequent: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
    log_count, log_mass = np.log10(count + 0.5), np.log10(mass)
    for batch in batches:
        for words in words_in(batch["text"]):
            tokens = Tokens(words)
            features = tokens.features()
            context = np.empty(len(features))
            for at in range(0, len(features), BLOCK):
                rows, kind = features[at:at + BLOCK], tokens.kind[at:at + BLOCK]
                chosen = class_log_probabilities(weights, prior, rows)[np.arange(len(rows)), kind]
                context[at:at + BLOCK] = chosen / np.log(10) - log_mass[kind]
            n_texts = len(words.bounds) - 1
            place = np.minimum(np.searchsorted(frequent, tokens.hash), len(frequent) - 1)
            found = frequent[place] == tokens.hash
            rare = np.bincount(tokens.text[~found], minlength=n_texts)
            sums = (np.bincount(tokens.text, minlength=n_texts), np.bincount(tokens.text[found], minlength=n_texts),
                    np.bincount(tokens.text[found], log_count[place[found]], n_texts),
                    np.bincount(tokens.text, context, n_texts))
            offsets = pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["row"].slice(words.first, n_texts), batch["doc_id"].slice(words.first, n_texts),
                 *map(pa.array, sums), pa.ListArray.from_arrays(offsets, pa.array(tokens.hash[~found].view(np.int64)))],
                names=["row", "doc_id", "n_tokens", "n_frequent", "log_counts", "context", "rare"])


def language_model_scores(documents: DataFrame, held_out: str = HELD_OUT) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text), learning from those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in the training texts),
    train_tokens, base_score (log10 probability under smoothed word frequencies) and score (under
    the model).  A null or empty text is its end alone.  Without training texts every token has the
    same probability.  Repeated rows are scored alike.
    """
    spark = documents.sparkSession
    held_out = F.expr(held_out)
    texts = documents.select("doc_id", "text").where(~held_out)
    counts = stored(texts.select("text").mapInArrow(_count_words, "word long, kind int, n long")
                         .groupBy("word").agg(F.sum("n").alias("n"), F.first("kind").alias("kind")), "word-counts")
    n, size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    mass = np.full(CLASSES, 0.5)     # each class leaves room for one unseen word
    for kind, words in counts.groupBy("kind").agg(F.sum(F.col("n") + 0.5)).collect():  # CLASSES rows
        mass[kind] += words
    prior = np.log(mass / mass.sum()).astype(np.float32)
    weights = train_weights(texts, prior)

    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "n").toPandas()
    frequent, count = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.float64)
    order = np.argsort(frequent)
    frequent, count = (frequent[order], count[order]) if len(top) else (np.zeros(1, np.uint64), np.zeros(1))

    scored = stored(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(lambda batches: _score(batches, weights, prior, mass, frequent, count),
                    "row long, doc_id long, n_tokens long, n_frequent long, log_counts double, context double, "
                    "rare array<long>"), "model-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
                  .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"),
                                      F.count("n").alias("n_rare")))
    log_counts = F.col("log_counts") + F.coalesce("rare_counts", F.lit(0.0))
    return (scored.join(rare, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(n + 0.5 * (size + 1)))).alias("base_score"),
        (log_counts + F.col("context")).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of all documents, learned from four fifths of them."""
    return language_model_scores(read_table(spark, folder, "documents"))
