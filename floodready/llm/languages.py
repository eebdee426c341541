"""Language of a text by a string kernel.

Two texts are alike as far as they share byte n-grams of one to four bytes; how often an n-gram
occurs doesn't matter (a blended-spectrum presence kernel).  The kernel space is approximated from
landmark texts (Nystroem), and one kernel ridge regression per language is fitted in it.  As the
kernel is a scaled product of presence vectors, the landmarks and the regressions multiply out to
one vector per language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.llm.storage import read_table
from floodready.llm.text_hashes import LOWER, text_chunks

NGRAM_BYTES = 4
DIMENSIONS = 1 << 14
TEXTS_AT_ONCE = 256
TEXTS_PER_LANGUAGE = 300       # labelled texts to fit on, at most
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 0.1
HELD_OUT = "pmod(crc32(coalesce(cast(doc_id as string), '')), 5) = 0"
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    vectors: np.ndarray    # DIMENSIONS x languages
    offsets: np.ndarray


def presence(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, texts x DIMENSIONS) with 1 where a text has an n-gram of that hash."""
    for first, data, offsets in text_chunks(column):
        data = LOWER[data].astype(np.uint32)
        for row in range(0, len(offsets) - 1, TEXTS_AT_ONCE):
            bounds = offsets[row:row + TEXTS_AT_ONCE + 1]
            part = data[bounds[0]:bounds[-1]]
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            found = np.zeros((len(bounds) - 1, DIMENSIONS), np.float32)
            code = np.zeros(len(part), np.uint32)
            for n in range(min(NGRAM_BYTES, len(part))):
                end = len(part) - n
                code = code[:end] * np.uint32(0x01000193) + part[n:] + np.uint32(1)
                whole = text[:end] == text[n:]
                found[text[:end][whole], (code[whole] * np.uint32(0x9E3779B1)) >> np.uint32(18)] = 1
            yield first + row, found


def _packed_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, found in presence(batch["text"]):
            packed = np.packbits(found.astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].slice(first, len(found)), pa.array([row.tobytes() for row in packed], pa.binary())],
                names=["lang", "presence"])


def fit_languages(documents: DataFrame, held_out: str = HELD_OUT) -> LanguageModel:
    """Fit on at most TEXTS_PER_LANGUAGE labelled texts of each language, chosen by hash."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = documents.where("lang is not null and text is not null").where(~F.expr(held_out))
    chosen = (labelled.select("lang", "doc_id").withColumn("place", F.row_number().over(first))
                      .where(F.col("place") <= TEXTS_PER_LANGUAGE).select("doc_id"))
    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
                    .select("lang", "text").mapInArrow(_packed_presence, "lang string, presence binary").collect())
    rows.sort()
    languages = sorted({row["lang"] for row in rows})
    if not rows:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32), np.zeros(0, np.float32))
    texts = np.unpackbits(np.frombuffer(b"".join(row["presence"] for row in rows), np.uint8).reshape(len(rows), -1), axis=1)
    texts = scaled(texts.astype(np.float32))
    lang = np.array([languages.index(row["lang"]) for row in rows])

    landmarks = texts[np.concatenate([np.flatnonzero(lang == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(languages))])]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * max(values.max(), 1e-9)
    to_space = landmarks.T @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    space = (texts @ to_space).astype(np.float64)
    targets = np.where(lang[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Every language weighs the same, however many of its texts were found.
    weight = 1 / np.bincount(lang)[lang][:, None]
    centre, level = (space * weight).sum(0) / weight.sum(), (targets * weight).sum(0) / weight.sum()
    left = (space - centre) * np.sqrt(weight)
    solved = np.linalg.solve(left.T @ left + RIDGE / len(rows) * np.eye(left.shape[1]),
                             left.T @ ((targets - level) * np.sqrt(weight)))
    return LanguageModel(languages, (to_space @ solved).astype(np.float32), (level - centre @ solved).astype(np.float32))


def scaled(found: np.ndarray) -> np.ndarray:
    """Presence vectors of length 1, so that their products are the normalised kernel."""
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = pa.array([*model.languages, UNKNOWN])
    for batch in batches:
        for first, found in presence(batch["text"]):
            texts = batch["text"].slice(first, len(found))
            letters = np.array([any(map(str.isalpha, text or "")) for text in texts.to_pylist()], bool)
            if model.languages:
                fit = scaled(found) @ model.vectors + model.offsets
                best, score = fit.argmax(1), np.clip((fit.max(1) + 1) / 2, 0, 1)
            else:
                best, score, letters = 0, np.zeros(len(found)), np.zeros(len(found), bool)
            best = np.where(letters, best, len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, len(found)), names.take(pa.array(best)),
                 pa.array(np.where(letters, score, 0.0).astype(np.float64))], names=["doc_id", "lang_pred", "score"])


def identify_languages(documents: DataFrame, held_out: str = HELD_OUT) -> DataFrame:
    """Predict the language of every row of ``documents`` (doc_id, text, lang for the fit alone).

    Returns doc_id, held_out, lang_pred and score (0 to 1).  Null texts and texts without a letter
    are ``und`` with a score of 0, as all texts are if no label is given.  Repeated rows are
    predicted alike.
    """
    model = fit_languages(documents, held_out)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(lambda batches: _predict(batches, model), "doc_id long, lang_pred string, score double")
                     .select("doc_id", F.expr(held_out).alias("held_out"), "lang_pred", "score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents."""
    return identify_languages(read_table(spark, folder, "documents"))
