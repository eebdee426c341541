"""Ranked search on small tables made up for these tests, against a plain Python evaluation."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from floodready.llm import lexical_search


def terms_of(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs, items, top=10):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    out = []
    for item_id, text in items:
        scores = []
        for (doc_id, count), n in zip(counts, lengths):
            score = 0
            for term in set(terms_of(text)) & set(count):
                df = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * count[term] // (1000 * count[term] + 8 * (10 + 90 * n * n_docs // total)))
            if score > 0:
                scores.append((-score, -math.inf if doc_id is None else doc_id))
        out += [(item_id, k + 1, None if doc_id == -math.inf else doc_id, -score)
                for k, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(7)
    words = [f"w{k}" for k in range(60)] + ["É", "the", "the", "the", "The", "x-y"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randrange(80)))) for k in range(500)]
    docs += [(500, None), (501, ""), (502, "the " * 30_000), (None, "w1 w2 É"), docs[3], docs[3],
             *[(k, docs[4][1]) for k in range(600, 640)]]  # ties
    items = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for k in range(25)]
    return docs, [*items, (25, None), (26, "!"), (27, "absent"), items[0], (None, "w5"), (28, docs[4][1])]


def test_search_equals_plain_evaluation(spark, tables, monkeypatch):
    docs, items = tables
    documents = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items)
    assert sorted((tuple(r) for r in lexical_search.search(documents, queries).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "SHARD_PLACES", 2500)  # many shards and several blocks of queries
    got = lexical_search.search(documents, queries, block_terms=40)
    assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert lexical_search.search(documents.limit(0), queries).count() == 0
    assert lexical_search.search(documents, queries.limit(0)).count() == 0


def test_search_stops_early():
    rows = pa.RecordBatch.from_pydict({  # made-up counts: one document far above all others
        "n_terms": [10] * 5000, "terms": pa.array([[0, 1]] * 5000, pa.list_(pa.int32())),
        "counts": pa.array([[9, 9], *[[1, 1]] * 4999], pa.list_(pa.int64()))})
    shard = lexical_search.Shard(rows, lexical_search.np.array([1000, 1000]), 5000, 50_000)
    docs, _ = shard.best(lexical_search.np.array([0, 1]), 1, 1)
    assert 0 in docs and len(docs) < 50
