"""Source divergence on small tables made up for these tests, against a plain Python evaluation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from floodready.llm import source_divergence
from floodready.llm.perfect_hash import PerfectHash
from floodready.llm.terms import stretches_of

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def expected(rows, least, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang or "", source or ""))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for other, s in groups if other == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            out |= {(lang, s, part, item.decode(), -value, k + 1) for part, found in
                    (("pair", sorted(pairs)), ("term", sorted(terms)[:top])) for k, (value, item) in enumerate(found)}
    return out


def test_divergence_equals_plain_evaluation(spark, monkeypatch):
    rng = random.Random(11)
    words = [f"w{chr(97 + k)}" for k in range(26)] + ["É", "é", "Zz", "𝔸b", "x1y"]
    rows = [(k, " ".join(rng.choices(words, range(1, 32), k=rng.randrange(60))), rng.choice(["en", "de", None]),
             rng.choice(["a", "a", "a", "b", "é", None]), "t", 1) for k in range(300)]
    rows += [(None, None, "en", "c", "t", 1), (5, "", "xx", "a", None, None), (6, "rare", "xx", "b", None, None), rows[0],
             (7, "wa " * 40_000, "de", "a", None, None), (8, "w" * 100_000, "de", "b", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows, 10, 5)
    assert {tuple(r) for r in source_divergence.source_divergence(df, 10, 5).collect()} == want
    # Many small hash tables, several passes, and counters passed on early change nothing.
    monkeypatch.setattr(source_divergence, "TABLE_TERMS", 7)
    assert {tuple(r) for r in source_divergence.source_divergence(df, 10, 5, pass_terms=9).collect()} == want
    assert source_divergence.source_divergence(df.limit(0)).count() == 0


def test_perfect_hash_tells_strings_with_equal_hashes_apart():
    words = pa.array([f"w{k}" for k in range(5000)])
    hashes = stretches_of(words).hashes()
    hashes[:3] = hashes[0]
    table = PerfectHash.build(words, hashes)
    slots = table.find(words, hashes)
    assert sorted(slots) == list(range(5000)) and table.strings.take(pa.array(slots)) == words
    foreign = pa.array(["other", "w5000"])
    assert list(table.find(foreign, hashes[3:5])) == [-1, -1]


def test_distinct_terms_with_equal_hashes_stay_apart(monkeypatch):
    stretches = stretches_of(pa.array(["a", "b", "a", "bb", "b"]))
    monkeypatch.setattr(type(stretches), "hashes", lambda self: np.zeros(len(self.starts), np.uint64))
    first, _, ids = stretches.distinct()
    assert [list(first), list(ids)] == [[0, 1, 3], [0, 1, 0, 2, 1]]
