"""Personal data in texts: exact patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IPv4 addresses, card numbers (Luhn) and international phone
numbers.  The linear-chain field adds numbers and addresses written in other ways, judging each
word by its shape and by the words around it.

Only a word with a digit or an @ can be part of personal data here; all others have the fixed label
"outside".  A fixed label cuts the chain, so each run of such words is decoded by itself with the
same result as the whole text would give, and runs of many texts are decoded together.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = 0                                     # then begin and inside of each kind
LABELS = 1 + 2 * len(KINDS)
ROWS = 1 << 12                                  # of hashed word features
ROUNDS, RATE, SHRINK = 200, 0.5, 1e-3           # of training

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
EDGE = ".,;:!?\"'<>[]{}*#$%&|="
LONG_WORD, CUTS = 64, set(",;/?&=|\"'<>()[]{}")   # words that go on for longer end at the nearest of these


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the exact patterns, leftmost and apart within each kind."""
    found = []
    taken = 0
    for domain in DOMAIN.finditer(text) if "@" in text else ():
        # Going back from the @ reads each character once, where a search forward may read it often.
        start = domain.start()
        while start > taken and LOCAL.match(text, start - 1):
            start -= 1
        if start < domain.start():
            found.append((start, domain.end(), 0))
            taken = domain.end()
    found += [(m.start(), m.end(), 1) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda span: (span[0], span[2]))


def word_start(text: str, at: int, least: int) -> int:
    """Where the word around ``at`` begins: after a space, or after the nearest cut if that is far."""
    start, cut = at, None
    while start > least and not text[start - 1].isspace():
        if cut is None and text[start - 1] in CUTS:
            cut = start
        if cut is not None and at - start >= LONG_WORD:
            return cut
        start -= 1
    return start


def word_end(text: str, at: int) -> int:
    end, cut = at, None
    while end < len(text) and not text[end].isspace():
        if cut is None and text[end] in CUTS:
            cut = end
        if cut is not None and end - at >= LONG_WORD:
            return cut
        end += 1
    return end


def marked_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that have a digit or an @, as the words' bounds."""
    run: list[tuple[int, int]] = []
    end = 0
    for mark in MARK.finditer(text):
        if mark.start() < end:
            continue
        start = word_start(text, mark.start(), end)
        if run and text[end:start].strip():
            yield run
            run = []
        end = word_end(text, mark.end())
        run.append((start, end))
    if run:
        yield run


@lru_cache(1 << 16)
def row_of(feature: str) -> int:
    value = 2166136261
    for byte in feature.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value >> 8) % ROWS


def shape(word: str) -> str:
    """The word's form: runs of digits with their length, letters as a, other characters as they are."""
    word = re.sub(r"[^\W\d_]+", "a", word.strip(EDGE))
    return re.sub(r"[0-9]+", lambda digits: f"9{min(len(digits[0]), 5)}", word)


def word_features(before: str, word: str, after: str) -> list[int]:
    form = shape(word)
    digits = sum(c.isdigit() for c in word)
    return [row_of(f) for f in (
        "bias", "shape " + form, f"digits {min(digits, 20)}", "letters " + str(any(map(str.isalpha, word))),
        "marks " + "".join(sorted(set(re.sub(r"[\w\s]", "", form)))),
        "before " + (shape(before) if MARK.search(before) else before.lower().strip(EDGE)),
        "after " + (shape(after) if MARK.search(after) else "word"))]


def neighbours(text: str, run: list[tuple[int, int]]) -> list[str]:
    """The run's words with the word before it and a sign of what follows."""
    before = text[max(0, run[0][0] - 32):run[0][0]].split()
    return [before[-1] if before else "", *(text[a:b] for a, b in run), ""]


def labelled_examples(n: int = 600, seed: int = 11) -> list[tuple[list[str], list[int]]]:
    """A small labelled table of runs with their context; all values are invented.

    Each row is a phrase: the word before, marked words with their labels, then plain text.
    """
    rng = random.Random(seed)

    def digits(pattern: str) -> str:
        return "".join(str(rng.randrange(10)) if c == "9" else rng.choice("0123456789abcdef") if c == "h" else c
                       for c in pattern)

    phone, card, email, ip = (1 + 2 * KINDS.index(kind) for kind in ("phone", "card", "email", "ip"))
    personal = [
        (("call", "phone", "tel", "at", "mobile"), ("555-999-9999",), phone),
        (("call", "phone", "tel", "at", "or"), ("(999)", "555-9999"), phone),
        (("call", "phone", "tel", "mobile"), ("999-555-9999",), phone),
        (("tel", "fax", "phone"), ("099", "555", "9999"), phone),
        (("card", "visa", "number"), ("9999", "9999", "9999", "9999"), card),
        (("card", "visa", "number"), ("9999/9999/9999/9999",), card),
        (("mail", "at", "to", "contact"), ("user99@localhost",), email),
        (("mail", "at", "to", "contact"), ("name@example",), email),
        (("ip", "host", "from", "address"), ("10[.]99[.]9[.]99",), ip),
    ]
    other = ["9", "99", "9.9", "v9.9", "9.9.9", "1999", "2099", "99%", "$99.99", "99:99", "2099-99-99", "99/99/2099",
             "9,999", "99999", "999999999", "9999999999999", "9999999999999999", "9th", "a9", "x99y9",
             "h" * 32, "h" * 40, "h" * 22, "h" * 18, "@name", "9@9", "999-9", "9-9", "9999", "9a9", "99kg"]
    rows = []
    for k in range(n):
        if k % 3:
            words = [digits(rng.choice(other)) for _ in range(rng.choice((1, 1, 1, 2, 3)))]
            rows.append(([rng.choice(("version", "the", "of", "=", "in", "", "is", "number", "token")), *words, ""],
                         [OUTSIDE] * len(words)))
        else:
            before, words, label = rng.choice(personal)
            rows.append(([rng.choice(before), *map(digits, words), ""], [label, *[label + 1] * (len(words) - 1)]))
    return rows


def batch_features(runs: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows (runs x longest run x features) and run lengths."""
    lengths = np.array([len(run) - 2 for run in runs])
    features = np.zeros((len(runs), lengths.max(), 7), np.int64)
    for k, run in enumerate(runs):
        features[k, :len(run) - 2] = [word_features(*run[i:i + 3]) for i in range(len(run) - 2)]
    return features, lengths


def allowed_steps() -> np.ndarray:
    """0 where a label may follow another, minus infinity elsewhere: inside only follows its kind."""
    steps = np.zeros((LABELS, LABELS))
    for inside in range(2, LABELS, 2):
        steps[:, inside] = -np.inf
        steps[[inside - 1, inside], inside] = 0
    return steps


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(x.max(axis, keepdims=True), -1e30)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def train_field(examples: list[tuple[list[str], list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Word and step weights that maximise the likelihood of the labelled runs."""
    features, lengths = batch_features([words for words, _ in examples])
    n, longest, _ = features.shape
    inside = np.arange(longest) < lengths[:, None]
    labels = np.zeros((n, longest), int)
    for k, (_, known) in enumerate(examples):
        labels[k, :len(known)] = known
    allowed = allowed_steps()
    words, steps = np.zeros((ROWS, LABELS)), np.zeros((LABELS, LABELS))
    seen_words, seen_steps = np.full_like(words, 1e-8), np.full_like(steps, 1e-8)
    true_words = np.eye(LABELS)[labels] * inside[..., None]
    pairs = inside[:, 1:]
    true_steps = np.zeros((LABELS, LABELS))
    np.add.at(true_steps, (labels[:, :-1][pairs], labels[:, 1:][pairs]), 1)
    true_steps += np.bincount(labels[:, 0], minlength=LABELS) * np.eye(LABELS)[OUTSIDE][:, None]
    for _ in range(ROUNDS):
        step = steps + allowed
        scores = words[features].sum(2) * inside[..., None]
        forward = np.zeros((n, longest, LABELS))
        forward[:, 0] = scores[:, 0] + step[OUTSIDE]
        for t in range(1, longest):
            following = log_sum(forward[:, t - 1, :, None] + step, 1) + scores[:, t]
            forward[:, t] = np.where(inside[:, t, None], following, forward[:, t - 1])
        total = log_sum(forward[:, -1], 1)
        backward = np.zeros((n, longest, LABELS))
        expected_steps = np.zeros((LABELS, LABELS))
        for t in range(longest - 2, -1, -1):
            joint = step + (scores[:, t + 1] + backward[:, t + 1])[:, None, :]
            backward[:, t] = np.where(inside[:, t + 1, None], log_sum(joint, 2), 0)
            use = inside[:, t + 1]
            expected_steps += np.exp(forward[use, t, :, None] + joint[use] - total[use, None, None]).sum(0)
        expected = np.exp(forward + backward - total[:, None, None]) * inside[..., None]
        expected_steps[OUTSIDE] += expected[:, 0].sum(0)
        change_words = np.zeros_like(words)
        np.add.at(change_words, features, (true_words - expected)[:, :, None, :])
        change_words = change_words / n - SHRINK * words
        change_steps = (true_steps - expected_steps) / n - SHRINK * steps
        seen_words += change_words ** 2
        seen_steps += change_steps ** 2
        words += RATE * change_words / np.sqrt(seen_words)
        steps += RATE * change_steps / np.sqrt(seen_steps)
    return words, steps + allowed


def decode(runs: list[list[str]], field: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The most likely labels of each run (Viterbi), with runs of like length decoded together."""
    words, steps = field
    labels: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
    order = sorted(range(len(runs)), key=lambda k: len(runs[k]))
    at = 0
    while at < len(order):
        longest = max(len(runs[order[at]]) - 2, 1)
        end = at
        while end < len(order) and end - at < 4096 and len(runs[order[end]]) - 2 <= 2 * longest:
            end += 1
        part = order[at:end]
        features, lengths = batch_features([runs[k] for k in part])
        scores = words[features].sum(2)
        best = scores[:, 0] + steps[OUTSIDE]
        came = np.zeros(scores.shape, np.int8)
        came[:] = np.arange(LABELS)
        for t in range(1, scores.shape[1]):
            options = best[:, :, None] + steps
            going = (t < lengths)[:, None]
            came[:, t] = np.where(going, options.argmax(1), np.arange(LABELS))
            best = np.where(going, options.max(1) + scores[:, t], best)
        path = np.zeros(scores.shape[:2], int)
        path[:, -1] = best.argmax(1)
        for t in range(scores.shape[1] - 1, 0, -1):
            path[:, t - 1] = came[np.arange(len(part)), t, path[:, t]]
        for k, row, length in zip(part, path, lengths):
            labels[k] = row[:length]
        at = end
    return labels


def added_spans(text: str, run: list[tuple[int, int]], labels: np.ndarray) -> list[tuple[int, int, int]]:
    spans: list[tuple[int, int, int]] = []
    for (start, end), label in zip(run, labels):
        if label == OUTSIDE:
            continue
        word = text[start:end]
        start, end = start + len(word) - len(word.lstrip(EDGE)), end - len(word) + len(word.rstrip(EDGE))
        if label % 2 == 0 and spans:
            spans[-1] = (spans[-1][0], end, spans[-1][2])
        elif start < end:
            spans.append((start, end, (label - 1) // 2))
    return spans


def _find(batches: Iterator[pa.RecordBatch], field: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    kinds = pa.array(KINDS)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            texts = [text or "" for text in rows["text"].to_pylist()]
            exact = [pattern_spans(text) for text in texts]
            runs = [(k, run) for k, text in enumerate(texts) for run in marked_runs(text)]
            labels = decode([neighbours(texts[k], run) for k, run in runs], field)
            found = [[(*span, True) for span in spans] for spans in exact]
            for (k, run), path in zip(runs, labels):
                if path.any():
                    found[k] += [(*span, False) for span in added_spans(texts[k], run, path)
                                 if all(span[1] <= a or b <= span[0] for a, b, _ in exact[k])]
            spans = [span for text in found for span in sorted(text, key=lambda span: (span[0], span[2]))]
            start, end, kind, by_pattern = (np.array(part) for part in zip(*spans)) if spans else (np.zeros(0, int),) * 4
            structs = pa.StructArray.from_arrays(
                [kinds.take(pa.array(kind, pa.int64())), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                 pa.array(by_pattern.astype(bool))], names=["kind", "start", "end", "by_pattern"])
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(text) for text in found])]), pa.int32())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(offsets, structs)],
                                             names=["doc_id", "spans"])


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every row of ``documents`` (doc_id, text): doc_id, spans.

    Spans are (kind, start, end, by_pattern) in code points, end exclusive, ordered by start and
    kind.  What the field adds never overlaps a pattern's span.  Null and empty texts have none.
    """
    field = train_field(labelled_examples())
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(lambda batches: _find(batches, field),
                                 "doc_id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents: pattern finds per kind and their digest, and all spans."""
    exact = F.filter("spans", lambda span: span.by_pattern)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def found(kind):
        return F.size(F.filter(exact, lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *map(found, KINDS),
        F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
