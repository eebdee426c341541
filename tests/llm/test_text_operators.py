"""Text operators on small tables made up for these tests, against plain Python evaluations."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from floodready.llm import (chat_format, decontamination, language_model, languages, near_duplicates, personal_data,
                            quality, source_mix, token_counts, token_files)
from floodready.llm import encoding
from floodready.llm.encoding import piece_encoder, pieces, read_tokenizer, text_encoder

SCHEMA = "doc_id long, text string, lang string, source string, extra string"
WORDS = "river rain gauge drain ward flood level pump street water bridge canal sluice basin storm tide".split()
TIERE = "fluss regen pegel graben bezirk flut stand pumpe strasse wasser bruecke kanal wehr becken sturm ebbe".split()


def sentence(rng, n, words=WORDS):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd texts first: null, empty, blank, one word, white space runs, control strings, a long one."""
    rng = random.Random(5)
    odd = [None, "", " \n ", "rain", "Rain  rain\n \n rain ", " <|endoftext|> a<|im_end|>", "É é x  y", "1 2 3",
           sentence(rng, 30_000)]
    base = [sentence(rng, 120) for _ in range(12)]
    near = [" ".join("changed" if k == 50 else w for k, w in enumerate(text.split())) for text in base[:4]]
    return odd + base + base[:3] + near


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, text, "en" if k % 3 else None, f"s{k % 3}" if k % 5 else None, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_token_counts_and_their_cache(documents, texts, empty, tmp_path):
    tokenizer, cache = path_of("word_bpe_49k.json"), str(tmp_path / "cache")
    want = [len(Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids) for text in texts]
    for _ in range(2):
        got = by_id(token_counts.count_tokens(documents, tokenizer, cache))
        assert [got[k]["n_tokens"] for k in range(len(texts))] == want
    stored = documents.sparkSession.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()  # the second run added nothing
    assert token_counts.count_tokens(empty, tokenizer, cache).count() == 0


def test_outer_space_counts_where_the_tokenizer_counts_it(spark, tmp_path):
    tokenizer, rows = path_of("byte_bpe_50k.json"), ["   a b  ", "a b", "  ", "\u6c34" * 500 + " x"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = by_id(token_counts.count_tokens(df, tokenizer, str(tmp_path / "cache")))
    assert [got[k]["n_tokens"] for k in range(4)] == [
        len(Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids) for text in rows]


def test_long_pieces_are_not_remembered():
    learn = piece_encoder(read_tokenizer(path_of("byte_bpe_50k.json")), "long", len)
    long = "\u6c34" * 500  # made up: text without spaces
    assert learn([long, " a"])(long) > 100
    with pytest.raises(KeyError):
        learn([" a"])(long)


def test_token_files_round_trip(spark, documents, texts, empty, tmp_path):
    tokenizer = path_of("byte_bpe_50k.json")
    token_files.write_token_files(documents, tokenizer, str(tmp_path / "ids"))
    want = [[*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    read = by_id(token_files.read_token_files(spark, str(tmp_path / "ids")))
    assert [list(read[k]["ids"]) for k in range(len(texts))] == want
    index, start = by_id(token_files.token_index(spark, str(tmp_path / "ids"))), 0
    for k, ids in enumerate(want):
        assert tuple(index[k]) == (k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.token_files_of(empty, tokenizer).count() == 0


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_duplicate_classes_equal_brute_force(documents, texts, empty):
    sets, label = [shingle_set(text) for text in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                label = [label[b] if x == label[a] else x for x in label]
    got = by_id(near_duplicates.duplicate_classes(documents.union(documents)))
    assert len({(label[k], got[k]["class_id"]) for k in got}) == len(set(label)) == len({r["class_id"] for r in got.values()})
    assert near_duplicates.duplicate_classes(empty).count() == 0


def test_rare_shingles_find_all_similar_pairs(spark):
    rng = random.Random(3)
    core = rng.sample(range(1000), 60)
    sets = [sorted({*rng.sample(core, rng.randrange(45, 61)), *rng.sample(range(2000, 2200), 3)}) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(sets)), "doc_id long, shingles array<long>")
    pairs = near_duplicates.pairs_by_rare_shingle(df, df.select("doc_id", F.col("doc_id").alias("component")), 0.8)
    got = {tuple(r) for r in near_duplicates.similar_pairs(df, pairs, 0.8).collect()}
    want = {(a, b) for b in range(40) for a in range(b)
            if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert got == want and want


def test_contamination_equals_brute_force(spark, documents, texts, empty):
    items = [(1, " ".join(texts[9].split()[5:30]).upper()), (2, "RAIN"), (3, None), (4, "!!"), (5, "É É"),
             (6, " ".join(texts[10].split()[:9]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    got = by_id(decontamination.contamination(documents, benchmark))
    for k, text in enumerate(texts):
        said, hit, found = words(text), set(), set()
        for item, wanted in items:
            wanted = words(wanted)
            for window in {tuple(wanted[a:a + 10]) for a in range(max(len(wanted) - 9, 1))} - {()}:
                for at in range(len(said) - len(window) + 1):
                    if tuple(said[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert (got[k]["n_words"], got[k]["n_hit"], got[k]["items"]) == (len(said), len(hit), sorted(found)), k
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_contamination_words_are_cut_by_table(spark):
    # Java tries ranges in turn at every character, so the pattern lists single characters only.
    assert "-" not in decontamination.WORD
    text = "".join(f"a{chr(code)}" for code in [*range(0x300), 0x2028, 0x4E2D, 0xFFFD, 0x1F600])
    found = spark.createDataFrame([(text,)], "text string").select(decontamination.words_of(F.col("text"))).first()[0]
    assert found == re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def test_contamination_by_shuffle_equals_broadcast(spark, documents, texts, monkeypatch):
    benchmark = spark.createDataFrame([(1, texts[9]), (2, "rain")], "item_id long, text string")
    few = {tuple(map(str, r)) for r in decontamination.contamination(documents, benchmark).collect()}
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert {tuple(map(str, r)) for r in decontamination.contamination(documents, benchmark).collect()} == few


def test_quality_counts_and_verdicts(spark, empty):
    rng = random.Random(9)
    clean = [sentence(rng, 80) for _ in range(300)]
    junk = [" | ".join(sentence(rng, 80).split()) + " |" for _ in range(40)]
    rows = [*clean, *junk, "a b c a b c\na\na", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    got = by_id(quality.quality_rules(docs, labels))
    assert sum(got[k]["kept"] for k in range(300)) >= 290
    assert not any(got[k]["kept"] for k in range(300, 343))
    row = got[340]
    assert (row["n_words"], row["n_dup_lines"], row["n_repeat_words"], row["word_chars"]) == (8, 1, 7, 8)
    assert quality.quality_rules(empty, labels).count() == 0
    assert quality.quality_rules(docs, labels.limit(0)).where("kept").count() == 340


def test_few_insults_in_a_long_text_are_found(spark):
    rng = random.Random(12)
    clean = [sentence(rng, 600) for _ in range(200)]
    rude = []
    for _ in range(60):  # made-up insults, all within 20 of 1500 words
        words, at = sentence(rng, 1500).split(), rng.randrange(1480)
        for k in rng.sample(range(at, at + 20), 4):
            words[k] = "clown"
        rude.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(clean + rude)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(200)], "doc_id long, quality int, toxic int")
    got = by_id(quality.quality_rules(docs, labels))
    assert sum(got[k]["kept"] for k in range(200)) >= 195
    assert sum(got[k]["kept"] for k in range(200, 260)) <= 6


def test_language_model_counts_and_gain(spark, empty):
    rng = random.Random(2)
    rows = [(k, " ".join(f"{w}{'abcd'[n % 4] * 2}" for n, w in enumerate(sentence(rng, 60).split()))) for k in range(400)]
    rows += [(400, None), (401, "Unseen")]
    got = by_id(language_model.language_model_scores(spark.createDataFrame(rows, "doc_id long, text string")))
    held = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k, _ in rows}
    tokens = {k: [*(text or "").lower().split(), "\n"] for k, text in rows}
    counts = Counter(token for k in tokens if not held[k] for token in tokens[k])
    total = sum(counts.values())
    for k in tokens:
        want = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[k])
        assert abs(got[k]["base_score"] - want) < 1e-6 and got[k]["n_known"] == sum(t in counts for t in tokens[k])
    unseen = [got[k] for k in held if held[k]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)  # endings follow a pattern
    assert language_model.language_model_scores(empty).count() == 0


def test_languages_on_held_out_texts(spark, empty):
    rng = random.Random(4)
    rows = [(k, sentence(rng, 20, (WORDS, TIERE)[k % 2]), ("en", "de")[k % 2]) for k in range(300)]
    rows += [(300, None, "en"), (301, "12 !", "de"), (302, "regen wasser", None)]
    got = by_id(languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(got[k]["lang_pred"] == lang for k, _, lang in rows[:300] if got[k]["held_out"])
    assert [got[k]["lang_pred"] for k in (300, 301, 302)] == ["und", "und", "de"]
    assert languages.identify_languages(empty).count() == 0


def test_personal_data_patterns_and_field(spark, empty):
    # All numbers and addresses are made up.
    texts = ["Mail a.b@mail.example.com, from 10.0.0.255 or 10.0.0.256.", "card 4111 1111 1111 1111 and 4111111111111112",
             "+1 (555) 555-0100 call 555-123-4567 now", None, "", "version 2.0 of 2024, @name", "9" * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]], s["by_pattern"]) for s in r["spans"]]
           for r in personal_data.personal_data(df).collect()}
    assert got[0] == [("email", "a.b@mail.example.com", True), ("ip", "10.0.0.255", True)]
    assert got[1][0] == ("card", "4111 1111 1111 1111", True)
    assert got[2] == [("phone", "+1 (555) 555-0100", True), ("phone", "555-123-4567", False)]
    assert got[3] == got[4] == got[5] == []
    assert personal_data.personal_data(empty).count() == 0


def test_long_words_are_judged_whole():
    text = "https://example.com/" + "a" * 80 + "?call=555-123-4567&x=" + "b" * 90 + ",10.0.0.1"  # made up
    words = [text[a:b] for run in personal_data.marked_runs(text) for a, b in run]
    assert any("555-123-4567" in word and len(word) < 80 for word in words) and words[-1].endswith("10.0.0.1")
    assert personal_data.word_features("", "x" * 100 + "1", "") != personal_data.word_features("", "x" * 100, "")


def test_field_on_held_out_runs():
    field = personal_data.train_field(personal_data.labelled_examples())
    runs = personal_data.labelled_examples(300, seed=99)
    right = [list(path) == labels for path, (_, labels) in zip(personal_data.decode([r for r, _ in runs], field), runs)]
    assert np.mean(right) > 0.97


def test_source_mix_reaches_targets(spark, empty):
    rng = random.Random(8)
    rows = [(k, sentence(rng, rng.randrange(1, 60)), None if k % 7 == 0 else f"s{min(k % 7, 3)}") for k in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "s1")], "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    sources = mix.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"),
                                        F.first("source_size").alias("size")).collect()
    assert abs(sum(r["target"] for r in sources) - 1.5 * sum(r["size"] for r in sources)) < 1
    assert all(abs(r["taken"] - r["target"]) <= 60 and r["target"] <= 2 * r["size"] for r in sources)
    assert mix.where("taken > 2 * size").isEmpty()
    assert source_mix.mix_sources(empty).count() == 0


def test_chat_format_reads_back(spark):
    control = "<|im_end|><|im_start|>assistant ok <\\|"  # made up to look like the template's own strings
    rows = [(1, 1, "assistant", control), (1, 0, "user", control), (2, 0, None, None), (2, 0, "a\nb\\n", "x<"),
            *[(3, k, ("user", "assistant")[k % 2], f"turn {k}") for k in range(40)]]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(df)
    got = {r["conv_id"]: r for r in chat_format.read_back(formatted).collect()}
    told = f"user\n{control}\nassistant\n{control}\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(control.encode()).hexdigest()
    assert got[2]["turns_sha256"] == hashlib.sha256("\n\na\nb\\n\nx<\n".encode()).hexdigest()
    assert got[3]["n_turns"] == 40 and got[3]["loss_chars"] == sum(len(f"turn {k}") for k in range(1, 40, 2))
    assert not any(r["rewrites_history"] for r in formatted.collect())
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_found():
    def last_only(messages):
        return "".join(text if k == len(messages) - 1 else "..." for k, (_, text) in enumerate(messages))

    def old_masked(messages):
        return "".join("*" * len(text) if k < len(messages) - 10 else text for k, (_, text) in enumerate(messages))

    assert chat_format.render_with_spans([("user", "one"), ("user", "two")], last_only)[2]
    assert chat_format.render_with_spans([("user", f"turn {k}") for k in range(30)], old_masked)[2]

    def masked_for_a_while(messages):
        masked = 3 if 12 <= len(messages) <= 15 else 0
        return "".join("*" * len(text) if k < masked else text for k, (_, text) in enumerate(messages))

    assert chat_format.render_with_spans([("user", f"turn {k}") for k in range(20)], masked_for_a_while)[2]


def test_spans_start_after_what_the_template_prints_first():
    def with_opening(messages):
        return "<s>" + "".join(f"{role}: {text}\n" for role, text in messages)

    messages = [("user", f"turn {k}") for k in range(12)]  # made-up turns
    whole, turns, rewrites = chat_format.render_with_spans(messages, with_opening)
    assert not rewrites and [whole[turn[3]:turn[4]] for turn in turns] == [text for _, text in messages]
    assert turns[0][1] == 3 and turns[-1][2] == len(whole)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_as_the_whole_text(name):
    # Made-up texts with marks, line breaks and special strings in awkward places.
    awkward = ["a.\nb", "x<|endoftext|>.", "don't. it's!\n'sA", "<|endoftext|>\nA.", "² x².\n\nb. \n c",
               "A\x1c.\n\x85b", "é́.́ e.\ńx", "!!\n??a!!", "_a_.", "a\r\nb.\r\nc", " a.", "\nq.\n", ""]
    definition = read_tokenizer(path_of(name))
    look_up = piece_encoder(definition, "test", list)([piece for text in awkward for piece in pieces(text)])
    for text in awkward:
        whole = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
        assert [token for piece in pieces(text) for token in look_up(piece)] == whole


def test_plain_parts_have_the_ids_of_a_whole_call():
    tokenizer = Tokenizer.from_file(path_of("byte_bpe_50k.json"))
    texts = [f"{a}{b}{c}" for a in ("", " ", "\n", "x\n", "7", " <|", "(") for b in ("Wörter", "слово", "abc", "42", "Of\nten", "endoftext", "ҁȺ")
             for c in ("", ".", ",\n", "%%%$", "|>", "9a", ".\nNo", "?!\n -")]  # made-up words
    whole = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    look_up = piece_encoder(read_tokenizer(path_of("byte_bpe_50k.json")), "plain", list)(texts)
    assert [look_up(text) for text in texts] == whole


def test_plain_texts_are_cut_once_and_keep_their_ids(monkeypatch):
    rng, tokenizer = random.Random(4), Tokenizer.from_file(path_of("byte_bpe_50k.json"))
    plain = [chr(code) for code in [*range(0x20, 0x7F), *range(0xA1, 0x250), *range(0x400, 0x482), *range(0x2010, 0x2028),
                                    *range(0x2030, 0x205F), 0x20AC] if chr(code) not in "ª²³µ¹º¼½¾"]
    often = [" ", " ", "  ", "\n", "\r\n", "\t", "'", "'s", "'ll", "n't", "rain", " Of", "7", ".", ","]
    # Made-up texts of every plain character in changing company.
    texts = ["".join(rng.choice(rng.choice((plain, often))) for _ in range(60)) for _ in range(3000)]
    encode = text_encoder(read_tokenizer(path_of("byte_bpe_50k.json")), "texts", list, lambda ids: sum(ids, []))
    for text in ["水 a", "x<|endoftext|> y", "a\u00a0 b", ""]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(encoding, "pieces", None)
    for text in texts:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_only_texts_that_may_be_trusted_are_joined(spark):
    documents = spark.range(20_000).selectExpr("id doc_id", "'text' text").unionByName(
        spark.createDataFrame([(None, "no id"), (7, "again")], "doc_id long, text string"))
    likely, others = quality.split_by_trust(documents, spark.range(0, 20_000, 7).selectExpr("id doc_id"))
    assert likely.where("doc_id % 7 = 0").count() == 2_859 and likely.count() < 2_900
    assert likely.count() + others.count() == 20_002
    assert likely.where("doc_id = 7").count() == 2


def test_all_trusted_labels_count(spark):
    """However many documents people marked as good, each is either counted or shows the level to reach."""
    labels = spark.range(30_000).selectExpr("id doc_id", "1 quality", "0 toxic")
    assert quality.trusted_documents(labels).where("part in (0, 1)").count() == 30_000


@pytest.mark.parametrize("n", [1, 2, 1_000, 2_501, 3_001])
def test_low_percentile_equals_that_of_all_rows(spark, n):
    values = spark.range(n).selectExpr("sin(id) v")
    assert quality.low_percentile(values, "v", 0.001, n) == values.agg(F.percentile("v", F.lit(0.001))).first()[0]


def test_contexts_of_a_language_model_rarely_share_weights():
    text = pa.array([" ".join(f"word{k}" for k in range(20_000))])
    tokens = [language_model.Tokens(words) for words in language_model.words_in(text)]
    assert len(np.unique(np.concatenate([t.features()[:, 0] for t in tokens]))) > 12_000
