"""How the sources of each language differ in their words, to find the odd one before mixing them.

The first pass counts in how many documents of its language each term occurs and keeps the frequent
ones.  These are put into minimal perfect hash tables, which tasks of the second pass receive; there
every occurrence adds one to the slot of its term in a plain array per (language, source).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodready.llm.perfect_hash import PerfectHash
from floodready.llm.storage import read_table, stored
from floodready.llm.terms import LETTERS, terms_in

MIN_DOCUMENTS = 30
TOP_TERMS = 50
TABLE_TERMS = 50_000       # terms of one hash table
PASS_TERMS = 2_000_000     # terms sent to the tasks at once, about 60 MB; more take further passes
SLOTS_HELD = 1 << 24       # counters a task keeps before it passes them on

TERM_COUNTS = "lang string, term string, hash long, n long"
TABLES = "lang string, part int, parts int, terms array<string>, levels array<binary>"
GROUP_COUNTS = "lang string, source string, part int, slots array<int>, counts array<long>"


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      pass_terms: int = PASS_TERMS) -> DataFrame:
    """Compare the term shares of the sources of each language in ``documents`` (text, lang, source).

    Rows of part ``pair`` give the distance of a source to each other source of its language: the sum
    of the differences in share over all kept terms, in billionths.  Rows of part ``term`` give the
    ``top_terms`` terms that a source uses more than its language does.  ``rank`` counts from 1.

    Null text, lang and source are empty strings, which are a language and a source like others.
    Every row counts, repeated ones too.  A source without kept terms still has its pairs; a language
    with one source has none.  An empty table gives no rows.
    """
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    tables = stored(hash_tables(frequent_terms(docs, min_documents)), "term-tables")
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, part int, slot int, n long")
    for tables_of_pass in passes(tables, pass_terms):
        index = docs.sparkSession.sparkContext.broadcast(load_tables(tables_of_pass.collect()))
        counted = docs.mapInArrow(lambda batches, index=index: _recount(batches, index), GROUP_COUNTS)
        counts = counts.union(stored(
            counted.select("lang", "source", "part", F.inline(F.arrays_zip("slots", F.col("counts").alias("n"))))
                   .groupBy("lang", "source", "part", F.col("slots").alias("slot")).agg(F.sum("n").alias("n")), "term-counts"))
    terms = tables.select("lang", "part", F.posexplode("terms").alias("slot", "term"))
    return divergence(docs.select("lang", "source").distinct(), terms, counts, top_terms)


def frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Terms in at least ``min_documents`` documents of their language: lang, term, hash."""
    return (docs.select("text", "lang").mapInArrow(_documents_with_term, TERM_COUNTS)
                .groupBy("lang", "term", "hash").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= min_documents).drop("n"))


def _documents_with_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        lang_of = langs.indices.to_numpy()
        for row, _, text, terms in terms_in(batch["text"], LETTERS):
            first, hashes, ids = terms.distinct()
            n = max(len(first), 1)
            doc, term = np.divmod(np.unique(text * n + ids), n)  # once per document
            pairs, counts = np.unique(lang_of[row + doc] * n + term, return_counts=True)
            strings = terms.take(first).strings().cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pairs // n)), strings.take(pa.array(pairs % n)),
                 pa.array(hashes.view(np.int64)[pairs % n]), pa.array(counts)],
                names=["lang", "term", "hash", "n"])


def hash_tables(terms: DataFrame) -> DataFrame:
    """Perfect hash tables of the terms of each language, each of about ``TABLE_TERMS``."""
    terms = stored(terms, "frequent-terms")
    parts = terms.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / TABLE_TERMS).cast("int").alias("parts"))
    return (terms.join(parts, "lang").withColumn("part", F.pmod("hash", "parts").cast("int"))
                 .repartition("lang", "part")  # else all tables of a language come to one task
                 .groupBy("lang", "part").applyInArrow(_hash_table, TABLES))


def _hash_table(terms: pa.Table) -> pa.Table:
    terms = terms.combine_chunks()
    column = {name: terms[name].combine_chunks() for name in terms.column_names}
    table = PerfectHash.build(column["term"], column["hash"].to_numpy().view(np.uint64))
    row = {"lang": column["lang"][0].as_py(), "part": column["part"][0].as_py(), "parts": column["parts"][0].as_py(),
           "terms": table.strings.to_pylist(), "levels": [np.packbits(level).tobytes() for level in table.levels]}
    return pa.Table.from_pylist([row], pa.schema([
        ("lang", pa.string()), ("part", pa.int32()), ("parts", pa.int32()), ("terms", pa.list_(pa.string())),
        ("levels", pa.list_(pa.binary()))]))


def passes(tables: DataFrame, pass_terms: int) -> Iterator[DataFrame]:
    """Split the tables so that those of one pass hold at most ``pass_terms`` terms, or are one table."""
    taken, held = [], 0
    for row in tables.select("lang", "part", F.size("terms").alias("n")).orderBy("lang", "part").toLocalIterator():
        if taken and held + row["n"] > pass_terms:
            yield tables.join(F.broadcast(tables.sparkSession.createDataFrame(taken, "lang string, part int")),
                              ["lang", "part"], "left_semi")
            taken, held = [], 0
        taken.append((row["lang"], row["part"]))
        held += row["n"]
    if taken:
        yield tables.join(F.broadcast(tables.sparkSession.createDataFrame(taken, "lang string, part int")),
                          ["lang", "part"], "left_semi")


class LanguageTerms:
    """The tables of one language that a pass holds, with one range of slots for all."""

    def __init__(self, parts: int, tables: dict[int, PerfectHash]):
        self.parts, self.tables = parts, tables
        self.starts = dict(zip(tables, np.cumsum([0, *(len(t.strings) for t in tables.values())])))
        self.size = sum(len(table.strings) for table in tables.values())

    def find(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        slots = np.full(len(terms), -1)
        part = hashes.view(np.int64) % self.parts
        for k, table in self.tables.items():
            mine = np.flatnonzero(part == k)
            found = table.find(terms.take(pa.array(mine)), hashes[mine])
            slots[mine] = np.where(found >= 0, found + self.starts[k], -1)
        return slots


def load_tables(rows: list) -> dict[str, tuple]:
    """What a broadcast carries: language -> (parts, part -> (terms, bit tables))."""
    loaded = defaultdict(dict)
    for row in rows:
        loaded[row["lang"], row["parts"]][row["part"]] = (pa.array(row["terms"], pa.string()), row["levels"])
    return {lang: (parts, tables) for (lang, parts), tables in loaded.items()}


def unpacked(loaded: dict[str, tuple]) -> dict[str, LanguageTerms]:
    def table(terms: pa.Array, levels: list[bytes]) -> PerfectHash:
        bits, left = [], len(terms)
        for level in levels:  # a bit table has two places for each term that was left
            bits.append(np.unpackbits(np.frombuffer(level, np.uint8), count=2 * left).astype(bool))
            left -= int(bits[-1].sum())
        return PerfectHash(terms, bits)

    return {lang: LanguageTerms(parts, {k: table(*packed) for k, packed in tables.items()})
            for lang, (parts, tables) in loaded.items()}


def _recount(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of kept terms per (lang, source) in dense arrays of slots."""
    languages = unpacked(index.value)
    held: dict[tuple[str, str], np.ndarray] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), slots in held.items():
            for part, start in languages[lang].starts.items():
                counts = slots[start:start + len(languages[lang].tables[part].strings)]
                used = np.flatnonzero(counts)
                bounds = pa.array([0, len(used)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([source]), pa.array([part], pa.int32()),
                     pa.ListArray.from_arrays(bounds, pa.array(used, pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(counts[used]))],
                    names=["lang", "source", "part", "slots", "counts"])
        held.clear()

    for batch in batches:
        langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        n_sources = max(len(sources.dictionary), 1)
        group_of = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()
        for row, _, text, terms in terms_in(batch["text"], LETTERS):
            first, hashes, ids = terms.distinct()
            n = max(len(first), 1)
            pairs, counts = np.unique(group_of[row + text] * n + ids, return_counts=True)
            groups, terms_of_group = np.unique(pairs // n, return_index=True)
            strings, slots_of = terms.take(first).strings().cast(pa.string()), {}
            for group, start, stop in zip(groups, terms_of_group, [*terms_of_group[1:], len(pairs)]):
                lang = langs.dictionary[int(group // n_sources)].as_py()
                if lang not in languages:
                    continue
                if lang not in slots_of:
                    slots_of[lang] = languages[lang].find(strings, hashes)
                key = (lang, sources.dictionary[int(group % n_sources)].as_py())
                if key not in held:
                    held[key] = np.zeros(languages[lang].size, np.int64)
                slots = slots_of[lang][pairs[start:stop] % n]
                held[key][slots[slots >= 0]] += counts[start:stop][slots >= 0]
            if sum(map(len, held.values())) > SLOTS_HELD:
                yield from passed_on()
    yield from passed_on()


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, at least 1; decimals keep large counts exact."""
    wide = "decimal(19,0)"
    return F.lit(1) + F.call_function("div", (count + 5).cast(wide) * F.lit(1_000_000_000).cast("decimal(10,0)"),
                                      (total + 5 * terms).cast(wide))


def divergence(groups: DataFrame, terms: DataFrame, counts: DataFrame, top_terms: int) -> DataFrame:
    """Ranked differences between ``groups`` (lang, source).

    ``terms`` (lang, part, slot, term) are the kept terms; ``counts`` (lang, source, part, slot, n) how
    often each group has them.
    """
    kept = counts.groupBy("lang", "part", "slot").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    kept = stored(kept.join(terms, ["lang", "part", "slot"]), "counts-by-term")
    sizes = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    # One row per language with its sources; the result has a row for each pair of them.
    langs = (sizes.groupBy("lang").agg(
                 F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))).alias("sources"),
                 F.coalesce(F.sum("total"), F.lit(0)).alias("lang_total"))
             .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
             .withColumn("terms", F.coalesce("terms", F.lit(0))))
    langs = stored(langs, "languages")

    count = lambda s: F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0))
    shares = kept.join(langs, "lang").select(
        "lang", "term", share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        F.transform("sources", lambda s: F.struct(
            s["source"].alias("source"), count(s).alias("n"), share(count(s), s["total"], F.col("terms")).alias("share")))
         .alias("sources"))
    shares = stored(shares, "term-shares")

    more = (shares.select("lang", "term", "lang_share", F.inline("sources")).where("n > 0 and share > lang_share")
                  .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          (F.col("share") - F.col("lang_share")).alias("value")))

    apart = (shares.select("lang", F.explode("sources").alias("a"), "sources")
                   .select("lang", "a", F.explode("sources").alias("b")).where("a.source < b.source")
                   .groupBy("lang", F.col("a.source").alias("a"), F.col("b.source").alias("b"))
                   .agg(F.sum(F.abs(F.col("a.share") - F.col("b.share"))).alias("value")))
    pairs = (langs.select("lang", F.explode("sources.source").alias("source"), F.col("sources.source").alias("others"))
                  .select("lang", "source", F.explode("others").alias("item")).where("source != item")
                  .withColumn("a", F.least("source", "item")).withColumn("b", F.greatest("source", "item"))
                  .join(apart, ["lang", "a", "b"], "left")
                  .select("lang", "source", F.lit("pair").alias("part"), "item",
                          F.coalesce("value", F.lit(0)).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all sources of all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
