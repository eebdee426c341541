"""Finding benchmark passages in a corpus by an exact, prefix-filtered set join.

An item is cut into windows of ``window`` consecutive words (a shorter item is one window).  A
document contains a window only if it contains all of its words, so it is enough to look for one of
them: the rarest in the corpus.  Where that word occurs, its place in the window gives the only
start the window can have there; the start must leave room for the window, and the words there must
equal it.  Nothing is hashed or estimated, and common words never lead to a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.llm.storage import read_table, stored

WINDOW = 10
# Runs of digits, ASCII letters and all characters beyond ASCII.  The other characters are listed one by one:
# Java finds them in a table then, while it tries ranges in turn at every character of the corpus.
WORD = "[^" + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()) + "]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Windows are sent to all tasks up to this many; a larger set is joined by shuffling.
BROADCAST_WINDOWS = 200_000


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def same_case(text: Column) -> Column:
    """Lower-case A-Z only; letters beyond ASCII keep their case."""
    return F.translate(text, UPPER, LOWER)


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows with the items that hold them: words, items."""
    items = benchmark.select("item_id", words_of(same_case(F.col("text"))).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
                 .select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("window"))
                 .groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def rarest_words(documents: DataFrame, windows: DataFrame, few: bool) -> DataFrame:
    """Per window, the word that the fewest words of the corpus equal, and its first place: key, at.

    Words are looked up in lower case throughout, which brings together all that may be equal.
    """
    vocabulary = windows.select(F.explode("window").alias("word")).select(F.lower("word").alias("word")).distinct()
    used = (documents.select(F.explode_outer(words_of(F.lower("text"))).alias("word"))
                     .join(F.broadcast(vocabulary) if few else vocabulary, "word")
                     .groupBy("word").count())
    placed = (windows.select("window", "items", F.posexplode("window").alias("at", "word"))
                     .withColumn("word", F.lower("word")))
    return (placed.join(used, "word", "left")
                  .groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "at", "word"))
                                          .alias("rarest"), F.first("items").alias("items"))
                  .select("window", "items", F.col("rarest.word").alias("key"), F.col("rarest.at").alias("at")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every occurrence of an item's window in a document: doc_key, start (from 1), length, items."""
    windows = stored(item_windows(benchmark, window), "benchmark-windows")
    few = windows.count() <= BROADCAST_WINDOWS
    rarest = stored(rarest_words(documents, windows, few).select(
        F.concat_ws(" ", "window").alias("window"), F.size("window").alias("length"), "items", "key", "at"),
        "benchmark-keys")
    # An outer explode, as an inner one would look for words twice; the join drops its null words.
    words = documents.select("doc_key", words_of(F.col("text")).alias("words"))
    places = words.select("doc_key", "words", F.posexplode_outer("words").alias("place", "word"))
    begin = F.col("place") - F.col("at") + 1
    if few:
        # The words of a document stay where they are; only places that match go on.
        found = places.join(F.broadcast(rarest), F.lower("word") == F.col("key"))
        there = F.slice("words", F.greatest(begin, F.lit(1)), F.col("length"))
    else:
        # Each place carries the words around it, as the place itself is sent to its key.
        first = F.greatest(F.col("place") - window + 2, F.lit(1))
        places = places.select("doc_key", "place", "word", F.slice("words", first, F.lit(2 * window - 1)).alias("around"))
        found = places.join(rarest, F.lower("word") == F.col("key"))
        there = F.slice("around", F.greatest(begin - first + 1, F.lit(1)), F.col("length"))
    # Words have no spaces, so joined words are equal only if all of them are.
    return (found.where((begin >= 1) & (same_case(F.concat_ws(" ", there)) == F.col("window")))
                 .select("doc_key", begin.alias("start"), "length", "items"))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, how much of it stands in a benchmark.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a window), items (ids of the items
    with such windows, sorted as strings) and contaminated.  Null and wordless texts have no words
    and no hits; wordless items have no windows.  Rows that repeat a doc_id each get their own row.
    """
    # Equal rows have equal hits, so a row is known by its id and content.
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("content"))
    keyed = documents.select("doc_id", "text", key.alias("doc_key"))
    hits = (benchmark_hits(keyed, benchmark, window).distinct().groupBy("doc_key")
            .agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done.n + F.greatest(span.start + span.length - F.greatest(span.start, done.end), F.lit(0))).alias("n"),
            F.greatest(done.end, span.start + span.length).alias("end")),
        lambda done: done.n)
    hits = hits.select("doc_key", covered.alias("n_hit"), "items")
    counted = keyed.select("doc_id", "doc_key",
                           F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (counted.join(hits, "doc_key", "left")
                   .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                           F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                           F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"), "doc_key"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of all documents by all benchmark items, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
