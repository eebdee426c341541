"""Quality rules: base counts of every text, then a likelihood ratio against trusted documents.

Two multinomials over hashed one- and two-word n-grams are counted: one over the whole raw corpus,
one over documents that people marked as good and not toxic.  A text's score is the mean over its
n-grams of log(share among trusted / share in the corpus).  Text that the corpus has and trusted
documents lack (symbol runs, tables, insults) scores low.  A few insults would vanish in the mean of a
long text, so its worst stretch of about 50 words is scored as well.  The levels to reach are set by
trusted documents that were not counted, so they fit corpora of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE, SYMBOLS = " \t\n\x0b\f\r", "#*$%&|<>"
BUCKETS = 1 << 18
TRUSTED_FAILING = 0.001    # share of trusted documents that may score too low, by each of the three scores
PSEUDO_COUNT = 20.0        # keeps rare n-grams near a ratio of 1
LEAST_WORDS = 50
BLOCK = LEAST_WORDS // 2   # words; two neighbouring blocks are a stretch that is scored by itself
ID_BITS = 1 << 25          # bits that tell most other documents from the trusted ones, in any corpus


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def base_rules(documents: DataFrame) -> DataFrame:
    """Add words, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    Null texts have no words and fail, as all texts of fewer than 50 words do.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    counted = (documents.withColumn("words", words_of(F.col("text")))
               .withColumn("lines", lines)
               .withColumn("hashes", three_word_windows(F.col("words"))))
    counted = (counted.withColumn("windows", sorted_if_repeated(F.col("hashes")))
                      .withColumn("starts", repeated_windows(F.col("windows"))))
    n_words = F.size("words").cast("long")
    return (counted
            .withColumn("n_words", n_words)
            .withColumn("word_chars", F.length(F.translate(text, SPACE, "")).cast("long"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .withColumn("n_repeat_words", covered_words(F.col("starts")).cast("long"))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .drop("lines", "hashes", "windows", "starts"))


def three_word_windows(words: Column) -> Column:
    """A hash of every window of three words, in order; 64 bits tell a text's windows apart."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(starts, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))


def sorted_if_repeated(hashes: Column) -> Column:
    """Sorted (hash, start) of all windows; none for a text that repeats no window, which saves sorting most."""
    placed = F.transform(hashes, lambda window, at: F.struct(window.alias("hash"), at.alias("start")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(placed)).otherwise(F.array())


def repeated_windows(windows: Column) -> Column:
    """Starts, in order, of the windows that occur twice or more."""
    again = F.filter(windows, lambda window, at: (
        F.coalesce(window["hash"] == F.get(windows, at - 1)["hash"], F.lit(False))
        | F.coalesce(window["hash"] == F.get(windows, at + 1)["hash"], F.lit(False))))
    return F.sort_array(F.transform(again, lambda window: window["start"]))


def covered_words(starts: Column) -> Column:
    """Words inside any of the three-word windows at ``starts``."""
    return F.aggregate(F.transform(starts, lambda start, at: F.least(
        F.coalesce(F.get(starts, at + 1) - start, F.lit(3)), F.lit(3))), F.lit(0), lambda total, n: total + n)


def hashed_words(documents: DataFrame, *columns: str) -> DataFrame:
    """One row per word of a text: ``columns``, block, and the buckets of the word and of it with the one before.

    Single words have the buckets below BUCKETS, pairs those from BUCKETS on.  The last block also
    takes the words that don't fill one, so two neighbouring blocks have LEAST_WORDS words or more.
    """
    def bucket(*words: Column) -> Column:
        return F.xxhash64(*words).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")

    before = F.coalesce(F.get("words", F.col("at") - 1), F.lit(""))
    last = F.greatest((F.size("words") / BLOCK).cast("int") - 1, F.lit(0))
    # An outer explode, as an inner one would look for words twice; a text without words gives a null.
    return (documents.select(*columns, words_of(F.col("text")).alias("words"))
                     .select(*columns, "words", F.posexplode_outer("words").alias("at", "word"))
                     .where("word is not null")
                     .select(*columns, F.least((F.col("at") / BLOCK).cast("int"), last).alias("block"),
                             bucket(F.col("word")).alias("word_bucket"),
                             (BUCKETS + bucket(before, F.col("word"))).alias("pair_bucket")))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of all good, non-toxic documents: doc_id, part.

    Part 0 is counted; part 1 shows how trusted texts score that were not counted.
    """
    return (labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
                  .select("doc_id", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(2)).cast("int").alias("part")))


def split_by_trust(documents: DataFrame, trusted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that may be among the ``trusted`` ids, and those that are not.

    The ids set bits by their hash.  The bits fit into every task, so no text has to move for this.
    """
    place = F.xxhash64(F.col("doc_id").cast("string")).bitwiseAND(F.lit(ID_BITS - 1))
    bit, group = F.expr("shiftleft(1L, cast(place % 64 AS int))"), F.shiftright("place", 6)
    bits = trusted.select(place.alias("place")).groupBy(group.alias("group")).agg(F.bit_or(bit).alias("bits"))
    placed = (documents.withColumn("place", place).withColumn("group", group)
                       .join(F.broadcast(bits), "group", "left"))  # at most ID_BITS / 64 rows
    found = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return placed.where(found).select(documents.columns), placed.where(~found).select(documents.columns)


def log_ratios(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per bucket, log(share among trusted documents / share in the corpus), at most 0: bucket, ratio.

    Only evidence against a text counts; a common good phrase can't make up for an insult.  The
    corpus counts cover every text.
    """
    counted = trusted.where("part = 0").select("doc_id", F.lit(1).alias("trusted"))
    likely, others = split_by_trust(documents, counted)
    flagged = (likely.join(counted, "doc_id", "left").na.fill(0, ["trusted"])
                     .unionByName(others.withColumn("trusted", F.lit(0))))
    ngrams = hashed_words(flagged, "trusted").select(
        "trusted", F.explode(F.array("word_bucket", "pair_bucket")).alias("bucket"))
    counts = stored(ngrams.groupBy("bucket")
                    .agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("trusted")), "ngram-counts")
    total = counts.agg(F.sum("raw"), F.sum("trusted")).first()
    share = (total[1] or 0) / (total[0] or 1)
    ratio = F.log((F.col("trusted") + PSEUDO_COUNT) / (F.col("raw") * share + PSEUDO_COUNT))
    return counts.select("bucket", F.least(ratio, F.lit(0.0)).alias("ratio"))


def worst_stretch(blocks: Column) -> Column:
    """The lowest mean per word over two neighbouring blocks, or over the only one.

    ``blocks`` holds (block, words, n) in order.
    """
    def mean(block: Column, at: Column) -> Column:
        following = F.get(blocks, at + 1)
        return ((block["words"] + F.coalesce(following["words"], F.lit(0.0)))
                / (block["n"] + F.coalesce(following["n"], F.lit(0))))

    return F.array_min(F.transform(F.slice(blocks, F.lit(1), F.greatest(F.size(blocks) - 1, F.lit(1))), mean))


def low_percentile(values: DataFrame, column: str, share: float, n: int) -> float:
    """The exact percentile at a small ``share`` of the ``n`` rows of ``values``, read from the lowest ones alone."""
    place = share * (n - 1)
    below = int(place)
    lowest = values.select(column).orderBy(column).limit(below + 2)
    high, low = ([row[0] for row in lowest.orderBy(F.desc(column)).limit(2).collect()] * 2)[:2]
    return low if low == high else (below + 1 - place) * low + (place - below) * high


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document that has a word, doc_key and quality_score.

    Words and pairs of words are scored apart, each as a mean over the text, and words also by the
    text's worst stretch.  A score is measured from the level that all but TRUSTED_FAILING of the
    trusted documents reach which were not counted; quality_score is the lowest of the three.
    """
    trusted = stored(trusted_documents(labels), "trusted-documents")
    ratios = log_ratios(documents, trusted)

    def ratios_of(kind: str, wanted: Column) -> DataFrame:  # at most BUCKETS rows, whatever the corpus
        return F.broadcast(ratios.where(wanted).select(F.col("bucket").alias(f"{kind}_bucket"),
                                                       F.col("ratio").alias(f"{kind}_ratio")))

    blocks = (hashed_words(documents.withColumn("doc_key", doc_key()), "doc_key")
              .join(ratios_of("word", F.col("bucket") < BUCKETS), "word_bucket")
              .join(ratios_of("pair", F.col("bucket") >= BUCKETS), "pair_bucket")
              .groupBy("doc_key", "block").agg(F.sum("word_ratio").alias("words"), F.sum("pair_ratio").alias("pairs"),
                                               F.count(F.lit(1)).alias("n")))
    scores = stored(
        blocks.groupBy("doc_key").agg((F.sum("words") / F.sum("n")).alias("words"),
                                      (F.sum("pairs") / F.sum("n")).alias("pairs"), F.sum("n").alias("n_words"),
                                      F.sort_array(F.collect_list(F.struct("block", "words", "n"))).alias("blocks"))
        .withColumn("worst", worst_stretch(F.col("blocks"))).drop("blocks"), "quality-scores")
    kinds = ("words", "pairs", "worst")
    unseen = stored(scores.where(F.col("n_words") >= LEAST_WORDS).withColumn("doc_id", F.col("doc_key.doc_id"))
                          .join(trusted.where("part = 1"), "doc_id").select(*kinds), "trusted-scores")
    n = unseen.count()
    level = [low_percentile(unseen, kind, TRUSTED_FAILING, n) if n else -1e9 for kind in kinds]
    return scores.select("doc_key", F.least(*(F.col(kind) - least for kind, least in zip(kinds, level))).alias("quality_score"))


def doc_key() -> Column:
    """Tells rows apart by id and content; rows that repeat both are judged alike."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("content"))


def quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rules' counts, quality_score and kept for every row of ``documents`` (doc_id, text).

    A document is kept if it passes the base rules and scores 0 or more.  Without trusted labels the
    base rules decide alone.
    """
    # Stored, as a filter on the verdict would otherwise be pushed into the counting, for every word anew.
    judged = stored(base_rules(documents.select("doc_id", "text")).withColumn("doc_key", doc_key())
                    .drop("words", "text"), "base-rules")
    return (judged.join(quality_scores(documents.select("doc_id", "text"), labels), "doc_key", "left")
                  .na.fill(0.0, ["quality_score"])
                  .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= 0)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts, score and verdict for every document."""
    judged = quality_rules(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality_score")
