"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again and again if its target is larger than
the source.  A document's virtual finish time is what its source has sent by then, divided by the
source's target, so all sources reach their targets at time 1.  One global sort by finish time
interleaves the sources at their weights throughout, and the mix ends where the total budget is
reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.llm.storage import read_table, running_total, stored
from floodready.operators.ordering import with_position

WEIGHTS = (3, 1, 2)      # of the sources in order of their names, repeating
BUDGET_SHARE = 1.5       # of all words together
MOST_PASSES = 2          # times that a document may be taken
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                most_passes: int = MOST_PASSES, seed: int = 7) -> DataFrame:
    """Per document (doc_id, source, text): how many times the mix takes it.

    Returns doc_id, size (words of the text; none for null), source_size, target (words its source
    should give), passes (times taken, whole texts only) and taken (words taken).  A null source is
    a source of its own, after all others.  A source's taken words differ from its target by less
    than its longest document.  Rows with equal doc_id count as separate documents.  The same input
    gives the same mix; an empty table gives an empty one.
    """
    sizes = stored(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("content")), "mix-sizes")
    targets = source_targets(sizes, weights, budget_share, most_passes)

    shuffled = [F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), "doc_id", "content"), F.col("doc_id"),
                F.col("content")]
    sent = running_total(sizes, shuffled, "size", "sent")
    begins = sent.groupBy("source").agg(F.min(F.col("sent") - F.col("size")).alias("begin"))
    sources = (targets.join(begins.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
                      .drop("name").withColumnRenamed("source", "name"))
    queued = (sent.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
                  .withColumn("row", F.monotonically_increasing_id()))
    queued = stored(queued, "mix-queue")

    finish = (F.col("sent") - F.col("begin") + F.col("pass") * F.col("source_size")) / F.col("target")
    copies = (queued.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
                    .withColumn("finish", finish)
                    .select("row", "size", "finish", "pass"))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    mix = (running_total(copies, [F.col("finish"), F.col("row"), F.col("pass")], "size", "total")
           .where(F.col("total") <= budget * (1 + 1e-12))  # targets are rounded
           .groupBy("row").agg(F.count(F.lit(1)).alias("passes")))
    return (queued.join(mix, "row", "left").withColumn("passes", F.coalesce("passes", F.lit(0)))
                  .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"),
                          "passes", "content"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget_share: float, most_passes: int) -> DataFrame:
    """Words each source should give: source, source_size, target.

    The budget is shared by weight.  A source never gets more than ``most_passes`` times its size;
    what it can't give is shared again among the others by weight, until no target is too large.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_position(totals, [F.col("source").asc_nulls_last()], "place", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    sources = stored(numbered.select("source", "source_size", weight.alias("weight"),
                                     (F.col("source_size") * float(most_passes)).alias("most")), "mix-sources")
    full = F.lit(False)
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    n_full = 0
    while True:
        state = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        per_weight = (budget - (state[0] or 0.0)) / (state[1] or 1.0)
        over = full | (F.col("weight") * per_weight > F.col("most"))
        now = sources.where(over).count()
        if now == n_full:
            target = F.when(full, F.col("most")).otherwise(F.col("weight") * per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        full, n_full = F.col("weight") * per_weight > F.col("most"), now


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The default mix over all documents of a table folder."""
    return mix_sources(read_table(spark, folder, "documents")).drop("content")
