"""From raw documents to token files: a corpus for training a language model.

Each stage takes the documents that the one before it kept and returns those it keeps, with the same
columns; the last writes the token files and returns their index.  ``run`` stores every stage's
result in the shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.llm.decontamination import contamination
from floodready.llm.near_duplicates import duplicate_classes
from floodready.llm.quality import doc_key, quality_rules
from floodready.llm.source_mix import mix_sources
from floodready.llm.storage import read_table, stored
from floodready.llm.token_files import token_files_of


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject.

    Null and empty texts have too few words and go; rows that repeat id and text are judged alike.
    """
    judged = quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return keep(docs, judged.where("kept").select("doc_key"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates.

    Rows are told apart by a key of their own, so documents without an id take part like others, and
    of rows that repeat id and text one stays.  Texts without words, null included, all stay.
    """
    key = free_name(docs, "row_key")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    firsts = duplicate_classes(keyed.select(F.col(key).alias("doc_id"), "text")).where("doc_id = class_id")
    return keyed.join(firsts.select(F.col("doc_id").alias(key)), key, "left_semi").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark.  Null texts hold none and stay."""
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return keep(docs, found.where("not contaminated").select("doc_key"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources does, once, twice or not at all.

    Rows that repeat id and text are taken equally often.  Texts without words are never taken.
    """
    key, passes = free_name(docs, "doc_key"), free_name(docs, "passes")
    taken = (mix_sources(docs).select(F.struct("doc_id", "content").alias(key), F.col("passes").alias(passes))
             .groupBy(key).agg(F.max(passes).alias(passes)).where(F.col(passes) > 0))
    return (docs.withColumn(key, doc_key()).join(taken, key)
                .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(passes)))).select(docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them; a null text is its end id alone."""
    return token_files_of(docs)


def keep(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text are among ``keys`` (doc_key)."""
    key = free_name(docs, "doc_key")
    return docs.withColumn(key, doc_key()).join(keys.withColumnRenamed("doc_key", key), key, "left_semi").select(docs.columns)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix_to_target_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
