"""Every pipeline stage on odd rows that are made up for these tests."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = "river rain gauge drain ward flood level pump street water bridge canal sluice basin storm tide".split()
# Names that the stages might want to use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, passes int, doc_key string, row_key string"


def text_of(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, text_of(3, 12))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text_of(k), "en", "ab"[k % 2]) for k in range(10)]
    rows += [(None, text_of(20), None, None), (21, None, "en", "a"), (22, "", "en", "a"), rows[5], (23, text_of(6), "en", "b"),
             (24, f"{text_of(24)} {text_of(3, 12)}", "en", "a")]
    return spark.createDataFrame([(*row, 7, 8, "x", "y") for row in rows], SCHEMA)


def ids(df):
    return sorted((-1 if r["doc_id"] is None else r["doc_id"]) for r in df.collect())


@pytest.mark.parametrize("stage, kept", [
    ("quality rules", [-1, 0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 23, 24]),
    ("benchmark decontamination", [-1, 0, 1, 2, 4, 5, 5, 6, 7, 8, 9, 21, 22, 23])])
def test_filters_keep_what_they_should(spark, docs, folder, stage, kept):
    got = dict(pipeline.STAGES)[stage](spark, docs, folder)
    assert ids(got) == kept and got.columns == docs.columns


def test_one_of_each_group_stays(spark, docs, folder):
    got = pipeline.keep_one_of_each_class(spark, docs, folder)
    found = ids(got)
    assert got.columns == docs.columns and len([k for k in found if k in (6, 23)]) == 1
    assert [k for k in found if k not in (6, 23)] == [-1, 0, 1, 2, 3, 4, 5, 7, 8, 9, 21, 22, 24]


def test_mix_and_token_files_take_odd_rows(spark, docs, folder):
    mixed = pipeline.mix_to_target_weights(spark, docs, folder)
    assert mixed.columns == docs.columns and {21, 22}.isdisjoint(ids(mixed)) and mixed.where("passes != 8").isEmpty()
    index = pipeline.write_tokens(spark, docs, folder)
    assert index.count() == docs.count()


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stages_take_empty_tables(spark, docs, folder, name):
    assert dict(pipeline.STAGES)[name](spark, docs.limit(0), folder).count() == 0
