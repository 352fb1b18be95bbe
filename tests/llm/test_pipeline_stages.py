"""Every stage of the corpus pipeline on its own, with odd rows and columns of clashing names."""

import pytest

import corpus_pipeline
from orderlake.llm import packing

ITEM = " ".join(f"item{i}" for i in range(30))
# Made up for the tests: a null, an empty and a repeated text, one with personal data and one with a benchmark item.
ROWS = [(1, None), (2, ""), (3, "plain words"), (3, "plain words"), (4, "write to jo@mail.example.org today"), (5, f"first {ITEM} last"), (None, "no id")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stages"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    toxic = [(n, n % 2) for n in range(100, 400)]
    spark.createDataFrame(toxic, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 0, 9, "kept") for row in ROWS], "doc_id long, text string, n_chars long, toxicity int, copy_key string")


def rows_of(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_toxic_documents_go(spark, docs, tables):
    # Insults made up for the test, each in many labelled documents.
    more = [(n, f"text {n} number {n * 7} " + ("you utter muppethead" if n % 2 else "you dear friend"), 0, 1, "x") for n in range(100, 400)]
    kept = corpus_pipeline.drop_toxic(spark, docs.union(spark.createDataFrame(more, docs.schema)), tables)
    assert kept.columns == docs.columns and {r.toxicity for r in kept.where("copy_key = 'kept'").collect()} == {9}
    assert rows_of(kept.where("copy_key = 'kept'")) == sorted(ROWS, key=str)
    assert {r.doc_id % 2 for r in kept.where("copy_key = 'x'").collect()} == {0}


def test_near_copies_go(spark, docs, tables):
    kept = corpus_pipeline.drop_near_copies(spark, docs, tables)
    assert kept.columns == docs.columns and rows_of(kept) == sorted(set(ROWS), key=str)


def test_benchmark_items_go(spark, docs, tables):
    kept = corpus_pipeline.drop_benchmark_items(spark, docs, tables)
    assert kept.columns == docs.columns and rows_of(kept) == sorted([r for r in ROWS if r[0] != 5], key=str)


def test_personal_data_is_masked(spark, docs, tables):
    masked = corpus_pipeline.mask_personal_data(spark, docs, tables)
    assert masked.columns == docs.columns and masked.count() == len(ROWS)
    text = masked.where("doc_id = 4").first()
    assert text.text == "write to [EMAIL] today" and text.n_chars == len(text.text)


def test_all_rows_are_packed(spark, docs, tables):
    packed = corpus_pipeline.pack(spark, docs, tables).collect()
    assert sorted((r.doc_id for r in packed if r.start == 0), key=str) == sorted((r[0] for r in ROWS), key=str)
    assert sum(r.length for r in packed) <= packing.CAPACITY


def test_no_documents(spark, docs, tables):
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0
