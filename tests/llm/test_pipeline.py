"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from tests.builders import to_multiset, make_df
from tests.llm.corpora import make_corpus
from tests.llm.test_language import random_language_text
from tradevet.llm.corpus import checkpoint

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, n_chars LONG"
CLEAN_TEXTS = {doc_id: random_language_text("ka", 200, doc_id) for doc_id in range(10)}
PASSAGE = " ".join(CLEAN_TEXTS[0].split()[50:110])
ITEM = random_language_text("le", 15, 99)
DIRTY_TEXTS = {
    20: None,
    21: "12 34",
    22: CLEAN_TEXTS[1].upper(),
    23: f"{random_language_text('le', 80, 1)}\n{PASSAGE}",
    24: PASSAGE,
    25: f"{random_language_text('le', 80, 2)} {ITEM}",
    None: random_language_text("le", 80, 3),
}


def write_input_tables(spark, path, rows):
    make_corpus(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    benchmark_df = make_df(spark, [(1, ITEM)], "item_id LONG, text STRING")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (i, text, "ka", len(text))
        for i, text in [*CLEAN_TEXTS.items(), (3, CLEAN_TEXTS[3])]
    ]
    rows += [
        (i, text, "le" if i in (25, None) else None, -1)
        for i, text in DIRTY_TEXTS.items()
    ]
    return write_input_tables(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = to_multiset(docs_df, "doc_id")
        docs_df = checkpoint(stage(spark, docs_df, folder))
        assert docs_df.schema == input_df.schema
        dropped_ids.append(set(ids_before - to_multiset(docs_df, "doc_id")))
    assert dropped_ids == [{20, 21}, {3, 22}, {24}, {25}]
    deduped_text = random_language_text("le", 80, 1)
    expected = [
        (i, text, len(text)) for i, text in {**CLEAN_TEXTS, 23: deduped_text}.items()
    ]
    assert to_multiset(docs_df, "doc_id", "text", "n_chars") == to_multiset(
        [*expected, (None, DIRTY_TEXTS[None], -1)]
    )


def test_full_pipeline_packs_remaining_documents(spark, folder):
    assert set(to_multiset(corpus_pipeline.run(spark, folder), "doc_id")) == {
        *CLEAN_TEXTS,
        23,
        None,
    }


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).isEmpty()
