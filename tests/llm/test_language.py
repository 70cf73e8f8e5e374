"""Test language identification on synthetic languages and its accuracy on held-out documents."""

import random

import pytest

from tests.builders import to_multiset
from tests.llm.corpora import make_corpus
from tradevet.errors import InvalidFeedError
from tradevet.llm import language, queries
from tradevet.llm.language import (
    identify_languages,
    filter_by_language,
    fit_language_model,
)

EXAMPLES_SCHEMA = "lang STRING, text STRING"
SYLLABLES = {"ka": "ka ki ku ro to", "le": "le la les è eau", "zy": "ско зы да ми ро"}


def random_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_language_text(lang, 300, seed))
        for lang in SYLLABLES
        for seed in (1, 2, 2)
    ]
    rows += [(None, "unlabelled"), ("und", "unknown"), ("xx", None), ("yy", "12 34")]
    return fit_language_model(make_corpus(spark, rows, EXAMPLES_SCHEMA))


def run_language_id(spark, model, texts):
    rows = (
        identify_languages(make_corpus(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return rows


def test_reports_language_shares_and_ignores_single_foreign_word(spark, model):
    le_text = random_language_text("le", 300)
    ka_text = random_language_text("ka", 100)
    mixed, mostly_le = run_language_id(
        spark, model, [f"{ka_text} {le_text}", f"{le_text} kakiku {le_text}".upper()]
    )
    le_share = len(le_text.encode()) / len(f"{ka_text} {le_text}".encode())
    assert mixed.languages == pytest.approx(
        {"le": le_share, "ka": 1 - le_share}, abs=0.03
    )
    assert (mixed.lang_pred, mixed.score) == ("le", pytest.approx(le_share, abs=0.03))
    assert mostly_le.languages == {"le": 1.0}


def test_handles_mix_of_all_languages_and_unknown_text(spark):
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu"]

    def generate_text(alphabet, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(300))

    train_df = make_corpus(
        spark,
        [(alphabet, generate_text(alphabet, 1)) for alphabet in alphabets],
        EXAMPLES_SCHEMA,
    )
    multilingual_model = fit_language_model(train_df)
    text = " ".join(generate_text(alphabet, 2) for alphabet in [*alphabets, "xyz"])
    mixed, monolingual = run_language_id(
        spark, multilingual_model, [text, generate_text("abc", 2)]
    )
    assert mixed.languages == pytest.approx(dict.fromkeys(alphabets, 1 / 8), abs=0.01)
    assert monolingual.languages == {"abc": 1.0}
    docs_df = make_corpus(spark, [(1, text)])
    assert filter_by_language(docs_df, multilingual_model, min_share=0.85).count() == 1
    assert filter_by_language(docs_df, multilingual_model, min_share=0.9).isEmpty()


def test_prediction_uses_full_text_of_long_document(spark, model):
    (row,) = run_language_id(
        spark,
        model,
        [
            f"{random_language_text('ka', 100_000)} {random_language_text('zy', 200_000)}"
        ],
    )
    assert row.lang_pred == "zy" and set(row.languages) == {"ka", "zy"}


def test_handles_non_alphabetic_text_and_unknown_languages(spark, model):
    assert model.languages == tuple(SYLLABLES)
    *non_alphabetic, unknown_lang, single_char = run_language_id(
        spark, model, [None, "", "12 + 34 €", "これは知らない言葉です " * 20, "k"]
    )
    assert [row[-2:] + (row.score,) for row in non_alphabetic] == [("und", {}, 0)] * 3
    assert unknown_lang.lang_pred in SYLLABLES and unknown_lang.score == 0
    assert single_char.lang_pred == "ka"


def test_filter_preserves_rows_in_requested_languages(spark, model):
    rows = [(1, random_language_text("ka", 30))] * 2 + [
        (None, random_language_text("le", 30)),
        (3, None),
        (4, "ξένη γλώσσα"),
    ]
    docs_df = make_corpus(spark, rows)
    assert to_multiset(filter_by_language(docs_df, model)) == to_multiset(
        make_corpus(spark, rows[:3])
    )
    assert to_multiset(
        filter_by_language(docs_df, model, wanted=["le"]), "doc_id"
    ) == to_multiset([None])


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        make_corpus(
            spark,
            [(lang, random_language_text("ka", 99)) for lang in "ba"],
            EXAMPLES_SCHEMA,
        )
    )
    (row,) = run_language_id(spark, tied_model, [random_language_text("ka", 50)])
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_handles_empty_tables_and_rejects_too_many_languages(spark, model, monkeypatch):
    assert not run_language_id(spark, model, [])
    (row,) = run_language_id(
        spark, fit_language_model(make_corpus(spark, [], EXAMPLES_SCHEMA)), ["words"]
    )
    assert (row.lang_pred, row.score) == ("und", 0)
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(InvalidFeedError, match="more than 1"):
        fit_language_model(
            make_corpus(spark, [("a", "x"), ("b", "y")], EXAMPLES_SCHEMA)
        )


def test_accuracy_on_held_out_documents(spark, medium_tables):
    labels_df = queries.read_table(spark, medium_tables, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = queries.language_predictions(spark, medium_tables).filter("held_out")
    match_counts = to_multiset(
        held_out_df.join(labels_df, "doc_id").selectExpr("lang = lang_pred")
    )
    assert (
        match_counts.total() > 200 and match_counts[True] >= 0.98 * match_counts.total()
    )
