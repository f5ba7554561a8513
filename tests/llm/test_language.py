"""Test language identification on held-out texts."""

import random

import numpy as np
import pytest

from shelftally.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_docs_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def sample(seed, num_docs, num_words):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=num_docs)
    return [
        (doc_id, generate_text(rng, num_words, language), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows_without_letters = [(1, None, "mute"), (2, "12", "mute")]
    return train_language_model(
        make_docs_df(
            spark, [*sample(1, 200, 40), *make_edge_case_rows(), *rows_without_letters]
        )
    )


def test_identifies_language_of_short_held_out_texts(spark, model, as_if_large):
    rows = sample(2, 300, 4)
    predictions = collect_sorted_rows(
        identify_languages(
            make_docs_df(spark, [(doc_id, text.upper()) for doc_id, text, _ in rows]),
            model,
        )
    )
    assert model.languages == ("eastern", "northern", "southern")
    assert [prediction[:2] for prediction in predictions] == sort_rows(
        (doc_id, language) for doc_id, _, language in rows
    )
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_only_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [*make_edge_case_rows(), (1, "𝒳"), (2, "😀 ½ ٣")]
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    docs_df = make_docs_df(spark, rows)
    undetermined_df = identify_languages(docs_df, model).filter("lang_pred = 'und'")
    assert collect_sorted_rows(undetermined_df) == sort_rows(
        (row[0], "und", 0.0) for row in rows if row not in rows_with_letters
    )
    filtered_df = filter_by_language(docs_df, model, min_score=0)
    assert (
        filtered_df.columns,
        collect_sorted_rows(filtered_df, "doc_id", "text"),
    ) == (docs_df.columns, sort_rows(rows_with_letters))


def test_filter_keeps_only_requested_languages(spark, model):
    filtered_df = filter_by_language(
        make_docs_df(spark, sample(3, 60, 10)), model, wanted=["eastern"]
    )
    assert set(collect_sorted_rows(filtered_df, "lang")) == {("eastern",)}


def test_counts_are_independent_of_batching_and_ties_break_alphabetically(
    spark, as_if_large
):
    rows = [
        (doc_id, text, language)
        for doc_id, text, _ in sample(4, 50, 5)
        for language in ("b", "a")
    ]
    tied_model = train_language_model(make_docs_df(spark, rows))
    assert np.array_equal(*tied_model.log_probabilities)
    assert collect_sorted_rows(
        identify_languages(make_docs_df(spark, [(1, "skor")]), tied_model)
    ) == [(1, "a", 0.5)]


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(make_docs_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_docs_df(spark, [(1, "skor")]), empty_model)
    ) == [(1, "und", 0.0)]
    assert collect_sorted_rows(identify_languages(make_docs_df(spark, []), model)) == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            make_docs_df(spark, [(i, "text", f"l{i}") for i in range(300)])
        )
