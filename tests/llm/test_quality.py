"""Test ordinal regression on held-out synthetic texts with three quality grades."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelftally.llm.fitting import SampleLimit, SparseRows, minimize, training_sample
from shelftally.llm.quality import grade_documents, train_quality_model
from tests.builders import make_df
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

JUNK_SHARE_BY_GRADE = {1: 0.7, 3: 0.25, 4: 0.0}


def make_rated_rows(seed, num_docs):
    rng = random.Random(seed)

    def make_text(grade):
        return " ".join(
            word + "###" * (rng.random() < JUNK_SHARE_BY_GRADE[grade])
            for word in generate_text(rng, 80).split()
        )

    return [
        (doc_id, make_text(grade), grade)
        for doc_id, grade in enumerate(
            rng.choices(list(JUNK_SHARE_BY_GRADE), k=num_docs)
        )
    ]


def make_ratings_df(spark, rows):
    doc_ids, grades = (
        pa.array([row[field] for row in rows], pa.int64()) for field in (0, -1)
    )
    return make_df(spark, doc_id=doc_ids, grade=grades)


@pytest.fixture(scope="module")
def model(spark):
    rows = make_rated_rows(1, 400)
    ratings_df = make_ratings_df(
        spark, [*rows, rows[0], (None, 1), (9001, 1), (9002, None), (123_456, 2)]
    )
    return train_quality_model(
        make_docs_df(spark, [row[:2] for row in rows] + make_edge_case_rows()),
        ratings_df,
        bucket_bits=12,
    )


def test_grades_and_selects_held_out_documents(spark, model):
    rows = make_rated_rows(2, 200)
    predictions = sorted(
        collect_sorted_rows(
            grade_documents(
                make_docs_df(spark, [row[:2] for row in rows]), model, min_grade=3
            )
        )
    )
    assert model.grades == (1, 3, 4) and model.thresholds[0] < model.thresholds[1]
    assert (
        np.mean(
            [abs(prediction[1] - row[2]) for prediction, row in zip(predictions, rows)]
        )
        < 0.15
    )
    assert [prediction[3] for prediction in predictions] == [
        row[2] >= 3 for row in rows
    ]


def test_grades_edge_cases_and_treats_null_text_as_empty(spark, model, as_if_large):
    predictions = collect_sorted_rows(
        grade_documents(make_docs_df(spark, make_edge_case_rows()), model, min_grade=4)
    )
    by_id = {doc_id: rest for doc_id, *rest in predictions}
    assert (
        len(predictions) == len(make_edge_case_rows())
        and by_id[9001] == by_id[9002]
        and by_id[9008][2]
    )
    assert all(
        1 <= grade <= 4 and 0 <= tail_probability <= 1
        for _, grade, tail_probability, _ in predictions
    )


def test_empty_training_set_and_empty_input(spark, model):
    docs_df = make_docs_df(spark, [(1, "text")])
    assert collect_sorted_rows(
        grade_documents(
            docs_df, train_quality_model(docs_df, make_ratings_df(spark, [])), 1
        )
    ) == [(1, 0, 0, False)]
    assert collect_sorted_rows(grade_documents(make_docs_df(spark, []), model, 1)) == []


@pytest.mark.parametrize(
    ("bound", "size"), [(SampleLimit(rows=30), 30), (SampleLimit(cells=17), 17)]
)
def test_training_sample_respects_limits(spark, bound, size):
    def extract_single_feature(texts):
        return SparseRows.counting(
            np.arange(len(texts)), np.zeros(len(texts), int), len(texts)
        )

    rows = make_rated_rows(3, 100)
    labels_df = make_ratings_df(spark, rows).toDF("doc_id", "label")
    assert (
        len(
            training_sample(
                make_docs_df(spark, [row[:2] for row in rows]),
                labels_df,
                extract_single_feature,
                bound,
            )[1]
        )
        == size
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 6)
    solution = minimize(
        lambda x: ((scales * (x - 2) ** 2).sum(), 2 * scales * (x - 2)),
        np.zeros(6),
        200,
    )
    assert solution == pytest.approx(np.full(6, 2), abs=1e-4)
