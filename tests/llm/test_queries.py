"""Test the built-in corpus queries and the pipeline on sample tables and handcrafted cases."""

import random
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr, lit

import corpus_pipeline
from shelftally.llm import expected, queries
from shelftally.llm.__main__ import main
from shelftally.sinks.scratch import materialize
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    tokenize_words,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_join


def table(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, expected.EXACT_DUPLICATES_SQL),
        (queries.benchmark_contamination, expected.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["exact_duplicates", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        reference = connection.sql(statement)
        result_df = query(spark, small_dir)
        assert (result_df.columns, collect_sorted_rows(result_df)) == (
            reference.columns,
            sort_rows(reference.fetchall()),
        )


@pytest.mark.parametrize(
    ("query", "truth", "agreement", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
        (queries.quality_grades, "labels", "kept = (quality = 1)", 0.95),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
    ],
)
def test_held_out_accuracy(spark, medium_dir, query, truth, agreement, least):
    held_out_df = (
        query(spark, medium_dir)
        .filter("held_out")
        .join(queries.read_table(spark, medium_dir, truth), "doc_id")
    )
    assert held_out_df.agg(avg(expr(agreement).cast("int"))).first()[0] >= least


def test_near_duplicate_clusters_match_brute_force(spark, small_dir):
    rows = table(small_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, small_dir)
    ) == brute_force_jaccard_join(rows)


def test_stored_and_packed_tokens(spark, small_dir, encode):
    encoded_docs = [
        (doc_id, encode(text))
        for doc_id, text in sorted(table(small_dir, "documents", "doc_id", "text"))
    ]
    starts = accumulate((len(ids) + 1 for _, ids in encoded_docs), initial=0)
    expected_stored = [
        (doc_id, start, len(ids) + 1, checksum([*ids, 1]))
        for (doc_id, ids), start in zip(encoded_docs, starts)
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, small_dir)) == sort_rows(
        expected_stored
    )
    expected_chunks = [
        (doc_id, start, checksum([*ids, 0][start : start + 2048]))
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids) + 1, 2048)
    ]
    assert collect_sorted_rows(
        queries.packed_pieces(spark, small_dir), "doc_id", "start", "ids_crc32"
    ) == sort_rows(expected_chunks)


def test_license_findings_cli(spark, tmp_path):
    rows = [
        (1, "Under the MIT License or CC BY-NC 4.0; see mit\nlicense."),
        (2, "All rights reserved"),
        (3, None),
    ]
    make_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "license_findings",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "findings"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "findings"))) == [
        (1, 13, 3, 2, 11, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 3, 0, None, None, "", "all-rights-reserved", 1.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


@pytest.fixture
def leak(tmp_path):
    """Write a single-item benchmark table to ``tmp_path`` and return the item's text."""
    text = generate_text(random.Random(9), 12)
    pq.write_table(
        pa.table({"item_id": [1], "text": [text]}), tmp_path / "benchmark.parquet"
    )
    return text


def test_each_stage_removes_expected_documents(spark, tmp_path, leak, encode):
    rng = random.Random(10)
    body = generate_text(rng, 90)
    footer = generate_text(rng, 30)
    unique_text = generate_text(rng, 50)
    rewrapped = "\n".join(
        " ".join(tokenize_words(body)[start : start + 10]) for start in range(0, 90, 10)
    )
    cases = [
        (1, body),
        (2, rewrapped),
        (3, footer),
        (4, f"{unique_text}\n{footer}!"),
        (5, footer),
        (6, f"skor {leak}"),
    ]
    rows = [(*row, "northern") for row in cases] + make_edge_case_rows()
    docs_df = make_docs_df(spark, rows).withColumns(
        {"source": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    )

    expected_dtypes = docs_df.dtypes
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == expected_dtypes
        removed_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
                )
            ]
        )
    assert removed_ids_by_stage == [
        [9001, 9002, 9003, 9004, 9005, None],
        [5],
        [2, 9009, 9010],
        [6],
    ]
    assert collect_sorted_rows(docs_df.filter("doc_id = 4"), "text", "n_chars") == [
        (unique_text, len(unique_text))
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")
    assert np.frombuffer(
        packed_df.filter("doc_id = 4").first().ids, "<u4"
    ).tolist() == [*encode(unique_text), 0]


def test_pipeline_handles_empty_input(spark, small_dir, tmp_path, leak):
    queries.read_table(spark, small_dir, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
