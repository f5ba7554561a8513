"""Tests for exact deduplication with the digest index, within and across batches."""

import hashlib
import re

from pyspark.sql.functions import col

from shelftally.llm.exact_dedup import DigestIndex, text_digest
from tests.llm.corpora import (
    make_docs_df,
    ascii_lower,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_rows,
)


def test_deduplicates_single_batch_with_hot_key(
    spark, tmp_path, as_if_large, written_plans
):
    rows = [
        *make_edge_case_rows(),
        (1, "École"),
        (2, "école"),
        (3, "ÉCOLE"),
        (4, "K"),
        (5, "K"),
        (6, "k "),
    ]
    rows += [(i, "Again") for i in range(100, 400)]
    expected = []
    for doc_id, text in rows:
        ids = [
            row[0]
            for row in rows
            if len(row[1] or "") == len(text or "")
            and ascii_lower(row[1]) == ascii_lower(text)
        ]
        keep_id = max(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256(ascii_lower(text).encode()).digest(),
            )
        )
    assert collect_sorted_rows(
        DigestIndex(spark, str(tmp_path)).add(make_docs_df(spark, rows))
    ) == sort_rows(expected)
    assert not re.search("Python|Pandas|InArrow", "".join(written_plans))


def test_index_persists_across_sessions_and_replay_is_idempotent(spark, tmp_path):
    def reopen_and_add(rows):
        for table in spark.catalog.listTables(pattern="digest_index_*"):
            spark.sql(f"DROP TABLE {table.name}")
        index = DigestIndex(
            spark, str(tmp_path / "it's an index"), buckets=len(rows) + 1
        )
        return index, collect_sorted_rows(
            index.add(make_docs_df(spark, rows)), "doc_id", "keep_id", "kept"
        )

    assert reopen_and_add([(1, "old"), (2, "OLD")])[1] == [(1, 2, False), (2, 2, True)]
    for _ in range(2):
        assert reopen_and_add([(7, "Old"), (8, "new"), (9, "new")])[1] == [
            (7, 2, False),
            (8, 9, False),
            (9, 9, True),
        ]
    index, results = reopen_and_add([])
    assert (results, index.buckets, collect_sorted_rows(index.read(), "keep_id")) == (
        [],
        3,
        [(2,), (9,)],
    )


def test_shuffles_only_new_data(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=16)
    docs_df = spark.range(50).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    index.add(docs_df)
    index.unseen(docs_df.select(text_digest(col("text")).alias("digest"))).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
