"""Test packing plan invariants and round-tripping of packed sequences."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelftally.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from shelftally.llm.packing_plan import SumIndex, best_fit, plan_sequences
from tests.builders import make_df
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
length_counts_strategy = st.dictionaries(
    st.integers(1, 24), st.integers(1, 4), max_size=8
)


def count_sequences(plan):
    return sum(repeats for _, repeats in plan)


@hypothesis_settings
@given(
    length_counts_strategy,
    st.sampled_from([plan_sequences, best_fit]),
    st.sampled_from([1, 10**12]),
)
def test_plan_assigns_every_chunk_exactly_once(counts, planner, scale):
    counts, assigned_counts = {
        length: count * scale for length, count in counts.items()
    }, Counter()
    for pattern, repeats in planner(counts, 24):
        assert sum(pattern) <= 24 and repeats > 0
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == counts


@hypothesis_settings
@given(length_counts_strategy, st.integers(0, 24))
def test_sum_index_finds_shortest_available_complement(counts, gap):
    index = SumIndex(counts, 24)
    for length in list(counts)[:2]:
        assert index.consume((length,)) == counts.pop(length)
    reserved, *available = [*Counter(counts).elements()] or [None]
    candidates = [
        sorted(subset)
        for size in range(4)
        for subset in combinations(available, size)
        if sum(subset) == gap
    ]
    complement = index.complement(gap, (reserved,) if reserved else ())
    assert (
        sorted(complement) in candidates and len(complement) == len(candidates[0])
        if candidates
        else complement is None
    )


@hypothesis_settings
@given(length_counts_strategy)
def test_grouped_best_fit_matches_naive_best_fit(counts):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        if feasible_gaps := [gap for gap in gaps if gap >= length]:
            gaps.remove(min(feasible_gaps))
        gaps.append(min(feasible_gaps, default=24) - length)
    assert sorted(
        24 - sum(pattern)
        for pattern, repeats in best_fit(counts, 24)
        for _ in range(repeats)
    ) == sorted(gaps)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        count_sequences(plan_sequences(counts, 100)),
        count_sequences(best_fit(counts, 100)),
    ) == (9, 11)


def test_packed_sequences_round_trip_all_documents(
    spark, tokenizer_file, encode, as_if_large
):
    rng, capacity = random.Random(8), 256
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 150))) for doc_id in range(400)
    ] + [(400, "a " * 255), *make_edge_case_rows()]
    chunks_df = tokenize_and_chunk(
        make_docs_df(spark, rows), tokenizer_file, end_id=0, capacity=capacity
    )
    packed_df = pack(
        chunks_df.withColumns({"rank": lit("mine"), "offset": lit("old")}), capacity
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
            row.rank,
        )
        for row in packed_df.collect()
    ]
    expected = [
        (doc_id, start // capacity, start, ids[start : start + capacity], "mine")
        for doc_id, ids in ((doc_id, [*encode(text), 0]) for doc_id, text in rows)
        for start in range(0, len(ids), capacity)
    ]
    total_tokens = sum(len(chunk[3]) for chunk in expected)
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == capacity
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= total_tokens // capacity + 2
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark, tokenizer_file):
    assert (
        collect_sorted_rows(
            pack(tokenize_and_chunk(make_docs_df(spark, []), tokenizer_file, end_id=0))
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            make_df(spark, doc_id=[1, 2, 3, 4], piece=[0] * 4, length=[0, 9, None, 8]),
            capacity=8,
        )
