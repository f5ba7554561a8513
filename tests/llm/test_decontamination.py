"""Tests for suffix arrays and benchmark decontamination against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftally.llm.decontamination import find_contamination, remove_contaminated
from shelftally.llm.suffix_array import SEPARATOR_ID, SuffixArray
from tests.builders import make_df
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    tokenize_words,
)

# A large word ID limits how many words fit in a sort key, which forces prefix doubling.
id_sequence_strategy = st.lists(
    st.sampled_from([SEPARATOR_ID, 1, 1, 1, 1, 2, 2, 2**30]), max_size=60
).map(lambda ids: [*ids, SEPARATOR_ID])


def maximal_matches(text, query, min_length):
    query_positions = {}
    for position, word in enumerate(query):
        query_positions.setdefault(word, []).append(position)
    for text_start, word in enumerate(text):
        for query_start in query_positions.get(word, ()):
            length = 0
            while (
                text[text_start + length] == query[query_start + length] != SEPARATOR_ID
            ):
                length += 1
            if (
                length >= max(min_length, 1)
                and not text[text_start - 1] == query[query_start - 1] != SEPARATOR_ID
            ):
                yield text_start, query_start, length


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(id_sequence_strategy, id_sequence_strategy, st.integers(1, 5))
def test_suffix_array_finds_all_maximal_matches(text, query, min_length):
    index = SuffixArray(np.array(text))
    suffixes = [
        text[start : text.index(SEPARATOR_ID, start)] for start in index.suffixes
    ]
    assert suffixes == sorted(suffixes)
    matches = index.maximal_matches(np.array(query), np.full(len(query), min_length))
    assert sorted(map(tuple, matches.tolist())) == sorted(
        maximal_matches(text, query, min_length)
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    long_text = generate_text(rng, 30)
    short_text = generate_text(rng, 14)
    items = [
        (10, long_text),
        (10, long_text),
        (9, short_text),
        (3, "Tiny Item"),
        (6, "la " * 12),
    ]
    items += [(4, "?!"), (5, None), (None, "orphan")]
    words = long_text.split()
    rows = [
        (1, f"{generate_text(rng, 5)} {long_text.upper()} and then\n{short_text}."),
        (2, ", ".join(words[3:13])),
        (3, " ".join(words[3:12])),
        (4, " ".join([*words[:12], "changed", *words[13:]])),
        (5, "a tiny item, a TINY-ITEM, no tiny items, an orphan"),
        (6, "la " * 40),
        (7, " ".join(words[:5])),
        (8, " ".join(words[5:10])),
        (None, short_text),
    ]
    return rows + make_edge_case_rows(), items


def make_benchmark_df(spark, items):
    ids, texts = ([item[field] for item in items] for field in (0, 1))
    return make_df(
        spark, item_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string())
    )


def expected_row(doc_id, text, items):
    words, matches = tokenize_words(text), []
    for item_id, item_text in set(items):
        if item_words := tokenize_words(item_text):
            item_matches = maximal_matches(
                [*words, SEPARATOR_ID],
                [*item_words, SEPARATOR_ID],
                min(10, len(item_words)),
            )
            matches += [
                (start, length, "" if item_id is None else str(item_id), item_start)
                for start, item_start, length in item_matches
            ]
    matched_positions = {
        position
        for start, length, _, _ in matches
        for position in range(start, start + length)
    }
    match_records = [
        dict(zip(("start", "length", "item_id", "item_start"), match))
        for match in sorted(matches)
    ]
    max_length = max((match[1] for match in matches), default=0)
    return (
        doc_id,
        len(words),
        match_records,
        len(matched_positions),
        max_length,
        sorted({match[2] for match in matches}),
        bool(matched_positions),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_matches_are_independent_of_block_size(spark, corpus, block_bytes):
    rows, items = corpus
    result_df = find_contamination(
        make_docs_df(spark, rows),
        make_benchmark_df(spark, items),
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        expected_row(*row, items) for row in rows
    )


def test_removes_only_contaminated_documents(spark, corpus):
    rows, items = corpus
    docs_df = make_docs_df(spark, rows)
    clean_df = remove_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        [rows[2], rows[6], rows[7], *make_edge_case_rows()]
    )


def test_handles_empty_inputs(spark, corpus):
    rows, items = corpus
    assert (
        collect_sorted_rows(
            find_contamination(make_docs_df(spark, []), make_benchmark_df(spark, items))
        )
        == []
    )
    assert remove_contaminated(
        make_docs_df(spark, rows), make_benchmark_df(spark, [])
    ).count() == len(rows)
