"""Test token IDs against the tokenizers library, and round-tripping of token shards."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelftally.llm.addressable_codes import Shard, write_shard
from shelftally.llm.token_store import TokenStore
from shelftally.llm.tokenizing import Encoder, tokenizer_path
from tests.builders import make_df
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

FRAGMENTS = [
    *"aZéßİЖ٣1.,'- \n\x0b\x1c ́×😀",
    "'s",
    "'LL",
    "the",
    "</w>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.text(max_size=20)
        | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_token_ids_match_tokenizers_library(encoders, texts):
    encoder, tokenizer = encoders
    batches = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    actual = [
        doc_tokens.tolist()
        for _, ids, offsets in batches
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]


class ByteCountingFile:
    def __init__(self, content):
        self.content, self.bytes_read = content, 0

    def size(self):
        return len(self.content)

    def read_at(self, nbytes, offset):
        self.bytes_read += nbytes
        return self.content[offset : offset + nbytes]


def make_shard_file(ids):
    sink = pa.BufferOutputStream()
    write_shard(sink, pa.array([5]), ids, np.array([0, len(ids)]))
    return ByteCountingFile(sink.getvalue().to_pybytes())


@pytest.mark.parametrize("distinct", [1, 256, 257, 70_000])
def test_random_access_reads_few_bytes_per_token(distinct):
    rng = np.random.default_rng(distinct)
    ids = (2**32 - 1 - rng.permutation(np.arange(100_000) % distinct)).astype(np.uint32)
    source = make_shard_file(ids)
    shard = Shard(source)
    assert np.array_equal(shard.tokens(0, len(ids)), ids) and np.array_equal(
        shard.tokens(700, 5000), ids[700:5000]
    )
    for position in [0, 511, 512, len(ids) - 1, *rng.integers(len(ids), size=200)]:
        source.bytes_read = 0
        assert (
            shard.tokens(position, position + 1) == ids[position]
            and source.bytes_read < 150
        )


def test_shard_compresses_frequent_ids_and_detects_corruption():
    ids = (
        np.minimum(np.random.default_rng(0).zipf(1.5, 200_000), 49_000).astype(
            np.uint32
        )
        + 300
    )
    content = make_shard_file(ids).content
    assert len(content) < 1.3 * len(ids)
    for corrupted in (content[:-1], b"x" + content[1:]):
        with pytest.raises(ValueError, match="token shard"):
            Shard(ByteCountingFile(corrupted))


def test_store_round_trips_all_documents_in_order(
    spark, tmp_path, tokenizer_file, encode, as_if_large
):
    rng = random.Random(7)
    rows = [
        (i * 7 % 100, generate_text(rng, rng.randint(0, 80))) for i in range(100)
    ] + make_edge_case_rows()
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(make_docs_df(spark, rows), tokenizer_file, end_id=1, shard_tokens=500)
    (tmp_path / "a store" / "shards" / "left-by-a-lost-task.dac").write_bytes(b"half")

    stored_rows, token_stream = (
        sorted(store.documents().collect(), key=lambda row: row.start),
        [],
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    for row, doc_tokens in zip(stored_rows, ids):
        assert (row.start, row.n_tokens) == (len(token_stream), len(doc_tokens))
        token_stream += doc_tokens
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert sort_rows(zip((row.doc_id for row in stored_rows), ids)) == sort_rows(
        (row[0], [*encode(row[1]), 1]) for row in rows
    )
    assert store.manifest().count() > 10

    positions = {0, len(token_stream) - 1, *rng.sample(range(20_000), 300)}
    tokens_df = store.tokens_at(
        make_df(spark, position=[*positions, 0, -1, len(token_stream), None])
    )
    assert collect_sorted_rows(tokens_df) == sort_rows(
        (position, token_stream[position]) for position in positions
    )


def test_empty_store_cannot_be_overwritten(spark, tmp_path, tokenizer_file):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_docs_df(spark, []), tokenizer_file, end_id=1)
    assert collect_sorted_rows(store.documents()) == []
    with pytest.raises(FileExistsError):
        store.write(make_docs_df(spark, [(1, "text")]), tokenizer_file, end_id=1)
