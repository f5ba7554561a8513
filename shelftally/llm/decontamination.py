"""Detect benchmark passages in training documents using suffix arrays, and remove contaminated documents.

Each task builds a suffix array per shard of its documents and searches it with every suffix of every
benchmark item. The documents are never shuffled, so duplicates and skewed sources add no overhead.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from shelftally.llm import ragged
from shelftally.llm.columns import unique_column_name
from shelftally.llm.suffix_array import SEPARATOR_ID, SuffixArray
from shelftally.llm.texts import Words, make_text_udf
from shelftally.operators.ranking import with_running_totals
from shelftally.sinks.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_SCAN_TYPE = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
_ITEM_OVERHEAD_BYTES = 16


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the verbatim overlaps between each row of `docs_df` and `benchmark_df` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. `matches`,
    sorted by `start`, lists every maximal run of at least `window` words shared with an item, and every
    full occurrence of a shorter item. Positions are zero-based word offsets. The other output columns
    are `doc_id`, `n_words`, `n_hit` (words covered by any match), `longest_match`, `item_ids` (sorted
    strings) and `contaminated`.

    The benchmark is broadcast in blocks of about `block_bytes`, with one pass over the documents per
    block. Null and empty texts have no words and match nothing. Items are deduplicated, and a null item
    id becomes the empty string. Null or duplicate document ids and extra columns do not affect matching.
    """
    scanned_df = _with_contamination_scan(
        docs_df.select("doc_id", "text"), benchmark_df, window, block_bytes, "scan"
    )
    matches = col("matches")
    return scanned_df.select(
        "doc_id", "scan.n_words", sort_array("scan.matches").alias("matches")
    ).withColumns(
        {
            "n_hit": _count_covered_words(matches),
            "longest_match": zeroifnull(array_max(matches["length"])),
            "item_ids": sort_array(array_distinct(matches["item_id"])),
            "contaminated": F.size(matches) > 0,
        }
    )


def remove_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of `docs_df` that `find_contamination` flags, leaving the rest unchanged."""
    scan_col = unique_column_name(docs_df, "scan")
    return (
        _with_contamination_scan(docs_df, benchmark_df, window, block_bytes, scan_col)
        .filter(F.size(f"{scan_col}.matches") == 0)
        .drop(scan_col)
    )


def _with_contamination_scan(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    block_bytes: int,
    scan_col: str,
) -> DataFrame:
    for block_idx, block_df in enumerate(_split_benchmark(benchmark_df, block_bytes)):
        scan = _build_block_searcher(block_df, window)(col("text"))
        if block_idx:
            docs_df = materialize(docs_df)
            scan = scan.withField(
                "matches", concat(f"{scan_col}.matches", scan["matches"])
            )
        docs_df = docs_df.withColumn(scan_col, scan)
    return docs_df


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Yield the deduplicated items in one or more blocks, each exceeding `block_bytes` by at most one item."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    size = octet_length("item_id") + octet_length("text") + _ITEM_OVERHEAD_BYTES
    items_df, metrics = materialize_with_metrics(
        benchmark_df.select(item_id, "text").dropna().distinct(), size=F.sum(size)
    )
    n_blocks = ceil((metrics["size"] or 0) / block_bytes)
    if n_blocks <= 1:
        yield items_df
        return
    cumulative_df = materialize(
        with_running_totals(items_df, [col("item_id")], end=size)
    )
    for block_idx in range(n_blocks):
        yield cumulative_df.filter(
            col("end").between(
                block_idx * block_bytes + 1, (block_idx + 1) * block_bytes
            )
        )


def _build_block_searcher(
    block_df: DataFrame, window: int
) -> Callable[[Column], Column]:
    """Encode and broadcast one benchmark block, and return a UDF that searches texts for its passages."""
    items = block_df.select("item_id", "text").toArrow()
    words = Words.of(items["text"].combine_chunks())
    vocabulary = pc.unique(words.spellings())
    query, item_offsets = _encode_words(words, vocabulary)
    min_lengths = np.repeat(np.minimum(words.counts, window), words.counts + 1)
    block_broadcast = block_df.sparkSession.sparkContext.broadcast(
        (
            items["item_id"].combine_chunks(),
            vocabulary,
            query,
            item_offsets,
            min_lengths,
        )
    )

    def search_shard(texts: pa.Array) -> pa.Array:
        item_ids, vocabulary, query, item_offsets, min_lengths = block_broadcast.value
        words = Words.of(texts)
        shard, doc_offsets = _encode_words(words, vocabulary)
        raw_matches = SuffixArray(shard).maximal_matches(query, min_lengths)
        shard_starts, query_starts, lengths = raw_matches[
            np.argsort(raw_matches[:, 0])
        ].T
        doc_idx = np.searchsorted(doc_offsets, shard_starts, "right") - 1
        item_idx = np.searchsorted(item_offsets, query_starts, "right") - 1
        matches = ragged.to_structs(
            start=shard_starts - doc_offsets[doc_idx],
            length=lengths,
            item_id=item_ids.take(item_idx),
            item_start=query_starts - item_offsets[item_idx],
        )
        return ragged.to_structs(
            n_words=words.counts,
            matches=ragged.to_lists(
                matches, np.searchsorted(shard_starts, doc_offsets)
            ),
        )

    return make_text_udf(search_shard, _SCAN_TYPE, SHARD_BYTES)


def _encode_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as word ids with a separator after each text, and return the ids and text offsets.

    Out-of-vocabulary words cannot be part of a match, so they are also encoded as separators.
    """
    word_ids = (
        pc.index_in(words.spellings(), vocabulary)
        .fill_null(SEPARATOR_ID - 1)
        .to_numpy()
        + 1
    )
    return np.insert(
        word_ids, words.offsets[1:], SEPARATOR_ID
    ), ragged.lengths_to_offsets(words.counts + 1)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start."""

    def make_state(count: Column, end: Column) -> Column:
        return struct(count.cast("long").alias("count"), end.cast("long").alias("end"))

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return make_state(
            acc["count"] + end - greatest(acc["end"], match["start"]), end
        )

    return aggregate(
        matches, make_state(lit(0), lit(0)), merge_match, lambda acc: acc["count"]
    )
