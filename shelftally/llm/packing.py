"""Bin-pack tokenized documents into training sequences, splitting only documents longer than a sequence.

Spark counts the chunks of each length, `packing_plan` turns that histogram (at most `capacity` entries)
into patterns, and Spark assigns each chunk to a slot by its rank among chunks of the same length.
Packing is therefore planned for the whole corpus at once and does not depend on its partitioning.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from shelftally.llm import ragged
from shelftally.llm.columns import unique_column_name, valid_text
from shelftally.llm.packing_plan import Pattern, plan_sequences
from shelftally.llm.tokenizing import (
    broadcast_tokenizer,
    to_binary_array,
    get_worker_encoder,
)
from shelftally.operators.joins import materialize_lookup
from shelftally.operators.ranking import ascending, with_rank
from shelftally.sinks.scratch import materialize

SEQUENCE_TOKENS = 2048

_SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the result every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`
    and `ids`. A null or empty text yields one chunk containing only `end_id`. Every row is tokenized,
    even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(tokenizer)
        for batch in batches:
            for rows, ids, offsets in encoder.encode(batch["text"], end_id):
                chunk_counts = -(-np.diff(offsets) // capacity)
                doc_idx = ragged.parent_indices(ragged.lengths_to_offsets(chunk_counts))
                chunk_idx = ragged.concat_ranges(
                    np.zeros_like(chunk_counts), chunk_counts
                )
                chunk_offsets = np.append(
                    offsets[doc_idx] + chunk_idx * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_idx * capacity,
                        "length": np.diff(chunk_offsets),
                        "ids": to_binary_array(ids, chunk_offsets),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), valid_text().alias("text"))
    return texts.mapInArrow(
        encode_and_chunk, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk (`doc_id`, `piece`, `length`) a zero-based `sequence_id` and an `offset`, leaving no gaps.

    Chunks of equal length are assigned in `doc_id`, `piece` order, and duplicate rows each get a slot.
    Other columns, including the token ids, are excluded from the ranking and joined back. Existing
    `sequence_id` and `offset` columns are overwritten. Empty input returns no rows.
    Raises `ValueError` if a length is null or not between 1 and `capacity`.
    """
    row_id_col = unique_column_name(chunks, "row")
    chunks = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    metadata = chunks.select(row_id_col, "doc_id", "piece", "length")
    counts = dict(
        metadata.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = materialize_lookup(
        metadata.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(counts, capacity))
        ).coalesce(1)
    )

    ranked = with_rank(metadata, ascending("doc_id", "piece"), by=["length"])
    join_condition = expr(
        "length = slot_length AND rank BETWEEN first_rank AND last_rank"
    )
    assignments = ranked.join(slots, join_condition).selectExpr(
        row_id_col,
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return chunks.join(materialize_lookup(assignments), row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its chunks' `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of chunk ranks to sequence ids and offsets."""
    slots, assigned, first_sequence = [], Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            slots.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T),
        names=_SLOT_FIELDS,
    )
