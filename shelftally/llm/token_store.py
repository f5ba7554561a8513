"""Store a tokenized corpus as binary shards with random access to any token, without decoding adjacent tokens.

A store is a folder with `shards/*.dac` (see `addressable_codes`) and a Parquet `manifest` that lists
each `file` with its `start` in the token stream, `n_tokens` and `n_docs`. Every task attempt writes
to unique file names, and a shard becomes visible only through the manifest, which Spark commits last.
A lost executor therefore leaves orphan files at worst. The folder can be on any file system that both
Spark and PyArrow can access.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shelftally.llm import ragged
from shelftally.llm.addressable_codes import Shard, write_shard
from shelftally.llm.columns import valid_text
from shelftally.llm.tokenizing import (
    Encoder,
    broadcast_tokenizer,
    to_binary_array,
    get_worker_encoder,
)
from shelftally.operators.joins import materialize_lookup, repartition_across_tasks
from shelftally.operators.ranking import with_running_totals
from shelftally.sinks.folders import Folder
from shelftally.sinks.scratch import materialize

SHARD_TOKENS = 1 << 22

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long"


class TokenStore:
    """The token stream of a corpus stored under `path`, with documents in ascending `doc_id` order."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._shards_uri = self._folder.qualified("shards")

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize each text in full, append `end_id`, and write the result to the store.

        A shard holds whole documents and is flushed soon after reaching `shard_tokens`. Null or empty
        text is stored as just `end_id`. Null ids sort first, and rows with duplicate ids are all written,
        ordered by text hash. Other columns are ignored, and empty input produces an empty store.
        Raises `FileExistsError` if the folder already contains a store.
        """
        if self._folder.has("manifest"):
            raise FileExistsError(self._folder.path)
        tokenizer = broadcast_tokenizer(self._spark, tokenizer_file)
        shards_uri = self._shards_uri

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, shards_dir = _resolve_file_system(shards_uri)
            file_system.create_dir(shards_dir)
            shards = _build_shards(
                batches, get_worker_encoder(tokenizer), end_id, shard_tokens
            )
            for shard_idx, (rows, ids, offsets) in enumerate(shards):
                file_name = f"{rows['part'][0].as_py():07}-{shard_idx:06}-{uuid.uuid4().hex}.dac"
                with file_system.open_output_stream(
                    f"{shards_dir}/{file_name}"
                ) as sink:
                    write_shard(sink, rows["doc_id"], ids, offsets)
                yield pa.record_batch(
                    {"file": [file_name], "n_tokens": [len(ids)], "n_docs": [len(rows)]}
                )

        sort_keys = ["doc_id", "text_hash"]
        texts = docs.select(col("doc_id").cast("long"), valid_text().alias("text"))
        partitioned = texts.withColumn(
            "text_hash", xxhash64("text")
        ).repartitionByRange(*sort_keys)
        sorted_docs = partitioned.sortWithinPartitions(sort_keys).select(
            "doc_id", "text", spark_partition_id().alias("part")
        )
        shards = materialize(
            sorted_docs.mapInArrow(
                write_shards, "file string, n_tokens long, n_docs long"
            )
        )
        shard_offsets = with_running_totals(shards, [col("file")], end=col("n_tokens"))
        manifest = shard_offsets.select(
            "file", (col("end") - col("n_tokens")).alias("start"), "n_tokens", "n_docs"
        )
        manifest.write.parquet(self._folder.child("manifest"))

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard."""
        return self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            self._folder.child("manifest")
        )

    def documents(self) -> DataFrame:
        """Read all stored documents as `doc_id`, `start` (offset in the token stream), `n_tokens` and `ids`."""
        shards_uri = self._shards_uri

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, shards_dir = _resolve_file_system(shards_uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with file_system.open_input_file(
                    f"{shards_dir}/{entry['file']}"
                ) as source:
                    shard = Shard(source)
                    doc_ids, offsets = shard.documents()
                    for rows in ragged.batch_slices(np.diff(offsets), 1 << 19):
                        bounds = offsets[rows.start : rows.stop + 1]
                        ids = to_binary_array(
                            shard.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                        )
                        starts = entry["start"] + bounds[:-1]
                        yield pa.record_batch(
                            {
                                "doc_id": doc_ids[rows],
                                "start": starts,
                                "n_tokens": np.diff(bounds),
                                "ids": ids,
                            }
                        )

        return repartition_across_tasks(self.manifest()).mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each distinct `position` in the token stream, dropping out-of-range positions."""
        shards_uri = self._shards_uri

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, shards_dir = _resolve_file_system(shards_uri)
            for batch in batches:
                for file_name in pc.unique(batch["file"]):
                    shard_requests = batch.filter(pc.equal(batch["file"], file_name))
                    with file_system.open_input_file(
                        f"{shards_dir}/{file_name}"
                    ) as source:
                        shard = Shard(source)
                        ids = [
                            int(shard.tokens(offset, offset + 1)[0])
                            for offset in shard_requests["place"].to_pylist()
                        ]
                    yield pa.record_batch(
                        {"position": shard_requests["position"], "token_id": ids}
                    )

        def to_bucket(position):
            return floor(position / SHARD_TOKENS)

        last_position = col("start") + col("n_tokens") - 1
        shard_buckets = materialize_lookup(
            self.manifest().withColumn(
                "zone",
                explode(sequence(to_bucket(col("start")), to_bucket(last_position))),
            )
        )
        requests = (
            positions.select(col("position").cast("long"))
            .distinct()
            .withColumn("zone", to_bucket(col("position")))
        )
        matched = requests.join(shard_buckets, "zone").filter(
            col("position").between(col("start"), last_position)
        )
        locations = matched.select(
            "position", "file", (col("position") - col("start")).alias("place")
        )
        locations_by_file = repartition_across_tasks(
            locations, "file"
        ).sortWithinPartitions("position")
        return locations_by_file.mapInArrow(
            look_up_tokens, "position long, token_id long"
        )


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the rows (without the text column), token ids and offsets of each shard."""
    buffer = []

    def flush_shard() -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        rows, ids, lengths = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_batches(rows),
            np.concatenate(ids),
            ragged.lengths_to_offsets(np.concatenate(lengths)),
        )

    for batch in batches:
        keys = batch.drop_columns("text")
        for rows, ids, offsets in encoder.encode(batch["text"], end_id):
            lengths = np.diff(offsets)
            for chunk in ragged.batch_slices(lengths, shard_tokens):
                buffer.append(
                    (
                        keys[rows][chunk],
                        ids[offsets[chunk.start] : offsets[chunk.stop]],
                        lengths[chunk],
                    )
                )
                if sum(len(ids) for _, ids, _ in buffer) >= shard_tokens:
                    yield flush_shard()
    if buffer:
        yield flush_shard()


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Only the S3 scheme needs rewriting."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
