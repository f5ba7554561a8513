"""Incremental exact deduplication against a digest index persisted across batches. Runs entirely in the JVM."""

import hashlib
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
)

from shelftally.operators.joins import join_summary
from shelftally.sinks.folders import Folder
from shelftally.sinks.scratch import materialize

_BUCKETS_FILE = "buckets.txt"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text after lowercasing A-Z. Null is treated as empty."""
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return unhex(sha2(coalesce(lowercased, lit("")), 256))


class DigestIndex:
    """Persistent index from the `digest` of each text seen so far to the `keep_id` of its retained document.

    Stored as a Parquet table under `path`, bucketed and sorted by digest, so a batch can be joined
    without shuffling the index. `buckets` applies only when the index is created, and defaults to
    the session's shuffle partition count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.has(_BUCKETS_FILE):
            folder.publish_text(
                _BUCKETS_FILE,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.buckets = int(folder.read_text(_BUCKETS_FILE))
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(folder.path.encode()).hexdigest()[:24]}"
        )
        location = folder.child("digests").replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        if not folder.has("digests"):
            self._append(spark.range(0).select(lit(b""), "id"))

    def read(self) -> DataFrame:
        """Refresh the table and return the current index entries."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return digests.join(self.read().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch against itself and all previous batches, and append its new digests.

        Returns one row per input row: `doc_id`, `keep_id`, `group_size` (rows in this batch with the same
        text), `kept` and `digest`. An indexed text retains its existing `keep_id`; a new text uses the
        largest id. Idempotent: adding a batch again leaves the index unchanged and returns the same rows.

        Null and empty texts are equal. Non-null ids take precedence over null. Rows with the same id and
        text get the same result. Other columns are ignored, and an empty batch returns no rows.
        """
        digests = materialize(
            docs.select(
                col("doc_id").cast("long"), text_digest(col("text")).alias("digest")
            )
        )
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        # Materialize so Spark cannot push the anti-join below the aggregation, where hot digests would skew it.
        groups = materialize(groups)
        new_groups = materialize(self.unseen(groups))
        existing_groups = groups.drop("keep_id").join(
            self.read().hint("merge"), "digest"
        )
        results = join_summary(
            digests,
            new_groups.unionByName(existing_groups),
            ["digest"],
            weight="group_size",
        )
        self._append(
            new_groups.select("digest", "keep_id").repartition(self.buckets, "digest")
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id"))
        return results.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def _append(self, entries: DataFrame) -> None:
        entries.write.insertInto(self._table)
