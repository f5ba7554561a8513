"""A versioned Parquet table that stays consistent if a job is interrupted mid-update."""

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelftally.sinks.folders import Folder

_COMMIT_MARKER_FILE = "_FINISHED.json"
_UNPARTITIONED_KEY = ""
_VERSIONS_PER_SERIES = 1000


class _CommitMarker(NamedTuple):
    version: int
    version_by_partition: dict[str, int]
    progress: dict[str, Any]


class VersionedTable:
    """A Parquet table whose partitions are replaced atomically, together with the job's progress metadata.

    Overwriting in place can leave a day partially written, and cannot mark input as processed in
    the same commit as the rows. So each update is an ordinary Spark write into a new `version=N`
    folder, followed by a commit marker that maps each partition to its version. An update without
    a marker is ignored. Nothing is deleted; `list_superseded_folders` lists what may be expired.
    Versions are grouped into `series=N` folders of 1,000, so finding the latest needs only a few listings.

    Supports one writer at a time. `subfolders` are additional partition columns within each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        subfolders: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._subfolders = subfolders

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return _read_latest_marker(self._folder).version > 0

    def progress(self) -> dict[str, Any]:
        """Return the metadata that committed updates recorded about the input they processed."""
        return dict(_read_latest_marker(self._folder).progress)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions, as strings."""
        return sorted(_read_latest_marker(self._folder).version_by_partition)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in `rows`, as strings."""
        values_df = (
            rows.select(self._partition_by)
            .distinct()
            .select(col(self._partition_by).cast("string"))
        )
        return sorted(value for (value,) in values_df.collect())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later updates do not affect it."""
        versions = _read_latest_marker(self._folder).version_by_partition
        selected_partitions = (
            versions.keys() if partitions is None else versions.keys() & set(partitions)
        )
        if not selected_partitions:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(null_columns).limit(0)
        paths = [
            self._location(versions[value], value)
            for value in sorted(selected_partitions)
        ]
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(self._schema.names)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] = (),
        progress: Mapping[str, Any] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in `rows`, or the whole table if it is unpartitioned.

        Any of `partitions` that receives no rows is cleared, and `progress` is merged into the existing
        progress metadata. `rebalance` costs a shuffle to write fewer, evenly sized files; disable it
        if the rows are already partitioned by the partition column.
        """
        last_marker = _read_latest_marker(self._folder)
        version = next(
            v
            for v in count(last_marker.version + 1)
            if not self._folder.has(_format_version_path(v))
        )
        written = self._write(rows, _format_version_path(version), rebalance)
        cleared = set(partitions)
        retained = {
            value: v
            for value, v in last_marker.version_by_partition.items()
            if value not in cleared
        }
        marker = _CommitMarker(
            version,
            retained | dict.fromkeys(written, version),
            {**last_marker.progress, **(progress or {})},
        )
        self._folder.publish_text(
            f"{_format_version_path(version)}/{_COMMIT_MARKER_FILE}",
            json.dumps(marker._asdict()),
        )

    def _write(self, rows: DataFrame, name: str, rebalance: bool) -> list[str]:
        rows = rows.select(
            [
                col(field.name).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
        )
        if not self._partition_by:
            rows.write.parquet(self._folder.child(name))
            return [_UNPARTITIONED_KEY]
        if (
            rebalance
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            rows = rows.hint("rebalance", self._partition_by)
        rows.write.partitionBy(self._partition_by, *self._subfolders).parquet(
            self._folder.child(name)
        )
        return [
            folder.rpartition("=")[2]
            for folder in self._folder.find(f"{name}/{self._partition_by}=*")
        ]

    def _location(self, version: int, value: str) -> str:
        partition_suffix = (
            f"/{self._partition_by}={value}" if self._partition_by else ""
        )
        return self._folder.child(_format_version_path(version) + partition_suffix)


def is_versioned_table(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds versions, and so must not be read as plain Parquet."""
    return any(Folder(spark, path).find("series=*"))


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the version folders that a table no longer references, for use by a retention policy."""
    folder = Folder(spark, path)
    marker = _read_latest_marker(folder)
    referenced_paths = set(
        map(_format_version_path, marker.version_by_partition.values())
    )
    older_paths = (
        name
        for name in folder.find("series=*/version=*")
        if name < _format_version_path(marker.version)
    )
    return [folder.child(name) for name in older_paths if name not in referenced_paths]


def _format_version_path(version: int) -> str:
    return f"series={version // _VERSIONS_PER_SERIES:07d}/version={version:010d}"


def _read_latest_marker(folder: Folder) -> _CommitMarker:
    for series in folder.find("series=*", descending=True):
        for name in folder.find(f"{series}/version=*", descending=True):
            if folder.has(f"{name}/{_COMMIT_MARKER_FILE}"):
                return _CommitMarker(
                    **json.loads(folder.read_text(f"{name}/{_COMMIT_MARKER_FILE}"))
                )
    return _CommitMarker(0, {}, {})
