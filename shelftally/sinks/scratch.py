"""Materialize intermediate results in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelftally.sinks.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to local disk."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelftally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the application or enclosing `materialize_with_cleanup` ends."""
    return _get_scratch_root(spark).make_temporary(_generate_folder_name())


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute the rows once, write them to Parquet and read them back.

    The copy survives executor loss, truncates the lineage of iterative jobs, and lets Spark
    plan downstream joins from the actual size instead of an estimate.
    """
    return _write_and_read_back(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows"
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and collect aggregate metrics in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return df, observation.get


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job, then delete its intermediate scratch data."""
    path = f"{create_scratch_folder(spark)}/rows"
    with _get_scratch_root(spark).temporary(_generate_folder_name()) as workspace:
        token = _workspace.set(workspace)
        try:
            return _write_and_read_back(job(), path)
        finally:
            _workspace.reset(token)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> Folder:
    return Folder(spark, _workspace.get() or get_shared_folder(spark))


def _generate_folder_name() -> str:
    return f"shelftally-{uuid.uuid4().hex}"
