"""Shared utilities for the linear text classifiers: a sparse matrix, bounded training samples and an optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, xxhash64

from shelftally.llm import ragged
from shelftally.llm.columns import valid_text
from shelftally.llm.texts import make_text_udf
from shelftally.operators.joins import materialize_lookup
from shelftally.sinks.scratch import materialize


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix with one row per text. Row `i` spans `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) index pairs."""
        cells, counts = np.unique(rows << 32 | columns, return_counts=True)
        offsets = np.searchsorted(cells, np.arange(num_rows + 1) << 32)
        return cls(cells.astype(np.int32), counts.astype(np.float32), offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`, given one weight per column."""
        return ragged.segment_sums(weights[self.columns] * self.values, self.offsets)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return `X.T @ row_weights`, the weighted sum of all rows."""
        total = np.zeros(num_columns)
        lengths = np.diff(self.offsets)
        for row_slice in ragged.batch_slices(lengths, 1 << 20):
            cell_slice = slice(
                self.offsets[row_slice.start], self.offsets[row_slice.stop]
            )
            scaled = (
                np.repeat(row_weights[row_slice], lengths[row_slice])
                * self.values[cell_slice]
            )
            total += np.bincount(self.columns[cell_slice], scaled, num_columns)
        return total


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the labelled data collected to the driver for training: row count and total feature entries."""

    rows: int = 20_000
    cells: int = 4_000_000


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_ids: int | None = None
) -> DataFrame:
    """Join documents to `labels` (`doc_id`, `label`) and return `doc_id`, `text` and `label`.

    Null ids and null labels are dropped, and an id with several labels gets the highest. If `max_ids`
    is set, up to that many ids are sampled by hash from those with a matching document.
    """
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    if max_ids is not None:
        labels = (
            labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_ids)
        )
    return docs.select("doc_id", valid_text().alias("text")).join(
        materialize_lookup(labels), "doc_id"
    )


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    limits: SampleLimit,
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels for a deterministic sample of full documents, as large as `limits` allows."""

    def extract_features(texts: pa.Array) -> pa.Array:
        rows = featurize(texts)
        return ragged.to_structs(
            columns=ragged.to_lists(rows.columns, rows.offsets),
            values=ragged.to_lists(rows.values, rows.offsets),
        )

    candidates = (
        labelled_texts(docs, labels, limits.rows)
        .withColumn("draw", xxhash64("doc_id", "text"))
        .distinct()
    )
    features = make_text_udf(
        extract_features, "columns array<int>, values array<float>"
    )("text")
    candidates = materialize(
        candidates.select("draw", "label", features.alias("row")).select(
            "draw", "label", "row.*"
        )
    )

    sizes = (
        candidates.select("draw", size("columns").alias("cells"))
        .orderBy("draw")
        .limit(limits.rows)
        .toArrow()
    )
    hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["cells"].to_numpy()) <= limits.cells
    ]
    sample = (
        candidates.filter(col("draw") <= (int(hashes[-1]) if len(hashes) else None))
        .toArrow()
        .sort_by("draw")
    )
    columns, offsets = ragged.from_lists(sample["columns"].combine_chunks())
    values, _ = ragged.from_lists(sample["values"].combine_chunks())
    return SparseRows(columns, values, offsets), sample["label"].to_numpy()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize `objective`, which returns a value and its gradient, using L-BFGS with a backtracking line search."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(dot(step, direction) / dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= dot(step, grad_diff) / dot(grad_diff, grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - dot(grad_diff, direction) / dot(step, grad_diff)
            ) * step

        for num_backtracks in range(30):
            step = direction / 2**num_backtracks
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * dot(gradient, step):
                break
        if not value - new_value > 1e-6 * abs(value):
            break
        if dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the inner product without BLAS, whose threads stall when competing with Spark for CPU."""
    return np.einsum("i,i", a, b)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
