"""Connected components by graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from shelftally.operators.joins import LookupTable
from shelftally.sinks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`, given undirected edges `(a, b)` of longs.

    Each iteration merges every node into the lowest-hashed node known to be connected to it and
    drops the resulting self-loops. Even using only direct neighbours, rehashing in each iteration
    shrinks any graph by a constant factor on average (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). This implementation resolves connectivity across a whole
    batch of edges, which saves most iterations. The merges are then composed in reverse order to
    get the final labels. Nodes with only self-loops are omitted.
    """
    merges = []
    while True:
        edges = edges.filter(col("a") != col("b"))
        edges = materialize(
            edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
        merges.append(LookupTable(_choose_merges(edges, step=len(merges))))
        edges = _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])

    if not merges:
        return edges.toDF("node", "component")
    labels = merges.pop()
    for previous_merge in reversed(merges):
        labels = LookupTable(_relabel(previous_merge.rows, "component", labels))
    return labels.rows


def _choose_merges(edges: DataFrame, step: int) -> DataFrame:
    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, a_hash, b_hash = (column.to_numpy() for column in batch.columns)
            # Hashing a long is collision-free, so this indexes the nodes in hash order.
            hashes, first_idx, endpoints = np.unique(
                np.append(a_hash, b_hash), return_index=True, return_inverse=True
            )
            nodes = np.append(a, b)[first_idx]
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch(
                [nodes, nodes[parent], hashes[parent]], ["node", "leader", "hash"]
            )

    hashed = edges.select(
        "a", "b", *[xxhash64(lit(step), name).alias(f"{name}_hash") for name in "ab"]
    )
    batch_roots = hashed.mapInArrow(
        find_batch_roots, "node bigint, leader bigint, hash bigint"
    )
    return batch_roots.groupBy("node").agg(min_by("leader", "hash").alias("component"))


def _relabel(df: DataFrame, column: str, labels: LookupTable) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = labels.extend(df, column, "_label")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)
