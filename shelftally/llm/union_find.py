"""Distributed union-find using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from shelftally.operators.joins import LookupTable
from shelftally.sinks.scratch import materialize


def union_find(edges: DataFrame) -> LookupTable:
    """Map each `node` in the edges `(a, b)` to the `root` that identifies its connected component.

    Each step attaches every set to its lowest-priority neighbour, contracts the edges onto the new
    parents and drops self-loops. Priorities are rehashed at every step. In even steps a set counts as
    its own neighbour, which shrinks any graph by a constant factor; in odd steps it does not, which
    collapses a star immediately. Paths are compressed at the end, from the last step back to the first.
    Every step is materialised to shared storage, and edges of high-degree nodes are aggregated map-side.
    """
    forest = []
    edges = materialize(
        edges.select("a", "b").filter(col("a") != col("b")).hint("rebalance")
    )
    while not edges.isEmpty():
        forest.append(LookupTable(_select_parents(edges, step=len(forest))))
        contracted = find(find(edges, "a", forest[-1]), "b", forest[-1]).filter(
            col("a") != col("b")
        )
        edges = materialize(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )

    roots = forest.pop() if forest else LookupTable(edges.toDF("node", "root"))
    for parents in reversed(forest):
        roots = LookupTable(find(parents.rows, "root", roots))
    return roots


def find(df: DataFrame, column: str, roots: LookupTable) -> DataFrame:
    """Replace each node in `column` with its root. A node missing from `roots` is its own root."""
    joined = roots.extend(df, column, "_root")
    return joined.withColumn(column, coalesce("_root", column)).select(df.columns)


def _select_parents(edges: DataFrame, step: int) -> DataFrame:
    neighbours = (
        "stack(2, a, b, b, a)" if step % 2 else "stack(4, a, b, b, a, a, a, b, b)"
    )
    candidates = edges.selectExpr(f"{neighbours} AS (node, parent)")
    return candidates.groupBy("node").agg(
        min_by("parent", xxhash64(lit(step), "parent")).alias("root")
    )
