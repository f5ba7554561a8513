"""Approximate nearest neighbour search by Jaccard similarity, at a cost linear in the number of sets.

When a few items occur in almost every set, all sets overlap and a self-join on the item would
produce every pair. Instead, sets are sorted by MinHash signature and compared within a sliding
window. The neighbour lists are then refined with two-hop candidates until they converge
(NN-Descent: Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic
similarity measures", 2011). The result is validated against `exact_neighbours` on a sample of probe
sets, and the search is widened until it meets the quality threshold. Every reported similarity is exact.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelftally.operators.joins import (
    find_hot_keys,
    join_lookup,
    join_salted,
    join_summary,
    union_all,
)
from shelftally.operators.packed_sets import pack_set, intersection_size
from shelftally.operators.ranking import highest, ranked_top_n, top_n, with_rank
from shelftally.sinks.scratch import materialize, materialize_with_metrics

_NUM_ORDERINGS = 6
_NUM_SIZE_BUCKETED_ORDERINGS = 4
_HASHES_PER_ORDERING = 3
_EXTRA_NEIGHBOURS = 3
_MAX_PROBES = 1000
_PAIRS_PER_SALT = 128
# The estimated similarity share must exceed its threshold by this many standard errors.
_CONFIDENCE_Z_SCORE = 3


def nearest_neighbours(
    members: DataFrame,
    n: int,
    min_share: float = 0.85,
    probes: int = 48,
    min_gain: float = 0.03,
    items_per_slice: int = 4096,
) -> DataFrame:
    """Return up to `n` `(owner, rank, peer, similarity)` rows for each set defined by `(owner, item)` rows.

    Peers share at least one item, and fewer than `n` are returned only if no other set overlaps. Ties
    are broken by ascending peer. Once an iteration improves total similarity by at most the fraction
    `min_gain`, the total is compared with the exact one for `probes` sampled owners. If the lower
    confidence bound on that ratio is below `min_share`, the search continues with twice the window
    size, eventually covering every pair.
    """
    members = materialize(members.distinct())
    signatures = materialize(_compute_minhash_signatures(members))
    sizes = signatures.select("owner", "size")
    members_with_size = join_summary(members, sizes, ["owner"], weight="size")
    slices = materialize(
        _slice_sets(_index_items_by_frequency(members_with_size), items_per_slice)
    )
    ranked_sets = _rank_by_signatures(signatures)
    ground_truth = materialize(_exact_neighbours(members, sizes, n, probes))
    scored_batches = []

    def update_graph(
        pairs: DataFrame, max_neighbours: int, prev_graph: DataFrame | None = None
    ) -> tuple[DataFrame, float]:
        unscored_pairs = materialize(
            pairs.join(union_all(scored_batches), ["a", "b"], "left_anti")
            if scored_batches
            else pairs
        )
        scored_batches.append(
            materialize(_with_similarity(unscored_pairs, slices, items_per_slice))
        )
        # A pruned edge can only re-enter the graph when `max_neighbours` increases.
        edges = (
            _to_bidirectional_edges(union_all(scored_batches))
            if prev_graph is None
            else _to_bidirectional_edges(scored_batches[-1]).unionByName(
                prev_graph.drop("rank")
            )
        )
        top_edges = ranked_top_n(
            edges, highest("similarity", "b.owner"), max_neighbours, ["a"]
        )
        graph, metrics = materialize_with_metrics(
            top_edges, quality=F.sum(when(col("rank") <= n, col("similarity")))
        )
        return graph, metrics["quality"] or 0.0

    for search_round in count():
        max_neighbours = n + _EXTRA_NEIGHBOURS * (search_round + 1)
        graph, quality = update_graph(
            _find_pairs_within_window(ranked_sets, (n + 1) // 2 << search_round),
            max_neighbours,
        )
        incomplete_owners = sizes.select("owner").join(
            graph.filter(col("rank") == n).select("a.owner"), "owner", "left_anti"
        )
        if not search_round and not incomplete_owners.isEmpty():
            graph, quality = update_graph(
                _find_shared_item_pairs(members_with_size, incomplete_owners, n),
                max_neighbours,
                graph,
            )
        prev_quality = 0.0
        while quality > prev_quality * (1 + min_gain):
            prev_quality, (graph, quality) = quality, update_graph(
                _find_two_hop_pairs(graph), max_neighbours, graph
            )
        neighbours = graph.filter(col("rank") <= n).select(
            "a.owner", "rank", col("b.owner").alias("peer"), "similarity"
        )
        if _similarity_share_lower_bound(neighbours, ground_truth) >= min(
            min_share, 1 - 1e-9
        ):
            return neighbours


def exact_neighbours(members: DataFrame, n: int, probes: int) -> DataFrame:
    """Return the ground truth for `nearest_neighbours` on `probes` owners sampled by hash.

    Every set is compared with every probe, so the join fan-out is at most `probes` per member row.
    """
    members = materialize(members.distinct())
    return _exact_neighbours(
        members,
        materialize(members.groupBy("owner").agg(F.count("*").alias("size"))),
        n,
        probes,
    )


def _similarity_share_lower_bound(
    neighbours: DataFrame, ground_truth: DataFrame
) -> float:
    """Estimate a lower confidence bound on the ratio of approximate to exact total similarity from the probes."""
    exact_sums = ground_truth.groupBy("owner").agg(F.sum("similarity").alias("best"))
    approx_sums = neighbours.groupBy("owner").agg(F.sum("similarity").alias("got"))
    probe_sums = (
        exact_sums.join(approx_sums, "owner", "left").fillna(0.0, ["got"]).collect()
    )
    if not probe_sums:
        return 1.0
    exact_total = sum(row.best for row in probe_sums)
    share = sum(row.got for row in probe_sums) / exact_total
    return (
        share
        - _CONFIDENCE_Z_SCORE
        * math.hypot(*[row.got - share * row.best for row in probe_sums])
        / exact_total
    )


def _exact_neighbours(
    members: DataFrame, sizes: DataFrame, n: int, probes: int
) -> DataFrame:
    if probes > _MAX_PROBES:
        raise ValueError(f"at most {_MAX_PROBES} probes")
    probe_owners = broadcast(sizes.orderBy(xxhash64("owner"), "owner").limit(probes))
    item_summary = (
        members.join(probe_owners, "owner", "left")
        .groupBy("item")
        .agg(
            F.count("*").alias("holders"),
            collect_list(when(col("size").isNotNull(), struct("owner", "size"))).alias(
                "probes"
            ),
        )
    )
    overlaps = (
        join_summary(
            members.toDF("peer", "item"),
            item_summary,
            ["item"],
            "holders",
            where=F.size("probes") > 0,
        )
        .select("peer", inline("probes"))
        .filter(col("owner") != col("peer"))
        .groupBy("owner", "size", "peer")
        .agg(F.count("*").alias("shared"))
        .join(sizes.toDF("peer", "peer_size"), "peer")
        .withColumn(
            "similarity", _jaccard(col("shared"), col("size"), col("peer_size"))
        )
    )
    ranked = ranked_top_n(overlaps, highest("similarity", "peer"), n, ["owner"])
    return ranked.select("owner", "rank", "peer", "similarity")


def _jaccard(shared_count: Column, size: Column, other_size: Column) -> Column:
    return shared_count / (size + other_size - shared_count)


def _compute_minhash_signatures(members: DataFrame) -> DataFrame:
    def build_signature(ordering: int) -> Column:
        seeds = range(
            ordering * _HASHES_PER_ORDERING, (ordering + 1) * _HASHES_PER_ORDERING
        )
        return array(*[F.min(xxhash64(lit(seed), "item")) for seed in seeds])

    signatures = array(*map(build_signature, range(_NUM_ORDERINGS)))
    return members.groupBy("owner").agg(
        F.count("*").alias("size"), signatures.alias("signatures")
    )


def _slice_count(size: Column, items_per_slice: int) -> Column:
    """Return a power-of-two slice count, so each slice of a larger set maps to one slice of a smaller set."""
    return F.pow(2, greatest(ceil(log2(size / items_per_slice)), lit(0))).cast("long")


def _index_items_by_frequency(members: DataFrame) -> DataFrame:
    """Replace each item with its frequency rank to keep `pack_set` deltas small regardless of the original ids."""
    item_counts = materialize(
        members.groupBy("item").agg(F.count("*").alias("holders"))
    )
    ranked = join_summary(
        members,
        with_rank(item_counts, highest("holders", "item")),
        ["item"],
        weight="holders",
    )
    return ranked.withColumn("item", col("rank")).select(members.columns)


def _slice_sets(members_with_size: DataFrame, items_per_slice: int) -> DataFrame:
    """Split each set into arrays of bounded length by item hash."""
    slice_id = pmod(xxhash64("item"), _slice_count(col("size"), items_per_slice))
    return members_with_size.groupBy("owner", slice_id.alias("slice")).agg(
        collect_list("item").alias("items")
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and deduplicate, with the smaller set as `a`. Each set is a `(size, owner)` struct."""
    non_self_pairs = pairs.filter(col("a") != col("b"))
    return non_self_pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _rank_by_signatures(signatures: DataFrame) -> DataFrame:
    """Return each set `a` with its `rank` in every `ordering`.

    Sets of very different sizes cannot be similar, so most orderings sort by size bucket first, each
    with different bucket boundaries.
    """
    ordering = col("ordering")
    size_bucket = when(
        ordering < _NUM_SIZE_BUCKETED_ORDERINGS,
        floor(log2("a.size") + ordering / _NUM_SIZE_BUCKETED_ORDERINGS),
    )
    exploded = signatures.select(
        struct("size", "owner").alias("a"),
        posexplode("signatures").alias("ordering", "signature"),
    )
    return with_rank(exploded, [size_bucket, col("signature"), col("a")], ["ordering"])


def _find_pairs_within_window(ranked_sets: DataFrame, window_size: int) -> DataFrame:
    """Return pairs of sets whose ranks differ by at most `window_size` in at least one ordering."""
    following_ranks = explode(
        sequence(col("rank") + 1, col("rank") + window_size)
    ).alias("rank")
    candidates = ranked_sets.select("ordering", "rank", col("a").alias("b"))
    return _canonicalize_pairs(
        ranked_sets.select("ordering", "a", following_ranks).join(
            candidates.hint("merge"), ["ordering", "rank"]
        )
    )


def _find_shared_item_pairs(
    members_with_size: DataFrame, owners: DataFrame, n: int
) -> DataFrame:
    """Pair each of `owners` with `n` peers (or all, if fewer), covering overlaps too small for MinHash.

    The `n + 1` smallest sets per item are sufficient, and gain the most similarity from one shared item.
    """
    item_sets = members_with_size.select(
        "item", "owner", struct("size", "owner").alias("a")
    )
    smallest_sets = top_n(
        item_sets.select("item", col("a").alias("b")), [col("b")], n + 1, ["item"]
    )
    inverted_index = smallest_sets.groupBy("item").agg(
        collect_list("b").alias("holders")
    )
    overlaps = (
        join_lookup(
            item_sets.join(owners, "owner", "left_semi"), inverted_index, ["item"]
        )
        .select("a", explode("holders").alias("b"))
        .filter(col("a") != col("b"))
        .groupBy("a", "b")
        .agg(_jaccard(F.count("*"), col("a.size"), col("b.size")).alias("at_least"))
    )
    return _canonicalize_pairs(
        top_n(overlaps, highest("at_least", "b.owner"), n, ["a"])
    )


def _find_two_hop_pairs(graph: DataFrame) -> DataFrame:
    """Return two-hop pairs along outgoing edges only, to avoid pairing all sets that point to the same hub."""
    first_hop = graph.select("a", col("b.owner").alias("via"))
    second_hop = graph.groupBy(col("a.owner").alias("via")).agg(
        collect_list("b").alias("onward")
    )
    return _canonicalize_pairs(
        join_lookup(first_hop, second_hop, ["via"]).select(
            "a", explode("onward").alias("b")
        )
    )


def _with_similarity(
    pairs: DataFrame, slices: DataFrame, items_per_slice: int
) -> DataFrame:
    """Add Jaccard similarity. Sets are packed because one copy per pair would otherwise dominate shuffle volume."""
    slices = slices.withColumn("items", pack_set("items"))
    num_slices_a, num_slices_b = (
        _slice_count(col(f"{side}.size"), items_per_slice) for side in "ab"
    )
    hot_keys = find_hot_keys(
        pairs.select(explode(array("a.owner", "b.owner"))), _PAIRS_PER_SALT
    )
    slices_a = join_salted(
        pairs.withColumn("owner", col("a.owner")),
        slices,
        ["owner"],
        hot_keys,
        salt_by="b",
    ).select(
        "a",
        "b",
        col("b.owner").alias("owner"),
        explode(sequence("slice", num_slices_b - 1, num_slices_a)).alias("slice"),
        col("items").alias("other_items"),
    )
    slice_pairs = join_salted(
        slices_a, slices, ["owner", "slice"], hot_keys, salt_by="a"
    )
    shared_count = F.sum(intersection_size("other_items", "items"))
    similarity = _jaccard(shared_count, col("a.size"), col("b.size"))
    return slice_pairs.groupBy("a", "b").agg(similarity.alias("similarity"))


def _to_bidirectional_edges(scored_pairs: DataFrame) -> DataFrame:
    edges = inline(
        array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
    )
    return scored_pairs.filter(col("similarity") > 0).select(edges, "similarity")
