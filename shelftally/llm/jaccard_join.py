"""Jaccard similarity self-join of documents on word shingles, with Bayesian pruning of MinHash candidates.

1. Documents with identical shingle sets are deduplicated to one representative, whose id is `text`.
2. MinHash LSH assigns texts to buckets. A bucket's leader is its lowest text id. Buckets with the same
   leader form a group (`circle`), so a text is shuffled once per leader rather than once per band.
3. Each group is split into blocks of bounded size, and each pair of blocks is a tile processed by one
   task. A candidate pair belongs to the group of its first shared bucket, so it is compared only once.
4. Within a tile, MinHash values are compared incrementally, pairs that are unlikely to reach the
   threshold are pruned, and the rest are verified against their full shingle sets.

Pairs are never materialized as rows: a tile emits only per-text link counts and a spanning forest.
Shingles are identified by 64-bit hashes, and shingle sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline_outer,
    least,
    lit,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from shelftally.llm import ragged
from shelftally.llm.bayes_pruning import intersection_sizes, prune, pruning_schedule
from shelftally.llm.columns import document_key, unique_column_name
from shelftally.llm.texts import Words, rolling_hashes, mix64, make_text_udf
from shelftally.llm.union_find import find
from shelftally.operators.components import connected_components
from shelftally.operators.joins import LookupTable, materialize_lookup, join_summary
from shelftally.sinks.scratch import materialize

# Per-row size of the signature and bucket leaders in a tile, measured in shingles.
_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class JaccardSearch:
    """Similarity threshold and search parameters for linking documents.

    With the defaults, LSH banding misses one in 20,000 pairs exactly at the threshold, and pruning
    misses even fewer. At a similarity of 0.85, the combined false negative rate is below one in a million.
    The block sizes bound per-task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    pruning_values: int = 128
    pruning_step: int = 32
    tolerance: float = 1e-5
    block_texts: int = 384
    block_shingles: int = 1 << 19


def link_documents(
    docs: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Return each row's `doc_id`, `n_links`, and the `class_id` and `class_size` of its connected component.

    `n_links` counts all other rows whose similarity meets the threshold, including duplicates.
    `class_id` is the lowest id in the cluster, with nulls first. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. A text shorter than a shingle forms one shingle.
    A text without words links only to identical texts, and null is treated as empty. Repeated rows count
    as duplicates of each other. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_clusters(docs, search, _find_all_links).select(
        "document.doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        "n_links",
    )


def deduplicate_by_cluster(
    docs: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Return one unchanged row per `link_documents` cluster, keeping the lowest id."""
    key_col = unique_column_name(docs, "document")
    keep_col = unique_column_name(docs, "stays")
    duplicates = _compute_clusters(docs, search, _find_spanning_links).filter(
        col("class_size") > 1
    )
    flags = duplicates.groupBy(
        "document", (col("document") == col("first")).alias("stays")
    ).count()
    flags = materialize_lookup(
        flags.filter(~col("stays") | (col("count") > 1))
        .drop("count")
        .toDF(key_col, keep_col)
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    deduplicated = keyed_docs.join(
        flags.filter(col(keep_col)), key_col, "left_semi"
    ).dropDuplicates([key_col])
    return (
        keyed_docs.join(flags, key_col, "left_anti")
        .unionByName(deduplicated)
        .drop(key_col)
    )


def _compute_clusters(
    docs: DataFrame, search: JaccardSearch, find_links: Callable[..., DataFrame]
) -> DataFrame:
    """Return each row's `document` key, its cluster's `first` document and `class_size`, and the `n_links` found."""
    docs = docs.select(document_key().alias("document"), col("text").alias("content"))
    sketches = materialize(
        docs.withColumn("sketch", _compute_lsh_sketch(col("content"), search)).select(
            "document", "sketch.*"
        )
    )
    distinct_sketches = sketches.groupBy("low", "high").agg(
        F.min("document").alias("first"),
        F.count("*").alias("copies"),
        *[first(name).alias(name) for name in ("size", "buckets")],
    )
    texts = materialize(
        distinct_sketches.withColumn("text", monotonically_increasing_id())
    )

    tile_links = find_links(_get_candidate_texts(docs, texts, search), search)
    link_counts = LookupTable(
        tile_links.groupBy("text").agg(F.sum("links").alias("links"))
    )
    texts = link_counts.extend(texts.drop("size", "buckets"), "text", "links")
    texts = materialize(_with_cluster_id(texts, tile_links))

    clusters = texts.groupBy("class").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    texts = join_summary(texts.drop("first"), clusters, ["class"], weight="class_size")
    n_links = zeroifnull("links") + col("copies") - 1
    summary = texts.select(
        "low", "high", "copies", "first", "class_size", n_links.alias("n_links")
    )
    return join_summary(
        sketches.select("document", "low", "high"),
        summary,
        ["low", "high"],
        weight="copies",
    )


def _with_cluster_id(texts: DataFrame, tile_links: DataFrame) -> DataFrame:
    components = LookupTable(
        connected_components(tile_links.selectExpr("text AS a", "anchor AS b"))
    )
    return find(texts.withColumn("class", col("text")), "class", components)


def _get_candidate_texts(
    docs: DataFrame, texts: DataFrame, search: JaccardSearch
) -> DataFrame:
    """Return texts that share an LSH bucket, with their `content`, groups (`circles`) and per-band `leaders`."""
    entries = texts.select("text", posexplode("buckets").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("text").alias("leader"), F.count("*").alias("members")
    )
    collisions = join_summary(
        entries, buckets.filter(col("members") > 1), ["bucket"], weight="members"
    )
    leaders = collisions.groupBy("text").agg(
        map_from_entries(collect_list(struct("band", "leader"))).alias("led")
    )
    candidates = texts.join(leaders.hint("merge"), "text").selectExpr(
        "first AS document",
        "text",
        "copies",
        "size",
        "array_distinct(map_values(led)) AS circles",
        f"transform(sequence(0, {search.bands - 1}), band -> coalesce(led[band], text)) AS leaders",
    )
    # Deduplicate after the join, since rows with the same id and text all match the same candidate.
    return materialize(
        docs.join(materialize_lookup(candidates), "document")
        .drop("document")
        .dropDuplicates(["text"])
    )


def _find_all_links(seekers: DataFrame, search: JaccardSearch) -> DataFrame:
    """Search every tile. All links must be counted, so cost grows with the number of links between distinct texts."""
    return _search_tiles(
        _build_tiles(
            seekers, _assign_blocks(_explode_group_memberships(seekers), search), search
        ),
        search,
    )


def _find_spanning_links(seekers: DataFrame, search: JaccardSearch) -> DataFrame:
    """Search only the tiles needed to get the same clusters. Cost is linear for a large cluster of near-duplicates.

    The first pass compares each block with itself and the next block. In groups this does not fully
    cover, a second pass compares the texts outside the largest cluster so far with all others.
    """
    assignments = materialize(
        _assign_blocks(_explode_group_memberships(seekers), search)
    )
    adjacent = {
        "first_block": expr("greatest(block - 1, 0)"),
        "last_block": expr("least(block + 1, last_block)"),
    }
    initial_links = _search_tiles(
        _build_tiles(seekers, assignments.withColumns(adjacent), search), search
    )
    large_groups = assignments.filter(col("last_block") > 1)
    if large_groups.isEmpty():
        return initial_links

    large_groups = _with_cluster_id(large_groups, initial_links)
    clusters = large_groups.groupBy("circle", "class").count()
    largest = clusters.groupBy("circle").agg(
        max_by("class", "count").alias("largest"), F.sum("count").alias("count")
    )
    large_groups = join_summary(large_groups, largest, ["circle"], weight="count")
    assignments = _assign_blocks(
        large_groups.withColumn("is_settled", col("class") == col("largest")), search
    )
    return initial_links.union(
        _search_tiles(_build_tiles(seekers, assignments, search), search)
    )


def _explode_group_memberships(seekers: DataFrame) -> DataFrame:
    return seekers.select(
        "text",
        "size",
        explode("circles").alias("circle"),
        lit(False).alias("is_settled"),
    )


def _assign_blocks(memberships: DataFrame, search: JaccardSearch) -> DataFrame:
    """Assign each text a `block` per group and a range of blocks to compare with (`first_block` to `last_block`).

    Texts flagged `is_settled` go in the group's last blocks and are not compared with each other.
    """

    def count_blocks(condition: Column) -> Column:
        size = F.sum(when(condition, col("size") + _ROW_OVERHEAD))
        return greatest(
            ceil(count_if(condition) / search.block_texts),
            ceil(size / search.block_shingles),
        )

    is_settled = col("is_settled")
    groups = memberships.groupBy("circle").agg(
        count_blocks(~is_settled).alias("open"),
        count_blocks(is_settled).alias("settled"),
        F.count("*").alias("members"),
    )
    return join_summary(
        memberships, groups.filter(col("open") > 0), ["circle"], weight="members"
    ).selectExpr(
        "text",
        "size",
        "circle",
        "if(is_settled, open + pmod(xxhash64(text), settled), pmod(xxhash64(text), open)) AS block",
        "0L AS first_block",
        "if(is_settled, open, open + settled) - 1 AS last_block",
    )


def _build_tiles(
    seekers: DataFrame, assignments: DataFrame, search: JaccardSearch
) -> DataFrame:
    """Replicate each assigned text and its shingles to every `tile` that pairs its `block` with an `other` block."""
    assignment = struct("circle", "block", "first_block", "last_block")
    texts = seekers.join(
        materialize_lookup(
            assignments.groupBy("text").agg(collect_list(assignment).alias("seats"))
        ),
        "text",
    )
    featurized = texts.withColumn(
        "evidence", _compute_verification_features(col("content"), search)
    )
    return (
        featurized.select(
            "text", "copies", "leaders", "evidence.*", inline_outer("seats")
        )
        .withColumn("other", explode(sequence("first_block", "last_block")))
        .withColumn(
            "tile",
            xxhash64("circle", least("block", "other"), greatest("block", "other")),
        )
        .drop("first_block", "last_block")
    )


def _search_tiles(tiles: DataFrame, search: JaccardSearch) -> DataFrame:
    """Return the linked document count (`links`) and component root (`anchor`) per tile and linked `text`."""
    schedule = pruning_schedule(
        search.threshold, search.tolerance, search.pruning_values, search.pruning_step
    )
    threshold = search.threshold

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            columns = {
                name: batch[name].to_numpy()
                for name in ("tile", "text", "copies", "circle", "block", "other")
            }
            for name in ("leaders", "signature"):
                columns[name] = batch[name].flatten().to_numpy().reshape(len(batch), -1)
            shingles, offsets = ragged.from_lists(batch["shingles"])
            bounds = np.append(
                np.flatnonzero(ragged.run_starts(columns["tile"])), len(batch)
            )
            results = []
            for start, stop in zip(bounds, bounds[1:]):
                tile = {name: values[start:stop] for name, values in columns.items()}
                shingle_sets = (
                    shingles[offsets[start] : offsets[stop]],
                    offsets[start : stop + 1] - offsets[start],
                )
                left, right = prune(
                    tile["signature"], *_generate_candidate_pairs(tile), schedule
                )
                if len(left):
                    overlap = intersection_sizes(*shingle_sets, left, right)
                    sizes = np.diff(shingle_sets[1])
                    is_similar = (
                        overlap / (sizes[left] + sizes[right] - overlap) >= threshold
                    )
                    results.append(
                        _summarise_links(tile, left[is_similar], right[is_similar])
                    )
            if results:
                yield pa.record_batch(
                    list(np.concatenate(results, axis=1)), ["text", "anchor", "links"]
                )

    # Tile sizes vary by 100x. Range partitioning balances rows across tasks; hash partitioning would cause skew.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.repartitionByRange(num_partitions, "tile").sortWithinPartitions(
        "tile"
    )
    return materialize(
        partitioned.mapInArrow(search_tiles, "text long, anchor long, links long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start:
            yield batch[:last_tile_start]
        pending = batch[last_tile_start:]
    if pending is not None:
        yield pending


def _generate_candidate_pairs(
    tile: dict[str, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of row indices, one from each of the tile's blocks, whose first shared bucket is in this group."""
    lower = np.flatnonzero(tile["block"] <= tile["other"])
    upper = np.flatnonzero(tile["block"] >= tile["other"])
    same_leader = tile["leaders"][lower, None] == tile["leaders"][None, upper]
    first_leader = np.take_along_axis(
        tile["leaders"][lower], same_leader.argmax(axis=2), axis=1
    )
    in_group = same_leader.any(axis=2) & (first_leader == tile["circle"][0])
    left, right = np.nonzero(
        np.triu(in_group, 1) if tile["block"][0] == tile["other"][0] else in_group
    )
    return lower[left], upper[right]


def _summarise_links(
    tile: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a 3 x N array of text id, component root and linked document count for the N linked rows."""
    src = np.append(left, right)
    dst = np.append(right, left)
    link_counts = np.zeros(len(tile["text"]), np.int64)
    parent = np.arange(len(tile["text"]))
    np.add.at(link_counts, src, tile["copies"][dst])
    while (parent[left] != parent[right]).any():
        np.minimum.at(parent, parent[src], parent[dst])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return np.stack([tile["text"], tile["text"][parent], link_counts])[
        :, link_counts > 0
    ]


def _compute_lsh_sketch(text: Column, search: JaccardSearch) -> Column:
    """Compute the shingle set's hash (`low`, `high`), its `size`, and its LSH bucket for each band."""

    def compute_sketch(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, search.shingle_words)
        signatures = _minhash_signatures(
            shingles, offsets, search.bands * search.band_rows, seed=1
        )
        buckets = np.tile(
            mix64(np.arange(search.bands, dtype=np.uint64)), (len(texts), 1)
        )
        for row in range(search.band_rows):
            buckets = mix64(buckets + signatures[:, row :: search.band_rows])
        return ragged.to_structs(
            low=np.add.reduceat(shingles, offsets[:-1]).view(np.int64),
            high=np.add.reduceat(mix64(shingles), offsets[:-1]).view(np.int64),
            size=np.diff(offsets),
            buckets=_matrix_to_list_array(buckets.view(np.int64)),
        )

    return make_text_udf(
        compute_sketch, "low long, high long, size long, buckets array<long>"
    )(text)


def _compute_verification_features(text: Column, search: JaccardSearch) -> Column:
    """Compute the full set of `shingles` and a MinHash `signature` independent of the LSH bands."""

    def compute_features(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, search.shingle_words)
        # Truncating to 16 bits is safe: collisions are rare and can only keep a pair from being pruned.
        signature = _minhash_signatures(
            shingles, offsets, search.pruning_values, seed=2
        ).astype(np.int16)
        shingle_sets = ragged.to_lists(shingles.view(np.int64), offsets)
        return ragged.to_structs(
            shingles=shingle_sets, signature=_matrix_to_list_array(signature)
        )

    return make_text_udf(
        compute_features, "shingles array<long>, signature array<short>"
    )(text)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text (always at least one) and their offsets."""
    words = Words.of(texts)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], shingle_words), 0)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    wordless_rows = np.flatnonzero(words.counts == 0)
    padded[starts[wordless_rows]] = [
        xxh64_intdigest(text) for text in texts.take(wordless_rows).to_pylist()
    ]
    hashes = rolling_hashes(padded, shingle_words)
    counts = np.maximum(words.counts - shingle_words + 1, 1)
    shingle_sets = [
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    ]
    shingle_sets = [values[ragged.run_starts(values)] for values in shingle_sets]
    return np.concatenate(shingle_sets), ragged.lengths_to_offsets(
        [len(values) for values in shingle_sets]
    )


def _minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Compute `count` MinHash values per set, each permuting the 32-bit hashes with its own odd multiplier."""
    hashes = mix64(shingles + np.uint64(seed)).astype(np.uint32)
    factors = (
        mix64(np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)).astype(
            np.uint32
        )
        | 1
    )
    permuted = np.empty_like(hashes)
    min_hashes = [
        np.minimum.reduceat(np.multiply(hashes, factor, permuted), offsets[:-1])
        for factor in factors
    ]
    return np.stack(min_hashes, axis=1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return ragged.to_lists(
        matrix.ravel(), np.arange(0, matrix.size + 1, matrix.shape[1])
    )
