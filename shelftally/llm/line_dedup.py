"""Remove exact and near-duplicate lines across a corpus. Runs entirely in the JVM.

Lines are compared by the Jaccard similarity of their character shingle sets. MinHash LSH puts
candidate pairs in the same bucket, each edge is verified against the line text, and union-find groups
the edges into connected components. One line is kept per component. Lines and shingles are identified
by 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelftally.llm.columns import document_key, unique_column_name
from shelftally.llm.line_similarity import (
    LineSimilarity,
    jaccard_filter_sql,
    parity_filter_sql,
    parity_bitmaps,
    signatures,
    sketch_filter_sql,
    with_shingle_set,
)
from shelftally.llm.union_find import find, union_find
from shelftally.operators.joins import (
    LookupTable,
    materialize_lookup,
    find_hot_keys,
    join_salted,
    join_summary,
    repartition_across_tasks,
)
from shelftally.sinks.scratch import materialize

_LINES_PER_BLOCK = 256
# In buckets with more candidate pairs per line than this, shingle sets are built per line instead of per pair.
_LARGE_BUCKET_PAIRS = 4
_BUCKETS_PER_LIST, _FEWEST_LISTS = 1 << 15, 1024
# Sample 1 in _SAMPLE_STEP lines; a bucket with at least _LARGE_IN_SAMPLE of them is large. Only affects performance.
_SAMPLE_STEP, _LARGE_IN_SAMPLE = 256, 8


def remove_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate the lines in `text` across documents, keeping the first of each group of similar lines.

    All rows and other columns are preserved; a document whose lines are all removed gets an empty text.
    If set, `count_as` names an added column with the number of lines removed. See `duplicate_lines` for the rules.
    """
    key_col, removed_col, lines_col = (
        unique_column_name(docs, prefix) for prefix in ("document", "gone", "lines")
    )
    removals = (
        duplicate_lines(docs, similarity)
        .groupBy("document")
        .agg(collect_set("line_no"))
    )
    joined = docs.withColumn(key_col, document_key()).join(
        materialize_lookup(removals).toDF(key_col, removed_col), key_col, "left"
    )
    joined = joined.withColumn(
        lines_col, when(col(removed_col).isNotNull(), split("text", "\n"))
    )
    retained_line_nos = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    updates = {"text": coalesce(deduped_text, "text")}
    if count_as:
        updates[count_as] = zeroifnull(array_size(removed_col)).cast("long")
    return joined.withColumns(updates).drop(key_col, removed_col, lines_col)


def duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the duplicate lines to remove.

    Each row has `document` (see `document_key`), a zero-based `line_no`, and a `kept` struct with the
    same fields for the retained line.

    Text is split on line feeds and compared without normalization. A line shorter than a shingle only
    matches exact duplicates. Each component keeps the first line of its lowest document id, nulls first.
    Blank lines are never removed, so null and empty texts produce no rows; neither does empty input.
    Rows with the same id and text count as one document. Other columns are ignored.
    """
    # A generator evaluates its input once, whereas a projection may be inlined into the downstream loop.
    split_doc = struct(
        document_key().alias("document"), split("text", "\n").alias("lines")
    )
    lines = docs.select(inline(array(split_doc))).selectExpr(
        "document", "posexplode_outer(lines) AS (line_no, text)"
    )
    lines = lines.filter(is_non_blank("text")).withColumn("line", xxhash64("text"))

    line_signatures = signatures(lines, similarity)
    members = _bucket_members(line_signatures, similarity.bands)
    candidate_keys = members.selectExpr("line", "true AS fuzzy").union(
        line_signatures.filter("copies > 1").selectExpr("line", "false")
    )
    candidates = LookupTable(candidate_keys.groupBy("line").agg(F.max("fuzzy"))).extend(
        lines, "line", "fuzzy"
    )
    candidates = materialize(
        candidates.dropna(subset="fuzzy").withColumn(
            "text", when(col("fuzzy"), col("text"))
        )
    )
    roots = _component_roots(
        members,
        materialize(candidates.filter("fuzzy").select("line", "text").distinct()),
        similarity,
    )

    occurrences = find(candidates.select("document", "line_no", "line"), "line", roots)
    position = struct("document", "line_no")
    groups = occurrences.groupBy("line").agg(
        F.min(position).alias("kept"), count("*").alias("copies")
    )
    duplicates = join_summary(
        occurrences, groups.filter(col("copies") > 1), ["line"], weight="copies"
    )
    return duplicates.filter(position != col("kept")).select(
        "document", "line_no", "kept"
    )


def is_non_blank(text_col: str) -> Column:
    """Check whether the text contains non-whitespace, testing the first character as a fast path."""
    return (F.ascii(text_col) > ord(" ")) | col(text_col).rlike(r"\S")


def _bucket_members(line_signatures: DataFrame, bands: int) -> DataFrame:
    """Return `bucket`, `line`, `copies` and `sketch` for each member of a bucket with multiple lines.

    Nearly all buckets are singletons, so grouping by bucket is wasteful. Instead, bucket ids are shuffled
    in lists and sorted to make duplicates adjacent. Large buckets are left out of the lists: they would
    skew them, and are already known to have multiple lines.
    """
    entries = line_signatures.select(
        "line", "copies", "sketch", explode("buckets").alias("bucket")
    )
    sample = entries.filter(xxhash64("line") % _SAMPLE_STEP == 0)
    size_estimates = sample.groupBy("bucket").agg(
        (count("*") * _SAMPLE_STEP).alias("size")
    )
    large_buckets = LookupTable(
        size_estimates.filter(col("size") >= _LARGE_IN_SAMPLE * _SAMPLE_STEP)
    )
    remaining_entries = large_buckets.extend(
        entries.select("bucket", "line"), "bucket", "size"
    ).filter("size IS NULL")

    list_id = pmod(
        "bucket",
        lit(max(line_signatures.count() * bands // _BUCKETS_PER_LIST, _FEWEST_LISTS)),
    )
    bucket_lists = remaining_entries.groupBy(list_id).agg(
        collect_list("bucket").alias("buckets")
    )
    bucket_lists = bucket_lists.selectExpr(
        "explode(array(sort_array(buckets))) AS buckets"
    )
    adjacent = bucket_lists.selectExpr(
        "inline_outer(arrays_zip(buckets, slice(buckets, 2, size(buckets)))) AS (bucket, next)"
    )
    small_buckets = (
        adjacent.filter("bucket = next")
        .groupBy("bucket")
        .agg((count("*") + 1).alias("size"))
    )
    return materialize(
        join_summary(
            entries, small_buckets.union(large_buckets.rows), ["bucket"], weight="size"
        ).drop("size")
    )


def _component_roots(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> LookupTable:
    """Compute the same connected components as verifying all pairs per bucket, without generating every pair.

    Each line is first compared with its bucket's leader (the most frequent line), which merges large groups
    of near duplicates in linear time. After that, only lines in the same bucket but different components
    can change the result.
    """
    leader = F.max(struct("copies", "line", "sketch")).alias("leader")
    leaders = members.groupBy("bucket").agg(leader, count("*").alias("size"))
    non_leaders = materialize(
        join_summary(members, leaders, ["bucket"], weight="size").filter(
            "line != leader.line"
        )
    )
    initial_roots = union_find(_links_to_leaders(non_leaders, texts, similarity))
    with_roots = find(
        non_leaders.select("bucket", "line", "sketch", col("line").alias("root")),
        "root",
        initial_roots,
    )
    merged_roots = union_find(_links_across_components(with_roots, texts, similarity))
    nodes = texts.select(col("line").alias("node"), col("line").alias("root"))
    return LookupTable(
        find(find(nodes, "root", initial_roots), "root", merged_roots).filter(
            col("node") != col("root")
        )
    )


def _links_to_leaders(
    non_leaders: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    candidates = non_leaders.filter(
        sketch_filter_sql("sketch", "leader.sketch", similarity)
    )
    edges = _verify_pairs(
        candidates.selectExpr("line AS a_line", "leader.line AS b_line"),
        texts,
        similarity,
    )
    return edges.selectExpr("a_line AS a", "b_line AS b")


def _links_across_components(
    non_leaders: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Within each bucket, compare lines outside the largest component with lines in other components.

    Sketch and parity filters prune most pairs; the rest are verified once, however many buckets they
    share. For buckets dense with candidate pairs, the exact test runs in the join so only verified edges are emitted.
    """
    component_sizes = non_leaders.groupBy("bucket", "root").agg(
        count("*").alias("lines")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        max_by("root", "lines").alias("largest"),
        F.sum("lines").alias("size"),
        ceil((F.sum("lines") - F.max("lines")) / _LINES_PER_BLOCK).alias("a_blocks"),
        ceil(F.sum("lines") / _LINES_PER_BLOCK).alias("b_blocks"),
    )
    members = materialize(
        join_summary(
            non_leaders, bucket_stats.filter("a_blocks > 0"), ["bucket"], weight="size"
        )
    )
    texts = materialize(
        texts.join(members.select("line").distinct().hint("merge"), "line")
    )
    members = LookupTable(
        parity_bitmaps(repartition_across_tasks(texts, "line"), similarity)
    ).extend(members, "line", "parity", "shingles")

    pair_counts = (
        _generate_candidate_pairs(members, similarity)
        .groupBy("bucket")
        .agg(count("*"), F.max("a_size"))
    )
    members = join_summary(
        members.drop("size"),
        pair_counts.toDF("bucket", "pairs", "size"),
        ["bucket"],
        weight="size",
    )
    members = materialize(members)
    is_dense = col("pairs") > _LARGE_BUCKET_PAIRS * col("size")
    sparse_pairs = _generate_candidate_pairs(
        members.filter(~is_dense), similarity
    ).select("a", "b", "a_line", "b_line")
    dense_edges = _generate_candidate_pairs(
        members.filter(is_dense).join(texts.hint("merge"), "line"),
        similarity,
        exact=True,
    )
    return (
        _verify_pairs(sparse_pairs, texts, similarity)
        .select("a", "b")
        .union(dense_edges.select("a", "b"))
        .distinct()
    )


def _generate_candidate_pairs(
    members: DataFrame, similarity: LineSimilarity, exact: bool = False
) -> DataFrame:
    """Return each bucket's cross-component pairs that pass the sketch and parity filters.

    If `exact` is set, pairs must also pass the Jaccard test on their `text`. Both sides of a large bucket
    are split into blocks, and each pair of blocks gets its own join key.
    """
    join_keys = ["bucket", "a_block", "b_block"]

    def build_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"pmod(line, {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
            f"root AS {side}",
            f"root = largest AS {side}_in_largest",
            *[
                f"{name} AS {side}_{name}"
                for name in ("line", "size", "sketch", "parity", "shingles")
            ],
        )
        replicated = repartition_across_tasks(replicated, *join_keys)
        return (
            with_shingle_set(replicated, "text", f"{side}_set", similarity)
            if exact
            else replicated
        )

    pairs = build_join_side(members.filter("root != largest"), "a", "b").join(
        build_join_side(members, "b", "a").hint("merge"), join_keys
    )
    filters_by_cost = [
        "(b_in_largest OR a < b)",
        sketch_filter_sql("a_sketch", "b_sketch", similarity),
        parity_filter_sql(similarity),
        jaccard_filter_sql(similarity) if exact else "true",
    ]
    return pairs.filter(" AND ".join(filters_by_cost))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct pairs whose `a_line` and `b_line` meet the Jaccard threshold."""
    pairs = materialize(pairs.distinct())
    hot_keys = find_hot_keys(pairs.select("b_line"), _LINES_PER_BLOCK)
    pairs = pairs.join(texts.toDF("a_line", "a_text").hint("merge"), "a_line")
    pairs = join_salted(
        pairs, texts.toDF("b_line", "b_text"), ["b_line"], hot_keys, salt_by="a_line"
    )
    for side in "ab":
        pairs = with_shingle_set(pairs, f"{side}_text", f"{side}_set", similarity)
    return pairs.filter(jaccard_filter_sql(similarity))
