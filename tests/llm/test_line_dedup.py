"""Test fuzzy line deduplication and union-find against brute force."""

import random
import re
from itertools import combinations, pairwise

import pytest

from shelftally.llm.line_dedup import (
    _bucket_members,
    _links_across_components,
    duplicate_lines,
    remove_duplicate_lines,
)
from shelftally.llm.line_similarity import LineSimilarity, signatures, with_shingle_set
from shelftally.llm.union_find import union_find
from tests.builders import make_df
from tests.llm.corpora import (
    find_components,
    make_docs_df,
    replace_random_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    meets_jaccard_threshold,
    collect_sorted_rows,
)


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def brute_force_line_dedup(rows):
    shingle_sets = {
        line: shingles(line)
        for _, text in rows
        for line in (text or "").split("\n")
        if line.strip()
    }
    components = find_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*map(shingle_sets.get, pair))
        ),
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            if line not in seen:
                kept_lines.append(line)
                seen |= components.get(line, set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            len(lines) - len(kept_lines),
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize(
    "similarity", [LineSimilarity(), LineSimilarity(bands=16, band_rows=2)]
)
def test_line_dedup_matches_brute_force(spark, as_if_large, written_plans, similarity):
    rng = random.Random(2)
    footer = generate_text(rng, 60)
    banner = generate_text(rng, 14)
    chain = [generate_text(rng, 50)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    lines = chain + [
        replace_random_words(rng, footer, rng.randint(1, 6)) for _ in range(150)
    ]
    lines += (
        [replace_random_words(rng, banner, 1) for _ in range(300)]
        + [footer] * 200
        + ["short", "shorT", "", "  "] * 5
    )
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[doc_id::120])) for doc_id in range(120)
    ] + make_edge_case_rows()

    docs_df = make_docs_df(spark, rows)
    result_df = remove_duplicate_lines(docs_df, similarity, count_as="n_removed")
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_removed"
    ) == brute_force_line_dedup(rows)
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_default_bands_have_high_recall_near_threshold_and_no_false_positives(spark):
    rng = random.Random(3)
    pairs = [
        (
            line := generate_text(rng, rng.randint(40, 70)),
            replace_random_words(rng, line, 3),
        )
        for _ in range(900)
    ]
    similar_ids = {
        doc_id
        for doc_id, pair in enumerate(pairs)
        if meets_jaccard_threshold(*map(shingles, pair))
    }
    docs_df = make_docs_df(
        spark, [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
    )
    duplicates = collect_sorted_rows(
        duplicate_lines(docs_df).selectExpr(
            "document.doc_id", "line_no", "kept.line_no AS kept_no"
        )
    )
    assert 200 < len(similar_ids) < 800
    assert set(duplicates) <= {(doc_id, 1, 0) for doc_id in similar_ids}
    assert len(duplicates) >= 0.995 * len(similar_ids)


@pytest.mark.parametrize("shingle_count", [5, 20, 60, 140, 1000])
def test_pairs_at_threshold_share_a_bucket_regardless_of_length(spark, shingle_count):
    rng = random.Random(shingle_count)
    full_lines = [
        "".join(rng.choices("abcdefghijklmnñж ", k=shingle_count + 7))
        for _ in range(1000)
    ]
    texts = full_lines + [line[: -shingle_count // 5] for line in full_lines]
    signatures_df = signatures(
        make_df(spark, line=range(len(texts)), text=texts), LineSimilarity()
    )
    buckets = [
        set(line_buckets)
        for _, line_buckets in sorted(
            collect_sorted_rows(signatures_df, "line", "buckets")
        )
    ]
    assert (
        sum(bool(left & right) for left, right in zip(buckets, buckets[1000:])) >= 997
    )
    assert not any(left & right for left, right in pairwise(buckets))


def test_signature_depends_only_on_shingle_set(spark):
    cycle = generate_text(random.Random(5), 60)
    rotations = [
        (cycle * 3)[start : start + len(cycle) + 7 + start % 5] for start in range(20)
    ]
    signatures_df = signatures(
        make_df(spark, line=range(len(rotations)), text=rotations), LineSimilarity()
    )
    assert signatures_df.select("sketch", "buckets").distinct().count() == 1


def make_repetitive_pairs():
    rng = random.Random(7)
    cycles = [
        "".join(rng.choices("abcdefghijklmnñж", k=size))
        for size in (8, 20, 30, 100, 300)
        for _ in range(20)
    ]
    pairs = [
        ("-" * 40, "-" * 80),
        ("=" * 20, "=" * 5000),
        ("buy now " * 5, "buy now " * 30),
    ]
    return pairs + [(cycle * 2, cycle * rng.randint(3, 100)) for cycle in cycles]


def test_equal_shingle_sets_share_a_signature_regardless_of_length(spark, as_if_large):
    pairs = make_repetitive_pairs()
    assert all(
        shingles(short_line) == shingles(long_line) for short_line, long_line in pairs
    )
    texts = [line for pair in pairs for line in pair]
    lines_df = make_df(spark, line=[*range(len(texts))] * 2, text=texts * 2)
    signature_rows = sorted(
        collect_sorted_rows(
            signatures(lines_df, LineSimilarity()),
            "line",
            "copies",
            "sketch",
            "buckets",
        )
    )
    assert [row[:2] for row in signature_rows] == [
        (line, 2) for line in range(len(texts))
    ]
    assert [row[2:] for row in signature_rows[::2]] == [
        row[2:] for row in signature_rows[1::2]
    ]


def test_initial_signature_stage_does_not_densify_empty_bins(spark, written_plans):
    texts = ["short", "nine char", "=" * 500, generate_text(random.Random(8), 300)]
    signatures_df = signatures(
        make_df(spark, line=range(len(texts)), text=texts), LineSimilarity()
    )
    assert not re.search(r"if \(isnull\(value_", written_plans[0])
    assert re.search(r"if \(isnull\(value_", written_plans[-1])
    assert (
        signatures_df.selectExpr("explode(buckets)").distinct().count()
        == 16 * signatures_df.count()
        == 16 * len(texts)
    )


def test_shingles_are_extracted_once_across_duplicates_and_passes(spark, written_plans):
    signatures_df = signatures(
        make_df(spark, line=[1, 1, 2], text=["a repeated line"] * 2 + ["another"]),
        LineSimilarity(),
    )
    assert sorted(collect_sorted_rows(signatures_df, "line", "copies")) == [
        (1, 2),
        (2, 1),
    ]
    # Spark prints query plans in reverse execution order.
    downstream, *_, upstream = written_plans[0].split("substring(")
    assert "Exchange hashpartitioning(line" in upstream and "Exchange" not in downstream
    assert "[pass#" in downstream and "[pass#" not in upstream


def test_shared_buckets_keep_all_members_regardless_of_size(spark):
    buckets_expr = "array(xxhash64(0, line), xxhash64(1, line div 2), xxhash64(2, greatest(line, 9000))) AS buckets"
    signatures_df = (
        spark.range(10001)
        .toDF("line")
        .selectExpr("line", "1L AS copies", "0L AS sketch", buckets_expr)
    )
    lines_by_bucket = {}
    for bucket, line in collect_sorted_rows(
        _bucket_members(signatures_df, 3), "bucket", "line"
    ):
        lines_by_bucket.setdefault(bucket, []).append(line)
    pairs = [[line, line + 1] for line in range(0, 10000, 2)]
    assert sorted(map(sorted, lines_by_bucket.values())) == sorted(
        [*pairs, [*range(9001)]]
    )


@pytest.mark.parametrize("size", [12, 60])
def test_edges_match_brute_force_for_small_and_large_buckets(spark, size):
    rng = random.Random(9)
    # The long lines differ in enough shingles to saturate the parity bitmap.
    short_line = generate_text(rng, 60)
    long_line = generate_text(rng, 1500)
    lines = [replace_random_words(rng, short_line, 1 + i % 4) for i in range(size // 2)]
    lines += [
        replace_random_words(rng, long_line, 1 + i % 4 * 60) for i in range(size // 2)
    ]
    lines_df = make_df(spark, line=range(size), text=lines)
    members_df = lines_df.selectExpr(
        "0L AS bucket", "line", "0L AS sketch", "line AS root"
    )
    shingle_sets = list(map(shingles, lines))
    expected = [
        (a, b)
        for a, b in combinations(range(size), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    edges = collect_sorted_rows(
        _links_across_components(members_df, lines_df, LineSimilarity())
    )
    assert expected and sorted(tuple(sorted(edge)) for edge in edges) == expected


def test_removes_line_that_only_repeats_a_shorter_line(spark):
    pairs = make_repetitive_pairs()
    result_df = remove_duplicate_lines(
        make_docs_df(
            spark, [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        enumerate(short_line for short_line, _ in pairs)
    )


def test_shingle_sets_of_short_repetitive_and_long_lines(spark):
    texts = [
        "",
        "a",
        "exactly8",
        "nine char",
        "=" * 500,
        "añadir жук " * 9,
        generate_text(random.Random(6), 5000),
    ]
    shingles_df = with_shingle_set(
        make_df(spark, line=range(len(texts)), text=texts),
        "text",
        "set",
        LineSimilarity(),
    )
    assert shingles_df.columns == ["line", "set"]
    assert collect_sorted_rows(
        shingles_df.selectExpr("line", "size(set) AS size")
    ) == list(enumerate(map(len, map(shingles, texts))))


def test_empty_input(spark):
    assert collect_sorted_rows(remove_duplicate_lines(make_docs_df(spark, []))) == []


def test_union_find_merges_chain_and_star_graphs(spark):
    edges = [
        *pairwise(range(40)),
        *[(100, leaf) for leaf in range(101, 400)],
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    components = {}
    for node, root in collect_sorted_rows(
        union_find(make_df(spark, **dict(zip("ab", zip(*edges))))).rows
    ):
        components.setdefault(root, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        [*range(40)],
        [*range(100, 400)],
        [500, 501],
    ]
