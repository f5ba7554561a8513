"""Test the Jaccard similarity join against brute force, and its Bayesian pruning against simulation."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from shelftally.llm import jaccard_join
from shelftally.llm.bayes_pruning import (
    posterior_tail_probability,
    intersection_sizes,
    prune,
    pruning_schedule,
)
from shelftally.llm.jaccard_join import (
    JaccardSearch,
    deduplicate_by_cluster,
    link_documents,
)
from tests.llm.corpora import (
    find_components,
    make_docs_df,
    replace_random_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    meets_jaccard_threshold,
    collect_sorted_rows,
    tokenize_words,
)


def make_shingles(text):
    words = tokenize_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else {text or ""}
    )


def brute_force_jaccard_join(rows):
    shingle_sets = [make_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    components = find_components(range(len(rows)), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()

    def min_doc_id(members):
        return min(
            (rows[member][0] for member in members),
            key=lambda doc_id: (doc_id is not None, doc_id),
        )

    return sort_rows(
        (row[0], min_doc_id(components[i]), len(components[i]), degrees[i])
        for i, row in enumerate(rows)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    frequent_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(20):
        chain.append(replace_random_words(rng, chain[-1], 2))
    threshold_text = " ".join(f"w{i}" for i in range(14))
    texts = [
        *chain,
        *[frequent_text] * 30,
        *[
            replace_random_words(rng, frequent_text, rng.randint(1, 4))
            for _ in range(150)
        ],
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}" for _ in range(80)
    ]
    texts += [
        threshold_text,
        threshold_text.rsplit(" ", 2)[0],
        "two words",
        "Two, words!",
        "words two",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (7, texts[7]), *make_edge_case_rows()]


def test_clusters_and_degrees_match_brute_force(spark, rows, written_plans):
    assert collect_sorted_rows(
        link_documents(make_docs_df(spark, rows))
    ) == brute_force_jaccard_join(rows)
    assert not any(
        "Cartesian" in plan or "NestedLoop" in plan for plan in written_plans
    )


def test_matches_brute_force_with_small_blocks_and_no_broadcast(
    spark, rows, as_if_large
):
    search = JaccardSearch(block_texts=30, block_shingles=3000)
    assert collect_sorted_rows(
        link_documents(make_docs_df(spark, rows), search)
    ) == brute_force_jaccard_join(rows)


@pytest.mark.parametrize(
    "search",
    [JaccardSearch(), JaccardSearch(block_texts=4)],
    ids=["one block", "many blocks"],
)
def test_dedup_keeps_one_row_per_cluster(spark, rows, search):
    docs_df = make_docs_df(spark, rows)
    deduped_df = deduplicate_by_cluster(docs_df, search)
    expected_ids = [
        (doc_id,)
        for doc_id, cluster_id, _, _ in brute_force_jaccard_join(list(set(rows)))
        if doc_id == cluster_id
    ]
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(expected_ids)


def test_large_near_duplicate_cluster_is_deduplicated_in_linear_work(spark):
    rng = random.Random(5)
    tile_row_counts = []
    original_search_tiles = jaccard_join._search_tiles
    text = generate_text(rng, 400)

    def count_and_search(tiles_df, search):
        tile_row_counts.append(tiles_df.count())
        return original_search_tiles(tiles_df, search)

    docs_df = make_docs_df(
        spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(1000)]
    )
    with mock.patch.object(jaccard_join, "_search_tiles", count_and_search):
        assert collect_sorted_rows(
            deduplicate_by_cluster(docs_df, JaccardSearch(block_texts=10)), "doc_id"
        ) == [(0,)]
    assert sum(tile_row_counts) < 10 * 1000


def test_empty_input(spark):
    assert collect_sorted_rows(link_documents(make_docs_df(spark, []))) == []


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**24 * (1 - grid) ** 8
    assert posterior_tail_probability(0.8, 24, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.8, 0.999, 1), (0.5, 0, 0.01), (0.1, 0, 0)]
)
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(
    similarity, least, most
):
    num_pairs = 20_000
    mismatches = np.random.default_rng(0).random((num_pairs, 128)) >= similarity
    signatures = np.vstack([mismatches, np.zeros((1, 128))])
    left, _ = prune(
        signatures,
        np.arange(num_pairs),
        np.full(num_pairs, num_pairs),
        pruning_schedule(0.8, 1e-5, 128, 32),
    )
    assert least <= len(left) / num_pairs <= most


def test_intersection_sizes_of_large_sets():
    sets = [np.arange(0, 9000), np.arange(4000, 12_000), np.arange(0, 12_000, 3)]
    offsets = np.array([0, 9000, 17_000, 21_000])
    sizes = intersection_sizes(
        np.concatenate(sets), offsets, np.array([0, 0, 1]), np.array([1, 2, 2])
    )
    assert sizes.tolist() == [5000, 3000, 2666]
