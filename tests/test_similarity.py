"""Test the shop similarity search against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from shelftally.analyses.shops import similar_shops, similar_shops_accuracy
from shelftally.operators.joins import join_salted
from shelftally.operators.packed_sets import pack_set, intersection_size
from shelftally.operators.similarity import exact_neighbours, nearest_neighbours
from shelftally.sources import tables
from tests import brute_force
from tests.builders import collect_rows, make_purchases_df, make_purchase, make_df


def group_items_by_owner(members):
    sets = defaultdict(set)
    for owner, item in collect_rows(members.dropna()):
        sets[owner].add(item)
    return sets


def check_and_score_neighbours(neighbours, sets, n=5):
    """Validate each neighbour row and return the total similarity as a fraction of the exact top-n total."""
    peers_by_owner = defaultdict(list)
    for owner, rank, peer, similarity in sorted(neighbours):
        assert (
            peer != owner
            and similarity == brute_force.jaccard(sets[owner], sets[peer]) > 0
        )
        peers_by_owner[owner].append((-similarity, peer))
        assert rank == len(peers_by_owner[owner]) <= n
    assert all(peers == sorted(set(peers)) for peers in peers_by_owner.values())
    return sum(row[3] for row in neighbours) / sum(
        row[3] for row in brute_force.find_nearest_sets(sets, n)
    )


@pytest.fixture
def members(spark):
    """Loosely clustered sets of widely varying size that all contain item 0, plus one set containing every item."""
    rng = random.Random(6)
    rows = [(-1, item) for item in range(1000)]
    for owner in range(150):
        cluster_items = range(owner % 10 * 100, owner % 10 * 100 + 100)
        rows += [
            (owner, item)
            for item in [0, *rng.choices(cluster_items, k=rng.choice([3, 10, 30, 90]))]
        ]
    owners, items = zip(*rows)
    return make_df(spark, owner=owners, item=items)


def test_nearest_neighbours_is_accurate_on_sliced_sets(members, as_if_large):
    assert (
        check_and_score_neighbours(
            collect_rows(nearest_neighbours(members, 5, items_per_slice=8)),
            group_items_by_owner(members),
        )
        > 0.9
    )


def test_exact_neighbours_matches_brute_force(members):
    expected = brute_force.find_nearest_sets(group_items_by_owner(members), 3)
    assert sorted(collect_rows(exact_neighbours(members, 3, probes=200))) == sorted(
        expected
    )


def test_similar_shops_accuracy_on_sample_data(spark, medium_dir):
    purchases = tables.purchases(spark, medium_dir)
    peers = similar_shops(purchases)
    accuracy = check_and_score_neighbours(
        collect_rows(peers),
        group_items_by_owner(purchases.select("shop_id", "product_id")),
    )
    assert accuracy > 0.95
    assert similar_shops_accuracy(
        purchases, peers, probes=1000
    ).first().accuracy == pytest.approx(accuracy)


def test_shop_without_shared_products_has_no_peers(spark):
    pairs = [(1, 1), (1, 1), (1, 2), (2, 2), (3, 3), (3, None), (2, None), (None, 3)]
    purchases = make_purchases_df(
        spark, [make_purchase(product, shop_id=shop) for shop, product in pairs]
    )
    assert sorted(collect_rows(similar_shops(purchases))) == [
        (1, 1, 2, 0.5),
        (2, 1, 1, 0.5),
    ]


def test_returns_fewer_than_n_neighbours_only_if_no_more_exist(spark):
    rng = random.Random(10)
    owners, items = zip(
        *[(owner, rng.randrange(60_000)) for owner in range(300) for _ in range(30)]
    )
    members = make_df(spark, owner=owners, item=items)
    neighbours = collect_rows(nearest_neighbours(members, 5))
    sets = group_items_by_owner(members)
    assert sorted(row[:2] for row in neighbours) == sorted(
        row[:2] for row in brute_force.find_nearest_sets(sets, 5)
    )
    assert check_and_score_neighbours(neighbours, sets) > 0.9


def test_search_expands_until_target_accuracy_is_met(spark):
    rng = random.Random(11)
    owners, items = zip(
        *[(owner, rng.randrange(400)) for owner in range(120) for _ in range(20)]
    )
    members = make_df(spark, owner=owners, item=items)
    low_target_score, high_target_score = (
        check_and_score_neighbours(
            collect_rows(
                nearest_neighbours(members, 2, target_accuracy, probes=120, min_gain=10)
            ),
            group_items_by_owner(members),
            2,
        )
        for target_accuracy in (0, 0.97)
    )
    assert low_target_score < 0.97 <= high_target_score


def test_shuffled_sets_use_under_two_bytes_per_item_with_sparse_ids(members):
    hashed_members = members.selectExpr("owner", "xxhash64(item) AS item")
    with mock.patch(
        "shelftally.operators.similarity.join_salted", wraps=join_salted
    ) as join_spy:
        neighbours = collect_rows(nearest_neighbours(hashed_members, 5))
    sets = group_items_by_owner(hashed_members)
    assert check_and_score_neighbours(neighbours, sets) > 0.9
    shuffled_bytes = collect_rows(
        join_spy.call_args.args[1].selectExpr("sum(octet_length(string(items)))")
    )
    assert shuffled_bytes[0][0] < 2 * sum(map(len, sets.values()))


def test_packed_set_intersection_size_matches_python_sets(spark):
    rng = random.Random(12)
    boundary_values = [
        2**bits + offset for bits in range(0, 63, 7) for offset in (-1, 0, 1)
    ] + [2**63 - 1]
    sets = [[value] for value in boundary_values] + [
        rng.sample(boundary_values, 9),
        boundary_values,
    ]
    sets += [rng.sample(range(span), 100) for span in (100, 300, 20_000)]
    pairs = [(left, right) for left in sets for right in sets]
    pairs_df = make_df(spark, **dict(zip(("one", "other"), zip(*pairs))))
    counts = pairs_df.withColumns(
        {name: pack_set(name) for name in pairs_df.columns}
    ).select(intersection_size("one", "other"))
    assert collect_rows(counts) == [
        (len(set(left) & set(right)),) for left, right in pairs
    ]
