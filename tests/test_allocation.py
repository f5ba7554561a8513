"""Tests for allocating limited stock, checked against a round-robin reference implementation."""

import math
import random
from collections import Counter

from shelftally.analyses.allocation import fair_stock_allocation, unfilled_purchases
from tests.builders import (
    collect_multiset,
    day,
    hour,
    collect_rows,
    make_stock_level,
    make_purchases_df,
    make_purchase,
    make_stock_df,
)


def allocate_round_robin(supply, demands):
    allocations = dict.fromkeys(
        sorted(demands, key=lambda shop: (shop is None, shop)), 0
    )
    while supply > 0:
        for shop in allocations:
            if supply > 0 and allocations[shop] < demands[shop]:
                allocations[shop] += 1
                supply -= 1
    return allocations


def test_fair_allocation_matches_round_robin_at_every_supply_level(spark, as_if_large):
    rng = random.Random(7)
    purchases, stock, expected = [], [], Counter()
    for day_offset in range(6):
        demands = {
            shop: rng.choice([1, 1, 2, 3, 9])
            for shop in rng.sample([None, *range(7)], day_offset + 1)
        }
        for supply in range(-1, sum(demands.values()) + 1):
            stock.append(make_stock_level(supply, supply, day_offset))
            purchases += [
                make_purchase(supply, day_offset, shop_id=shop)
                for shop in Counter(demands).elements()
            ]
            if supply < sum(demands.values()):
                allocations = allocate_round_robin(supply, demands)
                expected.update(
                    (day(day_offset), supply, shop, demands[shop], allocations[shop])
                    for shop in demands
                )
    assert (
        collect_multiset(
            fair_stock_allocation(
                make_purchases_df(spark, purchases), make_stock_df(spark, stock)
            )
        )
        == expected
    )


def test_unfilled_purchases_are_ranked_by_time_shop_and_price(spark):
    queue = [
        make_purchase(purchased_at=hour(1), shop_id=9),
        make_purchase(purchased_at=hour(2), shop_id=1, price=5.0),
        make_purchase(purchased_at=hour(2), shop_id=1, price=5.0),
        make_purchase(purchased_at=hour(2), shop_id=1, price=math.inf),
        make_purchase(purchased_at=hour(2), shop_id=1, price=None),
        make_purchase(purchased_at=hour(2), shop_id=None),
        make_purchase(purchased_at=None),
    ]
    purchases_df = make_purchases_df(
        spark, [*reversed(queue), make_purchase(1, on=1), make_purchase(2)]
    )
    unfilled_df = unfilled_purchases(
        purchases_df,
        make_stock_df(
            spark,
            [make_stock_level(1, 2), make_stock_level(1, 6), make_stock_level(2, None)],
        ),
    )
    assert collect_rows(unfilled_df.orderBy("queue_position")) == [
        (day(0), 1, position, row["purchased_at"], row["shop_id"], row["price"])
        for position, row in enumerate(queue[2:], 3)
    ]
