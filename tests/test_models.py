"""Each model beats its baseline on the holdout period, without target leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit, map_values

from shelftally.models.demand import backtest_forecast, forecast_demand, forecast_error
from shelftally.models.holdout import Period, get_trailing_period
from shelftally.models.paypal import PaypalModel
from shelftally.models.recommendations import Recommender
from shelftally.models.segments import summarize_segments, segment_shops
from shelftally.models.shortage import ShortageModel
from shelftally.sources import tables
from tests.builders import (
    collect_multiset,
    day,
    collect_rows,
    make_stock_level,
    make_purchases_df,
    make_purchase,
    make_stock_df,
)


@pytest.fixture
def purchases(spark, medium_dir):
    return tables.purchases(spark, medium_dir)


@pytest.fixture
def held_out(purchases):
    return get_trailing_period(purchases)


def test_forecast_beats_seasonal_naive_baseline(purchases, held_out):
    units_sold = collect_multiset(purchases.select("product_id", "feed_date").dropna())
    backtest = backtest_forecast(purchases, held_out)
    rows = collect_rows(backtest)
    train_products = {
        product for product, feed_date in units_sold if feed_date < held_out.first
    }
    assert sorted(row[:2] for row in rows) == [
        (product, day(49 + n)) for product in sorted(train_products) for n in range(7)
    ]
    assert all(
        actual == units_sold[product, feed_date] and 0 <= predicted < math.inf
        for product, feed_date, actual, predicted, _ in rows
    )

    model_error = sum(abs(row[3] - row[2]) for row in rows)
    baseline_error = sum(
        abs(units_sold[row[0], row[1] - timedelta(7)] - row[2]) for row in rows
    )
    assert model_error < 0.85 * baseline_error
    assert collect_rows(forecast_error(backtest))[0][1:3] == (
        model_error,
        baseline_error,
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    history = [
        make_purchase(1, day_offset)
        for day_offset in range(21)
        for _ in range(30 if day_offset % 7 == 5 else 10)
    ]
    purchases = make_purchases_df(
        spark,
        history
        + [make_purchase(None, 3)]
        + [make_purchase(1, 21), make_purchase(2, 22)] * 500,
    )
    forecast = sorted(
        collect_rows(forecast_demand(purchases, Period(day(21), day(27))))
    )
    assert forecast == [
        (1, day(day_offset), 30.0 if day_offset % 7 == 5 else 10.0)
        for day_offset in range(21, 28)
    ]


def test_reloaded_shortage_model_beats_base_rate(
    spark, medium_dir, purchases, held_out, tmp_path
):
    stock = tables.stock(spark, medium_dir)
    fitted = ShortageModel.fit(purchases, stock, before=held_out.first)
    fitted.save(spark, str(tmp_path))
    model = ShortageModel.load(spark, str(tmp_path))
    assert model == fitted

    units_sold = collect_multiset(purchases.select("product_id", "feed_date"))
    levels = collect_rows(
        stock.dropna().groupBy("product_id", "feed_date").min("quantity")
    )
    shortage_labels = {row: units_sold[row[:2]] > max(row[2], 0) for row in levels}
    base_rate = np.mean(
        [label for row, label in shortage_labels.items() if row[1] < held_out.first]
    )
    scored = model.score(purchases, stock, held_out)
    rows = collect_rows(scored)
    assert {row[:3]: row[3] for row in rows} == {
        row: shortage_labels[row] for row in shortage_labels if row[1] >= held_out.first
    }
    assert all(0 <= row[4] <= 1 for row in rows)

    brier_scores = np.mean(
        [((risk - label) ** 2, (base_rate - label) ** 2) for *_, label, risk in rows],
        axis=0,
    )
    assert brier_scores[0] < 0.6 * brier_scores[1]
    assert collect_rows(model.error(scored))[0][2:4] == pytest.approx(brier_scores)


def test_shortage_risk_ignores_same_day_purchases(spark):
    history = [
        make_purchase(product, day_offset)
        for product in (1, 2)
        for day_offset in range(14)
    ] * 5
    stock = make_stock_df(
        spark,
        [
            make_stock_level(1, 1, on=14),
            make_stock_level(2, 50, on=14),
            make_stock_level(3, -1, on=14),
        ],
    )
    risks = []
    for same_day_purchases in (
        [],
        [make_purchase(product, 14) for product in (1, 2, 3)] * 60,
    ):
        purchases = make_purchases_df(spark, history + same_day_purchases)
        scored = ShortageModel.fit(purchases, stock, day(14)).score(
            purchases, stock, Period(day(14), day(14))
        )
        risks.append(dict(collect_rows(scored.select("product_id", "risk"))))
    assert risks[0] == risks[1]
    assert risks[0][1] > 0.9 and risks[0][2] < 0.01


def test_paypal_model_beats_base_rate(purchases, held_out):
    model = PaypalModel.fit(purchases.filter(held_out.follows_row()))
    holdout_df = purchases.filter(held_out.holds_row())
    predictions = model.predict(holdout_df)
    rows = collect_rows(predictions)
    assert {row[:2]: row[2] for row in rows} == collect_multiset(
        holdout_df.select("shop_id", "item_type")
    )

    units, paypal_units, predicted_share = np.array([row[2:] for row in rows]).T
    log_losses = [
        -sum(paypal_units * np.log(p) + (units - paypal_units) * np.log(1 - p))
        / sum(units)
        for p in (predicted_share, model.base_rate)
    ]
    assert log_losses[0] < 0.93 * log_losses[1]
    assert collect_rows(model.loss(predictions))[0][1:3] == pytest.approx(log_losses)

    masked_label_rows = collect_rows(
        model.predict(holdout_df.withColumn("payment_type", lit("cash")))
    )
    assert {row[:2]: row[4] for row in masked_label_rows} == pytest.approx(
        {row[:2]: row[4] for row in rows}
    )


def test_paypal_share_stays_below_one_for_unseen_shops_and_types(spark):
    model = PaypalModel.fit(
        make_purchases_df(
            spark, [make_purchase(payment_type="paypal", shop_id=None)] * 500
        )
    )
    holdout_rows = [
        make_purchase(shop_id=None),
        make_purchase(shop_id=2, item_type=None, price=math.nan, location=None),
    ]
    assert [
        0.9 < row[4] < 1
        for row in collect_rows(model.predict(make_purchases_df(spark, holdout_rows)))
    ] == [True, True]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_segments_are_compact_and_assign_shops_to_nearest_centroid(
    spark, request, folder
):
    segmented = segment_shops(tables.purchases(spark, request.getfixturevalue(folder)))
    mixes, segments = map(
        np.array, zip(*collect_rows(segmented.select(map_values("mix"), "segment")))
    )
    assert set(segments) == {1, 2, 3, 4, 5} and mixes.shape[1] == 8
    centroids = np.array(
        [mixes[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)
    squared_distances = ((mixes[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == segments).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((mixes - mixes.mean(axis=0)) ** 2).sum()
    )
    assert dict(
        collect_rows(summarize_segments(segmented).select("segment", "shops"))
    ) == Counter(segments)


def test_equal_mixes_share_segment_and_rare_types_are_ignored(spark):
    item_types_by_shop = {1: "aab", 2: "aaaabbc", 3: "bbb", 4: "c", None: "a"}
    rows = [
        make_purchase(shop_id=shop, item_type=item_type)
        for shop, item_types in item_types_by_shop.items()
        for item_type in [*item_types, None]
    ]
    shops = {
        row[0]: (row[1], row[3])
        for row in collect_rows(segment_shops(make_purchases_df(spark, rows), types=2))
    }
    assert {shop: units for shop, (units, _) in shops.items()} == {1: 3, 2: 6, 3: 3}
    assert shops[1][1] == shops[2][1] != shops[3][1]


def test_recommendations_beat_popularity_baseline(purchases, held_out):
    train_df = purchases.filter(held_out.follows_row())
    holdout_df = purchases.filter(held_out.holds_row())
    train_sales, holdout_sales = (
        collect_multiset(df.select("shop_id", "product_id").dropna())
        for df in (train_df, holdout_df)
    )
    model = Recommender.fit(train_df)
    recommendations = model.recommend()
    recs_by_shop = defaultdict(list)
    for shop, rank, product, score in sorted(collect_rows(recommendations)):
        recs_by_shop[shop].append((-score, product))
        assert rank == len(recs_by_shop[shop]) and (shop, product) not in train_sales
    assert recs_by_shop.keys() == {shop for shop, _ in train_sales}
    assert all(
        len(recs) == 10 and recs == sorted(set(recs)) for recs in recs_by_shop.values()
    )

    units = Counter(product for _, product in train_sales.elements())
    best_sellers = sorted(units, key=lambda product: (-units[product], product))
    candidates_by_shop = {
        shop: [
            product for product in best_sellers if (shop, product) not in train_sales
        ]
        for shop in recs_by_shop
    }
    baseline_hits = sum(
        (shop, product) in holdout_sales
        for shop in recs_by_shop
        for product in candidates_by_shop[shop][:10]
    )
    model_hits = sum(
        (shop, product) in holdout_sales
        for shop in recs_by_shop
        for _, product in recs_by_shop[shop]
    )
    assert model_hits > 1.4 * baseline_hits
    assert collect_rows(model.hits(recommendations, holdout_df))[0][:2] == (
        model_hits,
        baseline_hits,
    )


def test_recommends_all_candidates_when_fewer_than_limit(spark, as_if_large):
    rows = [
        make_purchase(product, shop_id=1, item_type=f"type {product}", lon=-150.0)
        for product in range(20)
    ]
    rows += [
        make_purchase(20, shop_id=1, item_type=None),
        make_purchase(21, shop_id=None),
        make_purchase(None, shop_id=3),
    ]
    rows += [
        make_purchase(product, shop_id=2, item_type=None, location=None)
        for product in range(14)
    ]
    recommendations = (
        Recommender.fit(make_purchases_df(spark, rows))
        .recommend()
        .select("shop_id", "product_id")
    )
    assert sorted(collect_rows(recommendations)) == [
        (2, product) for product in range(14, 21)
    ]


def test_rare_item_type_is_scored_as_its_own_group(spark):
    rows = [
        make_purchase(product, shop_id=1, item_type=f"type {product}")
        for product in range(20)
        for _ in range(30)
    ]
    rows += [
        make_purchase(product, shop_id=shop, item_type="rare")
        for shop, product in [(2, 100), (3, 101)]
        for _ in range(8)
    ]
    recommendations = (
        Recommender.fit(make_purchases_df(spark, rows))
        .recommend(2)
        .filter("shop_id = 2")
    )
    same_type_score = (8 + 20 * 16 / 616) / 2
    other_type_score = 20 * 30 / 616
    expected = [
        (2, 1, 101, pytest.approx(same_type_score)),
        (2, 2, 0, pytest.approx(other_type_score)),
    ]
    assert sorted(collect_rows(recommendations)) == expected
