"""Edge-case tests for the built-in queries, using small inputs and complete hand-computed expected results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelftally.plans.catalog import discover_plans
from tests.builders import (
    FEED_ARROW_SCHEMA,
    PURCHASES_ARROW_SCHEMA,
    STOCK_ARROW_SCHEMA,
    day,
    make_feed_rows,
    hour,
    collect_rows,
    make_json_line,
    make_stock_level,
    make_purchase,
)

PLANS = discover_plans()
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that writes the input tables and asserts that a query returns the expected rows in any order."""

    def assert_query_result(
        query_name, expected, purchases=(), stock=(), purchase_feed=(), stock_feed=()
    ):
        for table_name, rows, schema in [
            ("purchases", purchases, PURCHASES_ARROW_SCHEMA),
            ("stock", stock, STOCK_ARROW_SCHEMA),
            ("purchase_feed", make_feed_rows(purchase_feed), FEED_ARROW_SCHEMA),
            ("stock_feed", make_feed_rows(stock_feed), FEED_ARROW_SCHEMA),
        ]:
            pq.write_table(
                pa.Table.from_pylist(list(rows), schema),
                tmp_path / f"{table_name}.parquet",
            )
        actual = collect_rows(PLANS[query_name](spark, str(tmp_path)))
        unmatched = list(expected)
        for row in actual:
            approx_row = tuple(
                pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
                for value in row
            )
            assert approx_row in unmatched, actual
            unmatched.remove(approx_row)
        assert unmatched == []

    return assert_query_result


def make_purchases_with_prices(*prices, **fields):
    return [make_purchase(price=price, **fields) for price in prices]


def test_totals(check):
    rows = [
        *make_purchases_with_prices(1.0, 2.0, 3.0, 3.0, math.nan),
        make_purchase(None, price=1.0),
    ]
    check("row_count", [(6,)], rows)
    check("mean_price", [(2.0,)], rows)
    check("purchase_totals", [(6, 2.0, 1)], rows)
    check("product_demand", [(1, 5), (None, 1)], rows)


@pytest.mark.parametrize("form", ["", "_sql"])
@pytest.mark.parametrize("vast", [1e22, 1e300])
def test_aggregates_include_very_large_prices(check, form, vast):
    rows = [
        make_purchase(price=vast, lon=50.0),
        *make_purchases_with_prices(5.0, 1.0, shop_id=2),
    ]
    check(f"top_shops_by_revenue{form}", [(1, vast)], rows)
    check(f"above_average_products{form}", [(1, "shoe", vast, vast / 3)], rows)
    check(f"above_average_products{form}", [], make_purchases_with_prices(*[vast] * 7))
    check(
        f"lowest_revenue_areas{form}",
        [("Area4", -vast)],
        [make_purchase(price=-vast, lon=50.0), make_purchase()],
    )
    offsetting_rows = make_purchases_with_prices(vast, 5.0, -vast)
    check(f"top_shops_by_revenue{form}", [(1, 5.0)], offsetting_rows)
    check(
        f"above_average_products{form}",
        [(1, "shoe", 5.0, 1.67), (1, "shoe", vast, 1.67)],
        offsetting_rows,
    )


def test_multi_level_aggregates_include_very_large_prices(check):
    rows = [
        make_purchase(1, price=9e30),
        make_purchase(2, price=1e30),
        make_purchase(3, price=2.0),
    ]
    check(
        "product_abc_classes",
        [(1, 9e30, 1, 0.9, "A"), (2, 1e30, 2, 1.0, "B"), (3, 2.0, 3, 1.0, "C")],
        rows,
    )
    check("above_type_average_products", [("shoe", 1, 9e30, 1e31 / 3)], rows)
    check("daily_shop_sales", [(day(0), 1, "shoe", 3, 1e31)], rows)


def test_cube_subtotals_use_unrounded_prices(check):
    rows = [make_purchase(price=0.004), make_purchase(price=0.004, item_type=None)]
    expected = [
        (
            4 * (area is None) + item_type_bit + (payment_type is None),
            area,
            item_type,
            payment_type,
            units,
            revenue,
        )
        for area in ("Area3", None)
        for payment_type in ("card", None)
        for item_type_bit, item_type, units, revenue in [
            (0, "shoe", 1, 0.0),
            (0, None, 1, 0.0),
            (2, None, 2, 0.01),
        ]
    ]
    check("sales_cube", expected, rows)


def test_payment_types_are_normalized(check):
    rows = [
        make_purchase(payment_type=payment_type)
        for payment_type in (" PayPal", "paypal", "PAYPAL ", "paypal", "", None)
    ]
    check(
        "payment_mix_by_area",
        [("Area3", "paypal", 4, 66.67), ("Area3", "unknown", 2, 33.33)],
        rows,
    )


def test_signature_product_requires_at_least_20_units(check):
    rows = (
        [make_purchase(1)] * 20
        + [make_purchase(2)] * 19
        + [make_purchase(2, lon=50.0)] * 21
        + [make_purchase(None)] * 30
    )
    check(
        "area_signature_products",
        [("Area3", 1, 1, 20, 60 / 39), ("Area4", 1, 2, 21, 1.5)],
        rows,
    )


def test_trend_fills_days_without_sales(check):
    gap_rows = [
        ("Area3", day(day_offset), 0.0, 1.01, None) for day_offset in range(1, 7)
    ]
    expected = [
        ("Area3", day(0), 1.01, 1.01, None),
        *gap_rows,
        ("Area3", day(7), 3.0, 3.0, 1.99),
    ]
    check(
        "area_revenue_trend",
        expected,
        [make_purchase(price=1.005), make_purchase(on=7, price=3.0)],
    )


def test_sales_grid_handles_boundary_coordinates(check):
    rows = [
        make_purchase(lat=90.0, lon=180.0, item_type="b"),
        make_purchase(lat=89.5, lon=179.0, item_type="a", shop_id=None),
    ]
    rows += [
        make_purchase(lat=-0.5, lon=-180.0, item_type=None, price=None),
        make_purchase(lat=90.1),
    ]
    check(
        "sales_grid", [(89, 179, 2, 20.0, 1, "a"), (-1, -180, 1, None, 1, None)], rows
    )


def test_sold_without_stock_row_reports_reason_codes(check):
    expected = [
        (day(0), 2, 1, "null_quantity"),
        (day(0), 3, 2, "not_listed"),
        (day(1), 1, 1, "no_snapshot"),
    ]
    rows = [
        make_purchase(1),
        make_purchase(2),
        make_purchase(3),
        make_purchase(3),
        make_purchase(None),
        make_purchase(1, on=1),
    ]
    check(
        "sold_without_stock_row",
        expected,
        rows,
        [make_stock_level(1, 0), make_stock_level(1, None), make_stock_level(2, None)],
    )


def test_stock_is_idle_at_14_days_without_sales(check):
    stock = [
        *[make_stock_level(product_id, 5, on=20) for product_id in (1, 2, 3, 4)],
        make_stock_level(4, 0, on=20),
        make_stock_level(5, 5, on=19),
    ]
    check(
        "idle_stock",
        [(1, 5, day(6), 14), (3, 5, None, None)],
        [make_purchase(1, 6), make_purchase(2, 7), make_purchase(3, 21)],
        stock,
    )


def test_days_of_cover_uses_preceding_7_days(check):
    expected = [
        (1, day(0), 3, 0, None),
        (1, day(8), 3, 2, 10.5),
        (1, day(9), -2, 2, 0.0),
    ]
    stock = [
        make_stock_level(1, 3),
        make_stock_level(1, 3, on=8),
        make_stock_level(1, -2, on=9),
    ]
    check(
        "stock_days_of_cover",
        expected,
        [make_purchase(on=day_offset) for day_offset in (0, 1, 7, 8)],
        stock,
    )


def test_stock_movements_span_missing_snapshot(check):
    stock = [
        make_stock_level(1, 10),
        make_stock_level(1, 8, on=2),
        make_stock_level(1, 20, on=3),
        make_stock_level(1, -1, on=4),
    ]
    expected = [(1, day(2), day(3), 8, 20, 1, 13), (1, day(3), day(4), 20, -1, 0, -21)]
    check(
        "stock_movements",
        expected,
        [make_purchase(on=day_offset) for day_offset in (0, 1, 2, 4)],
        stock,
    )


def test_missing_snapshot_ends_shortage_streak(check):
    rows = [
        row
        for day_offset in range(5)
        for row in make_purchases_with_prices(
            1.0, 2.0 if day_offset < 3 else None, on=day_offset
        )
    ]
    stock = [
        make_stock_level(1, 1),
        make_stock_level(1, -3, on=1),
        make_stock_level(1, 1, on=3),
        make_stock_level(1, 2, on=4),
    ]
    check(
        "shortage_streaks",
        [(1, day(0), day(1), 2, 3), (1, day(3), day(3), 1, 1)],
        rows,
        stock,
    )
    check(
        "shortage_lost_revenue",
        [(1, day(0), day(1), 3, 0, 5.0, 1), (1, day(3), day(3), 1, 1, None, 2)],
        rows,
        stock,
    )


def test_stock_valuation_uses_as_of_price(check):
    rows = [
        *make_purchases_with_prices(1.0, 2.0, on=1),
        *make_purchases_with_prices(0.0, -4.0, on=2),
        make_purchase(on=4),
    ]
    stock = [
        make_stock_level(1, 4),
        make_stock_level(1, 4, on=3),
        make_stock_level(1, 0, on=4),
    ]
    check(
        "stock_valuation",
        [(1, day(0), 4, None, None, None), (1, day(3), 4, day(1), 1.5, 6.0)],
        rows,
        stock,
    )


def test_stock_ageing_uses_fifo(check):
    stock = [
        make_stock_level(1, 10),
        make_stock_level(1, 12, on=2),
        make_stock_level(1, 8, on=5),
        make_stock_level(2, 4),
        make_stock_level(2, -1, on=1),
    ]
    check(
        "stock_ageing",
        [(1, day(0), day(5), 3, 5), (1, day(2), day(5), 5, 3)],
        [make_purchase(on=1)] * 3,
        stock,
    )


def test_stock_at_reorder_point_does_not_trigger_reorder(check):
    rows = [
        make_purchase(1),
        make_purchase(1, on=1),
        make_purchase(2),
        make_purchase(2),
        make_purchase(3),
        make_purchase(3, on=1),
    ]
    expected = [
        (1, 1.0, 0.0, 4.0, 4, False),
        (2, 1.0, 1.0, 7.3, 7, True),
        (3, 1.0, 0.0, 4.0, None, None),
    ]
    check(
        "reorder_points",
        expected,
        rows,
        [
            make_stock_level(1, 0),
            make_stock_level(1, 4, on=1),
            make_stock_level(2, 7),
            make_stock_level(2, 9),
        ],
    )


def test_product_catalog(check):
    rows = [
        make_purchase(item_type="b", price=-1.0),
        make_purchase(on=3, item_type="", shop_id=2),
        make_purchase(item_type=None, price=math.inf),
    ]
    expected = [
        (1, "", 2, -1.0, 10.0, 2, day(0), day(3)),
        (2, None, 0, None, None, 0, day(0), day(0)),
    ]
    check(
        "product_catalog",
        expected,
        [*rows, make_purchase(2, item_type=None, price=None, shop_id=None)],
    )


def test_abc_classes_change_at_exactly_80_and_95_percent(check):
    rows = [
        make_purchase(product_id, price=price)
        for product_id, price in enumerate([80.0, 15.0, 5.0, 0.004, -3.0])
    ]
    check(
        "product_abc_classes",
        [(0, 80.0, 1, 0.8, "A"), (1, 15.0, 2, 0.95, "B"), (2, 5.0, 3, 1.0, "C")],
        rows,
    )


def test_best_seller_moves_report_previous_rank_outside_top_10(check):
    first_week_rows = [
        (day(0), product_id + 1, product_id, 1, None, None) for product_id in range(10)
    ]
    rows = [
        *[make_purchase(product_id, on=6) for product_id in range(12)],
        make_purchase(11, on=7),
        make_purchase(11, on=21),
    ]
    check(
        "weekly_best_seller_moves",
        [*first_week_rows, (day(7), 1, 11, 1, 12, 1), (day(21), 1, 11, 1, None, None)],
        rows,
    )


def test_above_type_average_excludes_product_equal_to_mean(check):
    rows = [
        make_purchase(1, price=0.1),
        make_purchase(2, price=0.2),
        make_purchase(3, price=0.3),
        make_purchase(4, item_type=None),
    ]
    check("above_type_average_products", [("shoe", 3, 0.3, 0.2)], rows)


def test_price_history_validity_periods(check):
    rows = [
        *make_purchases_with_prices(4.0, 5.0),
        *make_purchases_with_prices(5.0, on=3),
        *make_purchases_with_prices(4.0, 4.0, 5.0, on=4),
        *make_purchases_with_prices(0.0, on=5),
    ]
    check(
        "product_price_history",
        [(1, day(0), day(4), 5.0, None), (1, day(4), None, 4.0, 5.0)],
        rows,
    )


def test_price_outliers_differ_from_lower_median_by_more_than_4x(check):
    expected = [(day(0), 1, 1, price, 8.0) for price in (0.0, 1.99, 32.01)]
    check(
        "price_outliers",
        expected,
        make_purchases_with_prices(0.0, 1.99, 2.0, 8.0, 9.0, 32.0, 32.01, math.inf),
    )


def test_price_elasticity_requires_at_least_10_days(check):
    def make_sales_history(product_id, num_days):
        return [
            row
            for day_offset in range(num_days)
            for row in make_purchases_with_prices(
                *[[1.0] * 4, [2.0]][day_offset % 2],
                product_id=product_id,
                on=day_offset,
            )
        ]

    check(
        "price_elasticity",
        [(1, 10, -2.0, 1.386294)],
        make_sales_history(1, 10) + make_sales_history(2, 9),
    )


def test_shops_with_null_revenue_rank_last(check):
    rows = [
        make_purchase(product_id, price=price, shop_id=2)
        for product_id, price in enumerate([None, -1.0, 2.0, 2.0])
    ]
    rows += [
        make_purchase(None, price=None, payment_type=payment_type)
        for payment_type in ("paypal", "PayPal", "cash", None)
    ]
    check(
        "shop_scorecard", [(1, 4, None, 0, 0.25, 1, 2), (2, 4, 3.0, 4, 0.0, 2, 1)], rows
    )
    check(
        "top_earners_per_shop",
        [(2, 1, 2, 1, 2.0), (2, 2, 3, 1, 2.0), (2, 3, 1, 1, -1.0)],
        rows,
    )


def test_sales_spike_must_exceed_6_deviations(check):
    rows = (
        [make_purchase(shop_id=1)] * 7
        + [make_purchase(shop_id=2)] * 6
        + [make_purchase(on=day_offset, shop_id=None) for day_offset in (1, 2)]
    )
    check("shop_sales_spikes", [(1, day(0), 7, 0.0, 0.0)], rows)


def test_quality_profile_counts_nan_but_not_empty_string_as_missing(check):
    column_stats = {
        "item_type": (0, 2),
        "price": (1, 1),
        "location.lat": (1, 1),
        "location.lon": (2, 0),
    }
    columns = [*column_stats, "product_id", "shop_id", "payment_type", "purchased_at"]
    rows = [
        make_purchase(lon=math.nan),
        make_purchase(item_type="", price=math.nan, location=None),
    ]
    check(
        "purchase_quality_profile",
        [(day(0), column, 2, *column_stats.get(column, (0, 1))) for column in columns],
        rows,
    )


def test_delivery_at_exactly_48_hours_is_on_time(check):
    files = [
        (0, 30, ["a"]),
        (3, 120, ["a", ""]),
        (4, 144.001, ["a"]),
        (5, 130, ["a", "b"]),
        (5, 131, ["a"]),
    ]
    daily_stats = [
        (1, 1, 1, "resent"),
        (1, 0, 0, "loaded"),
        (0, 0, 0, "missing"),
        (0, 1, 2, "on_time"),
        (0, 1, 1, "late"),
    ]
    expected = [
        ("purchases", day(day_offset), *stats)
        for day_offset, stats in enumerate([*daily_stats, (0, 2, 1, "resent")])
    ]
    check(
        "feed_delivery_audit",
        expected,
        [make_purchase(), make_purchase(on=1)],
        purchase_feed=files,
    )


def test_resend_differences_compare_only_first_and_latest_delivery(check):
    files = [
        (0, 1, ["a", "b", "b", "c"]),
        (0, 2, ["x"]),
        (0, 3, ["b", "a", "C"]),
        (1, 1, ["y"]),
    ]
    check(
        "resend_differences",
        [(day(0), "b", 2, 1), (day(0), "c", 1, 0), (day(0), "C", 0, 1)],
        purchase_feed=files,
    )


def test_late_rows_are_counted_and_assigned_to_event_date(check):
    rows = [
        make_purchase(on=2, purchased_at=event_time)
        for event_time in (hour(23.99), hour(48), hour(72), None)
    ]
    check("late_purchase_audit", [(1, 4, 1, 1, 1, 2)], rows)
    daily_units = [(day(0), 1), (day(2), 2), (day(3), 1)]
    check(
        "daily_shop_sales",
        [
            (event_date, 1, "shoe", units, 10.0 * units)
            for event_date, units in daily_units
        ],
        rows,
    )
    expected_best_sellers = [
        (day(0), 1, 1, 1),
        (day(0), 2, None, 1),
        (day(2), 1, 1, 1),
        (day(3), 1, 1, 1),
    ]
    check(
        "stream_daily_best_sellers", expected_best_sellers, [make_purchase(None), *rows]
    )


def test_smoothed_demand(check):
    check(
        "smoothed_demand_rate",
        [(1, 2, 1.2, 1.5, 0.8)],
        [make_purchase(), *[make_purchase(on=6)] * 3, make_purchase(None, on=9)],
    )


def test_preview_orders_by_feed_date_and_purchase_time_first(check):
    rows = [
        make_purchase(0, on=1),
        make_purchase(0, purchased_at=None),
        make_purchase(None),
        *[make_purchase(2)] * 3,
        make_purchase(9, purchased_at=hour(1)),
    ]
    expected_product_hours = [(9, 1), (2, 12), (2, 12), (2, 12), (None, 12)]
    check(
        "preview",
        [
            (product_id, "shoe", 10.0, 1, "card", 0.0, 0.0, hour(hour_offset), day(0))
            for product_id, hour_offset in expected_product_hours
        ],
        rows,
    )


def test_window_start_is_inclusive_and_end_is_exclusive(check):
    rows = [
        make_purchase(purchased_at=hour(0), payment_type="paypal"),
        make_purchase(purchased_at=hour(6)),
        make_purchase(purchased_at=None),
    ]
    shared_windows = [
        ("Area3", hour(start_hour), 2, 1, 0.5) for start_hour in (-12, -6, 0)
    ]
    check(
        "stream_paypal_share",
        [
            ("Area3", hour(-18), 1, 1, 1.0),
            *shared_windows,
            ("Area3", hour(6), 1, 0, 0.0),
        ],
        rows,
    )


def test_header_only_stock_file_is_reported(check):
    files = [
        (0, 1, ["product_id,quantity"]),
        (0, 1, ["product_id,quantity", "1,1", "2,x"]),
        (0, 1, [" "]),
    ]
    check("stock_file_verdicts", [(1, 0, 0), (2, 1, 1), (3, 0, 0)], stock_feed=files)


def test_revenue_bridge_components_sum_to_total_change(check):
    rows = [
        *make_purchases_with_prices(3.0, 3.0, 4.0),
        *make_purchases_with_prices(5.0, 5.0, on=7),
        make_purchase(2, price=7.0),
        make_purchase(None, on=8, price=1.0),
    ]
    expected = [
        ("Area3", day(7), -6.0, -3.33, 3.33, 1.0, 7.0),
        ("Area3", day(14), -11.0, 0.0, 0.0, 0.0, 11.0),
    ]
    expected += [
        ("Area4", day(7), 0.0, 0.0, 0.0, 0.0, 0.0),
        ("Area4", day(14), 10.0, 0.0, 0.0, 10.0, 0.0),
    ]
    check(
        "revenue_bridge",
        expected,
        [*rows, make_purchase(on=20, lon=50.0), make_purchase(on=30, price=None)],
    )


def test_coupon_effect(check):
    coupons = [
        *[{"code": "A", "percent": percent} for percent in (20, 100, "5")],
        {"code": 7},
        "A",
    ]
    lines = [make_json_line(price=8.0, coupon=coupon) for coupon in coupons]
    # The Unicode-escaped key and the truncated line are synthetic test data.
    files = [
        (0, 1, lines),
        (0, 2, [*lines, lines[0].replace("coupon", "\\u0063oupon"), lines[0][:-1]]),
    ]
    check(
        "coupon_effect",
        [("A", 4, 32.0, 4.0, 2), (None, 1, 8.0, None, 1)],
        purchase_feed=files,
    )


def test_clean_purchases(check):
    rows = [
        make_purchase(
            item_type=" Café > beans", payment_type=" CASH ", lat=5.0, lon=6.0
        )
    ] * 2
    rows += [
        make_purchase(item_type=" ", payment_type="", price=math.inf),
        make_purchase(2, item_type=None, lat=1.0, lon=360.0),
    ]
    cleaned_rows = [(1, "café", 10.0, 1, "cash", 5.0, 6.0, "kept")] * 2 + [
        (1, "café", None, 1, None, 5.0, 6.0, "shop")
    ]
    cleaned_rows += [
        (2, None, 10.0, 1, "card", 1.0, 0.0, "wrapped"),
        (3, "shoe", 10.0, 2, "card", None, None, "unknown"),
    ]
    expected = [(day(0), *row[:-1], hour(12), row[-1]) for row in cleaned_rows]
    check("clean_purchases", expected, [*rows, make_purchase(3, shop_id=2, lon=-999.0)])


def test_online_sales_are_assigned_to_nearest_shop_across_antimeridian(check):
    in_store_purchases = [
        make_purchase(shop_id=shop_id, lon=lon)
        for shop_id, lon in [(1, 179.0), (2, -170.0), (3, 10.0), (4, -10.0), (5, 179.0)]
    ]
    online_purchases = [
        make_purchase(shop_id=9, lon=lon) for lon in (-179.0, -179.0, 0.0, 171.0)
    ]
    expected = [(1, 3, 30.0, 4 * KM_PER_DEGREE), (3, 1, 10.0, 10 * KM_PER_DEGREE)]
    expected += [(shop_id, 0, None, None) for shop_id in (2, 4, 5)]
    check(
        "online_sales_catchment",
        expected,
        [*in_store_purchases, *online_purchases, make_purchase(shop_id=None)],
    )
