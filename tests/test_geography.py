"""Tests for connected components, trade zones and fitted areas, checked against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest

from shelftally.analyses.geography import (
    balanced_areas,
    fitted_sales_areas,
    shop_trade_zones,
)
from shelftally.operators.components import connected_components
from shelftally.operators.proximity import with_cluster
from shelftally.sources import tables
from tests import brute_force
from tests.builders import collect_rows, make_purchases_df, make_purchase, make_df

DEGREES_PER_KM = 180 / (math.pi * 6371)


def collect_clusters(spark, points, radius_km):
    points_df = make_df(
        spark,
        id=range(len(points)),
        lat=[lat for lat, _ in points],
        lon=[lon for _, lon in points],
    )
    return brute_force.group_by_label(
        collect_rows(with_cluster(points_df, radius_km).select("id", "cluster"))
    )


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(160)] * 2
    src, dst = zip(*edges)
    labels_df = connected_components(make_df(spark, a=src, b=dst))
    assert brute_force.group_by_label(
        collect_rows(labels_df)
    ) == brute_force.find_components({*src, *dst}, edges)


@pytest.mark.parametrize("reach_km", [5.0, 2.5])
def test_clustering_near_antimeridian_and_poles(spark, reach_km):
    rng = random.Random(4)
    points = [
        (90.0, 0.0),
        (90.0, 100.0),
        (-90.0, 0.0),
        (0.0, 0.0),
        (0.0, 0.0),
        (10.0, 180.0),
        (10.0, -180.0),
    ]
    points += [
        (90 - rng.uniform(0, 30) * DEGREES_PER_KM, rng.uniform(-180, 180))
        for _ in range(100)
    ]
    for lat, lon in [(-16.0, 180.0), (0.0, 0.0), (48.0, 11.0)]:
        for _ in range(200):
            jittered_lon = lon + rng.uniform(-35, 35) * DEGREES_PER_KM
            points.append(
                (
                    lat + rng.uniform(-35, 35) * DEGREES_PER_KM,
                    (jittered_lon + 180) % 360 - 180,
                )
            )
    assert collect_clusters(spark, points, reach_km) == brute_force.find_zones(
        dict(enumerate(points)), reach_km
    )


@pytest.mark.parametrize(("gap_km", "expected"), [(4.9999, 1), (5.0001, 2)])
def test_dense_clusters_merge_only_if_closest_pair_is_within_radius(
    spark, gap_km, expected
):
    rng = random.Random(5)
    points = [(0.0, 0.0), (0.0, gap_km * DEGREES_PER_KM)]
    for _ in range(10_000):
        lat_offset = rng.uniform(-0.5, 0.5) * DEGREES_PER_KM
        lon_offset = rng.uniform(0.01, 1) * DEGREES_PER_KM
        points += [
            (lat_offset, -lon_offset),
            (-lat_offset, gap_km * DEGREES_PER_KM + lon_offset),
        ]
    assert len(collect_clusters(spark, points, 5.0)) == expected


def test_clustering_rejects_invalid_radius(spark):
    with pytest.raises(ValueError, match="reach"):
        collect_clusters(spark, [(0.0, 0.0)], 0)


def test_trade_zones_match_brute_force_on_sample_data(spark, medium_dir):
    purchases_df = tables.purchases(spark, medium_dir)
    location_counts = defaultdict(Counter)
    for shop, lat, lon in collect_rows(
        purchases_df.select("shop_id", "location.*").dropna()
    ):
        if abs(lat) <= 90 and abs(lon) <= 180:
            location_counts[shop][lat, lon] += 1
    shop_locations = {
        shop: location
        for shop, counts in location_counts.items()
        for location, units in counts.items()
        if 2 * units > counts.total()
    }
    expected = {
        (shop, *shop_locations[shop], min(zone), len(zone))
        for zone in brute_force.find_zones(shop_locations, 5)
        for shop in zone
    }
    assert sorted(collect_rows(shop_trade_zones(purchases_df))) == sorted(expected)


def test_shop_location_requires_strict_majority_of_valid_coordinates(spark):
    rows = [
        make_purchase(shop_id=1, lon=1.0),
        make_purchase(shop_id=1, lon=2.0),
        make_purchase(shop_id=None),
        make_purchase(shop_id=2, lon=3.0),
    ]
    rows += [
        make_purchase(shop_id=2, lon=-999.0),
        make_purchase(shop_id=2, lat=math.nan),
        make_purchase(shop_id=2, location=None),
    ]
    assert collect_rows(shop_trade_zones(make_purchases_df(spark, rows))) == [
        (2, 0.0, 3.0, 2, 1)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_fitted_areas_match_brute_force(spark, request, folder):
    purchases_df = tables.purchases(spark, request.getfixturevalue(folder))
    longitudes = [
        lon
        for (lon,) in collect_rows(purchases_df.select("location.lon").dropna())
        if abs(lon) <= 180
    ]
    expected = brute_force.fit_centres(longitudes)
    assert sorted(collect_rows(fitted_sales_areas(purchases_df))) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_tie_goes_to_higher_centroid_and_empty_cluster_keeps_its_centroid(spark):
    fitted_areas = sorted(
        collect_rows(
            fitted_sales_areas(make_purchases_df(spark, [make_purchase(lon=-36.0)]))
        )
    )
    assert fitted_areas[1:3] == [(2, -72.0, 0, None, None), (3, -36.0, 1, -36.0, -36.0)]


def test_balanced_areas_skips_bands_spanned_by_skewed_longitude(spark):
    rows = (
        [make_purchase(lon=-10.0)]
        + [make_purchase(lon=0.0)] * 7
        + [make_purchase(lon=10.0), make_purchase(lon=20.0)]
    )
    bands = sorted(collect_rows(balanced_areas(make_purchases_df(spark, rows))))
    assert bands == [(1, -10.0, 0.0, 8, 80.0), (5, 10.0, 20.0, 2, 20.0)]
