"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import math
from collections import defaultdict
from itertools import combinations


def group_by_label(pairs) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def haversine_km(point_a, point_b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term), 1))
    )


def find_zones(sites: dict, max_distance_km: float) -> set[frozenset]:
    edges = [
        (a, b)
        for a, b in combinations(sites, 2)
        if haversine_km(sites[a], sites[b]) <= max_distance_km
    ]
    return find_components(sites, edges)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def find_nearest_sets(sets: dict, n: int) -> list[tuple]:
    """Return each set's top `n` peers by nonzero Jaccard similarity, as (set_id, rank, peer, similarity) rows."""
    rows = []
    for set_id, items in sets.items():
        peers = sorted(
            (-jaccard(items, peer_items), peer)
            for peer, peer_items in sets.items()
            if peer != set_id
        )
        rows += [
            (set_id, rank, peer, -score)
            for rank, (score, peer) in enumerate(peers[:n], 1)
            if score
        ]
    return rows


def fit_centres(longitudes: list[float], iterations: int = 20) -> list[tuple]:
    """Run k-means on longitudes and return (centre_id, centre_lon, units, min_lon, max_lon) rows."""
    centres = [-144.0, -72.0, 0.0, 72.0, 144.0]
    for _ in range(iterations):
        clusters = [[] for _ in centres]
        for lon in longitudes:
            clusters[
                min(range(5), key=lambda index: (abs(lon - centres[index]), -index))
            ].append(lon)
        centres = [
            math.fsum(cluster) / len(cluster) if cluster else centre
            for cluster, centre in zip(clusters, centres)
        ]
    return [
        (
            index + 1,
            centres[index],
            len(cluster),
            min(cluster, default=None),
            max(cluster, default=None),
        )
        for index, cluster in enumerate(clusters)
    ]
