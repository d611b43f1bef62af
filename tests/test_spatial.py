"""Tests for the graph and neighbour search operators, using synthetic input data."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tallyline.functions.geo import to_cartesian
from tallyline.operators.graph import connected_components
from tallyline.operators.spatial import nearest_neighbours, cluster_by_distance
from tests import brute_force
from tests.support import assert_same_rows, make_df, rows


def random_coordinates(rng, count, latitude, longitude, max_offset):
    def jitter(centre):
        return centre + rng.uniform(-max_offset, max_offset)

    return [
        (min(jitter(latitude), 90.0), (jitter(longitude) + 180) % 360 - 180)
        for _ in range(count)
    ]


def assign_ids(points):
    return {f"s{index:05d}": point for index, point in enumerate(points)}


def make_points_df(spark, points):
    df = make_df(
        spark,
        [(point_id, *point) for point_id, point in points.items()],
        "id string, lat double, lon double",
    )
    return df.select("id", to_cartesian(col("lat"), col("lon")).alias("position"))


def to_cluster_sets(assignments):
    clusters = defaultdict(set)
    for member, label in assignments:
        clusters[label].add(member)
    return set(map(frozenset, clusters.values()))


@pytest.fixture(scope="module")
def awkward_places():
    rng = random.Random(3)
    points = (
        random_coordinates(rng, 60, 0, 180, 2)
        + random_coordinates(rng, 60, 45, 7, 3)
        + random_coordinates(rng, 80, 45, 7, 1e-4)
    )
    points += [(rng.uniform(88.5, 90), rng.uniform(-180, 180)) for _ in range(30)]
    points += [(46.0, 8.0)] * 50 + [
        (-90.0, 10.0),
        (-90.0, -70.0),
        (10.0, 180.0),
        (10.0, -180.0),
        (-40.0, 0.0),
    ]
    points += [(20.0, step / 10) for step in range(-4, 5)]
    rng.shuffle(points)
    return assign_ids(points)


def test_connected_components_handles_chains_stars_self_loops_and_duplicate_edges(
    spark, as_if_large
):
    chain = [(n, n + 1) for n in range(150)]
    star = [(-1, -n) for n in range(2, 60)]
    edges = [*chain, *star, (500, 500), (600, 601), (601, 600), (600, 601)]
    result_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert to_cluster_sets(rows(result_df)) == set(
        map(frozenset, [range(151), range(-59, 0), [500], [600, 601]])
    )


def test_nearest_neighbours_match_brute_force(spark, as_if_large, awkward_places):
    result_df = nearest_neighbours(make_points_df(spark, awkward_places), 5, 150)
    assert_same_rows(result_df, brute_force.nearest_neighbours(awkward_places, 5, 150))


def test_cluster_by_distance_matches_brute_force(spark, as_if_large, awkward_places):
    result_df = cluster_by_distance(make_points_df(spark, awkward_places), 50)
    assert to_cluster_sets(rows(result_df)) == to_cluster_sets(
        brute_force.networks(awkward_places, 50).items()
    )


def test_dense_clusters_near_distance_threshold_match_brute_force(spark):
    rng, points = random.Random(4), []
    for pair_index in range(12):
        longitude = pair_index * 10
        separation = 0.4760 + pair_index * 0.0016
        points += random_coordinates(rng, 150, 5, longitude, 0.02) + random_coordinates(
            rng, 150, 5, longitude + separation, 0.02
        )
    expected = to_cluster_sets(brute_force.networks(assign_ids(points), 50).items())
    assert 12 < len(expected) < 24
    assert (
        to_cluster_sets(
            rows(cluster_by_distance(make_points_df(spark, assign_ids(points)), 50))
        )
        == expected
    )
