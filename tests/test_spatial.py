"""Test spatial operators against brute-force references on grid indexing edge cases."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starmart.crosscheck import prepend_shared_subqueries
from starmart.functions.geo import arc_to_chord_km
from starmart.operators import spatial
from starmart.operators.spatial import (
    select_spaced_points,
    find_nearest_within_radius,
    aggregate_within_radius,
    with_cluster_label,
    with_cartesian_position,
)
from starmart.plans.reports.geography import urban_market_areas
from starmart.plans.reports.siting import plan_new_sites
from tests.support import (
    make_birth,
    city,
    reference_connected_components,
    group_by_label,
    haversine_km,
    make_listing,
    collect_rows,
    run_sql,
    values,
)

SCHEMA = "id bigint, latitude double, longitude double, weight bigint"


@pytest.fixture(scope="module")
def places():
    """Return point clusters of varying density at the antimeridian, North Pole and origin."""
    rng = random.Random(7)
    coords = [
        (90.0, 10.0),
        (90.0, -120.0),
        (0.0, 0.1),
        (0.0, -0.1),
        (0.0, 0.0),
        (0.0, 0.0),
    ]
    for center_lat, center_lon in [(-40, 180), (89.9, 0), (0, 0)]:
        for stddev in (0.001, 0.05, 0.4):
            for _ in range(25):
                latitude = min(center_lat + rng.gauss(0, stddev), 90)
                longitude = center_lon + rng.gauss(
                    0, stddev * (100 if center_lat > 80 else 1)
                )
                coords.append(
                    (round(latitude, 4), round((longitude + 180) % 360 - 180, 4))
                )
    return [(n, *coord, rng.randint(1, 40)) for n, coord in enumerate(coords)]


def point_distance_km(point_a, point_b):
    return haversine_km(point_a[1:3], point_b[1:3])


def reference_greedy_selection(points, radius):
    selected = []
    for point in sorted(points, key=lambda point: (-point[3], point[0])):
        if all(point_distance_km(point, other) > radius for other in selected):
            selected.append(point)
    return selected


def test_radius_aggregation_counts_each_neighbor_once(table, places, either_size):
    points_df = with_cartesian_position(
        table(SCHEMA, *places, (-1, None, 0.0, 1), (-2, 91.0, 0.0, 1))
    )
    assert collect_rows(
        aggregate_within_radius(points_df, "id", points_df, 25, {"weight": F.sum})
    ) == [
        (
            center[0],
            sum(point[3] for point in places if point_distance_km(center, point) <= 25),
        )
        for center in places
    ]


def test_nearest_neighbor_breaks_ties_by_smallest_id(table, places, either_size):
    targets = places[:4] + places[40::2]
    centers = places[4:40] + places[41::2]
    expected = []
    for center in centers:
        _, nearest_id, distance = min(
            (
                round(point_distance_km(center, target) * 1000),
                target[0],
                point_distance_km(center, target),
            )
            for target in targets
        )
        if distance <= 20:
            expected.append((center[0], nearest_id, pytest.approx(distance, abs=1e-9)))
    nearest_df = find_nearest_within_radius(
        with_cartesian_position(table(SCHEMA, *centers)),
        "id",
        with_cartesian_position(table(SCHEMA, *targets)),
        20,
    )
    assert collect_rows(nearest_df) == expected


def test_clusters_match_connected_components(table, places, either_size):
    edges = [
        (a[0], b[0]) for a in places for b in places if point_distance_km(a, b) <= 3
    ]
    clustered_df = with_cluster_label(
        with_cartesian_position(table(SCHEMA, *places)), 3, "cluster"
    )
    assert group_by_label(
        collect_rows(clustered_df, "id", "cluster")
    ) == reference_connected_components(edges)


def test_parallel_selection_matches_sequential_greedy(table, places, either_size):
    # Each selection in this chain depends on the previous one, across many tiles.
    chain = [(1000 + n, 20.0, round(n * 0.2, 4), 500 - n) for n in range(30)]
    selected_df = select_spaced_points(
        with_cartesian_position(table(SCHEMA, *places, *chain)), "id", "weight", 25
    )
    assert values(selected_df, "id") == sorted(
        point[0] for point in reference_greedy_selection(places + chain, 25)
    )


def test_dense_cluster_avoids_quadratic_row_explosion(spark):
    grid_df = spark.range(10_000).selectExpr(
        "id",
        "id % 100 / 1000 AS latitude",
        "id DIV 100 / 1000 AS longitude",
        "1 AS one",
    )
    points_df = with_cartesian_position(grid_df)
    partials_df = spatial._partial_aggregates_within_radius(
        points_df.drop("one"), points_df, arc_to_chord_km(25), {"one": F.sum}
    )
    row_count, pair_count = partials_df.select(count("*"), F.sum("one")).first()
    assert pair_count == 10_000**2 and row_count <= 10 * 10_000


def test_new_sites_prioritize_largest_shortfalls(spark, feeds, places, either_size):
    def make_city_at(name, latitude, longitude, **overrides):
        return city(
            name,
            latitude=Decimal(str(latitude)),
            longitude=Decimal(str(longitude)),
            **overrides,
        )

    data_dir = feeds(
        cities_population=[
            *(make_city_at(f"C{n}", lat, lon, id=n) for n, lat, lon, _ in places),
            make_city_at("Foreign", 0, 0, id=-1, country="Abroad"),
            make_city_at("Swapped", 170, 0, id=-2),
            make_city_at("Covered", 0, 0, id=-3),
        ],
        births=[
            *(make_birth(f"C{n}", "2016Q1", weight + 10) for n, *_, weight in places),
            make_birth("C0", "2015Q4", 999),
            make_birth("Foreign", "2020Q1", 999, country="Abroad"),
            make_birth("Swapped", "2020Q1", 999),
            make_birth("Covered", "2020Q1", 10),
        ],
        kindergartens=[
            *(make_listing(n, f"c{n}", 10) for n, *_ in places),
            make_listing(-3, "Covered", 10),
        ],
    )
    sites = reference_greedy_selection(places, 25)
    site_by_point = {
        point: next(site for site in sites if point_distance_km(point, site) <= 25)
        for point in places
    }
    assert collect_rows(plan_new_sites(spark, data_dir)) == [
        (point[0], point[3], point == site, site[0])
        for point, site in site_by_point.items()
    ]


@pytest.mark.parametrize("source", ["odd", "sf0.01", "sf0.1"])
def test_market_areas_aggregate_cities_by_connected_component(
    spark, odd_dir, samples, request, source
):
    data_dir = odd_dir if source == "odd" else str(samples / source)
    if source != "sf0.1":
        request.getfixturevalue("as_if_large")
    domestic_cities_sql = """
        SELECT id, coalesce(population, 0), coalesce(facilities, 0)
        FROM located LEFT JOIN supply ON city_id = id WHERE country = 'Homeland'"""
    _, city_rows = run_sql(prepend_shared_subqueries(domestic_cities_sql), data_dir)
    _, edges = run_sql(
        prepend_shared_subqueries("FROM distances WHERE km <= 3"), data_dir
    )
    counts_by_city = {city_id: counts for city_id, *counts in city_rows}

    expected = []
    for area in reference_connected_components(
        [(a, b) for a, b, _ in edges if a in counts_by_city and b in counts_by_city]
    ):
        totals = [sum(counts) for counts in zip(*map(counts_by_city.get, area))]
        expected += [(city_id, min(area), len(area), *totals) for city_id in area]
    assert collect_rows(urban_market_areas(spark, data_dir)) == sorted(expected)


def test_long_dependency_chain_converges_in_few_passes(table, monkeypatch):
    """Selection takes at most 10 passes on a 10,000 km chain of 450 points, 22 km apart."""
    chain = [(n, 0.0, n * 0.2, -n) for n in range(450)]
    passes = []
    original_in_tiles = spatial._in_tiles
    monkeypatch.setattr(
        spatial,
        "_in_tiles",
        lambda *args: passes.append(args[-1]) or original_in_tiles(*args),
    )
    selected_df = select_spaced_points(
        with_cartesian_position(table(SCHEMA, *chain)), "id", "weight", 25
    )
    assert values(selected_df, "id") == list(range(0, 450, 2))
    assert len(passes) <= 10
