import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import to_multiset, run_sql_definition, records, run_sql, to_tuples
from tests.rows import cleaned_trip, make_df
from tripsieve.dataset import Dataset
from tripsieve.graph import queries
from tripsieve.graph.districts import districts
from tripsieve.graph.modularity import refine_communities
from tripsieve.graph.paths import fastest_paths
from tripsieve.graph.rank import compute_pagerank
from tripsieve.schema import CLEANED_TYPES, ROUTE_KEYS

LEG_TYPES = {"from_id": "bigint", "to_id": "bigint", "leg_sec": "bigint"}
EDGE_TYPES = {"node": "bigint", "other": "bigint", "trips": "bigint"}
MEMBER_TYPES = {"node": "bigint", "ends": "bigint", "group": "bigint"}


def flow_matrix(trips: list[dict]) -> tuple[list[int], np.ndarray]:
    ids = sorted({trip[key] for trip in trips for key in ROUTE_KEYS})
    flows = np.zeros((len(ids), len(ids)))
    for trip in trips:
        flows[ids.index(trip["pulocationid"]), ids.index(trip["dolocationid"])] += 1
    return ids, flows


def assert_ranks_match_linear_solve(
    ranked, trips: list[dict], damping: float, tolerance: float
) -> None:
    ids, flows = flow_matrix(trips)
    transitions = np.array(
        [row / row.sum() if row.any() else row + 1 / len(ids) for row in flows]
    ).reshape(flows.shape)
    scores = np.linalg.solve(
        np.eye(len(ids)) - damping * transitions.T, np.full(len(ids), 1 - damping)
    ) / len(ids)
    actual = sorted(to_tuples(ranked))
    assert [row[:3] for row in actual] == list(
        zip(ids, flows.sum(axis=1), flows.sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(list(scores), abs=tolerance)


def test_pagerank_matches_stationary_distribution(result_of, any_dir):
    trips = records(run_sql_definition(any_dir, "cleaned_trips"))
    assert_ranks_match_linear_solve(
        result_of(queries.zone_flow_rank), trips, 0.85, 1e-11
    )


def test_pagerank_handles_dangling_nodes_and_self_loops(spark):
    trips = [
        cleaned_trip(pulocationid=a, dolocationid=b)
        for a, b in [(1, 2), (1, 2), (1, 1), (2, 3), (4, 1), (2, 1)]
    ]
    ranked = compute_pagerank(make_df(spark, trips, CLEANED_TYPES))
    assert_ranks_match_linear_solve(ranked, trips, 0.85, 1e-11)


def floyd_warshall(legs: list[tuple]) -> list[tuple]:
    ids = sorted({node for leg in legs for node in leg[:2]})
    seconds, hops = np.full((2, len(ids), len(ids)), np.inf)
    for src, dst, leg_sec in legs:
        (
            seconds[ids.index(src), ids.index(dst)],
            hops[ids.index(src), ids.index(dst)],
        ) = (leg_sec, 1)
    for via in range(len(ids)):
        new_seconds = seconds[:, [via]] + seconds[via]
        new_hops = hops[:, [via]] + hops[via]
        improved = (new_seconds < seconds) | (
            (new_seconds == seconds) & (new_hops < hops)
        )
        seconds[improved], hops[improved] = new_seconds[improved], new_hops[improved]
    return [
        (ids[a], ids[b], seconds[a, b], hops[a, b])
        for a, b in np.argwhere(seconds < np.inf)
        if a != b
    ]


def test_fastest_paths_match_floyd_warshall_on_median_durations(result_of, any_dir):
    legs = run_sql(
        any_dir,
        """SELECT pulocationid, dolocationid, list_sort(list(duration_sec))[(count(*) + 1) // 2] FROM ${cleaned_trips}
           WHERE pulocationid <> dolocationid GROUP BY ALL HAVING count(*) >= 3""",
    )
    assert sorted(to_tuples(result_of(queries.fastest_zone_paths))) == floyd_warshall(
        to_tuples(legs)
    )


def test_fastest_paths_break_ties_by_fewest_legs(spark):
    rng = random.Random(2)
    routes = rng.sample(
        [(a, b) for a in range(14) for b in range(14) if a != b], 40
    ) + [(20, 21)]
    legs = [(*route, rng.randrange(1, 4)) for route in routes]
    assert sorted(
        to_tuples(fastest_paths(make_df(spark, legs, LEG_TYPES)))
    ) == floyd_warshall(legs)


def modularity(adjacency: np.ndarray, labels: np.ndarray) -> float:
    modularity_matrix = (
        adjacency
        - np.outer(adjacency.sum(axis=0), adjacency.sum(axis=0)) / adjacency.sum()
    )
    return modularity_matrix[labels[:, None] == labels].sum() / adjacency.sum()


def assert_districts_locally_optimal(result, trips: list[dict]) -> None:
    trips = [trip for trip in trips if trip["pulocationid"] != trip["dolocationid"]]
    ids, flows = flow_matrix(trips)
    adjacency = flows + flows.T
    actual = sorted(to_tuples(result))
    assert [row[:2] for row in actual] == list(zip(ids, adjacency.sum(axis=0)))
    if not ids:
        return

    labels = np.array([row[2] for row in actual])
    assert all(ids[list(labels).index(label)] == label for label in labels)
    score = modularity(adjacency, labels)
    assert [row[3] for row in actual] == pytest.approx([score] * len(ids), abs=1e-12)

    endpoints = sorted(
        (t[zone], t[name])
        for t in trips
        for zone, name in zip(ROUTE_KEYS, ("pickup_borough", "dropoff_borough"))
    )
    boroughs = dict(reversed(endpoints))
    assert score + 1e-12 >= max(
        0, modularity(adjacency, np.array([boroughs[zone] for zone in ids]))
    )
    moves = (
        np.where(np.array(ids) == zone, target, labels)
        for zone in ids
        for target in {*labels, -1}
    )
    merges = (np.where(labels == a, b, labels) for a, b in combinations(set(labels), 2))
    assert (
        max(modularity(adjacency, candidate) for candidate in (*moves, *merges))
        <= score + 0.001
    )


def test_districts_are_locally_optimal(result_of, any_dir):
    trips = records(run_sql_definition(any_dir, "cleaned_trips"))
    assert_districts_locally_optimal(result_of(queries.zone_communities), trips)


def test_districts_do_not_depend_on_partitioning(spark, small_dir):
    trips = Dataset(spark, small_dir).cleaned_trips
    assert to_multiset(districts(trips.repartition(7))) == to_multiset(districts(trips))


def test_districts_group_zones_by_trip_flow_not_borough(spark):
    routes = [*combinations([1, 2, 3, 4], 2), *combinations([5, 6, 7], 2)] * 5 + [
        (4, 5),
        (8, 8),
    ]
    boroughs = dict(zip(range(1, 9), "aabbbccc"))
    trips = [
        cleaned_trip(
            pulocationid=a,
            dolocationid=b,
            pickup_borough=boroughs[a],
            dropoff_borough=boroughs[b],
        )
        for a, b in routes
    ]
    result = districts(make_df(spark, trips, CLEANED_TYPES)).toArrow()
    assert_districts_locally_optimal(result, trips)
    assert [row[2] for row in sorted(to_tuples(result))] == [1, 1, 1, 1, 5, 5, 5]


def test_disconnected_components_in_one_borough_form_separate_districts(spark):
    routes = [
        (8, 1),
        (7, 5),
        (1, 2),
        (5, 6),
        (4, 6),
        (3, 1),
        (7, 4),
        (4, 6),
        (1, 8),
        (7, 6),
        (1, 8),
        (3, 1),
    ]
    result = districts(
        make_df(
            spark,
            [cleaned_trip(pulocationid=a, dolocationid=b) for a, b in routes],
            CLEANED_TYPES,
        )
    )
    assert [row[2:] for row in sorted(to_tuples(result))] == [
        (district, 0.5) for district in (1, 1, 1, 4, 4, 4, 4, 1)
    ]


def test_refine_communities_recovers_from_poor_initialization(spark):
    routes = [
        (1, 2, 9),
        (3, 4, 9),
        (1, 3, 3),
        (2, 4, 3),
        (1, 4, 3),
        (5, 6, 60),
        (6, 7, 60),
    ]
    edges = make_df(
        spark, routes + [(b, a, weight) for a, b, weight in routes], EDGE_TYPES
    )
    degrees = {
        node: sum(weight for *route, weight in routes if node in route)
        for node in range(1, 8)
    }
    initial = make_df(
        spark, list(zip(degrees, degrees.values(), [1, 1, 3, 3, 5, 5, 1])), MEMBER_TYPES
    )
    labels = [
        row[1]
        for row in sorted(
            to_tuples(
                refine_communities(edges, initial, sum(degrees.values())).select(
                    "node", "group"
                )
            )
        )
    ]
    assert labels == [labels[0]] * 4 + [5] * 3 and labels[0] != 5
