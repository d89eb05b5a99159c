"""Compare graph and transport results with reference algorithms in plain Python."""

import heapq
import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from spokehouse.network import flows, queries
from spokehouse.operators.communities import find_communities
from spokehouse.operators.components import connected_components
from spokehouse.operators.paths import find_shortest_paths
from spokehouse.operators.transport import match_supply_to_demand
from spokehouse.operators.walks import compute_pagerank
from spokehouse.schema import STAGING
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.folder import read_table
from tests.builders import make_df
from tests.compare import collect_sorted_rows, select

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"


def solve_stationary_distribution(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - transition.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, ranks))


def dijkstra(edges, source):
    outgoing = defaultdict(list)
    for src, dst, weight in edges:
        outgoing[src].append((dst, weight))
    settled, queue = {}, [(0, 0, source)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (node, cost, hops)
            for dst, weight in outgoing[node]:
                heapq.heappush(queue, (cost + weight, hops + 1, dst))
    return sorted(settled.values())


def find_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def modularity(edges, community_by_node):
    total_weight = sum(weight for *_, weight in edges)
    degrees = Counter()
    for src, _, weight in edges:
        degrees[community_by_node[src]] += weight
    internal_weight = sum(
        weight
        for src, dst, weight in edges
        if community_by_node[src] == community_by_node[dst]
    )
    return internal_weight / total_weight - sum(
        (degree / total_weight) ** 2 for degree in degrees.values()
    )


def test_flow_importance_matches_stationary_distribution(spark, data_dir):
    edges = select(
        data_dir,
        """SELECT s.station_code, e.station_code, count(*) FROM stored_fact
           JOIN stored_station s ON s.station_key = start_station_key
           JOIN stored_station e ON e.station_key = end_station_key GROUP BY ALL""",
    )
    scores = dict(collect_sorted_rows(queries.station_flow_importance(spark, data_dir)))
    assert scores == pytest.approx(solve_stationary_distribution(edges), rel=1e-7)


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 0, 1)],
        [(0, 1, 5), (1, 0, 1), (2, 0, 1)],
        [(node, node + 1, 1) for node in range(25)],
    ],
    ids=["loop", "periodic", "chain to a dead end"],
)
def test_pagerank_converges_on_degenerate_graphs(spark, edges):
    ranks = dict(
        collect_sorted_rows(
            compute_pagerank(
                make_df(spark, EDGE_SCHEMA, edges), ScratchDirectory(spark)
            )
        )
    )
    assert ranks == pytest.approx(solve_stationary_distribution(edges), rel=1e-7)


def test_hub_travel_times_match_dijkstra(spark, data_dir):
    valid_trips_sql = """(SELECT start_station_id AS a, end_station_id AS b,
                      floor(epoch(ended_at - started_at))::BIGINT AS seconds
               FROM stg_trips WHERE a <> b AND seconds BETWEEN 60 AND 86400)"""
    edges = select(
        data_dir,
        f"""SELECT a, b, list(seconds ORDER BY seconds)[(count(*) + 1) // 2]
            FROM {valid_trips_sql} GROUP BY a, b HAVING count(*) > 1""",
    )
    [(hub,)] = select(
        data_dir,
        f"SELECT a FROM {valid_trips_sql} GROUP BY a ORDER BY count(*) DESC, a LIMIT 1",
    )
    assert collect_sorted_rows(queries.hub_travel_times(spark, data_dir)) == dijkstra(
        edges, hub
    )


def test_shortest_paths_handle_long_paths_and_break_ties_by_hop_count(spark):
    edges = [
        *((node, node + 1, 1) for node in range(20)),
        (0, 20, 21),
        (3, 6, 3),
        (30, 0, 1),
    ]
    paths_df = find_shortest_paths(
        make_df(spark, EDGE_SCHEMA, edges),
        make_df(spark, "node bigint", [(0,)]),
        ScratchDirectory(spark),
    )
    assert collect_sorted_rows(paths_df) == dijkstra(edges, 0)


def test_connected_components_handle_long_chain_and_isolated_nodes(spark):
    chain = Random(0).sample(range(500), 500)
    edges = [
        *zip(chain[:400], chain[1:400]),
        (chain[450], chain[451]),
        (chain[460], chain[460]),
    ]
    nodes_df = make_df(spark, "node bigint", [(node,) for node in chain])
    node_labels = collect_sorted_rows(
        connected_components(
            nodes_df,
            make_df(spark, "src bigint, dst bigint", edges),
            ScratchDirectory(spark),
        )
    )
    assert find_connected_components(node_labels) == find_connected_components(
        [*edges, *zip(chain, chain)]
    )
    assert len({label for _, label in node_labels}) == 100


def test_zone_modularity_meets_heaviest_neighbour_and_louvain_baselines(
    spark, data_dir
):
    edges = select(
        data_dir,
        """SELECT a, b, count(*) AS weight
           FROM (SELECT unnest([start_station_id, end_station_id]) AS a,
                        unnest([end_station_id, start_station_id]) AS b FROM stg_trips)
           WHERE a <> b GROUP BY ALL ORDER BY weight, b DESC""",
    )
    baseline = find_connected_components({src: dst for src, dst, _ in edges}.items())
    zones = collect_sorted_rows(queries.station_service_zones(spark, data_dir))
    zone_by_station = {code: zone for code, zone, _ in zones}
    sizes = Counter(zone_by_station.values())

    assert zone_by_station.keys() == baseline.keys()
    assert all(
        zone <= code and zone_by_station[zone] == zone and size == sizes[zone]
        for code, zone, size in zones
    )
    assert modularity(edges, zone_by_station) >= modularity(edges, baseline)
    assert (
        modularity(edges, zone_by_station)
        >= modularity(edges, louvain(sorted(edges))) - 0.01
    )


def test_zones_do_not_depend_on_partitioning(spark, awkward_dir):
    trips_df = read_table(spark, awkward_dir, STAGING)
    assert collect_sorted_rows(
        flows.detect_service_zones(trips_df)
    ) == collect_sorted_rows(flows.detect_service_zones(trips_df.repartition(5)))


def louvain(edges):
    """Detect communities by moving one node at a time, then recursing on the aggregated graph."""
    adjacency, degree = defaultdict(list), Counter()
    for src, dst, weight in edges:
        degree[src] += weight
        adjacency[src].append((dst, weight if dst != src else 0))
    labels = {node: node for node in degree}
    community_degree = +degree
    total_weight = degree.total()
    moved = True
    while moved:
        moved = False
        for node in sorted(degree):
            old_label, weight_by_label = labels[node], Counter({labels[node]: 0})
            for dst, weight in adjacency[node]:
                weight_by_label[labels[dst]] += weight
            community_degree[old_label] -= degree[node]
            labels[node] = max(
                weight_by_label,
                key=lambda label: weight_by_label[label] * total_weight
                - degree[node] * community_degree[label],
            )
            community_degree[labels[node]] += degree[node]
            moved |= labels[node] != old_label
    if len(set(labels.values())) == len(labels):
        return labels
    parent_labels = louvain(
        [(labels[src], labels[dst], weight) for src, dst, weight in edges]
    )
    return {node: parent_labels[community] for node, community in labels.items()}


def test_two_cliques_with_a_bridge_are_two_communities(spark):
    cliques = [
        (a, b, 3)
        for first in (0, 6)
        for a, b in combinations(range(first, first + 6), 2)
    ]
    labels = dict(
        collect_sorted_rows(
            find_communities(
                make_df(spark, EDGE_SCHEMA, [*cliques, (5, 6, 1)]),
                ScratchDirectory(spark),
            )
        )
    )
    assert [labels[node] == labels[0] for node in range(12)] == [True] * 6 + [False] * 6
    assert len(set(labels.values())) == 2


def test_rebalancing_plan_minimizes_daily_imbalance(spark, data_dir):
    net_flows = select(
        data_dir,
        """SELECT ts::DATE, station_code, sum(step)::BIGINT,
                  isfinite(latitude + longitude) AND (latitude <> 0 OR longitude <> 0)
                  AND NOT (abs(latitude) > 90 AND abs(latitude) < 100)
           FROM (SELECT unnest([start_station_key, end_station_key]) AS station_key,
                        unnest([start_time_key, end_time_key]) AS time_key, unnest([-1, 1]) AS step
                 FROM stored_fact)
           JOIN stored_time USING (time_key) JOIN stored_station USING (station_key)
           WHERE ts IS NOT NULL
           GROUP BY ALL""",
    )
    residuals = {(day, code): net for day, code, net, _ in net_flows}
    moves = collect_sorted_rows(queries.rebalancing_move_plan(spark, data_dir))
    reported_residuals = {}
    for day, origin, destination, bikes, _ in moves:
        if origin is None:
            reported_residuals[day, destination] = -bikes
        elif destination is None:
            reported_residuals[day, origin] = bikes
        else:
            residuals[day, origin] -= bikes
            residuals[day, destination] += bikes
            assert (
                bikes > 0 and residuals[day, origin] >= 0 >= residuals[day, destination]
            )
    assert reported_residuals == {key: net for key, net in residuals.items() if net}

    routable_residuals = [
        (day, residuals[day, code])
        for day, code, _, has_coordinates in net_flows
        if has_coordinates
    ]
    surplus_days = {day for day, net in routable_residuals if net > 0}
    assert not surplus_days & {day for day, net in routable_residuals if net < 0}


@pytest.mark.parametrize("givers", [150, 100])
def test_matching_distance_is_close_to_greedy_baseline(spark, givers):
    rng = Random(0)
    sites = [
        (44.25 + rng.random() / 10, -41.65 + rng.random() / 10) for _ in range(300)
    ]

    def compute_distance(src, dst):
        (src_lat, src_lng), (dst_lat, dst_lng) = sites[src], sites[dst]
        return math.hypot(
            dst_lat - src_lat, (dst_lng - src_lng) * math.cos(math.radians(src_lat))
        )

    greedy_distance, matched_sites = 0, set()
    pairs = (
        (compute_distance(a, b), a, b)
        for a in range(givers)
        for b in range(givers, 300)
    )
    for distance, *pair in sorted(pairs):
        if matched_sites.isdisjoint(pair):
            greedy_distance += distance
            matched_sites.update(pair)

    rows = [
        (1, site_id, *site, 1 if site_id < givers else -1)
        for site_id, site in enumerate(sites)
    ]
    balances_df = make_df(
        spark,
        "night int, place int, latitude double, longitude double, balance bigint",
        rows,
    )
    moves = match_supply_to_demand(balances_df, ["night"]).collect()
    assert sum(move.quantity for move in moves) == givers
    assert (
        sum(
            compute_distance(move.origin.place, move.destination.place)
            for move in moves
        )
        <= 1.3 * greedy_distance
    )
