"""Compare generic operators with brute-force results on data with ties, nulls and hot keys."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import expr

from spokehouse.operators import totals
from spokehouse.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    find_duplicate_keys,
)
from spokehouse.operators.joins import key_difference, bloom_prefilter
from spokehouse.operators.kmeans import refine_kmeans_clusters
from spokehouse.operators.neighbours import count_box_neighbours
from spokehouse.operators.numbering import assign_row_numbers, assign_sorted_row_numbers
from spokehouse.operators.timelines import compute_daily_balance, join_next_event
from spokehouse.scratch import ScratchDirectory
from tests.builders import BASE_TIMESTAMP, make_df
from tests.compare import collect_sorted_rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize(
    "positions",
    [
        [5, -3, 2**40],
        list(range(-70_000, 70_000, 7)),
        [LOWEST, HIGHEST, *range(5000), *(-(3**power) for power in range(39))],
    ],
    ids=["few", "one level of blocks", "two levels of blocks"],
)
def test_row_numbers_are_gapless_and_ordered(spark, positions):
    rows = [(position % 3 == 0, position) for position in positions]
    shuffled_df = make_df(spark, "section boolean, position bigint", rows).repartition(
        5
    )
    numbered_df = assign_row_numbers(
        shuffled_df,
        "key",
        ScratchDirectory(spark),
        sections=["section"],
        position="position",
        after=2**40,
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, key) for key, row in enumerate(sorted(rows), 2**40 + 1)
    ]


def test_row_numbers_follow_string_sort_order(spark):
    words = [(str(i * 7919 % 10_007),) for i in range(6000)]
    df = make_df(spark, "word string", words)
    numbered_df = assign_sorted_row_numbers(
        df, "key", ScratchDirectory(spark), order=["word"]
    )
    assert collect_sorted_rows(numbered_df) == [
        (*word, key) for key, word in enumerate(sorted(words), 1)
    ]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "string(nullif(id % 10000, 0)) AS key")
    matching_df = df.filter("id % 10 = 0")
    filtered_rows = collect_sorted_rows(bloom_prefilter(df, matching_df.select("key")))
    assert [row for row in filtered_rows if row[0] % 10 == 0] == collect_sorted_rows(
        matching_df
    )
    assert len(filtered_rows) < 2_020


@pytest.fixture
def measurements(spark):
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            position,
            rng.choice([None, -4, 1, 9, 20]),
        )
        for position in rng.sample(range(-3000, 3000), 1500)
    ]
    return make_df(spark, "key string, position bigint, value bigint", rows)


AGGREGATES = {
    "sum": totals.sum_of("value"),
    "min": totals.min_of("value"),
    "max": totals.max_of("value"),
}


def add_window_aggregates(df, window):
    return df.withColumns(
        {name: expr(f"{name}(value)").over(window) for name in AGGREGATES}
    )


@pytest.mark.parametrize("block_bits", [(), (0,), (5,), (2, 3, 4)], ids=str)
def test_preceding_aggregates_match_window_functions(measurements, block_bits):
    window = Window.partitionBy("key").orderBy("position")
    expected_df = add_window_aggregates(
        measurements, window.rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = totals.with_preceding_aggregates(
        measurements, AGGREGATES, by=["key"], position="position", block_bits=block_bits
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_group_aggregates_match_window_functions(measurements):
    actual_df = totals.with_group_aggregates(
        measurements, AGGREGATES, by=["key"], row_key="position"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        add_window_aggregates(measurements, Window.partitionBy("key"))
    )


def test_key_difference_matches_set_difference(spark):
    left_keys = [LOWEST, HIGHEST, None, 63, 63, *range(-200, 200, 3)]
    right_keys = [None, HIGHEST - 1, *range(-200, 200, 2)]
    actual_df = key_difference(
        *(make_df(spark, "key bigint", zip(keys)) for keys in (left_keys, right_keys))
    )
    assert collect_sorted_rows(actual_df) == sorted(
        zip(set(left_keys) - set(right_keys))
    )


@pytest.mark.parametrize("reach", [7, 8])
@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"crowded_above": 25},
        {"crowded_above": 0},
        {"crowded_above": 0, "huge_above": 0},
    ],
    ids=["sparse", "mixed", "crowded", "huge"],
)
def test_box_neighbours_match_pairwise_search(spark, reach, limits):
    rng = Random(reach)
    points = [
        (rng.choice("ab"), point_id, round(rng.gauss(0, 25)), round(rng.gauss(0, 15)))
        for point_id in rng.sample(range(10_000), 500)
    ]
    points += [("a", -point_id, 3, -4) for point_id in range(1, 40)]
    expected = []
    for plane, point_id, x, y in points:
        neighbour_ids = [
            other_id
            for other_plane, other_id, other_x, other_y in points
            if other_plane == plane
            and other_id != point_id
            and max(abs(x - other_x), abs(y - other_y)) <= reach
        ]
        if neighbour_ids:
            expected.append((point_id, len(neighbour_ids), min(neighbour_ids)))

    points_df = make_df(spark, "plane string, id int, x bigint, y bigint", points)
    actual_df = count_box_neighbours(points_df, ["plane"], reach, **limits)
    assert collect_sorted_rows(actual_df) == sorted(expected)


def generate_timestamps(seed, count):
    rng = Random(seed)
    return [
        BASE_TIMESTAMP + timedelta(minutes=20 * rng.randrange(250))
        for _ in range(count)
    ]


def test_join_next_event_matches_linear_search(spark):
    schema = "key int, ts timestamp_ntz, id int"
    events = [(i % 2, ts, i) for i, ts in enumerate(generate_timestamps(1, 150))]
    probes = [(i % 3, ts, i) for i, ts in enumerate(generate_timestamps(2, 300))]

    def find_next_event(key, ts):
        later_events = (
            (event_ts, event_id)
            for event_key, event_ts, event_id in events
            if event_key == key and event_ts > ts
        )
        return min(later_events, default=(None, None))

    actual_df = join_next_event(
        make_df(spark, schema, probes), make_df(spark, schema, events), ["key"], "id"
    )
    assert collect_sorted_rows(actual_df) == [
        (*probe, *find_next_event(*probe[:2])) for probe in sorted(probes)
    ]


def test_daily_balance_matches_event_replay(spark):
    events = [
        (ts, i % 2, 1 - i % 2) for i, ts in enumerate(generate_timestamps(3, 400))
    ]
    expected = []
    for day in sorted({ts.date() for ts, *_ in events}):
        day_events = sorted(event for event in events if event[0].date() == day)
        balance = {
            as_of: sum(
                inflow - outflow for ts, inflow, outflow in day_events if ts <= as_of
            )
            for as_of, *_ in day_events
        }
        peak_ts = max((ts for ts, inflow, _ in day_events if inflow), key=balance.get)
        total_inflow = sum(inflow for _, inflow, _ in day_events)
        expected.append(
            (
                day,
                total_inflow,
                len(day_events) - total_inflow,
                min(balance.values()),
                balance[peak_ts],
                peak_ts,
            )
        )

    events_df = make_df(spark, "ts timestamp_ntz, rises int, falls int", events)
    assert collect_sorted_rows(compute_daily_balance(events_df)) == expected


def test_enforce_constraints_reports_each_violated_constraint(spark):
    df = make_df(spark, "a int, b int", [(1, 1), (1, 2), (None, 3), (None, 4)])
    enforce_constraints({"b": find_duplicate_keys(df, ["b"])})
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints({name: find_duplicate_keys(df, [name]) for name in "ab"})
    assert exc_info.value.counts == {"a": 2}


def test_kmeans_iterates_until_convergence(spark):
    positions = np.arange(400.0)
    labels = np.minimum(np.arange(400), 3)
    iterations = 0
    initial_rows = list(zip(positions.tolist(), labels.tolist()))
    while True:
        centroids = np.bincount(labels, positions) / np.bincount(labels)
        previous_labels = labels
        labels = abs(positions[:, None] - centroids).argmin(axis=1)
        iterations = iterations + 1
        if np.array_equal(labels, previous_labels):
            break

    points_df = make_df(spark, "x double, label int", initial_rows).selectExpr(
        "*", "array(x) AS vector"
    )
    refined_df = refine_kmeans_clusters(points_df.coalesce(1), "vector", "label").drop(
        "vector"
    )
    assert iterations > 25 and collect_sorted_rows(refined_df) == list(
        zip(positions, labels)
    )
