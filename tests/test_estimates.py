"""Tests for the error bounds of approximate aggregates and the shape of samples and previews."""

import math
from collections import defaultdict

import numpy as np
import pytest

from spokehouse.quality import queries as quality
from spokehouse.quality.staging import sample_for_spot_check
from spokehouse.reports import estimates, queries
from spokehouse.schema import STAGING, WAREHOUSE_TABLES
from tests.builders import FEBRUARY, MARCH, make_staging_df, trip
from tests.compare import collect_sorted_rows, select


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT batch_date, count(*) // 2, count(DISTINCT ride_id), count(DISTINCT ts),
                  count(DISTINCT start_station_id || chr(10) || end_station_id)
           FROM (SELECT *, unnest([started_at, ended_at]) AS ts FROM stg_trips)
           GROUP BY ROLLUP (batch_date) ORDER BY batch_date NULLS FIRST""",
    )
    estimated = collect_sorted_rows(queries.approx_distinct_counts(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_sketches_do_not_double_count_replayed_batches_or_shared_values(
    spark, warehouse
):
    first = trip(1)
    second = trip(1, src_row=2, batch_date=MARCH)
    estimates.store_batch_sketches(warehouse, make_staging_df(spark, first))
    estimates.store_batch_sketches(warehouse, make_staging_df(spark, first, second))
    assert collect_sorted_rows(estimates.estimate_distinct_counts(warehouse)) == [
        (None, 2, 1, 2, 1),
        (FEBRUARY, 1, 1, 2, 1),
        (MARCH, 1, 1, 2, 1),
    ]


def test_sketches_include_rows_appended_to_batch(spark, warehouse):
    for count in (1, 3, 3):
        estimates.store_batch_sketches(
            warehouse, make_staging_df(spark, *map(trip, range(count)))
        )
    assert collect_sorted_rows(estimates.estimate_distinct_counts(warehouse))[-1] == (
        FEBRUARY,
        3,
        3,
        6,
        1,
    )


def test_duration_quantiles_are_within_rank_error_bound(spark, data_dir):
    durations = dict(
        select(
            data_dir,
            """SELECT start_station_id, list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6)
               FROM stg_trips WHERE ended_at > started_at AND start_station_id IS NOT NULL
               GROUP BY 1""",
        )
    )
    estimated = collect_sorted_rows(queries.approx_duration_quantiles(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (code, len(values)) for code, values in durations.items()
    }
    for code, _, *quantiles in estimated:
        values = np.array(durations[code])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (values <= estimate).mean() >= probability - 0.005
            assert (values < estimate).mean() <= probability + 0.005


def test_sample_has_one_percent_of_every_stratum(spark, data_dir):
    strata = select(
        data_dir,
        """SELECT batch_date, lower(member_casual), list((src_row, ride_id))
           FROM stg_trips GROUP BY ALL""",
    )
    samples_by_stratum = defaultdict(list)
    for row in quality.stratified_trip_sample(spark, data_dir).collect():
        samples_by_stratum[row.batch_date, row.rider_type].append(row)

    assert len(samples_by_stratum) == len(strata)
    for batch_date, rider_type, population in strata:
        sample, expected_size = samples_by_stratum[batch_date, rider_type], math.ceil(
            len(population) / 100
        )
        assert sorted(row.slot for row in sample) == list(range(1, expected_size + 1))
        assert (
            len({(row.src_row, row.ride_id) for row in sample} & set(population))
            == expected_size
        )
        assert {row.weight for row in sample} == {len(population) / expected_size}


def test_sample_is_uniform_and_deterministic(spark):
    trips = STAGING.conform(spark.range(50_000).toDF("src_row"))
    sample = collect_sorted_rows(sample_for_spot_check(trips).select("slot", "src_row"))
    assert 0.4 < np.mean([src_row < 25_000 for _, src_row in sample]) < 0.6
    assert sample == collect_sorted_rows(
        sample_for_spot_check(trips.repartition(3)).select("slot", "src_row")
    )
    assert sample != collect_sorted_rows(
        sample_for_spot_check(trips, seed=1).select("slot", "src_row")
    )


def test_previews_show_up_to_ten_distinct_rows_and_row_count(spark, data_dir):
    previews = quality.warehouse_counts_and_previews(spark, data_dir).collect()
    for table in WAREHOUSE_TABLES:
        keys = {
            key
            for (key,) in select(data_dir, f"SELECT {table.row_key} FROM {table.name}")
        }
        preview_rows = [row for row in previews if row.table_name == table.name]
        assert sorted(row.slot for row in preview_rows) == list(
            range(1, min(len(keys), 10) + 1)
        )
        assert len({row.row_key for row in preview_rows} & keys) == len(preview_rows)
        assert all(row.row_count == len(keys) for row in preview_rows)
        assert all(
            column in row.row_text for row in preview_rows for column in table.columns
        )
