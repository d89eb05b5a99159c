"""Check that every query with a SQL specification returns exactly the same result as that SQL."""

import re

import pytest

from spokehouse.concurrency import map_concurrently
from spokehouse.registry import QUERIES
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.catalog import LoadPartitionedTable
from spokehouse.specification import get_specification_sql
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES_WITH_SPEC = [
    name for name, query in QUERIES.items() if get_specification_sql(query)
]
QUERIES_WITHOUT_SPEC = [name for name in QUERIES if name not in QUERIES_WITH_SPEC]

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def run(spark, monkeypatch):
    """Return a query runner that fails on Cartesian products, nested loop joins or Python UDFs."""

    def check_plan(df):
        assert not UNSCALABLE_OPERATOR_PATTERN.findall(get_physical_plan(df))
        return df

    def with_plan_check(write):
        return lambda self, df, *args: write(self, check_plan(df), *args)

    monkeypatch.setattr(
        ScratchDirectory, "materialize", with_plan_check(ScratchDirectory.materialize)
    )
    monkeypatch.setattr(
        LoadPartitionedTable, "_insert", with_plan_check(LoadPartitionedTable._insert)
    )
    return lambda name, data_dir: check_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
def test_query_matches_sql_spec(spark, run, city_dir, awkward_dir, empty_dir, name):
    def assert_matches_spec(data_dir):
        try:
            assert_matches_sql(
                run(name, data_dir), get_specification_sql(QUERIES[name]), data_dir
            )
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    map_concurrently(spark, assert_matches_spec, [city_dir, awkward_dir, empty_dir])


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
def test_query_without_spec_handles_empty_tables(run, empty_dir, name):
    expected_count = 1 if name == "approx_distinct_counts" else 0
    assert len(run(name, empty_dir).collect()) == expected_count
