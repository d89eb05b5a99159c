"""Test the CLI end to end, from file ingestion to query results."""

import pytest

from spokehouse import Warehouse
from spokehouse.cli import main
from spokehouse.registry import QUERIES
from spokehouse.schema import FACT, STAGING
from spokehouse.sources.database import embedded_database
from spokehouse.sources.files import read_csv
from tests.builders import MARCH, make_csv_lines, settings, make_staging_df, trip


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def file(tmp_path):
    trips = [trip(1, start_lat=44311232), trip(2, start_station_name="Birch Ave")]
    (tmp_path / "rides.csv").write_text("\n".join(make_csv_lines(*trips)))
    return tmp_path / "rides.csv"


def test_load_query_check_and_reset(spark, run, tmp_path, file):
    warehouse_path = tmp_path / "warehouse"
    assert "code_keyed" in run(
        "run", warehouse_path, file, "--batch-date", "2025-02-01"
    )
    assert "Alder St" in run("report", warehouse_path)
    assert run("trace", warehouse_path, "R2").count("R2") == 2
    assert "stored_time" in run("preview", warehouse_path)
    assert "wide_trips" in run("export-wide", warehouse_path)
    run("tidy", warehouse_path)
    assert "hold" in run("check", warehouse_path)

    warehouse = Warehouse(spark, warehouse_path)
    warehouse.append(FACT, warehouse.read(FACT))
    violations = run("check", warehouse_path, status=1)
    assert (
        "unique (ride_id) (2)" in violations and "unique (trip_key) (2)" in violations
    )
    run("reset", warehouse_path)
    assert "|0 " in run("sql", warehouse_path, "SELECT count(*) FROM stored_fact")


def test_staged_and_direct_loads(run, tmp_path, file):
    staged_path = tmp_path / "staged"
    direct_path = tmp_path / "direct"
    run("create", staged_path, "--design", "dotless_codes")
    run("extract", staged_path, file, "--design", "dotless_codes")
    run("transform", staged_path)
    run("load", staged_path)
    run("load-direct", direct_path, file)
    for warehouse_path in (staged_path, direct_path):
        assert "|classic_bike|2 " in run("report", warehouse_path)


def test_flat_import_and_rescale(run, tmp_path, file):
    warehouse_path = tmp_path / "flat"
    run("import-flat", warehouse_path, file, "--keep-scale")
    run("rescale", warehouse_path)
    assert "44.311232" in run("sql", warehouse_path, "SELECT start_lat FROM flat_trips")


def test_database_load_and_export(spark, run, tmp_path):
    with embedded_database(spark) as database:
        database.append(STAGING, make_staging_df(spark, trip(1), trip(2)))
        with settings(spark, {"spark.spokehouse.jdbc.url": database.url}):
            run("load-database", tmp_path)
            run("export-database", tmp_path)
        assert database.count(FACT) == 2


def test_loads_custom_format_csv_via_database_table(spark, run, tmp_path):
    trips = [trip(1, started_at="1/6/2025 9:00", ended_at="?"), trip(2)]
    (tmp_path / "rides.csv").write_text("\n".join(make_csv_lines(*trips)))
    format_args = ("--time-format", "M/d/yyyy H:mm", "--missing", "?")
    with embedded_database(spark) as database:
        with settings(spark, {"spark.spokehouse.jdbc.url": database.url}):
            rejected_output = run(
                "stage-database",
                tmp_path / "rides.csv",
                "--table",
                "rides",
                *format_args
            )
            run("load-database", tmp_path / "star", "--table", "rides")
    assert "R2" in rejected_output and "R1" not in rejected_output
    assert "2025-01-06 09:00:00" in run("trace", tmp_path / "star", "R1")


def test_withdraw_publish_and_append(spark, run, tmp_path):
    warehouse_path = tmp_path / "warehouse"
    trips_path = tmp_path / "trips"
    make_staging_df(spark, trip(1), trip(2, batch_date=MARCH)).write.parquet(
        str(trips_path)
    )
    run("load-batches", warehouse_path, trips_path, "--design", "ride_keyed")
    assert "1 facts removed, 0 restored" in run("withdraw", warehouse_path, MARCH)
    with embedded_database(spark) as database:
        with settings(spark, {"spark.spokehouse.jdbc.url": database.url}):
            run("publish-database", warehouse_path)
            assert database.count(FACT) == 1
            run("append-database", trips_path)
        assert database.count(FACT) == 2


def test_lists_and_runs_queries(spark, run, tmp_path, city_dir):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
    run(
        "query",
        "rider_type_by_hour",
        city_dir,
        "--output",
        tmp_path / "out",
        "--format",
        "csv",
    )
    assert read_csv(spark, tmp_path / "out").count() == 10
