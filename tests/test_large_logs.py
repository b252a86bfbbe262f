"""Performance tests that check jobs avoid unnecessary per-row work and Spark tasks."""

import pytest
from chalkline.plans.forecast.examples import export_training_set
from chalkline.plans.history import readings
from chalkline.sources.registry_files import read_registry_files
from chalkline.sources.store import StoredTable
from chalkline.streaming.forecasts import stream_forecasts
from tests.support import configured, write_tables

N_GYMS, N_DAYS = 30, 20


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory) -> str:
    """Write a log with daily readings at 9:00 and 10:00 for each gym."""
    times = [
        f"2024/10/{day + 1:02} {hour}:00" for day in range(N_DAYS) for hour in (9, 10)
    ]
    reading_keys = [(time, f"gym {gym}") for time in times for gym in range(N_GYMS)]
    log = [(row_id, *key, "40", 9, "Sunny") for row_id, key in enumerate(reading_keys)]
    return write_tables(tmp_path_factory.mktemp("log"), occupancy_log=log)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the optimized query plan of each table written during a test."""
    plans = []
    original_write = StoredTable._write_table

    def record_plan_and_write(table, df, *args):
        plans.append(get_optimized_plan(df))
        original_write(table, df, *args)

    monkeypatch.setattr(StoredTable, "_write_table", record_plan_and_write)
    return plans


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_read_latest_readings_sorts_only_last_day_per_gym(spark, log_dir, monkeypatch):
    row_counts = []
    original_fn = readings.newest_per_gym
    monkeypatch.setattr(
        readings,
        "newest_per_gym",
        lambda df: row_counts.append(df.count()) or original_fn(df),
    )
    latest_rows = readings.read_latest_readings(
        spark, log_dir, "2024-10-11 09:30"
    ).collect()
    assert sorted(row.row_id for row in latest_rows) == list(
        range(20 * N_GYMS, 21 * N_GYMS)
    )
    assert row_counts == [N_GYMS]


def test_exports_feature_vectors_without_json_serialization(
    spark, log_dir, written_plans
):
    first_row = export_training_set(spark, log_dir).filter("row_id = 0").first()
    assert (first_row.feature_nos, first_row.feature_values) == (
        [0, 1, 2, N_GYMS + 7, N_GYMS + 9],
        [9, 9, 1, 1, 1],
    )
    assert "json" not in written_plans[-1].lower()


def test_small_files_are_coalesced_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for index in range(5 * parallelism):
        (tmp_path / f"{index}.json").write_text("{}")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        documents_df = read_registry_files(spark, str(tmp_path))
        assert (documents_df.count(), documents_df.rdd.getNumPartitions()) == (
            5 * parallelism,
            2 * parallelism,
        )
