"""Test that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import os
import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chalkline.catalog import JOBS
from chalkline.sources.store import GrowingTable
from chalkline.sqltext import load_sql
from chalkline.streaming import batches
from chalkline.streaming.batches import TriggerConfig
from chalkline.streaming.ingest import stream_ingest_scrapes
from chalkline.streaming.repair import stream_off_grid_split, stream_repair_days
from tests.odd_tables import DUO, EDGE_CASE_TABLES, PLAIN
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    connect_duckdb,
    collect_sorted_tuples,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def run_with_restart(spark, job, source, base_dir, out_dir):
    """Split the source rows randomly into three files, expect the job to fail on the second, then restart it."""
    rows = random.Random(9).sample(
        EDGE_CASE_TABLES[source], len(EDGE_CASE_TABLES[source])
    )
    data_dir = write_tables(base_dir, **EDGE_CASE_TABLES | {source: rows[0::3]})
    add_file(base_dir, source, rows[1::3])
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, data_dir, out_dir, pace=ONE_FILE_PER_BATCH)
    add_file(base_dir, source, rows[2::3])
    return job(spark, data_dir, out_dir, pace=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    "name, source, stopped_table, step, statement",
    [
        (
            "stream_ingest_scrapes",
            "page_captures",
            "live_readings",
            0,
            "stream_ingest_scrapes",
        ),
        ("stream_off_grid_split", "legacy_log", "off_grid", 0, "stream_off_grid_split"),
        ("stream_repair_days", "legacy_log", "repaired_days", 1, "repair_series"),
    ],
)
def test_stream_matches_batch_result_with_out_of_order_input_and_restart(
    spark,
    tmp_path,
    out_dir,
    stop_during_write,
    name,
    source,
    stopped_table,
    step,
    statement,
):
    stop_during_write(stopped_table, 2, step)
    result_df = run_with_restart(spark, JOBS[name], source, tmp_path, out_dir)
    assert_matches_sql(result_df, connect_duckdb(str(tmp_path)), load_sql(statement))


def test_only_latest_date_of_live_readings_is_partitioned_by_hour(
    spark, tmp_path, out_dir
):
    def ingest_and_list_partitions(*run_times: str) -> list[str]:
        captures = [
            (
                hash(run_at),
                DUO,
                at(run_at),
                1,
                "https://bars.example",
                at(run_at),
                200,
                "width: 5%",
            )
            for run_at in run_times
        ]
        add_file(tmp_path, "page_captures", captures)
        stream_ingest_scrapes(spark, data_dir, out_dir)
        partition_dirs = {
            path.parent for path in Path(out_dir, "live_readings").rglob("part-*")
        }
        return sorted(
            f"{partition_dir.parent.name[-2:]} {partition_dir.name[-2:]}"
            for partition_dir in partition_dirs
        )

    data_dir = write_tables(tmp_path, gyms=EDGE_CASE_TABLES["gyms"])
    initial_run_times = [
        f"2024-10-{day} {hour}:00" for day in (24, 25) for hour in (10, 11)
    ]
    assert ingest_and_list_partitions(*initial_run_times) == ["24 __", "25 12", "25 13"]
    assert ingest_and_list_partitions("2024-10-26 10:00", "2024-10-25 12:00") == [
        "24 __",
        "25 __",
        "26 12",
    ]
    assert spark.read.parquet(f"{out_dir}/live_readings").count() == 6


def test_failed_retries_revert_slot_to_earlier_scrape_then_clear_it(
    spark, tmp_path, out_dir
):
    def make_capture(capture_id, run_at, status, percent):
        return (
            capture_id,
            DUO,
            at(run_at),
            1,
            "https://bars.example",
            at(run_at),
            status,
            f"width: {percent}%",
        )

    initial_captures = [
        make_capture(1, "2024-10-26 10:00", 200, 11),
        make_capture(2, "2024-10-26 10:05", 200, 22),
    ]
    data_dir = write_tables(
        tmp_path, gyms=EDGE_CASE_TABLES["gyms"], page_captures=initial_captures
    )
    assert collect_sorted_tuples(
        stream_ingest_scrapes(spark, data_dir, out_dir).select("occupancy")
    ) == [("22",)]
    add_file(tmp_path, "page_captures", [make_capture(3, "2024-10-26 10:05", 503, 22)])
    assert collect_sorted_tuples(
        stream_ingest_scrapes(spark, data_dir, out_dir).select("occupancy")
    ) == [("11",)]
    add_file(tmp_path, "page_captures", [make_capture(4, "2024-10-26 10:00", 200, 0)])
    assert stream_ingest_scrapes(spark, data_dir, out_dir).isEmpty()


def test_late_correction_can_remove_all_rows_of_repaired_day(spark, tmp_path, out_dir):
    initial_rows = [
        (row_id, f"2024/08/1{row_id} 10:00", DUO, 5.0, 0.0, 9.0, "Sunny")
        for row_id in (2, 3)
    ]
    data_dir = write_tables(tmp_path, legacy_log=initial_rows)
    assert stream_repair_days(spark, data_dir, out_dir).count() == 100
    late_rows = [
        (9, "2024/08/12 10:0", DUO, None, 0.0, 9.0, "Sunny"),
        (10, "NaT", DUO, 5.0, 0.0, 9.0, "Sunny"),
    ]
    add_file(tmp_path, "legacy_log", late_rows)
    assert {
        row.obs_time[:10]
        for row in stream_repair_days(spark, data_dir, out_dir).collect()
    } == {"2024/08/13"}
    assert collect_sorted_tuples(
        GrowingTable(spark, f"{out_dir}/arrived_rows_rejects").read().select("row_id")
    ) == [(10,)]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, legacy_log=EDGE_CASE_TABLES["legacy_log"][:1])
    stream_off_grid_split(spark, data_dir, out_dir)
    add_file(tmp_path, "legacy_log", EDGE_CASE_TABLES["legacy_log"][1:2])
    os.utime(max((tmp_path / "legacy_log.parquet").iterdir()), (1e9, 1e9))
    assert stream_off_grid_split(spark, data_dir, out_dir).count() == 2


@pytest.mark.parametrize("job", [stream_off_grid_split, stream_repair_days])
def test_streams_require_interval_that_evenly_divides_a_day(spark, odd_dir, job):
    with pytest.raises(ValueError, match="divide a day"):
        job(spark, odd_dir, interval=25)
