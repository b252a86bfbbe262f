"""Tests that windows are emitted once, late rows are reported, and closed windows are evicted from state."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException
from chalkline.streaming.batches import TriggerConfig
from chalkline.streaming.checkpoint import Checkpoint
from chalkline.streaming.windows import stream_closed_windows
from tests.support import (
    add_file,
    assert_rows_equal,
    at,
    configured,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    ):
        yield


@pytest.fixture
def arrive(spark, tmp_path, out_dir):
    """Provide a function that appends ``(row_id, time, gym, reading)`` rows, runs the stream, and returns its result."""

    def run_stream(*rows, **options) -> list[tuple]:
        add_file(tmp_path, "occupancy_log", [(*row, 0, "") for row in rows])
        return collect_sorted_tuples(
            stream_closed_windows(spark, str(tmp_path), out_dir, **options)
        )

    return run_stream


def test_window_closes_after_allowed_lateness_and_is_never_updated(
    spark, arrive, out_dir
):
    window_start = at("2024-10-26 10:00")
    first_batch = [
        (1, "2024/10/26 10:00", "A", "4/9"),
        (2, "2024/10/26 10:39", "B", "1"),
        (3, "2024/10/26 12:00", "B", "x"),
    ]
    assert arrive(*first_batch) == []
    assert arrive(
        (4, "2024/10/26 10:19", "A", "7"), (5, "2024/10/26 10:40", "B", "1")
    ) == [("A", window_start, 2, [], 5.5)]
    late_rows = [
        (8, "2024/10/26 10:19", "A", "90"),
        (7, "2024/10/26 10:00", "A", "90"),
        (6, "2024/10/26 10:05", "C", "3"),
    ]
    assert arrive(*late_rows, (9, "2024/10/26 10:20", "A", "2")) == [
        ("A", window_start, 4, [7, 8], 5.5),
        ("C", window_start, 1, [6], None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/closed_windows").select("gym_name", "mean_load")
    ) == [("A", 5.5)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/late_readings").select("row_id")
    ) == [(6,), (7,), (8,)]


def test_supports_custom_lateness_with_pre_epoch_and_dst_gap_timestamps(arrive):
    event_times = [
        "1960/01/01 10:00",
        "2024/03/31 02:10",
        "2024/03/31 02:20",
        "2024/03/31 05:20",
    ]
    closed_windows = arrive(
        *((row_id, time, "A", "5") for row_id, time in enumerate(event_times)),
        lateness="3 hours",
    )
    assert closed_windows == [
        ("A", at("1960-01-01 10:00"), 1, [], 5.0),
        ("A", at("2024-03-31 02:00"), 1, [], 5.0),
    ]


def test_future_timestamp_closes_no_windows_when_trust_future_is_disabled(
    spark, arrive, out_dir
):
    assert (
        arrive(
            (1, "2024/10/26 10:00", "A", "4"),
            (2, "2204/10/26 10:00", "A", "9"),
            trust_future=False,
        )
        == []
    )
    closed_windows = arrive(
        (3, "2024/10/26 10:10", "A", "6"),
        (4, "2024/10/26 10:40", "A", "1"),
        trust_future=False,
    )
    assert closed_windows == [("A", at("2024-10-26 10:00"), 2, [], 5.0)]
    assert (
        spark.read.format("statestore")
        .load(Checkpoint(spark, f"{out_dir}/closed_windows").path)
        .count()
        == 2
    )


@pytest.mark.parametrize("stopped_table", ["late_readings", "closed_windows", None])
def test_rows_are_aggregated_or_reported_late_across_restart_with_bounded_state(
    spark, tmp_path, out_dir, stop_during_write, stop_after_batch, stopped_table
):
    rng = random.Random(4)
    start = at("2024-10-26 07:00")
    event_times = [
        start + timedelta(minutes=row_id - rng.choice([0, 0, 0, 30, 100, 250]))
        for row_id in range(400)
    ]
    log = [
        (row_id, f"{ts:%Y/%m/%d %H:%M}", rng.choice("AB"), str(row_id), 0, "")
        for row_id, ts in enumerate(event_times)
    ]
    for offset in range(0, len(log), 100):
        add_file(tmp_path, "occupancy_log", log[offset : offset + 100], written=offset)
    stop_during_write(stopped_table, 3) if stopped_table else stop_after_batch(2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        stream_closed_windows(
            spark, str(tmp_path), out_dir, pace=TriggerConfig(files_per_batch=1)
        )
    actual = collect_sorted_tuples(
        stream_closed_windows(
            spark, str(tmp_path), out_dir, pace=TriggerConfig(files_per_batch=1)
        )
    )

    row_ids_by_window = defaultdict(list)
    close_delay = timedelta(minutes=40)
    for row_id, ts in enumerate(event_times):
        row_ids_by_window[
            log[row_id][2], ts.replace(minute=ts.minute // 20 * 20)
        ].append(row_id)
    late_counts = {row[:2]: len(row[3]) for row in actual}
    expected = []
    for (gym, window_start), row_ids in row_ids_by_window.items():
        if window_start + close_delay <= max(event_times):
            n_aggregated = len(row_ids) - late_counts[gym, window_start]
            assert all(
                window_start + close_delay <= max(event_times[:row_id])
                for row_id in row_ids[n_aggregated:]
            )
            mean_load = fmean(row_ids[:n_aggregated]) if n_aggregated else None
            expected.append(
                (gym, window_start, len(row_ids), row_ids[n_aggregated:], mean_load)
            )
    assert_rows_equal(actual, expected)
    assert sum(late_counts.values()) > 20

    state_df = spark.read.format("statestore").load(
        Checkpoint(spark, f"{out_dir}/closed_windows").path
    )
    assert state_df.count() == len(row_ids_by_window) - len(expected) <= 4
