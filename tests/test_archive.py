"""Tests for the raw page archive. All pages are synthetic test data."""

import datetime
import shutil
from pathlib import Path

import pytest

from chalkline.streaming.archive import (
    _BatchMetricsRecorder,
    replay_archive,
    stream_archive_captures,
)
from tests.odd_tables import DUO, GYMS
from tests.support import add_file, at, configured, collect_sorted_tuples, write_tables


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


def make_capture(
    capture_id: int, fetched_at: str, body: str | None = "width: 5%"
) -> tuple:
    return (
        capture_id,
        DUO,
        at(fetched_at),
        1,
        "https://bars.example",
        at(fetched_at),
        200,
        body,
    )


@pytest.fixture
def arrive(spark, tmp_path, out_dir):
    """Provide a function that appends captures to the source, runs the stream, and returns the archive."""

    def run_stream(*captures, **options):
        add_file(tmp_path, "page_captures", captures)
        return stream_archive_captures(spark, str(tmp_path), out_dir, **options)

    return run_stream


def counts(spark, out_dir: str, column: str) -> list[int]:
    metrics_df = spark.read.parquet(f"{out_dir}/capture_archive_counts").orderBy(
        "batch_no"
    )
    return [batch[column] for batch in metrics_df.collect()]


def test_deduplicates_across_restarts_without_reading_archive(spark, arrive, out_dir):
    first, empty, failed = (
        make_capture(i, "2024-10-26 23:30", body)
        for i, body in enumerate(("page", "", None))
    )
    retry = make_capture(3, "2024-10-27 00:30", "page")
    arrive(first, first, empty)
    # Temporarily corrupt the archived files so the restarted stream fails if it reads them.
    original_files = {
        path: path.read_bytes()
        for path in Path(out_dir).glob("capture_archive/fetch_date=*/part-*")
    }
    for path, content in original_files.items():
        path.write_bytes(bytes(len(content)))
    archive_df = arrive(first, empty, failed, retry)
    for path, content in original_files.items():
        path.write_bytes(content)

    assert collect_sorted_tuples(archive_df) == [
        (*row, row[5].date()) for row in (first, empty, failed, retry)
    ]
    assert (
        sum(counts(spark, out_dir, "n_copies")) == 3
        and sum(counts(spark, out_dir, "n_arrived")) == 7
    )


def test_only_captures_at_or_before_watermark_are_dropped_and_counted_as_late(
    spark, arrive, out_dir
):
    arrive(make_capture(1, "2024-10-28 12:00"), make_capture(0, "1960-01-01 00:00"))
    archive_df = arrive(
        make_capture(2, "2024-10-25 12:00"),
        make_capture(3, "2024-10-25 12:00:00.000001"),
    )
    assert collect_sorted_tuples(archive_df.select("capture_id")) == [(0,), (1,), (3,)]
    assert sum(counts(spark, out_dir, "n_too_late")) == 1


def test_duplicates_are_still_dropped_after_state_eviction(spark, arrive, out_dir):
    daily_captures = [
        [make_capture(100 * day + i, f"2024-10-{day} 12:00") for i in range(10)]
        for day in (11, 12, 13)
    ]
    for captures in daily_captures:
        archive_df = arrive(*captures, *daily_captures[0], horizon="6 hours")
    assert archive_df.count() == archive_df.distinct().count() == 30
    assert counts(spark, out_dir, "n_remembered")[-1] == 10


def test_future_dated_capture_is_archived_once_without_advancing_watermark(
    spark, arrive, out_dir
):
    future_capture = make_capture(9, "2204-10-11 12:00")
    for day in (11, 20, 29):
        archive_df = arrive(
            future_capture,
            make_capture(day, f"2024-10-{day} 12:00"),
            make_capture(-day, "2024-10-11 12:00"),
        )
    assert sorted(collect_sorted_tuples(archive_df.select("capture_id"))) == [
        (-20,),
        (-11,),
        (9,),
        (11,),
        (20,),
        (29,),
    ]
    assert counts(spark, out_dir, "n_remembered")[-1] == 2


def test_batch_metrics_missed_by_killed_run_are_backfilled_from_files(
    spark, arrive, out_dir, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(_BatchMetricsRecorder, "record", lambda self, query: None)
        arrive(make_capture(1, "2024-10-28 12:00"))
        arrive(
            make_capture(2, "2024-10-25 12:00"),
            make_capture(3, "2024-10-25 12:00:00.000001"),
        )
    arrive(make_capture(4, "2024-10-01 12:00"))
    assert counts(spark, out_dir, "batch_no") == [0, 1, 2, 3]
    assert counts(spark, out_dir, "n_arrived") == [1, 0, 2, 1] and counts(
        spark, out_dir, "n_too_late"
    ) == [0, 0, 1, 1]


def test_reprocessing_uncommitted_batch_is_idempotent(spark, tmp_path, arrive, out_dir):
    with configured(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        arrive(make_capture(1, "2024-10-26 12:00"))
    shutil.rmtree(Path(out_dir, "_work/capture_archive/checkpoint/commits"))
    archive_df = arrive(
        make_capture(1, "2024-10-26 12:00"), make_capture(2, "2024-10-26 12:20")
    )
    assert collect_sorted_tuples(archive_df.select("capture_id")) == [(1,), (2,)]


def test_replays_archive_after_source_captures_are_deleted(spark, tmp_path, out_dir):
    captures = [
        make_capture(day, f"2024-10-{day} 12:00", f"width: {day}%") for day in (25, 26)
    ]
    data_dir = write_tables(tmp_path, gyms=GYMS, page_captures=captures)
    stream_archive_captures(spark, data_dir, out_dir)
    (tmp_path / "page_captures.parquet" / "part-0000.parquet").unlink()
    replayed_df = replay_archive(spark, data_dir, out_dir, since="2024-10-26")
    assert collect_sorted_tuples(replayed_df) == [
        (DUO, datetime.datetime(2024, 10, 26, 12), "bar", "26")
    ]
