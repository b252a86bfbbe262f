"""Test that jobs over the full history minimize the number of shuffled rows."""

from uuid import uuid4

import pytest
from chalkline.plans.forecast.prediction import answer_forecast_requests
from chalkline.plans.history.lateness import lateness_profile
from chalkline.plans.scraping.ingest import merge_scrapes_into_log
from chalkline.sources.tables import column_names
from tests.support import at, configured, write_tables

N_ROWS = 2_400
# High enough to broadcast the weekday and weather lookups, but not the gym lookup.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "500"}


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory) -> str:
    """Write a two-day log for 40 gyms. Each day has one zero reading, one without weather and one duplicate."""
    log_rows = []
    for row_id in range(N_ROWS):
        day, index_in_day = divmod(row_id, N_ROWS // 2)
        slot, gym = divmod(max(index_in_day, 1), 40)
        obs_time = f"2024/10/{21 + day} {8 + slot // 3:02}:{slot % 3 * 20:02}"
        weather = (0, "") if index_in_day == 7 else (9, "Sunny")
        log_rows.append(
            (
                row_id,
                obs_time,
                f"gym {gym}",
                "0" if index_in_day == 5 else "40",
                *weather,
            )
        )
    return write_tables(tmp_path_factory.mktemp("log"), occupancy_log=log_rows)


@pytest.fixture
def times_shuffled(spark, log_dir):
    """Return a function that measures a job's shuffled rows per log row, with broadcasts off to mimic large tables."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.sparkContext.setJobGroup(group_id := uuid4().hex, "")
        spark.range(1).collect()
        jvm_context.clearJobGroup()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(tracker.getJobInfo(tracker.getJobIdsForGroup(group_id)[0]).stageIds)

    def measure_shuffle_ratio(job, expected_count: int) -> float:
        first_stage_id = run_marker_stage()
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert len(job(spark, log_dir).collect()) == expected_count
        stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo,
            range(first_stage_id, run_marker_stage()),
        )
        return (
            sum(
                jvm_context.statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
                for stage_id in stage_ids
            )
            / N_ROWS
        )

    return measure_shuffle_ratio


def test_merge_shuffles_history_once(times_shuffled):
    assert times_shuffled(merge_scrapes_into_log, N_ROWS - 2) < 1.9


def test_on_time_readings_are_not_shuffled(times_shuffled):
    assert times_shuffled(lateness_profile, 1) < 0.5
