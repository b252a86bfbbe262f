"""Test the query plan properties that jobs rely on to scale."""

import datetime
import inspect
import re
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from chalkline.catalog import JOBS
from chalkline.operators.grid import LEGACY_GRID
from chalkline.operators.lookup import lookup_join
from chalkline.plans.history.readings import read_readings
from chalkline.plans.repair.series import repair
from chalkline.plans.repair.steps import read_legacy_rows
from tests.odd_tables import DUO, EDGE_CASE_TABLES
from tests.support import configured

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Exclude jobs that train or apply a model (they run Python) and jobs with extra required arguments (tested separately).
JOBS_WITHOUT_EXTRA_ARGS = [
    name
    for name, job in JOBS.items()
    if not {"boosting", "model", "gym", "csv_path"}
    & set(inspect.signature(job).parameters)
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(spark, plan_of, monkeypatch):
    """Return a function that captures the query plans of a job's result and every DataFrame it writes."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def explain(job, data_dir, mode="simple") -> str:
        monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
        return "".join(plan_of(df, mode) for df in [job(spark, data_dir), *written_dfs])

    return explain


@pytest.fixture(scope="module")
def plans_without_broadcasts(request, spark, odd_dir) -> dict[str, Future]:
    """Like ``plans_of``, but run the selected jobs concurrently, each in a session tagged with its job name."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]
    written_dfs_by_job = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        written_dfs_by_job[df.sparkSession.conf.get("job.name")].append(df)
        original_init(writer, df)

    def explain(name: str) -> str:
        session = spark.newSession()
        for key, value in (NO_BROADCAST_CONF | {"job.name": name}).items():
            session.conf.set(key, value)
        dfs = [JOBS[name](session, odd_dir), *written_dfs_by_job[name]]
        return "".join(df._jdf.queryExecution().simpleString() for df in dfs)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(DataFrameWriter, "__init__", record_write)
        return {name: pool.submit(explain, name) for name in job_names}


def test_repair_deduplicates_before_its_two_shuffles(spark, odd_dir, plan_of):
    plan = plan_of(repair(read_legacy_rows(spark, odd_dir), LEGACY_GRID))
    assert (plan.count("Exchange "), plan.count("Join "), plan.count("Window [")) == (
        2,
        0,
        2,
    )
    assert re.search("WindowGroupLimit .* Partial", plan.rpartition("Exchange ")[2])


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_page_bodies_are_not_shuffled(spark, odd_dir, plan_of, settings):
    with configured(spark, settings):
        plan = plan_of(JOBS["dispatch_readings"](spark, odd_dir), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)


def test_scans_prune_unused_columns(spark, odd_dir, plan_of):
    assert "body" not in plan_of(JOBS["attach_weather"](spark, odd_dir), "formatted")
    assert "struct<obs_time:string,gym_name:string>" in plan_of(
        JOBS["missing_slots"](spark, odd_dir), "formatted"
    )


def test_gym_and_date_filters_are_pushed_down(spark, odd_dir, plan_of):
    day_df = read_readings(
        spark, odd_dir, "2024-10-25", first=datetime.date(2024, 10, 25)
    )
    plan = plan_of(day_df.filter(day_df.gym_name == DUO), "formatted")
    assert f"EqualTo(gym_name,{DUO})" in plan
    assert (
        "GreaterThanOrEqual(obs_time,2024/10/25)" in plan
        and "LessThan(obs_time,2024/10/25~)" in plan
    )
    assert "GreaterThanOrEqual(obs_time,2024/09/26)" in plan_of(
        JOBS["day_series_wide"](spark, odd_dir), "formatted"
    )


@pytest.mark.parametrize("n_keys, broadcast", [(1000, True), (10_000_000, False)])
def test_lookup_table_is_broadcast_only_below_threshold(
    spark, plan_of, n_keys, broadcast
):
    joined_df = lookup_join(
        spark.range(10).selectExpr("id", "id AS other"),
        spark.range(n_keys),
        ["id"],
        spread_by=["other"],
    )
    assert ("Broadcast" in plan_of(joined_df)) == broadcast


def test_broadcast_hint_requires_measured_size(spark, plan_of):
    left_df = spark.range(10).selectExpr("id", "id AS other")
    lookup_df = spark.range(5)
    assert "ResolvedHint" not in plan_of(
        lookup_join(left_df, lookup_df, ["id"], spread_by=["other"]), "extended"
    )
    assert "ResolvedHint" in plan_of(
        lookup_join(left_df, lookup_df, ["id"], spread_by=["other"], n_bytes=40),
        "extended",
    )


@pytest.mark.parametrize("name", ["recent_days_coverage", "answer_day_requests"])
def test_date_range_is_pushed_down_to_source_file_scan(spark, odd_dir, plan_of, name):
    assert "GreaterThanOrEqual(obs_time,2024/" in plan_of(
        JOBS[name](spark, odd_dir), "formatted"
    )
