import datetime
import shutil
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest

from chalkline.plans.forecast.examples import build_feature_vocabulary
from chalkline.plans.registry.upkeep import upsert_gym_registry
from chalkline.plans.repair.series import repair_series
from chalkline.scrapers import BUILT_IN
from chalkline.sources.imports import read_feature_list, read_log_csv, read_registry
from chalkline.sources.registry_files import parse_registry_files, read_registry_files
from chalkline.sources.scratch import create_scratch_dir, get_shared_dir
from chalkline.sources.store import (
    GrowingTable,
    StoredTable,
    UnfinishedWriteError,
    read_side_tables,
    read_stored_table,
)
from chalkline.sources.tables import read_table
from tests.odd_tables import make_registry_entry
from tests.support import Stopped, at, configured, collect_sorted_tuples, write_tables

FIRST, SECOND, THIRD = (datetime.date(2024, 10, day) for day in (1, 2, 3))


def make_dated_df(spark, *rows):
    return spark.createDataFrame(rows, "day date, value int")


def test_append_and_replace_partitions(spark, out_dir):
    table = GrowingTable(spark, out_dir, "day")
    first_partitions, second_partitions, null_partitions = (
        table.partitions_of(make_dated_df(spark, (day, 0)))
        for day in (FIRST, SECOND, None)
    )
    table.append(
        make_dated_df(spark, (FIRST, 1), (SECOND, 2), (None, 3)), label="start"
    )
    assert collect_sorted_tuples(
        table.append(make_dated_df(spark, (FIRST, 4)), label="more").read(
            first_partitions
        )
    ) == [(FIRST, 1), (FIRST, 4)]
    assert collect_sorted_tuples(
        table.read(first_partitions + null_partitions).select("value")
    ) == [(1,), (3,), (4,)]

    original_files = table.read(second_partitions).inputFiles()
    table.replace_partitions(
        make_dated_df(spark, (FIRST, 5)),
        first_partitions + null_partitions,
        label="swap",
    )
    assert collect_sorted_tuples(spark.read.parquet(out_dir)) == [
        (2, "start", SECOND),
        (5, "swap", FIRST),
    ]
    assert table.read(second_partitions).inputFiles() == original_files
    assert sorted(batch_dir.name for batch_dir in Path(out_dir).glob("batch=*")) == [
        "batch=start",
        "batch=swap",
    ]
    assert (
        table.has_written("start")
        and table.has_written("more")
        and not table.has_written("other")
    )
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(make_dated_df(spark, (SECOND, 6)), first_partitions)


EXISTING_ROWS = [(FIRST, 1), (FIRST, 4), (SECOND, 2), (None, 3)]
NEW_ROWS = [(FIRST, 5), (THIRD, 6)]
WRITE_CASES = {
    "append": (lambda table, df: table.append(df), EXISTING_ROWS + NEW_ROWS),
    "replace": (lambda table, df: table.replace(df), NEW_ROWS),
    "replace_partitions": (
        lambda table, df: table.replace_partitions(
            df, [f"day={day}" for day in (FIRST, SECOND, THIRD)]
        ),
        [(None, 3), *NEW_ROWS],
    ),
}


@pytest.mark.parametrize(
    "kind, outcomes",
    [
        ("append", [("old", "old")]),
        ("replace", [("old", "old"), ("error", "old"), ("new", "new")]),
        (
            "replace_partitions",
            [("old", "old"), ("error", "old"), *[("error", "new")] * 5],
        ),
    ],
)
def test_failure_at_any_rename_never_exposes_partial_writes(
    spark, tmp_path, stop_during_write, kind, outcomes
):
    """Each outcome pairs the state a reader sees right after the failure with the state after a writer reopens the table."""
    write, new_rows = WRITE_CASES[kind]
    state_by_rows = {frozenset(EXISTING_ROWS): "old", frozenset(new_rows): "new"}

    def read_table_state(path: str) -> str:
        try:
            rows = collect_sorted_tuples(read_stored_table(spark, path))
        except UnfinishedWriteError:
            assert not Path(path).exists()
            return "error"
        assert collect_sorted_tuples(
            spark.read.parquet(path).select("day", "value")
        ) == rows and len(rows) == len(set(rows))
        return state_by_rows[frozenset(rows)]

    GrowingTable(spark, f"{tmp_path}/start/table", "day").append(
        make_dated_df(spark, EXISTING_ROWS[0])
    ).append(make_dated_df(spark, *EXISTING_ROWS[1:]))
    for step, outcome in enumerate([*outcomes, None]):
        path = f"{shutil.copytree(tmp_path / 'start', tmp_path / str(step))}/table"
        stop_during_write("table", 1, step)
        with pytest.raises(Stopped) if outcome else nullcontext():
            write(GrowingTable(spark, path, "day"), make_dated_df(spark, *NEW_ROWS))
        assert (
            read_table_state(path),
            read_table_state(StoredTable(spark, path).path),
        ) == (outcome or ("new", "new"))


def test_readers_do_not_fall_back_to_source_table_during_table_swap(
    spark, tmp_path, stop_during_write
):
    data_dir = write_tables(
        tmp_path,
        gym_files=[(1, at("2024-10-01"), f'{{"New": {make_registry_entry()}}}')],
    )
    upsert_gym_registry(spark, data_dir, data_dir)
    stop_during_write("gyms", 1, 1)
    with pytest.raises(Stopped):
        upsert_gym_registry(spark, data_dir, data_dir)
    with pytest.raises(UnfinishedWriteError, match="run it again"):
        read_table(spark, data_dir, "gyms")
    upsert_gym_registry(spark, data_dir, data_dir)
    assert collect_sorted_tuples(
        read_table(spark, data_dir, "gyms").select("gym_name")
    ) == [("New",)]


def test_side_tables_are_retained_after_partition_overwrite(spark, out_dir):
    table = GrowingTable(spark, out_dir, "day").append(make_dated_df(spark, (FIRST, 1)))
    assert read_side_tables(spark, out_dir, "id bigint") is None
    table.append(make_dated_df(spark, (FIRST, 2)), notes=spark.range(7, 8))
    table.replace_partitions(make_dated_df(spark, (FIRST, 3)), [f"day={FIRST}"])
    assert collect_sorted_tuples(table.read()) == [
        (FIRST, 3)
    ] and collect_sorted_tuples(read_side_tables(spark, out_dir, "id bigint")) == [(7,)]


def test_skewed_partition_is_written_by_multiple_tasks_without_aqe(spark, out_dir):
    skewed_df = spark.range(9000).selectExpr(
        "date_add('2024-10-01', int(if(id % 3 = 0, id % 5, 0))) AS day", "id"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        table = GrowingTable(spark, out_dir, "day").replace(skewed_df)
    assert len(table.read([f"day={FIRST}"]).inputFiles()) >= 5


def test_reading_missing_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()


def test_scratch_dirs_are_created_under_shared_dir(spark):
    get_shared_dir(spark)
    assert create_scratch_dir(spark).startswith(get_shared_dir(spark))


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_reads_multiline_registry_file(spark, tmp_path):
    (tmp_path / "gyms.json").write_text(
        f'{{\n"Süd": {make_registry_entry()},\n"Nord": {make_registry_entry(lat=None)}\n}}\n',
        encoding="utf-8",
    )
    entries_df = parse_registry_files(
        read_registry_files(spark, str(tmp_path)), BUILT_IN
    )
    actual = collect_sorted_tuples(entries_df.select("gym_name", "lon", "problem"))
    assert actual == [("Nord", -2.5, "missing_field"), ("Süd", -2.5, None)]
    assert collect_sorted_tuples(
        read_registry(spark, str(tmp_path)).select("gym_name", "lat")
    ) == [("Nord", None), ("Süd", 1.0)]


def test_repaired_csv_round_trips_with_legacy_log_schema(spark, tiny_dir, out_dir):
    repaired_df = repair_series(spark, tiny_dir, out_dir)
    imported_df = read_log_csv(spark, f"{out_dir}/repaired_csv", "legacy_log")
    assert collect_sorted_tuples(
        imported_df.select(repaired_df.columns)
    ) == collect_sorted_tuples(repaired_df)


def test_feature_list_is_zero_indexed(spark, tmp_path):
    (tmp_path / "features.txt").write_text("weather_temp\ntime\nAlder Crag\n")
    assert collect_sorted_tuples(read_feature_list(spark, str(tmp_path))) == [
        (0, "weather_temp"),
        (1, "time"),
        (2, "Alder Crag"),
    ]
