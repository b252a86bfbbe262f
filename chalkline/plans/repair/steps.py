"""Standalone repair steps for inspecting the legacy log before changing it.

All steps ignore rows with malformed timestamps. The grid is defined by an ``interval``
in minutes and a daily window from ``start`` to ``end``, both ``HH:MM`` and inclusive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chalkline.functions.clock import SLOT_MINUTES
from chalkline.operators.gapfill import GYM_SERIES, fill_nulls
from chalkline.operators.grid import (
    LEGACY_END,
    LEGACY_START,
    SlotGrid,
    complete_grid,
    expand_days,
    find_missing_slots,
    find_off_grid,
    build_grid_calendar,
    filter_on_grid,
)
from chalkline.operators.lookup import lookup_join
from chalkline.operators.observations import (
    deduplicate_readings,
    filter_valid_timestamps,
    replace_nan_with_null,
)
from chalkline.sources.tables import read_table


def read_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read legacy log rows with a valid timestamp, replacing NaN with null. Duplicates are kept."""
    return filter_valid_timestamps(
        replace_nan_with_null(read_table(spark, data_dir, "legacy_log"))
    )


def slot_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: int = SLOT_MINUTES,
    start: str = LEGACY_START,
    end: str = LEGACY_END,
) -> DataFrame:
    """Return every slot from each gym's first date to its last; ``logged`` flags slots that have a row."""
    calendar = build_grid_calendar(
        read_legacy_rows(spark, data_dir), SlotGrid.of(interval, start, end)
    )
    return expand_days(calendar, "slots").selectExpr(
        "gym_name", "ts", "NOT array_contains(missing, minute) AS logged"
    )


def missing_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: int = SLOT_MINUTES,
    start: str = LEGACY_START,
    end: str = LEGACY_END,
) -> DataFrame:
    """Return the slots with no row from each gym's first date to its last, with their count per gym."""
    missing = find_missing_slots(
        read_legacy_rows(spark, data_dir), SlotGrid.of(interval, start, end)
    )
    return missing.withColumnRenamed("n_missing", "gym_missing")


def off_grid_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: int = SLOT_MINUTES,
    start: str = LEGACY_START,
    end: str = LEGACY_END,
) -> DataFrame:
    """Return the rows recorded between slots or outside the daily window, with their count per gym."""
    off_grid = find_off_grid(
        read_legacy_rows(spark, data_dir), SlotGrid.of(interval, start, end)
    )
    counts_by_gym = off_grid.groupBy("gym_name").agg(count("*").alias("gym_off_grid"))
    return lookup_join(
        off_grid, counts_by_gym, ["gym_name"], spread_by=["row_id"]
    ).select("row_id", "gym_name", "ts", "reason", "minutes_late", "gym_off_grid")


def add_missing_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: int = SLOT_MINUTES,
    start: str = LEGACY_START,
    end: str = LEGACY_END,
) -> DataFrame:
    """Deduplicate by gym and timestamp (last write wins) and add a row with null values for each missing slot."""
    readings = read_legacy_rows(spark, data_dir).select(
        "gym_name", "ts", "row_id", *GYM_SERIES.values
    )
    return deduplicate_readings(
        complete_grid(readings, SlotGrid.of(interval, start, end))
    )


def fill_null_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by gym and timestamp (last write wins) and impute rows with null occupancy from the same day."""
    return fill_nulls(
        deduplicate_readings(read_legacy_rows(spark, data_dir)).select(
            "gym_name", "ts", *GYM_SERIES.values
        )
    )


def remove_off_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: int = 60,
    start: str = LEGACY_START,
    end: str = LEGACY_END,
) -> DataFrame:
    """Downsample the legacy log to rows that fall exactly on the grid, hourly by default. Duplicates are kept."""
    on_grid = filter_on_grid(
        read_legacy_rows(spark, data_dir), SlotGrid.of(interval, start, end)
    )
    return on_grid.select("row_id", "gym_name", "ts", *GYM_SERIES.values)
