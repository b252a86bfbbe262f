"""Gap-filled time series on a regular grid. See ``chalkline.operators.gapfill`` for the imputation method."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from chalkline.functions.clock import SLOT_MINUTES, format_log_time
from chalkline.operators.areas import split_areas
from chalkline.operators.gapfill import AREA_SERIES, GYM_SERIES, fill_slots
from chalkline.operators.grid import LEGACY_END, LEGACY_START, OPENING_GRID, SlotGrid
from chalkline.operators.observations import (
    deduplicate_readings,
    filter_invalid_timestamps,
    filter_valid_readings,
)
from chalkline.operators.quality import compare_missing
from chalkline.parallel import run_concurrently
from chalkline.plans.repair.steps import read_legacy_rows
from chalkline.sources.csv_logs import CSV_OPTIONS, LEGACY_LAYOUT
from chalkline.sources.scratch import resolve_output_dir
from chalkline.sources.store import StoredTable
from chalkline.sources.tables import read_table

logger = logging.getLogger(__name__)

REPAIRED_CSV = "repaired_csv"


def repair(readings: DataFrame, grid: SlotGrid) -> DataFrame:
    """Deduplicate and gap-fill timestamped legacy log rows.

    Returns ``gym_name``, ``ts`` and the four value columns for every slot that can be filled.
    """
    return fill_slots(deduplicate_readings(readings), grid).drop("filled")


def to_log_rows(repaired: DataFrame) -> DataFrame:
    """Convert repaired rows to log rows, formatting ``ts`` as the ``obs_time`` string."""
    return repaired.select(
        "gym_name", format_log_time("ts").alias("obs_time"), *GYM_SERIES.values
    )


def repair_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: int = SLOT_MINUTES,
    start: str = LEGACY_START,
    end: str = LEGACY_END,
) -> DataFrame:
    """Return the legacy log aligned to the grid, with gaps filled from the same day and off-grid rows dropped.

    Overwrites four tables under ``out_dir``: ``repaired_series``; ``repaired_csv``, with the
    same rows in the legacy CSV layout, newest first; ``repair_rejects``, with the rows that
    have malformed timestamps; and ``repair_counts``, with row and null counts per column
    before and after the repair.
    """
    grid = SlotGrid.of(interval, start, end)
    out_dir = resolve_output_dir(spark, out_dir)
    log = read_table(spark, data_dir, "legacy_log")
    table = StoredTable(spark, f"{out_dir}/repaired_series")
    repaired, _ = run_concurrently(
        spark,
        lambda: table.replace(repair(read_legacy_rows(spark, data_dir), grid)).read(),
        lambda: StoredTable(spark, f"{out_dir}/repair_rejects").replace(
            filter_invalid_timestamps(log)
        ),
    )
    result = to_log_rows(repaired)
    newest_first = repaired.orderBy(desc("ts"), "gym_name").select(
        format_log_time("ts").alias(LEGACY_LAYOUT[0]), *LEGACY_LAYOUT[1:]
    )
    stages = {"before": log.drop("row_id"), "after": result}
    _, counts = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{out_dir}/{REPAIRED_CSV}").export(
            newest_first, "csv", **CSV_OPTIONS
        ),
        lambda: StoredTable(spark, f"{out_dir}/repair_counts").replace(
            compare_missing("stage", stages)
        ),
    )
    if logger.isEnabledFor(logging.INFO):
        for row in counts.read().collect():
            logger.info(
                "%s repair: %s has %d rows and %d nulls",
                row.stage,
                row.column_name,
                row.n_rows,
                row.n_null,
            )
    return result


def resample_series(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: int = 25,
    start: str = "08:00",
    end: str = "22:00",
) -> DataFrame:
    """Resample the legacy log onto another grid. An interval that does not divide a day carries over midnight."""
    return repair(read_legacy_rows(spark, data_dir), SlotGrid.of(interval, start, end))


def repair_area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill the current log per area within opening hours; ``filled`` flags imputed rows."""
    readings = deduplicate_readings(
        filter_valid_readings(read_table(spark, data_dir, "occupancy_log"))
    )
    area_readings = split_areas(readings, read_table(spark, data_dir, "area_rules"))
    return fill_slots(
        area_readings.withColumn("occupancy", col("number").try_cast("double")),
        OPENING_GRID,
        AREA_SERIES,
    )
