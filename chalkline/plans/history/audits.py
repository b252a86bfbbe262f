"""Data quality checks for the occupancy logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, expr, lag, size, to_date

from chalkline.functions.clock import (
    SLOT_MINUTES,
    DailyWindow,
    minute_of_day,
    minutes_between,
)
from chalkline.functions.readings import is_nonzero, split_reading
from chalkline.operators.areas import with_layout
from chalkline.operators.grid import OPENING_GRID, find_outages
from chalkline.operators.observations import (
    deduplicate_readings,
    filter_valid_timestamps,
    filter_valid_readings,
)
from chalkline.operators.quality import compare_missing
from chalkline.plans.history.readings import read_readings
from chalkline.sources.tables import read_table


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (gym, timestamp) keys. ``n_versions`` above 1 means the rows have conflicting values."""
    rows = filter_valid_timestamps(read_table(spark, data_dir, "occupancy_log"))
    key_stats = rows.groupBy("gym_name", "ts").agg(
        expr("count(*) AS n_rows"),
        expr(
            "count(DISTINCT struct(occupancy, weather_temp, weather_status)) AS n_versions"
        ),
        expr("min(row_id) AS first_row_id"),
        expr("max(row_id) AS last_row_id"),
    )
    return key_stats.filter("n_rows > 1")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null (including NaN) and empty values in every column of the occupancy and legacy logs."""
    logs = {
        name: read_table(spark, data_dir, name)
        for name in ("occupancy_log", "legacy_log")
    }
    return compare_missing("table_name", logs)


def layout_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gyms with readings whose value count differs from their area count. Dashboard views skip these readings."""
    readings = filter_valid_readings(read_table(spark, data_dir, "occupancy_log"))
    observed_layouts = readings.groupBy(
        "gym_name", size(split_reading("occupancy")).alias("n_found")
    ).agg(
        expr("count(*) AS n_rows"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )
    return (
        with_layout(observed_layouts, read_table(spark, data_dir, "area_rules"))
        .selectExpr(
            "gym_name",
            "n_found",
            "rule_no",
            "size(area_names) AS n_expected",
            "n_rows",
            "first_ts",
            "last_ts",
        )
        .filter("n_found != n_expected")
    )


def overnight_window_rows(
    spark: SparkSession, data_dir: str, *, start: str = "23:20", end: str = "06:40"
) -> DataFrame:
    """Return rows logged in a daily time window, by default while gyms are closed, with the window's start date."""
    window = DailyWindow.between(start, end)
    rows = filter_valid_timestamps(read_table(spark, data_dir, "occupancy_log")).filter(
        window.contains(minute_of_day("ts"))
    )
    return rows.select(
        "row_id",
        "gym_name",
        "ts",
        window.opened_on("ts").alias("night_of"),
        "occupancy",
    )


def outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gym's runs of slots with no valid reading, to tell isolated gaps from closures or scraper failures."""
    return find_outages(read_readings(spark, data_dir), OPENING_GRID)


def stuck_gauges(
    spark: SparkSession,
    data_dir: str,
    *,
    min_readings: int = 4,
    max_gap: int = SLOT_MINUTES
) -> DataFrame:
    """Return runs of at least ``min_readings`` consecutive identical nonzero readings per gym and day.

    A gauge that is stuck upstream still returns values, so it is not detected as a failure or an outage.
    A gap of more than ``max_gap`` minutes between readings ends a run.
    """
    gym_day_window = Window.partitionBy("obs_date", "gym_name").orderBy("ts")
    is_after_gap = minutes_between(lag("ts").over(gym_day_window), "ts") > max_gap
    return (
        deduplicate_readings(read_readings(spark, data_dir))
        .withColumn("obs_date", to_date("ts"))
        .withColumn(
            "changed",
            is_after_gap | (lag("occupancy").over(gym_day_window) != col("occupancy")),
        )
        .withColumn("stretch_no", count_if("changed").over(gym_day_window))
        .groupBy("obs_date", "gym_name", "stretch_no", "occupancy")
        .agg(
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
            expr("count(*) AS n_readings"),
        )
        .filter((col("n_readings") >= min_readings) & is_nonzero("occupancy"))
        .select("gym_name", "first_ts", "last_ts", "occupancy", "n_readings")
    )
