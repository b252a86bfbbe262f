"""Datasets for the dashboard's gym selector, map, date picker and side charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from chalkline.functions.clock import format_minute_of_day, minutes_between
from chalkline.functions.minutes import collect_minute_bitset, count_minutes
from chalkline.functions.readings import first_number, is_nonzero
from chalkline.operators.areas import AREA_NAMES, areas_as_columns
from chalkline.operators.grid import with_date_and_minute
from chalkline.operators.nearby import find_nearest_with_lower_value
from chalkline.operators.numbering import add_row_numbers
from chalkline.operators.profiles import to_wide, weekday_profile, with_week_position
from chalkline.plans.dashboard.publishing import SELECTABLE_DAYS
from chalkline.plans.history.readings import (
    subtract_days,
    resolve_current_date,
    read_area_readings,
    read_latest_readings,
    read_readings,
    read_recent_readings,
)
from chalkline.plans.repair.steps import read_legacy_rows
from chalkline.sources.registry_files import has_valid_coordinates
from chalkline.sources.scratch import materialize
from chalkline.sources.tables import read_table


def gym_selector_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gyms present in the log, numbered in name order, with URLs for registered gyms."""
    logged_gyms = (
        read_table(spark, data_dir, "occupancy_log").select("gym_name").distinct()
    )
    registry = read_table(spark, data_dir, "gyms").select(
        "gym_name", "url", lit(True).alias("registered")
    )
    numbered_gyms, _ = add_row_numbers(
        logged_gyms.join(registry, "gym_name", "left").orderBy("gym_name"), "list_no"
    )
    return numbered_gyms.selectExpr(
        "gym_name", "list_no", "registered IS NOT NULL AS registered", "url"
    )


def gym_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gyms with valid coordinates, with the total number of registered gyms on each row."""
    gyms = read_table(spark, data_dir, "gyms")
    return gyms.filter(has_valid_coordinates()).select(
        "gym_name", "lat", "lon", gyms.agg(count("*")).scalar().alias("n_gyms")
    )


def recent_days_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    days_back: int = SELECTABLE_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Return the distinct count and range of reading times per registered gym and selectable date.

    A date where ``n_times`` is 0 would be displayed as closed.
    """
    today = resolve_current_date(spark, data_dir, as_of)
    start_date = subtract_days(today, days_back)
    daily_coverage = (
        with_date_and_minute(read_readings(spark, data_dir, as_of, first=start_date))
        .groupBy("gym_name", "obs_date")
        .agg(
            count_minutes(collect_minute_bitset("minute")).alias("n_times"),
            format_minute_of_day(F.min("minute")).alias("first_time"),
            format_minute_of_day(F.max("minute")).alias("last_time"),
        )
    )
    dates = sequence(lit(start_date).cast("date"), lit(today).cast("date"))
    date_spine = read_table(spark, data_dir, "gyms").select(
        "gym_name", explode(dates).alias("obs_date")
    )
    return date_spine.join(daily_coverage, ["gym_name", "obs_date"], "left").fillna(
        0, "n_times"
    )


def latest_reading_per_gym(
    spark: SparkSession, data_dir: str, *, as_of: str | None = None
) -> DataFrame:
    """Return each gym's latest reading and weather, with its lag in minutes behind ``as_of`` or the latest of any gym."""
    latest_readings = read_latest_readings(spark, data_dir, as_of)
    return latest_readings.withColumn("age_minutes", minutes_between("ts", "now")).drop(
        "now"
    )


def nearby_quieter_gyms(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 3,
    max_km: float = 25,
    max_age_minutes: int = 60,
    as_of: str | None = None,
) -> DataFrame:
    """Return each gym's ``top`` nearest gyms within ``max_km`` with a lower current load, breaking ties by name.

    Only gyms with valid coordinates and a latest reading that is fresh and not all zeros are considered.
    """
    latest_readings = latest_reading_per_gym(spark, data_dir, as_of=as_of)
    eligible_gyms = materialize(
        latest_readings.filter(
            (col("age_minutes") <= max_age_minutes) & is_nonzero("occupancy")
        )
        .join(gym_map_points(spark, data_dir), "gym_name")
        .select(
            col("gym_name").alias("name"),
            "lat",
            "lon",
            first_number("occupancy").alias("value"),
        )
    )
    return find_nearest_with_lower_value(eligible_gyms, top, max_km).selectExpr(
        "name AS gym_name",
        "rank_no",
        "other_name AS other_gym",
        "distance_km",
        "value AS own_load",
        "other_value AS other_load",
    )


def day_series_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    days_back: int = SELECTABLE_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Return the selectable days in wide format for download: one row per reading and one column per area."""
    recent_readings = read_recent_readings(spark, data_dir, days_back, as_of)
    return with_date_and_minute(
        areas_as_columns(recent_readings, read_table(spark, data_dir, "area_rules"))
    ).select(
        "row_id",
        "gym_name",
        "obs_date",
        format_minute_of_day("minute").alias("time_of_day"),
        *AREA_NAMES,
    )


def weekday_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the weekday means to one column per area, with nulls for areas a gym does not have."""
    profile = weekday_profile(read_area_readings(spark, data_dir))
    return to_wide(
        profile, ["gym_name", "weekday", "time_of_day"], "mean_occupancy", AREA_NAMES
    )


def queue_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy log's mean occupancy, queue length and temperature, rounded to integers.

    There is one row per gym, weekday, time of day and metric. A metric without values has a null mean.
    """
    metrics = ("occupancy", "waiting", "weather_temp")
    agg_exprs = (
        expr(
            f"struct(count({metric}) AS n_values, try_cast(rint(avg({metric})) AS bigint) AS mean_value) AS {metric}"
        )
        for metric in metrics
    )
    return (
        with_week_position(read_legacy_rows(spark, data_dir))
        .groupBy("gym_name", "weekday", "minute")
        .agg(*agg_exprs)
        .withColumn("time_of_day", format_minute_of_day("minute"))
        .unpivot(["gym_name", "weekday", "time_of_day"], metrics, "metric", "summary")
        .select("gym_name", "weekday", "time_of_day", "metric", "summary.*")
    )
