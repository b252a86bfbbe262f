"""Readers for the current log, shared by most reports.

``as_of`` is the reference time in local time, such as ``2024-10-18 18:20``, or a date for
the end of that day. Later rows are excluded. It defaults to the time of the log's latest
valid reading, so that results are reproducible.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chalkline.functions.clock import parse_local_datetime, timestamp_ntz_literal
from chalkline.functions.readings import first_number
from chalkline.operators.areas import split_areas
from chalkline.operators.observations import (
    get_latest_date,
    prefilter_by_gym_dates,
    newest_per_gym,
    filter_valid_readings,
)
from chalkline.sources.scratch import materialize
from chalkline.sources.tables import read_log, read_table, list_stored_log_dates


def read_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: str | None = None,
    *,
    first: datetime.date | None = None,
    weekday: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read log rows with a valid timestamp and reading, adding the parsed ``ts``. Duplicates are kept.

    ``first`` is the earliest date to read, and ``weekday`` (Monday is 0) filters to one day of the week.
    With ``strict``, a malformed reading in the scanned rows raises an error.
    """
    cutoff = parse_local_datetime(as_of) if as_of else None
    readings = filter_valid_readings(
        read_log(spark, data_dir, first, cutoff and cutoff.date(), weekday), strict
    )
    if cutoff:
        readings = readings.filter(col("ts") <= timestamp_ntz_literal(cutoff))
    return readings if weekday is None else readings.filter(F.weekday("ts") == weekday)


def resolve_current_date(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> datetime.date | None:
    """Return the date of ``as_of``, defaulting to the latest reading's date, or None if there are no readings.

    Older partitions are scanned only if the latest has no valid readings.
    """
    if as_of:
        return parse_local_datetime(as_of).date()
    for start_date in (*reversed(list_stored_log_dates(spark, data_dir)), None):
        if latest_date := get_latest_date(read_log(spark, data_dir, start_date)):
            return latest_date
    return None


def subtract_days(base_date: datetime.date | None, days: int) -> datetime.date | None:
    """Subtract ``days`` from ``base_date``, clamping at ``datetime.date.min``."""
    return base_date and datetime.date.fromordinal(max(base_date.toordinal() - days, 1))


def read_recent_readings(
    spark: SparkSession,
    data_dir: str,
    days_back: int,
    as_of: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read valid readings for the reference date and the preceding ``days_back`` days."""
    start_date = subtract_days(resolve_current_date(spark, data_dir, as_of), days_back)
    return read_readings(spark, data_dir, as_of, first=start_date, strict=strict)


def read_latest_readings(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Return each gym's latest reading, with the reference time as ``now``. The last written row wins ties."""
    readings = read_readings(spark, data_dir, as_of)
    # max(ts) uses a hash aggregate, but selecting a whole row needs a sort, so prefilter to each gym's latest date.
    candidates = prefilter_by_gym_dates(
        readings, readings.groupBy("gym_name").agg(F.max("ts").alias("ts"))
    )
    latest = materialize(newest_per_gym(candidates).drop("n_readings"))
    return latest.withColumn(
        "now",
        (
            timestamp_ntz_literal(parse_local_datetime(as_of))
            if as_of
            else latest.agg(F.max("ts")).scalar()
        ),
    )


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid readings and add ``load``, the reading's first number, used to compare gyms across layouts."""
    return read_readings(spark, data_dir).withColumn("load", first_number("occupancy"))


def read_area_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid readings and explode them into one row per ``area`` with its ``number``."""
    return split_areas(
        read_readings(spark, data_dir), read_table(spark, data_dir, "area_rules")
    )
