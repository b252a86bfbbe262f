"""Parse, validate and deduplicate raw log rows."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    struct,
    substring,
    to_date,
    xxhash64,
)

from chalkline.functions.clock import format_log_time, parse_log_time
from chalkline.functions.columns import nan_as_null
from chalkline.functions.readings import is_valid_reading, assert_valid_reading
from chalkline.operators.computed import with_computed_column
from chalkline.operators.latest import deduplicate_latest
from chalkline.operators.membership import might_contain_tag, bloom_filter_word
from chalkline.sources.scratch import materialize

DATE_BUCKET_COLUMNS = ("obs_date", "piece")


def with_timestamp(log: DataFrame) -> DataFrame:
    """Add ``ts``, parsed from ``obs_time``; malformed values become null."""
    return with_computed_column(log, "ts", parse_log_time("obs_time"))


def filter_valid_timestamps(log: DataFrame) -> DataFrame:
    """Return the rows with a valid timestamp, adding ``ts``."""
    return with_timestamp(log).filter("ts IS NOT NULL")


def filter_invalid_timestamps(log: DataFrame) -> DataFrame:
    """Return the rows with a null or malformed timestamp, unchanged."""
    return log.filter(parse_log_time("obs_time").isNull())


def filter_valid_readings(log: DataFrame, strict: bool = False) -> DataFrame:
    """Return the rows with a valid timestamp and reading, adding ``ts``. Duplicates are kept.

    With ``strict``, a null or malformed reading fails the task instead of being skipped.
    The error includes its ``row_id`` and raw value.
    """
    return filter_valid_timestamps(
        log.filter(
            assert_valid_reading("occupancy", "row_id")
            if strict
            else is_valid_reading("occupancy")
        )
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_as_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def repartition_by_date_bucket(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add and repartition by ``DATE_BUCKET_COLUMNS``, splitting each date of ``time_col`` into one bucket per core.

    Rows with the same gym and timestamp share a bucket, so neither grouping by ``DATE_BUCKET_COLUMNS``,
    gym and timestamp nor a date-partitioned write needs another shuffle.
    """
    bucket = pmod(
        xxhash64(time_col, "gym_name"),
        lit(df.sparkSession.sparkContext.defaultParallelism),
    )
    return df.withColumns(
        dict(zip(DATE_BUCKET_COLUMNS, (to_date(time_col), bucket)))
    ).repartition(*DATE_BUCKET_COLUMNS)


def deduplicate_readings(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the last written row per gym and timestamp, since later writes correct earlier ones.

    ``partition_cols`` are columns derived from the gym and timestamp that ``df`` is already partitioned by.
    """
    return deduplicate_latest(df, ["ts", "gym_name", *partition_cols], by=["row_id"])


def newest_per_gym(readings: DataFrame) -> DataFrame:
    """Return each gym's latest reading and its reading count. Ties go to the last written row.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    newest = F.max(
        struct("ts", "row_id", "occupancy", "weather_temp", "weather_status")
    )
    per_gym = readings.groupBy("gym_name").agg(
        newest.alias("newest"), count("*").alias("n_readings")
    )
    return per_gym.selectExpr(
        "gym_name",
        "newest.row_id",
        "newest.ts",
        "newest.occupancy",
        "newest.weather_temp",
        "newest.weather_status",
        "n_readings",
    )


def prefilter_by_gym_dates(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep the readings that match a ``targets`` row on ``gym_name`` and the date of ``ts``.

    A bounded-size Bloom filter avoids shuffling the readings, but may keep some false positives.
    """

    def hash_gym_date(log_time: Column) -> Column:
        return xxhash64("gym_name", substring(log_time, 1, len("yyyy/MM/dd")))

    target_keys = materialize(
        targets.select(
            hash_gym_date(format_log_time("ts")).alias("_day"),
            lit("wanted").alias("tag"),
        )
    )
    with_word = readings.withColumn("_day", hash_gym_date(col("obs_time"))).withColumn(
        "_word", bloom_filter_word(target_keys, "_day", "tag")
    )
    return with_word.filter(might_contain_tag("_word", "_day", "wanted")).drop(
        "_day", "_word"
    )


def get_latest_date(log: DataFrame) -> datetime.date | None:
    """Return the date of the latest valid reading."""
    # Many rows share a timestamp, so deduplicate first to parse each string only once.
    distinct_times = (
        log.filter(is_valid_reading("occupancy")).select("obs_time").distinct()
    )
    return filter_valid_timestamps(distinct_times).agg(to_date(F.max("ts"))).first()[0]
