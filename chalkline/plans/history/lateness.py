"""Lateness profile of the log's readings, used to choose the allowed lateness for streaming windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    greatest,
    grouping,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from chalkline.functions.clock import to_event_time, floor_to_slot
from chalkline.operators.running import with_preceding_max, with_preceding_sum
from chalkline.plans.history.readings import read_readings
from chalkline.sources.scratch import materialize


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much historical data ``stream_closed_windows`` would drop at each allowed lateness.

    Returns one row per ``lateness_minutes`` (a whole number of slots) that is the minimum needed to
    guarantee some reading is included; ``n_rows`` counts those readings. At that setting, at most
    ``n_late`` readings (``late_share`` of the total) are late and at most ``n_short_windows`` gym windows
    are incomplete. These bounds hold for any batching, as they assume the watermark advances after every reading.
    """
    required_lateness = col("lateness_minutes")
    # Nearly all readings are on time and only need counting, so track windows for late readings only.
    late_window = when(required_lateness > 0, struct("gym_name", "window_start")).alias(
        "late_window"
    )
    readings = read_readings(spark, data_dir).select("row_id", "gym_name", "ts")
    lateness_df = with_required_lateness(readings).select(
        required_lateness, required_lateness.alias("step"), late_window
    )
    # A single aggregation counts readings per lateness value and finds the maximum lateness per late window.
    grouped = lateness_df.groupingSets(
        [["step"], ["late_window"]], "step", "late_window"
    ).agg(
        F.max(required_lateness).alias("lateness_minutes"),
        when(grouping("step") == 0, count("*")).alias("n_rows"),
    )
    agg_exprs = F.sum("n_rows").alias("n_rows"), count("late_window").alias("n_windows")
    histogram = materialize(grouped.groupBy(required_lateness).agg(*agg_exprs))
    n_readings = histogram.agg(zeroifnull(F.sum("n_rows"))).first()[0]
    return with_preceding_sum(
        histogram, -required_lateness, n_late="n_rows", n_short_windows="n_windows"
    ).select(
        required_lateness,
        "n_rows",
        zeroifnull("n_late").alias("n_late"),
        try_divide(zeroifnull("n_late"), lit(n_readings)).alias("late_share"),
        zeroifnull("n_short_windows").alias("n_short_windows"),
    )


def with_required_lateness(readings: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``lateness_minutes``, its lag behind the latest window of any lower ``row_id``.

    Only a window's first reading can advance the latest window, so there are at most 72 advances
    per day. Each reading finds the preceding advance by binary search over that list, avoiding a shuffle.
    """
    epoch_minute = (unix_seconds(to_event_time("window_start")) / 60).cast("bigint")
    windowed = readings.withColumn("window_start", floor_to_slot("ts"))
    first_arrivals = materialize(
        windowed.groupBy("window_start").agg(F.min("row_id").alias("row_id"))
    )
    running_max = with_preceding_max(
        first_arrivals.select("row_id", epoch_minute.alias("minute")),
        "row_id",
        newest="minute",
    )
    advances = materialize(running_max.filter("newest IS NULL OR minute > newest"))
    sorted_advances = sort_array(collect_list(struct("row_id", "minute")))
    advance_arrays = advances.agg(
        struct(*(sorted_advances[name].alias(name) for name in ("row_id", "minute")))
    ).scalar()

    indexed = windowed.withColumn("_rise", lit(-1))
    advance_index = col("_rise")
    for bit in reversed(range(advances.count().bit_length())):
        candidate_index = advance_index + (1 << bit)
        is_earlier = get(advance_arrays["row_id"], candidate_index) < col("row_id")
        indexed = indexed.withColumn(
            "_rise", when(is_earlier, candidate_index).otherwise(advance_index)
        )
    lag_minutes = greatest(
        get(advance_arrays["minute"], advance_index) - epoch_minute, lit(0)
    )
    return indexed.withColumn("lateness_minutes", lag_minutes).drop("_rise")
