"""Occupancy analytics by time, location and weather."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    expr,
    floor,
    hour,
    lit,
    max_by,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    weekday,
    xxhash64,
)

from chalkline.functions.clock import format_minute_of_day
from chalkline.functions.readings import (
    parse_exact_number,
    exact_sum,
    is_nonzero,
    rounded_mean,
)
from chalkline.operators.areas import split_areas
from chalkline.operators.grid import OPENING_GRID, filter_on_grid, with_date_and_minute
from chalkline.operators.lookup import lookup_join
from chalkline.operators.profiles import weekday_profile
from chalkline.plans.history.readings import (
    resolve_current_date,
    read_loads,
    read_readings,
)
from chalkline.sources.tables import read_table

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# A theta sketch with 2 ** 14 entries estimates distinct counts with a standard error below 1%.
SKETCH_BITS = 14


def quietest_slots(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Return the ``top`` slots with the lowest mean occupancy per gym, area and weekday.

    Ties go to the earlier slot. All-zero readings are excluded to avoid recommending a closed gym.
    """
    open_readings = filter_on_grid(
        read_readings(spark, data_dir).filter(is_nonzero("occupancy")), OPENING_GRID
    )
    profile = weekday_profile(
        split_areas(open_readings, read_table(spark, data_dir, "area_rules"))
    )
    curve_window = Window.partitionBy("gym_name", "area", "weekday")
    rank_window = curve_window.orderBy(asc_nulls_last("mean_occupancy"), "time_of_day")
    return (
        profile.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .select(
            "gym_name",
            "area",
            "weekday",
            "rank_no",
            "time_of_day",
            "mean_occupancy",
            "n_readings",
        )
    )


def usual_opening_hours(
    spark: SparkSession, data_dir: str, *, as_of: str | None = None
) -> DataFrame:
    """Estimate opening hours as the median first and last occupied slot per gym and weekday.

    This helps distinguish closed hours from missing data. Today is excluded because it may be incomplete.
    For an even number of days, the median uses the earlier opening and the later closing time.
    """
    today = lit(resolve_current_date(spark, data_dir, as_of)).cast("date")
    open_readings = filter_on_grid(
        read_readings(spark, data_dir, as_of).filter(is_nonzero("occupancy")),
        OPENING_GRID,
    )
    return (
        with_date_and_minute(open_readings)
        .filter(col("obs_date") < today)
        .groupBy("gym_name", "obs_date")
        .agg(F.min("minute").alias("opened"), F.max("minute").alias("closed"))
        .groupBy("gym_name", weekday("obs_date").alias("weekday"))
        .agg(
            count("*").alias("n_days"),
            format_minute_of_day(
                expr("sort_array(collect_list(opened))[int((count(*) - 1) / 2)]")
            ).alias("opens"),
            format_minute_of_day(
                expr("sort_array(collect_list(closed))[int(count(*) / 2)]")
            ).alias("closes"),
        )
    )


def today_versus_usual(
    spark: SparkSession, data_dir: str, *, as_of: str | None = None
) -> DataFrame:
    """Compare today's last-written occupancy per gym, area and time with the historical mean for that weekday.

    ``usual`` and ``difference`` are null for times with no earlier readings.
    """
    today = resolve_current_date(spark, data_dir, as_of)
    weekday_readings = read_readings(
        spark, data_dir, as_of, weekday=today and today.weekday()
    )
    dated_readings = with_date_and_minute(weekday_readings).withColumn(
        "days_ago", datediff(lit(today).cast("date"), "obs_date")
    )
    area_readings = split_areas(
        dated_readings, read_table(spark, data_dir, "area_rules")
    )
    slot_stats = area_readings.groupBy("gym_name", "area", "minute").agg(
        expr(
            "max_by(try_cast(number AS double), if(days_ago = 0, row_id, NULL)) AS occupancy"
        ),
        expr("count_if(days_ago > 0) AS n_earlier"),
        exact_sum(parse_exact_number(expr("if(days_ago > 0, number, '0')"))).alias(
            "total_earlier"
        ),
    )
    return (
        slot_stats.filter("occupancy IS NOT NULL")
        .withColumns(
            {
                "time_of_day": format_minute_of_day("minute"),
                "usual": rounded_mean("total_earlier", "n_earlier"),
            }
        )
        .withColumn("difference", col("occupancy") - col("usual"))
        .select(
            "gym_name",
            "area",
            "time_of_day",
            "occupancy",
            "n_earlier",
            "usual",
            "difference",
        )
    )


def city_slot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean load of registered gyms and the quietest gym per city and timestamp, breaking ties by name."""
    loads = (
        read_loads(spark, data_dir)
        .groupBy("ts", "gym_name")
        .agg(max_by("load", "row_id").alias("load"))
    )
    cities = (
        read_table(spark, data_dir, "gyms")
        .select("gym_name", "city")
        .filter("city IS NOT NULL")
    )
    return (
        lookup_join(loads, cities, ["gym_name"], spread_by=["ts"], how="inner")
        .groupBy("ts", "city")
        .agg(
            expr("count(*) AS n_gyms"),
            expr("avg(load) AS mean_load"),
            expr("min(load) AS min_load"),
            expr("min(struct(load, gym_name)).gym_name AS quietest_gym"),
        )
        .select("city", "ts", "n_gyms", "mean_load", "min_load", "quietest_gym")
    )


def occupancy_by_weather(
    spark: SparkSession, data_dir: str, *, band_degrees: int = 5
) -> DataFrame:
    """Return the mean load and mean baseline load per weather status and temperature band.

    A reading's baseline is its gym's mean for that weekday and hour across all weather conditions,
    which controls for when and where each condition occurs.
    """
    temp_band = (floor(col("weather_temp") / band_degrees) * band_degrees).try_cast(
        "int"
    )
    load_stats = (
        read_loads(spark, data_dir)
        .withColumns(
            {"weekday": weekday("ts"), "hour": hour("ts"), "temp_band": temp_band}
        )
        .groupBy("gym_name", "weekday", "hour", "weather_status", "temp_band")
        .agg(count("*").alias("n"), F.sum("load").alias("total"))
    )
    # Pre-aggregation limits each window partition to one row per weather condition, regardless of log volume.
    baseline_window = Window.partitionBy("hour", "weekday", "gym_name")
    return (
        load_stats.withColumn(
            "usual",
            F.sum("total").over(baseline_window) / F.sum("n").over(baseline_window),
        )
        .filter("temp_band IS NOT NULL AND weather_status != ''")
        .groupBy("weather_status", "temp_band")
        .agg(
            expr("sum(n) AS n_readings"),
            expr("sum(total) / sum(n) AS mean_load"),
            expr("sum(usual * n) / sum(n) AS mean_usual"),
        )
    )


def approx_occupancy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th, 50th and 90th load percentiles per gym, weekday and hour."""
    percentiles = percentile_approx("load", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        read_loads(spark, data_dir)
        .groupBy(
            hour("ts").alias("clock_hour"), weekday("ts").alias("weekday"), "gym_name"
        )
        .agg(count("*").alias("n_readings"), percentiles.alias("bands"))
        .selectExpr(
            "gym_name",
            "weekday",
            "clock_hour",
            "n_readings",
            "bands[0] AS p10",
            "bands[1] AS p50",
            "bands[2] AS p90",
        )
    )


def approx_reporting_gyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting gyms per day, per week (starting Monday) and overall.

    The log is scanned once to build daily theta sketches, which are merged for the weekly and
    overall counts. An estimate depends only on the set of gyms, not on row count or order.
    """
    daily_sketches = (
        read_readings(spark, data_dir)
        .groupBy(to_date("ts").alias("obs_date"))
        .agg(
            count("*").alias("n"),
            theta_sketch_agg(xxhash64("gym_name"), SKETCH_BITS).alias("gyms"),
        )
    )
    periods_expr = "stack(3, 'day', obs_date, 'week', date_sub(obs_date, weekday(obs_date)), 'all', NULL) AS (grain, start)"
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "start")
        .agg(
            expr("coalesce(start, min(obs_date)) AS period_start"),
            expr("sum(n) AS n_readings"),
            theta_sketch_estimate(theta_union_agg("gyms", SKETCH_BITS)).alias(
                "approx_gyms"
            ),
        )
        .drop("start")
    )
