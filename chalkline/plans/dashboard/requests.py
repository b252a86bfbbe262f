"""Responses and usage counts for dashboard view requests. Redelivered requests are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnull,
    lit,
    to_date,
    weekday,
    when,
)

from chalkline.functions.clock import (
    ceil_to_slot,
    format_minute_of_day,
    minute_of_day,
    weekday_number,
)
from chalkline.operators.areas import split_areas
from chalkline.operators.lookup import lookup_join
from chalkline.operators.observations import deduplicate_readings, filter_valid_readings
from chalkline.operators.profiles import to_curves, weekday_profile
from chalkline.plans.dashboard.publishing import SELECTABLE_DAYS
from chalkline.plans.history.readings import read_readings
from chalkline.sources.tables import read_log, read_table


def _filter_requested_readings(
    readings: DataFrame, requests: DataFrame, join_keys: list[str]
) -> DataFrame:
    return lookup_join(
        readings,
        requests.select(join_keys).distinct(),
        join_keys,
        spread_by=["row_id"],
        how="left_semi",
    )


def _build_responses(
    requests: DataFrame,
    curves: DataFrame,
    join_keys: list[str],
    rejection_reason: Column,
    values_col: str,
) -> DataFrame:
    """Join each request to its curves, which are computed once and shared across requests."""
    validated_requests = requests.withColumns(
        {
            "refusal": rejection_reason,
            "gym_name": when(rejection_reason.isNull(), col("gym_name")),
        }
    )
    return lookup_join(
        validated_requests, curves, join_keys, spread_by=["request_id"]
    ).selectExpr(
        "request_id",
        "coalesce(area, '') AS area",
        "coalesce(refusal, if(times IS NULL, 'no_data', 'ok')) AS outcome",
        "coalesce(times, array()) AS times",
        f"coalesce({values_col}, array()) AS {values_col}",
    )


def answer_day_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy series for each request's selected gym and date, one row per area.

    A request without results produces one row with empty arrays and the reason in ``outcome``:
    ``unknown_gym``, ``bad_date`` for a date outside the selectable range, or ``no_data``.
    """
    join_keys = ["gym_name", "picked_date"]
    requests = read_table(spark, data_dir, "view_requests").drop("picked_weekday")
    is_selectable = (
        datediff(to_date("requested_at"), "picked_date")
        .between(0, SELECTABLE_DAYS)
        .eqNullSafe(True)
    )
    start_date, end_date = (
        requests.filter(is_selectable)
        .agg(F.min("picked_date"), F.max("picked_date"))
        .first()
    )
    dated_readings = filter_valid_readings(
        read_log(spark, data_dir, start_date, end_date)
    ).withColumn("picked_date", to_date("ts"))
    readings = deduplicate_readings(
        _filter_requested_readings(dated_readings, requests, join_keys)
    )
    points = split_areas(
        readings, read_table(spark, data_dir, "area_rules")
    ).withColumns(
        {
            "time_of_day": format_minute_of_day(minute_of_day("ts")),
            "number": col("number").try_cast("double"),
        }
    )
    curves = to_curves(
        points, ["picked_date", "gym_name", "area"], "number", "occupancies"
    )

    registered_gyms = read_table(spark, data_dir, "gyms").select(
        "gym_name", lit(True).alias("registered")
    )
    enriched_requests = lookup_join(
        requests.distinct(), registered_gyms, ["gym_name"], spread_by=["request_id"]
    )
    rejection_reason = when(isnull("registered"), "unknown_gym").when(
        ~is_selectable, "bad_date"
    )
    return _build_responses(
        enriched_requests, curves, join_keys, rejection_reason, "occupancies"
    )


def answer_weekday_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean occupancy curve for each request's selected gym and weekday, one row per area.

    A request without results produces one row with empty arrays and an ``outcome`` of ``bad_weekday`` or ``no_data``.
    """
    join_keys = ["gym_name", "weekday"]
    requests = read_table(spark, data_dir, "view_requests").select(
        "request_id", "gym_name", weekday_number("picked_weekday").alias("weekday")
    )
    readings = _filter_requested_readings(
        read_readings(spark, data_dir).withColumn("weekday", weekday("ts")),
        requests,
        join_keys,
    )
    profile = weekday_profile(
        split_areas(readings, read_table(spark, data_dir, "area_rules"))
    )
    curves = to_curves(profile, [*join_keys, "area"], "mean_occupancy", "means")
    return _build_responses(
        requests.distinct(),
        curves,
        join_keys,
        when(isnull("weekday"), "bad_weekday"),
        "means",
    )


def next_slot_of_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next slot boundary for each visit, when new readings and forecasts are due."""
    visits = (
        read_table(spark, data_dir, "view_requests")
        .select("request_id", "requested_at")
        .distinct()
    )
    next_slots = visits.select(
        "request_id", ceil_to_slot("requested_at").alias("next_slot")
    )
    return next_slots.withColumn(
        "slot_label", format_minute_of_day(minute_of_day("next_slot"))
    )


def view_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily page views and selections of each gym, date and weekday, including invalid selections."""
    selections = (
        read_table(spark, data_dir, "view_requests")
        .distinct()
        .selectExpr(
            "to_date(requested_at) AS visit_date",
            "'all' AS page",
            "gym_name AS gym",
            "string(picked_date) AS date",
            "picked_weekday AS weekday",
        )
        .unpivot("visit_date", None, "widget", "choice")
        .filter("choice IS NOT NULL")
    )
    return selections.groupBy("visit_date", "widget", "choice").agg(
        count("*").alias("n_requests")
    )
