"""Chart data for a single gym's dashboard page."""

import datetime
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from chalkline.forecasting.model import Model
from chalkline.functions.clock import (
    WEEKDAY_NAMES,
    format_minute_of_day,
    minute_of_day,
    parse_local_datetime,
    timestamp_ntz_literal,
)
from chalkline.operators.areas import split_areas, with_layout
from chalkline.operators.numbering import add_row_numbers
from chalkline.operators.observations import newest_per_gym
from chalkline.operators.profiles import weekday_profile
from chalkline.plans.dashboard.publishing import SELECTABLE_DAYS
from chalkline.plans.forecast.prediction import predict_remaining_slots
from chalkline.plans.history.readings import resolve_current_date, read_readings
from chalkline.sources.tables import read_table

logger = logging.getLogger(__name__)


def one_gym_page(
    spark: SparkSession,
    data_dir: str,
    *,
    gym: str,
    as_of: str | None = None,
    date: str | None = None,
    weekday: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Return a gym's URL and the points of two charts: readings for one date and means for one weekday.

    ``date`` (``2024-10-18``) and ``weekday`` (``Tuesday``) default to the current day, and the
    date must be in the selectable range. ``point_no`` numbers the points of each ``chart`` and area in
    time order. A chart without data produces no rows and logs a warning.

    If ``model_path`` points to a saved model, today's page includes a third chart: the forecast for the
    remaining slots. It is assigned to the gym's first area, which is the default training label.
    """
    today = resolve_current_date(spark, data_dir, as_of) or datetime.date.today()
    selected_date = datetime.date.fromisoformat(date) if date else today
    if not 0 <= (today - selected_date).days <= SELECTABLE_DAYS:
        raise ValueError(
            f"the date must be {today} or at most {SELECTABLE_DAYS} days before it, not {selected_date}"
        )
    if weekday not in (None, *WEEKDAY_NAMES):
        raise ValueError(
            f"the weekday must be one of {', '.join(WEEKDAY_NAMES)}, not {weekday!r}"
        )

    def read_gym_area_readings(cutoff: str | None, **date_filters) -> DataFrame:
        readings = read_readings(spark, data_dir, cutoff, **date_filters).filter(
            col("gym_name") == gym
        )
        return split_areas(readings, read_table(spark, data_dir, "area_rules"))

    day_chart = read_gym_area_readings(
        as_of if selected_date == today else str(selected_date), first=selected_date
    ).select(
        lit("day").alias("chart"),
        "area",
        format_minute_of_day(minute_of_day("ts")).alias("time_of_day"),
        "row_id",
        col("number").try_cast("double").alias("occupancy"),
    )
    means = weekday_profile(
        read_gym_area_readings(
            as_of, weekday=WEEKDAY_NAMES.index(weekday) if weekday else today.weekday()
        )
    )
    weekday_chart = means.selectExpr(
        "'weekday'", "area", "time_of_day", "bigint(NULL)", "double(mean_occupancy)"
    )
    charts = {"day": day_chart, "weekday": weekday_chart}
    if model_path and selected_date == today:
        charts["forecast"] = _build_forecast_chart(
            spark, data_dir, Model.load(spark, model_path), gym, today, as_of
        )
    sorted_points = reduce(DataFrame.union, charts.values()).orderBy(
        "chart", "area", "time_of_day", "row_id"
    )
    points, _ = add_row_numbers(sorted_points, "place")

    curves = points.groupBy("chart", "area").agg(F.min("place").alias("first_place"))
    for chart in sorted(charts.keys() - {curve.chart for curve in curves.collect()}):
        logger.warning("there is no data for the %s chart of %s", chart, gym)
    url = (
        read_table(spark, data_dir, "gyms")
        .filter(col("gym_name") == gym)
        .agg(F.max("url"))
        .scalar()
    )
    point_no = (col("place") - col("first_place") + 1).alias("point_no")
    return points.join(curves, ["chart", "area"]).select(
        "chart",
        "area",
        point_no,
        "time_of_day",
        "row_id",
        "occupancy",
        url.alias("url"),
    )


def _build_forecast_chart(
    spark: SparkSession,
    data_dir: str,
    saved_model: Model,
    gym: str,
    today: datetime.date,
    as_of: str | None,
) -> DataFrame:
    latest_ts = read_readings(spark, data_dir, first=today).agg(F.max("ts")).scalar()
    latest_reading = newest_per_gym(
        read_readings(spark, data_dir, as_of).filter(col("gym_name") == gym)
    )
    reading_with_now = latest_reading.withColumn(
        "now",
        timestamp_ntz_literal(parse_local_datetime(as_of)) if as_of else latest_ts,
    )
    return with_layout(
        predict_remaining_slots(reading_with_now, saved_model),
        read_table(spark, data_dir, "area_rules"),
    ).select(
        lit("forecast"),
        get("area_names", 0),
        format_minute_of_day(minute_of_day("target_ts")),
        lit(None).cast("bigint"),
        col("prediction").cast("double"),
    )
