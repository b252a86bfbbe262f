"""Point-in-time weather lookup for gyms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, rint

from chalkline.operators.asof import join_as_of
from chalkline.operators.lookup import lookup_join

# Values written to the log when weather data is unavailable.
DEFAULT_TEMP = 0
DEFAULT_STATUS = ""


def has_default_weather() -> Column:
    """Return whether both weather fields are null or default, indicating a failed weather request. Never null."""
    return (coalesce("weather_temp", lit(DEFAULT_TEMP)) == DEFAULT_TEMP) & (
        coalesce("weather_status", lit(DEFAULT_STATUS)) == DEFAULT_STATUS
    )


def with_weather(
    df: DataFrame, gyms: DataFrame, reports: DataFrame, at: str
) -> DataFrame:
    """Add the gym's ``city`` and that city's latest complete weather report at or before the UTC time ``at``.

    The report provides ``report_id``, ``weather_temp`` (whole degrees, rounded half to even) and
    ``weather_status``. Without a city or a report, ``report_id`` is null and the others use the defaults.
    """
    with_city = lookup_join(
        df, gyms.select("gym_name", "city"), ["gym_name"], spread_by=df.columns
    )
    complete_reports = reports.dropna(subset=["temp_c", "sky"])
    with_report = join_as_of(
        with_city,
        complete_reports,
        key="city",
        at=at,
        event_time="reported_at",
        tie_break="report_id",
        name="report",
    )
    weather_columns = {
        "report_id": col("report.report_id"),
        "weather_temp": coalesce(
            rint("report.temp_c").try_cast("int"), lit(DEFAULT_TEMP)
        ),
        "weather_status": coalesce("report.sky", lit(DEFAULT_STATUS)),
    }
    return with_report.withColumns(weather_columns).drop("report")
