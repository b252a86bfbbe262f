import datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from chalkline.functions import clock
from chalkline.functions.clock import DailyWindow
from tests.odd_tables import BAD_TIMES
from tests.support import at, configured, evaluate

TIMESTAMP_SCHEMA = "ts timestamp_ntz"
MIDNIGHT = at("2024-10-26")


def test_parses_single_digit_hours_and_minutes(spark):
    raw_times = ["2024/10/26 07:0", "2024/10/26 7:05", "2024/02/29 23:59"]
    expected = [at("2024-10-26 07:00"), at("2024-10-26 07:05"), at("2024-02-29 23:59")]
    assert (
        evaluate(spark, "text string", raw_times, clock.parse_log_time("text"))
        == expected
    )


def test_malformed_timestamps_parse_to_null(spark):
    assert set(
        evaluate(spark, "text string", BAD_TIMES, clock.parse_log_time("text"))
    ) == {None}


@pytest.mark.parametrize(
    "stay_in_hour, slots", [(True, (0, 20, 40)), (False, (0, 20, 40, 60))]
)
def test_rounds_every_minute_to_nearest_slot(spark, stay_in_hour, slots):
    hour_start = at("2024-10-26 23:00")
    timestamps = [
        hour_start + datetime.timedelta(minutes=minute, seconds=59)
        for minute in range(60)
    ]
    nearest_slots = [
        min(slots, key=lambda slot: abs(slot - minute)) for minute in range(60)
    ]
    expected = [
        hour_start + datetime.timedelta(minutes=minute) for minute in nearest_slots
    ]
    assert (
        evaluate(
            spark, TIMESTAMP_SCHEMA, timestamps, clock.round_to_slot("ts", stay_in_hour)
        )
        == expected
    )


def test_ceil_to_slot_leaves_exact_boundary_unchanged(spark):
    timestamps = [
        at("2024-10-26 23:40"),
        at("2024-10-26 23:40:00.000001"),
        at("1969-12-31 23:39:59"),
    ]
    expected = [at("2024-10-26 23:40"), at("2024-10-27 00:00"), at("1969-12-31 23:40")]
    assert (
        evaluate(spark, TIMESTAMP_SCHEMA, timestamps, clock.ceil_to_slot("ts"))
        == expected
    )


def test_decimal_hour_and_formatted_time_for_every_minute_of_day(spark):
    timestamps = [
        MIDNIGHT + datetime.timedelta(minutes=minute) for minute in range(1440)
    ]
    struct_col = struct(
        clock.decimal_hour("ts"), clock.format_minute_of_day(clock.minute_of_day("ts"))
    )
    actual = evaluate(spark, TIMESTAMP_SCHEMA, timestamps, struct_col)
    assert [tuple(pair) for pair in actual] == [
        (round(t.hour + t.minute / 60, 2), f"{t:%H:%M}") for t in timestamps
    ]


def test_two_utc_times_map_to_same_local_time_at_dst_end(spark):
    utc_times = [at("2024-10-27 00:30"), at("2024-10-27 01:30")]
    assert (
        evaluate(spark, TIMESTAMP_SCHEMA, utc_times, clock.to_local("ts"))
        == [at("2024-10-27 02:30")] * 2
    )


def test_to_utc_resolves_ambiguous_and_nonexistent_local_times(spark):
    local_times = [at("2024-10-27 02:30"), at("2024-03-31 02:30")]
    assert evaluate(spark, TIMESTAMP_SCHEMA, local_times, clock.to_utc("ts")) == [
        at("2024-10-27 00:30"),
        at("2024-03-31 01:30"),
    ]


def test_results_are_independent_of_session_time_zone(spark):
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        struct_col = struct(
            clock.format_log_time("ts"),
            clock.minutes_between(clock.timestamp_at_minute("ts", lit(0)), "ts"),
        )
        assert tuple(
            evaluate(spark, TIMESTAMP_SCHEMA, [at("2024-03-31 02:30")], struct_col)[0]
        ) == ("2024/03/31 02:30", 150)


@pytest.mark.parametrize(
    "start, end, minutes",
    [
        ("07:00", "07:02", [420, 421, 422]),
        ("23:58", "00:01", [0, 1, 1438, 1439]),
        ("12:00", "12:00", [720]),
    ],
)
def test_daily_window_bounds_are_inclusive(spark, start, end, minutes):
    in_window_df = spark.range(1440).filter(
        DailyWindow.between(start, end).contains(col("id"))
    )
    assert [row.id for row in in_window_df.collect()] == minutes


@pytest.mark.parametrize(
    "text", ["7:20", "24:00", "07:60", "0720", "07:20 ", "07:20\n", "٠٧:20", "", None]
)
def test_daily_window_rejects_invalid_time_format(text):
    with pytest.raises(ValueError, match="HH:MM"):
        DailyWindow.between(text, "23:40")
