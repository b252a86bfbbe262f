"""Test report jobs on a small synthetic dataset against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from chalkline.catalog import JOBS
from tests.odd_tables import NAN, make_board_html
from tests.support import assert_rows_equal, at, collect_sorted_tuples, write_tables

# 14 and 21 October are Mondays. "Two Twin" has two areas: "blocks" and "ropes".
ONE = "One"
TWO = "Two Twin"
IDLE = "Idle"
STRAY = "ONE "
MONDAY = date(2024, 10, 14)
TODAY = date(2024, 10, 21)
HALLS_HTML = make_board_html(("KB Other", "1", "2"), ("KB Twin", "3", "4"))


def make_capture(capture_id, gym, run_at, status, body, fetched_at=None) -> tuple:
    timestamps = at(f"2024-10-21 {run_at}"), at(f"2024-10-21 {fetched_at or run_at}")
    return (
        capture_id,
        gym,
        timestamps[0],
        1,
        "https://page.example",
        timestamps[1],
        status,
        body,
    )


TABLES = {
    "gyms": [
        (ONE, "https://one.example", "Aton", "bar", 50.0, 10.0),
        (TWO, None, "Aton", "board", 50.1, 10.0),
        (IDLE, None, None, None, 91.0, 10.0),
    ],
    "area_rules": [(1, "Twin", ["blocks", "ropes"])],
    "occupancy_log": [
        (1, "2024/10/14 10:00", ONE, "10", 4, "Sunny"),
        (2, "2024/10/14 10:0", ONE, "15", 4, "Sunny"),
        (3, "2024/10/14 11:00", ONE, "8", -1, "Murky"),
        (4, "2024/10/21 10:00", ONE, "20", None, ""),
        (5, "2024/10/21 10:00", TWO, "30/5", 0, "Sunny"),
        (6, "2024/10/21 10:20", TWO, "7", 6, None),
        (7, "soon", STRAY, "", None, None),
    ],
    "legacy_log": [
        (1, "2024/08/12 08:00", ONE, 10.0, 0.0, -2.0, "Sunny"),
        (2, "2024/08/12 08:00", ONE, 20.0, NAN, -3.0, "Sunny"),
        (3, "2024/08/12 08:20", ONE, 30.0, 1.0, 5.0, "Sunny"),
        (4, "2024/08/12 08:30", ONE, 40.0, 1.0, 5.0, "Sunny"),
        (5, "2024/08/12 09:00", ONE, 56.0, 1.0, 5.0, "Murky"),
        (6, "2024/08/13 08:00", ONE, None, None, None, None),
        (7, None, ONE, 1.0, 1.0, 1.0, ""),
    ],
    "page_captures": [
        make_capture(1, ONE, "08:00", 503, None),
        make_capture(2, ONE, "08:00", 200, "width: 40%", fetched_at="08:10"),
        make_capture(2, ONE, "08:00", 200, "width: 40%", fetched_at="08:10"),
        make_capture(3, ONE, "08:19", 200, "width: 0%"),
        make_capture(4, ONE, "03:00", None, None),
        make_capture(5, TWO, "08:00", 200, HALLS_HTML),
        make_capture(6, TWO, "08:20", 200, HALLS_HTML),
    ],
    "view_requests": [
        (1, at("2024-10-21 12:00"), ONE, MONDAY, "Monday"),
        (1, at("2024-10-21 12:00"), ONE, MONDAY, "Monday"),
        (2, at("2024-10-21 12:00"), TWO, TODAY, "Friday"),
        (3, at("2024-10-21 12:00"), IDLE, TODAY, "monday"),
        (4, at("2024-10-20 12:00"), ONE, TODAY, None),
        (5, at("2024-10-20 12:00"), None, None, None),
    ],
    "feature_vocab": list(enumerate(["weather_temp", "time", ONE, "Monday", "Sunny"])),
}
TEN, ELEVEN, TEN_TODAY, LATEST = map(
    at, ["2024-10-14 10", "2024-10-14 11", "2024-10-21 10", "2024-10-21 10:20"]
)

EXPECTED = {
    # The two days span 100 slots, 4 of which have a row. The second day has no complete row to impute from, and
    # 08:00 on the first day is dropped because it has an occupancy but no queue value.
    "repair_report": [(ONE, 7, 5, 1, 1, 96, 1, 51, 49, 42)],
    # The actual values 30, 40 and 56 are estimated as 48, 43 and 35.
    "repair_recovery_check": [(ONE, 3, 1, 2, 14.0)],
    # The long outage spans 36 slots on its first day, six full days of 49 slots, and 9 slots on its last day.
    "outage_spans": [
        (ONE, at("2024-10-14 10:20"), at("2024-10-14 10:40"), 2, 0),
        (ONE, at("2024-10-14 11:20"), at("2024-10-21 09:40"), 339, 6),
    ],
    "duplicate_keys": [(ONE, TEN, 2, 2, 1, 2)],
    "layout_mismatches": [(TWO, 1, 1, 2, 1, LATEST, LATEST)],
    "scrape_health": [
        (ONE, "bar", 4, 2, 1, 3, 1, 2, at("2024-10-21 08:00")),
        (TWO, "board", 2, 0, 0, 2, 2, 0, at("2024-10-21 08:20")),
    ],
    "run_schedule_audit": [(ONE, TODAY, 3, 50, 1, 1, 1), (TWO, TODAY, 2, 49, 0, 0, 0)],
    "board_hall_inventory": [
        ("https://page.example", "Other", 2, 0, at("2024-10-21 08:20")),
        ("https://page.example", "Twin", 2, 2, at("2024-10-21 08:20")),
    ],
    "gym_selector_list": [
        (STRAY, 1, False, None),
        (ONE, 2, True, "https://one.example"),
        (TWO, 3, True, None),
    ],
    "gym_map_points": [(ONE, 50.0, 10.0, 3), (TWO, 50.1, 10.0, 3)],
    # The gyms are 0.1 degrees of latitude apart.
    "nearby_quieter_gyms": [(ONE, 1, TWO, 11.119492664456, 20.0, 7.0)],
    "answer_day_requests": [
        (1, "occupancy", "ok", ["10:00", "11:00"], [15.0, 8.0]),
        (2, "blocks", "ok", ["10:00"], [30.0]),
        (2, "ropes", "ok", ["10:00"], [5.0]),
        (3, "", "no_data", [], []),
        (4, "", "bad_date", [], []),
        (5, "", "unknown_gym", [], []),
    ],
    "answer_weekday_requests": [
        (1, "occupancy", "ok", ["10:00", "11:00"], [15, 8]),
        (2, "", "no_data", [], []),
        *((request_id, "", "bad_weekday", [], []) for request_id in (3, 4, 5)),
    ],
    "weekday_profile_wide": [
        (ONE, 0, "10:00", 15, None, None, None, None),
        (ONE, 0, "11:00", 8, None, None, None, None),
        (TWO, 0, "10:00", None, 30, 5, None, None),
    ],
    "quietest_slots": [
        (ONE, "occupancy", 0, 1, "11:00", 8, 1),
        (ONE, "occupancy", 0, 2, "10:00", 15, 3),
        (TWO, "blocks", 0, 1, "10:00", 30, 1),
        (TWO, "ropes", 0, 1, "10:00", 5, 1),
    ],
    # The mean of 12.5 rounds to 12 (round half to even).
    "today_versus_usual": [
        (ONE, "occupancy", "10:00", 20.0, 2, 12, 8.0),
        (TWO, "blocks", "10:00", 30.0, 0, None, None),
        (TWO, "ropes", "10:00", 5.0, 0, None, None),
    ],
    "usual_opening_hours": [(ONE, 0, 1, "10:00", "11:00")],
    "city_slot_load": [
        ("Aton", TEN, 1, 15.0, 15.0, ONE),
        ("Aton", ELEVEN, 1, 8.0, 8.0, ONE),
        ("Aton", TEN_TODAY, 2, 25.0, 20.0, ONE),
        ("Aton", LATEST, 1, 7.0, 7.0, TWO),
    ],
    # The baseline occupancies of the three sunny readings are 15, 15 and 18.5.
    "occupancy_by_weather": [
        ("Sunny", 0, 3, 55 / 3, 48.5 / 3),
        ("Murky", -5, 1, 8.0, 8.0),
    ],
    # One-hot indices: 2 and 3 for the gyms, 4 for Monday, 5 for Murky and 6 for Sunny.
    "training_features": [
        (1, 10.0, 4, 10.0, "Monday", [2, 4, 6], 7),
        (2, 15.0, 4, 10.0, "Monday", [2, 4, 6], 7),
        (3, 8.0, -1, 11.0, "Monday", [2, 4, 5], 7),
        (4, 20.0, 0, 10.0, "Monday", [2, 4], 7),
        (5, 30.0, 0, 10.0, "Monday", [3, 4, 6], 7),
        (6, 7.0, 6, 10.33, "Monday", [3, 4], 7),
    ],
    "forecast_features": [
        (ONE, at("2024-10-21 10:40"), [0.0, 10.67, 1.0, 1.0, 0.0], ["weather"]),
        (TWO, at("2024-10-21 10:40"), [6.0, 10.67, 0.0, 1.0, 0.0], ["gym", "weather"]),
    ],
    "vocabulary_gaps": [
        ("gym", TWO, 2, TEN_TODAY, LATEST),
        ("weather", "Murky", 1, ELEVEN, ELEVEN),
    ],
    "unregistered_names": [(STRAY, 1, ONE, 1)],
}

# Spot checks for larger results: (total row count, filter condition, expected matching rows).
EXPECTED_SUBSETS = {
    "repair_area_series": (
        4 * 49,
        "area = 'occupancy' AND hour(ts) = 10 AND minute(ts) < 40",
        [
            (ONE, "occupancy", TEN, 15.0, False),
            (ONE, "occupancy", at("2024-10-14 10:20"), 11.5, True),
            (ONE, "occupancy", TEN_TODAY, 20.0, False),
            (ONE, "occupancy", LATEST, 20.0, True),
        ],
    ),
    "null_counts": (
        13,
        "column_name IN ('occupancy', 'waiting', 'weather_status')",
        [
            ("occupancy_log", "occupancy", 7, 0, 1),
            ("occupancy_log", "weather_status", 7, 2, 1),
            ("legacy_log", "occupancy", 7, 1, 0),
            ("legacy_log", "waiting", 7, 2, 0),
            ("legacy_log", "weather_status", 7, 1, 1),
        ],
    ),
    "queue_weather_profile": (
        15,
        "time_of_day = '08:00'",
        [
            (ONE, 0, "08:00", "occupancy", 2, 15),
            (ONE, 0, "08:00", "waiting", 1, 0),
            (ONE, 0, "08:00", "weather_temp", 2, -2),
            *(
                (ONE, 1, "08:00", metric, 0, None)
                for metric in ("occupancy", "waiting", "weather_temp")
            ),
        ],
    ),
    "recent_days_coverage": (
        3 * 31,
        "n_times > 0 OR obs_date <= '2024-09-21' AND gym_name = 'Idle'",
        [
            (ONE, MONDAY, 2, "10:00", "11:00"),
            (ONE, TODAY, 1, "10:00", "10:00"),
            (TWO, TODAY, 2, "10:00", "10:20"),
            (IDLE, date(2024, 9, 21), 0, None, None),
        ],
    ),
    "view_request_counts": (
        12,
        "widget IN ('page', 'date')",
        [
            (TODAY, "page", "all", 3),
            (TODAY, "date", "2024-10-14", 1),
            (TODAY, "date", "2024-10-21", 2),
            (date(2024, 10, 20), "page", "all", 2),
            (date(2024, 10, 20), "date", "2024-10-21", 1),
        ],
    ),
    "slot_grid": (
        100,
        "day(ts) = 12 AND hour(ts) = 8",
        [
            (ONE, at(f"2024-08-12 08:{minute}"), minute != "40")
            for minute in ("00", "20", "40")
        ],
    ),
    "day_series_wide": (
        5,
        "row_id > 3",
        [
            (4, ONE, TODAY, "10:00", 20.0, None, None, None, None),
            (5, TWO, TODAY, "10:00", None, 30.0, 5.0, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_sorted_tuples(job(spark, data_dir)), JOBS[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_report_matches_expected_count_and_subset(spark, data_dir, name):
    expected_count, condition, expected_rows = EXPECTED_SUBSETS[name]
    result_df = JOBS[name](spark, data_dir)
    assert result_df.count() == expected_count
    assert_rows_equal(collect_sorted_tuples(result_df.filter(condition)), expected_rows)


def test_stuck_gauge_streak_ends_at_gap_or_value_change(spark, tmp_path):
    times_by_gym = {
        "frozen": ["08:00", "08:20", "08:40", "09:00", "09:40"],
        "seldom read": ["08:00", "12:00", "17:00", "22:00"],
        "closed": ["08:00", "08:20", "08:40", "09:00"],
    }
    readings = [
        (f"2024/10/21 {time}", gym, "0" if gym == "closed" else "9")
        for gym in times_by_gym
        for time in times_by_gym[gym]
    ]
    log_rows = [
        (row_id, *row, 0, "")
        for row_id, row in enumerate([*readings, ("2024/10/21 07:40", "frozen", "8")])
    ]
    stuck_df = JOBS["stuck_gauges"](
        spark, write_tables(tmp_path, occupancy_log=log_rows)
    )
    assert collect_sorted_tuples(stuck_df) == [
        ("frozen", at("2024-10-21 08:00"), at("2024-10-21 09:00"), "9", 4)
    ]


def test_gym_page_excludes_readings_after_as_of(spark, data_dir, caplog):
    def collect_page_rows(**options) -> list[tuple]:
        return [
            row[:1] + row[2:6]
            for row in collect_sorted_tuples(
                JOBS["one_gym_page"](spark, data_dir, gym=ONE, **options)
            )
        ]

    weekday_means = [
        ("weekday", 1, "10:00", None, 15.0),
        ("weekday", 2, "11:00", None, 8.0),
    ]
    assert collect_page_rows() == [("day", 1, "10:00", 4, 20.0), *weekday_means]
    rows_before_cutoff = [("day", 1, "10:00", 1, 10.0), ("day", 2, "10:00", 2, 15.0)]
    assert collect_page_rows(as_of="2024-10-14 10:59") == [
        *rows_before_cutoff,
        ("weekday", 1, "10:00", None, 12.0),
    ]
    assert not caplog.records
    assert collect_page_rows(date="2024-10-14", weekday="Friday") == [
        *rows_before_cutoff,
        ("day", 3, "11:00", 3, 8.0),
    ]
    assert "no data for the weekday chart" in caplog.text
    for invalid_options in (
        {"date": "2024-10-22"},
        {"date": "2024-09-20"},
        {"weekday": "monday"},
    ):
        with pytest.raises(ValueError):
            collect_page_rows(**invalid_options)
