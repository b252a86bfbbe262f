"""Test individual scrapers and repair steps on synthetic pages and rows against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from chalkline.catalog import JOBS
from tests.odd_tables import NAN, make_board_html, counters
from tests.support import assert_rows_equal, at, collect_sorted_tuples, write_tables

# The first run is during daylight saving time (DST); the second is later that night, after DST ends.
RUN = at("2024-10-26 21:10:59")
NIGHT_RUN = at("2024-10-27 01:51")
PAGES = [
    ("json", RUN, 1, 200, '{"percent": 100, "queue": 3}'),
    ("json", NIGHT_RUN, 1, 500, "{}"),
    ("json", NIGHT_RUN, 2, 200, '<img style="margin-left:37.9%">'),
    ("pointer", RUN, 1, 200, '<div class="pointer-image" style="left: 021%">'),
    (
        "pointer",
        NIGHT_RUN,
        1,
        200,
        '<div class="pointer-image" style="left: 2147483648%">',
    ),
    ("bar", RUN, 2, 200, "width: 5.5%"),
    ("bar", RUN, 1, 200, "width: 40%"),
    (
        "board",
        RUN,
        1,
        200,
        make_board_html(("KB other", "1", "2"), ("KB board", "3", "4")),
    ),
    ("counter", RUN, 1, 200, counters("29", "71")),
    ("counter", NIGHT_RUN, 1, 200, counters("9" * 20, "9" * 20)),
    ("frame", RUN, 1, 200, '<iframe src="2">'),
    ("frame", RUN, 2, 200, "left: 44%"),
]


def make_timestamp(time: str):
    return at(f"2024-08-12 {time}")


# Six complete rows with occupancy rising from 10 by 10 per hour, a gap at 10:00 and an empty row before opening.
ANCHORS = {
    "08:00": 10.0,
    "08:30": 15.0,
    "09:00": 20.0,
    "11:00": 40.0,
    "12:00": 50.0,
    "13:00": 60.0,
}
ROWS = [
    (time, occupancy, 0.0, 5.0, "Sunny" if time < "10" else "Murky")
    for time, occupancy in ANCHORS.items()
]
ROWS += [("10:00", None, 9.0, 9.0, "Hazy"), ("06:05", None, None, None, None)]

TABLES = {
    "gyms": [
        (name, None, None, name, None, None)
        for name in dict.fromkeys(page[0] for page in PAGES)
    ],
    "page_captures": [
        (
            capture_id,
            gym,
            run_at,
            request_no,
            f"https://gym.example/{request_no}",
            run_at,
            status,
            body,
        )
        for capture_id, (gym, run_at, request_no, status, body) in enumerate(PAGES)
    ],
    "endpoint_rules": [
        (2, "bar", "bar", ["narrow"]),
        (1, "bar", "a", ["broad"]),
        (3, "pointer", "bar", ["other"]),
    ],
    "legacy_log": [
        (
            row_id,
            f"2024/08/12 {time}",
            "A",
            NAN if occupancy is None else occupancy,
            *values,
        )
        for row_id, (time, occupancy, *values) in enumerate(ROWS)
    ],
}
LOG_ROWS_BY_TIME = {
    make_timestamp(time): (row_id, *values)
    for row_id, (time, *values) in enumerate(ROWS)
}
SLOTS = [
    make_timestamp("07:20") + timedelta(minutes=20 * slot_index)
    for slot_index in range(50)
]

EXPECTED = {
    "extract_json_gauge": [("json", RUN, "100.3", 3), ("json", NIGHT_RUN, "37", 0)],
    "extract_pointer_gauge": [("pointer", RUN, 21), ("pointer", NIGHT_RUN, None)],
    "extract_bar_areas": [("bar", RUN, "40/5.5", 2)],
    "extract_hall_board": [("board", RUN, "board", "4/3")],
    "extract_capacity_counters": [
        ("counter", RUN, 29, 71, 28),
        ("counter", NIGHT_RUN, None, None, 50),
    ],
    "extract_framed_gauge": [("frame", RUN, "https://gym.example/2", 44)],
    "resolve_endpoints": [
        ("bar", "bar", 1, ["broad"], 2),
        ("pointer", "pointer", None, [], 0),
    ],
    "snap_runs_to_slots": [
        (
            RUN,
            at("2024-10-26 23:10:59"),
            at("2024-10-26 23:00"),
            "2024/10/26 23:00",
            True,
            6,
        ),
        (
            NIGHT_RUN,
            at("2024-10-27 02:51"),
            at("2024-10-27 02:40"),
            "2024/10/27 02:40",
            False,
            3,
        ),
    ],
    "off_grid_rows": [
        (1, "A", make_timestamp("08:30"), "between_slots", 10, 2),
        (7, "A", make_timestamp("06:05"), "outside_window", 5, 2),
    ],
    "add_missing_slots": [
        ("A", ts, *LOG_ROWS_BY_TIME.get(ts, [None] * 5))
        for ts in {*SLOTS, *LOG_ROWS_BY_TIME}
    ],
    "remove_off_grid": [
        (row_id, "A", ts, *values)
        for ts, (row_id, *values) in LOG_ROWS_BY_TIME.items()
        if row_id not in (1, 7)
    ],
    # Linear extrapolation gives -9 at 06:05, which is clamped to 0.
    "fill_null_readings": [
        *(("A", make_timestamp(time), *values, "kept") for time, *values in ROWS[:6]),
        ("A", make_timestamp("10:00"), 30.0, 0.0, 5.0, "Sunny", "line"),
        ("A", make_timestamp("06:05"), 0.0, 0.0, 5.0, "Sunny", "line"),
    ],
    # Multiples of 25 minutes from 08:20 to 21:40.
    "resample_series": [
        (
            "A",
            make_timestamp("00:00") + timedelta(minutes=minute),
            float(round(minute / 6 - 70)),
            0.0,
            5.0,
            status,
        )
        for minute in range(500, 1301, 25)
        for status in ["Sunny" if minute < 660 else "Murky"]
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("steps"), **TABLES)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_sorted_tuples(job(spark, data_dir)), JOBS[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_step_matches_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])
