"""Small input tables covering edge cases.

All names, URLs and pages, including the malformed ones, are synthetic test data.
"""

import datetime
import json
import random

from tests.support import at

NAN = float("nan")
PLAIN = "Alder Crag"
DUO = "Birch Twin Walls"
TRIO = "Birch Tower"
QUOTED = 'Zoë, "the" 100% 🧗'
BOARD = "Elm Nordwand Süd"
COUNTER = "Fir Count"
FRAME = "Gum Frame"
METER = "Haw Meter"

GYMS = [
    (PLAIN, "https://alder.example", "Aton", "json", 50.0, 10.0),
    (DUO, "https://twin.example/", "Aton", "bar", 90.0, -180.0),
    (TRIO, None, "Beton", "bar", NAN, 3.0),
    (QUOTED, "https://zoe.example", None, "pointer", 512.4, 9.0),
    (BOARD, "https://elm.example", "Ceton", "board", None, None),
    (COUNTER, "https://fir.example", "Beton", "counter", 50.0, 10.0),
    (FRAME, "https://gum.example/a/b?x=1", "Aton", "frame", -90.0, 180.1),
    (METER, "https://haw.example", "Aton", "meter", 1.0, 2.0),
    ("Ivy Never Logged", None, None, "pointer", 1.0, 2.0),
    ("Jay Upper", None, "Aton", "JSON", 1.0, 2.0),
    ("Ｋoa Wide", None, "Aton", None, 1.0, 2.0),
    ("", None, "", "bar", 0.0, 0.0),
]

AREA_RULES = [
    (30, "Birch", ["ropes", "blocks", "outdoor"]),
    (10, "Twin", ["blocks", "ropes"]),
    (20, "100% .", ["indoor", "outdoor"]),
    (40, "Nordwand", ["blocks", "ropes"]),
    (50, "alder", ["outdoor"]),
]

BAD_TIMES = [
    None,
    "",
    "NaT",
    "2024/02/30 10:00",
    "2024/10/01 24:00",
    "2024/10/01 10:60",
    "2024/10/01 10:00\n",
    " 2024/10/01 10:00",
    "2024/1/01 10:00",
    "2024-10-01 10:00",
    "2024/10/01 10:00:00",
    "٢٠٢٤/10/01 10:00",
]
BAD_READINGS = [
    None,
    "",
    "37/",
    "/41",
    "1e2",
    "12,5",
    " 48",
    "48\n",
    "٤٢",
    "NaN",
    "(0, 0)",
    "1.",
    "+3",
    'a"b',
]


def _build_occupancy_log() -> list[tuple]:
    rng = random.Random(7)
    rows = [(time, PLAIN, "0", 3, "Sunny") for time in BAD_TIMES]
    rows += [
        ("2024/10/27 10:00", PLAIN, reading, None, None) for reading in BAD_READINGS
    ]
    rows += [
        ("2024/10/26 7:0", PLAIN, "2", 0, ""),
        ("2024/10/26 07:00", PLAIN, "3", 0, None),
        ("2024/10/19 07:20", PLAIN, "3", -1, "Flurries"),
        ("2024/10/26 07:20", PLAIN, "4", -5, "Flurries"),
        ("2024/10/26 07:20", PLAIN, "oops", -5, "Flurries"),
        ("2024/10/05 07:40", PLAIN, "0.1", 5, "time"),
        ("2024/10/12 07:40", PLAIN, "0.2", 5, "Monday"),
        ("2024/10/19 07:40", PLAIN, "1.2", None, "Sunny"),
        ("2024/10/19 08:00", PLAIN, "-2.5", 7, "two\nlines"),
        ("2024/10/25 12:00", DUO, "40/31", 7, "Sunny"),
        ("2024/10/25 12:00", DUO, "40", 7, "Sunny"),
        ("2024/10/25 12:20", DUO, "0/0", 7, "Sunny"),
        ("2024/10/25 12:20", DUO, "0/0", 7, "Sunny"),
        ("2024/10/25 12:40", DUO, "-0.0/00", 7, ""),
        ("2024/10/25 23:10", TRIO, "1/2/3", 7, "Sunny"),
        ("2024/10/25 23:20", TRIO, "0/0/0", 7, "Sunny"),
        ("2024/10/26 00:00", TRIO, "/".join(["5"] * 4000), 7, "Sunny"),
        ("2024/10/26 06:40", TRIO, "1/2/3", 7, "Sunny"),
        ("2024/10/26 06:59", TRIO, "1/2/3", 7, "Sunny"),
        ("2024/10/26 23:55", QUOTED, "101.2", None, None),
        ("2024/09/25 12:00", QUOTED, "9", 7, "Sunny"),
        ("2024/09/26 12:00", QUOTED, "8", 7, "Sunny"),
        ("2024/03/31 02:30", PLAIN, "11", 0, ""),
        ("2023/10/29 02:30", PLAIN, "12", 0, ""),
        ("2024/10/24 09:00", "alder crag", "13", 0, ""),
        ("2024/10/24 09:00", "Alder Crag ", "0", 1, "Sunny"),
        ("2024/10/24 09:00", "Ｋoa Wide", "14", 1, "Sunny"),
        ("2024/10/24 09:00", "Jay Upper", "14", 1, "Sunny"),
        ("2024/10/24 09:00", "🧗", "15", 1, "Sunny"),
        ("2024/10/24 09:00", "", "16", 1, "Sunny"),
        ("2024/10/24 09:00", "Elm Nordwand Su\u0308d", "1/2", 1, "Sunny"),
        ("time", "Only Bad Rows", "x", 1, "Sunny"),
    ]
    rows += [
        (f"2024/10/23 {hour}:00", COUNTER, digit, 3, "Sunny")
        for hour, digit in enumerate("777877770000999", 8)
    ]
    for _ in range(300):
        gym, n_areas = rng.choice([(PLAIN, 1), (DUO, 2), (TRIO, 3)])
        time = f"2024/10/{rng.choice([12, 18, 19, 25, 26])} {rng.randint(9, 11)}:{rng.choice([0, 20, 40, 31])}"
        reading = "/".join(str(rng.randint(0, 9)) for _ in range(n_areas))
        rows.append(
            (
                time,
                gym,
                reading,
                rng.choice([0, 4, 12]),
                rng.choice(["Sunny", "Murky", ""]),
            )
        )
    return [(2**40 + 10 * index, *row) for index, row in enumerate(rows)]


def _build_legacy_log() -> list[tuple]:
    rng = random.Random(11)
    rows = [(time, DUO, 1.0, NAN, None, "Sunny") for time in BAD_TIMES]
    rows += [
        ("", "Only Bad Rows", 1.0, 1.0, 1.0, "Sunny"),
        ("2024/10/26 7:0", PLAIN, 5.0, 1.0, 2.0, ""),
        ("2024/10/26 09:07", PLAIN, 5.5, 1.0, -2.5, ""),
        ("2024/03/31 02:30", TRIO, None, 1.0, 2.0, "Sunny"),
        ("2024/04/02 23:50", TRIO, 4.0, 1.0, 2.0, None),
    ]
    for gym in (DUO, QUOTED, ""):
        for day, n_rows in ((12, 3), (13, 8), (14, 10), (17, 12), (18, 70)):
            for _ in range(n_rows):
                time = f"2024/08/{day} {rng.randint(6, 23)}:{rng.choice([0, 20, 40, 0, 20, 40, 25, 36])}"
                values = [
                    float(rng.randint(0, 100)),
                    float(rng.randint(0, 3)),
                    float(rng.randint(-4, 4)),
                ]
                values.append(rng.choice(["Sunny", "Murky"]))
                if rng.random() < 0.35:
                    missing_index = rng.choice([0, 0, 1, 2, 3])
                    values[missing_index] = (
                        None if missing_index == 3 else rng.choice([None, NAN])
                    )
                rows.append((time, gym, *values))
    return [(2**41 + index, *row) for index, row in enumerate(rows)]


def make_board_html(*halls: tuple) -> str:
    return "".join(
        f'<div class="sys-hall-title">{title}</div>\n<p>Ropes: {ropes}% full</p>\n<p>Blocks: {blocks}%</p>\n'
        for title, ropes, blocks in halls
    )


def counters(*values: str) -> str:
    return "".join(f'<span data-value="{value}">{value}</span>' for value in values)


def _build_page_captures() -> list[tuple]:
    pointer = '<div class="pointer-image" style="left: {}%"></div>'.format
    marker = '<img style="margin-left:{}%">'.format
    meter = '<meter value="{}" max="{}">'.format
    default_url = "https://gum.example/a/b?x=1"
    scrapes_by_gym = {
        PLAIN: [
            [(1, 200, '{"percent": 100, "queue": 10}')],
            [(1, 200, '{"percent": null, "level": 9}')],
            [(1, 200, '{"meta": {"percent": 1}, "level": "42", "queue": -3}')],
            [(1, 200, '{"percent": "12.5", "queue": 2.9}')],
            [(1, 200, '{"percent": 5} trailing'), (2, 200, marker(7))],
            [(1, 200, '[{"percent": 5}]')],
            [(1, 500, '{"percent": 5}'), (2, 200, marker(" 37.9 "))],
            [(1, None, None), (2, 200, marker("auto") + marker(8))],
            [(2, 200, marker(12))],
            [(1, 200, '{"percent": 50}'), (1, 503, "")],
        ],
        QUOTED: [
            [(1, 200, f"<!-- {pointer(1)} -->{pointer(20)}{pointer(3)}")],
            [
                (
                    1,
                    200,
                    "<DIV STYLE='top: 1px; left: 021%' title='a>b' CLASS='x pointer-image'>",
                )
            ],
            [
                (
                    1,
                    200,
                    f'<div class="pointer-image-shadow" style="left: 4%">{pointer("37.5")}{pointer(5)}',
                )
            ],
            [(1, 200, f'<div class="pointer-image">{pointer(6)}')],
            [(1, 404, pointer(7))],
            [(1, 200, pointer("9" * 12))],
        ],
        DUO: [
            [(2, 200, "width: 31.5%; height: 100%"), (1, 200, "width: 040%")],
            [(1, 500, None), (1, 200, "width: 4%"), (2, 200, None)],
            [(1, 200, "width: 4%"), (2, None, None)],
            [(1, 200, "width:4%"), (2, 200, "width: 0%")],
            [(1, 200, "width: 1%"), (10, 200, "width: 3%"), (2, 200, "width: 2%")],
        ],
        BOARD: [
            [
                (
                    1,
                    200,
                    make_board_html(
                        ("KB Other", 1, 2),
                        ("KB Nordwand", 30, 40),
                        ("Süd", 5, 6),
                        ("Other", 7, 8),
                    ),
                )
            ],
            [(1, 200, make_board_html(("NordKB wand", "", "1.5")))],
            [
                (
                    1,
                    200,
                    '<div class="sys-hall-title">Nordwand</div>'
                    + make_board_html(("Other", "1", "2")),
                )
            ],
            [
                (
                    1,
                    200,
                    make_board_html(("Other", "1", "2"))
                    + '<div class="sys-hall-title">Nordwand</div> Ropes: 3',
                )
            ],
            [(1, 500, make_board_html(("Nordwand", "1", "2")))],
        ],
        COUNTER: [
            [(1, 200, counters("29", "71"))],
            [(1, 200, counters("0", "0"))],
            [(1, 200, counters("1", "2", ""))],
            [(1, 200, counters("", "2"))],
            [(1, 200, counters("9000000000000000000", "9000000000000000000"))],
        ],
        FRAME: [
            [
                (
                    1,
                    200,
                    "<!-- <iframe src=no> --><IFRAME data-src='no' SRC='../w?a=1&amp;b=2'>",
                ),
                (3, 200, "left: 3%", "https://gum.example/w?a=1&b=2"),
                (2, 500, "left: 44%", "https://gum.example/w?a=1&b=2"),
                (4, 200, "left: 5%", "https://gum.example/other"),
            ],
            [
                (1, 200, '<iframe title="x"></iframe><iframe src="/w">'),
                (2, 200, "left: 4%", "https://gum.example/w"),
            ],
            [(1, 200, '<iframe src="">left: 9%')],
            [
                (1, 200, "<iframe src=//cdn.example/w>"),
                (2, 200, "left: 4.5% left: 6%", "https://cdn.example/w"),
            ],
            [
                (1, 503, '<iframe src="/w">'),
                (2, 200, "left: 4%", "https://gum.example/w"),
            ],
        ],
        METER: [
            [(1, 200, meter(value, max_value))]
            for value, max_value in ((29, 100), (2, 3), (1, 0), (9, 2))
        ],
        "Jay Upper": [[(1, 200, '{"percent": 5}')]],
        "Not Registered": [[(1, 200, "width: 5%")]],
        "": [[(1, 200, "width: 5%")]],
    }
    run_times = [
        "2024-10-26 05:00:03",
        "2024-10-26 05:10:59.999999",
        "2024-10-27 22:10:00",
        "2024-10-26 08:20:00",
        "2024-10-27 05:59:00",
        "2024-10-27 00:30:00",
        "2024-10-26 21:11:00",
        "2024-10-27 01:30:00",
        "2024-10-26 05:05:00",
        "2024-10-26 21:59:59",
    ]
    rows = []
    for gym, scrapes in scrapes_by_gym.items():
        for run_ts, requests in zip(map(at, run_times), scrapes):
            for index, (request_no, status, body, *url) in enumerate(requests):
                fetched_at = run_ts + datetime.timedelta(minutes=9 * index)
                rows.append(
                    (
                        len(rows),
                        gym,
                        run_ts,
                        request_no,
                        url[0] if url else default_url,
                        fetched_at,
                        status,
                        body,
                    )
                )
    return rows + rows[::3]


WEATHER_REPORTS = [
    (1, "Aton", at("2023-10-29 00:30"), 2.5, "Murky"),
    (2, "Aton", at("2023-10-29 01:00"), 9.0, "Foggy"),
    (3, "Aton", at("2024-03-31 01:30"), -0.5, "Hazy"),
    (5, "Aton", at("2024-10-26 05:00:03"), 3.5, "Sunny"),
    (5, "Aton", at("2024-10-26 05:00:03"), 3.5, "Sunny"),
    (4, "Aton", at("2024-10-26 05:00:03"), 20.0, "Stormy"),
    (6, "Aton", at("2024-10-26 05:01"), NAN, "Stormy"),
    (7, "Aton", at("2024-10-26 05:02"), 1.0, None),
    (8, "Aton", at("2024-10-26 08:20:00.000001"), -7.5, ""),
    (9, "Beton", at("2024-10-27 05:00"), 11.49, "Showers"),
    (10, "aton", at("2024-10-26 05:00"), 30.0, "Sunny"),
    (11, "", at("2024-01-01 00:00"), 1.0, "Sunny"),
]


def make_registry_entry(**overrides) -> str:
    defaults = {
        "url": "https://new.example",
        "location": "Aton",
        "function": "bar",
        "lat": 1,
        "long": -2.5,
    }
    return json.dumps(defaults | overrides)


GYM_FILES = [
    (file_id, at(f"2024-10-{day:02d}"), document)
    for file_id, (day, document) in enumerate(
        [
            (
                9,
                f'{{"{PLAIN}": {make_registry_entry(lat=5)}, "N\\u00e9w \\ud83e\\uddd7": {make_registry_entry(extra=[1])}}}',
            ),
            (
                3,
                f'{{"{PLAIN}": {make_registry_entry(lat=6)}, "{DUO}": {make_registry_entry(lat=7)}}}',
            ),
            (
                3,
                f'{{"{DUO}": {make_registry_entry(lat=8)}, "Twice": {make_registry_entry(lat=1)}, "Twice": {make_registry_entry(lat=2)}}}',
            ),
            (
                20,
                f'{{"{PLAIN}": {make_registry_entry(lat=90.5)}, "{DUO}": {make_registry_entry(function="Bar")}, "{TRIO}": {make_registry_entry(url="")}}}',
            ),
            (
                1,
                f'{{"Typed": {make_registry_entry(lat="1", url=5, location=None)}, "List": [{make_registry_entry()}], "Null": null, "": 3}}',
            ),
            (
                1,
                f'{{"In A String": {json.dumps(make_registry_entry())}, "Voided": {make_registry_entry()}, "Voided": true}}',
            ),
            (1, f'{{"Cut": {make_registry_entry()}'),
            (1, f'{{"Followed": {make_registry_entry()}}} x'),
            (1, f'[{{"Listed": {make_registry_entry()}}}]'),
            (1, "{'Single': {}}"),
            (1, '{"Bad \\q Escape": {}}'),
            (1, '{"Raw\nLine Break": {}}'),
            (1, '{"' + '\\"' * 50_000),
            (1, " {} "),
            (1, ""),
            (1, "null"),
            (1, None),
        ]
    )
]

_CSV_FILES = [
    [
        "time,gym_name,occupancy,weather_temp,weather_status",
        '2024/10/01 7:0,"Zoë, ""the"" 100%",40/31,-3,Sunny',
        '"2024/10/01 07:20", padded ,"","",""',
        "2024/10/01 07:20,A,,,",
        "2024/10/01 07:20,A,,,",
        "time,gym_name,occupancy,weather_temp,weather_status",
        "",
        "2024/10/01 07:20,A,1,2",
        "2024/10/01 07:20,A,1,2,Sunny,",
        '2024/10/01 07:20,A,1,2,"Sunny',
        '2024/10/01 07:20,"",1,2,Sunny',
        '2024/10/01 07:20,A,"(0, 0)",x,Sunny',
        '2024/10/01 07:20,A,1,"7,5",Sunny',
    ],
    [
        "current_time,gym_name,occupancy,waiting,weather_temp,weather_status",
        "2024/08/01 07:20,A,26.0,1.0,7.5,Murky",
        "2024/08/01 07:20,A,26.0,NaN,7.5,Murky",
        "2024/08/01 07:20,A,26.0,7.5,Murky",
    ],
    [
        "time;gym_name;occupancy;weather_temp;weather_status",
        "2024/10/01 07:20,A,1,2,Sunny",
    ],
    ["time,gym_name,occupancy,weather_temp,weather_status"],
]
CSV_LINES = [
    (file_id, *line)
    for file_id, lines in enumerate(_CSV_FILES)
    for line in enumerate(lines, 1)
]
CSV_LINES.append((9, 2, "2024/10/01 07:20,A,1,2,Sunny"))

ENDPOINT_RULES = [
    (
        5,
        "bar",
        "Birch Twin Walls",
        ["https://bars.example/1", "https://bars.example/2"],
    ),
    (4, "bar", "irch T", ["https://bars.example/broad"]),
    (6, "bar", "irch T", ["https://bars.example/repeated"]),
    (7, "bar", "", []),
    (8, "bar", "l", ["https://bars.example/letter"]),
    (9, "bar", "Birch Twin Walls and more", ["https://bars.example/long"]),
    (1, "pointer", "Birch", ["https://gauges.example/other-scraper"]),
    (2, "pointer", "1.0%", ["https://gauges.example/pattern"]),
    (3, "pointer", "% 🧗", ["https://gauges.example/zoe"]),
]

VIEW_REQUESTS = [
    (1, at("2024-10-26 10:00"), PLAIN, datetime.date(2024, 10, 26), "Saturday"),
    (1, at("2024-10-26 10:00"), PLAIN, datetime.date(2024, 10, 26), "Saturday"),
    (2, at("2024-10-26 10:00:00.000001"), DUO, datetime.date(2024, 10, 25), "Friday"),
    (3, at("2024-10-26 23:41"), QUOTED, datetime.date(2024, 9, 26), "friday"),
    (4, at("2024-10-26 10:59"), QUOTED, datetime.date(2024, 9, 25), None),
    (5, at("2024-10-25 23:59"), PLAIN, datetime.date(2024, 10, 26), "Tuesday"),
    (6, at("2024-03-31 02:01"), None, None, "Monday"),
    (7, at("2024-10-26 10:20"), "alder crag", datetime.date(2024, 10, 24), "Thursday"),
    (8, at("2024-10-26 10:20"), "Ivy Never Logged", datetime.date(2024, 10, 24), ""),
    (9, at("2024-10-26 10:20"), TRIO, None, "Saturday"),
]

FEATURE_VOCAB = [
    (7, "Sunny"),
    (0, "weather_temp"),
    (3, "Sunday"),
    (1, "time"),
    (2, PLAIN),
    (9, PLAIN),
    (8, ""),
]

EDGE_CASE_TABLES = {
    "occupancy_log": _build_occupancy_log(),
    "legacy_log": _build_legacy_log(),
    "page_captures": _build_page_captures(),
    "weather_reports": WEATHER_REPORTS,
    "gyms": GYMS,
    "gym_files": GYM_FILES,
    "csv_lines": CSV_LINES,
    "endpoint_rules": ENDPOINT_RULES,
    "view_requests": VIEW_REQUESTS,
    "area_rules": AREA_RULES,
    "feature_vocab": FEATURE_VOCAB,
}
