"""Test the scrapers. All pages used here are synthetic."""

import datetime
import random

import pandas as pd
import pytest
from pyspark.sql.functions import array, col, get, lit, pandas_udf

from chalkline.plans.scraping.extraction import dispatch_readings, plug_in_scraper
from chalkline.scrapers import BUILT_IN, Scraper, register
from chalkline.scrapers.dispatch import parse_with_candidate_scrapers, read_scrapes
from chalkline.scrapers.meter import METER_SCRAPER
from chalkline.sources.tables import read_table
from tests import odd_tables
from tests.odd_tables import make_board_html, counters
from tests.support import at, configured, collect_sorted_tuples, write_tables

START = at("2024-10-26 08:00")


def write_scraper_tables(base_dir, scrapes) -> str:
    """Write the capture and gym tables from one ``(scraper, pages)`` pair per scrape. Page n has URL path ``/n``."""
    captures = []
    for scrape_index, (scraper, pages) in enumerate(scrapes):
        run_at = START + datetime.timedelta(seconds=scrape_index)
        for request_no, body in enumerate(pages, 1):
            url = f"https://gym.example/{request_no}"
            captures.append(
                (len(captures), scraper, run_at, request_no, url, run_at, 200, body)
            )
    gyms = [
        (scraper, None, None, scraper, None, None)
        for scraper in {scraper for scraper, _ in scrapes}
    ]
    return write_tables(base_dir, page_captures=captures, gyms=gyms)


def collect_ordered_readings(scrapes_df) -> list:
    return [row.reading for row in scrapes_df.orderBy("run_at").collect()]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_extracts_readings_from_edge_case_pages(spark, odd_dir, threshold):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        readings_by_scrape = {
            (gym, run_at): reading
            for gym, run_at, _, reading in collect_sorted_tuples(
                plug_in_scraper(spark, odd_dir)
            )
        }
    readings_by_gym = {}
    for gym, run_at in dict.fromkeys(
        capture[1:3] for capture in odd_tables.EDGE_CASE_TABLES["page_captures"]
    ):
        readings_by_gym.setdefault(gym, []).append(readings_by_scrape[gym, run_at])
    assert readings_by_gym == {
        odd_tables.PLAIN: ["101.0", "0", "42", "0.2", "0", "0", "37", "0", "12", "0"],
        odd_tables.QUOTED: ["20", "21", "0", "0", "0", "9" * 12],
        odd_tables.DUO: ["040/31.5", "4/0", "0", "0/0", "1/2/3"],
        odd_tables.BOARD: ["40/30", "5/", "2/1", "0", "0"],
        odd_tables.COUNTER: ["28", "0", "0", "0", "50"],
        odd_tables.FRAME: ["44", "0", "0", "6", "0"],
        odd_tables.METER: ["29", "66", "0", "450"],
        "Jay Upper": [None],
        "Not Registered": [None],
        "": ["5"],
    }


def test_extracts_readings_from_end_of_long_pages(spark, tmp_path):
    rng = random.Random(3)
    cases = []
    for _ in range(20):
        a, b = rng.randint(1, 99), rng.randint(1, 9)
        padding = "<tr><td>Monday</td><td>9 €</td></tr>\n" * rng.choice([0, 5000])
        cases += [
            (
                "json",
                [f'{{"note": "{"x" * len(padding)}", "level": {a}, "queue": {b}}}'],
                f"{a}.{b}",
            ),
            (
                "pointer",
                [f'{padding}<div class="pointer-image" style="left: {a}%">'],
                f"{a}",
            ),
            ("bar", [f"{padding}width: {a}%", f"width: {b}%"], f"{a}/{b}"),
            (
                "board",
                [padding + make_board_html(("KB other", "0", "0"), ("KB board", a, b))],
                f"{b}/{a}",
            ),
            ("counter", [padding + counters(a, b)], f"{int(a / (a + b) * 100)}"),
            (
                "frame",
                [f'{padding}<iframe src="3">', "left: 0%", f"{padding}left: {a}%"],
                f"{a}",
            ),
        ]
    data_dir = write_scraper_tables(tmp_path, [case[:2] for case in cases])
    assert collect_ordered_readings(dispatch_readings(spark, data_dir)) == [
        case[2] for case in cases
    ]


def test_adversarial_pages_parse_as_zero(spark, tmp_path):
    pages = [
        '<div class="sys-hall-title">x</div>Ropes:' * 20_000,
        '<div class="sys-hall-title">x</div>Ropes:' + "1" * 200_000,
        '{"percent":' * 20_000,
        '<div class="pointer-image ' * 20_000,
        '<iframe src="' + "../" * 5_000 + '&#xFFFFFFFFFFFFFFFFFF;">',
        "\x00퟿ left: %",
    ]
    data_dir = write_scraper_tables(
        tmp_path, [(scraper, [page]) for scraper in BUILT_IN for page in pages]
    )
    assert set(collect_ordered_readings(dispatch_readings(spark, data_dir))) == {"0"}


def test_unusual_pages_are_not_misread_as_closed_or_open(spark, tmp_path):
    pointer_html = '<div class="pointer-image" style="left: 37%">'
    icon_html = "<svg><title/></svg>"
    cases = [
        ("json", ['{"percent":55},{}] junk'], "0"),
        ("json", ['{"percent":55}]'], "0"),
        ("json", [f'{{"percent":"00{"7" * 20}","queue":3}}'], "7" * 20 + ".3"),
        ("json", [f'{{"level":{"8" * 25}.9}}'], "8" * 25),
        ("pointer", [icon_html + pointer_html], "37"),
        ("pointer", [f"<title>{pointer_html}</title>"], "0"),
        (
            "pointer",
            ['<div class="a&#32;pointer&#x2D;image" style="left:&#32;37&#37;">'],
            "37",
        ),
        ("pointer", [pointer_html.replace("37", "9" * 30)], "9" * 30),
        ("frame", [f'{icon_html}<iframe src="2">', "left: 44%"], "44"),
        ("counter", [counters("7" * 20, "7" * 20)], "50"),
        ("counter", [counters("3" + "0" * 400, "4" + "0" * 400)], "42"),
        ("counter", [counters("0" * 700 + "29", "71")], "28"),
    ]
    rng = random.Random(5)
    ratios = [
        (10**28, 2 * 10**28),
        (int("3" * 70), int("6" * 70)),
        (int("3" * 70), int("6" * 70) + 1),
        (10**30, 7),
    ]
    ratios += [
        (rng.randrange(10**digits), rng.randrange(1, 10**digits))
        for digits in range(30, 50)
    ]
    cases += [
        (
            "meter",
            [f'<meter value="{value}" max="{max_value}">'],
            str(100 * value // max_value),
        )
        for value, max_value in ratios
    ]
    data_dir = write_scraper_tables(tmp_path, [case[:2] for case in cases])
    assert collect_ordered_readings(plug_in_scraper(spark, data_dir)) == [
        case[2] for case in cases
    ]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_custom_scraper_only_receives_pages_for_its_gyms(spark, tmp_path, threshold):
    @pandas_udf("string")
    def double_values(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: body and str(2 * int(body)))

    data_dir = write_scraper_tables(
        tmp_path, [("plain", ["12"]), ("doubled", ["4"]), ("bar", ["width: 5%"])]
    )
    scrapers = register(
        BUILT_IN, "plain", Scraper.of_body(lambda body: body.cast("int"))
    )
    scrapers = register(scrapers, "doubled", Scraper.of_body(double_values))
    captures_df = read_table(spark, data_dir, "page_captures")
    gyms_df = read_table(spark, data_dir, "gyms")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_ordered_readings(
            read_scrapes(captures_df, gyms_df, scrapers)
        ) == ["12", "8", "5"]


def test_non_broadcast_dispatch_parses_once_and_keeps_bodies_only_for_custom_scrapers(
    spark,
):
    scraper_names = [*BUILT_IN, "meter"]
    scraper_col = get(
        lit(scraper_names), (col("id") % len(scraper_names)).cast("int")
    ).alias("scraper")
    registry_df = spark.range(7000).select(
        col("id").cast("string").alias("gym_name"), scraper_col
    )
    passthrough_scraper = Scraper(
        lambda page: array(page.body),
        lambda requests: {"reading": requests.found()},
        never_raises=True,
    )
    scrapers = dict.fromkeys(BUILT_IN, passthrough_scraper) | {"meter": METER_SCRAPER}
    parsed_df, extracted_cols = parse_with_candidate_scrapers(
        registry_df.withColumn("body", lit("page")), registry_df, scrapers
    )
    pages = collect_sorted_tuples(
        parsed_df.select(
            "scraper", array(*(texts[0] for texts in extracted_cols.values()), "body")
        )
    )
    assert all(
        bodies[scraper_names.index(scraper_name)] == "page"
        for scraper_name, bodies in pages
    )
    assert sum(bodies.count("page") for _, bodies in pages) < 1.1 * len(pages)


def test_pandas_udf_can_be_registered_as_scraper(spark, tmp_path):
    @pandas_udf("string")
    def count_climber_emojis(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: str(body.count("🧗")) if body else None)

    data_dir = write_scraper_tables(
        tmp_path, [("figures", ["🧗🧗🧗"]), ("figures", [None]), ("bar", ["width: 5%"])]
    )
    scrapers = register(BUILT_IN, "figures", Scraper.of_body(count_climber_emojis))
    scrapes_df = read_scrapes(
        read_table(spark, data_dir, "page_captures"),
        read_table(spark, data_dir, "gyms"),
        scrapers,
    )
    assert collect_ordered_readings(scrapes_df) == ["3", "0", "5"]
    assert collect_ordered_readings(dispatch_readings(spark, data_dir)) == [
        None,
        None,
        "5",
    ]


def test_built_in_scraper_cannot_be_replaced():
    with pytest.raises(ValueError, match="already"):
        register(BUILT_IN, "bar", BUILT_IN["json"])
