"""Monitoring reports for scrape runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    bool_or,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    timestamp_add,
    to_date,
    transform,
    when,
)

from chalkline.functions.clock import (
    OPENING_HOURS,
    SLOT_MINUTES,
    DailyWindow,
    floor_to_slot,
    format_log_time,
    minute_of_day,
    round_to_slot,
    to_local,
)
from chalkline.functions.columns import find_first
from chalkline.plans.scraping.extraction import dispatch_readings
from chalkline.scrapers import Page, Requests, Scraper
from chalkline.scrapers.builtin import hall_name, extract_hall_records
from chalkline.scrapers.dispatch import read_scrape_details
from chalkline.sources.tables import read_table

# A run is scheduled at every slot in this UTC window and must finish within the time limit.
SCHEDULE = DailyWindow.between("05:00", "21:40")
RUN_LIMIT_MINUTES = 9


def snap_runs_to_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's local time, its rounded slot, whether that slot is within opening hours, and its gym count."""
    captures = read_table(spark, data_dir, "page_captures")
    runs = captures.groupBy("run_at").agg(count_distinct("gym_name").alias("n_gyms"))
    slotted = runs.withColumn("local_ts", to_local("run_at")).withColumn(
        "slot", round_to_slot("local_ts")
    )
    return slotted.select(
        "run_at",
        "local_ts",
        "slot",
        format_log_time("slot").alias("obs_time"),
        OPENING_HOURS.contains(minute_of_day("slot")).alias("in_hours"),
        "n_gyms",
    )


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, retries and scrape outcomes per gym.

    A broken scraper returns zeros, which ingestion drops silently; this report surfaces them.
    """
    captures = read_table(spark, data_dir, "page_captures")
    request_stats = (
        captures.select(
            "capture_id", "gym_name", "run_at", "request_no", Page().ok.alias("ok")
        )
        .distinct()
        .groupBy("gym_name")
        .agg(
            expr("count(*) AS n_captures"),
            expr("count_if(NOT ok) AS n_failed"),
            expr("count(*) - count(DISTINCT run_at, request_no) AS n_retries"),
        )
    )
    scrape_stats = (
        dispatch_readings(spark, data_dir)
        .groupBy("gym_name", "scraper")
        .agg(
            expr("count(*) AS n_scrapes"),
            expr("count_if(outcome = 'ok') AS n_ok"),
            expr("count_if(outcome = 'zero') AS n_zero"),
            expr("max(if(outcome = 'ok', run_at, NULL)) AS last_ok_at"),
        )
    )
    return request_stats.join(scrape_stats, "gym_name").select(
        "gym_name",
        "scraper",
        "n_captures",
        "n_failed",
        "n_retries",
        "n_scrapes",
        "n_ok",
        "n_zero",
        "last_ok_at",
    )


def run_schedule_audit(
    spark: SparkSession, data_dir: str, *, limit_minutes: int = RUN_LIMIT_MINUTES
) -> DataFrame:
    """Count missed or duplicated scheduled runs, and unscheduled or slow scrapes, per gym and UTC date.

    A scrape is matched to the schedule by flooring its run time to a slot. It
    is slow if any capture was fetched more than ``limit_minutes`` after the run started.
    """
    captures = read_table(spark, data_dir, "page_captures")
    exceeds_limit = col("fetched_at") > timestamp_add(
        "MINUTE", lit(limit_minutes), "run_at"
    )
    scrapes = captures.groupBy("run_at", "gym_name").agg(
        bool_or(exceeds_limit).alias("overtime")
    )
    slot_stats = (
        scrapes.groupBy("gym_name", floor_to_slot("run_at").alias("due_at"))
        .agg(expr("count(*) AS n"), expr("count_if(overtime) AS n_overtime"))
        .withColumn("scheduled", SCHEDULE.contains(minute_of_day("due_at")))
    )
    runs_per_day = (SCHEDULE.last - SCHEDULE.first) // SLOT_MINUTES + 1
    return slot_stats.groupBy("gym_name", to_date("due_at").alias("run_date")).agg(
        expr("sum(n) AS n_scrapes"),
        expr(f"{runs_per_day} - count_if(scheduled) AS n_missed"),
        expr("count_if(scheduled AND n > 1) AS n_doubled"),
        expr("sum(if(scheduled, 0, n)) AS n_unscheduled"),
        expr("sum(n_overtime) AS n_overtime"),
    )


def _parse_hall_list_page(page: Page) -> Column:
    halls = array_distinct(transform(extract_hall_records(page.body), hall_name))
    return when(page.answers(1), array_prepend(halls, page.url))


def _combine_hall_list_requests(requests: Requests) -> dict[str, Column]:
    halls = F.filter(requests.number(1)["found"], lambda _, index: index > 0)
    matched_hall = find_first(halls, lambda hall: col("gym_name").contains(hall))
    return {
        "reading": lit(None),
        "url": requests.found(),
        "halls": halls,
        "own_hall": matched_hall,
    }


_HALL_LIST_SCRAPER = Scraper(_parse_hall_list_page, _combine_hall_list_requests)


def board_hall_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each hall on a multi-hall page was listed and how often it was matched to a gym.

    A hall that is listed but never matched is not tracked yet.
    """
    captures = read_table(spark, data_dir, "page_captures")
    gyms = read_table(spark, data_dir, "gyms")
    listings = read_scrape_details(
        captures, gyms, "board", _HALL_LIST_SCRAPER
    ).withColumn("hall", explode("halls"))
    return listings.groupBy("url", "hall").agg(
        expr("count(*) AS n_listed"),
        expr("count_if(hall = own_hall) AS n_taken"),
        expr("max(run_at) AS last_seen_at"),
    )
