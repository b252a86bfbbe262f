"""Extract readings from captured pages, one row per gym and run.

Retried or redelivered requests are deduplicated to their latest capture.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from chalkline.functions.readings import is_nonzero
from chalkline.scrapers import BUILT_IN, register
from chalkline.scrapers.dispatch import read_scrape_details, read_scrapes
from chalkline.scrapers.meter import METER_SCRAPER
from chalkline.sources.tables import read_table


def _extract_scrapes(
    spark: SparkSession, data_dir: str, scraper_name: str, *columns: str
) -> DataFrame:
    captures = read_table(spark, data_dir, "page_captures")
    gyms = read_table(spark, data_dir, "gyms")
    return read_scrape_details(
        captures, gyms, scraper_name, BUILT_IN[scraper_name]
    ).select("gym_name", "run_at", *columns)


def extract_json_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract occupancy and queue length from JSON gauges, falling back to the home page marker if the request failed."""
    return _extract_scrapes(spark, data_dir, "json", "reading", "waiting")


def extract_pointer_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract occupancy from the position of the first pointer on a gauge page."""
    return _extract_scrapes(spark, data_dir, "pointer", "occupancy")


def extract_bar_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one bar value per gym area and concatenate them in request order into a composite reading."""
    return _extract_scrapes(spark, data_dir, "bar", "reading", "n_areas")


def extract_hall_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gym's hall on a multi-hall page and extract its blocks and ropes occupancy."""
    return _extract_scrapes(spark, data_dir, "board", "hall", "reading")


def extract_capacity_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract visitors and free places from a page with two counters, with the truncated occupancy percentage."""
    return _extract_scrapes(
        spark, data_dir, "counter", "visitors", "free_places", "occupancy"
    )


def extract_framed_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL of a home page's first frame and the occupancy from the page captured at that URL."""
    return _extract_scrapes(spark, data_dir, "frame", "frame_url", "occupancy")


def dispatch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scrape with its gym's scraper and label the outcome ``ok``, ``zero`` or ``no_scraper``."""
    scrapes = read_scrapes(
        read_table(spark, data_dir, "page_captures"),
        read_table(spark, data_dir, "gyms"),
    )
    outcome = (
        when(isnull("reading"), "no_scraper")
        .when(is_nonzero("reading"), "ok")
        .otherwise("zero")
    )
    return scrapes.withColumn("outcome", outcome)


def plug_in_scraper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading for each scrape, with the ``meter`` scraper registered alongside the built-in ones."""
    scrapers = register(BUILT_IN, "meter", METER_SCRAPER)
    return read_scrapes(
        read_table(spark, data_dir, "page_captures"),
        read_table(spark, data_dir, "gyms"),
        scrapers,
    )
