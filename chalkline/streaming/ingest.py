"""Streaming ingestion of scrapes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chalkline.functions.clock import to_local
from chalkline.operators.latest import deduplicate_latest
from chalkline.operators.weather import with_weather
from chalkline.plans.scraping.ingest import (
    filter_opening_hours,
    filter_loggable_scrapes,
)
from chalkline.scrapers import BUILT_IN, Scraper
from chalkline.scrapers.dispatch import combine_pages, parse_pages
from chalkline.sources.scratch import resolve_output_dir
from chalkline.sources.store import NULL_PARTITION, GrowingTable
from chalkline.sources.tables import read_table
from chalkline.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    StreamSource,
)


def stream_ingest_scrapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scrapers: Mapping[str, Scraper] = BUILT_IN,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep in ``<out_dir>/live_readings`` each gym and slot's latest scrape that is worth logging.

    The captures of a scrape may arrive in any batches, and a retry may change or
    void a reading. So what was found in each page is kept in ``page_findings``, and
    every slot that a batch touches is worked out again from there. No page is read
    twice, and each batch sees the registry and the weather as they are then.

    The newest date is divided by ``hour``, so that a batch rewrites little of it. Past dates are one folder each.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    page_history = GrowingTable(spark, f"{out_dir}/page_findings", "obs_date")
    table = GrowingTable(spark, f"{out_dir}/live_readings", "obs_date", "hour")
    keys = ["slot", "gym_name"]
    columns = (
        "gym_name",
        "slot",
        "run_at",
        "occupancy",
        "weather_temp",
        "weather_status",
    )

    def recompute_affected_slots(batch: MicroBatch) -> None:
        gyms = read_table(spark, data_dir, "gyms")
        reports = read_table(spark, data_dir, "weather_reports")
        parsed_pages = batch.cache(
            filter_opening_hours(
                parse_pages(batch.rows, gyms, scrapers), to_local("run_at")
            )
        )
        hour = _compact_hourly_partitions(
            table, page_history.partitions_of(parsed_pages)
        ).alias("hour")

        def build_readings(pages: DataFrame) -> DataFrame:
            latest = batch.cache(
                deduplicate_latest(
                    filter_loggable_scrapes(combine_pages(pages, scrapers)),
                    keys,
                    by=["run_at"],
                )
            )
            return with_weather(latest, gyms, reports, at="run_at").select(
                *columns, "obs_date", hour
            )

        batch.redo_groups(
            table, page_history, parsed_pages.select("*", hour), keys, build_readings
        )

    StreamSource(spark, data_dir, "page_captures", pace).feed(
        [table, page_history], recompute_affected_slots
    )
    return table.read().select(*columns)


def _compact_hourly_partitions(
    table: GrowingTable, incoming_dates: list[str]
) -> Column:
    """Compact hourly partitions into daily ones for all but the latest date; return the ``hour`` partition expression."""
    date_by_partition = {
        partition: partition.partition("/")[0] for _, partition in table.pieces()
    }
    hourly_partitions = [
        partition
        for partition in date_by_partition
        if not partition.endswith(NULL_PARTITION)
    ]
    latest_date = max((*date_by_partition.values(), *incoming_dates), default="")
    if past_partitions := [
        partition
        for partition in hourly_partitions
        if date_by_partition[partition] < latest_date
    ]:
        daily_partitions = {
            f"{date_by_partition[partition]}/hour={NULL_PARTITION}"
            for partition in past_partitions
        }
        to_compact = [*past_partitions, *daily_partitions]
        table.replace_partitions(
            table.read(to_compact).withColumn("hour", lit(None).cast("int")), to_compact
        )
    return when(
        col("obs_date").cast("string") == latest_date.removeprefix("obs_date="),
        F.hour("slot"),
    )
