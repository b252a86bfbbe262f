"""Scheduled ingestion of captured pages into the occupancy log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from chalkline.functions.clock import (
    OPENING_HOURS,
    format_log_time,
    minute_of_day,
    round_to_slot,
    to_local,
)
from chalkline.functions.readings import is_nonzero
from chalkline.operators.computed import with_computed_column
from chalkline.operators.latest import deduplicate_latest
from chalkline.operators.numbering import add_row_numbers
from chalkline.operators.observations import (
    DATE_BUCKET_COLUMNS,
    repartition_by_date_bucket,
    deduplicate_readings,
    filter_valid_timestamps,
    filter_invalid_timestamps,
)
from chalkline.operators.upsert import upsert
from chalkline.operators.weather import with_weather
from chalkline.parallel import run_concurrently
from chalkline.plans.history.stored_log import last_row_id, open_stored_log
from chalkline.scrapers import BUILT_IN, Scraper
from chalkline.scrapers.dispatch import read_scrapes
from chalkline.sources.scratch import materialize, resolve_output_dir
from chalkline.sources.store import GrowingTable, StoredTable
from chalkline.sources.tables import read_table

_READING_COLUMNS = ("occupancy", "weather_temp", "weather_status")


def filter_opening_hours(df: DataFrame, local_time: Column) -> DataFrame:
    """Keep rows whose ``local_time`` rounds to a slot within opening hours, adding ``slot`` and ``obs_date``."""
    slotted = with_computed_column(df, "slot", round_to_slot(local_time))
    return slotted.filter(OPENING_HOURS.contains(minute_of_day("slot"))).withColumn(
        "obs_date", to_date("slot")
    )


def filter_loggable_scrapes(scrapes: DataFrame) -> DataFrame:
    """Keep scrapes with a nonzero reading within opening hours, adding ``slot``, ``obs_date`` and ``occupancy``."""
    loggable_scrapes = filter_opening_hours(
        scrapes.filter(is_nonzero("reading")), to_local("run_at")
    )
    return loggable_scrapes.selectExpr(
        "gym_name", "run_at", "slot", "reading AS occupancy", "obs_date"
    )


def _materialize_loggable_scrapes(
    spark: SparkSession, data_dir: str, scrapers: Mapping[str, Scraper]
) -> DataFrame:
    """Materialize the loggable scrapes so that the pages are parsed only once."""
    captures = read_table(spark, data_dir, "page_captures")
    gyms = read_table(spark, data_dir, "gyms")
    return materialize(filter_loggable_scrapes(read_scrapes(captures, gyms, scrapers)))


def _with_run_weather(scrapes: DataFrame, data_dir: str) -> DataFrame:
    gyms, reports = (
        read_table(scrapes.sparkSession, data_dir, name)
        for name in ("gyms", "weather_reports")
    )
    return with_weather(scrapes, gyms, reports, at="run_at")


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scrape to the latest weather report for its gym's city as of the run, using defaults if there is none."""
    scrapes = (
        read_table(spark, data_dir, "page_captures")
        .select("gym_name", "run_at")
        .distinct()
    )
    return _with_run_weather(scrapes, data_dir).select(
        "gym_name", "run_at", "city", "report_id", "weather_temp", "weather_status"
    )


def ingest_scrapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scrapers: Mapping[str, Scraper] = BUILT_IN,
) -> DataFrame:
    """Append the loggable scrapes to ``<out_dir>/occupancy_log`` and return the appended rows.

    Reruns are idempotent: appended rows keep their ``run_at``, so ingested scrapes are
    skipped, while two runs in one slot still produce two rows. Row IDs continue from the
    log's last ``row_id``, with the later run numbered higher. Existing files are never rewritten.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    (log, last_id), scrapes = run_concurrently(
        spark,
        lambda: (
            open_stored_log(spark, data_dir, out_dir),
            last_row_id(spark, out_dir),
        ),
        lambda: _materialize_loggable_scrapes(spark, data_dir, scrapers),
    )
    if log.exists:
        already_ingested = log.read(log.partitions_of(scrapes)).filter(
            "run_at IS NOT NULL"
        )
        scrapes = scrapes.join(already_ingested, ["gym_name", "run_at"], "left_anti")

    repartitioned = (
        _with_run_weather(scrapes, data_dir)
        .drop("city", "report_id")
        .repartition("slot", "gym_name")
    )
    numbered, row_count = add_row_numbers(
        repartitioned.sortWithinPartitions("obs_date", "run_at"),
        "row_id",
        start=last_id + 1,
    )
    new_rows = numbered.select(
        "row_id",
        format_log_time("slot").alias("obs_time"),
        "gym_name",
        *_READING_COLUMNS,
        "run_at",
        "obs_date",
    )
    if row_count:
        log.append(new_rows, arranged=True)
    return new_rows.select("gym_name", "run_at", "obs_time", *_READING_COLUMNS)


def merge_scrapes_into_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scrapers: Mapping[str, Scraper] = BUILT_IN,
) -> DataFrame:
    """Upsert the scrapes into ``<out_dir>/merged_log``, keyed by gym and timestamp, and return the merged table.

    The first run initializes the table from the log and writes rows with malformed timestamps
    to ``merged_log_rejects``. Only date partitions with scrapes are overwritten, and the
    latest run in each slot wins. ``outcome`` indicates whether this merge
    ``inserted``, ``updated`` or ``kept`` a row.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = GrowingTable(spark, f"{out_dir}/merged_log", "obs_date")
    columns = ["gym_name", "ts", *_READING_COLUMNS, "obs_date"]

    def import_history() -> None:
        if not table.exists:
            log = read_table(spark, data_dir, "occupancy_log")
            StoredTable(spark, f"{out_dir}/merged_log_rejects").replace(
                filter_invalid_timestamps(log)
            )
            table.replace(
                deduplicate_readings(
                    repartition_by_date_bucket(filter_valid_timestamps(log)),
                    *DATE_BUCKET_COLUMNS,
                ).select(columns),
                arranged=True,
            )

    _, scrapes = run_concurrently(
        spark,
        import_history,
        lambda: _materialize_loggable_scrapes(spark, data_dir, scrapers),
    )
    merge_keys = ["ts", "gym_name"]
    readings = _with_run_weather(scrapes, data_dir).withColumnRenamed("slot", "ts")
    changes = deduplicate_latest(readings, merge_keys, by=["run_at"]).select(columns)
    affected_partitions = table.partitions_of(scrapes)
    existing = table.read(affected_partitions)
    is_affected = col("obs_date").isin(
        [partition.removeprefix("obs_date=") for partition in affected_partitions]
    )
    unaffected = table.read().filter(~is_affected).withColumn("outcome", lit("kept"))
    merged = materialize(upsert(existing, changes, merge_keys))
    if affected_partitions:
        table.replace_partitions(merged.drop("outcome"), affected_partitions)
    return unaffected.unionByName(merged).drop("obs_date")
