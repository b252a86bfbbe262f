"""Windowed averages that are published once, when their event-time window closes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    sort_array,
    to_date,
    unix_millis,
    window,
)

from chalkline.functions.clock import (
    LOCAL_TIMEZONE,
    SLOT_MINUTES,
    to_event_time,
    floor_to_slot,
    next_slot,
    timestamp_ntz_literal,
)
from chalkline.functions.readings import first_number
from chalkline.operators.observations import filter_valid_readings
from chalkline.sources.scratch import resolve_output_dir
from chalkline.sources.store import GrowingTable, read_side_tables
from chalkline.sources.tables import LOG_TABLE
from chalkline.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    StreamSource,
)
from chalkline.streaming.checkpoint import Checkpoint
from chalkline.streaming.watermarks import with_watermark

_WINDOW_KEYS = ["gym_name", "window_start"]


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lateness: str = "20 minutes",
    trust_future: bool = True,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each gym's mean load per 20-minute window to ``<out_dir>/closed_windows``, once and for good.

    A reading of any gym closes the windows that ended ``lateness`` or more before it. Spark
    then emits and forgets them, so its state holds only the open ones. A reading whose window
    an earlier batch has closed goes to ``<out_dir>/late_readings`` instead, and changes no mean.
    One with a time far in the future closes everything before it. With ``trust_future`` off, a
    reading that arrives before its own time closes nothing, and waits in its window.

    Published windows outlast a rewrite of the log: the stream then works out only the later ones anew.

    Returns each closed window with ``n_rows``, late or not, its ``late_row_ids`` and the
    ``mean_load`` of the other rows, which is null if all came late.
    """
    aggregator = _WindowAggregator(
        spark, resolve_output_dir(spark, out_dir), lateness, trust_future
    )
    StreamSource(spark, data_dir, LOG_TABLE, pace).feed(
        [aggregator.closed, aggregator.late],
        aggregator.store,
        through=aggregator.emit,
        if_rewritten=aggregator.keep_published,
    )
    late_df = (
        aggregator.late.read()
        .groupBy(_WINDOW_KEYS)
        .agg(sort_array(collect_list("row_id")).alias("late_row_ids"))
    )
    return (
        aggregator.closed.read()
        .join(late_df, _WINDOW_KEYS, "full")
        .withColumn("late_row_ids", coalesce("late_row_ids", array()))
        .selectExpr(
            *_WINDOW_KEYS,
            "zeroifnull(n_readings) + size(late_row_ids) AS n_rows",
            "late_row_ids",
            "mean_load",
        )
    )


class _WindowAggregator:
    """Aggregates readings by window and appends to the closed-window and late-reading tables."""

    def __init__(
        self, spark: SparkSession, out_dir: str, lateness: str, trust_future: bool
    ):
        self.spark = spark
        self.lateness = lateness
        self.trust_future = trust_future
        self.closed = GrowingTable(spark, f"{out_dir}/closed_windows", "obs_date")
        self.late = GrowingTable(spark, f"{out_dir}/late_readings", "obs_date")

    def emit(self, log: DataFrame) -> DataFrame:
        """Union closed windows with incoming readings, since Spark's aggregation silently drops late rows."""
        window_start = floor_to_slot("ts").alias("window_start")
        load = first_number("occupancy").alias("load")
        readings = filter_valid_readings(log).select(
            "row_id", "gym_name", "ts", window_start, load
        )
        is_published, was_seen = self._before_rewrite()
        unpublished = readings.filter(~is_published)
        window_means = (
            with_watermark(
                unpublished,
                "ts",
                self.lateness,
                zone=LOCAL_TIMEZONE,
                trust_future=self.trust_future,
            )
            .groupBy(window("event_time", f"{SLOT_MINUTES} minutes"), *_WINDOW_KEYS)
            .agg(
                *map(
                    expr,
                    (
                        "count(*) AS n_readings",
                        "avg(load) AS mean_load",
                        "max(row_id) AS last_row_id",
                    ),
                )
            )
        )
        incoming_readings = readings.filter(~(is_published & was_seen)).withColumn(
            "is_published", is_published
        )
        return window_means.drop("window").unionByName(
            incoming_readings, allowMissingColumns=True
        )

    def store(self, batch: MicroBatch) -> None:
        """Append the closed windows and late readings in a batch of ``emit`` output to their tables."""
        watermark_ms = Checkpoint(self.spark, self.closed.path).watermark(
            batch.number - 1
        )
        is_window = isnull("row_id")
        is_late = col("is_published") | (
            unix_millis(to_event_time(next_slot("window_start"))) <= watermark_ms
        )
        batch_df = batch.cache(
            batch.rows.filter(is_window | is_late).withColumn(
                "obs_date", to_date("window_start")
            )
        )
        # Consume the batch even on replay, otherwise Spark does not commit its upstream state.
        batch_df.count()
        batch.append(
            self.late,
            batch_df.filter(~is_window).select(
                *_WINDOW_KEYS, "row_id", "ts", "load", "obs_date"
            ),
        )
        window_means = batch_df.filter(is_window).select(
            *_WINDOW_KEYS, "n_readings", "mean_load", "last_row_id", "obs_date"
        )
        batch.append(self.closed, window_means)

    def keep_published(self) -> None:
        """Record the latest window and row ID across both tables as a high-water mark before the stream is reset."""
        if self.late.exists:
            df = self.late.read().select("window_start", "row_id")
            if self.closed.exists:
                df = df.union(self.closed.read().select("window_start", "last_row_id"))
            high_water_mark = df.agg(*(F.max(name).alias(name) for name in df.columns))
            self.late.append(self.late.read().limit(0), notes=high_water_mark)

    def _before_rewrite(self) -> tuple[Column, Column]:
        """Return predicates for whether a reading's window was published, and its row seen, before the last log rewrite."""
        marks_df = read_side_tables(
            self.spark, self.late.path, "window_start timestamp_ntz, row_id bigint"
        )
        last_window, last_row_id = (
            (None, None)
            if marks_df is None
            else marks_df.agg(*map(F.max, marks_df.columns)).first()
        )
        if last_window is None:
            return lit(False), lit(False)
        return (
            col("window_start") <= timestamp_ntz_literal(last_window),
            col("row_id") <= last_row_id,
        )
