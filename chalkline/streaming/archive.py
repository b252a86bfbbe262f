"""Archive raw page captures so that scrapes can be reprocessed after a scraper is fixed."""

import datetime
import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    to_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from chalkline.functions.clock import to_event_time
from chalkline.scrapers import BUILT_IN, Scraper
from chalkline.scrapers.dispatch import read_scrapes
from chalkline.sources.schemas import SCHEMAS
from chalkline.sources.scratch import resolve_output_dir
from chalkline.sources.store import GrowingTable
from chalkline.sources.tables import read_table
from chalkline.streaming.batches import AVAILABLE_NOW, TriggerConfig, StreamSource
from chalkline.streaming.checkpoint import Checkpoint
from chalkline.streaming.watermarks import with_watermark

logger = logging.getLogger(__name__)

ARCHIVE_TABLE = "capture_archive"
_BATCH_METRICS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("batch_no", "n_arrived", "n_too_late", "n_copies", "n_remembered"), pa.int64()
    )
)


def stream_archive_captures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon: str = "72 hours",
    trust_future: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated captures to ``<out_dir>/capture_archive``, partitioned by UTC ``fetch_date``; return the archive.

    Captures are deduplicated by ID in Spark's state store, without scanning the archive.
    An ID is evicted once its duplicates would fall behind the watermark: a capture fetched
    ``horizon`` or more before a previously received one may be dropped. A future-dated capture
    is archived too, but does not advance the watermark unless ``trust_future`` is set.

    ``<out_dir>/capture_archive_counts`` records each batch's input, late and duplicate row counts,
    and the number of IDs in state. If the application was killed before recording a batch,
    the next run recomputes the input and late counts from the remaining source files.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    captures = StreamSource(spark, data_dir, "page_captures", pace).read()
    deduplicated = (
        with_watermark(
            captures, "fetched_at", horizon, zone="UTC", trust_future=trust_future
        )
        .dropDuplicatesWithinWatermark(["capture_id"])
        .drop("event_time")
        .withColumn("fetch_date", to_date("fetched_at"))
    )
    path = f"{out_dir}/{ARCHIVE_TABLE}"
    checkpoint = Checkpoint(spark, path)
    recorder = _BatchMetricsRecorder(GrowingTable(spark, f"{path}_counts"))
    recorder.recover(checkpoint, data_dir)
    writer = (
        deduplicated.writeStream.format("parquet")
        .partitionBy("fetch_date")
        .option("path", path)
    )
    pace.run(writer, checkpoint, recorder.record)
    return read_archive(spark, out_dir)


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the archived captures. Spark reads only files from committed batches, as listed in ``_spark_metadata``."""
    return spark.read.schema(f"{SCHEMAS['page_captures']}, fetch_date date").parquet(
        f"{out_dir}/{ARCHIVE_TABLE}"
    )


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: str | None = None,
    scrapers: Mapping[str, Scraper] = BUILT_IN,
) -> DataFrame:
    """Archive any new captures, then reprocess the archive with the current scrapers and gym registry.

    If ``since`` (a UTC date) is given, only runs on or after it are read, and older partitions are pruned.
    """
    captures = stream_archive_captures(spark, data_dir, out_dir)
    if since:
        start_date = datetime.date.fromisoformat(since)
        captures = captures.filter(
            (col("fetch_date") >= start_date) & (to_date("run_at") >= start_date)
        )
    return read_scrapes(captures, read_table(spark, data_dir, "gyms"), scrapers)


class _BatchMetricsRecorder:
    """Writes the metrics of completed batches from a query's progress reports to a table."""

    def __init__(self, table: GrowingTable):
        self.table = table
        self.last_recorded = -1

    def record(self, query: StreamingQuery) -> None:
        """Append metrics for the batches completed since the last call."""
        metrics = [
            {
                "batch_no": progress.batchId,
                "n_arrived": progress.numInputRows,
                "n_too_late": state.numRowsDroppedByWatermark,
                "n_copies": state.customMetrics["numDroppedDuplicateRows"],
                "n_remembered": state.numRowsTotal,
            }
            for progress in query.recentProgress
            if progress.batchId > self.last_recorded
            and "addBatch" in progress.durationMs
            for state in progress.stateOperators
        ]
        self._append(metrics)

    def recover(self, checkpoint: Checkpoint, data_dir: str) -> None:
        """Backfill metrics for batches that an earlier run committed but did not record."""
        if not (committed_ids := checkpoint.finished_batches):
            return
        if self.table.exists:
            self.last_recorded = (
                self.table.read().agg(coalesce(F.max("batch_no"), lit(-1))).first()[0]
            )
        for batch_id in committed_ids:
            # Late rows are determined by the previous batch's watermark.
            if batch_id > self.last_recorded and (
                batch_id == 0 or batch_id - 1 in committed_ids
            ):
                batch_df = checkpoint.rows_of(
                    batch_id, read_table(self.table.spark, data_dir, "page_captures")
                )
                is_late = unix_micros(
                    to_event_time("fetched_at")
                ) <= 1000 * checkpoint.watermark(batch_id - 1)
                n_arrived, n_too_late = batch_df.agg(
                    count("*"), count_if(is_late)
                ).first()
                self._append(
                    [
                        {
                            "batch_no": batch_id,
                            "n_arrived": n_arrived,
                            "n_too_late": n_too_late,
                        }
                    ]
                )

    def _append(self, metrics: list[dict[str, int]]) -> None:
        if metrics or not self.table.exists:
            self.table.append(
                self.table.spark.createDataFrame(
                    pa.Table.from_pylist(metrics, _BATCH_METRICS_SCHEMA)
                ).coalesce(1)
            )
        self.last_recorded = max(
            (batch["batch_no"] for batch in metrics), default=self.last_recorded
        )
        if n_too_late := sum(batch["n_too_late"] for batch in metrics):
            logger.warning("%d captures came too late for the archive", n_too_late)
