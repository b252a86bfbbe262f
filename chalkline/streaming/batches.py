"""Run streams with exactly-once writes per batch and table, even if the source is rewritten."""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chalkline.operators.lookup import lookup_join
from chalkline.parallel import run_concurrently
from chalkline.sources.compactions import CompactionLog, list_compacted_batches
from chalkline.sources.store import GrowingTable, empty_dataframe
from chalkline.sources.tables import (
    LOG_TABLE,
    stream_table,
    list_table_files,
    list_ingestions,
)
from chalkline.streaming.checkpoint import Checkpoint

logger = logging.getLogger(__name__)

GYM_BUCKETS = 16
# Deletes from a log must propagate to the live tables. Old captures, by contrast, can simply be purged.
HISTORY_TABLES = (LOG_TABLE, "legacy_log")
_POLL_INTERVAL_SECONDS = 30


class SourceRewrittenError(RuntimeError):
    """A file that a stream already read was deleted or modified, invalidating the stream's output."""


def gym_bucket() -> Column:
    """Return the gym's hash bucket, a partition column that lets a batch rewrite only its own gyms' buckets."""
    return pmod(xxhash64("gym_name"), lit(GYM_BUCKETS))


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default it processes all available files and then stops.

    If ``every`` is an interval, such as ``"20 minutes"``, it polls for new files until stopped.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def run(
        self,
        writer: DataStreamWriter,
        checkpoint: Checkpoint,
        on_poll: Callable[[StreamingQuery], None],
    ) -> None:
        """Run a stream from ``checkpoint`` until it terminates, calling ``on_poll`` periodically and after it stops."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )
        try:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                on_poll(query)
        finally:
            query.stop()
            on_poll(query)


AVAILABLE_NOW = TriggerConfig()


class MicroBatch(ExitStack):
    """A micro-batch with idempotent writes: each is tagged with the batch label and skipped on replay."""

    def __init__(self, df: DataFrame, number: int, label: str):
        super().__init__()
        self.rows = df
        self.number = number
        self.label = label

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the batch ends. Lost blocks are recomputed from the source."""
        self.callback(df.unpersist)
        return df.persist()

    def append(
        self, table: GrowingTable, df: DataFrame, *, arranged: bool = False
    ) -> None:
        """Call ``GrowingTable.append`` unless this batch was already written to ``table``."""
        if self._is_new_to(table):
            table.append(df, arranged=arranged, label=self.label)

    def merge(
        self,
        table: GrowingTable,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Idempotently overwrite the partitions affected by ``changes`` with ``merge_fn(existing_rows, changes)``."""
        changes = self.cache(changes)
        # Consume the batch even on replay, otherwise Spark does not commit its upstream state.
        affected_partitions = table.partitions_of(changes)
        if self._is_new_to(table):
            merged = (
                merge_fn(table.read(affected_partitions), changes)
                if table.exists
                else changes
            )
            table.replace_partitions(merged, affected_partitions, label=self.label)

    def redo_groups(
        self,
        table: GrowingTable,
        history: GrowingTable,
        df: DataFrame,
        keys: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Incrementally maintain ``table`` as ``transform(history)``, where each group of ``keys`` is independent.

        Appends ``df`` to the history, then recomputes and replaces the affected groups. Both
        writes are idempotent. A group that no longer produces rows is deleted. The first key
        must be a date or timestamp; its minimum is used for file skipping in the history scan.
        """
        df = self.cache(df)
        affected_partitions = table.partitions_of(df)
        affected_keys = df.select(keys).distinct()
        group_rows = df if self._is_new_to(history) else df.limit(0)
        if history.exists:
            min_time = lit(df.agg(F.min(keys[0]).cast("string")).first()[0]).cast(
                df.schema[keys[0]].dataType
            )
            history_df = history.read(history.partitions_of(df)).filter(
                col(keys[0]) >= min_time
            )
            existing_rows = lookup_join(
                history_df,
                affected_keys,
                keys,
                spread_by=history_df.columns,
                how="left_semi",
            )
            group_rows = group_rows.unionByName(existing_rows)

        def replace_groups() -> None:
            if self._is_new_to(table):
                result = transform(group_rows)
                if table.exists:
                    result = result.unionByName(
                        table.read(affected_partitions).join(
                            affected_keys, keys, "left_anti"
                        )
                    )
                table.replace_partitions(result, affected_partitions, label=self.label)

        run_concurrently(
            df.sparkSession, replace_groups, lambda: self.append(history, df)
        )

    def _is_new_to(self, table: GrowingTable) -> bool:
        return not table.has_written(self.label)


@dataclass(frozen=True)
class StreamSource:
    """A streaming source for the table ``name`` in a data directory, with its trigger settings."""

    spark: SparkSession
    data_dir: str
    name: str
    pace: TriggerConfig = AVAILABLE_NOW

    def read(self, file_filter: Column | None = None) -> DataFrame:
        """Read the table as a stream, optionally limited to files matching ``file_filter``."""
        return stream_table(
            self.spark, self.data_dir, self.name, self.pace.files_per_batch, file_filter
        )

    def feed(
        self,
        tables: Sequence[GrowingTable],
        process_batch: Callable[[MicroBatch], None],
        *,
        through: Callable[[DataFrame], DataFrame] = lambda df: df,
        output_mode: str = "append",
        if_rewritten: Callable[[], None] | None = None,
    ) -> None:
        """Run ``through(self.read())`` in ``output_mode``, calling ``process_batch`` on each batch to update ``tables``.

        If there is no input yet, an empty batch creates the tables. A log counts as
        rewritten when a previously read file is deleted or modified, for example by an
        import or a correction. The stream then moves the tables aside, or calls
        ``if_rewritten`` if given, and reprocesses the log from the beginning. It also
        reprocesses everything if one of its tables was removed. Compactions are skipped,
        unless they merged a file that the stream had not finished processing.
        """
        checkpoint = Checkpoint(self.spark, tables[0].path)

        def reset_tables() -> None:
            for table in tables:
                table.set_aside()

        if checkpoint.finished_batches and not all(table.exists for table in tables):
            reset_tables()
            checkpoint.set_aside()
        for attempt in count():
            try:
                self._require_unchanged(checkpoint)
                file_filter = (
                    self._compactions(checkpoint).is_wanted()
                    if self.name in HISTORY_TABLES
                    else None
                )
                return self._follow(
                    through(self.read(file_filter)),
                    output_mode,
                    tables,
                    process_batch,
                    checkpoint,
                )
            except SourceRewrittenError:
                if attempt and not self.pace.every:
                    raise
                (if_rewritten or reset_tables)()
                # Reset the checkpoint last, so a restart before this point still detects the rewrite.
                checkpoint.set_aside()
                logger.warning(
                    "%s was rewritten, so %s reads it from the beginning",
                    self.name,
                    tables[0].path,
                )

    def _follow(
        self,
        stream: DataFrame,
        output_mode: str,
        tables: Sequence[GrowingTable],
        process_batch: Callable[[MicroBatch], None],
        checkpoint: Checkpoint,
    ) -> None:
        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > 0 or self._compactions(checkpoint).later:
                self._require_unchanged(checkpoint)
            with MicroBatch(batch_df, batch_id, checkpoint.label(batch_id)) as batch:
                process_batch(batch)

        def check_for_rewrite(query: StreamingQuery) -> None:
            # A rewrite that only deletes files does not trigger a batch.
            if self.pace.every and query.isActive:
                self._require_unchanged(checkpoint)

        try:
            self.pace.run(
                stream.writeStream.outputMode(output_mode).foreachBatch(run_batch),
                checkpoint,
                check_for_rewrite,
            )
        except StreamingQueryException:
            self._require_unchanged(checkpoint)
            raise
        if not all(table.exists for table in tables):
            run_batch(empty_dataframe(self.spark, stream.schema), -1)

    def _require_unchanged(self, checkpoint: Checkpoint) -> None:
        if self.name in HISTORY_TABLES and not self._is_unchanged(checkpoint):
            raise SourceRewrittenError(
                f"{self.data_dir}/{self.name} was rewritten while it was being read"
            )

    def _is_unchanged(self, checkpoint: Checkpoint) -> bool:
        table_args = (self.spark, self.data_dir, self.name)
        ingestions = list_ingestions(*table_args)
        compactions = self._compactions(checkpoint)
        if checkpoint.first_value("began_with", ingestions) != ingestions:
            return False
        if not checkpoint.has_files:
            return not compactions.later
        current_files = list_table_files(*table_args)
        missing_files = checkpoint.files_missing_from(current_files)
        if compactions.later:
            return compactions.may_be_skipped(
                checkpoint.finished_files(), missing_files, current_files
            )
        return missing_files.isEmpty()

    def _compactions(self, checkpoint: Checkpoint) -> CompactionLog:
        path = f"{self.data_dir}/{self.name}"
        return CompactionLog(
            self.spark,
            path,
            checkpoint.first_value(
                "compactions", list_compacted_batches(self.spark, path)
            ),
        )
