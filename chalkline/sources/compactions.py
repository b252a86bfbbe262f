"""Compaction log for stored tables, so that a stream can avoid reprocessing rows.

A compaction rewrites rows into new files without changing them. Before committing, it logs each
file it replaces and the directory that receives its rows. A stream that has processed all those
files can skip that directory and resume, instead of reprocessing the full history.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, split, substring_index

from chalkline.sources import files
from chalkline.sources.store import GrowingTable, get_work_dir

_LABEL_PREFIX = "compacted-"


def record_compaction(table: GrowingTable, partitions: Collection[str]) -> str:
    """Log the files of ``partitions`` before they are compacted, and return the batch label the write must use."""
    label = f"{_LABEL_PREFIX}{uuid4().hex}"
    partition_dirs = (
        f"{table.path}/{batch}/{partition}"
        for batch, partition in table.pieces()
        if partition in partitions
    )
    replaced_files = _to_relative_paths(
        files.list_file_metadata(table.spark, *partition_dirs)
    )
    merged_into = concat(lit(f"batch={label}/"), split("file", "/")[1])
    replaced_files.withColumn("merged_into", merged_into).write.parquet(
        f"{_compaction_log_dir(table.path)}/batch={label}"
    )
    return label


def list_compacted_batches(spark: SparkSession, path: str) -> list[str]:
    """List the batches written by compactions of the table at ``path``, including those replaced since."""
    search_dirs = (path, f"{get_work_dir(path)}/replaced")
    return sorted(
        {
            batch
            for root in search_dirs
            for batch in files.glob_paths(spark, root, f"batch={_LABEL_PREFIX}*")
        }
    )


@dataclass(frozen=True)
class CompactionLog:
    """Compaction history of the table at ``path``, for a stream that started after the ``earlier`` compactions."""

    spark: SparkSession
    path: str
    earlier: Sequence[str]

    @cached_property
    def later(self) -> set[str]:
        """The compacted batches written after the stream started, which it skips."""
        return set(list_compacted_batches(self.spark, self.path)) - set(self.earlier)

    def is_wanted(self) -> Column:
        """Return a scan filter that prunes the files of all later compactions, including future ones."""
        batch = substring_index(substring_index("_metadata.file_path", "/", -3), "/", 1)
        return ~batch.startswith(f"batch={_LABEL_PREFIX}") | batch.isin(
            list(self.earlier)
        )

    def may_be_skipped(
        self,
        processed_files: DataFrame,
        missing_files: DataFrame,
        current_files: DataFrame,
    ) -> bool:
        """Return whether the stream has processed every row of the ``later`` batches and nothing else replaced its input.

        Each argument has a ``file_path`` column. ``processed_files`` are those the stream has finished,
        ``missing_files`` those it picked up that no longer exist, and ``current_files`` those that exist now.
        """
        log_dir = _compaction_log_dir(self.path)
        if not self.later <= set(files.glob_paths(self.spark, log_dir, "batch=*")):
            return False
        reader = self.spark.read.schema("file string, merged_into string")
        log_df = reader.parquet(*(f"{log_dir}/{batch}" for batch in self.later))
        replaced_files = log_df.select("file")
        skipped_dirs = log_df.selectExpr("merged_into AS folder")
        parent_dir = substring_index("file", "/", 2).alias("folder")

        original_files = (
            replaced_files.select("file", parent_dir)
            .join(skipped_dirs.distinct(), "folder", "left_anti")
            .select("file")
        )
        unprocessed_files = original_files.subtract(_to_relative_paths(processed_files))
        removed_files = _to_relative_paths(missing_files).subtract(replaced_files)
        removed_compacted_dirs = skipped_dirs.subtract(
            _to_relative_paths(current_files).union(replaced_files).select(parent_dir)
        )
        return (
            unprocessed_files.union(removed_files)
            .union(removed_compacted_dirs)
            .isEmpty()
        )


def _compaction_log_dir(path: str) -> str:
    return f"{get_work_dir(path)}/compactions"


def _to_relative_paths(files_df: DataFrame) -> DataFrame:
    """Convert ``file_path`` to a ``file`` column of the form ``<batch>/<partition>/<name>``."""
    return files_df.select(substring_index("file_path", "/", -3).alias("file"))
