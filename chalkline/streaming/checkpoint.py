"""Access the metadata in a Structured Streaming checkpoint."""

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    timestamp_millis,
    unix_millis,
)

from chalkline.sources import files
from chalkline.sources.store import get_work_dir


@dataclass(frozen=True)
class Checkpoint:
    """The checkpoint of the stream that reads one file source and writes the table at ``table_path``."""

    spark: SparkSession
    table_path: str

    @property
    def path(self) -> str:
        """The checkpoint directory."""
        return f"{get_work_dir(self.table_path)}/checkpoint"

    @property
    def finished_batches(self) -> list[int]:
        """The committed batch IDs in ascending order. Spark retains the last 100."""
        return sorted(
            int(path.partition("/")[2])
            for path in files.glob_paths(self.spark, self.path, "commits/[0-9]*")
        )

    def label(self, batch_id: int) -> str:
        """Return a batch label that is stable across replays but changes when the checkpoint is reset."""
        stream_id = json.loads(files.read_text(self.spark, f"{self.path}/metadata"))[
            "id"
        ]
        return f"stream-{stream_id[:8]}-{batch_id}"

    def watermark(self, batch_id: int) -> int:
        """Return the watermark, in milliseconds, that the batch used to close windows, or 0 before the first batch."""
        return self._noted_for(batch_id).get("batchWatermarkMs", 0)

    def first_value(self, key: str, value: list[str]) -> list[str]:
        """Return the source metadata stored under ``key``, initializing it to ``value`` on first access."""
        metadata_path = f"{self.path}/{key}.json"
        if not files.exists(self.spark, metadata_path):
            files.create_text_file(self.spark, metadata_path, json.dumps(value))
        return json.loads(files.read_text(self.spark, metadata_path))

    @property
    def has_files(self) -> bool:
        """Whether the stream has recorded any files in its source log."""
        return bool(files.glob_paths(self.spark, self.path, "sources/0/[0-9]*"))

    def finished_files(self) -> DataFrame:
        """Return the ``file_path`` of each source file in the committed batches."""
        last_offset = self._noted_for(max(self.finished_batches, default=-1)).get(
            "logOffset", -1
        )
        return (
            self._files_read()
            .filter(col("batchId") <= last_offset)
            .selectExpr("path AS file_path")
        )

    def files_missing_from(self, file_metadata: DataFrame) -> DataFrame:
        """Return the ``file_path`` of each tracked file that is missing or modified in a ``files.list_file_metadata`` result."""
        current_files = file_metadata.select(
            _strip_uri_scheme("file_path"), unix_millis("file_modification_time")
        )
        return (
            self._files_read()
            .drop("batchId")
            .subtract(current_files)
            .selectExpr("path AS file_path")
        )

    def rows_of(self, batch_id: int, source: DataFrame) -> DataFrame:
        """Filter ``source``, a scan of the stream's files, to the rows that a batch read. Older files are not opened."""
        # Source log offsets are independent of batch IDs, since a batch may have no new files.
        prev_offset, end_offset = (
            self._noted_for(i).get("logOffset", -1) for i in (batch_id - 1, batch_id)
        )
        batch_files = self._files_read().filter(
            col("batchId").between(prev_offset + 1, end_offset)
        )
        min_mtime = lit(batch_files.agg(F.min("timestamp")).first()[0]).cast("bigint")
        recent = source.filter(
            col("_metadata.file_modification_time") >= timestamp_millis(min_mtime)
        )
        return (
            recent.withColumn("path", _strip_uri_scheme("_metadata.file_path"))
            .join(batch_files, "path", "semi")
            .drop("path")
        )

    def set_aside(self) -> None:
        """Move the checkpoint to ``replaced/`` so that the next run starts from the beginning."""
        files.rename(
            self.spark,
            self.path,
            f"{get_work_dir(self.table_path)}/replaced/checkpoint-{uuid4().hex}",
        )

    def _noted_for(self, batch_id: int) -> dict:
        if batch_id < 0:
            return {}
        _, metadata, source_offset, *_ = files.read_text(
            self.spark, f"{self.path}/offsets/{batch_id}"
        ).splitlines()
        return json.loads(metadata) | json.loads(source_offset)

    def _files_read(self) -> DataFrame:
        # Spark compacts the source log while the stream runs, so log files may disappear mid-read.
        reader = self.spark.read.schema(
            "path string, timestamp long, batchId long"
        ).option("ignoreMissingFiles", True)
        return (
            reader.json(f"{self.path}/sources/0")
            .dropna()
            .withColumn("path", _strip_uri_scheme("path"))
        )


def _strip_uri_scheme(uri_col: str) -> Column:
    """Strip the URI scheme and leading slashes, since Spark writes both ``file:/data`` and ``file:///data``."""
    return regexp_replace(uri_col, "^[^/]*/+", "")
