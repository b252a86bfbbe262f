"""Output tables: plain Parquet, CSV or text directories that never expose partial writes.

Spark's overwrite deletes before it writes, and its append becomes visible file by file. Instead,
Spark writes to a staging directory under ``_work``, next to the table, which is then renamed into place::

    <out_dir>/day_series/obs_date=2024-10-26/part-....parquet
    <out_dir>/occupancy_log/batch=<label>/obs_date=2024-10-26/part-....parquet

An append commits with a single rename. Any other change takes the table offline (by moving it to
``withdrawn``) until the commit completes, so a reader gets the old rows, the new rows or an error.
Nothing is deleted: replaced data is archived in ``_work/<table>/replaced``.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from chalkline.sources import files

logger = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Table readers ignore directories that start with an underscore.
_SIDE_TABLE_PATH = "_notes/rows"
# Partition keys are hashed into this many shuffle partitions, which AQE then coalesces or splits into even tasks.
_WRITE_BUCKETS = 128


class UnfinishedWriteError(RuntimeError):
    """Raised when a table is accessed during a commit or after an interrupted one."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def get_work_dir(path: str) -> str:
    """Return the directory for the staged writes, archived data and streaming checkpoint of the table at ``path``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_work/{name}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table exists at ``path``. Raise ``UnfinishedWriteError`` if it is offline for a commit."""
    if files.exists(spark, path):
        return True
    if files.exists(spark, f"{get_work_dir(path)}/withdrawn"):
        raise UnfinishedWriteError(
            f"{path} is being changed; if the job that writes it was stopped, run it again"
        )
    # The table may have been restored between the two checks.
    return files.exists(spark, path)


def read_stored_table(
    spark: SparkSession, path: str, subdirs: Sequence[str] = ("",)
) -> DataFrame:
    """Read a Parquet table, or some of its subdirectories, using its stored schema, even if it is empty."""
    if not table_exists(spark, path):
        raise FileNotFoundError(path)
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/_schema.json"))
    )
    if not subdirs:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{subdir}" for subdir in subdirs)).select(
        schema.names
    )


def list_side_table_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the side table directories of a ``GrowingTable``, relative to ``path``."""
    return files.glob_paths(spark, path, f"batch=*/{_SIDE_TABLE_PATH}")


def read_side_tables(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read the side tables appended to a ``GrowingTable``, or return None if there are none."""
    side_table_dirs = [
        f"{path}/{subdir}" for subdir in list_side_table_dirs(spark, path)
    ]
    return (
        spark.read.schema(schema).parquet(*side_table_dirs, recursiveFileLookup=True)
        if side_table_dirs
        else None
    )


class StoredTable:
    """The single writer of a table that is overwritten in full. Creating an instance recovers any interrupted commit.

    ``partition_by`` columns must hold dates, integers or plain words. Rows are repartitioned by
    these columns to avoid small files, unless the caller has already done so and sets ``arranged``.
    """

    def __init__(self, spark: SparkSession, path: str, *partition_by: str):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._work = get_work_dir(path)
        self._withdrawn = f"{self._work}/withdrawn"
        if files.exists(spark, self._withdrawn):
            self._put_back()

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return table_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. The DataFrame is valid until a write replaces its files."""
        return read_stored_table(self.spark, self.path)

    def replace(self, df: DataFrame, *, arranged: bool = False) -> "StoredTable":
        """Overwrite the table with ``df``."""
        return self.replace_by(
            lambda staging_dir: self._write_table(
                df, arranged, staging_dir, staging_dir
            )
        )

    def export(self, df: DataFrame, file_format: str, **options) -> "StoredTable":
        """Overwrite the table with one CSV or text file per partition of ``df``."""
        return self.replace_by(
            lambda staging_dir: df.write.save(
                staging_dir, file_format, maxRecordsPerFile=0, **options
            )
        )

    def replace_by(self, write_fn: Callable[[str], None]) -> "StoredTable":
        """Call ``write_fn`` with a staging path, then replace the table with the directory it creates there."""
        write_fn(staging_dir := self._new_place("drafts"))
        return self._switch(staging_dir, self.path)

    def set_aside(self) -> None:
        """Archive the table, if it exists, in its ``replaced`` directory."""
        if self.exists:
            files.rename(self.spark, self.path, self._new_place("replaced"))

    def _new_place(self, subdir: str) -> str:
        return f"{self._work}/{subdir}/{uuid4().hex}"

    def _write_table(
        self,
        df: DataFrame,
        arranged: bool,
        data_dir: str,
        table_root: str | None = None,
    ) -> None:
        """Write ``df`` to ``data_dir`` and, for a new table, its schema to ``table_root``."""
        if self.partition_by and not arranged:
            if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
                df = df.hint("rebalance", _WRITE_BUCKETS, *self.partition_by)
            else:
                # Without AQE, skewed partitions are not split, so add a row hash to the range key to even them out.
                df = df.repartitionByRange(*self.partition_by, xxhash64(*df.columns))
        df.write.partitionBy(*self.partition_by).parquet(data_dir)
        if table_root:
            files.create_text_file(
                self.spark, f"{table_root}/_schema.json", df.schema.json()
            )

    def _switch(self, staging_dir: str, target: str) -> "StoredTable":
        """Commit a staged write by moving it to the table path, or to a pending batch path for ``_put_back`` to apply."""
        if table_existed := self.exists:
            files.rename(self.spark, self.path, self._withdrawn)
        files.rename(self.spark, staging_dir, target)
        if table_existed:
            self._put_back()
        logger.info("wrote %s", self.path)
        return self

    def _put_back(self) -> None:
        """Restore the offline table, or archive it if it has been overwritten.

        A pending batch in the work directory is applied first, replacing every partition it has a directory for.
        """
        for pending_batch in files.glob_paths(self.spark, self._work, "batch=*"):
            depth = 1
            while _list_batch_partitions(self.spark, self._work, depth + 1):
                depth += 1
            self._clear(
                {
                    partition
                    for _, partition in _list_batch_partitions(
                        self.spark, self._work, depth
                    )
                },
                depth,
            )
            files.rename(
                self.spark,
                f"{self._work}/{pending_batch}",
                f"{self._withdrawn}/{pending_batch}",
            )
        is_replaced = files.exists(self.spark, self.path)
        files.rename(
            self.spark,
            self._withdrawn,
            self._new_place("replaced") if is_replaced else self.path,
        )

    def _clear(self, partitions: set[str], depth: int) -> None:
        """Archive ``partitions`` from the offline table. A batch that contains nothing else is moved in one rename."""
        subdirs_by_batch = {
            batch: set()
            for batch in files.glob_paths(self.spark, self._withdrawn, "batch=*")
        }
        side_tables = [
            path.split("/", 1)
            for path in list_side_table_dirs(self.spark, self._withdrawn)
        ]
        for batch, subdir in (
            *_list_batch_partitions(self.spark, self._withdrawn, depth),
            *side_tables,
        ):
            subdirs_by_batch[batch].add(subdir)
        for batch, subdirs in subdirs_by_batch.items():
            for subdir in [""] if subdirs <= partitions else subdirs & partitions:
                files.rename(
                    self.spark,
                    f"{self._withdrawn}/{batch}/{subdir}",
                    self._new_place(f"replaced/{batch}"),
                )


class GrowingTable(StoredTable):
    """An appendable table where each write adds one ``batch=<label>`` directory containing its partitions.

    The label is generated unless the caller provides one, which can later be passed to ``has_written``.
    """

    def has_written(self, label: str) -> bool:
        """Return whether the batch with this label was committed, even if its partitions have since been replaced."""
        search_dirs = (self.path, f"{self._work}/replaced")
        return self.exists and any(
            files.exists(self.spark, f"{root}/batch={label}") for root in search_dirs
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths of ``df``, such as ``obs_date=2024-10-26``."""
        return [
            "/".join(
                f"{name}={NULL_PARTITION if value is None else value}"
                for name, value in row.asDict().items()
            )
            for row in df.select(*self.partition_by).distinct().collect()
        ]

    def pieces(self) -> list[tuple[str, str]]:
        """List the ``(batch, partition)`` pair of each data directory."""
        return (
            _list_batch_partitions(self.spark, self.path, len(self.partition_by))
            if self.exists
            else []
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. The DataFrame is valid until a write replaces its files."""
        if partitions is None:
            return super().read()
        requested = set(partitions)
        return read_stored_table(
            self.spark,
            self.path,
            ["/".join(pair) for pair in self.pieces() if pair[1] in requested],
        )

    def replace(self, df: DataFrame, *, arranged: bool = False) -> "GrowingTable":
        """Overwrite the table with ``df`` as a single batch."""
        return self.replace_by(
            lambda staging_dir: self._write_table(
                df, arranged, f"{staging_dir}/{_batch_dir_name()}", staging_dir
            )
        )

    def append(
        self,
        df: DataFrame,
        *,
        arranged: bool = False,
        label: str | None = None,
        notes: DataFrame | None = None,
    ) -> "GrowingTable":
        """Append ``df`` and the side table ``notes`` in a single rename. The side table survives partition overwrites."""
        batch = _batch_dir_name(label)
        staging_dir = self._new_place("drafts")
        is_first_write = not self.exists
        data_dir = f"{staging_dir}/{batch}" if is_first_write else staging_dir
        self._write_table(
            df, arranged, data_dir, staging_dir if is_first_write else None
        )
        if notes is not None:
            notes.write.parquet(f"{data_dir}/{_SIDE_TABLE_PATH}")
        files.rename(
            self.spark,
            staging_dir,
            self.path if is_first_write else f"{self.path}/{batch}",
        )
        logger.info("appended to %s", self.path)
        return self

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Sequence[str],
        *,
        arranged: bool = False,
        label: str | None = None,
    ) -> "GrowingTable":
        """Overwrite ``partitions`` with ``df``. A listed partition with no rows in ``df`` is left empty."""
        if not self.exists:
            return self.append(df, arranged=arranged, label=label)
        self._write_table(df, arranged, staging_dir := self._new_place("drafts"))
        written_partitions = set(
            files.glob_paths(
                self.spark,
                staging_dir,
                "/".join(f"{name}=*" for name in self.partition_by),
            )
        )
        if unexpected_partitions := written_partitions - set(partitions):
            raise ValueError(
                f"rows were written for {sorted(unexpected_partitions)}, which are not being replaced"
            )
        for empty_partition in set(partitions) - written_partitions:
            files.create_dir(self.spark, f"{staging_dir}/{empty_partition}")
        return self._switch(staging_dir, f"{self._work}/{_batch_dir_name(label)}")


def _list_batch_partitions(
    spark: SparkSession, root: str, depth: int
) -> list[tuple[str, str]]:
    return [
        path.partition("/")[::2]
        for path in files.glob_paths(spark, root, "batch=*" + "/*=*" * depth)
    ]


def _batch_dir_name(label: str | None = None) -> str:
    # The "write-" prefix prevents Spark from inferring a numeric type for the partition value.
    return f"batch={label or f'write-{uuid4().hex}'}"
