"""Batch and streaming readers for the tables in a data directory.

Raw input lands as ``<name>.parquet``, a file or directory that jobs never modify.
Jobs that write to the data directory store their tables as ``<name>``. The occupancy
log is the union of both: the stored rows, partitioned by date, and the raw files,
excluding those already *ingested* into the stored log so their rows could be corrected.
"""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    raise_error,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from chalkline.sources import files
from chalkline.sources.schemas import SCHEMAS
from chalkline.sources.store import (
    table_exists,
    list_side_table_dirs,
    read_side_tables,
    read_stored_table,
)

LOG_TABLE = "occupancy_log"


def column_names(name: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [column.split()[0] for column in SCHEMAS[name].split(", ")]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A stored table overrides the raw one, except for the log, which uses both."""
    if name == LOG_TABLE:
        return read_log(spark, data_dir)
    if table_exists(spark, f"{data_dir}/{name}"):
        return read_stored_table(spark, f"{data_dir}/{name}").select(column_names(name))
    return _read_raw_table(spark, data_dir, name)


def read_log(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date | None = None,
    end_date: datetime.date | None = None,
    weekday: int | None = None,
) -> DataFrame:
    """Read the occupancy log, limiting well-formed timestamps to ``start_date`` through ``end_date``, inclusive.

    Stored partitions are pruned by the date range and by ``weekday``. Well-formed timestamp
    strings sort by date, so the range filter is also pushed down to the raw file scan.
    """

    def apply_date_filters(df: DataFrame) -> DataFrame:
        is_partitioned = "obs_date" in df.columns
        obs_date = col("obs_date")
        obs_time = col("obs_time")
        if start_date:
            df = df.filter(
                obs_date >= start_date
                if is_partitioned
                else obs_time >= start_date.isoformat().replace("-", "/")
            )
        if end_date:
            df = df.filter(
                obs_date <= end_date
                if is_partitioned
                else obs_time < end_date.isoformat().replace("-", "/") + "~"
            )
        if is_partitioned and weekday is not None:
            df = df.filter(F.weekday(obs_date) == weekday)
        return df.select(column_names(LOG_TABLE))

    return reduce(
        DataFrame.union, map(apply_date_filters, _read_log_parts(spark, data_dir))
    )


def list_stored_log_dates(spark: SparkSession, data_dir: str) -> list[datetime.date]:
    """Return the partition dates of the stored log in ascending order."""
    partition_dirs = files.glob_paths(
        spark, f"{data_dir}/{LOG_TABLE}", "batch=*/obs_date=????-??-??"
    )
    return sorted(
        {
            datetime.date.fromisoformat(path.rpartition("=")[2])
            for path in partition_dirs
        }
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read the existing and newly added Parquet files of a raw or stored table as a stream.

    ``file_filter`` is a predicate on ``_metadata``; files that do not match are not opened.
    """
    paths = _places(spark, data_dir, name)
    # With the default maxFileAge, Spark skips files over a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    basenames = (
        f"{name},{name}.parquet" if name == LOG_TABLE else paths[0].rpartition("/")[2]
    )
    df = reader.parquet(f"{data_dir}/{{{basenames}}}")
    if file_filter is not None:
        df = df.filter(file_filter)
    ingested_files = (
        _read_ingested_files(spark, data_dir) if name == LOG_TABLE else None
    )
    return (
        df
        if ingested_files is None
        else _join_on_file_name(df, ingested_files, "left_anti").drop("name")
    )


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return ``files.list_file_metadata`` for all files that a stream of the table would read."""
    return files.list_file_metadata(spark, *_places(spark, data_dir, name))


def list_ingestions(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return an identifier for each ingestion of raw files into the stored table."""
    return list_side_table_dirs(spark, f"{data_dir}/{name}")


def list_pending_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``name``, ``size`` and modification time (``written``) of raw log files not yet ingested.

    A file that was replaced after ingestion raises an error: reading it would
    duplicate the ingested rows, and skipping it would lose the new ones.
    """
    raw_files = files.list_file_metadata(
        spark, f"{data_dir}/{LOG_TABLE}.parquet"
    ).select(
        _raw_relative_path("file_path").alias("name"),
        col("file_size").alias("size"),
        unix_micros("file_modification_time").alias("written"),
    )
    ingested_files = _read_ingested_files(spark, data_dir)
    if ingested_files is None:
        return raw_files
    message = concat(
        lit(f"{LOG_TABLE}.parquet"),
        "name",
        lit(" has changed since the stored log took over its rows"),
    )
    is_pending = when(col("size") != col("size_then"), raise_error(message)).otherwise(
        isnull("size_then")
    )
    joined = raw_files.join(
        ingested_files.selectExpr("name", "size AS size_then"), "name", "left"
    )
    return joined.filter(is_pending).drop("size_then")


def read_log_files(
    spark: SparkSession, data_dir: str, pending_files: DataFrame
) -> DataFrame | None:
    """Read the given files from ``list_pending_log_files``, adding each row's source file ``name``.

    Returns None if ``pending_files`` is empty. Files older than its oldest entry are not opened.
    """
    min_mtime = pending_files.agg(F.min("written")).first()[0]
    if min_mtime is None:
        return None
    is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
        lit(min_mtime)
    )
    return _join_on_file_name(
        _read_raw_table(spark, data_dir, LOG_TABLE).filter(is_recent),
        pending_files,
        "left_semi",
    )


def _places(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the table's stored path, falling back to its raw path. The log may have both."""
    stored_path = f"{data_dir}/{name}"
    raw_path = f"{data_dir}/{name}.parquet"
    paths = [stored_path] if table_exists(spark, stored_path) else []
    if (name == LOG_TABLE or not paths) and files.exists(spark, raw_path):
        paths.append(raw_path)
    if not paths:
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return paths


def _read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet", recursiveFileLookup=True
    )


def _read_log_parts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    def read_part(path: str) -> DataFrame | None:
        if not path.endswith(".parquet"):
            return read_stored_table(spark, path)
        if _read_ingested_files(spark, data_dir) is None:
            return _read_raw_table(spark, data_dir, LOG_TABLE)
        return read_log_files(spark, data_dir, list_pending_log_files(spark, data_dir))

    return [
        part
        for part in map(read_part, _places(spark, data_dir, LOG_TABLE))
        if part is not None
    ]


def _read_ingested_files(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the list of ingested raw files from the side tables of the stored log's batches."""
    return read_side_tables(
        spark, f"{data_dir}/{LOG_TABLE}", "name string, size bigint"
    )


def _raw_relative_path(path_col: str) -> Column:
    """Return a file's path relative to the raw log, which stays the same if the data directory is moved."""
    return substring_index(path_col, f"/{LOG_TABLE}.parquet", -1)


def _join_on_file_name(df: DataFrame, files_df: DataFrame, how: str) -> DataFrame:
    return df.withColumn("name", _raw_relative_path("_metadata.file_path")).join(
        files_df, "name", how
    )
