"""Compact the small files that accumulate in the stored log from ingesting every 20 minutes."""

import json
import logging
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    from_json,
    lit,
    pmod,
    regexp_extract,
)

from chalkline.plans.history.stored_log import open_stored_log
from chalkline.sources.compactions import record_compaction
from chalkline.sources.scratch import materialize, resolve_output_dir
from chalkline.sources.store import NULL_PARTITION, GrowingTable, StoredTable
from chalkline.sources.tables import LOG_TABLE, column_names

logger = logging.getLogger(__name__)

_MEGABYTE = 1 << 20


def compact_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_mb: float = 128,
) -> DataFrame:
    """Compact fragmented partitions of the log in ``out_dir`` into files of about ``target_mb``; return the stored log.

    A date partition is fragmented if it spans multiple append batches or has more than twice the files
    its size requires. Rows with a null date form their own partition. Compacted partitions are swapped in
    atomically. Row contents, other partitions and delivered source files are unchanged.
    Per-date file, byte and row counts before and after are written to ``<out_dir>/compaction_report``.

    Live tables that have caught up with the log resume after compaction without reprocessing it.
    """
    if target_mb <= 0:
        raise ValueError(f"the target file size must be positive, not {target_mb}")
    out_dir = resolve_output_dir(spark, out_dir)
    log = open_stored_log(spark, data_dir, out_dir)
    stats_before = materialize(compute_partition_stats(log))
    files_per_partition = {
        stats.partition: n_target_files
        for stats in stats_before.collect()
        if _needs_compaction(
            stats, n_target_files := math.ceil(stats.n_bytes / (target_mb * _MEGABYTE))
        )
    }
    if files_per_partition:
        compacted_rows = _repartition_into_files(
            log.read(files_per_partition), files_per_partition
        )
        log.replace_partitions(
            compacted_rows,
            list(files_per_partition),
            arranged=True,
            label=record_compaction(log, files_per_partition),
        )

    stats_by_stage = stats_before.withColumn("stage", lit("before")).union(
        compute_partition_stats(log).withColumn("stage", lit("after"))
    )
    report = StoredTable(spark, f"{out_dir}/compaction_report").replace(
        stats_by_stage.drop("partition")
    )
    if logger.isEnabledFor(logging.INFO):
        for totals in (
            report.read()
            .groupBy("stage")
            .sum("n_files", "n_rows")
            .orderBy(desc("stage"))
            .collect()
        ):
            logger.info("%s compaction: %d files with %d rows", *totals)
    return log.read().select("row_id", "obs_date", *column_names(LOG_TABLE)[1:])


def compute_partition_stats(log: GrowingTable) -> DataFrame:
    """Return ``n_batches``, ``n_files``, ``n_bytes`` and ``n_rows`` for each ``obs_date`` and its ``partition``."""
    log_files = (
        log.read()
        .groupBy("obs_date", "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return log_files.groupBy("obs_date", _partition_name().alias("partition")).agg(
        count_distinct(regexp_extract("file_path", "(.*)/", 1)).alias("n_batches"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.sum("count").alias("n_rows"),
    )


def _partition_name() -> Column:
    return concat(
        lit("obs_date="), coalesce(col("obs_date").cast("string"), lit(NULL_PARTITION))
    )


def _needs_compaction(stats: Row, n_target_files: int) -> bool:
    return stats.n_batches > 1 or stats.n_files > 2 * n_target_files


def _repartition_into_files(
    rows: DataFrame, files_per_partition: dict[str, int]
) -> DataFrame:
    """Repartition to one task per output file, hashing each date's rows across its files and sorting by write order."""
    offsets = accumulate(files_per_partition.values(), initial=0)
    file_ranges = {
        partition: [offset, count]
        for (partition, count), offset in zip(files_per_partition.items(), offsets)
    }
    file_range = from_json(lit(json.dumps(file_ranges)), "map<string, array<int>>")[
        _partition_name()
    ]
    file_index = (file_range[0] + pmod(F.hash("row_id"), file_range[1])).cast("int")
    return rows.repartitionById(
        sum(files_per_partition.values()), file_index
    ).sortWithinPartitions("obs_date", "row_id")
