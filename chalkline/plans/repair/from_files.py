"""End-to-end repair of legacy CSV logs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.clock import SLOT_MINUTES
from chalkline.functions.readings import first_number
from chalkline.operators.grid import LEGACY_END, LEGACY_START, SlotGrid
from chalkline.plans.history.transfer import import_csv_lines
from chalkline.plans.repair.series import REPAIRED_CSV, repair_series
from chalkline.sources.files import is_subpath
from chalkline.sources.scratch import resolve_output_dir
from chalkline.sources.store import StoredTable
from chalkline.sources.tables import column_names

logger = logging.getLogger(__name__)


def repair_from_files(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    *,
    interval: int = SLOT_MINUTES,
    start: str = LEGACY_START,
    end: str = LEGACY_END,
) -> DataFrame:
    """Import legacy CSV logs from a file or directory, repair them and write the corrected CSV.

    Lines are ordered newest first, so duplicates for a gym and timestamp resolve to the first line of
    the last file by name. Imported rows are written to ``<out_dir>/legacy_log``, so other repair jobs
    can use ``out_dir`` as their data directory. Malformed lines and lines in the current layout, which
    has no queue column, go to ``legacy_log_rejects`` with their raw text and the rejection reason.

    ``repair_series`` then writes ``repaired_csv`` and its other tables, and its result is returned.
    ``repair_summary`` records the input, inserted, removed and output row counts.
    """
    SlotGrid.of(interval, start, end)
    out_dir = resolve_output_dir(spark, out_dir)
    if is_subpath(spark, out_dir, csv_path) or is_subpath(
        spark, csv_path, f"{out_dir}/{REPAIRED_CSV}"
    ):
        raise ValueError(
            f"the output in {out_dir} would overlap the input files at {csv_path}"
        )
    lines = import_csv_lines(
        spark, csv_path, f"{out_dir}/legacy_log_rejects", legacy_only=True
    )
    imported = lines.withColumn("occupancy", first_number("occupancy")).select(
        column_names("legacy_log")
    )
    log = StoredTable(spark, f"{out_dir}/legacy_log").replace(imported).read()
    repaired = repair_series(
        spark, out_dir, out_dir, interval=interval, start=start, end=end
    )

    summary = StoredTable(spark, f"{out_dir}/repair_summary").replace(
        _summarize_repair(log, repaired)
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%d rows imported, %d inserted, %d removed, %d written",
            *summary.read().first(),
        )
    return repaired


def _summarize_repair(log: DataFrame, repaired: DataFrame) -> DataFrame:
    """Count the input, inserted, removed and output rows.

    A row counts as inserted if the log had none for its gym and timestamp. Both inputs use the same timestamp format.
    """
    keys = ("gym_name", "obs_time")
    combined = log.selectExpr(*keys, "1 AS n_before", "0 AS n_after").union(
        repaired.selectExpr(*keys, "0", "1")
    )
    counts_by_key = combined.groupBy(*keys).agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    )
    return counts_by_key.selectExpr(
        "zeroifnull(sum(n_before)) AS n_before",
        "count_if(n_before = 0) AS n_inserted",
        "zeroifnull(sum(greatest(n_before - n_after, 0))) AS n_removed",
        "zeroifnull(sum(n_after)) AS n_after",
    )
