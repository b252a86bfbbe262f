"""Streaming jobs that route and repair legacy log rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, to_date

from chalkline.functions.clock import SLOT_MINUTES, minute_of_day
from chalkline.operators.grid import LEGACY_END, LEGACY_START, SlotGrid
from chalkline.operators.observations import with_timestamp, replace_nan_with_null
from chalkline.parallel import run_concurrently
from chalkline.plans.repair.series import to_log_rows, repair
from chalkline.sources.scratch import resolve_output_dir
from chalkline.sources.store import GrowingTable
from chalkline.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    StreamSource,
    gym_bucket,
)


def _with_obs_date(log: DataFrame) -> DataFrame:
    return with_timestamp(log).withColumn("obs_date", to_date("ts"))


def stream_off_grid_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: int = SLOT_MINUTES,
    start: str = LEGACY_START,
    end: str = LEGACY_END,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Route each full row to ``<out_dir>/on_grid``, ``off_grid`` or ``bad_time``; return each row's sink.

    The interval must divide a day evenly: otherwise the slots would depend on a gym's first
    date, which a late row can still change.
    """
    grid = SlotGrid.of(interval, start, end)
    grid.require_daily()
    out_dir = resolve_output_dir(spark, out_dir)
    is_on_grid = grid.is_slot(minute_of_day("ts"))
    routes = {"on_grid": is_on_grid, "off_grid": ~is_on_grid, "bad_time": isnull("ts")}
    tables = {sink: GrowingTable(spark, f"{out_dir}/{sink}") for sink in routes}

    def route_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        run_concurrently(
            spark,
            *(
                partial(batch.append, tables[sink], batch_df.filter(routes[sink]))
                for sink in routes
            ),
        )

    StreamSource(spark, data_dir, "legacy_log", pace).feed(
        list(tables.values()), route_batch, through=_with_obs_date
    )
    on_grid_df, off_grid_df, quarantine_df = (
        table.read().select("row_id", lit(sink).alias("sink"), "gym_name", "ts")
        for sink, table in tables.items()
    )
    return on_grid_df.union(off_grid_df).union(quarantine_df)


def stream_repair_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: int = SLOT_MINUTES,
    start: str = LEGACY_START,
    end: str = LEGACY_END,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain ``<out_dir>/repaired_days`` to match a full repair of all rows received so far.

    A late row can change any estimate for its gym and day, but no others. Incoming rows are
    therefore stored in ``arrived_rows``, and each gym-day affected by a batch is recomputed
    from that table. Rows with malformed timestamps go to ``arrived_rows_rejects``.
    """
    grid = SlotGrid.of(interval, start, end)
    grid.require_daily()
    out_dir = resolve_output_dir(spark, out_dir)
    history = GrowingTable(spark, f"{out_dir}/arrived_rows", "obs_date")
    rejects = GrowingTable(spark, f"{out_dir}/arrived_rows_rejects")
    table = GrowingTable(spark, f"{out_dir}/repaired_days", "obs_date", "bucket")

    def repair_days(df: DataFrame) -> DataFrame:
        return repair(df, grid).withColumns(
            {"obs_date": to_date("ts"), "bucket": gym_bucket()}
        )

    def recompute_affected_days(batch: MicroBatch) -> None:
        batch.append(rejects, batch.rows.filter("ts IS NULL").drop("ts", "obs_date"))
        valid_df = (
            replace_nan_with_null(batch.rows.filter("ts IS NOT NULL"))
            .drop("obs_time")
            .withColumn("bucket", gym_bucket())
        )
        batch.redo_groups(
            table, history, valid_df, ["obs_date", "gym_name"], repair_days
        )

    StreamSource(spark, data_dir, "legacy_log", pace).feed(
        [table, history, rejects], recompute_affected_days, through=_with_obs_date
    )
    return to_log_rows(table.read())
