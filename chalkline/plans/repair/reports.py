"""Row count reconciliation and imputation accuracy reports for the repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from chalkline.operators.gapfill import GYM_SERIES, estimate_leave_one_out
from chalkline.operators.grid import LEGACY_GRID, with_grid_alignment
from chalkline.operators.observations import (
    deduplicate_readings,
    with_timestamp,
    replace_nan_with_null,
)
from chalkline.plans.repair.series import repair
from chalkline.plans.repair.steps import read_legacy_rows
from chalkline.sources.tables import read_table


def repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each gym's row counts before and after the repair.

    ``n_after = n_before - n_bad_time - n_repeats + n_missing - n_off_grid - n_unfilled``,
    where ``n_unfilled`` counts the slots that remain empty or incomplete.
    """
    log = with_timestamp(
        replace_nan_with_null(read_table(spark, data_dir, "legacy_log"))
    )
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in GYM_SERIES.values)
    counts_by_key = log.groupBy("ts", "gym_name").agg(
        expr("count(*) AS n_rows"), expr(f"sum({null_count_sql}) AS n_nulls")
    )
    counts_before = (
        with_grid_alignment(counts_by_key, LEGACY_GRID)
        .groupBy("gym_name")
        .agg(
            expr("sum(n_rows) AS n_before"),
            expr("sum(n_nulls) AS nulls_before"),
            expr("sum(if(ts IS NULL, n_rows, 0)) AS n_bad_time"),
            expr("sum(if(ts IS NULL, 0, n_rows - 1)) AS n_repeats"),
            expr("count_if(on_grid) AS n_on_grid"),
            expr("count_if(NOT on_grid) AS n_off_grid"),
            expr("coalesce(datediff(max(obs_date), min(obs_date)) + 1L, 0) AS n_days"),
        )
        .withColumn("n_slots", col("n_days") * len(LEGACY_GRID.daily_slots))
    )
    counts_after = (
        repair(log.filter("ts IS NOT NULL"), LEGACY_GRID)
        .groupBy("gym_name")
        .agg(expr("count(*) AS n_after"))
    )
    return (
        counts_before.join(counts_after, "gym_name", "left")
        .fillna(0, "n_after")
        .selectExpr(
            "gym_name",
            "n_before",
            "nulls_before",
            "n_bad_time",
            "n_repeats",
            "n_slots - n_on_grid AS n_missing",
            "n_off_grid",
            "n_slots - n_after AS n_unfilled",
            "n_after",
            "n_after - n_before AS n_inserted",
        )
    )


def repair_recovery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-out validation per gym, estimating each complete row from the rest of its day.

    ``n_within`` counts occupancy estimates with an error below 10 percent, ``n_status_equal``
    counts exact weather status matches, and ``mae`` is the mean absolute error.
    """
    estimates = estimate_leave_one_out(
        deduplicate_readings(read_legacy_rows(spark, data_dir))
    )
    return (
        estimates.withColumn("error", expr("abs(estimate.occupancy - occupancy)"))
        .groupBy("gym_name")
        .agg(
            expr("count(*) AS n_tested"),
            expr("count_if(10 * error < occupancy) AS n_within"),
            expr(
                "count_if(estimate.weather_status = weather_status) AS n_status_equal"
            ),
            expr("avg(error) AS mae"),
        )
    )
