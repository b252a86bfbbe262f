"""DataFrame size estimates for broadcast and partitioning decisions."""

from pyspark.sql import DataFrame

_BYTES_PER_TASK = 8 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the input file sizes. Does not trigger a job."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def fits_broadcast(df: DataFrame, n_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits the session's broadcast threshold, using ``n_bytes`` if given, else an estimate."""
    return (
        estimate_size_bytes(df) if n_bytes is None else n_bytes
    ) <= _broadcast_threshold(df)


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the broadcast threshold, making skew irrelevant."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _plan_size_bytes(inputs.apply(index)) for index in range(inputs.size())
    ) <= _broadcast_threshold(df)


def coalesce_by_size(df: DataFrame, n_bytes: int) -> DataFrame:
    """Coalesce a file scan to a partition count based on its total size, ``n_bytes``, and the number of cores.

    Spark assumes an open cost of megabytes per file, so many small files would create thousands of nearly empty tasks.
    """
    return df.coalesce(
        max(
            2 * df.sparkSession.sparkContext.defaultParallelism,
            n_bytes // _BYTES_PER_TASK,
        )
    )


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
