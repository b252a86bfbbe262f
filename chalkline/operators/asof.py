"""A skew-resistant as-of join that avoids sending all rows of a key to a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    hour,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from chalkline.functions.columns import ColumnOrName
from chalkline.operators.latest import deduplicate_latest
from chalkline.operators.salting import salt_hot_keys


def join_as_of(
    df: DataFrame,
    events_df: DataFrame,
    *,
    key: str,
    at: str,
    event_time: str,
    tie_break: str,
    name: str
) -> DataFrame:
    """Add the struct column ``name``: the latest event for the row's ``key`` at or before ``at``, regardless of age.

    Among events with the same timestamp, the one with the highest ``tie_break`` is used.
    The struct is null if there is no matching event or the key is null.

    Rows and events are unioned and sorted within each key and hour, with hot keys salted,
    and the last event is forward-filled onto each row. Events are first deduplicated to one
    per key and timestamp. Each hour is seeded with the latest event from earlier hours,
    which is found with a window over one entry per hour.

    ``df`` is read more than once; materialize it first if it is expensive to compute.
    """
    min_ts = lit(df.agg(F.min(at).cast("string")).first()[0]).cast(
        df.schema[at].dataType
    )
    left_df = df.select(
        key,
        _epoch_hour(at).alias("hour"),
        col(at).alias("instant"),
        struct("*").alias("row"),
    )
    # Put all events up to the earliest row in one hour bucket, so a long history is reduced before the shuffle.
    is_recent = col(event_time) > min_ts
    hour_bucket = when(is_recent, _epoch_hour(event_time)).otherwise(
        _epoch_hour(min_ts) - 1
    )
    bucketed_df = events_df.dropna(subset=key).withColumn("hour", hour_bucket)
    event_struct = struct(events_df.columns).alias("event")

    latest_per_hour_df = deduplicate_latest(
        bucketed_df, ["hour", key], by=[event_time, tie_break]
    )
    key_hours_df = left_df.select(key, "hour").distinct()
    seed_events_df = (
        key_hours_df.unionByName(
            latest_per_hour_df.select(key, "hour", event_struct),
            allowMissingColumns=True,
        )
        .withColumn("carried", _last_event([key], "hour", isnotnull("event")))
        .filter("event IS NULL AND carried IS NOT NULL")
        .select(key, "hour", col("carried").alias("event"))
    )
    recent_events_df = deduplicate_latest(
        bucketed_df.filter(is_recent), [event_time, key], by=[tie_break]
    ).select(key, "hour", col(event_time).alias("instant"), event_struct)
    right_df = recent_events_df.unionByName(seed_events_df, allowMissingColumns=True)

    left_df, right_df, partition_cols = salt_hot_keys(
        left_df, right_df, ["hour", key], spread_by=["row"]
    )
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .withColumn(
            name,
            _last_event(partition_cols, asc_nulls_first("instant"), isnull("event")),
        )
        .filter("event IS NULL")
        .select("row.*", name)
    )


def _epoch_hour(ts: ColumnOrName) -> Column:
    return unix_date(to_date(ts)) * 24 + hour(ts)


def _last_event(partition_cols: list[str], *order_cols: ColumnOrName) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return last("event", ignorenulls=True).over(window)
