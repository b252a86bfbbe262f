"""Watermarks that guard against future-dated timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    localtimestamp,
    timestamp_seconds,
    when,
)

from chalkline.functions.clock import to_event_time


def with_watermark(
    df: DataFrame, ts_col: str, delay: str, *, zone: str, trust_future: bool
) -> DataFrame:
    """Derive ``event_time`` from ``ts_col``, a wall-clock time in ``zone``, and watermark it with ``delay``.

    Watermarks only advance, so one row with a mistyped year would permanently make all later rows
    late. Unless ``trust_future`` is set, a row dated after the start of its batch does not advance
    the watermark. It is still processed, and stays in state until the watermark passes it.
    """
    if trust_future:
        return df.withColumn("event_time", to_event_time(ts_col)).withWatermark(
            "event_time", delay
        )
    # In a stream this is the checkpointed batch timestamp, so replays are deterministic.
    now = convert_timezone(None, lit(zone), localtimestamp())
    safe_event_time = when(col(ts_col) <= now, to_event_time(ts_col)).otherwise(
        timestamp_seconds(lit(0))
    )
    watermarked = df.withColumn("event_time", safe_event_time).withWatermark(
        "event_time", delay
    )
    # Downstream operators identify the watermark column by its metadata.
    return watermarked.select(
        *df.columns,
        to_event_time(ts_col).alias(
            "event_time", metadata=watermarked.schema[-1].metadata
        )
    )
