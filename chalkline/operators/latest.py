"""Deduplicate rows, keeping the latest per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the first in descending order of the ``by`` columns.

    Spark plans this as a window group limit on both sides of the shuffle, so each map
    task emits at most one row per key, however many duplicates there are. Rows are sorted
    by ``keys``, so it is faster to list numeric or timestamp columns before long strings.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*(desc(column) for column in by))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )
