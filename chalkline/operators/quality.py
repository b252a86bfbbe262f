"""Data quality metrics for missing values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct


def count_missing(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` (including NaN) and ``n_empty`` per ``column_name`` in a single scan."""
    counts = []
    for name, dtype in df.dtypes:
        column = col(name)
        is_null = (
            column.isNull() | column.isNaN() if dtype == "double" else column.isNull()
        )
        is_empty = column == "" if dtype == "string" else lit(False)
        counts.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(is_null).alias("n_null"),
                count_if(is_empty).alias("n_empty"),
            )
        )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def compare_missing(label_col: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Union the ``count_missing`` results of several tables, with each table's name in ``label_col``."""
    result, *remaining = (
        count_missing(df).select(lit(name).alias(label_col), "*")
        for name, df in tables.items()
    )
    for counts in remaining:
        result = result.unionByName(counts)
    return result
