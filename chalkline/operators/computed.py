"""Evaluate expensive column expressions only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` only once even if a later filter or lambda references it.

    The optimizer inlines a projected expression wherever it is referenced, so a text
    would be parsed again for every reference. Generator output cannot be inlined.
    Filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))
