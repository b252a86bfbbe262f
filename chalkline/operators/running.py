"""Running maxima and sums over all preceding rows, without moving the table to a single partition.

Each window partition spans one *band* of 65,536 consecutive positions. The carry from preceding bands
is computed recursively from the per-band totals, so four levels cover every 64-bit position.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, shiftrightunsigned, struct

from chalkline.functions.columns import ColumnOrName, as_column
from chalkline.sources.scratch import materialize

_POSITION_BITS = 64
_BAND_BITS = 16


def with_preceding_max(
    df: DataFrame, position_col: ColumnOrName, **values: ColumnOrName
) -> DataFrame:
    """Add each named value's maximum over the rows with a lower ``position_col``, or null if they have no value.

    ``position_col`` must be a non-null integer that few rows share.
    """
    return _with_preceding_aggregate(df, position_col, values, F.max, greatest)


def with_preceding_sum(
    df: DataFrame, position_col: ColumnOrName, **values: ColumnOrName
) -> DataFrame:
    """Add each named value's sum over the preceding rows; see ``with_preceding_max``."""
    return _with_preceding_aggregate(
        df, position_col, values, F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def _with_preceding_aggregate(
    df: DataFrame,
    position_col: ColumnOrName,
    values: dict[str, ColumnOrName],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    names = list(values)

    def prefix_scan(level_df: DataFrame, key: Column, n_bits: int) -> DataFrame:
        band_col = f"_band_{n_bits}"
        banded = level_df.withColumn(band_col, shiftrightunsigned(key, _BAND_BITS))
        band_window = Window.partitionBy(band_col).orderBy(
            key.bitwiseAND((1 << _BAND_BITS) - 1)
        )
        preceding = band_window.rangeBetween(Window.unboundedPreceding, -1)
        partials = banded.withColumns(
            {name: aggregate(name).over(preceding) for name in names}
        )
        if n_bits == _BAND_BITS:
            return partials.drop(band_col)
        totals = materialize(
            banded.groupBy(band_col).agg(
                *(aggregate(name).alias(name) for name in names)
            )
        )
        carry = prefix_scan(totals, col(band_col), n_bits - _BAND_BITS).select(
            band_col, struct(*names).alias("_carried")
        )
        combined = {name: combine(col(name), col("_carried")[name]) for name in names}
        return (
            partials.join(carry, band_col)
            .withColumns(combined)
            .drop(band_col, "_carried")
        )

    # Flip the sign bit so that positions keep their order when treated as unsigned.
    unsigned = (
        as_column(position_col).cast("bigint").bitwiseXOR(-(1 << (_POSITION_BITS - 1)))
    )
    return prefix_scan(
        df.withColumns({name: as_column(value) for name, value in values.items()}),
        unsigned,
        _POSITION_BITS,
    )
