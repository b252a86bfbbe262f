"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from chalkline.operators.salting import SALT_COLUMN, salt_hot_keys
from chalkline.operators.sizing import fits_broadcast


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    n_bytes: int | None = None,
    many_keys: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one or a few rows per key.

    A broadcast hint is added only if the table's measured size, ``n_bytes``, is within the
    session's threshold. If the table is only estimated to fit, Spark chooses the join strategy.
    For larger tables, hot keys are salted using ``spread_by``, columns that vary within a key.
    Set ``many_keys`` when few rows are expected to share a key, to make hot key detection cheaper.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup, n_bytes):
        return df.join(lookup if n_bytes is None else broadcast(lookup), list(on), how)
    df, lookup, join_keys = salt_hot_keys(df, lookup, on, spread_by, many_keys)
    return df.join(lookup, join_keys, how).drop(SALT_COLUMN)
