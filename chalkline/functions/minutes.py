"""Bitsets that represent sets of minutes of the day.

Unlike ``collect_set``, a bitset has a fixed size, so Spark can use hash
aggregation with code generation and avoid sorting the rows.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, bit_get, expr, get, lit

from chalkline.functions.clock import MINUTES_PER_DAY
from chalkline.functions.columns import ColumnOrName

_WORD_BITS = 64
_N_WORDS = math.ceil(MINUTES_PER_DAY / _WORD_BITS)


def collect_minute_bitset(minute_col: str) -> Column:
    """Aggregate the values of ``minute_col`` into a bitset."""
    bit_mask = f"shiftleft(1L, {minute_col} % {_WORD_BITS})"
    word_exprs = (
        f"bit_or(if({minute_col} DIV {_WORD_BITS} = {word_index}, {bit_mask}, 0L))"
        for word_index in range(_N_WORDS)
    )
    return expr(f"array({', '.join(word_exprs)})")


def has_minute(bitset: ColumnOrName, minute: Column) -> Column:
    """Check whether the bitset contains ``minute``."""
    return (
        bit_get(get(bitset, (minute / _WORD_BITS).cast("int")), minute % _WORD_BITS)
        == 1
    )


def count_minutes(bitset: ColumnOrName) -> Column:
    """Count the minutes in the bitset."""
    return aggregate(bitset, lit(0), lambda acc, word: acc + bit_count(word)).cast(
        "bigint"
    )
