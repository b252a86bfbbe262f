"""Assign consecutive row numbers in a global order, without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from chalkline.sources.scratch import checkpoint

# monotonically_increasing_id stores the row offset within the partition in its low 33 bits.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    sorted_df: DataFrame, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add row numbers from ``start`` as ``output_col``, in partition order; return the result and its row count.

    The rows are checkpointed, so losing an executor cannot move a row to another
    partition. A row's number is its offset within its partition plus the sizes of
    the preceding partitions; only those sizes are collected to the driver.
    """
    with_ids = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), partition_id)
    return with_ids.withColumn(
        output_col, offset + col(output_col) % (1 << _ROW_OFFSET_BITS)
    ), sum(sizes.values())
