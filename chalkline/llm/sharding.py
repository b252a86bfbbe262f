"""Assign indivisible groups of rows to size-balanced shards using Karmarkar-Karp differencing.

The algorithm repeatedly merges the two partial partitions with the largest spread,
pairing the largest part of one with the smallest of the other, until one is left.
Large differences cancel early, and the remaining small ones fine-tune the balance.

The algorithm is sequential, so it is applied hierarchically. Each task partitions a few
thousand items into *bundles*, which become the items of the next level; the last level's
bundles are the shards. A task bundles the larger half of its items, then half of the
remainder, and so on. Bundles of every size therefore reach the last level, where they
can offset even a very large group and leave almost no skew.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from chalkline.llm.frames import settle, unique_column_name

# Maximum bundle size as a fraction of a shard, unless the bundle's items are larger.
_MAX_BUNDLE_SHARE = 1 / 16
_BUNDLE_SCHEMA = "item long, n_bytes long, n_rows long, bundle long, first_slot long"


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    group_by: str | None = None,
    items_per_shard: int = 512,
    n_pieces: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``size``, ``shard`` (0-based) and ``slot``, the row's contiguous 0-based position in its shard.

    A row's size is the UTF-8 length of its text plus 1 for a separator; a null text
    has size 1. Rows with the same ``group_by`` value (the text by default) get consecutive
    slots in one shard, and nulls are grouped with empty strings. A group larger than the
    average shard gets a dedicated shard. With fewer groups than shards, some shards are empty.

    Each task partitions about ``items_per_shard * n_shards`` items. For row numbering, each group
    is salted by id into ``n_pieces`` buckets, which spreads a huge group across tasks.
    Rows with null or duplicate ids still get distinct slots. Input order and partitioning only
    affect rows with the same id and text. Existing columns with the output names are overwritten.
    Empty input produces empty output.
    """
    if n_shards < 1 or n_pieces < 1 or items_per_shard < 16:
        raise ValueError(
            "n_shards and n_pieces must be at least 1, and items_per_shard at least 16"
        )
    group_col, salt_col, start_col = (
        unique_column_name(docs, name) for name in ("group", "piece", "start")
    )
    keyed_df = docs.withColumns(
        {
            group_col: xxhash64(
                coalesce(col(group_by or text).cast("string"), lit(""))
            ),
            salt_col: pmod(xxhash64(doc_id), lit(n_pieces)),
            "size": coalesce(octet_length(text), lit(0)).cast("long") + 1,
        }
    )
    buckets_df = settle(
        keyed_df.groupBy(group_col, salt_col)
        .agg(F.sum("size"), count("*"))
        .toDF("item", "piece", "n_bytes", "n_rows")
    )
    assignments_df = _assign_items_to_shards(
        _sum_sizes_by_key(buckets_df, "item"),
        buckets_df.count(),
        n_shards,
        items_per_shard * n_shards,
    )

    bucket_offset = F.sum("n_rows").over(
        Window.partitionBy("item").orderBy("piece")
    ) - col("n_rows")
    bucket_starts_df = buckets_df.join(assignments_df, "item").select(
        col("item").alias(group_col),
        col("piece").alias(salt_col),
        struct("shard", (col("first_slot") + bucket_offset).alias("slot")).alias(
            start_col
        ),
    )
    order_cols = [doc_id, "size", text] if group_by else [doc_id, "size"]
    row_index = (
        row_number().over(Window.partitionBy(group_col, salt_col).orderBy(*order_cols))
        - 1
    )
    return (
        keyed_df.join(bucket_starts_df, [group_col, salt_col])
        .withColumns(
            {
                "shard": col(start_col)["shard"],
                "slot": col(start_col)["slot"] + row_index,
            }
        )
        .drop(group_col, salt_col, start_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory. Within ``shard=<n>``, file names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def karmarkar_karp_partition(sizes: Sequence[int], n_parts: int) -> list[list[int]]:
    """Partition the indices of ``sizes`` into at most ``n_parts`` parts with approximately equal sums.

    Parts are returned largest first. Ties in spread are broken by the lower item index.
    """

    def compute_spread(parts: list[tuple[int, list[int]]]) -> int:
        return parts[0][0] - (parts[-1][0] if len(parts) == n_parts else 0)

    # Each partial partition stores only its non-empty parts, largest first.
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, parts), (_, _, other_parts) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        n_empty = n_parts - len(parts)
        for rank, (size, members) in enumerate(other_parts[n_empty:], 1):
            target_size, target_members = parts[-rank]
            shorter, longer = sorted((members, target_members), key=len)
            longer.extend(shorter)
            parts[-rank] = (target_size + size, longer)
        parts = sorted(parts + other_parts[:n_empty], key=lambda part: -part[0])
        heapq.heappush(heap, (-compute_spread(parts), index, parts))
    return [members for _, members in heap[0][2]] if heap else []


def _sum_sizes_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).sum("n_bytes", "n_rows").toDF("item", "n_bytes", "n_rows")


def _assign_items_to_shards(
    items_df: DataFrame, max_items: int, n_shards: int, items_per_task: int
) -> DataFrame:
    """Return the ``shard`` and ``first_slot`` of every ``item``."""
    n_tasks = max(1, math.ceil(max_items / items_per_task))

    def bundle_task_items(table: pa.Table) -> pa.Table:
        return _bundle_items(
            table.drop_columns("task"), n_shards, table["task"][0].as_py(), n_tasks
        )

    task_items_df = items_df.withColumn("task", pmod(xxhash64("item"), lit(n_tasks)))
    bundled_df = settle(
        task_items_df.groupBy("task").applyInArrow(bundle_task_items, _BUNDLE_SCHEMA)
    )
    if n_tasks == 1:
        return bundled_df.select(
            "item", col("bundle").cast("int").alias("shard"), "first_slot"
        )
    bundle_sizes_df = _sum_sizes_by_key(bundled_df, "bundle")
    bundle_shards_df = _assign_items_to_shards(
        bundle_sizes_df, bundle_sizes_df.count(), n_shards, items_per_task
    ).toDF("bundle", "shard", "bundle_slot")
    first_slot = col("bundle_slot") + col("first_slot")
    return bundled_df.join(bundle_shards_df, "bundle").select(
        "item", "shard", first_slot.alias("first_slot")
    )


def _bundle_items(
    items: pa.Table, n_shards: int, task_id: int, n_tasks: int
) -> pa.Table:
    """Assign each of a task's items a bundle id and a row offset within that bundle."""
    items = items.sort_by([("n_bytes", "descending"), ("item", "ascending")])
    sizes = items["n_bytes"].to_pylist()
    n_rows = items["n_rows"].to_numpy()
    bundle_ids = np.empty_like(n_rows)
    first_slots = np.empty_like(n_rows)
    bundle_id = task_id
    for start, end in (
        [(0, len(sizes))]
        if n_tasks == 1
        else _split_into_size_tiers(sizes, n_shards, n_tasks)
    ):
        for part in karmarkar_karp_partition(sizes[start:end], n_shards):
            members = start + np.array(part)
            bundle_ids[members] = bundle_id
            first_slots[members] = np.cumsum(n_rows[members]) - n_rows[members]
            bundle_id += n_tasks
    return items.append_column("bundle", [bundle_ids]).append_column(
        "first_slot", [first_slots]
    )


def _split_into_size_tiers(
    sizes: Sequence[int], n_shards: int, n_tasks: int
) -> Iterator[tuple[int, int]]:
    """Split descending sizes into index ranges of half the remaining items, or fewer if bundles would be too large."""
    prefix_sums = np.cumsum([0, *sizes])
    start = 0
    max_bytes = prefix_sums[-1] * n_tasks * _MAX_BUNDLE_SHARE
    while start < len(sizes):
        max_items = prefix_sums.searchsorted(prefix_sums[start] + max_bytes) - start
        end = start + max(2 * n_shards, min(max_items, (len(sizes) - start) // 2))
        yield start, end
        start = end
