"""Salt hot join keys to mitigate data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from chalkline.operators.sizing import has_small_input

SALT_COLUMN = "_salt"
# Keep each split of a hot key well below the average task size, so two splits in one task do not cause skew.
_SPLITS_PER_TASK = 4
_BUCKETS_PER_TASK = 16


def salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    many_keys: bool = False,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in ``rows`` and the lookup ``table`` for a shuffle join; return both and the join keys.

    One pass over the key columns finds the hot keys: those, including null, with more
    ``rows`` than the average per task. Each gets salts in proportion to its row count,
    and only hot keys are replicated in the table, once per salt. A row's salt is a hash
    of ``spread_by``, columns that vary within a key, so it is deterministic across task
    retries. If there are hot keys, ``SALT_COLUMN`` is added to both sides and to the
    join keys. String keys must use the default collation.

    Counting costs a shuffle of its own when there are nearly as many keys as rows. With
    ``many_keys``, hash buckets are counted first, and individual keys only if a bucket is hot.
    """
    # Equal keys have the same hash only if they have the same type.
    key = xxhash64(*(col(name).try_cast(rows.schema[name].dataType) for name in on))
    skip_salting = has_small_input(rows) or (
        many_keys and not _has_hot_bucket(rows, key)
    )
    salt_counts = {} if skip_salting else _count_salts(rows, key)
    if not salt_counts:
        return rows, table, list(on)

    map_entries = ", ".join(
        f"{key_hash}L, {count}L" for key_hash, count in salt_counts.items()
    )
    n_salts = coalesce(try_element_at(expr(f"map({map_entries})"), key), lit(1))
    salted = rows.withColumn(SALT_COLUMN, pmod(xxhash64(*spread_by), n_salts))
    replicated = table.withColumn(SALT_COLUMN, explode(sequence(lit(0), n_salts - 1)))
    return salted, replicated, [*on, SALT_COLUMN]


def _has_hot_bucket(rows: DataFrame, key: Column) -> bool:
    """Return whether any hash bucket exceeds the average rows per task. If none does, no key can be hot."""
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(pmod(key, lit(_BUCKETS_PER_TASK * n_tasks))).count()
    return bool(counts.agg(F.max("count") > F.sum("count") / n_tasks).first()[0])


def _count_salts(rows: DataFrame, key: Column) -> dict[int, int]:
    """Return the number of salts for each hot key hash.

    There are always fewer hot keys than tasks, so only that many top counts and the total are collected.
    """
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.select(key.alias("key")).rollup("key").count()
    top_counts = dict(counts.orderBy(desc("count")).limit(n_tasks + 1).collect())
    rows_per_task = top_counts.pop(None, 0) / n_tasks
    return {
        key: math.ceil(_SPLITS_PER_TASK * count / rows_per_task)
        for key, count in top_counts.items()
        if count > rows_per_task
    }
