"""Partition-based join keys for sets with no rare shingles, such as texts assembled from boilerplate.

Each set's shingles are hash-partitioned. Matching sets differ in fewer than twice as many shingles
as there are partitions, so in some partition they differ in at most one. Emitting a key for every
partition and for each of its one-shingle deletions therefore guarantees a shared key. Each key
covers several shingles, so it is selective even when the individual shingles are frequent (Deng
et al., "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015).

Both sets must use the same number of partitions. It is derived from the *size class* of the
smaller set, and classes are wide enough that the larger set is in the same class or the next.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.words import chain, splitmix64, expand_ranges

# Below this similarity, partitions are so small that their keys are no more selective than single shingles.
MIN_PERCENT = 60
_SLICE_SHINGLES = 1 << 18


def build_partition_postings(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and join key, replacing ``shared`` with ``key`` and its ``largest_partner`` size bound."""

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(batch["n_shingles"].to_numpy()) // _SLICE_SHINGLES
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
            ):
                chunk = batch[start:end]
                for set_indices, keys, max_partner_sizes in generate_partition_keys(
                    chunk["shared"], chunk["n_shingles"].to_numpy(), percent
                ):
                    postings = (
                        chunk.drop_columns("shared")
                        .take(set_indices)
                        .append_column("key", pa.array(keys))
                    )
                    yield postings.append_column(
                        "largest_partner", pa.array(max_partner_sizes)
                    )

    return sets_df.mapInArrow(
        generate_postings,
        f"{sets_df.drop('shared').schema.toDDL()}, key long, largest_partner long",
    )


def generate_partition_keys(
    shared_shingles: pa.ListArray, n_shingles: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (set indices, keys, maximum partner sizes) for each set's own size class, then for the class below.

    ``shared_shingles`` may omit shingles that are unique to one set, since that only reduces set differences.
    """
    class_bounds = [0]
    while class_bounds[-1] < n_shingles.max(initial=0):
        class_bounds.append((class_bounds[-1] + 1) * 100 // min(percent, 95))
    size_class = np.searchsorted(class_bounds, n_shingles)
    class_max = np.take(class_bounds, size_class)
    prev_class_max = np.take(class_bounds, size_class - 1)
    shingles = shared_shingles.flatten().to_numpy().view(np.uint64)
    shingle_set_indices = np.repeat(
        np.arange(len(shared_shingles)), shared_shingles.value_lengths().to_numpy()
    )
    mixed_hashes = splitmix64(shingles)

    for max_size, max_partner_size in (
        (class_max, n_shingles * 100 // percent),
        (prev_class_max, prev_class_max),
    ):
        n_parts = max_size * (100 - percent) // percent // 2 + 1
        part_ids, set_indices = expand_ranges(np.zeros_like(n_parts), n_parts)
        part_indices = (np.cumsum(n_parts) - n_parts)[
            shingle_set_indices
        ] + shingles.view(np.int64) % n_parts[shingle_set_indices]
        part_keys = splitmix64(chain(max_size[set_indices].astype(np.uint64), part_ids))
        np.add.at(part_keys, part_indices, mixed_hashes)
        set_indices = np.concatenate([set_indices, shingle_set_indices])
        keys = np.concatenate([part_keys, part_keys[part_indices] - mixed_hashes])
        yield set_indices, keys.view(np.int64), max_partner_size[set_indices]
