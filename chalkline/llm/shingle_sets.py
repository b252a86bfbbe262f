"""Build the word shingle sets for a Jaccard similarity join and prune them to the shingles that can overlap.

Shingles are 64-bit hashes. Documents with identical sets are deduplicated into a single
set, so duplicates add no downstream cost regardless of how many there are.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from chalkline.llm.frames import (
    build_list_array,
    map_text_batches,
    records,
    row_key,
    settle,
)
from chalkline.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    build_byte_class_table,
    chain,
    splitmix64,
)
from chalkline.operators.computed import with_computed_column

_WORD_BYTE_CLASSES = build_byte_class_table(NON_SPACE)
# The prefilter samples this multiple of the fraction of shingles in which two matching sets may differ.
_PREFILTER_MARGIN = 1.5


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Sets of ``shingle_words``-word shingles match at a Jaccard similarity of ``percent``% or more.

    Candidates must pass the prefix filter under ``n_orders`` shingle orderings. A shingle is a hot
    key if it occurs in more than ``crowd_size`` prefixes, and each task compares blocks of about
    ``block_size`` sets. These three settings affect only performance, not the result.
    """

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3
    block_size: int = 128
    crowd_size: int = 8

    def __post_init__(self):
        if (
            not 1 <= self.percent <= 100
            or min(self.shingle_words, self.n_orders, self.block_size) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the other settings at least 1"
            )

    def min_overlap(self, n_shingles: Column) -> Column:
        """Return the minimum number of shingles a set must share with any matching set."""
        return ceil(n_shingles * self.percent / 100)


class ShingleSets:
    """The distinct shingle sets of ``docs``.

    ``members`` has one row per document: ``id``, ``row_key``, ``n_shingles`` and the 128-bit
    ``digest`` of its set. ``sets`` has one row per non-empty set: ``digest``,
    ``n_shingles``, a unique ``set_no``, and ``first``, the member with the smallest id.
    """

    def __init__(
        self, docs: DataFrame, settings: JaccardSettings, doc_id: str, text: str
    ):
        self.settings = settings
        self._docs = docs.select(
            col(doc_id).alias("id"),
            row_key(doc_id, text).alias("row_key"),
            col(text).alias("text"),
        )

        def summarize_sets(texts: pa.Array) -> pa.Array:
            hashes, text_indices = compute_shingles(texts, settings.shingle_words)
            digest_halves = np.zeros((2, len(texts)), np.uint64)
            np.add.at(digest_halves[0], text_indices, hashes)
            np.add.at(digest_halves[1], text_indices, splitmix64(hashes))
            high, low = digest_halves.view(np.int64)
            return records(
                n_shingles=np.bincount(text_indices, minlength=len(texts)),
                digest=records(high=high, low=low),
            )

        set_summary = map_text_batches(
            summarize_sets,
            "n_shingles long, digest struct<high: long, low: long>",
            "text",
        )
        self.members = settle(
            self._docs.withColumn("set", set_summary).select("id", "row_key", "set.*")
        )
        member = struct(col("id").isNull().alias("lacks_id"), "id", "row_key")
        self.sets = settle(
            self.members.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min(member).alias("first"))
            .withColumn("set_no", monotonically_increasing_id())
        )

    def linkable(self) -> DataFrame:
        """Return the candidate sets that share enough shingles with others to possibly match.

        Each row has ``set_no``, ``n_shingles`` and ``shared``, the shingles that also occur in
        another candidate set, rarest first. Shingles unique to the set sort first in every
        ordering, so only ``n_prefix`` shared shingles remain in its prefix.
        """
        texts_df = (
            self._docs.select("row_key", "text")
            .dropDuplicates(["row_key"])
            .join(self._screened(), "row_key")
        )
        full_sets_df = settle(
            texts_df.select(
                "set_no", "n_shingles", self._lowest_shingles(1.0).alias("shingles")
            )
        )
        postings_df = full_sets_df.select(
            "set_no", "n_shingles", explode("shingles").alias("shingle")
        )
        # Both join sides are materialized, so Spark can split the skewed partitions of very frequent shingles.
        frequencies_df = settle(
            postings_df.groupBy("shingle").count().filter("count > 1")
        )
        n_prefix = size("shared") - self.settings.min_overlap(col("n_shingles")) + 1
        return settle(
            postings_df.join(frequencies_df, "shingle")
            .groupBy("set_no", "n_shingles")
            .agg(
                sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                    "shared"
                )
            )
            .withColumn("n_prefix", n_prefix.cast("int"))
            .filter("n_prefix > 0")
        )

    def _screened(self) -> DataFrame:
        """Prefilter the sets by counting a sample of low-hash shingles across all sets.

        Most documents have so many unique shingles in this sample alone that they cannot match any
        other. The filter has no false negatives, and it avoids shuffling the remaining shingles.
        """
        sets_df = self.sets.select("set_no", "n_shingles", "first.row_key")
        sampled_shingles = self._lowest_shingles(
            _PREFILTER_MARGIN * (100 - self.settings.percent) / 100
        )
        unique_counts_df = (
            with_computed_column(self._docs, "shingles", sampled_shingles)
            .join(sets_df, "row_key")
            .select("set_no", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(count("*").alias("n_sets"), F.min("set_no").alias("set_no"))
            .filter("n_sets = 1")
            .groupBy("set_no")
            .agg(count("*").alias("n_own"))
        )
        max_overlap = col("n_shingles") - coalesce("n_own", lit(0))
        candidates_df = sets_df.join(unique_counts_df, "set_no", "left").filter(
            max_overlap >= self.settings.min_overlap(col("n_shingles"))
        )
        return settle(candidates_df.drop("n_own"))

    def _lowest_shingles(self, fraction: float) -> Column:
        """Return each text's shingles whose hashes fall in the lowest ``fraction`` of the hash range."""
        n_words = self.settings.shingle_words
        max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

        def sample_shingles(texts: pa.Array) -> pa.Array:
            hashes, text_indices = compute_shingles(texts, n_words)
            is_sampled = hashes <= max_hash
            return build_list_array(
                hashes[is_sampled].view(np.int64), text_indices[is_sampled], len(texts)
            )

        return map_text_batches(sample_shingles, "array<long>", "text")


def compute_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, concatenated in text order, and the text index of each."""
    words = TokenizedTexts(texts, _WORD_BYTE_CLASSES, lower=True)
    positions, hashes = words.grams(n_words)
    text_indices = words.owner[positions]

    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < n_words))
    short_hashes = np.zeros(len(short_texts), np.uint64)
    for offset in range(n_words - 1):
        has_word = words.counts[short_texts] > offset
        short_hashes[has_word] = chain(
            short_hashes[has_word],
            words.hashes[words.first[short_texts[has_word]] + offset],
        )
    insert_at = np.searchsorted(text_indices, short_texts)
    hashes = np.insert(hashes, insert_at, splitmix64(short_hashes))
    text_indices = np.insert(text_indices, insert_at, short_texts)

    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        hashes[start:end].sort()
    is_first = (np.diff(text_indices, prepend=-1) != 0) | (
        np.diff(hashes, prepend=np.uint64(0)) != 0
    )
    return hashes[is_first], text_indices[is_first]
