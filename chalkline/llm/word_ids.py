"""Encode a corpus as shards of word ids, without requiring the vocabulary to fit on one machine.

Each shard is first dictionary-encoded locally. Only its distinct words are then counted and
joined with the global vocabulary, so even the most frequent word is only one row per shard.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from chalkline.llm.frames import records, settle
from chalkline.llm.quotient_filter import from_planes, to_planes
from chalkline.llm.words import TokenizedTexts, build_byte_class_table
from chalkline.operators.numbering import add_row_numbers

# Punctuation and line breaks end a segment, and phrases never span segments.
_SEGMENT_DELIMITERS = r".,;:!?\x0A-\x0D"
_DELIMITER_BYTE_CLASSES = build_byte_class_table(f"[{_SEGMENT_DELIMITERS}]")
_WORD_BYTE_CLASSES = build_byte_class_table(rf"[^{_SEGMENT_DELIMITERS}\x20\x09]")
_SHARD_SCHEMA = "words array<struct<lang string, word string, count long>>, length long, stream binary"


class EncodedCorpus(NamedTuple):
    """Encoded ``shards``, readable with ``read_ids``, and their vocabulary.

    ``vocabulary`` has ``lang``, ``word``, ``count`` and ``word_id``, which ranges from 1 to ``n_ids``.
    ``totals`` has the word count ``n`` for each ``lang``, including rare words.
    """

    shards: DataFrame
    vocabulary: DataFrame
    n_ids: int
    totals: DataFrame


def encode_corpus(
    texts_df: DataFrame, min_count: int, shard_bytes: int
) -> EncodedCorpus:
    """Encode rows of non-null ``lang`` and ``text``. A word gets an id per language where it meets ``min_count``."""

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_size(batches, shard_bytes):
            words = TokenizedTexts(table["text"], _WORD_BYTE_CLASSES, lower=True)
            if len(words.starts):
                yield _dictionary_encode_words(words, table["lang"].combine_chunks())

    shards_df = settle(
        texts_df.mapInArrow(encode_shards, _SHARD_SCHEMA).withColumn(
            "shard", monotonically_increasing_id()
        )
    )
    shard_words_df = shards_df.select(
        "shard", posexplode("words").alias("place", "entry")
    ).select("shard", "place", "entry.*")
    counts_df = settle(
        shard_words_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    vocabulary_df, n_ids = add_row_numbers(
        counts_df.filter(col("count") >= min_count), "word_id"
    )
    sorted_entries = sort_array(
        collect_list(struct("place", zeroifnull("word_id").alias("word_id")))
    )
    # Each shard is one large row, so use as many partitions as shards regardless of the session's default.
    n_partitions = max(shards_df.count(), 1)
    word_ids_df = shard_words_df.join(
        vocabulary_df.drop("count"), ["lang", "word"], "left"
    ).repartition(n_partitions, "shard")
    id_lookup_df = word_ids_df.groupBy("shard").agg(
        sorted_entries["word_id"].alias("word_ids")
    )
    encoded_df = settle(
        shards_df.drop("words")
        .repartition(n_partitions, "shard")
        .join(id_lookup_df.hint("merge"), "shard")
    )
    return EncodedCorpus(
        encoded_df,
        vocabulary_df,
        n_ids,
        counts_df.groupBy("lang").agg(F.sum("count").alias("n")),
    )


def read_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard's id and its word ids in order, with 0 marking rare words and the end of each segment."""
    for batch in batches:
        for shard in batch.to_struct_array():
            local_ids = from_planes(
                shard["stream"].as_buffer(), shard["length"].as_py()
            ).view(np.int64)
            local_to_global = np.append(0, shard["word_ids"].values.to_numpy()).view(
                np.uint64
            )
            yield shard["shard"].as_py(), local_to_global[local_ids]


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``target_bytes`` of text, without splitting any text."""
    pending, total_bytes = [], 0
    for batch in batches:
        end_offsets = total_bytes + np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        boundaries = (
            np.flatnonzero(
                np.diff(
                    end_offsets // target_bytes, prepend=total_bytes // target_bytes
                )
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries]):
            yield pa.Table.from_batches([*pending, batch[start:end]])
            pending = []
        pending.append(batch[boundaries.max(initial=0) :])
        total_bytes = end_offsets.max(initial=total_bytes)
    if pending:
        yield pa.Table.from_batches(pending)


def _dictionary_encode_words(words: TokenizedTexts, langs: pa.Array) -> pa.RecordBatch:
    """Return one row with a dictionary of distinct (language, word) pairs and a stream of 1-based indices into it."""
    tokens = words.spell(np.arange(len(words.starts))).dictionary_encode()
    langs = langs.dictionary_encode()
    n_langs = len(langs.dictionary)
    pair_keys = (
        tokens.indices.to_numpy().astype(np.int64) * n_langs
        + langs.indices.to_numpy()[words.owner]
    )
    encoded_pairs = pa.array(pair_keys).dictionary_encode()
    pair_indices, (
        token_indices,
        lang_indices,
    ) = encoded_pairs.indices.to_numpy(), np.divmod(
        encoded_pairs.dictionary.to_numpy(), n_langs
    )
    entries = records(
        lang=langs.dictionary.take(lang_indices),
        word=tokens.dictionary.take(token_indices),
        count=np.bincount(pair_indices),
    )

    is_segment_end = np.maximum.reduceat(
        words.classify(_DELIMITER_BYTE_CLASSES), words.starts
    )
    stream = np.insert(pair_indices + 1, np.flatnonzero(is_segment_end) + 1, 0)
    return pa.record_batch(
        {
            "words": pa.ListArray.from_arrays([0, len(entries)], entries),
            "length": [len(stream)],
            "stream": [to_planes(stream, len(entries).bit_length())],
        }
    )
