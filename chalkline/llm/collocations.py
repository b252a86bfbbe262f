"""Collocation extraction: find phrases whose words co-occur far more often than expected by chance.

Each shard counts its word-id n-grams in a counting quotient filter. Filters are sorted, so
they can be partitioned by any bit prefix, and partitions with the same prefix are merged across
shards. Only a few bytes are shuffled per distinct n-gram per shard, even for hot keys,
and all counts are exact because fingerprints can be decoded back into ids.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chalkline.llm.frames import settle, text_or_empty
from chalkline.llm.quotient_filter import NgramCodec, QuotientFilter, Tally
from chalkline.llm.word_ids import EncodedCorpus, encode_corpus, read_ids
from chalkline.llm.words import chain, splitmix64
from chalkline.operators.lookup import lookup_join

UNKNOWN_LANGUAGE = "und"

_FILTER_FIELD_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.int64(),
    pa.binary(),
    pa.binary(),
    pa.list_(pa.binary()),
    pa.binary(),
)
_FILTER_SCHEMA = pa.schema(
    [*zip(QuotientFilter._fields, _FILTER_FIELD_TYPES), ("shard", pa.int64())]
)
_NGRAM_SCHEMA = "word_ids array<long>, count long, hash long"
# Bloom filter sizing: bits per frequent n-gram, and log2 of the maximum number of bits (8 MB).
_BITS_PER_GRAM, _MAX_TABLE_BITS = 32, 26
_RANKING_TASKS = 256


@dataclass(frozen=True)
class PhraseSettings:
    """Phrases have up to ``max_words`` words and occur at least ``min_count`` times in their language.

    The other settings only affect partitioning: a shard holds about ``shard_bytes`` of text, and a merge handles
    about ``merge_size`` fingerprints. Each pass splits a filter into at most ``2 ** fan_bits`` partitions.
    """

    max_words: int = 5
    min_count: int = 100
    shard_bytes: int = 1 << 23
    merge_size: int = 1 << 21
    fan_bits: int = 8


class PhraseCounts(NamedTuple):
    """``phrases`` has ``lang``, ``phrase``, ``n_words`` and ``count``; ``totals`` has ``lang`` and its word count ``n``."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    settings: PhraseSettings = PhraseSettings(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> PhraseCounts:
    """Return exact counts of the frequent words and phrases per language, including overlapping occurrences.

    A-Z are lower-cased, each full text is split into segments at ``.,;:!?`` and line breaks, and segments are
    tokenized on spaces and tabs. A phrase is a run of consecutive words within one segment, joined by spaces.

    A null or empty text has no words, a null language becomes ``und``, and duplicate rows are each
    counted. Other columns are ignored, regardless of name. Empty input produces empty DataFrames.
    """
    language = coalesce(
        make_valid_utf8(col(lang).cast("string")), lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(language.alias("lang"), text_or_empty(text).alias("text"))
    corpus = encode_corpus(texts, settings.min_count, settings.shard_bytes)
    n_words = corpus.totals.agg(zeroifnull(F.sum("n"))).first()[0]
    prefix_bits = math.ceil(math.log2(max(n_words / settings.merge_size, 1)))

    ngram_dfs, bloom_filter = [], None
    for length in range(2, settings.max_words + 1):
        if ngram_dfs and (bloom_filter := _build_bloom_filter(ngram_dfs[-1])) is None:
            break
        codec = NgramCodec(length, max(corpus.n_ids.bit_length(), 1))
        ngram_dfs.append(
            settle(
                _count_frequent_ngrams(
                    corpus.shards, codec, bloom_filter, prefix_bits, settings
                )
            )
        )
    unigrams = corpus.vocabulary.select(
        "lang", col("word").alias("phrase"), lit(1).alias("n_words"), "count"
    )
    phrases = (
        unigrams.unionByName(_decode_ngrams(reduce(DataFrame.union, ngram_dfs), corpus))
        if ngram_dfs
        else unigrams
    )
    return PhraseCounts(settle(phrases), corpus.totals)


def score_collocations(counts: PhraseCounts, subsumed_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase by its lowest-scoring split point.

    If the phrase occurs ``a`` times among ``n`` words, and the left and right parts of a split occur ``l`` and
    ``r`` times, the split scores ``1000 * a * n / (l * r)``, computed exactly and rounded down. Ties go to
    the first split; ``cut`` is the number of words before it. A phrase is dropped if it is
    contained in a longer frequent phrase with at least ``subsumed_percent`` percent of its count.
    """
    phrases = counts.phrases
    candidates = phrases.where("n_words > 1").withColumnRenamed("count", "a")
    # A phrase subsumed by any longer phrase is also subsumed by one exactly one word longer, so only check those.
    subphrase_expr = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    subphrases = candidates.selectExpr("lang", f"{subphrase_expr} AS phrase", "a")
    max_superphrase_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("most")
    )
    splits = (
        candidates.join(max_superphrase_counts, ["lang", "phrase"], "left")
        .where(isnull("most") | (100 * col("most") < subsumed_percent * col("a")))
        .selectExpr(
            "lang", "phrase", "n_words", "a", "explode(sequence(1, n_words - 1)) AS cut"
        )
    )
    for side, word_count_expr in (("l", "cut"), ("r", "cut - n_words")):
        part_counts = phrases.selectExpr("lang", "phrase AS part", f"count AS {side}")
        with_part = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {word_count_expr})")
        )
        splits = lookup_join(
            with_part, part_counts, ["lang", "part"], spread_by=["phrase"], how="inner"
        )
    a, n, left, right = (f"CAST({name} AS decimal(19, 0))" for name in "anlr")
    return (
        lookup_join(splits, counts.totals, ["lang"], spread_by=["phrase"], how="inner")
        .withColumn("score", expr(f"(1000 * {a} * {n}) DIV ({left} * {right})"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct("score", "cut", "l", "r")).alias("weakest"))
        .select(
            "lang",
            "phrase",
            "a",
            "weakest.l",
            "weakest.r",
            "n",
            "weakest.score",
            "weakest.cut",
        )
    )


def best_collocations(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` phrases per language by score, count, then phrase in byte order, with a 1-based ``rank``."""

    def take_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window)).where(
            col("rank") <= top_k
        )

    salted_top_k = take_top_k(
        scored.withColumn("heat", pmod(F.hash("phrase"), lit(_RANKING_TASKS))),
        "lang",
        "heat",
    )
    return take_top_k(salted_top_k, "lang").select(
        "lang", col("rank").cast("long"), *scored.columns[1:]
    )


def _count_frequent_ngrams(
    shards: DataFrame,
    codec: NgramCodec,
    bloom_filter: np.ndarray | None,
    prefix_bits: int,
    settings: PhraseSettings,
) -> DataFrame:
    """Count n-grams of one length, merging the quotient filters until one remains per ``prefix_bits``-bit prefix.

    Splitting a shard's filter on the full prefix at once would create tiny partitions on a large corpus. Instead,
    each pass splits on ``fan_bits`` more bits and merges proportionally more shards, which keeps merge size bounded.
    """

    def to_record_batch(counter: Tally, bits: int, shard: int) -> pa.RecordBatch:
        rows = [
            {**partition._asdict(), "shard": shard}
            for partition in counter.filters(codec.widths, bits)
        ]
        return pa.RecordBatch.from_pylist(rows, _FILTER_SCHEMA)

    def merge_filters(group: pa.Table) -> Tally:
        return Tally.merged(
            [QuotientFilter(**row) for row in group.drop_columns("shard").to_pylist()]
        )

    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, ids in read_ids(batches):
            if len(starts := _find_candidate_starts(ids, codec.length, bloom_filter)):
                fingerprints = codec.fingerprints(
                    [ids[starts + offset] for offset in range(codec.length)]
                )
                yield to_record_batch(
                    Tally.of(fingerprints, np.ones(len(starts), np.int64)),
                    bits_per_pass[0],
                    shard,
                )

    def merge_and_split(bits: int):
        return lambda group: pa.Table.from_batches(
            [to_record_batch(merge_filters(group), bits, group["shard"][0].as_py())]
        )

    def merge_and_emit_frequent(group: pa.Table) -> pa.Table:
        fingerprints, counts = merge_filters(group)
        is_frequent = counts >= settings.min_count
        ids = codec.ids(fingerprints[:, is_frequent])
        word_ids = pa.FixedSizeListArray.from_arrays(
            np.column_stack(ids).ravel().view(np.int64), codec.length
        )
        columns = [
            word_ids.cast(pa.list_(pa.int64())),
            counts[is_frequent],
            _hash_ngrams(ids).view(np.int64),
        ]
        return pa.table(columns, ["word_ids", "count", "hash"])

    bits_per_pass = [
        *range(settings.fan_bits, prefix_bits, settings.fan_bits),
        prefix_bits,
    ]
    schema = from_arrow_schema(_FILTER_SCHEMA)
    filters = shards.mapInArrow(count_shards, schema).withColumn(
        "shard", xxhash64("shard")
    )
    for bits, next_bits in zip(bits_per_pass, bits_per_pass[1:]):
        bucketed = filters.withColumn(
            "shard", pmod("shard", lit(1 << prefix_bits - bits))
        )
        filters = bucketed.groupBy("prefix", "shard").applyInArrow(
            merge_and_split(next_bits), schema
        )
    return filters.groupBy("prefix").applyInArrow(
        merge_and_emit_frequent, _NGRAM_SCHEMA
    )


def _find_candidate_starts(
    ids: np.ndarray, length: int, bloom_filter: np.ndarray | None
) -> np.ndarray:
    """Return start positions of n-grams whose words are all frequent and whose two (n-1)-grams pass the Bloom filter."""
    n_positions = max(len(ids) - length + 2, 0)
    columns = [ids[offset : offset + n_positions] for offset in range(length - 1)]
    is_candidate = np.logical_and.reduce([column != 0 for column in columns])
    if bloom_filter is not None:
        positions = np.flatnonzero(is_candidate)
        hashes = _hash_ngrams(column[positions] for column in columns)
        is_candidate[positions] = (
            bloom_filter[hashes >> 6 & len(bloom_filter) - 1] >> (hashes & 63) & 1
        )
    return np.flatnonzero(is_candidate[:-1] & is_candidate[1:])


def _hash_ngrams(ids: Iterable[np.ndarray]) -> np.ndarray:
    return splitmix64(reduce(chain, ids))


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray | None:
    """Build a single-hash Bloom filter as 64-bit blocks, or return None if there are no n-grams.

    A saturated filter costs time but never affects the counts.
    """
    if not (n_ngrams := ngrams.count()):
        return None
    n_blocks = 1 << min((n_ngrams * _BITS_PER_GRAM).bit_length(), _MAX_TABLE_BITS) - 6
    bits = ngrams.selectExpr(
        f"shiftright(hash, 6) & {n_blocks - 1} AS place",
        "shiftleft(1L, int(hash & 63)) AS bit",
    )
    blocks = bits.groupBy("place").agg(bit_or("bit").alias("word")).toArrow()
    bitset = np.zeros(n_blocks, np.int64)
    bitset[blocks["place"].to_numpy()] = blocks["word"].to_numpy()
    return bitset.view(np.uint64)


def _decode_ngrams(ngrams: DataFrame, corpus: EncodedCorpus) -> DataFrame:
    exploded = ngrams.select(
        "word_ids", "count", posexplode("word_ids").alias("position", "word_id")
    )
    words = lookup_join(
        exploded,
        corpus.vocabulary.drop("count"),
        ["word_id"],
        spread_by=["word_ids"],
        how="inner",
    )
    phrase = array_join(
        sort_array(collect_list(struct("position", "word")))["word"], " "
    )
    phrases = words.groupBy("lang", "word_ids", "count").agg(phrase.alias("phrase"))
    return phrases.select("lang", "phrase", size("word_ids").alias("n_words"), "count")
