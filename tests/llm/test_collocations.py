import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from chalkline.llm.collocations import (
    PhraseCounts,
    PhraseSettings,
    best_collocations,
    count_phrases,
    score_collocations,
)
from chalkline.llm.queries import top_collocations
from chalkline.llm.quotient_filter import NgramCodec, Tally
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, sliding_windows
from tests.support import configured, collect_sorted_tuples


def reference_counts(rows: list[tuple], max_words: int = 5) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split("[.,;:!?\n\x0b\x0c\r]", ascii_lower(text)):
            words = re.findall("[^ \t]+", segment)
            for length in range(1, min(max_words, len(words)) + 1):
                counts["und" if lang is None else lang].update(
                    sliding_windows(words, length)
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, top_k: int, subsumed_percent: int = 100
) -> list[tuple]:
    result = []
    for lang, counts in reference_counts(rows).items():
        n = sum(freq for phrase, freq in counts.items() if len(phrase) == 1)
        candidates = {
            phrase: freq
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= min_count
        }
        subphrases = (
            (part, freq)
            for phrase, freq in candidates.items()
            for k in range(2, len(phrase))
            for part in sliding_windows(phrase, k)
        )
        subsumed = {
            part
            for part, freq in subphrases
            if 100 * freq >= subsumed_percent * counts[part]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            freq, splits = counts[phrase], (
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            score, split_index, left, right = min(
                (1000 * freq * n // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append((" ".join(phrase), freq, left, right, n, score, split_index))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(result)


@pytest.mark.parametrize(
    "length, id_bits", [(2, 1), (2, 17), (3, 21), (4, 16), (5, 18), (5, 40)]
)
@pytest.mark.parametrize("prefix_bits", [0, 5, 32])
def test_partitioning_and_merging_filters_is_lossless(length, id_bits, prefix_bits):
    rng = np.random.default_rng(length)
    codec = NgramCodec(length, id_bits)
    ngram_pool = rng.integers(1 << id_bits, size=(length, 300), dtype=np.uint64)
    shards = [
        ngram_pool[:, np.minimum(rng.zipf(1.3, size), 299)] for size in (1, 40, 3000)
    ]
    tallies = [
        Tally.of(codec.fingerprints(ngrams), np.ones(ngrams.shape[1], np.int64))
        for ngrams in shards
    ]
    merged = Tally.merged(
        [part for tally in tallies for part in tally.filters(codec.widths, prefix_bits)]
    )
    assert dict(zip(zip(*codec.ids(merged.fingerprints)), merged.counts)) == Counter(
        zip(*np.hstack(shards))
    )


def test_fingerprints_differing_only_in_later_limb_are_not_merged():
    tally = Tally.of(
        np.array([[7, 7, 7, 3], [1, 2, 1, 2]], np.uint64), np.array([1, 10, 2**40, 5])
    )
    (quotient_filter,) = tally.filters([32, 8], 0)
    assert [array.tolist() for array in quotient_filter.read()] == [
        [[3, 7, 7], [2, 1, 2]],
        [5, 2**40 + 1, 10],
    ]


def test_sequential_ids_partition_evenly_and_filters_are_smaller_than_raw_keys():
    codec = NgramCodec(2, 20)
    ids = np.divmod(np.arange(1 << 16, dtype=np.uint64), 256)
    filters = list(
        Tally.of(codec.fingerprints(ids), np.ones(1 << 16, np.int64)).filters(
            codec.widths, 4
        )
    )
    assert [qf.size for qf in filters] == pytest.approx([4096] * 16, rel=0.1)
    n_bytes = sum(
        len(b"".join([qf.occupieds, qf.run_ends, *qf.remainders, qf.counters]))
        for qf in filters
    )
    assert n_bytes < 5 << 16


@pytest.mark.parametrize(
    "settings, threshold",
    [
        (
            PhraseSettings(min_count=3, shard_bytes=2000, merge_size=2000, fan_bits=2),
            "-1",
        ),
        (PhraseSettings(min_count=1), "10m"),
    ],
)
def test_counts_and_ranks_match_reference(spark, settings, threshold):
    rng = random.Random(21)
    fragments = [
        "New York",
        "new york city",
        "of the",
        "a",
        "b",
        "b",
        "É",
        "é",
        "Ｋ",
        "🧗",
        "one two three four five six",
    ]
    separators = [" "] * 8 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", "\xa0", "?"]
    lengths = rng.choices(range(40), k=150)
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(length))
        for length in lengths
    ]
    rows = [
        (rng.choice(["en", "de", "", None, "und"]), text)
        for text in [*texts, *EDGE_CASE_TEXTS, "Ｋ x, 🧗 x"]
    ]
    rows += [*rows[:5], *[("tie", "Ｋ x, 🧗 y")] * 3, ("silent", "...")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    docs = docs.selectExpr("*", "1 AS shard", "2 AS words", "3 AS count")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        counts = count_phrases(docs, settings)
        assert sorted(collect_sorted_tuples(counts.phrases)) == sorted(
            (lang, " ".join(phrase), len(phrase), count)
            for lang, counter in reference_counts(rows).items()
            for phrase, count in counter.items()
            if count >= settings.min_count
        )
        for top_k, percent in ((25, 100), (10_000, 60)):
            actual_df = best_collocations(score_collocations(counts, percent), top_k)
            assert sorted(collect_sorted_tuples(actual_df)) == reference_collocations(
                rows, settings.min_count, top_k, percent
            )


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**14 - 1
    left = 10**14
    right = 3 * 10**14
    n = 9 * 10**14
    phrases = [("en", "x y", 2, freq), ("en", "x", 1, left), ("en", "y", 1, right)]
    counts = PhraseCounts(
        spark.createDataFrame(
            phrases, "lang string, phrase string, n_words int, count long"
        ),
        spark.createDataFrame([("en", n)], "lang string, n long"),
    )
    assert collect_sorted_tuples(score_collocations(counts)) == [
        ("en", "x y", freq, left, right, n, 2999, 1)
    ]


def test_top_collocations_match_reference_on_sample_data(spark, sample_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("lang", "text")
    )
    assert (
        sorted(collect_sorted_tuples(top_collocations(spark, sample_dir)))
        == reference_collocations(rows, 100, 2000)
        != []
    )
