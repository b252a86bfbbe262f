"""Detect benchmark contamination in a corpus using winnowing.

Winnowing keeps only the minimum of each run of consecutive k-gram hashes as a
fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for
Document Fingerprinting", 2003). Two texts that share a full window of words select
the same fingerprint in it, so joining on fingerprints has no false negatives. Each
fingerprint carries its surrounding words. A match is expanded to the few windows that contain
it, which are then joined on their text, so hash collisions cannot cause false positives
either. Both joins are against deduplicated keys, so text shared by many items causes no fan-out.

The benchmark can be arbitrarily large. Only a fixed-size Bloom filter is broadcast, which
lets each task drop nearly all fingerprints absent from the benchmark before the shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from chalkline.functions.columns import bind_once
from chalkline.llm.frames import (
    build_list_array,
    map_text_batches,
    records,
    row_key,
    settle,
    unique_column_name,
)
from chalkline.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    build_byte_class_table,
    expand_ranges,
)
from chalkline.operators.lookup import lookup_join

_WORD_BYTE_CLASSES = build_byte_class_table(ALPHANUMERIC)
_FILTER_BITS = 26
_SCAN_SCHEMA = (
    "n_words long, fingerprints array<struct<"
    "fingerprint: long, width: long, place: long, before: array<string>, onwards: array<string>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per row of ``docs``, with its id and its overlap with the items in ``benchmark``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
    A window is ``window`` consecutive words of an item, or the entire item if it is
    shorter. A document word is a hit if it falls within any occurrence of a window.
    The output columns are ``n_words``, ``n_hit``, ``hit_spans`` (the 0-based ``start`` and exclusive
    ``end`` of each run of hits), the sorted ``item_ids`` that matched, and
    ``contaminated``: true if there is a hit and at least ``min_percent`` percent of the words are hits.

    A null or empty text has no words, in either input. An item with a null id produces
    hits but is not listed. Rows with a null or duplicate id are evaluated on their own text.
    Other columns are ignored, regardless of name. Empty ``docs`` yields no rows; an empty benchmark yields no hits.
    """
    contamination = _compute_contamination(
        docs, benchmark, window, min_percent, doc_id, item_id, text
    )
    return contamination.drop("row_key").withColumnRenamed("id", doc_id)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    join_key = unique_column_name(docs, "row_key")
    contamination = _compute_contamination(
        docs, benchmark, window, min_percent, doc_id, item_id, text
    )
    contaminated_keys = settle(
        contamination.filter("contaminated")
        .select(col("row_key").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, row_key(doc_id, text))
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def winnow(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions and hashes of the fingerprints: the minimum k-gram hash per ``width``-word window."""
    k = (width + 1) // 2
    grams_per_window = width - k + 1
    positions, hashes = words.grams(k)
    if len(positions) < grams_per_window:
        return positions[:0], hashes[:0]
    text_indices = words.owner[positions]
    min_offsets = sliding_window_view(hashes, grams_per_window).argmin(axis=1)
    valid_starts = np.flatnonzero(
        text_indices[: len(min_offsets)] == text_indices[grams_per_window - 1 :]
    )
    is_selected = np.zeros(len(positions), bool)
    is_selected[valid_starts + min_offsets[valid_starts]] = True
    return positions[is_selected], hashes[is_selected]


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    doc_id: str,
    item_id: str,
    text: str,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window must have at least one word")

    def scan_items(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, _WORD_BYTE_CLASSES, lower=True)
        item_widths = np.minimum(words.counts, window)[words.owner]
        return _fingerprint_texts(
            words,
            np.unique(item_widths),
            lambda width, positions, _: item_widths[positions] == width,
        )

    scanned_items = benchmark.select(
        col(item_id).alias("item_id"),
        map_text_batches(scan_items, _SCAN_SCHEMA, text).alias("scan"),
    )
    item_fingerprints = settle(
        scanned_items.select("item_id", inline("scan.fingerprints"))
        .drop("place")
        .distinct()
    )
    widths = sorted(
        row.width for row in item_fingerprints.select("width").distinct().collect()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints)
    )

    def scan_docs(texts: pa.Array) -> pa.Array:
        return _fingerprint_texts(
            TokenizedTexts(texts, _WORD_BYTE_CLASSES, lower=True),
            widths,
            lambda _, __, hashes: _might_contain(bloom_filter.value, hashes),
        )

    scanned_docs = settle(
        docs.select(
            col(doc_id).alias("id"),
            row_key(doc_id, text).alias("row_key"),
            map_text_batches(scan_docs, _SCAN_SCHEMA, text).alias("scan"),
        ).select("id", "row_key", "scan.*")
    )
    hits = _extend_hits(
        scanned_docs.select("row_key", inline("fingerprints")), item_fingerprints
    )
    n_hit = coalesce(array_size("hit_words"), lit(0)).cast("long")
    return scanned_docs.join(settle(hits), "row_key", "left").select(
        "row_key",
        "id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce(_collapse_to_ranges(col("hit_words")), array()).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _fingerprint_texts(
    words: TokenizedTexts,
    widths: Sequence[int],
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> pa.Array:
    """Return each text's word count and the fingerprints that pass ``predicate``, with all words in their windows."""
    selected = [np.empty((3, 0), np.int64)]
    for width in widths:
        positions, hashes = winnow(words, width)
        mask = predicate(width, positions, hashes)
        selected.append(
            np.stack(
                [
                    positions[mask],
                    hashes[mask].view(np.int64),
                    np.full(mask.sum(), width),
                ]
            )
        )
    selected = np.hstack(selected)
    positions, hashes, width = selected[:, np.argsort(selected[0], kind="stable")]
    text_indices = words.owner[positions]
    position_in_text = positions - words.first[text_indices]
    n_before = np.minimum(position_in_text, width // 2)

    def slice_words(starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        word_indices, fingerprint_indices = expand_ranges(starts, lengths)
        return build_list_array(
            words.spell(word_indices), fingerprint_indices, len(starts)
        )

    fingerprints = records(
        fingerprint=hashes,
        width=width,
        place=position_in_text,
        before=slice_words(positions - n_before, n_before),
        onwards=slice_words(
            positions, np.minimum(words.first[text_indices + 1] - positions, width)
        ),
    )
    return records(
        n_words=words.counts,
        fingerprints=build_list_array(fingerprints, text_indices, words.n_texts),
    )


def _build_bloom_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a Bloom filter indexed by the fingerprints' low bits. Collects at most one row per 64-bit block."""
    bit_index = pmod("fingerprint", lit(1 << _FILTER_BITS))
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    blocks = (
        item_fingerprints.groupBy(shiftright(bit_index, 6).alias("cell"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bitset[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bitset


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_index = hashes.view(np.int64) & ((1 << _FILTER_BITS) - 1)
    return (bloom_filter[bit_index >> 6] >> (bit_index & 63)) & 1 == 1


def _extend_hits(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Return the sorted ``hit_words`` and ``item_ids`` for each ``row_key`` with at least one match."""
    spans = collect_set(struct("start", "width"))
    hit_words = flatten(
        transform(
            spans,
            lambda span: sequence(span["start"], span["start"] + span["width"] - 1),
        )
    )
    return (
        _find_matching_windows(doc_fingerprints, item_fingerprints)
        .groupBy("row_key")
        .agg(
            sort_array(array_distinct(hit_words)).alias("hit_words"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _find_matching_windows(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Return the document windows that also occur in the benchmark, with the matching ``item_ids``."""
    join_keys = ["fingerprint", "width"]
    spread_by = ["row_key", "place"]
    candidates = lookup_join(
        doc_fingerprints,
        item_fingerprints.select(join_keys).distinct(),
        join_keys,
        spread_by=spread_by,
        how="left_semi",
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    item_windows = settle(
        _explode_windows(item_fingerprints).groupBy("window").agg(item_ids)
    )
    doc_windows = _explode_windows(candidates).withColumn(
        "start", col("place") - size("before") + col("skipped")
    )
    return lookup_join(
        doc_windows, item_windows, ["window"], spread_by=spread_by, how="inner"
    )


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Return one row per full ``window`` containing a fingerprint; ``skipped`` is its offset in the context words."""
    return (
        fingerprints.withColumn("skipped", explode(sequence(lit(0), size("before"))))
        .filter("skipped + width <= size(before) + size(onwards)")
        .withColumn(
            "window",
            expr(
                "array_join(slice(concat(before, onwards), skipped + 1, int(width)), ' ')"
            ),
        )
    )


def _collapse_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct integers into contiguous ranges with a ``start`` and an exclusive ``end``."""

    def to_ranges(values: Column) -> Column:
        run_starts = F.filter(
            values, lambda x, i: ~get(values, i - 1).eqNullSafe(x - 1)
        )
        run_ends = F.filter(values, lambda x, i: ~get(values, i + 1).eqNullSafe(x + 1))
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
        )

    return bind_once(positions, to_ranges)
