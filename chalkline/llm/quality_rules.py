"""Filter documents by their ratio of content to boilerplate.

Two heuristic rules reject very short or highly repetitive texts. For the rest, a
conditional random field (CRF) labels each line as content or boilerplate. It combines
a line's features with the labels of its neighbours, so a short line between paragraphs
is labelled as content while an isolated word in a menu is not.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from chalkline.llm.chain_crf import ChainCrf
from chalkline.llm.frames import (
    sample_labelled_docs,
    build_list_array,
    map_text_batches,
    records,
    settle,
    with_struct_fields,
)
from chalkline.llm.words import NON_SPACE, TokenizedTexts, build_byte_class_table, chain

# Initial weights of the line features, each of which ranges from 0 to 1. Positive weights favour content.
PRIOR_WEIGHTS = {
    "bias": 2.0,
    "shortness": -1.0,
    "ends_sentence": 1.5,
    "symbols_per_word": -8.0,
    "exclamations_per_word": -3.0,
    "punctuation_share": -3.0,
    "capital_share": -4.0,
    "digit_share": -2.0,
    "stutter_share": -8.0,
    "repeat_share": -1.5,
    "is_duplicate": -1.5,
}
PRIOR_MODEL = ChainCrf(tuple(PRIOR_WEIGHTS.values()), switch_cost=1.5)

_REPEAT_WINDOW = 5
_LINES_PER_SEQUENCE = 32
_WORD_BYTE_CLASSES = build_byte_class_table(NON_SPACE)
# Count each character once by matching only its leading UTF-8 byte.
_CHARACTER_BYTE_CLASSES = build_byte_class_table(r"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL_BYTE_CLASSES = build_byte_class_table("[#*$%&|<>]")
_EXCLAMATION_BYTE_CLASSES = build_byte_class_table("!")
_PUNCTUATION_BYTE_CLASSES = build_byte_class_table(r"[!-/:-@\[-`{-~]")
_UPPERCASE_BYTE_CLASSES = build_byte_class_table("[A-Z]")
_DIGIT_BYTE_CLASSES = build_byte_class_table("[0-9]")
_SENTENCE_END_BYTE_CLASSES = build_byte_class_table("""[.?!"')]""")
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<long>"
)


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5000,
    lines_per_batch: int = 200_000,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> ChainCrf:
    """Fit the line model to at most ``max_documents`` documents that ``labels`` marks as good (1) or bad (0).

    Every non-blank line is used and inherits its document's label. Documents are concatenated, so that
    the model sees label transitions, and then split into sequences. Whole sequences are grouped into
    batches of about ``lines_per_batch`` lines; the batch size does not affect the model. A single batch
    is collected to the driver. Multiple batches stay on the executors, and their gradients are summed.
    With no labelled lines, for instance on an empty input, ``PRIOR_MODEL`` is returned unchanged.
    """

    def extract_line_features(texts: pa.Array) -> pa.Array:
        lines = _LineBatch(texts)
        return build_list_array(
            lines.features.ravel(),
            np.repeat(lines.owner, len(PRIOR_WEIGHTS)),
            len(texts),
        )

    sample = sample_labelled_docs(docs, labels, max_documents, label, doc_id, text)
    features_df = settle(
        sample.select(
            "draw",
            "label",
            map_text_batches(extract_line_features, "array<double>", "text").alias(
                "values"
            ),
        )
    )
    n_features = len(PRIOR_WEIGHTS)
    line_counts = dict(
        sorted(
            features_df.selectExpr("draw", f"size(values) DIV {n_features}").collect()
        )
    )
    line_offsets = dict(zip(line_counts, accumulate(line_counts.values(), initial=0)))
    batch_size = math.ceil(lines_per_batch / _LINES_PER_SEQUENCE) * _LINES_PER_SEQUENCE
    n_batches = math.ceil(sum(line_counts.values()) / batch_size)
    if not n_batches:
        return PRIOR_MODEL

    def split_into_chunks(document: Row) -> Iterator[tuple[int, tuple]]:
        """Split a document's lines at batch boundaries and yield each chunk keyed by its batch index."""
        offset = line_offsets[document.draw]
        features = np.reshape(document["values"], (-1, n_features))
        while len(features):
            chunk, features = np.split(features, [batch_size - offset % batch_size])
            yield offset // batch_size, (offset, document.label, chunk)
            offset += len(chunk)

    if n_batches == 1:
        sequences = _build_training_sequences(
            chunk
            for document in features_df.collect()
            for _, chunk in split_into_chunks(document)
        )
        return PRIOR_MODEL.fit(
            lambda model: sum(model.gradient(*batch) for batch in sequences)
        )

    batches = features_df.rdd.flatMap(split_into_chunks).groupByKey(
        n_batches, partitionFunc=int
    )
    sequences_rdd = (
        batches.values()
        .flatMap(_build_training_sequences)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return PRIOR_MODEL.fit(
            lambda model: sum(
                sequences_rdd.map(lambda batch: model.gradient(*batch)).collect()
            )
        )
    finally:
        sequences_rdd.unpersist()


def _build_training_sequences(
    stretches: Iterable[tuple[int, int, np.ndarray]],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Reshape ``(line offset, label, features)`` chunks into a batch of full-length sequences and a shorter remainder."""
    _, labels, chunks = zip(*sorted(stretches))
    features = np.concatenate(chunks)
    targets = np.repeat(labels, [len(chunk) for chunk in chunks])
    split_index = len(targets) - len(targets) % _LINES_PER_SEQUENCE
    n_features = len(PRIOR_WEIGHTS)
    full_sequences = features[:split_index].reshape(
        -1, _LINES_PER_SEQUENCE, n_features
    ), targets[:split_index].reshape(-1, _LINES_PER_SEQUENCE)
    return [
        batch
        for batch in (
            full_sequences,
            (features[None, split_index:], targets[None, split_index:]),
        )
        if batch[1].size
    ]


def apply_quality_rules(
    docs: DataFrame,
    model: ChainCrf = PRIOR_MODEL,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics for the full text of each document, and the ``kept`` flag.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words in 5-grams that occur more than once in the text). ``base_failed`` is true
    if the text has too few words or too many repeated words.

    ``boilerplate_lines`` holds the 0-based indices of the lines that ``model`` rejects, and
    ``content_share`` is the fraction of ``word_chars`` in the remaining lines. A document is kept
    if ``base_failed`` is false and ``content_share`` is at least ``min_content_share``.

    Rows are evaluated independently, without a shuffle. Null and empty texts have metrics
    of 0 and fail. Other columns are preserved, unless an output column has the same name.
    An empty input returns an empty DataFrame.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        lines = _LineBatch(texts)
        is_content = model.decode(lines.features, lines.owner)
        word_chars = lines.by_text(lines.n_chars)
        return records(
            n_words=lines.words.counts,
            word_chars=word_chars,
            n_symbols=lines.by_text(lines.n_symbols),
            n_dup_lines=lines.by_text(lines.is_duplicate),
            n_repeat_words=lines.by_text(lines.n_repeat_words),
            content_share=lines.by_text(lines.n_chars * is_content)
            / np.maximum(word_chars, 1),
            boilerplate_lines=build_list_array(
                lines.numbers[~is_content], lines.owner[~is_content], len(texts)
            ),
        )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (col("content_share") >= min_content_share)
    metrics_df = with_struct_fields(
        docs, map_text_batches(compute_metrics, _METRICS_SCHEMA, text)
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


class _LineBatch:
    """The non-blank lines in a batch of texts, stored as one array per property."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts, _WORD_BYTE_CLASSES)
        newline_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) == ord("\n")
        )
        word_offsets = np.searchsorted(words.starts, newline_offsets)
        line_indices = np.flatnonzero(np.diff(word_offsets))
        self.starts = newline_offsets[line_indices] + 1
        self.first_word = word_offsets[line_indices]
        self.n_words = word_offsets[line_indices + 1] - self.first_word
        self.owner = words.owner[self.first_word]
        self.numbers = (
            line_indices
            - np.searchsorted(newline_offsets, words.text_starts - 1)[self.owner]
        )

        self.n_chars = self._count_bytes(_CHARACTER_BYTE_CLASSES)
        self.n_symbols = self._count_bytes(_SYMBOL_BYTE_CLASSES)
        self.n_repeat_words = self._count_words(words.in_repeated_gram(_REPEAT_WINDOW))
        line_hashes = chain(
            words.hash_spans(self.starts, newline_offsets[line_indices + 1]), self.owner
        )
        self.is_duplicate = np.ones(len(line_indices), bool)
        self.is_duplicate[np.unique(line_hashes, return_index=True)[1]] = False

    @cached_property
    def features(self) -> np.ndarray:
        """The feature matrix, with one row per line and columns in ``PRIOR_WEIGHTS`` order."""
        words = self.words
        repeats_previous = np.diff(words.hashes, prepend=np.uint64(0)) == 0
        repeats_previous[self.first_word] = False
        last_byte_offsets = words.ends[self.first_word + self.n_words - 1] - 1
        columns = {
            "bias": np.ones(len(self.starts)),
            "shortness": 1 / self.n_words,
            "ends_sentence": words.classify(_SENTENCE_END_BYTE_CLASSES)[
                last_byte_offsets
            ],
            "symbols_per_word": np.minimum(self.n_symbols / self.n_words, 1),
            "exclamations_per_word": np.minimum(
                self._count_bytes(_EXCLAMATION_BYTE_CLASSES) / self.n_words, 1
            ),
            "punctuation_share": self._count_bytes(_PUNCTUATION_BYTE_CLASSES)
            / self.n_chars,
            "capital_share": self._count_bytes(_UPPERCASE_BYTE_CLASSES) / self.n_chars,
            "digit_share": self._count_bytes(_DIGIT_BYTE_CLASSES) / self.n_chars,
            "stutter_share": self._count_words(repeats_previous) / self.n_words,
            "repeat_share": self.n_repeat_words / self.n_words,
            "is_duplicate": self.is_duplicate,
        }
        return np.column_stack([columns[name] for name in PRIOR_WEIGHTS])

    def by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values for each text."""
        return np.bincount(self.owner, values, self.words.n_texts).astype(np.int64)

    def _count_bytes(self, byte_classes: bytes) -> np.ndarray:
        return np.add.reduceat(
            self.words.classify(byte_classes), self.starts, dtype=np.int32
        )

    def _count_words(self, mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, self.first_word, dtype=np.int32)
