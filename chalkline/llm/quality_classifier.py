"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Texts are tokenised into words and runs of punctuation. Features are n-grams of the
tokens and of their *shapes*, which encode case, digits and repetition. Shape features
generalise to words and languages not seen in training.

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). In each epoch, every shard of examples is trained independently
from the same global state, and the updates are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from chalkline.llm.chain_crf import sigmoid
from chalkline.llm.frames import (
    sample_labelled_docs,
    build_list_array,
    map_text_batches,
    records,
    settle,
)
from chalkline.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    build_byte_class_table,
    splitmix64,
)

_MAX_HASH_BITS = 22
_TOKEN_BYTE_CLASSES = build_byte_class_table(r"[0-9A-Za-z\x80-\xFF]", NON_SPACE)
_CASE_BYTE_CLASSES = build_byte_class_table("[A-Z]", "[0-9]", r"[a-z\x80-\xFF]")
_REPEAT_WINDOW = 4


@dataclass(frozen=True)
class ClassifierSettings:
    """Feature hashing and training hyperparameters.

    N-grams of up to ``max_n`` tokens are hashed into ``2 ** bits`` features. Training uses at
    most ``max_examples`` labelled documents, about ``examples_per_shard`` per task. ``alpha``
    and ``beta`` control the learning rates; ``l1`` and ``l2`` are the regularisation strengths.
    """

    bits: int = 18
    max_n: int = 2
    max_examples: int = 20_000
    examples_per_shard: int = 1000
    n_epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def __post_init__(self):
        if not 1 <= self.bits <= _MAX_HASH_BITS:
            raise ValueError(
                f"the model is broadcast, so bits must be from 1 to {_MAX_HASH_BITS}"
            )


@dataclass(frozen=True)
class QualityModel:
    """Per-feature FTRL state: ``sums`` accumulates proximally adjusted gradients and ``squares`` squared gradients."""

    settings: ClassifierSettings
    sums: np.ndarray
    squares: np.ndarray

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. They are exactly 0 where ``abs(sums) <= l1``."""
        sums = self.sums[features]
        settings = self.settings
        scale = (
            settings.beta + np.sqrt(self.squares[features])
        ) / settings.alpha + settings.l2
        return (np.clip(sums, -settings.l1, settings.l1) - sums) / scale

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply one FTRL update for a single example. ``features`` must not contain duplicates."""
        weights = self.weights(features)
        squares = self.squares[features]
        gradient = (sigmoid(weights @ values) - label) * values
        new_squares = squares + gradient**2
        self.sums[features] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(squares)) / self.settings.alpha * weights
        )
        self.squares[features] = new_squares


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
    *,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a binary classifier (labels 0 and 1) on the document text alone.

    Null labels, null ids and ids with conflicting labels are ignored, and documents are
    deduplicated. Other columns are ignored, regardless of their names. With no training
    examples, for instance on an empty input, the model scores every text 0.5.
    """
    sample = settle(
        sample_labelled_docs(docs, labels, settings.max_examples, label, doc_id, text)
    )
    n_shards = max(1, math.ceil(sample.count() / settings.examples_per_shard))

    def featurise(texts: pa.Array) -> pa.Array:
        text_indices, features, values = _extract_sparse_features(texts, settings)
        return build_list_array(
            records(feature=features.astype(np.int32), value=values.astype(np.float32)),
            text_indices,
            len(texts),
        )

    examples = (
        sample.withColumn("shard", pmod("draw", lit(n_shards)))
        .repartition(n_shards, "shard")
        .sortWithinPartitions("shard", "draw")
        .select(
            "shard",
            "label",
            map_text_batches(
                featurise, "array<struct<feature: int, value: float>>", "text"
            ),
        )
    )
    model = QualityModel(
        settings, np.zeros((1 << settings.bits) + 1), np.zeros((1 << settings.bits) + 1)
    )
    for _ in range(settings.n_epochs):
        model = _train_epoch(examples, model, n_shards)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the predicted probability of label 1 for the full text of each document.

    Rows are scored independently, without a shuffle. Null and empty texts have only the bias
    feature, so they all get the same score. An empty input returns an empty DataFrame.
    """
    settings = model.settings
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights())

    def score_batch(texts: pa.Array) -> pa.Array:
        text_indices, features, values = _extract_sparse_features(texts, settings)
        return pa.array(
            sigmoid(
                np.bincount(
                    text_indices, broadcast_weights.value[features] * values, len(texts)
                )
            )
        )

    return docs.withColumn(
        "score", F.round(map_text_batches(score_batch, "double", text), 9)
    )


def _train_epoch(
    examples: DataFrame, model: QualityModel, n_shards: int
) -> QualityModel:
    """Train for one epoch over all shards. At most one row per hashed feature is collected to the driver."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(
        (model.sums, model.squares)
    )
    settings = model.settings

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, squares = broadcast_state.value
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, shard_rows in groupby(rows, key=lambda row: row[0].as_py()):
            local_model = QualityModel(settings, sums.copy(), squares.copy())
            for _, label, entries in shard_rows:
                features, values = entries.values.flatten()
                local_model.learn(features.to_numpy(), values.to_numpy(), label.as_py())
            updated_features = np.flatnonzero(local_model.squares != squares)
            deltas = {
                "sums": (local_model.sums - sums)[updated_features],
                "squares": (local_model.squares - squares)[updated_features],
            }
            yield pa.record_batch({"feature": updated_features, **deltas})

    mean_deltas = (
        examples.mapInArrow(train_shards, "feature long, sums double, squares double")
        .groupBy("feature")
        .agg(F.sum("sums") / n_shards, F.sum("squares") / n_shards)
        .toArrow()
    )
    broadcast_state.destroy()
    features, sum_deltas, square_deltas = (
        column.to_numpy() for column in mean_deltas.columns
    )
    n_features = len(model.sums)
    return QualityModel(
        settings,
        model.sums + np.bincount(features, sum_deltas, n_features),
        model.squares + np.bincount(features, square_deltas, n_features),
    )


def _extract_sparse_features(
    texts: pa.Array, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature index and value of every non-zero entry, sorted by text index.

    Values are the square roots of the n-grams' relative frequencies, so each row is L2-normalised
    regardless of text length. The last feature, at index ``2 ** bits``, is the bias.
    """
    words = TokenizedTexts(texts, _TOKEN_BYTE_CLASSES)
    bias_index = 1 << settings.bits
    shift = settings.bits + 1
    keys = [(np.arange(len(texts)) << shift) | bias_index]
    for token_hashes in (words.hashes, _hash_token_shapes(words)):
        for n in range(1, settings.max_n + 1):
            positions, ngram_hashes = words.grams(n, of=token_hashes)
            keys.append(
                (words.owner[positions] << shift)
                | (ngram_hashes.view(np.int64) & (bias_index - 1))
            )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices = unique_keys >> shift
    features = unique_keys & (2 * bias_index - 1)
    values = np.sqrt(counts / np.bincount(text_indices, counts)[text_indices])
    return text_indices, features, np.where(features == bias_index, 1.0, values)


def _hash_token_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash the shape of each token. Punctuation tokens use their own hash as the shape."""
    case_classes = words.classify(_CASE_BYTE_CLASSES)
    first_class = case_classes[words.starts]
    last_class = case_classes[words.ends - 1]
    repeats_previous = (np.diff(words.hashes, prepend=np.uint64(0)) == 0) & (
        np.diff(words.owner, prepend=-1) == 0
    )
    shapes = (
        first_class
        + 4 * last_class
        + 16 * repeats_previous
        + 32 * words.in_repeated_gram(_REPEAT_WINDOW)
    )
    return splitmix64(np.where(first_class > 0, shapes.astype(np.uint64), words.hashes))
