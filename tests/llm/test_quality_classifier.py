import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm import quality_classifier
from chalkline.llm.quality_classifier import (
    ClassifierSettings,
    QualityModel,
    score_quality,
    train_quality_model,
)
from chalkline.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    junk,
    prose,
    sliding_windows,
)


def reference_features(text: str) -> dict[tuple, float]:
    """Compute unigram and bigram features for tokens and token shapes, without feature hashing."""

    def classify_char(char: str) -> str:
        return (
            "capital" if "A" <= char <= "Z" else "digit" if char.isdigit() else "small"
        )

    tokens = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+|[!-/:-@\[-`{-~]+", text)
    window_counts = Counter(sliding_windows(tokens, 4))
    repeated_positions = {
        start + offset
        for start, window in enumerate(sliding_windows(tokens, 4))
        if window_counts[window] > 1
        for offset in range(4)
    }
    shapes = [
        (
            (
                classify_char(token[0]),
                classify_char(token[-1]),
                tokens[i - 1 : i] == [token],
                i in repeated_positions,
            )
            if token.isalnum()
            else token
        )
        for i, token in enumerate(tokens)
    ]
    sequences = enumerate((tokens, shapes))
    ngram_counts = Counter(
        (kind, ngram)
        for kind, sequence in sequences
        for n in (1, 2)
        for ngram in sliding_windows(sequence, n)
    )
    return {
        ngram: math.sqrt(count / (ngram_counts.total() + 1))
        for ngram, count in ngram_counts.items()
    } | {"bias": 1.0}


def test_features_and_scores_match_reference(spark):
    rng = random.Random(25)
    settings = ClassifierSettings(bits=22)
    texts = [
        *(generate(rng, 12) for generate in (prose, junk) * 3),
        "Buy 2 now! " * 3,
        "",
    ]
    feature_vectors = [{} for _ in texts]
    for doc_index, feature, value in zip(
        *quality_classifier._extract_sparse_features(pa.array(texts), settings)
    ):
        feature_vectors[doc_index][feature] = value

    def compute_dot_products(vectors: list[dict]) -> list[float]:
        return [
            sum(value * right.get(key, 0) for key, value in left.items())
            for left in vectors
            for right in vectors
        ]

    assert compute_dot_products(feature_vectors) == pytest.approx(
        compute_dot_products([reference_features(text) for text in texts])
    )
    model = QualityModel(settings, np.arange(2**22 + 1) % 7 - 3.0, np.ones(2**22 + 1))
    logits = [
        model.weights(np.array([*vector])) @ [*vector.values()]
        for vector in feature_vectors
    ]
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_quality(make_documents_df(spark, enumerate(texts)), model)
        )
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits], abs=1e-8
    )


def test_update_matches_published_ftrl_proximal_rule():
    settings = ClassifierSettings(alpha=0.5, beta=1.0, l1=0.3, l2=0.2)
    rng = random.Random(10)
    model = QualityModel(settings, np.zeros(6), np.zeros(6))
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 0.3
            else -(z[i] - math.copysign(0.3, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
        )

    for _ in range(200):
        example = {i: rng.random() for i in rng.sample(range(5), 3)} | {5: 0.001}
        label = int(0 in example)
        model.learn(np.array(list(example)), np.array(list(example.values())), label)
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += (error * x) ** 2
    assert model.weights() == pytest.approx([compute_weight(i) for i in range(6)])
    assert model.weights()[0] > 1 and model.weights()[5] == 0


def test_sharded_training_learns_word_order_and_shapes_regardless_of_partitioning(
    spark,
):
    rng = random.Random(11)
    text_generators = [
        lambda: junk(rng, 25),
        lambda: " ".join(f"{prose(rng, 3)} now buy" for _ in range(5)),
        lambda: " ".join(f"{prose(rng, 3)} buy now" for _ in range(5)),
        lambda: prose(rng, 25),
    ]
    docs = make_documents_df(
        spark, [(doc_id, text_generators[doc_id % 4]()) for doc_id in range(1000)]
    )
    labels = docs.filter("doc_id < 800").selectExpr(
        "doc_id", "int(doc_id % 2) AS quality"
    )
    settings = ClassifierSettings(examples_per_shard=200, max_examples=700)
    model = train_quality_model(docs, labels, settings)
    assert (
        score_quality(docs.filter("doc_id >= 800"), model)
        .filter("int(score >= 0.5) != doc_id % 2")
        .count()
        <= 2
    )
    retrained_model = train_quality_model(
        docs.union(docs).repartition(3), labels.union(labels), settings
    )
    assert np.allclose(retrained_model.weights(), model.weights())

    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_quality(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model)
        )
    ]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )


def test_scores_are_one_half_without_valid_labels(spark):
    docs = make_documents_df(spark, [(1, "some text"), (None, None)])
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert [
        row.score
        for row in score_quality(docs, train_quality_model(docs, labels)).collect()
    ] == [0.5, 0.5]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"]
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{sample_dir}/labels.parquet")
        )
    }
    scored = collect_sorted_by_id(quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored)
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in scored
        if row["held_out"] and row["doc_id"] in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, prediction in held_out.items()
                    if labels[doc_id] == label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_by_id(quality_scores(spark, str(tmp_path))) == scored
