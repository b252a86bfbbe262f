import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from chalkline.llm.chain_crf import ChainCrf
from chalkline.llm.quality_rules import (
    PRIOR_MODEL,
    apply_quality_rules,
    train_line_model,
)
from chalkline.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    prose,
    split_on_whitespace,
    sliding_windows,
)


def reference_metrics(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    window_counts = Counter(sliding_windows(words, 5))
    repeated_positions = {
        start + offset
        for start, window in enumerate(sliding_windows(words, 5))
        if window_counts[window] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def score_labeling(labels, features: np.ndarray, params: np.ndarray) -> float:
    return features @ params[:-1] @ labels - params[-1] * np.count_nonzero(
        np.diff(labels)
    )


def test_metrics_match_reference(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "é<\t",
        "\n",
        "\n",
        "\r\n",
        " ",
        "ab|cdefghij ",
        "ab|cdefghiJ ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)),
    ]
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts += [boundary_text, boundary_text, boundary_text.replace(" 7 ", " ")]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            apply_quality_rules(make_documents_df(spark, enumerate(texts)))
        ),
        strict=True,
    ):
        assert reference_metrics(text).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and row["content_share"] >= 0.5)


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(6)
    params = np.array([1.0, -2.0, 0.5, 1.2])
    lengths = rng.integers(1, 8, 40)
    sequences = [rng.normal(size=(length, 3)) for length in lengths]
    best_paths = [
        max(
            itertools.product((0, 1), repeat=len(features)),
            key=lambda labels: score_labeling(labels, features, params),
        )
        for features in sequences
    ]
    decoded = ChainCrf(tuple(params[:-1]), params[-1]).decode(
        np.vstack(sequences), np.repeat(range(40), lengths)
    )
    assert decoded.tolist() == [label for labels in best_paths for label in labels]


def test_log_likelihood_gradient_matches_finite_differences():
    features = np.random.default_rng(7).normal(size=(6, 2))
    labels = np.array([1, 1, 0, 0, 1, 0])

    def log_likelihood(params: np.ndarray) -> float:
        scores = [
            score_labeling(labeling, features, params)
            for labeling in itertools.product((0, 1), repeat=6)
        ]
        return score_labeling(labels, features, params) - np.logaddexp.reduce(scores)

    params = np.array([0.7, -1.1, 0.9])
    numerical_gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert ChainCrf((0.7, -1.1), 0.9).gradient(
        features[None], labels[None]
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_labels_ambiguous_lines_by_context_and_filters_documents_by_content_share(
    spark,
):
    rng = random.Random(8)
    menus = [
        " ".join(f"page{line}{index} |" for index in range(5)) for line in range(4)
    ]
    mostly_prose = "\n".join([prose(rng, 40), "Contact", prose(rng, 40), "", menus[0]])
    mostly_menus = "\n".join([*menus[:2], "Contact", *menus[2:], prose(rng, 12)])
    accepted, rejected = collect_sorted_by_id(
        apply_quality_rules(
            make_documents_df(spark, enumerate([mostly_prose, mostly_menus]))
        )
    )
    assert (accepted["boilerplate_lines"], accepted["kept"]) == ([4], True)
    assert accepted["content_share"] == pytest.approx(
        1 - len(menus[0].replace(" ", "")) / accepted["word_chars"]
    )
    assert (
        rejected["boilerplate_lines"],
        rejected["base_failed"],
        rejected["kept"],
    ) == ([0, 1, 2, 3, 4], False, False)


def test_trained_model_detects_patterns_missed_by_prior(spark):
    rng = random.Random(9)

    def make_text(is_good: bool) -> str:
        return "\n".join(
            prose(rng, 15) + ("" if is_good else " 12 34 56 78.") for _ in range(4)
        )

    docs = make_documents_df(
        spark, [(doc_id, make_text(doc_id % 3 > 0)) for doc_id in range(400)]
    )
    labels = docs.filter("doc_id < 300").selectExpr(
        "doc_id", "int(doc_id % 3 > 0) AS quality"
    )
    held_out_docs = docs.filter("doc_id >= 300")
    assert apply_quality_rules(held_out_docs).filter("NOT kept").isEmpty()
    assert (
        apply_quality_rules(held_out_docs, train_line_model(docs, labels))
        .filter("kept != (doc_id % 3 > 0)")
        .isEmpty()
    )


@pytest.mark.parametrize("options", [{}, {"lines_per_batch": 50}])
def test_training_uses_every_line_of_labelled_documents(spark, monkeypatch, options):
    # With zero weights, each positive line contributes +0.5 to the bias gradient and each negative line -0.5.
    zero_model = ChainCrf((0.0,) * len(PRIOR_MODEL.weights), 0.0)
    monkeypatch.setattr(ChainCrf, "fit", lambda _, gradient: gradient(zero_model))
    docs = make_documents_df(
        spark,
        enumerate(
            ["a line\n" * 12, "a line\n" * 100, "a line\n" * 33, "a line", "", None]
        ),
    )
    labels = docs.selectExpr("doc_id", "int(doc_id > 0) AS quality")
    assert train_line_model(docs, labels, **options)[0] == pytest.approx(
        (100 + 33 + 1 - 12) / 2
    )


def test_model_is_independent_of_batch_size(spark, monkeypatch):
    monkeypatch.setattr(
        ChainCrf.fit, "__kwdefaults__", ChainCrf.fit.__kwdefaults__ | {"n_steps": 4}
    )
    rng = random.Random(20)
    texts = [
        "\n".join(prose(rng, rng.randint(1, 9)) for _ in range(rng.randrange(70)))
        for _ in range(12)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    baseline, *batched_models = (
        train_line_model(docs, labels, lines_per_batch=size)
        for size in (10_000, 150, 50)
    )
    assert baseline.switch_cost > 0
    for model in batched_models:
        assert [*model.weights, model.switch_cost] == pytest.approx(
            [*baseline.weights, baseline.switch_cost], abs=1e-9
        )


def test_first_and_last_lines_of_long_document_affect_model(spark):
    def fit_model(lines: list[str]) -> ChainCrf:
        docs = make_documents_df(
            spark, [(doc_id, "\n".join(lines)) for doc_id in range(5)]
        )
        return train_line_model(
            docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
        )

    rng = random.Random(10)
    first, *middle, last = (prose(rng, 10) for _ in range(41))
    variants = [
        [first, *middle, last],
        [first.upper(), *middle, last],
        [first, *middle, last.upper()],
    ]
    assert len({*map(fit_model, variants)}) == 3


def test_training_falls_back_to_prior_without_valid_labels(spark):
    docs = make_documents_df(
        spark, [(i % 8 or None, "one line\n" * 50) for i in range(16)]
    )
    rows = [
        (None, 1),
        (1, None),
        (2, 7),
        (99, 0),
        *((doc_id, label) for doc_id in range(3, 8) for label in (0, 1)),
    ]
    assert (
        train_line_model(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        == PRIOR_MODEL
    )


def test_quality_verdicts_match_labels_on_sample_data(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(
        map(tuple, predictions.select("quality", "kept").collect())
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False] > 0
    )
