import math
import os
import random
from collections import Counter
from fractions import Fraction

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chalkline.llm.queries import token_length_histogram
from chalkline.llm.token_counts import (
    count_tokens,
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    prose,
)
from tests.support import collect_sorted_tuples


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    whitespace_texts = [
        "".join(rng.choices(" \n\t\xa0　\x1c\x85a's.1", k=30)) for _ in range(200)
    ]
    prose_texts = [prose(rng, rng.choice([5, 5, 40, 300, 900])) for _ in range(40)]
    return [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *whitespace_texts,
        *prose_texts,
        *prose_texts[:5],
    ]


@pytest.fixture(scope="module")
def lengths(texts) -> list[int]:
    """Compute reference token counts with Hugging Face tokenizers, using the default vocabulary in its JSON format."""
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def histogram(spark, texts):
    return compute_length_histogram(make_documents_df(spark, enumerate(texts)))


def test_histogram_and_suffix_sums_match_reference(histogram, lengths):
    counts = sorted(Counter(lengths).items())
    assert collect_sorted_by_id(histogram) == [
        {
            "n_tokens": length,
            "n_docs": n_docs,
            "docs_at_least": sum(other >= length for other in lengths),
            "tokens_at_least": sum(other for other in lengths if other >= length),
            "truncated_tokens": sum(min(other, length) for other in lengths),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
            "next_shorter": max(
                (other for other in lengths if other < length), default=None
            ),
            "next_longer": min(
                (other for other in lengths if other > length), default=None
            ),
        }
        for length, n_docs in counts
    ]


def test_truncation_totals_for_arbitrary_limits(histogram, lengths):
    limits = [*range(40), 1023, 1024, 4096, max(lengths), 10**9]
    expected = [
        (
            n,
            sum(min(length, n) for length in lengths),
            sum(length > n for length in lengths),
        )
        for n in limits
    ]
    assert (
        sorted(collect_sorted_tuples(compute_truncation_totals(histogram, limits)))
        == expected
    )


def test_quantiles(histogram, lengths):
    ranks = {
        percentile / 100: max(math.ceil(Fraction(percentile, 100) * len(lengths)), 1)
        for percentile in range(101)
    }
    expected = [
        (quantile, sorted(lengths)[rank - 1]) for quantile, rank in ranks.items()
    ]
    assert (
        sorted(collect_sorted_tuples(compute_length_quantiles(histogram, list(ranks))))
        == expected
    )


def test_report_includes_quantile_for_each_length(spark, tmp_path):
    make_documents_df(
        spark, enumerate([None, "one", "one", "one two three"])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = token_length_histogram(spark, str(tmp_path)).select(
        "n_tokens", "truncated_tokens", "quantile"
    )
    assert collect_sorted_tuples(report) == [(0, 0, 0.25), (1, 3, 0.75), (3, 5, 1.0)]


def test_other_vocabulary_formats(spark, texts, lengths):
    def collect_token_counts(filename: str) -> list[int]:
        return [
            row["n_tokens"]
            for row in collect_sorted_by_id(count_tokens(docs, vocabulary(filename)))
        ]

    docs = make_documents_df(spark, enumerate(texts[len(EDGE_CASE_TEXTS) :]))
    assert collect_token_counts("byte_bpe_50k.json") == lengths[len(EDGE_CASE_TEXTS) :]
    tokenizer = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    assert collect_token_counts("piece_bpe_32k.model") == [
        len(tokenizer.encode(text)) for text in texts[len(EDGE_CASE_TEXTS) :]
    ]
    with pytest.raises(ValueError):
        collect_token_counts("README.md")


def test_counts_tokens_in_very_long_whitespace_run(spark):
    assert (
        count_tokens(make_documents_df(spark, [(1, " " * 1_200_000 + "x")]))
        .first()
        .n_tokens
        == 1_200_000
    )


def test_missing_vocabulary_error_mentions_tokenizer_dir(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        count_tokens(make_documents_df(spark, []))
