import math
import random
from collections import Counter

import pytest

from chalkline.llm.mixing import Mixture, mix_sources, solve_exponent
from chalkline.llm.queries import source_mixture
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, split_on_whitespace
from tests.support import assert_rows_equal, configured, collect_sorted_tuples

SIZES = {9000: 1, 400: 2, 200: 1}
MAX_TOKENS = 20


def expected_weights(totals: list[int], exponent: float) -> list[float]:
    return [
        total**exponent / sum(size**exponent for size in totals) for total in totals
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(15)
    sources = ["web"] * 4000 + ["books"] * 600 + [None] * 250 + [""] * 150
    rows = [
        (doc_id, source, rng.randint(1, MAX_TOKENS))
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")


def test_exponent_meets_target_entropy():
    weights = expected_weights(
        [9000, 400, 400, 200],
        solve_exponent(SIZES, Mixture(evenness=0.8, max_epochs=100)),
    )
    assert -sum(weight * math.log(weight) for weight in weights) == pytest.approx(
        0.8 * math.log(4)
    )


def test_exponent_respects_max_epochs():
    weights = expected_weights(
        [9000, 400, 400, 200],
        solve_exponent(SIZES, Mixture(budget=0.5, evenness=1, max_epochs=2)),
    )
    assert weights[-1] * 5000 / 200 == pytest.approx(2)


def test_exponent_bounds_and_invalid_budget():
    assert (
        solve_exponent(SIZES, Mixture(evenness=0.1))
        == solve_exponent({7: 1}, Mixture())
        == 1
    )
    assert solve_exponent(SIZES, Mixture(evenness=1, max_epochs=100)) == pytest.approx(
        0, abs=1e-6
    )
    with pytest.raises(ValueError):
        Mixture(budget=2, max_epochs=1)


@pytest.mark.parametrize(
    "mixture", [Mixture(n_blocks=16), Mixture(budget=0.6, max_epochs=1)]
)
def test_source_budgets_are_distributed_evenly_across_documents_and_positions(
    docs, mixture
):
    totals = dict(collect_sorted_tuples(docs.groupBy("source").sum("n_tokens")))
    weights = expected_weights(
        list(totals.values()), solve_exponent(Counter(totals.values()), mixture)
    )
    sampled_rows = mix_sources(docs, mixture, tokens="n_tokens").collect()
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for (source, total), weight in zip(totals.items(), weights):
        source_rows, budget = [
            row for row in sampled_rows if row.source == source
        ], weight * mixture.budget * sum(totals.values())
        assert (
            source_rows[0].weight == pytest.approx(weight)
            and max(row.epoch for row in source_rows) < mixture.max_epochs
        )
        for fraction in (0.25, 0.5, 1):
            sampled_tokens = sum(
                row.n_tokens for row in source_rows if row.position < fraction
            )
            assert sampled_tokens == pytest.approx(
                fraction * budget, abs=MAX_TOKENS / 2 + 1
            )
        for epoch in range(int(budget / total)):
            assert (
                sum(row.n_tokens for row in source_rows if row.epoch == epoch) == total
            )


def test_sampling_matches_sequential_reference(docs):
    mixture = Mixture(n_blocks=1, block_tokens=5000)
    totals = dict(collect_sorted_tuples(docs.groupBy("source").sum("n_tokens")))
    n_blocks = math.ceil(totals["web"] / mixture.block_tokens)
    hashed_df = docs.selectExpr(
        "*", "xxhash64(0, doc_id, n_tokens) AS draw", "explode(sequence(0, 3)) AS epoch"
    )
    block_order_expr = f"xxhash64(0, coalesce('=' || source, ''), epoch, pmod(draw, {n_blocks})) AS turn"
    ordered_rows = sorted(
        hashed_df.selectExpr("*", block_order_expr).collect(),
        key=lambda row: (row.epoch, row.turn, row.draw),
    )
    expected = []
    weights = expected_weights(
        [*totals.values()], solve_exponent(Counter(totals.values()), mixture)
    )
    for source, weight in zip(totals, weights):
        budget = round(weight * sum(totals.values()))
        token_offset = 0
        for row in (row for row in ordered_rows if row.source == source):
            if token_offset + row.n_tokens / 2 < budget:
                expected.append(
                    (row.doc_id, row.epoch, (token_offset + row.n_tokens / 2) / budget)
                )
            token_offset += row.n_tokens
    sampled_df = mix_sources(docs, mixture, tokens="n_tokens")
    assert_rows_equal(
        collect_sorted_tuples(sampled_df.select("doc_id", "epoch", "position")),
        expected,
    )


def test_source_mixture_upsamples_small_sources_and_downsamples_large_ones(
    spark, sample_dir
):
    sample_counts = Counter(
        row.doc_id for row in source_mixture(spark, sample_dir).collect()
    )
    assert (
        max(sample_counts.values()) > 1
        and len(sample_counts)
        < spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )


def test_sampling_depends_only_on_seed(spark, docs):
    baseline = collect_sorted_tuples(mix_sources(docs, tokens="n_tokens"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_tuples(mix_sources(docs.repartition(5), tokens="n_tokens"))
            == baseline
        )
    assert (
        collect_sorted_tuples(mix_sources(docs, Mixture(seed=1), tokens="n_tokens"))
        != baseline
    )


def test_single_source_keeps_all_rows_except_texts_without_words(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
        (3, "same id"),
    ]
    sampled_df = mix_sources(
        make_documents_df(spark, rows).selectExpr("*", "'only' AS source")
    )
    assert_rows_equal(
        collect_sorted_tuples(sampled_df.select("doc_id", "text")),
        [row for row in rows if split_on_whitespace(row[1])],
    )


def test_sampling_breaks_id_and_length_ties_by_text(spark):
    def sample_rows(rows: list[tuple]) -> list[tuple]:
        return collect_sorted_tuples(
            mix_sources(
                make_documents_df(spark, rows).selectExpr("*", "'only' AS source"),
                Mixture(budget=0.5),
            )
        )

    rows = [(None, f"word{i}") for i in range(40)]
    baseline = sample_rows(rows)
    assert len(baseline) == 20 and baseline == sample_rows(rows[::-1])
    assert [row[1] for row in baseline] != sorted(text for _, text in rows)[:20]
