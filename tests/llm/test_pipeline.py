"""Tests for the corpus pipeline and for behaviour shared by all operators."""

import math
import random
import runpy
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from chalkline.llm import queries
from chalkline.llm.decontamination import find_contamination
from chalkline.llm.jaccard_join import cluster_near_duplicates
from chalkline.llm.licenses import scan_licenses
from chalkline.llm.main_text import extract_main_text
from chalkline.llm.mixing import mix_sources
from chalkline.llm.pseudonyms import pseudonymise
from chalkline.llm.quality_classifier import (
    ClassifierSettings,
    QualityModel,
    score_quality,
    train_quality_model,
)
from chalkline.llm.quality_rules import apply_quality_rules
from chalkline.llm.sharding import assign_shards
from chalkline.llm.token_counts import count_tokens
from chalkline.sqltext import load_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, junk, prose
from tests.support import assert_rows_equal, assert_matches_sql, collect_sorted_tuples

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "n_words Score kept size shard slot epoch weight position n_tokens pii_spans license_matches n_blocks id row_key "
    "count group block set_no component document label _fields _group _piece _row_key _source _size _plan a.b"
).split()
UNTRAINED_MODEL = QualityModel(ClassifierSettings(bits=4), np.zeros(17), np.zeros(17))
OPERATORS = {
    "licenses": (scan_licenses, {"n_words", "license_matches"}),
    "main_text": (lambda docs: extract_main_text(docs, html="text"), {"n_blocks"}),
    "tokens": (count_tokens, {"n_tokens"}),
    "shards": (lambda docs: assign_shards(docs, 2), {"size", "shard", "slot"}),
    "rules": (apply_quality_rules, {"n_words", "kept"}),
    "classifier": (lambda docs: score_quality(docs, UNTRAINED_MODEL), {"Score"}),
    "mixing": (mix_sources, {"epoch", "weight", "position"}),
    "pseudonyms": (lambda docs: pseudonymise(docs, "made-up key"), {"pii_spans"}),
}
QUERIES = [*queries.QUERIES.values(), corpus_pipeline.run]


def with_clashing_columns(docs):
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_overwrites_only_its_output_columns(spark, name):
    operator, overwritten = OPERATORS[name]
    docs = make_documents_df(spark, [(1, "some words")] * 2).withColumn(
        "source", lit("web")
    )
    result = operator(with_clashing_columns(docs)).toArrow()
    assert (
        len({column.lower() for column in result.column_names}) == result.num_columns
        and result.num_rows == 2
    )
    assert {
        column for column, value in result.to_pylist()[0].items() if value == "mine"
    } == {*CONFLICTING_COLUMNS} - overwritten


def test_operators_returning_new_tables_ignore_extra_columns(spark):
    def run_operators(transform) -> list:
        docs = transform(
            make_documents_df(
                spark, enumerate(["the same words", "The same words", "other ones"])
            )
        )
        benchmark = transform(make_documents_df(spark, [(7, "other ones")], "item_id"))
        labels = transform(docs.selectExpr("doc_id", "int(doc_id = 2) AS quality"))
        scores = score_quality(
            docs, train_quality_model(docs, labels, ClassifierSettings(bits=4))
        )
        tables = (
            find_contamination(docs, benchmark),
            cluster_near_duplicates(docs),
            scores.select("doc_id", "score"),
        )
        return [row for table in tables for row in collect_sorted_tuples(table)]

    with ThreadPoolExecutor(2) as pool:
        assert_rows_equal(
            *pool.map(run_operators, (with_clashing_columns, lambda docs: docs))
        )


def test_empty_tables_give_empty_results(spark, tiny_dir, tmp_path):
    for table in (
        "documents",
        "labels",
        "benchmark",
        "pages",
        "embeddings",
        "conversations",
    ):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark.newSession(), str(tmp_path)).collect(),
                QUERIES,
            )
        )


@pytest.mark.parametrize(
    "query", [queries.contamination_report, queries.similarity_components]
)
def test_query_matches_reference_sql(spark, tiny_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{tiny_dir}/{table}.parquet").create_view(table)
    assert_matches_sql(query(spark, tiny_dir), connection, load_sql(query.__name__))


def test_query_runs_from_command_line(spark, tiny_dir, out_dir, monkeypatch):
    arguments = [
        "source_mixture",
        "--data-dir",
        tiny_dir,
        "--budget",
        "2",
        "--evenness",
        "0",
        "--save",
        out_dir,
    ]
    monkeypatch.setattr("sys.argv", ["chalkline.llm", *arguments])
    runpy.run_module("chalkline.llm", run_name="__main__")
    assert (
        spark.read.parquet(out_dir).count()
        == 2 * spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    )


def count_mixed_by_source(spark, sizes: dict[str, int]) -> dict[str, int]:
    rows = [
        (doc_id, source, "word")
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = collect_sorted_tuples(corpus_pipeline.even_out_sources(spark, docs, ""))
    assert len(mixed) == len({*mixed})
    return Counter(source for _, source, _ in mixed)


def test_mixing_keeps_all_documents_of_balanced_corpus(spark):
    sizes = {"web": 110, "books": 100, "news": 90}
    assert count_mixed_by_source(spark, sizes) == sizes


def test_mixing_downsamples_large_source_to_target_evenness(spark):
    counts = count_mixed_by_source(spark, {"web": 500, "books": 200, "news": 200})
    shares = np.array([*counts.values()]) / sum(counts.values())
    assert counts["books"] == counts["news"] == 200
    assert -shares @ np.log(shares) / math.log(3) == pytest.approx(
        corpus_pipeline.MIXTURE.evenness, abs=0.001
    )


def test_tiny_source_does_not_cause_excessive_downsampling(spark):
    assert count_mixed_by_source(spark, {"web": 499, "letters": 1}) == {
        "web": 399,
        "letters": 1,
    }


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(16)
    benchmark_text = prose(rng, 20)
    clean = {doc_id: prose(rng, 120) for doc_id in range(200)} | {None: prose(rng, 120)}
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, *(junk(rng, 50) for _ in range(20))], 300)
    )
    duplicates = {400: clean[0], 401: clean[1] + " Read more.", 402: clean[1].lower()}
    contaminated = {500: f"{prose(rng, 100)}\n{benchmark_text}"}
    rows = [
        *clean.items(),
        (7, clean[7]),
        *low_quality.items(),
        *duplicates.items(),
        *contaminated.items(),
    ]
    source = expr(
        "CASE WHEN doc_id % 10 = 0 THEN 'books' WHEN doc_id % 10 > 1 THEN 'web' END"
    )
    docs = with_clashing_columns(
        make_documents_df(spark, rows).withColumn("source", source)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_documents_df(spark, [(0, benchmark_text)], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    labels = docs.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", "int(doc_id DIV 100 != 3) AS quality"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    remaining_docs, ids_by_stage = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, remaining_docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        remaining_docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert remaining_docs.columns == docs.columns and set(
            collect_sorted_tuples(remaining_docs)
        ) <= set(collect_sorted_tuples(docs))
        ids_by_stage.append(
            sorted((row.doc_id for row in remaining_docs.collect()), key=str)
        )
    expected = [[*clean, 7, *duplicates, *contaminated], [*clean, *contaminated], clean]
    assert ids_by_stage[:3] == [sorted(ids, key=str) for ids in expected]
    assert (
        len(ids_by_stage[3])
        == len({*ids_by_stage[3]})
        == pytest.approx(0.8 * len(clean), abs=2)
    )
    assert {*range(0, 200, 10)} <= {*ids_by_stage[3]}

    sharded = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted((row.doc_id for row in sharded.collect()), key=str) == ids_by_stage[3]
    shard_sizes = [
        size
        for _, size in collect_sorted_tuples(
            sharded.groupBy("shard").agg(F.sum("size"))
        )
    ]
    assert len(shard_sizes) == corpus_pipeline.N_SHARDS and max(
        shard_sizes
    ) < 1.06 * min(shard_sizes)
