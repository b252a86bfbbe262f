"""Queries that run each corpus operator on the full tables in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from chalkline.llm.collocations import (
    PhraseSettings,
    best_collocations,
    count_phrases,
    score_collocations,
)
from chalkline.llm.decontamination import find_contamination
from chalkline.llm.frames import read_corpus_table, settle
from chalkline.llm.jaccard_join import cluster_near_duplicates
from chalkline.llm.license_templates import FAMILY_NAMES
from chalkline.llm.licenses import scan_licenses
from chalkline.llm.main_text import extract_main_text
from chalkline.llm.mixing import Mixture, count_words, mix_sources
from chalkline.llm.neighbours import (
    SearchSettings,
    build_index,
    find_nearest_neighbours,
)
from chalkline.llm.prefix_trie import (
    PrefixTrie,
    build_prefix_trie,
    hash_conversation_ids_by_end_node,
)
from chalkline.llm.pseudonyms import pseudonymise
from chalkline.llm.quality_classifier import score_quality, train_quality_model
from chalkline.llm.quality_rules import apply_quality_rules, train_line_model
from chalkline.llm.sharding import assign_shards
from chalkline.llm.shingle_sets import JaccardSettings
from chalkline.llm.token_counts import compute_length_histogram

logger = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.chalkline.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "trial run"


def _to_sorted_distinct_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences mentioned in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe matches of the bare names
    of the four common licence families. ``labels`` also includes all other templates, and ``score``
    is the best match score, or 0 if nothing matches.
    """
    matches = col("license_matches")
    base_matches = F.filter(
        matches,
        lambda match: match["template"].isin(
            [template.text for template in FAMILY_NAMES]
        ),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        _to_sorted_distinct_csv(base_matches["label"]).alias("base_labels"),
        _to_sorted_distinct_csv(matches["label"]).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the document count per token length, and how much of the corpus is retained at that context limit.

    ``quantile`` is the fraction of documents that fit within the limit without truncation.
    """
    histogram = compute_length_histogram(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    n_within_limit = col("total_docs") - col("docs_at_least") + col("n_docs")
    return histogram.withColumn("quantile", n_within_limit / col("total_docs"))


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard, slot and text checksum (0 for null text).

    Shards are balanced by byte size, as recorded in ``law``. This strategy reassigns
    documents when the shard count changes, so ``grown_shard`` is always null.
    """
    checksum = coalesce(crc32(col("text").cast("binary")), lit(0))
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", checksum
    )
    return assign_shards(docs, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using a line model trained on ``labels``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    quality_df = apply_quality_rules(
        docs, train_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_boilerplate = size("boilerplate_lines").cast("long").alias("n_boilerplate_lines")
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "content_share", n_boilerplate
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return the classifier's score and prediction for each document.

    A fifth of the ids are marked ``held_out`` and excluded from training, so they can be used
    to evaluate the model. Null ids are in neither the training set nor the holdout set.
    """
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from ``benchmark``, and hash the ids of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_to_sorted_distinct_csv(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def similarity_components(
    spark: SparkSession,
    data_dir: str,
    settings: JaccardSettings = JaccardSettings(shingle_words=4, percent=85),
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest document id."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), settings
    )


def source_mixture(
    spark: SparkSession, data_dir: str, mixture: Mixture = Mixture(evenness=0.9999)
) -> DataFrame:
    """Sample a near-uniform source mixture, with one row per use of a document. Word counts serve as token counts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = settle(
        docs.select("doc_id", "source", count_words().alias("n_tokens"))
    )
    return mix_sources(token_counts, mixture, tokens="n_tokens")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the number and kinds of PII values replaced.

    The key is read from the session config ``spark.chalkline.pseudonym.secret``. If it is not set,
    a public demo key is used, and anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logger.warning(
            "%s is not set: using the published trial key, which protects nothing",
            PSEUDONYM_KEY_CONF,
        )
    spans = col("pii_spans")
    return pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), key or DEMO_PSEUDONYM_KEY
    ).select(
        "doc_id",
        "text",
        size(spans).cast("long").alias("n_replaced"),
        _to_sorted_distinct_csv(spans["kind"]).alias("kinds"),
    )


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    settings: PhraseSettings = PhraseSettings(),
    top: int = 2000,
) -> DataFrame:
    """Return the highest-scoring collocations per language, excluding those subsumed by a longer phrase."""
    counts = count_phrases(read_corpus_table(spark, data_dir, "documents"), settings)
    return best_collocations(score_collocations(counts), top)


def similar_vectors(
    spark: SparkSession,
    data_dir: str,
    settings: SearchSettings = SearchSettings(),
    query_step: int = 20,
) -> DataFrame:
    """Find the nearest ``embeddings`` by inner product for each row whose id is divisible by ``query_step``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings, settings),
        embeddings.filter(col("vec_id") % query_step == 0),
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the common prefixes in ``conversations`` and the tokens saved by sharing them."""
    return trie_report(
        build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the nodes, keyed by ``conv_id`` and ``depth``, each with a hash of the conversation ids that end there."""
    nodes = trie.nodes.join(
        hash_conversation_ids_by_end_node(trie.ends), "node", "left"
    ).drop("node", "parent")
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


QUERIES = {
    query.__name__: query
    for query in (
        license_report,
        page_texts,
        token_length_histogram,
        shard_manifest,
        quality_verdicts,
        quality_scores,
        contamination_report,
        similarity_components,
        source_mixture,
        pseudonymised_documents,
        top_collocations,
        similar_vectors,
        conversation_trie,
    )
}
