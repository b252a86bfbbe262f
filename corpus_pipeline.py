"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the output of the previous stage, and the data directory,
which also holds the ``labels`` and ``benchmark`` tables. All stages except the last
preserve their input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from chalkline.llm.decontamination import drop_contaminated
from chalkline.llm.frames import read_corpus_table, settle
from chalkline.llm.jaccard_join import drop_near_duplicates
from chalkline.llm.mixing import Mixture, mix_sources
from chalkline.llm.quality_rules import apply_quality_rules, train_line_model
from chalkline.llm.sharding import assign_shards

# Mixing runs after deduplication, so balance sources by downsampling large ones rather than repeating documents.
# A balanced corpus is kept in full. The budget is a lower bound; otherwise one tiny source would shrink all others to its size.
MIXTURE = Mixture(budget=0.8, evenness=0.95, max_epochs=1.0, fill=True)
N_SHARDS = 8


def _wrap_documents(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` plus the full row as a ``document`` struct, so operators cannot overwrite its columns."""
    return docs.select(*required_cols, struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or mostly boilerplate."""
    model = train_line_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_wrap_documents(docs, "text"), model)
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null and empty texts match nothing and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark.

    Null and empty texts have no words and are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample according to ``MIXTURE``. Null is treated as its own source, and documents without words are dropped."""
    return mix_sources(
        _wrap_documents(docs, "doc_id", "source", "text"), MIXTURE
    ).select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to ``N_SHARDS`` shards of nearly equal byte size, adding ``size``, ``shard`` and ``slot``.

    Existing columns with those names are overwritten. All rows are kept, including duplicates and rows without text.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", even_out_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
