"""Read an existing tracker's flat files into the input table schemas, for migrating to this library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, monotonically_increasing_id, struct

from chalkline.functions.csvtext import from_one_line
from chalkline.operators.latest import deduplicate_latest
from chalkline.operators.numbering import add_row_numbers
from chalkline.sources.csv_logs import CSV_OPTIONS, read_csv_lines
from chalkline.sources.registry_files import parse_registry_files, read_registry_files
from chalkline.sources.schemas import SCHEMAS
from chalkline.sources.tables import column_names


def read_log_csv(
    spark: SparkSession,
    path: str,
    table: str = "occupancy_log",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header as ``occupancy_log``, or as ``legacy_log`` for the older schema.

    Taken in file name order, the rows are sorted newest first, so ``row_id`` counts up
    from the last line. Times and readings are kept as raw strings; unparseable numbers become null.
    Disabling ``multi_line`` lets Spark split large files across tasks, but fields cannot contain line breaks.
    """
    schema = SCHEMAS[table].removeprefix("row_id bigint, ")
    raw_df = spark.read.csv(
        path, schema, multiLine=multi_line, **CSV_OPTIONS
    ).withColumn(
        "place",
        struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        ),
    )
    numbered_df, _ = add_row_numbers(
        raw_df.orderBy(desc("place")).drop("place"), "row_id"
    )
    return numbered_df.select(column_names(table))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON registry file as the ``gyms`` table. Incomplete entries are kept, with nulls for missing fields."""
    entries = parse_registry_files(
        read_registry_files(spark, path), scrapers=()
    ).filter("NOT problem <=> 'document'")
    return deduplicate_latest(
        entries, ["gym_name"], by=["submitted_at", "doc_id"]
    ).select(column_names("gyms"))


def read_feature_list(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as the ``feature_vocab`` table. Each line is one feature name, encoded by ``on_one_line``."""
    lines, _ = add_row_numbers(
        read_csv_lines(spark, path).orderBy("file_id", "line_no"), "feature_no", start=0
    )
    return lines.select("feature_no", from_one_line("line_text").alias("feature_name"))
