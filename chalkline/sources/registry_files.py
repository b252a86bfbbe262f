"""Read and validate contributed registry files: JSON objects that map gym names to entries."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    map_values,
    regexp_replace,
    when,
)

from chalkline.functions.jsontext import (
    variant_to_double,
    parse_json_object,
    variant_to_string,
)
from chalkline.operators.computed import with_computed_column
from chalkline.operators.latest import deduplicate_latest
from chalkline.operators.sizing import estimate_size_bytes, coalesce_by_size

# Map each registry column to its source field in a JSON entry.
TEXT_FIELDS = {"url": "url", "city": "location", "scraper": "function"}
NUMBER_FIELDS = {"lat": "lat", "lon": "long"}

# The closing quote is optional so that an unterminated string is scanned once, not rescanned from each quote in it.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'


def read_registry_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files as ``gym_files``, using the file path as ``doc_id`` and the modification time as ``submitted_at``."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return coalesce_by_size(files_df, estimate_size_bytes(files_df)).selectExpr(
        "path AS doc_id",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS submitted_at",
        "string(content) AS doc",
    )


def has_valid_coordinates() -> Column:
    """Return whether ``lat`` and ``lon`` are within their valid ranges."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def parse_registry_files(documents: DataFrame, scrapers: Iterable[str]) -> DataFrame:
    """Return one row per document and gym, with the registry columns and a ``problem`` that is null for valid rows.

    Duplicate names within a document keep the last entry, and fields of the wrong JSON
    type become null. The problem is ``missing_field``, ``scraper`` (not in ``scrapers``),
    ``coordinates`` (out of range) or ``document`` (not a complete JSON object). A malformed
    document yields a single row with an empty name. ``raw_text`` holds the
    entry or document that failed validation.
    """
    fields = ", ".join(
        f"`{field}`: variant"
        for field in (*TEXT_FIELDS.values(), *NUMBER_FIELDS.values())
    )
    entries = _explode_entries(documents).withColumn(
        "entry", parse_json_object("entry", f"struct<{fields}>")
    )
    entry = col("entry")
    typed_df = entries.select(
        "doc_id",
        "submitted_at",
        "gym_name",
        *(
            variant_to_string(entry[field]).alias(name)
            for name, field in TEXT_FIELDS.items()
        ),
        *(
            variant_to_double(entry[field]).alias(name)
            for name, field in NUMBER_FIELDS.items()
        ),
        "raw_text",
    )
    required_field_checks = [f"{name} != ''" for name in TEXT_FIELDS] + [
        f"{name} IS NOT NULL" for name in NUMBER_FIELDS
    ]
    validation_error = (
        when(isnull("gym_name"), "document")
        .when(
            expr(f"({' AND '.join(required_field_checks)}) IS NOT TRUE"),
            "missing_field",
        )
        .when(~col("scraper").isin(*scrapers), "scraper")
        .when(~has_valid_coordinates(), "coordinates")
    )
    validated_df = with_computed_column(typed_df, "problem", validation_error).fillna(
        "", "gym_name"
    )
    return validated_df.withColumn(
        "raw_text", when(isnotnull("problem"), col("raw_text"))
    )


def _explode_entries(documents: DataFrame) -> DataFrame:
    """Return the last ``entry`` per document and ``gym_name`` as JSON text, or null if it is not an object.

    A malformed document yields one row with a null name, and an empty object yields no rows.
    """
    # Parsed as text, a string containing an object looks like a real object. Blanking all strings tells them apart.
    blanked_doc = regexp_replace("doc", _JSON_STRING_PATTERN, '""')
    parsed_df = documents.select(
        "doc_id",
        "submitted_at",
        "doc",
        parse_json_object("doc", "map<string, string>").alias("entries"),
        map_values(parse_json_object(blanked_doc, "map<string, string>")).alias(
            "shapes"
        ),
    )
    exploded_df = (
        parsed_df.selectExpr(
            "*", "posexplode_outer(entries) AS (place, gym_name, entry)"
        )
        .filter("gym_name IS NOT NULL OR entries IS NULL")
        .withColumn(
            "raw_text", expr("if(entries IS NULL, doc, coalesce(entry, 'null'))")
        )
        .withColumn(
            "entry", expr("if(startswith(get(shapes, place), '{'), entry, NULL)")
        )
        .drop("doc", "entries", "shapes")
    )
    return deduplicate_latest(exploded_df, ["doc_id", "gym_name"], by=["place"])
