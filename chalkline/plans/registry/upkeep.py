"""Apply contributed files to the registry and resolve each gym's gauge endpoints."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from chalkline.operators.fragments import match_fragments
from chalkline.operators.latest import deduplicate_latest
from chalkline.operators.spellings import match_misspelled_names
from chalkline.operators.upsert import upsert
from chalkline.parallel import run_concurrently
from chalkline.scrapers import BUILT_IN
from chalkline.sources.registry_files import parse_registry_files
from chalkline.sources.scratch import materialize, resolve_output_dir
from chalkline.sources.store import StoredTable
from chalkline.sources.tables import column_names, read_table

# These scrapers read a shared gauge service instead of the gym's home page.
SCRAPERS_WITH_ENDPOINTS = ("pointer", "bar")


def load_gym_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scrapers: Iterable[str] = BUILT_IN,
) -> DataFrame:
    """Read and validate the contributed files; return every entry with any validation error in ``problem``.

    Valid entries are written to ``<out_dir>/gym_entries``. Invalid entries and documents are
    written to ``gym_entries_rejects`` with their raw text.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    entries = materialize(
        parse_registry_files(read_table(spark, data_dir, "gym_files"), scrapers)
    )
    valid = entries.filter("problem IS NULL").drop("problem", "raw_text")
    rejected = entries.filter("problem IS NOT NULL")
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{out_dir}/gym_entries").replace(valid),
        lambda: StoredTable(spark, f"{out_dir}/gym_entries_rejects").replace(rejected),
    )
    return entries.drop("submitted_at", "raw_text")


def upsert_gym_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scrapers: Iterable[str] = BUILT_IN,
) -> DataFrame:
    """Upsert each gym's latest valid entry into ``<out_dir>/gyms``, which is initialized from the registry.

    Returns the updated registry, with whether this run ``inserted``, ``updated`` or
    ``kept`` each gym and the source ``doc_id`` for inserts and updates. Gyms are never
    deleted, and an invalid entry never supersedes an older valid one.
    """
    table = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/gyms")
    existing = table.read() if table.exists else read_table(spark, data_dir, "gyms")
    registry = existing.withColumn("doc_id", lit(None).cast("bigint"))
    valid = parse_registry_files(
        read_table(spark, data_dir, "gym_files"), scrapers
    ).filter("problem IS NULL")
    changes = deduplicate_latest(
        valid, ["gym_name"], by=["submitted_at", "doc_id"]
    ).select(*column_names("gyms"), "doc_id")
    merged = materialize(upsert(registry, changes, ["gym_name"]))
    table.replace(merged.drop("doc_id", "outcome"))
    return merged


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each gym that uses a gauge service to its scraper's first rule whose fragment occurs in the gym name.

    ``n_matches`` above 1 means the rule shadows others. ``urls`` is empty if no rule matches.
    """
    gyms = read_table(spark, data_dir, "gyms").filter(
        col("scraper").isin(*SCRAPERS_WITH_ENDPOINTS)
    )
    rules = read_table(spark, data_dir, "endpoint_rules")
    matches = match_fragments(
        gyms, rules, name="gym_name", priority="rule_id", within=["scraper"]
    )
    return gyms.join(matches, ["scraper", "gym_name"], "left").selectExpr(
        "gym_name",
        "scraper",
        "rule.rule_id",
        "coalesce(rule.urls, array()) AS urls",
        "coalesce(n_matches, 0) AS n_matches",
    )


def unregistered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged gym names that are missing from the registry and so have no link, coordinates or weather.

    ``likely_gym`` is the first registered name that differs only in case, accents,
    Unicode form or whitespace, and ``n_candidates`` counts such names.
    """
    name_counts = (
        read_table(spark, data_dir, "occupancy_log")
        .groupBy("gym_name")
        .agg(count("*").alias("n_rows"))
    )
    return match_misspelled_names(name_counts, read_table(spark, data_dir, "gyms"))
