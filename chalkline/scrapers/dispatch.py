"""Dispatch each scrape to the scraper that its gym is registered with."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from chalkline.operators.computed import with_computed_column
from chalkline.operators.latest import deduplicate_latest
from chalkline.operators.lookup import lookup_join
from chalkline.operators.membership import might_contain_tag, bloom_filter_word
from chalkline.operators.sizing import fits_broadcast
from chalkline.scrapers.builtin import BUILT_IN
from chalkline.scrapers.scraper import Page, Scraper


def parse_pages(
    captures: DataFrame, gyms: DataFrame, scrapers: Mapping[str, Scraper] = BUILT_IN
) -> DataFrame:
    """Return one row per capture with its keys, the gym's ``scraper``, ``ok`` and the extracted values in ``found``.

    Each page is parsed by its gym's scraper. If the registry is too large to broadcast, pages
    are parsed before the join where possible, to avoid shuffling page bodies.
    """
    registry = gyms.select("gym_name", "scraper")
    # Spark evaluates a UDF on every row, even inside a conditional branch, so mask other gyms' page bodies.
    parse_exprs = {
        name: (
            scraper.findings
            if scraper.never_raises
            else scraper.read_page(Page(col("scraper") == name))
        )
        for name, scraper in scrapers.items()
    }
    if not fits_broadcast(registry):
        captures, preparsed_columns = parse_with_candidate_scrapers(
            captures, registry, scrapers
        )
        parse_exprs |= preparsed_columns
    return lookup_join(
        captures, registry, ["gym_name"], spread_by=["capture_id"]
    ).select(
        "gym_name",
        "run_at",
        "scraper",
        "request_no",
        "capture_id",
        Page().ok.alias("ok"),
        _dispatch_by_scraper(parse_exprs).alias("found"),
    )


def parse_with_candidate_scrapers(
    captures: DataFrame, registry: DataFrame, scrapers: Mapping[str, Scraper]
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse captures before the join to shrink the shuffle; return them and the parsed columns by scraper name.

    A Bloom filter on the registry gives each gym's candidate scrapers: the registered one and,
    rarely, a false positive. Candidates marked ``never_raises`` parse the page immediately. The body is
    kept only if there is an unmarked candidate, which cannot run until the join confirms the match.
    """
    is_candidate = {
        name: might_contain_tag("registry_word", "gym_name", name) for name in scrapers
    }
    safe_scrapers = [name for name, scraper in scrapers.items() if scraper.never_raises]
    needs_body = reduce(
        Column.__or__,
        (is_candidate[name] for name in scrapers if name not in safe_scrapers),
        lit(False),
    )
    preparsed_df = captures.withColumn(
        "registry_word", bloom_filter_word(registry, "gym_name", "scraper")
    ).withColumns(
        {
            "findings": array(
                *(
                    when(is_candidate[name], scrapers[name].findings)
                    for name in safe_scrapers
                )
            ),
            "body": when(needs_body, col("body")),
        }
    )
    return preparsed_df, {
        name: get("findings", index) for index, name in enumerate(safe_scrapers)
    }


def group_requests_by_scrape(pages: DataFrame) -> DataFrame:
    """Deduplicate retries and redeliveries, then aggregate to one row per scrape with its ``requests``."""
    latest_attempts = deduplicate_latest(
        pages, ["run_at", "gym_name", "request_no"], by=["capture_id"]
    )
    requests = sort_array(
        collect_list(struct("request_no", "capture_id", "ok", "found"))
    )
    return latest_attempts.groupBy("run_at", "gym_name", "scraper").agg(
        requests.alias("requests")
    )


def combine_pages(
    pages: DataFrame, scrapers: Mapping[str, Scraper] = BUILT_IN
) -> DataFrame:
    """Aggregate the output of ``parse_pages`` to one ``reading`` per scrape, null if its scraper is unknown."""
    reading = _dispatch_by_scraper(
        {name: scraper.results["reading"] for name, scraper in scrapers.items()}
    )
    return with_computed_column(
        group_requests_by_scrape(pages), "reading", reading
    ).select("gym_name", "run_at", "scraper", "reading")


def read_scrapes(
    captures: DataFrame, gyms: DataFrame, scrapers: Mapping[str, Scraper] = BUILT_IN
) -> DataFrame:
    """Return the ``gym_name``, ``run_at``, ``scraper`` and ``reading`` of every scrape."""
    return combine_pages(parse_pages(captures, gyms, scrapers), scrapers)


def read_scrape_details(
    captures: DataFrame, gyms: DataFrame, name: str, scraper: Scraper
) -> DataFrame:
    """Return the scrapes of the gyms registered with ``name``, including all output columns of ``scraper``."""
    pages = parse_pages(captures, gyms.filter(col("scraper") == name), {name: scraper})
    scrapes = group_requests_by_scrape(pages.filter("scraper IS NOT NULL"))
    return scrapes.select(
        "gym_name",
        "run_at",
        *(expr.alias(column) for column, expr in scraper.results.items())
    )


def _dispatch_by_scraper(exprs: Mapping[str, Column]) -> Column:
    scraper = col("scraper")
    return reduce(
        lambda cases, name: cases.when(scraper == name, exprs[name]),
        exprs,
        when(lit(False), None),
    )
