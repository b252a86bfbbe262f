"""Scraper interface and registration."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, get, lit, when

from chalkline.functions.columns import find_first

FAILED_READING = "0"


class Page:
    """Column accessors for a captured page. If ``body_condition`` is given, the body is null unless it is true."""

    def __init__(self, body_condition: Column | None = None):
        self.gym_name = col("gym_name")
        self.request_no = col("request_no")
        self.url = col("url")
        self.body = (
            col("body") if body_condition is None else when(body_condition, col("body"))
        )
        self.ok = col("http_status").eqNullSafe(200)

    def answers(self, request_no: int) -> Column:
        """Return whether this page is a successful response to the given request of its scrape."""
        return self.ok & (self.request_no == request_no)


class Requests:
    """Column accessors for the requests of one scrape, deduplicated to the latest attempt of each.

    ``all`` is an array, ordered by ``request_no``, of structs with ``request_no``,
    ``capture_id``, ``ok`` and ``found``, which holds the values extracted from the page.
    """

    def __init__(self):
        self.all = col("requests")

    def number(self, request_no: int) -> Column:
        """Return the request with the given number, or null if it is missing."""
        return find_first(self.all, lambda request: request["request_no"] == request_no)

    def found(self, request_no: int = 1, index: int = 0) -> Column:
        """Return a request's extracted value at ``index``, or null if it is missing."""
        return get(self.number(request_no)["found"], index)


@dataclass(frozen=True)
class Scraper:
    """A two-stage parser for one page format.

    ``read_page`` parses a page into a short array of strings, or null. It runs before
    pages are grouped by scrape, so only these strings are shuffled. ``read_scrape``
    then builds named columns from a scrape's extracted values; ``reading`` must be one of them.

    By default, a scraper receives only the pages of its own gyms. Setting ``never_raises``
    declares it safe on any page, which allows it to run before the registry join.
    """

    read_page: Callable[[Page], Column]
    read_scrape: Callable[[Requests], dict[str, Column]]
    never_raises: bool = False

    @classmethod
    def of_body(cls, parse_body: Callable[[Column], Column]) -> "Scraper":
        """Create a scraper for a single-request format.

        ``parse_body`` maps the page body to its reading, or to null if it is unparseable. It may be a pandas UDF.
        """

        def parse_page(page: Page) -> Column:
            return when(page.answers(1), array(parse_body(page.body).cast("string")))

        return cls(parse_page, lambda requests: {"reading": requests.found()})

    @cached_property
    def findings(self) -> Column:
        """``read_page`` as a column expression over the captures."""
        return self.read_page(Page())

    @cached_property
    def results(self) -> dict[str, Column]:
        """``read_scrape`` as column expressions over the scrapes; a null reading defaults to ``FAILED_READING``."""
        results = self.read_scrape(Requests())
        return {
            **results,
            "reading": coalesce(results["reading"].cast("string"), lit(FAILED_READING)),
        }


def register(
    scrapers: Mapping[str, Scraper], name: str, scraper: Scraper
) -> Mapping[str, Scraper]:
    """Return a copy of ``scrapers`` with ``scraper`` added for the gyms registered with ``name``."""
    if name in scrapers:
        raise ValueError(f"there is already a scraper named {name!r}")
    return MappingProxyType({**scrapers, name: scraper})
