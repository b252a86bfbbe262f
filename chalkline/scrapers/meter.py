"""Optional scraper for pages with a ``<meter>`` element. Also serves as a template for custom scrapers."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from chalkline.functions.columns import bind_once
from chalkline.functions.digits import floor_percent
from chalkline.scrapers.scraper import Scraper

METER_TAG_PATTERN = r'<meter value="(\d++)" max="(\d++)"'


def meter_percent(body: Column) -> Column:
    """Return the first meter's value as a percentage of its maximum, rounded down, or null if there is no meter."""

    def parse_percent(tag: Column) -> Column:
        return floor_percent(
            *(regexp_extract(tag, METER_TAG_PATTERN, group) for group in (1, 2))
        )

    return bind_once(regexp_extract(body, METER_TAG_PATTERN, 0), parse_percent)


METER_SCRAPER = Scraper.of_body(meter_percent)
