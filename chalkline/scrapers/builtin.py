"""Built-in scrapers for the six page formats that gyms publish their occupancy in.

These scrapers never raise: a failed request or an unparseable page yields zero, the same as a closed gym.
"""

from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from chalkline.functions.columns import bind_once, regexp_extract_or_null, find_first
from chalkline.functions.digits import to_scaled_doubles, normalize_integer_string
from chalkline.functions.jsontext import parse_json_object, variant_to_integer_string
from chalkline.functions.markup import get_attribute, find_first_tag
from chalkline.functions.urls import resolve_url
from chalkline.scrapers.scraper import FAILED_READING, Page, Requests, Scraper

# Patterns for extracting occupancy values from the gyms' HTML.
MARKER_OFFSET_PATTERN = (
    r'(?s)^(?>.*?style="margin-left:)\s*+([+-]?(?:\d++\.?+\d*+|\.\d++))\s*+%"'
)
POINTER_CLASS = "pointer-image"
POINTER_OFFSET_PATTERN = r"left: (\d++)%"
BAR_WIDTH_PATTERN = r"width: (\d++(?:\.\d++)?+)%"
COUNTER_VALUE_PATTERN = r'<span data-value="(\d*+)"'
HALL_TITLE_PATTERN = r'(?s)<div class="sys-hall-title">(?>(.*?)</div>)'
HALL_RECORD_PATTERN = (
    HALL_TITLE_PATTERN
    + r"(?>.*?Ropes:)(?>[^%]*?(?<!\d)(\d*+)%)(?>.*?Blocks:)(?>[^%]*?(?<!\d)(\d*+)%)"
)
HALL_PREFIX = "KB "


def _to_int_or_zero(number: Column) -> Column:
    return coalesce(number.try_cast("int"), lit(0))


def _integer_reading_columns(digits: Column) -> dict[str, Column]:
    """Return the number as a ``reading`` string of any length and an int ``occupancy`` that is null on overflow."""
    return {
        "reading": normalize_integer_string(digits),
        "occupancy": normalize_integer_string(digits).try_cast("int"),
    }


def _parse_json_page(page: Page) -> Column:
    """Extract the level and queue from the JSON response, or the marker offset from the fallback home page."""

    def extract_level_and_queue(payload: Column) -> Column:
        # A JSON null is not a SQL NULL, so a null percent does not fall back to level.
        return transform(
            array(coalesce(payload["percent"], payload["level"]), payload["queue"]),
            _parse_json_integer,
        )

    payload = parse_json_object(
        page.body, "struct<percent: variant, level: variant, queue: variant>"
    )
    marker_offset = substring_index(
        regexp_extract(page.body, MARKER_OFFSET_PATTERN, 1), ".", 1
    )
    return when(page.answers(1), bind_once(payload, extract_level_and_queue)).when(
        page.answers(2), array(marker_offset)
    )


def _parse_json_integer(value: Column) -> Column:
    """Convert a JSON digit string or number to an integer string, truncating any fraction."""
    digits = regexp_extract_or_null(value.try_cast("string"), r"^(\d++)\z")
    return coalesce(digits, variant_to_integer_string(value))


def _combine_json_requests(requests: Requests) -> dict[str, Column]:
    """Compute the reading as the level plus 0.1 per queued person, so a full gym can exceed 100."""
    json_request_ok = requests.number(1)["ok"]
    level = normalize_integer_string(
        when(json_request_ok, requests.found(1)).otherwise(requests.found(2))
    )
    queue = regexp_replace(
        normalize_integer_string(requests.found(1, index=1)), "^-.*", "0"
    )
    adjusted_level = level.try_cast("decimal(35,0)") + queue.try_cast(
        "decimal(35,0)"
    ) * expr("0.1BD")
    reading = coalesce(when(queue != "0", adjusted_level.cast("string")), level)
    return {"reading": reading, "waiting": queue.try_cast("int")}


def _parse_pointer_page(page: Page) -> Column:
    """Extract the CSS left offset of the page's first pointer element."""
    offset = regexp_extract(
        get_attribute(find_first_tag(page.body, "div", POINTER_CLASS), "style"),
        POINTER_OFFSET_PATTERN,
        1,
    )
    return when(
        page.answers(1)
        & (page.body.contains(POINTER_CLASS) | page.body.contains("&#")),
        array(offset),
    )


def _combine_pointer_requests(requests: Requests) -> dict[str, Column]:
    return _integer_reading_columns(requests.found())


def _parse_bar_page(page: Page) -> Column:
    """Extract the width of the page's first bar."""
    return array(
        coalesce(
            regexp_extract_or_null(page.body, BAR_WIDTH_PATTERN), lit(FAILED_READING)
        )
    )


def _combine_bar_requests(requests: Requests) -> dict[str, Column]:
    """Concatenate the widths, one request per area. Areas are positional, so any failed request nulls the reading."""
    widths = array_join(flatten(requests.all["found"]), "/")
    return {
        "reading": when(array_min(requests.all["ok"]), widths),
        "n_areas": size(requests.all),
    }


def extract_hall_records(body: Column) -> Column:
    """Extract the text of each hall record from a page that lists several halls."""
    # The second alternative stops the search at a title without a record, since no later title can have one.
    records = regexp_extract_all(
        body, lit(rf'({HALL_RECORD_PATTERN})|(?s)<div class="sys-hall-title">.*+'), 1
    )
    return array_remove(records, "")


def hall_name(record: Column) -> Column:
    """Return the hall's title as it appears in gym names."""
    return replace(regexp_extract(record, HALL_TITLE_PATTERN, 1), lit(HALL_PREFIX))


def _parse_board_page(page: Page) -> Column:
    """Extract the name and ``blocks/ropes`` reading of the first hall whose name occurs in the gym name."""

    def extract_name_and_reading(record: Column) -> Column:
        ropes, blocks = (
            regexp_extract(record, HALL_RECORD_PATTERN, group) for group in (2, 3)
        )
        return array(hall_name(record), concat(blocks, lit("/"), ropes))

    matched_record = find_first(
        extract_hall_records(page.body),
        lambda record: page.gym_name.contains(hall_name(record)),
    )
    return when(page.answers(1), bind_once(matched_record, extract_name_and_reading))


def _combine_board_requests(requests: Requests) -> dict[str, Column]:
    return {"reading": requests.found(index=1), "hall": requests.found()}


def _parse_counter_page(page: Page) -> Column:
    """Extract the visitor and free-place counts. Anything but exactly two counters is ambiguous and yields null."""

    def validate_counters(counters: Column) -> Column:
        return when((size(counters) == 2) & ~array_contains(counters, ""), counters)

    return when(
        page.answers(1),
        bind_once(
            regexp_extract_all(page.body, lit(COUNTER_VALUE_PATTERN), 1),
            validate_counters,
        ),
    )


def _combine_counter_requests(requests: Requests) -> dict[str, Column]:
    """Compute occupancy from counters of any length. The count columns are null on bigint overflow."""
    counters = [requests.found(index=index) for index in (0, 1)]
    occupied, free = to_scaled_doubles(*counters)
    occupancy = _to_int_or_zero(try_divide(occupied, free + occupied) * 100)
    visitors, free_places = (digits.try_cast("bigint") for digits in counters)
    return {
        "reading": occupancy,
        "visitors": visitors,
        "free_places": free_places,
        "occupancy": occupancy,
    }


def _parse_frame_page(page: Page) -> Column:
    """Extract the first iframe's URL from the home page, or the URL and pointer offset from an embedded page."""
    iframe_src = get_attribute(find_first_tag(page.body, "iframe"), "src")
    home_page_case = when(
        page.answers(1) & page.body.rlike("<(?i)iframe"),
        array(resolve_url(page.url, iframe_src)),
    )
    return home_page_case.when(
        page.request_no > 1,
        array(page.url, regexp_extract(page.body, POINTER_OFFSET_PATTERN, 1)),
    )


def _combine_frame_requests(requests: Requests) -> dict[str, Column]:
    frame_url = requests.found()
    frame_requests = F.filter(
        requests.all,
        lambda request: (request["request_no"] > 1)
        & (get(request["found"], 0) == frame_url),
    )
    latest = array_max(
        transform(
            frame_requests,
            lambda request: struct(
                request["capture_id"], request["found"].alias("found")
            ),
        )
    )
    return {"frame_url": frame_url, **_integer_reading_columns(get(latest["found"], 1))}


BUILT_IN = MappingProxyType(
    {
        "json": Scraper(_parse_json_page, _combine_json_requests, never_raises=True),
        "pointer": Scraper(
            _parse_pointer_page, _combine_pointer_requests, never_raises=True
        ),
        "bar": Scraper(_parse_bar_page, _combine_bar_requests, never_raises=True),
        "board": Scraper(_parse_board_page, _combine_board_requests, never_raises=True),
        "counter": Scraper(
            _parse_counter_page, _combine_counter_requests, never_raises=True
        ),
        "frame": Scraper(_parse_frame_page, _combine_frame_requests, never_raises=True),
    }
)
