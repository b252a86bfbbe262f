"""Resolve URL references against a base URL, as defined in RFC 3986 section 5."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from chalkline.functions.columns import bind_once

# Each component includes its delimiter, so an empty string means the component is absent.
_URL_COMPONENTS = ("scheme", "authority", "path", "query", "fragment")
_URL_PATTERN = (
    r"(?s)^([a-zA-Z][a-zA-Z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?(#.*+)?"
)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL; null if either is null."""
    parsed_urls = transform(array(base, reference), _parse_url)
    return bind_once(
        parsed_urls,
        lambda urls: when(
            urls[0]["path"].isNotNull(), _resolve_reference(urls[0], urls[1])
        ),
    )


def _parse_url(address: Column) -> Column:
    return struct(
        *(
            regexp_extract(address, _URL_PATTERN, group).alias(component)
            for group, component in enumerate(_URL_COMPONENTS, 1)
        )
    )


def _resolve_reference(base: Column, reference: Column) -> Column:
    has_scheme_or_authority = concat(reference["scheme"], reference["authority"]) != ""
    inherits_base_path = ~has_scheme_or_authority & (reference["path"] == "")
    is_host_only = (base["authority"] != "") & (base["path"] == "")
    base_dir = when(is_host_only, "/").otherwise(
        regexp_extract(base["path"], "(?s)^.*/", 0)
    )
    path = when(
        has_scheme_or_authority | reference["path"].startswith("/"), reference["path"]
    ).otherwise(concat(base_dir, reference["path"]))
    return concat(
        when(reference["scheme"] != "", reference["scheme"]).otherwise(base["scheme"]),
        when(has_scheme_or_authority, reference["authority"]).otherwise(
            base["authority"]
        ),
        when(inherits_base_path, base["path"]).otherwise(_remove_dot_segments(path)),
        when(inherits_base_path & (reference["query"] == ""), base["query"]).otherwise(
            reference["query"]
        ),
        reference["fragment"],
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        depth = size(stack)
        # The empty segment before a leading slash is the root, which ".." must not pop.
        parent = when(depth == 1, array(lit(""))).otherwise(
            F.slice(stack, 1, greatest(depth - 1, lit(0)))
        )
        return (
            when(segment == "..", parent)
            .when(segment == ".", stack)
            .otherwise(concat(stack, array(segment)))
        )

    # A path ending in a dot segment refers to a directory, so append a trailing slash.
    segments = split(regexp_replace(path, r"(?:^|/)\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
