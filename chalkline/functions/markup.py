"""Regex-based extraction of HTML start tags and attributes.

The patterns consume whole comments, tags and attributes, so tag-like text inside
them is never matched as an element. They do not backtrack, so truncated or
malicious pages cost no more to scan than well-formed ones.
"""

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from chalkline.functions.columns import ColumnOrName, bind_once, regexp_extract_or_null

_ATTRIBUTE_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE_PATTERN = rf"[^\s/>][^\s/>=]*+(?:\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
_REST_OF_TAG_PATTERN = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE_PATTERN})*+"
_NAME_END_PATTERN = r"(?=[\s/>])"
_COMMENT_PATTERN = r"!--(?:-?>|.*?(?:--!?>|\z))"
# Raw text elements, whose content is never parsed as markup. Self-closing ones, as in SVG, have no content.
_RAW_TEXT_ELEMENTS_PATTERN = "|".join(
    rf"{tag}{_NAME_END_PATTERN}{_REST_OF_TAG_PATTERN}(?<!/).*?(?:</{tag}{_NAME_END_PATTERN}|\z)"
    for tag in ("script", "style", "textarea", "title")
)

_ENTITY_PATTERN = r"&(#[0-9]++|#[xX][0-9a-fA-F]++|[a-zA-Z0-9]++(?=;));?"
_NAMED_ENTITIES_JSON = json.dumps(
    {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
)


def find_first_tag(
    page: ColumnOrName, tag: str, css_class: str | None = None
) -> Column:
    """Return the first complete start tag matching ``tag`` and, if given, ``css_class``; null if there is none."""
    target_pattern = tag + _NAME_END_PATTERN
    if css_class:
        class_pattern = "".join(map(_char_or_entity_pattern, css_class))
        whitespace = _char_or_entity_pattern(" \t\n\f\r")
        quoted_patterns = (
            rf"{quote}(?:[^{quote}]*?{whitespace})?{class_pattern}(?:{whitespace}|{quote})"
            for quote in "\"'"
        )
        target_pattern += rf"(?={_attribute_prefix_pattern('class')}\s*+=\s*+(?:{'|'.join(quoted_patterns)}|{class_pattern}[\s>]))"
    skip_pattern = rf"[^<]++|<(?!{target_pattern})(?:{_COMMENT_PATTERN}|{_RAW_TEXT_ELEMENTS_PATTERN}|[a-z]{_REST_OF_TAG_PATTERN})?+"
    return regexp_extract_or_null(
        page, rf"(?is)^(?:{skip_pattern})*+(<{_REST_OF_TAG_PATTERN}>)"
    )


def get_attribute(start_tag: Column, name: str) -> Column:
    """Return the unquoted, entity-decoded value of a start tag's attribute; null if the attribute is missing."""
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?+"""
    return decode_entities(
        regexp_extract_or_null(
            start_tag,
            rf"(?i)^<[^\s/>]++{_attribute_prefix_pattern(name)}{value_pattern}",
        )
    )


def _char_or_entity_pattern(characters: str) -> str:
    """Build a regex that matches any one of ``characters``, either literally or as an HTML entity."""
    numeric_entities = (
        rf"&#(?:0*+{ord(char)}(?!\d)|(?i:x0*+{ord(char):x}(?![\da-f])));?+"
        for char in characters
    )
    named_entities = (
        f"&{name}"
        for name, text in html5.items()
        if name.endswith(";") and text in set(characters)
    )
    return f"(?-i:[{re.escape(characters)}]|{'|'.join([*numeric_entities, *named_entities])})"


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex that matches from the end of the tag name through the first attribute name equal to ``name``."""
    name_pattern = rf"{name}(?=[\s/>=])"
    return rf"(?:[\s/]++|(?!{name_pattern}){_ATTRIBUTE_PATTERN})*+{name_pattern}"


def decode_entities(text: Column) -> Column:
    """Decode HTML entities such as ``&amp;``, ``&#38;`` and ``&#x26;``.

    Named entities require a semicolon, so ``&copy=1`` in a query string is left unchanged.
    """
    return array_join(
        transform(regexp_extract_all(text, lit("&?[^&]*+"), 0), _decode_leading_entity),
        "",
    )


def _decode_leading_entity(piece: Column) -> Column:
    character = bind_once(
        regexp_extract(piece, f"^{_ENTITY_PATTERN}", 1), _entity_to_char
    )
    decoded = concat(character, regexp_replace(piece, f"^{_ENTITY_PATTERN}", ""))
    return coalesce(when(piece.startswith("&"), decoded), piece)


def _entity_to_char(entity: Column) -> Column:
    hex_digits = regexp_extract(entity, r"^#[xX]0*(\w{1,6})$", 1)
    code_point = coalesce(conv(hex_digits, 16, 10), substr(entity, lit(2))).try_cast(
        "int"
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    decoded_numeric = when(
        is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    ).otherwise("�")
    decoded_named = try_element_at(
        from_json(lit(_NAMED_ENTITIES_JSON), "map<string, string>"), entity
    )
    return when(entity.startswith("#"), decoded_numeric).otherwise(decoded_named)
