"""Strict JSON parsing that rejects incomplete documents and values of the wrong type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    size,
    substring_index,
    when,
)

from chalkline.functions.columns import ColumnOrName, as_column, bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` into a struct or map of ``schema``; null unless it is exactly one complete JSON object."""
    text = as_column(text)
    # Parsers ignore trailing content after the first value. To detect it, wrap the text in an array and require one
    # element, then append a sentinel and require two. The second check rejects text that closes the array itself.
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    with_sentinel = from_json(
        concat(lit("["), text, lit(",{}]")), f"array<{schema}>", _STRICT_JSON_OPTIONS
    )
    parsed_object = bind_once(
        with_sentinel, lambda elements: when(size(elements) == 2, get(elements, 0))
    )
    return when(text.rlike(r"^\s*+\{") & is_single_value, parsed_object)


def variant_to_string(variant: Column) -> Column:
    """Extract a JSON string; null for any other type."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def variant_to_double(variant: Column) -> Column:
    """Cast a JSON number to a double; null for any other type."""
    return when(
        schema_of_variant(variant).rlike("^(?:BIGINT|DECIMAL|DOUBLE)"),
        variant.try_cast("double"),
    )


def variant_to_integer_string(variant: Column) -> Column:
    """Truncate a JSON number to a signed integer string; null for any other type."""
    variant_type = schema_of_variant(variant)
    number = variant.try_cast("double")
    exact_digits = when(
        variant_type.rlike("^(?:BIGINT|DECIMAL)"),
        substring_index(variant.try_cast("string"), ".", 1),
    )
    return exact_digits.when(
        variant_type == "DOUBLE", format_string("%.0f", number - number % 1)
    )
