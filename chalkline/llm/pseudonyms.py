"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is validated, encoded as an integer within its format, and permuted by a keyed
Feistel network. The mapping is one-to-one and deterministic across documents and runs,
and needs neither a lookup table nor a shuffle.
Anyone with the key can reverse it.
"""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from chalkline.llm.feistel import FeistelCipher
from chalkline.llm.frames import map_text_batches, unique_column_name
from chalkline.llm.pii_formats import (
    DAY_FIRST_FORMATS,
    FORMATS,
    PII_PREFILTER_PATTERN,
    PiiFormat,
    find_assigned_secrets,
)
from chalkline.operators.computed import with_computed_column

_SPANS_SCHEMA = "array<struct<kind: string, format: string, start: long, end: long>>"
_ARROW_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "format": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_ARROW_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(_ARROW_SPAN_TYPE)}
)
_UNMATCHED_RUN_PATTERN = re.compile(b"\0+")


def pseudonymise(
    docs: DataFrame, key: str, *, day_first: bool = False, text: str = "text"
) -> DataFrame:
    """Pseudonymise the PII in the full text of each document, and add or replace ``pii_spans``.

    Covers card numbers (Luhn), IBANs (modulo 97), US social security numbers,
    phone numbers, IP and MAC addresses, valid dates from 1900 to 2099, e-mail addresses,
    access tokens with a known prefix, and values of any length assigned to a key, password,
    secret or token. Pseudonyms are themselves valid and preserve the separators, prefix,
    country code or top-level domain. Candidates that fail validation are left unchanged. Days
    and months are zero-padded, except next to an English, German, French or Spanish month name.
    05/01/1950 maps consistently with other representations of 1 May, or of 5 January with
    ``day_first``. In both cases its pseudonym is unique and valid in either day/month order.

    An assigned value ends at its closing quote, or at whitespace if unquoted, and never spans lines.
    A substring that matches another PII format is replaced using that format and gets its own span.

    Each span holds the pseudonym's ``kind`` and ``format`` and its ``start`` and exclusive ``end``
    in the output text, as 0-based code point offsets. Null and empty texts are returned unchanged,
    with no spans. Rows are processed independently, and other columns are preserved.
    An empty input returns an empty DataFrame.
    """
    cipher = FeistelCipher(key)
    result_col = unique_column_name(docs, "pseudonymised")
    formats = DAY_FIRST_FORMATS if day_first else FORMATS

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _pseudonymise_text(doc_text, cipher, formats)
                for doc_text in texts.to_pylist()
            ],
            _ARROW_RESULT_TYPE,
        )

    result_df = with_computed_column(
        docs,
        result_col,
        map_text_batches(
            pseudonymise_batch, f"text string, spans {_SPANS_SCHEMA}", text
        ),
    )
    new_text = when(col(text).isNotNull(), col(result_col)["text"])
    return result_df.withColumns(
        {text: new_text, "pii_spans": col(result_col)["spans"]}
    ).drop(result_col)


def depseudonymise(
    pseudonymised: DataFrame, key: str, *, text: str = "text"
) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key and the ``pii_spans`` column, then drop that column."""
    cipher = FeistelCipher(key)

    def restore_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _depseudonymise_text(*row, cipher)
                for row in zip(texts.to_pylist(), spans.to_pylist())
            ],
            pa.string(),
        )

    return pseudonymised.withColumn(
        text, arrow_udf(restore_batch, "string")(text, "pii_spans")
    ).drop("pii_spans")


def _pseudonymise_text(
    text: str, cipher: FeistelCipher, formats: dict[str, PiiFormat]
) -> dict:
    parts = []
    spans = []
    line_start = 0
    cursor = 0
    length_delta = 0
    for line in text.split("\n"):
        for start, end, format_name, pseudonym in (
            _find_replacements(line, cipher, formats)
            if PII_PREFILTER_PATTERN.search(line)
            else ()
        ):
            parts += [text[cursor : line_start + start], pseudonym]
            new_start = line_start + start + length_delta
            cursor = line_start + end
            spans.append(
                (
                    FORMATS[format_name].kind,
                    format_name,
                    new_start,
                    new_start + len(pseudonym),
                )
            )
            length_delta += len(pseudonym) - (end - start)
        line_start += len(line) + 1
    return {"text": "".join([*parts, text[cursor:]]), "spans": spans}


def _find_replacements(
    line: str, cipher: FeistelCipher, formats: dict[str, PiiFormat]
) -> list[tuple[int, int, str, str]]:
    """Return the start, end, format name and pseudonym of each valid PII value in a line, sorted by position."""
    replacements = []
    matched_mask = bytearray(len(line))
    for format_name, (kind, pattern, convert) in formats.items():
        search_pos = 0
        while match := pattern.search(line, search_pos):
            start, end = match.span(1)
            pseudonym = (
                None
                if any(matched_mask[start:end])
                else convert(match[1], partial(cipher.permute, tweak=kind))
            )
            if pseudonym:
                replacements.append((start, end, format_name, pseudonym))
                matched_mask[start:end] = b"\1" * (end - start)
            # A rejected candidate may overlap a valid one.
            search_pos = end if pseudonym else match.start() + 1
    # Match assigned secrets last: one that ends at a space would otherwise split a card or phone number.
    kind, _, convert = FORMATS["secret"]
    for secret_span in find_assigned_secrets(line):
        for start, end in [
            unmatched.span()
            for unmatched in _UNMATCHED_RUN_PATTERN.finditer(matched_mask, *secret_span)
        ]:
            if (start, end) == secret_span or any(map(str.isalnum, line[start:end])):
                replacements.append(
                    (
                        start,
                        end,
                        "secret",
                        convert(line[start:end], partial(cipher.permute, tweak=kind)),
                    )
                )
                matched_mask[start:end] = b"\1" * (end - start)
    return sorted(replacements)


def _depseudonymise_text(
    text: str | None, spans: list[dict] | None, cipher: FeistelCipher
) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        kind, _, convert = FORMATS[span["format"]]
        original = convert(
            text[span["start"] : span["end"]],
            partial(cipher.permute, tweak=kind, inverse=True),
        )
        parts += [text[cursor : span["start"]], original]
        cursor = span["end"]
    return "".join([*parts, text[cursor:]])
