"""Exact token statistics from a histogram of document lengths.

Each text is tokenized once and only its length is kept. A corpus of T tokens has
at most sqrt(2 T) + 1 distinct lengths, so the histogram stays small, and its
suffix sums give totals, quantiles and truncation statistics for any context limit
without another pass over the texts.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    when,
)

from chalkline.llm.frames import settle, text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

_LENGTHS_PER_BAND = 1024
# Byte-level BPE pre-tokenization. The last character of a whitespace run attaches to the following word. That split
# is applied beforehand, because a lookahead in the encoder overflows its stack on very long runs.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
# Unlike Python, the encoder does not treat the separators \x1c to \x1f as whitespace.
_WHITESPACE_END_PATTERN = re.compile(r"[^\S\x1c-\x1f](?=[^\S\x1c-\x1f][\S\x1c-\x1f])")


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the untruncated token count of each text (0 if null or empty).

    ``vocabulary`` is a ``.tiktoken``, ``.json`` (tokenizers) or ``.model``
    (SentencePiece) file on the driver, by default ``DEFAULT_VOCABULARY`` in
    ``$TOKENIZER_DIR``. It is broadcast, so it must not exceed ``MAX_VOCABULARY_BYTES``.
    No special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if path.suffix not in _LOADERS or path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} must be one of {', '.join(_LOADERS)} and at most {MAX_VOCABULARY_BYTES} bytes"
        )
    loader = _LOADERS[path.suffix]
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_text_tokens = loader(vocabulary_broadcast.value)
        for texts in batches:
            yield pa.array(
                [count_text_tokens(value.as_py()) for value in texts], pa.int64()
            )

    return docs.withColumn(
        "n_tokens", arrow_udf(count_batch_tokens, "long")(text_or_empty(text))
    )


def compute_length_histogram(
    docs: DataFrame, vocabulary: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, or no rows for empty input. Duplicate rows are all counted.

    ``n_docs`` counts documents of exactly that length. ``docs_at_least`` counts those of that length or
    longer, and ``tokens_at_least`` sums their tokens. ``truncated_tokens`` is the corpus size after truncating
    every document to that length. ``total_docs`` and ``total_tokens`` are the same in all rows.
    ``next_shorter`` and ``next_longer`` are the adjacent lengths, or null.
    """
    counts_df = settle(
        count_tokens(docs, vocabulary, text=text)
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )
    length = col("n_tokens")
    n_docs = col("n_docs")
    banded_df = counts_df.withColumns(
        {"band": floor(length / _LENGTHS_PER_BAND), "tokens": length * n_docs}
    )

    # Compute running sums within length bands, so the single-partition window sees only one row per band.
    global_window = Window.orderBy(desc("band"))
    totals_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets_df = (
        banded_df.groupBy("band")
        .agg(
            F.sum(n_docs).alias("n_docs"),
            F.sum("tokens").alias("tokens"),
            F.min(length).alias("shortest"),
            F.max(length).alias("longest"),
        )
        .select(
            "band",
            (F.sum(n_docs).over(global_window) - n_docs).alias("docs_above"),
            (F.sum("tokens").over(global_window) - col("tokens")).alias("tokens_above"),
            lag("shortest").over(global_window).alias("length_above"),
            lead("longest").over(global_window).alias("length_below"),
            F.sum(n_docs).over(totals_window).alias("total_docs"),
            F.sum("tokens").over(totals_window).alias("total_tokens"),
        )
    )
    band_window = Window.partitionBy("band").orderBy(length.desc())
    docs_at_least = col("docs_above") + F.sum(n_docs).over(band_window)
    tokens_at_least = col("tokens_above") + F.sum("tokens").over(band_window)
    return banded_df.join(band_offsets_df, "band").select(
        length,
        n_docs,
        docs_at_least.alias("docs_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        (col("total_tokens") - tokens_at_least + length * docs_at_least).alias(
            "truncated_tokens"
        ),
        "total_docs",
        "total_tokens",
        coalesce(lead(length).over(band_window), "length_below").alias("next_shorter"),
        coalesce(lag(length).over(band_window), "length_above").alias("next_longer"),
    )


def compute_truncation_totals(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return the tokens retained (``truncated_tokens``) and documents truncated (``n_truncated``) per ``limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limit, length = col("limit"), col("n_tokens")
    reaches_limit = (limit <= length) | col("next_longer").isNull()
    n_truncated = col("docs_at_least") - when(limit >= length, col("n_docs")).otherwise(
        0
    )
    return (
        histogram_df.withColumn(
            "limit", explode(lit(sorted(set(limits))).cast("array<long>"))
        )
        .filter(reaches_limit & (coalesce("next_shorter", lit(-1)) < limit))
        .select(
            limit,
            (col("truncated_tokens") - (length - limit) * n_truncated).alias(
                "truncated_tokens"
            ),
            n_truncated.alias("n_truncated"),
        )
    )


def compute_length_quantiles(
    histogram_df: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return the exact document length ``n_tokens`` at each ``quantile`` in [0, 1], using the nearest-rank method."""
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("a quantile must lie between 0 and 1")
    decimal_quantiles = array(
        *(
            lit(Decimal(str(quantile))).cast("decimal(16, 15)")
            for quantile in sorted(set(quantiles))
        )
    )
    rank = greatest(ceil(col("quantile") * col("total_docs")), lit(1))
    n_shorter = col("total_docs") - col("docs_at_least")
    return (
        histogram_df.withColumn("quantile", explode(decimal_quantiles))
        .filter(rank.between(n_shorter + 1, n_shorter + col("n_docs")))
        .select(col("quantile").cast("double"), "n_tokens")
    )


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_text_tokens(text: str) -> int:
        splits = [match.end() for match in _WHITESPACE_END_PATTERN.finditer(text)]
        return sum(
            len(encoding.encode_ordinary(text[start:end]))
            for start, end in zip([0, *splits], [*splits, None])
        )

    return count_text_tokens


def _load_tokenizer(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer,
    ".model": _load_sentencepiece,
}
