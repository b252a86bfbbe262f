"""Synthetic text generators and pure-Python reference implementations for the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_FUNCTION_WORDS = "the of and to in a is that".split()
_SYLLABLES = "ka lo mi ne su ta ri vo gé ün".split()

# Edge cases: null, text without words, unusual whitespace and scripts, and very long words and lines.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\nword\n\n",
    "nul\x00byte no\xa0break line separator",
    "ÀB İ K ß 日本語 🧗 é",
    "x" * 700_000,
    "again " * 50_000,
    "!!! ??? ...",
]


def words(chance: random.Random, n_words: int) -> list[str]:
    """Generate random words, about a quarter of which are English function words."""
    return [
        (
            chance.choice(_FUNCTION_WORDS)
            if chance.random() < 0.25
            else "".join(chance.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def prose(chance: random.Random, n_words: int) -> str:
    return " ".join(words(chance, n_words)).capitalize() + "."


def junk(chance: random.Random, n_words: int) -> str:
    """Generate low-quality text: a navigation menu, symbol-heavy text, all caps or repeated words."""
    tokens = words(chance, n_words)
    return chance.choice(
        [
            " | ".join(tokens),
            " ".join(word + chance.choice(["###", "$$$", "%%%"]) for word in tokens),
            " ".join(f"{word.upper()}!!" for word in tokens),
            " ".join(f"{word} {word} {word}" for word in tokens),
        ]
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from ``(id, text)`` rows."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def split_alphanumeric(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def sliding_windows(sequence: Sequence, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]
