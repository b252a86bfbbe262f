"""Helpers shared by the tests."""

import datetime
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from chalkline.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def add_file(
    data_dir: Path,
    table_name: str,
    rows: Iterable[Sequence],
    written: int | None = None,
) -> None:
    """Append a Parquet file to an input table. ``written`` is an mtime offset in seconds; streams read in mtime order."""
    schema = pa.schema(
        [
            (column.split()[0], _ARROW_TYPES[column.split()[1]])
            for column in SCHEMAS[table_name].split(", ")
        ]
    )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table, path)
    if written is not None:
        os.utime(path, (1e9 + written, 1e9 + written))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables to ``data_dir`` and return its path. Unspecified tables are created empty."""
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def evaluate(
    spark: SparkSession, schema: str, rows: Iterable, expression: Column
) -> list:
    """Evaluate ``expression`` for each row, preserving input order. Non-tuple values are treated as single-column rows."""
    indexed_rows = [
        (index, *(row if isinstance(row, tuple) else (row,)))
        for index, row in enumerate(rows)
    ]
    result_df = spark.createDataFrame(indexed_rows, f"case_no int, {schema}").select(
        "case_no", expression
    )
    return [value for _, value in sorted(result_df.collect(), key=lambda row: row[0])]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        zip(*(column.to_pylist() for column in df.toArrow().columns)), key=_sort_key
    )


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order. Doubles use a tolerance because summation order affects rounding."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if left != right and not _is_close(left, right)
    ]
    assert not mismatches[:3] and len(actual) == len(
        expected
    ), f"{len(actual)} for {len(expected)}: {mismatches[:3]}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    connection.register("found", actual)
    connection.register("expected", expected)
    assert connection.table("found").types == connection.table("expected").types
    assert_rows_equal(
        connection.sql("FROM found EXCEPT ALL FROM expected").fetchall(),
        connection.sql("FROM expected EXCEPT ALL FROM found").fetchall(),
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
