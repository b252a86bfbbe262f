"""DataFrame helpers shared by the corpus operators."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    unhex,
    xxhash64,
)

from chalkline.operators.computed import with_computed_column
from chalkline.sources.scratch import materialize

# Bytes of text a task processes at a time. This bounds array sizes and keeps them in the CPU cache.
_SLICE_BYTES = 1 << 19
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Reference count of the steps that still need shuffle cleanup, for each session where this module enabled it.
_n_freeing, _freeing_lock = Counter(), Lock()


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text: str) -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 as the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key(doc_id: str, text: str) -> Column:
    """Return a non-null 16-byte hash key that distinguishes rows with the same id but different text."""
    return unhex(
        concat(*(lpad(F.hex(xxhash64(column)), 16, "0") for column in (doc_id, text)))
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str, text: str
) -> Column:
    """Apply ``batch_fn`` to batches of whole texts as an Arrow UDF. It returns one value per text and never sees nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [batch_fn(texts[start:end]) for start, end in pairwise(boundaries)]
        )

    return arrow_udf(apply, return_type)(text_or_empty(text))


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Build one list per group id from 0 to ``n_groups - 1``. ``values`` must be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same name."""
    temp_col = unique_column_name(rows, "fields")
    computed = with_computed_column(rows, temp_col, struct)
    fields = computed.schema[temp_col].dataType.names
    return computed.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table on shared storage, and have Spark clean up the upstream shuffle files.

    A multi-step job then only needs enough local disk for its largest step, and
    losing an executor requires recomputing at most the current step.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The setting is session-wide, so the last concurrent step to exit resets it."""
    with _freeing_lock:
        if (
            is_overridden := spark in _n_freeing
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true"
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            _n_freeing[spark] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _freeing_lock:
                _n_freeing[spark] -= 1
                if not _n_freeing[spark]:
                    del _n_freeing[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    label: str,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``(draw, label, text)``, taking the lowest id hashes (``draw``).

    Only labels 0 and 1 are used. Null ids and ids with conflicting labels are
    dropped; an id with multiple texts keeps the one that sorts first.
    """
    sampled_labels = (
        labels.select(
            col(doc_id).alias("id"), col(label).try_cast("int").alias("label")
        )
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .select("id", "label", xxhash64("id").alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select(col(doc_id).alias("id"), col(text).alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
