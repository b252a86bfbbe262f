"""Model inputs and the indexed feature vocabulary.

Training and inference both use ``build_model_inputs``, which prevents training/serving skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from chalkline.functions.clock import decimal_hour, weekday_name
from chalkline.functions.columns import empty_as_null
from chalkline.operators.lookup import lookup_join
from chalkline.operators.numbering import add_row_numbers
from chalkline.operators.sizing import fits_broadcast

# Numeric features come first in the vector, followed by the one-hot encoding of each categorical feature ("kind").
NUMERIC_KIND = "number"
NUMERIC_FEATURES = ("weather_temp", "time")
CATEGORICAL_FEATURES = ("gym", "weekday", "weather")

_BYTES_PER_ENTRY = 32


def build_model_inputs(ts_col: str) -> Column:
    """Build the ``inputs`` struct of numeric and categorical features from the row's gym, weather and ``ts_col``."""
    return struct(
        zeroifnull("weather_temp").cast("double").alias("weather_temp"),
        decimal_hour(ts_col).alias("time"),
        col("gym_name").alias("gym"),
        weekday_name(ts_col).alias("weekday"),
        empty_as_null("weather_status").alias("weather"),
    ).alias("inputs")


def count_categories(examples_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_rows`` and ``extra_aggs`` for each ``kind`` and non-null ``category`` in ``inputs``."""
    stack_args = ", ".join(f"'{kind}', inputs.{kind}" for kind in CATEGORICAL_FEATURES)
    unpivoted_df = examples_df.selectExpr(
        "*", f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (kind, category)"
    )
    return (
        unpivoted_df.filter("category IS NOT NULL")
        .groupBy("kind", "category")
        .agg(count("*").alias("n_rows"), *extra_aggs)
    )


@dataclass(frozen=True)
class FeatureIndexRange:
    """The contiguous index range of one categorical feature, and the estimated size of its entries in bytes."""

    first: int = 0
    length: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The feature vocabulary of a set of examples, kept as a DataFrame because it grows with the number of gyms.

    ``features`` has ``feature_no``, ``kind``, ``feature_name`` and ``n_rows``, and is sorted by ``feature_no``.
    """

    features: DataFrame
    spans: dict[str, FeatureIndexRange]
    n_examples: int

    @classmethod
    def of(cls, examples_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from ``examples_df``, indexing each kind's categories in ascending code point order."""
        categories_df = count_categories(examples_df).withColumnRenamed(
            "category", "feature_name"
        )
        kind_order = array_position(lit(list(CATEGORICAL_FEATURES)), col("kind"))
        one_hot_df, _ = add_row_numbers(
            categories_df.orderBy(kind_order, "feature_name"),
            "feature_no",
            start=len(NUMERIC_FEATURES),
        )
        index_ranges, n_examples = _compute_index_ranges(one_hot_df)
        numeric_df = examples_df.sparkSession.range(
            0, len(NUMERIC_FEATURES), numPartitions=1
        ).select(
            col("id").alias("feature_no"),
            lit(NUMERIC_KIND).alias("kind"),
            get(lit(list(NUMERIC_FEATURES)), col("id").cast("int")).alias(
                "feature_name"
            ),
            lit(n_examples).cast("bigint").alias("n_rows"),
        )
        return cls(numeric_df.unionByName(one_hot_df), index_ranges, n_examples)

    @classmethod
    def listed(cls, features_df: DataFrame) -> "Vocabulary":
        """Rebuild a vocabulary from its saved ``features`` table."""
        return cls(
            features_df.orderBy("feature_no"),
            *_compute_index_ranges(features_df.filter(col("kind") != NUMERIC_KIND)),
        )

    @property
    def n_features(self) -> int:
        """The length of the feature vector."""
        return len(NUMERIC_FEATURES) + sum(
            index_range.length for index_range in self.spans.values()
        )

    def encode(
        self, examples_df: DataFrame, kinds: tuple[str, ...] = CATEGORICAL_FEATURES
    ) -> DataFrame:
        """Add the one-hot index ``<kind>_no`` for each of ``kinds``; null for a missing or unseen category."""
        input_cols = examples_df.columns
        # Join gyms last: theirs is the only lookup table likely to be too large to broadcast.
        for kind in reversed(kinds):
            index_range = self.spans[kind]
            lookup_df = self.features.filter(col("kind") == kind).selectExpr(
                "feature_name", f"feature_no AS {kind}_no"
            )
            if not fits_broadcast(lookup_df, index_range.n_bytes):
                # Each lookup partition is small, so use a shuffle hash join to avoid sorting the examples.
                lookup_df = lookup_df.hint("shuffle_hash")
            keyed_df = examples_df.withColumn("feature_name", col(f"inputs.{kind}"))
            examples_df = lookup_join(
                keyed_df,
                lookup_df,
                ["feature_name"],
                spread_by=input_cols,
                n_bytes=index_range.n_bytes,
            )
        return examples_df.drop("feature_name")


def _compute_index_ranges(
    one_hot_df: DataFrame,
) -> tuple[dict[str, FeatureIndexRange], int]:
    """Return each kind's index range and the example count, which relies on every example having a gym."""
    kind_stats = (
        one_hot_df.groupBy("kind")
        .agg(
            F.min("feature_no").alias("first"),
            count("*").alias("length"),
            F.sum(octet_length("feature_name") + _BYTES_PER_ENTRY).alias("n_bytes"),
            F.sum("n_rows").alias("n_rows"),
        )
        .collect()
    )
    index_ranges = dict.fromkeys(CATEGORICAL_FEATURES, FeatureIndexRange()) | {
        row.kind: FeatureIndexRange(row.first, row.length, row.n_bytes)
        for row in kind_stats
    }
    return index_ranges, sum(row.n_rows for row in kind_stats if row.kind == "gym")
