"""Feature encoding as a Spark ML pipeline stage, usable with any estimator.

``StringIndexer`` would collect every gym name to the driver and ship them to each task. Here the
vocabulary stays a DataFrame, which is saved with the stage and joined to the input rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    unwrap_udt,
    when,
    zip_with,
)

from chalkline.forecasting.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    Vocabulary,
    build_model_inputs,
)
from chalkline.sources.store import StoredTable, table_exists


class FeatureEncoder(Estimator):
    """Fits a vocabulary on readings with ``ts``, ``gym_name``, ``weather_temp`` and ``weather_status``."""

    def _fit(self, readings_df: DataFrame) -> "FeatureEncoderModel":
        return FeatureEncoderModel(
            Vocabulary.of(readings_df.select(build_model_inputs("ts")))
        )


class FeatureEncoderModel(Model, MLReadable, MLWritable):
    """Adds the sparse vector ``features`` and the array ``unseen_kinds`` to readings.

    An out-of-vocabulary gym, weekday or weather is encoded as all zeros and its kind is listed in
    ``unseen_kinds``. A missing weather status is also all zeros, but is not reported as unseen.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def write(self) -> MLWriter:
        """Return a writer that saves the vocabulary as Parquet."""
        return _FeatureEncoderModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader that loads a model saved by ``write``."""
        return _FeatureEncoderModelReader()

    def _transform(self, readings_df: DataFrame) -> DataFrame:
        n_features = self.vocabulary.n_features
        numeric_cols = [f"inputs.{name}" for name in NUMERIC_FEATURES]
        index_cols = [f"{kind}_no" for kind in CATEGORICAL_FEATURES]
        is_unseen = {
            kind: isnotnull(f"inputs.{kind}") & isnull(f"{kind}_no")
            for kind in CATEGORICAL_FEATURES
        }
        unseen_kinds = (
            when(is_unseen[kind], lit([kind])).otherwise(array())
            for kind in CATEGORICAL_FEATURES
        )
        inputs_df = readings_df.drop("features", "unseen_kinds").select(
            struct("*").alias("reading"), build_model_inputs("ts")
        )
        return (
            self.vocabulary.encode(inputs_df)
            .select(
                "reading.*",
                build_sparse_vector(n_features, numeric_cols, index_cols).alias(
                    "features"
                ),
                concat(*unseen_kinds).alias("unseen_kinds"),
            )
            .withMetadata("features", {"ml_attr": {"num_attrs": n_features}})
        )


class _FeatureEncoderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary.features.write.parquet(f"{path}/features")


class _FeatureEncoderModelReader(MLReader):
    def load(self, path: str) -> FeatureEncoderModel:
        return FeatureEncoderModel(
            Vocabulary.listed(self.sparkSession.read.parquet(f"{path}/features"))
        )


def build_sparse_vector(
    size: int, numeric_cols: list[str], index_cols: list[str]
) -> Column:
    """Build a sparse vector that starts with ``numeric_cols`` and is 1 at the ascending indices in ``index_cols``.

    Zero values and nulls are omitted. Spark has no SQL function that builds a vector, so an Arrow UDF does it in batches.
    """

    @arrow_udf(VectorUDT())
    def assemble(*columns: pa.Array) -> pa.Array:
        n_rows = len(columns[0])
        shape = (len(columns[0]), len(columns))
        indices = np.empty(shape, np.int32)
        values = np.empty(shape)
        for i, column in enumerate(columns):
            filled = column.fill_null(0).to_numpy()
            is_valid = column.is_valid().to_numpy(zero_copy_only=False)
            indices[:, i], values[:, i] = (
                (i, filled) if i < len(numeric_cols) else (filled, is_valid)
            )
        nonzero_mask = values != 0
        offsets = np.append(0, nonzero_mask.sum(axis=1).cumsum()).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, entries[nonzero_mask])
            for entries in (indices, values)
        )
        fields = [
            np.zeros(n_rows, np.int8),
            np.full(n_rows, size, np.int32),
            *list_arrays,
        ]
        return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])

    return assemble(*numeric_cols, *index_cols)


def format_libsvm_line(label_col: str, features_col: str) -> Column:
    """Format a label and a sparse vector as ``label index:value ...``, with 1-based indices and full precision."""
    vector = unwrap_udt(features_col)
    entries = zip_with(
        vector["indices"],
        vector["values"],
        lambda index, value: concat_ws(":", index + 1, value),
    )
    return concat_ws(" ", col(label_col).cast("string"), entries)


def fit_and_save_encoder(readings_df: DataFrame, path: str) -> None:
    """Fit a ``FeatureEncoder`` pipeline on the readings and save it to ``path``, replacing any existing one."""
    spark = readings_df.sparkSession
    pipeline_model = Pipeline(stages=[FeatureEncoder()]).fit(readings_df)
    StoredTable(spark, path).replace_by(pipeline_model.write().session(spark).save)


def load_encoder(spark: SparkSession, path: str) -> PipelineModel:
    """Load the encoder pipeline most recently saved at ``path``."""
    if not table_exists(spark, path):
        raise FileNotFoundError(path)
    return PipelineModel.read().session(spark).load(path)
