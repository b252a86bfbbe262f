"""Build training examples, forecast inputs and feature vocabularies from the occupancy log."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    datediff,
    lit,
    sort_array,
    struct,
    to_date,
    unwrap_udt,
    when,
    zeroifnull,
)

from chalkline.forecasting.encoder import (
    format_libsvm_line,
    load_encoder,
    fit_and_save_encoder,
)
from chalkline.forecasting.features import (
    CATEGORICAL_FEATURES,
    Vocabulary,
    count_categories,
    build_model_inputs,
)
from chalkline.functions.clock import next_slot, round_to_slot
from chalkline.functions.csvtext import on_one_line
from chalkline.functions.readings import first_number, mean_number
from chalkline.plans.history.readings import (
    resolve_current_date,
    read_latest_readings,
    read_readings,
)
from chalkline.sources.scratch import resolve_output_dir, create_scratch_dir
from chalkline.sources.store import StoredTable
from chalkline.sources.tables import read_table

# Strategies for deriving the training label from a reading with multiple areas.
LABELS = {"first": first_number, "mean": mean_number}
SPLITS = ("train", "test")
# By default Spark trims whitespace from names and escapes quotes in a way other CSV readers do not support.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_examples(
    spark: SparkSession, data_dir: str, label_strategy: str = "first"
) -> DataFrame:
    """Return one example per valid log row: ``row_id``, ``ts``, the model ``inputs`` and the ``label``."""
    return read_readings(spark, data_dir).select(
        "row_id",
        "ts",
        build_model_inputs("ts"),
        LABELS[label_strategy]("occupancy").alias("label"),
    )


def read_next_slot_inputs(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Return each gym's latest weather and the model ``inputs`` for ``target_ts``, the slot after the current one."""
    targets = read_latest_readings(spark, data_dir, as_of).withColumn(
        "target_ts", next_slot(round_to_slot("now"))
    )
    weather_temp = zeroifnull("weather_temp").alias("weather_temp")
    return targets.select(
        "gym_name",
        "target_ts",
        weather_temp,
        "weather_status",
        build_model_inputs("target_ts"),
    )


def build_feature_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the indexed feature vocabulary from the log and write its names to ``<out_dir>/feature_list`` as text.

    There is one name per line; line breaks and backslashes within a name are escaped.
    """
    features = Vocabulary.of(read_examples(spark, data_dir)).features
    feature_names = features.select(on_one_line("feature_name").alias("name"))
    StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/feature_list").export(
        feature_names, "text"
    )
    return features


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's label, two numeric features and active one-hot indices (``indicators``)."""
    examples = read_examples(spark, data_dir)
    vocabulary = Vocabulary.of(examples)
    return vocabulary.encode(examples).select(
        "row_id",
        "label",
        col("inputs.weather_temp").cast("int").alias("weather_temp"),
        col("inputs.time").alias("decimal_hour"),
        col("inputs.weekday").alias("weekday_name"),
        array_compact(array(*(f"{kind}_no" for kind in CATEGORICAL_FEATURES)))
        .cast("array<int>")
        .alias("indicators"),
        lit(vocabulary.n_features).alias("n_features"),
    )


def export_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder_path: str | None = None,
    test_days: int = 7,
    strict: bool = False,
) -> DataFrame:
    """Export the log as a training set for Spark ML estimators, along with the encoder for new readings.

    ``split`` is "test" for the latest ``test_days`` dates and "train" otherwise. The encoder is
    fitted on the training rows only, saved as a ``PipelineModel`` at ``encoder_path`` (by default
    ``<out_dir>/feature_encoder``), and reloaded to encode both splits. ``<out_dir>/training_set``
    is overwritten with their ``label`` and sparse ``features``. With ``strict``, a malformed reading
    fails the job before anything is overwritten.

    Returns the stored examples with each vector unpacked into size, indices and values columns.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    _, examples = _encode_log(
        spark, data_dir, encoder_path or f"{out_dir}/feature_encoder", test_days, strict
    )
    stored_examples = (
        StoredTable(spark, f"{out_dir}/training_set", "split")
        .replace(examples, arranged=True)
        .read()
    )
    return stored_examples.select(
        "row_id", "split", "label", *_unpack_vector_columns("features"), "unseen_kinds"
    )


def export_libsvm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_days: int = 7,
    strict: bool = False,
) -> DataFrame:
    """Export the same examples as ``export_training_set`` in LIBSVM format, for training outside Spark.

    ``<out_dir>/libsvm`` is replaced as a whole to keep its contents consistent: the ``train`` and ``test``
    directories, the ``encoder`` for new readings, and ``features``, CSV files that map each index to its
    kind and name. Indices are 1-based, as the format requires.

    Returns the examples read back with Spark's LIBSVM reader, with 0-based feature indices.
    """
    table = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/libsvm")
    encoder, examples = _encode_log(
        spark, data_dir, f"{create_scratch_dir(spark)}/encoder", test_days, strict
    )
    vocabulary = encoder.stages[0].vocabulary

    def write_export(export_dir: str) -> None:
        for split in SPLITS:
            lines = examples.filter(col("split") == split).select(
                format_libsvm_line("label", "features")
            )
            lines.write.text(f"{export_dir}/{split}")
        feature_mapping = vocabulary.features.selectExpr(
            "feature_no + 1 AS index", "kind", "feature_name"
        )
        feature_mapping.write.csv(f"{export_dir}/features", **_LOSSLESS_CSV_OPTIONS)
        encoder.write().session(spark).save(f"{export_dir}/encoder")

    table.replace_by(write_export)
    reader = spark.read.format("libsvm").option("numFeatures", vocabulary.n_features)
    train, test = (
        reader.load(f"{table.path}/{split}").withColumn("split", lit(split))
        for split in SPLITS
    )
    return train.union(test).select(
        "split", "label", *_unpack_vector_columns("features")
    )


def _encode_log(
    spark: SparkSession, data_dir: str, encoder_path: str, test_days: int, strict: bool
) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the encoder, then return the reloaded encoder and the encoded examples for both splits."""
    age_days = datediff(lit(resolve_current_date(spark, data_dir)), to_date("ts"))
    split = when(age_days < test_days, "test").otherwise("train").alias("split")
    readings = read_readings(spark, data_dir, strict=strict).select(
        "row_id",
        "ts",
        "gym_name",
        "weather_temp",
        "weather_status",
        first_number("occupancy").alias("label"),
        split,
    )
    fit_and_save_encoder(readings.filter("split = 'train'"), encoder_path)
    encoder = load_encoder(spark, encoder_path)
    return encoder, encoder.transform(readings).select(
        "row_id", "label", "features", "unseen_kinds", "split"
    )


def _unpack_vector_columns(vector_col: str) -> list[Column]:
    field_aliases = {
        "size": "n_features",
        "indices": "feature_nos",
        "values": "feature_values",
    }
    return [
        unwrap_udt(vector_col)[field].alias(name)
        for field, name in field_aliases.items()
    ]


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gym's next-slot feature vector, ordered by the stored vocabulary.

    ``unknown_kinds`` lists the categorical features (gym, weekday, weather) with out-of-vocabulary values.
    """
    sorted_names = sort_array(collect_list(struct("feature_no", "feature_name")))[
        "feature_name"
    ]
    # Collecting the vocabulary into one array is safe: every output row holds a vector of the same length.
    feature_names = (
        read_table(spark, data_dir, "feature_vocab").agg(sorted_names).scalar()
    )
    value_expr = """
        CASE WHEN name = 'weather_temp' THEN inputs.weather_temp
             WHEN name = 'time' THEN inputs.time
             WHEN array_contains(categories, name) THEN 1D
             ELSE 0D END"""
    return (
        read_next_slot_inputs(spark, data_dir)
        .withColumns(
            {
                "names": feature_names,
                "categories": array("gym_name", "inputs.weekday", "weather_status"),
            }
        )
        .selectExpr(
            "gym_name",
            "target_ts",
            f"transform(names, name -> {value_expr}) AS features",
            f"filter(array{CATEGORICAL_FEATURES}, (kind, i) -> array_contains(names, categories[i]) IS NOT TRUE) AS unknown_kinds",
        )
    )


def vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged gyms, weekdays and weather statuses missing from the stored vocabulary, a signal to retrain."""
    examples = read_examples(spark, data_dir)
    observed_categories = count_categories(
        examples, F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    vocabulary = read_table(spark, data_dir, "feature_vocab")
    return observed_categories.join(
        vocabulary, observed_categories.category == vocabulary.feature_name, "left_anti"
    )
