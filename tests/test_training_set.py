"""Test training set and encoder exports for use with other estimators, and strict numeric parsing."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression

from chalkline.catalog import JOBS
from chalkline.forecasting.encoder import (
    FeatureEncoder,
    load_encoder,
    fit_and_save_encoder,
)
from chalkline.plans.forecast.examples import (
    export_libsvm,
    export_training_set,
    training_features,
)
from chalkline.plans.history.readings import read_readings
from tests.support import add_file, collect_sorted_tuples, write_tables

LOG_ROWS = [
    (1, "2024/10/18 10:20", "🧗", "40/31", 7, "Sunny"),
    (2, "2024/10/19 0:0", "Ｋoa", "0", None, ""),
    (3, "2024/10/20 12:00", "Ｋoa", "1.5", -2, "Murky"),
    (4, "2024/10/26 12:00", "New", "9", 0, None),
    (5, "2024/10/30 12:00", "New", "12,5", 0, "Sunny"),
]


def test_encoder_is_fitted_on_training_split_only(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, occupancy_log=LOG_ROWS)
    encoder_path = f"{tmp_path}/encoders/first"
    export_training_set(
        spark, data_dir, out_dir, encoder_path=encoder_path, test_days=1
    )
    # The fullwidth K sorts before the emoji by code point. Features: temperature, time, two gyms, Friday, Saturday, Sunny.
    assert collect_sorted_tuples(
        export_training_set(spark, data_dir, out_dir, encoder_path=encoder_path)
    ) == [
        (1, "train", 40.0, 7, [0, 1, 3, 4, 6], [7.0, 10.33, 1.0, 1.0, 1.0], []),
        (2, "train", 0.0, 7, [2, 5], [1.0, 1.0], []),
        (3, "test", 1.5, 7, [0, 1, 2], [-2.0, 12.0, 1.0], ["weekday", "weather"]),
        (4, "test", 9.0, 7, [1, 5], [12.0, 1.0], ["gym"]),
    ]
    stored_row = (
        spark.read.parquet(f"{out_dir}/training_set")
        .filter("split = 'test' AND row_id = 4")
        .first()
    )
    assert isinstance(
        stored_row.features, SparseVector
    ) and stored_row.features == SparseVector(7, {1: 12.0, 5: 1.0})
    encoded_df = PipelineModel.load(encoder_path).transform(
        read_readings(spark, data_dir)
    )
    assert encoded_df.filter("row_id = 4").first().features == stored_row.features


def test_reloaded_encoder_reproduces_training_features(spark, odd_dir, out_dir):
    readings_df = read_readings(spark, odd_dir)
    with pytest.raises(FileNotFoundError):
        load_encoder(spark, out_dir)
    fit_and_save_encoder(readings_df, out_dir)
    vectors = dict(
        load_encoder(spark, out_dir)
        .transform(readings_df)
        .select("row_id", "features")
        .collect()
    )
    for row in training_features(spark, odd_dir).collect():
        indicators = [
            float(feature_no in row.indicators)
            for feature_no in range(2, row.n_features)
        ]
        assert vectors.pop(row.row_id).toArray().tolist() == [
            row.weather_temp,
            row.decimal_hour,
            *indicators,
        ]
    assert not vectors


def test_spark_estimator_fits_exported_examples_and_can_be_saved_with_encoder(
    spark, tmp_path, out_dir
):
    base_occupancy = {"Quiet": 10, "Busy": 70}
    day_gym_pairs = [(day, gym) for day in range(1, 22) for gym in base_occupancy]
    log_rows = [
        (
            row_id,
            f"2024/10/{day:02} 10:00",
            gym,
            str(base_occupancy[gym] + day),
            day,
            "",
        )
        for row_id, (day, gym) in enumerate(day_gym_pairs)
    ]
    data_dir = write_tables(tmp_path, occupancy_log=log_rows)
    estimator = LinearRegression(regParam=1e-6)
    export_training_set(spark, data_dir, out_dir)
    examples_df = spark.read.parquet(f"{out_dir}/training_set")
    model = estimator.fit(examples_df.filter("split = 'train'"))
    assert model.evaluate(examples_df.filter("split = 'test'")).meanAbsoluteError < 0.01

    readings_df = read_readings(spark, data_dir).selectExpr(
        "*", "double(occupancy) AS label"
    )
    Pipeline(stages=[FeatureEncoder(), estimator]).fit(readings_df).save(
        f"{out_dir}/both"
    )
    assert (
        PipelineModel.load(f"{out_dir}/both")
        .transform(readings_df)
        .filter("abs(prediction - label) > 0.01")
        .isEmpty()
    )


def test_libsvm_export_writes_examples_with_matching_feature_names_and_encoder(
    spark, tmp_path, out_dir
):
    def read_part_files(subdir: str) -> list[list[str]]:
        return [
            path.read_text("utf-8").splitlines()
            for path in Path(out_dir, "libsvm", subdir).glob("part-*")
        ]

    special_chars_name = ' A, "B" '
    data_dir = write_tables(
        tmp_path,
        occupancy_log=[
            *LOG_ROWS,
            (6, "2024/10/19 1:0", special_chars_name, "0.00001", 0, None),
        ],
    )
    export_libsvm(spark, data_dir, out_dir, test_days=1)
    assert ("train", 1e-5, 8, [1, 2, 6], [1.0, 1.0, 1.0]) in collect_sorted_tuples(
        export_libsvm(spark, data_dir, out_dir)
    )
    with pytest.raises(SparkRuntimeException, match="row_id 5"):
        export_libsvm(spark, data_dir, out_dir, strict=True)

    train_lines, test_lines = (
        sorted(line for part in read_part_files(split) for line in part)
        for split in ("train", "test")
    )
    assert train_lines == [
        "0.0 4:1.0 7:1.0",
        "1.0E-5 2:1.0 3:1.0 7:1.0",
        "40.0 1:7.0 2:10.33 5:1.0 6:1.0 8:1.0",
    ]
    assert test_lines == ["1.5 1:-2.0 2:12.0 4:1.0", "9.0 2:12.0 7:1.0"]
    feature_names = {
        int(row["index"]): row["feature_name"]
        for part in read_part_files("features")
        for row in csv.DictReader(part)
    }
    assert feature_names == dict(
        enumerate(
            [
                "weather_temp",
                "time",
                special_chars_name,
                "Ｋoa",
                "🧗",
                "Friday",
                "Saturday",
                "Sunny",
            ],
            1,
        )
    )
    encoded_df = load_encoder(spark, f"{out_dir}/libsvm/encoder").transform(
        read_readings(spark, data_dir)
    )
    assert encoded_df.filter("row_id = 4").first().features == SparseVector(
        8, {1: 12.0, 6: 1.0}
    )


@pytest.mark.parametrize(
    "job, table, reading, shown",
    [
        ("export_training_set", "training_set", "12,5", "'12,5'"),
    ],
)
def test_strict_mode_reports_malformed_reading_and_preserves_existing_output(
    spark, tmp_path, out_dir, job, table, reading, shown
):
    def list_output_files() -> set[Path]:
        return {
            path for path in Path(out_dir).rglob("part-*") if "_work" not in path.parts
        }

    data_dir = write_tables(tmp_path, occupancy_log=LOG_ROWS[1:4])
    assert JOBS[job](spark, data_dir, out_dir, strict=True).count() == 3
    original_files = list_output_files()
    add_file(
        tmp_path, "occupancy_log", [(77, "2024/10/26 12:20", "New", reading, 0, "")]
    )
    with pytest.raises(
        SparkRuntimeException, match=f"row_id 77 has the malformed reading {shown}"
    ):
        JOBS[job](spark, data_dir, out_dir, strict=True)
    assert (
        list_output_files() == original_files
        and spark.read.parquet(f"{out_dir}/{table}").count() == 3
    )
