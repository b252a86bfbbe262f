"""Batch inference with saved models. Each model is identified by its directory name under ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from chalkline.forecasting.boosting import DEEP, STANDARD, fit_candidates, fit_model
from chalkline.forecasting.features import build_model_inputs
from chalkline.forecasting.model import Model
from chalkline.functions.clock import (
    OPENING_HOURS,
    SLOT_MINUTES,
    timestamp_at_minute,
    next_slot,
    round_to_slot,
)
from chalkline.operators.asof import join_as_of
from chalkline.operators.observations import prefilter_by_gym_dates
from chalkline.plans.forecast.examples import read_examples, read_next_slot_inputs
from chalkline.plans.forecast.training import TEST_DAYS, hold_out_latest
from chalkline.plans.history.readings import read_latest_readings, read_readings
from chalkline.sources.scratch import materialize, resolve_output_dir
from chalkline.sources.store import StoredTable, table_exists
from chalkline.sources.tables import read_table

DEFAULT_MODEL_NAME = "model"


def load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> Model:
    """Load ``<out_dir>/<model_name>``. If the default model is missing, first fit it on the full log and save it."""
    path = f"{out_dir}/{model_name}"
    if not table_exists(spark, path):
        if model_name != DEFAULT_MODEL_NAME:
            raise FileNotFoundError(f"no model is saved at {path}")
        fit_model(
            materialize(read_examples(spark, data_dir).select("inputs", "label"))
        ).save(path)
    return Model.load(spark, path)


def forecast_next_slot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = DEFAULT_MODEL_NAME,
    as_of: str | None = None,
) -> DataFrame:
    """Predict each gym's occupancy for the next slot, truncated to an integer, using its latest weather."""
    saved_model = load_or_train_model(
        spark, data_dir, resolve_output_dir(spark, out_dir), model
    )
    targets = read_next_slot_inputs(spark, data_dir, as_of)
    return targets.withColumn("prediction", saved_model.predict().try_cast("int")).drop(
        "inputs"
    )


def forecast_rest_of_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = DEFAULT_MODEL_NAME,
    as_of: str | None = None,
) -> DataFrame:
    """Predict each gym's occupancy until closing time today, truncated to integers, using its latest weather."""
    saved_model = load_or_train_model(
        spark, data_dir, resolve_output_dir(spark, out_dir), model
    )
    return predict_remaining_slots(
        read_latest_readings(spark, data_dir, as_of), saved_model
    )


def predict_remaining_slots(
    latest_readings: DataFrame, saved_model: Model
) -> DataFrame:
    """Predict occupancy from each gym's latest reading for every opening-hours slot after the slot nearest ``now``."""
    minutes = sequence(
        lit(OPENING_HOURS.first), lit(OPENING_HOURS.last), lit(SLOT_MINUTES)
    )
    # Repartition for parallelism: with only one row per gym, a single task would read and score nearly all of them.
    return (
        latest_readings.repartition(
            latest_readings.sparkSession.sparkContext.defaultParallelism, "gym_name"
        )
        .withColumn("minute", explode(minutes))
        .withColumn("target_ts", timestamp_at_minute("now", "minute"))
        .filter(col("target_ts") > round_to_slot("now"))
        .select(
            "gym_name",
            "target_ts",
            zeroifnull("weather_temp").alias("weather_temp"),
            "weather_status",
        )
        .withColumn(
            "prediction",
            saved_model.predict(build_model_inputs("target_ts")).try_cast("int"),
        )
    )


def forecast_with_best_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "best_model",
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Evaluate the standard and deep models on the latest days and forecast the next slot with the better one.

    The model with the lower mean absolute error (standard on a tie) is refitted on all
    readings and saved as ``<out_dir>/<model>``. Every row includes the selected model, both MAEs
    and ``baseline_mae``, the MAE of always predicting the mean training label.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    examples = materialize(read_examples(spark, data_dir))
    train, test = hold_out_latest(examples, test_days)
    standard_model, deep_model = fit_candidates(train, STANDARD, DEEP)
    predictions = {
        "standard": standard_model.predict(),
        "deep": deep_model.predict(),
        "baseline": lit(standard_model.mean_label),
    }
    mae = test.agg(
        *(
            avg(F.abs(col("label") - prediction)).alias(name)
            for name, prediction in predictions.items()
        )
    ).first()
    is_deep_better = mae.deep is not None and mae.deep < mae.standard
    fit_model(examples, DEEP if is_deep_better else STANDARD).save(f"{out_dir}/{model}")
    mae_cols = {f"{name}_mae": lit(mae[name]).cast("double") for name in predictions}
    forecasts = forecast_next_slot(spark, data_dir, out_dir, model=model)
    return forecasts.withColumns(
        {"model": lit("deep" if is_deep_better else "standard"), **mae_cols}
    )


def answer_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Forecast the selected gym's occupancy for the slot after each visit, using the weather as of the visit.

    ``row_id`` identifies the reading that supplied the weather. If there is no forecast, ``outcome`` is
    ``not_today`` (the selected date was not the visit date) or ``no_data`` (the gym had no readings yet).
    """
    saved_model = load_or_train_model(
        spark, data_dir, resolve_output_dir(spark, out_dir), model
    )
    visits = materialize(
        read_table(spark, data_dir, "view_requests").drop("picked_weekday").distinct()
    )
    is_today = col("picked_date").eqNullSafe(to_date("requested_at"))
    eligible_visits = visits.filter(is_today)
    candidates = _prefilter_for_visits(read_readings(spark, data_dir), eligible_visits)
    weather = materialize(
        candidates.select("gym_name", "ts", "row_id", "weather_temp", "weather_status")
    )
    visits_with_weather = join_as_of(
        eligible_visits,
        weather,
        key="gym_name",
        at="requested_at",
        event_time="ts",
        tie_break="row_id",
        name="last",
    ).select(
        "request_id",
        next_slot(round_to_slot("requested_at")).alias("target_ts"),
        "last.*",
    )
    has_data = col("row_id").isNotNull()
    responses = visits_with_weather.select(
        "request_id",
        when(has_data, "ok").otherwise("no_data").alias("outcome"),
        "row_id",
        when(has_data, col("target_ts")).alias("target_ts"),
        when(
            has_data,
            saved_model.predict(build_model_inputs("target_ts")).try_cast("int"),
        ).alias("prediction"),
    )
    rejections = visits.filter(~is_today).select(
        "request_id", lit("not_today").alias("outcome")
    )
    return responses.unionByName(rejections, allowMissingColumns=True)


def _prefilter_for_visits(readings: DataFrame, visits: DataFrame) -> DataFrame:
    """Prefilter readings for the as-of join: a visit can only match its gym's latest date with data at visit time."""
    daily_min_ts = readings.groupBy("gym_name", to_date("ts")).agg(
        F.min("ts").alias("ts")
    )
    day_starts = materialize(daily_min_ts.select("gym_name", "ts"))
    visit_times = visits.select("gym_name", "requested_at")
    matched_days = join_as_of(
        visit_times,
        day_starts,
        key="gym_name",
        at="requested_at",
        event_time="ts",
        tie_break="ts",
        name="day",
    )
    return prefilter_by_gym_dates(readings, matched_days.select("day.*"))


def score_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Overwrite ``<out_dir>/scores`` with the label and the saved model's prediction for every valid reading."""
    out_dir = resolve_output_dir(spark, out_dir)
    saved_model = load_or_train_model(spark, data_dir, out_dir, model)
    scores = read_examples(spark, data_dir).select(
        "row_id", "label", saved_model.predict().alias("prediction")
    )
    return StoredTable(spark, f"{out_dir}/scores").replace(scores).read()
