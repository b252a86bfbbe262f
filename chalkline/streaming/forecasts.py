"""Streaming forecasts for incoming readings."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.forecasting.features import build_model_inputs
from chalkline.functions.clock import next_slot, round_to_slot
from chalkline.operators.computed import with_computed_column
from chalkline.operators.observations import filter_valid_readings
from chalkline.plans.forecast.prediction import DEFAULT_MODEL_NAME, load_or_train_model
from chalkline.sources.scratch import resolve_output_dir
from chalkline.sources.store import GrowingTable
from chalkline.sources.tables import LOG_TABLE
from chalkline.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    StreamSource,
)


def stream_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = DEFAULT_MODEL_NAME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """For each reading, append its gym's next-slot forecast, truncated to an integer, to ``<out_dir>/forecasts``.

    The model is loaded once, before the stream starts; restart the job to use a newer one.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    trained_model = load_or_train_model(spark, data_dir, out_dir, model)
    table = GrowingTable(spark, f"{out_dir}/forecasts")
    prediction = trained_model.predict(build_model_inputs("target_ts")).try_cast("int")

    def append_forecasts(batch: MicroBatch) -> None:
        targets = with_computed_column(
            filter_valid_readings(batch.rows),
            "target_ts",
            next_slot(round_to_slot("ts")),
        )
        batch.append(
            table,
            targets.select(
                "row_id", "gym_name", "target_ts", prediction.alias("prediction")
            ),
        )

    StreamSource(spark, data_dir, LOG_TABLE, pace).feed([table], append_forecasts)
    return table.read()
