"""Accuracy tests for the model jobs, run with production settings."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from chalkline.plans.forecast import prediction
from chalkline.plans.forecast.prediction import forecast_next_slot, score_history
from chalkline.sqltext import load_sql
from chalkline.streaming.forecasts import stream_forecasts
from tests.support import connect_duckdb, collect_sorted_tuples


@pytest.fixture(scope="module")
def log(sample_dir):
    return (
        connect_duckdb(sample_dir).sql(load_sql("usable_log")).df().set_index("row_id")
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("trained"))


@pytest.fixture(scope="module")
def scores(spark, sample_dir, model_dir):
    return score_history(spark, sample_dir, model_dir).toPandas().set_index("row_id")


def relative_mae(labels, predictions, baseline) -> float:
    return np.abs(labels - predictions).mean() / np.abs(labels - baseline).mean()


def test_scoring_uses_saved_model(model_dir, scores, log):
    assert (
        Path(model_dir, "model").exists()
        and not Path(model_dir, "_work/model/replaced").exists()
    )
    assert scores.label.sort_index().equals(log.load.sort_index())
    assert relative_mae(scores.label, scores.prediction, log.load.mean()) <= 0.7
    assert scores.prediction.mean() == pytest.approx(log.load.mean())


def test_batch_and_streaming_forecasts_are_accurate_and_consistent(
    spark, sample_dir, model_dir, log
):
    stream_pdf = (
        stream_forecasts(spark, sample_dir, model_dir).toPandas().set_index("row_id")
    )
    assert sorted(stream_pdf.index) == sorted(log.index)
    assert stream_forecasts(spark, sample_dir, model_dir).count() == len(log)
    with_actuals_pdf = stream_pdf.join(
        log.groupby(["gym_name", "ts"]).load.mean(),
        on=["gym_name", "target_ts"],
        how="inner",
    )
    assert (
        relative_mae(
            with_actuals_pdf.load, with_actuals_pdf.prediction, log.load.mean()
        )
        <= 0.8
    )

    batch_pdf = (
        forecast_next_slot(spark, sample_dir, model_dir)
        .toPandas()
        .set_index("gym_name")
        .sort_index()
    )
    latest_pdf = log.sort_values(["ts", "row_id"]).groupby("gym_name").tail(1)
    assert set(batch_pdf.target_ts) == {stream_pdf.target_ts.max()}
    assert list(batch_pdf.weather_temp) == list(
        latest_pdf.sort_values("gym_name").weather_temp.fillna(0)
    )
    same_slot_pdf = stream_pdf.loc[latest_pdf.index].merge(
        batch_pdf, on=["gym_name", "target_ts"]
    )
    assert len(same_slot_pdf) and same_slot_pdf.prediction_x.equals(
        same_slot_pdf.prediction_y
    )
    weekday_means = (
        log[log.ts.dt.hour == batch_pdf.target_ts.iloc[0].hour]
        .groupby("weekday")
        .load.mean()
    )
    assert (
        weekday_means.min() - 5
        <= batch_pdf.prediction.mean()
        <= weekday_means.max() + 5
    )


def test_rest_of_day_forecast_starts_at_next_slot(spark, sample_dir, model_dir, log):
    forecasts = prediction.forecast_rest_of_day(spark, sample_dir, model_dir)
    next_slot_rows = collect_sorted_tuples(
        forecast_next_slot(spark, sample_dir, model_dir)
    )
    assert [
        row
        for row in collect_sorted_tuples(forecasts)
        if row[1] == next_slot_rows[0][1]
    ] == next_slot_rows
    slots = pd.date_range(
        next_slot_rows[0][1],
        next_slot_rows[0][1].replace(hour=23, minute=0),
        freq="20min",
    )
    forecasts = forecasts.selectExpr(
        "*", "weekday(target_ts) AS weekday", "substr(target_ts, 12, 5) AS time_of_day"
    ).toPandas()
    assert set(forecasts.target_ts) == set(slots) and len(forecasts) == len(
        slots
    ) * len(next_slot_rows)
    join_keys = ["gym_name", "weekday", "time_of_day"]
    with_means_pdf = forecasts.join(
        log.groupby(join_keys).load.mean(), on=join_keys, how="inner"
    )
    assert (
        relative_mae(with_means_pdf.load, with_means_pdf.prediction, log.load.mean())
        <= 0.9
    )
    assert prediction.forecast_rest_of_day(
        spark, sample_dir, model_dir, as_of="2024-10-20 23:00"
    ).isEmpty()


def test_forecast_requests_use_readings_as_of_request_time(
    spark, sample_dir, model_dir, log
):
    responses_pdf = (
        prediction.answer_forecast_requests(spark, sample_dir, model_dir)
        .toPandas()
        .set_index("request_id")
    )
    requests_pdf = (
        connect_duckdb(sample_dir)
        .sql("SELECT DISTINCT * FROM view_requests")
        .df()
        .join(responses_pdf, on="request_id")
    )
    assert len(requests_pdf) == len(responses_pdf)
    for request in requests_pdf.itertuples():
        history_pdf = log[
            (log.gym_name == request.gym_name) & (log.ts <= request.requested_at)
        ].sort_values(["ts", "row_id"])
        is_today = request.picked_date == request.requested_at.normalize()
        expected_outcome = (
            "not_today" if not is_today else "ok" if len(history_pdf) else "no_data"
        )
        assert request.outcome == expected_outcome
        assert (
            request.row_id == history_pdf.index[-1]
            if expected_outcome == "ok"
            else pd.isna([*request[-3:]]).all()
        )

    request = requests_pdf[requests_pdf.outcome == "ok"].iloc[0]
    as_of_df = forecast_next_slot(
        spark, sample_dir, model_dir, as_of=str(request.requested_at)
    )
    assert (
        request.gym_name,
        request.target_ts,
        request.prediction,
    ) in collect_sorted_tuples(as_of_df.drop("weather_temp", "weather_status"))
