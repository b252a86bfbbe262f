"""Test that concurrent steps sharing a SparkSession restore its configuration."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from chalkline.llm import frames
from tests.support import Stopped, configured

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.mark.parametrize("before", ["false", "true"])
def test_concurrent_steps_keep_shuffle_cleanup_enabled_and_restore_config(
    spark, monkeypatch, before
):
    first_df = spark.range(1)
    second_df = spark.range(2)
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def fake_materialize(df):
        started, can_finish = (
            (first_started, second_started)
            if df is first_df
            else (second_started, first_finished)
        )
        started.set()
        assert can_finish.wait(30)
        if df is first_df:
            raise Stopped
        return spark.conf.get(SHUFFLE_CLEANUP_KEY)

    monkeypatch.setattr(frames, "materialize", fake_materialize)
    with configured(spark, {SHUFFLE_CLEANUP_KEY: before}), ThreadPoolExecutor(
        2
    ) as pool:
        first_future = pool.submit(frames.settle, first_df)
        assert first_started.wait(30)
        second_future = pool.submit(frames.settle, second_df)
        assert isinstance(first_future.exception(), Stopped)
        first_finished.set()
        assert second_future.result() == "true"
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == before
