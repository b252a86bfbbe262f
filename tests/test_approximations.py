import random

import numpy as np
import pytest

from chalkline.plans.dashboard.insights import (
    approx_occupancy_bands,
    approx_reporting_gyms,
)
from chalkline.sqltext import load_sql
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import add_file, connect_duckdb, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a log with the edge-case rows, one heavily skewed hour, and more gyms than a sketch can count exactly."""
    skewed_rows = [
        (n, "2024/10/21 10:00", "Busy", f"{n * 7919 % 10_007 / 100}/1", 0, "")
        for n in range(120_000)
    ]
    high_cardinality_rows = [
        (
            -1 - n,
            f"2024/10/{10 + n % 9} 10:00",
            f"Gym {n % 30_011}",
            str(n % 101),
            0,
            "",
        )
        for n in range(50_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"),
        occupancy_log=EDGE_CASE_TABLES["occupancy_log"]
        + skewed_rows
        + high_cardinality_rows,
    )


def query_usable_log(data_dir: str, query: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(load_sql("usable_log"))
        .query("log", query)
        .fetchall()
    )


def test_approx_percentiles_are_observed_loads_within_rank_tolerance(spark, data_dir):
    query = "SELECT gym_name, weekday, hour(ts), list(load) FROM log GROUP BY ALL"
    loads_by_key = {row[:3]: row[3] for row in query_usable_log(data_dir, query)}
    bands = collect_sorted_tuples(approx_occupancy_bands(spark, data_dir))
    assert len(bands) == len(loads_by_key)
    for *key, n_readings, p10, p50, p90 in bands:
        loads = np.array(loads_by_key[tuple(key)])
        assert n_readings == len(loads) and p10 <= p50 <= p90
        for quantile, value in ((0.1, p10), (0.5, p50), (0.9, p90)):
            n_below = (loads < value).sum()
            n_at_or_below = (loads <= value).sum()
            assert (
                n_below < n_at_or_below
                and n_at_or_below >= (quantile - 0.01) * n_readings
                and n_below <= (quantile + 0.01) * n_readings
            )


def test_approx_distinct_gym_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT 'day', obs_date, count(*), count(DISTINCT gym_name) FROM log GROUP BY 2
        UNION ALL SELECT 'week', obs_date - weekday, count(*), count(DISTINCT gym_name) FROM log GROUP BY 2
        UNION ALL SELECT 'all', min(obs_date), count(*), count(DISTINCT gym_name) FROM log"""
    exact_counts = {row[:3]: row[3] for row in query_usable_log(data_dir, query)}
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(approx_reporting_gyms(spark, data_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_duplicate_rows_do_not_change_distinct_gym_counts(spark, tmp_path):
    rows = [
        (f"2024/10/{10 + index % 2} 10:00", f"Gym {index}", "1", 0, "")
        for index in range(90_000)
    ]
    data_dir = write_tables(
        tmp_path, occupancy_log=[(index, *row) for index, row in enumerate(rows)]
    )
    baseline = collect_sorted_tuples(
        approx_reporting_gyms(spark, data_dir).drop("n_readings")
    )
    duplicates = random.Random(13).sample(rows, 50_000)
    add_file(
        tmp_path,
        "occupancy_log",
        [(-index, *row) for index, row in enumerate(duplicates, 1)],
    )
    assert (
        collect_sorted_tuples(approx_reporting_gyms(spark, data_dir).drop("n_readings"))
        == baseline
    )
