"""Test the generic operators against brute-force results and with a hot key that holds a third of the rows."""

import datetime
import random

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from chalkline.operators import salting
from chalkline.operators.asof import join_as_of
from chalkline.operators.fragments import match_fragments
from chalkline.operators.lookup import lookup_join
from chalkline.operators.numbering import add_row_numbers
from chalkline.plans.dashboard.gym_page import one_gym_page
from tests.odd_tables import AREA_RULES, DUO
from tests.support import (
    assert_rows_equal,
    at,
    configured,
    collect_sorted_tuples,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def hot_rows(spark):
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, hot_rows, how):
    lookup_df = spark.range(0, 500, 2).selectExpr("int(id) AS key", "-id AS value")
    with configured(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_tuples(
            lookup_join(hot_rows, lookup_df, ["key"], spread_by=["id"], how=how)
        )
    assert actual == collect_sorted_tuples(hot_rows.join(lookup_df, "key", how))


def test_salted_lookup_distributes_hot_key_across_partitions(spark, hot_rows):
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, NO_BROADCAST_CONF | settings):
        joined_df = lookup_join(
            hot_rows,
            spark.range(500).toDF("key"),
            ["key"],
            spread_by=["id"],
            how="inner",
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 4 * sum(partition_sizes) / 64


def test_high_cardinality_lookup_counts_keys_only_when_skew_is_suspected(
    spark, hot_rows, monkeypatch
):
    salt_counts = []
    count_salts = salting._count_salts
    monkeypatch.setattr(
        salting,
        "_count_salts",
        lambda *args: salt_counts.append(count_salts(*args)) or salt_counts[-1],
    )
    lookup_df = spark.range(500).toDF("key")
    with configured(spark, NO_BROADCAST_CONF):
        lookup_join(
            hot_rows.withColumn("key", col("id")),
            lookup_df,
            ["key"],
            spread_by=["id"],
            many_keys=True,
        )
        assert not salt_counts
        for many_keys in (True, False):
            lookup_join(
                hot_rows, lookup_df, ["key"], spread_by=["id"], many_keys=many_keys
            )
    assert salt_counts[0] and salt_counts[0] == salt_counts[1]


def test_as_of_join_distributes_hot_key_with_identical_timestamps(spark, hot_rows):
    left_df = hot_rows.withColumn(
        "asked_at", expr("TIMESTAMP_NTZ '2024-10-26 10:00:00'")
    )
    events_df = spark.range(500).selectExpr(
        "id AS key", "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS happened_at", "id AS no"
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, NO_BROADCAST_CONF | settings):
        joined_df = join_as_of(
            left_df,
            events_df,
            key="key",
            at="asked_at",
            event_time="happened_at",
            tie_break="no",
            name="e",
        )
        partition_sizes = [
            size
            for _, size in joined_df.filter("e.no <=> key")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(partition_sizes) == 30_000
        and max(partition_sizes) < 4 * sum(partition_sizes) / 64
    )


@pytest.mark.parametrize("tasks", ["8", "200"], ids=["no hot hours", "many hot hours"])
def test_as_of_join_matches_brute_force(spark, tasks):
    rng = random.Random(4)

    def random_timestamp():
        return at("1969-12-31 20:00") + datetime.timedelta(
            minutes=10 * rng.randint(0, 400)
        )

    events = [
        (rng.choice("aaabc"), random_timestamp(), event_no) for event_no in range(150)
    ]
    rows = [
        (
            rng.choice([*"aabcd", None]),
            max(random_timestamp(), random_timestamp()),
            row_id,
        )
        for row_id in range(900)
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": tasks}):
        joined_df = join_as_of(
            spark.createDataFrame(rows, "key string, asked_at timestamp_ntz, id int"),
            spark.createDataFrame(
                events * 2, "key string, happened_at timestamp_ntz, event_no int"
            ),
            key="key",
            at="asked_at",
            event_time="happened_at",
            tie_break="event_no",
            name="latest",
        )

    def get_latest_event_no(key, asked_at):
        return max(
            (
                (ts, event_no)
                for event_key, ts, event_no in events
                if event_key == key and ts <= asked_at
            ),
            default=(None, None),
        )[1]

    expected = [
        (row_id, get_latest_event_no(key, asked_at)) for key, asked_at, row_id in rows
    ]
    assert_rows_equal(
        collect_sorted_tuples(joined_df.select("id", "latest.event_no")), expected
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_fragment_matching_agrees_with_brute_force(spark, settings):
    rng = random.Random(5)
    names = sorted(
        {"".join(rng.choices("ab%🧗", k=rng.randint(0, 24))) for _ in range(150)}
    )
    fragments = [name[rng.randint(0, 6) :][: rng.randint(0, 20)] for name in names] + [
        "ab" * 30,
        "A",
        "_",
    ]
    rules = list(enumerate(rng.sample(fragments, len(fragments))))
    with configured(spark, settings):
        matches_df = match_fragments(
            spark.createDataFrame([(name,) for name in names], "name string"),
            spark.createDataFrame(rules, "rule_no int, fragment string"),
            name="name",
            priority="rule_no",
        )
        actual = collect_sorted_tuples(
            matches_df.select("name", "n_matches", "rule.rule_no")
        )
    matches_by_name = {
        name: [rule_no for rule_no, fragment in rules if fragment in name]
        for name in names
    }
    assert_rows_equal(
        actual,
        [
            (name, len(rule_nos), min(rule_nos))
            for name, rule_nos in matches_by_name.items()
            if rule_nos
        ],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, hot_rows):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, row_count = add_row_numbers(
            hot_rows.fillna(-1).orderBy("key", desc("id")), "number", start=2**40
        )
    assert numbered_df.rdd.getNumPartitions() == 8
    rows = numbered_df.collect()
    assert [row.number for row in rows] == list(range(2**40, 2**40 + row_count))
    assert rows == sorted(rows, key=lambda row: (row.key, -row.id))


def test_gym_page_returns_day_and_weekday_charts(spark, tmp_path):
    readings = [
        ("2024/10/25 9:0", "40/31"),
        ("2024/10/25 08:00", "1/2"),
        ("2024/10/18 09:00", "41/30"),
        ("bad", "1/1"),
    ]
    rows = [
        (row_id, obs_time, DUO, reading, 0, "")
        for row_id, (obs_time, reading) in enumerate(readings)
    ]
    data_dir = write_tables(tmp_path, occupancy_log=rows, area_rules=AREA_RULES)
    assert collect_sorted_tuples(
        one_gym_page(spark, data_dir, gym=DUO).select(
            "chart", "time_of_day", "area", "occupancy"
        )
    ) == [
        ("day", "08:00", "blocks", 1.0),
        ("day", "08:00", "ropes", 2.0),
        ("day", "09:00", "blocks", 40.0),
        ("day", "09:00", "ropes", 31.0),
        ("weekday", "08:00", "blocks", 1.0),
        ("weekday", "08:00", "ropes", 2.0),
        ("weekday", "09:00", "blocks", 40.0),
        ("weekday", "09:00", "ropes", 30.0),
    ]
    assert one_gym_page(spark, data_dir, gym="Unknown").isEmpty()
