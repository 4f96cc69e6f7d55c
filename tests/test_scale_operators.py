"""Tests that force the code paths for large or skewed data on small inputs and check them against brute force."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sunledger.operators import components, intervals, ordering, skew
from tests.support import MINUTE, collect_sorted_rows

START = datetime(2020, 1, 31, 20)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_above_broadcast_threshold_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    skewed_df = spark.range(600).selectExpr(
        "id AS line_no", "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(60).selectExpr("id % 40 AS key", "id AS payload")
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        skew.skew_aware_join(skewed_df, lookup_df, ["key"], how), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(8000).selectExpr("id AS line_no", "id DIV 8000 AS key")
    joined_df = skew.salted_join(
        skewed_df, session.range(3).toDF("key"), ["key"], "inner", ["line_no"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_position_running_max_and_lag_are_exact_across_blocks(spark):
    rng = random.Random(3)
    line_counts = {"a": 300, "b": 4, "c": 1}
    files = {
        name: sorted(rng.sample(range(-20_000, 90_000), count))
        for name, count in line_counts.items()
    }
    values = {
        (name, line_no): rng.randrange(1000)
        for name in files
        for line_no in files[name]
    }
    rows = [(*key, value) for key, value in values.items()]
    lines_df = spark.createDataFrame(rows, "name string, line_no long, value int")
    series = {
        name: [values[name, line_no] for line_no in line_numbers]
        for name, line_numbers in files.items()
    }

    assert collect_sorted_rows(
        ordering.with_position(lines_df, ["name"]), "name", "line_no", "position"
    ) == [
        (name, line_no, position)
        for name in files
        for position, line_no in enumerate(files[name], 1)
    ]
    running_max_df = ordering.with_running_max(lines_df, ["name"], "value", "peak")
    assert collect_sorted_rows(running_max_df, "name", "line_no", "peak") == [
        (name, *pair)
        for name in files
        for pair in zip(files[name], itertools.accumulate(series[name], max))
    ]
    lagged_df = ordering.with_previous(
        lines_df, ["name"], "value", "line_no", ordering.LINE_BLOCK
    ).fillna(-1)
    assert collect_sorted_rows(lagged_df) == sorted(
        (name, *pair)
        for name in files
        for pair in zip(series[name], [-1, *series[name]])
    )


def test_intervals_merge_within_and_across_months(spark):
    rng = random.Random(4)
    february = [(datetime(2020, 2, 1), datetime(2020, 2, 29, 23, 59))]
    month_ends = [START + timedelta(days=days) for days in (0, 29, 60)]
    timestamps = [
        month_end + rng.randrange(480) * MINUTE
        for month_end in month_ends
        for _ in range(90)
    ]
    intervals_by_key = {
        "points": [(ts, ts) for ts in timestamps],
        "bridged": february + [(ts, ts) for ts in timestamps],
    }

    expected = []
    for key, spans in intervals_by_key.items():
        for start, end in sorted(spans):
            if (
                expected
                and expected[-1][0] == key
                and start - expected[-1][2] <= 10 * MINUTE
            ):
                _, start, previous_end, n = expected.pop()
                expected.append((key, start, max(end, previous_end), n + 1))
            else:
                expected.append((key, start, end, 1))

    intervals_df = spark.createDataFrame(
        [(key, *span, 1) for key, spans in intervals_by_key.items() for span in spans],
        "key string, first_minute timestamp_ntz, last_minute timestamp_ntz, n long",
    )
    monthly_df = intervals.merge_within_months(intervals_df, ["key"], 10, ["n"])
    assert collect_sorted_rows(
        intervals.merge_across_months(monthly_df, ["key"], 10, ["n"])
    ) == sorted(expected)


@pytest.mark.parametrize("lane_starts", [2, intervals.LANE_STARTS])
def test_overlapping_pairs_handle_zero_length_duplicate_and_very_long_intervals(
    spark, monkeypatch, lane_starts
):
    monkeypatch.setattr(intervals, "LANE_STARTS", lane_starts)
    rng = random.Random(5)
    durations = [
        timedelta(seconds=seconds)
        for seconds in (0, 1, 59, 900, 960, 15_360, 86_400, 10**9)
    ]
    starts = [
        START + timedelta(seconds=rng.randrange(0, 300_000, 30)) for _ in range(40)
    ]
    rows = [
        (i, i % 2, start, start + rng.choice(durations))
        for i, start in enumerate(rng.choices(starts, k=150))
    ]
    schema = "id long, key int, first_time timestamp_ntz, last_time timestamp_ntz"
    intervals_df = spark.createDataFrame(rows, schema)

    pairs_df = intervals.find_overlapping_pairs(intervals_df, ["key"], "id")
    assert collect_sorted_rows(
        pairs_df.selectExpr(
            "least(early.id, late.id) AS a", "greatest(early.id, late.id) AS b"
        )
    ) == [
        (a.id, b.id)
        for a, b in itertools.combinations(intervals_df.collect(), 2)
        if a.key == b.key
        and max(a.first_time, b.first_time) <= min(a.last_time, b.last_time)
    ]


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = random.Random(6).sample(range(-(10**15), 10**15), 330)
    chain = nodes[:200]
    star = nodes[200:300]
    ring = nodes[300:]
    edges = [*itertools.pairwise(chain), *itertools.pairwise(ring + ring[:2])]
    edges += [(star[0], node) for node in star]

    components_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert collect_sorted_rows(components_df) == sorted(expected)
