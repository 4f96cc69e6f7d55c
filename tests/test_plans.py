"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest

from sunledger.operators.archive_text import render_archive_chunks
from sunledger.operators.feeds import feed_files
from sunledger.operators.jobs import (
    get_feed_paths,
    filter_lines_for_jobs,
    get_requested_jobs,
)
from sunledger.operators.loggers import detect_header_layouts
from sunledger.operators.readings import merge_feeds
from sunledger.plans.build import build_archives
from sunledger.queries.archives import build_in_scratch, get_stored_jobs
from sunledger.queries.listing import discover_queries
from sunledger.sources.named_files import repartition_by_file
from sunledger.sources.tables import Warehouse
from tests.support import read_visible_files

# Expected shuffle count per query. The first shuffle is for deduplication; most queries need one more.
EXPECTED_SHUFFLES = {
    "dedup_solar_readings": 1,
    "format_minute_records": 1,
    "unsafe_archive_values": 1,
    "sun_limit_flags": 1,
    "hourly_statistics": 2,
    "daily_irradiation": 2,
    "delivery_delays": 2,
    "reading_loss_ledger": 2,
    "solar_with_latest_weather": 2,
    "interpolate_short_gaps": 2,
    "weather_spikes": 2,
    "review_sample": 2,
    "longwave_regression": 2,
    "largest_ramps": 3,
    "outage_intervals": 3,
    "archive_line_violations": 0,
}


@pytest.fixture
def plan_of(spark, warehouses, capsys):
    def explain(query) -> str:
        df = (
            discover_queries()[query](spark, warehouses["small"])
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_python_udf_cross_join_or_single_partition(
    plan_of, name
):
    plan = plan_of(name)
    assert _count_shuffles(plan) == EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_deduplication_uses_partial_hash_aggregation(plan_of):
    plan = plan_of("format_minute_records")
    assert "partial_min_by" in plan and "SortAggregate" not in plan


def test_top_n_prunes_columns_and_limits_rows_before_shuffle(plan_of):
    plan = plan_of("largest_ramps")
    assert "line_no:bigint,ts:timestamp_ntz,glo_avg:double>" in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_archive_text_is_shuffled_once_before_write(spark, warehouses, plan_of):
    tables = Warehouse(spark, warehouses["small"])
    chunks_df = render_archive_chunks(
        get_stored_jobs(tables), merge_feeds(tables.readings)
    )
    plan = plan_of(
        repartition_by_file(chunks_df).sortWithinPartitions("file_name", "piece_no")
    )
    assert (
        _count_shuffles(plan) == 2
        and len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1
    )


def test_requested_station_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(station", plan_of("fill_minute_grid")
    )


def test_header_lookup_for_requested_files_avoids_sorting(spark, warehouses, plan_of):
    tables = Warehouse(spark, warehouses["small"])
    plan = plan_of(
        feed_files(
            filter_lines_for_jobs(
                tables.feed_lines, get_requested_jobs(tables.requests)
            )
        )
    )
    assert "LeftSemi" in plan and "Sort" not in plan
    assert "SortAggregate" not in plan_of("validate_requests")


def test_header_line_filter_is_pushed_down(spark, warehouses, plan_of):
    tables = Warehouse(spark, warehouses["small"])
    plan = plan_of(
        feed_files(
            tables.feed_lines, get_feed_paths(get_requested_jobs(tables.requests))
        )
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(line_no,\d+\)", plan
    ) and not _count_shuffles(plan)


def test_build_stays_within_spark_job_limit(spark, warehouses):
    tables = Warehouse(spark, warehouses["small"])
    site, _ = build_in_scratch(tables)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "counted build")
    try:
        build_archives(tables.requests, site)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("counted build")) <= 14


def test_only_header_lines_are_exploded_into_fields(spark, warehouses, plan_of):
    tables = Warehouse(spark, warehouses["small"])
    plan = plan_of(detect_header_layouts(tables.logger_lines, tables.aliases))
    operators = re.findall(r"^\(\d+\) (Generate|Exchange)", plan, re.MULTILINE)
    assert operators == ["Exchange", "Generate"]


def test_build_restores_only_requested_files(spark, warehouses):
    site, _ = build_in_scratch(Warehouse(spark, warehouses["odd"]))
    restored_files = read_visible_files(site.feeds)
    assert restored_files and not [
        name
        for name in restored_files
        if "_WD_" in name or "2019" in name or "STK" in name
    ]
