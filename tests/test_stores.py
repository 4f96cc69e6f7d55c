"""Tests for the on-disk output and idempotency of the store jobs."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path
from string import ascii_uppercase

from sunledger.operators.feeds import Dialect
from sunledger.operators.readings import union_feeds
from sunledger.plans import stores
from sunledger.sources import text_files
from sunledger.sources.datasets import NUM_STATION_BUCKETS
from sunledger.streaming.feed_ingest import FeedIngest
from tests.support import (
    MD_HEADER,
    MINUTE,
    feed_path,
    reading,
    collect_sorted_rows,
    table,
    read_visible_files,
    write_text,
)

APRIL, MAY, JUNE, JULY = (datetime(2020, month, 1) for month in (4, 5, 6, 7))


def _read_month_partition_files(site, month: int) -> dict[str, bytes]:
    files = read_visible_files(site.datasets)
    return {path: data for path, data in files.items() if f"file_month={month}" in path}


def _get_rejected_months(spark, site) -> list[tuple]:
    rejected_df = spark.read.json(f"{site.reports}/rejected_feed_files")
    return collect_sorted_rows(rejected_df.select("file_month", "problem").distinct())


def test_merge_overwrites_clears_or_preserves_whole_month_partitions(spark, site):
    existing_rows = [
        reading("KXT", ts, 9, glo_avg=1.0) for ts in (APRIL, MAY, JUNE, JULY)
    ]
    stores.load_solar_store(table(spark, "solar_readings", existing_rows), site)
    header = "acronym,timestamp,glo_avg"
    write_text(site.feeds, feed_path("KXT", 2020, 4, "SD"), [header, f"KXT,{JULY},2"])
    write_text(site.feeds, feed_path("KXT", 2020, 5, "SD"), [header])
    write_text(
        site.feeds,
        feed_path("KXT", 2020, 6, "SD"),
        [header, f"KXT,{JUNE},3", f"KXT,{JUNE},x"],
    )
    unaffected_files = _read_month_partition_files(
        site, 6
    ) | _read_month_partition_files(site, 7)

    for _ in range(2):
        stores.merge_redelivered_months(spark, site)
        merged_rows = collect_sorted_rows(
            stores.read_solar_store(spark, site),
            "file_month",
            "ts",
            "glo_avg",
            "origin",
        )
        assert merged_rows == [
            (4, JULY, 2.0, "delivered"),
            (6, JUNE, 1.0, "stored"),
            (7, JULY, 1.0, "stored"),
        ]
    assert (
        _read_month_partition_files(site, 6) | _read_month_partition_files(site, 7)
        == unaffected_files
    )
    assert _get_rejected_months(spark, site) == [(6, "bad_line")]


def test_merge_of_large_cr_delimited_file_replaces_month_and_preserves_other_stations(
    spark, site, monkeypatch
):
    monkeypatch.setattr(text_files, "SPLIT_BYTES", 2000)
    # Use enough stations that every bucket holds several of them.
    stations = ["KXT", *(a + b + "A" for a in ascii_uppercase for b in ascii_uppercase)]
    stores.load_solar_store(
        table(
            spark,
            "solar_readings",
            [reading(station, APRIL, 9) for station in stations],
        ),
        site,
    )
    files_before = set(Path(site.datasets).rglob("*.parquet"))
    lines = [
        "acronym,timestamp,glo_avg",
        *(f"KXT,{APRIL + i * MINUTE},{i}" for i in range(1000)),
    ]
    write_text(site.feeds, feed_path("KXT", 2020, 4, "SD"), lines, end="\r")

    stores.merge_redelivered_months(spark, site)
    assert collect_sorted_rows(
        stores.read_solar_store(spark, site), "station", "line_no", "glo_avg"
    ) == sorted(
        [("KXT", i + 2, i) for i in range(1000)]
        + [(station, 9, None) for station in stations[1:]]
    )
    assert (
        len(files_before) == NUM_STATION_BUCKETS
        and len(files_before - set(Path(site.datasets).rglob("*.parquet"))) == 1
    )


def test_all_feed_jobs_respect_custom_dialect(spark, site):
    dialect = Dialect("|", "dd/MM/yyyy HH:mm")
    for feed, measure in (("SD", "glo_avg"), ("MD", "press")):
        lines = [f"acronym|timestamp|{measure}", "KXT|01/04/2020 00:00|7"]
        write_text(site.feeds, feed_path("KXT", 2020, 4, feed), lines)
    stores.merge_redelivered_months(spark, site, dialect)
    stores.upsert_weather_minutes(spark, site, dialect)
    ingest = FeedIngest(spark, site.feeds, f"{site.datasets}/ingest", dialect=dialect)
    ingest.start().awaitTermination()
    stores.standardize_feeds(spark, site, site.inbox, dialect)

    assert collect_sorted_rows(
        stores.read_solar_store(spark, site), "ts", "glo_avg"
    ) == [(APRIL, 7)]
    assert collect_sorted_rows(
        stores.read_weather_minutes(spark, site), "ts", "press"
    ) == [(APRIL, 7)]
    for df in (ingest.read(), stores.consolidate_feeds(spark, site, dialect=dialect)):
        assert collect_sorted_rows(df, "ts", "glo_avg", "press") == [
            (APRIL, None, 7),
            (APRIL, 7, None),
        ]
    standardized_csv = read_visible_files(site.inbox)[feed_path("KXT", 2020, 4, "MD")]
    assert standardized_csv == b"acronym,timestamp,press\nKXT,2020-04-01 00:00:00,7\n"


def test_upsert_retains_unmatched_rows_and_is_idempotent(spark, site):
    existing_rows = [
        reading("KXT", APRIL + i * MINUTE, i, tp_sfc=1.0, press=math.nan)
        for i in range(3)
    ]
    stores.load_weather_minutes(
        table(spark, "weather_readings", [*existing_rows, reading("KXT", MAY, 1)]), site
    )
    incoming_lines = [
        f"KXT,{APRIL + MINUTE},1",
        f"KXT,{APRIL + 2 * MINUTE},",
        f"KXT,{APRIL + 3 * MINUTE},4",
    ]
    write_text(
        site.feeds, feed_path("KXT", 2020, 4, "MD"), [MD_HEADER, *incoming_lines]
    )
    write_text(site.feeds, feed_path("KXT", 2020, 5, "MD"), ["acronym,tp_sfc", "KXT,5"])
    unaffected_files = _read_month_partition_files(site, 5)

    stores.upsert_weather_minutes(spark, site)
    first_run_rows = collect_sorted_rows(
        stores.read_weather_minutes(spark, site), "ts", "tp_sfc", "action"
    )
    assert [row[1:] for row in first_run_rows] == [
        (1.0, "retained"),
        (1.0, "unchanged"),
        (None, "updated"),
        (4.0, "inserted"),
        (None, "retained"),
    ]
    stores.upsert_weather_minutes(spark, site)
    assert collect_sorted_rows(
        stores.read_weather_minutes(spark, site), "ts", "tp_sfc"
    ) == [row[:2] for row in first_run_rows]
    assert _read_month_partition_files(site, 5) == unaffected_files
    assert _get_rejected_months(spark, site) == [(5, "no_timestamp")]


def test_upsert_prunes_unaffected_month_partitions(spark, site):
    stores.load_weather_minutes(
        table(spark, "weather_readings", [reading("KXT", MAY, 1)]), site
    )
    # Corrupt the May partition so that any attempt to read it fails.
    next(Path(site.datasets).rglob("*.parquet")).write_bytes(b"not Parquet")
    write_text(
        site.feeds, feed_path("KXT", 2020, 4, "MD"), [MD_HEADER, f"KXT,{APRIL},1,2,3"]
    )
    stores.upsert_weather_minutes(spark, site)
    assert _read_month_partition_files(site, 4)


def test_upsert_creates_table_if_missing(spark, site):
    write_text(
        site.feeds, feed_path("KXT", 2020, 4, "MD"), [MD_HEADER, f"KXT,{APRIL},1,2,3"]
    )
    stores.upsert_weather_minutes(spark, site)
    assert collect_sorted_rows(stores.read_weather_minutes(spark, site)) == [
        ("KXT", APRIL, 1.0, 2.0, 3.0, "inserted")
    ]


def test_consolidation_preserves_extra_columns_and_malformed_lines_per_feed(
    spark, site
):
    malformed_csv = ["acronym,timestamp,press,rain", "KXT,,oops,0.20"]
    write_text(site.feeds, feed_path("KXT", 2020, 4, "MD"), malformed_csv)
    write_text(
        site.feeds,
        feed_path("KXT", 2020, 4, "WD"),
        ["acronym,timestamp,ws_avg", f"KXT,{APRIL},3"],
    )

    assert collect_sorted_rows(
        stores.consolidate_feeds(spark, site, ["MD"]), "feed"
    ) == [("MD",)]
    assert collect_sorted_rows(
        stores.consolidate_feeds(spark, site, ["WD"]), "feed", "ws_avg"
    ) == [("WD", 3.0)]
    weather_row = spark.read.parquet(f"{site.datasets}/feeds/feed=MD").first()
    assert (weather_row.other_fields, weather_row.bad_line) == (
        {"acronym": "KXT", "rain": "0.20"},
        "KXT,,oops,0.20",
    )


def test_export_preserves_precision_and_overwrites_only_exported_files(spark, site):
    weather_rows = [
        reading(
            "KXT",
            APRIL + MINUTE / 100,
            70,
            tp_sfc=0.1 + 0.2,
            humid_sfc=math.inf,
            press=1e-7,
        ),
        reading("KXT", APRIL, 3, tp_sfc=-0.0) | {"ts": None},
        reading("kxt", APRIL, 1),
    ]
    exported_path = feed_path("KXT", 2020, 4, "MD")
    unrelated_path = feed_path("KXT", 2020, 5, "MD")
    for path in (exported_path, unrelated_path):
        write_text(site.feeds, path, ["earlier"])
    readings_df = union_feeds(
        table(spark, "solar_readings", []),
        table(spark, "weather_readings", weather_rows),
    )
    stores.export_monthly_feeds(readings_df, site)
    expected_csv = f"{MD_HEADER}\nKXT,,-0.0,,\nKXT,2020-04-01 00:00:00,0.30000000000000004,,1.0E-7\n"
    assert read_visible_files(site.feeds) == {
        exported_path: expected_csv.encode(),
        unrelated_path: b"earlier\n",
    }


def test_validation_routes_each_reading_unchanged_to_valid_or_quarantine(spark, site):
    values = [10.0, 10.5, -math.inf, None]
    solar_rows = [
        reading("KXT", APRIL, line_no, glo_avg=value)
        for line_no, value in enumerate(values)
    ]
    solar_rows[3]["ts"] = None
    rules_df = table(
        spark,
        "quality_rules",
        [("b", "glo_avg", 0.0, 10.0), ("A", "glo_avg", -1.0, math.nan)],
    )
    readings_df = union_feeds(
        table(spark, "solar_readings", solar_rows), table(spark, "weather_readings", [])
    )
    stores.validate_and_quarantine_readings(readings_df, rules_df, site)

    assert collect_sorted_rows(
        spark.read.parquet(f"{site.datasets}/valid_readings"), "line_no", "glo_avg"
    ) == [(0, 10.0)]
    quarantined_df = spark.read.parquet(f"{site.quarantine}/readings")
    assert collect_sorted_rows(
        quarantined_df, "line_no", "glo_avg", "broken_rules", "reason"
    ) == [
        (1, 10.5, "b", "broken_rule"),
        (2, -math.inf, "A,b", "broken_rule"),
        (3, None, "", "no_time"),
    ]
