"""Queries that check a warehouse's monthly CSV tree and move data between it and the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.analysis import deliveries
from sunledger.layout import MEASURES, SOLAR_MEASURES
from sunledger.operators import feeds
from sunledger.operators.feeds import ParsedFeeds, with_headers
from sunledger.plans import stores
from sunledger.plans.site import Site
from sunledger.sources.restore import restore_feed_tree, with_feed_line_numbers
from sunledger.sources.tables import Warehouse
from sunledger.sources.text_files import read_lines
from sunledger.sources.trees import read_feed_tree


def _filter_feed_lines(warehouse: Warehouse, feed: str) -> DataFrame:
    return warehouse.feed_lines.where(f"endswith(file_path, '_{feed}_formatado.csv')")


def read_feed_tree_rows(
    spark: SparkSession, site: Site, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Parse the data lines of a site's CSV tree into file_path, line_no, ts and ``measures``."""
    parsed_df = feeds.parse_data_lines(read_feed_tree(spark, site.feeds))
    return parsed_df.select("file_path", "line_no", "ts", *measures)


def consolidate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all CSV files into one Parquet dataset per feed type; return the rows read back."""
    lines_df = Warehouse(spark, data_dir).feed_lines
    site = Site.in_scratch(spark)
    restore_feed_tree(lines_df, site.feeds)
    consolidated_df = stores.consolidate_feeds(spark, site).drop(
        "other_fields", "bad_line"
    )
    return with_feed_line_numbers(consolidated_df, lines_df)


def standardize_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every readable CSV file with comma delimiters and UTC timestamps; return the lines written."""
    site = Site.in_scratch(spark)
    restore_feed_tree(Warehouse(spark, data_dir).feed_lines, site.feeds)
    target_dir = f"{site.datasets}/standard_feeds"
    stores.standardize_feeds(spark, site, target_dir)
    return read_lines(spark, target_dir, [".csv"], spread_levels=1).select(
        "file_path", "line_no", "line"
    )


def export_monthly_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored readings as a CSV tree that a build can read; return the rows read back."""
    site = Site.in_scratch(spark)
    stores.export_monthly_feeds(Warehouse(spark, data_dir).readings, site)
    return read_feed_tree_rows(spark, site)


def merge_redelivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the solar store, overwrite each redelivered month with its solar file, and read the store back."""
    warehouse = Warehouse(spark, data_dir)
    site = Site.in_scratch(spark)
    delivered_df = _filter_feed_lines(warehouse, "SD")
    stores.load_solar_store(warehouse.solar, site)
    restore_feed_tree(delivered_df, site.feeds)
    stores.merge_redelivered_months(spark, site)
    merged_df = stores.read_solar_store(spark, site)
    return with_feed_line_numbers(
        merged_df, delivered_df, feed="IF(origin = 'delivered', 'SD', NULL)"
    )


def upsert_weather_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather table, upsert the delivered weather files into it, and read it back."""
    warehouse = Warehouse(spark, data_dir)
    site = Site.in_scratch(spark)
    stores.load_weather_minutes(warehouse.weather, site)
    restore_feed_tree(_filter_feed_lines(warehouse, "MD"), site.feeds)
    stores.upsert_weather_minutes(spark, site)
    return stores.read_weather_minutes(spark, site)


def dropped_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that the station filter silently drops, with the reason for each."""
    return feeds.get_dropped_lines(with_headers(Warehouse(spark, data_dir).feed_lines))


def bad_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse errors that would fail a build: invalid timestamps, invalid numbers and extra fields."""
    return feeds.faults(with_headers(Warehouse(spark, data_dir).feed_lines))


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each station's consecutive monthly CSV files."""
    return deliveries.detect_header_drift(Warehouse(spark, data_dir).feed_lines)


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivered solar file against the stored month, minute by minute."""
    warehouse = Warehouse(spark, data_dir)
    delivery = ParsedFeeds.from_lines(
        with_headers(_filter_feed_lines(warehouse, "SD")), SOLAR_MEASURES
    )
    return deliveries.redelivery_diff(warehouse.solar, delivery)


def shadowed_weather_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather values that are never archived because the solar file has a column of the same name."""
    return deliveries.find_shadowed_values(Warehouse(spark, data_dir).feed_lines)
