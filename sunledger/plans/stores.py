"""Parquet stores for readings, and the jobs that move data between them and the CSV tree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.errors import InputError
from sunledger.functions.names import IS_VALID_STATION, feed_path
from sunledger.functions.sql import any_of, comma_join, nan_as_null
from sunledger.functions.text import lstrip_whitespace
from sunledger.layout import (
    FEED_FOLDERS,
    FEED_MEASURES,
    MEASURES,
    MONTH_KEY,
    SOLAR_MEASURES,
    WEATHER_MEASURES,
    WIND_MEASURES,
)
from sunledger.operators import feeds
from sunledger.operators.feeds import FILE_KEY, STANDARD_DIALECT, Dialect, ParsedFeeds
from sunledger.operators.readings import MINUTE_KEY, get_archivable_rows
from sunledger.operators.rules import Limits, with_broken_rules
from sunledger.operators.skew import skew_aware_join
from sunledger.plans.site import Site
from sunledger.sources.datasets import (
    STATION_BUCKET_EXPR,
    new_run_folder,
    read_dataset,
    read_partitions,
    replace_partitions,
    write_parquet,
)
from sunledger.sources.folders import Folder
from sunledger.sources.named_files import write_lines
from sunledger.sources.tables import double_columns_ddl
from sunledger.sources.trees import read_feed_tree, write_feed_tree
from sunledger.workspace import checkpoint, stage_table

# Stores are overwritten by partition; each partition holds one month of one station bucket.
_PARTITION_COLUMNS = ("file_year", "file_month", "bucket")
# A typical file fits in one split; a file inflated by duplicates is spread across many write tasks.
_FILE_SPLIT_SQL = "line_no DIV 65536"

_MONTH_COLUMNS = "station string, file_year int, file_month int"
_SCHEMAS = {
    "solar": f"{_MONTH_COLUMNS}, line_no bigint, ts timestamp_ntz, {double_columns_ddl(SOLAR_MEASURES)}, origin string",
    "weather_minutes": f"{_MONTH_COLUMNS}, ts timestamp_ntz, {double_columns_ddl(WEATHER_MEASURES)}, action string",
}


def _write_months(
    df: DataFrame, site: Site, store_name: str, split_by: str | None = None
) -> None:
    replace_partitions(
        df.selectExpr("*", STATION_BUCKET_EXPR),
        f"{site.datasets}/{store_name}",
        _PARTITION_COLUMNS,
        split_by,
    )


def _read_months(spark: SparkSession, site: Site, store_name: str) -> DataFrame:
    return read_dataset(spark, f"{site.datasets}/{store_name}", _SCHEMAS[store_name])


def _read_affected_partitions(
    site: Site, store_name: str, changes_df: DataFrame
) -> DataFrame:
    """Read, directly by path, the partitions that contain the station-months in ``changes_df``."""
    partitions = (
        changes_df.selectExpr("file_year", "file_month", STATION_BUCKET_EXPR)
        .distinct()
        .collect()
    )
    return read_partitions(
        changes_df.sparkSession,
        f"{site.datasets}/{store_name}",
        _SCHEMAS[store_name],
        partitions,
    ).drop("bucket")


def _read_delivery(
    spark: SparkSession, site: Site, feed: str, dialect: Dialect
) -> ParsedFeeds:
    lines_df = read_feed_tree(spark, site.feeds, [feed], dialect=dialect)
    delivery = ParsedFeeds.from_lines(lines_df, FEED_MEASURES[feed], dialect)
    site.report("rejected_feed_files", delivery.rejected_files)
    return delivery


def standardize_feeds(
    spark: SparkSession,
    site: Site,
    target_dir: str,
    dialect: Dialect = Dialect(loose_times=True),
) -> DataFrame:
    """Copy each readable CSV file to the same relative path under ``target_dir``, in the standard dialect.

    The output contains the header and data lines, comma-delimited and LF-terminated. Each line has as many
    fields as the header, missing values are empty, and timestamps are ``YYYY-MM-DD HH:MM:SS`` in UTC.
    All other text is preserved. Unreadable files are skipped and reported.
    Returns (file_name, n_bytes) for each file written.
    """
    if Folder(spark, target_dir).uri == Folder(spark, site.feeds).uri:
        raise InputError(
            "The standard copy must not replace the tree that it is made from"
        )
    lines_df = read_feed_tree(spark, site.feeds, dialect=dialect).withColumn(
        "line", F.expr(lstrip_whitespace("line"))
    )
    parsed = ParsedFeeds.from_lines(
        lines_df, (), dialect, standard=feeds.STANDARD_LINE_SQL
    )
    rejected_df = site.report("rejected_feed_files", parsed.rejected_files).select(
        *FILE_KEY
    )
    readable_df = skew_aware_join(
        parsed.headers.unionByName(parsed.rows.drop("ts")),
        rejected_df,
        FILE_KEY,
        "anti",
    )
    return write_lines(
        readable_df.selectExpr(
            f"{feed_path('feed')} AS file_name", "line_no", "standard AS line"
        ),
        target_dir,
    )


def consolidate_feeds(
    spark: SparkSession,
    site: Site,
    feed_types: Sequence[str] = tuple(FEED_FOLDERS),
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Consolidate the CSV tree into one dataset per feed type, such as ``feeds/feed=SD``.

    Nothing is filtered, rounded or filled. Columns outside the typed schema go into the other_fields
    map, and the raw text of a malformed line is kept in bad_line. A rerun overwrites each (feed, year)
    partition for which the tree has rows. Returns the datasets as read back from storage.
    """
    typed_columns = (*MEASURES, *WIND_MEASURES, "note")
    lines_df = read_feed_tree(spark, site.feeds, feed_types, dialect=dialect)
    parsed_df = feeds.parse_data_lines(lines_df, dialect).selectExpr(
        *FILE_KEY,
        "line_no",
        "ts",
        *typed_columns,
        "is_bad",
        f"{feeds.other_fields(('timestamp', *typed_columns))} AS other_fields",
        "IF(is_bad, line, NULL) AS bad_line",
    )
    path = f"{site.datasets}/feeds"
    replace_partitions(
        parsed_df,
        path,
        ("feed", "file_year"),
        f"struct({STATION_BUCKET_EXPR}, file_month, {_FILE_SPLIT_SQL})",
    )
    stored_df = read_dataset(spark, path, parsed_df.schema).select(parsed_df.columns)
    return stored_df.where(stored_df.feed.isin(*feed_types))


def export_monthly_feeds(readings_df: DataFrame, site: Site) -> DataFrame:
    """Export stored readings from both feeds as a CSV tree; return (file_name, n_bytes) for each file."""
    return write_feed_tree(readings_df.where(IS_VALID_STATION), site.feeds)


def load_solar_store(solar_df: DataFrame, site: Site) -> None:
    """Load stored solar readings into the solar store unchanged."""
    stored_df = solar_df.selectExpr(
        *MONTH_KEY, "line_no", "ts", *SOLAR_MEASURES, "'stored' AS origin"
    )
    _write_months(stored_df, site, "solar", _FILE_SPLIT_SQL)


def read_solar_store(spark: SparkSession, site: Site) -> DataFrame:
    """Read the solar store. ``origin`` is either ``stored`` or ``delivered``."""
    solar_df = _read_months(spark, site, "solar").where("line_no IS NOT NULL")
    return solar_df.select(*MONTH_KEY, "line_no", "ts", *SOLAR_MEASURES, "origin")


def merge_redelivered_months(
    spark: SparkSession, site: Site, dialect: Dialect = STANDARD_DIALECT
) -> None:
    """Overwrite whole station-months in the store with the readable solar files in the CSV tree.

    Only partitions containing a delivered month are read and rewritten. A file with no data lines
    clears its month by writing one placeholder row with a null line_no, which readers filter out.
    """
    delivery = _read_delivery(spark, site, "SD", dialect)
    delivered_files = stage_table(delivery.readable_files)
    delivered_df = (
        delivery.readable_rows().drop("feed").selectExpr("*", "'delivered' AS origin")
    )
    retained_df = checkpoint(
        skew_aware_join(
            _read_affected_partitions(site, "solar", delivered_files.rows),
            delivered_files,
            MONTH_KEY,
            "anti",
        )
    )
    empty_months_df = delivered_files.rows.where("data_lines = 0").select(*MONTH_KEY)
    merged_df = delivered_df.unionByName(retained_df).unionByName(
        empty_months_df, allowMissingColumns=True
    )
    _write_months(merged_df, site, "solar", _FILE_SPLIT_SQL)


def _to_weather_minutes(readings_df: DataFrame) -> DataFrame:
    measure_exprs = (
        f"{nan_as_null(measure)} AS {measure}" for measure in WEATHER_MEASURES
    )
    return get_archivable_rows(readings_df, WEATHER_MEASURES).selectExpr(
        *MONTH_KEY, "ts", *measure_exprs
    )


def load_weather_minutes(weather_df: DataFrame, site: Site) -> None:
    """Load the archivable stored weather readings into the weather table, one row per station-minute."""
    minutes_df = _to_weather_minutes(weather_df).selectExpr("*", "'retained' AS action")
    _write_months(minutes_df, site, "weather_minutes")


def read_weather_minutes(spark: SparkSession, site: Site) -> DataFrame:
    """Read the weather table. ``action`` records how the last upsert into a row's partition affected that row."""
    return _read_months(spark, site, "weather_minutes").select(
        *MINUTE_KEY, *WEATHER_MEASURES, "action"
    )


def upsert_weather_minutes(
    spark: SparkSession, site: Site, dialect: Dialect = STANDARD_DIALECT
) -> None:
    """Upsert the minutes from the CSV tree's readable weather files, retaining all other minutes.

    Only partitions containing a delivered month are read and rewritten.
    """
    measures_struct = f"struct({comma_join(WEATHER_MEASURES)})"
    changes_df = checkpoint(
        _to_weather_minutes(_read_delivery(spark, site, "MD", dialect).readable_rows())
    )
    stored_df = _read_affected_partitions(site, "weather_minutes", changes_df)
    joined_df = stored_df.selectExpr(
        *MONTH_KEY, "ts", f"{measures_struct} AS old"
    ).join(
        changes_df.selectExpr(*MONTH_KEY, "ts", f"{measures_struct} AS new"),
        [*MONTH_KEY, "ts"],
        "full",
    )
    merged_df = joined_df.selectExpr(
        *MONTH_KEY,
        "ts",
        *(f"coalesce(new, old).{measure} AS {measure}" for measure in WEATHER_MEASURES),
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained'
                WHEN old = new THEN 'unchanged' ELSE 'updated' END AS action""",
    )
    _write_months(checkpoint(merged_df), site, "weather_minutes")


def validate_and_quarantine_readings(
    readings_df: DataFrame, rules_df: DataFrame, site: Site
) -> tuple[DataFrame, DataFrame]:
    """Split stored readings from both feeds into valid and quarantined datasets, and return both.

    A row is valid if it has a timestamp and violates no rule. Quarantined rows get broken_rules and
    reason columns. Values are unchanged in both datasets.
    """
    limits = Limits.from_rules(rules_df)
    is_invalid = any_of(["ts IS NULL", *map(limits.broken, MEASURES)])
    valid_dir = new_run_folder(f"{site.datasets}/valid_readings")
    invalid_df = with_broken_rules(
        readings_df.where(is_invalid), rules_df, limits, [*FILE_KEY, "line_no"]
    )
    reason_expr = "IF(ts IS NULL, 'no_time', 'broken_rule') AS reason"
    return (
        write_parquet(readings_df.where(f"NOT {is_invalid}"), valid_dir),
        site.set_aside("readings", invalid_df.selectExpr("*", reason_expr)),
    )
