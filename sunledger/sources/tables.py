"""Warehouse schemas and readers: one Parquet table per dataset, all in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sunledger.layout import MONTH_KEY, SOLAR_MEASURES, WEATHER_MEASURES
from sunledger.operators.readings import union_feeds
from sunledger.operators.rules import Limits
from sunledger.operators.skew import skew_aware_join


def double_columns_ddl(columns: tuple[str, ...]) -> str:
    """Return a DDL string that declares each column as a double."""
    return ", ".join(f"{column} double" for column in columns)


_READING_BASE_SCHEMA = (
    "station string, file_year int, file_month int, line_no bigint, ts timestamp_ntz"
)

SCHEMAS = {
    "solar_readings": f"{_READING_BASE_SCHEMA}, {double_columns_ddl(SOLAR_MEASURES)}, received_at timestamp_ntz",
    "weather_readings": f"{_READING_BASE_SCHEMA}, {double_columns_ddl(WEATHER_MEASURES)}, received_at timestamp_ntz",
    "feed_lines": "file_path string, line_no bigint, line string",
    "archive_requests": (
        "request_id bigint, station string, file_year int, file_month int,"
        " requested_at timestamp_ntz"
    ),
    "header_templates": "file_name string, template_text string",
    "submitted_lines": "file_name string, line_no bigint, line string",
    "logger_files": "file_id bigint, file_path string, modified_at timestamp_ntz",
    "logger_lines": "file_id bigint, line_no bigint, line string",
    "column_aliases": "raw_name string, standard_name string",
    "quality_rules": "rule_name string, measure string, lower_limit double, upper_limit double",
    "solar_history": f"{_READING_BASE_SCHEMA}, glo_avg double, dir_avg double, dif_avg double",
    "draft_headers": "file_name string, header_text string",
    "header_sections": "marker string, opening_lines int, block_lines int",
    "header_fields": (
        "field_name string, marker string, layout_line int, first_char int, last_char int, kind string,"
        " lower_limit double, upper_limit double, placeholders array<string>"
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Reader for the tables at ``{folder}/{name}.parquet``, using their declared schemas."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def solar(self) -> DataFrame:
        """Raw solar readings, one row per data line of the stored SD files."""
        return self._read("solar_readings")

    @property
    def weather(self) -> DataFrame:
        """Raw weather readings, one row per data line of the stored MD files."""
        return self._read("weather_readings")

    @property
    def readings(self) -> DataFrame:
        """The union of solar and weather readings, with a ``feed`` column identifying the source."""
        return union_feeds(self.solar, self.weather)

    @property
    def long_record(self) -> DataFrame:
        """The uncorrected history of the three irradiance components, plus stored solar months missing from it."""
        history = self._read("solar_history")
        missing_readings = skew_aware_join(
            self.solar, history.select(*MONTH_KEY).distinct(), MONTH_KEY, "anti"
        )
        return missing_readings.unionByName(history, allowMissingColumns=True)

    @property
    def feed_lines(self) -> DataFrame:
        """The current tree of monthly CSV files, one row per line."""
        return self._read("feed_lines")

    @property
    def requests(self) -> DataFrame:
        """The log of archive build requests, with the arguments as entered."""
        return self._read("archive_requests")

    @property
    def templates(self) -> DataFrame:
        """The manually edited archive header template for each station."""
        return self._read("header_templates")

    @property
    def drafts(self) -> DataFrame:
        """Manually written headers for individual months that have not been submitted yet."""
        return self._read("draft_headers")

    @property
    def header_rules(self) -> tuple[DataFrame, DataFrame]:
        """The header sections and fields required by the network."""
        return self._read("header_sections"), self._read("header_fields")

    @property
    def submitted_lines(self) -> DataFrame:
        """Previously submitted archives, one row per line."""
        return self._read("submitted_lines")

    @property
    def logger_files(self) -> DataFrame:
        """The file listing of the collection server's disks."""
        return self._read("logger_files")

    @property
    def logger_lines(self) -> DataFrame:
        """The contents of the logger files, one row per line."""
        return self._read("logger_lines")

    @property
    def aliases(self) -> DataFrame:
        """The mapping from raw logger column names to standard names."""
        return self._read("column_aliases")

    @property
    def rules(self) -> DataFrame:
        """Data quality rules that set lower and upper limits for the measures."""
        return self._read("quality_rules")

    @property
    def limits(self) -> Limits:
        """The strictest limits for each measure across all quality rules."""
        return Limits.from_rules(self.rules)
