"""Storage locations for one deployment."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from sunledger.sources.datasets import new_run_folder, write_json, write_parquet
from sunledger.workspace import new_scratch_folder

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Site:
    """The folders that the jobs read and write. All must be reachable from every executor."""

    raw: str
    catalog: str
    feeds: str
    templates: str
    archives: str
    uploads: str
    inbox: str
    datasets: str
    reports: str
    quarantine: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> Site:
        """Create a site with one subfolder of ``root`` per field, except for paths given in ``overrides``."""
        return cls(
            **(
                {field.name: f"{root}/{field.name}" for field in fields(cls)}
                | overrides
            )
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Site:
        """Create an empty site in the cluster's shared scratch space."""
        return cls.under(new_scratch_folder(spark, "site"))

    def report(self, name: str, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Write findings as JSON Lines to a new run folder, keeping earlier runs, and return the written rows.

        Pass ``n_rows``, if known, to avoid counting the rows for the log message.
        """
        folder = new_run_folder(f"{self.reports}/{name}")
        return _log_findings(write_json(df, folder), folder, n_rows)

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Quarantine rejected rows as Parquet in a new run folder, keeping earlier runs, and return the written rows."""
        folder = new_run_folder(f"{self.quarantine}/{name}")
        return _log_findings(write_parquet(df, folder), folder)


def _log_findings(
    findings: DataFrame, folder: str, n_rows: int | None = None
) -> DataFrame:
    if _log.isEnabledFor(logging.INFO) and (
        n_rows := findings.count() if n_rows is None else n_rows
    ):
        _log.info("%d finding(s) in %s", n_rows, folder)
    return findings
