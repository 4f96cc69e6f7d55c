"""Detecting duplication across logger files: exact duplicates, overlapping downloads and clusters of related files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions.clock import to_epoch_minutes
from sunledger.functions.sql import exprs
from sunledger.functions.text import strip_whitespace, remove_trailing_char
from sunledger.operators.components import connected_components
from sunledger.operators.intervals import find_overlapping_pairs
from sunledger.operators.loggers import HAS_TIMESTAMP
from sunledger.operators.ordering import with_position
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import checkpoint

_DIGEST_PARTS = ("digest_0", "digest_1", "digest_2")
_PART_DIGITS = 15


def _compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute a 180-bit digest of each file's sequence of lines, ignoring line ending style.

    Each line is hashed with its position and the hashes are combined with XOR, so a whole file
    never has to be collected in one task.
    """
    line = remove_trailing_char("line", "\r")
    hashed = with_position(lines, ["file_id"]).selectExpr(
        "file_id", f"sha2(concat(position, ':', {line}), 256) AS digest"
    )
    digest_exprs = (
        f"bit_xor(bigint(conv(substr(digest, {index * _PART_DIGITS + 1}, {_PART_DIGITS}), 16, 10))) AS {name}"
        for index, name in enumerate(_DIGEST_PARTS)
    )
    return hashed.groupBy("file_id").agg(*exprs("count(*) AS n_lines", *digest_exprs))


def find_duplicate_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files whose lines are identical to another file's, with each group's oldest file as keep_file_id."""
    fingerprint_key = ["n_lines", *_DIGEST_PARTS]
    files = checkpoint(
        _compute_fingerprints(lines).join(
            listing.select("file_id", "modified_at"), "file_id"
        )
    )
    groups = files.groupBy(*fingerprint_key).agg(
        *exprs(
            "min_by(file_id, struct(modified_at IS NULL, modified_at, file_id)) AS keep_file_id",
            "count(*) AS n_copies",
        )
    )
    duplicates = skew_aware_join(
        files, groups.where("n_copies > 1"), fingerprint_key, salt_by=["file_id"]
    )
    return duplicates.select("file_id", "keep_file_id", "n_copies", "n_lines")


def find_overlapping_files(records: DataFrame) -> DataFrame:
    """Return pairs of files of the same station and feed that overlap in time, with their shared timestamp count.

    A file's timestamps are packed into 64-minute bitmaps. Only pairs known to overlap are
    compared, by looking up the smaller file's bitmaps among the larger file's.
    """
    epoch_minute = to_epoch_minutes("ts")
    bucketed = records.selectExpr(
        "*", f"({epoch_minute} >> 6) * 60 + second(ts) AS slot"
    )
    bitmaps = checkpoint(
        bucketed.groupBy("file_id", "station", "feed", "slot").agg(
            *exprs(
                f"bit_or(1L << int({epoch_minute} & 63)) AS times",
                "min(ts) AS first",
                "max(ts) AS last",
            )
        )
    )
    periods = bitmaps.groupBy("file_id", "station", "feed").agg(
        *exprs(
            "min(first) AS first_time", "max(last) AS last_time", "count(*) AS n_slots"
        )
    )
    pairs = find_overlapping_pairs(periods, ["station", "feed"], "file_id").selectExpr(
        "least(early.file_id, late.file_id) AS file_id_a",
        "greatest(early.file_id, late.file_id) AS file_id_b",
        "station",
        "feed",
        "late.first_time AS overlap_start",
        "least(early.last_time, late.last_time) AS overlap_end",
        "IF(early.n_slots <= late.n_slots, early.file_id, late.file_id) AS smaller",
        "IF(early.n_slots <= late.n_slots, late.file_id, early.file_id) AS larger",
    )
    smaller_bitmaps = bitmaps.selectExpr("file_id AS smaller", "slot", "times")
    larger_bitmaps = bitmaps.selectExpr(
        "file_id AS larger", "slot", "times AS other_times"
    )
    probes = skew_aware_join(pairs, smaller_bitmaps, ["smaller"], salt_by=["larger"])
    bitmap_pairs = skew_aware_join(
        probes, larger_bitmaps, ["larger", "slot"], how="left", salt_by=["smaller"]
    )
    return bitmap_pairs.groupBy(*pairs.drop("smaller", "larger").columns).agg(
        *exprs("coalesce(sum(bit_count(times & other_times)), 0) AS shared_times")
    )


def cluster_files_by_shared_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Cluster catalogued files that are connected, directly or transitively, by a shared timestamped line.

    Each file containing a line gets an edge only to the lowest file_id with that line, avoiding all-pairs edges.
    """
    line_hashes = checkpoint(
        skew_aware_join(lines, files.select("file_id", "station"), ["file_id"])
        .where(HAS_TIMESTAMP)
        .selectExpr(
            "file_id",
            "station",
            f"unhex(sha2({strip_whitespace('line')}, 256)) AS content",
        )
        .distinct()
    )
    hash_groups = line_hashes.groupBy("content").agg(
        *exprs("min(file_id) AS owner", "count(*) AS holders")
    )
    edges = skew_aware_join(
        line_hashes, hash_groups.where("holders > 1"), ["content"], salt_by=["file_id"]
    )
    components = connected_components(edges.selectExpr("file_id AS a", "owner AS b"))

    timestamped_files = line_hashes.select("file_id", "station").distinct()
    members = timestamped_files.join(
        components.withColumnRenamed("node", "file_id"), "file_id", "left"
    )
    members = checkpoint(
        members.selectExpr("*", "coalesce(component, file_id) AS family_id")
    )
    station_counts = members.groupBy("family_id", "station").agg(
        *exprs("count(*) AS n")
    )
    clusters = station_counts.groupBy("family_id").agg(
        *exprs(
            "sum(n) AS family_size",
            "min_by(station, struct(station IS NULL, -n, station)) AS family_station",
        )
    )
    return skew_aware_join(
        members, clusters, ["family_id"], salt_by=["file_id"]
    ).select("file_id", "family_id", "family_size", "family_station")
