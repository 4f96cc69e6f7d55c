"""Tests for text file I/O and scratch directory management."""

from __future__ import annotations

import gzip
import hashlib
import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from sunledger import workspace
from sunledger.operators import feeds
from sunledger.operators.rules import Limits
from sunledger.plans import intake
from sunledger.sources import file_tasks, named_files, text_files
from sunledger.sources.trees import list_logger_files, read_feed_tree
from tests.support import (
    MD_HEADER,
    feed_path,
    collect_sorted_rows,
    table,
    read_visible_files,
    write_text,
)

LINE_SCHEMA = "file_name string, line_no bigint, line string"


@pytest.fixture
def small_splits(monkeypatch):
    """Lower the split size so that any file over 500 bytes is read in multiple splits."""
    monkeypatch.setattr(text_files, "SPLIT_BYTES", 500)


@pytest.mark.parametrize("split_bytes", [1, 7, text_files.SPLIT_BYTES])
@pytest.mark.parametrize("accept_cr_only", [False, True])
def test_read_lines_is_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, accept_cr_only
):
    monkeypatch.setattr(text_files, "SPLIT_BYTES", split_bytes)
    cases = {
        "lf": (
            "head\n\nação, a longer line\nlast\n",
            ["head", "", "ação, a longer line", "last"],
        ),
        "crlf": ("head\r\n\r\nlast\r\n", ["head\r", "\r", "last\r"]),
        "cr": (
            "head\r\rlast\r",
            ["head", "", "last"] if accept_cr_only else ["head\r\rlast\r"],
        ),
        "late_lf": ("one\rtwo\rthree\rfour\nlast", ["one\rtwo\rthree\rfour", "last"]),
        "bom": ("\ufeffhead\nno end", ["\ufeffhead", "no end"]),
        "blank": ("\n\n", ["", ""]),
        "empty": ("", []),
    }
    for name, (text, _) in cases.items():
        write_text(tmp_path, name, [text], end="")
    lines_df = text_files.read_lines(
        spark,
        str(tmp_path),
        describe=lambda files_df: files_df.selectExpr("*", "first_line AS header"),
        accept_cr_only=accept_cr_only,
    )
    assert collect_sorted_rows(
        lines_df, "file_path", "line_no", "line", "header"
    ) == sorted(
        (name, line_no, line, lines[0])
        for name, (_, lines) in cases.items()
        for line_no, line in enumerate(lines, 1)
    )


def test_read_lines_splits_on_lf_only_and_preserves_special_characters_in_paths(
    spark, tmp_path
):
    root = tmp_path / "a [folder] 100%"
    write_text(
        root, "ação 1+1/x%20y.txt", ["one\r", "", "two\rstill two", "last"], end="\n"
    )
    Path(root, "open.txt").write_bytes(b"no end")
    assert collect_sorted_rows(
        text_files.read_lines(spark, str(root)), "file_path", "line_no", "line"
    ) == [
        ("ação 1+1/x%20y.txt", 1, "one\r"),
        ("ação 1+1/x%20y.txt", 2, ""),
        ("ação 1+1/x%20y.txt", 3, "two\rstill two"),
        ("ação 1+1/x%20y.txt", 4, "last"),
        ("open.txt", 1, "no end"),
    ]


def test_feed_files_support_lf_crlf_and_cr_line_endings(spark, site):
    for month, line_ending in enumerate(("\n", "\r\n", "\r"), 1):
        write_text(
            site.feeds,
            feed_path("KXT", 2020, month, "MD"),
            [MD_HEADER, "", "KXT,,1,2,3"],
            line_ending,
        )
    parsed_df = feeds.parse_data_lines(read_feed_tree(spark, site.feeds))
    assert (
        collect_sorted_rows(parsed_df, "line_no", "press", "is_bad")
        == [(3, 3.0, False)] * 3
    )


@pytest.mark.usefixtures("small_splits")
def test_large_file_preserves_line_numbers_and_header_across_splits(spark, site):
    data_lines = [
        f"KXT,2020-04-01 00:00:00,{line_no},1,2\r" for line_no in range(2, 400)
    ]
    write_text(site.feeds, feed_path("KXT", 2020, 4, "MD"), [MD_HEADER, *data_lines])
    write_text(
        site.feeds, feed_path("KXT", 2020, 5, "MD"), ["acronym,press,tp_sfc", "KXT,9,2"]
    )
    parsed_df = feeds.parse_data_lines(read_feed_tree(spark, site.feeds))
    expected = [(4, line_no, float(line_no)) for line_no in range(2, 400)] + [
        (5, 2, 2.0)
    ]
    assert collect_sorted_rows(parsed_df, "file_month", "line_no", "tp_sfc") == expected


def test_readers_return_only_requested_files(spark, tmp_path):
    for name in ("a/it's ${x}.txt", "a/2.txt", "b/3.txt"):
        write_text(tmp_path, name, ["text"])
    paths_df = spark.createDataFrame(
        [("a/it's ${x}.txt",), ("c/absent.txt",)] * 2, "file_path string"
    )
    lines_df = text_files.read_lines(spark, str(tmp_path), only=paths_df)
    assert collect_sorted_rows(lines_df, "file_path") == [("a/it's ${x}.txt",)]
    texts_df = text_files.read_texts(spark, str(tmp_path), only=paths_df)
    assert collect_sorted_rows(texts_df) == [("a/it's ${x}.txt", "text\n")]


def test_unrequested_files_are_not_listed_or_opened_with_large_path_filter(
    spark, tmp_path
):
    write_text(tmp_path, "7/wanted.txt", ["text"])
    # A self-referencing symlink makes any listing or read that touches it fail.
    Path(tmp_path, "7/other.txt").symlink_to("other.txt")
    paths_df = spark.range(60_000).selectExpr("id || '/wanted.txt' AS file_path")
    assert collect_sorted_rows(
        text_files.read_lines(spark, str(tmp_path), only=paths_df), "line"
    ) == [("text",)]


def test_small_file_list_does_not_trigger_broadcast_of_lines(spark, tmp_path, capsys):
    write_text(tmp_path, "a.txt", ["text"])
    spark.range(10**9).toDF("line_no").join(
        text_files.read_lines(spark, str(tmp_path)), "line_no"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_ingests_hidden_and_non_utf8_logger_files(spark, site):
    for minute, name in enumerate(
        ("_old/b_AMB.dat", "2020/_AMB.dat", ".kept/.c_AMB.dat")
    ):
        path = write_text(
            site.raw,
            f"coleta/kxt/{name}",
            ["TIME,Temp", f"2020-04-01 00:0{minute}:00,{minute}"],
        )
        path.write_bytes("estação\n".encode("latin-1") + path.read_bytes())
    aliases_df = table(
        spark, "column_aliases", [("time", "timestamp"), ("temp", "tp_sfc")]
    )
    catalog_df = intake.write_catalog(list_logger_files(spark, site.raw), site)
    intake.format_logger_files(
        catalog_df, aliases_df, Limits({}), site, require_headers=True
    )
    assert collect_sorted_rows(
        feeds.parse_data_lines(read_feed_tree(spark, site.feeds)), "tp_sfc"
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("task_lines", [10, named_files.TASK_LINES])
def test_lines_are_written_in_order_compressed_and_checksummed(
    spark, site, monkeypatch, task_lines
):
    monkeypatch.setattr(named_files, "TASK_LINES", task_lines)
    rows = [("x/long", 997 * i, f"é {i}\r") for i in reversed(range(-20, 80))] + [
        ("short", 1, "")
    ]
    written_df = named_files.write_lines(
        spark.createDataFrame(rows, LINE_SCHEMA), site.archives
    )
    expected = {
        "x/long": "".join(f"é {i}\r\n" for i in range(-20, 80)).encode(),
        "short": b"\n",
    }
    assert read_visible_files(site.archives) == expected

    compressed_df = named_files.compress_files(written_df, site.archives, site.uploads)
    gzip_contents = {
        name.removesuffix(".gz"): data
        for name, data in read_visible_files(site.uploads).items()
    }
    assert {
        name: gzip.decompress(data) for name, data in gzip_contents.items()
    } == expected
    assert collect_sorted_rows(
        named_files.digest_files(compressed_df, site.uploads, compressed=True)
    ) == sorted(
        (
            f"{name}.gz",
            data.count(b"\n"),
            len(data),
            hashlib.sha256(data).hexdigest(),
            len(gzip_contents[name]),
        )
        for name, data in expected.items()
    )


def test_failed_write_preserves_existing_file_and_leaves_no_partial_output(tmp_path):
    def failing_batches():
        yield pa.record_batch(
            {"file_name": ["kept.dat"], "text": ["half of the new text"]}
        )
        raise ConnectionError("executor lost")

    write_text(tmp_path, "kept.dat", ["old"])
    with pytest.raises(ConnectionError):
        list(
            file_tasks.write_files(
                failing_batches(), tmp_path.as_uri(), compressed=False
            )
        )
    assert read_visible_files(tmp_path) == {"kept.dat": b"old\n"}


@pytest.mark.parametrize("spread_levels", [0, 2])
def test_list_files_includes_empty_hidden_and_nested_files(
    spark, tmp_path, spread_levels
):
    sizes = {"top": 1, "a/_empty": 0, "a/b/c/d/deep: one": 2}
    for name, size in sizes.items():
        os.utime(write_text(tmp_path, name, [""] * size), (0, 86_400))
    files_df = named_files.list_files(spark, str(tmp_path), spread_levels)
    assert collect_sorted_rows(files_df) == sorted(
        (name, size, datetime(1970, 1, 2)) for name, size in sizes.items()
    )


def test_temporary_scratch_deletes_only_directories_created_in_its_scope(spark):
    def get_storage_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_storage_dir(workspace.materialize(spark.range(1)))
    with workspace.temporary_scratch(spark):
        scoped_dirs = [
            get_storage_dir(workspace.checkpoint(spark.range(1))),
            get_storage_dir(workspace.stage_table(spark.range(1)).rows),
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert outer_dir.exists() and not any(path.exists() for path in scoped_dirs)


def _session_stub(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_scratch_requires_shared_checkpoint_dir():
    scratch_dir = workspace.new_scratch_folder(
        _session_stub("yarn", "hdfs:///shared/"), "table"
    )
    assert scratch_dir.startswith("hdfs:///shared/table-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_folder(_session_stub("yarn", None), "table")
