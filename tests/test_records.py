"""Tests for value formatting and the two-line fixed-width layout of a minute record."""

from __future__ import annotations

import math
import random
import struct
from datetime import datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.layout import FIRST_LINE, MEASURES, SECOND_LINE
from sunledger.operators import records
from sunledger.sources.tables import double_columns_ddl
from tests.support import format_record_lines, collect_sorted_rows

NOON = datetime(2020, 4, 2, 12)


def _assert_matches_python_formatting(spark, values):
    """Assert that each value formats as in Python in both an integer and a decimal field, with all other fields null."""
    column = pa.array(values, pa.float64())
    df = spark.createDataFrame(pa.table({"glo_avg": column, "tp_sfc": column}))
    null_exprs = (
        f"double(NULL) AS {measure}"
        for measure in MEASURES
        if measure not in df.columns
    )
    minutes_df = df.selectExpr("*", f"TIMESTAMP_NTZ '{NOON}' AS ts", *null_exprs)
    lines_df = records.with_record_lines(minutes_df).selectExpr(
        "array(first_line, second_line) AS lines"
    )
    expected = [
        format_record_lines(NOON, {"glo_avg": value, "tp_sfc": value})
        for value in values
    ]
    assert lines_df.toArrow()["lines"].to_pylist() == expected


def test_ties_and_adjacent_floats_round_by_exact_binary_value(spark):
    ties = [step / 20 for step in range(-20_000, 20_001)]
    adjacent_floats = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    _assert_matches_python_formatting(spark, ties + adjacent_floats)


def test_values_of_any_magnitude_are_formatted_without_truncation(spark):
    rng = random.Random(1)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    near_powers_of_two = [
        sign * 2.0**power + fraction
        for power in range(36, 72)
        for fraction in (0, 0.25, 0.75)
        for sign in (1, -1)
    ]
    boundary_values = [
        1e12,
        999_999_999_999.96,
        1e12 + 0.96,
        1e23,
        math.nextafter(2.0**63, 0),
        1.7976931348623157e308,
    ]
    _assert_matches_python_formatting(
        spark, random_doubles + near_powers_of_two + boundary_values
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.none() | st.floats(), min_size=100, max_size=100))
def test_arbitrary_doubles_match_python_formatting(spark, values):
    _assert_matches_python_formatting(spark, values)


def test_minute_record_renders_as_two_fixed_width_lines(spark):
    solar_values = (812.5, 3.25, 805.5, 820.4, 700.49, 0.35, 690, 711.5)
    solar_values += (120.5, 1.05, 118, 123, 401.2, 0.45, 400, 402)
    row = ("KXT", NOON, *map(float, (*solar_values, 23.45, 55, 968.5)))
    minutes_df = spark.createDataFrame(
        [row], f"station string, ts timestamp_ntz, {double_columns_ddl(MEASURES)}"
    )
    assert collect_sorted_rows(
        records.record_lines(minutes_df), "body_line_no", "line"
    ) == [
        (4321, "  2  720    812   3.2  806  820    700   0.3  690  712"),
        (
            4322,
            "            120   1.1  118  123    401   0.5  400  402     23.4  55.0  968",
        ),
    ]
    assert (FIRST_LINE.length, SECOND_LINE.length) == (54, 74)


def test_fill_missing_codes_skips_absent_columns_and_preserves_error_codes(spark):
    values = [
        (0.5, 0.25),
        (2.5, math.nan),
        (-9999.0, None),
        (1e19, math.inf),
        (math.nan, -0.04),
    ]
    filled_df = records.fill_missing_codes(
        spark.createDataFrame(values, "press double, tp_sfc double")
    )
    assert filled_df.dtypes == [("press", "bigint"), ("tp_sfc", "double")]
    assert collect_sorted_rows(filled_df) == [
        (-9999, -99.9),
        (-999, -0.04),
        (-999, math.inf),
        (0, 0.25),
        (2, -99.9),
    ]
