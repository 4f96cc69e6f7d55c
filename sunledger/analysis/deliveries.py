"""Delivery quality reports: conflicting duplicates, misfiled rows, time steps, latency and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions import clock
from sunledger.functions.sql import any_of, exprs, comma_join, nan_as_null, over
from sunledger.layout import MEASURES, MONTH_KEY, SOLAR_MEASURES
from sunledger.operators.columns import unpivot_measures
from sunledger.operators.feeds import (
    FILE_KEY,
    ParsedFeeds,
    feed_files,
    has_all_columns_sql,
    with_headers,
)
from sunledger.operators.grid import months_with_both_files
from sunledger.operators.ordering import LINE_BLOCK, with_previous
from sunledger.operators.readings import (
    MINUTE_KEY,
    deduplicate_readings,
    get_archivable_rows,
)
from sunledger.operators.skew import skew_aware_join, prefilter_by_keys
from sunledger.workspace import stage_table


def _with_nan_as_null(solar_df: DataFrame) -> DataFrame:
    measure_exprs = (
        f"{nan_as_null(measure)} AS {measure}" for measure in SOLAR_MEASURES
    )
    return solar_df.selectExpr(*MONTH_KEY, "line_no", "ts", *measure_exprs)


def duplicate_conflicts(solar_df: DataFrame) -> DataFrame:
    """Return the first value and the first conflicting value per timestamp and measure whose duplicates disagree.

    Duplicates are compared only with the first row of their group, never pairwise.
    """
    key_cols = [*MONTH_KEY, "ts"]
    readings_df = _with_nan_as_null(solar_df.where("ts IS NOT NULL"))
    duplicated_df = deduplicate_readings(readings_df, SOLAR_MEASURES).where(
        "n_copies > 1"
    )
    first_rows_df = duplicated_df.selectExpr(
        *key_cols, "n_copies", f"struct({comma_join(SOLAR_MEASURES)}) AS first"
    )
    unpivoted_df = unpivot_measures(
        skew_aware_join(readings_df, first_rows_df, key_cols).where(
            f"first != struct({comma_join(SOLAR_MEASURES)})"
        ),
        [*key_cols, "n_copies", "line_no"],
        SOLAR_MEASURES,
        first_value=lambda measure: f"first.{measure}",
        value=lambda measure: measure,
    )
    conflicts_df = (
        unpivoted_df.where("NOT value <=> first_value")
        .groupBy(*key_cols, "measure", "n_copies")
        .agg(
            *exprs(
                "any_value(first_value) AS first_value",
                "min(line_no) AS other_line_no",
                "min_by(value, line_no) AS other_value",
            )
        )
    )
    return conflicts_df.selectExpr("*", "first_value IS NULL AS value_lost")


def misfiled_readings(readings_df: DataFrame) -> DataFrame:
    """Find whole-minute rows of either feed stored in the wrong month's file, and whether they would fill a gap."""
    bitmaps_df = readings_df.groupBy(
        *FILE_KEY, *exprs(f"coalesce({clock.MINUTE_BITMAP_INDEX}, 0) AS word")
    ).agg(
        *exprs(
            f"bit_or(IF({clock.IS_ON_MINUTE_GRID}, {clock.MINUTE_BIT_MASK}, 0)) AS minutes"
        )
    )
    file_bitmaps_df = bitmaps_df.groupBy(
        "feed", "station", *exprs(f"{clock.FIRST_DAY} AS proper_month")
    ).agg(*exprs("map_from_entries(collect_list(struct(word, minutes))) AS present"))
    misfiled_df = readings_df.where(
        f"{clock.IS_WHOLE_MINUTE} AND NOT {clock.IN_FILE_MONTH}"
    ).selectExpr(
        *FILE_KEY, "line_no", "ts", f"trunc({clock.OBS_DATE}, 'MM') AS proper_month"
    )
    status_expr = f"""CASE WHEN present IS NULL THEN 'no_file'
                      WHEN (present[{clock.MINUTE_BITMAP_INDEX}] & {clock.MINUTE_BIT_MASK}) != 0 THEN 'already_present'
                      ELSE 'fills_gap' END"""
    joined_df = skew_aware_join(
        misfiled_df, file_bitmaps_df, ["feed", "station", "proper_month"], how="left"
    )
    return joined_df.selectExpr(*FILE_KEY, "line_no", "ts", f"{status_expr} AS status")


def profile_time_steps(readings_df: DataFrame) -> DataFrame:
    """Return the most common and longest time step, and the backward jump count, per stored file of either feed."""
    timestamped_df = readings_df.where("ts IS NOT NULL")
    epoch_day = f"{clock.to_epoch_minutes('ts')} DIV {clock.MINUTES_PER_DAY}"
    lag_by_time_df = with_previous(
        timestamped_df.select(*FILE_KEY, "ts").distinct(),
        FILE_KEY,
        "ts",
        "ts",
        epoch_day,
    )
    step_cols = exprs(f"{clock.seconds_between('previous', 'ts')} AS step")
    step_stats_df = (
        lag_by_time_df.groupBy(*FILE_KEY, *step_cols)
        .agg(*exprs("count(*) AS n"))
        .groupBy(*FILE_KEY)
        .agg(
            *exprs(
                "sum(n) AS n_times",
                "min_by(step, struct(step IS NULL, -n, step)) AS usual_step",
                "max(step) AS longest_step",
            )
        )
    )
    lag_by_line_df = with_previous(
        timestamped_df, FILE_KEY, "ts", "line_no", LINE_BLOCK
    )
    # Include null-timestamp rows so that files with no timestamps at all are still reported.
    null_ts_df = readings_df.where("ts IS NULL").selectExpr(
        *FILE_KEY, "ts", "ts AS previous"
    )
    jumps_df = (
        lag_by_line_df.union(null_ts_df)
        .groupBy(*FILE_KEY)
        .agg(*exprs("count_if(ts < previous) AS backward_jumps"))
    )
    return jumps_df.join(step_stats_df, list(FILE_KEY), "left").selectExpr(
        *FILE_KEY,
        "coalesce(n_times, 0) AS n_times",
        "usual_step",
        "longest_step",
        "backward_jumps",
    )


def delivery_delays(readings_df: DataFrame) -> DataFrame:
    """Summarize the delivery latency, in seconds, of the archivable rows in each stored file of either feed."""
    archivable_df = get_archivable_rows(readings_df, ["received_at"], by=["feed"])
    ranked_df = archivable_df.selectExpr(
        "*", f"{clock.seconds_between('ts', 'received_at')} AS delay"
    ).selectExpr(
        "*",
        f"row_number() {over(FILE_KEY, 'delay')} AS rank",
        f"count(*) {over(FILE_KEY)} AS n",
    )
    month_close = clock.add_minutes(clock.MONTH_END, 1)
    return ranked_df.groupBy(*FILE_KEY).agg(
        *exprs(
            "count(*) AS n_minutes",
            "min(IF(2 * rank >= n, delay, NULL)) AS median_delay",
            "min(IF(100 * rank >= 99 * n, delay, NULL)) AS p99_delay",
            "max(delay) AS max_delay",
            f"count_if(received_at >= {month_close}) AS n_after_close",
            "max(received_at) AS complete_at",
        )
    )


def detect_header_drift(feed_lines_df: DataFrame) -> DataFrame:
    """Report schema drift between each CSV file and the previous file of the same station and feed."""
    feed_window = over(["station", "feed"], "file_year, file_month")
    files_df = feed_files(feed_lines_df).selectExpr(
        "file_path", *FILE_KEY, "array_distinct(columns) AS names"
    )
    lagged_df = files_df.selectExpr(
        "*",
        f"lag(file_path) {feed_window} AS previous_path",
        f"lag(names) {feed_window} AS earlier",
    )
    return lagged_df.selectExpr(
        "file_path",
        "size(names) AS n_columns",
        "previous_path",
        "array_join(sort_array(array_except(names, earlier)), ',') AS added",
        "array_join(sort_array(array_except(earlier, names)), ',') AS removed",
        "array_intersect(names, earlier) != array_intersect(earlier, names) AS reordered",
    )


def redelivery_diff(solar_df: DataFrame, delivery: ParsedFeeds) -> DataFrame:
    """Return the minutes that each readable redelivered solar file would add, remove or change in its stored month."""
    delivered_months_df = delivery.readable_files.where("feed = 'SD'").select(
        *MONTH_KEY
    )
    solar_df = prefilter_by_keys(solar_df, delivered_months_df, MONTH_KEY)
    common_months = stage_table(
        delivered_months_df.intersect(solar_df.select(*MONTH_KEY).distinct())
    )

    def pack_measures(readings_df: DataFrame, alias: str) -> DataFrame:
        archivable_df = get_archivable_rows(
            skew_aware_join(readings_df, common_months, MONTH_KEY), SOLAR_MEASURES
        )
        return archivable_df.selectExpr(
            *MINUTE_KEY, f"struct({comma_join(SOLAR_MEASURES)}) AS {alias}"
        )

    joined_df = pack_measures(_with_nan_as_null(solar_df), "old").join(
        pack_measures(delivery.rows.where("feed = 'SD'"), "new"),
        list(MINUTE_KEY),
        "full",
    )
    changed_measures = comma_join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in SOLAR_MEASURES
    )
    return joined_df.where("NOT old <=> new").selectExpr(
        *MINUTE_KEY,
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type""",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_measures})) AS changed_measures",
    )


def _find_files_with_shared_measures(feed_lines_df: DataFrame) -> DataFrame:
    """Find the few SD/MD file pairs that share a measure and need parsing. ``shared`` is their common-column mask."""
    month_window = over(MONTH_KEY)
    files_df = feed_files(feed_lines_df).where("feed IN ('SD', 'MD')")
    files_df = files_df.selectExpr(
        "*",
        f"IF(count(*) {month_window} = 2, bit_and(named) {month_window}, 0) AS shared",
    )
    return files_df.where(
        any_of(has_all_columns_sql("shared", [measure]) for measure in MEASURES)
    )


def find_shadowed_values(feed_lines_df: DataFrame) -> DataFrame:
    """Find weather-file values that are left out of the archive because the solar file has the same column."""
    lines_df = with_headers(
        feed_lines_df, _find_files_with_shared_measures(feed_lines_df)
    )
    feeds = ParsedFeeds.from_lines(lines_df, (*MEASURES, "shared"))
    readings_df = skew_aware_join(
        feeds.rows.where(clock.IS_ON_MINUTE_GRID),
        months_with_both_files(feeds),
        MONTH_KEY,
        how="semi",
    )
    minutes_df = readings_df.groupBy(*MINUTE_KEY, "shared").agg(
        *exprs(
            f"min_by(struct({comma_join(MEASURES)}), IF(feed = 'SD', line_no, NULL)) AS sd",
            f"min_by(struct({comma_join(MEASURES)}), IF(feed = 'MD', line_no, NULL)) AS md",
        )
    )
    unpivoted_df = unpivot_measures(
        minutes_df,
        MINUTE_KEY,
        MEASURES,
        sd_value=lambda measure: f"sd.{measure}",
        md_value=lambda measure: f"IF({has_all_columns_sql('shared', [measure])}, md.{measure}, NULL)",
    )
    shadowed_df = unpivoted_df.where(
        "md_value IS NOT NULL AND NOT sd_value <=> md_value"
    )
    return shadowed_df.selectExpr(
        "*", "IF(sd_value IS NULL, 'lost', 'overridden') AS effect"
    )
