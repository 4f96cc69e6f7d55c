"""Tests that clock and calibration faults injected into synthetic irradiance data are detected."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sunledger.analysis import calibration, clock_shifts
from sunledger.analysis.instruments import build_instrument_history
from sunledger.operators.archive_reading import Archives
from sunledger.operators.readings import get_archivable_rows
from sunledger.operators.rules import Limits
from sunledger.operators.templates import extract_site_coordinates
from sunledger.queries import quality
from sunledger.sources.tables import Warehouse
from sunledger.workspace import stage_table
from tests.support import (
    reading,
    collect_sorted_rows,
    build_stamped_header,
    table,
    template_row,
    write_warehouse,
)

FIRST_DAY, DAYS = datetime(2020, 3, 20), 24
LATITUDE, LONGITUDE = -9.0, -40.0
ELAPSED_DAYS = np.arange(DAYS * 1440) / 1440
LIMITS = Limits({"glo_avg": (-20.0, 1800.0)})


def _simulate_station_readings(
    station: str, ahead=0.0, global_gain=1.0, has_tracker: bool = True
) -> pd.DataFrame:
    """Simulate readings with cloud cover, noise, gaps, error codes and a clock offset of `ahead` minutes."""
    ts = pd.date_range(FIRST_DAY, periods=len(ELAPSED_DAYS), freq="min")
    # Textbook solar position formulas, sharing no code or constants with the library's implementation.
    day_angle = 2 * np.pi * (ts.dayofyear.to_numpy() - 1) / 365
    declination = (
        0.006918
        - 0.399912 * np.cos(day_angle)
        + 0.070257 * np.sin(day_angle)
        - 0.006758 * np.cos(2 * day_angle)
    )
    equation_of_time = 0.428 * np.cos(day_angle) - 7.351 * np.sin(day_angle)
    equation_of_time -= 3.349 * np.cos(2 * day_angle) + 9.362 * np.sin(2 * day_angle)
    hour_angle = np.radians(
        (ELAPSED_DAYS % 1 * 1440 - ahead + equation_of_time) / 4 + LONGITUDE - 180
    )
    latitude = np.radians(LATITUDE)
    cos_zenith = np.sin(latitude) * np.sin(declination) + np.cos(latitude) * np.cos(
        declination
    ) * np.cos(hour_angle)
    cos_zenith = cos_zenith.clip(0)

    is_sunny = np.random.default_rng(0).random(DAYS * 48).repeat(30) < 0.6
    rng = np.random.default_rng(list(station.encode()))
    direct = 900 * cos_zenith**0.2 * is_sunny
    diffuse = np.where(is_sunny, 90, 350) * cos_zenith**0.7

    def add_noise(values: np.ndarray) -> np.ndarray:
        return values * rng.normal(1, 0.01, len(ELAPSED_DAYS)) + rng.normal(
            0, 1, len(ELAPSED_DAYS)
        )

    pdf = pd.DataFrame(
        {"file_year": ts.year, "file_month": ts.month, "ts": ts.astype(str)}
    )
    pdf["station"] = station
    global_irradiance = add_noise(diffuse + direct * cos_zenith) * global_gain
    pdf["glo_avg"] = np.where(
        rng.random(len(ELAPSED_DAYS)) < 0.01, -9999, global_irradiance
    )
    pdf["dir_avg"] = add_noise(direct) if has_tracker else np.nan
    pdf["dif_avg"], pdf["lw_calc_avg"] = add_noise(diffuse), add_noise(
        np.full(len(ELAPSED_DAYS), 380)
    )
    return pdf.reset_index(names="line_no").sample(frac=0.97, random_state=1)


def _build_network_inputs(spark, station_pdfs: list[pd.DataFrame]):
    readings_df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(station_pdfs), preserve_index=False)
    )
    solar_df = stage_table(
        readings_df.withColumn("ts", readings_df.ts.cast("timestamp_ntz"))
    ).rows
    template_rows = [
        template_row(pdf.station.iloc[0], position=(LATITUDE, LONGITUDE))
        for pdf in station_pdfs
    ]
    return (
        solar_df,
        extract_site_coordinates(table(spark, "header_templates", template_rows)),
        LIMITS,
    )


def test_detects_local_time_clock_drift_and_constant_offset(spark):
    local_time_offset = np.where((ELAPSED_DAYS >= 8.1) & (ELAPSED_DAYS < 16.1), -180, 0)
    station_pdfs = [
        _simulate_station_readings("FIN"),
        _simulate_station_readings("LOC", ahead=local_time_offset),
        _simulate_station_readings("GLO", ahead=local_time_offset, has_tracker=False),
        _simulate_station_readings(
            "TEN", ahead=local_time_offset, has_tracker=False
        ).query("line_no % 10 == 0"),
        _simulate_station_readings("DRF", ahead=ELAPSED_DAYS),
        _simulate_station_readings("OFF", ahead=17),
        _simulate_station_readings("GAI", global_gain=1.08),
    ]
    periods = (
        clock_shifts.segment_clock_periods(*_build_network_inputs(spark, station_pdfs))
        .toPandas()
        .sort_values("first_day")
    )
    unassessed, periods = (
        periods.query(f"clock_state {op} 'not_assessed'") for op in ("==", "!=")
    )
    # The data starts at midnight UTC, which is after sunset on the previous local day.
    assert set(zip(unassessed.first_day, unassessed.n_days)) == {(date(2020, 3, 19), 1)}
    assert periods.groupby("station").clock_state.agg(list).to_dict() == {
        "FIN": ["in_sync"],
        "LOC": ["in_sync", "local_time", "in_sync"],
        "GLO": ["in_sync", "local_time", "in_sync"],
        "TEN": ["in_sync", "local_time", "in_sync"],
        "DRF": ["in_sync", "drifting"],
        "OFF": ["offset"],
        "GAI": ["in_sync"],
    }
    out_of_sync = periods.query("clock_state != 'in_sync'").set_index("station")
    assert out_of_sync.shift_minutes[["LOC", "GLO", "OFF"]].tolist() == pytest.approx(
        [-180, -180, 17], abs=2
    )
    assert (out_of_sync.first_day["LOC"], out_of_sync.last_day["LOC"]) == (
        date(2020, 3, 28),
        date(2020, 4, 4),
    )
    assert out_of_sync.drift_per_day["DRF"] == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize("interval", [1, 10])
def test_detects_sensitivity_step_changes_and_drift(spark, interval):
    station_pdfs = [
        _simulate_station_readings(station)
        for station in ("AAA", "BBB", "CCC", "DDD", "EEE")
    ] + [
        _simulate_station_readings(
            "NEW", global_gain=np.where(ELAPSED_DAYS >= 12, 1.06, 1)
        ),
        _simulate_station_readings(
            "HIT", global_gain=np.where(ELAPSED_DAYS >= 9, 0.93, 1)
        ),
        _simulate_station_readings("AGE", global_gain=1 - 0.003 * ELAPSED_DAYS),
    ]
    headers = {
        "new0320.dat": build_stamped_header(2020, 3),
        "new0420.dat": build_stamped_header(2020, 4, serial="A101"),
    }
    lines = [
        (file_name, line_no, line)
        for file_name in headers
        for line_no, line in enumerate(headers[file_name], 1)
    ]
    history_df = build_instrument_history(
        Archives.from_lines(table(spark, "submitted_lines", lines))
    )

    ratios_df = calibration.compute_daily_ratios(
        *_build_network_inputs(
            spark, [pdf[pdf.line_no % interval == 0] for pdf in station_pdfs]
        )
    )
    periods = calibration.segment_sensitivity_periods(ratios_df, history_df).toPandas()
    assert set(periods.query("station not in ('NEW', 'HIT', 'AGE')").finding) == {
        "stable"
    }
    confirmed = periods.query("confirmed and yardstick == 'neighbours'").set_index(
        "station"
    )
    assert set(confirmed.measure) == {"glo_avg"}
    assert confirmed.finding.to_dict() == {"NEW": "step", "HIT": "step", "AGE": "drift"}
    assert confirmed.first_day[["NEW", "HIT"]].tolist() == [
        date(2020, 4, 1),
        date(2020, 3, 29),
    ]
    assert confirmed.step_percent[["NEW", "HIT"]].tolist() == pytest.approx(
        [6, -7], abs=0.5
    )
    assert confirmed.drift_percent["AGE"] == pytest.approx(-7, abs=0.5)
    assert confirmed.instrument_changed.to_dict() == {
        "NEW": True,
        "HIT": False,
        "AGE": False,
    }


@pytest.mark.parametrize(
    ("codes", "options"), [((2, 4, 5), {}), ((9, 8, 7), {"measures": {8: "dif_avg"}})]
)
def test_instrument_change_maps_to_correct_measure_when_a_sensor_is_missing(
    spark, codes, options
):
    march, april = date(2020, 3, 1), date(2020, 4, 1)
    ratio_rows = [
        ("KXT", measure, "neighbours", april + timedelta(days=day), 0.1 * (day >= 0))
        for measure in ("glo_avg", "dir_avg", "dif_avg")
        for day in range(-8, 8)
    ]
    ratios_df = spark.createDataFrame(
        ratio_rows,
        "station string, measure string, yardstick string, day date, level double",
    )
    history_rows = [("KXT", code, 1, march, march) for code in codes] + [
        ("KXT", codes[1], 2, april, april)
    ]
    history_df = spark.createDataFrame(
        history_rows, ["station", "quantity", "period_no", "first_month", "last_month"]
    )
    steps_df = calibration.segment_sensitivity_periods(
        ratios_df, history_df, **options
    ).where("finding = 'step'")
    changed_by_measure = dict(
        collect_sorted_rows(steps_df, "measure", "instrument_changed")
    )
    assert changed_by_measure == {"glo_avg": False, "dir_avg": False, "dif_avg": True}


def test_long_record_prefers_history_table_per_source_file(spark, tmp_path):
    march, april = FIRST_DAY, datetime(2020, 4, 1)
    tables = {
        "solar_history": [reading("KXT", march, 1, glo_avg=1.0)],
        "solar_readings": [
            reading("KXT", march, 2, glo_avg=2.0),
            reading("KXT", april, 1, glo_avg=3.0),
        ],
    }
    long_record_df = Warehouse(spark, write_warehouse(tmp_path, tables)).long_record
    assert collect_sorted_rows(long_record_df, "ts", "glo_avg") == [
        (march, 1.0),
        (april, 3.0),
    ]


def test_edge_case_rows_produce_no_false_positives(spark, warehouses):
    clock_periods = quality.detect_clock_shifts(spark, warehouses["odd"]).toPandas()
    assert set(clock_periods.clock_state) <= {"in_sync", "not_assessed"}
    archivable_df = get_archivable_rows(Warehouse(spark, warehouses["odd"]).solar)
    assert set(clock_periods.station) == {
        station for (station,) in collect_sorted_rows(archivable_df, "station")
    }
    findings = (
        quality.detect_calibration_drift(spark, warehouses["odd"]).toPandas().finding
    )
    assert len(findings) and set(findings) <= {"stable", "too_short"}
