"""Test report boundary cases against hand-computed expected rows. All records are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from stayframe.jobs import JOBS
from stayframe.sources.csv_files import read_fields
from tests.deliveries import write_delivery
from tests.support import assert_same_rows, at

START = at("2150-03-01 00:00")
SECOND_IN_HOURS = 1 / 3600
HEART_RATE = 1
PRESSURE = 2
TEMPERATURE = 3
CREATININE = 4


def time_at_hour(hours):
    return None if hours is None else START + timedelta(seconds=round(hours * 3600))


def stay(key, start=0, end=200, patient=None, *, septic=True, **details):
    """Build a combined stay, admission and patient record. The admission shares the stay's id and times."""
    times = {
        "intime": time_at_hour(start),
        "outtime": time_at_hour(end),
        "admittime": time_at_hour(start),
        "dischtime": time_at_hour(end),
    }
    defaults = {
        "los": 2.0,
        "anchor_age": 60,
        "discharge_location": "HOME",
        "first_careunit": "MICU",
    }
    ids = {"stay_id": key, "hadm_id": key, "subject_id": patient or key}
    return {
        **ids,
        **times,
        **defaults,
        "icd_code": "A41" if septic else "I10",
        **details,
    }


def event(key, item_id, hours, value, **details):
    ids = {"stay_id": key, "hadm_id": key, "subject_id": key}
    return {
        **ids,
        "itemid": item_id,
        "charttime": str(time_at_hour(hours)),
        "valuenum": value,
        **details,
    }


@pytest.fixture
def report(spark, tmp_path):
    def run_job(job, stays, chart=(), lab=(), **options):
        labels = enumerate(["Heart Rate", "MAP", "Temperature"], start=1)
        tables = dict.fromkeys(
            ("icustays", "admissions", "patients", "diagnoses_icd"), stays
        ) | {
            "d_items": [
                {"itemid": item_id, "label": label, "param_type": "Numeric"}
                for item_id, label in labels
            ],
            "d_labitems": [{"itemid": CREATININE, "label": "Creatinine"}],
            "chartevents": chart,
            "labevents": lab,
        }
        return JOBS[job](spark, write_delivery(tmp_path, tables), **options)

    return run_job


def test_feature_drift_with_extreme_outlier(report):
    stays = [stay(1, anchor_year_group="early"), stay(2), stay(3), stay(4)]
    chart = [
        event(1, HEART_RATE, 1, 1e18),
        event(2, HEART_RATE, 1, 80),
        event(3, HEART_RATE, 1, 90),
    ]
    shift = 3 / 2**0.5
    assert_same_rows(
        report("feature_drift", stays, chart).drop("feature_name"),
        [
            ("early", 0.0, 1 / 3, 1e18, 85.0, shift),
            ("null", 1 / 3, 0.0, 85.0, 1e18, -shift),
        ],
    )


def test_kidney_injury(report):
    readings_by_stay = {
        1: [(-24, 1.1), (24, 1.4)],
        2: [(-24, 1.1), (24 + SECOND_IN_HOURS, 1.4)],
        3: [(167, 1.0), (167, 9.0), (168, 1.3), (168, 1.5)],
        4: [(-2, 1.0), (-SECOND_IN_HOURS, 2.0), (168 + SECOND_IN_HOURS, 5.0)],
    }
    lab = [
        event(key, CREATININE, *reading)
        for key, readings in readings_by_stay.items()
        for reading in readings
    ]
    assert_same_rows(
        report("kidney_injury_onset", list(map(stay, readings_by_stay)), lab=lab),
        [
            (1, True, time_at_hour(24), 1.4, 1.1, False),
            (2, True, None, None, None, None),
            (3, True, time_at_hour(168), 1.5, 1.0, True),
            (4, False, None, None, None, None),
        ],
    )


def test_baseline_labs(report):
    lab = [
        *[event(1, CREATININE, -720, value, hadm_id=None) for value in (1, 1, 4)],
        event(1, CREATININE, 0, 7),
        event(2, CREATININE, -720 - SECOND_IN_HOURS, 1),
        event(3, CREATININE, -5, 1),
        event(3, CREATININE, -SECOND_IN_HOURS, 3, hadm_id=99),
    ]
    assert_same_rows(
        report("baseline_labs", [stay(1), stay(2), stay(3)], lab=lab).drop(
            "feature_name"
        ),
        [
            (1, time_at_hour(-720), 2.0, 720.0, 7.0),
            (3, time_at_hour(-SECOND_IN_HOURS), 3.0, SECOND_IN_HOURS, None),
        ],
    )


def test_readmissions(report):
    later_stays = [
        (11, 48, 1),
        (13, 768, 1),
        (12, 768, 1),
        (21, 768 + SECOND_IN_HOURS, 2),
        (31, None, 3),
    ]
    stays = [stay(key, 0, 48) for key in (1, 2, 3)]
    stays += [
        stay(key, start, 900, patient, septic=False)
        for key, start, patient in later_stays
    ]
    assert_same_rows(
        report("readmissions", stays),
        [
            (1, 1, 12, 720.0, 12, 30.0, True),
            (2, 2, 21, 720 + SECOND_IN_HOURS, 21, 30 + SECOND_IN_HOURS / 24, False),
            (3, 3, None, None, None, None, False),
        ],
    )


def test_cleaned_features(report):
    # With 101 sorted values, the discrete 1st percentile is the 2nd value and the 99th percentile is the 100th.
    chart = [
        event(1, HEART_RATE, value % 24, value)
        for value in [*range(1, 101), 100, 10_000]
    ]
    chart += [event(1, TEMPERATURE, 1, 50), event(1, TEMPERATURE, 2, 104)]
    assert_same_rows(
        report("cleaned_features", [stay(1)], chart).drop("stay_id", "source"),
        [
            ("heart_rate", 102, 1, 2, 15_150 / 102, 51.0),
            ("temperature", 2, 0, 0, 77.0, 45.0),
        ],
    )


def test_hypotension_episodes(report):
    readings = [
        (0, 64),
        (9, 90),
        (9, 50),
        (10, 65),
        (24, 64.9),
        (24 + SECOND_IN_HOURS, 90),
    ]
    assert_same_rows(
        report(
            "hypotension_episodes",
            [stay(1)],
            [event(1, PRESSURE, *reading) for reading in readings],
        ),
        [
            (1, 1, time_at_hour(0), time_at_hour(9), time_at_hour(10), 2, 50.0),
            (1, 2, time_at_hour(24), time_at_hour(24), None, 1, 64.9),
        ],
    )


def test_event_attrition_reports_first_drop_reason_and_counts_each_row_once(report):
    stays = [stay(1), stay(2, 1, patient=1, hadm_id=1)]
    lab = [
        event(9, 99, None, None),
        event(9, CREATININE, None, None),
        event(1, CREATININE, None, None),
        event(1, CREATININE, 25 + SECOND_IN_HOURS, None),
        event(1, CREATININE, 25, float("inf")),
        *[event(1, CREATININE, hours, 1) for hours in (0, 12, 12)],
    ]
    drop_reasons = (
        "uncatalogued",
        "not_in_cohort",
        "bad_time",
        "outside_window",
        "bad_value",
    )
    expected_dropped = [("lab", reason, 1, 1 / 8) for reason in drop_reasons]
    assert_same_rows(
        report("event_attrition", stays, lab=lab),
        [*expected_dropped, ("lab", "used", 3, 3 / 8)],
    )


def test_survival_curve(report):
    death_dates = ["2150-02-28", "2150-03-01", "2150-05-30", "2150-05-31", "2150-3-05"]
    stays = [stay(key, 23, dod=day) for key, day in enumerate(death_dates, 1)]
    stays.append(stay(9, 23, patient=2, first_careunit="CCU"))
    assert_same_rows(
        report("survival_curve", stays).filter("day_no IN (0, 1, 89, 90)"),
        [
            ("MICU", 0, 4, 1, 0.75),
            ("MICU", 1, 3, 0, 0.75),
            ("MICU", 89, 3, 0, 0.75),
            ("MICU", 90, 3, 1, 0.5),
        ],
    )


def test_unit_occupancy_when_first_duplicate_of_stay_has_different_times(report):
    other_intervals = [(-5, 0), (0, 6), (18, 30), (20, 22), (24, 30), (7, 7)]
    stays = [stay(1, 3, 4, los=0.5), stay(1), stay(2, first_careunit="NA")]
    stays += [
        stay(key, *interval, septic=False)
        for key, interval in enumerate(other_intervals, 10)
    ]
    assert_same_rows(
        report("unit_occupancy", stays),
        [(1, "MICU", 1, 2, 14 / 24, 3), (2, *[None] * 5)],
    )


def test_daily_dataset(spark, report, tmp_path):
    stays = [stay(1, deathtime=time_at_hour(96)), stay(2, end=48), stay(3, end=24)]
    chart = [
        event(1, HEART_RATE, 0, 60),
        event(1, HEART_RATE, 24, 80),
        event(3, HEART_RATE, 1, 100),
    ]
    assert_same_rows(
        report(
            "daily_prediction_dataset", stays, chart, output_root=str(tmp_path)
        ).drop("feature_name", "day_end"),
        [
            (1, 1, 70.0, "measured", False),
            (1, 2, 80.0, "measured", True),
            (1, 3, 80.0, "carried", True),
        ]
        + [(2, 1, 85.0, "median", False)],
    )
    written = read_fields(spark, str(tmp_path / "daily_dataset")).filter("day_no = 3")
    assert_same_rows(written.drop("day_end"), [("1", "1", "1", "3", "true", "80.0")])
