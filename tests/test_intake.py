"""Tests for ingesting deliveries with differing time formats or schemas, and for auditing published versions."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stayframe import Study, cli, open_extracts
from stayframe.plans.features import chart_features
from stayframe.plans.harmonisation import (
    TIME_FORMATS,
    EventDelivery,
    HarmonisedExtracts,
    _parse_time_formats,
    harmonise_events,
)
from stayframe.plans.pooling import pool_cohort
from stayframe.sources.schemas import CHART, MissingColumnError
from stayframe.sources.version_audit import audit_versions
from tests.deliveries import to_arrow_table, write_delivery
from tests.small_hospital import write_extracts
from tests.support import assert_same_rows, at, physical_plan
from tests.test_reports import HEART_RATE, event, stay


def write_chart_delivery(folder, chart_events=()):
    items = [{"itemid": HEART_RATE, "label": "Heart Rate", "param_type": "Numeric"}]
    tables = dict.fromkeys(
        ("icustays", "admissions", "patients", "diagnoses_icd"), [stay(1)]
    )
    return write_delivery(
        folder, tables | {"d_items": items, "chartevents": chart_events}
    )


def readings(*times):
    return [event(1, HEART_RATE, 0, 70, charttime=time) for time in times]


def test_each_delivery_is_parsed_with_only_its_own_time_format(spark, tmp_path):
    delivery_specs = [
        (
            None,
            readings(
                "01/03/2150 06:00:00",
                "13/03/2150 06:00:00",
                "2150-03-01 07:00:00",
                "30/02/2150 06:00:00",
            ),
        ),
        (None, readings("01/03/2150 06:00:00")),
        ("day_first", readings("01/03/2150 06:00:00")),
        (None, readings("2150-03-01T08:00:00", "0000-03-01T08:00:00", None)),
        (None, []),
    ]
    deliveries = []
    for number, (declared_format, rows) in enumerate(delivery_specs):
        pq.write_table(
            to_arrow_table(CHART.table, rows), tmp_path / f"delivery-{number}"
        )
        deliveries.append(
            EventDelivery(
                CHART, number, str(tmp_path / f"delivery-{number}"), declared_format
            )
        )
    study = Study(open_extracts(spark, write_chart_delivery(tmp_path)))
    output_root = str(tmp_path / "out")
    event_time = at("2150-03-01 06:00")
    assert_same_rows(
        harmonise_events(study, deliveries, output_root).drop("source", "last_time"),
        [
            (0, "day_first", 4, 2, event_time, 1),
            (1, "month_first", 1, 0, at("2150-01-03 06:00"), 0),
            (2, "day_first", 1, 0, event_time, 1),
            (3, "iso", 3, 2, at("2150-03-01 08:00"), 1),
        ],
    )
    harmonised_study = Study(HarmonisedExtracts(study.extracts, output_root))
    assert_same_rows(
        chart_features(spark, harmonised_study), [(1, "heart_rate", 3, 70.0)]
    )


def run_harmonisation(spark, folder, delivery_specs):
    """Harmonise chart deliveries given as (delivery number, rows) pairs and return the report."""
    deliveries = []
    for index, (number, rows) in enumerate(delivery_specs):
        pq.write_table(to_arrow_table(CHART.table, rows), folder / f"delivery-{index}")
        deliveries.append(
            EventDelivery(CHART, number, str(folder / f"delivery-{index}"))
        )
    return harmonise_events(
        Study(open_extracts(spark, write_chart_delivery(folder))),
        deliveries,
        str(folder / "out"),
    )


def test_report_scans_stored_events_once(spark, tmp_path):
    report = run_harmonisation(spark, tmp_path, [(1, readings("2150-03-01 06:00:00"))])
    assert (
        len(re.findall(r"Location: .*/out/chartevents\.parquet", physical_plan(report)))
        == 1
    )


def test_report_counts_duplicates_missing_values_and_shared_delivery_numbers(
    spark, tmp_path
):
    event_time = "2150-03-01 06:00:00"
    timestamp_id = 215003010600
    null_key_rows = [
        {**row, "stay_id": None, "itemid": None}
        for row in readings("0001-01-01 00:00:00")
    ]
    delivery_specs = [
        (1, readings(event_time, event_time, None) + null_key_rows),
        (1, readings("9999-12-31 23:59:59", "")),
        (1, readings("2150-03-01T06:00:00")),
        (2, []),
        (timestamp_id, readings(None, "soon")),
    ]
    assert_same_rows(
        run_harmonisation(spark, tmp_path, delivery_specs).selectExpr(
            *("source", "delivery", "time_format", "row_count", "unread_count"),
            *("string(first_time)", "string(last_time)", "reading_count"),
        ),
        [
            (
                "chart",
                1,
                "plain",
                6,
                2,
                "0001-01-01 00:00:00",
                "9999-12-31 23:59:59",
                3,
            ),
            ("chart", 1, "iso", 1, 0, event_time, event_time, 3),
            ("chart", timestamp_id, "plain", 2, 2, None, None, 0),
        ],
    )


@pytest.mark.parametrize("written", [[], [(1, [])]])
def test_report_is_empty_without_input_rows(spark, tmp_path, written):
    assert run_harmonisation(spark, tmp_path, written).collect() == []


def test_timestamps_are_parsed_without_regular_expressions(spark):
    events = spark.range(1).selectExpr("string(id) AS charttime")
    assert not re.search(
        "(?i)rlike|regexp",
        physical_plan(_parse_time_formats(events, list(TIME_FORMATS))),
    )


def test_only_exact_format_matches_are_stored_as_timestamps(spark, tmp_path):
    date_patterns = {
        "plain": "%Y-%m-%d ",
        "iso": "%Y-%m-%dT",
        "month_first": "%m/%d/%Y ",
        "day_first": "%d/%m/%Y ",
    }
    patterns = {
        name: f"{date_pattern}%H:%M:%S" for name, date_pattern in date_patterns.items()
    }
    times = [at("2152-02-29 23:59:59"), at("2000-12-10 00:00:00")]
    valid_texts = [
        time.strftime(pattern) for time in times for pattern in patterns.values()
    ]
    # Generate synthetic malformed input by replacing, deleting or inserting one character.
    replacements = [*"01239 /-:.+TtZ\n\u0663", ""]
    splits = [
        (text[:index], text[index + num_deleted :])
        for text in valid_texts
        for index in range(20)
        for num_deleted in (0, 1)
    ]
    texts = sorted(
        {
            prefix + replacement + suffix
            for prefix, suffix in splits
            for replacement in replacements
        }
    )

    def normalise_strict(text, pattern):
        if re.sub("[0-9]", "0", text) != re.sub(
            "[0-9]", "0", times[0].strftime(pattern)
        ):
            return None
        try:
            return datetime.strptime(text, pattern).isoformat(" ")
        except ValueError:
            return None

    rows = [{**row, "value": row["charttime"]} for row in readings(*texts)]
    pq.write_table(to_arrow_table(CHART.table, rows), tmp_path / "delivery")
    deliveries = [
        EventDelivery(CHART, 1, str(tmp_path / "delivery"), name) for name in patterns
    ]
    harmonise_events(
        Study(open_extracts(spark, write_chart_delivery(tmp_path))),
        deliveries,
        str(tmp_path / "out"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/chartevents.parquet")).select(
            "time_format", "value", "charttime"
        ),
        [
            (name, text, normalise_strict(text, pattern))
            for name, pattern in patterns.items()
            for text in texts
        ],
    )


def test_parquet_delivery_supports_custom_time_format(spark, tmp_path):
    extracts = open_extracts(
        spark,
        write_chart_delivery(tmp_path, readings("01.03.2150 06:00")),
        "dd.MM.yyyy HH:mm",
    )
    assert_same_rows(
        chart_features(spark, Study(extracts)), [(1, "heart_rate", 1, 70.0)]
    )


def test_pool_cohort_preserves_extra_columns_with_arbitrary_names(spark, tmp_path):
    root = write_extracts(tmp_path / "in")
    cohort_row = (
        Study(open_extracts(spark, root)).cohort.filter("stay_id = 100").first()
    )
    required_columns = ("stay_id", "subject_id", "hadm_id", "intime", "outtime", "los")
    header = ",".join(required_columns)
    row = ",".join(str(cohort_row[name]) for name in required_columns)
    extra_header = "Insurance,admittime,icu_los_days,site,b.e`d,_place"
    (tmp_path / "a.csv").write_text(f"{header},{extra_header}\n{row},i,a,l,s,b,N/A\n")
    (tmp_path / "b.csv").write_text(f"gender,{header}\ng,{row}\n")
    (tmp_path / "c.csv").write_text(header.replace(",los", ""))
    sites = {name: str(tmp_path / f"{name}.csv") for name in "ba"}

    (actual,) = pool_cohort(spark, root, sites, str(tmp_path / "pooled")).collect()
    extra_columns = {
        "Insurance": "i",
        "admittime": "a",
        "icu_los_days_stay": "l",
        "site_stay": "s",
    }
    extra_columns |= {"b.e`d": "b", "_place": None}
    suffixed_columns = {
        "insurance_adm": cohort_row.insurance,
        "admittime_adm": cohort_row.admittime,
        "gender_pat": cohort_row.gender,
    }
    expected = {
        "site": "a",
        "gender": None,
        "hospital_los_days": cohort_row.hospital_los_days,
        **extra_columns,
        **suffixed_columns,
    }
    assert {name: actual[name] for name in expected} == expected
    with pytest.raises(MissingColumnError, match="Site c: .* los"):
        pool_cohort(spark, root, {"c": str(tmp_path / "c.csv")}, str(tmp_path / "none"))


def test_version_audit_detects_each_issue_type_and_continues(spark, tmp_path):
    summary_fields = {
        "missing_threshold": 0.5,
        "retained_rows": 2,
        "retained_columns": 2,
    }
    summary_fields |= {"sepsis_stays": 2, "sepsis_patients": 1}
    # The "cut" version's summary JSON is intentionally truncated.
    versions = {
        "sound": (
            json.dumps({"filtered_version": "sound", **summary_fields}),
            "stay_id,subject_id\n1,7\n2,7\n",
        ),
        "other": (
            json.dumps({"filtered_version": "sound", **summary_fields}),
            "stay_id,subject_id,x\n1,7,\n1,8,\n1,8,\n",
        ),
        "cut": ('{"filtered_version": "cu', "stay_id,subject_id\n"),
        "blank": (json.dumps(summary_fields), ""),
    }
    for name, (summary_json, dataset_csv) in versions.items():
        (tmp_path / "filtered" / name / "dataset").mkdir(parents=True)
        (tmp_path / "filtered" / name / "summary.json").write_text(summary_json)
        (tmp_path / "filtered" / name / "dataset" / "part.csv").write_text(dataset_csv)
    (tmp_path / "filtered" / "notes.txt").touch()
    assert_same_rows(
        audit_versions(spark, str(tmp_path)),
        [
            ("sound", 0.5, 2, 2, 2, 2, 2, 1, []),
            (
                "other",
                0.5,
                2,
                2,
                3,
                3,
                1,
                2,
                ["label", "rows", "columns", "stays", "patients", "repeats"],
            ),
            ("cut", None, None, None, 0, 2, 0, 0, ["no_summary"]),
            ("blank", 0.5, 2, 2, None, None, None, None, ["no_table"]),
        ],
    )
    assert audit_versions(spark, str(tmp_path / "nowhere")).isEmpty()
    assert cli.main(["versions", "--output-root", str(tmp_path)]) == 1
