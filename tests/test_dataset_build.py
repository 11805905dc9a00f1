"""End-to-end tests that build dataset versions from CSV files and check them against hand-computed results."""

from __future__ import annotations

import csv
import json
from pathlib import Path
from unittest.mock import patch

import pytest

from stayframe import Eligibility, Settings, Study, Version, build_versions, cli
from stayframe.config import load_config
from stayframe.operators.catalog import CatalogConflictError, CatalogConflictWarning
from stayframe.plans import sql
from stayframe.plans.dataset import dataset_version_diff, describe_versions
from stayframe.plans.sepsis import ID_COLUMNS, STATIC_COLUMNS
from stayframe.sources.csv_files import MissingExtractError
from stayframe.sources.extracts import CsvExtracts, ParquetExtracts
from stayframe.sources.versions import VersionFolder
from tests.small_hospital import write_extracts
from tests.support import assert_same_rows, connect_duckdb


def read_dataset(folder: Path) -> dict[str, list[str]]:
    """Read a dataset with Python's CSV reader and map each column name to its values, ordered by stay."""
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in (folder / "dataset").glob("*.csv")
    ]
    rows = sorted(row for part in parts for row in part[1:])
    return {
        name: [row[index] for row in rows] for index, name in enumerate(parts[0][0])
    }


def read_summary(folder: Path) -> dict:
    return json.loads((folder / "summary.json").read_text())


@pytest.fixture
def build(spark, tmp_path):
    def run_build(*edits, **options):
        build_versions(
            spark,
            write_extracts(tmp_path / "in", *edits),
            str(tmp_path / "out"),
            **options,
        )
        return read_dataset(tmp_path / "out/filtered/v1"), read_summary(
            tmp_path / "out/filtered/v1"
        )

    return run_build


def test_builds_expected_dataset_and_summary(build, tmp_path):
    dataset, summary = build()
    static_columns = [name for name in STATIC_COLUMNS if name != "language"]
    assert list(dataset) == [
        *ID_COLUMNS,
        *static_columns,
        "heart_rate",
        "temperature",
        "urine_output",
        "lactate",
    ]
    assert dataset["stay_id"] == ["100", "200", "201", "300"]
    assert dataset["anchor_age"] == ["18", "70", "70", "55"]
    assert dataset["marital_status"] == ["SINGLE", "MARRIED", "MARRIED", "null"]
    assert dataset["first_careunit"] == ["MICU", "MICU", "SICU", "CCU"]
    assert dataset["hospital_los_days"] == ["4.5", "10.0", "10.0", "3.25"]
    assert dataset["heart_rate"] == ["100.0", "60.0", "70.0", "70.0"]
    assert dataset["temperature"] == ["68.0", "36.0", "52.0", "52.0"]
    assert dataset["urine_output"] == ["200.0", "125.0", "125.0", "50.0"]
    assert dataset["lactate"] == ["2.0", "4.0", "1.0", "2.0"]
    assert read_dataset(tmp_path / "out/preprocessing/v1") == dataset
    assert summary == {
        "preprocessing_version": "v1",
        "filtered_version": "v1",
        "sepsis_patients": 3,
        "sepsis_stays": 4,
        "retained_rows": 4,
        "retained_columns": 23,
        "dropped_columns_missing_threshold": ["language", "glucose", "creatinine"],
        "missing_threshold": 0.7,
        "feature_count_before_filter": 6,
    }


def test_glucose_falls_back_to_labs_and_overlapping_stays_share_lab_results(build):
    dataset, _ = build(
        ("chartevents", r"^.*,3,140\n", ""),
        ("icustays", "2150-02-05 00", "2150-02-01 04"),
    )
    assert dataset["glucose"] == ["110.0", "110.0", "110.0", "130.0"]
    assert dataset["lactate"] == ["2.0", "4.0", "4.0", "4.0"]


def test_retains_other_static_columns_without_events_or_care_units(build):
    dataset, summary = build(
        ("events", r"^[\d,].*\n", ""), ("icustays", r"^(\w+,\w+,\w+),\w+,\w+", r"\1")
    )
    assert set(STATIC_COLUMNS) - set(dataset) == {
        "language",
        "first_careunit",
        "last_careunit",
    }
    assert (
        summary["retained_rows"],
        summary["retained_columns"],
        summary["feature_count_before_filter"],
    ) == (4, 17, 0)


def test_empty_cohort_drops_no_columns(build):
    dataset, summary = build(("/diagnoses_icd", r"^\d.*\n", ""))
    assert dataset == {name: [] for name in ID_COLUMNS + STATIC_COLUMNS}
    assert (summary["sepsis_stays"], summary["dropped_columns_missing_threshold"]) == (
        0,
        [],
    )


def test_rerun_overwrites_only_target_versions(build, tmp_path):
    first, _ = build(preprocessing=Version("v1", 0.7), filtered=Version("v1", 0.9))
    assert build(preprocessing=Version("v1"), filtered=Version("v2", 0.5))[0] == first
    second = read_dataset(tmp_path / "out/filtered/v2")
    assert set(first) - set(second) == {"temperature", "urine_output"}
    assert read_dataset(tmp_path / "out/preprocessing/v1") == second


def test_reusing_a_build_skips_extract_reads_and_writes_identical_output(
    spark, tmp_path
):
    duplicate_stays = ("icustays", r"^(\d.*\n)", r"\1\1")
    missing_ids = ("outputevents", r"^100(,.*\n)", r"100\1\1")
    data_root = write_extracts(tmp_path / "in", duplicate_stays, missing_ids)
    output_root = tmp_path / "out"

    def run_build(label, threshold=None, **options):
        return build_versions(
            spark,
            data_root,
            str(output_root),
            Version(label),
            Version(label, threshold),
            **options,
        )

    fresh_build = run_build("fresh", 0.5)
    with patch(
        "stayframe.sources.extracts.read_table",
        side_effect=AssertionError("read again"),
    ):
        wider_build = run_build("wider", reuse=fresh_build)
        with patch(
            "stayframe.plans.study.fit_imputation",
            side_effect=AssertionError("fitted again"),
        ):
            repeat_build = run_build("again", 0.5, reuse=wider_build)
    assert set(repeat_build.dataset.inputFiles()) == set(
        fresh_build.dataset.inputFiles()
    )
    assert read_summary(output_root / "filtered/wider")["missing_threshold"] == 0.7
    assert read_dataset(output_root / "filtered/wider")["temperature"] == [
        "68.0",
        "36.0",
        "52.0",
        "52.0",
    ]
    for stage in ("preprocessing", "filtered"):
        assert list(read_dataset(output_root / stage / "again").items()) == list(
            read_dataset(output_root / stage / "fresh").items()
        )
    labels = {"preprocessing_version": "again", "filtered_version": "again"}
    assert (
        read_summary(output_root / "filtered/again")
        == read_summary(output_root / "filtered/fresh") | labels
    )

    empty_cohort_settings = Settings(eligibility=Eligibility(min_age=200))
    run_build(
        "still_empty",
        0.5,
        settings=empty_cohort_settings,
        reuse=run_build("empty", settings=empty_cohort_settings, reuse=fresh_build),
    )
    for label in ("empty", "still_empty"):
        assert read_dataset(output_root / "filtered" / label) == {
            name: [] for name in ID_COLUMNS + STATIC_COLUMNS
        }


def test_study_equivalence_requires_same_extracts_rules_and_settings(spark):
    study = Study(CsvExtracts(spark, "here"))
    assert study.same_but_for_threshold(
        Study(CsvExtracts(spark, "here/"), Settings(missing_threshold=0.1))
    )
    different_studies = [
        Study(CsvExtracts(spark, "there")),
        Study(ParquetExtracts(spark, "here")),
        Study(CsvExtracts(spark, "here", "dd/MM/yyyy HH:mm:ss")),
        Study(study.extracts, Settings(window_hours=48)),
        Study(
            study.extracts,
            rules=spark.sql(
                "SELECT 'lab' AS source, 'any' AS feature_name, '.' AS pattern"
            ),
        ),
    ]
    assert not any(map(study.same_but_for_threshold, different_studies))


def test_ambiguous_item_maps_to_both_features_or_fails_in_strict_mode(build):
    ambiguous_label = ("d_items", "1,Heart Rate", "1,ABP")
    with pytest.warns(
        CatalogConflictWarning, match=r"chart item 1 \(diastolic_bp, systolic_bp\)"
    ):
        dataset, _ = build(ambiguous_label)
    assert (
        dataset["systolic_bp"]
        == dataset["diastolic_bp"]
        == ["85.0", "60.0", "70.0", "70.0"]
    )
    with pytest.raises(CatalogConflictError, match="chart item 1"):
        build(ambiguous_label, settings=Settings(strict_catalog=True))


@pytest.mark.parametrize(
    ("edit", "message"),
    [
        (
            ("admissions", "20,2150-02-01 00:00:00", "20,soon"),
            "has a bad admittime: soon",
        ),
        (
            ("admissions", "2150-01-05 12:00:00", "later"),
            "Stay 100 has a bad dischtime: later",
        ),
        (
            ("icustays", "CCU,CCU,2150-01-01 06:00:00", "CCU,CCU,dawn"),
            "Stay 100 has a bad intime: dawn",
        ),
    ],
)
def test_invalid_timestamp_in_eligible_row_fails_before_writing_output(
    build, tmp_path, edit, message
):
    with pytest.raises(Exception, match=message):
        build(edit)
    assert not (tmp_path / "out").exists()


def test_describe_versions_profiles_written_files(spark, tmp_path):
    folder = VersionFolder(str(tmp_path), "filtered", "v3")
    folder.write_dataset(
        spark.sql(
            "SELECT * FROM VALUES (1, 'null', 1), (2, '7', 4) AS t(stay_id, race, lactate)"
        )
    )
    assert_same_rows(
        describe_versions(spark, [folder]),
        [
            ("filtered", "v3", "race", 2, 2, None, 1),
            ("filtered", "v3", "lactate", 3, 2, 2.5, None),
        ],
    )


def test_missing_extract_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingExtractError, match=r"\.csv\.gz or "):
        build_versions(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


@pytest.mark.parametrize("label", ["", "..", "../v1", "a/b", "*"])
def test_rejects_path_unsafe_version_labels(label):
    with pytest.raises(ValueError, match="no valid label"):
        VersionFolder("root", "filtered", label)


def test_bundled_config_matches_defaults():
    config = load_config(Path(__file__).parents[1] / "configs", "v1", "v1")
    assert config == (Version("v1", 0.7), Version("v1", 0.7), Settings())


def test_cli_builds_from_config_files(spark, tmp_path, capsys):
    for stage, content in {
        "preprocessing": "missingness: {threshold: 0}",
        "filtered": "criteria: {missing_rate_threshold: 0.9, minimum_age_years: 19}",
    }.items():
        (tmp_path / stage).mkdir()
        (tmp_path / stage / "v1.yaml").write_text(content)
    path_args = [
        "--data-root",
        write_extracts(tmp_path / "in"),
        "--output-root",
        str(tmp_path / "out"),
    ]
    assert cli.main(["build", *path_args, "--config-root", str(tmp_path)]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert (
        summary["sepsis_stays"],
        summary["missing_threshold"],
        summary["retained_columns"],
    ) == (3, 0.0, 3)


def test_cli_run_honours_config_and_output_root(spark, tmp_path):
    for stage, content in {
        "preprocessing": "{}",
        "filtered": "criteria: {missing_rate_threshold: 0.10}",
    }.items():
        (tmp_path / stage).mkdir()
        (tmp_path / stage / "v7.yaml").write_text(content)
    args = [
        "--data-root",
        write_extracts(tmp_path / "in"),
        "--config-root",
        str(tmp_path),
    ]
    args += [
        "--preprocessing-version",
        "v7",
        "--filtered-version",
        "v7",
        "--output-root",
    ]
    assert cli.main(["build", *args, str(tmp_path / "built")]) == 0
    assert (
        cli.main(
            ["run", "run_summary", "mortality_model", *args, str(tmp_path / "run")]
        )
        == 0
    )

    build_summary = read_summary(tmp_path / "built/filtered/v7")
    assert (build_summary["filtered_version"], build_summary["missing_threshold"]) == (
        "v7",
        0.1,
    )
    assert (
        spark.read.parquet(str(tmp_path / "run/run_summary")).first().asDict()
        == build_summary
    )
    assert read_summary(tmp_path / "run/filtered/v7") == build_summary
    assert (tmp_path / "run/stored/mortality_model/model").is_dir()


def test_cli_reports_missing_extract_in_one_line(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["build", "--data-root", str(tmp_path), "--output-root", str(tmp_path)]
        )
        == 1
    )
    assert capsys.readouterr().err.startswith("stayframe: No extract at ")


def test_cli_audits_extracts_and_runs_jobs(spark, tmp_path):
    input_args = ["--data-root", write_extracts(tmp_path / "in")]
    assert cli.main(["audit", *input_args]) == 0
    assert cli.main(["audit", "--data-root", str(tmp_path)]) == 1
    output_args = [
        "--output-root",
        str(tmp_path),
        "--event-store",
        str(tmp_path / "store"),
    ]
    assert cli.main(["run", "output_features", *input_args, *output_args]) == 0
    output_df = spark.read.parquet(str(tmp_path / "output_features"))
    assert_same_rows(
        output_df, [(100, "urine_output", 2, 200.0), (300, "urine_output", 1, 50.0)]
    )


@pytest.mark.parametrize("staged", [False, True])
def test_cli_supports_custom_time_format(spark, tmp_path, staged):
    day_first_edits = [
        (name, r"(\d{4})-(\d\d)-(\d\d) ", r"\3/\2/\1 ")
        for name in ("events", "icustays", "admissions")
    ]
    args = [
        "--data-root",
        write_extracts(tmp_path / "in", *day_first_edits),
        "--output-root",
        str(tmp_path),
    ]
    args += ["--event-store", str(tmp_path / "store")] if staged else []
    assert cli.main(["build", *args, "--time-format", "dd/MM/yyyy HH:mm:ss"]) == 0
    assert read_dataset(tmp_path / "filtered/v1")["heart_rate"] == [
        "100.0",
        "60.0",
        "70.0",
        "70.0",
    ]


def test_version_diff_compares_cell_by_cell(spark, awkward_study, tmp_path):
    connection = connect_duckdb(awkward_study.extracts.root)
    v2_settings_sql = (
        "SELECT 2 AS min_los_days, 48 AS window_hours, 30 AS threshold_percent"
    )
    (tmp_path / "study_settings.sql").write_text(v2_settings_sql)
    v1, v2 = (
        {
            (row[0], row[3]): row[5] if row[6] is None else row[6]
            for row in connection.sql(query).fetchall()
        }
        for query in (
            sql.load_query("sepsis_dataset"),
            sql.load_query("sepsis_dataset", tmp_path),
        )
    )
    (stays1, columns1), (stays2, columns2) = (
        map(set, zip(*cells, strict=True)) for cells in (v1, v2)
    )
    stay_counts = (len(stays1), len(stays2), len(stays1 & stays2))
    expected = [
        (name, "v1_only" if name in columns1 else "v2_only", *stay_counts, None, None)
        for name in columns1 ^ columns2
    ]
    for name in columns1 & columns2:
        pairs = [(v1[stay, name], v2[stay, name]) for stay in stays1 & stays2]
        if isinstance(pairs[0][0], str):
            expected.append(
                (
                    name,
                    "both",
                    *stay_counts,
                    sum(old != new for old, new in pairs),
                    None,
                )
            )
        else:
            abs_diffs = [abs(old - new) for old, new in pairs if abs(old - new) > 1e-6]
            expected.append(
                (
                    name,
                    "both",
                    *stay_counts,
                    len(abs_diffs),
                    sum(abs_diffs) / len(pairs),
                )
            )

    assert_same_rows(
        dataset_version_diff(spark, awkward_study, output_root=str(tmp_path)), expected
    )
    assert [
        read_summary(tmp_path / "filtered" / label)["sepsis_stays"]
        for label in ("v1", "v2")
    ] == list(stay_counts[:2])


def test_diff_of_empty_versions_reports_static_columns_in_both(spark, empty_study):
    expected = [(name, "both", 0, 0, 0, 0, None) for name in STATIC_COLUMNS]
    assert_same_rows(dataset_version_diff(spark, empty_study), expected)
