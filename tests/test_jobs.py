"""Test each job against its reference SQL query on sample, edge-case and empty input."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from stayframe.jobs import JOBS
from stayframe.plans import sql
from stayframe.plans.study import Study, open_study
from tests.deliveries import generate_edge_case_tables, write_delivery
from tests.support import assert_same_table, run_reference_query, physical_plan

JOBS_WITH_SQL = [name for name in JOBS if (sql.SQL_DIR / f"{name}.sql").exists()]

# These jobs have no unique correct result or need two sets of settings, so they are tested separately.
JOBS_WITHOUT_SQL = [
    "dataset_version_diff",
    "matched_controls",
    "approx_imputation_values",
    "approx_item_profile",
    "similar_stays",
    "sepsis_phenotypes",
    "feature_components",
    "model_imputation",
    "mortality_model",
    "stay_length_model",
    "survival_hazard_ratios",
]

# Jobs whose query plans change when broadcast joins are unavailable and a group is too large for one task.
SIZE_DEPENDENT_JOBS = [
    "sepsis_dataset",
    "signup_window_features",
    "daily_urine_totals",
    "window_feature_stats",
    "cleaned_features",
    "baseline_labs",
    "uncatalogued_items",
    "event_attrition",
    "stay_time_checks",
    "charting_delay",
    "readmissions",
    "unit_occupancy",
    "daily_prediction_dataset",
    "outcome_cube",
    "cohort_characteristics",
    "feature_outcome_screen",
]


def run(name: str, study: Study) -> tuple[DataFrame, pa.Table, pa.Table]:
    result_df = JOBS[name](study.spark, study)
    return (
        result_df,
        result_df.toArrow(),
        run_reference_query(study.extracts.root, name),
    )


def assert_job_result(
    result_df: DataFrame, actual: pa.Table, expected: pa.Table
) -> int:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
    )
    assert_same_table(actual, expected)
    return len(actual)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def delivery(request):
    return request.param


@pytest.fixture(scope="module")
def runs(request, delivery):
    """Yield a future for each selected job. Jobs this small leave most cores idle, so they run concurrently."""
    study = request.getfixturevalue(f"{delivery}_study")
    study.dataset.count()
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case["name"]: pool.submit(run, case["name"], study)
        for case in selected_cases
        if case["delivery"] == delivery
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def unopened_study(spark, tmp_path_factory):
    return open_study(
        spark,
        write_delivery(
            tmp_path_factory.mktemp("unopened"), generate_edge_case_tables(seed=2)
        ),
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITHOUT_SQL if name != "dataset_version_diff"]
)
def test_empty_input_returns_no_rows(name, spark, empty_study):
    assert JOBS[name](spark, empty_study).collect() == []
