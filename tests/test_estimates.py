"""Check error bounds and invariants for jobs without a unique correct result: sketches and case-control matching."""

from __future__ import annotations

from collections import Counter

import pytest

from stayframe.plans.cohort import matched_controls
from stayframe.plans.missingness import approx_imputation_values
from stayframe.plans.quality import approx_item_profile
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_reference_query,
    session_settings,
)


@pytest.fixture(params=["awkward_study", "large_study"])
def study(request):
    return request.getfixturevalue(request.param)


def test_approx_item_profiles_are_within_error_bounds(spark, study):
    events_by_item = (
        run_reference_query(study.extracts.root, "typed_events")
        .to_pandas()
        .groupby(["source", "itemid"])
    )
    profiles = approx_item_profile(spark, study).collect()
    assert len(profiles) == events_by_item.ngroups
    for profile in profiles:
        events = events_by_item.get_group((profile.source, profile.itemid))
        values = events.value.to_numpy()
        distinct_link_count = events.link_id.nunique()
        assert (profile.event_count, profile.min_value, profile.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert abs(profile.link_estimate - distinct_link_count) <= max(
            2, 0.05 * distinct_link_count
        )
        for quantile, estimate in (
            (0.01, profile.p01),
            (0.5, profile.p50),
            (0.99, profile.p99),
        ):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.002
                <= quantile
                <= (values <= estimate).mean() + 0.002
            )


def test_approx_medians_are_within_error_bounds(spark, study):
    values_by_column = (
        run_reference_query(study.extracts.root, "kept_cells")
        .to_pandas()
        .groupby("column_name")
        .num_value
    )
    estimates = approx_imputation_values(spark, study).collect()
    assert len(estimates) == (values_by_column.count() > 0).sum()
    for name, present_count, filled_count, estimate in estimates:
        values = values_by_column.get_group(name)
        assert (present_count, filled_count) == (values.count(), values.isna().sum())
        assert (
            max((values < estimate - 1e-9).sum(), (values > estimate + 1e-9).sum())
            <= 0.505 * present_count
        )


def test_controls_are_matched_within_stratum_without_replacement(spark, study):
    pool = run_reference_query(study.extracts.root, "matching_pool").to_pylist()
    cases, controls = (
        {
            row["stay_id"]: (row["gender"], row["age_decade"])
            for row in pool
            if row["is_case"] == is_case
        }
        for is_case in (True, False)
    )
    case_counts = Counter(cases.values())
    control_counts = Counter(controls.values())

    pairs = matched_controls(spark, study).collect()
    expected = [
        (stay, *stratum, case_counts[stratum], control_counts[stratum])
        for stay, stratum in cases.items()
    ]
    assert_same_rows([pair[:-1] for pair in pairs], expected)
    matched = [pair for pair in pairs if pair.control_stay_id is not None]
    assert all(
        controls[pair.control_stay_id] == cases[pair.stay_id] for pair in matched
    )
    assert (
        len({pair.control_stay_id for pair in matched})
        == len(matched)
        == (case_counts & control_counts).total()
        > 0
    )


def test_matched_controls_are_independent_of_partitioning(spark, awkward_study):
    pairs = matched_controls(spark, awkward_study).collect()
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "3"}
    ):
        assert_same_rows(matched_controls(spark, awkward_study), pairs)
