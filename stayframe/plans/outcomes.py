"""Clinical outcomes for cohort stays: organ dysfunction, kidney injury, readmission and mortality."""

from __future__ import annotations

import math
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import literal, aliased_exprs
from stayframe.functions.parsing import parse_date
from stayframe.functions.temporal import (
    DAY,
    HOUR,
    MICROSECOND,
    elapsed_time,
    shift_time,
)
from stayframe.functions.text import MISSING_CATEGORY, to_category
from stayframe.models.hazards import fit_hazards
from stayframe.models.scaling import fit_scaler
from stayframe.operators.catalog import find_items_by_label
from stayframe.operators.events import parse_valid_events
from stayframe.operators.features import Feature
from stayframe.operators.occupancy import compute_occupancy
from stayframe.operators.quantiles import median, rank_values
from stayframe.operators.rows import join_null_safe, keep_first, union_all
from stayframe.operators.timelines import asof_join_forward, build_survival_table
from stayframe.operators.windows import window_extremes
from stayframe.plans.study import StudyInput, open_study
from stayframe.session import run_concurrently
from stayframe.sources.schemas import CHART, LAB, LINE_NO
from stayframe.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    create_small_table,
)


class OrganScale(NamedTuple):
    """Scores an organ by the number of `limits` its worst reading reaches (or falls below, if `low_is_worse`)."""

    feature: Feature
    limits: tuple[float, ...]
    low_is_worse: bool = False

    def score(self) -> str:
        worst_value_sql = _feature_aggregate_sql(
            "min" if self.low_is_worse else "max", self.feature
        )
        return " + ".join(
            f"int({worst_value_sql} {'<' if self.low_is_worse else '>='} {literal(limit)})"
            for limit in self.limits
        )


# SOFA score thresholds (Vincent et al., 1996) for the organs that can be scored from measurements alone.
ORGAN_SCALES = {
    "clotting": OrganScale(
        Feature("lab", "platelets"), (150, 100, 50, 20), low_is_worse=True
    ),
    "liver": OrganScale(Feature("lab", "bilirubin_total"), (1.2, 2, 6, 12)),
    "kidney": OrganScale(Feature("lab", "creatinine"), (1.2, 2, 3.5, 5)),
    "circulation": OrganScale(
        Feature("chart", "mean_arterial_pressure"), (70,), low_is_worse=True
    ),
}
CHARTED_SCORE = Feature("chart", "sofa_score")

# KDIGO (2012) criterion for acute kidney injury: a creatinine rise of at least 0.3 mg/dL within 48 hours.
CREATININE_RISE = 0.3
CREATININE_LOOKBACK = timedelta(hours=48)

CUBE_DIMENSIONS = ("first_careunit", "admission_type", "anchor_year_group")

_HAZARD_SCHEMA = """column_name string, coefficient double, hazard_ratio double, std_error double,
                    patient_count bigint, death_count bigint"""


def _feature_aggregate_sql(agg_function: str, feature: Feature) -> str:
    predicate = (
        f"source = {literal(feature.source)} AND feature_name = {literal(feature.name)}"
    )
    return f"{agg_function}(value) FILTER (WHERE {predicate})"


def organ_dysfunction_scores(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Score each cohort stay's organs from its worst first-day readings. Organs without readings get a null score."""
    study = open_study(spark, data)
    feature_names = [
        CHARTED_SCORE.name,
        *[scale.feature.name for scale in ORGAN_SCALES.values()],
    ]
    scores = (
        study.readings([CHART, LAB], feature_names)
        .groupBy("stay_id")
        .agg(
            *aliased_exprs(
                **{organ: scale.score() for organ, scale in ORGAN_SCALES.items()}
            ),
            *aliased_exprs(charted_score=_feature_aggregate_sql("max", CHARTED_SCORE)),
        )
    )
    total_sql = " + ".join(f"coalesce({organ}, 0)" for organ in ORGAN_SCALES)
    return study.timed_stays.frame.join(scores, "stay_id", "left").selectExpr(
        "stay_id",
        *ORGAN_SCALES,
        f"if(coalesce({', '.join(ORGAN_SCALES)}) IS NULL, NULL, {total_sql}) AS total_score",
        "charted_score",
    )


def kidney_injury_onset(
    spark: SparkSession, data: StudyInput, *, follow_up: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find each cohort stay's first KDIGO creatinine rise and flag whether it occurred after the feature window.

    Each result's baseline is the lowest earlier value from the same admission within the lookback window.
    """
    study = open_study(spark, data)
    cohort, creatinine_items = run_concurrently(
        spark,
        lambda: study.timed_stays,
        lambda: materialize_lookup_table(
            find_items_by_label(study.extracts.clean(LAB.dictionary), "creatinine")
        ),
    )
    raw_events = cohort.prefilter(
        study.extracts.raw(LAB.table).join(creatinine_items, "itemid", "left_semi"),
        "hadm_id",
    )
    lab_results = materialize(
        parse_valid_events(raw_events, LAB)
        .groupBy("hadm_id", "charttime")
        .agg(*aliased_exprs(low="min(value)", high="max(value)"))
    )
    with_baseline = window_extremes(
        lab_results.withColumn(
            "earliest", shift_time("charttime", -CREATININE_LOOKBACK)
        ),
        lab_results,
        ["hadm_id"],
        start="earliest",
        length=CREATININE_LOOKBACK - MICROSECOND,
        time="charttime",
        lowest={"baseline": F.col("low")},
    )
    onset_sql = f"""if(round(high - baseline, 6) >= {literal(CREATININE_RISE)},
                  struct(charttime AS onset_time, high AS onset_value, baseline AS baseline_value), NULL)"""
    with_onset = window_extremes(
        cohort.frame.select("stay_id", "hadm_id", "intime"),
        with_baseline,
        ["hadm_id"],
        start="intime",
        length=follow_up,
        time="charttime",
        lowest={"first_test": F.col("charttime"), "onset": F.expr(onset_sql)},
    )
    after_window = F.col("onset.onset_time") > shift_time(
        "intime", study.settings.window
    )
    return with_onset.select(
        "stay_id",
        *aliased_exprs(tested="first_test IS NOT NULL"),
        "onset.*",
        after_window.alias("after_first_day"),
    )


def readmissions(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Find the patient's next ICU stay and hospital admission after each cohort stay, including non-cohort ones."""
    study = open_study(spark, data)
    admit_events = union_all(
        keep_first(df, [key], [LINE_NO]).select(
            "subject_id", *aliased_exprs(in_icu=in_icu, id=key, time=start_col)
        )
        for df, in_icu, key, start_col in (
            (study.stays, "true", "stay_id", "intime"),
            (study.admissions, "false", "hadm_id", "admittime"),
        )
    )
    discharge_events = study.cohort.selectExpr(
        "stay_id",
        "subject_id",
        "stack(2, true, stay_id, outtime, false, hadm_id, dischtime) AS (in_icu, id, time)",
    )
    return (
        asof_join_forward(discharge_events, admit_events, ["subject_id", "in_icu"])
        .withColumns(
            {
                "hours": elapsed_time("time", "next_time", HOUR),
                "days": elapsed_time("time", "next_time", DAY),
            }
        )
        .groupBy("stay_id", "subject_id")
        .agg(
            *aliased_exprs(
                next_stay_id="max(next_id) FILTER (WHERE in_icu)",
                hours_to_next_stay="max(hours) FILTER (WHERE in_icu)",
                next_hadm_id="max(next_id) FILTER (WHERE NOT in_icu)",
                days_to_next_admission="max(days) FILTER (WHERE NOT in_icu)",
            )
        )
        .withColumn("readmitted_30d", F.expr("(days_to_next_admission <= 30) IS TRUE"))
    )


def _patient_follow_up(cohort: DataFrame) -> DataFrame:
    """Return each patient's first stay, its care unit and days from `intime` to death, excluding earlier deaths."""
    care_unit = (
        to_category("first_careunit")
        if "first_careunit" in cohort.columns
        else F.lit(MISSING_CATEGORY)
    )
    patients = keep_first(
        cohort.filter("intime IS NOT NULL"), ["subject_id"], ["intime", "stay_id"]
    ).select(
        "stay_id",
        care_unit.alias("first_careunit"),
        F.datediff(parse_date("dod"), F.to_date("intime")).alias("death_day"),
    )
    return patients.filter("death_day IS NULL OR death_day >= 0")


def survival_curve(
    spark: SparkSession, data: StudyInput, *, days: int = 90
) -> DataFrame:
    """Compute survival by care unit over `days` days from the start of each patient's first cohort stay."""
    return build_survival_table(
        _patient_follow_up(open_study(spark, data).cohort),
        "first_careunit",
        "death_day",
        days,
    )


def survival_hazard_ratios(
    spark: SparkSession, data: StudyInput, *, days: int = 90
) -> DataFrame:
    """Estimate adjusted mortality hazard ratios per standard deviation of age and of each first-day feature.

    Uses the same patients as `survival_curve`. Predictors with zero variance among them are excluded.
    """
    study = open_study(spark, data)
    imputed = study.imputed
    outcomes = _patient_follow_up(study.stored_cohort.frame).selectExpr(
        "stay_id", "death_day AS _death_day"
    )
    died_sql = f"(_death_day <= {days}) IS TRUE"
    patients, counts = materialize_with_metrics(
        imputed.join(outcomes, "stay_id"),
        *aliased_exprs(patients="count(*)", deaths=f"count_if({died_sql})"),
    )
    predictors = [
        name
        for name in ("anchor_age", *study.kept_features)
        if name in study.imputation.columns
    ]
    scaler = fit_scaler(patients, predictors)
    rows = []
    if scaler.axes:
        outcome_cols = aliased_exprs(day=f"least(_death_day, {days})", died=died_sql)
        subjects = patients.select(scaler.vector().alias("vector"), *outcome_cols)
        fit = fit_hazards(materialize(subjects), len(scaler.axes), days)
        rows = [
            (
                axis.feature_name,
                coefficient,
                math.exp(coefficient),
                std_error,
                counts["patients"],
                counts["deaths"],
            )
            for axis, coefficient, std_error in zip(scaler.axes, *fit, strict=True)
        ]
    return create_small_table(spark, rows, _HAZARD_SCHEMA)


def unit_occupancy(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Count other ICU stays (cohort or not) in each cohort stay's unit at admission and during its feature window."""
    study = open_study(spark, data)
    all_stays = study.first_stay_rows.select(
        "stay_id", "first_careunit", "intime", "outtime"
    )
    cohort_stays = materialize(
        study.cohort.select("stay_id", "first_careunit", "intime").toDF(
            "id", "place", "start"
        )
    )
    occupancy = compute_occupancy(
        cohort_stays,
        all_stays.toDF("id", "place", "start", "end"),
        study.settings.window,
    )
    return occupancy.withColumnsRenamed({"id": "stay_id", "place": "first_careunit"})


def outcome_cube(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Aggregate cohort size, mortality and length of stay by care unit, admission type and year group, with subtotals.

    `level` is the grouping ID: each set bit marks a rolled-up dimension, which is null in that row.
    """
    dimensions = [to_category(name).alias(name) for name in CUBE_DIMENSIONS]
    measures = (
        "subject_id",
        "hospital_expire_flag",
        "icu_los_days",
        "hospital_los_days",
    )
    stays, stay_count = materialize_with_count(
        open_study(spark, data).cohort.select(*dimensions, *measures)
    )
    keys = ["level", *CUBE_DIMENSIONS]
    aggregates = stays.cube(*CUBE_DIMENSIONS).agg(
        *aliased_exprs(
            level="int(grouping_id())",
            stay_count="count(*)",
            patient_count="count(DISTINCT subject_id)",
            known_count="count_if(hospital_expire_flag IN (0, 1))",
            death_count="count_if(hospital_expire_flag = 1)",
            mean_hospital_days="avg(hospital_los_days)",
        )
    )
    # The median uses distributed ranking, which can't run as a cube aggregate, so expand the grouping sets explicitly.
    expanded_stays = stays.selectExpr(
        "*", f"explode(sequence(0, {2 ** len(CUBE_DIMENSIONS) - 1})) AS level"
    ).selectExpr(
        "level",
        "icu_los_days",
        *[
            f"if(bit_get(level, {bit}) = 0, {name}, NULL) AS {name}"
            for bit, name in enumerate(CUBE_DIMENSIONS[::-1])
        ],
    )
    ranked = rank_values(
        expanded_stays, keys, "icu_los_days", max_group_rows=stay_count
    )
    medians = ranked.groupBy(*keys).agg(median().alias("median_icu_days"))
    return join_null_safe(aggregates, medians, keys).selectExpr(
        *keys,
        *("stay_count", "patient_count", "known_count", "death_count"),
        "try_divide(death_count, known_count) AS mortality",
        "median_icu_days",
        "mean_hospital_days",
    )
