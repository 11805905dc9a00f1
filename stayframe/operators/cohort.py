"""Select eligible ICU stays and join them to their admission and patient records.

Each eligibility criterion depends on a single table. Admissions and patients can therefore be
filtered and deduplicated before they are joined, so duplicate rows never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import literal, aliased_exprs, quoted
from stayframe.functions.parsing import parse_timestamp
from stayframe.functions.temporal import DAY, elapsed_time
from stayframe.operators.coding import with_admission_flag
from stayframe.operators.rows import join_many_to_one, join_with_suffix, keep_first
from stayframe.sources.schemas import LINE_NO, SITE, STAYS
from stayframe.workspace import create_small_table

ADMISSION_KEY = ["subject_id", "hadm_id"]
STAY_TIME_COLUMNS = ("intime", "outtime")
ADMISSION_TIME_COLUMNS = ("admittime", "dischtime", "deathtime")

# The flag column that a study uses to mark its cohort.
CONDITION_FLAG = "sepsis_flag"

_DISCHARGE_KNOWN = "dischtime IS NOT NULL AND discharge_location IS NOT NULL"


@dataclass(frozen=True)
class Eligibility:
    """Cohort inclusion criteria. `min_age` is inclusive and `min_los_days` is exclusive."""

    min_age: int = 18
    min_los_days: float = 1
    require_discharge: bool = True

    def patient_test(self) -> Column:
        return F.expr(f"anchor_age >= {literal(self.min_age)}")

    def stay_test(self) -> Column:
        return F.expr(f"los > {literal(self.min_los_days)} AND NOT isnan(los)")

    def admission_test(self) -> Column:
        return F.expr(_DISCHARGE_KNOWN if self.require_discharge else "true")


def select_cohort(
    stays: DataFrame,
    admissions: DataFrame,
    patients: DataFrame,
    eligibility: Eligibility,
    per: Sequence[str] = ("stay_id",),
) -> DataFrame:
    """Return one row per eligible stay, with its admission, patient and length-of-stay columns (in days).

    Eligibility filters run before deduplication: each stay keeps its first eligible row, joined to the
    first eligible admission and patient rows. Conflicting admission and patient column names get the
    suffixes `_adm` and `_pat`. String timestamps are parsed, and an invalid one fails the job only if
    it is in an eligible row.

    Stay columns outside the declared schema always come last. Any whose name conflicts with a column
    derived here gets the suffix `_stay`.
    """
    extra_cols = [
        name for name in stays.columns if name not in STAYS.types and name not in per
    ]
    temp_names = {name: f"_extra_{index}" for index, name in enumerate(extra_cols)}
    suffixes = dict.fromkeys(patients.columns, "_pat") | dict.fromkeys(
        admissions.columns, "_adm"
    )
    stays = stays.toDF(*[temp_names.get(name, name) for name in stays.columns])
    stays = _parse_times(stays.filter(eligibility.stay_test()), STAY_TIME_COLUMNS)
    admissions = _parse_times(
        admissions.filter(eligibility.admission_test()), ADMISSION_TIME_COLUMNS
    )
    patients = patients.filter(eligibility.patient_test())

    # Sort rows with invalid timestamps first, so deduplication can't mask them by keeping a valid duplicate.
    first_admissions = keep_first(
        admissions, ADMISSION_KEY, ["_bad_time DESC", LINE_NO]
    )
    eligible = join_with_suffix(stays, first_admissions, ADMISSION_KEY, "_adm")
    eligible = join_with_suffix(
        eligible,
        keep_first(patients, ["subject_id"], [LINE_NO]),
        ["subject_id"],
        "_pat",
    )
    error = "coalesce(_bad_time, _bad_time_adm)"
    # Line numbers can only repeat in pooled extracts, where the site breaks the tie.
    deduped = keep_first(
        eligible,
        per,
        [f"{error} DESC", LINE_NO, *([temp_names[SITE]] if SITE in temp_names else [])],
    )

    # Catalyst can't push this assertion below the window, so it is never evaluated on ineligible rows.
    validated = deduped.filter(
        f"assert_true({error} IS NULL, concat('Stay ', stay_id, ' has a bad ', {error})) IS NULL"
    )
    return _restore_extra_columns(
        with_stay_lengths(validated.drop("_bad_time", "_bad_time_adm")),
        temp_names,
        suffixes,
    )


def _restore_extra_columns(
    cohort: DataFrame, temp_names: Mapping[str, str], suffixes: Mapping[str, str]
) -> DataFrame:
    """Restore the original names of the columns in `temp_names`, adding `suffixes` to conflicting columns."""
    if not temp_names:
        return cohort
    base_cols = [name for name in cohort.columns if name not in temp_names.values()]
    extra_names = {name.lower() for name in temp_names}
    output_names = [
        name + suffixes.get(name, "") if name.lower() in extra_names else name
        for name in base_cols
    ]
    for name in temp_names:
        while name.lower() in {*map(str.lower, output_names), CONDITION_FLAG}:
            name += "_stay"
        output_names.append(name)
    return cohort.selectExpr(*map(quoted, base_cols), *temp_names.values()).toDF(
        *output_names
    )


def with_stay_lengths(stays: DataFrame) -> DataFrame:
    """Add the recorded ICU length of stay and the hospital one, which is negative if discharge precedes admission."""
    return stays.withColumns(
        {
            "icu_los_days": F.col("los"),
            "hospital_los_days": elapsed_time("admittime", "dischtime", DAY),
        }
    )


def _parse_times(df: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    """Parse the string columns in `time_cols` as timestamps, recording the first parse failure in `_bad_time`."""
    parsed = {
        name: parse_timestamp(name)
        for name, dtype in df.dtypes
        if name in time_cols and dtype == "string"
    }
    errors = [
        F.when(timestamp.isNull(), F.concat(F.lit(f"{name}: "), name))
        for name, timestamp in parsed.items()
    ]
    return df.withColumns(
        {**parsed, "_bad_time": F.coalesce(*errors, F.expr("string(NULL)"))}
    )


def _with_best_case_eligibility(
    stays: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Add each stay's admission and patient fields, aggregated so a criterion passes if any duplicate row meets it."""
    admission_summary = admissions.groupBy(*ADMISSION_KEY).agg(
        *aliased_exprs(
            has_dischtime="bool_or(dischtime IS NOT NULL)",
            has_discharge=f"bool_or({_DISCHARGE_KNOWN})",
            first_outcome=f"min_by(hospital_expire_flag, {LINE_NO})",
            first_discharged_outcome=f"min_by(hospital_expire_flag, {LINE_NO}) FILTER (WHERE {_DISCHARGE_KNOWN})",
        )
    )
    max_ages = patients.groupBy("subject_id").agg(
        *aliased_exprs(anchor_age="max(anchor_age)")
    )
    df = stays.filter("stay_id IS NOT NULL").select(
        LINE_NO, "stay_id", *ADMISSION_KEY, "los"
    )
    df = join_many_to_one(df, admission_summary, ADMISSION_KEY, "left")
    return join_many_to_one(df, max_ages, ["subject_id"], "left")


def compute_attrition(
    stays: DataFrame,
    admissions: DataFrame,
    patients: DataFrame,
    admission_ids: DataFrame,
    eligibility: Eligibility,
    condition: str,
) -> DataFrame:
    """Count the stays and patients remaining after each successive eligibility criterion.

    `admission_ids` contains the `hadm_id` values of the admissions with the condition.
    """
    discharge_optional = F.lit(not eligibility.require_discharge)
    criteria = {
        "all_stays": F.lit(True),
        "admission": F.col("has_dischtime").isNotNull(),
        condition: F.col("flagged"),
        "adult": eligibility.patient_test(),
        "stay_length": eligibility.stay_test(),
        "discharge_time": discharge_optional | F.col("has_dischtime"),
        "discharge_location": discharge_optional | F.col("has_discharge"),
    }
    pass_flags = F.array(
        *[predicate.eqNullSafe(True) for predicate in criteria.values()], F.lit(False)
    )
    max_steps_passed = (
        with_admission_flag(
            _with_best_case_eligibility(stays, admissions, patients),
            admission_ids,
            "flagged",
        )
        .withColumn("passed", F.array_position(pass_flags, False) - 1)
        .selectExpr(
            "passed", "stack(2, true, stay_id, false, subject_id) AS (is_stay, id)"
        )
        .filter("id IS NOT NULL")
        .groupBy("is_stay", "id")
        .agg(*aliased_exprs(passed="max(passed)"))
    )
    step_exprs = [
        f"""struct({step_no} AS step_no, {literal(name)} AS step_name,
                   count_if(is_stay AND passed >= {step_no}) AS stay_count,
                   count_if(NOT is_stay AND passed >= {step_no}) AS patient_count,
                   count_if(is_stay AND passed = {step_no - 1}) AS stays_lost)"""
        for step_no, name in enumerate(criteria, start=1)
    ]
    return max_steps_passed.selectExpr(
        f"array({', '.join(step_exprs)}) AS steps"
    ).selectExpr("inline(steps)")


def compute_sensitivity(
    stays: DataFrame,
    admissions: DataFrame,
    patients: DataFrame,
    variants: Sequence[Eligibility],
) -> DataFrame:
    """Count the stays, patients and deaths in each eligibility variant's cohort, in a single pass."""

    def evaluate_variant(variant: Eligibility) -> Column:
        admission_filter = (
            "has_discharge"
            if variant.require_discharge
            else "has_discharge IS NOT NULL"
        )
        outcome_col = (
            "first_discharged_outcome" if variant.require_discharge else "first_outcome"
        )
        eligible = (
            variant.stay_test() & variant.patient_test() & F.expr(admission_filter)
        )
        return F.struct(eligible.alias("eligible"), *aliased_exprs(outcome=outcome_col))

    variant_results = F.array(*map(evaluate_variant, variants))
    eligible_stays = (
        _with_best_case_eligibility(stays, admissions, patients)
        .select(
            LINE_NO,
            "stay_id",
            "subject_id",
            F.posexplode(variant_results).alias("variant", "verdict"),
        )
        .filter("verdict.eligible")
        .selectExpr("variant", "stay_id", LINE_NO, "subject_id", "verdict.outcome")
    )
    counts = (
        keep_first(eligible_stays, ["variant", "stay_id"], [LINE_NO])
        .groupBy("variant")
        .agg(
            *aliased_exprs(
                stay_count="count(*)",
                patient_count="count(DISTINCT subject_id)",
                death_count="count_if(outcome = 1)",
            )
        )
    )
    variants_df = create_small_table(
        stays.sparkSession,
        [
            (index, v.min_age, float(v.min_los_days), v.require_discharge)
            for index, v in enumerate(variants)
        ],
        "variant int, min_age int, min_los_days double, require_discharge boolean",
    )
    return variants_df.join(counts, "variant", "left").drop("variant").fillna(0)
