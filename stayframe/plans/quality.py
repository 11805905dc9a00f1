"""Data quality checks on the source extracts, to run before relying on a dataset built from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayframe.functions.expressions import literal, aliased_exprs
from stayframe.functions.temporal import DAY, SECOND, elapsed_time, elapsed_whole_units
from stayframe.operators.cohort import ADMISSION_KEY
from stayframe.operators.events import parse_valid_events
from stayframe.operators.profiling import (
    ForeignKey,
    find_hot_keys,
    count_orphans,
    find_duplicate_candidates,
    preview,
    find_duplicate_ids,
    table_shapes,
)
from stayframe.operators.quantiles import discrete_quantile, rank_values
from stayframe.operators.rows import join_many_to_one, keep_first, union_all
from stayframe.operators.timelines import mark_overlaps
from stayframe.plans.study import StudyInput, open_study
from stayframe.session import run_concurrently
from stayframe.sources.schemas import (
    CHART_EVENTS,
    ENTITY_KEYS,
    LINE_NO,
    SOURCE_TABLES,
    EventSource,
    TableSpec,
)

FOREIGN_KEYS = (
    ForeignKey("admissions", "subject_id", "patients"),
    ForeignKey("icustays", "hadm_id", "admissions"),
    ForeignKey("diagnoses_icd", "hadm_id", "admissions"),
    ForeignKey("labevents", "hadm_id", "admissions"),
    ForeignKey("chartevents", "stay_id", "icustays"),
    ForeignKey("outputevents", "stay_id", "icustays"),
    ForeignKey("chartevents", "itemid", "d_items"),
    ForeignKey("outputevents", "itemid", "d_items"),
    ForeignKey("labevents", "itemid", "d_labitems"),
)

# Sort by every column so that tied rows are identical and the preview is deterministic.
PREVIEW_ORDER = (
    "storetime",
    "stay_id",
    "itemid",
    "charttime",
    "value",
    "valuenum",
    "valueuom",
    "hadm_id",
    "subject_id",
)

# Maximum allowed difference, in days, between the recorded length of stay and `outtime - intime`.
LOS_TOLERANCE = 0.01

# 2^14 HLL registers give distinct counts a standard error of 0.8%; quantiles have at most 0.1% rank error.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000


def source_preview(
    spark: SparkSession, data: StudyInput, *, rows: int = 5
) -> DataFrame:
    """Return the earliest raw chart events by `storetime`, unmodified."""
    events = open_study(spark, data).extracts.raw(CHART_EVENTS)
    return preview(
        events, [name for name in PREVIEW_ORDER if name in events.columns], rows
    )


def table_counts(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return each source table's row and column counts and exact distinct counts of patients, admissions and stays."""
    extracts = open_study(spark, data).extracts
    id_columns = {
        "patient_count": "subject_id",
        "admission_count": "hadm_id",
        "stay_count": "stay_id",
    }
    return table_shapes(extracts.load(SOURCE_TABLES, extracts.as_delivered), id_columns)


def orphan_keys(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Count the null and orphaned values of each foreign key."""
    extracts = open_study(spark, data).extracts
    return count_orphans(extracts.load(SOURCE_TABLES, extracts.raw), FOREIGN_KEYS)


def duplicate_keys(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Report duplicate patient, admission and stay ids, and the conflicts that keep-first deduplication hides."""
    extracts = open_study(spark, data).extracts

    def find_table_duplicates(table: TableSpec, key: str) -> DataFrame:
        return find_duplicate_ids(extracts.clean(table), key).selectExpr(
            f"{literal(table.name)} AS table_name", "*"
        )

    return union_all(
        run_concurrently(
            spark,
            *[
                partial(find_table_duplicates, table, key)
                for table, key in ENTITY_KEYS.items()
            ],
        )
    )


def duplicate_measurements(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Report duplicated or corrected measurements, with the latest value by `storetime`."""

    def parse_duplicate_candidates(raw: DataFrame, source: EventSource) -> DataFrame:
        # A valid timestamp has only one string representation, so duplicates can be detected before parsing.
        return parse_valid_events(
            find_duplicate_candidates(raw, [source.link, "itemid", "charttime"]), source
        )

    measurement_key = ["source", "link_id", "itemid", "charttime"]
    return (
        open_study(spark, data)
        .over_events(parse_duplicate_candidates)
        .groupBy(*measurement_key, "value")
        .agg(*aliased_exprs(copies="count(*)", entered="max(storetime)"))
        .groupBy(*measurement_key)
        .agg(
            *aliased_exprs(
                row_count="sum(copies)",
                value_count="count(*)",
                min_value="min(value)",
                max_value="max(value)",
                final_value="max(struct(entered, value)).value",
            )
        )
        .filter("row_count > 1")
    )


def stay_time_checks(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Validate ICU stay timestamps and lengths of stay, returning one row per stay and failed check."""
    study = open_study(spark, data)
    stays = join_many_to_one(
        keep_first(study.stays, ["stay_id"], [LINE_NO]),
        keep_first(study.admissions, ADMISSION_KEY, [LINE_NO]),
        ADMISSION_KEY,
        "left",
    ).select(
        "stay_id", *ADMISSION_KEY, "intime", "outtime", "los", "admittime", "dischtime"
    )
    failure_conditions = {
        "missing_time": "intime IS NULL OR outtime IS NULL",
        "backwards": "outtime < intime",
        "missing_los": "los IS NULL",
        "los_mismatch": f"abs(los - timed_los) > {literal(LOS_TOLERANCE)}",
        "outside_admission": "intime < admittime OR outtime > dischtime",
        "overlap": "overlapping",
    }
    stack_args = ", ".join(
        f"{literal(name)}, {condition}"
        for name, condition in failure_conditions.items()
    )
    return (
        mark_overlaps(stays, "subject_id", "stay_id", "intime", "outtime")
        .withColumn("timed_los", elapsed_time("intime", "outtime", DAY))
        .selectExpr(
            "stay_id",
            f"stack({len(failure_conditions)}, {stack_args}) AS (problem, found)",
            *ADMISSION_KEY,
        )
        .filter("found")
        .drop("found")
    )


def charting_delay(
    spark: SparkSession, data: StudyInput, *, late_seconds: int = 86_400
) -> DataFrame:
    """Summarise each item's delay from `charttime` to `storetime`, with exact quantiles in seconds."""
    delays = (
        open_study(spark, data)
        .typed_events()
        .withColumn("delay", elapsed_whole_units("charttime", "storetime", SECOND))
    )
    return (
        rank_values(delays, ["source", "itemid"], "delay")
        .groupBy("source", "itemid")
        .agg(
            *aliased_exprs(
                event_count="sum(frequency)",
                unstored_count="sum(if(value IS NULL, frequency, 0))",
                early_count="sum(if(value < 0, frequency, 0))",
                late_count=f"sum(if(value > {literal(late_seconds)}, frequency, 0))",
            ),
            discrete_quantile(0.5).alias("median_seconds"),
            discrete_quantile(0.99).alias("p99_seconds"),
            *aliased_exprs(max_seconds="max(value)"),
        )
    )


def approx_item_profile(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Estimate each item's distinct `link_id` count and value distribution in one pass that shuffles only sketches."""
    quantiles_sql = (
        f"percentile_approx(value, array(0.01D, 0.5D, 0.99D), {QUANTILE_ACCURACY})"
    )
    return (
        open_study(spark, data)
        .typed_events()
        .groupBy("source", "itemid")
        .agg(
            *aliased_exprs(
                event_count="count(*)",
                link_estimate=f"hll_sketch_estimate(hll_sketch_agg(link_id, {DISTINCT_SKETCH_BITS}))",
                min_value="min(value)",
                p01=f"{quantiles_sql}[0]",
                p50=f"{quantiles_sql}[1]",
                p99=f"{quantiles_sql}[2]",
                max_value="max(value)",
            )
        )
    )


def skewed_stays(
    spark: SparkSession, data: StudyInput, *, share: float = 0.005
) -> DataFrame:
    """Find stays with at least `share` of all chart events, such as those with a monitor feed. Counts are exact."""
    chart_events = open_study(spark, data).extracts.raw(CHART_EVENTS)
    return find_hot_keys(chart_events, "stay_id", share).withColumnRenamed(
        "row_count", "row_estimate"
    )
