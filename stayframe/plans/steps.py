"""Intermediate tables of a dataset build, one per step, for tracing a stay or value through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.parsing import finite_or_null, parse_event_time, parse_number
from stayframe.functions.text import normalise_code
from stayframe.operators.catalog import match_labels, filter_numeric_entries
from stayframe.operators.coding import CODE_KEY, filter_diagnoses, filter_by_admissions
from stayframe.operators.cohort import ADMISSION_KEY, select_cohort
from stayframe.operators.events import parse_events, parse_valid_events
from stayframe.operators.missing import exact_medians
from stayframe.operators.reshape import unpivot_mixed
from stayframe.operators.rows import join_with_suffix, keep_first
from stayframe.operators.windows import with_window_bounds
from stayframe.plans.sepsis import ID_COLUMNS
from stayframe.plans.study import StudyInput, Study, open_study
from stayframe.sources.schemas import CHART, LAB, LINE_NO, OUTPUT, EventSource
from stayframe.workspace import materialize_lookup_table, create_small_table

_DIAGNOSIS_COLUMNS = ("hadm_id", "seq_num", *CODE_KEY)
_ITEM_KEY = ["source", "itemid"]


def normalised_codes(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return each distinct raw diagnosis code, its normalised form used for prefix matching, and its row count."""
    code_counts = (
        open_study(spark, data)
        .diagnoses.groupBy("icd_code")
        .agg(*aliased_exprs(row_count="count(*)"))
    )
    return code_counts.select(
        "icd_code", normalise_code("icd_code").alias("code"), "row_count"
    )


def titled_diagnoses(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Join each diagnosis to a possibly empty array of the dictionary titles for its raw code and version."""
    study = open_study(spark, data)
    titles = study.titles.groupBy(*CODE_KEY).agg(
        *aliased_exprs(titles="sort_array(collect_set(long_title))")
    )
    joined = study.diagnoses.join(materialize_lookup_table(titles), CODE_KEY, "left")
    return joined.selectExpr(*_DIAGNOSIS_COLUMNS, "coalesce(titles, array()) AS titles")


def _filter_matching_diagnoses(study: Study, predicate: str) -> DataFrame:
    return (
        filter_diagnoses(study.diagnoses, study.titles, study.settings.condition)
        .filter(predicate)
        .select(*_DIAGNOSIS_COLUMNS)
    )


def diagnoses_matching_prefix(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the diagnoses that match the study's condition by code prefix."""
    return _filter_matching_diagnoses(open_study(spark, data), "by_code")


def diagnoses_matching_title(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the diagnoses that match the study's condition by a phrase in their title."""
    return _filter_matching_diagnoses(open_study(spark, data), "by_title")


def flagged_stay_rows(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the stay rows of flagged admissions, regardless of eligibility."""
    study = open_study(spark, data)
    return filter_by_admissions(study.stays, study.flagged_admissions)


def first_stay_rows(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Deduplicate stays by `stay_id`, keeping the first row in file order."""
    return keep_first(open_study(spark, data).stays, ["stay_id"], [LINE_NO])


def stays_with_admissions(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Inner join stay rows to the first row of their admission."""
    study = open_study(spark, data)
    return join_with_suffix(
        study.stays,
        keep_first(study.admissions, ADMISSION_KEY, [LINE_NO]),
        ADMISSION_KEY,
        "_adm",
    )


def stays_with_patients(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Left join stay rows to the first row of their patient, leaving nulls for unknown patients."""
    study = open_study(spark, data)
    patients = keep_first(study.patients, ["subject_id"], [LINE_NO])
    return join_with_suffix(study.stays, patients, ["subject_id"], "_pat", "left")


def eligible_stays(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the stays that meet the age, length-of-stay and discharge criteria, regardless of diagnosis."""
    study = open_study(spark, data)
    eligible = select_cohort(
        study.stays, study.admissions, study.patients, study.settings.eligibility
    )
    return eligible.select(
        *ID_COLUMNS, "anchor_age", "los", "dischtime", "discharge_location"
    )


def stay_lengths(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return each cohort stay's admission and discharge times, and its hospital and ICU length of stay in days."""
    cohort = open_study(spark, data).cohort
    return cohort.select(
        "stay_id", "admittime", "dischtime", "hospital_los_days", "icu_los_days"
    )


def static_table(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the dataset's leading ID, demographic and outcome columns."""
    study = open_study(spark, data)
    return study.cohort.selectExpr(*ID_COLUMNS, *study.static_columns)


def stay_windows(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the inclusive bounds of each cohort stay's feature window."""
    study = open_study(spark, data)
    windows = with_window_bounds(study.cohort, "intime", study.settings.window)
    return windows.select("stay_id", "hadm_id", "window_start", "window_end")


def _count_events_by_item(study: Study) -> DataFrame:
    return (
        study.raw_events()
        .groupBy(*_ITEM_KEY)
        .agg(*aliased_exprs(event_count="count(*)"))
    )


def numeric_item_usage(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Count events per observed numeric item. Only numeric items are matched against the feature rules."""
    study = open_study(spark, data)
    return _count_events_by_item(study).join(
        filter_numeric_entries(study.dictionaries), _ITEM_KEY, "left_semi"
    )


def pattern_hits(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Count the items and events matched by each rule pattern. Patterns with no matches get zero counts."""
    study = open_study(spark, data)
    rule_key = ["source", "feature_name", "pattern"]
    matches = (
        match_labels(study.dictionaries, study.rules)
        .select("itemid", *rule_key)
        .distinct()
    )
    return (
        study.rules.select(*rule_key)
        .distinct()
        .join(
            matches.join(_count_events_by_item(study), _ITEM_KEY, "left"),
            rule_key,
            "left",
        )
        .groupBy(*rule_key)
        .agg(
            *aliased_exprs(
                item_count="count(itemid)", event_count="coalesce(sum(event_count), 0)"
            )
        )
    )


def parsed_times(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return each distinct raw event time string with its parsed timestamp and row count."""
    events = open_study(spark, data).raw_events()
    time_counts = events.groupBy(*aliased_exprs(time_text="charttime")).agg(
        *aliased_exprs(row_count="count(*)")
    )
    return time_counts.select(
        "time_text", parse_event_time("time_text").alias("charttime"), "row_count"
    )


def parsed_volumes(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return each distinct raw output volume string with its parsed value and row count."""
    raw = open_study(spark, data).extracts.raw(OUTPUT.table)
    value_counts = raw.groupBy(*aliased_exprs(value_text=OUTPUT.number)).agg(
        *aliased_exprs(row_count="count(*)")
    )
    parsed = value_counts.select(
        "value_text", parse_number("value_text").alias("value"), "row_count"
    )
    return parsed.withColumn("value", finite_or_null("value"))


def stacked_events(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Union all rows of the three event tables, with invalid times and values set to null."""
    return (
        open_study(spark, data)
        .over_events(parse_events)
        .select("source", "link_id", "itemid", "charttime", "value")
    )


def catalogued_events(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return one row per valid event and feature it maps to, before the join to stays."""
    study = open_study(spark, data)
    catalog = study.catalog
    events = study.over_events(
        lambda raw, source: parse_valid_events(
            catalog.label_events(raw, source.name), source
        )
    )
    return events.select(
        "source", "link_id", "itemid", "feature_name", "charttime", "value"
    )


def _events_in_window(study: Study, source: EventSource) -> DataFrame:
    return study.timed_stays.events_within(
        study.extracts.raw(source.table), source, study.settings.window
    )


def chart_events_in_window(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the valid chart events within their cohort stay's window, including uncatalogued items."""
    return _events_in_window(open_study(spark, data), CHART).select(
        "stay_id", "itemid", "charttime", "value"
    )


def lab_events_in_window(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Join valid lab results, catalogued or not, to each cohort stay of their admission whose window contains them."""
    return _events_in_window(open_study(spark, data), LAB).select(
        "stay_id", "hadm_id", "itemid", "charttime", "value"
    )


def feature_means(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the count and mean per cohort stay, source and feature, before source precedence is applied."""
    return open_study(spark, data).means()


def feature_suppliers(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the selected source of each observed feature and the number of stays with a non-null value."""
    table = open_study(spark, data).feature_table
    rows = [
        (name, source, table.completeness.present[name])
        for source, name in table.features
    ]
    return create_small_table(
        spark, rows, "feature_name string, source string, stay_count bigint"
    )


def candidate_cells(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Unpivot the static columns and observed features, before pruning and imputation."""
    table = open_study(spark, data).feature_table
    return unpivot_mixed(
        table.frame, ["stay_id"], list(table.completeness.present)
    ).drop("column_no")


def kept_cells(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Unpivot the columns retained after pruning, before missing values are imputed."""
    study = open_study(spark, data)
    retained_columns = study.feature_table.completeness.kept(
        study.settings.missing_threshold
    )
    return unpivot_mixed(study.feature_table.frame, ["stay_id"], retained_columns).drop(
        "column_no"
    )


def column_medians(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compute the exact median of every numeric candidate column, including sparse ones."""
    table = open_study(spark, data).feature_table
    numeric_columns = [
        name
        for name, dtype in table.frame.dtypes
        if name in table.completeness.present and dtype != "string"
    ]
    return exact_medians(table.frame, numeric_columns, table.completeness.rows)


def imputed_cells(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the dataset cells that were missing, with their imputed values."""
    study = open_study(spark, data)
    cells = study.imputation.filled_cells(study.feature_table.frame, ["stay_id"])
    return cells.filter("was_missing").drop("was_missing")
