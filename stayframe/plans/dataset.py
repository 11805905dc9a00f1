"""Build, write and compare versions of the analysis dataset."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stayframe.functions.expressions import (
    field,
    literal,
    aliased_exprs,
    is_in,
    string_array_sql,
)
from stayframe.functions.text import MISSING_CATEGORY
from stayframe.operators.cohort import Eligibility
from stayframe.operators.reshape import to_wide_table, unpivot_mixed
from stayframe.operators.rows import union_all
from stayframe.plans.sepsis import ID_COLUMNS, TEXT_COLUMNS
from stayframe.plans.study import StudyInput, Settings, Study, open_study
from stayframe.session import run_concurrently
from stayframe.sources.extracts import Extracts, open_extracts
from stayframe.sources.versions import FILTERED, PREPROCESSING, VersionFolder
from stayframe.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

# Stricter settings for a second version: longer stays, a 48-hour window and fewer imputed values.
TWO_DAY_SETTINGS = Settings(
    eligibility=Eligibility(min_los_days=2), window_hours=48, missing_threshold=0.30
)

# Absolute tolerance within which numeric values count as unchanged between versions.
CHANGE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Version:
    """A stage's version label and optional missing-rate threshold override."""

    label: str = "v1"
    missing_threshold: float | None = None


def resolve_settings(
    preprocessing: Version, filtered: Version, settings: Settings
) -> Settings:
    """Return `settings` with the missing-rate threshold overridden by `preprocessing`, or else `filtered`, if set."""
    thresholds = (
        preprocessing.missing_threshold,
        filtered.missing_threshold,
        settings.missing_threshold,
    )
    return replace(
        settings,
        missing_threshold=next(value for value in thresholds if value is not None),
    )


@dataclass(frozen=True)
class DatasetBuild:
    """The result of a build: the cohort, the written wide table, a one-row summary and the source study."""

    cohort: DataFrame
    dataset: DataFrame
    summary: DataFrame
    study: Study


def summarise_build(
    study: Study, preprocessing_version: str, filtered_version: str
) -> DataFrame:
    """Return a one-row build summary: versions, cohort size, table shape and dropped columns."""
    table = study.feature_table
    threshold = study.settings.missing_threshold
    dropped_columns = table.completeness.sparse(threshold)
    return table.frame.agg(
        *aliased_exprs(
            preprocessing_version=literal(preprocessing_version),
            filtered_version=literal(filtered_version),
            sepsis_patients="count(DISTINCT subject_id)",
            sepsis_stays="count(stay_id)",
            retained_rows="count(*)",
            retained_columns=f"bigint({len(ID_COLUMNS) + len(table.completeness.kept(threshold))})",
            dropped_columns_missing_threshold=string_array_sql(dropped_columns),
            missing_threshold=literal(float(threshold)),
            feature_count_before_filter=f"bigint({len(table.features)})",
        )
    )


def publish(
    study: Study,
    output_root: str,
    preprocessing_version: str = "v1",
    filtered_version: str = "v1",
) -> DatasetBuild:
    """Build a study's dataset and write it to both stages, with the summary alongside the filtered table.

    Everything is computed before the first write, so invalid input leaves existing output intact.
    """
    preprocessing = VersionFolder(output_root, PREPROCESSING, preprocessing_version)
    filtered = VersionFolder(output_root, FILTERED, filtered_version)
    run_concurrently(
        study.spark,
        lambda: study.stored_cohort,
        lambda: study.catalog.report_conflicts(strict=study.settings.strict_catalog),
    )
    dataset = study.dataset
    run_concurrently(
        study.spark,
        lambda: preprocessing.write_dataset(dataset),
        lambda: filtered.write_dataset(dataset),
        lambda: filtered.write_summary(
            summarise_build(study, preprocessing_version, filtered_version)
        ),
    )
    return DatasetBuild(
        study.stored_cohort.frame, dataset, filtered.read_summary(study.spark), study
    )


def build_versions(
    spark: SparkSession,
    data_root: str | Extracts,
    output_root: str,
    preprocessing: Version = Version(),
    filtered: Version = Version(),
    *,
    settings: Settings = Settings(),
    rules: DataFrame | None = None,
    reuse: DatasetBuild | None = None,
) -> DatasetBuild:
    """Read the delivery under `data_root` and write the preprocessing and filtered versions under `output_root`.

    The missing-rate threshold comes from `preprocessing`, then `filtered`, then `settings`, in order of precedence.
    A rerun, including after an interruption, overwrites only these two versions.

    `reuse` is a previous build from this session; the input files must not have changed since. If it has
    the same delivery, `rules` and settings apart from the threshold, its cohort and features are reused
    without rereading the extracts. Otherwise it is ignored.
    """
    study = Study(
        open_extracts(spark, data_root),
        resolve_settings(preprocessing, filtered, settings),
        rules,
    )
    if reuse is not None and reuse.study.same_but_for_threshold(study):
        study = reuse.study.with_threshold(study.settings.missing_threshold)
    build = publish(study, output_root, preprocessing.label, filtered.label)
    logger.info(
        "Saved %(retained_rows)d rows and %(retained_columns)d columns "
        "for %(sepsis_stays)d stays of %(sepsis_patients)d patients",
        build.summary.first().asDict(),
    )
    return build


def sepsis_dataset(
    spark: SparkSession,
    data: StudyInput,
    *,
    missing_threshold: float | None = None,
    preprocessing_version: str = "v1",
    filtered_version: str = "v1",
    output_root: str | None = None,
) -> DataFrame:
    """Run the full pipeline: select the cohort, compute first-day means, drop sparse columns, impute and write.

    The written table is wide, with a data-dependent schema. Returns the same values in long format
    with a fixed schema, one row per stay and retained column.
    """
    study = open_study(spark, data)
    if missing_threshold is not None:
        study = study.with_threshold(missing_threshold)
    build = publish(
        study,
        resolve_output_folder(spark, output_root, "dataset"),
        preprocessing_version,
        filtered_version,
    )
    return unpivot_mixed(
        to_wide_table(build.dataset), ID_COLUMNS, study.imputation.columns
    )


def run_summary(
    spark: SparkSession,
    data: StudyInput,
    *,
    preprocessing_version: str = "v1",
    filtered_version: str = "v1",
    output_root: str | None = None,
) -> DataFrame:
    """Write the build summary to the filtered version's folder and read it back."""
    folder = VersionFolder(
        resolve_output_folder(spark, output_root, "dataset"), FILTERED, filtered_version
    )
    folder.write_summary(
        summarise_build(
            open_study(spark, data), preprocessing_version, filtered_version
        )
    )
    return folder.read_summary(spark)


def describe_versions(
    spark: SparkSession, folders: Sequence[VersionFolder]
) -> DataFrame:
    """Profile each column of the written datasets: position, row count, and mean (numeric) or imputed count (text)."""

    def read_unpivoted(folder: VersionFolder) -> DataFrame:
        table = folder.read_dataset(spark)
        value_columns = [name for name in table.columns if name not in ID_COLUMNS]
        version_columns = aliased_exprs(
            stage=literal(folder.stage), version=literal(folder.version)
        )
        is_text = is_in("column_name", TEXT_COLUMNS).alias("is_text")
        return unpivot_mixed(to_wide_table(table), [], value_columns).select(
            *version_columns, "*", is_text
        )

    return (
        union_all(map(read_unpivoted, folders))
        .groupBy("stage", "version", "column_name", "column_no")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                mean_value="avg(if(is_text, NULL, double(text_value)))",
                null_words=f"sum(if(is_text, int(text_value = {literal(MISSING_CATEGORY)}), NULL))",
            )
        )
    )


def compare_versions(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row per non-ID column: which versions contain it and how its values differ for shared stays."""
    column_types = dict(second.dtypes) | dict(first.dtypes)
    in_both = "v1.stay_id = v2.stay_id"

    def build_diff_sql(name: str) -> str:
        old = f"v1.{field(name)}"
        new = f"v2.{field(name)}"
        status = "both"
        changed_count = "bigint(NULL)"
        mean_change = "double(NULL)"
        if name not in second.columns:
            status = "v1_only"
        elif name not in first.columns:
            status = "v2_only"
        elif column_types[name] == "string":
            changed_count = f"count_if({old} != {new})"
        else:
            abs_change = f"abs(double({old}) - double({new}))"
            is_changed = (
                f"{old} != {new} AND {abs_change} > {literal(CHANGE_TOLERANCE)}"
            )
            changed_count = f"count_if({is_changed})"
            mean_change = (
                f"avg(if({is_changed}, {abs_change}, 0D)) FILTER (WHERE {in_both})"
            )
        return f"{literal(name)}, '{status}', {changed_count}, {mean_change}"

    diff_exprs = [
        f"struct({build_diff_sql(name)})"
        for name in column_types
        if name not in ID_COLUMNS
    ]
    diff_schema = "column_name string, status string, changed_stays bigint, mean_abs_change double"
    summary = (
        to_wide_table(first)
        .alias("v1")
        .join(to_wide_table(second).alias("v2"), "stay_id", "full")
        .agg(
            *aliased_exprs(
                v1_stays="count(v1.stay_id)",
                v2_stays="count(v2.stay_id)",
                shared_stays=f"count_if({in_both})",
                compared=f"array({', '.join(f'cast({expr} AS struct<{diff_schema}>)' for expr in diff_exprs)})",
            )
        )
    )
    return summary.selectExpr("*", "inline(compared)").selectExpr(
        "column_name",
        "status",
        "v1_stays",
        "v2_stays",
        "shared_stays",
        "changed_stays",
        "mean_abs_change",
    )


def dataset_version_diff(
    spark: SparkSession,
    data: StudyInput,
    *,
    second: Settings = TWO_DAY_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Publish the study as v1 and the same delivery with the `second` settings as v2, then compare them."""
    study = open_study(spark, data)
    root = resolve_output_folder(spark, output_root, "dataset")
    v2_study = Study(study.extracts, second, study.rules)
    v1, v2 = run_concurrently(
        spark,
        lambda: publish(study, root, "v1", "v1"),
        lambda: publish(v2_study, root, "v2", "v2"),
    )
    return compare_versions(v1.dataset, v2.dataset)
