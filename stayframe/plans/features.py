"""First-day feature extraction: the catalog, individual readings and the wide feature matrix."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayframe.functions.expressions import field, literal, aliased_exprs, is_in, quoted
from stayframe.functions.parsing import finite_or_null
from stayframe.functions.temporal import shift_time
from stayframe.operators.catalog import build_catalog
from stayframe.operators.features import SERIES_KEY, MaterialisedStays, means_from_sums
from stayframe.operators.series import nested_window_means
from stayframe.operators.windows import (
    with_window_bounds,
    max_days_spanned,
    window_join,
)
from stayframe.plans.sepsis import FEATURE_NAMES
from stayframe.plans.study import READING_COLUMNS, StudyInput, open_study
from stayframe.sources.schemas import CHART, LAB, OUTPUT, USER_EVENTS
from stayframe.workspace import materialize_with_count, resolve_output_folder

USER_EVENT_TYPES = ("click", "error", "purchase", "signup", "view")


def feature_catalog(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Map items to features by applying the label rules to the item dictionaries."""
    study = open_study(spark, data)
    return build_catalog(study.dictionaries, study.rules).select(
        "source", "itemid", "feature_name", "label"
    )


def typed_events(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Union chart, output and lab events into one typed table, dropping rows with an invalid ID, time or value."""
    return open_study(spark, data).typed_events()


def window_readings(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return the catalogued readings in each cohort stay's window, from which the features are aggregated."""
    return open_study(spark, data).readings().selectExpr(*READING_COLUMNS)


def chart_features(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compute mean vital signs and charted scores per cohort stay. Items are pooled without unit conversion."""
    return open_study(spark, data).means([CHART]).drop("source")


def output_features(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compute each cohort stay's mean urine volume per reading (not the total volume)."""
    return open_study(spark, data).means([OUTPUT]).drop("source")


def lab_features(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compute mean lab results per cohort stay. A result counts towards every stay whose window contains it."""
    return open_study(spark, data).means([LAB]).drop("source")


def feature_matrix(
    spark: SparkSession, data: StudyInput, *, features: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Return one row per cohort stay and one column per feature. Features that were never observed are all null."""
    table = open_study(spark, data).feature_table
    observed = table.feature_names
    return table.frame.selectExpr(
        "stay_id",
        *[
            f"{field(name) if name in observed else 'double(NULL)'} AS {quoted(name)}"
            for name in features
        ],
    )


def window_sweep_features(
    spark: SparkSession, data: StudyInput, *, hours: Sequence[int] = (6, 12, 24, 48, 72)
) -> DataFrame:
    """Compute feature means for several window lengths in a single pass, to compare early and late observation."""
    readings = open_study(spark, data).readings(window=timedelta(hours=max(hours)))
    return nested_window_means(readings, SERIES_KEY, hours)


def point_in_time_features(
    spark: SparkSession, data: StudyInput, *, grace: timedelta = timedelta(0)
) -> DataFrame:
    """Compute feature means as of the end of each stay's window, alongside the final means.

    The dataset includes late-arriving readings that a model scoring at the end of the first day wouldn't have.
    The `known_*` columns exclude readings whose `storetime` is null or more than `grace` after the window ends.
    """
    return (
        open_study(spark, data)
        .readings()
        .withColumn("deadline", shift_time("window_end", grace))
        .groupBy(*SERIES_KEY)
        .agg(
            *aliased_exprs(
                known_count="count_if(storetime <= deadline)",
                known_mean="avg(value) FILTER (WHERE storetime <= deadline)",
                reading_count="count(*)",
                mean_value="avg(value)",
            )
        )
    )


def all_item_features(
    spark: SparkSession, data: StudyInput, *, output_root: str | None = None
) -> DataFrame:
    """Write the first-day mean of every item for every ICU stay, overwriting `<output_root>/item_features`.

    Means can be re-aggregated exactly when weighted by their counts, so features for any cohort and rule set
    can be derived from this table without rescanning the events.
    """
    study = open_study(spark, data)
    stays = MaterialisedStays.of(
        study.first_stay_rows.select("stay_id", "hadm_id", "intime", "outtime")
    )
    sums = study.over_events(
        partial(stays.sums_within, length=study.settings.window, per="itemid")
    )
    means = means_from_sums(sums, ["stay_id", "source", "itemid"])
    path = f"{resolve_output_folder(spark, output_root, 'store')}/item_features"
    means.write.mode("overwrite").parquet(path)
    return spark.read.schema(means.schema).parquet(path)


def signup_window_features(
    spark: SparkSession,
    data: StudyInput,
    *,
    anchor_type: str = "signup",
    event_types: Sequence[str] = USER_EVENT_TYPES,
) -> DataFrame:
    """Compute each user's mean value per event type in the window from their first signup (a non-clinical use case)."""
    study = open_study(spark, data)
    events = (
        study.extracts.raw(USER_EVENTS)
        .select(*USER_EVENTS.types)
        .filter("user_id IS NOT NULL AND ts IS NOT NULL")
    )
    anchors = (
        events.filter(is_in("event_type", [anchor_type]))
        .groupBy("user_id")
        .agg(*aliased_exprs(anchor="min(ts)"))
    )
    anchors, user_count = materialize_with_count(anchors)
    windows = with_window_bounds(anchors, "anchor", study.settings.window)
    # Every window contains its own anchor event, so the inner join drops no users.
    relevant_events = events.filter(
        is_in("event_type", [anchor_type, *event_types])
    ).withColumn("value", finite_or_null("value"))
    mean_exprs = {
        f"mean_{name}": f"avg(value) FILTER (WHERE event_type = {literal(name)})"
        for name in event_types
    }
    joined = window_join(
        relevant_events,
        windows,
        ["user_id"],
        "ts",
        user_count * max_days_spanned(study.settings.window),
    )
    return joined.groupBy("user_id", "anchor").agg(*aliased_exprs(**mean_exprs))
