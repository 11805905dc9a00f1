"""Audit the feature rules for conflicts, coverage gaps and silently dropped data."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayframe.functions.expressions import (
    literal,
    aliased_exprs,
    is_in,
    string_array_sql,
)
from stayframe.functions.text import MISSING_CATEGORY, normalise_unit
from stayframe.operators.events import parse_events
from stayframe.operators.missing import meets_min_fraction
from stayframe.operators.ordered import RunningAggregate, ordered_groups
from stayframe.operators.rows import join_many_to_one, keep_first, union_all
from stayframe.operators.windows import mark_covered
from stayframe.plans.study import StudyInput, Study, open_study
from stayframe.sources.schemas import LINE_NO, SOURCE_NAMES, EventSource
from stayframe.workspace import (
    materialize_lookup_table,
    materialize,
    create_small_table,
)

_ITEM_KEY = ["source", "itemid"]
_FEATURE_KEY = ["source", "feature_name"]
_SOURCE_PRECEDENCE_SQL = f"array_position({string_array_sql(SOURCE_NAMES)}, source)"


def catalog_conflicts(
    spark: SparkSession, data: StudyInput, *, strict: bool = False
) -> DataFrame:
    """Report items that map to multiple features, with their event counts. If `strict`, raise on any conflict."""
    study = open_study(spark, data)
    if strict:
        study.catalog.report_conflicts(strict=True)
    conflicts = create_small_table(
        spark,
        study.catalog.conflicts(),
        "source string, itemid long, feature_names array<string>",
    )
    event_counts = (
        study.raw_events()
        .join(conflicts, _ITEM_KEY, "left_semi")
        .groupBy(*_ITEM_KEY)
        .agg(
            *aliased_exprs(event_count="count(*)", link_count="count(DISTINCT link_id)")
        )
    )
    return conflicts.join(event_counts, _ITEM_KEY, "left").fillna(0)


def rule_coverage(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Report whether each feature in the rules is included in the dataset and, if not, why it is excluded."""
    study = open_study(spark, data)
    reading_counts = (
        study.means()
        .groupBy(*_FEATURE_KEY)
        .agg(*aliased_exprs(reading_count="sum(reading_count)", stay_count="count(*)"))
    )
    item_counts = study.catalog.frame.groupBy(*_FEATURE_KEY).agg(
        *aliased_exprs(item_count="count(*)")
    )
    total_stays = study.timed_stays.count
    preferred_source_rank = F.min(
        F.expr(f"if(reading_count > 0, {_SOURCE_PRECEDENCE_SQL}, NULL)")
    ).over(Window.partitionBy("feature_name"))
    status = (
        F.when(F.expr("item_count = 0"), "no_item")
        .when(F.expr("reading_count = 0"), "unobserved")
        .when(F.expr(_SOURCE_PRECEDENCE_SQL) > preferred_source_rank, "shadowed")
        .when(
            meets_min_fraction(
                f"{total_stays} - stay_count",
                str(total_stays),
                study.settings.missing_threshold,
            ),
            "sparse",
        )
        .otherwise("kept")
    )
    return (
        study.rules.filter(is_in("source", SOURCE_NAMES))
        .select(*_FEATURE_KEY)
        .distinct()
        .join(item_counts, _FEATURE_KEY, "left")
        .join(reading_counts, _FEATURE_KEY, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def uncatalogued_items(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return measured items that match no rule, ranked within each source by the number of cohort stays they cover."""
    study = open_study(spark, data)
    study.prepare()
    cohort = study.timed_stays

    def select_uncatalogued_events(raw: DataFrame, source: EventSource) -> DataFrame:
        uncatalogued = raw.join(
            study.catalog.of_source(source.name), "itemid", "left_anti"
        )
        return cohort.events_within(uncatalogued, source, study.settings.window)

    item_stats = (
        study.over_events(select_uncatalogued_events)
        .groupBy(*_ITEM_KEY)
        .agg(
            *aliased_exprs(
                reading_count="count(*)", stay_count="count(DISTINCT stay_id)"
            )
        )
        .withColumn("stays_without", F.expr(f"{cohort.count} - stay_count"))
    )
    ranked = ordered_groups(item_stats, ["source"], ["stays_without", "itemid"]).add(
        ahead=RunningAggregate("sum", "1", "before")
    )
    item_labels = union_all(
        dictionary.selectExpr(
            f"{literal(source)} AS source", "itemid", "label", LINE_NO
        )
        for source, dictionary in study.dictionaries.items()
    )
    return ranked.frame.join(
        keep_first(item_labels, _ITEM_KEY, [LINE_NO]), _ITEM_KEY, "left"
    ).selectExpr(
        *_ITEM_KEY,
        "label",
        "reading_count",
        "stay_count",
        f"try_divide(stay_count, {cohort.count}) AS coverage",
        "int(ahead + 1) AS item_rank",
    )


def feature_unit_mix(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Break down each feature's readings by item and unit to detect mixed units, such as Celsius and Fahrenheit."""
    # Pre-aggregate so that units are normalised once per stay and raw unit string instead of once per reading.
    raw_unit_stats = (
        open_study(spark, data)
        .readings()
        .groupBy(*_FEATURE_KEY, "itemid", "valueuom", "stay_id")
        .agg(
            *aliased_exprs(
                readings="count(*)",
                low="min(value)",
                total="sum(value)",
                high="max(value)",
            )
        )
    )
    unit_stats = raw_unit_stats.groupBy(
        *_FEATURE_KEY, "itemid", normalise_unit("valueuom").alias("unit")
    ).agg(
        *aliased_exprs(
            reading_count="sum(readings)",
            stay_count="count(DISTINCT stay_id)",
            min_value="min(low)",
            mean_value="sum(total) / sum(readings)",
            max_value="max(high)",
        )
    )
    feature_window = Window.partitionBy(*_FEATURE_KEY)
    known_unit = F.nullif("unit", F.lit(MISSING_CATEGORY))
    return unit_stats.withColumns(
        {
            "reading_share": F.col("reading_count")
            / F.sum("reading_count").over(feature_window),
            "mixed_units": ~F.min(known_unit)
            .over(feature_window)
            .eqNullSafe(F.max(known_unit).over(feature_window)),
        }
    )


def shadowed_features(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compare the feature means discarded by source precedence, such as lab glucose, with the retained means."""
    study = open_study(spark, data)
    study.prepare()
    source_counts = Counter(feature.name for feature in study.catalogued_features)
    means = materialize(
        study.means(
            features=[
                name for name, source_count in source_counts.items() if source_count > 1
            ]
        )
    )
    preferred_sources = materialize_lookup_table(
        means.groupBy("feature_name").agg(
            *aliased_exprs(kept_source=f"min_by(source, {_SOURCE_PRECEDENCE_SQL})")
        )
    )
    kept_mean = F.max(F.expr("if(source = kept_source, mean_value, NULL)"))
    return (
        means.join(preferred_sources, "feature_name")
        .withColumn(
            "kept_mean", kept_mean.over(Window.partitionBy("stay_id", "feature_name"))
        )
        .filter("source != kept_source")
        .selectExpr(
            "stay_id",
            "feature_name",
            "source AS lost_source",
            "kept_source",
            "mean_value AS lost_mean",
            "kept_mean",
            "kept_mean IS NULL AS only_lost",
        )
    )


def _count_events_by_exclusion_reason(
    study: Study, raw: DataFrame, source: EventSource
) -> DataFrame:
    """Return raw event counts labelled with the first applicable exclusion reason, or "used" if none applies."""
    cohort = study.timed_stays
    catalogued_items = (
        study.catalog.of_source(source.name)
        .selectExpr("itemid", "true AS catalogued")
        .distinct()
    )
    events = (
        parse_events(raw, source)
        .join(catalogued_items, "itemid", "left")
        .selectExpr(
            "source",
            "link_id",
            "charttime",
            "catalogued",
            "value IS NOT NULL AS has_value",
            "1L AS events",
        )
    )
    if not cohort.few:
        # Pre-aggregate to reduce the shuffle in the joins below, since many items share a chart time.
        events = events.groupBy(*events.columns[:-1]).agg(
            *aliased_exprs(events="count(*)")
        )

    stays = cohort.frame.selectExpr(f"{source.link} AS link_id", "intime")
    events = join_many_to_one(
        events,
        stays.selectExpr("link_id", "true AS in_cohort").distinct(),
        ["link_id"],
        "left",
    )
    return mark_covered(
        events, stays, ["link_id"], "charttime", "intime", study.settings.window
    ).selectExpr(
        "source",
        "events",
        """CASE WHEN catalogued IS NULL THEN 'uncatalogued' WHEN in_cohort IS NULL THEN 'not_in_cohort'
                WHEN charttime IS NULL THEN 'bad_time' WHEN NOT covered THEN 'outside_window'
                WHEN NOT has_value THEN 'bad_value' ELSE 'used' END AS fate""",
    )


def event_attrition(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Count all raw events by source and status: used in a feature, or the first applicable exclusion reason."""
    study = open_study(spark, data)
    study.prepare()
    return (
        study.over_events(partial(_count_events_by_exclusion_reason, study))
        .groupBy("source", "fate")
        .agg(*aliased_exprs(row_count="sum(events)"))
        .withColumn(
            "row_share", F.expr("row_count / sum(row_count) OVER (PARTITION BY source)")
        )
    )
