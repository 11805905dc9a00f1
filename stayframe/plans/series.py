"""Time-series features derived from each stay's readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.temporal import HOUR, MICROSECOND, elapsed_time, shift_time
from stayframe.operators import series
from stayframe.operators.events import parse_valid_events
from stayframe.operators.features import SERIES_KEY
from stayframe.operators.windows import mark_covered, window_extremes
from stayframe.plans.study import StudyInput, open_study
from stayframe.sources.schemas import CHART, LAB, OUTPUT

# Mean arterial pressure (mmHg) below this threshold counts as hypotension.
LOW_PRESSURE_THRESHOLD = 65.0

# Separates the two units: no body temperature is this high in Celsius or this low in Fahrenheit.
FAHRENHEIT_THRESHOLD = 50


def window_feature_stats(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compute the min, max, median, spread, first and last value, and trend of each first-day feature."""
    return series.describe_series(open_study(spark, data).readings(), SERIES_KEY)


def hourly_feature_grid(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Resample each stay's irregular readings to hourly series, forward-filling gaps."""
    study = open_study(spark, data)
    return series.resample_hourly(
        study.readings(), SERIES_KEY, study.settings.window_hours
    )


def time_weighted_features(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compute time-weighted means of chart features, so that bursts of charting don't dominate."""
    return series.time_weighted_means(
        open_study(spark, data).readings([CHART]), ["stay_id", "feature_name"]
    )


def cleaned_features(
    spark: SparkSession, data: StudyInput, *, limits: tuple[float, float] = (0.01, 0.99)
) -> DataFrame:
    """Compute first-day means with duplicates and per-item outliers removed and temperatures in Celsius."""
    normalised_value = F.expr(
        f"if(feature_name = 'temperature' AND value > {FAHRENHEIT_THRESHOLD}, (value - 32) * 5 / 9, value)"
    )
    readings = open_study(spark, data).readings()
    return series.trimmed_means(
        readings,
        SERIES_KEY,
        ["source", "feature_name", "itemid"],
        limits,
        normalised_value,
    )


def hypotension_episodes(
    spark: SparkSession, data: StudyInput, *, limit: float = LOW_PRESSURE_THRESHOLD
) -> DataFrame:
    """Find episodes of low mean arterial pressure on the first day of each cohort stay."""
    pressures = open_study(spark, data).readings([CHART], ["mean_arterial_pressure"])
    return series.find_episodes_below(pressures, ["stay_id"], limit)


def daily_urine_totals(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Sum deduplicated urine output per cohort stay and day, from ICU admission to ICU discharge."""
    study = open_study(spark, data)
    study.prepare()
    urine_events = study.labelled(
        study.extracts.raw(OUTPUT.table), OUTPUT, ["urine_output"]
    )
    readings = study.timed_stays.events_within(urine_events, OUTPUT, None)
    deduplicated = readings.select(
        "stay_id", "window_start", "itemid", "charttime", "value"
    ).distinct()
    return series.daily_totals(deduplicated, ["stay_id"])


def baseline_labs(
    spark: SparkSession, data: StudyInput, *, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return each cohort stay's latest lab values before ICU admission, joined to its first-day means.

    Results are matched on `subject_id`, so outpatient results and those from other admissions are included.
    """
    study = open_study(spark, data)
    first_day_means = study.means([LAB]).selectExpr(
        "stay_id", "feature_name", "mean_value AS first_day_mean"
    )
    cohort = study.timed_stays
    stays = cohort.frame.filter("intime IS NOT NULL").select(
        "stay_id",
        "subject_id",
        "intime",
        shift_time("intime", -lookback).alias("earliest"),
    )
    window_length = lookback - MICROSECOND

    labelled = study.labelled(study.extracts.raw(LAB.table), LAB)
    lab_results = parse_valid_events(
        cohort.prefilter(labelled, "subject_id"), LAB, key="subject_id"
    )
    lookback_results = (
        mark_covered(
            lab_results, stays, ["subject_id"], "charttime", "earliest", window_length
        )
        .filter("covered")
        .groupBy("subject_id", "feature_name", "charttime")
        .agg(*aliased_exprs(value="avg(value)"))
    )
    feature_names = [
        feature.name
        for feature in study.catalogued_features
        if feature.source == LAB.name
    ]
    latest_results = window_extremes(
        stays.withColumn(
            "feature_name", F.explode(F.lit(feature_names).cast("array<string>"))
        ),
        lookback_results,
        ["subject_id", "feature_name"],
        start="earliest",
        length=window_length,
        time="charttime",
        highest={
            "draw": F.expr(
                "struct(charttime AS baseline_time, value AS baseline_value)"
            )
        },
    )
    return (
        latest_results.filter("draw IS NOT NULL")
        .select("stay_id", "feature_name", "draw.*", "intime")
        .withColumn("hours_before", elapsed_time("baseline_time", "intime", HOUR))
        .drop("intime")
        .join(first_day_means, ["stay_id", "feature_name"], "left")
    )
