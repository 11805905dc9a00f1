"""Build a dataset with one row per ICU day, for models that make daily predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import field, literal, is_in
from stayframe.functions.temporal import (
    DAY,
    MICROSECOND,
    shift_time,
    elapsed_whole_units,
)
from stayframe.operators.features import MaterialisedStays, means_from_sums
from stayframe.operators.reshape import pivot_values
from stayframe.plans.sepsis import ID_COLUMNS
from stayframe.plans.study import StudyInput, Study, open_study
from stayframe.sources.csv_files import write_csv
from stayframe.sources.schemas import EVENT_SOURCES
from stayframe.workspace import materialize, resolve_output_folder

LABEL_HORIZON = 2 * DAY


def daily_prediction_dataset(
    spark: SparkSession, data: StudyInput, *, output_root: str | None = None
) -> DataFrame:
    """Build features and a 48-hour mortality label for each full day a cohort patient remains alive in the ICU.

    Uses the features retained in the first-day dataset. Each value is the daily mean (both bounds inclusive).
    Missing values are forward-filled within the stay, falling back to the dataset median; `origin` records
    which was used. The wide table, with one row per stay and day, overwrites `<output_root>/daily_dataset`
    as CSV with a header. Returns the same values in long format.
    """
    study = open_study(spark, data)
    features = study.kept_features
    days = MaterialisedStays.of(_explode_stay_days(study.stored_cohort.frame))
    daily_features = materialize(_build_daily_features(study, days))

    base_columns = [*ID_COLUMNS, "day_no", "day_end", "died_48h"]
    day_keys = ["_stay_id", "_day_no"]
    pivoted = pivot_values(
        daily_features.toDF(*day_keys, *daily_features.columns[2:]),
        day_keys,
        "feature_name",
        "value",
        features,
    )
    joined = days.frame.selectExpr(
        *[f"{name} AS _{name}" for name in base_columns]
    ).join(pivoted, day_keys, "left")
    table = joined.selectExpr(
        *[f"_{name}" for name in base_columns], *map(field, features)
    ).toDF(*base_columns, *features)
    write_csv(
        table,
        f"{resolve_output_folder(spark, output_root, 'daily')}/daily_dataset",
        replace=True,
    )
    return daily_features


def _explode_stay_days(cohort: DataFrame) -> DataFrame:
    """Return one row per full day ending before ICU discharge and death, with the day's bounds as `intime` and `outtime`."""
    return (
        cohort.filter("outtime IS NOT NULL")
        .select(
            *ID_COLUMNS,
            "intime",
            "deathtime",
            F.least("outtime", "deathtime").alias("end"),
        )
        .withColumn("end", shift_time("end", -MICROSECOND))
        .withColumn("days", elapsed_whole_units("intime", "end", DAY).cast("int"))
        .filter("days > 0")
        .selectExpr("*", "explode(sequence(1, days)) AS day_no")
        .selectExpr("*", "intime + make_dt_interval(day_no) AS day_end")
        .select(
            *ID_COLUMNS,
            "day_no",
            "day_end",
            (F.col("deathtime") <= shift_time("day_end", LABEL_HORIZON))
            .eqNullSafe(True)
            .alias("died_48h"),
            shift_time("day_end", -DAY).alias("intime"),
            F.col("day_end").alias("outtime"),
        )
    )


def _build_daily_features(study: Study, days: MaterialisedStays) -> DataFrame:
    features = study.kept_features
    qualified_names = [
        feature.qualified_name for feature in study.feature_table.features
    ]
    sums = study.sums(days, DAY, EVENT_SOURCES, features).withColumn(
        "supplier", F.concat_ws(":", "source", "feature_name")
    )
    means = means_from_sums(
        sums.filter(is_in("supplier", qualified_names)),
        ["stay_id", "window_start", "feature_name"],
    )

    fills = [fill for fill in study.imputation.fills if fill.column_name in features]
    medians_sql = ", ".join(
        f"struct({literal(fill.column_name)}, {literal(fill.fill_number)})"
        for fill in fills
    )
    day_feature_grid = days.frame.selectExpr(
        "*",
        "intime AS window_start",
        f"inline(cast(array({medians_sql}) AS array<struct<feature_name string, median double>>))",
    )
    return (
        day_feature_grid.join(
            means, ["stay_id", "window_start", "feature_name"], "left"
        )
        .selectExpr(
            "*",
            "last(mean_value, true) OVER (PARTITION BY stay_id, feature_name ORDER BY day_no) AS latest",
        )
        .selectExpr(
            *("stay_id", "day_no", "feature_name", "day_end"),
            "coalesce(latest, median) AS value",
            "if(latest IS NULL, 'median', if(mean_value IS NULL, 'carried', 'measured')) AS origin",
            "died_48h",
        )
    )
