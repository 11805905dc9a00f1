"""Time series aggregations over readings with `charttime`, `value`, `window_start` and `window_end` columns.

Order-dependent operations first reduce readings to one row per timestamp or hour, using map-side partial
aggregation. Event times have one-second resolution, so a window function then sees at most one row per
second of the time window, however many readings a monitor feed delivers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.temporal import (
    DAY,
    HOUR,
    SECOND,
    elapsed_time,
    elapsed_whole_units,
)
from stayframe.operators.quantiles import discrete_quantile, median, rank_values
from stayframe.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def nested_window_means(
    readings_df: DataFrame, keys: Sequence[str], window_hours: Sequence[int]
) -> DataFrame:
    """Compute the count and mean per key for each length in `window_hours`, given the longest window's readings."""
    window_structs = [
        f"""struct({length} AS window_hours, count_if(age <= {length}) AS reading_count,
                   avg(value) FILTER (WHERE age <= {length}) AS mean_value)"""
        for length in window_hours
    ]
    return (
        readings_df.withColumn("age", elapsed_time("window_start", "charttime", HOUR))
        .groupBy(*keys)
        .agg(*aliased_exprs(windows=f"array({', '.join(window_structs)})"))
        .selectExpr(*keys, "inline(windows)")
        .filter("reading_count > 0")
        .selectExpr("window_hours", *keys, "reading_count", "mean_value")
    )


def describe_series(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, exact median, standard deviation, first and last value, and slope of each series.

    The first and last values are the means of the readings at the earliest and latest timestamps.
    """
    elapsed_df = materialize(
        readings_df.select(
            *keys,
            "value",
            elapsed_time("window_start", "charttime", SECOND).alias("second"),
        )
    )
    stats_df = elapsed_df.groupBy(*keys).agg(
        *aliased_exprs(
            reading_count="count(*)",
            min_value="min(value)",
            max_value="max(value)",
            stddev_value="stddev_samp(value)",
            slope_per_hour="if(min(second) < max(second), regr_slope(value, second) * 3600, NULL)",
        )
    )
    stats_df, metrics = materialize_with_metrics(
        stats_df, *aliased_exprs(readings="coalesce(max(reading_count), 0)")
    )
    first_last_df = (
        elapsed_df.groupBy(*keys, "second")
        .agg(*aliased_exprs(value="avg(value)"))
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                first_value="min_by(value, second)", last_value="max_by(value, second)"
            )
        )
    )
    ranked_df = rank_values(
        elapsed_df, keys, "value", max_group_rows=metrics["readings"]
    )
    medians_df = ranked_df.groupBy(*keys).agg(median().alias("median_value"))
    return (
        stats_df.join(medians_df, list(keys))
        .join(first_last_df, list(keys))
        .selectExpr(
            *keys,
            *(
                "reading_count",
                "min_value",
                "max_value",
                "median_value",
                "stddev_value",
            ),
            *("first_value", "last_value", "slope_per_hour"),
        )
    )


def resample_hourly(
    readings_df: DataFrame, keys: Sequence[str], num_hours: int
) -> DataFrame:
    """Resample each series to one row per `hour_no` in [0, num_hours), forward-filling the hourly mean.

    A reading exactly at the end of the window falls in the last hour. Each non-empty hour generates
    the rows up to the next non-empty hour, so empty hours are never shuffled.
    """
    window_spec = Window.partitionBy(*keys).orderBy("hour")
    return (
        readings_df.groupBy(
            *keys,
            F.least(
                elapsed_whole_units("window_start", "charttime", HOUR),
                F.lit(num_hours - 1),
            ).alias("hour"),
        )
        .agg(*aliased_exprs(readings="count(*)", mean="avg(value)"))
        .withColumns(
            {
                "previous": F.lag("hour").over(window_spec),
                "next": F.lead("hour", 1, num_hours).over(window_spec),
            }
        )
        .selectExpr(
            "*",
            "explode(sequence(if(previous IS NULL, 0, int(hour)), int(next) - 1)) AS hour_no",
        )
        .selectExpr(
            *keys,
            "hour_no",
            "if(hour_no = hour, readings, 0) AS reading_count",
            "if(hour_no = hour, mean, NULL) AS mean_value",
            "if(hour_no >= hour, mean, NULL) AS carried_value",
            "if(hour_no >= hour, int(hour_no - hour), NULL) AS hours_stale",
        )
    )


def time_weighted_means(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the time-weighted and unweighted mean of each series.

    Readings with the same timestamp are averaged into one point, weighted by the time to the next point or window end.
    """
    window_spec = Window.partitionBy(*keys).orderBy("charttime")
    return (
        readings_df.groupBy(*keys, "charttime", "window_end")
        .agg(*aliased_exprs(readings="count(*)", total="sum(value)"))
        .withColumn(
            "until", F.coalesce(F.lead("charttime").over(window_spec), "window_end")
        )
        .withColumn("seconds", elapsed_time("charttime", "until", SECOND))
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                point_count="count(*)",
                covered_hours="sum(seconds) / 3600",
                weighted_mean="""coalesce(try_divide(sum(total / readings * seconds), sum(seconds)),
                                          sum(total) / sum(readings))""",
                plain_mean="sum(total) / sum(readings)",
            )
        )
    )


def find_episodes_below(
    readings_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return one row per maximal run of consecutive points below `threshold`, numbered per series in `episode_no`.

    Readings with the same timestamp are reduced to one point with their minimum value. `recovery_time` is
    the timestamp of the first point after the run, or null if there is none.
    """
    window_spec = Window.partitionBy(*keys).orderBy("charttime")
    is_below = F.col("value") < threshold
    episodes_df = (
        readings_df.groupBy(*keys, "charttime")
        .agg(*aliased_exprs(value="min(value)"))
        .withColumns(
            {
                "run": F.count_if(~is_below).over(window_spec),
                "next_time": F.lead("charttime").over(window_spec),
            }
        )
        .filter(is_below)
        .groupBy(*keys, "run")
        .agg(
            *aliased_exprs(
                start_time="min(charttime)",
                last_low_time="max(charttime)",
                recovery_time="max_by(next_time, charttime)",
                point_count="count(*)",
                lowest_value="min(value)",
            )
        )
    )
    numbered_df = episodes_df.withColumn(
        "run", F.row_number().over(Window.partitionBy(*keys).orderBy("run"))
    )
    return numbered_df.withColumnRenamed("run", "episode_no")


def daily_totals(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, total and running total per series and `day_no`, the 1-based 24-hour period from `window_start`."""
    return (
        readings_df.groupBy(
            *keys,
            (elapsed_whole_units("window_start", "charttime", DAY) + 1)
            .cast("int")
            .alias("day_no"),
        )
        .agg(*aliased_exprs(recording_count="count(*)", day_total="sum(value)"))
        .withColumn(
            "running_total",
            F.sum("day_total").over(Window.partitionBy(*keys).orderBy("day_no")),
        )
    )


def trimmed_means(
    readings_df: DataFrame,
    keys: Sequence[str],
    bound_keys: Sequence[str],
    quantiles: tuple[float, float],
    converted_value: Column,
) -> DataFrame:
    """Compute each series' mean before and after cleaning, and the number of duplicates and outliers removed.

    Readings are deduplicated on `keys`, `bound_keys`, time and value. Values outside the exact lower and upper
    `quantiles` of their `bound_keys` group are then excluded, and `converted_value` is averaged over the rest.
    """
    dedup_keys = list(dict.fromkeys([*keys, *bound_keys, "charttime", "value"]))
    deduped_df, row_count = materialize_with_count(
        readings_df.groupBy(*dedup_keys)
        .agg(*aliased_exprs(copies="count(*)"))
        .drop("charttime")
    )
    bounds_df = (
        rank_values(deduped_df, bound_keys, "value", max_group_rows=row_count)
        .groupBy(*bound_keys)
        .agg(
            discrete_quantile(quantiles[0]).alias("low"),
            discrete_quantile(quantiles[1]).alias("high"),
        )
    )
    return (
        deduped_df.join(materialize_lookup_table(bounds_df), list(bound_keys))
        .withColumn("converted", converted_value)
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                raw_count="sum(copies)",
                repeat_count="sum(copies - 1)",
                outlier_count="count_if(value < low OR value > high)",
                raw_mean="sum(value * copies) / sum(copies)",
                clean_mean="avg(converted) FILTER (WHERE value >= low AND value <= high)",
            )
        )
    )
