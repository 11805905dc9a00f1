"""As-of joins, overlap detection and survival tables for patient stays and admissions, without self-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.operators.ordered import RunningAggregate, ordered_groups
from stayframe.operators.rows import union_all


def asof_join_forward(
    probes_df: DataFrame, candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a forward as-of join, adding the next candidate's `next_id` and `next_time` to each probe row.

    Both inputs have `keys`, `id` and `time`, and candidate ids are unique within a key. The match is the
    earliest candidate strictly after the probe that has a different id; ties are broken by lowest id.
    """
    timeline_df = union_all(
        [
            probes_df.withColumn("_probe", F.lit(True)),
            candidates_df.dropna(subset=[*keys, "time"]).selectExpr(
                *keys, "id", "time", "false AS _probe"
            ),
        ]
    )
    # Compute each candidate's successor first, as a fallback for probes whose next candidate has the same id.
    with_successors = (
        ordered_groups(timeline_df, keys, ["time", "_probe", "id"])
        .add(
            _second=RunningAggregate(
                "min", "if(_probe, NULL, struct(time, id))", "after"
            )
        )
        .add(
            _first=RunningAggregate(
                "min", "if(_probe, NULL, struct(time, id, _second))", "after"
            )
        )
    )
    match_template = "CASE WHEN time IS NULL THEN NULL WHEN _first.id = id THEN _first._second.{0} ELSE _first.{0} END"
    match_exprs = aliased_exprs(
        next_id=match_template.format("id"), next_time=match_template.format("time")
    )
    return with_successors.frame.filter("_probe").select(
        *probes_df.columns, *match_exprs
    )


def mark_overlaps(
    intervals_df: DataFrame, key: str, id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Add an `overlapping` flag for intervals that overlap another with the same key for a non-zero duration.

    With intervals sorted by start, an interval overlaps a preceding one if the maximum preceding end is
    after its start, and a following one if the next start is before its end.
    """
    is_valid = f"{key} IS NOT NULL AND {start_col} < {end_col}"
    with_bounds = ordered_groups(intervals_df, [key], [start_col, id_col]).add(
        _latest_end=RunningAggregate(
            "max", f"if({is_valid}, {end_col}, NULL)", "before"
        ),
        _next_start=RunningAggregate(
            "min", f"if({is_valid}, {start_col}, NULL)", "after"
        ),
    )
    return with_bounds.frame.selectExpr(
        *intervals_df.columns,
        f"({is_valid} AND (_latest_end > {start_col} OR _next_start < {end_col})) IS TRUE AS overlapping",
    )


def build_survival_table(
    subjects_df: DataFrame, group_col: str, death_day_col: str, last_day: int
) -> DataFrame:
    """Compute `at_risk`, `death_count` and `survival` per group and `day_no`, from 0 through `last_day`.

    `death_day_col` must be non-negative, or null for survivors. No subjects are censored.
    """
    cumulative_window = Window.partitionBy(group_col).orderBy("day_no")
    return (
        subjects_df.groupBy(
            group_col, *aliased_exprs(day=f"least({death_day_col}, {last_day + 1})")
        )
        .agg(*aliased_exprs(subjects="count(*)"))
        .groupBy(group_col)
        .agg(
            *aliased_exprs(
                total="sum(subjects)",
                deaths="map_from_entries(collect_list(struct(day, subjects)))",
            )
        )
        .selectExpr("*", f"explode(sequence(0, {last_day})) AS day_no")
        .selectExpr(
            group_col,
            "total",
            "day_no",
            "coalesce(try_element_at(deaths, day_no), 0) AS death_count",
        )
        .withColumn(
            "alive", F.col("total") - F.sum("death_count").over(cumulative_window)
        )
        .selectExpr(
            group_col,
            "day_no",
            "alive + death_count AS at_risk",
            "death_count",
            "alive / total AS survival",
        )
    )
