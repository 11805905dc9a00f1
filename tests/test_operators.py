"""Test the generic operators against brute-force implementations, using random rows with many ties and nulls."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayframe.functions.temporal import HOUR, MICROSECOND
from stayframe.operators.cohort import Eligibility, select_cohort
from stayframe.operators.itemsets import find_frequent_itemsets
from stayframe.operators.missing import (
    Completeness,
    Imputation,
    fit_imputation,
    measure_completeness,
)
from stayframe.operators.ordered import RunningAggregate, ordered_groups
from stayframe.operators.profiling import profile_columns
from stayframe.operators.quantiles import (
    discrete_quantile,
    interpolated_quantile,
    rank_values,
)
from stayframe.operators.rows import diff_rows
from stayframe.operators.windows import (
    with_window_bounds,
    mark_covered,
    window_extremes,
    window_join,
)
from stayframe.workspace import create_small_table
from tests.support import assert_same_rows, at


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_running_aggregates(spark, any_size):
    rng = random.Random(1)
    keys = ["busy"] * 8 + [None] * 4 + list("abcd")
    rows = [
        (rng.choice(keys), position, rng.choice([None, *range(-50, 50)]))
        for position in range(150)
    ]
    result = ordered_groups(
        create_small_table(spark, rows, "key string, place int, x int"),
        ["key"],
        ["place"],
    ).add(
        a=RunningAggregate("sum", "x", "before"),
        b=RunningAggregate("max", "x", "before"),
        c=RunningAggregate("min", "x", "after"),
        d=RunningAggregate("sum", "x", "all"),
    )

    def compute_expected_row(key, position, x):
        parts = rows[:position], rows[position + 1 :]
        before, after = (
            [value for k, _, value in part if k == key and value is not None]
            for part in parts
        )
        total = sum(before) + (x or 0) + sum(after)
        return (
            key,
            position,
            x,
            sum(before),
            max(before, default=None),
            min(after, default=None),
            total,
        )

    assert_same_rows(result.frame, [compute_expected_row(*row) for row in rows])


def test_large_group_is_split_into_blocks(spark, as_if_large):
    groups = ordered_groups(
        spark.range(240).selectExpr("0 AS key", "id"), ["key"], ["id"]
    )
    assert groups.rows.groupBy("_block").count().agg(F.max("count")).first()[0] <= 12


def test_exact_quantiles(spark, any_size):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([1.0, 1.0, rng.random()]) for _ in range(size)]
        for size in (1, 2, 3, 4, 100, 201)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    probabilities = (0, 0.01, 0.25, 0.5, 0.99, 1)
    result = (
        rank_values(create_small_table(spark, rows, "key int, x double"), ["key"], "x")
        .groupBy("key")
        .agg(
            *map(interpolated_quantile, probabilities),
            *map(discrete_quantile, probabilities),
        )
    )
    expected = [
        (
            size,
            *np.quantile(values, probabilities),
            *np.quantile(values, probabilities, method="inverted_cdf"),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(result, [*expected, (0, *[None] * 12)])


@pytest.mark.parametrize("hours", [1, 24, 61])
def test_time_window_operators(spark, hours):
    rng = random.Random(hours)
    length = timedelta(hours=hours)

    def random_key_and_time():
        time = (
            at("2152-03-10")
            + rng.randrange(10 + 3 * hours) * HOUR
            + rng.choice([0, 0, 1, -1]) * MICROSECOND
        )
        return rng.choice([1, 1, 2, 3, None]), rng.choice([time] * 9 + [None])

    anchor_rows = [(*random_key_and_time(), anchor_id) for anchor_id in range(25)]
    event_rows = [(*random_key_and_time(), rng.randrange(1000)) for _ in range(200)]
    anchors = create_small_table(
        spark, anchor_rows, "key int, start timestamp_ntz, number int"
    )
    events = create_small_table(spark, event_rows, "key int, time timestamp_ntz, x int")

    def in_window(anchor, event):
        return (
            None not in anchor + event
            and anchor[0] == event[0]
            and anchor[1] <= event[1] <= anchor[1] + length
        )

    # The larger bound exceeds the broadcast threshold.
    for window_days in (100, 1_000_000):
        pairs = window_join(
            events,
            with_window_bounds(anchors, "start", length),
            ["key"],
            "time",
            window_days,
        )
        assert_same_rows(
            pairs.select("number", "x"),
            [(a[2], e[2]) for a in anchor_rows for e in event_rows if in_window(a, e)],
        )

    covered = mark_covered(events, anchors, ["key"], "time", "start", length)
    assert_same_rows(
        covered,
        [
            (*event, any(in_window(anchor, event) for anchor in anchor_rows))
            for event in event_rows
        ],
    )

    measures = {
        "lowest": {"low": F.col("x")},
        "highest": {"high": F.col("x")},
        "totals": {"sum": F.col("x")},
    }
    extremes = window_extremes(
        anchors, events, ["key"], start="start", length=length, time="time", **measures
    )
    window_values = {
        anchor: [event[2] for event in event_rows if in_window(anchor, event)]
        for anchor in anchor_rows
    }
    assert_same_rows(
        extremes,
        [
            (*a, *(agg(xs) if xs else None for agg in (min, max, sum)))
            for a, xs in window_values.items()
        ],
    )


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(3)
    baskets = [rng.choices("abcdefgh", k=rng.randint(1, 7)) for _ in range(40)] + [
        list("ABCDEFGHIJKLMNOPQRST")
    ] * 4
    basket_items = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in [*items, None]
    ]
    support = Counter(
        itemset
        for items in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(set(items)), size)
    )
    assert_same_rows(
        find_frequent_itemsets(
            create_small_table(spark, basket_items, "basket int, item string"),
            "basket",
            "item",
            4,
            3,
        ),
        [
            (",".join(itemset), count, len(itemset))
            for itemset, count in support.items()
            if count >= 4
        ],
    )


def test_diff_rows(spark):
    schema = "id int, b string, a int"
    old = create_small_table(spark, [(1, None, None), (2, "x", 1), (3, "x", 1)], schema)
    new = create_small_table(
        spark, [(1, None, None), (2, None, 2), (4, None, None)], schema
    )
    assert_same_rows(
        diff_rows(old, new, ["id"]),
        [
            (1, None, None, "keep", []),
            (2, None, 2, "update", ["a", "b"]),
            (3, "x", 1, "delete", []),
            (4, None, None, "insert", []),
        ],
    )


def test_column_profiles(spark):
    df = create_small_table(
        spark,
        [("é🩺", 0.0), ("é🩺", -0.0), ("", None), (None, 2.5)],
        "word string, number double",
    )
    assert_same_rows(
        profile_columns({"some": df, "none": df.limit(0)}),
        [
            ("some", "word", 4, 1, 2, 4),
            ("some", "number", 4, 1, 2, None),
            ("none", "word", 0, 0, 0, 0),
            ("none", "number", 0, 0, 0, None),
        ],
    )


def test_conflicting_column_names_get_suffixes(awkward_study):
    stays = awkward_study.stays.selectExpr("*", "'own' AS insurance", "'own' AS gender")
    cohort = select_cohort(
        stays, awkward_study.admissions, awkward_study.patients, Eligibility()
    )
    assert {"insurance_adm", "gender_pat"} < set(cohort.columns)
    assert_same_rows(cohort.select("insurance", "gender").distinct(), [("own", "own")])


@pytest.mark.parametrize(
    ("present", "threshold", "sparse"),
    [(3, 0.7, True), (4, 0.7, False), (9, 0.1, True), (10, 0, True)],
)
def test_missing_rate_equal_to_threshold_is_sparse(present, threshold, sparse):
    assert Completeness(10, {"x": present}).is_sparse("x", threshold) == sparse


def test_saved_imputation_applies_to_new_rows(spark, tmp_path):
    schema = "id int, dose int, ward int, note string, rare double"
    train_df = create_small_table(
        spark,
        [(id, dose, 7, "a", None) for id, dose in enumerate([1, 2, 3, 10])],
        schema,
    )
    completeness = measure_completeness(train_df, train_df.columns[1:])
    fit_imputation(train_df, completeness, 0.7, categorical=["ward"]).save(
        spark, str(tmp_path / "fills")
    )

    new_df = create_small_table(
        spark, [(None, None, None, None, 1.0), (9, 4, 8, "b", 1.0)], schema
    )
    imputed_df = Imputation.load(spark, str(tmp_path / "fills")).apply(new_df, ["id"])
    assert_same_rows(imputed_df, [(None, 2.5, "null", "null"), (9, 4.0, "8", "b")])
