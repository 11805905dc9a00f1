"""Tests for column expressions on dirty text. The malformed values are synthetic."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime

from stayframe.functions import parsing, temporal, text
from stayframe.functions.expressions import evaluate_once, literal, quoted
from stayframe.workspace import create_small_table
from tests.support import at, physical_plan


def evaluate(spark, expression, values, data_type="string"):
    rows = (
        create_small_table(spark, [(value,) for value in values], f"x {data_type}")
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


def assert_maps(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def parse_time_strict(value: str) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", value)))
    except ValueError:
        return None


def test_parse_event_time_matches_strict_reference_parser(spark):
    rng = random.Random(1)
    values = {
        "0000-01-01 00:00:00",
        "2152-03-12 02:30:00",
        "2152-01-01 23:59:60",
        "2152-1-1 1:1:1+1:00",
    }
    while len(values) < 60_000:
        chars = list(rng.choice(["2152-02-29 10:01:09", "0001-11-01 23:59:59"]))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            del chars[index]
            chars.insert(
                rng.choice([index, index, 0, len(chars)]),
                rng.choice("0123456789 \t\n-+:.TZ٣é"),
            )
        values.add("".join(chars))
    assert_maps(
        spark,
        parsing.parse_event_time("x"),
        {value: parse_time_strict(value) for value in values},
    )


def test_normalise_timestamp_converts_custom_format(spark):
    cases = {
        "12/03/2152 02:30": "2152-03-12 02:30:00",
        "30/02/2152 02:30": "30/02/2152 02:30",
        "": "",
        None: None,
    }
    cases |= {
        "12/03/2152 02:30 or so": "12/03/2152 02:30 or so",
        "1/3/52 2:30": "1/3/52 2:30",
    }
    assert_maps(spark, parsing.normalise_timestamp("x", "dd/MM/yyyy HH:mm"), cases)


def test_parse_number_and_finite_or_null(spark):
    valid_cases = {
        "40.0": 40.0,
        "+55.5": 55.5,
        ".5": 0.5,
        "5.": 5.0,
        "70e0": 70.0,
        "  -3 ": -3.0,
        "1E-2": 0.01,
    }
    invalid_values = [
        "98.6F",
        "1d",
        "1,200",
        "<0.1",
        "0x1p3",
        "1\n",
        "\t1",
        "½",
        "٣",
        ".",
        "",
        "NaN",
        None,
    ]
    cases = valid_cases | dict.fromkeys(invalid_values)
    assert_maps(
        spark,
        parsing.parse_number("x"),
        cases | {"-Infinity": -math.inf, "1e999": math.inf},
    )
    assert_maps(
        spark,
        parsing.finite_or_null("x"),
        {-1.5: -1.5, math.inf: None, -math.inf: None, math.nan: None},
        "double",
    )


def test_parse_integer_accepts_float_notation(spark):
    cases = {
        "12": 12,
        "12.0": 12,
        "9007199254740993.0": 9007199254740993,
        "12.5": None,
        "x": None,
        None: None,
    }
    assert_maps(spark, parsing.parse_integer("x"), cases)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_values = [
        "2151-02-29",
        "2152-2-29",
        "2152-02-29 ",
        "2152-02-29\n",
        "2152",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        parsing.parse_date("x"),
        {"2152-02-29": date(2152, 2, 29)} | dict.fromkeys(invalid_values),
    )


def test_normalise_code_keeps_only_ascii_alphanumerics(spark):
    assert_maps(
        spark,
        text.normalise_code("x"),
        {"r65.20": "R6520", " 038-9": "0389", "é4ß": "4", None: ""},
    )


def test_normalise_unit_lowercases_only_ascii_letters(spark):
    assert_maps(
        spark,
        text.normalise_unit("x"),
        {" MMHG ": "mmhg", "ΩÄG": "ΩÄg", "\tL": "\tl", " ": "null", None: "null"},
    )


def test_nullify_missing_replaces_only_exact_markers_and_nan(spark):
    rows = [(marker, math.nan) for marker in text.MISSING_MARKERS] + [
        ("na", 0.0),
        (" ", math.inf),
        ("N/A ", 1.0),
    ]
    cleaned = text.nullify_missing(
        create_small_table(spark, rows, "word string, number double")
    ).collect()
    assert [tuple(row) for row in cleaned] == [(None, None)] * len(
        text.MISSING_MARKERS
    ) + rows[-3:]


def test_time_arithmetic_ignores_daylight_saving_time(spark):
    # The session time zone skips from 02:00 to 03:00 on this date.
    df = create_small_table(
        spark,
        [(at("2152-03-12 01:30"), at("2152-03-12 02:59:59.5"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    row = df.select(
        temporal.shift_time("a", temporal.HOUR),
        temporal.elapsed_time("a", "b", temporal.SECOND),
        temporal.elapsed_whole_units("a", "b", temporal.SECOND),
        temporal.elapsed_whole_units("b", "a", temporal.SECOND),
        temporal.truncate_to_hour("b"),
    ).first()
    assert tuple(row) == (
        at("2152-03-12 02:30"),
        5399.5,
        5399,
        -5400,
        at("2152-03-12 02:00"),
    )


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    values = [
        "it's",
        "a\\b",
        "${env:HOME}",
        "two\nlines",
        "100%_",
        "",
        0.1,
        1e-300,
        -math.inf,
        -7,
        True,
        None,
    ]
    name = "odd `name`. with, everything"
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_evaluate_once_prevents_filter_from_duplicating_expression(spark):
    raw_df = spark.range(3).selectExpr("string(id) AS x")
    parsed_df = raw_df.select(evaluate_once(time=parsing.parse_event_time("x"))).filter(
        "time IS NOT NULL"
    )
    assert physical_plan(parsed_df).count("octet_length") == 1
