"""Parse raw event rows into typed events. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import (
    evaluate_once,
    literal,
    aliased_exprs,
    quoted,
)
from stayframe.functions.parsing import finite_or_null, parse_event_time, parse_number
from stayframe.functions.text import nullify_markers
from stayframe.sources.schemas import EventSource


def event_keys(raw: DataFrame, source: EventSource) -> DataFrame:
    """Select each row's `source`, `link_id`, `itemid` and unparsed `charttime`."""
    return raw.selectExpr(
        f"{literal(source.name)} AS source",
        f"{source.link} AS link_id",
        "itemid",
        "charttime",
    )


def parse_events(raw: DataFrame, source: EventSource) -> DataFrame:
    """Add `source` and `link_id`, and parse `charttime` and `value`. Invalid or non-finite values become null.

    Other columns pass through, except `stay_id`, which is only reliable after a join with stays.
    `valueuom` and `storetime` default to null if the input lacks those columns.
    """
    dtypes = dict(raw.dtypes)
    event_time = (
        parse_event_time("charttime")
        if dtypes["charttime"] == "string"
        else F.col("charttime")
    )
    value = (
        parse_number(source.number)
        if dtypes[source.number] == "string"
        else F.col(source.number)
    )
    passthrough = {
        name: quoted(name)
        for name in dtypes
        if name not in ("stay_id", "charttime", "value", source.number)
    }
    passthrough = {
        "valueuom": "string(NULL)",
        "storetime": "cast(NULL AS timestamp_ntz)",
    } | passthrough
    parsed = raw.select(
        *aliased_exprs(source=literal(source.name), link_id=source.link, **passthrough),
        evaluate_once(charttime=event_time, value=value),
    )
    return parsed.withColumns(
        {"value": finite_or_null("value"), "valueuom": nullify_markers("valueuom")}
    )


def parse_valid_events(
    raw: DataFrame, source: EventSource, key: str = "link_id"
) -> DataFrame:
    """Parse events and drop rows with a null `key` column, `itemid`, `charttime` or `value`."""
    required_cols = (key, "itemid", "charttime", "value")
    return parse_events(raw, source).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    )
