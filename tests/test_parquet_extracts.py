"""Test reading Parquet extracts whose tables differ from the declared schemas."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayframe import open_extracts
from stayframe.operators.events import parse_valid_events
from stayframe.sources import schemas
from tests.support import assert_same_rows, at


def test_missing_required_column_raises_instead_of_reading_as_null(spark, tmp_path):
    pq.write_table(pa.table({"itemid": [1]}), tmp_path / "d_labitems.parquet")
    with pytest.raises(
        schemas.MissingColumnError,
        match="d_labitems.parquet lacks the required columns: label",
    ):
        open_extracts(spark, str(tmp_path)).raw(schemas.LAB_ITEMS)


def test_mismatched_types_are_cast_and_optional_columns_may_be_absent(spark, tmp_path):
    time = at("2152-03-12 02:30")
    columns = {
        "stay_id": pa.array([1], pa.int32()),
        "itemid": [7.0],
        "charttime": [time],
        "value": [2.5],
    }
    pq.write_table(pa.table(columns), tmp_path / "outputevents.parquet")
    events = parse_valid_events(
        open_extracts(spark, str(tmp_path)).raw(schemas.OUTPUT_EVENTS), schemas.OUTPUT
    )
    result = events.select(
        "link_id", "itemid", "charttime", "value", "valueuom", "storetime"
    )
    assert_same_rows(result, [(1, 7, time, 2.5, None, None)])


def test_line_numbers_follow_file_name_order(spark, tmp_path):
    (tmp_path / "d_labitems.parquet").mkdir()
    for part, items in enumerate([[5, 4], [3, 2, 1]]):
        rows = pa.table({"itemid": items, "label": ["x"] * len(items)})
        pq.write_table(
            rows, tmp_path / f"d_labitems.parquet/{part}.parquet", row_group_size=2
        )
    rows = (
        open_extracts(spark, str(tmp_path))
        .raw(schemas.LAB_ITEMS)
        .orderBy("line_no")
        .collect()
    )
    assert [row.itemid for row in rows] == [5, 4, 3, 2, 1]
