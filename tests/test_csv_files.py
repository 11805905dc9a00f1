"""Tests for reading and writing CSV. All file contents, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import random
from pathlib import Path

import pytest

from stayframe.sources import schemas
from stayframe.sources.audit import audit_extracts
from stayframe.sources.csv_files import (
    MissingExtractError,
    read_fields,
    read_table,
    repartition_large_files,
    write_csv,
)
from stayframe.sources.extracts import CsvExtracts
from stayframe.workspace import create_small_table
from tests.support import assert_same_rows, at


def write(path: Path, content: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(content.encode()) if path.suffix == ".gz" else content.encode()
    )
    return str(path)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, compression):
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "007",
        "é",
        "🩺",
        "\0",
        " ",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3))
        for _ in range(3000)
    ]
    rows += [("x" * 50_000, None, "null"), (None, None, None)]
    write_csv(
        create_small_table(spark, rows, "a string, b string, c string"),
        str(tmp_path / "t"),
        compression=compression,
    )
    assert_same_rows(read_fields(spark, str(tmp_path / "t")), rows)


def test_round_trip_preserves_timestamp_microseconds(spark, tmp_path):
    row = (1, 2, 3, 4, "ICU", None, at("2152-03-12 02:30:00.000001"), None, 0.1 + 0.2)
    write_csv(create_small_table(spark, [row], schemas.STAYS.ddl), str(tmp_path / "t"))
    assert [
        tuple(actual)
        for actual in read_table(spark, str(tmp_path / "t"), schemas.STAYS).collect()
    ] == [row]


def test_columns_are_read_by_name_and_codes_remain_strings(spark, tmp_path):
    content = "\ufefficd_version,note,icd_code,seq_num,hadm_id,subject_id\r\n9,x,0389,1,20.0,NA\r\n10,y,N/A,,21,2\r\n"
    df = read_table(spark, write(tmp_path / "d.csv", content), schemas.DIAGNOSES)
    assert df.dtypes == list(schemas.DIAGNOSES.types.items())
    assert_same_rows(df, [(None, 20, 1, "0389", "9"), (2, 21, None, None, "10")])


def test_extra_columns_may_be_unnamed_or_duplicated(spark, tmp_path):
    path = write(tmp_path / "d.csv", ",itemid,note,label,note\n0,7,a,Lactate,b\n")
    assert_same_rows(read_table(spark, path, schemas.LAB_ITEMS), [(1, 7, "Lactate")])


def test_missing_column_error_lists_column_names(spark, tmp_path):
    with pytest.raises(schemas.MissingColumnError, match="icd_version, long_title"):
        read_table(
            spark,
            write(tmp_path / "d.csv", "icd_code\nA41\n"),
            schemas.DIAGNOSIS_TITLES,
        )


def test_prefers_gzip_and_lists_all_candidate_paths_when_missing(spark, tmp_path):
    def read_labels():
        return [
            row.label
            for row in CsvExtracts(spark, str(tmp_path))
            .clean(schemas.LAB_ITEMS)
            .collect()
        ]

    with pytest.raises(
        MissingExtractError,
        match=r"hosp/d_labitems\.csv\.gz or .*hosp/d_labitems\.csv$",
    ):
        read_labels()
    write(tmp_path / "hosp/d_labitems.csv", "itemid,label\n1,plain\n")
    assert read_labels() == ["plain"]
    write(tmp_path / "hosp/d_labitems.csv.gz", "itemid,label\n1,compressed\n")
    assert read_labels() == ["compressed"]


def test_line_numbers_follow_file_name_order(spark, tmp_path):
    # The later files are larger, and Spark reads large files first.
    for part in range(12):
        item_ids = range(part**2, (part + 1) ** 2)
        write(
            tmp_path / f"part {part:02}.csv",
            "itemid,label\n" + "".join(f"{item_id},x\n" for item_id in item_ids),
        )
    rows = (
        read_table(spark, str(tmp_path), schemas.LAB_ITEMS).orderBy("line_no").collect()
    )
    assert [row.itemid for row in rows] == list(range(144))
    assert len({row.line_no for row in rows}) == 144


def test_large_file_is_repartitioned(spark, tmp_path):
    path = write(tmp_path / "t.csv", "x\n" + "1\n" * 500)
    repartitioned_df = repartition_large_files(
        read_fields(spark, path), path, task_bytes=100
    )
    assert repartitioned_df.count() == 500
    assert repartitioned_df.selectExpr("spark_partition_id()").distinct().count() >= 10


def test_audit_scans_entire_files_and_continues_after_failure(spark, tmp_path):
    content = "id,note\n" + "".join(
        f'{row_id},"two\nlines"\n' for row_id in range(300_000)
    )
    truncated_path = Path(write(tmp_path / "cut.csv.gz", content))
    truncated_path.write_bytes(
        truncated_path.read_bytes()[: truncated_path.stat().st_size // 2]
    )
    write(tmp_path / "mixed/a.csv", "id,note\n1,x\n")
    write(tmp_path / "mixed/b.csv", "note,id\nx,1\n")
    assert len(read_fields(spark, str(truncated_path)).take(5)) == 5

    locations = {
        "cut": [str(truncated_path)],
        "whole": [str(tmp_path / "absent"), write(tmp_path / "whole.csv.gz", content)],
        "header": [write(tmp_path / "header.csv", "id\n")],
        "blank": [write(tmp_path / "blank.csv", "")],
        "mixed": [str(tmp_path / "mixed")],
        "absent": [str(tmp_path / "absent")],
    }
    audit_df = audit_extracts(spark, locations).selectExpr(
        "* EXCEPT (error)", "length(error) > 0"
    )
    assert_same_rows(
        audit_df,
        [
            ("cut", "unreadable", None, None, None, True),
            ("whole", "ok", ["id", "note"], 2, 300_000, None),
            ("header", "ok", ["id"], 1, 0, None),
            ("blank", "unreadable", None, None, None, True),
            ("mixed", "unreadable", None, None, None, True),
            ("absent", "missing", None, None, None, True),
        ],
    )


def test_large_partition_is_split_into_multiple_gzip_files_for_parallel_reads(
    spark, tmp_path
):
    write_csv(
        spark.range(1_000_001, numPartitions=1), str(tmp_path / "t"), compression="gzip"
    )
    df = read_fields(spark, str(tmp_path / "t"))
    assert sorted(
        count for _, count in df.groupBy("_metadata.file_name").count().collect()
    ) == [1, 1_000_000]
    assert df.selectExpr("sum(bigint(id))").first()[0] == sum(range(1_000_001))
