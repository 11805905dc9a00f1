"""Read and write the versioned output of a dataset build.

<root>/preprocessing/<version>/dataset/   CSV with a header row
<root>/filtered/<version>/dataset/        the same table
<root>/filtered/<version>/summary.json    one JSON object
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayframe.files import Location
from stayframe.sources.csv_files import read_raw_csv, write_csv

PREPROCESSING = "preprocessing"
FILTERED = "filtered"
DATASET_FOLDER = "dataset"
SUMMARY_FILE = "summary.json"

SUMMARY_SCHEMA = """preprocessing_version string, filtered_version string, sepsis_patients bigint,
    sepsis_stays bigint, retained_rows bigint, retained_columns bigint,
    dropped_columns_missing_threshold array<string>, missing_threshold double, feature_count_before_filter bigint"""

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


@dataclass(frozen=True)
class VersionFolder:
    """The output directory for one version of a stage. Writes overwrite only that version's dataset or summary."""

    root: str
    stage: str
    version: str

    def __post_init__(self) -> None:
        for label in (self.stage, self.version):
            if not _LABEL_PATTERN.fullmatch(label):
                raise ValueError(
                    f"{label!r} is no valid label: use letters, digits, '.', '_' and '-'"
                )

    @property
    def path(self) -> str:
        return f"{self.root}/{self.stage}/{self.version}"

    @property
    def summary_path(self) -> str:
        return f"{self.path}/{SUMMARY_FILE}"

    def write_dataset(self, table: DataFrame) -> None:
        write_csv(table, f"{self.path}/{DATASET_FOLDER}", replace=True)

    def read_dataset(self, spark: SparkSession) -> DataFrame:
        """Read the dataset with all columns as strings. The category "null" stays a string, not a missing value."""
        return read_raw_csv(spark, f"{self.path}/{DATASET_FOLDER}")

    def write_summary(self, summary: DataFrame) -> None:
        Location(summary.sparkSession, self.summary_path).write_text(
            json.dumps(summary.first().asDict(), indent=2)
        )

    def read_summary(self, spark: SparkSession) -> DataFrame:
        return read_summary(spark, self.summary_path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).json(path, multiLine=True, mode="FAILFAST")
