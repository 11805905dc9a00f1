"""Source table definitions: schemas, directory layout and event join keys."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

# A row's position in its source file. Among duplicates, the "first" row is the one with the lowest value.
LINE_NO = "line_no"

# Identifies a stay's site when extracts from several sites are pooled.
SITE = "site"


class MissingColumnError(ValueError):
    """Raised when a source table lacks a required column."""


def require_columns(
    path: str, columns: Collection[str], required: Collection[str]
) -> None:
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnError(
            f"{path} lacks the required columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class TableSpec:
    """A source table's schema and its `folder` in the CSV layout. Dataset builds don't need the `optional` columns."""

    name: str
    folder: str
    ddl: str
    optional: tuple[str, ...] = ()
    keeps_extras: bool = False

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in schema order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def times(self) -> list[str]:
        """Names of the timestamp columns, including those declared as raw strings."""
        return [
            name
            for name, dtype in self.types.items()
            if dtype == "timestamp_ntz" or name == "charttime"
        ]


PATIENTS = TableSpec(
    "patients",
    "hosp",
    """line_no bigint, subject_id bigint, gender string, anchor_age int, anchor_year int,
       anchor_year_group string, dod string""",
    optional=(LINE_NO,),
)
ADMISSIONS = TableSpec(
    "admissions",
    "hosp",
    """line_no bigint, subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz,
       deathtime timestamp_ntz, admission_type string, admission_location string, discharge_location string,
       insurance string, language string, marital_status string, race string, hospital_expire_flag int""",
    optional=(LINE_NO,),
)
STAYS = TableSpec(
    "icustays",
    "icu",
    """line_no bigint, subject_id bigint, hadm_id bigint, stay_id bigint, first_careunit string,
       last_careunit string, intime timestamp_ntz, outtime timestamp_ntz, los double""",
    optional=(LINE_NO, "first_careunit", "last_careunit"),
    keeps_extras=True,
)
DIAGNOSES = TableSpec(
    "diagnoses_icd",
    "hosp",
    "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version string",
)
DIAGNOSIS_TITLES = TableSpec(
    "d_icd_diagnoses", "hosp", "icd_code string, icd_version string, long_title string"
)
ICU_ITEMS = TableSpec(
    "d_items",
    "icu",
    "line_no bigint, itemid bigint, label string, unitname string, param_type string",
    optional=(LINE_NO, "unitname", "param_type"),
)
LAB_ITEMS = TableSpec(
    "d_labitems",
    "hosp",
    "line_no bigint, itemid bigint, label string, fluid string",
    optional=(LINE_NO, "fluid"),
)
CHART_EVENTS = TableSpec(
    "chartevents",
    "icu",
    """stay_id bigint, hadm_id bigint, subject_id bigint, charttime string, storetime timestamp_ntz,
       itemid bigint, value string, valuenum double, valueuom string""",
    optional=("hadm_id", "subject_id", "storetime", "value", "valueuom"),
)
OUTPUT_EVENTS = TableSpec(
    "outputevents",
    "icu",
    """stay_id bigint, hadm_id bigint, subject_id bigint, charttime string, storetime timestamp_ntz,
       itemid bigint, value string, valueuom string""",
    optional=("hadm_id", "subject_id", "storetime", "valueuom"),
)
LAB_EVENTS = TableSpec(
    "labevents",
    "hosp",
    """labevent_id bigint, hadm_id bigint, subject_id bigint, charttime string, storetime timestamp_ntz,
       itemid bigint, value string, valuenum double, valueuom string, comments string""",
    optional=(
        "labevent_id",
        "subject_id",
        "storetime",
        "value",
        "valueuom",
        "comments",
    ),
)
FEATURE_RULES = TableSpec(
    "feature_rules",
    ".",
    "line_no bigint, source string, feature_name string, pattern string",
    optional=(LINE_NO,),
)
USER_EVENTS = TableSpec(
    "events", ".", "ts timestamp_ntz, user_id bigint, event_type string, value double"
)

RECORD_TABLES = (
    PATIENTS,
    ADMISSIONS,
    STAYS,
    DIAGNOSES,
    DIAGNOSIS_TITLES,
    ICU_ITEMS,
    LAB_ITEMS,
)
EVENT_TABLES = (CHART_EVENTS, OUTPUT_EVENTS, LAB_EVENTS)
SOURCE_TABLES = RECORD_TABLES + EVENT_TABLES
ENTITY_KEYS = {PATIENTS: "subject_id", ADMISSIONS: "hadm_id", STAYS: "stay_id"}


@dataclass(frozen=True)
class EventSource:
    """A table of measurements. `link` is its join key to stays, and `number` is its numeric result column."""

    name: str
    table: TableSpec
    dictionary: TableSpec
    link: str
    number: str


CHART = EventSource("chart", CHART_EVENTS, ICU_ITEMS, link="stay_id", number="valuenum")
OUTPUT = EventSource("output", OUTPUT_EVENTS, ICU_ITEMS, link="stay_id", number="value")
LAB = EventSource("lab", LAB_EVENTS, LAB_ITEMS, link="hadm_id", number="valuenum")

# In order of precedence: when several sources provide a feature, the first one listed is used.
EVENT_SOURCES = (CHART, OUTPUT, LAB)
SOURCE_NAMES = tuple(source.name for source in EVENT_SOURCES)
