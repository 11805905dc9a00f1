"""Small source datasets for tests. All records are synthetic, including the corrupted text."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from stayframe.plans.sepsis import FEATURE_RULES
from stayframe.sources import schemas

Rows = list[dict[str, Any]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

RULE_ROWS = [
    {"source": source, "feature_name": name, "pattern": pattern}
    for source, features in FEATURE_RULES.items()
    for name, patterns in features.items()
    for pattern in patterns
]


def to_arrow_table(table: schemas.TableSpec, rows: Rows) -> pa.Table:
    """Convert rows to Arrow using the table's schema. Missing columns are null, and `line_no` is assigned sequentially."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    return pa.Table.from_pylist(
        [{"line_no": line_no, **row} for line_no, row in enumerate(rows, start=1)],
        schema,
    )


def write_delivery(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write a Parquet dataset. Omitted tables are empty, except feature rules, which default to the built-in ones."""
    tables = {"feature_rules": RULE_ROWS, **tables}
    for table in (*schemas.SOURCE_TABLES, schemas.FEATURE_RULES, schemas.USER_EVENTS):
        pq.write_table(
            to_arrow_table(table, tables.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


_ICU_ITEMS = [
    (1, "Heart Rate", "Numeric"),
    (2, "hr", "NUMERIC with tag"),
    (3, "MAP", "Numeric"),
    (3, "map", "Numeric"),
    (4, "ABP", "Numeric"),
    (5, "Temperature °F", "Numeric"),
    (6, "Temperature Site", "Text"),
    (7, "Glucose", "Numeric"),
    (8, "SOFA Score", "Numeric"),
    (9, "Heart Rate ", "Numeric"),
    (10, "Foley (urine)", "Numeric"),
    (11, "N/A", "Numeric"),
    (11, "Void", "Numeric"),
    (12, "Urine temperature", "Numeric"),
    (13, "RR", None),
    (None, "SpO2", "Numeric"),
]
_LAB_ITEMS = [
    (1, "Lactate"),
    (2, "Lactate Dehydrogenase"),
    (3, "CREATININE"),
    (3, "Creatinine"),
    (4, "Creatinine "),
    (5, "Glucose"),
    (6, "PaCO2"),
    (7, "Platelets"),
    (8, "Bilirubin, Total"),
    (9, None),
    (None, "Sodium"),
    (None, "lactate"),
]
_TITLES = [
    ("A419", "10", "Sepsis"),
    ("A419", "10", "Sepsis"),
    ("O85", "10", "Puerperal SEPSIS"),
    ("O85", "10", "Fever"),
    ("O85", "9", "Heart failure and kidney failure"),
    ("I10", "10", None),
    ("I1.0", "10", "Liver failure"),
    ("NA", "10", "Septic shock"),
    ("Z1", None, "Septicemia"),
    (None, "9", "Asepsis"),
]
_CODES = [
    "A419",
    "a41.9",
    " 038",
    "R65.2-1",
    "O85",
    "O85",
    "o85",
    "I10",
    "i10",
    "N17.9",
    "J96",
    "428",
    "NA",
    "Z1",
    "38",
    None,
]
_BAD_TIMES = [
    None,
    "",
    "N/A",
    "2152-02-30 10:00:00",
    "2152-06-03T10:00:00",
    "2152-06-03 24:00:00",
    "2152-06-03 10:00",
]
_VOLUMES = [
    "100",
    "100",
    "40.0",
    "+55.5",
    ".5",
    "70e0",
    " 12 ",
    "0",
    "-0",
    "-5",
    "98.6F",
    "1d",
    "1,200",
    "inf",
    "1e999",
    None,
]
_DEATH_DATES = [
    None,
    None,
    "2152-06-03",
    "2152-06-10",
    "2152-9-01",
    "2154-02-30",
    "2154-03-31",
    "N/A",
]
_UNITS = ["mmHg", "MMHG ", "°F", "µG", " ", "N/A", "Null", None]

# Stays start near a daylight saving transition, the cutoff between two data deliveries, and two year boundaries.
_BASE_DATES = [
    datetime(2152, 3, 11),
    datetime(2152, 6, 2),
    datetime(2150, 12, 30),
    datetime(2153, 12, 30),
]

# Offsets cluster at the jobs' window boundaries, and repeat to produce timestamp ties.
_HOURS_FROM_ENTRY = [
    -720,
    -48,
    -2,
    -1,
    0,
    0,
    1,
    1,
    2,
    3,
    4,
    6,
    8,
    12,
    23,
    24,
    24,
    47,
    48,
    50,
    72,
    168,
]


class _EdgeCaseGenerator(random.Random):
    """Generate records from small value sets, so that ties, duplicates, gaps and boundary values are common."""

    def mostly(self, default: Any, alternatives: Sequence[Any] = (None,)) -> Any:
        return default if self.random() < 0.9 else self.choice(alternatives)

    def copies(self) -> range:
        return range(self.choice([1, 1, 1, 2, 3]))

    def patient(self, subject_id: int) -> dict[str, Any]:
        return {
            "subject_id": self.mostly(subject_id),
            "gender": self.mostly(self.choice("FM"), [None, "NA", "f"]),
            "anchor_age": self.mostly(
                self.choice([18, 19, 65, 69, 70]), [None, 16, 17]
            ),
            "anchor_year": self.mostly(self.choice([2150, 2151])),
            "anchor_year_group": self.mostly(
                self.choice(["2010 - 2012", "2013 - 2015"])
            ),
            "dod": self.choice(_DEATH_DATES),
        }

    def admission(
        self, subject_id: int, hadm_id: int, base_date: datetime
    ) -> dict[str, Any]:
        return {
            "subject_id": self.mostly(subject_id, [None, subject_id + 1]),
            "hadm_id": self.mostly(hadm_id),
            "admittime": self.mostly(
                base_date + timedelta(days=self.choice([0, 0, 2]))
            ),
            "dischtime": self.mostly(
                base_date + timedelta(days=self.choice([-1, 2, 5.5, 53]))
            ),
            "admission_type": self.mostly(
                self.choice(["URGENT", "ELECTIVE"]), [None, " "]
            ),
            "admission_location": self.choice(
                ['Ward "B"', "A\\B", "two\nlines", " ER "]
            ),
            "discharge_location": self.mostly("HOME, WITH CARE", [None, "", "N/A"]),
            "language": self.mostly("N/A", ["Français"]),
            "race": self.mostly("A", ["null", "B"]),
            "hospital_expire_flag": self.mostly(self.choice([0, 0, 1]), [None, 2]),
        }

    def stay(
        self, subject_id: int, hadm_id: int, stay_id: int, intime: datetime
    ) -> dict[str, Any]:
        los_days = self.mostly(self.choice([1.5, 2, 3]), [-1, 0, 0.5, 1])
        return {
            "subject_id": self.mostly(subject_id, [None, subject_id + 1]),
            "hadm_id": self.mostly(hadm_id, [None, hadm_id + 1]),
            "stay_id": self.mostly(stay_id),
            "first_careunit": self.mostly(
                self.choice(["MICU", "Unité, Nord"]), [None, "micu", "None"]
            ),
            "last_careunit": "MICU",
            "intime": self.mostly(intime, [None, intime + timedelta(microseconds=1)]),
            "outtime": self.mostly(
                intime + timedelta(days=los_days), [None, datetime(9999, 12, 31)]
            ),
            "los": self.mostly(float(los_days), [None, math.nan, 7.0]),
        }

    def event(
        self,
        subject_id: int,
        hadm_id: int,
        stay_id: int,
        intime: datetime,
        item_ids: list[int],
    ) -> dict[str, Any]:
        event_time = intime + timedelta(
            hours=self.choice(_HOURS_FROM_ENTRY), seconds=self.choice([0, 0, 0, -1, 1])
        )
        return {
            "subject_id": self.mostly(subject_id),
            "hadm_id": self.mostly(hadm_id, [None, 1]),
            "stay_id": self.mostly(stay_id, [None, 1]),
            "itemid": self.mostly(self.choice(item_ids), [None, 99]),
            "charttime": self.mostly(str(event_time), _BAD_TIMES),
            "storetime": self.mostly(
                event_time
                + timedelta(seconds=self.choice([-0.5, 0, 60, 7200, 86400, 86401.5]))
            ),
            "value": self.choice(_VOLUMES),
            "valueuom": self.choice(_UNITS),
        }

    def number(self, typical_values: Sequence[float]) -> float | None:
        return self.mostly(
            self.choice(typical_values),
            [None, math.nan, math.inf, 0.0, -0.0, -3.0, 1000 * self.random()],
        )

    def diagnosis(self, hadm_id: int, code: str | None) -> dict[str, Any]:
        return {
            "hadm_id": self.mostly(hadm_id),
            "icd_code": code,
            "icd_version": self.mostly("10", ["9", "9", "", None]),
        }

    def chart_event(self, *stay_args: Any) -> dict[str, Any]:
        event = self.event(*stay_args, [1, 2, 3, 3, 3, 3, 4, 5, 6, 7, 8, 9, 12, 13])
        return event | {
            "valuenum": self.number([37.0, 50.0, 60.5, 64.0, 65.0, 70.0, 98.6])
        }

    def lab_event(self, *stay_args: Any) -> dict[str, Any]:
        event = self.event(*stay_args, [1, 1, 2, 3, 3, 3, 4, 5, 6, 7, 8, 9])
        lab_value = self.number([0.9, 1.1, 1.2, 1.4, 2.0, 3.5, 100.0])
        return event | {"valuenum": lab_value, "labevent_id": self.getrandbits(48)}

    def user_event(self, user_id: int) -> dict[str, Any]:
        return {
            "user_id": self.mostly(user_id),
            "ts": self.mostly(
                _BASE_DATES[0]
                + timedelta(
                    hours=12 * self.randint(0, 4), microseconds=self.randint(0, 1)
                )
            ),
            "event_type": self.choice(
                ["signup", "click", "click", "view", "Signup", "error", None]
            ),
            "value": self.number([1.0, 2.5]),
        }


def generate_edge_case_tables(seed: int, num_patients: int = 24) -> dict[str, Rows]:
    """Generate a small hospital dataset with frequent nulls, duplicates and malformed values."""
    generator = _EdgeCaseGenerator(seed)
    tables: dict[str, Rows] = {
        table.name: [] for table in (*schemas.SOURCE_TABLES, schemas.USER_EVENTS)
    }
    for subject_id in range(1, num_patients + 1):
        tables["patients"] += [
            generator.patient(subject_id) for _ in generator.copies()
        ]
        for hadm_id in (10 * subject_id + i for i in range(generator.randint(1, 3))):
            base_date = generator.choice(_BASE_DATES)
            tables["admissions"] += [
                generator.admission(subject_id, hadm_id, base_date)
                for _ in generator.copies()
            ]
            tables["diagnoses_icd"] += [
                generator.diagnosis(hadm_id, code)
                for code in generator.choices(_CODES, k=5)
            ]
            for stay_id in (10 * hadm_id + i for i in generator.copies()):
                stay_args = (
                    subject_id,
                    hadm_id,
                    stay_id,
                    base_date + timedelta(hours=12 * generator.randint(0, 5)),
                )
                tables["icustays"] += [
                    generator.stay(*stay_args) for _ in generator.copies()
                ]
                for _ in range(generator.choice([0, 10, 40, 40])):
                    chart_event, lab_event = generator.chart_event(
                        *stay_args
                    ), generator.lab_event(*stay_args)
                    tables["chartevents"] += [chart_event for _ in generator.copies()]
                    tables["labevents"] += [lab_event for _ in generator.copies()]
                    tables["outputevents"].append(
                        generator.event(*stay_args, [10, 10, 11, 12, 1])
                    )
        tables["events"] += [generator.user_event(subject_id) for _ in range(12)]
    for rows in tables.values():
        generator.shuffle(rows)
    return tables | {
        "d_items": [
            {"itemid": item_id, "label": label, "param_type": param_type}
            for item_id, label, param_type in _ICU_ITEMS
        ],
        "d_labitems": [
            {"itemid": item_id, "label": label} for item_id, label in _LAB_ITEMS
        ],
        "d_icd_diagnoses": [
            dict(zip(schemas.DIAGNOSIS_TITLES.types, title, strict=True))
            for title in _TITLES
        ],
        "feature_rules": [
            *RULE_ROWS,
            RULE_ROWS[8],
            {"source": "notes", "feature_name": "anything", "pattern": "."},
        ],
    }
