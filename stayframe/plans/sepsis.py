"""Cohort, column and feature definitions for the first-day sepsis study."""

from __future__ import annotations

from datetime import datetime

from stayframe.operators.coding import CodeRule
from stayframe.sources.schemas import ENTITY_KEYS

# ICD-9 and ICD-10 code prefixes and diagnosis title phrases that identify sepsis.
SEPSIS = CodeRule(
    prefixes=("038", "99591", "99592", "78552", "A40", "A41", "R6520", "R6521"),
    phrases=("sepsis", "septicemia", "septic shock"),
)

# Code prefixes and title phrases for the organ failures that may accompany sepsis.
ORGAN_FAILURES = {
    "kidney": CodeRule(("584", "N17"), ("kidney failure",)),
    "liver": CodeRule(("570", "K72"), ("liver failure",)),
    "heart": CodeRule(("428", "I50"), ("heart failure",)),
    "respiratory": CodeRule(("51881", "J96"), ("respiratory failure",)),
}

# Leading dataset columns, in output order: the IDs, then the candidate static columns.
ID_COLUMNS = ("stay_id", "subject_id", "hadm_id")
STATIC_COLUMNS = (
    "gender",
    "anchor_age",
    "anchor_year",
    "anchor_year_group",
    "race",
    "marital_status",
    "insurance",
    "language",
    "admission_type",
    "admission_location",
    "discharge_location",
    "first_careunit",
    "last_careunit",
    "icu_los_days",
    "hospital_los_days",
    "hospital_expire_flag",
    "sepsis_flag",
)
TEXT_COLUMNS = tuple(
    name
    for name in STATIC_COLUMNS
    for table in ENTITY_KEYS
    if table.types.get(name) == "string"
)

# Train/test cutoff: models and imputation are fitted on stays that began before this time and evaluated on the rest.
HOLDOUT_START = datetime(2154, 1, 1)

# Source -> feature -> case-insensitive regex patterns matched against item labels. A delivery's
# `feature_rules` table overrides these defaults.
FEATURE_RULES = {
    "chart": {
        "apache_ii_score": ["apache ii"],
        "apache_iv_score": ["apache ?iv", "aps"],
        "diastolic_bp": [
            "^abpd?$",
            "^arterial blood pressure diastolic$",
            "diastolic blood pressure",
        ],
        "glucose": ["^glucose$", "finger stick glucose"],
        "heart_rate": ["^heart rate$", "^hr$"],
        "mean_arterial_pressure": [
            "^map$",
            "arterial blood pressure mean",
            "mean arterial pressure",
        ],
        "oxygen_saturation": ["^o2 saturation$", "^spo2$", "oxygen saturation"],
        "respiratory_rate": ["^rr$", "respiratory rate"],
        "saps_score": ["saps"],
        "sofa_score": ["^sofa score$"],
        "systolic_bp": [
            "^abps?$",
            "^arterial blood pressure systolic$",
            "systolic blood pressure",
        ],
        "temperature": ["^temp$", "temperature"],
    },
    "output": {
        "urine_output": [
            "condom cath",
            "foley",
            "nephrostomy",
            "straight cath",
            "suprapubic",
            "urine",
            "void",
        ],
    },
    "lab": {
        "albumin": ["^albumin$"],
        "alt": ["^alt$", "alanine aminotransferase"],
        "anion_gap": ["anion gap"],
        "ast": ["^ast$", "aspartate aminotransferase"],
        "base_excess": ["base excess"],
        "bicarbonate": ["bicarbonate", "co2"],
        "bilirubin_total": ["bilirubin.*total", "total bilirubin"],
        "bun": ["^bun$", "blood urea nitrogen"],
        "calcium": ["^calcium$"],
        "chloride": ["^chloride$"],
        "creatinine": ["creatinine"],
        "glucose": ["^glucose$"],
        "hematocrit": ["^hct$", "^hematocrit$"],
        "hemoglobin": ["^hemoglobin$", "^hgb$"],
        "inr": ["^inr$", "international normalized ratio"],
        "lactate": ["lactate"],
        "magnesium": ["^magnesium$"],
        "paco2": ["co2 arterial", "paco2"],
        "pao2": ["pao2"],
        "ph": ["^ph$"],
        "phosphate": ["phosphate"],
        "platelets": ["platelets"],
        "potassium": ["^potassium$"],
        "pt": ["^pt$", "prothrombin time"],
        "ptt": ["^ptt$", "partial thromboplastin time"],
        "sodium": ["^sodium$"],
        "wbc": ["^wbc$", "white blood cell"],
    },
}

FEATURE_NAMES = tuple(
    dict.fromkeys(name for features in FEATURE_RULES.values() for name in features)
)
