"""Registry of batch jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayframe.plans import (
    cohort,
    daily,
    dataset,
    diagnoses,
    features,
    missingness,
    modelling,
    outcomes,
    quality,
    rule_review,
    series,
    statistics,
    steps,
)
from stayframe.plans.study import StudyInput

_MODULES = (
    dataset,
    cohort,
    diagnoses,
    features,
    series,
    missingness,
    rule_review,
    quality,
    outcomes,
    statistics,
    modelling,
    daily,
    steps,
)

# A job is any function defined in these modules whose first two parameters are `spark` and `data`.
JOBS: dict[str, Callable[[SparkSession, StudyInput], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
}
