"""Load version settings from `<root>/preprocessing/<version>.yaml` and `<root>/filtered/<version>.yaml`."""

from __future__ import annotations

from collections import ChainMap
from pathlib import Path
from typing import Any, NamedTuple

from stayframe.operators.cohort import Eligibility
from stayframe.plans.dataset import Version
from stayframe.plans.study import Settings
from stayframe.sources.versions import FILTERED, PREPROCESSING


class BuildConfig(NamedTuple):
    """The `build_versions` arguments defined by the two config files."""

    preprocessing: Version
    filtered: Version
    settings: Settings


def load_config(
    root: str | Path, preprocessing_version: str, filtered_version: str
) -> BuildConfig:
    """Load the config files for both versions, ignoring unknown keys.

    If both files set an eligibility criterion, the preprocessing config takes precedence.
    """
    preprocessing = _read(Path(root, PREPROCESSING, f"{preprocessing_version}.yaml"))
    criteria = _get_section(
        _read(Path(root, FILTERED, f"{filtered_version}.yaml")), "criteria"
    )
    cohort_config = ChainMap(_get_section(preprocessing, "cohort"), criteria)
    defaults = Settings()
    eligibility = Eligibility(
        cohort_config.get("minimum_age_years", defaults.eligibility.min_age),
        cohort_config.get("minimum_icu_los_days", defaults.eligibility.min_los_days),
        cohort_config.get(
            "require_discharge_information", defaults.eligibility.require_discharge
        ),
    )
    window_hours = _get_section(preprocessing, "aggregation").get(
        "window_hours", defaults.window_hours
    )
    return BuildConfig(
        Version(
            preprocessing_version,
            _get_section(preprocessing, "missingness").get("threshold"),
        ),
        Version(filtered_version, criteria.get("missing_rate_threshold")),
        Settings(eligibility=eligibility, window_hours=window_hours),
    )


def _read(path: Path) -> dict[str, Any]:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "Reading version settings needs PyYAML: install stayframe[yaml]."
        ) from error
    return yaml.safe_load(path.read_text(encoding="utf-8")) or {}


def _get_section(config: dict[str, Any], name: str) -> dict[str, Any]:
    """Return the non-null entries of a config section."""
    return {
        key: value
        for key, value in (config.get(name) or {}).items()
        if value is not None
    }
