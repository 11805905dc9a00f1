"""Build cohorts and analysis-ready datasets from intensive-care records with Spark."""

from stayframe.operators.coding import CodeRule
from stayframe.operators.cohort import Eligibility
from stayframe.plans.dataset import Version, build_versions, publish
from stayframe.plans.study import Settings, Study
from stayframe.session import build_session
from stayframe.sources.extracts import open_extracts

__all__ = [
    "CodeRule",
    "Eligibility",
    "Settings",
    "Study",
    "Version",
    "build_session",
    "build_versions",
    "open_extracts",
    "publish",
]
