"""Study context: a delivery of extracts, its settings, and the derived tables shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.operators.catalog import Catalog, build_catalog, build_rules_table
from stayframe.operators.coding import (
    CodeRule,
    find_matching_admissions,
    filter_by_admissions,
)
from stayframe.operators.cohort import CONDITION_FLAG, Eligibility, select_cohort
from stayframe.operators.events import event_keys, parse_valid_events
from stayframe.operators.features import (
    SERIES_KEY,
    Feature,
    FeatureTable,
    MaterialisedStays,
    build_feature_table,
    means_from_sums,
)
from stayframe.operators.missing import Imputation, fit_imputation
from stayframe.operators.rows import keep_first, union_all
from stayframe.plans import sepsis
from stayframe.session import run_concurrently
from stayframe.sources import schemas
from stayframe.sources.extracts import Extracts, open_extracts
from stayframe.sources.schemas import EVENT_SOURCES, SOURCE_NAMES, EventSource
from stayframe.workspace import scratch_scope

DEFAULT_MISSING_THRESHOLD = 0.70

EVENT_COLUMNS = (
    "source",
    "link_id",
    "itemid",
    "charttime",
    "value",
    "valueuom",
    "storetime",
)
READING_COLUMNS = (*SERIES_KEY, "itemid", "charttime", "value", "valueuom")


@dataclass(frozen=True)
class Settings:
    """Selection criteria and missing-value handling for a study. Defaults match the first-day sepsis study."""

    condition: CodeRule = sepsis.SEPSIS
    eligibility: Eligibility = Eligibility()
    window_hours: int = 24
    missing_threshold: float = DEFAULT_MISSING_THRESHOLD
    exact_medians: bool = True
    strict_catalog: bool = False

    def __post_init__(self) -> None:
        if self.window_hours <= 0:
            raise ValueError(f"window_hours must be positive, not {self.window_hours}")
        if not 0 <= self.missing_threshold <= 1:
            raise ValueError(
                f"missing_threshold must be from 0 to 1, not {self.missing_threshold}"
            )

    @property
    def window(self) -> timedelta:
        return timedelta(hours=self.window_hours)


class Study:
    """Pipeline steps shared by all jobs. Materialised tables are computed on first use and cached.

    Pass one `Study` to several jobs to reuse its cohort, catalog and feature table. `rules`
    overrides the delivery's feature rules, which in turn override the built-in defaults.
    """

    def __init__(
        self,
        extracts: Extracts,
        settings: Settings = Settings(),
        rules: DataFrame | None = None,
    ) -> None:
        self.spark = extracts.spark
        self.extracts = extracts
        self.settings = settings
        self._rules = rules

    @contextmanager
    def releasing(self) -> Iterator[Study]:
        """On exit, drop the scratch tables created in this context and clear the properties cached in it.

        Results must be written or collected before the context exits.
        """
        existing_attrs = set(vars(self))
        try:
            with scratch_scope(self.spark):
                yield self
        finally:
            for name in set(vars(self)) - existing_attrs:
                delattr(self, name)

    @cached_property
    def rules(self) -> DataFrame:
        custom_rules = (
            self._rules if self._rules is not None else self.extracts.feature_rules()
        )
        return (
            custom_rules
            if custom_rules is not None
            else build_rules_table(self.spark, sepsis.FEATURE_RULES)
        )

    @cached_property
    def patients(self) -> DataFrame:
        return self.extracts.clean(schemas.PATIENTS)

    @cached_property
    def admissions(self) -> DataFrame:
        return self.extracts.clean(schemas.ADMISSIONS)

    @cached_property
    def stays(self) -> DataFrame:
        return self.extracts.clean(schemas.STAYS)

    @property
    def first_stay_rows(self) -> DataFrame:
        """The first row of every stay, including non-cohort stays, limited to the columns in the schema."""
        projected = self.stays.select(
            *[name for name in schemas.STAYS.types if name in self.stays.columns]
        )
        return keep_first(projected, ["stay_id"], [schemas.LINE_NO])

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.extracts.clean(schemas.DIAGNOSES)

    @cached_property
    def titles(self) -> DataFrame:
        return self.extracts.clean(schemas.DIAGNOSIS_TITLES)

    @cached_property
    def dictionaries(self) -> dict[str, DataFrame]:
        """The item dictionaries, keyed by event source name."""
        tables = self.extracts.load(
            [schemas.ICU_ITEMS, schemas.LAB_ITEMS], self.extracts.clean
        )
        return {source.name: tables[source.dictionary.name] for source in EVENT_SOURCES}

    @cached_property
    def flagged_admissions(self) -> DataFrame:
        """The `hadm_id` of each admission diagnosed with the study's condition."""
        return find_matching_admissions(
            self.diagnoses, self.titles, self.settings.condition
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """The eligible stays as a lazy plan, for jobs that read them once."""
        flagged_admissions, stays, admissions, patients = run_concurrently(
            self.spark,
            lambda: self.flagged_admissions,
            lambda: self.extracts.with_delivered_times(schemas.STAYS),
            lambda: self.extracts.with_delivered_times(schemas.ADMISSIONS),
            lambda: self.patients,
        )
        eligible = select_cohort(
            filter_by_admissions(stays, flagged_admissions),
            admissions,
            patients,
            self.settings.eligibility,
        )
        return eligible.withColumn(CONDITION_FLAG, F.lit(1))

    @cached_property
    def stored_cohort(self) -> MaterialisedStays:
        """The eligible stays as a materialised table, for jobs that read them repeatedly."""
        return MaterialisedStays.of(self.cohort)

    @cached_property
    def timed_stays(self) -> MaterialisedStays:
        """The cohort IDs and timestamps needed to join events. Reuses `stored_cohort` if it is already cached."""
        if "stored_cohort" in vars(self):
            return self.stored_cohort
        return MaterialisedStays.of(
            self.cohort.select(*sepsis.ID_COLUMNS, "intime", "outtime")
        )

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(build_catalog(self.dictionaries, self.rules))

    def prepare(self) -> None:
        """Compute the cohort stays and the catalog concurrently, before scanning the events."""
        run_concurrently(self.spark, lambda: self.timed_stays, lambda: self.catalog)

    def over_events(
        self,
        transform: Callable[[DataFrame, EventSource], DataFrame],
        sources: Iterable[EventSource] = EVENT_SOURCES,
    ) -> DataFrame:
        """Apply `transform` to each source's raw events concurrently and union the results."""

        def transform_source(source: EventSource) -> DataFrame:
            return transform(self.extracts.raw(source.table), source)

        return union_all(
            run_concurrently(
                self.spark, *[partial(transform_source, source) for source in sources]
            )
        )

    def raw_events(self) -> DataFrame:
        """Return the `source`, `link_id`, `itemid` and unparsed `charttime` of every event row."""
        return self.over_events(event_keys)

    def typed_events(self) -> DataFrame:
        """Return the valid, parsed events from all sources, including those outside the cohort."""
        return self.over_events(
            lambda raw, source: parse_valid_events(raw, source).selectExpr(
                *EVENT_COLUMNS
            )
        )

    def labelled(
        self, raw: DataFrame, source: EventSource, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Label a source's raw rows with their item's `feature_name`, optionally restricted to `features`."""
        return self.catalog.label_events(raw, source.name, features)

    def readings_in(
        self,
        raw: DataFrame,
        source: EventSource,
        features: Sequence[str] | None = None,
        window: timedelta | None = None,
    ) -> DataFrame:
        """Return one row per valid event, feature and cohort stay whose window contains it, with the window bounds.

        `raw` may be an incremental delivery or a streaming DataFrame.
        """
        labelled = self.labelled(raw, source, features)
        window_events = self.timed_stays.events_within(
            labelled, source, window or self.settings.window
        )
        return window_events.selectExpr(
            *READING_COLUMNS, "storetime", "window_start", "window_end"
        )

    def readings(
        self,
        sources: Sequence[EventSource] = EVENT_SOURCES,
        features: Sequence[str] | None = None,
        window: timedelta | None = None,
    ) -> DataFrame:
        """Apply `readings_in` to the study's own event tables and union the results."""
        self.prepare()
        return self.over_events(
            partial(self.readings_in, features=features, window=window), sources
        )

    def means(
        self,
        sources: Sequence[EventSource] = EVENT_SOURCES,
        features: Sequence[str] | None = None,
    ) -> DataFrame:
        """Compute `reading_count` and `mean_value` per stay, source and feature."""
        self.prepare()
        return means_from_sums(
            self.sums(self.timed_stays, self.settings.window, sources, features),
            SERIES_KEY,
        )

    def sums(
        self,
        stays: MaterialisedStays,
        window: timedelta,
        sources: Sequence[EventSource],
        features: Sequence[str] | None,
    ) -> DataFrame:
        """Aggregate the study's events per feature with `MaterialisedStays.sums_within`."""

        def aggregate_source(raw: DataFrame, source: EventSource) -> DataFrame:
            return stays.sums_within(
                self.labelled(raw, source, features), source, window, "feature_name"
            )

        return self.over_events(aggregate_source, sources)

    @cached_property
    def catalogued_features(self) -> list[Feature]:
        """The features with at least one catalog item. The count is bounded by the number of rules."""
        return sorted(
            {Feature(source, name) for source, _, name in self.catalog.entries}
        )

    @property
    def static_columns(self) -> list[str]:
        """The static dataset columns present in this delivery."""
        return [name for name in sepsis.STATIC_COLUMNS if name in self.cohort.columns]

    @cached_property
    def feature_table(self) -> FeatureTable:
        """The dataset before pruning and imputation, plus the internal `_intime` column."""
        cohort, catalogued_features = run_concurrently(
            self.spark, lambda: self.stored_cohort, lambda: self.catalogued_features
        )
        stays = cohort.frame.selectExpr(
            *sepsis.ID_COLUMNS, "intime AS _intime", *self.static_columns
        )
        return build_feature_table(
            stays, self.static_columns, self.means(), catalogued_features, SOURCE_NAMES
        )

    def with_threshold(self, missing_threshold: float) -> Study:
        """Return a copy with a different missing-rate threshold. Both studies share a single scan of the events."""
        table, study_copy = self.feature_table, copy(self)
        study_copy.settings, study_copy.feature_table = (
            replace(self.settings, missing_threshold=missing_threshold),
            table,
        )
        cached_imputation = vars(study_copy).pop("imputation", None)
        if (
            cached_imputation is not None
            and missing_threshold <= self.settings.missing_threshold
        ):
            # No refit is needed: a lower threshold can only drop columns, and fill values are independent per column.
            retained_columns = table.completeness.kept(missing_threshold)
            study_copy.imputation = Imputation(
                tuple(
                    fill
                    for fill in cached_imputation.fills
                    if fill.column_name in retained_columns
                )
            )
        return study_copy

    def same_but_for_threshold(self, other: Study) -> bool:
        """Check whether `other` has the same delivery, read options, rules and settings, ignoring `missing_threshold`."""

        def comparison_key(study: Study) -> tuple:
            return (
                type(study.extracts),
                vars(study.extracts),
                replace(study.settings, missing_threshold=0),
            )

        return self._rules is other._rules and comparison_key(self) == comparison_key(
            other
        )

    @property
    def kept_features(self) -> list[str]:
        """The observed features whose missing rate is within the threshold."""
        return self.feature_table.kept_features(self.settings.missing_threshold)

    @cached_property
    def imputation(self) -> Imputation:
        """The retained columns and their fill values, fitted on the whole cohort."""
        table = self.feature_table
        settings = self.settings
        return fit_imputation(
            table.frame,
            table.completeness,
            settings.missing_threshold,
            exact=settings.exact_medians,
        )

    @property
    def dataset(self) -> DataFrame:
        """One row per cohort stay: the IDs, then the retained columns, imputed and under their original names."""
        return self.imputed.toDF(*sepsis.ID_COLUMNS, *self.imputation.columns)

    @property
    def imputed(self) -> DataFrame:
        """The `dataset` with each column under its internal `field_name`, for downstream transformations."""
        complete_columns = [
            fill.column_name for fill in self.imputation.fills if not fill.filled_count
        ]
        return self.imputation.apply(
            self.feature_table.frame, sepsis.ID_COLUMNS, complete=complete_columns
        )


# The input to every job: the path of a delivery directory, or an existing study.
StudyInput = str | Study


def open_study(spark: SparkSession, data: StudyInput) -> Study:
    """Return `data` if it is already a `Study`; otherwise open the delivery at that path with default settings."""
    return data if isinstance(data, Study) else Study(open_extracts(spark, data))
