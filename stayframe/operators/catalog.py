"""The feature catalog, which maps each source's items to features.

Rules are regular expressions over item labels. They are resolved against the dictionaries once, so
events only need to be joined on item id.
"""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import literal, is_in
from stayframe.functions.text import case_insensitive_pattern
from stayframe.operators.rows import keep_first, union_all
from stayframe.sources.schemas import LINE_NO
from stayframe.workspace import MAX_LOOKUP_BYTES, materialize, create_small_table

_MAX_LISTED_ITEMS = 1000

# Estimated size of an entry in a broadcast table, excluding its feature name.
_BYTES_PER_ENTRY = 64


class CatalogConflictWarning(UserWarning):
    """Issued when an item maps to multiple features."""


class CatalogConflictError(ValueError):
    """Raised in strict mode when an item maps to multiple features."""


def build_rules_table(
    spark: SparkSession, rules: Mapping[str, Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Flatten a source -> feature -> patterns mapping into a DataFrame with one row per pattern."""
    rows = [
        (source, feature, pattern)
        for source, features in rules.items()
        for feature, patterns in features.items()
        for pattern in patterns
    ]
    return create_small_table(
        spark, rows, "source string, feature_name string, pattern string"
    )


def filter_numeric_entries(dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the dictionary rows that have an `itemid` and, where the column exists, a numeric `param_type`."""

    def select_entries(source: str, dictionary: DataFrame) -> DataFrame:
        if "param_type" in dictionary.columns:
            dictionary = dictionary.filter("param_type RLIKE '(?i)numeric'")
        return dictionary.selectExpr(
            f"{literal(source)} AS source", LINE_NO, "itemid", "label"
        )

    return union_all(select_entries(*pair) for pair in dictionaries.items()).filter(
        "itemid IS NOT NULL"
    )


def match_labels(dictionaries: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Join each numeric dictionary row to the rules for its source whose pattern matches its label.

    Matching is case-insensitive and Unicode-aware. A null label is treated as an empty string.
    """
    candidates = filter_numeric_entries(dictionaries).join(
        rules.selectExpr("source", "feature_name", "pattern"), "source"
    )
    return candidates.filter(
        "regexp_like(coalesce(label, ''), concat('(?iud)', pattern))"
    )


def build_catalog(dictionaries: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Return one row per `source`, `itemid` and `feature_name`, with the first matching `label`."""
    matches = match_labels(dictionaries, rules).drop("pattern")
    return keep_first(matches, ["source", "itemid", "feature_name"], [LINE_NO]).drop(
        LINE_NO
    )


def find_items_by_label(dictionary: DataFrame, label: str) -> DataFrame:
    """Return the distinct `itemid` values whose label equals `label`, ignoring case."""
    return (
        dictionary.filter(
            F.col("label").rlike(rf"^{case_insensitive_pattern(label)}\z")
        )
        .select("itemid")
        .distinct()
    )


class Catalog:
    """A resolved catalog, collected to the driver once because it is no larger than the dictionaries.

    `frame` exposes `source`, `itemid` and `feature_name` for joins, and is broadcast if it is small enough.
    """

    def __init__(self, entries: DataFrame) -> None:
        entries = entries.select("source", "itemid", "feature_name")
        self.entries = sorted(entries.collect())
        lookup_df = create_small_table(
            entries.sparkSession, self.entries, entries.schema
        )
        size_bytes = sum(
            _BYTES_PER_ENTRY + len(entry.feature_name.encode())
            for entry in self.entries
        )
        self.frame = (
            F.broadcast(lookup_df)
            if size_bytes <= MAX_LOOKUP_BYTES
            else materialize(lookup_df)
        )

    def of_source(self, source: str) -> DataFrame:
        """Return the `itemid` to `feature_name` mapping for one source."""
        return self.frame.filter(f"source = {literal(source)}").selectExpr(
            "itemid", "feature_name"
        )

    def label_events(
        self, events: DataFrame, source: str, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per event and feature that its item maps to, optionally restricted to `features`.

        A short list of item ids is also applied as an IN filter, so predicate pushdown can skip data at the scan.
        """
        item_ids = {
            item
            for src, item, name in self.entries
            if src == source and (features is None or name in features)
        }
        if 0 < len(item_ids) <= _MAX_LISTED_ITEMS:
            events = events.filter(is_in("itemid", sorted(item_ids)))
        entries = self.of_source(source)
        return events.join(
            (
                entries
                if features is None
                else entries.filter(is_in("feature_name", features))
            ),
            "itemid",
        )

    def conflicts(self) -> list[tuple[str, int, list[str]]]:
        """Return the source, id and sorted feature names of each item that maps to multiple features."""
        features_by_item = defaultdict(list)
        for source, item, name in self.entries:
            features_by_item[source, item].append(name)
        return [
            (*key, names) for key, names in features_by_item.items() if len(names) > 1
        ]

    def report_conflicts(self, *, strict: bool = False) -> None:
        """Issue a warning listing every item that maps to multiple features, or raise if `strict`."""
        descriptions = [
            f"{source} item {item} ({', '.join(names)})"
            for source, item, names in self.conflicts()
        ]
        if not descriptions:
            return
        message = "Items that feed several features: " + "; ".join(descriptions)
        if strict:
            raise CatalogConflictError(message)
        warnings.warn(message, CatalogConflictWarning, stacklevel=2)
