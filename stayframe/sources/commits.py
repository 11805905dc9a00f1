"""Commit log that publishes output directories atomically, so that an interrupted job can be safely rerun.

    <root>/data/<token>/                              written by Spark, immutable afterwards
    <root>/commits/<number>.<base>.<label>.<token>    empty marker file, created once the directory is complete

Readers resolve data through the commit markers, so they never see partial writes. Nothing is renamed
or deleted, so the protocol is also safe on object stores. Each root supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from stayframe.files import Location

# Sentinel `base` for a commit with no parent.
NO_COMMIT = 0

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


class Commit(NamedTuple):
    """A fully written data directory, applied on top of the parent commit numbered `base`."""

    number: int
    base: int
    label: str
    path: str


class CommitLog:
    """Append-only log of the commits under one root. A label identifies a commit's input, such as a delivery."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with this label, or None if there is none."""
        marker_names = self._names(_validate_label(label))
        return self._commit(marker_names[-1]) if marker_names else None

    def live(self) -> list[Commit]:
        """Return the commits that make up the current state: the latest, followed by its ancestors."""
        marker_names, commits = self._names(), []
        number = len(marker_names)
        while number != NO_COMMIT:
            commits.append(self._commit(marker_names[number - 1]))
            if commits[-1].number != number:
                raise RuntimeError(
                    f"The commits in {self.root} aren't numbered one by one. Did it have two writers?"
                )
            number = commits[-1].base
        return commits

    def append(
        self,
        label: str,
        write_fn: Callable[[Commit], object],
        *,
        base: int | None = None,
    ) -> None:
        """Write a new commit's data with `write_fn`, then publish it. `base` defaults to the latest commit."""
        latest_number = len(self._names())
        token = uuid.uuid4().hex
        commit = Commit(
            latest_number + 1,
            latest_number if base is None else base,
            _validate_label(label),
            f"{self.root}/data/{token}",
        )
        write_fn(commit)
        if len(self._names()) != latest_number:
            raise RuntimeError(
                f"Another writer has committed to {self.root} in the meantime."
            )
        Location(
            self.spark,
            f"{self.root}/commits/{commit.number:012d}.{commit.base}.{label}.{token}",
        ).create_empty()

    def _names(self, label: str = "*") -> Sequence[str]:
        return Location(
            self.spark, f"{self.root}/commits/[0-9]*.*.{label}.*"
        ).matching_names()

    def _commit(self, marker_name: str) -> Commit:
        number, base, label, token = marker_name.split(".")
        return Commit(int(number), int(base), label, f"{self.root}/data/{token}")


def _validate_label(label: str) -> str:
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"{label!r} is no valid label: use letters, digits, '_' and '-'"
        )
    return label
