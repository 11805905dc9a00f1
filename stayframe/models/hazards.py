"""Cox proportional-hazards model with Breslow ties and a ridge penalty, for survival times in whole days.

Subjects who exit on the same day belong to the same risk sets. One pass therefore aggregates their weighted
moments by day, and a Newton step needs only those sums, regardless of the number of subjects.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayframe.functions.expressions import aliased_exprs

_MAX_PASSES = 200
_TOLERANCE = 1e-6


class HazardFit(NamedTuple):
    coefficients: np.ndarray
    std_errors: np.ndarray


def fit_hazards(
    subjects: DataFrame, num_features: int, last_day: int, ridge: float = 1.0
) -> HazardFit:
    """Maximise the log partial likelihood minus `ridge` / 2 times the sum of the squared coefficients.

    Each subject has a `vector` of `num_features` predictors, the last `day` on which it is at risk (0 to
    `last_day`), and a `died` flag indicating an event on that day.
    """
    event_sums = np.zeros((last_day + 1, num_features + 1))
    event_values = subjects.filter("died").selectExpr(
        "day", "posexplode(array_prepend(vector, 1D))"
    )
    for day, pos, total in event_values.groupBy("day", "pos").sum("col").collect():
        event_sums[day, pos] = total
    event_counts = event_sums[:, 0]
    observed = event_sums[:, 1:].sum(axis=0)

    coefficients = np.zeros(num_features)
    best_objective = -np.inf
    step = np.zeros(num_features)
    for _ in range(_MAX_PASSES):
        candidate = coefficients + step
        at_risk = np.cumsum(
            _compute_daily_moments(subjects, candidate, last_day)[::-1], axis=0
        )[::-1][event_counts > 0]
        events = event_counts[event_counts > 0]
        weights = at_risk[:, 0, 0]
        objective = (
            observed @ candidate
            - events @ np.log(weights)
            - ridge * candidate @ candidate / 2
        )
        if not np.isfinite(at_risk).all() or objective < best_objective - 1e-12 * abs(
            best_objective
        ):
            step /= 2
            continue
        means = at_risk[:, 0, 1:] / weights[:, None]
        information = (
            np.tensordot(events / weights, at_risk[:, 1:, 1:], 1)
            - means.T * events @ means
        )
        covariance = np.linalg.inv(information + ridge * np.eye(num_features))
        coefficients = candidate
        best_objective = objective
        step = covariance @ (observed - events @ means - ridge * candidate)
        if np.abs(step).max() < _TOLERANCE:
            return HazardFit(coefficients + step, np.sqrt(np.diag(covariance)))
    raise RuntimeError(f"The hazard model didn't converge in {_MAX_PASSES} passes.")


def _compute_daily_moments(
    subjects: DataFrame, coefficients: np.ndarray, last_day: int
) -> np.ndarray:
    """Sum the outer product of (1, x) with itself, weighted by exp(coefficients @ x), by the subjects' exit day."""
    shape = (last_day + 1, len(coefficients) + 1, len(coefficients) + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            days = batch["day"].to_numpy()
            weighted = (
                np.column_stack([np.ones(len(features)), features])
                * np.exp(features @ coefficients / 2)[:, None]
            )
            for day in np.unique(days):
                day_rows = weighted[days == day]
                sums[day] += day_rows.T @ day_rows
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            {"entry": flat_indices, "amount": sums.ravel()[flat_indices]}
        )

    partial_sums = subjects.select("vector", "day").mapInArrow(
        aggregate_partition, "entry bigint, amount double"
    )
    totals = (
        partial_sums.groupBy("entry")
        .agg(*aliased_exprs(amount="sum(amount)"))
        .toArrow()
    )
    upper = np.zeros(shape)
    upper.ravel()[totals["entry"].to_numpy()] = totals["amount"].to_numpy()
    return upper + np.triu(upper, 1).transpose(0, 2, 1)
