"""Compare streaming jobs with brute-force reference results, using out-of-order input and mid-batch failures."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from stayframe import streaming
from stayframe.functions.temporal import HOUR
from stayframe.sources.schemas import CHART
from tests.deliveries import to_arrow_table
from tests.support import assert_same_rows, at, run_reference_query, stop_before_commit


def get_reference_rows(study, query_name):
    return [
        SimpleNamespace(**row)
        for row in run_reference_query(study.extracts.root, query_name).to_pylist()
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


@pytest.fixture
def replay(spark, awkward_study, tmp_path):
    """Return a function that runs a job over three micro-batches of shuffled rows.

    The first run fails just before committing the second batch, and the job is then restarted.
    """

    def write_batch(job, batch_id):
        for source in job.sources:
            arrow_table = pq.read_table(
                f"{awkward_study.extracts.root}/{source.table.name}.parquet"
            )
            (tmp_path / source.name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table[batch_id::3], tmp_path / source.name / f"{batch_id}.parquet"
            )

    def process_available(job):
        streams = {
            source: streaming.read_feed(spark, str(tmp_path / source.name), source, 1)
            for source in job.sources
        }
        job.start(streams).awaitTermination()

    def run_with_restart(job_cls, fail_at="batch-1"):
        initial_job, restarted_job = (
            job_cls(awkward_study, str(tmp_path / "job")) for _ in range(2)
        )
        write_batch(initial_job, 0)
        write_batch(initial_job, 1)
        with stop_before_commit(fail_at):
            process_available(initial_job)
        write_batch(restarted_job, 2)
        process_available(restarted_job)
        return restarted_job

    return run_with_restart


@pytest.fixture(scope="module")
def events(awkward_study):
    return get_reference_rows(awkward_study, "event_rows")


@pytest.fixture(scope="module")
def bedside(awkward_study, events):
    """Return (feature name, event) pairs for chart events with a non-null timestamp and value."""
    features = dict(
        group_by_key(
            ((e.source, e.itemid), e.feature_name)
            for e in get_reference_rows(awkward_study, "feature_catalog")
        )
    )
    valid_events = [
        event
        for event in events
        if event.source == "chart" and None not in (event.charttime, event.value)
    ]
    return [
        (name, event)
        for event in valid_events
        for name in features.get(("chart", event.itemid), [])
    ]


def test_lab_ingest(replay, events):
    def build_expected_row(event):
        fields = (event.hadm_id, event.itemid, event.charttime, event.value)
        status = ["no_admission", "no_item", "bad_time", "bad_value", "stored"][
            (*fields, None).index(None)
        ]
        return event.labevent_id, status, *fields

    job = replay(streaming.LabIngest, fail_at="quarantine/.*batch-1")
    assert_same_rows(
        job.read(),
        {build_expected_row(event) for event in events if event.source == "lab"},
    )
    assert (
        job.quarantine.read()
        .filter("status = 'bad_time' AND charttime = '2152-02-30 10:00:00'")
        .count()
        > 0
    )


def test_window_features(replay, awkward_study):
    series = group_by_key(
        ((r.stay_id, r.source, r.feature_name), r)
        for r in get_reference_rows(awkward_study, "window_readings")
    )
    expected = [
        (*key, len(rows), fmean(r.value for r in rows), max(r.charttime for r in rows))
        for key, rows in series
    ]
    assert_same_rows(replay(streaming.WindowFeatures).read(), expected)


def test_hourly_vitals(replay, bedside):
    expected = []
    for key, rows in group_by_key(
        ((e.link_id, name, e.charttime.replace(minute=0, second=0)), e)
        for name, e in bedside
    ):
        values = [event.value for event in rows]
        late_count = sum(
            event.storetime > key[2] + timedelta(hours=2)
            for event in rows
            if event.storetime
        )
        expected.append(
            (*key, len(values), min(values), fmean(values), max(values), late_count)
        )
    assert_same_rows(
        replay(streaming.HourlyVitals).read(),
        [row for row in expected if row[0] is not None],
    )


def test_latest_values(replay, bedside):
    expected = []
    for key, rows in group_by_key(
        ((event.link_id, name), event)
        for name, event in bedside
        if event.link_id is not None
    ):
        deduped = {
            e.charttime: e.value
            for e in sorted(rows, key=lambda e: (e.storetime or datetime.min, e.value))
        }
        latest, previous, *_ = [*sorted(deduped.items(), reverse=True), (None, None)]
        expected.append((*key, *latest, *previous))
    assert_same_rows(replay(streaming.LatestValues).read(), expected)


def test_monitoring_sessions(replay, events):
    valid_events = [
        event
        for event in events
        if event.source == "chart" and None not in (event.link_id, event.charttime)
    ]
    sessions = []
    for event in sorted(
        valid_events, key=lambda event: (event.link_id, event.charttime)
    ):
        prev = sessions[-1][-1] if sessions else None
        if (
            prev is None
            or prev.link_id != event.link_id
            or event.charttime - prev.charttime > timedelta(hours=4)
        ):
            sessions.append([])
        sessions[-1].append(event)
    expected = [
        (
            rows[0].link_id,
            rows[0].charttime,
            rows[-1].charttime,
            len(rows),
            sum(e.value is not None for e in rows),
        )
        for rows in sessions
    ]
    assert_same_rows(replay(streaming.MonitoringSessions).read(), expected)


def test_late_event_merges_two_sessions_idempotently(spark, awkward_study, tmp_path):
    job = streaming.MonitoringSessions(awkward_study, str(tmp_path))

    def apply_batch(label, *times):
        arrow_table = to_arrow_table(
            CHART.table,
            [{"stay_id": 1, "charttime": f"2150-01-01 {time}:00"} for time in times],
        )
        job.apply(
            job.select({CHART: spark.createDataFrame(arrow_table, CHART.table.ddl)}),
            label,
        )

    apply_batch("on-time", "01:00", "09:00")
    assert job.read().count() == 2
    for _ in range(2):
        apply_batch("late", "05:00")
    assert_same_rows(
        job.read(), [(1, at("2150-01-01 01:00"), at("2150-01-01 09:00"), 3, 0)]
    )


def test_shock_alerts(replay, events, bedside):
    low_pressures = [
        event
        for name, event in bedside
        if name == "mean_arterial_pressure" and event.value < 65
    ]
    lactates = [
        e
        for e in events
        if (e.source, e.itemid) == ("lab", 1) and e.hadm_id and e.charttime and e.value
    ]
    expected = set()
    for high_lactate in (lactate for lactate in lactates if lactate.value > 2):
        matches = [
            p
            for p in low_pressures
            if p.hadm_id == high_lactate.hadm_id
            and abs(p.charttime - high_lactate.charttime) <= HOUR
        ]
        if matches:
            minimums = min(p.charttime for p in matches), min(p.value for p in matches)
            expected.add(
                (
                    high_lactate.labevent_id,
                    high_lactate.hadm_id,
                    high_lactate.charttime,
                    high_lactate.value,
                    *minimums,
                )
            )
    assert len(expected) > 5
    job = replay(streaming.ShockAlerts, fail_at="alerts/commits/.*batch-1")
    assert_same_rows(job.read(), expected)
    pressure_groups = group_by_key(
        ((p.hadm_id, p.charttime), p.value)
        for p in low_pressures
        if p.hadm_id is not None
    )
    stored_df = (
        job.signals.read()
        .filter("NOT is_lactate")
        .select("hadm_id", "charttime", "value")
    )
    assert_same_rows(
        stored_df, [(*key, min(values)) for key, values in pressure_groups]
    )
