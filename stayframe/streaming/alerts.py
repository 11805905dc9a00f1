"""Generate septic shock alerts by joining the lab and chart event feeds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.temporal import shift_time
from stayframe.operators.catalog import find_items_by_label
from stayframe.operators.events import parse_valid_events
from stayframe.operators.windows import mark_covered, window_extremes
from stayframe.plans.series import LOW_PRESSURE_THRESHOLD
from stayframe.plans.study import Study
from stayframe.sources.keyed_table import KeyedTable, ValueRange
from stayframe.sources.schemas import CHART, LAB
from stayframe.streaming.feeds import Feeds, StreamJob
from stayframe.workspace import cached, materialize_lookup_table

# A signal is a high lactate or low pressure reading. Pressures use `labevent_id` 0, so they are unique per admission and time.
_SIGNAL_SCHEMA = "charttime timestamp_ntz, hadm_id bigint, is_lactate boolean, labevent_id bigint, value double"
_SIGNAL_KEY = ["charttime", "hadm_id", "is_lactate", "labevent_id"]
_ALERT_SCHEMA = """labevent_id bigint, hadm_id bigint, lactate_time timestamp_ntz, lactate double,
                   first_low_time timestamp_ntz, lowest_pressure double"""


@dataclass(frozen=True)
class ShockRule:
    """Alert on lactate above `high_lactate` and mean arterial pressure below `low_pressure`, at most `reach` apart."""

    high_lactate: float = 2.0
    low_pressure: float = LOW_PRESSURE_THRESHOLD
    reach: timedelta = timedelta(hours=1)


def find_alerts(
    lactates: DataFrame, pressures: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return the lactate results that have a pressure reading within `tolerance` in the same admission.

    Each row includes the earliest time and the minimum value of the matching readings.
    """
    joined_df = window_extremes(
        lactates.select(
            "labevent_id",
            "hadm_id",
            *aliased_exprs(lactate_time="charttime", lactate="value"),
            shift_time("charttime", -tolerance).alias("earliest"),
        ),
        pressures,
        ["hadm_id"],
        start="earliest",
        length=2 * tolerance,
        time="charttime",
        lowest={
            "first_low_time": F.col("charttime"),
            "lowest_pressure": F.col("value"),
        },
    )
    return joined_df.filter("first_low_time IS NOT NULL").drop("earliest")


def _min_value_per_key(signals: DataFrame) -> DataFrame:
    return signals.groupBy(*_SIGNAL_KEY).agg(*aliased_exprs(value="min(value)"))


class ShockAlerts(StreamJob):
    """Maintain one alert per high lactate result with a matching low pressure, regardless of arrival order or delay.

    Both signal types are stored. Each batch re-evaluates only the lactate results close in time to its own
    signals, and upserts only new or changed alerts.
    """

    sources = (CHART, LAB)

    def __init__(self, study: Study, root: str, rule: ShockRule = ShockRule()) -> None:
        super().__init__(study, root)
        self.rule = rule
        self.signals = KeyedTable(
            self.spark, f"{root}/signals", _SIGNAL_SCHEMA, _SIGNAL_KEY
        )
        self.alerts = KeyedTable(
            self.spark, f"{root}/alerts", _ALERT_SCHEMA, ["lactate_time", "labevent_id"]
        )

    def select(self, feeds: Feeds) -> DataFrame:
        lactate_items = materialize_lookup_table(
            find_items_by_label(self.study.dictionaries[LAB.name], "lactate")
        )
        pressure_readings = self.study.labelled(
            feeds[CHART], CHART, ["mean_arterial_pressure"]
        )
        high_lactates = (
            feeds[LAB]
            .filter(F.col("valuenum") > self.rule.high_lactate)
            .join(lactate_items, "itemid")
        )
        low_pressures = pressure_readings.filter(
            F.col("valuenum") < self.rule.low_pressure
        )
        lactates = parse_valid_events(high_lactates, LAB).withColumn(
            "is_lactate", F.lit(True)
        )
        pressures = parse_valid_events(low_pressures, CHART, key="hadm_id").selectExpr(
            "*", "false AS is_lactate", "0L AS labevent_id"
        )
        return lactates.selectExpr(*_SIGNAL_KEY, "value").unionByName(
            pressures.selectExpr(*_SIGNAL_KEY, "value")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        if self.alerts.has_applied(label):
            return
        tolerance = self.rule.reach
        with cached(_min_value_per_key(batch)) as new_signals:
            bounds = {
                "low": shift_time("charttime", -2 * tolerance),
                "high": shift_time("charttime", 2 * tolerance),
            }
            time_range = ValueRange.of(new_signals.withColumns(bounds), "low", "high")
            self.signals.merge(label, new_signals, _min_value_per_key)
            alerts = self._alerts_near(
                new_signals, self.signals.read(time_range.holds("charttime"))
            )
            existing_alerts = self.alerts.read(time_range.holds("lactate_time"))
            self.alerts.upsert(
                label, alerts.join(existing_alerts, alerts.columns, "left_anti")
            )

    def _alerts_near(self, new_signals: DataFrame, signals: DataFrame) -> DataFrame:
        """Recompute alerts for lactate results within `rule.reach` of a new signal.

        Their matching pressure readings can be up to twice that far from the new signal.
        """

        def filter_near_new_signals(df: DataFrame, max_gap: timedelta) -> DataFrame:
            windows = new_signals.withColumn("start", shift_time("charttime", -max_gap))
            return mark_covered(
                df, windows, ["hadm_id"], "charttime", "start", 2 * max_gap
            ).filter("covered")

        tolerance = self.rule.reach
        lactates = signals.filter("is_lactate")
        pressures = signals.filter("NOT is_lactate")
        return find_alerts(
            filter_near_new_signals(lactates, tolerance),
            filter_near_new_signals(pressures, 2 * tolerance),
            tolerance,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
