"""Streaming jobs that incrementally update stored tables from live event feeds.

Results can arrive weeks late and must still be included, so no watermark could finalize a window and
Spark's state store would grow without bound. These jobs therefore use no Spark streaming state. Each
micro-batch is aggregated and merged into a `KeyedTable`, which serves as both state and output.
Writes are idempotent: a batch that Spark replays after a restart has the same label and is skipped.
"""

from stayframe.streaming.alerts import ShockAlerts
from stayframe.streaming.feeds import StreamJob, read_feed
from stayframe.streaming.labs import LabIngest
from stayframe.streaming.sessions import MonitoringSessions
from stayframe.streaming.summaries import HourlyVitals, LatestValues, WindowFeatures

__all__ = [
    "HourlyVitals",
    "LabIngest",
    "LatestValues",
    "MonitoringSessions",
    "ShockAlerts",
    "StreamJob",
    "WindowFeatures",
    "read_feed",
]
