"""Structured Streaming jobs that incrementally update stored tables.

Late data is always processed, so no job sets a watermark. A table's final contents do not depend on
micro-batch boundaries, arrival order or restarts.
"""

from playtally.streaming.ab_monitor import AbMonitorStream
from playtally.streaming.alerts import SpendAlertStream
from playtally.streaming.base import StreamJob, read_stream
from playtally.streaming.intake import EventIntakeStream
from playtally.streaming.kpis import DailyKpiStream
from playtally.streaming.milestones import MilestoneStream
from playtally.streaming.spells import ActivitySpellStream

__all__ = [
    "AbMonitorStream",
    "ActivitySpellStream",
    "DailyKpiStream",
    "EventIntakeStream",
    "MilestoneStream",
    "SpendAlertStream",
    "StreamJob",
    "read_stream",
]
