"""Core monitoring jobs: alerts, combined status, reports, and replays that exercise the monitor."""

from depotwatch.plans.monitor.curated import monitor_curated_tables
from depotwatch.plans.monitor.replays import (
    monitor_fresh_start,
    monitor_resume_after_stop,
    sliced_status_replay,
    stream_join_late_drop,
    stream_progress_metrics,
)
from depotwatch.plans.monitor.reports import (
    monitor_live_broker,
    monitor_table_reports,
    monitor_text_reports,
)

__all__ = [
    "monitor_curated_tables",
    "monitor_fresh_start",
    "monitor_live_broker",
    "monitor_resume_after_stop",
    "monitor_table_reports",
    "monitor_text_reports",
    "sliced_status_replay",
    "stream_join_late_drop",
    "stream_progress_metrics",
]
