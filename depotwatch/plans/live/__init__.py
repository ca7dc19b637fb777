"""Streaming jobs that reduce noise in the raw feeds or maintain current-state tables."""

from depotwatch.plans.live.alarms import stream_alarm_hysteresis, stream_alert_cooldown
from depotwatch.plans.live.boards import (
    approx_noisy_warehouses,
    stream_current_status_upsert,
    stream_silent_sensors,
)
from depotwatch.plans.live.windows import (
    stream_alert_sessions,
    stream_sustained_humidity,
    stream_window_status,
)

__all__ = [
    "approx_noisy_warehouses",
    "stream_alarm_hysteresis",
    "stream_alert_cooldown",
    "stream_alert_sessions",
    "stream_current_status_upsert",
    "stream_silent_sensors",
    "stream_sustained_humidity",
    "stream_window_status",
]
