"""Warehouse climate monitoring on Spark: alerts, combined status and historical analytics."""

from depotwatch.config import (
    DEFAULTS,
    HUMIDITY,
    LONG_LABELS,
    SHORT_LABELS,
    TEMPERATURE,
    Sensor,
    Settings,
    StatusLabels,
)

__all__ = [
    "DEFAULTS",
    "HUMIDITY",
    "LONG_LABELS",
    "SHORT_LABELS",
    "TEMPERATURE",
    "Sensor",
    "Settings",
    "StatusLabels",
]
