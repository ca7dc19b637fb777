"""Sensor health checks."""

from depotwatch.plans.sensors.faults import (
    sensor_outages,
    stuck_sensors,
    temperature_drift,
)
from depotwatch.plans.sensors.normal_band import (
    approx_reading_percentiles,
    reading_outliers,
)

__all__ = [
    "approx_reading_percentiles",
    "reading_outliers",
    "sensor_outages",
    "stuck_sensors",
    "temperature_drift",
]
