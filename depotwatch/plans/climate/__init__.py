"""Time series analysis of each warehouse's climate."""

from depotwatch.plans.climate.exposure import (
    excursion_episodes,
    mean_kinetic_temperature,
    time_above_threshold,
)
from depotwatch.plans.climate.trends import (
    rapid_rise_alerts,
    resample_temperature,
    rolling_mean_alerts,
)

__all__ = [
    "excursion_episodes",
    "mean_kinetic_temperature",
    "rapid_rise_alerts",
    "resample_temperature",
    "rolling_mean_alerts",
    "time_above_threshold",
]
