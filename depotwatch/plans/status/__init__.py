"""Batch jobs that compute and analyze the combined status over stored history."""

from depotwatch.plans.status.backfill import (
    critical_pairs,
    status_backfill,
    status_late_repair,
)
from depotwatch.plans.status.counts import climate_correlation, status_daily_counts
from depotwatch.plans.status.incidents import (
    critical_incidents,
    daily_worst_warehouses,
    status_timeline,
)
from depotwatch.plans.status.partners import nearest_humidity, unpaired_readings
from depotwatch.plans.status.sweeps import threshold_sweep, tolerance_sweep

__all__ = [
    "climate_correlation",
    "critical_incidents",
    "critical_pairs",
    "daily_worst_warehouses",
    "nearest_humidity",
    "status_backfill",
    "status_daily_counts",
    "status_late_repair",
    "status_timeline",
    "threshold_sweep",
    "tolerance_sweep",
    "unpaired_readings",
]
