"""Reports across all warehouses."""

from depotwatch.plans.fleet.overview import (
    approx_alerting_warehouses,
    region_alert_rollup,
    registry_coverage,
)
from depotwatch.plans.fleet.shared_causes import shared_cause_groups

__all__ = [
    "approx_alerting_warehouses",
    "region_alert_rollup",
    "registry_coverage",
    "shared_cause_groups",
]
