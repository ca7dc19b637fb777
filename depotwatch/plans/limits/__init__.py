"""Per-warehouse overrides of the default alert limits."""

from depotwatch.plans.limits.changes import custom_limit_alerts, limit_periods
from depotwatch.plans.limits.live import stream_custom_limit_alerts

__all__ = ["custom_limit_alerts", "limit_periods", "stream_custom_limit_alerts"]
