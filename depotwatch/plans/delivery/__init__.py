"""Message delivery metrics: loss, throughput, latency and watermark behaviour."""

from depotwatch.plans.delivery.lateness import (
    approx_delay_percentiles,
    clock_offsets,
    late_readings,
    watermark_delay_sweep,
    watermark_progress,
)
from depotwatch.plans.delivery.senders import corrected_readings, sender_load
from depotwatch.plans.delivery.traffic import (
    alert_batch_headers,
    offset_gaps,
    partition_throughput,
)

__all__ = [
    "alert_batch_headers",
    "approx_delay_percentiles",
    "clock_offsets",
    "corrected_readings",
    "late_readings",
    "offset_gaps",
    "partition_throughput",
    "sender_load",
    "watermark_delay_sweep",
    "watermark_progress",
]
