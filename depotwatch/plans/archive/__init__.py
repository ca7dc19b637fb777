"""Jobs that maintain the readings archive and its summary tables."""

from depotwatch.plans.archive.readings import history_merge, history_retention
from depotwatch.plans.archive.rewrites import history_clock_repair, history_compaction
from depotwatch.plans.archive.summaries import daily_summary_upsert, hourly_climate
from depotwatch.plans.archive.upkeep import (
    archive_reconciliation,
    stream_archive_readings,
)

__all__ = [
    "archive_reconciliation",
    "daily_summary_upsert",
    "history_clock_repair",
    "history_compaction",
    "history_merge",
    "history_retention",
    "hourly_climate",
    "stream_archive_readings",
]
