"""Message ingestion and output: decoding, validation, deduplication and publishing."""

from depotwatch.plans.ingest.decoding import (
    decode_readings,
    payload_field_census,
    quarantine_messages,
)
from depotwatch.plans.ingest.dedup import stream_dedup_readings
from depotwatch.plans.ingest.publishing import publish_readings, replay_json_files
from depotwatch.plans.ingest.redrive import quarantine_redrive

__all__ = [
    "decode_readings",
    "payload_field_census",
    "publish_readings",
    "quarantine_messages",
    "quarantine_redrive",
    "replay_json_files",
    "stream_dedup_readings",
]
