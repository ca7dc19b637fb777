"""Sensor definitions and settings shared by all jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass, is_dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Any
from zoneinfo import available_timezones


@dataclass(frozen=True)
class Sensor:
    """Configuration for a sensor type: its topic, payload field and alert threshold.

    ``busy_warehouses`` lists hot keys that joins salt: warehouses that send more readings within seconds than a
    single task can join.
    """

    kind: str
    topic: str
    field: str
    limit: int
    valid_range: tuple[int, int]
    caption: str
    unit: str
    title: str
    trigger: timedelta
    busy_warehouses: tuple[str, ...] = ()

    @property
    def payload_schema(self) -> str:
        """The DDL schema of this sensor's JSON payload."""
        return f"gudang_id string, `{self.field}` int, timestamp string"


@dataclass(frozen=True)
class StatusLabels:
    """Display labels for the four combined temperature and humidity statuses."""

    critical: str
    temperature_only: str
    humidity_only: str
    safe: str


# Producers and operators depend on these topics, payload fields, thresholds and report labels.
# The names are Indonesian: gudang is warehouse, suhu is temperature and kelembaban is humidity.
TEMPERATURE = Sensor(
    kind="temperature",
    topic="sensor-suhu-gudang",
    field="suhu",
    limit=80,
    valid_range=(-40, 125),
    caption="Suhu",
    unit="°C",
    title="[PERINGATAN SUHU TINGGI]",
    trigger=timedelta(seconds=5),
)
HUMIDITY = Sensor(
    kind="humidity",
    topic="sensor-kelembaban-gudang",
    field="kelembaban",
    limit=70,
    valid_range=(0, 100),
    caption="Kelembaban",
    unit="%",
    title="[PERINGATAN KELEMBABAN TINGGI]",
    trigger=timedelta(seconds=6),
)
STATUS_TITLE = "[STATUS GABUNGAN GUDANG]"
LONG_LABELS = StatusLabels(
    critical="PERINGATAN KRITIS - Bahaya tinggi! Barang berisiko rusak",
    temperature_only="Suhu tinggi, kelembaban normal",
    humidity_only="Kelembaban tinggi, suhu aman",
    safe="Aman",
)
SHORT_LABELS = replace(LONG_LABELS, critical="Bahaya tinggi! Barang berisiko rusak")


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Create variants with :func:`dataclasses.replace`.

    Attributes:
        tolerance: Maximum time difference between two readings in a pair.
        watermark_delay: How long the streaming join waits for late data.
        status_trigger: Trigger interval for the combined status stream.
        upsert_trigger: Trigger interval for streams that upsert windowed results, where each batch adds files.
        sender_zone: Time zone for producer timestamps without an offset, such as ``+07:00`` or ``Asia/Jakarta``.
        slot_tolerances: Width of the join's time buckets, as a multiple of ``tolerance``. Wider buckets reduce
            state; narrower buckets reduce comparisons.
        salts: Number of salts the join uses for a hot warehouse's readings in each time bucket.
        live_salts: Number of salts per sensor type for all other warehouses in a streaming join. One batch from
            an unlisted hot key is still spread across ``live_salts ** 2`` tasks.
        state_shards: Number of state shards per hour of readings in the pairing stream, before salting.
        count_readings: Whether a streaming join also counts its readings for the health table.
        stretch: Maximum event-time range of one warehouse that an ordered scan assigns to a single task.
            Zero derives it from the session's shuffle partition count.
        shards: Partition count for tables keyed by warehouse. Must not change for an existing table.

    The last seven settings do not affect results.
    """

    temperature: Sensor = TEMPERATURE
    humidity: Sensor = HUMIDITY
    labels: StatusLabels = LONG_LABELS
    tolerance: timedelta = timedelta(seconds=10)
    watermark_delay: timedelta = timedelta(seconds=10)
    status_trigger: timedelta = timedelta(seconds=8)
    upsert_trigger: timedelta = timedelta(minutes=1)
    warning_topic: str = "peringatan-kritis-gudang"
    sender_zone: str = "UTC"
    slot_tolerances: int = 4
    salts: int = 16
    live_salts: int = 2
    state_shards: int = 8
    count_readings: bool = False
    stretch: timedelta = timedelta(0)
    shards: int = 4

    def __post_init__(self) -> None:
        if min(self.tolerance, self.watermark_delay, self.stretch) < timedelta(0):
            raise ValueError(
                "tolerance, watermark_delay and stretch must not be negative"
            )
        if (
            min(
                self.slot_tolerances,
                self.salts,
                self.live_salts,
                self.state_shards,
                self.shards,
            )
            < 1
        ):
            raise ValueError(
                "slot_tolerances, salts, live_salts, state_shards and shards must be at least 1"
            )
        is_fixed_offset = re.fullmatch(
            r"UTC|[+-](0\d|1[0-7]):[0-5]\d", self.sender_zone
        )
        if not (is_fixed_offset or self.sender_zone in available_timezones()):
            raise ValueError(
                f"sender_zone must be an offset such as +07:00 or a region, not {self.sender_zone!r}"
            )

    @property
    def sensors(self) -> tuple[Sensor, Sensor]:
        """The temperature and humidity sensors, in that order."""
        return self.temperature, self.humidity

    def with_limits(self, temperature: int, humidity: int) -> Settings:
        """Return a copy of these settings with the given alert thresholds."""
        return replace(
            self,
            temperature=replace(self.temperature, limit=temperature),
            humidity=replace(self.humidity, limit=humidity),
        )


DEFAULTS = Settings()


def apply_overrides(base: Any, override: Any) -> Any:
    """Return ``base`` with a parsed TOML ``override`` applied recursively.

    TOML tables map to dataclass fields, durations are in seconds and naive datetimes are treated as UTC.
    """
    if is_dataclass(base):
        if unknown_fields := override.keys() - vars(base).keys():
            raise ValueError(
                f"{type(base).__name__} has no field {min(unknown_fields)}"
            )
        return replace(
            base,
            **{
                name: apply_overrides(getattr(base, name), value)
                for name, value in override.items()
            },
        )
    if isinstance(base, timedelta):
        return timedelta(seconds=override)
    if isinstance(base, datetime):
        timestamp = datetime.fromisoformat(str(override))
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return tuple(override) if isinstance(override, list) else override
