"""Partitioning layout for stream joins. It determines the state store keys, so it cannot change after the first run."""

from __future__ import annotations

import json
import logging
from dataclasses import replace

from depotwatch.config import Settings
from depotwatch.storage.folders import Folder

_log = logging.getLogger(__name__)


def resolve_state_layout(
    checkpoint_dir: Folder, settings: Settings, live: bool
) -> Settings:
    """Return the effective join settings, raising if they are incompatible with the state in ``checkpoint_dir``.

    ``live_salts`` applies only if the first run was ``live``. A replay batch spans many time slots, which already
    spread a hot key across tasks.
    """
    layout_file = checkpoint_dir / "join_layout.json"
    layout = {
        "tolerance": f"{settings.tolerance.total_seconds():g} s",
        "busy_warehouses": {
            sensor.kind: sorted(sensor.busy_warehouses) for sensor in settings.sensors
        },
        "state_shards": settings.state_shards,
        **{
            name: getattr(settings, name)
            for name in ("slot_tolerances", "salts", "live_salts", "count_readings")
        },
    }
    if not layout_file.exists():
        layout_file.write_bytes(json.dumps({**layout, "live": live}).encode())
    saved_layout = {
        "state_shards": settings.state_shards,
        **json.loads(layout_file.read_text()),
    }
    for name, value in layout.items():
        if saved_layout.get(name) != value:
            raise ValueError(
                f"{checkpoint_dir.path} was made for {name} of {saved_layout.get(name)}; use a new folder"
            )
    if live and not saved_layout["live"]:
        _log.warning(
            "%s was made by a replay, so only the named busy warehouses are salted",
            checkpoint_dir.path,
        )
    return settings if saved_layout["live"] else replace(settings, live_salts=1)
