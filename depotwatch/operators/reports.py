"""Report layouts. Lines are rendered in Spark, so a report can be as large as its input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from depotwatch.config import STATUS_TITLE, Settings
from depotwatch.functions.text import (
    concat_text,
    format_column,
    format_timestamp,
    format_table_row,
)

COMBINED = "combined"

# Cell widths of the fixed-width tables.
CELL_WIDTHS = {
    "gudang_id": 10,
    "suhu": 5,
    "kelembaban": 11,
    "timestamp": 19,
    "status": 35,
}


@dataclass(frozen=True)
class ReportLayout:
    """A report's title, the line expressions for each entry and, for a table, the header row."""

    title: str
    lines: Sequence[Column]
    column_names: str | None = None

    def render(self, entries: DataFrame) -> DataFrame:
        """Return one row per line, with ``line_no`` (1-based within each entry) and ``line``."""
        numbered = entries.select(
            posexplode(array(*self.lines)).alias("line_no", "line")
        )
        return numbered.withColumn("line_no", col("line_no") + 1)


def text_layouts(settings: Settings) -> dict[str, ReportLayout]:
    """Build the plain-text layouts: one line per alert and one block per pair."""
    warehouse_label = concat_text("Gudang ", format_column("gudang_id"), ":")
    temperature, humidity = settings.sensors
    pair_lines = [
        warehouse_label,
        concat_text(
            f"  - {temperature.caption}: ", format_column("suhu"), temperature.unit
        ),
        concat_text(
            f"  - {humidity.caption}: ", format_column("kelembaban"), humidity.unit
        ),
        concat_text("  - Status: ", format_column("status")),
        lit("-" * 40),
    ]
    alert_layouts = {
        sensor.kind: ReportLayout(
            sensor.title,
            [
                concat_text(
                    warehouse_label,
                    f" {sensor.caption} ",
                    format_column(value_col),
                    sensor.unit,
                )
            ],
        )
        for sensor, value_col in ((temperature, "suhu"), (humidity, "kelembaban"))
    }
    return {**alert_layouts, COMBINED: ReportLayout(STATUS_TITLE, pair_lines)}


def table_layouts(settings: Settings) -> dict[str, ReportLayout]:
    """Build the fixed-width table layouts: one line per alert or pair."""
    temperature, humidity = settings.sensors
    return {
        temperature.kind: _build_table_layout(
            settings, temperature.title, "gudang_id", "suhu", "timestamp"
        ),
        humidity.kind: _build_table_layout(
            settings, humidity.title, "gudang_id", "kelembaban", "timestamp"
        ),
        COMBINED: _build_table_layout(
            settings, STATUS_TITLE, "gudang_id", "suhu", "kelembaban", "status"
        ),
    }


def _build_table_layout(
    settings: Settings, title: str, *column_names: str
) -> ReportLayout:
    formatted_time = format_timestamp("event_time", settings.sender_zone)
    cells = [
        (
            formatted_time if name == "timestamp" else format_column(name),
            CELL_WIDTHS[name],
        )
        for name in column_names
    ]
    header = " | ".join(f"{name:<{CELL_WIDTHS[name]}}" for name in column_names)
    return ReportLayout(title, [format_table_row(cells)], f"| {header} |")
