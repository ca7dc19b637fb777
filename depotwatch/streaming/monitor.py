"""The monitor's three feeds (temperature alerts, humidity alerts, combined status) and their reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from depotwatch.functions.clock import format_utc_timestamp
from depotwatch.operators.pairing import combined_status
from depotwatch.operators.readings import threshold_alerts
from depotwatch.operators.reports import COMBINED, ReportLayout
from depotwatch.operators.rows import union_all
from depotwatch.storage.tables import Table
from depotwatch.streaming.job import Feed, StreamJob
from depotwatch.streaming.sinks import write_batch

REPORT_SCHEMA = "title string, written_at timestamp, column_names string, line_no int, line string, batch_id bigint"
PREVIEW_LINES = 200

Echo = Callable[[str], None]


def build_status_feed(
    job: StreamJob, temperature: DataFrame, humidity: DataFrame
) -> Feed:
    """Build the feed of joined readings and their status. Only this feed has a watermark; alerts keep late data."""
    status_df = combined_status(temperature, humidity, job.join_settings)
    return Feed(COMBINED, status_df, job.settings.status_trigger, stateful=True)


def monitor_feeds(job: StreamJob) -> list[Feed]:
    """Build the three feeds. Each has ``gudang_id``, ``event_time`` and one or both of ``suhu`` and ``kelembaban``."""
    streams = [job.readings(sensor) for sensor in job.settings.sensors]
    feeds = []
    for sensor, readings, value_col in zip(
        job.settings.sensors, streams, ("suhu", "kelembaban"), strict=True
    ):
        alerts = threshold_alerts(readings, sensor).select(
            "gudang_id", col("reading").alias(value_col), "event_time"
        )
        feeds.append(Feed(sensor.kind, alerts, sensor.trigger))
    return [*feeds, build_status_feed(job, *streams)]


def start_report(
    job: StreamJob, feed: Feed, layout: ReportLayout, echo: Echo | None, echo_lines: int
) -> Table:
    """Start writing a feed as report lines, tagged with the batch ID, title, column names and processing time.

    If set, ``echo`` receives the first ``echo_lines`` lines of each non-empty batch as one string, for console output.
    """
    table = Table(job.folder / feed.name, REPORT_SCHEMA, "batch_id")
    header = {"title": lit(layout.title), "column_names": lit(layout.column_names)}

    def write_report(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            table,
            layout.render(batch).withColumns(
                {**header, "written_at": current_timestamp()}
            ),
            batch_id,
        )
        partition_dir = table.folder / f"batch_id={batch_id}"
        if echo and partition_dir.exists():
            echo(
                format_preview(
                    Table(partition_dir, REPORT_SCHEMA).read(), batch_id, echo_lines
                )
            )

    job.each_batch(feed, write_report)
    return table


def format_preview(
    report_df: DataFrame, batch_id: int, max_lines: int = PREVIEW_LINES
) -> str:
    """Format a written batch for the console as a header followed by up to ``max_lines`` report lines."""
    rows = report_df.withColumn("time", format_utc_timestamp("written_at")).head(
        max_lines + 1
    )
    header = f"{rows[0].title} - {rows[0].time} (batch {batch_id})"
    truncation_notice = (
        "... the report table has the rest" if len(rows) > max_lines else None
    )
    lines = [
        header,
        rows[0].column_names,
        *[row.line for row in rows[:max_lines]],
        truncation_notice,
    ]
    return "\n".join(filter(None, lines)) + "\n"


def read_all(tables: Mapping[str, Table], key_col: str) -> DataFrame:
    """Read and union ``tables``, tagging each row with its table's key in ``key_col``."""
    return union_all(
        table.read().withColumn(key_col, lit(key)) for key, table in tables.items()
    )
