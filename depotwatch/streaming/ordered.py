"""Apply a rule that depends on event-time order to an out-of-order stream.

Each micro-batch appends its points to a table, and the rule is recomputed as a regular batch job for the affected
sensors. The differences are appended to a changelog, where a ``change`` of 1 inserts a decision and a ``change``
of -1 retracts one. Retractions only occur when readings arrive late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, when

from depotwatch.operators.readings import SENSOR_KEYS, points
from depotwatch.storage.tables import MaterializeFn, Table, passing_steps
from depotwatch.streaming.job import Feed, StreamJob
from depotwatch.streaming.sinks import write_batch

_POINT_SCHEMA = "kind string, gudang_id string, at bigint, reading int"
_MIN_LONG = -(2**63)

Rule = Callable[[DataFrame, MaterializeFn], DataFrame]


def start_ordered_log(
    job: StreamJob, feed: Feed, output_col_ddl: str, rule: Rule, is_restart: Column
) -> Table:
    """Start a changelog of the points selected by ``rule``. ``output_col_ddl`` declares the column the rule adds.

    ``is_restart`` is true for decisions where the rule can resume without any earlier points. Each sensor is
    recomputed from its last such decision before its earliest new point.
    """
    points_table = Table(
        job.folder / "points", f"{_POINT_SCHEMA}, batch_id bigint", "batch_id"
    )
    log_schema = f"{_POINT_SCHEMA}, event_time timestamp, {output_col_ddl}, change int, batch_id bigint"
    log = Table(job.folder / feed.name, log_schema, "batch_id")
    keys = list(SENSOR_KEYS)

    def update_changelog(batch: DataFrame, batch_id: int) -> None:
        write_batch(points_table, points(batch), batch_id)
        affected = (
            points_table.read()
            .filter(col("batch_id") == batch_id)
            .groupBy(keys)
            .agg(F.min("at").alias("earliest"))
        )
        previous = get_active_decisions(log.read().filter(col("batch_id") < batch_id))
        restart_at = F.max(
            when(expr("at < earliest"), col("at")).otherwise(_MIN_LONG)
        ).alias("since")
        with passing_steps(job.folder.spark) as materialize:
            restarts = materialize(
                affected.join(previous.filter(is_restart), keys, "left")
                .groupBy(keys)
                .agg(restart_at)
            )
            recent_points = points_table.read().filter(
                col("at") >= restarts.agg(F.min("since")).first()[0]
            )
            grouped_points = (
                recent_points.join(restarts, keys)
                .filter("at >= since")
                .groupBy(*keys, "at")
            )
            recomputed = rule(
                grouped_points.agg(F.max("reading").alias("reading")), materialize
            )
            inserts = recomputed.withColumns(
                {"event_time": timestamp_micros("at"), "change": lit(1)}
            )
            deltas = inserts.select(*previous.columns, "change").union(
                previous.withColumn("change", lit(-1))
            )
            changes = (
                deltas.join(restarts, keys)
                .filter("at > since")
                .groupBy(previous.columns)
            )
            write_batch(
                log,
                materialize(
                    changes.agg(F.sum("change").alias("change")).filter("change <> 0")
                ),
                batch_id,
            )

    job.each_batch(
        replace(feed, rows=feed.rows.select(*SENSOR_KEYS, "event_time", "reading")),
        update_changelog,
    )
    return log


def get_active_decisions(changelog: DataFrame) -> DataFrame:
    """Return the decisions in a changelog that have not been retracted."""
    decisions = changelog.groupBy(changelog.drop("change", "batch_id").columns)
    return (
        decisions.agg(F.sum("change").alias("change"))
        .filter("change > 0")
        .drop("change")
    )
