"""A stream-stream inner interval join that buffers readings in bundles.

Spark's stream-stream join reads and writes its state store several times per row, and once more per comparison.
Here each state row is a bundle: all readings for one hour and shard. A warehouse's time slots are assigned to shards
round-robin. A micro-batch reads and writes each affected bundle once and finds matches by binary search.
Spark still tracks the watermark, drops late readings, and fires a timeout when a bundle has readings to evict.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    expr,
    getbit,
    inline,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from depotwatch.config import Sensor, Settings
from depotwatch.functions.clock import HOUR, to_micros

PAIRS_PER_CHUNK = 50_000
PAIRS_PER_ROW = 32
# Names of the observed metrics reported in the streaming query progress when ``count_readings`` is enabled.
ARRIVALS, TURNOVER = "arrivals", "turnover"

# Pickle this module by value so that the executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def join_in_bundles(
    left_df: DataFrame,
    right_df: DataFrame,
    value_cols: Sequence[str],
    slot_width: int,
    settings: Settings,
) -> DataFrame:
    """Join two slotted streams, returning ``t_gudang_id`` and each side's ``event_time`` and integer ``value_cols``."""
    packed_df = _pack_side(
        left_df, "t", settings.humidity, value_cols, slot_width, settings
    ).union(
        _pack_side(
            right_df, "h", settings.temperature, value_cols, slot_width, settings
        )
    )
    output_cols = ["at", "nulls", *value_cols]
    tolerance_us = to_micros(settings.tolerance)
    emit_metrics = settings.count_readings
    if emit_metrics:
        packed_df = packed_df.observe(ARRIVALS, count_if("original").alias("readings"))

    def update_state(
        key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        return _update_bundle_state(
            chunks, state, output_cols, tolerance_us, emit_metrics
        )

    dtypes = dict(packed_df.dtypes)
    fields = {"t_gudang_id": "string"} | {
        f"{side}_{name}": dtypes[name] for side in "th" for name in output_cols
    }
    array_fields = [
        f"{name} array<{element_type}>" for name, element_type in fields.items()
    ]
    joined_df = packed_df.groupBy("bundle").applyInPandasWithState(
        update_state,
        ", ".join([*array_fields, "admitted bigint", "released bigint"]),
        "readings binary, held bigint",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    if emit_metrics:
        joined_df = joined_df.observe(
            TURNOVER, *[F.sum(name).alias(name) for name in ("admitted", "released")]
        )
    pairs_df = joined_df.select(inline(arrays_zip(*fields)))
    return pairs_df.select(
        "t_gudang_id",
        *_unpack_values("t", value_cols),
        *_unpack_values("h", value_cols),
    )


def _pack_side(
    slotted_df: DataFrame,
    side: str,
    other_sensor: Sensor,
    value_cols: Sequence[str],
    slot_width: int,
    settings: Settings,
) -> DataFrame:
    """Add the ``bundle`` key to one join side, and encode timestamps and nulls as integers so pandas keeps them exact.

    Slotting and salting replicate a reading; exactly one copy is flagged as ``original``.
    """
    df = slotted_df.toDF(
        *[name.removeprefix(f"{side}_") for name in slotted_df.columns]
    )
    shard = pmod(
        F.hash("gudang_id") + expr(f"slot div {slot_width}"), settings.state_shards
    )
    bundle_id = expr(f"slot div {to_micros(HOUR)}") * settings.state_shards + shard
    is_original = ~col("guest")
    for sensor in settings.sensors:
        if (salt_col := f"{sensor.kind}_salt") in df.columns:
            bundle_id = bundle_id * max(settings.salts, settings.live_salts) + col(
                salt_col
            )
            is_original = (
                is_original & (col(salt_col) == 0)
                if sensor == other_sensor
                else is_original
            )
    return df.select(
        bundle_id.alias("bundle"),
        "gudang_id",
        "slot",
        unix_micros("event_time").alias("at"),
        # Preserve the watermark metadata, which marks the column that Spark uses to detect late rows.
        unix_micros("clock").alias("clock", metadata=df.schema["clock"].metadata),
        lit(side == "t").alias("is_left"),
        is_original.alias("original"),
        sum(
            isnull(name).cast("int") * 2**bit for bit, name in enumerate(value_cols)
        ).alias("nulls"),
        *[
            coalesce(name, lit(0).cast(df.schema[name].dataType)).alias(name)
            for name in value_cols
        ],
    )


def _unpack_values(side: str, value_cols: Sequence[str]) -> Iterator[Column]:
    yield timestamp_micros(f"{side}_at").alias(f"{side}_event_time")
    for bit, name in enumerate(value_cols):
        yield when(getbit(f"{side}_nulls", lit(bit)) == 0, col(f"{side}_{name}")).alias(
            f"{side}_{name}"
        )


def _update_bundle_state(
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
    output_cols: Sequence[str],
    tolerance_us: int,
    counts: bool,
) -> Iterator[pd.DataFrame]:
    """Add a micro-batch's readings to a bundle, emit the new pairs, and evict readings that can no longer match."""
    state_cols = ["gudang_id", "slot", "clock", "is_left", "original", *output_cols]
    state_bytes, previous_buffered_count = state.getOption or (None, 0)
    old_tables = [pa.ipc.open_stream(state_bytes).read_all()] if state_bytes else []
    new_tables = [
        pa.table({name: chunk[name].to_numpy() for name in state_cols})
        for chunk in chunks
        if len(chunk)
    ]
    bundle = pa.concat_tables(old_tables + new_tables).combine_chunks()
    arrays = {name: bundle[name].to_numpy() for name in state_cols[1:]}
    is_new = np.arange(len(bundle)) >= sum(map(len, old_tables))
    is_left = arrays["is_left"]

    if new_tables:
        warehouses = bundle["gudang_id"].combine_chunks().dictionary_encode()
        warehouse_codes = warehouses.indices.to_numpy()
        warehouse_ids = warehouses.dictionary.to_numpy(zero_copy_only=False)
        join_keys = (
            pd.factorize(arrays["slot"])[0] * len(warehouse_ids) + warehouse_codes
        )
        for side_masks in (
            (is_left & is_new, ~is_left),
            (is_left & ~is_new, ~is_left & is_new),
        ):
            for left_idx, right_idx in _iter_matching_pairs(
                join_keys,
                arrays["slot"],
                arrays["at"],
                tolerance_us,
                *map(np.flatnonzero, side_masks),
            ):
                indices = {"t": left_idx, "h": right_idx}
                pair_values = {
                    f"{side}_{name}": arrays[name][indices[side]]
                    for side in "th"
                    for name in output_cols
                }
                yield _pack_pairs(
                    {
                        "t_gudang_id": warehouse_ids[warehouse_codes[left_idx]],
                        **pair_values,
                    }
                )

    watermark_ms = state.getCurrentWatermarkMs()
    clock_us = arrays["clock"]
    is_retained = clock_us + tolerance_us > (watermark_ms - 1) * 1000
    buffered_count = int(
        np.count_nonzero(arrays["original"] & (clock_us > watermark_ms * 1000))
    )
    if is_retained.any():
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, bundle.schema) as writer:
            writer.write_table(bundle.filter(is_retained))
        state.update((buffer.getvalue().to_pybytes(), buffered_count))
        state.setTimeoutTimestamp(
            max(watermark_ms, int(clock_us[is_retained].min() - 1) // 1000)
        )
    elif state.exists:
        state.remove()
    if counts:
        admitted_count = int(np.count_nonzero(arrays["original"] & is_new))
        empty_pairs = dict.fromkeys(
            [
                "t_gudang_id",
                *[f"{side}_{name}" for side in "th" for name in output_cols],
            ],
            np.empty(0),
        )
        yield _pack_pairs(
            empty_pairs,
            admitted_count,
            previous_buffered_count + admitted_count - buffered_count,
        )


def _pack_pairs(
    pairs: Mapping[str, np.ndarray], admitted_count: int = 0, released_count: int = 0
) -> pd.DataFrame:
    """Pack pairs into rows of short arrays for Spark to explode, since per-row overhead far exceeds per-value cost."""

    def split_into_lists(values: np.ndarray) -> pd.Series:
        tail_start = len(values) - len(values) % PAIRS_PER_ROW
        return pd.Series(
            [
                *values[:tail_start].reshape(-1, PAIRS_PER_ROW).tolist(),
                values[tail_start:].tolist(),
            ],
            dtype=object,
        )

    columns = {name: split_into_lists(values) for name, values in pairs.items()}
    return pd.DataFrame(
        {**columns, "admitted": admitted_count, "released": released_count}
    )


def _iter_matching_pairs(
    join_keys: np.ndarray,
    slots: np.ndarray,
    times: np.ndarray,
    tolerance_us: int,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the row indices of all left/right pairs that share a join key and are within the tolerance."""
    if not (len(left_idx) and len(right_idx)):
        return
    unique_times, ranks = np.unique(times[right_idx], return_inverse=True)
    key_offsets = join_keys * (len(unique_times) + 1)
    sort_keys = key_offsets[right_idx] + ranks
    order = sort_keys.argsort()
    right_idx = right_idx[order]
    sort_keys = sort_keys[order]
    # Two readings replicated from an earlier slot already matched there, so a copy only searches from this slot's start.
    min_times = np.where(
        times[left_idx] < slots[left_idx],
        slots[left_idx],
        times[left_idx] - tolerance_us,
    )
    match_starts = sort_keys.searchsorted(
        key_offsets[left_idx] + unique_times.searchsorted(min_times)
    )
    match_ends = sort_keys.searchsorted(
        key_offsets[left_idx]
        + unique_times.searchsorted(times[left_idx] + tolerance_us, "right")
    )
    cumulative_counts = np.cumsum(match_ends - match_starts)
    for start in range(0, cumulative_counts[-1], PAIRS_PER_CHUNK):
        pair_idx = np.arange(start, min(start + PAIRS_PER_CHUNK, cumulative_counts[-1]))
        left_pos = cumulative_counts.searchsorted(pair_idx, "right")
        yield left_idx[left_pos], right_idx[
            match_ends[left_pos] - cumulative_counts[left_pos] + pair_idx
        ]
