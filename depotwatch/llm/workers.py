"""Utilities for operators that run Python code on the executors."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from depotwatch.storage.folders import get_shared_folder

_LIBRARY_PATH = Path(__file__).parents[1]
_shipped_to: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application, as ``--py-files`` would.

    This is a no-op if the library was loaded from an archive, since the executors already have that archive.
    """
    if spark.sparkContext in _shipped_to or not _LIBRARY_PATH.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _LIBRARY_PATH.rglob("*.py"):
            archive.write(module, module.relative_to(_LIBRARY_PATH.parent))
    target = get_shared_folder(spark) / f"{_LIBRARY_PATH.name}-{uuid.uuid4().hex}.zip"
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _shipped_to.add(spark.sparkContext)


def iter_slices(values: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each about ``target_size`` bytes or elements, or one value.

    Processing one slice at a time bounds worker memory by the longest value, regardless of Spark's batch size.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // target_size)) + 1
    )
    for start, end in zip([0, *boundaries], [*boundaries, len(values)], strict=True):
        yield values[start:end]
