"""Column expressions for formatting report text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_utc_timestamp,
    greatest,
    length,
    lit,
    rpad,
)

from depotwatch.functions.clock import format_utc_timestamp


def format_column(name: str) -> Column:
    """Format a column as a string, rendering null as ``None``."""
    return coalesce(col(name).cast("string"), lit("None"))


def format_timestamp(name: str, time_zone: str = "UTC") -> Column:
    """Format a timestamp column in ``time_zone``, rendering null as ``N/A``."""
    return coalesce(
        format_utc_timestamp(from_utc_timestamp(name, time_zone)), lit("N/A")
    )


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and string columns."""
    return concat(*[lit(part) for part in parts])


def pad_right(text: Column, width: int) -> Column:
    """Right-pad ``text`` with spaces to ``width``. Unlike ``rpad``, this never truncates."""
    return rpad(text, greatest(length(text), lit(width)), " ")


def format_table_row(cells: Iterable[tuple[Column, int]]) -> Column:
    """Format one row of a fixed-width table from ``(text, width)`` pairs."""
    return concat_text(
        "| ", concat_ws(" | ", *[pad_right(text, width) for text, width in cells]), " |"
    )
