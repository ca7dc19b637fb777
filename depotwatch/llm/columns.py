"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``, using the much faster ``lower`` for pure ASCII input."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst inlines aliased expressions into the filters and lambdas that use them, where they would be
    re-evaluated for every array element. Lambda arguments are never inlined.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Build the non-null ``document`` join key from ``doc_id`` and a hash of ``text``."""
    # Cast to the stored key's type. Otherwise a join would add an implicit cast, preventing shuffle reuse.
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id bigint, text_hash bigint>")
        .alias("document")
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_spare{i}") not in existing_names)


def join_on_document_key(docs: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``attributes_df``, which must have at most one row per ``document`` key.

    ``attributes_df`` grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    join_key = unused_column_name(docs)
    attribute_cols = [name for name in attributes_df.columns if name != "document"]
    keyed_df = docs.withColumn(join_key, document_key()).drop(*attribute_cols)
    return keyed_df.join(
        attributes_df.withColumnRenamed("document", join_key).hint("shuffle_hash"),
        join_key,
        "left",
    ).drop(join_key)
