"""Benchmark decontamination: detect benchmark passages in documents, tolerating case, punctuation and small edits.

The benchmark is broadcast in size-limited blocks, and the corpus is scanned once per block without a shuffle.
See :mod:`depotwatch.llm.qgrams` for the matching algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    make_valid_utf8,
    size,
    sort_array,
    struct,
)

from depotwatch.llm.columns import join_on_document_key, document_key, text_or_empty
from depotwatch.llm.qgrams import MatchConfig, PassageIndex
from depotwatch.llm.workers import ship_library, iter_slices
from depotwatch.operators.rows import union_all
from depotwatch.storage.tables import materialize

BLOCK_CHARS = 2_000_000
SLICE_BYTES = 1 << 21

_LEAKS_SCHEMA = "array<struct<item_id bigint, start int, end int, edits int>>"
_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "edits": pa.int32()}
)

BenchmarkBlock = tuple[tuple[int | None, str], ...]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column with all spans of ``text`` that match a passage in ``benchmark`` (``item_id, text``).

    Each leak has ``item_id``, ``start`` and ``end`` (zero-based character offsets, end exclusive) and ``edits``, the
    edit distance of its best match. Leaks are sorted by those fields. Clean, null and empty texts get an empty array.
    Null, empty and very short benchmark items never match, and duplicate items count once.

    Each broadcast holds at most ``block_chars`` characters plus one item. The last block is searched lazily.
    Results from earlier blocks are materialized and joined back to the documents.
    """
    spark = docs.sparkSession
    ship_library(spark)
    blocks = map(
        spark.sparkContext.broadcast, _iter_benchmark_blocks(benchmark, block_chars)
    )
    block, leak_dfs = next(blocks), []
    for next_block in blocks:
        keyed = docs.select(document_key(), "text")
        leak_dfs.append(
            materialize(
                keyed.select(
                    "document",
                    explode(_find_block_leaks(block, matching)).alias("leak"),
                )
            )
        )
        block.destroy()
        block = next_block
    leaks = _find_block_leaks(block, matching)
    if leak_dfs:
        docs = join_on_document_key(
            docs,
            union_all(leak_dfs)
            .groupBy("document")
            .agg(collect_set("leak").alias("leaks")),
        )
        leaks = array_union(leaks, coalesce("leaks", array().cast(_LEAKS_SCHEMA)))
    return docs.withColumn("leaks", sort_array(leaks))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` finds a leak, preserving the input columns."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        find_leaks(packed, benchmark, matching, block_chars)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[BenchmarkBlock]:
    """Yield the distinct items in one or more blocks, fetching one small partition at a time to the driver."""
    items = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    block, n_chars = [], 0
    for item_id, text in items.filter("text <> ''").distinct().toLocalIterator():
        if n_chars >= block_chars:
            yield tuple(block)
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text)
    yield tuple(block)


def _find_block_leaks(block: Broadcast, matching: MatchConfig) -> Column:
    @arrow_udf(_LEAKS_SCHEMA)
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        index = _get_passage_index(block.value, matching)
        results = [
            leaks
            for batch in iter_slices(texts, SLICE_BYTES)
            for leaks in index.leaks(batch.to_pylist())
        ]
        return pa.array(results, pa.list_(_LEAK_ARROW_TYPE))

    return find_leaks_udf(make_valid_utf8(text_or_empty()))


@lru_cache(maxsize=1)
def _get_passage_index(block: BenchmarkBlock, matching: MatchConfig) -> PassageIndex:
    """Return the index for the current block, cached per worker for reuse across tasks."""
    return PassageIndex(block, matching)
