"""Passage deduplication by content-defined chunking with a gear rolling hash.

Chunk boundaries depend only on nearby bytes, so a passage is chunked the same way wherever it appears, and an
insertion only moves the boundaries near it. Two design choices make this a guarantee rather than a likelihood:

- In every ``window`` consecutive word starts, the one with the lowest gear hash is a boundary. The usual bitmask
  test on the hash would occasionally leave a whole passage without a boundary.
- A chunk starts at every boundary and ends at the first one at least ``min_words`` later, so chunks overlap.
  Starting only where the previous chunk ended would make a passage's chunks depend on the preceding text.

Chunks are matched by digest. A chunk is shorter than a passage, so it also carries a digest of its context: all
passages that contain it. A chunk that occurred earlier in the same context is removed along with that context,
which covers the interior of every long repeat. A second scan compares individual passages only where equal chunks
have different contexts, that is, at the edges of repeats and around common phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    isnull,
    length,
    lit,
    rank,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from xxhash import xxh3_64_digest, xxh3_128_digest, xxh32_intdigest

from depotwatch.llm.columns import (
    WHITESPACE,
    join_on_document_key,
    document_key,
    let,
    text_or_empty,
)
from depotwatch.llm.workers import ship_library
from depotwatch.storage.tables import materialize, passing_steps

# One random number per byte value. The 16-bit hash shifts by one per byte, so it covers the last 16 bytes.
GEAR_TABLE = np.array([xxh32_intdigest(bytes([value])) for value in range(256)]).astype(
    np.uint16
)
GEAR_BYTES = 16
SEGMENT_BATCH_SIZE = 1 << 19

_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))
# UTF-8 lead bytes of U+3000 to U+9FFF. Chinese and Japanese have no spaces, so each such character is a word.
_STARTS_IDEOGRAPH = np.isin(np.arange(256), range(0xE3, 0xEA))
_SEGMENT_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, end int, digest bigint, context bigint, "
    "leads boolean, seen boolean, varies boolean"
)
_SPANS_SCHEMA = "array<struct<start int, end int>>"


class TokenizedText:
    """A whitespace-normalized UTF-8 text and its word offsets.

    Attributes:
        spaced: The text with each run of whitespace collapsed to one space.
        starts: The byte offset of each word in ``spaced``, followed by the length of ``spaced``.
        offsets: The same for the original text.
    """

    def __init__(self, text: bytes) -> None:
        self.spaced = b" ".join(text.split())
        self.starts = _word_starts(self.spaced)
        self.offsets = _word_starts(text)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def between(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the normalized text of each range of word indices, with the end exclusive."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.starts[end_indices].tolist(),
            strict=True,
        )
        return (self.spaced[start:end].rstrip() for start, end in spans)


@dataclass(frozen=True)
class ChunkingConfig:
    """Repeats of at least ``passage_words`` words are removed. ``window`` only affects performance."""

    passage_words: int = 50
    window: int = 13

    def __post_init__(self) -> None:
        if min(self.min_words, self.window) < 1:
            raise ValueError(
                f"window must be at least 1, and passage_words at least {GEAR_BYTES // 2} + 2 * window"
            )

    @property
    def min_words(self) -> int:
        """The minimum chunk length: the passage length minus the hash warm-up words and a window at each end."""
        return self.passage_words - GEAR_BYTES // 2 - 2 * self.window + 1

    def chunks(self, words: TokenizedText) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices of the text's chunks."""
        is_boundary = np.zeros(len(words), bool)
        if len(words) > self.window:
            hashes = gear_hashes(np.frombuffer(words.spaced, np.uint8))[
                words.starts[1:-1] - 1
            ]
            windows = sliding_window_view(hashes, self.window)
            is_boundary[1 + np.arange(len(windows)) + windows.argmin(axis=1)] = True
        boundaries = np.flatnonzero(is_boundary)
        ends = np.searchsorted(boundaries, boundaries + self.min_words)
        is_complete = ends < len(boundaries)
        return boundaries[is_complete], boundaries[ends[is_complete]]


def gear_hashes(content: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte. Each pass doubles the bytes covered."""
    hashes = GEAR_TABLE[content]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def drop_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from ``text`` every passage that occurred earlier, and add ``removed_spans`` and ``removed_bytes``.

    A passage is ``passage_words`` consecutive words, regardless of the whitespace between them. Earlier means in a
    document with a smaller id (nulls last), or at a smaller offset in the same document. Spans are sorted, disjoint
    ``start`` and ``end`` UTF-8 byte offsets into the original text, and cover whole words with trailing whitespace.
    Null, empty and short texts, and those without repeats, are unchanged. Duplicate rows get identical results.
    """
    ship_library(docs.sparkSession)
    with passing_steps(docs.sparkSession) as materialize_step:
        shared_chunks = materialize_step(_find_shared_chunks(docs, config))
        boundary_repeats = _find_repeated_passages(
            docs, shared_chunks.filter(size("doubtful") > 0).drop("certain"), config
        )
        repeats = shared_chunks.select("document", inline("certain")).unionByName(
            boundary_repeats
        )
        spans = materialize(
            repeats.groupBy("document").agg(
                _merge_spans(lit(True)).alias("removed_spans")
            )
        )

    deduped_text = when(isnull("removed_spans"), col("text")).otherwise(
        let(col("text").cast("binary"), _remove_spans)
    )
    removed_spans = coalesce("removed_spans", array().cast(_SPANS_SCHEMA))
    removed_bytes = aggregate(
        removed_spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return join_on_document_key(docs, spans).withColumns(
        {
            "text": deduped_text,
            "removed_spans": removed_spans,
            "removed_bytes": removed_bytes,
        }
    )


def _find_shared_chunks(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return confirmed (``certain``) and candidate (``doubtful``) repeat spans per ``document`` with shared chunks."""

    def hash_chunks(row: dict) -> Iterator[np.ndarray]:
        words = TokenizedText(row["text"])
        if len(words) < config.passage_words:
            return
        starts, ends = config.chunks(words)
        context_starts = (ends - config.passage_words).clip(0)
        context_ends = (starts + config.passage_words).clip(0, len(words))
        digests = map(xxh3_64_digest, words.between(starts, ends))
        context_digests = map(
            xxh3_64_digest,
            words.between(context_starts, context_ends),
            (starts - context_starts).tolist(),
        )
        yield np.column_stack(
            [
                words.offsets[context_starts],
                words.offsets[context_ends],
                _digests_to_int64(digests),
                _digests_to_int64(context_digests),
            ]
        )

    chunks = _flag_repeated_segments(
        _segment_texts(_select_binary_texts(docs), hash_chunks), settled=~col("leads")
    )
    digest_window = Window.partitionBy("digest", "detour")
    context_varies = bool_or("varies").over(digest_window) | (
        F.min("context").over(digest_window) != F.max("context").over(digest_window)
    )
    shared_chunks = chunks.withColumn("varies", context_varies).filter(
        "repeated or varies"
    )
    return shared_chunks.groupBy("document").agg(
        _merge_spans(col("repeated")).alias("certain"),
        _merge_spans(~col("repeated")).alias("doubtful"),
    )


def _find_repeated_passages(
    docs: DataFrame, candidates: DataFrame, config: ChunkingConfig
) -> DataFrame:
    """Return ``document, start, end`` for each passage in a candidate span that occurred earlier in any such span."""

    def hash_passages(row: dict) -> Iterator[np.ndarray]:
        for span in row["doubtful"]:
            words = TokenizedText(row["text"][span["start"] : span["end"]])
            starts = np.arange(len(words) - config.passage_words + 1)
            ends = starts + config.passage_words
            offsets = words.offsets + span["start"]
            digest_halves = _digests_to_int64(
                map(xxh3_128_digest, words.between(starts, ends))
            ).reshape(-1, 2)
            yield np.column_stack([offsets[starts], offsets[ends], digest_halves])

    texts = _select_binary_texts(docs).join(candidates.hint("shuffle_hash"), "document")
    passages = _flag_repeated_segments(
        _segment_texts(texts, hash_passages), settled=col("seen")
    )
    return passages.filter("repeated").select("document", "start", "end")


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_or_empty().cast("binary").alias("text"))


def _segment_texts(
    texts: DataFrame, segment_fn: Callable[[dict], Iterator[np.ndarray]]
) -> DataFrame:
    """Split texts into ``start, end, digest, context`` rows with ``segment_fn``, and flag duplicates per batch."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch.select(["doc_id", "text_hash"])
            indexed_keys = pa.table(keys).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            unique_docs = indexed_keys.group_by(
                keys.column_names, use_threads=False
            ).aggregate([("row", "min")])
            row_indices, buffer, num_buffered = [], [], 0
            for row_index in unique_docs.sort_by(
                [(name, "ascending") for name in keys.column_names]
            )["row_min"].to_pylist():
                for segments in segment_fn(batch.slice(row_index, 1).to_pylist()[0]):
                    row_indices.append(np.full(len(segments), row_index))
                    buffer.append(segments)
                    num_buffered += len(segments)
                if num_buffered >= SEGMENT_BATCH_SIZE:
                    yield _flag_batch_duplicates(
                        keys.take(np.concatenate(row_indices)), np.concatenate(buffer)
                    )
                    row_indices, buffer, num_buffered = [], [], 0
            if num_buffered:
                yield _flag_batch_duplicates(
                    keys.take(np.concatenate(row_indices)), np.concatenate(buffer)
                )

    return texts.select("document.*", *texts.drop("document").columns).mapInArrow(
        segment_batches, _SEGMENT_SCHEMA
    )


def _flag_batch_duplicates(
    doc_keys: pa.RecordBatch, segments: np.ndarray
) -> pa.RecordBatch:
    """Flag duplicates within an ordered batch of segments.

    ``leads`` marks the first occurrence of a digest, ``seen`` marks a digest and context pair that occurred
    earlier, and ``varies`` marks a digest that has more than one context.
    """
    starts, ends, digests, contexts = np.ascontiguousarray(segments.T)
    digest_codes, context_codes = (
        pa.array(values).dictionary_encode().indices.to_numpy()
        for values in (digests, contexts)
    )
    pair_codes = (
        pa.array(digest_codes.astype(np.int64) << 32 | context_codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Dictionary codes are assigned in increasing order, so the running maximum rises exactly at each new value.
    is_new_digest, is_new_pair = (
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        for codes in (digest_codes, pair_codes)
    )
    return pa.record_batch(
        {
            "doc_id": doc_keys["doc_id"],
            "text_hash": doc_keys["text_hash"],
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "digest": digests,
            "context": contexts,
            "leads": is_new_digest,
            "seen": ~is_new_pair,
            "varies": np.bincount(digest_codes[is_new_pair])[digest_codes] > 1,
        }
    )


def _flag_repeated_segments(segments: DataFrame, settled: Column) -> DataFrame:
    """Add the ``document`` key, and ``repeated``: whether an earlier segment has the same digest and context.

    To avoid skew, only one segment per batch and digest is compared across batches, however many documents contain
    it. The others are ``settled`` by their batch-level flags, so they are spread across partitions with a salt
    (``detour``) derived from their document and offset.
    """
    salt = when(settled, F.hash("doc_id", "text_hash", "start"))
    salted = segments.withColumn("detour", salt).repartition("digest", "detour")
    dedup_window = Window.partitionBy("digest", "detour", "context").orderBy(
        asc_nulls_last("doc_id"), "text_hash", "start"
    )
    flagged = salted.withColumn(
        "repeated", col("seen") | (rank().over(dedup_window) > 1)
    )
    return flagged.withColumn("document", struct("doc_id", "text_hash"))


def _word_starts(text: bytes) -> np.ndarray:
    content = np.frombuffer(b" " + text, np.uint8)
    is_space = _IS_SPACE[content]
    return np.append(
        np.flatnonzero(is_space[:-1] & ~is_space[1:] | _STARTS_IDEOGRAPH[content[1:]]),
        len(text),
    )


def _digests_to_int64(digests: Iterator[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8")


def _merge_spans(condition: Column) -> Column:
    """Aggregate the spans of rows matching ``condition`` into a sorted array, merging overlapping or adjacent spans.

    Starts and ends are sorted separately, which covers the same bytes and eliminates nested spans.
    """
    starts, ends = (
        sort_array(collect_list(when(condition, col(name))))
        for name in ("start", "end")
    )
    return let(zip_with(starts, ends, _span_struct), _merged)


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merged(spans: Column) -> Column:
    opening_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i - 1)["end"] < span["start"], lit(True)),
    )
    closing_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(opening_spans["start"], closing_spans["end"], _span_struct)


def _remove_spans(content: Column) -> Column:
    retained_starts = concat(array(lit(0)), col("removed_spans")["end"])
    retained_ends = concat(col("removed_spans")["start"], array(length(content)))
    return array_join(
        zip_with(
            retained_starts,
            retained_ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        ),
        "",
    )
