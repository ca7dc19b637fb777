"""Byte-pair encoding (BPE) and decoding, vectorized by splitting at forced token boundaries.

A merge can only join two bytes that are adjacent in some vocabulary token. Any other byte pair is a token
boundary regardless of context. Words are split at these boundaries, each fragment is merged independently, and
the IDs are concatenated. Because fragments are short and independent, all fragments in a batch can be processed
together in a few vectorized steps.

Encoding and decoding each take a single pass with no shuffle. Only the tokenizer definition is broadcast.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8
from tokenizers import Tokenizer

from depotwatch.llm.columns import text_or_empty
from depotwatch.llm.workers import ship_library, iter_slices

SLICE_SIZE = 1 << 23

_UNSUPPORTED_IN_MODEL = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_IN_ADDED_TOKEN = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
)
_ALPHABET = [
    chr(code_point)
    for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
]
# This byte never occurs in valid UTF-8, so it can safely mark words that represent added tokens.
_ADDED_TOKEN_MARKER = b"\xff"
_NO_MERGE = np.iinfo(np.int32).max

# Visible Latin characters are already normalized, and their casing and categories are stable across Unicode versions.
_LATIN = "^[!-~\u00a1-\u024f]*$"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` by encoding ``text`` with a byte-level BPE tokenizer in the ``tokenizers`` JSON format.

    The IDs match that library's output with no special token insertion, truncation or padding. Special tokens found
    in the text are encoded as such. Null or empty text yields no IDs, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(
                _get_codec(definition.value).encode, iter_slices(texts, SLICE_SIZE)
            )

    return docs.withColumn("token_ids", encode_udf(make_valid_utf8(text_or_empty())))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown IDs are skipped, and a null
    array decodes to an empty string.
    """
    definition = _broadcast_tokenizer(df.sparkSession, tokenizer_file)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from map(
                _get_codec(definition.value).decode, iter_slices(ids, SLICE_SIZE // 4)
            )

    return df.withColumn(
        "decoded", decode_udf(coalesce("token_ids", array().cast("array<int>")))
    )


def round_trip(spark: SparkSession, tokenizer_file: str) -> Column:
    """Return a struct with the results of :func:`encode` and then :func:`decode` on ``text``, using a single UDF."""
    definition = _broadcast_tokenizer(spark, tokenizer_file)

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_codec(definition.value)
        for texts in batches:
            for ids in map(codec.encode, iter_slices(texts, SLICE_SIZE)):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["token_ids", "decoded"]
                )

    return round_trip_udf(make_valid_utf8(text_or_empty()))


class Codec:
    """Executor-side BPE tokenizer. Splits texts into chunks and chunks into words, then encodes words as IDs."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        _check_supported(spec)
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._latin_word = _latin_word_pattern(spec)

        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        self._byte_ids = np.int32(
            [
                [vocab[char + suffix] for char in _ALPHABET]
                for suffix in ("", word_suffix)
            ]
        )
        self._joinable = np.zeros((256, 256), bool)
        for left, right in {
            pair
            for token in vocab
            for pair in pairwise(token.removesuffix(word_suffix))
        }:
            if ord(left) in _CODE_POINT_TO_BYTE and ord(right) in _CODE_POINT_TO_BYTE:
                self._joinable[
                    _CODE_POINT_TO_BYTE[ord(left)], _CODE_POINT_TO_BYTE[ord(right)]
                ] = True
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        left_ids, right_ids, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        merge_rank_by_id = np.full(max(vocab.values()) + 1, -1)
        merge_rank_by_id[self._merged] = np.arange(len(left_ids))
        if (
            np.maximum(merge_rank_by_id[left_ids], merge_rank_by_id[right_ids])
            >= np.arange(len(left_ids))
        ).any():
            raise ValueError(
                "the tokenizer has a merge that ranks before the merges of its own parts"
            )
        self._pairs, self._ranks = np.unique(
            left_ids << 32 | right_ids, return_index=True
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of bytes that must end a token: the last byte and any that cannot merge with the next."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[:-1] = ~self._joinable[data[:-1], data[1:]]
        return is_boundary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, splitting each distinct chunk and merging each distinct word only once."""
        whole_texts = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )
        chunks = pc.ascii_split_whitespace(texts) if self._latin_word else whole_texts
        return _flat_map_lists(
            chunks,
            lambda distinct: _flat_map_lists(self._words(distinct), self._word_ids),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        flat_tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        tokens = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), flat_tokens
        )
        decoder = self._tokenizer.decoder
        if decoder is None and not flat_tokens.null_count:
            return pc.binary_join(tokens, " ")
        detokenize = " ".join if decoder is None else decoder.decode
        return pa.array(
            [detokenize(list(filter(None, row))) for row in tokens.to_pylist()],
            pa.string(),
        )

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into words as bytes. Latin chunks bypass the slow pre-tokenizer where possible."""
        if not self._latin_word:
            return pa.array(map(self._split, chunks.to_pylist()), pa.list_(pa.binary()))
        is_latin = pc.match_substring_regex(chunks, _LATIN)
        for token in self._added:
            is_latin = pc.and_not(is_latin, pc.match_substring(chunks, token))
        latin_text = " ".join([*chunks.filter(is_latin).to_pylist(), ""]).lower()
        matches = pa.array(self._latin_word.findall(latin_text), pa.string()).cast(
            pa.binary()
        )
        is_space = pc.equal(matches, b" ")
        space_idx = np.flatnonzero(is_space.to_numpy(zero_copy_only=False))
        offsets = np.append(0, space_idx - np.arange(len(space_idx)))
        latin_words = pa.ListArray.from_arrays(
            offsets, matches.filter(pc.invert(is_space))
        )
        fallback_words = pa.array(
            map(self._split, chunks.filter(pc.invert(is_latin)).to_pylist()),
            latin_words.type,
        )
        latin_first_order = np.argsort(
            ~is_latin.to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays([latin_words, fallback_words]).take(
            np.argsort(latin_first_order)
        )

    def _split(self, chunk: str) -> list[bytes]:
        normalizer, words = self._tokenizer.normalizer, []
        for part in filter(None, self._around_added.split(chunk)):
            if part in self._added:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
                continue
            pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(
                part if normalizer is None else normalizer.normalize_str(part)
            )
            words += [
                word.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                for word, _ in pre_tokens
            ]
        return words

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by splitting it into fragments, applying merges and collecting the token IDs in order."""
        offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        symbols = self._byte_ids[0, data]
        is_end = self.forced_cuts(data)
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx], is_end[last_byte_idx] = (
            self._byte_ids[1, data[last_byte_idx]],
            True,
        )
        token_ids = self._merge(symbols, is_end)
        for token, token_id in self._added.items():
            if (
                word_idx := words.index(_ADDED_TOKEN_MARKER + token.encode()).as_py()
            ) >= 0:
                token_ids[offsets[word_idx] : offsets[word_idx + 1]] = -1
                token_ids[offsets[word_idx]] = token_id
        token_starts = np.flatnonzero(token_ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), token_ids[token_starts]
        )

    def _merge(self, symbols: np.ndarray, is_end: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the ID of the token starting at each byte, or -1 where none starts.

        ``is_end`` marks the last byte of each fragment. On each iteration, a fragment applies its best-ranked merge
        at every matching position, or is removed from the working set if no merge applies.
        """
        token_ids, positions = np.full(len(symbols), -1, np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        ranks, stale = np.empty_like(token_ids), np.ones_like(is_end)
        while len(symbols):
            stale_idx = np.flatnonzero(stale & ~is_end)
            pairs = symbols[stale_idx].astype(np.int64) << 32 | symbols[stale_idx + 1]
            pair_idx = np.searchsorted(self._pairs, pairs).clip(
                max=len(self._pairs) - 1
            )
            ranks[stale_idx], ranks[is_end] = (
                np.where(
                    self._pairs[pair_idx] == pairs, self._ranks[pair_idx], _NO_MERGE
                ),
                _NO_MERGE,
            )

            offsets = np.append(0, np.flatnonzero(is_end) + 1)
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            active = best_ranks != _NO_MERGE
            token_ids[positions[~active]] = symbols[~active]
            left = np.flatnonzero(active & (ranks == best_ranks))
            # Pairs overlap in a run of identical symbols, so merge alternate pairs starting from the left.
            left = left[
                (
                    left
                    - np.maximum.accumulate(
                        np.where(np.diff(left, prepend=-2) > 1, left, 0)
                    )
                )
                % 2
                == 0
            ]
            symbols[left], is_end[left], active[left + 1] = (
                self._merged[ranks[left]],
                is_end[left + 1],
                False,
            )
            stale = np.zeros_like(is_end)
            stale[left] = stale[left - 1] = True
            symbols, is_end, positions, ranks, stale = (
                x[active] for x in (symbols, is_end, positions, ranks, stale)
            )
        return token_ids


def _flat_map_lists(
    lists: pa.ListArray, map_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map each list with ``map_fn``, evaluating each distinct element only once."""
    dict_encoded = lists.flatten().dictionary_encode()
    mapped = map_fn(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(mapped.offsets.take(lists.offsets), mapped.values)


def _latin_word_pattern(spec: dict) -> regex.Pattern | None:
    """Build the Latin fast-path regex, which matches words and the spaces between chunks.

    Return ``None`` if the tokenizer's preprocessing does more than lowercase text and drop whitespace.
    """
    split_step, *other_steps = spec["pre_tokenizer"].get("pretokenizers", [{}])
    pattern = split_step.get("pattern", {}).get("Regex")
    supports_fast_path = (
        (spec["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
        and (split_step.get("behavior"), split_step.get("invert")) == ("Removed", True)
        and [step.get("use_regex") for step in other_steps] == [False]
        and not any(
            char.isspace()
            for token in spec["added_tokens"]
            for char in token["content"]
        )
    )
    if (
        supports_fast_path
        and pattern
        and regex.findall(pattern, " a 1\n\t. ") == ["a", "1", "."]
    ):
        return regex.compile(f"{pattern}| ")
    return None


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    steps = [spec["pre_tokenizer"] or {}]
    byte_level_steps = [
        step
        for step in steps[0].get("pretokenizers", steps)
        if step.get("type") == "ByteLevel"
    ]
    if (
        model.get("type") != "BPE"
        or not byte_level_steps
        or not set(_ALPHABET) <= model["vocab"].keys()
    ):
        raise ValueError("the tokenizer must be a byte-level BPE model")
    unsupported = [name for name in _UNSUPPORTED_IN_MODEL if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_IN_ADDED_TOKEN
        if any(token[name] for token in spec["added_tokens"])
    ]
    unsupported += [
        "add_prefix_space" for step in byte_level_steps if step["add_prefix_space"]
    ]
    if unsupported:
        raise ValueError(
            f"the tokenizer uses options that are not supported: {', '.join(unsupported)}"
        )


def _broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _check_supported(json.loads(definition))
    ship_library(spark)
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return the codec, cached per Python worker and reused across tasks."""
    return Codec(definition)
