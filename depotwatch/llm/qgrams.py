"""Approximate passage matching with bounded edit distance, using q-gram filtering (Rasmussen, Stoye and Myers, 2006).

One edit changes at most q of a passage's q-grams. A passage of m characters that occurs with at most k edits therefore
shares at least m + 1 - (k + 1) q of them with the text, all on k + 1 adjacent diagonals (text position minus passage
position). Each item's q-grams are indexed once. Shared q-grams (hits) are counted in a sliding window along
overlapping diagonal bands, at every offset of the item, and only windows that reach this threshold are aligned.
The filter has no false negatives, and the alignment removes all false positives.

This module runs within a single task; :mod:`depotwatch.llm.decontamination` distributes it over a corpus.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

SCAN_CHARS = 1 << 17
HITS_AT_ONCE = 1 << 21
BANDS_AT_ONCE = 1 << 12

_SPACE = ord(" ")
_GAP = 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for leak detection. Lengths are in characters after :func:`normalize_text`.

    A passage is a whole item, or any substring of it that meets the character or word threshold.

    Attributes:
        passage_chars: A substring of at least this length is a passage.
        error_rate: Maximum insertions, deletions and substitutions, as a fraction of the passage length.
        min_chars: Minimum item length. Shorter items, such as "yes", also occur in clean text and do not imply a leak.
        q: Maximum q-gram length. Shorter q-grams are used if the filter bound requires it. Does not affect results.
        passage_words: A substring with this many whole words is also a passage, unless shorter than ``min_chars``.
    """

    passage_chars: int = 70
    error_rate: float = 0.07
    min_chars: int = 24
    q: int = 10
    passage_words: int = 13

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_chars <= self.passage_chars
            and self.q >= 1
            and 0 <= self.error_rate < 0.5
        ):
            raise ValueError(
                "it takes 1 <= min_chars <= passage_chars, q >= 1 and 0 <= error_rate < 0.5"
            )
        if self.passage_words < 1:
            raise ValueError("passage_words must be at least 1")

    def shortest_passages(self, item: np.ndarray) -> np.ndarray:
        """Return the minimum passage length at each offset of a normalized item. It may extend past the item's end."""
        offsets = np.arange(len(item))
        ends = np.append(np.flatnonzero(item == _SPACE), len(item))
        last_words = (
            np.searchsorted(np.append(0, ends[:-1] + 1), offsets)
            + self.passage_words
            - 1
        )
        lengths = np.where(
            last_words < len(ends),
            ends.take(last_words, mode="clip") - offsets,
            self.passage_chars,
        )
        lengths[0] = min(lengths[0], len(item))
        return lengths.clip(self.min_chars, self.passage_chars).astype(np.int32)

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return int(self.error_rate * length + 1e-9)


class Leak(NamedTuple):
    """A character span ``[start, end)`` matching passages of an item. ``edits`` is the best match's edit distance."""

    item_id: int | None
    start: int
    end: int
    edits: int


def normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ``text``, drop leading separators and collapse every other run of separators into one space.

    Return the resulting code points and a boolean mask of the input characters that were retained.
    """
    codes = _normalization_table()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return codes[keep_mask], keep_mask


class PassageIndex:
    """An inverted index of benchmark q-grams, sorted by hash, with a bitmap prefilter that rejects most misses."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], matching: MatchConfig
    ) -> None:
        ids_by_text: dict[bytes, set[int | None]] = {}
        for item_id, text in items:
            codes = normalize_text(f"{text} ")[0][:-1]
            if len(codes) >= matching.min_chars:
                ids_by_text.setdefault(codes.tobytes(), set()).add(item_id)
        self._owners = list(ids_by_text.values())
        if not ids_by_text:
            return
        # Items are concatenated, so offsets are relative to the start of the first item.
        self._codes = np.frombuffer(b"".join(ids_by_text), np.uint32)
        sizes = np.array([len(item) // 4 for item in ids_by_text])
        ends = np.cumsum(sizes)
        self._item_of = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self._left = (ends[self._item_of] - np.arange(len(self._codes))).astype(
            np.int32
        )
        self._shortest = np.concatenate(
            [
                matching.shortest_passages(np.frombuffer(item, np.uint32))
                for item in ids_by_text
            ]
        )
        min_lengths = np.minimum.reduceat(self._shortest, ends - sizes)

        # If a passage of twice ``passage_chars`` or more matches, so does one of its halves. A shorter passage can
        # match when none of its prefixes do only at the lengths in ``_steps``, where one more edit is allowed.
        lengths = np.arange(2 * matching.passage_chars)
        self._budgets = np.array([matching.budget(length) for length in lengths])
        self._steps = np.flatnonzero(np.diff(self._budgets)) + 1
        self._q = int(
            np.min(
                (lengths // (self._budgets + 1))[min_lengths.min() :],
                initial=matching.q,
            )
        )
        self._needed = lengths + 1 - (self._budgets + 1) * self._q
        self._fewest = np.minimum.accumulate(self._needed[::-1])[::-1][min_lengths]
        self._longest, self._slack = int(lengths[-1]), int(self._budgets[-1])
        self._reach = self._longest + self._slack
        # An alignment deviates at most ``_slack`` diagonals to either side of the strip containing its lowest hit.
        self._width = 3 * self._slack + 1

        positions = np.flatnonzero(self._left >= self._q)
        hashes = _hash_qgrams(self._codes, self._q)[positions]
        order = np.argsort(hashes)
        self._offset_of = positions[order].astype(np.int32)
        self._grams, self._firsts, self._sizes = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._shift = np.uint32(32 - min(len(self._grams).bit_length() + 6, 26))
        self._present = np.zeros(1 << (32 - int(self._shift)), bool)
        self._present[self._grams >> self._shift] = True

    def leaks(self, texts: Sequence[str]) -> list[list[Leak]]:
        """Return the leaks in each text, sorted by start offset. Overlapping matches of the same item are merged."""
        results: list[list[Leak]] = [[] for _ in texts]
        if not (texts and self._owners):
            return results
        # Pad between texts so that a match spanning two of them would exceed the maximum edit distance.
        padding = np.full(2 * self._slack + 1, _GAP, np.uint32)
        normalized = [normalize_text(text) for text in texts]
        text_starts = np.cumsum(
            [0, *[len(codes) + len(padding) for codes, _ in normalized]]
        )
        concatenated = np.concatenate(
            [part for codes, _ in normalized for part in (codes, padding)]
        )
        source_positions: dict[int, np.ndarray] = {}
        for item, start, end, edits in self._matches(concatenated):
            row = int(np.searchsorted(text_starts, start + self._slack, "right")) - 1
            if row not in source_positions:
                source_positions[row] = np.flatnonzero(normalized[row][1])
            span = source_positions[row][
                max(start - text_starts[row], 0) : end - text_starts[row]
            ]
            results[row] += [
                Leak(item_id, int(span[0]), int(span[-1]) + 1, edits)
                for item_id in self._owners[item]
            ]
        return [_merged(matches) for matches in results]

    def _matches(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        for start in range(0, len(text), SCAN_CHARS):
            for hits in self._hits(text, start, min(start + SCAN_CHARS, len(text))):
                for windows in self._windows(hits):
                    for i in range(0, len(windows), BANDS_AT_ONCE):
                        yield from _merge_overlapping_matches(
                            self._verify(text, windows[i : i + BANDS_AT_ONCE])
                        )

    def _hits(self, text: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield sorted q-gram hits, packed as ``band << 32 | offset``, for matches starting in ``[start, end)``."""
        hashes = _hash_qgrams(text[start : end + self._reach], self._q)
        positions = np.flatnonzero(self._present[hashes >> self._shift])
        gram_idx = np.searchsorted(self._grams, hashes[positions]).clip(
            max=len(self._grams) - 1
        )
        counts = np.where(
            self._grams[gram_idx] == hashes[positions], self._sizes[gram_idx], 0
        )
        n_hits = int(counts.sum())
        if n_hits > HITS_AT_ONCE and end - start > self._reach:
            yield from self._hits(text, start, (start + end) // 2)
            yield from self._hits(text, (start + end) // 2, end)
            return
        postings = np.arange(n_hits) + np.repeat(
            self._firsts[gram_idx] - np.cumsum(counts) + counts, counts
        )
        offsets = self._offset_of[postings]
        strips = (start + np.repeat(positions, counts) - offsets) // (self._slack + 1)
        # A band spans a strip with hits and the next strip, so hits on ``_slack + 1`` adjacent diagonals share a band.
        items = self._item_of[offsets]
        has_previous = np.isin((strips - 1) << 32 | items, strips << 32 | items)
        keys = np.sort(
            np.append(
                strips << 32 | offsets,
                (strips[has_previous] - 1) << 32 | offsets[has_previous],
            )
        )
        # The threshold counts the passage's q-grams, so deduplicate any that the text repeats within a band.
        yield np.delete(keys, np.flatnonzero(np.diff(keys) == 0))

    def _windows(self, hits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate windows: the start, as ``band << 32 | offset``, of each passage meeting the hit threshold."""

        def has_min_hits(
            first_idx: np.ndarray, min_hits: np.ndarray, ends: np.ndarray
        ) -> np.ndarray:
            last_idx = first_idx + min_hits - 1
            return (last_idx < len(hits)) & (
                hits.take(last_idx, mode="clip") + self._q <= ends
            )

        offsets = hits & 0xFFFFFFFF
        candidates = np.flatnonzero(
            has_min_hits(
                np.arange(len(hits)),
                self._fewest[self._item_of[offsets]],
                hits + self._longest,
            )
        )
        # A hit is the first hit of every window that starts in (previous hit, this hit].
        window_counts = np.minimum(offsets + 1, self._longest)
        window_counts[1:] = np.minimum(window_counts[1:], np.diff(hits))
        for i in range(0, len(candidates), BANDS_AT_ONCE):
            batch = candidates[i : i + BANDS_AT_ONCE]
            counts = window_counts[batch]
            first_idx = np.repeat(batch, counts)
            windows = np.arange(len(first_idx)) + np.repeat(
                hits[batch] + 1 - np.cumsum(counts), counts
            )
            min_lengths = self._shortest[windows & 0xFFFFFFFF]
            remaining = self._left[windows & 0xFFFFFFFF]
            is_candidate = np.zeros(len(windows), bool)
            for length in (min_lengths, *self._steps):
                is_passage = (min_lengths <= length) & (length <= remaining)
                is_candidate |= is_passage & has_min_hits(
                    first_idx, self._needed[length], windows + length
                )
            yield windows[is_candidate]

    def _verify(self, text: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the matches in the candidate windows, skipping alignment where the longest passage matches exactly."""
        offsets = windows & 0xFFFFFFFF
        min_starts = (windows >> 32) * (self._slack + 1) + offsets - self._slack
        lengths = np.minimum(self._left[offsets], self._longest)
        exact, diagonals = np.divmod(np.arange(len(windows) * self._width), self._width)
        for prefix_length in (1, 4, self._longest):
            rows = np.minimum(np.arange(prefix_length)[:, None], lengths[exact] - 1)
            is_equal = (
                _at(text, min_starts[exact] + diagonals + rows)
                == self._codes[offsets[exact] + rows]
            ).all(axis=0)
            exact = exact[is_equal]
            diagonals = diagonals[is_equal]
        starts = min_starts[exact] + diagonals
        exact_matches = np.stack(
            [
                self._item_of[offsets[exact]],
                starts,
                starts + lengths[exact],
                np.zeros_like(starts),
            ],
            1,
        )
        return np.concatenate(
            [
                exact_matches,
                self._align(
                    text, np.delete(offsets, exact), np.delete(min_starts, exact)
                ),
            ]
        )

    def _align(
        self, text: np.ndarray, offsets: np.ndarray, min_starts: np.ndarray
    ) -> np.ndarray:
        """Return ``(item, start, end, edits)`` for each candidate passage's best alignment within the edit budget.

        The banded alignment is vectorized across windows, one item character per step. Each cell stores edits times
        ``width`` plus the number of diagonals above its starting diagonal, so ties go to the shortest alignment.
        """
        width = self._width
        min_lengths = self._shortest[offsets]
        remaining = self._left[offsets]
        n_rows = min(int(remaining.max(initial=0)), self._longest)
        item_codes = self._codes.take(offsets + np.arange(n_rows)[:, None], mode="clip")
        text_codes = _at(text, min_starts + np.arange(n_rows + width)[:, None])
        cells = np.tile(np.arange(width, dtype=np.int32)[::-1, None], (1, len(offsets)))
        edit_cost = np.int32(width)
        matches = [np.empty((0, 4), np.int64)]
        for length in range(1, n_rows + 1):
            previous = cells
            cells = (
                cells
                + (
                    text_codes[length - 1 : length - 1 + width]
                    != item_codes[length - 1]
                )
                * edit_cost
            )
            np.minimum(cells[:-1], previous[1:] + edit_cost, out=cells[:-1])
            for insertions in (1 << bit for bit in range(self._slack.bit_length())):
                np.minimum(
                    cells[insertions:],
                    cells[:-insertions] + insertions * edit_cost,
                    out=cells[insertions:],
                )
            should_check = (
                min_lengths <= length
                if length in self._steps
                else min_lengths == length
            )
            idx = np.flatnonzero(should_check & (length <= remaining))
            if len(idx):
                edits, n_above = np.divmod(cells[:, idx].min(axis=0), width)
                starts = min_starts[idx] + width - 1 - n_above
                ends = min_starts[idx] + length + cells[:, idx].argmin(axis=0)
                best = np.stack(
                    [self._item_of[offsets[idx]], starts, ends, edits], axis=1
                )
                matches.append(best[edits <= self._budgets[length]])
        return np.concatenate(matches)


def _at(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.where(
        (positions >= 0) & (positions < len(text)),
        text.take(positions, mode="clip"),
        _GAP,
    )


def _merge_overlapping_matches(
    matches: np.ndarray,
) -> Iterator[tuple[int, int, int, int]]:
    """Merge overlapping ``(item, start, end, edits)`` rows per item. A quoted item produces one row per offset."""
    if not len(matches):
        return
    items, starts, ends, edits = matches[
        np.argsort(matches[:, 0] << 32 | matches[:, 1].clip(0))
    ].T
    max_ends = np.maximum.accumulate((items << 32) + ends)
    bounds = np.flatnonzero(
        np.append(True, ((items << 32) + starts)[1:] > max_ends[:-1])
    )
    merged = (
        np.minimum.reduceat(starts, bounds),
        np.maximum.reduceat(ends, bounds),
        np.minimum.reduceat(edits, bounds),
    )
    yield from map(tuple, np.stack([items[bounds], *merged], axis=1).tolist())


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash every q-gram. Collisions only inflate hit counts, so they cost time but never cause a missed match."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _merged(matches: list[Leak]) -> list[Leak]:
    leaks: list[Leak] = []
    last_idx_by_item: dict[int | None, int] = {}
    for match in sorted(
        matches, key=lambda leak: (leak.start, leak.item_id is None, leak.item_id)
    ):
        idx = last_idx_by_item.get(match.item_id)
        if idx is None or leaks[idx].end < match.start:
            last_idx_by_item[match.item_id] = len(leaks)
            leaks.append(match)
        else:
            previous = leaks[idx]
            leaks[idx] = previous._replace(
                end=max(previous.end, match.end), edits=min(previous.edits, match.edits)
            )
    return leaks


@cache
def _normalization_table() -> np.ndarray:
    """Build a code point lookup table mapping letters, marks and numbers to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SPACE
        for char in characters
    )
    return np.fromiter(normalized, np.uint32)
