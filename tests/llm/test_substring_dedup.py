"""Tests for content-defined chunking and substring deduplication against reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from depotwatch.llm.queries import deduplicated_passages
from depotwatch.llm.substring_dedup import (
    GEAR_TABLE,
    ChunkingConfig,
    TokenizedText,
    drop_repeated_passages,
    gear_hashes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    records,
    read_sample_rows,
    with_conflicting_columns,
)

WORD_AND_SPACE = re.compile(rb"\S[^\s\xe3-\xe9]*\s*")


def get_chunks(text: str) -> set[bytes]:
    words = TokenizedText(text.encode())
    return set(words.between(*ChunkingConfig().chunks(words)))


def reference_substring_dedup(corpus: list[tuple], passage_words: int = 50) -> Counter:
    """Remove every previously seen sequence of ``passage_words`` words by brute force, without chunking."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(set(corpus), key=lambda doc: (doc[0] is None, doc[0])):
        text_bytes = (text or "").encode()
        words = list(WORD_AND_SPACE.finditer(text_bytes))
        normalized_words = [re.sub(rb"\s+", b" ", word[0]) for word in words]
        keep_mask = np.ones(len(text_bytes), bool)
        for start in range(len(words) - passage_words + 1):
            passage = b"".join(normalized_words[start : start + passage_words]).rstrip()
            if passage in seen:
                keep_mask[
                    words[start].start() : words[start + passage_words - 1].end()
                ] = False
            seen.add(passage)
        deduplicated[doc_id, text] = text and np.frombuffer(text_bytes, np.uint8)[
            keep_mask
        ].tobytes().decode(), int((~keep_mask).sum())
    return Counter((doc_id, *deduplicated[doc_id, text]) for doc_id, text in corpus)


def test_gear_hashes_match_recurrence():
    data = Random(1).randbytes(300)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    words = make_random_text(1, 3000).split()
    before = get_chunks(" ".join(words))
    after = get_chunks(" ".join([*words[:1500], "inserted", *words[1500:]]))
    assert len(before) > 300 and 0 < len(before - after) <= 8


def test_minimum_length_passage_yields_shared_chunk_in_any_context():
    assert ChunkingConfig().passage_words <= 51
    for seed in range(1500):
        words = make_random_text(seed, ChunkingConfig().passage_words).split()
        passage = " ".join(word[0] for word in words) if seed % 2 else " ".join(words)
        first_text, second_text = (
            f"{make_random_text(seed + n, seed % 40)} {passage} {make_random_text(seed - n, 30)}"
            for n in (10**6, 10**7)
        )
        assert get_chunks(first_text) & get_chunks(second_text)


def test_removes_later_passage_occurrences_and_keeps_short_phrases(spark):
    passage = make_random_text(1, 60)
    phrase = make_random_text(2, ChunkingConfig().passage_words - 1)
    corpus = [
        (
            n,
            f"{make_random_text(10 + n, 40)} {passage if n < 6 else phrase} {make_random_text(30 + n, 40)}",
        )
        for n in range(12)
    ]
    for row in records(drop_repeated_passages(make_documents_df(spark, corpus))):
        original = corpus[row["doc_id"]][1]
        if 0 < row["doc_id"] < 6:
            [span] = row["removed_spans"]
            assert original[span["start"] : span["end"]] == f"{passage} "
            assert row["text"] == original[: span["start"]] + original[span["end"] :]
        else:
            assert (row["text"], row["removed_spans"], row["removed_bytes"]) == (
                original,
                [],
                0,
            )


def test_passage_matching_ignores_whitespace_differences(spark):
    passage = make_random_text(1, 50)
    corpus = [
        (1, passage),
        (2, "\n before " + passage.replace(" ", " \r\n\t") + "\n\nafter"),
    ]
    result = records(drop_repeated_passages(make_documents_df(spark, corpus)))
    assert {row["doc_id"]: row["text"] for row in result} == {
        1: passage,
        2: "\n before after",
    }


@pytest.mark.parametrize(
    ("length", "window", "partitions"), [(50, 13, 4), (50, 3, 1), (12, 2, 7)]
)
def test_spliced_and_periodic_texts_match_reference(spark, length, window, partitions):
    rng = Random(window)
    sources = [
        make_random_text(1, 600).split(),
        rng.choices("ab", k=600),
        ["la", "di", "da"] * 200,
    ]

    def sample_excerpt() -> str:
        start = rng.randrange(500)
        return " ".join(rng.choice(sources)[start : start + rng.randint(1, 2 * length)])

    corpus = [
        (n, rng.choice(" \n").join(sample_excerpt() for _ in range(n % 5)))
        for n in range(300)
    ]
    corpus += [(300 + n, text) for n, text in corpus[:60]]
    result = records(
        drop_repeated_passages(
            make_documents_df(spark, corpus, partitions), ChunkingConfig(length, window)
        )
    )
    assert Counter(
        (row["doc_id"], row["text"], row["removed_bytes"]) for row in result
    ) == reference_substring_dedup(corpus, length)


def test_rejects_window_too_large_for_passage_length():
    with pytest.raises(ValueError, match="window"):
        ChunkingConfig(passage_words=33)


def test_edge_case_rows_match_reference_regardless_of_partitioning(spark):
    ideographs = "".join(
        chr(code_point)
        for code_point in Random(1).choices(range(0x4E00, 0x9FFF), k=200)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "ab " * 5000,
        "x" * 100_000,
        make_random_text(1, 50_000),
        f"é {make_random_text(1, 200)}",
    ]
    texts += [ideographs, f"前{ideographs}"]
    corpus = [
        *enumerate(texts),
        *[(100 + n, make_random_text(2, 80)) for n in range(50)],
        (None, make_random_text(2, 80)),
    ]
    corpus += [(500, make_random_text(3, 80))] * 5 + [(500, make_random_text(4, 80))]
    for partitions in (1, 5):
        result = records(
            drop_repeated_passages(
                with_conflicting_columns(make_documents_df(spark, corpus, partitions))
            )
        )
        assert Counter(
            (row["doc_id"], row["text"], row["removed_bytes"]) for row in result
        ) == reference_substring_dedup(corpus)
    assert records(drop_repeated_passages(make_documents_df(spark, []))) == []


def test_query_matches_reference(spark, samples):
    corpus = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(samples / "sf0.01", "documents")
    ]
    result = records(deduplicated_passages(spark, str(samples / "sf0.01")))
    assert Counter(
        (row["doc_id"], row["text"], row["removed_bytes"]) for row in result
    ) == reference_substring_dedup(corpus)
    assert 0 < sum(row["has_repeats"] for row in result) < len(result) / 3
