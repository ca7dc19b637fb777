"""Tests for benchmark leak detection, checked against brute-force alignment of every passage with every text."""

from __future__ import annotations

from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from depotwatch.llm import qgrams
from depotwatch.llm.decontamination import drop_contaminated, find_leaks
from depotwatch.llm.qgrams import Leak, MatchConfig, PassageIndex, normalize_text
from depotwatch.llm.queries import benchmark_leaks
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    make_random_text,
    records,
    read_sample_rows,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@cache
def fewest_edits(item: str, text: str, matching: MatchConfig) -> int | None:
    """Return the minimum edit distance of any passage within its edit budget, trying every offset and length."""
    item_codes = normalize_text(f"{item} ")[0][:-1]
    text_codes = normalize_text(text)[0]
    padded_item = f" {''.join(map(chr, item_codes))} "
    insert_costs = np.arange(len(text_codes) + 1, dtype=np.int16)
    dp = np.zeros((len(item_codes) + 1, len(insert_costs)), np.int16)
    match_distances = []
    for length in range(1, len(item_codes) + 1):
        dp = np.minimum(
            dp[:-1, :-1] + (text_codes != item_codes[length - 1 :, None]),
            dp[:-1, 1:] + 1,
        )
        dp = (
            np.minimum.accumulate(
                np.insert(dp, 0, length, axis=1) - insert_costs, axis=1
            )
            + insert_costs
        )
        edits = dp.min(axis=1)
        if edits.min() > matching.budget(len(item_codes)):
            break
        for offset in np.flatnonzero(edits <= matching.budget(length)):
            num_words = padded_item.count(" ", offset, offset + length + 2) - 1
            is_long_enough = (
                length >= min(matching.passage_chars, len(item_codes))
                or num_words >= matching.passage_words
            )
            if is_long_enough and length >= matching.min_chars:
                match_distances.append(int(edits[offset]))
    return min(match_distances, default=None)


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "x" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(40, 0.2, 10, 4), MatchConfig(30, 0, 5, 12)],
    ids=str,
)
@pytest.mark.parametrize("in_pieces", [False, True])
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, matching, in_pieces):
    if in_pieces:
        for name, value in {
            "SCAN_CHARS": 700,
            "HITS_AT_ONCE": 300,
            "BANDS_AT_ONCE": 50,
        }.items():
            monkeypatch.setattr(qgrams, name, value)
    rng = Random(5)
    items = [
        *enumerate(
            make_random_text(n, num_words)
            for n, num_words in enumerate([1, 5, 8, 17, 30])
        ),
        (5, "ab " * 15),
    ]
    texts = [
        f"{make_random_text(100 + n, n % 4)} {apply_random_edits(items[1 + n % 5][1], n % 13, rng)} {make_random_text(300 + n, n % 3)}"
        for n in range(130)
    ]
    expected = []
    for text in texts:
        min_edits_by_item = {}
        for item_id, item in items:
            if (edits := fewest_edits(item, text, matching)) is not None:
                min_edits_by_item[item_id] = edits
        expected.append(min_edits_by_item)
    leaks_per_text = PassageIndex(items, matching).leaks(texts)
    actual = [
        {
            leak.item_id: leak.edits
            for leak in sorted(leaks, key=lambda leak: -leak.edits)
        }
        for leaks in leaks_per_text
    ]
    assert actual == expected
    assert 5 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(40, 0.2, 10, 4, 5), MatchConfig(30, 0, 5, 12, 3)],
    ids=str,
)
def test_edited_excerpts_at_any_offset_match_brute_force_alignment(matching):
    rng, item = Random(6), make_random_text(1, 40)
    excerpts = [
        item[start : start + rng.randint(20, 150)] for start in range(len(item) - 60)
    ]
    texts = [
        f"{make_random_text(100 + n, n % 3)} {apply_random_edits(excerpt, n % 11, rng)}"
        for n, excerpt in enumerate(excerpts)
    ]
    expected = [fewest_edits(item, text, matching) for text in texts]
    leaks_per_text = PassageIndex(
        [(0, make_random_text(2, 30)), (1, item)], matching
    ).leaks(texts)
    assert [
        min((leak.edits for leak in leaks), default=None) for leaks in leaks_per_text
    ] == expected
    assert 5 < expected.count(None) < len(texts) - 5


@pytest.mark.parametrize("length", [13, 17, 20])
def test_detects_every_word_ngram_of_an_item(length):
    words = make_random_text(1, 70).split()
    texts = [
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]
    leaks_per_text = PassageIndex([(1, " ".join(words))], MatchConfig()).leaks(
        [*texts, " ".join(words[20:28])]
    )
    assert leaks_per_text == [*([Leak(1, 0, len(text), 0)] for text in texts), []]


def test_long_passage_gets_full_edit_budget_when_no_shorter_passage_matches():
    item = make_random_text(1, 40).replace(" ", "")[:100]
    texts = [item[:46] + "0" * edits + item[46 + edits :] for edits in (7, 8)]
    assert PassageIndex([(1, item)], MatchConfig()).leaks(texts) == [
        [Leak(1, 0, 100, 7)],
        [],
    ]


def test_spans_use_original_offsets_and_never_cross_text_boundaries():
    item = make_random_text(1, 12)
    reformatted = ",  ".join(item.upper().split())
    halves = item[: len(item) // 2], item[len(item) // 2 :]
    leaks_per_text = PassageIndex([(4, item)], MatchConfig()).leaks(
        [f"🙂 ... «{reformatted}» end", *halves, item]
    )
    assert leaks_per_text == [
        [Leak(4, 7, 7 + len(reformatted), 0)],
        [],
        [],
        [Leak(4, 0, len(item), 0)],
    ]


@pytest.mark.parametrize(
    "block_chars", [10**6, 300], ids=["one block", "several blocks"]
)
def test_handles_edge_cases_in_documents_and_benchmark(spark, block_chars):
    items = [
        (1, make_random_text(1, 40)),
        (1, make_random_text(1, 40)),
        (2, make_random_text(2, 200)),
        (None, make_random_text(3, 60)),
        (4, make_random_text(1, 40)),
    ]
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [*items, (5, None), (6, ""), (7, "one"), (8, "?!" * 40)],
    )
    contaminated = {
        f"{make_random_text(9, 60_000)} {make_random_text(1, 40)}": (1, 4),
        make_random_text(2, 200)[400:560]: (2,),
        make_random_text(3, 60): (None,),
    }
    data = [
        (doc_id, text)
        for text in [*EDGE_CASE_TEXTS, make_random_text(8, 500), *contaminated]
        for doc_id in (None, 1, 1)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, data))
    result = records(find_leaks(docs, benchmark, block_chars=block_chars))
    actual = Counter(
        (row["doc_id"], row["text"], tuple(leak["item_id"] for leak in row["leaks"]))
        for row in result
    )
    assert actual == Counter(
        (doc_id, text, contaminated.get(text, ())) for doc_id, text in data
    )

    docs = docs.withColumn("leaks", lit(0))
    clean_df = drop_contaminated(docs, benchmark, block_chars=block_chars)
    assert clean_df.dtypes == docs.dtypes
    assert Counter(
        (row["doc_id"], row["text"]) for row in records(clean_df)
    ) == Counter(doc for doc in data if doc[1] not in contaminated)


def test_empty_tables(spark):
    assert (
        records(
            find_leaks(
                make_documents_df(spark, [(1, "a")]),
                make_df(spark, BENCHMARK_SCHEMA, []),
            )
        )[0]["leaks"]
        == []
    )
    assert (
        records(
            find_leaks(
                make_documents_df(spark, []),
                make_df(spark, BENCHMARK_SCHEMA, [(1, make_random_text(1, 20))]),
            )
        )
        == []
    )


def test_benchmark_leaks_flags_contaminated_sample_documents(spark, samples, capsys):
    items = [
        item["text"].lower()
        for item in read_sample_rows(samples / "sf0.01", "benchmark")
    ]
    docs = read_sample_rows(samples / "sf0.01", "documents")
    result = benchmark_leaks(spark, str(samples / "sf0.01"))
    plan = get_physical_plan(result, capsys)
    assert "Exchange" not in plan and plan.count("leaks(") == 1
    expected = {
        doc["doc_id"]: any(item in doc["text"].lower() for item in items)
        for doc in docs
    }
    assert {row["doc_id"]: row["contaminated"] for row in records(result)} == expected
    assert any(expected.values())
