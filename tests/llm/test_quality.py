"""Tests for the quality rules against a reference implementation and labelled samples."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from depotwatch.llm.quality import Threshold, evaluate_quality, filter_by_quality
from depotwatch.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    make_random_text,
    make_readable_text,
    records,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_quality_metrics(text: str | None) -> dict[str, int]:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        " \n \nx\nx \nx",
        make_random_text(1, 30_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "A ", "é\n", "#", "\t", "<|"], k=n))
        for n in range(80)
    ]
    corpus = [
        (None if n % 9 == 0 else n // 2, text) for n, text in enumerate(texts)
    ] * 2
    result = records(
        evaluate_quality(with_conflicting_columns(make_documents_df(spark, corpus)))
    )
    assert len(result) == len(corpus)
    for row in result:
        assert reference_quality_metrics(row["text"]).items() <= row["quality"].items()
    assert records(evaluate_quality(make_documents_df(spark, []))) == []


def test_each_rule_rejects_text_outside_its_threshold(spark):
    words = make_readable_text(1, 100).split()
    lines = [make_readable_text(n, 20) for n in range(10)]
    cases = {
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["n_words"],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:25]): ["repeat_word_ratio"],
        " ".join(word if word == "the" else word * 3 for word in words): [
            "mean_word_length"
        ],
        " ".join(words) + "#" * 12: [],
        " ".join(words) + "#" * 13: ["symbol_ratio"],
        " ".join(f"{word}x" for word in words): ["stop_word_ratio"],
        " ".join(words) + "\nmenu" * 4: ["dup_line_ratio"],
        "\n".join(f"• {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}…" for line in lines): ["ellipsis_line_ratio"],
    }
    docs = with_conflicting_columns(make_documents_df(spark, enumerate(cases)))
    assert {
        row["text"]: row["quality"]["failed"] for row in records(evaluate_quality(docs))
    } == cases
    assert filter_by_quality(docs).columns == docs.columns
    assert {row["text"] for row in records(filter_by_quality(docs))} == {
        text for text, failed_rules in cases.items() if not failed_rules
    }


def test_custom_thresholds_and_stop_words(spark):
    docs = make_documents_df(spark, [(1, "ja ja nein"), (2, "nein nein")])
    assert [
        row["doc_id"]
        for row in records(
            filter_by_quality(docs, [Threshold("stop_word_ratio", 0.5)], {"ja"})
        )
    ] == [1]
    assert filter_by_quality(docs, [], []).count() == 2
    with pytest.raises(ValueError, match="colour"):
        Threshold("colour")


def test_query_uses_single_scan_and_matches_labels(spark, samples, capsys):
    result = quality_verdicts(spark, str(samples / "sf0.01"))
    plan = get_physical_plan(result, capsys)
    assert (
        not [
            operator
            for operator in ("Exchange", "Python", "Generate")
            if operator in plan
        ]
        and plan.count("sort_array") == 1
    )
    rows_by_id = {row["doc_id"]: row for row in records(result)}
    for doc in read_sample_rows(samples / "sf0.01", "documents"):
        expected = reference_quality_metrics(doc["text"])
        expected["base_failed"] = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert expected.items() <= rows_by_id[doc["doc_id"]].items()
    for label in read_sample_rows(samples / "sf0.01", "labels"):
        row = rows_by_id[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])
