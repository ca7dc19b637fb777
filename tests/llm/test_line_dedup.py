"""Tests for line deduplication, checked against Python and SQL reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import lit

from depotwatch.llm.line_dedup import drop_common_lines, deduplicate_lines
from depotwatch.llm.queries import line_dedup_digests
from depotwatch.plans.sql import sql_path
from tests.compare import assert_same_rows, connect
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    records,
    with_conflicting_columns,
)

FOOTER = "All rights reserved by the owner of this page"


def reference_line_dedup(data: list[tuple]) -> Counter:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in data:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    max_doc_ids = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    expected = Counter()
    for doc_id, text in data:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        expected[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


def run_line_dedup(spark, data: list[tuple]) -> Counter:
    result = records(
        drop_common_lines(with_conflicting_columns(make_documents_df(spark, data)))
    )
    return Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in result
    )


def test_dedup_requires_five_docs_and_forty_chars_and_keeps_line_in_max_doc_id(spark):
    short_line, rare_line = "é" * 39, "x" * 40
    data = [
        (n, f"{short_line}\n{rare_line}\n {FOOTER.upper()}\r") for n in range(4)
    ] + [(9, f"{FOOTER}\n{short_line}\n{FOOTER}")]
    expected = [(n, f"{short_line}\n{rare_line}", 3, 1) for n in range(4)] + [
        (9, data[-1][1], 3, 0)
    ]
    assert run_line_dedup(spark, data) == Counter(expected)


def test_dedup_matches_reference_on_edge_cases(spark):
    rng = Random(2)
    line_pool = [
        FOOTER,
        f"\t{FOOTER.lower()} ",
        "É" * 40,
        "é" * 40,
        "\u00a0" + "y" * 39,
        "",
    ]
    line_pool += [make_random_text(n, 9) for n in range(25)]
    data = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 6)))) for n in range(40)
    ]
    data += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    data += [
        (None, FOOTER),
        (None, f"a\n{FOOTER}"),
        data[3],
        (3, f"{FOOTER}\nsame id"),
        *[(77, "z" * 50)] * 6,
    ]
    data += [
        (50, "\n".join(f"{n}\n{FOOTER}" for n in range(20_000))),
        (-(2**63), FOOTER),
        (2**63 - 1, FOOTER),
    ]
    assert run_line_dedup(spark, data) == reference_line_dedup(data)
    assert run_line_dedup(spark, []) == Counter()


def test_deduplicate_lines_preserves_schema_and_updates_n_chars(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(n, f"own\n{FOOTER}") for n in range(5)])
    )
    docs = docs.withColumns({"n_chars": lit(49), "n_dropped": lit("mine")})
    result = deduplicate_lines(docs)
    assert result.dtypes == docs.dtypes
    actual = sorted(
        (row["doc_id"], row["n_chars"], row["n_dropped"]) for row in records(result)
    )
    assert actual == [
        (0, 3, "mine"),
        (1, 3, "mine"),
        (2, 3, "mine"),
        (3, 3, "mine"),
        (4, 49, "mine"),
    ]


def test_line_dedup_digests_matches_reference_sql(spark, samples):
    expected = (
        connect(samples / "sf0.01")
        .sql(sql_path(line_dedup_digests).read_text())
        .to_arrow_table()
    )
    assert (
        assert_same_rows(
            line_dedup_digests(spark, str(samples / "sf0.01")).toArrow(), expected
        )
        > 0
    )
