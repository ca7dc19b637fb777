"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from depotwatch.llm.bpe import tokenizer_path
from depotwatch.llm.queries import TOKENIZER
from depotwatch.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_random_text,
    make_readable_text,
    records,
    with_conflicting_columns,
)

FOOTER = "Subscribe to the newsletter for more of the same"
QUESTION = make_random_text(1, 30)


def tables(
    spark, data_dir: Path, corpus: list[tuple], benchmark_text: str = QUESTION
) -> str:
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in corpus
    ]
    make_df(spark, SCHEMAS["documents"], doc_rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, SCHEMAS["benchmark"], [(1, benchmark_text)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {n: f"{make_readable_text(10 + n, 80)}\n{FOOTER}" for n in range(1, 6)}
    texts |= {
        6: make_readable_text(11, 80),
        7: f"{make_readable_text(17, 80)} {QUESTION.upper()}",
        8: make_readable_text(18, 30_000),
    }
    texts |= {9: f"too short\n{FOOTER}", 10: None}
    result = corpus_pipeline.run(
        spark,
        tables(spark, tmp_path, [*texts.items(), (8, texts[8])]),
        str(tmp_path / "out"),
    )

    [run_dir] = (tmp_path / "out").iterdir()
    doc_ids_by_stage = {
        name: sorted(pq.read_table(run_dir / name)["doc_id"].to_pylist())
        for name, _ in corpus_pipeline.STAGES
    }
    assert doc_ids_by_stage == {
        "quality_rules": [1, 2, 3, 4, 5, 6, 7, 8, 8],
        "line_dedup": [1, 2, 3, 4, 5, 6, 7, 8, 8],
        "near_dedup": [1, 2, 3, 4, 5, 7, 8],
        "decontamination": [1, 2, 3, 4, 5, 8],
        "tokenize": [1, 2, 3, 4, 5, 8],
    }
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    for row in records(result):
        text = (
            texts[row["doc_id"]]
            if row["doc_id"] >= 5
            else make_readable_text(10 + row["doc_id"], 80)
        )
        token_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert (row["text"], row["n_chars"], row["token_ids"], row["n_tokens"]) == (
            text,
            len(text),
            token_ids,
            len(token_ids),
        )


def test_detects_contamination_after_line_dedup_removes_part_of_benchmark_text(
    spark, tmp_path
):
    first_line = make_random_text(2, 13)
    middle_line = make_random_text(3, 20)
    last_line = make_random_text(4, 6)
    benchmark_text = f"{first_line}\n{middle_line}\n{last_line}"
    texts = {
        n: f"{make_readable_text(10 + n, 80)} {benchmark_text} {make_readable_text(20 + n, 80)}"
        for n in range(1, 6)
    } | {6: make_readable_text(16, 80)}
    result = corpus_pipeline.run(
        spark,
        tables(spark, tmp_path, [*texts.items()], benchmark_text),
        str(tmp_path / "out"),
    )

    [run_dir] = (tmp_path / "out").iterdir()
    deduplicated_rows = pq.read_table(run_dir / "near_dedup").to_pylist()
    assert {row["doc_id"]: middle_line in row["text"] for row in deduplicated_rows} == {
        n: n == 5 for n in texts
    }
    assert [row["doc_id"] for row in records(result)] == [6]


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    data_dir = tables(
        spark,
        tmp_path,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, make_readable_text(2, 60)),
            *[(20, make_readable_text(3, 60))] * 2,
        ],
    )
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        assert (
            result.dtypes[: len(docs.columns) if name == "tokenize" else None]
            == docs.dtypes
        )
        assert {None, 20} <= {row["doc_id"] for row in records(result)}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, tables(spark, tmp_path, []))
    assert "token_ids" in result.columns and result.count() == 0
