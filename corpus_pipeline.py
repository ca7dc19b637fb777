"""Corpus pipeline from raw documents to token IDs: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Extra columns pass
through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotwatch.llm import bpe
from depotwatch.llm.decontamination import drop_contaminated
from depotwatch.llm.line_dedup import deduplicate_lines
from depotwatch.llm.quality import filter_by_quality
from depotwatch.llm.queries import TOKENIZER, with_token_digests
from depotwatch.llm.simhash import drop_near_duplicates
from depotwatch.llm.tables import read_corpus_table
from depotwatch.storage.folders import resolve_job_folder
from depotwatch.storage.tables import overwrite_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update ``n_chars``. Rows are kept even if their text becomes empty."""
    return deduplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and digests of the IDs and the decoded text. Null texts have no tokens."""
    return with_token_digests(docs, bpe.tokenizer_path(TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is materialized as Parquet, so losing an executor recomputes at most part of one stage.
    Each run writes to a new directory under ``out_dir``, which defaults to the cluster's shared directory.
    """
    run_dir = resolve_job_folder(spark, out_dir, "corpus").fresh("run")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), run_dir / name)
    return docs
