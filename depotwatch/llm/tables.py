"""Schemas and a reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotwatch.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return read_table(spark, data_dir, name, SCHEMAS[name])
