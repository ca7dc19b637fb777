"""Queries that apply each operator to a full stored table, given a Spark session and the data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from depotwatch.llm import bpe, toxicity
from depotwatch.llm.columns import unused_column_name, text_or_empty
from depotwatch.llm.decontamination import find_leaks
from depotwatch.llm.fixity import audit_replicas, build_forest
from depotwatch.llm.line_dedup import drop_common_lines
from depotwatch.llm.quality import BASE_THRESHOLDS, evaluate_quality
from depotwatch.llm.sharding import assign_shards, jump_hash, key_hash
from depotwatch.llm.simhash import near_duplicate_groups
from depotwatch.llm.substring_dedup import drop_repeated_passages
from depotwatch.llm.tables import read_corpus_table
from depotwatch.llm.url_filters import (
    ALLOW,
    BLOCK,
    extract_alias_links,
    filter_urls,
    build_rule_table,
)
from depotwatch.llm.warc import read_replicas

TOKENIZER = "word_bpe_49k.json"
RECORD_OVERHEAD_BYTES = 16
URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def with_token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``ids_sha256`` (of the space-separated ids) and ``decoded_sha256``."""
    temp_col = unused_column_name(docs)
    ids = col(temp_col)["token_ids"]
    decoded = col(temp_col)["decoded"]
    columns = {
        "token_ids": ids,
        "n_tokens": size(ids).cast("bigint"),
        "ids_sha256": sha2(array_join(ids.cast("array<string>"), " "), 256),
        "decoded_sha256": sha2(decoded, 256),
    }
    return (
        docs.withColumn(temp_col, bpe.round_trip(docs.sparkSession, tokenizer_file))
        .withColumns(columns)
        .drop(temp_col)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenized = with_token_digests(
        docs, tokenizer_file or bpe.tokenizer_path(TOKENIZER)
    )
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard after resharding to ``n_shards + 1``."""
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    shard_after_resize = jump_hash(key_hash("doc_id"), n_shards + 1)
    return assign_shards(doc_stats, n_shards).select(
        *doc_stats.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
    )


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines from each document, returning the line counts and a digest of the remaining text."""
    cleaned = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the spans that match benchmark passages."""
    with_leaks = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_leaks"),
        "leaks",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document, returning the remaining text and the removed spans."""
    cleaned = drop_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    has_repeats = (col("removed_bytes") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", has_repeats, "removed_bytes", "removed_spans", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, excluding the labels of a one-third ``held_out`` split, and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = toxicity.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply the URL allow/block rules to each page. Aliases come from page tags and ``redirects`` (``url, target``)."""
    pages = read_corpus_table(spark, data_dir, "pages")
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(*links.columns))
    evaluated = filter_urls(pages, build_rule_table(spark, URL_RULES), links)
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it passes the filter, and the rules it fails."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "quality.*")
    base_metrics = array(*[lit(rule.measure) for rule in BASE_THRESHOLDS])
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed", base_metrics).alias("base_failed"),
        "kept",
        array_join("failed", " ").alias("failed_rules"),
    )


def replica_faults(
    spark: SparkSession, replicas: Mapping[str, str], pattern: str = "*.warc*"
) -> DataFrame:
    """Audit replicated WARC files and return the faulty records. ``replicas`` maps replica names to directories."""
    return audit_replicas(
        build_forest(read_replicas(spark, replicas, pattern)), list(replicas)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
