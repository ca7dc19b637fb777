"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from depotwatch.llm.columns import (
    WHITESPACE,
    ascii_lower,
    join_on_document_key,
    document_key,
    let,
    text_or_empty,
)
from depotwatch.storage.tables import materialize, passing_steps


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before removal), ``n_dropped`` and ``dropped_lines``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A to Z.
    A normalized line of at least ``min_length`` characters found under at least ``min_documents`` distinct ids is
    kept only under the highest ``doc_id``, which retains all its occurrences. All other lines are unchanged.

    A null or empty text counts as one empty line and is returned unchanged. A text that loses every line becomes empty.
    ``dropped_lines`` holds zero-based positions. Only hashes and positions are shuffled to find the duplicates.
    """
    with passing_steps(docs.sparkSession) as materialize_temp:
        lines = materialize_temp(_hash_lines(docs, min_length))
        duplicates = lines.join(
            _find_common_lines(lines, min_documents), ["digest", "salt"]
        ).filter(~col("document.doc_id").eqNullSafe(col("keeper")))
        positions = sort_array(collect_set("position")).alias("dropped_lines")
        dropped = materialize(duplicates.groupBy("document").agg(positions))

    joined = join_on_document_key(docs, dropped)
    return joined.withColumns(
        {
            "n_lines": size(_split_lines()).cast("bigint"),
            "n_dropped": coalesce(array_size("dropped_lines"), lit(0)).cast("bigint"),
            "text": when(isnull("dropped_lines"), col("text")).otherwise(
                let(_split_lines(), _reassemble_text)
            ),
            "dropped_lines": coalesce("dropped_lines", array().cast("array<int>")),
        }
    )


def deduplicate_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Apply :func:`drop_common_lines` without adding columns. Update ``n_chars``, if present, for changed texts."""
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_dropped") > 0, length).otherwise(col("row.n_chars"))
        )
    return (
        drop_common_lines(packed, min_documents, min_length)
        .select(row.alias("row"))
        .select("row.*")
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``document``, ``position``, a 128-bit ``digest`` and a ``salt`` for each line meeting ``min_length``."""
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = docs.select(document_key(), "text").select(
        "document", posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE))).filter(
        F.length("line") >= min_length
    )
    return trimmed.select(
        "document",
        "position",
        unhex(md5(ascii_lower(col("line")))).alias("digest"),
        pmod(F.hash("document.doc_id"), lit(n_salts)).alias("salt"),
    )


def _find_common_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return one row per ``digest`` and ``salt`` of each common line, with the id that retains it as ``keeper``.

    Each id maps to one salt, so the per-salt counts can be summed. Salting avoids skew: the count and later join for
    a very frequent line are split into as many buckets as there are partitions, while rare lines are not replicated.
    """
    line_docs = (
        lines.select("digest", "salt", "document.doc_id")
        .repartition("digest", "salt")
        .distinct()
    )
    per_salt = line_docs.groupBy("digest", "salt").agg(
        count("*").alias("holders"), F.max("doc_id").alias("keeper")
    )
    window = Window.partitionBy("digest")
    totals = per_salt.withColumns(
        {
            "holders": F.sum("holders").over(window),
            "keeper": F.max("keeper").over(window),
        }
    )
    return totals.filter(col("holders") >= min_documents).drop("holders")


def _reassemble_text(lines: Column) -> Column:
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), "dropped_lines"
    )
    return array_join(
        transform(retained_positions, lambda position: lines[position]), "\n"
    )
