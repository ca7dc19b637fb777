"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "Two Words",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u0301x ǅ K",
    "no\u00a0break\u2003em\u2028line\u0085next\x1cfile\u200bzero",
    "日本語のテキスト、中文。 한국어 🙂🙂 👩‍👩‍👧",
    "nul\x00inside \ufffd \U0010ffff",
    "it's I'LL we've 12345 ½ ² a_b --- ...",
    "line\r\nfeeds\r\n",
]
# Names that collide with the operators' temporary columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "row",
        "line",
        "position",
        "digest",
        "salt",
        "keeper",
        "count",
        "copy",
        "leak",
        "chunks",
    ),
    *(
        "start",
        "end",
        "seen",
        "first",
        "fingerprint",
        "domain",
        "entries",
        "_spare0",
        "_SPARE1",
        "a.b",
        "c d",
    ),
)


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts from different seeds have no phrases in common."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_readable_text(seed: int, num_words: int) -> str:
    """Generate random text with enough stop words to pass the quality rules."""
    return " ".join(
        f"the {word}" if n % 5 == 0 else word
        for n, word in enumerate(make_random_text(seed, num_words).split())
    )


def make_documents_df(
    spark: SparkSession, data: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with ``num_partitions`` partitions."""
    return make_df(spark, "doc_id bigint, text string", data).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` to ``df``, with its own name as the value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def records(df: DataFrame) -> list[dict]:
    """Collect ``df`` as dicts, asserting that column names are unique and any ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    if "c d" in df.columns:
        assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_sample_rows(data_dir: Path, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan of ``df``."""
    df.explain()
    return capsys.readouterr().out
