"""Bitemporal as-of joins on valid time (``at``) and transaction time (``known_at``).

Joining probes to every fact with the same key is quadratic for hot keys. Instead, each key's facts are numbered in
transaction-time order and grouped into blocks of size 1, 2, 4 and so on. As in a Fenwick tree, the first n facts
decompose into one block per set bit of n, and a regular as-of scan finds the match within each block.

This shuffles each probe several times per block. Most keys have only a few facts, so those are collected into one
small array per key and matched to the probes in a single join.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    get,
    sort_array,
    struct,
)

from depotwatch.functions.folds import max_agg, count_if_agg
from depotwatch.operators.rows import skew_safe_join
from depotwatch.operators.series import BucketedSeries
from depotwatch.storage.tables import MaterializeFn, materialize

FACTS_PER_LIST = 32


def bitemporal_as_of_join(
    series: BucketedSeries,
    probes_df: DataFrame,
    facts_df: DataFrame,
    materialize_fn: MaterializeFn = materialize,
) -> DataFrame:
    """Join each distinct probe to its key's maximum ``fact`` with ``at`` and ``known_at`` no later than the probe's.

    Both inputs must have the key columns of ``series`` and both timestamps, in microseconds. ``fact`` is null if no
    fact matches, or if the probe has a null key or timestamp.
    """
    keys = list(series.keys)
    hot_keys_df = materialize_fn(
        facts_df.groupBy(keys)
        .count()
        .filter(col("count") > FACTS_PER_LIST)
        .select(keys)
    )
    if hot_keys_df.isEmpty():
        return _as_of_join_with_lists(keys, probes_df, facts_df)
    cold_dfs, hot_dfs = (
        [df.join(hot_keys_df, keys, how) for df in (probes_df, facts_df)]
        for how in ("left_anti", "left_semi")
    )
    return (
        _as_of_join_with_lists(keys, *cold_dfs)
        .unionByName(_as_of_join_with_blocks(series, *hot_dfs, materialize_fn))
        .select(*probes_df.columns, "fact")
    )


def _as_of_join_with_lists(
    keys: list[str], probes_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    facts_descending = sort_array(
        collect_list(struct("fact", "at", "known_at")), asc=False
    )
    joined_df = skew_safe_join(
        probes_df,
        facts_df.groupBy(keys).agg(facts_descending.alias("_facts")),
        keys,
        "left",
    )
    matches = F.filter(
        "_facts",
        lambda fact: (fact["at"] <= col("at")) & (fact["known_at"] <= col("known_at")),
    )
    return joined_df.select(
        *probes_df.columns, get(matches, 0)["fact"].alias("fact")
    ).distinct()


def _as_of_join_with_blocks(
    series: BucketedSeries,
    probes_df: DataFrame,
    facts_df: DataFrame,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    known_at_series = replace(series, position="known_at")
    ranked_facts_df = materialize_fn(
        known_at_series.as_of(facts_df, facts_df, {"_known": count_if_agg()})
    )
    levels = f"sequence(0, {(ranked_facts_df.agg(F.max('_known')).first()[0] or 1).bit_length() - 1})"

    # A block's ID is the last rank it covers, and its size is the lowest set bit of that ID.
    probe_blocks = f"transform(filter({levels}, n -> getbit(_known, n) = 1), n -> (_known >> n) << n)"
    fact_blocks = f"transform(filter({levels}, n -> getbit(_known - 1, n) = 0), n -> (((_known - 1) >> n) + 1) << n)"
    ranked_probes_df = materialize_fn(
        known_at_series.as_of(probes_df, ranked_facts_df, {"_known": max_agg("_known")})
    )
    block_matches_df = replace(series, keys=[*series.keys, "_block"]).as_of(
        ranked_probes_df.withColumn("_block", explode_outer(expr(probe_blocks))),
        ranked_facts_df.withColumn("_block", explode(expr(fact_blocks))),
        {"fact": max_agg("fact")},
    )
    return block_matches_df.groupBy(probes_df.columns).agg(F.max("fact").alias("fact"))
