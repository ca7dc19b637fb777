"""URL filtering that also blocks the aliases of blocked pages, using only Spark built-in functions.

Redirects and canonical links indicate that two URLs refer to the same page. Each connected component of those links
is one page's set of aliases, and a block on any alias propagates to the others, unless a rule allows the page.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    trim,
    when,
)

from depotwatch.llm.columns import ascii_lower, let, unused_column_name
from depotwatch.operators.graphs import connected_components
from depotwatch.operators.rows import skew_safe_join
from depotwatch.storage.tables import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only so that the tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET = r"""(?is)\A\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A table of ``verdict, host, path`` from pairs such as ``("block", "example.com/en/")``."""
    rule_parts = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    rules_json = json.dumps(
        [
            {"verdict": verdict, "host": host, "path": sep + rest}
            for verdict, host, sep, rest in rule_parts
        ]
    )
    parsed = from_json(
        lit(rules_json), "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Apply the rules to each row's ``url``, adding ``host``, ``path``, ``rule``, ``alias_rule`` and ``verdict``.

    ``rules`` has ``verdict, host, path``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest matching ``rule`` takes precedence, and allow rules win ties. A null path matches all
    paths; rules without a host or with a verdict other than allow or block are ignored.

    ``links`` has ``url, target``: crawl redirects, :func:`extract_alias_links`, or both. A URL that matches no rule
    is blocked if a rule blocks one of its aliases and no rule allows any of them; ``alias_rule`` is the first such
    blocking rule in sort order. Aliases need not be in ``pages``, their scheme and fragment are ignored, and cycles
    are safe.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    """
    matcher = _RuleMatcher(rules)
    edges = links.select(
        _normalize_url(col("url")).alias("a"), _normalize_url(col("target")).alias("b")
    )
    aliases = connected_components(edges.filter("a <> b")).withColumnRenamed(
        "node", "url"
    )

    matched_aliases = matcher.apply(aliases).filter("rule is not null")
    component_verdicts = matched_aliases.groupBy("component").agg(
        bool_or(col("verdict") == ALLOW).alias("allowed"),
        F.min("rule").alias("alias_rule"),
    )
    blocked = materialize(
        skew_safe_join(
            aliases, component_verdicts.filter("not allowed"), ["component"]
        ).select("url", "alias_rule")
    )

    join_key = unused_column_name(pages)
    evaluated_pages = (
        matcher.apply(pages)
        .drop("alias_rule")
        .withColumn(join_key, _normalize_url(col("url")))
    )
    inherited_rule = when(isnull("rule"), col("alias_rule"))
    verdict = coalesce("verdict", when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK))
    joined = evaluated_pages.join(
        blocked.withColumnRenamed("url", join_key), join_key, "left"
    )
    return joined.withColumns({"alias_rule": inherited_rule, "verdict": verdict}).drop(
        join_key
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract ``url, target`` for every canonical link and meta refresh in ``html``, with targets made absolute."""
    tag_matches = array_remove(regexp_extract_all("html", lit(_HEAD_TAG)), "")
    tag = col("tag")
    is_canonical = tag.rlike(r"(?i)\Alink") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(?<!\S)canonical(?!\S)"
    )
    is_refresh = tag.rlike(r"(?i)\Ameta") & _extract_attribute(tag, "http-equiv").rlike(
        r"(?i)\Arefresh\z"
    )
    reference = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1),
    )
    tags = pages.select("url", explode(tag_matches).alias("tag"))
    links = tags.select(
        "url", replace(trim(reference), lit("&amp;"), lit("&")).alias("target")
    )
    return links.filter("target <> ''").withColumn(
        "target", let(col("target"), _resolve_url)
    )


class _RuleMatcher:
    """Matches URLs to rules by host suffix, with one lookup per distinct number of domain labels in the rules.

    Each lookup is a plain equi-join on the rule host, so Spark broadcasts a small rule table and shuffles a large one.
    """

    def __init__(self, rules: DataFrame) -> None:
        host = ascii_lower(col("host"))
        path = coalesce("path", lit(""))
        # Field order defines precedence: the maximum struct is the rule that applies.
        entry = struct(
            length(concat(host, path)).alias("length"),
            (col("verdict") == ALLOW).alias("allows"),
            concat(host, path).alias("rule"),
            path.alias("path"),
            "verdict",
        )
        valid_rules = rules.filter(
            col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
        )
        by_host = valid_rules.groupBy(host.alias("domain")).agg(
            collect_set(entry).alias("entries")
        )
        self._by_host = materialize(
            by_host.withColumn("labels", size(split("domain", r"\.")))
        )
        self._label_counts = sorted(
            row.labels for row in self._by_host.select("labels").distinct().collect()
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``host`` and ``path`` of ``url``, and the best matching ``rule`` and ``verdict`` (null if none)."""
        matches_col = unused_column_name(df)
        empty_array = array().cast(self._by_host.schema["entries"].dataType)
        df = df.withColumns(
            {
                "host": _extract_host(col("url")),
                "path": _extract_url_part(col("url"), 2),
                matches_col: empty_array,
            }
        )
        for num_labels in self._label_counts:
            lookup_col = unused_column_name(df)
            lookup = self._by_host.filter(col("labels") == num_labels).select(
                struct("domain", "entries").alias(lookup_col)
            )
            path_matches = F.filter(
                col(lookup_col)["entries"],
                lambda entry: startswith(col("path"), entry["path"]),
            )
            df = df.join(
                lookup,
                substring_index("host", ".", -num_labels) == col(lookup_col)["domain"],
                "left",
            )
            df = df.withColumn(
                matches_col, concat(matches_col, coalesce(path_matches, empty_array))
            ).drop(lookup_col)
        best_match = array_max(matches_col)
        return df.withColumns(
            {"rule": best_match["rule"], "verdict": best_match["verdict"]}
        ).drop(matches_col)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group), lit(""))


def _extract_host(url: Column) -> Column:
    return let(_extract_url_part(url, 1), ascii_lower)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment from ``url`` and lowercase its host. Return null if it has no host."""
    return when(
        _extract_url_part(url, 1) != "",
        concat(
            lit("://"),
            _extract_host(url),
            _extract_url_part(url, 2),
            _extract_url_part(url, 3),
        ),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def _resolve_url(reference: Column) -> Column:
    """Resolve ``reference`` to an absolute URL, using the row's ``url`` as the base."""
    url = col("url")
    origin, path = regexp_extract(url, r"(?s)\A.*?://[^/?#]*", 0), _extract_url_part(
        url, 2
    )
    reference_path, suffix = (
        regexp_extract(reference, r"(?s)\A([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_replace(path, r"/[^/]*\z", ""), lit("/"))
    path_prefix = when(reference_path.startswith("/"), "").otherwise(base_dir)
    return (
        when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"), concat(substring_index(url, "//", 1), reference)
        )
        .when(reference.startswith("#"), url)
        .when(reference.startswith("?"), concat(origin, path, reference))
        .otherwise(
            concat(
                origin,
                _remove_dot_segments(concat(path_prefix, reference_path)),
                suffix,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of an absolute ``path``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
