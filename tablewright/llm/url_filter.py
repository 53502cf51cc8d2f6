"""Classify pages with URL rules, falling back to host trust scores from the link graph when no rule matches.

Trust propagates along links from allowed hosts (TrustRank), and distrust propagates along reversed links from
blocked hosts (Anti-TrustRank). Both are personalised PageRank. All logic uses native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tablewright.llm.batches import store
from tablewright.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

# Captures the host of an anchor's absolute or scheme-relative URL. Other URLs stay on the page's own host.
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)

_RESULT_COLUMNS = ["host", "path", "rule", "verdict", "trust", "distrust"]


def build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Build a rules DataFrame from a mapping such as ``{"example.com/ads/": "block"}``."""
    for rule, verdict in rules.items():
        if "/" not in rule or verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule is a host and a path with the verdict allow or block, not {rule}: {verdict}"
            )
    rows = array(*(struct(lit(rule), lit(verdict)) for rule, verdict in rules.items()))
    return spark.sql("SELECT 1").select(
        inline(rows.cast("array<struct<rule: string, verdict: string>>"))
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, max_distrust: float = 0.5, damping: float = 0.85
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to rows with ``url`` and ``html``.

    A ``rule`` is a host and a path prefix. It matches URLs on that host or its subdomains whose path starts with
    the prefix. The longest rule takes precedence, and ties resolve to block. A host's trust and distrust seeds are
    the fractions of its pages that rules allow and block. A page with no matching rule is blocked if its host's
    distrust exceeds its trust by more than ``max_distrust``.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. A null ``html`` has no links.
    Duplicate rows get the same verdict, and links are deduplicated by source and target host. URLs and pages are
    never truncated. Input columns named like the added columns are replaced, and empty input returns no rows.
    """
    parsed_pages = pages.select(
        *_parse_host_and_path(col("url")), "html", struct("*").alias("page")
    )
    rules_by_host = store(
        _get_rules_by_host(parsed_pages.select("host").distinct(), rules)
    )
    rule_matches = lookup_join(
        parsed_pages.select("host", "path"), rules_by_host, ["host"]
    ).withColumn("best", _first_matching_rule())
    verdict_rates = (
        avg(col("best.verdict").eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    )
    seeds = (
        rule_matches.groupBy("host")
        .agg(*verdict_rates)
        .toDF("host", "trust", "distrust")
    )
    hosts = store(
        propagate_trust(extract_host_links(pages), seeds, damping).join(
            rules_by_host, "host", "full"
        )
    )

    scored = lookup_join(parsed_pages.drop("html"), hosts, ["host"], "left").withColumn(
        "best", _first_matching_rule()
    )
    scored = scored.fillna(0.0, ["trust", "distrust"])
    graph_verdict = when(
        col("distrust") - col("trust") > max_distrust, BLOCK
    ).otherwise(ALLOW)
    classified = scored.withColumns(
        {"rule": col("best.rule"), "verdict": coalesce("best.verdict", graph_verdict)}
    )
    passthrough_cols = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in _RESULT_COLUMNS
    ]
    return classified.select(*passthrough_cols, *_RESULT_COLUMNS)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) host pairs linked by page anchors, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(LINKED_HOST_PATTERN)))
    links = pages.select(
        _parse_host_and_path(col("url"))[0].alias("source"),
        explode(targets).alias("target"),
    )
    return (
        links.withColumn("target", _lower_ascii(col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return personalised PageRank scores, ``trust`` and ``distrust``, for each ``host`` with a nonzero score.

    ``seeds`` holds each host's initial ``trust`` and ``distrust``; the scores use the same units. Each iteration
    scales the previous iteration's mass by ``damping`` and splits it evenly among adjacent hosts. Iteration stops
    when the residual mass is at most ``tolerance`` times the seed mass. Edges of high-degree hosts are salted,
    and contributions are pre-aggregated before the shuffle.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    bidirectional_expr = "inline(array(('trust', source, target), ('distrust', target AS source, source AS target)))"
    edges = store(links.selectExpr(f"{bidirectional_expr} AS (kind, host, next_host)"))
    degrees = store(edges.groupBy("kind", "host").agg(count("*").alias("degree")))
    residual = store(
        seeds.unpivot("host", ["trust", "distrust"], "kind", "mass").filter("mass > 0")
    )
    rank_deltas = [residual]
    seed_mass = _mass_by_kind(residual)
    while any(
        mass > tolerance * seed_mass[kind]
        for kind, mass in _mass_by_kind(residual).items()
    ):
        mass_per_edge = residual.join(degrees, ["kind", "host"]).withColumn(
            "mass", damping * col("mass") / col("degree")
        )
        contributions = lookup_join(edges, mass_per_edge, ["kind", "host"])
        residual = store(
            contributions.groupBy(col("next_host").alias("host"), "kind").agg(
                F.sum("mass").alias("mass")
            )
        )
        rank_deltas.append(residual)
    ranks = reduce(DataFrame.unionByName, rank_deltas).groupBy("host")
    return ranks.agg(
        *(
            expr(f"sum(IF(kind = '{kind}', mass, 0D)) AS {kind}")
            for kind in ("trust", "distrust")
        )
    )


def _mass_by_kind(residual: DataFrame) -> dict[str, float]:
    return dict(residual.groupBy("kind").sum("mass").collect())


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _get_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, highest precedence first."""
    domain = _lower_ascii(substring_index("rule", "/", 1))
    parsed_rules = (
        rules.select("rule", "verdict", domain.alias("domain"))
        .filter("domain != ''")
        .distinct()
    )
    max_depth = (
        parsed_rules.agg(F.max(array_size(split("domain", r"\.")))).first()[0] or 1
    )
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    matching_rules = lookup_join(
        hosts.withColumn("domain", explode(domains)), parsed_rules, ["domain"]
    )
    sortable_rule = expr(
        f"(-length(rule) AS shortness, verdict = '{ALLOW}' AS lenient, rule, verdict,"
        " substring(rule, length(domain) + 1) AS prefix)"
    )
    return matching_rules.groupBy("host").agg(
        array_sort(collect_list(sortable_rule)).alias("rules")
    )


def _first_matching_rule() -> Column:
    return get(F.filter("rules", lambda rule: col("path").startswith(rule.prefix)), 0)
