"""Build the host link graph and propagate trust and distrust with personalized PageRank."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import literal
from watchmill.llm.workspace import Workspace
from watchmill.toolkit.ranking import skew_join_grouping_key

HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
ANCHOR_TAG_PATTERN = r"(?i)<a\s[^<>]*+"
HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s]+)"""
# Links with these rel values don't count as endorsements.
NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*["']?[\w ]{0,40}(?:nofollow|ugc|sponsored)"""
PARENT_DOMAIN_PATTERN = r"^[^.]++\.([^.]++\..*[a-z])$"
CHECKPOINT_INTERVAL = 4


def extract_host(url: str) -> str:
    """Return SQL for the ASCII-lowercased host, after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lower_ascii(
        f"regexp_extract(coalesce({url}, ''), {literal(HOST_PATH_PATTERN)}, 1)"
    )


def extract_path(url: str) -> str:
    return f"regexp_extract(coalesce({url}, ''), {literal(HOST_PATH_PATTERN)}, 2)"


def build_host_edges(pages: DataFrame, parent_weight: float) -> DataFrame:
    """Return one directed edge (source, target, weight) per linked host pair, without self-loops.

    Repeated links are deduplicated to one edge of weight 1. Each crawled host is also connected to
    its parent domain in both directions with ``parent_weight``, unless that is 0.
    """
    tags = f"regexp_extract_all(coalesce(html, ''), {literal(ANCHOR_TAG_PATTERN)}, 0)"
    followed_tags = f"filter({tags}, tag -> contains(tag, '//') AND tag NOT RLIKE {literal(NOFOLLOW_PATTERN)})"
    target = _lower_ascii(f"regexp_extract(tag, {literal(HREF_HOST_PATTERN)}, 1)")
    host_links = pages.selectExpr(
        f"{extract_host('url')} AS host",
        f"explode_outer(array_distinct(transform({followed_tags}, tag -> {target}))) AS linked",
    ).distinct()
    parent = f"regexp_extract(host, {literal(PARENT_DOMAIN_PATTERN)}, 1)"
    weight = f"{parent_weight:f}D"
    edges = host_links.selectExpr(
        f"stack(3, host, linked, 1D, host, {parent}, {weight}, {parent}, host, {weight})"
        " AS (source, target, weight)"
    )
    edges = edges.filter(
        "source <> '' AND target <> '' AND source <> target AND weight > 0"
    )
    return edges.groupBy("source", "target").agg(F.max("weight").alias("weight"))


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float,
    num_iterations: int,
    workspace: Workspace,
) -> DataFrame:
    """Propagate ``seeds`` (host, trust, distrust) and return those columns for each host reached.

    Trust propagates forward, since good hosts link to good hosts. Distrust propagates backward,
    since linking to a bad host is suspicious but being linked from one is not. In each iteration
    a host distributes the ``damping`` fraction of its rank in proportion to edge weight. That
    fraction is discarded for dangling nodes.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, next)",
        "weight",
    )
    totals = _sum_by_host(bidirectional_edges, "weight").withColumnRenamed(
        "weight", "total"
    )
    transitions = bidirectional_edges.join(totals, ["host", "is_trust"])
    share_expr = f"{damping:f}D * weight / total AS share"
    transitions = workspace.store(
        transitions.selectExpr("host", "is_trust", "next", share_expr)
    )
    seed_scores = seeds.selectExpr(
        "host", "stack(2, true, trust, false, distrust) AS (is_trust, mass)"
    )
    restart_expr = f"(1 - {damping:f}D) * mass AS rank"
    ranks = restarts = workspace.store(
        seed_scores.filter("mass > 0").selectExpr("host", "is_trust", restart_expr)
    )
    for iteration in range(1, num_iterations + 1):
        contributions = transitions.join(ranks, ["host", "is_trust"])
        contributions = contributions.selectExpr(
            "next AS host", "is_trust", "rank * share AS rank"
        )
        ranks = _sum_by_host(contributions.unionByName(restarts), "rank")
        if iteration % CHECKPOINT_INTERVAL == 0:
            ranks = workspace.store(ranks)
    return ranks.groupBy("host").agg(
        F.expr("sum(IF(is_trust, rank, 0)) AS trust"),
        F.expr("sum(IF(is_trust, 0, rank)) AS distrust"),
    )


def _sum_by_host(df: DataFrame, value_col: str) -> DataFrame:
    grouped = df.groupBy(*map(F.expr, skew_join_grouping_key("host")), "is_trust")
    return grouped.agg(F.sum(value_col).alias(value_col)).select(
        "host", "is_trust", value_col
    )


def _lower_ascii(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
