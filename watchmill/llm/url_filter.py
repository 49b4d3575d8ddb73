"""Classify URLs by explicit rules, falling back to host trust scores from the link graph.

Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import literal
from watchmill.llm.host_graph import (
    build_host_edges,
    extract_host,
    extract_path,
    propagate_trust,
)
from watchmill.llm.workspace import materialize_for_application, workspace

# Hostname keywords that mark a host as a distrust seed.
SUSPECT_WORDS = (
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "warez",
    "xxx",
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class PropagationConfig:
    """Trust propagation parameters and thresholds for blocking a host.

    A host is blocked if its distrust is at least ``min_distrust`` and at least ``distrust_ratio``
    times its trust. A host with a seed score of 1 starts at ``1 - damping``.
    """

    damping: float = 0.85
    steps: int = 12
    parent_weight: float = 0.25
    min_distrust: float = 0.02
    distrust_ratio: float = 3.0
    suspect_words: tuple[str, ...] = SUSPECT_WORDS


DEFAULT_PROPAGATION = PropagationConfig()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    config: PropagationConfig = DEFAULT_PROPAGATION,
) -> DataFrame:
    """Return host, path, rule, verdict, trust and distrust for each page (page_id, url, html).

    The longest matching rule applies; ties prefer the longer host, then the block rule. Unmatched
    pages get their host's verdict. A host's trust and distrust seed scores are the fractions of its
    pages that rules allow and block; a suspect hostname is seeded as fully distrusted. A null URL,
    or one without ``://``, has an empty host and path and is allowed, like any unranked host.
    """
    parsed_df = pages.selectExpr(
        "page_id", f"{extract_host('url')} AS host", f"{extract_path('url')} AS path"
    )
    matches_df = parsed_df.selectExpr("*", f"{_longest_match_expr(rules)} AS fit")
    with workspace(pages.sparkSession) as ws:
        edges = ws.store(build_host_edges(pages, config.parent_weight))
        seeds = _compute_seed_scores(matches_df, config.suspect_words)
        ranks = materialize_for_application(
            propagate_trust(edges, seeds, config.damping, config.steps, ws)
        )
    block_threshold = (
        f"greatest({config.min_distrust:f}, {config.distrust_ratio:f} * trust)"
    )
    # Round so that floating-point summation order can't change the verdict.
    host_verdict = f"IF(round(distrust - {block_threshold}, 9) >= 0, 'block', 'allow')"
    return matches_df.join(ranks, "host", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        f"coalesce(fit.verdict, {host_verdict}) AS verdict",
        "round(coalesce(trust, 0), 9) AS trust",
        "round(coalesce(distrust, 0), 9) AS distrust",
    )


def _longest_match_expr(rules: Sequence[Rule]) -> str:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    when_clauses = " ".join(
        f"WHEN endswith('.' || host, {literal('.' + host)}) AND startswith(path, {literal(path)}) "
        f"THEN named_struct('rule', {literal(host + path)}, 'verdict', {literal(verdict)})"
        for verdict, host, path in reversed(sorted_rules)
    )
    return (
        f"CASE {when_clauses} END"
        if rules
        else "CAST(NULL AS STRUCT<rule STRING, verdict STRING>)"
    )


def _compute_seed_scores(
    matches_df: DataFrame, suspect_words: Sequence[str]
) -> DataFrame:
    words_expr = f"array({', '.join(map(literal, suspect_words))})"
    is_suspect = f"arrays_overlap(split(host, '[^a-z]+'), {words_expr})"
    by_host = matches_df.filter("host <> ''").groupBy("host")
    return by_host.agg(
        F.expr(f"IF({is_suspect}, 0, avg(int(fit.verdict <=> 'allow'))) AS trust"),
        F.expr(f"IF({is_suspect}, 1, avg(int(fit.verdict <=> 'block'))) AS distrust"),
    )
