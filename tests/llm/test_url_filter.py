import random

import numpy as np
import pytest

from tests.support import collect_by_key
from watchmill.llm import queries
from watchmill.llm.host_graph import propagate_trust
from watchmill.llm.settings import URL_RULES
from watchmill.llm.tables import read_table
from watchmill.llm.url_filter import PropagationConfig, Rule, classify_urls
from watchmill.llm.workspace import workspace

PAGE_SCHEMA = "page_id long, url string, html string, host string, verdict string"
SHORT_PROPAGATION = PropagationConfig(steps=3)


def make_links_html(*hosts: str, rel: str = "") -> str:
    return "".join(f"<A rel='{rel}' HREF=\"https://{host}/x\">x</a>" for host in hosts)


def test_trust_propagation_matches_power_iteration(spark, frame):
    rng = random.Random(0)
    weights = np.zeros((12, 12))
    for _ in range(30):
        weights[tuple(rng.sample(range(12), 2))] = rng.choice([0.25, 1])
    edges = [
        (f"h{src}", f"h{dst}", weights[src, dst]) for src, dst in np.argwhere(weights)
    ]
    seeds = [("h0", 1.0, 0.0), ("h1", 0.5, 0.5), ("h2", 0.0, 1.0)]
    with workspace(spark) as ws:
        edges_df = frame("source string, target string, weight double", edges)
        seeds_df = frame("host string, trust double, distrust double", seeds)
        ranks = collect_by_key(propagate_trust(edges_df, seeds_df, 0.85, 5, ws), "host")
    for col_index, matrix in ((1, weights), (2, weights.T)):
        rank = restart = 0.15 * np.array([seed[col_index] for seed in seeds] + [0] * 9)
        for _ in range(5):
            rank = restart + 0.85 * rank @ (
                matrix / matrix.sum(axis=1, keepdims=True).clip(1e-9)
            )
        actual = [
            ranks[f"h{n}"][col_index] if f"h{n}" in ranks else 0 for n in range(12)
        ]
        assert actual == pytest.approx(rank)


def test_longest_matching_rule_takes_precedence(frame):
    cases = {
        "https://A.Example.ORG/es/1?x=/": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://É.org?q": ("É.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(n, url, None, "extra", "extra") for n, url in enumerate(cases)]
    pages += [pages[0], (None, None, "<a " * 100_000)]
    rows = classify_urls(
        frame(PAGE_SCHEMA, pages), URL_RULES, SHORT_PROPAGATION
    ).collect()
    assert len(rows) == len(pages)
    expected = dict(enumerate(cases.values())) | {None: cases[None]}
    assert {row.page_id: row[1:5] for row in rows} == expected


def test_trust_propagates_forward_and_distrust_backward(frame):
    html_by_host = {
        "good.net": make_links_html("vouched.net"),
        "bad.net": make_links_html("victim.net"),
        "victim.net": "",
        "feeder.net": make_links_html("BAD.net"),
        "far-feeder.net": make_links_html("feeder.net"),
        "vouched.net": make_links_html("bad.net"),
        "careful.net": make_links_html("bad.net", rel="external nofollow"),
        "top-casino.net": "",
        "alphabet.net": "",
    }
    pages = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    rules = [Rule("allow", "good.net", "/"), Rule("block", "bad.net", "/")]
    rows = classify_urls(frame(PAGE_SCHEMA, pages), rules, SHORT_PROPAGATION).collect()
    blocked_hosts = {row.host for row in rows if row.verdict == "block"}
    assert blocked_hosts == {
        "bad.net",
        "feeder.net",
        "far-feeder.net",
        "top-casino.net",
    }


def test_empty_pages_and_rules_return_no_rows(frame):
    assert classify_urls(frame(PAGE_SCHEMA, []), [], SHORT_PROPAGATION).collect() == []


def test_classifies_every_sample_page(spark, sample):
    verdicts = collect_by_key(queries.url_verdicts(spark, sample), "page_id")
    assert len(verdicts) == read_table(spark, sample, "pages").count()
    assert {row.verdict for row in verdicts.values()} == {"allow", "block"}
