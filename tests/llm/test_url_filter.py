from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tablewright.llm.inputs import URL_RULES
from tablewright.llm.url_filter import (
    extract_host_links,
    classify_pages,
    propagate_trust,
    build_rule_table,
)
from tablewright.plans.summary import PlanSummary
from tests.llm.support import make_df
from tests.support import collect_multiset, collect_tuples


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x=/es/",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://a.b.example.com/en/#top",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/fr/://a.com/", "net", "/fr/://a.com/", "net/fr/", "block"),
        ("http://É.net:80/es/\n", "É.net:80", "/es/\n", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            "http://" + "a." * 50_000 + "net/es/",
            "a." * 50_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
    ]
    pages_df = make_df(
        spark,
        [(case[0], None, 1, 2) for case in cases],
        "url string, html string, Host int, page int",
    )
    classified_df = classify_pages(pages_df, build_rule_table(spark, URL_RULES))
    assert classified_df.columns == [
        "url",
        "html",
        "page",
        "host",
        "path",
        "rule",
        "verdict",
        "trust",
        "distrust",
    ]
    assert collect_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == Counter(cases)
    assert not PlanSummary.of(classified_df).runs_python


def test_block_rule_wins_ties_and_empty_tables_are_handled(spark):
    pages_df = make_df(spark, [("http://a.test/", "")], "url string, html string")
    rules_df = make_df(
        spark,
        [("test/", "allow"), ("test/", "block"), (None, "block")],
        "rule string, verdict string",
    )
    assert classify_pages(pages_df, rules_df).first().verdict == "block"
    assert (
        classify_pages(pages_df, build_rule_table(spark, {})).first().verdict == "allow"
    )
    assert classify_pages(pages_df.limit(0), rules_df).count() == 0


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        """<A class=x HREF='HTTPS://B.test/p'><a href=//c.test><a href="http://b.test?q"><a href="/local">
        <a href="http://a.test/self"><link href="http://d.test/"><a data-href="http://e.test/">"""
        + "<a " * 100_000
    )
    pages_df = make_df(
        spark, [("http://a.test/", html), (None, html)], "url string, html string"
    )
    assert collect_multiset(extract_host_links(pages_df)) == {
        ("a.test", "b.test"): 1,
        ("a.test", "c.test"): 1,
    }


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    links = {
        "good": ["vouched"],
        "vouched": ["spam"],
        "farm": ["scam"],
        "feeder": ["farm"],
        "spam": ["victim"],
    }
    rows = [
        (
            f"http://{host}.test/",
            "".join(f'<a href="//{target}.test/">' for target in links.get(host, [])),
        )
        for host in (*links, "scam", "victim", "alone")
    ]
    rules_df = build_rule_table(
        spark, {"good.test/": "allow", "spam.test/": "block", "scam.test/": "block"}
    )
    classified_df = classify_pages(
        make_df(spark, rows, "url string, html string"), rules_df
    )
    blocked_hosts = {
        row.host.removesuffix(".test")
        for row in classified_df.filter("verdict = 'block'").collect()
    }
    assert blocked_hosts == {"spam", "scam", "farm", "feeder"}


def test_ranks_solve_pagerank_equations_on_graph_with_hub(spark, either_join):
    rng = np.random.default_rng(1)
    adjacency = rng.random((25, 25)) < 0.1
    adjacency[0, 1:] = adjacency[1:15, 0] = True
    seeds = rng.random((25, 2)) * (rng.random((25, 2)) < 0.3)
    links_df = make_df(
        spark,
        np.argwhere(adjacency).astype(str).tolist(),
        "source string, target string",
    )
    seed_rows = [(str(host), *scores) for host, scores in enumerate(seeds.tolist())]
    ranks_df = propagate_trust(
        links_df,
        make_df(spark, seed_rows, "host string, trust double, distrust double"),
        0.3,
        1e-3,
    )
    actual = np.zeros((25, 2))
    for host, *scores in collect_tuples(ranks_df):
        actual[int(host)] = scores
    for score_idx, edges in enumerate((adjacency, adjacency.T)):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        assert actual[:, score_idx] == pytest.approx(
            np.linalg.solve(np.eye(25) - 0.3 * transitions.T, seeds[:, score_idx]),
            abs=1e-3,
        )
