"""Test URL rules against reference SQL, and reputation against the exact PageRank solution."""

import random

import numpy as np

from tests.llm.support import collect_by_id, run_sql, table, with_clashing_columns
from tests.support import assert_same_table, physical_plan, collect_sorted
from topicmill.llm import link_graph, queries, queries_sql
from topicmill.llm.urls import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    UrlRule,
    extract_links,
    classify_pages,
)


def make_pages(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def test_url_rule_verdicts_match_reference_sql(spark, small_dir):
    verdicts_df = queries.url_verdicts(spark, small_dir)
    assert "Python" not in physical_plan(verdicts_df)
    assert {row.verdict for row in verdicts_df.collect()} == {ALLOW, BLOCK}
    actual = verdicts_df.selectExpr(
        *verdicts_df.columns[:4], "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_table(actual, run_sql(queries_sql.URL_RULE_VERDICTS, small_dir))


def test_classifies_edge_case_urls(spark):
    cases = {
        "HTTP://WWW.Example.com/en/?b#c": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "x://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", BLOCK),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/\n"
        + "y" * 50_000: ("net", "/fr/\n" + "y" * 50_000, "net/fr/", BLOCK),
        "x://b.com?to=y://c.net/es/": ("b.com", "", None, ALLOW),
        "x://É.org:80#/": ("É.org:80", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for url in cases for page_id in (1, 1, None)]
    actual = classify_pages(make_pages(spark, rows), queries.URL_RULES).drop(
        "trust", "distrust"
    )
    assert collect_sorted(actual) == sorted(
        ((page_id, *cases[url]) for page_id, url, _ in rows), key=repr
    )
    assert classify_pages(make_pages(spark, []), []).collect() == []


def test_extracts_only_followable_absolute_links(spark):
    html = """<A class=x HREF='HTTPS://One.test/a'> <a href=//two.test> <a href="/three.test">
        <a rel="external nofollow" href="http://four.test"> <!-- <a href="http://five.test"> -->
        <script>'<a href="http://six.test">'</script> <img src="http://seven.test">"""
    links_df = extract_links(
        make_pages(spark, [(1, "http://a.test/", "x" * 200_000 + html)])
    )
    assert collect_sorted(links_df) == [("a.test", "one.test"), ("a.test", "two.test")]


def test_trust_propagates_forward_and_distrust_backward(spark):
    outlinks = {
        "good": ["cited"],
        "cited": ["further"],
        "further": [],
        "bad": ["victim"],
        "victim": [],
        "promoter": ["bad", "bad", "good", "promoter"],
        "feeder": ["promoter"],
        "island": [],
    }
    rows = [
        (
            n,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for n, (host, targets) in enumerate(outlinks.items())
    ]
    rules = [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")]
    settings = PropagationSettings(0.6, 0.02)
    actual = collect_by_id(
        classify_pages(make_pages(spark, rows), rules, settings=settings), "host"
    )
    assert {h for h, row in actual.items() if row.verdict == BLOCK} == {
        "bad",
        "promoter",
        "feeder",
    }
    assert actual["good"].trust > actual["cited"].trust > actual["further"].trust > 0
    assert actual["promoter"].trust == actual["victim"].distrust == 0


def test_distrust_is_not_diluted_in_large_graph(spark):
    hosts = [*(f"{n}.bad" for n in range(2000)), *(f"{n}.other" for n in range(18_000))]
    rows = [
        (n, f"http://{host}/", None) for n, host in enumerate([*hosts, "near", "far"])
    ]
    links_df = table(
        spark, [("near", "0.bad"), ("far", "near")], "host STRING, target STRING"
    )
    far_page = (
        classify_pages(make_pages(spark, rows), [UrlRule(BLOCK, "bad")], links_df)
        .where("host = 'far'")
        .first()
    )
    assert far_page.verdict == BLOCK
    assert abs(far_page.distrust - len(rows) * 0.85**2 / (2000 + 0.85 + 0.85**2)) < 1e-3


def test_pagerank_matches_linear_system_solution(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(link_graph, "LINKS_PER_SLICE", 4)
    rng, n = random.Random(6), 30
    edges = {(0, target) for target in range(1, n)}
    edges |= {(rng.randrange(20), rng.randrange(n)) for _ in range(70)}
    personalisation = np.zeros(n)
    personalisation[[0, 3, 25]] = [0.5, 0.25, 0.25]
    transition_matrix = np.zeros((n, n))
    transition_matrix[tuple(zip(*edges))] = 1
    transition_matrix[transition_matrix.sum(axis=1) == 0] = personalisation
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(n) - 0.7 * transition_matrix.T, 0.3 * personalisation
    )

    links_df = table(
        spark, [("w", *edge) for edge in edges], "walk STRING, host INT, target INT"
    )
    weights = [("w", 0, 2.0), ("w", 3, 1.0), ("w", 25, 1.0)]
    seeds_df = table(spark, weights, "walk STRING, host INT, weight DOUBLE")
    actual = collect_by_id(
        link_graph.personalised_pagerank(links_df, seeds_df, ["w"], 0.7, 1e-3), "host"
    )
    assert sum(abs(actual[host].rank - expected[host]) for host in range(n)) < 2e-3
