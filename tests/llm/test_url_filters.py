"""URL filtering tests. All hostnames are fictitious."""

import random

import numpy as np
import pytest

from tests.llm.corpora import collect_by_id, table, with_clashing_columns
from tests.support.frames import rows
from tidytill.llm.queries import URL_RULES
from tidytill.llm.url_filters import (
    PropagationConfig,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)


def make_pages(spark, records):
    return with_clashing_columns(
        table(spark, "page_id long, url string, html string", records)
    )


def make_links_html(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/1?x=/#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/a://b.com/": ("É.net", "/fr/a://b.com/", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages(spark, [(n, url, None) for n, url in enumerate(cases)]), URL_RULES
    )
    assert collect_by_id(classified_df, "host", "path", "rule", "verdict") == dict(
        enumerate(cases.values())
    )


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        "x" * 500_000
        + "<A\nHREF = //B.test>"
        + make_links_html("a.test", "c.test", "c.test")
    )
    html += '<a href="/own"><img src="http://d.test/"><a data-href="http://e.test/">'
    pages = [(1, "http://a.test/", html)] * 2 + [
        (2, None, html),
        (3, "http://f.test/", ""),
    ]
    assert rows(extract_host_links(make_pages(spark, pages))) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_trust_propagates_forward_and_distrust_backward(any_session):
    links = {
        "good.com": ["vouched.org"],
        "vouched.org": ["big-casino.org"],
        "feeder.org": ["big-casino.org"],
        "fan.org": ["feeder.org"],
        "big-casino.org": ["victim.org"],
        "victim.org": [],
    }
    pages = [
        (n, f"http://{host}/", make_links_html(*links[host]))
        for n, host in enumerate(links)
    ]
    classified_df = classify_urls(
        make_pages(any_session, [*pages, (None, *pages[3][1:])]), URL_RULES
    )
    assert collect_by_id(classified_df, "verdict", "trust", "distrust") == {
        0: ("allow", 1.0, 0.36125),
        1: ("allow", 0.85, 0.425),
        2: ("block", 0.0, 0.425),
        3: ("block", 0.0, 0.36125),
        4: ("block", 0.7225, 1.0),
        5: ("allow", 0.614125, 0.0),
        None: ("block", 0.0, 0.36125),
    }


def test_blocks_hosts_linking_to_blocked_seed_regardless_of_in_degree(spark):
    blocked = {
        f"fan{n}.{size}.org": [f"spam.{size}"]
        for size in (8, 9, 1000)
        for n in range(size)
    }
    blocked |= {
        "spam.8": [],
        "spam.9": [],
        "spam.1000": [],
        "second-hand.org": ["fan0.1000.org"],
    }
    allowed = {
        "directory.org": ["spam.1000", *(f"other{n}.org" for n in range(19))],
        "good.com": ["spam.1000"],
    }
    pages = [
        (0, f"http://{host}/", make_links_html(*targets))
        for host, targets in (blocked | allowed).items()
    ]
    classified_df = classify_urls(make_pages(spark, pages), URL_RULES).select(
        "host", "verdict"
    )
    expected = dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")
    assert collect_by_id(classified_df, "verdict") == expected


def test_exposure_is_damped_mean_over_outlinks_and_stops_at_blocked_seeds(any_session):
    edges = [
        tuple(link)
        for link in ("ax", "ab", "ba", "ca", "cx", "cy", "cz", "xy", "yx", "xa")
    ]
    links_df = table(any_session, "source string, target string", edges)
    seeds_df = table(
        any_session, "host string, is_trusted boolean", [("x", False), ("y", False)]
    )
    actual = collect_by_id(
        compute_host_reputation(
            links_df, seeds_df, PropagationConfig(0.4), list_size=2
        ),
        "exposure",
    )
    exposure_a = 0.2 / (1 - 0.2 * 0.4)
    expected = {
        "a": exposure_a,
        "b": 0.4 * exposure_a,
        "c": 0.1 * (exposure_a + 2),
        "x": 1.0,
        "y": 1.0,
    }
    assert actual == pytest.approx(expected, abs=1e-3)


def test_scores_match_exact_pagerank_on_cyclic_graph(spark):
    rng = random.Random(1)
    num_hosts = 12
    damping = 0.4
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(30)}
    links_df = table(
        spark, "source string, target string", [(f"{a}", f"{b}") for a, b in edges]
    )
    seed_rows = [
        ("0", True),
        ("1", True),
        ("2", False),
        ("2", True),
        ("3", None),
        (None, True),
    ]
    seeds_df = table(spark, "host string, is_trusted boolean", seed_rows)
    actual = collect_by_id(
        compute_host_reputation(links_df, seeds_df, PropagationConfig(damping)),
        "trust",
        "distrust",
    )

    adjacency = np.array(
        [[(a, b) in edges for b in range(num_hosts)] for a in range(num_hosts)], float
    )
    for column, (graph, seed_hosts) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [2])]
    ):
        transition = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        exact = np.linalg.solve(
            np.eye(num_hosts) - damping * transition.T,
            np.isin(range(num_hosts), seed_hosts),
        )
        scores = [actual.get(str(host), (0, 0))[column] for host in range(num_hosts)]
        assert scores == pytest.approx(exact, abs=2e-3)


def test_hub_distributes_score_evenly_across_split_adjacency_lists(any_session):
    spokes = [f"fan{n}" for n in range(40)]
    edges = [
        *((spoke, "hub") for spoke in spokes),
        ("hub", "spam"),
        *(("directory", s) for s in spokes),
    ]
    links_df = table(any_session, "source string, target string", edges)
    seeds_df = table(any_session, "host string, is_trusted boolean", [("spam", False)])
    assert collect_by_id(
        compute_host_reputation(links_df, seeds_df, list_size=3), "trust", "distrust"
    ) == {
        "spam": (0.0, 1.0),
        "hub": (0.0, 0.85),
        **dict.fromkeys(spokes, (0.0, 0.0180625)),
        "directory": (0.0, 0.614125),
    }


def test_large_score_converges_within_tolerance(spark):
    spokes = [f"fan{n}" for n in range(500)]
    damping = 0.4
    edges = [link for spoke in spokes for link in ((spoke, "hub"), ("hub", spoke))]
    links_df = table(spark, "source string, target string", edges)
    seeds_df = table(
        spark, "host string, is_trusted boolean", [(spoke, True) for spoke in spokes]
    )
    spoke_score = 1 / (1 - damping**2)
    assert collect_by_id(
        compute_host_reputation(links_df, seeds_df, PropagationConfig(damping)), "trust"
    ) == pytest.approx(
        {
            "hub": damping * len(spokes) * spoke_score,
            **dict.fromkeys(spokes, spoke_score),
        },
        rel=1e-3,
    )


def test_returns_no_scores_without_seeds(spark):
    links_df = table(spark, "source string, target string", [("a", "b")])
    seeds_df = table(spark, "host string, is_trusted boolean", [])
    assert compute_host_reputation(links_df, seeds_df).collect() == []


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages(spark, []), {}).collect() == []
