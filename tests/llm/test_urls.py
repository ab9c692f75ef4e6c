import random
from collections import Counter

import numpy as np
import pytest

from flightlake.llm import queries, urls
from tests.llm.made_up import make_df, get_physical_plan, with_clashing_columns

PAGES = "page_id long, url string, html string"
LINKS = "source string, target string"


def make_hosts_df(spark, *hosts):
    return make_df(spark, [(host,) for host in hosts], "host string")


def reference_rank_scores(
    links: set[tuple[int, int]], seeds: list[int], n_hosts: int
) -> np.ndarray:
    transition_matrix = np.zeros((n_hosts, n_hosts))
    for source, target in links:
        transition_matrix[target, source] = source != target
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(n_hosts) - 0.85 * transition_matrix, np.isin(range(n_hosts), seeds)
    )
    return scores / scores.sum() * len(seeds)


def test_scores_solve_the_pagerank_equations(spark):
    rng = random.Random(0)
    # Hosts 0 and 1 have no inbound links; hosts 18 and 19 have no outbound links.
    links = [(rng.randrange(18), rng.randrange(2, 20)) for _ in range(150)]
    links_df = make_df(
        spark,
        [*((f"h{a:02}", f"h{b:02}") for a, b in links), (None, "h01"), ("h01", "")],
        LINKS,
    )
    trusted_df = make_hosts_df(spark, "h00", "h05", "h05", "h07", None)
    blocked_df = make_hosts_df(spark, "h19", "h07")
    scores = (
        urls.compute_host_reputation(links_df, trusted_df, blocked_df, tolerance=1e-6)
        .orderBy("host")
        .toPandas()
    )
    np.testing.assert_allclose(
        scores["trust"], reference_rank_scores(set(links), [0, 5], 20), atol=1e-5
    )
    np.testing.assert_allclose(
        scores["distrust"],
        reference_rank_scores({(b, a) for a, b in links}, [7, 19], 20),
        atol=1e-5,
    )


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark, capsys):
    # Synthetic hosts and pages.
    html_by_host = {
        "casino.test": '<a href="https://victim.test/">',
        "doorway.test": "<A class=x HREF='//Casino.test/win'>",
        "feeder.test": '<a href=http://doorway.test> <a href="/casino.test">',
        "library.org": '<a href="http://news.test/"> <a href="http://casino.test">',
        "news.test": '<a data-href="http://casino.test"> <img src="http://casino.test">',
        "victim.test": None,
    }
    pages_df = make_df(
        spark,
        [(1, f"http://{host}", html) for host, html in html_by_host.items()],
        PAGES,
    )
    classified_df = queries.apply_standard_url_rules(
        pages_df, urls.extract_host_links(pages_df)
    )
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == "block"
    }
    assert blocked_hosts == {"casino.test", "doorway.test", "feeder.test"}
    assert "Python" not in get_physical_plan(classified_df, capsys)


def test_applies_rules_and_handles_edge_case_urls(spark):
    expected = [
        (
            "https://WWW.Example.ORG/es/1?q=/x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://b.com/de/", "example.org", "", None, "allow"),
        ("http://spam.com/fr/", "spam.com", "/fr/", "com/fr/", "allow"),
        ("http://spam.com/fr", "spam.com", "/fr", None, "block"),
        (
            "://É.com/de/\n" + "x" * 500_000,
            "É.com",
            "/de/\n" + "x" * 500_000,
            "com/de/",
            "block",
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        *((url, "", "", None, "allow") for url in ("a.com/de/", "", None, None)),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, [(None, url, None) for url, *_ in expected], PAGES)
    )
    reputation_df = urls.compute_host_reputation(
        urls.extract_host_links(pages_df),
        make_hosts_df(spark),
        make_hosts_df(spark, "spam.com"),
    )
    classified_df = urls.classify_urls(pages_df, reputation_df, queries.URL_RULES)
    assert Counter(
        map(
            tuple,
            classified_df.select("url", "host", "path", "rule", "verdict").collect(),
        )
    ) == Counter(expected)

    tied_rules = [
        urls.UrlRule(urls.ALLOW, "spam.com", "/"),
        urls.UrlRule(urls.BLOCK, "spam.com", "/"),
    ]
    assert (
        urls.classify_urls(pages_df, reputation_df, tied_rules)
        .where("verdict = 'block'")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, [], PAGES)
    assert (
        queries.apply_standard_url_rules(
            pages_df, urls.extract_host_links(pages_df)
        ).collect()
        == []
    )


def test_rejects_damping_that_may_not_converge(spark):
    with pytest.raises(ValueError, match="damping"):
        urls.compute_host_reputation(
            make_df(spark, [], LINKS),
            make_hosts_df(spark),
            make_hosts_df(spark),
            damping=1,
        )
