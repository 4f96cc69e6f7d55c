"""Test URL parsing and rules against hand-computed cases, and reputation on synthetic hosts with known rates."""

from __future__ import annotations

import numpy as np
import pytest

from sunledger.llm.host_reputation import (
    UrlRule,
    drop_blocked,
    compute_host_reputation,
    with_url_verdict,
)
from sunledger.llm.queries import URL_RULES
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PAGES = "page_id long, url string"
LABELS = "page_id long, bad boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com/de/\n1#/": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.org/fr/http://b.net/": (
            "É.org",
            "/fr/http://b.net/",
            "org/fr/",
            "allow",
        ),
        "http://net/" + "p" * 100_000: ("net", "/" + "p" * 100_000, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, enumerate(expected)), "HOST", "verdict"
    )
    result_df = with_url_verdict(pages_df, make_df(spark, LABELS, []), URL_RULES)
    assert {
        url: tuple(rest)
        for url, *rest in collect_sorted_rows(
            result_df, "url", "host", "path", "rule", "verdict"
        )
    } == expected
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_labels_are_pooled_by_domain_and_one_bad_page_does_not_block_host(spark):
    allowed_hosts = {f"www.site{n}.com": (30, 1) for n in range(12)} | {
        f"m.site{n}.com": (30, 2) for n in range(12)
    }
    allowed_hosts |= {
        "unlucky.site0.com": (1, 1),
        "new.site1.com": (0, 0),
        "good.co.uk": (40, 1),
        "10.0.0.1": (0, 0),
    }
    blocked_hosts = {f"s{n}.spam.co.uk": (30, 29) for n in range(3)} | {
        "me@new.spam.co.uk:8080": (0, 0)
    }
    pages = [(None, "http://good.co.uk/")] * 2
    labels = []
    for host, (n_labelled, n_bad) in (allowed_hosts | blocked_hosts).items():
        for i in range(n_labelled + 1):
            labels += [
                (len(pages), None),
                *[(len(pages), False), (len(pages), i < n_bad)] * (i < n_labelled),
            ]
            pages.append((len(pages), f"https://{host}/{i}"))
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, pages), "host", "verdict", "bad", "salt"
    )
    rules = [UrlRule("allow", "s0.spam.co.uk", "/7")]
    result_rows = assert_conflicting_columns_preserved(
        drop_blocked(pages_df, make_df(spark, LABELS, labels), rules=rules), pages_df
    )
    expected_urls = [
        url
        for _, url in pages
        if url.split("/")[2] in allowed_hosts or url == "https://s0.spam.co.uk/7"
    ]
    assert sorted(row.url for row in result_rows) == sorted(expected_urls)


def test_fitted_prior_and_bounds_match_ground_truth(spark):
    rng = np.random.default_rng(13)
    rate_by_host = dict(
        zip((f"h{n}.example.org" for n in range(600)), rng.beta(3, 7, 600))
    )
    labels = [
        (host, bool(rng.random() < rate))
        for host, rate in rate_by_host.items()
        for _ in range(rng.integers(2, 40))
    ]
    hosts = compute_host_reputation(
        make_df(spark, "host string, bad boolean", labels), confidence=0.9
    ).toPandas()
    true_rates = hosts.host.map(rate_by_host)
    assert (hosts.alpha + hosts.beta - hosts.n_labelled).tolist() == pytest.approx(
        [10] * 600, abs=2.5
    )
    assert ((hosts.bad_rate - true_rates) ** 2).mean() < 0.7 * (
        (hosts.n_bad / hosts.n_labelled - true_rates) ** 2
    ).mean()
    assert (true_rates > hosts.bad_rate_bound).mean() == pytest.approx(0.9, abs=0.04)
    for host in hosts.head(20).itertuples():
        posterior_samples = rng.beta(host.alpha, host.beta, 50_000)
        assert host.bad_rate_bound == pytest.approx(
            np.quantile(posterior_samples, 0.1), abs=0.005
        )
