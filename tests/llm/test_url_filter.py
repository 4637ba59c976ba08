"""Tests for URL filtering and host reputation. All URLs are synthetic."""

import math

import numpy as np
import pytest

from starloom.llm.queries import URL_RULES
from starloom.llm.url_filter import beta_quantiles, host_reputation, classify_urls
from tests.helpers import assert_rows
from tests.llm.corpus import collect_by_id, with_conflicting_columns


def pages(spark, url_labels):
    records = [(page_id, *url_label) for page_id, url_label in enumerate(url_labels)]
    return with_conflicting_columns(
        spark.createDataFrame(records, "page_id long, url string, bad boolean")
    )


def labelled(host, bad_count, good_count):
    return [(f"https://{host}/page", True)] * bad_count + [
        (f"https://{host}/page", False)
    ] * good_count


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "ftp://example.com/de/a://b\nc": (
            "example.com",
            "/de/a://b\nc",
            "example.com/de/",
            "block",
        ),
        "http://me@example.com:80/de/": ("me@example.com:80", "/de/", None, "allow"),
        "https://É.org/fr/#": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://"
        + "a." * 20_000
        + "net/": ("a." * 20_000 + "net", "/", "net/", "block"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = pages(spark, [(url, None) for url in expected])
    classified_df = classify_urls(df.union(df), URL_RULES).select(
        "host", "path", "rule", "verdict", "bad_rate"
    )
    assert_rows(classified_df, [(*row, 0.5) for row in expected.values()] * 2)


def test_hosts_with_few_labels_fall_back_to_domain_prior(spark):
    url_labels = [
        page for n in range(24) for page in labelled(f"h{n}.fine{n % 6}.co.uk", 2, 28)
    ]
    url_labels += [
        page for n in range(5) for page in labelled(f"h{n}.spam.co.uk", 28, 2)
    ]
    url_labels += labelled("unlucky.fine0.co.uk", 2, 0) + labelled(
        "honest.spam.co.uk", 0, 60
    )
    url_labels += labelled("young.spam.co.uk", 2, 0) + [
        ("http://new.test/", None),
        ("http://10.0.0.1:8/", None),
    ]
    df = pages(spark, url_labels)
    verdicts = collect_by_id(classify_urls(df).drop("page_id"), "verdict")
    blocked = {host for host, verdict in verdicts.items() if verdict == "block"}
    assert blocked == {
        f"{name}.spam.co.uk" for name in ("h0", "h1", "h2", "h3", "h4", "young")
    }
    hierarchy = collect_by_id(host_reputation(df), "domain", "suffix")
    assert (hierarchy["h1.spam.co.uk"], hierarchy["10.0.0.1"]) == (
        ("spam.co.uk", "co.uk"),
        ("10.0.0.1", ""),
    )


def test_beta_quantiles_match_closed_form_distributions():
    def beta_cdf(rate, a, b):
        trials = a + b - 1
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(a, trials + 1)
        )

    probabilities = [0.01, 0.05, 0.5, 0.95]
    shapes = [(a, b) for a in range(1, 21) for b in range(1, 21)]
    for (a, b), quantiles in zip(
        shapes, beta_quantiles(*np.array(shapes, float).T, probabilities)
    ):
        assert beta_cdf(quantiles, a, b) == pytest.approx(probabilities, abs=1e-3)
    extreme_shapes = np.array([0.01, 0.3, 500, 1e9])
    for shape, quantiles in zip(
        extreme_shapes, beta_quantiles(extreme_shapes, np.ones(4), probabilities)
    ):
        assert quantiles**shape == pytest.approx(probabilities, abs=1e-3)
    near_normal_quantile = beta_quantiles(np.array([5e9]), np.array([5e9]), [0.05])[
        0, 0
    ]
    assert (near_normal_quantile - 0.5) / math.sqrt(0.25 / 1e10) == pytest.approx(
        -1.645, abs=0.01
    )


def test_blocks_host_only_when_confidence_threshold_is_met(spark):
    df = pages(spark, labelled("thin.test", 2, 0))
    verdicts = [
        classify_urls(df, confidence=confidence).first()["verdict"]
        for confidence in (0.8, 0.99)
    ]
    assert verdicts == ["block", "allow"]


def test_shrinkage_reduces_error_and_intervals_are_calibrated(spark):
    rng = np.random.default_rng(5)
    domain_rates = rng.beta(3, 6, 60)
    host_rates = {
        f"h{n}.d{n % 60}.test": rng.beta(
            20 * domain_rates[n % 60], 20 * (1 - domain_rates[n % 60])
        )
        for n in range(480)
    }
    url_labels = [
        (f"http://{host}/", bool(rng.random() < rate))
        for host, rate in host_rates.items()
        for _ in range(8)
    ]
    actual = host_reputation(pages(spark, url_labels)).toPandas()
    true_rates = actual.site.map(host_rates)
    assert ((actual.bad_rate - true_rates) ** 2).mean() < 0.5 * (
        (actual.bad / actual.labelled - true_rates) ** 2
    ).mean()
    assert true_rates.between(
        actual.bad_rate_low, actual.bad_rate_high
    ).mean() == pytest.approx(0.9, abs=0.06)
