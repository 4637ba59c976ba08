"""Classify URLs by explicit rules, falling back to the host's empirical Bayes reputation when no rule matches.

Bad-page rates follow a hierarchical model: a suffix's rate is distributed around the global rate, a registered domain's
around its suffix's, and a host's around its domain's, each as a beta distribution with dispersion estimated from the
data. A host with few labelled pages is shrunk toward its parent levels, while one with many relies on its own counts.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from starloom.llm.texts import apply_in_chunks, to_list_array
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join

ALLOW, BLOCK = "allow", "block"
# Widely used public suffixes of more than one label. Any other host's suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

_HOST_LEVELS = ("site", "domain", "suffix", "web")
# Bounds on the intraclass correlation, and the default used when no group has a labelled sibling.
_LEAST_CORRELATION = 0.001
_USUAL_CORRELATION = 0.1
_MOST_CORRELATION = 0.5
_GRID_CELLS = 512
_POSTERIOR_BATCH_SIZE = 256


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first "://" to "/", "?", "#" or the end, with A-Z lowercased; empty without "://"."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host to "?", "#" or the end; empty without "://"."""
    return _extract_url_part(url, 2)


def host_reputation(
    pages: DataFrame,
    *,
    url_column: str = "url",
    outcome_column: str = "bad",
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``pages``, ``labelled`` and ``bad`` counts and the posterior per ``site`` (host without user or port).

    The outcome is true for a bad page, false for a good one and null if unknown; all rows count, including duplicates.
    ``bad_rate`` is the posterior mean. ``bad_rate_low`` and ``bad_rate_high`` are one-sided credible bounds, each at
    level ``confidence``. URLs without a host are grouped as one site. If no page is labelled, every mean is 0.5.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError(
            f"the confidence must be at least 0.5 and less than 1, but it is {confidence}"
        )
    outcome = col(outcome_column).cast("boolean")
    sites = pages.groupBy(
        _normalize_host(extract_host(col(url_column))).alias("site")
    ).agg(
        count("*").alias("pages"),
        count(outcome).alias("labelled"),
        count_if(outcome).alias("bad"),
    )
    posterior = _with_priors(
        materialize(
            sites.withColumns(_domain_and_suffix_columns(long_suffixes)),
            "site-outcomes",
        ),
        _HOST_LEVELS,
    )
    strength = col("prior_strength") + col("labelled")
    rate = (col("prior_strength") * col("prior_rate") + col("bad")) / strength

    def compute_credible_bounds(shapes: pa.Array) -> pa.Array:
        quantiles = beta_quantiles(
            *shapes.flatten().to_numpy().reshape(-1, 2).T, [1 - confidence, confidence]
        )
        return to_list_array(pa.array(quantiles.ravel()), np.full(len(shapes), 2))

    shapes = array(rate * strength, (1 - rate) * strength)
    return posterior.withColumn(
        "bounds", apply_in_chunks(compute_credible_bounds, shapes, "array<double>")
    ).select(
        *("site", "domain", "suffix", "pages", "labelled", "bad"),
        rate.alias("bad_rate"),
        col("bounds")[0].alias("bad_rate_low"),
        col("bounds")[1].alias("bad_rate_high"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    outcome_column: str = "bad",
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low``.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches, a page is blocked only if
    the lower bound of its ``host_reputation`` exceeds ``max_bad_rate``, so hosts with insufficient evidence are
    allowed. A null URL has an empty host and path. Duplicate rows get the same result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    page_outcomes = pages.select(
        id_column, col(url_column).cast("string"), col(outcome_column).cast("boolean")
    )
    page_outcomes = materialize(page_outcomes.toDF("id", "url", "bad"), "page-outcomes")
    reputation = host_reputation(
        page_outcomes, long_suffixes=long_suffixes, confidence=confidence
    )
    reputation = materialize(reputation, "host-reputation")
    parsed = page_outcomes.select(
        "id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    hot_keys = find_hot_keys(reputation, ["site"], "pages")
    scored = skew_aware_join(
        parsed.withColumn("site", _normalize_host(col("host"))),
        reputation,
        ["site"],
        hot=hot_keys,
    )
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("fitting", _match_longest_rule(rules)).select(
        col("id").alias(id_column),
        *("host", "path", "fitting.rule"),
        coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        *("bad_rate", "bad_rate_low"),
    )


def beta_quantiles(
    alphas: np.ndarray, betas: np.ndarray, probabilities: Sequence[float]
) -> np.ndarray:
    """Return one row of quantiles per beta distribution, accurate to about 0.001 in cumulative probability.

    The posterior of a host with few pages is too skewed for a normal approximation. The log-odds density is smooth for
    all shape parameters, so it is integrated on a grid that is fine at the mode and coarser in the tails.
    """
    quantiles = np.empty((len(alphas), len(probabilities)))
    for start in range(0, len(alphas), _POSTERIOR_BATCH_SIZE):
        batch = slice(start, start + _POSTERIOR_BATCH_SIZE)
        a, b = alphas[batch, None], betas[batch, None]
        mode, stddev = np.log(a / b), np.sqrt(1 / a + 1 / b)
        scale = np.minimum(stddev, 1)
        left, right = (
            np.arcsinh((8 * stddev + 16 / shape) / scale) for shape in (a, b)
        )
        width = (left + right) / _GRID_CELLS
        midpoints = width * (np.arange(_GRID_CELLS) + 0.5) - left
        log_odds = mode + scale * np.sinh(midpoints)
        log_density = a * log_odds - (a + b) * np.logaddexp(0, log_odds)
        mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(
            midpoints
        )
        cumulative_mass = np.cumsum(mass, axis=1)
        rows = np.arange(len(a))[:, None]
        target_mass = cumulative_mass[:, -1:] * np.asarray(probabilities)
        cells = (cumulative_mass[:, None, :] < target_mass[:, :, None]).sum(axis=2)
        positions = (
            width
            * (
                cells
                + 1
                - (cumulative_mass[rows, cells] - target_mass) / mass[rows, cells]
            )
            - left
        )
        quantiles[batch] = np.exp(-np.logaddexp(0, -mode - scale * np.sinh(positions)))
    return quantiles


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _normalize_host(host: Column) -> Column:
    return regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")


def _domain_and_suffix_columns(long_suffixes: Sequence[str]) -> dict[str, Column]:
    """Build a site's domain and suffix columns. An IP address is its own domain and has the empty suffix."""
    suffix = "|".join([*map(re.escape, long_suffixes), "[^.]*"])
    is_ip_address = col("site").rlike(r"^(\[.*\]|[\d.]+)$")
    domain = regexp_extract("site", rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix}))$", 1)
    return {
        "domain": when(is_ip_address, col("site")).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(
            regexp_extract("site", rf"(?:^|\.)({suffix})$", 1)
        ),
        "web": lit(""),
    }


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    cases = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(when(is_match, result))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _with_priors(groups: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add a leave-one-out beta prior to each group at the lowest of ``levels``, estimated from the pages outside it.

    Counts are rolled up to the parents and discounted for within-group correlation, so a very large host cannot
    dominate its domain. Priors are propagated down excluding the group's own counts, so no page is counted twice.
    """
    if len(levels) == 1:
        return groups.withColumns({"prior_rate": lit(0.5), "prior_strength": lit(2.0)})
    parent_keys = list(levels[1:])
    correlation = _estimate_intraclass_correlation(groups, levels[1:])
    discount = 1 / (1 + greatest(col("labelled") - 1, lit(0)) * correlation)
    labelled = col("labelled") * discount
    bad = col("bad") * discount
    totals = groups.groupBy(*parent_keys).agg(
        F.sum(labelled).alias("labelled"),
        F.sum(bad).alias("bad"),
        count("*").alias("children"),
    )
    totals = materialize(totals, f"{parent_keys[0]}-outcomes")
    posteriors = _with_priors(totals, parent_keys).select(
        *parent_keys,
        (col("prior_strength") + col("labelled")).alias("parent_strength"),
        (col("prior_strength") * col("prior_rate") + col("bad")).alias("parent_bad"),
    )
    posteriors = materialize(posteriors, f"{parent_keys[0]}-posteriors")
    leave_one_out_strength = col("parent_strength") - labelled
    # The prior's dispersion combines the variation of groups around their parent with uncertainty in the parent's rate.
    dispersion = (1 + correlation * leave_one_out_strength) / (
        leave_one_out_strength + 1
    )
    return skew_aware_join(
        groups,
        posteriors,
        parent_keys,
        hot=find_hot_keys(totals, parent_keys, "children"),
    ).select(
        *groups.columns,
        ((col("parent_bad") - bad) / leave_one_out_strength).alias("prior_rate"),
        (1 / dispersion - 1).alias("prior_strength"),
    )


def _estimate_intraclass_correlation(
    groups: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate binomial overdispersion among sibling groups by the method of moments, pooled over all parents."""
    labelled = col("labelled").cast("double")
    bad = col("bad").cast("double")
    total = F.sum(labelled)
    rate = F.sum(bad) / F.sum(labelled)
    dof = count("*") - 1
    parent_stats = (
        groups.filter(labelled > 0)
        .groupBy(*parent_keys)
        .agg(
            (
                F.sum(bad * bad / labelled)
                - total * rate * rate
                - rate * (1 - rate) * dof
            ).alias("excess"),
            (
                rate * (1 - rate) * (total - F.sum(labelled * labelled) / total - dof)
            ).alias("scale"),
        )
    )
    excess, scale = parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if (scale or 0) < 1e-6:
        return _USUAL_CORRELATION
    return min(max(excess / scale, _LEAST_CORRELATION), _MOST_CORRELATION)
