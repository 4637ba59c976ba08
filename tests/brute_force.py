"""Brute-force reference implementations of the graph analyses, written directly from their definitions."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, permutations
from statistics import fmean

from tests.helpers import SECONDS_PER_DAY


def filter_valid_records(records):
    return [
        r for r in records if None not in (r["asin"], r["overall"], r["reviewerID"])
    ]


def group_by(records, key):
    groups = defaultdict(list)
    for record in filter_valid_records(records):
        groups[record[key]].append(record)
    return groups


def components(edges):
    node_sets = []
    for a, b in edges:
        if a != b:
            to_merge = [nodes for nodes in node_sets if a in nodes or b in nodes]
            node_sets = [nodes for nodes in node_sets if nodes not in to_merge] + [
                {a, b}.union(*to_merge)
            ]
    return node_sets


def reviewers_by_product(records):
    return {
        asin: {r["reviewerID"] for r in rows}
        for asin, rows in group_by(records, "asin").items()
    }


def similar_products(records, limit, places=6):
    reviewer_sets = reviewers_by_product(records)
    result = []
    for asin, reviewers in reviewer_sets.items():
        neighbors = []
        for other_asin, other_reviewers in reviewer_sets.items():
            if (
                other_asin != asin
                and (overlap := len(reviewers & other_reviewers)) >= 2
            ):
                similarity = overlap / math.sqrt(len(reviewers) * len(other_reviewers))
                rounded_similarity = Decimal(repr(similarity)).quantize(
                    Decimal(10) ** -places, ROUND_HALF_UP
                )
                neighbors.append(
                    (
                        (-rounded_similarity, -overlap, other_asin),
                        (other_asin, overlap, similarity),
                    )
                )
        result += [
            (asin, rank, *neighbor)
            for rank, (_, neighbor) in enumerate(sorted(neighbors)[:limit], 1)
        ]
    return result


def product_families(records):
    reviewers = reviewers_by_product(records)
    overlaps = {
        (a, b): len(reviewers[a] & reviewers[b]) for a, b in combinations(reviewers, 2)
    }
    families = components(
        p
        for p, n in overlaps.items()
        if n >= 2 and 25 * n * n >= len(reviewers[p[0]]) * len(reviewers[p[1]])
    )
    families += [{asin} for asin in reviewers.keys() - set().union(*families)]
    return [(asin, min(family), len(family)) for family in families for asin in family]


def reviewer_rings(records):
    dated_records = [r for r in records if r.get("unixReviewTime") is not None]
    events = {
        reviewer: {
            (r["asin"], r["overall"], r["unixReviewTime"] // SECONDS_PER_DAY)
            for r in rows
        }
        for reviewer, rows in group_by(dated_records, "reviewerID").items()
    }
    edges = [
        (a, b)
        for a, b in permutations(events, 2)
        if len({event[0] for event in events[a] & events[b]}) >= 3
    ]
    return [
        (reviewer, min(ring), len(ring), sum(a == reviewer for a, _ in edges))
        for ring in components(edges)
        for reviewer in ring
    ]


def _run_alternating_updates(records, start, product_update, reviewer_update):
    products = group_by(records, "asin")
    reviewers = group_by(records, "reviewerID")
    reviewer_scores = dict.fromkeys(reviewers, start)
    for _ in range(10):
        product_scores = {
            asin: product_update(
                [(r["overall"], reviewer_scores[r["reviewerID"]]) for r in rows]
            )
            for asin, rows in products.items()
        }
        reviewer_scores = {
            reviewer: reviewer_update(
                [(r["overall"], product_scores[r["asin"]]) for r in rows]
            )
            for reviewer, rows in reviewers.items()
        }
    return [
        (asin, len(rows), fmean(r["overall"] for r in rows), product_scores[asin])
        for asin, rows in products.items()
    ]


def debiased_product_ratings(records):
    global_mean = fmean(r["overall"] for r in filter_valid_records(records))

    def fit_bias(ratings):
        return sum(
            rating - global_mean - other_bias for rating, other_bias in ratings
        ) / (len(ratings) + 5)

    return [
        (*stats, global_mean + bias)
        for *stats, bias in _run_alternating_updates(records, 0, fit_bias, fit_bias)
    ]


def trust_weighted_ratings(records):
    def weighted_mean(ratings):
        return sum(rating * trust for rating, trust in ratings) / sum(
            trust for _, trust in ratings
        )

    return _run_alternating_updates(
        records,
        1,
        weighted_mean,
        lambda ratings: 1
        / (1 + fmean((rating - score) ** 2 for rating, score in ratings)),
    )


def ring_acts(records):
    events = defaultdict(set)
    for row in records:
        if None not in (
            row["asin"],
            row["overall"],
            row["reviewerID"],
            row.get("unixReviewTime"),
        ):
            events[row["reviewerID"]].add(
                (row["asin"], row["overall"], row["unixReviewTime"] // 86_400)
            )
    overlaps = ((a, events[a] & events[b]) for a in events for b in events if a != b)
    return list(
        {
            (reviewer, *event)
            for reviewer, shared in overlaps
            if len({event[0] for event in shared}) >= 3
            for event in shared
        }
    )
