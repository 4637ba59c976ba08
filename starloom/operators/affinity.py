"""Product similarity by shared reviewers, and detection of coordinated reviewers.

All results are exact: highly active reviewers and popular products are never dropped. Results are computed on the
groups from ``plans.overlap``, without expanding them into all the pairs they represent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, sqrt, struct

from starloom.functions.dates import utc_epoch_day
from starloom.operators.prepare import filter_dated_reviews, signed
from starloom.plans.components import connected_components
from starloom.plans.overlap import SetOverlaps
from starloom.plans.ranking import top_per_group
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join

# Size limits for directly pairing a reviewer's products, and reviewers with the same product, rating and day.
ORDINARY_PRODUCTS_PER_REVIEWER = 64
ORDINARY_REVIEWERS_PER_DAY = 16

_SIMILARITY_PLACES = 6


def _audience_overlaps(
    reviews: DataFrame, min_shared: int, ordinary: int
) -> SetOverlaps:
    memberships = (
        signed(reviews)
        .select(col("asin").alias("set"), col("reviewerID").alias("element"))
        .distinct()
    )
    return SetOverlaps(memberships, min_shared, ordinary, by_size=True)


def _activity_overlaps(
    reviews: DataFrame, min_products: int, ordinary: int
) -> SetOverlaps:
    rating_events = filter_dated_reviews(signed(reviews)).select(
        col("reviewerID").alias("set"),
        struct("asin", "overall", utc_epoch_day().alias("day")).alias("element"),
        col("asin").alias("unit"),
    )
    return SetOverlaps(rating_events.distinct(), min_products, ordinary)


def _find_set_components(overlaps: SetOverlaps, min_cosine: float = 0.0) -> DataFrame:
    """Return each linked set as ``node``, with its ``component``, component ``size`` and degree (``partners``)."""
    links = materialize(overlaps.links(min_cosine), "group-links")
    first_sets = overlaps.groups.select("group", "first_set")
    linked_groups = (
        links.groupBy("group")
        .agg(F.sum("partners").alias("partners"))
        .join(first_sets, "group")
    )
    hot_keys = find_hot_keys(overlaps.groups, ["group"], "member_count")
    members = materialize(
        skew_aware_join(overlaps.members, linked_groups, ["group"], hot=hot_keys),
        "linked-sets",
    )
    # All members of a linked group have the same neighbors, so they share a component with the group's first set.
    group_edges = skew_aware_join(
        skew_aware_join(links, first_sets, ["group"]),
        first_sets.toDF("other_group", "set"),
        ["other_group"],
    )
    components = connected_components(
        group_edges.select("first_set", "set").union(members.select("first_set", "set"))
    )
    return components.join(
        members.groupBy(col("set").alias("node")).agg(
            F.sum("partners").alias("partners")
        ),
        "node",
    )


def _cosine_similarity() -> Column:
    return col("shared") / sqrt(col("size").cast("double") * col("other_size"))


def _select_most_similar(pairs: DataFrame, group_key: str, limit: int) -> DataFrame:
    scored_pairs = pairs.withColumn(
        "closeness", F.round(_cosine_similarity(), _SIMILARITY_PLACES)
    )
    return top_per_group(
        scored_pairs,
        [group_key],
        [desc("closeness"), desc("shared"), asc("other_set")],
        limit,
    )


def similar_products(
    reviews: DataFrame,
    limit: int = 10,
    min_shared: int = 2,
    ordinary: int = ORDINARY_PRODUCTS_PER_REVIEWER,
) -> DataFrame:
    """Return each product's most similar products, ranked by the cosine similarity of their reviewer sets."""
    overlaps = _audience_overlaps(reviews, min_shared, ordinary)
    members = materialize(overlaps.members, "members")
    # Similarities within this tolerance may tie after rounding.
    group_pairs = materialize(
        overlaps.closest(limit, slack=2 * 10.0**-_SIMILARITY_PLACES), "close-groups"
    )
    # Members of a group have the same neighbors. Keep one extra candidate, since one may be a self-match.
    top_members = top_per_group(members, ["group"], [asc("set")], limit + 1).drop(
        "rank"
    )
    candidates = skew_aware_join(
        group_pairs, top_members.toDF("other_group", "other_set"), ["other_group"]
    )
    pairs = (
        skew_aware_join(
            members, _select_most_similar(candidates, "group", limit + 1), ["group"]
        )
        .filter(col("set") != col("other_set"))
        .groupBy("set", "other_set", "size", "other_size")
        .agg(F.max("shared").alias("shared"))
    )
    return _select_most_similar(pairs, "set", limit).select(
        col("set").alias("asin"),
        "rank",
        col("other_set").alias("similar_asin"),
        col("shared").alias("shared_reviewers"),
        _cosine_similarity().alias("similarity"),
    )


def find_product_families(
    reviews: DataFrame,
    min_shared: int = 2,
    min_similarity: float = 0.2,
    ordinary: int = ORDINARY_PRODUCTS_PER_REVIEWER,
) -> DataFrame:
    """Cluster products into families, such as a series and its accessories, using connected components.

    Two products are linked if they share at least ``min_shared`` reviewers and have a cosine similarity of at least
    ``min_similarity``. The family ID is its smallest product ID. An unlinked product forms a family of size 1.
    """
    families = _find_set_components(
        _audience_overlaps(reviews, min_shared, ordinary), min_similarity
    )
    products = signed(reviews).select("asin").distinct()
    return products.join(
        families.withColumnRenamed("node", "asin"), "asin", "left"
    ).select(
        "asin",
        coalesce("component", "asin").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
    )


def reviewer_rings(
    reviews: DataFrame,
    min_products: int = 3,
    ordinary: int = ORDINARY_REVIEWERS_PER_DAY,
) -> DataFrame:
    """Find groups of reviewers who repeatedly give the same products the same rating on the same UTC day.

    Two reviewers are linked if they match on at least ``min_products`` distinct products. A ring is a connected
    component, identified by its smallest reviewer ID. ``link_count`` is a member's number of direct links.
    """
    rings = _find_set_components(_activity_overlaps(reviews, min_products, ordinary))
    return rings.toDF("reviewerID", "ring_id", "ring_size", "link_count")


def ring_acts(
    reviews: DataFrame,
    min_products: int = 3,
    ordinary: int = ORDINARY_REVIEWERS_PER_DAY,
) -> DataFrame:
    """Return the ``reviewerID``, ``asin``, ``overall`` and UTC ``day`` of ratings matched by a directly linked reviewer."""
    shared_events = _activity_overlaps(
        reviews, min_products, ordinary
    ).shared_memberships()
    return shared_events.select(col("set").alias("reviewerID"), "element.*")
