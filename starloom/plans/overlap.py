"""Exact set overlap join: find the pairs of sets that share a minimum number of elements, and their overlap.

A self-join on element is quadratic in the number of sets that contain a frequent element. Instead, elements are
bucketed into tiers by frequency (``holders``), and two sets are compared in the tier of a shared element, using only
the elements in that tier and above:

* A set is pruned from a tier if it has fewer than ``min_shared`` elements in that tier and above. An element that
  occurs in nearly all sets and is alone in the top tier therefore generates no pairs, and is only looked up for pairs
  from lower tiers.
* Sets that are identical in a tier and above are deduplicated into one group for that tier. A few frequent elements,
  or any number of duplicate sets, therefore produce only a few groups.
* Element frequency is bounded in the lowest tier, so its pairs are enumerated with a join (``listed``) and their
  number grows linearly with the input.
* In higher tiers, the groups that contain an element are compared in memory, in tiles. A tile emits only each group's
  nearest neighbors, or one edge per group, so the full list of pairs is never shuffled or materialized.
* A group with more than ``MOST_IN_A_ROW`` frequent elements is too large for a tile row. Such groups are rare, and
  their pairs are also enumerated with a join.

No element, set or link is dropped.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from starloom.plans import overlap_tiles
from starloom.plans.scratch import materialize, materialized
from starloom.plans.sizes import shuffle_partitions
from starloom.plans.skew import (
    explode_salts,
    find_hot_keys,
    skew_aware_join,
    assign_salt,
)

MOST_IN_A_ROW = 512
GROUPS_PER_BLOCK = 1_024

_TIER_GROWTH = 4
_GROUP = ("group", "size", "member_count")


class SetOverlaps:
    """Find sets that share at least ``min_shared`` elements, grouping sets that are identical in a tier and above.

    ``memberships`` must have distinct rows of ``set`` and ``element``. If it also has a ``unit`` column, shared
    elements of the same unit count once. ``lowest_tier_holders`` affects only performance. ``by_size`` also groups sets
    by ``size``, which is required for cosine similarity.

    ``members`` maps each ``group`` to its ``set`` values; a set belongs to at most one group per tier. ``groups`` holds
    each ``group``'s ``size``, ``member_count`` and ``first_set``.
    """

    def __init__(
        self,
        memberships: DataFrame,
        min_shared: int,
        lowest_tier_holders: int,
        by_size: bool = False,
    ):
        self.min_shared = min_shared
        self._shared_units = (
            count_distinct("unit") if "unit" in memberships.columns else count("*")
        )
        signature = [
            "tier",
            "size",
            "units",
            "units_above",
            "elements",
            "digest_1",
            "digest_2",
        ]
        with materialized(memberships, "memberships") as memberships:
            self._elements = _index_shared_elements(memberships)
            self._tiered = materialize(
                _with_tiers(memberships, self._elements, lowest_tier_holders), "tiers"
            )
            set_tiers = self._views()
            sizes = memberships.groupBy("set").agg(count("*").alias("size"))
            set_tiers = materialize(
                (
                    set_tiers.join(sizes, "set")
                    if by_size
                    else set_tiers.withColumn("size", lit(1))
                ),
                "views",
            )
        groups = set_tiers.groupBy(*signature).agg(
            F.min("set").alias("first_set"), count("*").alias("member_count")
        )
        self.groups = materialize(
            groups.withColumn("group", monotonically_increasing_id()), "groups"
        )
        hot_groups = find_hot_keys(self.groups, signature, "member_count")
        members = skew_aware_join(
            set_tiers,
            self.groups.select(*signature, "group"),
            signature,
            hot=hot_groups,
        )
        self.members = members.select("group", "set")

        # Use each group's first set as the representative of all its members.
        is_enumerated = ((col("tier") == 0) | (col("elements") > MOST_IN_A_ROW)).alias(
            "listed"
        )
        representatives = self.groups.select(
            *_GROUP,
            col("first_set").alias("set"),
            col("tier").alias("group_tier"),
            "units_above",
            is_enumerated,
        )
        group_elements = skew_aware_join(self._tiered, representatives, ["set"]).filter(
            col("tier") >= col("group_tier")
        )
        group_elements = group_elements.withColumn(
            "above", col("tier") > col("group_tier")
        ).drop("tier", "group_tier")
        self._holdings = materialize(group_elements, "holdings")

    def closest(self, places: int, slack: float) -> DataFrame:
        """Return nearest-neighbor candidates: ``group``, ``other_group``, their sizes and ``shared``.

        ``shared`` is a lower bound on the overlap between sets of the two groups. For each set, all neighbors within
        ``slack`` of its top ``places`` cosine similarities are included with their exact overlap. Ties on overlap and
        size are broken by the smallest set ID.
        """
        columns = ("group", "size", "other_group", "other_size", "shared")
        schema = ", ".join(f"{name} long" for name in columns)
        tiled = self._from_tiles(
            partial(overlap_tiles.closest, self.min_shared, places, slack), schema
        )
        return self._listed_pairs().select(*columns).union(tiled)

    def links(self, min_cosine: float = 0.0) -> DataFrame:
        """Return (``group``, ``other_group``) edges with the same connected components as the full overlap graph.

        Without ``min_cosine``, summing ``partners`` over a set's groups gives the number of sets it overlaps with.
        """
        # Count each pair once, in the only tier where it meets the threshold but would not with higher tiers alone.
        is_counted = (col("shared_above") < self.min_shared).cast("int")
        neighbor_count = col("other_member_count") - (
            col("group") == col("other_group")
        ).cast("int")
        size_product = col("size").cast("double") * col("other_size")
        enumerated = self._listed_pairs().filter(
            overlap_tiles.meets_min_cosine(col("shared"), size_product, min_cosine)
        )
        schema = "group long, other_group long, partners long"
        tiled = self._from_tiles(
            partial(overlap_tiles.links, self.min_shared, min_cosine), schema
        )
        return enumerated.select(
            "group", "other_group", (neighbor_count * is_counted).alias("partners")
        ).union(tiled)

    def shared_memberships(self) -> DataFrame:
        """Return the (``set``, ``element``) rows whose element is shared with a set that meets ``min_shared``."""
        group_elements = self._holdings.select("group", "element")
        pairs = self._pairs_between().select("group", "other_group")
        probes = skew_aware_join(pairs, group_elements, ["group"])
        lookup = group_elements.toDF("other_group", "element")
        matches = skew_aware_join(
            probes, lookup, lookup.columns, hot=find_hot_keys(pairs, ["other_group"])
        )
        intra_group = self._holdings.filter(col("member_count") > 1).select(
            "group", "element"
        )
        tiled = self._from_tiles(
            partial(overlap_tiles.shared_elements, self.min_shared),
            "group long, element long",
        )
        shared = tiled.union(intra_group).union(
            matches.select(explode(array("group", "other_group")), "element")
        )
        by_set = skew_aware_join(
            self.members, materialize(shared.distinct(), "shared-elements"), ["group"]
        )
        element_ids = by_set.select("set", col("element").alias("number")).distinct()
        hot_elements = find_hot_keys(self._elements, ["number"], "holders")
        return skew_aware_join(
            element_ids, self._elements, ["number"], hot=hot_elements
        ).select("set", "element")

    def _views(self) -> DataFrame:
        """Return, per set and eligible tier, the count and 128-bit digest of its elements in that tier and above."""
        digests = {
            f"digest_{seed}": bit_xor(xxhash64(lit(seed), "element")) for seed in (1, 2)
        }
        aggregates = {
            "own_units": self._shared_units,
            "elements": count("*"),
            **digests,
        }
        cumulative_window = Window.partitionBy("set").orderBy(desc("tier"))
        return (
            self._tiered.groupBy("set", "tier")
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .withColumns(
                {name: bit_xor(name).over(cumulative_window) for name in digests}
            )
            .withColumn("elements", F.sum("elements").over(cumulative_window))
            .withColumn("units", F.sum("own_units").over(cumulative_window))
            .withColumn("units_above", col("units") - col("own_units"))
            .filter(col("units") >= self.min_shared)
            .drop("own_units")
        )

    def _listed_pairs(self) -> DataFrame:
        """Return the pairs not covered by tiles, in both directions, plus a self-pair for each multi-set group."""
        pairs = self._pairs_between()
        reversed_pairs = pairs.select(
            *pairs.columns[3:6], *_GROUP, "shared", "shared_above"
        )
        self_pairs = self.groups.filter(col("member_count") > 1).select(
            *_GROUP, *_GROUP, "units", "units_above"
        )
        return pairs.union(reversed_pairs).union(self_pairs)

    def _pairs_between(self) -> DataFrame:
        """Return one row per overlapping pair that includes a ``listed`` group.

        The group with fewer elements comes first and is the probe side of the lookup.
        """
        pair_keys = ["group", "other_group"]
        other_cols = [f"other_{name}" for name in _GROUP]
        same_tier = self._holdings.filter(~col("above"))
        higher_tiers = self._holdings.filter("above")
        salt_count = ceil(col("holders") / GROUPS_PER_BLOCK).cast("int")
        right = same_tier.filter("listed").select(
            "element", explode_salts(salt_count), *_GROUP, "units_above"
        )
        is_canonical_order = struct("units_above", "group") < struct(
            col("other_above").alias("units_above"), col("other_group").alias("group")
        )
        candidates = (
            same_tier.withColumn("slice", assign_salt(salt_count, "group"))
            .join(
                right.toDF("element", "slice", *other_cols, "other_above").hint(
                    "merge"
                ),
                ["element", "slice"],
            )
            .filter(~col("listed") | is_canonical_order)
            .groupBy(*_GROUP, *other_cols, "units_above")
            .agg(self._shared_units.alias("shared_in_tier"))
            .filter(col("shared_in_tier") + col("units_above") >= self.min_shared)
        )
        with materialized(candidates, "candidates") as candidates:
            pending_pairs = candidates.filter(col("units_above") > 0).select(*pair_keys)
            lookup = higher_tiers.select(col("group").alias("other_group"), "element")
            probes = skew_aware_join(
                pending_pairs,
                higher_tiers.select("group", "element", "unit"),
                ["group"],
            )
            matches = skew_aware_join(
                probes,
                lookup,
                lookup.columns,
                hot=find_hot_keys(pending_pairs, ["other_group"]),
            )
            pair_counts = candidates.join(
                matches.groupBy(*pair_keys).agg(self._shared_units.alias("found")),
                pair_keys,
                "left",
            )
            overlap = (col("shared_in_tier") + zeroifnull("found")).alias("shared")
            pairs = pair_counts.select(
                *_GROUP, *other_cols, overlap, zeroifnull("found").alias("shared_above")
            )
            return materialize(
                pairs.filter(col("shared") >= self.min_shared), "listed-pairs"
            )

    def _from_tiles(
        self, reduce_tile: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Split each element's non-``listed`` groups into blocks and apply ``reduce_tile`` to every pair of blocks."""
        group_elements = self._holdings.filter(~col("listed"))
        element_counts = (
            group_elements.filter(~col("above"))
            .groupBy("element")
            .count()
            .filter(col("count") > 1)
        )
        rows = group_elements.groupBy(*_GROUP, "set").agg(
            collect_list(struct("element", "unit", "above")).alias("held")
        )
        rows = rows.withColumn(
            "element",
            explode(F.filter("held", lambda entry: ~entry["above"])["element"]),
        )
        num_blocks = ceil(col("count") / GROUPS_PER_BLOCK).cast("int")
        tile_keys = ("element", "low_block", "high_block")
        return (
            skew_aware_join(
                rows,
                element_counts,
                ["element"],
                hot=find_hot_keys(element_counts, ["element"], "count"),
            )
            .withColumn("block", assign_salt(num_blocks, "group"))
            .withColumn("other", explode_salts(num_blocks))
            .withColumns(
                {
                    "low_block": least("block", "other"),
                    "high_block": greatest("block", "other"),
                }
            )
            # Tiles are small but compute-heavy, so AQE must not coalesce partitions based on their size.
            .repartition(shuffle_partitions(rows), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(lambda table: reduce_tile(table), schema)
        )


def _index_shared_elements(memberships: DataFrame) -> DataFrame:
    """Return the elements that occur in multiple sets, with their frequency (``holders``) and an ID (``number``)."""
    elements = memberships.groupBy(*memberships.drop("set").columns).agg(
        count("*").alias("holders")
    )
    return materialize(
        elements.filter("holders > 1").withColumn(
            "number", monotonically_increasing_id()
        ),
        "elements",
    )


def _with_tiers(
    memberships: DataFrame, elements: DataFrame, lowest_tier_holders: int
) -> DataFrame:
    """Join memberships to ``elements``, encode ``element`` and ``unit`` as IDs, and add ``holders`` and ``tier``."""
    frequency, unit = col("holders"), col("number")
    if "unit" in elements.columns:
        # Assign all elements of a unit to the same tier so that unit counts are additive across tiers.
        frequency, unit = (
            F.max(value).over(Window.partitionBy("unit")) for value in (frequency, unit)
        )
    tiers = elements.select(
        "element",
        "number",
        unit.alias("unit"),
        "holders",
        _compute_tier(frequency / lowest_tier_holders),
    )
    joined = skew_aware_join(
        memberships.drop("unit"),
        tiers,
        ["element"],
        hot=find_hot_keys(elements, ["element"], "holders"),
    )
    return joined.select(
        "set", col("number").alias("element"), "unit", "holders", "tier"
    )


def _compute_tier(frequency_ratio: Column) -> Column:
    return (
        greatest(ceil(log(float(_TIER_GROWTH), frequency_ratio)), lit(0))
        .cast("int")
        .alias("tier")
    )
