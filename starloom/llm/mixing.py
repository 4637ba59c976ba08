"""Mix sources to target weights using the cube method of balanced sampling (Deville and Tillé, 2004).

If a source's target is r times its size, each document gets floor(r) copies, plus one with probability r - floor(r).
The flight phase moves these inclusion probabilities in a random walk through the null space of two constraints, the
source's expected token and document counts, until nearly all are 0 or 1. To scale to any source size, it runs on
bounded blocks and merges their undecided documents into new blocks. The landing phase rounds each source's last few.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.selection import filter_by_decisions
from starloom.llm.texts import text_or_empty, word_count
from starloom.plans.ranking import rank_all
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join

BLOCK_SIZE = 1_024
LANDING_SIZE = 10

_DECIDED_WITHIN = 1e-9

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The key None matches a null source."""
    weight_exprs = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*weight_exprs, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_idx = pmod(col("rank") - 1, lit(len(weights))).cast("int")
        ranked_df = rank_all(sources_df, [col("source").asc_nulls_last()])
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        ).drop("rank")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 2,
    size: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and sampled size (``taken``).

    The budget, ``budget_share`` times the corpus size, is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. ``size`` defaults to the word count but can
    be another column, such as a token count. Excluding oversized documents, each source's document count is within one
    of its expected value, and its sampled size is as close to the target as the landing phase allows. Sampling depends
    only on ``seed`` and row content, so it is deterministic across reruns and task retries.

    A null text or size counts as size 0, and null sources form their own group. Rows with the same id, text, source and
    size count as a single document and all get the same result.
    """
    size = (
        word_count(text_or_empty(text_column))
        if size is None
        else coalesce(size.cast("long"), lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col(source_column).cast("string").alias("name"))
    sampling_hash = xxhash64(lit(seed), id_column, text_or_empty(text_column))
    sizes_df = documents.select(id_column, source_key, size, sampling_hash).toDF(
        "id", "origin", "size", "draw"
    )
    sizes_df = materialize(
        sizes_df.groupBy(*sizes_df.columns).agg(count("*").alias("rows")),
        "document-sizes",
    )

    sources_df = sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources_df = materialize(
        weight_fn(sources_df.withColumn("source", col("origin.name"))), "sources"
    )
    targets_df = _with_targets(sources_df, budget_share, max_repeats).select(
        "origin", "source_size", "documents", "target"
    )
    joined_df = skew_aware_join(
        sizes_df,
        targets_df,
        ["origin"],
        hot=find_hot_keys(sources_df, ["origin"], "documents"),
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    num_blocks = ceil(col("documents") / BLOCK_SIZE)
    max_blocks = sources_df.agg(F.max(num_blocks)).first()[0] or 1
    probs_df = joined_df.withColumns(
        {"whole": floor(rate), "chance": rate - floor(rate), "blocks": num_blocks}
    )
    copies = (col("whole") + col("chance")).cast("int")
    duplicate_idx = explode(sequence(lit(1).cast("long"), "rows"))
    return (
        _draw_balanced_sample(probs_df, max_blocks)
        .withColumn("row", duplicate_idx)
        .select(
            col("id").alias(id_column),
            col("origin.name").alias("source"),
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )
    )


def apply_mix(
    documents: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Repeat each document as many times as ``plan_mix`` specifies, preserving all columns.

    Pass k over the corpus selects documents with at least k copies, which keeps copies far apart in the output. Rows
    that share an id use the highest copy count among them, and each distinct text appears once per pass.
    """
    copies_df = materialize(plan.select(id_column, "copies"), "copies")
    passes = range(1, (copies_df.agg(F.max("copies")).first()[0] or 1) + 1)
    pass_dfs = (
        filter_by_decisions(
            documents, copies_df, col("copies") >= k, id_column, text_column
        )
        for k in passes
    )
    return reduce(DataFrame.union, pass_dfs)


def round_oversized_documents(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Deterministically include or exclude documents larger than the total size their source may drop or sample.

    Sampling these at random could cause an error too large for the other documents to offset. The remaining
    probabilities are rescaled to preserve the expected token count.
    """
    probs = _snap_to_bounds(probs)
    while len(undecided := _undecided_indices(probs)) > LANDING_SIZE:
        longest_idx = undecided[sizes[undecided].argmax()]
        others = undecided[undecided != longest_idx]
        included_size = probs[undecided] @ sizes[undecided]
        excluded_size = (1 - probs[undecided]) @ sizes[undecided]
        if (
            sizes[longest_idx] <= min(included_size, excluded_size)
            or not sizes[others].any()
        ):
            break
        outcome = probs[longest_idx] = float(included_size > excluded_size)
        opposite_probs = np.abs(probs[others] - outcome)
        opposite_probs = np.minimum(
            opposite_probs
            * min(included_size, excluded_size)
            / (opposite_probs @ sizes[others]),
            1,
        )
        probs[others] = _snap_to_bounds(np.abs(opposite_probs - outcome))
    return probs


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most ``LANDING_SIZE`` probabilities, preserving expected values and token and document totals.

    Each step projects the longest undecided document's basis vector onto the null space, so the others offset its
    change, then moves forward or backward along it until a probability reaches 0 or 1. This resolves long documents
    first and leaves short ones for the landing phase.
    """
    probs = _snap_to_bounds(probs)
    while len(undecided := _undecided_indices(probs)) > LANDING_SIZE:
        current_probs = probs[undecided]
        direction = _null_space_direction(sizes[undecided])
        max_forward = _max_step_size(current_probs, direction)
        max_backward = _max_step_size(current_probs, -direction)
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        probs[undecided] = _snap_to_bounds(current_probs + step * direction)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the probabilities that ``run_flight_phase`` left undecided.

    Among roundings that keep the document count within one of its expected value, pick the smallest token error.
    """
    undecided = _undecided_indices(probs)
    roundings = (
        rng.permutation(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    errors = roundings - probs[undecided]
    is_feasible = np.abs(errors.sum(axis=1)) < 1 - 1e-6
    rounded = probs.copy()
    rounded[undecided] = roundings[
        np.where(
            is_feasible, np.abs(errors @ sizes[undecided]).round(6), np.inf
        ).argmin()
    ]
    return rounded


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: redistribute the excess from capped sources by weight."""
    max_size = (col("source_size") * max_repeats).cast("double")
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= max_size
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_size_per_weight = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources_df.withColumn(
                "target", least(col("weight") * size_per_weight, max_size)
            )
        size_per_weight = next_size_per_weight


def _draw_balanced_sample(df: DataFrame, max_blocks: int) -> DataFrame:
    """Round every ``chance`` to 0 or 1, merging blocks at each level. The landing phase runs on a source's last block."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("draw", "ascending"), ("size", "ascending")])
        sizes = block["size"].to_numpy()
        num_blocks = block["blocks"][0].as_py()
        rng = np.random.default_rng(
            [
                num_blocks,
                np.bitwise_xor.reduce(block["draw"].to_numpy().view(np.uint64)),
            ]
        )
        if num_blocks == 1:
            probs = run_landing_phase(
                run_flight_phase(
                    round_oversized_documents(block["chance"].to_numpy(), sizes),
                    sizes,
                    rng,
                ),
                sizes,
                rng,
            )
        else:
            probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    is_decided = col("chance").isin(0.0, 1.0)
    merge_factor = BLOCK_SIZE // LANDING_SIZE
    decided_dfs = []
    while True:
        decided_dfs.append(df.filter(is_decided))
        undecided_df = df.filter(~is_decided).withColumn(
            "block", pmod("draw", "blocks")
        )
        df = materialize(
            undecided_df.groupBy("origin", "block")
            .applyInArrow(sample_block, undecided_df.schema)
            .drop("block"),
            "flight",
        )
        if max_blocks == 1:
            return reduce(DataFrame.unionByName, decided_dfs, df)
        df = df.withColumn("blocks", ceil(col("blocks") / merge_factor))
        max_blocks = math.ceil(max_blocks / merge_factor)


def _null_space_direction(sizes: np.ndarray) -> np.ndarray:
    """Project the longest document's basis vector onto the null space of the two constraints."""
    centered_sizes = sizes - sizes.mean()
    longest_idx = sizes.argmax()
    # If only one document differs in size, its projection is zero, so fall back to the previous document.
    for pivot in (longest_idx, longest_idx - 1):
        direction = -1 / len(sizes) - centered_sizes * (
            centered_sizes[pivot] / (centered_sizes @ centered_sizes or 1)
        )
        direction[pivot] += 1
        if direction[pivot] > _DECIDED_WITHIN:
            break
    return direction


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> float:
    """Return the largest step along ``direction`` that keeps all probabilities in [0, 1]."""
    return 1 / np.maximum(direction / (1 - probs), -direction / probs).max()


def _snap_to_bounds(probs: np.ndarray) -> np.ndarray:
    return np.where(np.abs(probs - 0.5) > 0.5 - _DECIDED_WITHIN, probs > 0.5, probs)


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))
