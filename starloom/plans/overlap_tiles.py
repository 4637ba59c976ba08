"""Per-tile reducers for the overlap join. Each compares two blocks of groups and emits only the required rows."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

_COLUMN_BATCH_SIZE = 2_048

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def meets_min_cosine(
    overlap: Column | np.ndarray, size_product: Column | np.ndarray, min_cosine: float
) -> Column | np.ndarray:
    """Check whether cosine similarity is at least ``min_cosine``. Avoiding the square root keeps ties exact."""
    return (
        (overlap * (1 / min_cosine)) ** 2 >= size_product
        if min_cosine
        else overlap >= 0
    )


def closest(min_shared: int, places: int, slack: float, table: pa.Table) -> pa.Table:
    """Return each group's neighbors in this tile that could rank in its global top ``places``."""
    tile = _Tile(table, min_shared)
    a, b, overlap, is_canonical = tile.both_ways(
        tile.overlapping, tile.shared, tile.first_meeting()
    )
    cosine = overlap / np.sqrt(tile.sizes[a] * tile.sizes[b])
    order = np.lexsort((tile.set_order[b], -overlap, -cosine, a))
    a, b, overlap, is_canonical, cosine = (
        values[order] for values in (a, b, overlap, is_canonical, cosine)
    )
    cutoff_index = (
        np.minimum(a.searchsorted(a) + max(places, 1), a.searchsorted(a, "right")) - 1
    )
    tie_keys = np.column_stack([a, overlap, tile.sizes[b]])
    is_excess_tie = (np.arange(len(a)) >= places) & (
        tie_keys == np.roll(tie_keys, places, axis=0)
    ).all(axis=1)
    keep_mask = (cosine >= cosine[cutoff_index] - slack) & ~is_excess_tie & is_canonical
    columns = (tile.groups[a], tile.sizes[a], tile.groups[b], tile.sizes[b], overlap)
    names = ["group", "size", "other_group", "other_size", "shared"]
    return pa.table([values[keep_mask].astype(np.int64) for values in columns], names)


def links(min_shared: int, min_cosine: float, table: pa.Table) -> pa.Table:
    """Return each linked group's local component root and the number of linked sets that only this tile counts."""
    tile = _Tile(table, min_shared)
    size_products = np.outer(tile.sizes[tile.left], tile.sizes[tile.right])
    is_linked = tile.overlapping & meets_min_cosine(
        tile.shared.astype(float), size_products, min_cosine
    )
    a, b, is_counted = tile.both_ways(
        is_linked, tile.first_meeting() & (tile.shared_units(tile.above) < min_shared)
    )
    neighbor_counts = np.bincount(
        a, tile.member_counts[b] * is_counted, len(tile.groups)
    ).astype(np.int64)
    root = np.arange(len(tile.groups))
    rows = np.unique(a)
    while (root[a] != root[b]).any():
        np.minimum.at(root, root[a], root[b])
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {
            "group": tile.groups[rows],
            "other_group": tile.groups[root[rows]],
            "partners": neighbor_counts[rows],
        }
    )


def shared_elements(min_shared: int, table: pa.Table) -> pa.Table:
    """Return the elements each group shares with a neighbor, for the pairs that have this as their canonical tile."""
    tile = _Tile(table, min_shared)
    adjacency = np.zeros((len(tile.groups),) * 2, np.float32)
    adjacency[tile.both_ways(tile.overlapping & tile.first_meeting())] = 1
    matches = [np.empty((2, 0), np.int64)]
    for elements, incidence in tile.matrices(np.ones(len(tile.element), bool)):
        rows, columns = np.nonzero(incidence * (adjacency @ incidence))
        matches.append(np.stack([tile.groups[rows], elements[columns]]))
    return pa.table(list(np.hstack(matches)), ["group", "element"])


class _Tile:
    """The memberships of two blocks of groups that share a pivot element, and the overlap of each cross-block pair."""

    def __init__(self, table: pa.Table, min_shared: int):
        table = (
            table.sort_by("set")
            .append_column("order", pa.array(np.arange(len(table))))
            .sort_by("block")
        )
        self.groups, self.member_counts, self.set_order, blocks = (
            table[name].to_numpy()
            for name in ("group", "member_count", "order", "block")
        )
        self.sizes = table["size"].to_numpy().astype(float)
        self._pivot, low, high = (
            table[name][0].as_py() for name in ("element", "low_block", "high_block")
        )
        self.left = np.flatnonzero(blocks == low)
        self.right = np.flatnonzero(blocks == high)

        memberships = table["held"].combine_chunks()
        fields = [
            np.asarray(field)
            for field in (
                *memberships.flatten().flatten(),
                memberships.value_parent_indices(),
            )
        ]
        _, index, frequencies = np.unique(
            fields[0], return_inverse=True, return_counts=True
        )
        self.element, self._unit, self.above, self._row = (
            field[frequencies[index] > 1] for field in fields
        )
        self.shared = self.shared_units(np.ones(len(self.element), bool))
        self.overlapping = (self.shared >= min_shared) & (
            self.left[:, None] < self.right
        )

    def shared_units(self, mask: np.ndarray) -> np.ndarray:
        """Count the distinct units in which each pair shares an element, using the memberships selected by ``mask``."""
        units, index = np.unique(self._unit, return_inverse=True)
        unit_group_keys, counts = np.unique(
            (index * len(self.groups) + self._row)[mask], return_counts=True
        )
        repeated_units = units[
            np.unique(unit_group_keys[counts > 1] // len(self.groups))
        ]
        base_overlap = self._shared_elements(
            mask & ~np.isin(self._unit, repeated_units)
        )
        return sum(
            (
                self._shared_elements(mask & (self._unit == unit)) > 0
                for unit in repeated_units
            ),
            base_overlap,
        )

    def first_meeting(self) -> np.ndarray:
        """Return a mask of the pairs whose smallest shared element in this tier is the pivot.

        This holds in exactly one tile, the pair's canonical tile, so it deduplicates pairs across tiles.
        """
        return self._shared_elements(~self.above & (self.element < self._pivot)) == 0

    def both_ways(
        self, pair_mask: np.ndarray, *matrices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices of each selected pair in both directions, with its entries in ``matrices``."""
        i, j = np.nonzero(pair_mask)
        a, b = self.left[i], self.right[j]
        return (
            np.r_[a, b],
            np.r_[b, a],
            *(np.tile(matrix[i, j], 2) for matrix in matrices),
        )

    def matrices(self, mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the memberships selected by ``mask`` as batches of elements and group-by-element incidence matrices."""
        elements, columns = np.unique(self.element[mask], return_inverse=True)
        for start in range(0, len(elements), _COLUMN_BATCH_SIZE):
            batch = elements[start : start + _COLUMN_BATCH_SIZE]
            in_batch = columns - columns % _COLUMN_BATCH_SIZE == start
            incidence = np.zeros((len(self.groups), len(batch)), np.float32)
            incidence[self._row[mask][in_batch], columns[in_batch] - start] = 1
            yield batch, incidence

    def _shared_elements(self, mask: np.ndarray) -> np.ndarray:
        zeros = np.zeros((len(self.left), len(self.right)), np.float32)
        return sum(
            (
                incidence[self.left] @ incidence[self.right].T
                for _, incidence in self.matrices(mask)
            ),
            zeros,
        )
