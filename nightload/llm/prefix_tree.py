"""A prefix-tree set similarity join between two bounded-size blocks of sets.

One block is stored in a path-compressed trie over a global element ordering. All sets of the other block probe it
in a single traversal, so the overlap with a prefix is computed once and reused for every set under that prefix. A
probe skips a subtree as soon as its remaining elements, or those of the subtree's sets, cannot reach the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property
from itertools import groupby

import numpy as np

from nightload.llm.shards import run_start_mask

# Edge length is capped at the larger of this value and the parent's depth, so pruning happens early and often.
_FIRST_EDGE = 64


class PackedSets:
    """Sets in CSR layout: set i is ``elements[offsets[i]:offsets[i + 1]]``, small non-negative integers, ascending."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self._elements = elements[offsets[0] : offsets[-1]]
        self._bounds = offsets - offsets[0]
        self._universe = int(elements.max(initial=0)) + 1

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self._elements[self._bounds[number] : self._bounds[number + 1]]

    def overlaps(self, set_ids: np.ndarray, elements: np.ndarray) -> np.ndarray:
        """Return the size of each selected set's intersection with ``elements``, which must be in ascending order."""
        word_indices, masks = _to_bitset(elements[elements < self._universe])
        return np.bitwise_count(self._bits[set_ids[:, None], word_indices] & masks).sum(
            axis=1, dtype=np.int64
        )

    def remaining(self, set_ids: np.ndarray, element: int) -> np.ndarray:
        """Count the elements greater than ``element`` in each selected set."""
        bit_offset = min(element, self._row_bits - 1)
        suffix_starts = np.searchsorted(
            self._places, set_ids * self._row_bits + bit_offset, side="right"
        )
        return self._bounds[set_ids + 1] - suffix_starts

    @property
    def _row_bits(self) -> int:
        return 64 * -(-self._universe // 64)

    @cached_property
    def _places(self) -> np.ndarray:
        return (
            np.repeat(np.arange(len(self)) * self._row_bits, np.diff(self._bounds))
            + self._elements
        )

    @cached_property
    def _bits(self) -> np.ndarray:
        bits = np.zeros((len(self), self._row_bits // 64), np.uint64)
        np.put(bits, *_to_bitset(self._places))
        return bits


def _to_bitset(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ascending bit positions to a sparse bitset: the indices of its 64-bit words and a bitmask for each."""
    word_starts = np.flatnonzero(run_start_mask(positions >> 6))
    return positions[word_starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (positions & 63).astype(np.uint64), word_starts
    )


@dataclass
class _Node:
    edge: np.ndarray
    least_size: int
    most_remaining: int
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A trie of sets. A set's size may exceed its stored length, as elements unique to it can be omitted."""

    def __init__(self, sets: PackedSets, sizes: np.ndarray):
        self._sizes = sizes
        self._root = _Node(np.empty(0, np.int64), 0, 0)
        paths = [sets[set_id] for set_id in range(len(sets))]
        sorted_ids = sorted(
            range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )
        stack = [(self._root, 0, sorted_ids)]
        while stack:
            node, depth, set_ids = stack.pop()
            node.ending = [set_id for set_id in set_ids if len(paths[set_id]) == depth]
            for _, branch in groupby(
                set_ids[len(node.ending) :], key=lambda set_id: paths[set_id][depth]
            ):
                subtree_ids = list(branch)
                edge = _common_prefix(
                    *(
                        paths[subtree_ids[i]][depth : depth + max(depth, _FIRST_EDGE)]
                        for i in (0, -1)
                    )
                )
                max_length = max(len(paths[set_id]) for set_id in subtree_ids)
                node.children.append(
                    _Node(
                        edge, sizes[subtree_ids].min(), max_length - depth - len(edge)
                    )
                )
                stack.append((node.children[-1], depth + len(edge), subtree_ids))

    def join(
        self, probes: PackedSets, sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set ids, each with the ids of the probes whose Jaccard similarity is at least ``threshold``."""
        numerator, denominator = threshold.as_integer_ratio()

        def meets_threshold(
            overlaps: np.ndarray, probe_ids: np.ndarray, stored_size: int
        ) -> np.ndarray:
            return (denominator + numerator) * overlaps >= numerator * (
                sizes[probe_ids] + stored_size
            )

        stack = [(child, np.arange(len(probes)), 0) for child in self._root.children]
        while stack:
            node, active_ids, overlaps = stack.pop()
            overlaps = overlaps + probes.overlaps(active_ids, node.edge)
            max_overlaps = overlaps + np.minimum(
                probes.remaining(active_ids, node.edge[-1]), node.most_remaining
            )
            can_match = meets_threshold(max_overlaps, active_ids, node.least_size)
            if can_match.any():
                active_ids, overlaps = active_ids[can_match], overlaps[can_match]
                yield from (
                    (
                        set_id,
                        active_ids[
                            meets_threshold(overlaps, active_ids, self._sizes[set_id])
                        ],
                    )
                    for set_id in node.ending
                )
                stack += [(child, active_ids, overlaps) for child in node.children]


def _common_prefix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return first[: mismatches[0] if len(mismatches) else length]
