"""Suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016), without recursion or renaming.

The Lyndon prefix of a suffix extends to the next smaller suffix. Phase 1 sorts the suffixes into groups with equal
Lyndon prefixes. It starts by grouping on the first symbol and processes the groups in descending order. By the time a
group is processed, its prefix is complete. That prefix is appended to the prefix of each member's previous smaller
suffix, which moves that suffix into a new group at the top of its old one. Phase 2 processes the groups in ascending
order. Members of a group differ only in what follows their prefix: a smaller suffix whose rank is already known.

Consecutive groups whose members do not point to each other are independent, so each step processes a batch of them.
For typical text, millions of symbols then take only thousands of vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from spendsieve.llm.arrays import run_start_mask, lengths_to_offsets

MIN_LOOKAHEAD = 64


class _Step(NamedTuple):
    """Finalized groups starting at slot ``low``, with their members, partial sort keys and next smaller suffixes."""

    low: int
    members: np.ndarray
    keys: np.ndarray
    next_smaller: np.ndarray


class _Grouping:
    """Phase 1 state: suffixes partitioned into groups.

    ``order`` maps slots to suffixes. A group is a range of slots whose id is its first slot and whose exclusive end is
    ``end[id]``.

    ``before`` and ``after`` form a doubly linked list of unprocessed suffixes. All larger groups are already unlinked,
    so a member of the top group links either to another member or to its previous or next smaller suffix.
    """

    def __init__(self, symbols: np.ndarray):
        num_symbols = len(symbols)
        bucket_offsets = lengths_to_offsets(np.bincount(symbols))
        self.separators = int(bucket_offsets[1])
        self.order = np.argsort(symbols, kind="stable")
        self.slot = np.empty(num_symbols, np.int64)
        self.slot[self.order] = np.arange(num_symbols)
        self.group = np.where(symbols == 0, self.slot, bucket_offsets[symbols])
        self.end = np.arange(1, num_symbols + 1)
        self.end[self.separators :] = bucket_offsets[1:][
            symbols[self.order[self.separators :]]
        ]
        self.before = np.arange(-1, num_symbols - 1)
        self.after = np.arange(1, num_symbols + 1)

    def independent_from(self, top: int, lookahead: int) -> int:
        """Return a slot ``low`` such that ``[low, top)`` holds only whole groups, with no links between them."""
        low = self.group[self.order[top - 1]]
        if top - low >= lookahead:
            return low
        low = self.end[
            self.group[self.order[max(top - lookahead, self.separators) - 1]]
        ]
        members = self.order[low:top]
        groups = self.group[members]
        prev_groups = self.group[self.before[members]]
        next_groups = self.group[self.after[members]]
        max_linked_group = np.maximum(
            prev_groups * (prev_groups < groups), next_groups * (next_groups < groups)
        ).max()
        return max(low, self.end[max_linked_group])

    def finish(self, low: int, top: int) -> _Step:
        """Unlink the groups in ``[low, top)`` and append their prefixes to those of their previous smaller suffixes."""
        members = np.sort(self.order[low:top])
        # Members that are adjacent in the linked list repeat the same prefix and share both smaller suffixes.
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = self.after[members[:-1]] != members[1:]
        (bounds,) = is_boundary.nonzero()
        heads, tails = bounds[:-1], bounds[1:] - 1
        previous_smaller = self.before[members[heads]]
        next_smaller = self.after[members[tails]]
        self.after[previous_smaller], self.before[next_smaller] = (
            next_smaller,
            previous_smaller,
        )

        # Suffixes with more repeats of a prefix sort higher, and a group has at least as many slots as repeats.
        run_idx = is_boundary[:-1].cumsum() - 1
        keys = self.group[members] + tails[run_idx] - np.arange(len(members))
        self._promote(previous_smaller, keys[heads])
        return _Step(
            low,
            members.astype(np.int32),
            keys.astype(np.int32),
            next_smaller[run_idx].astype(np.int32),
        )

    def _promote(self, suffixes: np.ndarray, prefix_keys: np.ndarray) -> None:
        """Move the suffixes to the top of their groups, creating one new group per appended prefix, in key order."""
        old_groups = self.group[suffixes]
        keys = old_groups * len(self.order) + prefix_keys
        sort_idx = keys.argsort()
        suffixes = suffixes[sort_idx]
        old_groups = old_groups[sort_idx]
        keys = keys[sort_idx]
        targets = (
            self.end[old_groups]
            - old_groups.searchsorted(old_groups, "right")
            + np.arange(len(old_groups))
        )
        split_points = targets[old_groups.searchsorted(old_groups)]

        sources = self.slot[suffixes]
        self.order[sources] = -1
        displaced = self.order[targets]
        displaced = displaced[displaced >= 0]
        free_slots = sources[sources < split_points]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[suffixes] = suffixes, targets

        new_groups = np.maximum.accumulate(targets * run_start_mask(keys))
        self.end[old_groups] = np.maximum(split_points, old_groups + 1)
        self.group[suffixes], self.end[new_groups] = (
            new_groups,
            targets[keys.searchsorted(keys, "right") - 1] + 1,
        )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in ascending lexicographic order.

    Symbols are small non-negative integers. 0 is a separator, and the input must start and end with one. Separators
    are treated as distinct and ordered by position, so comparisons never continue past a separator.
    """
    grouping = _Grouping(symbols)
    steps = []
    top = len(symbols)
    lookahead = MIN_LOOKAHEAD
    while top > grouping.separators:
        low = grouping.independent_from(top, lookahead)
        steps.append(grouping.finish(low, top))
        top, lookahead = low, max(MIN_LOOKAHEAD, lookahead // 2 + top - low)

    order, slot = grouping.order, grouping.slot
    for low, members, keys, next_smaller in reversed(steps):
        sorted_members = members[
            (keys.astype(np.int64) * len(order) + slot[next_smaller]).argsort()
        ]
        order[low : low + len(sorted_members)], slot[sorted_members] = (
            sorted_members,
            np.arange(low, low + len(sorted_members)),
        )
    return order
