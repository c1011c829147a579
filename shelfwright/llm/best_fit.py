"""Best-fit-decreasing bin packing, planned from a histogram of chunk lengths.

Windows (bins) holding the same chunk lengths are interchangeable, so they are tracked as one range.
The plan is equivalent to placing each chunk individually, but its size depends only on the capacity.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Equal-length chunks, from `first_rank`, assigned to consecutive windows, `per_window` each."""

    length: int
    first_rank: int
    pieces: int
    first_window: int
    per_window: int
    first_offset: int


class OpenWindows:
    """Window ranges indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(self._leaves)]

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._runs[free_space].append(windows)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit range for `length` as (free space, windows); None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        windows = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, windows

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(self._largest[2 * node : 2 * node + 2])


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack `counts[length]` chunks of each length, longest first, into windows numbered from 0."""
    open_windows = OpenWindows(capacity)
    num_windows = 0
    for length, count in sorted(counts.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            if best_fit := open_windows.take_tightest(length):
                free_space, windows = best_fit
            else:
                num_new = math.ceil((count - num_placed) / (capacity // length))
                free_space = capacity
                windows = range(num_windows, num_windows + num_new)
                num_windows = num_windows + num_new
            # Adding a chunk reduces a window's free space, so it stays the best fit while more fit.
            per_window = free_space // length
            num_chunks = min(count - num_placed, per_window * len(windows))
            yield Placement(
                length,
                num_placed,
                num_chunks,
                windows.start,
                per_window,
                capacity - free_space,
            )
            num_placed += num_chunks
            num_filled, remainder = divmod(num_chunks, per_window)
            num_used = num_filled + bool(remainder)
            open_windows.add(free_space % length, windows[:num_filled])
            open_windows.add(
                free_space - remainder * length, windows[num_filled:num_used]
            )
            open_windows.add(free_space, windows[num_used:])
