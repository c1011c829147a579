"""Highest-scoring path through a chain of transfer matrices in the (max, +) semiring."""

from collections.abc import Sequence

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the associative max-plus product: the best score per start state and end state."""
    return (left[:, :, None] + right).max(axis=1)


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each matrix boundary on the best path that starts and ends in state 0.

    Adjacent matrices are multiplied pairwise in a tree reduction. A top-down traceback then
    recovers the middle state of each product from its start and end states.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        unpaired = level[-1:] * (len(level) % 2)
        levels.append([*map(product, level[::2], level[1::2]), *unpaired])
    if levels.pop()[0][0, 0] == -np.inf:
        raise ValueError("no path leads through the matrices")
    states = [0, 0]
    for level in reversed(levels):
        refined_states = []
        for left, right, start_state, end_state in zip(
            level[::2], level[1::2], states, states[1:]
        ):
            refined_states += [
                start_state,
                int(np.argmax(left[start_state] + right[:, end_state])),
            ]
        states = refined_states + states[len(level) // 2 :]
    return states
