"""Find the token boundaries (byte offsets) shared by two tokenizations of the same texts.

Each token interval is recursively split at the shared boundary nearest its midpoint. Intervals with
no interior shared boundary are the alignment groups. Each recursion level is one vectorized call
over the intervals of all texts in the batch.
"""

import numpy as np


def find_group_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each group's last token in tokenizations A and B, in order.

    The texts are concatenated. ``a_ends`` and ``b_ends`` are the ascending token end offsets, and
    text ``i`` has the A tokens from ``a_bounds[i]`` up to but excluding ``a_bounds[i + 1]``.
    """
    has_tokens = a_bounds[1:] > a_bounds[:-1]
    first = a_bounds[:-1][has_tokens]
    last = a_bounds[1:][has_tokens] - 1
    a_to_b = np.full(len(a_ends), -1)
    a_to_b[last] = np.searchsorted(b_ends, a_ends[last])
    _match_shared_boundaries(a_ends, b_ends, first, last, a_to_b)
    a_indices = np.flatnonzero(a_to_b >= 0)
    return a_indices, a_to_b[a_indices]


def _match_shared_boundaries(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    a_to_b: np.ndarray,
) -> None:
    """Fill ``a_to_b`` with the B token index at each shared boundary inside the A intervals ``first`` to ``last``."""
    splittable = np.flatnonzero(first < last)
    if not len(splittable):
        return
    first, last = first[splittable], last[splittable]
    a_indices, b_indices = _find_boundary_near_midpoint(a_ends, b_ends, first, last)
    matched = np.flatnonzero(a_indices >= 0)
    first = first[matched]
    a_indices = a_indices[matched]
    last = last[matched]
    a_to_b[a_indices] = b_indices[matched]
    _match_shared_boundaries(
        a_ends,
        b_ends,
        np.ravel([first, a_indices + 1], "F"),
        np.ravel([a_indices, last], "F"),
        a_to_b,
    )


def _find_boundary_near_midpoint(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of an interior shared boundary near each midpoint; the A index is -1 if none.

    A end offsets are binary-searched in ``b_ends``, moving outward from the midpoint in windows that double in width.
    """
    midpoint = (first + last - 1) // 2
    b_indices = np.searchsorted(b_ends, a_ends[midpoint])
    a_indices = np.where(b_ends[b_indices] == a_ends[midpoint], midpoint, -1)
    pending, radius = np.flatnonzero(a_indices < 0), 0
    while len(pending := pending[midpoint[pending] + radius < last[pending] - 1]):
        distances = np.arange(radius + 1, 2 * radius + 2)
        search_window = midpoint[pending, None] + np.ravel([distances, -distances], "F")
        a_candidates = np.clip(
            search_window, first[pending, None], last[pending, None] - 1
        )
        b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
        is_shared = b_ends[b_candidates] == a_ends[a_candidates]
        nearest = np.arange(len(pending)), is_shared.argmax(axis=1)
        a_indices[pending], b_indices[pending] = (
            np.where(is_shared[nearest], a_candidates[nearest], -1),
            b_candidates[nearest],
        )
        pending = pending[~is_shared[nearest]]
        radius = distances[-1]
    return a_indices, b_indices
