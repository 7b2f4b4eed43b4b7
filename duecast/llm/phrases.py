"""Content-defined chunking of bytes into phrases, so identical windows split the same way at any position.

Each short segment of the text selects a boundary at its minimum-hash n-gram, as in winnowing (Schleimer,
Wilkerson and Aiken, 2003). A segment with a tie selects none, which avoids fragmenting periodic text.
A window's core is the phrases between the first and last boundaries selected by its own segments.
Identical windows have identical cores at the same offset.
"""

from dataclasses import dataclass

import numpy as np

MAX_GRAM_BYTES = 8
# A position within a segment must fit in one byte.
MAX_SEGMENT_GRAMS = 256
# An odd multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class BoundarySegments:
    """Boundary ``i`` is selected by the segments of ``size`` bytes that start in ``[starts[i], stops[i])``."""

    starts: np.ndarray
    stops: np.ndarray
    size: int

    def cores(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first boundary index and phrase count of each window's core. Window lengths may vary."""
        first_boundary = np.searchsorted(self.stops, starts, "right")
        last_boundary = np.searchsorted(self.starts, stops - self.size, "right") - 1
        return first_boundary, np.maximum(last_boundary - first_boundary, 0)


@dataclass(frozen=True)
class Phrasing:
    """A text's phrase boundaries (``cuts``) and its windows, grouped into blocks that share a core.

    The windows of block ``i`` start in ``[starts[i], stops[i])``. Their core spans ``phrases[i]``
    phrases from boundary ``first_cuts[i]``, or is empty where the text is periodic.
    """

    cuts: np.ndarray
    stretches: BoundarySegments
    starts: np.ndarray
    stops: np.ndarray
    first_cuts: np.ndarray
    phrases: np.ndarray

    @classmethod
    def of(cls, data: bytes, window_size: int) -> "Phrasing":
        """Split ``data`` into phrases. Text shorter than ``window_size`` bytes has no windows but is still split."""
        quarter_window = max(window_size // 4, 1)
        gram_bytes = min(quarter_window, MAX_GRAM_BYTES)
        segment_grams = min(quarter_window, MAX_SEGMENT_GRAMS)
        boundaries, segment_starts, segment_stops = _cuts(
            data, gram_bytes, segment_grams
        )
        segments = BoundarySegments(
            segment_starts, segment_stops, segment_grams + gram_bytes - 1
        )
        last_segment_offset = window_size - segments.size
        num_windows = max(len(data) - window_size + 1, 0)
        changes = np.sort(
            np.concatenate(
                [
                    segment_stops,
                    segment_starts - last_segment_offset,
                    [-1, 0, num_windows],
                ]
            )
        )
        bounds = changes[1:][
            (changes[1:] > changes[:-1])
            & (changes[1:] >= 0)
            & (changes[1:] <= num_windows)
        ]
        return cls(
            boundaries,
            segments,
            bounds[:-1],
            bounds[1:],
            *segments.cores(bounds[:-1], bounds[:-1] + window_size)
        )

    @property
    def shortest_core(self) -> int | None:
        """Minimum core length in bytes across all windows."""
        return self.shortest(self.first_cuts, self.phrases)

    def shortest(self, first_cuts: np.ndarray, phrase_counts: np.ndarray) -> int | None:
        """Return the minimum length in bytes of the given cores, or None if there are none."""
        if not len(phrase_counts):
            return None
        return (
            int((self.cuts[first_cuts + phrase_counts] - self.cuts[first_cuts]).min())
            if phrase_counts.all()
            else 0
        )


def _cuts(
    data: bytes, gram_bytes: int, segment_grams: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted phrase boundaries and the range of segments that select each one."""
    num_grams = len(data) - gram_bytes + 1
    if num_grams < segment_grams:
        return (np.zeros(0, np.int64),) * 3
    strided_view = np.ndarray(
        num_grams, "<u8", data + bytes(MAX_GRAM_BYTES), strides=(1,)
    )
    multiplier = np.uint64(
        (GOLDEN_RATIO_MULTIPLIER << 8 * (MAX_GRAM_BYTES - gram_bytes)) % 2**64
    )
    hashes = ((strided_view * multiplier) >> 32).astype(np.uint32)
    # The low byte encodes the position. Inverting it selects the same minimum unless hashes tie.
    tagged_hashes = (hashes & 0xFFFFFF00) | np.arange(
        num_grams, dtype=np.uint32
    ).astype(np.uint8)
    minima = _sliding_minimum(tagged_hashes, segment_grams)
    inverted_minima = _sliding_minimum(tagged_hashes ^ 0xFF, segment_grams)
    changes = (
        np.flatnonzero(
            (minima[1:] != minima[:-1]) | (inverted_minima[1:] != inverted_minima[:-1])
        )
        + 1
    )
    bounds = np.concatenate([[0], changes, [len(minima)]])
    has_unique_min = (minima ^ inverted_minima)[bounds[:-1]] == 0xFF
    starts = bounds[:-1][has_unique_min]
    stops = bounds[1:][has_unique_min]
    return starts + (minima[starts] - starts) % MAX_SEGMENT_GRAMS, starts, stops


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    has_gap = starts[1:] > max_stops[:-1]
    return starts[np.append(True, has_gap)], max_stops[np.append(has_gap, True)]
