"""Task-local operations on shingle sets, represented as sorted arrays of distinct 64-bit hashes."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB
SHINGLE_CHUNK_SIZE = 4096


def build_shingle_set(data: bytes, shingle_words: int) -> np.ndarray:
    """Return the shingle hashes of a UTF-8 text with A-Z lowercased. A non-blank short text yields one shingle."""
    words = data.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    shingle_words = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_words + 1
    shingles = hashes[:num_shingles]
    for offset in range(1, shingle_words):
        shingles = shingles * GOLDEN + hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def compute_child_nodes(
    shingles: np.ndarray, node_id: int, num_children: int, hashes_per_child: int
) -> np.ndarray:
    """Return a set's child node IDs under ``node_id``, each derived from ``hashes_per_child`` MinHash values.

    The node ID seeds the hash functions, so two sets in the same node collide in a given child with
    probability equal to their Jaccard similarity to the power of ``hashes_per_child``.
    """
    seeds = _mix_hash(
        np.arange(1, num_children * hashes_per_child + 1, dtype=np.uint64) * GOLDEN
        + int(node_id) % 2**64
    )
    multipliers = (seeds | 1).astype(np.uint32)[:, None]
    values = (shingles >> 32).astype(np.uint32)
    minhashes = np.full(len(seeds), 2**32 - 1, np.uint32)
    for start in range(0, len(values), SHINGLE_CHUNK_SIZE):
        np.minimum(
            minhashes,
            (multipliers * values[start : start + SHINGLE_CHUNK_SIZE]).min(axis=1),
            out=minhashes,
        )
    return (
        _mix_hash(seeds + minhashes)
        .reshape(num_children, hashes_per_child)
        .sum(axis=1)
        .view(np.int64)
    )


def are_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    return _meets_jaccard_threshold(
        len(np.intersect1d(left, right, assume_unique=True)),
        len(left) + len(right),
        threshold,
    )


def find_local_components(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Compare all pairs in a small list of sets and label each with the lowest index in its connected component."""
    sizes = np.array([len(shingles) for shingles in sets])
    adjacency = _meets_jaccard_threshold(
        _count_pairwise_intersections(sets, sizes), sizes[:, None] + sizes, threshold
    )
    labels = np.arange(len(sets))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _count_pairwise_intersections(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets by multiplying membership matrices."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order][
        equals_prev | equals_next
    ]
    columns = np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1
    num_columns = columns[-1] + 1 if len(columns) else 0
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, num_columns, SHINGLE_CHUNK_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLE_CHUNK_SIZE]))
        membership = np.zeros(
            (len(sets), min(SHINGLE_CHUNK_SIZE, num_columns - start)), np.float32
        )
        membership[set_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += (membership @ membership.T).astype(np.int64)
    return intersection_sizes


def _meets_jaccard_threshold(intersection_size, size_sum, threshold: Fraction):
    return threshold.denominator * intersection_size >= threshold.numerator * (
        size_sum - intersection_size
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)
