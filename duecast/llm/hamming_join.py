"""Hamming distance self-join of 64-bit fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into two segments and bucketed by the value of each. If two fingerprints
differ in at most ``r`` bits, they differ in at most ``r // 2`` bits of the first segment or in at most
``(r - 1) // 2`` of the second. Each fingerprint therefore probes the buckets in those two small Hamming
balls, and candidates are verified using the full Hamming distance. There are no false negatives.

Near-duplicates cause bucket skew. Instead of being collected, an oversized bucket is re-indexed the same way
on the two halves of its unindexed bits. With eight bits left, a bucket has at most 256 members.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.columns import array_literal
from duecast.llm.rows import flat_map_rows
from duecast.llm.scratch import Scratch, skew_aware_join

SEGMENT_WIDTHS = (32, 16, 8)
MAX_DISTANCE = 5
BUCKET_ROWS = 1024
BUCKET_KEY_COLUMNS = ["free", "key"]


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as all pairs of distinct fingerprints within ``max_distance``.

    Each bucket emits at most one edge per fingerprint rather than every matching pair. Buckets with more
    than ``max_bucket_rows`` rows, counting both members and probes, are re-indexed.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Hamming balls are only small for distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    pending = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS target", "0 AS free"
    )
    edges = []
    for width in SEGMENT_WIDTHS:
        probes = _generate_bucket_probes(pending, width, max_distance)
        bucket_sizes = probes.groupBy(BUCKET_KEY_COLUMNS).agg(
            F.expr("count(*) AS count"), F.expr("any(target = fingerprint) AS is_held")
        )
        buckets = scratch.store(bucket_sizes.filter("count > 1"))
        candidates = scratch.store(
            skew_aware_join(
                probes, buckets, BUCKET_KEY_COLUMNS, ["fingerprint"]
            ).filter("is_held")
        )
        scratch.release(buckets)

        is_oversized = (F.col("count") > max_bucket_rows) & F.lit(
            width > SEGMENT_WIDTHS[-1]
        )
        grouped = (
            candidates.filter(~is_oversized)
            .groupBy(BUCKET_KEY_COLUMNS)
            .agg(
                F.expr("collect_list(fingerprint) FILTER (WHERE target = fingerprint)"),
                F.expr(
                    "collect_list(fingerprint) FILTER (WHERE target <> fingerprint)"
                ),
            )
        )
        edges.append(
            flat_map_rows(
                grouped.drop(*BUCKET_KEY_COLUMNS),
                partial(_verify_bucket_candidates, max_distance),
                "one bigint, other bigint",
            )
        )
        pending = candidates.filter(is_oversized)
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, edges)


def _generate_bucket_probes(df: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Emit one row per bucket in the Hamming balls of the two ``width``-bit segments starting at bit ``free``.

    ``target`` is the fingerprint with bits flipped to match the probed bucket, so it equals the
    fingerprint for the bucket's members. In the output, ``free`` is the offset of the other segment.
    """

    def build_flip_masks(distance: int) -> list[dict]:
        return [
            {"segment": segment, "flips": sum(1 << bit for bit in bits)}
            for segment in (0, 1)
            for num_flips in range((distance - segment) // 2 + 1)
            for bits in combinations(range(width), num_flips)
        ]

    masks_by_used_distance = [
        build_flip_masks(max_distance - used) for used in range(max_distance + 1)
    ]
    flip_masks = array_literal(
        masks_by_used_distance, "array<struct<segment:int, flips:bigint>>"
    )
    return (
        df.selectExpr(
            "fingerprint",
            "target AS origin",
            "free AS low",
            "bit_count(target ^ fingerprint) AS spent",
        )
        .select("*", F.inline(flip_masks[F.col("spent")]))
        .selectExpr(
            "fingerprint",
            "spent",
            f"origin ^ shiftleft(flips, low + segment * {width}) AS target",
            f"low + (1 - segment) * {width} AS free",
        )
        # Fingerprints that first differ at this level would probe each other's buckets, so keep only one direction.
        .filter("spent > 0 OR target <= fingerprint")
        .selectExpr(
            "fingerprint",
            "target",
            "free",
            f"target & ~shiftleft({2**width - 1}L, free) AS key",
        )
    )


def _verify_bucket_candidates(
    max_distance: int, members: np.ndarray, visitors: np.ndarray
) -> Iterator[tuple]:
    """Check full Hamming distances and pair each fingerprint with the first member of its connected component."""
    candidates = np.append(members, visitors)
    adjacency = (
        np.bitwise_count((candidates[:, None] ^ members).view(np.uint64))
        <= max_distance
    )
    src, dst = np.nonzero(adjacency)
    labels = np.arange(len(candidates))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    is_non_root = labels != np.arange(len(candidates))
    return zip(
        candidates[is_non_root].tolist(), candidates[labels[is_non_root]].tolist()
    )
