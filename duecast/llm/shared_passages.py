"""Count the passages (word n-grams) that each text shares with other texts, using its suffix ranks.

A byte-length threshold misses passages of short words. Each passage is treated as a window of its own byte
length, which can only repeat if every phrase in its core does. Suffix ranks therefore prune nearly all
passages, and only the remaining candidates are hashed and grouped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from duecast.llm.phrases import Phrasing
from duecast.llm.rows import flat_map_rows
from duecast.llm.scratch import Scratch
from duecast.llm.text import WHITE_SPACE

IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])


def find_passage_bounds(data: bytes, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of every passage of ``words`` consecutive words."""
    is_in_word = IS_WORD_BYTE.take(np.frombuffer(b" " + data + b" ", np.uint8))
    word_boundaries = np.flatnonzero(is_in_word[1:] != is_in_word[:-1])
    stops = word_boundaries[2 * words - 1 :: 2]
    return word_boundaries[: 2 * len(stops) : 2], stops


def count_shared_passages(
    ranked_texts: DataFrame, window: int, words: int, scratch: Scratch
) -> DataFrame:
    """Count each distinct text's ``shared`` passages, given its ``seq``, ``data`` and shared ``prefixes``.

    Passages unique to a text are subtracted from its candidates, which avoids collecting the texts of a frequent passage.
    """
    hashes_df = flat_map_rows(
        ranked_texts,
        partial(_hash_unresolved_passages, window, words),
        "seq bigint, hashes array<bigint>",
    )
    candidates_df = scratch.store(hashes_df)
    unshared_df = (
        candidates_df.select("seq", F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(
            F.min("seq").alias("seq"),
            F.max("seq").alias("last"),
            F.count("*").alias("places"),
        )
        .filter("seq = last")
    )
    deltas_df = candidates_df.selectExpr("seq", "size(hashes) AS change").union(
        unshared_df.selectExpr("seq", "-places")
    )
    counts_df = scratch.store(
        deltas_df.groupBy("seq").agg(F.sum("change").alias("shared"))
    )
    scratch.release(candidates_df)
    return counts_df


def _hash_unresolved_passages(
    window: int, words: int, seq: int, data: bytes, prefixes: np.ndarray
) -> Iterator[tuple]:
    starts, stops = find_passage_bounds(data, words)
    core_starts, core_lengths = Phrasing.of(data, window).stretches.cores(starts, stops)
    spans, positions, *_ = prefixes.reshape(-1, 4).T
    repeated = np.sort(positions[spans == 1])
    is_candidate = (
        np.searchsorted(repeated, core_starts + core_lengths)
        - np.searchsorted(repeated, core_starts)
        == core_lengths
    )
    bounds = zip(starts[is_candidate].tolist(), stops[is_candidate].tolist())
    if hashes := [xxh3_64_intdigest(data[start:stop]) for start, stop in bounds]:
        yield seq, np.array(hashes, np.uint64).view(np.int64)
