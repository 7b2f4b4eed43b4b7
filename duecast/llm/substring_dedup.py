"""Remove every byte covered by a long substring that occurs more than once in the corpus.

Implements exact substring deduplication (Lee et al., 2022) with a sparse suffix array. One suffix per
byte would shuffle about twenty times the corpus size in each step. Instead, texts are split into ``phrases``
of about an eighth of the window, and prefix doubling ranks the suffixes starting at phrase boundaries until
each is unique or has passed the window length. Every window then falls into one of three cases:

* it lies within a prefix that is still shared at that length, so it is a duplicate;
* one half of its core is unique, so the window is unique;
* otherwise a final aggregation compares the ranks of its core's two halves and its unaligned ends.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from duecast.llm.phrases import Phrasing, merge_ranges
from duecast.llm.prefix_doubling import find_repeated_prefixes
from duecast.llm.rows import pack_columns, let, flat_map_rows, unpack_columns
from duecast.llm.scratch import Scratch, sparse_left_join, keep
from duecast.llm.shared_passages import count_shared_passages, find_passage_bounds
from duecast.llm.text import text_key, to_utf8_bytes
from duecast.operators.joins import HotKeys
from duecast.operators.key_filter import mark_possible_keys
from duecast.runtime import repartition_by_keys

CORE_KEY_COLUMNS = ["phrases", "head", "tail"]
BLOCK_SCHEMA = "seq bigint, start int, windows int, phrases int, head bigint, tail bigint, lead int, ends binary"
# A block's window bitmask must fit in a positive 64-bit integer.
MAX_BLOCK_WINDOWS = 63


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 400,
    text: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere.

    Occurrences may overlap or be in the same document, but never cross document boundaries. All are
    removed, including the first. Every row is returned with ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans`` (``start`` and ``stop`` byte offsets) and ``kept_bytes``. The kept bytes also replace
    ``text``, excluding any partial characters left at span boundaries.

    If ``passage_words`` is set, ``n_shared_passages`` counts the word n-grams of that length in the input text
    that also occur in another row with identical whitespace, regardless of byte length. This removes nothing
    extra. N-grams overlap, repeats within a single row are not counted, and texts with fewer words have none.

    Null text has zero bytes and stays null. Texts shorter than ``min_bytes`` are unchanged, and long texts are
    searched in full. Duplicate rows match each other, and ids are ignored. Empty input yields empty output.
    Output columns overwrite input columns with the same names.
    """
    if min_bytes < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("min_bytes and passage_words must be positive")
    min_text_bytes = (
        min(min_bytes, 2 * passage_words - 1) if passage_words else min_bytes
    )
    eligible_df = documents.select(to_utf8_bytes(text).alias("data")).filter(
        F.length("data") >= min_text_bytes
    )
    texts = eligible_df.select(
        text_key(F.col("data").cast("string")).alias("text_key"), "data"
    )
    with Scratch(documents.sparkSession) as scratch:
        sequences = scratch.store(
            _build_phrase_sequences(texts, min_bytes, passage_words)
        )
        with Scratch(documents.sparkSession) as ranking_scratch:
            ranked_df = scratch.store(
                _rank_text_suffixes(sequences, min_bytes, ranking_scratch)
            )
        candidates = scratch.store(_join_text_data(ranked_df, texts))
        scratch.release(ranked_df)
        passage_candidates, window_candidates = (
            candidates.filter(flag).select("seq", "data", "prefixes")
            for flag in ("has_passages", "has_windows")
        )
        counted_df = sequences.withColumn("shared", F.lit(0))
        if passage_words:
            shared_counts = count_shared_passages(
                passage_candidates, min_bytes, passage_words, scratch
            )
            counted_df = sequences.join(shared_counts, "seq", "left")
        blocks = scratch.store(
            flat_map_rows(
                window_candidates,
                partial(_generate_window_blocks, min_bytes),
                BLOCK_SCHEMA,
            )
        )
        scratch.release(candidates)
        spans = keep(
            _compute_removed_spans(
                counted_df, blocks, _find_unique_windows(blocks, scratch), min_bytes
            )
        )

    packed_df = pack_columns(documents, text_key=text_key(text))
    source = F.col("row")[text]
    removed = F.coalesce("spans", F.array())
    output_columns = {
        text: F.when(F.col("spans").isNull(), source).otherwise(
            _remove_spans(to_utf8_bytes(source), removed, whole_characters=True)
        ),
        "n_bytes": F.length(to_utf8_bytes(source)).cast("long"),
        "n_removed": F.aggregate(
            removed,
            F.lit(0).cast("long"),
            lambda total, span: total + span.stop - span.start,
        ),
        "removed_spans": removed,
        "kept_bytes": _remove_spans(
            to_utf8_bytes(source), removed, whole_characters=False
        ).cast("binary"),
    }
    if passage_words:
        output_columns["n_shared_passages"] = F.coalesce("shared", F.lit(0))
    return unpack_columns(
        sparse_left_join(packed_df, spans, ["text_key"]), output_columns
    )


def _build_phrase_sequences(
    texts: DataFrame, window: int, passage_words: int | None
) -> DataFrame:
    """Return one row per distinct text with a ``seq`` id, row ``count``, phrase boundaries and phrase hashes."""

    def parse(key: bytes, data: bytes) -> Iterator[tuple]:
        phrasing = Phrasing.of(data, window)
        hashes = [
            xxh3_64_intdigest(data[start:stop])
            for start, stop in pairwise(phrasing.cuts.tolist())
        ]
        symbols = np.array(hashes, np.uint64).view(np.int64)
        n_passages = 0
        passage_core = None
        if passage_words:
            starts, stops = find_passage_bounds(data, passage_words)
            n_passages = len(starts)
            passage_core = phrasing.shortest(*phrasing.stretches.cores(starts, stops))
        yield key, len(
            data
        ), phrasing.shortest_core, n_passages, passage_core, phrasing.cuts, symbols

    schema = (
        "text_key binary, size int, shortest_core int, passages int, passage_core int,"
        " cuts array<bigint>, hashes array<bigint>"
    )
    parsed_df = flat_map_rows(texts, parse, schema)
    first_aggs = [F.first(name).alias(name) for name in parsed_df.columns[1:]]
    deduplicated_df = parsed_df.groupBy("text_key").agg(
        F.count("*").alias("count"), *first_aggs
    )
    return deduplicated_df.withColumn("seq", F.monotonically_increasing_id())


def _rank_text_suffixes(
    sequences: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Rank suffixes and collect the shared ``prefixes`` of each text that may have a duplicate window or passage."""
    symbols = sequences.select(
        "seq", "cuts", F.posexplode("hashes").alias("position", "symbol")
    ).selectExpr(
        "seq",
        "position",
        "symbol",
        "int(cuts[position]) AS start",
        "int(cuts[position + 1]) AS stop",
    )
    prefix = F.expr("array(span, position, rank, int(seq > first))")
    return (
        find_repeated_prefixes(symbols, F.col("seq"), scratch, threshold=window)
        .groupBy("seq")
        .agg(
            F.flatten(F.collect_list(prefix)).alias("prefixes"),
            F.expr("max(stop - start) AS longest"),
        )
        .join(
            sequences.select("seq", "text_key", "shortest_core", "passage_core"),
            "seq",
            "right",
        )
        # A core repeats only if both halves do, so texts with only short matches can be pruned.
        # A prefix stops growing once it passes the window length, so it may be part of any core.
        .withColumn(
            "reach",
            F.expr(f"if(longest >= {window}, double('inf'), 2 * coalesce(longest, 0))"),
        )
        .withColumns(
            {
                "has_windows": F.expr("reach >= shortest_core"),
                "has_passages": F.expr("reach >= passage_core"),
            }
        )
        .filter("has_windows OR has_passages")
        .select(
            "seq",
            "text_key",
            "has_windows",
            "has_passages",
            F.coalesce("prefixes", F.array()).alias("prefixes"),
        )
    )


def _join_text_data(ranked_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``data`` onto the ranked texts, prefiltering by key so that few unmatched texts are shuffled."""
    key = F.xxhash64("text_key")
    filtered_df = (
        mark_possible_keys(texts, key, ranked_df.select(key), "is_wanted")
        .filter("is_wanted")
        .drop("is_wanted")
    )
    return filtered_df.dropDuplicates(["text_key"]).join(ranked_df, "text_key")


def _generate_window_blocks(
    window: int, seq: int, data: bytes, prefixes: np.ndarray
) -> Iterator[tuple]:
    """Yield a text's known duplicate windows (with null ``ends``) and candidate blocks for the final aggregation.

    Windows within the first occurrence of a long prefix represent all later occurrences
    in that aggregation.
    """
    phrasing = Phrasing.of(data, window)
    spans, positions, ranks, is_later = prefixes.reshape(-1, 4).T
    first_window = phrasing.cuts[positions]
    window_stop = phrasing.cuts[positions + spans] - window + 1
    is_long = first_window < window_stop
    for start, stop in zip(*merge_ranges(first_window[is_long], window_stop[is_long])):
        yield seq, int(start), int(stop - start), None, None, None, None, None

    is_redundant = is_long & (is_later == 1)
    starts, stops = merge_ranges(
        np.append(-1, first_window[is_redundant]),
        np.append(-1, window_stop[is_redundant]),
    )
    is_required = (
        stops[np.searchsorted(starts, phrasing.starts, "right") - 1] < phrasing.stops
    )
    half_spans = 1 << np.log2(np.maximum(phrasing.phrases, 1)).astype(np.int64)
    half_positions = np.array(
        [phrasing.first_cuts, phrasing.first_cuts + phrasing.phrases - half_spans]
    )
    core_ranks = _lookup_values(
        (spans << 32) + positions, ranks, (half_spans << 32) + half_positions
    ) * (phrasing.phrases > 0)
    blocks = np.array(
        [
            phrasing.starts,
            phrasing.stops,
            phrasing.first_cuts,
            phrasing.phrases,
            *core_ranks,
        ]
    )
    cuts = phrasing.cuts.tolist()
    for block_start, block_stop, first_cut, n_phrases, head, tail in blocks.T[
        is_required & (core_ranks >= 0).all(0)
    ].tolist():
        for start in range(block_start, block_stop, MAX_BLOCK_WINDOWS):
            n_windows = min(MAX_BLOCK_WINDOWS, block_stop - start)
            end = start + n_windows - 1 + window
            if n_phrases:
                lead = cuts[first_cut] - start
                ends = (
                    data[start : cuts[first_cut]]
                    + data[cuts[first_cut + n_phrases] : end]
                )
            else:
                lead, ends = None, data[start:end]
            yield seq, start, n_windows, n_phrases, head, tail, lead, ends


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the values for ``query_keys``, returning -1 for missing keys."""
    if not len(keys):
        return np.full_like(query_keys, -1)
    order = np.argsort(keys)
    indices = order[np.searchsorted(keys[order], query_keys, "right") - 1]
    return np.where(keys[indices] == query_keys, values[indices], -1)


def _find_unique_windows(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a bitmask per block of the windows whose combination of core and ends is unique.

    Blocks are repartitioned by core before being exploded into windows, which shuffles far fewer
    bytes. To avoid skew, blocks with hot core keys are exploded first and partitioned by window.
    """

    def select_unique_windows(df: DataFrame) -> DataFrame:
        position_aggs = [F.min(name).alias(name) for name in ("seq", "start")]
        variants = df.groupBy(*CORE_KEY_COLUMNS, "lead", "windows", "ends").agg(
            F.count("*").alias("copies"), *position_aggs
        )
        ends_hash = F.expr(
            "xxhash64(lead - shift, substring(ends, shift + 1, length(ends) - windows + 1))"
        )
        return (
            variants.withColumn("shift", F.expr("explode(sequence(0, windows - 1))"))
            .groupBy(*CORE_KEY_COLUMNS, ends_hash)
            .agg(
                F.sum("copies").alias("copies"),
                *position_aggs,
                F.min("shift").alias("shift"),
            )
            .filter("copies = 1")
            .select("seq", "start", "shift")
        )

    candidates = blocks.filter("phrases IS NOT NULL")
    is_hot = HotKeys.from_counts(
        candidates.groupBy(*CORE_KEY_COLUMNS).count(), CORE_KEY_COLUMNS
    ).is_hot()
    windows = select_unique_windows(candidates.filter(is_hot)).union(
        select_unique_windows(
            repartition_by_keys(candidates.filter(~is_hot), CORE_KEY_COLUMNS)
        )
    )
    return scratch.store(
        windows.groupBy("seq", "start").agg(
            F.expr("bit_or(shiftleft(1L, shift)) AS lone")
        )
    )


def _compute_removed_spans(
    sequences: DataFrame, blocks: DataFrame, unique_windows: DataFrame, window: int
) -> DataFrame:
    """Return merged duplicate ``spans`` and the ``shared`` passage count for each distinct text that has either."""

    def merge_duplicate_windows(seq: int, entries: np.ndarray) -> Iterator[tuple]:
        starts, n_windows, unique_bits = entries.reshape(-1, 3).T
        all_duplicate = unique_bits == 0
        shifts = np.arange(MAX_BLOCK_WINDOWS)
        is_duplicate = (shifts < n_windows[~all_duplicate, None]) & (
            unique_bits[~all_duplicate, None] >> shifts & 1 == 0
        )
        window_starts = (starts[~all_duplicate, None] + shifts)[is_duplicate]
        last_starts = np.append(
            starts[all_duplicate] + n_windows[all_duplicate] - 1, window_starts
        )
        if len(last_starts):
            yield seq, *merge_ranges(
                np.append(starts[all_duplicate], window_starts), last_starts + window
            )

    entries = (
        blocks.select(
            "seq", "start", "windows", F.col("phrases").isNull().alias("is_sure")
        )
        .join(unique_windows, ["seq", "start"], "left")
        .groupBy("seq")
        .agg(
            F.expr(
                "flatten(collect_list(array(start, windows, if(is_sure, 0, coalesce(lone, 0)))))"
            )
        )
    )
    duplicate_ranges = flat_map_rows(
        entries,
        merge_duplicate_windows,
        "seq bigint, start array<bigint>, stop array<bigint>",
    )
    full_text_span = F.expr("array(named_struct('start', 0L, 'stop', bigint(size)))")
    spans = F.when(F.expr(f"count > 1 AND size >= {window}"), full_text_span).otherwise(
        F.arrays_zip("start", "stop")
    )
    shared_count = F.expr("if(count > 1, passages, shared) AS shared")
    result_df = sequences.join(duplicate_ranges, "seq", "left").select(
        "text_key", "count", spans.alias("spans"), shared_count
    )
    return result_df.filter("spans IS NOT NULL OR shared > 0")


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside the sorted ``spans``. Only ``whole_characters`` guarantees a valid UTF-8 string."""

    def concat_segments(content: Column) -> Column:
        def align_to_boundary(offset: Column, step: int) -> Column:
            def is_boundary(position: Column) -> Column:
                return ~F.substring(content, position + 1, 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )

            return (
                F.filter(F.sequence(offset, offset + 3 * step), is_boundary)[0]
                if whole_characters
                else offset
            )

        def extract_segment(index: Column) -> Column:
            start = align_to_boundary(
                F.coalesce(F.get(spans, index - 1).stop, F.lit(0)).cast("int"), 1
            )
            stop = align_to_boundary(
                F.coalesce(F.get(spans, index).start, F.length(content)).cast("int"), -1
            )
            return F.substring(
                content, start + 1, F.greatest(stop - start, F.lit(0))
            ).cast("string")

        return F.concat_ws(
            "", F.transform(F.sequence(F.lit(0), F.size(spans)), extract_segment)
        )

    return let(data, concat_segments)
