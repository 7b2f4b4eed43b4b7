"""Parallel reading of multiline CSV records, even from a single large file.

A line break is inside quotes if an odd number of quotes precede it in the file. The first pass counts
the lines that toggle the quote state in each file split. The second pass therefore knows each split's
initial state, and assembles its lines into records locally. Only fragments of records that cross
a split or Arrow batch boundary are shuffled.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.runtime import materialize, session_setting
from duecast.sources.exports import with_source_metadata
from duecast.sources.storage import escape_glob

MAX_RECORD_BYTES = 64 * 2**20
PIECE_SCHEMA = "line string, is_first boolean, file bigint, opening bigint, split bigint, place bigint"
SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"


class _ScanPosition(NamedTuple):
    """The start of a chunk: line offset ``place`` in a ``split`` of a ``file``, after ``turns`` quote toggles."""

    file: int
    split: int
    place: int
    turns: int


def read_records(
    spark: SparkSession, paths: Sequence[str], max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read each record as a ``line`` with embedded line breaks; ``is_first`` flags each file's first record.

    Raises on an unclosed quote or a record larger than ``max_record_bytes``. Two stray quotes can create
    such a record by merging all the lines between them, so size is checked before fragments are merged.
    """
    lines_df = with_source_metadata(
        spark.read.text([escape_glob(path) for path in paths], lineSep="\n")
    )
    # Both passes must use the same file splits, even if the number of executors changes between them.
    split_count = spark.conf.get(SPLIT_COUNT_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_setting(spark, SPLIT_COUNT_SETTING, split_count):
        files, split_starts = _compute_split_starts(lines_df)
        assemble_fragments = partial(
            _pieces, spark.sparkContext.broadcast(split_starts)
        )
        fragments_df = materialize(
            lines_df.select(_split_key(), "line").mapInArrow(
                assemble_fragments, PIECE_SCHEMA
            )
        )

    complete_df = fragments_df.filter("opening IS NULL")
    fragment_groups = fragments_df.filter("opening IS NOT NULL").groupBy(
        "file", "opening"
    )
    sizes_df = complete_df.selectExpr("file", "octet_length(line) AS size").union(
        fragment_groups.agg(F.expr("sum(octet_length(line) + 1) - 1")).drop("opening")
    )
    if (
        oversized := sizes_df.filter(F.col("size") > max_record_bytes)
        .agg(F.max(F.struct("size", "file")))
        .first()[0]
    ):
        raise ValueError(
            f"{files[oversized.file]} has a record of {oversized.size} bytes; is a quote misplaced?"
        )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "place", "line")))
    merged_df = fragment_groups.agg(
        F.array_join(sorted_fragments["line"], "\n").alias("line"),
        F.max("is_first").alias("is_first"),
    )
    records_df = complete_df.select("line", "is_first").union(
        merged_df.select("line", "is_first")
    )
    return records_df.withColumn(
        "line", F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )


def _split_key() -> Column:
    return F.xxhash64("path", "split").alias("key")


def _compute_split_starts(
    lines_df: DataFrame,
) -> tuple[list[str], dict[int, _ScanPosition]]:
    """Return the file paths and a mapping from split key to start position.

    This collects less data per split than Spark already keeps to plan the scan.
    """
    toggle_count = F.expr(
        """sum((octet_length(line) - octet_length(replace(line, '"'))) % 2)"""
    )
    splits_df = lines_df.groupBy("path", "split").agg(toggle_count, _split_key())
    file_ids = {}
    toggles_by_file = Counter()
    split_starts = {}
    for path, split, count, key in sorted(splits_df.collect()):
        split_starts[key] = _ScanPosition(
            file_ids.setdefault(path, len(file_ids)), split, 0, toggles_by_file[path]
        )
        toggles_by_file[path] += count
    if unclosed_quote_paths := [
        path for path, total in toggles_by_file.items() if total % 2
    ]:
        raise ValueError(f"{unclosed_quote_paths[0]} has a quote that is never closed")
    return list(file_ids), split_starts


def _pieces(
    split_starts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    positions = {}
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        ):
            key = int(keys[start])
            fragments, positions[key] = _assemble_records(
                batch["line"][start:stop], positions.get(key) or split_starts.value[key]
            )
            yield fragments


def _assemble_records(
    lines: pa.Array, start: _ScanPosition
) -> tuple[pa.RecordBatch, _ScanPosition]:
    """Assemble a chunk of lines into records and return them with the next chunk's start position.

    The first and last records may be fragments. For those, ``opening`` identifies the full record
    by the index of the quote toggle that opened it.
    """
    toggles = start.turns + np.append(
        0, np.cumsum(pc.count_substring(lines, '"').to_numpy() % 2)
    )
    offsets = np.unique(np.append(np.flatnonzero(toggles % 2 == 0), [0, len(lines)]))
    toggles_before = toggles[offsets[:-1]]
    toggles_after = toggles[offsets[1:]]
    record_count = len(offsets) - 1
    opening_toggles = np.where(toggles_before % 2, toggles_before, toggles_after)
    columns = {
        "line": pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, lines), pa.scalar("\n", lines.type)
        ),
        "is_first": start.split + start.place + offsets[:-1] == 0,
        "file": np.full(record_count, start.file),
        "opening": pa.array(opening_toggles, mask=opening_toggles % 2 == 0),
        "split": np.full(record_count, start.split),
        "place": np.full(record_count, start.place),
    }
    return pa.record_batch(columns), start._replace(
        place=start.place + len(lines), turns=int(toggles[-1])
    )
