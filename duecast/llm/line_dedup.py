"""Deduplicate runs of lines across a corpus using a suffix array over the documents' line ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.columns import as_column
from duecast.llm.prefix_doubling import (
    SUFFIX_LOCATION_EXPR,
    find_longest_previous_prefixes,
    find_repeated_prefixes,
)
from duecast.llm.rows import pack_columns, let, unpack_columns
from duecast.llm.scratch import Scratch, keep
from duecast.llm.text import WHITE_SPACE, coalesce_text


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 1,
    lone_line_chars: int | None = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by line position. By default, every duplicate line is
    removed regardless of length. If ``min_lines`` is raised, a single duplicate line is still removed when it
    has at least ``lone_line_chars`` characters; pass None to disable this. Lines are trimmed before
    comparison. Blank lines are ignored when matching, and are kept or removed with the preceding line.

    All rows are returned, with the deduplicated text, ``n_removed_lines`` and ``repeated_runs``. Each run
    has ``start`` and ``stop`` offsets into the non-blank lines, plus the ``source_id`` and
    ``source_start`` of its first occurrence. Runs are maximal: no longer enclosing run has an earlier occurrence.
    Runs may overlap.

    Null and empty texts are unchanged, and long texts are searched in full. Null ids sort last,
    and ties on id are broken by a hash of the text. Rows with the same id and text are treated as one
    document and get the same result. Empty input yields empty output. Output columns overwrite input
    columns of the same names.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    doc_id = as_column(id_column)
    sort_key = F.struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id.alias("id"),
        F.xxhash64(coalesce_text(text_column)).alias("hash"),
    )
    packed = pack_columns(documents, seq=sort_key)
    text = F.col("row")[text_column]

    with Scratch(documents.sparkSession) as scratch:
        sequences = scratch.store(
            packed.select(
                "seq", _fingerprint_lines(text).alias("lines")
            ).dropDuplicates(["seq"])
        )
        symbols = sequences.select(
            "seq", F.posexplode("lines").alias("position", "symbol")
        ).selectExpr("*", "position AS start", "position + 1 AS stop")
        levels = find_repeated_prefixes(symbols, F.expr(SUFFIX_LOCATION_EXPR), scratch)
        matches = find_longest_previous_prefixes(levels, scratch).filter(
            F.col("length") >= min_lines
        )
        if lone_line_chars is not None and min_lines > 1:
            long_lines = symbols.filter(F.col("symbol.chars") >= lone_line_chars)
            duplicate_lines = levels.filter(
                f"span = 1 AND first < {SUFFIX_LOCATION_EXPR}"
            ).join(long_lines, ["seq", "position"], "semi")
            matches = matches.union(
                duplicate_lines.select("seq", "position", "span", "first")
            )
        maximal_runs = keep(_find_maximal_runs(matches))

    runs = F.col("runs")
    output_columns = {
        text_column: F.when(runs.isNull(), text).otherwise(_remove_runs(text, runs)),
        "n_removed_lines": F.coalesce("removed", F.lit(0)),
        "repeated_runs": F.coalesce(runs, F.array()),
    }
    return unpack_columns(packed.join(maximal_runs, "seq", "left"), output_columns)


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _fingerprint_lines(text: Column) -> Column:
    """Return the hash, checksum and length of each trimmed, non-blank line."""

    def fingerprint_line(line: Column) -> Column:
        checksum = F.crc32(line.cast("binary")).alias("checksum")
        return F.struct(
            F.xxhash64(line).alias("hash"), checksum, F.length(line).alias("chars")
        )

    return F.transform(
        F.array_remove(F.transform(F.split(coalesce_text(text), "\n"), _trim_line), ""),
        fingerprint_line,
    )


def _find_maximal_runs(matches: DataFrame) -> DataFrame:
    """Return each document's sorted duplicate ``runs`` and the number of lines they cover as ``removed``.

    A match is a suffix's longest common prefix with an earlier suffix. Matches contained in another are dropped.
    """
    preceding_window = (
        Window.partitionBy("seq")
        .orderBy("start", F.desc("stop"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run = F.expr(
        "struct(start, stop, source.seq.id AS source_id, source.position AS source_start)"
    )
    return (
        matches.selectExpr(
            "seq", "source", "position AS start", "position + length AS stop"
        )
        .withColumn(
            "reached", F.coalesce(F.max("stop").over(preceding_window), F.lit(0))
        )
        .filter("stop > reached")
        .groupBy("seq")
        .agg(
            F.sort_array(F.collect_list(run)).alias("runs"),
            F.expr("sum(stop - greatest(start, reached)) AS removed"),
        )
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    """Return the text without the lines covered by ``runs``."""

    def filter_lines(lines: Column) -> Column:
        non_blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_trim_line(line) != "", i))
        )

        def slice_gaps(line_indices: Column) -> Column:
            def slice_before_run(run_index: Column) -> Column:
                start = F.coalesce(
                    F.get(line_indices, F.get(runs, run_index - 1).stop), F.lit(0)
                )
                stop = F.coalesce(
                    F.get(line_indices, F.get(runs, run_index).start), F.size(lines)
                )
                return F.slice(lines, start + 1, F.greatest(stop - start, F.lit(0)))

            return F.transform(F.sequence(F.lit(0), F.size(runs)), slice_before_run)

        return F.flatten(
            let(F.array_append(non_blank_indices, F.size(lines)), slice_gaps)
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
