"""Group the spelling variants in a vocabulary under their more frequent forms.

Word pairs at edit distance 1 are found by composing the vocabulary's minimal acceptor with a one-edit
transducer and with itself (see ``acceptors``). The acceptor of a large vocabulary does not fit in a single
task, so the composition is partitioned by initial state and each task builds only the reachable states.
A partition starts after a ``prefix`` common to both words. If it also has a ``suffix``, the edit immediately
follows the prefix and both words end with that suffix. Every pair belongs to exactly one partition, and
oversized partitions are split on one more character.
"""

import string
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column
from duecast.llm.acceptors import Acceptor
from duecast.llm.rows import flat_map_rows
from duecast.llm.scratch import Scratch, skew_aware_join, keep
from duecast.llm.text import matches
from duecast.runtime import repartition_by_keys

# Word characters: ASCII letters and the upper range of Latin-1.
LETTERS_PATTERN = "[A-Za-zÀ-ÿ]+"
WORDS_PER_PARTITION = 20_000
PARTITION_COLUMNS = ["prefix", "suffix", "edit_first"]


def extract_letter_runs(text: ColumnLike) -> Column:
    """Extract all matches of ``LETTERS_PATTERN``, lowercasing only A-Z. Null text yields an empty array."""
    return matches(
        F.translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase),
        LETTERS_PATTERN,
    )


def count_words(
    df: DataFrame, word: ColumnLike = "word", min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` rows.

    For documents, pass ``explode(extract_letter_runs(text))`` as ``word``. Duplicate rows are counted; nulls are not.
    """
    words_df = (
        df.select(as_column(word)).toDF("word").filter(F.length("word") >= min_length)
    )
    return (
        words_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame,
    min_ratio: float = 2,
    partition_words: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Given words and their counts ``n``, return one row per ``word`` with its preferred ``form`` and ``root``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is a word's neighbour count. ``form`` is the most frequent neighbour, with ties broken by
    ascending code-point order, provided its count ``form_n`` is at least ``min_ratio`` times the word's count.
    Otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Rows with a null word or without a positive count are dropped, and counts of duplicate words are summed.
    Empty and very long words get no special treatment. Empty input yields empty output. Other columns are
    ignored regardless of name. ``partition_words`` limits each task's acceptor size without affecting the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, so min_ratio must exceed 1"
        )
    valid_df = vocabulary.select("word", "n").filter("word IS NOT NULL AND n > 0")
    with Scratch(vocabulary.sparkSession) as scratch:
        words = scratch.store(
            valid_df.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
        )
        symmetric_pairs = F.expr(
            "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
        )
        neighbours = (
            find_one_edit_pairs(words, scratch, partition_words)
            .select(symmetric_pairs)
            .groupBy("word")
            .agg(
                F.expr("count(*) AS n_near"),
                F.expr("min(struct(-near_n, near, near_n)) AS best"),
            )
        )
        best = F.when(F.col("best.near_n") >= min_ratio * F.col("n"), F.col("best"))
        n_near = F.coalesce("n_near", F.lit(0)).alias("n_near")
        joined_df = words.join(neighbours, "word", "left")
        forms = scratch.store(
            joined_df.select(
                "word",
                best.near.alias("form"),
                "n",
                n_near,
                best.near_n.alias("form_n"),
            )
        )
        resolved_df = forms.join(_resolve_roots(forms, scratch), "word", "left")
        return keep(
            resolved_df.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )


def find_one_edit_pairs(
    words: DataFrame, scratch: Scratch, partition_words: int = WORDS_PER_PARTITION
) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word, n, other, other_n``.

    ``words`` must already be deduplicated and materialized.
    """
    assignments = words.selectExpr(
        "word", "n", "'' AS prefix", "'' AS suffix", "false AS edit_first"
    )
    finalized_dfs = []
    while True:
        assignments = _split_partitions(assignments)
        sizes = assignments.groupBy(PARTITION_COLUMNS).agg(
            F.expr("count(*) AS count"), F.max(_infix_length()).alias("free")
        )
        # A partition with a one-character infix cannot be split, but its size is bounded by the alphabet size.
        oversized_df = scratch.store(
            sizes.filter((F.col("count") > partition_words) & (F.col("free") > 1)).drop(
                "free"
            )
        )
        if oversized_df.isEmpty():
            break
        flagged_df = scratch.store(
            skew_aware_join(
                assignments, oversized_df, PARTITION_COLUMNS, ["word"], "left"
            )
        )
        finalized_dfs.append(flagged_df.filter("count IS NULL").drop("count"))
        assignments = flagged_df.filter("count IS NOT NULL").drop("count")
        finalized_dfs.append(
            assignments.filter(F.col("edit_first") & (_infix_length() <= 1))
        )
    partitioned_df = repartition_by_keys(
        reduce(DataFrame.unionByName, finalized_dfs, assignments), PARTITION_COLUMNS
    )
    grouped_df = partitioned_df.groupBy(PARTITION_COLUMNS).agg(
        F.expr("sort_array(collect_list(struct(word, n))) AS words")
    )
    partitions = grouped_df.filter("size(words) > 1").selectExpr(
        "length(prefix)", "edit_first", "words.word", "words.n"
    )
    return flat_map_rows(
        partitions,
        _find_partition_pairs,
        "word string, n bigint, other string, other_n bigint",
    )


def _infix_length() -> Column:
    return F.length("word") - F.length("prefix") - F.length("suffix")


def _split_partitions(assignments: DataFrame) -> DataFrame:
    """Reassign the words of each partition to its subpartitions.

    The transducer either copies the next character or edits immediately. In the latter case both infixes
    end with the same character, unless they have at most one; the caller keeps those in the parent partition.
    """
    longer_prefix = F.expr(
        "struct(left(word, length(prefix) + 1) AS prefix, suffix, false AS edit_first)"
    )
    edit_first_key = F.expr(
        "if(edit_first, NULL, struct(prefix, suffix, true AS edit_first))"
    )
    longer_suffix = F.expr(
        "struct(prefix, right(word, length(suffix) + 1) AS suffix, true AS edit_first)"
    )
    extended_key = F.when(
        _infix_length() > 0,
        F.when(F.col("edit_first"), longer_suffix).otherwise(longer_prefix),
    )
    return assignments.select(
        "word", "n", F.inline(F.array_compact(F.array(extended_key, edit_first_key)))
    )


def _find_partition_pairs(
    shared: int, edit_first: bool, words: list[str], counts
) -> Iterator[tuple]:
    counts = counts.tolist()
    for i, j in Acceptor([word[shared:] for word in words]).one_edit_pairs(edit_first):
        yield words[i], counts[i], words[j], counts[j]


def _resolve_roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve the ``root`` of every word that has a form by pointer jumping, halving each chain per iteration."""
    pointers = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_pointers = pointers.toDF("root", "further")
        jumps = scratch.store(
            pointers.groupBy("root").count().join(next_pointers, "root", "left")
        )
        if jumps.filter("further IS NOT NULL").isEmpty():
            return pointers
        joined_df = skew_aware_join(pointers, jumps, ["root"], ["word"])
        pointers = scratch.store(
            joined_df.selectExpr("word", "coalesce(further, root) AS root")
        )
