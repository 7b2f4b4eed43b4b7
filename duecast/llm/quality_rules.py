"""Rule-based quality filtering using text statistics and a likelihood ratio against trusted text.

The ratio follows importance resampling (Xie et al., 2023): unigrams and bigrams are hashed into
a fixed number of buckets, with one multinomial for the trusted texts and one for the raw corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, array_literal
from duecast.llm.rows import pack_columns, with_pushdown_barrier, let, unpack_columns
from duecast.llm.text import coalesce_text, matches, words

# A token is a run of ASCII punctuation, or a run of any other non-whitespace characters.
TOKEN_PATTERN = r"[^\p{Punct}\s]+|\p{Punct}+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
# Log ratios are stored as fixed-point integers in this unit, so their sums are exact.
NATS_PER_UNIT = 1e-4


@dataclass(frozen=True)
class NgramRatio:
    """Log-likelihood ratios of trusted text to the raw corpus, one per n-gram hash bucket."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        raw_df: DataFrame,
        text: str = "text",
        num_buckets: int = 16_384,
        smoothing: float = 10.0,
    ) -> "NgramRatio":
        """Fit the ratios from all n-grams in both DataFrames, collecting only per-bucket totals.

        Trusted counts are smoothed with an average of ``smoothing`` pseudocounts per bucket, following the
        raw corpus distribution. A small trusted set gives log ratios near zero, and an empty one exactly zero.
        """
        texts_df = trusted_df.select(
            coalesce_text(text).alias("text"), F.lit(True).alias("trusted")
        ).union(raw_df.select(coalesce_text(text), F.lit(False)))
        # Hash after the explode to benefit from codegen, which lambdas inside ``transform`` do not use.
        ngrams_df = (
            texts_df.select("trusted", matches("text", TOKEN_PATTERN).alias("tokens"))
            .select("*", F.posexplode_outer("tokens").alias("place", "token"))
            .select(
                "trusted",
                F.stack(
                    F.lit(2),
                    *_buckets(
                        F.col("token"), F.expr("get(tokens, place + 1)"), num_buckets
                    ),
                ),
            )
            .toDF("trusted", "bucket")
            .dropna()
        )
        trusted_counts = [0] * num_buckets
        raw_counts = [1] * num_buckets
        for is_trusted, bucket, count in (
            ngrams_df.groupBy("trusted", "bucket").count().collect()
        ):
            (trusted_counts if is_trusted else raw_counts)[bucket] += count
        prior = smoothing * num_buckets
        trusted_total = sum(trusted_counts)
        raw_total = sum(raw_counts)
        ratios = [
            (n_trusted * raw_total / n_raw + prior) / (trusted_total + prior)
            for n_trusted, n_raw in zip(trusted_counts, raw_counts)
        ]
        return cls(tuple(round(math.log(ratio) / NATS_PER_UNIT) for ratio in ratios))

    def score(self, text: ColumnLike) -> Column:
        """Return the mean log ratio of a text's n-grams in nats, or 0 if it has none."""
        lookup_table = array_literal(self.log_ratios, "bigint")

        def lookup_log_ratio(token: Column, next_token: Column) -> Column:
            unigram_bucket, bigram_bucket = _buckets(
                token, next_token, len(self.log_ratios)
            )
            return lookup_table[unigram_bucket] + F.coalesce(
                lookup_table[bigram_bucket], F.lit(0)
            )

        def compute_mean(tokens: Column) -> Column:
            ratios = F.zip_with(tokens, _drop_first(tokens, 1), lookup_log_ratio)
            total = F.aggregate(
                ratios, F.lit(0).cast("long"), lambda acc, ratio: acc + ratio
            )
            return total * NATS_PER_UNIT / F.greatest(2 * F.size(tokens) - 1, F.lit(1))

        return let(matches(text, TOKEN_PATTERN), compute_mean)


def apply_quality_rules(
    documents: DataFrame,
    model: NgramRatio,
    text: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = -0.1,
) -> DataFrame:
    """Add ``text_statistics``, ``base_failed``, the model's ``score`` and ``kept``, without a shuffle.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated windows. Other texts are kept if they score at least
    ``min_score``. The default is slightly negative because texts in a clean corpus score around zero.

    Null and empty texts get zero counts and a zero score, and fail. Long texts are not truncated.
    Thresholds are inclusive, and duplicate rows get the same result. Empty input gives empty
    output. Result columns overwrite input columns with the same names.
    """
    metrics = F.struct(
        text_statistics(text).alias("counts"), model.score(text).alias("score")
    )
    metrics_df = pack_columns(documents, found=with_pushdown_barrier(metrics))
    counts = F.col("found.counts")
    score = F.col("found.score")
    failed = (counts.n_words < min_words) | (
        100 * counts.n_repeat_words > max_repeat_percent * counts.n_words
    )
    results = {
        name: counts[name] for name in metrics_df.select("found.counts.*").columns
    }
    return unpack_columns(
        metrics_df,
        results
        | {
            "base_failed": failed,
            "score": score,
            "kept": ~failed & (score >= min_score),
        },
    )


def text_statistics(text: ColumnLike) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    ``n_words`` counts words, ``word_chars`` their code points, ``n_symbols`` markup characters,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    words inside any five-word window that occurs more than once.
    """
    lines = F.filter(F.split(coalesce_text(text), "\n"), lambda line: line.rlike(r"\S"))

    def compute_counts(word_array: Column) -> Column:
        counts = {
            "n_words": F.size(word_array),
            "word_chars": F.length(F.concat_ws("", word_array)),
            "n_symbols": F.regexp_count(coalesce_text(text), F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                _hash_word_windows(word_array), _count_repeated_words
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return let(words(text), compute_counts)


def _buckets(token: Column, next_token: Column, num_buckets: int) -> list[Column]:
    """Return the unigram and bigram hash buckets, each null if that n-gram does not exist."""
    return [
        F.when(token.isNotNull(), F.pmod(F.hash(token), F.lit(num_buckets))),
        F.when(
            next_token.isNotNull(),
            F.pmod(F.hash(token, next_token), F.lit(num_buckets)),
        ),
    ]


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _hash_word_windows(word_array: Column) -> Column:
    """Hash every five-word sliding window by combining 1-, 2- and 4-gram hashes."""

    def combine(prefixes: Column, suffixes: Column, offset: int) -> Column:
        return F.zip_with(
            prefixes,
            _drop_first(suffixes, offset),
            lambda left, right: left.bitwiseXOR(F.shiftleft(right, offset)),
        )

    def hash_five_grams(unigrams: Column) -> Column:
        return combine(
            let(
                combine(unigrams, unigrams, 1),
                lambda bigrams: combine(bigrams, bigrams, 2),
            ),
            unigrams,
            4,
        )

    hashes = let(
        F.transform(word_array, lambda word: F.xxhash64(word)), hash_five_grams
    )
    return F.slice(
        hashes, 1, F.greatest(F.size(word_array) - (REPEAT_WINDOW - 1), F.lit(0))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Sort the window hashes to find duplicates, then count the words those windows cover."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_entries, i - 1).hash == entry.hash) | (
                F.get(sorted_entries, i + 1).hash == entry.hash
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, increment: acc + increment)

    entries = F.transform(
        windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
    )
