"""Detect benchmark contamination in training text using a positional inverted index."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecast.functions.columns import as_column
from duecast.llm.rows import pack_columns, with_pushdown_barrier, unpack_columns
from duecast.llm.scratch import Scratch, skew_aware_join, keep, write_table
from duecast.llm.text import matches, text_key
from duecast.operators.joins import Lookup
from duecast.runtime import work_folder
from duecast.sources.storage import escape_glob

# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# Segments are sorted by term, so their Parquet dictionary pages should fit the whole vocabulary.
SEGMENT_OPTIONS = {"parquet.dictionary.page.size": str(16 * 2**20)}


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted ``(term, doc, position)`` postings for every word, reusable across benchmarks.

    Each input partition becomes one segment sorted by term, so building needs no shuffle and
    frequent words cause no skew. ``doc`` is a surrogate key for the input row. Each row also has
    one entry with a null term that holds its ``header``.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> "PositionalIndex":
        """Index all documents into the new folder ``path``, which defaults to one under the shared folder."""
        tokenized = documents.select(
            F.monotonically_increasing_id().alias("doc"),
            as_column(id_column).alias("doc_id"),
            text_key(text).alias("text_key"),
            F.array_prepend(matches(text, WORD_PATTERN), "").alias("words"),
        ).withColumn("n_words", F.size("words").cast("long") - 1)
        tokens = tokenized.select(
            "doc",
            "doc_id",
            "text_key",
            "n_words",
            F.posexplode("words").alias("place", "word"),
        )
        is_header = F.col("place") == 0
        entries = tokens.select(
            F.when(~is_header, _hash_term(F.col("word"))).alias("term"),
            "doc",
            (F.col("place") - 1).alias("position"),
            F.when(is_header, F.struct("doc_id", "text_key", "n_words")).alias(
                "header"
            ),
        )
        path = path or work_folder(documents.sparkSession, "index")
        return cls(
            write_table(entries.sortWithinPartitions("term"), path, SEGMENT_OPTIONS)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(escape_glob(path)))

    @property
    def postings(self) -> DataFrame:
        return self.entries.filter("term IS NOT NULL").select("term", "doc", "position")

    @property
    def documents(self) -> DataFrame:
        """The ``doc``, ``doc_id``, ``text_key`` and ``n_words`` of every indexed row."""
        return self.entries.filter("term IS NULL").select("doc", "header.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, a DataFrame of distinct ``phrase`` keys with their ``terms``.

        A match contains the terms in order with at most ``slop`` other words among them. The result
        has its ``doc``, ``phrase``, the word positions ``start`` and ``stop``, and whether it is ``exact``.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        with Scratch(phrases.sparkSession) as scratch:
            lookup = Lookup.measure(scratch.store(self._rarest_first(phrases, scratch)))
            query_terms = lookup.table
            shift = F.explode(F.sequence(F.lit(0), F.lit(slop)))

            def probe(
                candidates: DataFrame, terms: DataFrame, postings: DataFrame
            ) -> DataFrame:
                """Return the positions at which the candidates contain the given ``terms``."""
                expected = (
                    lookup.part(terms)
                    .join(candidates, ["phrase"], "inner")
                    .withColumn("shift", shift)
                )
                term_postings = lookup.part(terms.select("term").distinct()).join(
                    postings, ["term"], "semi"
                )
                expected_positions = expected.withColumn(
                    "position", F.expr("start + offset + shift")
                )
                return expected_positions.join(
                    term_postings, ["doc", "position", "term"], "semi"
                )

            seeds = (
                lookup.part(query_terms.filter("rarity = 1"))
                .join(self.postings, ["term"], "inner")
                .withColumn("shift", shift)
                .selectExpr("doc", "phrase", "position - offset - shift AS start")
            )
            filtered_seeds = probe(
                seeds, query_terms.filter("rarity = least(2, length)"), self.postings
            )
            candidates = scratch.store(
                filtered_seeds.select("doc", "phrase", "start").distinct()
            )
            # Read the posting lists of the remaining, more frequent terms only for candidate documents.
            docs = Lookup.measure(scratch.store(candidates.select("doc").distinct()))
            return keep(
                _filter_ordered_matches(
                    probe(
                        candidates,
                        query_terms,
                        docs.join(self.postings, ["doc"], "semi"),
                    )
                )
            )

    def _rarest_first(self, phrases: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each phrase's terms with their ``offset``, ranked by ascending posting list length."""
        terms = phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        vocabulary = Lookup.measure(scratch.store(terms.select("term").distinct()))
        frequencies = (
            vocabulary.join(self.postings, ["term"], "semi").groupBy("term").count()
        )
        rarity = F.row_number().over(
            Window.partitionBy("phrase").orderBy("count", "offset")
        )
        return (
            vocabulary.part(frequencies)
            .join(terms, ["term"])
            .withColumn("rarity", rarity)
            .drop("count")
        )


def extract_benchmark_phrases(
    benchmark: DataFrame,
    width: int = 13,
    id_column: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Extract each item's n-grams of ``width`` words as ``item_id``, ``phrase`` and ``terms``.

    A shorter item yields a single n-gram, and an item without words yields none.
    """
    items = benchmark.select(
        as_column(id_column).cast("string").alias("item_id"),
        with_pushdown_barrier(
            F.transform(matches(text, WORD_PATTERN), _hash_term)
        ).alias("terms"),
    ).filter(F.size("terms") > 0)
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("terms") - (width - 1), F.lit(1)))
    )
    ngrams = items.withColumn("start", starts).select(
        "item_id", F.slice("terms", "start", width).alias("terms")
    )
    return ngrams.select("item_id", F.xxhash64("terms").alias("phrase"), "terms")


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return one row per indexed document describing its overlap with the ``benchmark`` items.

    Matching ignores ASCII case and punctuation between words. ``n_hit`` of a document's ``n_words``
    are covered by a matching n-gram, and ``item_ids`` lists the matched items, sorted as strings.
    A document is ``contaminated`` if at least one word and at least ``min_hit_percent`` of its words match.

    Null and empty texts have no words, and long texts are searched in full. Each input row is evaluated
    independently, even if its id is null or duplicated. Items with the same id are listed once, and
    items with a null id count toward ``n_hit`` but are not listed. Either table may be empty, and other
    columns are ignored.
    """
    with Scratch(benchmark.sparkSession) as scratch:
        ngrams = Lookup.measure(
            scratch.store(extract_benchmark_phrases(benchmark, width).distinct())
        )
        occurrences = index.search(
            ngrams.table.select("phrase", "terms").distinct(), slop
        )
        preceding = (
            Window.partitionBy("doc")
            .orderBy("start", "stop")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        new_hit_count = F.greatest(
            F.col("stop") - F.greatest("start", F.max("stop").over(preceding)), F.lit(0)
        )
        hits = (
            occurrences.withColumn("hit", new_hit_count)
            .groupBy("doc", "phrase")
            .agg(F.sum("hit").alias("hit"))
        )
        items = ngrams.part(ngrams.table.select("phrase", "item_id")).join(
            hits, ["phrase"], "inner"
        )
        overlap = keep(
            hits.groupBy("doc")
            .agg(F.sum("hit").alias("n_hit"))
            .join(
                items.groupBy("doc").agg(
                    F.sort_array(F.collect_set("item_id")).alias("item_ids")
                ),
                "doc",
            )
        )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return index.documents.join(overlap, "doc", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    **options
) -> DataFrame:
    """Drop the rows flagged by ``compute_contamination`` with the given ``options``, leaving the rest unchanged."""
    report = compute_contamination(
        PositionalIndex.build(documents, None, id_column, text), benchmark, **options
    )
    contaminated_keys = keep(report.filter("contaminated").groupBy("text_key").count())
    packed_df = pack_columns(documents, text_key=text_key(text), doc_id=id_column)
    return unpack_columns(
        skew_aware_join(packed_df, contaminated_keys, ["text_key"], ["doc_id"], "anti")
    )


def _hash_term(word: Column) -> Column:
    """Hash a word after lowercasing only A-Z. ASCII words use ``lower``, which is much faster than ``translate``."""
    ascii_lower = F.when(F.octet_length(word) == F.length(word), F.lower(word))
    return F.xxhash64(
        ascii_lower.otherwise(
            F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def _filter_ordered_matches(term_hits: DataFrame) -> DataFrame:
    """Keep the candidates whose terms all occur in order from ``start``, matching each at its earliest position."""

    def make_state(matched: Column, stop: Column) -> Column:
        return F.struct(matched.alias("matched"), stop.alias("stop"))

    def extend_match(acc: Column, hit: Column) -> Column:
        is_in_order = F.when(acc.matched == 0, hit.position == acc.stop).otherwise(
            hit.position >= acc.stop
        )
        next_state = make_state(acc.matched + 1, hit.position + 1)
        return F.when((hit.offset == acc.matched) & is_in_order, next_state).otherwise(
            acc
        )

    sorted_hits = F.sort_array(F.collect_list(F.struct("offset", "position")))
    return (
        term_hits.groupBy("doc", "phrase", "start", "length")
        .agg(
            F.aggregate(
                sorted_hits, make_state(F.lit(0), F.col("start")), extend_match
            ).alias("chain")
        )
        .filter("chain.matched = length")
        .selectExpr(
            "doc",
            "phrase",
            "start",
            "chain.stop",
            "chain.stop - start = length AS exact",
        )
    )
