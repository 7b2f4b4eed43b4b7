"""Queries that run each corpus operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.llm.decontamination import PositionalIndex, compute_contamination
from duecast.llm.html_extraction import extract_main_text
from duecast.llm.line_dedup import remove_repeated_lines
from duecast.llm.mixing import MixtureLevel, mix_sources
from duecast.llm.near_duplicates import NearDuplicates
from duecast.llm.quality_classifier import QualityClassifier
from duecast.llm.quality_rules import NgramRatio, apply_quality_rules
from duecast.llm.sharding import assign_shards, stored_size
from duecast.llm.simhash import SimHashGroups
from duecast.llm.substring_dedup import remove_repeated_substrings
from duecast.llm.text import to_utf8_bytes
from duecast.llm.token_alignment import TokenAlignment, groups_digest
from duecast.llm.warc import read_page_inventory, write_pages
from duecast.operators.joins import Lookup
from duecast.runtime import estimate_size_bytes, work_folder
from duecast.sources.storage import escape_glob
from duecast.sources.tables import table_path

MIN_TASK_BYTES = 2 * 2**20
NUM_SHARDS = 16
PASSAGE_WORDS = 51
# Maps each domain to its sources. Unlisted sources are treated as web crawl.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
OTHER_LANGUAGE_WEIGHT = 0.05
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning a small single file that would otherwise run as one task."""
    df = spark.read.parquet(escape_glob(table_path(data_dir, name)))
    num_partitions = estimate_size_bytes(df) // MIN_TASK_BYTES
    should_repartition = (
        1 < num_partitions <= 2 * spark.sparkContext.defaultParallelism
        and len(df.inputFiles()) == 1
    )
    return df.repartition(num_partitions) if should_repartition else df


def domain() -> Column:
    domain_cases = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*domain_cases, F.lit("web"))


def build_mixture_levels() -> list[MixtureLevel]:
    """Build mixture levels with target weights for domains and languages, and equal weights for their sources."""
    return [
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Fit a classifier for the two labelled targets: junk and toxic text."""
    return QualityClassifier.fit(
        documents, labels, {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, each a contiguous ``doc_id`` range."""
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(manifest, NUM_SHARDS, size="size").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics and filter results per document, using documents labelled good as trusted text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    trusted_df = Lookup.build(trusted_labels.select("doc_id").distinct()).join(
        documents, ["doc_id"], "semi"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = apply_quality_rules(documents, NgramRatio.fit(trusted_df, documents))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "score")


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is kept.

    Documents have no URL, so their source is used as the host and their language as the path.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    classifier = fit_quality_classifier(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return classifier.classify(documents, host="source", path="lang").drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture at the target weights, using each document at most four times."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixture_df = mix_sources(
        documents, build_mixture_levels(), corpus_share=1.0, max_epochs=4
    )
    return mixture_df.select(
        "doc_id",
        domain().alias("domain"),
        "lang",
        "source",
        "n_tokens",
        "epoch",
        "draw",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with 13-word benchmark passages and summarize the matching items."""
    index = PositionalIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return compute_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return NearDuplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    ).membership()


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines from each document, whether single or consecutive and regardless of length."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return removal statistics, the remaining ``text`` and its digest.

    A passage of just over 50 words is usually under 400 bytes, so the result also counts the 51-word
    passages that a document shares with any other, whether or not they were removed.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_substrings(documents, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_shared_passages",
        (F.col("n_shared_passages") > 0).alias("has_repeated_passage"),
        "text",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and read back their inventory."""
    archive_dir = work_folder(spark, "archives")
    write_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_page_inventory(spark, archive_dir)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group, linking within Hamming distance 2."""
    membership_df = SimHashGroups(
        read_corpus_table(spark, data_dir, "documents")
    ).membership()
    return membership_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common their links are.

    ``ALIGNED_TOKENIZERS`` are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_paths = [
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNED_TOKENIZERS
    ]
    alignment = TokenAlignment(
        read_corpus_table(spark, data_dir, "documents"), *tokenizer_paths
    )
    count_to_array_col = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_sizes",
        "n_links": "a_sizes",
    }
    sizes = [
        F.size(array_col).cast("long").alias(name)
        for name, array_col in count_to_array_col.items()
    ]
    scores = alignment.link_scores().alias("scores")
    digest = groups_digest().alias("groups_sha256")
    summary_df = alignment.summarize("doc_id", *sizes, scores, digest)
    return summary_df.select("doc_id", *count_to_array_col, "scores.*", "groups_sha256")
