"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns exactly. Every stage processes long texts without truncation,
returns empty output for empty input, and passes extra columns through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from duecast.llm.decontamination import drop_contaminated
from duecast.llm.mixing import mix_sources, warn_of_missed_shares
from duecast.llm.near_duplicates import NearDuplicates
from duecast.llm.queries import (
    NUM_SHARDS,
    fit_quality_classifier,
    build_mixture_levels,
    read_corpus_table,
)
from duecast.llm.rows import pack_columns, unpack_columns
from duecast.llm.scratch import keep
from duecast.llm.sharding import assign_shards

# Fraction of the remaining tokens to sample. The rest is headroom for meeting the target weights.
MIXTURE_FRACTION = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` flags as low quality or toxic.

    Without labels, all documents are kept. Null text is scored as an empty string, a null source or
    language counts as a separate site, duplicate rows get the same prediction, and documents with a
    probability of exactly 0.5 are kept.
    """
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return classifier.drop_rejected(docs, host="source", path="lang")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest ID per cluster.

    Null, empty and blank texts are not clustered and are kept. Null IDs sort last, and duplicate rows
    are reduced to one.
    """
    return NearDuplicates(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from ``benchmark``.

    Null and empty texts have no words and are kept. IDs are ignored, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the tokens without replacement, matching the target weights as closely as possible.

    Groups that miss their target share are logged. Null and empty texts have no tokens and are dropped,
    a null source or language is treated as a regular group, and duplicate rows are sampled together.
    """
    packed_df = pack_columns(
        docs, doc_id="doc_id", text="text", lang="lang", source="source"
    )
    return unpack_columns(
        mix_sources(
            packed_df,
            build_mixture_levels(),
            corpus_share=MIXTURE_FRACTION,
            on_report=warn_of_missed_shares,
        )
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of nearly equal byte size.

    Every row gets a unique position, including duplicates. Null or empty text counts as one byte.
    """
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
