"""Group near-duplicate documents by word shingle similarity and keep one representative per group."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.columns import as_column
from duecast.llm.chosen_path import ChosenPathJoin
from duecast.llm.components import connected_components
from duecast.llm.rows import pack_columns, flat_map_rows, unpack_columns
from duecast.llm.scratch import Scratch, skew_aware_join, keep
from duecast.llm.shingles import build_shingle_set
from duecast.llm.text import text_key, to_utf8_bytes


class NearDuplicates:
    """Near-duplicate document groups, computed once at construction.

    Each document is a set of shingles of ``shingle_words`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text forms one shingle. ``similarity_join`` links similar sets, and each connected
    component is a group. Identical texts are deduplicated before the join.

    Null, empty and blank texts have no shingles and never match, even with each other.
    Long texts are not truncated, and the similarity threshold is inclusive. Null ids sort last,
    and ties between ids are broken by text hash. Empty input yields no groups.
    Other columns are ignored, regardless of their names.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        similarity_join: ChosenPathJoin = ChosenPathJoin(),
        id_column: str = "doc_id",
        text: str = "text",
    ):
        if shingle_words < 1:
            raise ValueError("A shingle needs at least one word")
        self._rows = pack_columns(documents, doc_id=id_column, text_key=text_key(text))
        texts_df = documents.select(
            as_column(id_column), text_key(text), to_utf8_bytes(text)
        ).toDF("doc_id", "text_key", "data")
        find_roots = similarity_join.root_finder()

        def compute_signature(doc_id, key: bytes, data: bytes) -> Iterator[tuple]:
            shingles = build_shingle_set(data, shingle_words)
            yield doc_id, key, len(shingles), find_roots(shingles)

        def serialize_shingles(vertex: int, data: bytes) -> Iterator[tuple]:
            yield vertex, build_shingle_set(data, shingle_words).tobytes()

        id_type = texts_df.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, text_key binary, size bigint, roots array<bigint>"
        self._signed = keep(flat_map_rows(texts_df, compute_signature, schema))
        with Scratch(documents.sparkSession) as scratch:
            distinct_df = scratch.store(_deduplicate_texts(self._signed))

            def load_shingles(vertices_df: DataFrame) -> DataFrame:
                requested_df = distinct_df.join(vertices_df, "vertex").select(
                    "text_key", "vertex"
                )
                matched_df = (
                    texts_df.select("text_key", "data")
                    .dropDuplicates(["text_key"])
                    .join(requested_df, "text_key")
                )
                return flat_map_rows(
                    matched_df.select("vertex", "data"),
                    serialize_shingles,
                    "vertex bigint, shingles binary",
                )

            components_df = connected_components(
                similarity_join.links(distinct_df, load_shingles, scratch), scratch
            )
            self._groups = keep(
                _assign_text_groups(distinct_df, components_df, scratch)
            )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's lowest id) and ``kept`` per input row.

        Rows with the same id and text get the same result.
        """
        component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        members_df = self._with_group(self._signed.drop("roots"))
        return members_df.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id,
            _is_group_representative().alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Return the first row of each group, unchanged. Rows with the same id and text are deduplicated."""
        representatives_df = self._with_group(self._rows).filter(
            _is_group_representative()
        )
        if (
            not self._signed.groupBy("doc_id", "text_key")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            representatives_df = representatives_df.dropDuplicates(
                ["doc_id", "text_key"]
            )
        return unpack_columns(representatives_df)

    def _with_group(self, df: DataFrame) -> DataFrame:
        return skew_aware_join(df, self._groups, ["text_key"], ["doc_id"], "left")


def _is_group_representative() -> Column:
    return F.expr(
        "first IS NULL OR (first.text_key = text_key AND first.doc_id <=> doc_id)"
    )


def _deduplicate_texts(signatures_df: DataFrame) -> DataFrame:
    """Assign a ``vertex`` id to each distinct non-blank text, with its lowest document id and row ``count``."""
    signature_aggs = [F.first(name).alias(name) for name in ("size", "roots")]
    grouped_texts = signatures_df.filter("size > 0").groupBy("text_key")
    distinct_df = grouped_texts.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("count"), *signature_aggs
    )
    return distinct_df.withColumn("vertex", F.monotonically_increasing_id())


def _assign_text_groups(
    distinct_df: DataFrame, components_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map each text with exact or near duplicates to its group's representative document, ``first``."""
    members_df = scratch.store(
        distinct_df.join(components_df, "vertex", "left")
        .filter("root IS NOT NULL OR count > 1")
        .selectExpr(
            "text_key", "doc_id", "count AS copies", "coalesce(root, vertex) AS root"
        )
    )
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_key")
    ).alias("first")
    groups_df = scratch.store(
        members_df.groupBy("root").agg(representative, F.count("*").alias("count"))
    )
    return skew_aware_join(members_df, groups_df, ["root"], ["text_key"]).selectExpr(
        "text_key", "copies AS count", "first"
    )
