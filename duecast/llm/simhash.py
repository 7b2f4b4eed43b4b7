"""Group and deduplicate near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from duecast.functions.columns import as_column
from duecast.llm.components import connected_components
from duecast.llm.hamming_join import find_hamming_edges
from duecast.llm.rows import pack_columns, flat_map_rows, unpack_columns
from duecast.llm.scratch import Scratch, skew_aware_join, keep
from duecast.llm.text import text_key, to_utf8_bytes

SHINGLE_CHUNK_SIZE = 2**15


class SimHashGroups:
    """Near-duplicate document groups, computed once on construction.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingles are all runs of ``shingle_words``
    words joined by a space, including duplicates, or all its words if it has fewer. A fingerprint bit is
    set if it is set in more than half of the shingles' XXH64 hashes, so ties give 0. Fingerprints within
    Hamming distance ``max_distance`` are linked, and each connected component forms a group.
    Identical fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Long texts are not
    truncated. Null IDs sort last, and ties between IDs are broken by a hash of the text. Empty input
    gives no groups. Other columns are ignored, regardless of their names.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 3,
        max_distance: int = 2,
        seed: int = 42,
        id_column: str = "doc_id",
        text: str = "text",
    ):
        if shingle_words < 1:
            raise ValueError("A shingle needs at least one word")
        self._rows = pack_columns(
            documents, identity=_row_sort_key(as_column(id_column), text_key(text))
        )
        texts_df = documents.select(
            as_column(id_column), text_key(text), to_utf8_bytes(text)
        )

        def fingerprint_row(doc_id, text_hash: bytes, data: bytes) -> Iterator[tuple]:
            yield doc_id, text_hash, fingerprint(data, shingle_words, seed)

        self._signed = keep(
            flat_map_rows(
                texts_df,
                fingerprint_row,
                f"doc_id {texts_df.dtypes[0][1]}, text_key binary, fingerprint bigint",
            )
        )
        min_row_key = F.min(_row_sort_key(F.col("doc_id"), F.col("text_key"))).alias(
            "first"
        )
        with Scratch(documents.sparkSession) as scratch:
            fingerprints_df = scratch.store(
                self._signed.groupBy("fingerprint").agg(
                    min_row_key, F.count("*").alias("copies")
                )
            )
            components_df = connected_components(
                find_hamming_edges(fingerprints_df, max_distance, scratch), scratch
            )
            self._groups = keep(
                _assign_fingerprint_groups(
                    fingerprints_df, components_df.toDF("fingerprint", "root"), scratch
                )
            )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` (a signed integer), ``component_id`` and ``kept`` for each input row.

        The component ID is its lowest document ID, and that document is kept. Rows with the same ID and text
        get the same result.
        """
        return self._with_first().select(
            "doc_id",
            "fingerprint",
            F.col("first.doc_id").alias("component_id"),
            F.expr("first = identity AS kept"),
        )

    def survivors(self) -> DataFrame:
        """Return the first row of each group, unchanged. Rows with the same ID and text are deduplicated."""
        counts_df = (
            self._with_first()
            .groupBy("identity", F.expr("first = identity AS kept"))
            .count()
        )
        flagged_df = skew_aware_join(
            self._rows,
            keep(counts_df.filter("NOT kept OR count > 1")),
            ["identity"],
            how="left",
        )
        return unpack_columns(
            flagged_df.filter("kept IS NULL").union(
                flagged_df.filter("kept").dropDuplicates(["identity"])
            )
        )

    def _with_first(self) -> DataFrame:
        joined_df = skew_aware_join(
            self._signed, self._groups, ["fingerprint"], ["doc_id"], "left"
        )
        row_key = _row_sort_key(F.col("doc_id"), F.col("text_key"))
        return joined_df.withColumns(
            {"identity": row_key, "first": F.coalesce("first", row_key)}
        ).drop("count")


def fingerprint(data: bytes, shingle_words: int, seed: int) -> int:
    """Return the SimHash of a UTF-8 text's word shingles as a signed 64-bit integer."""
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for chunk in batched(shingles, SHINGLE_CHUNK_SIZE):
        hashes = np.frombuffer(
            b"".join([xxh64_digest(shingle, seed) for shingle in chunk]), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _row_sort_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a key that identifies a row and sorts by ID (nulls last), then text hash. Lower keys take priority."""
    return F.struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_key"),
    )


def _assign_fingerprint_groups(
    fingerprints_df: DataFrame, components_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each duplicated or linked fingerprint with its row ``count`` and the key of its group's ``first`` row."""
    members_df = scratch.store(
        fingerprints_df.join(components_df, "fingerprint", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr(
            "fingerprint",
            "first AS own",
            "copies",
            "coalesce(root, fingerprint) AS root",
        )
    )
    groups_df = scratch.store(
        members_df.groupBy("root").agg(
            F.min("own").alias("first"), F.count("*").alias("count")
        )
    )
    joined_df = skew_aware_join(members_df, groups_df, ["root"], ["fingerprint"])
    return joined_df.selectExpr("fingerprint", "copies AS count", "first")
