"""Align two tokenizations of each text and count the token pairs that end at the same byte offset.

An alignment group is the shortest run of tokens on each side that decodes to the same bytes, as needed for
distillation between models with different tokenizers. The counts identify the best A token for each B token.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column
from duecast.llm.encoders import TokenizerFile, dictionary_encode_words
from duecast.llm.scratch import keep, write_table
from duecast.llm.shared_cuts import find_group_ends
from duecast.llm.text import to_utf8_bytes
from duecast.operators.tensors import list_lengths, to_list_array
from duecast.runtime import session_setting, work_folder

GROUP_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
SLICE_SIZE = 2**17
# Each row holds several integers per word, so limit how many rows are decoded or sent to Python at once.
ROWS_PER_GROUP = 256
BATCH_BYTES = 8 * 2**20


class TokenAlignment:
    """Align a corpus across tokenizers A and B, each a path to a byte-level ``.json`` or SentencePiece ``.model``.

    Both encode the text with a leading space and no special tokens. Tokens are split into groups at byte
    offsets where both sides have a token boundary. A link pairs a group's last A token with its last B token.

    ``groups`` has one row per input row: ``doc_id``, ``a_ids``, ``b_ids`` and the token counts of successive
    groups, ``a_sizes`` and ``b_sizes``. ``link_counts`` has one row per linked ``a_id`` and ``b_id`` with its
    corpus-wide ``count``; ``is_best`` marks the highest count for each B id, including ties.

    Null and empty texts have no tokens, nor do texts that fail to round-trip exactly through either tokenizer.
    Long texts are not truncated. Duplicate rows and ids are all preserved and counted, and ids may be null.
    Empty input yields two empty tables. Other columns are ignored regardless of name.
    """

    def __init__(
        self,
        documents: DataFrame,
        tokenizer_a: str,
        tokenizer_b: str,
        id_column: str = "doc_id",
        text: str = "text",
    ):
        files = TokenizerFile.read(tokenizer_a), TokenizerFile.read(tokenizer_b)
        prefixed_text = F.concat(F.lit(" "), F.nullif(as_column(text), F.lit("")))
        texts = documents.select(
            as_column(id_column), to_utf8_bytes(prefixed_text)
        ).toDF("doc_id", "data")
        group_schema = ", ".join(f"{name} array<int>" for name in GROUP_COLUMNS)
        aligned_df = texts.mapInArrow(
            partial(_align_batches, files),
            f"doc_id {texts.dtypes[0][1]}, {group_schema}",
        )
        folder = work_folder(documents.sparkSession, "alignment")
        self.groups = write_table(
            aligned_df, folder, {"parquet.block.row.count.limit": str(ROWS_PER_GROUP)}
        )

        partial_counts = self.groups.select(*GROUP_COLUMNS).mapInArrow(
            _count_links, "a_id int, b_id int, count bigint"
        )
        counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("count").alias("count")
        )
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        self.link_counts = _persist_in_small_batches(
            counts.withColumn("is_best", F.col("count") == max_count)
        )

    def summarize(self, *columns: ColumnLike) -> DataFrame:
        """Compute and persist expressions over ``groups``, such as ``link_scores()``, in one low-memory pass."""
        return _persist_in_small_batches(self.groups.select(*columns))

    def link_scores(self) -> Column:
        """Return a struct per ``groups`` row: ``n_best`` (number of best links) and ``count_sum`` (sum of link counts).

        The counts are broadcast. In each link one token is a suffix of the other, so the number of pairs
        is roughly bounded by the byte size of the two vocabularies, regardless of corpus size.
        """
        table = self.link_counts.toArrow()
        keys = _pack_pair_keys(table["a_id"].to_numpy(), table["b_id"].to_numpy())
        values = np.array(
            [table[name].to_numpy() for name in ("is_best", "count")], np.int64
        )
        broadcast_lookup = self.groups.sparkSession.sparkContext.broadcast(
            (np.sort(keys), values[:, np.argsort(keys)])
        )

        @F.arrow_udf("struct<n_best:bigint, count_sum:bigint>")
        def score(
            a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
        ) -> pa.Array:
            sorted_keys, metrics = broadcast_lookup.value
            totals = [np.zeros((2, 0), np.int64)]
            for chunk in _slice_batch(
                pa.record_batch([a_ids, b_ids, a_sizes, b_sizes], names=GROUP_COLUMNS)
            ):
                links = pa.array(_compute_link_keys(chunk)).dictionary_encode()
                indices = np.searchsorted(sorted_keys, links.dictionary.to_numpy())[
                    links.indices.to_numpy()
                ]
                totals.append(
                    [
                        _sum_per_list(metric[indices], list_lengths(chunk["a_sizes"]))
                        for metric in metrics
                    ]
                )
            return pa.StructArray.from_arrays(
                list(np.hstack(totals)), ["n_best", "count_sum"]
            )

        return score(*GROUP_COLUMNS)


def groups_digest() -> Column:
    """Return the SHA-256 of a ``groups`` row's ids serialized as ``a1,a2|b1;a3|b2,b3``, or "" if it has no tokens."""

    @F.arrow_udf("string")
    def digest(
        a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
    ) -> pa.Array:
        max_id = max(pc.max(ids.flatten()).as_py() or 0 for ids in (a_ids, b_ids))
        ids, delimiter_indices = np.divmod(np.arange(3 * (max_id + 1)), 3)
        id_strings = pc.binary_join_element_wise(
            pc.cast(ids, pa.string()),
            pa.array([",", "|", ";"]).take(delimiter_indices),
            "",
        )
        digests = []
        for chunk in _slice_batch(
            pa.record_batch([a_ids, b_ids, a_sizes, b_sizes], names=GROUP_COLUMNS)
        ):
            serialized = id_strings.take(_interleave_group_tokens(chunk))
            offsets = np.frombuffer(serialized.buffers()[1], np.int32)
            content = memoryview(serialized.buffers()[2])
            token_counts = list_lengths(chunk["a_ids"]) + list_lengths(chunk["b_ids"])
            for start, stop in pairwise(
                offsets[np.append(0, token_counts.cumsum())].tolist()
            ):
                digests.append(
                    hashlib.sha256(content[start : stop - 1]).hexdigest()
                    if stop > start
                    else ""
                )
        return pa.array(digests, pa.string())

    return digest(*GROUP_COLUMNS)


def _persist_in_small_batches(df: DataFrame) -> DataFrame:
    with session_setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    ):
        return keep(df)


def _align_batches(
    files: tuple[TokenizerFile, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoders = []
    for batch in filter(len, batches):
        encoders = encoders or [file.load() for file in files]
        skip_word_split = any(encoder.joins_words for encoder in encoders)
        chunks = list(_slice_batch(batch, pc.binary_length(batch["data"])))
        words, encoded_chunks = dictionary_encode_words(
            [chunk["data"].cast(pa.binary()) for chunk in chunks], skip_word_split
        )
        (a_words, a_is_exact), (b_words, b_is_exact) = (
            encoder.token_ids(words) for encoder in encoders
        )
        a_widths, b_widths = (
            pc.binary_length(encoder.spells).to_numpy() for encoder in encoders
        )
        is_lossy = ~(a_is_exact & b_is_exact)
        for chunk, texts in zip(chunks, encoded_chunks):
            lengths, word_indices = list_lengths(texts), texts.flatten().to_numpy()
            is_valid = _sum_per_list(is_lossy[word_indices], lengths) == 0
            lengths, word_indices = (
                lengths * is_valid,
                word_indices[is_valid.repeat(lengths)],
            )
            (a_ids, n_a), (b_ids, n_b) = (
                _concatenate_lists(ids.take(word_indices), lengths)
                for ids in (a_words, b_words)
            )
            a_bounds = np.append(0, n_a.cumsum())
            last_tokens = find_group_ends(
                a_widths[a_ids].cumsum(), b_widths[b_ids].cumsum(), a_bounds
            )
            n_groups = np.diff(np.searchsorted(last_tokens[0], a_bounds))
            sizes = [
                to_list_array(np.diff(last, prepend=-1).astype(np.int32), n_groups)
                for last in last_tokens
            ]
            columns = [
                chunk["doc_id"],
                to_list_array(a_ids, n_a),
                to_list_array(b_ids, n_b),
                *sizes,
            ]
            yield pa.record_batch(columns, names=["doc_id", *GROUP_COLUMNS])


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        keys, counts = (
            pa.chunked_array(list(map(_compute_link_keys, _slice_batch(batch))))
            .value_counts()
            .flatten()
        )
        a_ids, b_ids = (
            ids.astype(np.int32) for ids in np.divmod(keys.to_numpy(), 2**32)
        )
        yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "count": counts})


def _compute_link_keys(rows: pa.RecordBatch) -> np.ndarray:
    """Pack each group's last A id and last B id into a single integer key."""
    a_ids, b_ids, a_sizes, b_sizes = (
        rows[name].flatten().to_numpy() for name in GROUP_COLUMNS
    )
    return _pack_pair_keys(a_ids[a_sizes.cumsum() - 1], b_ids[b_sizes.cumsum() - 1])


def _pack_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _interleave_group_tokens(rows: pa.RecordBatch) -> np.ndarray:
    """Interleave tokens by group, encoded as ``3 * id`` plus 1 for a group's last A token or 2 for its last B token."""
    a_ids, b_ids, a_sizes, b_sizes = (
        rows[name].flatten().to_numpy() for name in GROUP_COLUMNS
    )
    a_stops = a_sizes.cumsum()
    b_stops = b_sizes.cumsum()
    codes = np.empty(len(a_ids) + len(b_ids), np.int32)
    codes[np.arange(len(a_ids)) + (b_stops - b_sizes).repeat(a_sizes)] = 3 * a_ids
    codes[np.arange(len(b_ids)) + a_stops.repeat(b_sizes)] = 3 * b_ids
    codes[a_stops + b_stops - b_sizes - 1] += 1
    codes[a_stops + b_stops - 1] += 2
    return codes


def _slice_batch(
    batch: pa.RecordBatch, sizes: pa.Array | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose row ``sizes`` (A token counts by default) sum to about ``SLICE_SIZE``."""
    slice_ids = (
        np.cumsum(list_lengths(batch["a_ids"]) if sizes is None else sizes)
        // SLICE_SIZE
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(batch)]
    ):
        yield batch.slice(start, stop - start)


def _concatenate_lists(
    lists: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the total length of each run of ``counts`` consecutive lists."""
    return lists.flatten().to_numpy(), _sum_per_list(list_lengths(lists), counts)


def _sum_per_list(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, values.cumsum())[np.append(0, lengths.cumsum())])
