import pyarrow as pa

from duecast.llm.rows import BYTES_PER_BATCH, flat_map_rows, small_parts


def test_splits_batches_by_byte_limit():
    texts = ["short"] * 100 + ["x" * 2**20] * 20 + [None, "y" * 2 * BYTES_PER_BATCH, ""]
    batches = list(small_parts(pa.record_batch({"text": texts})))
    assert all(len(batch) == 1 or batch.nbytes <= BYTES_PER_BATCH for batch in batches)
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_maps_each_row_once_in_order_regardless_of_size(spark):
    input_df = spark.range(0, 1200, 1, 1).selectExpr(
        "id", "repeat('x', if(id % 100 = 0, 1000000, 1))"
    )
    mapped_df = flat_map_rows(
        input_df,
        lambda key, text: [(key, len(text))] * (key % 3),
        "key bigint, size int",
    )
    assert mapped_df.collect() == [
        (key, 1 if key % 100 else 10**6) for key in range(1200) for _ in range(key % 3)
    ]
