"""Bloom filtering to drop most rows with no match in another table before the shuffle."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.operators.joins import get_broadcast_limit

# Size of a row with two numeric columns in a broadcast hash table.
BYTES_PER_WORD = 64
BITS_PER_KEY = 4
KEYS_PER_WORD = 5


def bloom_filter_capacity(spark: SparkSession) -> int:
    """Return the number of keys one filter can hold before its false positive rate exceeds about 1%."""
    return KEYS_PER_WORD * _words(spark)


def mark_possible_keys(
    df: DataFrame, row_hash: Column, key_hashes: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for rows whose 64-bit hash may be in the single-column ``key_hashes``.

    Builds a blocked Bloom filter, a table of 64-bit words whose size is bounded by the broadcast limit
    regardless of the key count. At the default limit, the false positive rate is 1% for five million keys
    and 25% for twenty million. There are no false negatives, so callers that verify matches get exact results.
    """
    num_words = _words(df.sparkSession)

    def build_mask(hash_value: Column) -> Column:
        """Set one bit in each 16-bit lane of a word, selected by the high bits of the hash."""
        positions = [
            F.shiftrightunsigned(hash_value, 60 - 4 * lane).bitwiseAND(15) + 16 * lane
            for lane in range(BITS_PER_KEY)
        ]
        return reduce(
            add,
            [
                F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
                for pos in positions
            ],
        )

    key = F.col("key")
    bloom_filter = (
        key_hashes.toDF("key")
        .groupBy(F.pmod(key, num_words).alias("_word"))
        .agg(F.bit_or(build_mask(key)).alias("_bits"))
    )
    hashed_df = df.withColumn("_hash", row_hash)
    joined_df = hashed_df.join(
        F.broadcast(bloom_filter), F.pmod("_hash", num_words) == F.col("_word"), "left"
    )
    might_contain = F.bit_count(
        F.col("_bits").bitwiseAND(build_mask(F.col("_hash")))
    ).eqNullSafe(BITS_PER_KEY)
    return joined_df.withColumn(flag_column, might_contain).drop(
        "_hash", "_word", "_bits"
    )


def _words(spark: SparkSession) -> int:
    return max(get_broadcast_limit(spark) // BYTES_PER_WORD, 1)
