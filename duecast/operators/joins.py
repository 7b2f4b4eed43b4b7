"""Lookup joins that broadcast a table if its measured size allows, and salt hot keys otherwise."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from duecast.functions.columns import array_literal, as_column
from duecast.runtime import materialize, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.duecast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

MIN_HOT_KEY_SAMPLES = 20_000
SAMPLES_PER_PARTITION = 100
MIN_HOT_KEY_HITS = 20
COUNTED_KEYS_PER_PARTITION = 4
SALTS_PER_PARTITION = 16
MIN_ROWS_PER_SALT = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class HotKeys:
    """The keys that would skew a shuffle partition, and the number of salts for each.

    There are at most a few per shuffle partition, regardless of data size.
    """

    keys: tuple[str, ...]
    spread_by_hash: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample that scales with the cluster. Sampling affects balance, not results."""
        row_count = df.count()
        num_partitions = get_shuffle_partitions(df.sparkSession)
        sample_size = min(
            row_count, max(MIN_HOT_KEY_SAMPLES, SAMPLES_PER_PARTITION * num_partitions)
        )
        # A key is hot if it exceeds half an average partition, with enough hits to rule out sampling noise.
        hit_threshold = max(sample_size / (2 * num_partitions), MIN_HOT_KEY_HITS)
        hot_keys_df = (
            df.select(F.xxhash64(*keys).alias("hash"))
            .sample(sample_size / max(row_count, 1), seed=0)
            .groupBy("hash")
            .count()
            .filter(F.col("count") > hit_threshold)
        )
        salt_counts = {
            key: 1 + 4 * num_partitions * hits // sample_size
            for key, hits in hot_keys_df.collect()
        }
        return cls(tuple(keys), salt_counts)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from precomputed row counts per key, given in the ``count`` column."""
        num_partitions = get_shuffle_partitions(counts_df.sparkSession)
        hot_keys_df = (
            counts_df.filter(F.col("count") >= 2 * MIN_ROWS_PER_SALT)
            .select(F.xxhash64(*keys), "count")
            .orderBy(F.desc("count"))
            .limit(COUNTED_KEYS_PER_PARTITION * num_partitions)
        )
        counts = dict(hot_keys_df.collect())
        rows_per_salt = max(
            MIN_ROWS_PER_SALT,
            sum(counts.values()) // (SALTS_PER_PARTITION * num_partitions),
        )
        return cls(
            tuple(keys),
            {key: 1 + row_count // rows_per_salt for key, row_count in counts.items()},
        )

    def __bool__(self) -> bool:
        return bool(self.spread_by_hash)

    def spread(self) -> Column:
        """Return the number of salts for the row's key, which is 1 unless the key is hot.

        Spark scans a map literal linearly, so the keys are laid out as a hash table instead.
        """
        slots = [[] for _ in range(len(self.spread_by_hash) + 1)]
        for key_hash in self.spread_by_hash:
            slots[key_hash % len(slots)].append(key_hash)
        row_hash = F.xxhash64(*self.keys)
        slot = F.pmod(row_hash, F.lit(len(slots))).cast("int")
        position = F.array_position(
            F.get(array_literal(slots, "array<bigint>"), slot), row_hash
        ).cast("int")
        salt_counts = [[1, *map(self.spread_by_hash.get, hashes)] for hashes in slots]
        return F.get(F.get(array_literal(salt_counts, "array<int>"), slot), position)

    def is_hot(self) -> Column:
        return self.spread() > 1

    def scatter(self, df: DataFrame, salt_source: Column) -> DataFrame:
        """Add ``_salt``, computed as ``salt_source`` modulo the number of salts for the row's key."""
        return df.withColumn("_salt", F.pmod(salt_source, self.spread()).cast("int"))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` of its key."""
        return lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self.spread() - 1))
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, salt_source: Column
    ) -> DataFrame:
        """Shuffle join to a table with one row per key, salting hot keys to distribute them across tasks."""
        if not self:
            return df.join(lookup_df, list(self.keys), how)
        return (
            self.scatter(df, salt_source)
            .join(self.replicate(lookup_df), [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Sample ``df`` for hot keys and join it to a table with one row per key, salting those keys.

    The salt is derived from the input partition ID, so exact duplicate rows are also distributed.
    """
    return HotKeys.find(df, on).join(df, lookup_df, how, F.spark_partition_id())


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, and whether its measured size allows broadcasting."""

    table: DataFrame
    rows: int
    is_small: bool

    @classmethod
    def measure(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by measuring a table that is already materialized."""
        row_count, size_bytes = df.agg(
            F.count("*"), F.sum(_estimate_row_bytes(df))
        ).collect()[0]
        return cls(
            df, row_count, (size_bytes or 0) <= get_broadcast_limit(df.sparkSession)
        )

    @classmethod
    def build(cls, df: DataFrame) -> "Lookup":
        """Create a lookup from a derived table, materializing it first to avoid recomputation."""
        return cls.measure(materialize(df))

    def part(self, subset_df: DataFrame) -> "Lookup":
        """Return a lookup for a subset of this table's rows and columns, reusing its size as an upper bound."""
        return replace(self, table=subset_df)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, semi or anti."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, erring on the high side."""
    sizes = [F.lit(16 + 16 * len(df.columns)).cast("long")]
    for field in df.schema:
        column = as_column(field.name)
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            sizes.append(F.coalesce(F.array_size(column) * 8, F.lit(0)))
        elif isinstance(
            data_type, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            sizes.append(F.coalesce(F.octet_length(column.cast("string")), F.lit(0)))
    return reduce(add, sizes)
