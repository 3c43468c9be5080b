"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.naming import unique_column_name

# The Bloom filter is capped at 2 ** 20 64-bit words regardless of the number of keys, and sets 4 bits per key.
_BLOOM_ADDRESS_BITS = 20
_BLOOM_PROBES = 4


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Joining to an aggregate or grouping on the same keys breaks
    that and sends the hot key to a single task. Adding a hash of the keys as a join key re-enables the split.
    """
    key_hash = F.xxhash64(*keys)
    joined = left.withColumn("_digest", key_hash).join(
        right.withColumn("_digest", key_hash), [*keys, "_digest"], how
    )
    return joined.drop("_digest")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting hot keys to preserve their input distribution.

    AQE detects skew by compressed size, so it misses keys whose rows are duplicates. This join counts the keys
    of ``df`` first, so ``df`` is read twice. A key is hot if it has more rows than the average shuffle
    partition, so there are fewer hot keys than partitions. Their rows are salted with the input partition ID,
    which is deterministic across task retries, and their ``lookup`` rows are replicated for every salt.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    top_counts = (
        df.select(key_hash.alias("key"))
        .rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .take(num_partitions)
    )
    is_hot = key_hash.isin(
        [
            key
            for key, count in top_counts
            if key is not None and count * num_partitions > top_counts[0]["count"]
        ]
    )
    salt_col = unique_column_name("salt", df, lookup)
    salted = df.withColumn(
        salt_col, F.when(is_hot, F.spark_partition_id() % num_partitions).otherwise(0)
    )
    replicated = lookup.withColumn(
        salt_col,
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
        ),
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``keys_df``.

    ``df`` is not shuffled, so wide rows that cannot match can bypass an exact join. Only a Bloom filter of
    bounded size is broadcast. Above roughly ten million keys its false positive rate climbs, which costs
    time but never drops a match. The comparison is null-safe.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in keys_df.columns))
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_ADDRESS_BITS)
    bit_offsets = (
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_BLOOM_PROBES)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    word_col = unique_column_name("word", df)
    bits_col = unique_column_name("bits", df)
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    might_match = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality. The result keeps the key columns of ``left``."""
    key_aliases = {name: f"_key_{name}" for name in keys}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns, using null-safe equality."""
    return null_safe_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of ``null_safe_semi_join``."""
    return null_safe_join(df, keys_df.distinct(), keys_df.columns, "left_anti")
