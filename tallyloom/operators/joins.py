"""Skew-resistant joins between a table and its aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_of, named
from tallyloom.session import get_shuffle_partitions

# Salts are hash-partitioned, so each task needs many of them for the load to be balanced.
SALTS_PER_TASK = 32
# Filter size for ``split_by_bloom_filter``. Must be a power of two; at most this many integer pairs are broadcast.
BLOOM_FILTER_WORDS = 1 << 20


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to one side of a join between two large tables.

    Spark estimates a scan's size from its files. Highly compressible columns can take a hundred times that in
    memory, so broadcasting a table that looks small can run the driver and every task out of memory.
    """
    return df.hint("merge")


def null_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` and an optional extra ``condition``, treating nulls as equal as ``groupBy`` does.

    This is also the skew-safe way to join an aggregate back to its source rows. With plain equality Spark
    reuses the aggregate's partitioning, which stops adaptive query execution (AQE) from splitting a hot key.
    Here both sides are shuffled for the join itself, so a hot key in ``df`` is split across tasks, and
    ``lookup_df`` is broadcast whenever its runtime size allows.
    """
    aliases = {key: f"_lookup_{i}" for i, key in enumerate(keys)}
    conditions = [named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        conditions.append(condition)
    return df.join(lookup_df.withColumnsRenamed(aliases), all_of(conditions), how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches for ``keys`` in ``lookup_df``.

    Uses a bounded-size Bloom filter, intended as a prefilter for an exact join. Nulls are treated as equal. The
    false positive rate grows with the number of keys in ``lookup_df``.
    """
    # Cast to a common type, because equal values only hash equally if their types match.
    key_schema = (
        df.select(*map(named, keys)).union(lookup_df.select(*map(named, keys))).schema
    )
    key_hash = F.xxhash64(
        *[named(field.name).cast(field.dataType) for field in key_schema]
    )
    one = F.lit(1).cast("bigint")
    bit_a, bit_b, bit_c = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, n).cast("int"))
        for n in (40, 48, 56)
    )
    word_index = key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1)
    mask = bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)
    bloom_df = F.broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & F.col("_bits").bitwiseAND(
        mask
    ).eqNullSafe(mask)
    return df.join(bloom_df, might_contain, "semi"), df.join(
        bloom_df, might_contain, "anti"
    )


def null_safe_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Null-safe semi join on ``keys``. A Bloom filter drops most unmatched rows before the shuffle."""
    candidates_df, _ = split_by_bloom_filter(df, lookup_df, keys)
    return null_safe_join(
        candidates_df,
        hint_merge_join(lookup_df.select(*map(named, keys))),
        keys,
        "semi",
    )


def fan_out_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to a ``lookup_df`` with many rows per key, distributing each key's output across all tasks.

    AQE detects skew from input sizes, so it misses keys that are only large in the join output. Here ``df`` is
    salted with a hash of each row, and ``lookup_df`` is replicated only for the salts in use.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn(
        "_lane",
        F.pmod(F.xxhash64(*map(named, df.columns)), SALTS_PER_TASK * num_partitions),
    )
    replicated_df = (
        salted_df.select(*keys, "_lane").distinct().join(lookup_df, list(keys))
    )
    # Both sides look small, and coalescing or broadcasting them would undo the salting.
    joined_df = salted_df.repartition(num_partitions, *keys, "_lane").join(
        replicated_df.hint("merge"), [*keys, "_lane"]
    )
    return joined_df.select(
        *map(named, df.columns),
        *[named(name) for name in lookup_df.columns if name not in keys],
    )
