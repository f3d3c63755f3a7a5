"""Detection of hot keys that are too frequent for one task, so that windows and joins can distribute them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_of
from tallyloom.operators.joins import fan_out_join, hint_merge_join
from tallyloom.session import materialize, get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# A key with fewer rows is never worth a separate plan, whatever its share of the table.
MIN_HOT_KEY_ROWS = 10_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys in ``columns`` that have more rows than an average shuffle partition.

    They are only used to choose between two exact plans, so a false positive or false negative affects
    performance but never the result.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys from a sample of ``columns``."""
        return cls.heaviest(
            df.select(*columns).sample(SAMPLE_FRACTION, seed=0),
            columns,
            F.lit(1 / SAMPLE_FRACTION),
        )

    @classmethod
    def heaviest(
        cls, df: DataFrame, columns: Sequence[str], weight: Column
    ) -> "HotKeys":
        """Find the hot keys, counting each row as ``weight`` rows. Returns at most one key per shuffle partition."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        weighted_df = df.select(
            F.xxhash64(*columns).alias("hash"), weight.alias("rows")
        )
        # The rollup adds a grand total row, with a null hash, to the per-key totals.
        totals_df = (
            weighted_df.rollup("hash")
            .agg(F.sum("rows").alias("rows"))
            .filter(F.col("rows") >= MIN_HOT_KEY_ROWS)
        )
        top_counts = dict(totals_df.orderBy(F.desc("rows")).take(num_partitions + 1))
        avg_partition_rows = top_counts.pop(None, 0) / num_partitions
        return cls(
            tuple(columns),
            tuple(
                key_hash
                for key_hash, count in top_counts.items()
                if count > avg_partition_rows
            ),
        )

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes)

    def route(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to the rows with hot keys and ``ordinary`` to the rest, then union the results."""
        if not self.hashes:
            return ordinary(df)
        return ordinary(df.filter(~self.is_hot)).unionByName(
            hot(df.filter(self.is_hot))
        )


def compute_join_costs(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's ``load``, the input plus output rows of an inner join, and a ``left_is_longer`` flag.

    The counts are exact, because sampling misses keys with few rows on each side but a very large join output.
    """
    tagged_keys_df = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    left_count = F.count_if("_left").cast("double")
    right_count = F.count_if(~F.col("_left"))
    return (
        tagged_keys_df.filter(all_of(F.col(key).isNotNull() for key in keys))
        .groupBy(*keys)
        .agg(
            (left_count * right_count + left_count + right_count).alias("load"),
            (left_count >= right_count).alias("left_is_longer"),
        )
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join that salts keys with very many input or output rows, or a plain join if there are none.

    For each hot key, the larger side is salted and the smaller side is replicated for each salt.
    """
    costs_df = materialize(compute_join_costs(left, right, keys))
    hot = HotKeys.heaviest(costs_df, keys, F.col("load"))
    if not hot.hashes:
        return left.join(hint_merge_join(right), list(keys))
    left_heavy_hashes = (
        costs_df.filter(hot.is_hot & F.col("left_is_longer"))
        .select(F.xxhash64(*keys))
        .collect()
    )
    is_left_heavy = HotKeys(
        hot.columns, tuple(row[0] for row in left_heavy_hashes)
    ).is_hot

    def join_hot_keys(
        larger_df: DataFrame, smaller_df: DataFrame, key_filter: Column
    ) -> DataFrame:
        # The ID lets duplicate rows hash to different salts. Materializing keeps it stable across task retries.
        numbered_df = materialize(
            larger_df.filter(key_filter).withColumn(
                "_copy", F.monotonically_increasing_id()
            )
        )
        return fan_out_join(numbered_df, smaller_df.filter(key_filter), keys).drop(
            "_copy"
        )

    joined_df = left.filter(~hot.is_hot).join(
        hint_merge_join(right.filter(~hot.is_hot)), list(keys)
    )
    joined_df = joined_df.unionByName(
        join_hot_keys(left, right, is_left_heavy)
    ).unionByName(join_hot_keys(right, left, hot.is_hot & ~is_left_heavy))
    return materialize(joined_df)
