"""Operators for panel data: tables that track many entities over the same time periods.

Totals for hot keys are materialized before they are joined back. Spark then knows their actual size
and broadcasts them, so the many rows of those keys are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import any_of
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.skew import HotKeys
from tallyloom.session import materialize


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the row's group, or null if all of the group's values are null.

    Non-skewed keys use a single window. Hot keys are aggregated before the shuffle and joined back.
    """

    def sum_with_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumn(name, F.sum(value).over(Window.partitionBy(*keys)))

    def sum_with_join(hot_df: DataFrame) -> DataFrame:
        return null_safe_join(
            hot_df,
            materialize(hot_df.groupBy(*keys).agg(F.sum(value).alias(name))),
            keys,
        )

    return (hot_keys or HotKeys.find(df, keys)).route(
        df, sum_with_window, sum_with_join
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: Column,
    name: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, up to and including the row's calendar ``period``.

    Rows in the same period share a total, which is null before the group's first non-null value. Non-skewed
    keys use a single window. Hot keys are pre-aggregated to one row per period, which bounds their window
    by the number of periods, and the totals are joined back.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rangeBetween(Window.unboundedPreceding, 0)
    )

    def sum_with_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumn(name, F.sum(value).over(running_window))

    def sum_with_join(hot_df: DataFrame) -> DataFrame:
        totals_df = hot_df.groupBy(*keys, period).agg(
            F.sum(F.sum(value)).over(running_window).alias(name)
        )
        return null_safe_join(hot_df, materialize(totals_df), [*keys, period])

    return (hot_keys or HotKeys.find(df, keys)).route(
        df, sum_with_window, sum_with_join
    )


def audit_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the join keys whose rows an inner join would drop or duplicate, without running the join.

    Returns ``keys``, ``left_rows``, ``right_rows`` and the first ``problem`` that applies among
    ``null_key``, ``left_only``, ``right_only`` and ``repeated``.
    """
    tagged_keys_df = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts_df = tagged_keys_df.groupBy(*keys).agg(
        F.count_if(F.col("_left")).alias("left_rows"),
        F.count_if(~F.col("_left")).alias("right_rows"),
    )
    problem = (
        F.when(any_of(F.col(key).isNull() for key in keys), "null_key")
        .when(F.col("right_rows") == 0, "left_only")
        .when(F.col("left_rows") == 0, "right_only")
        .when(F.greatest("left_rows", "right_rows") > 1, "repeated")
    )
    return counts_df.withColumn("problem", problem).filter(F.col("problem").isNotNull())
