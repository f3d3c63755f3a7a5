"""Null filling, deduplication and column width validation.

Groups are always partially aggregated before the shuffle and rows are never joined pairwise, so the cost
of a heavily skewed key is linear in its row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.functions.columns import named
from tallyloom.operators.joins import fan_out_join, null_safe_join
from tallyloom.operators.ordering import with_group_row_number
from tallyloom.operators.skew import HotKeys

# One bucket per bit of a bigint. Adaptive query execution splits a bucket further if it is still too large.
FILL_SALT_BUCKETS = 64


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so that missing values have one representation."""
    float_types = {
        name: data_type
        for name, data_type in df.dtypes
        if data_type in ("float", "double")
    }
    return df.withColumns(
        {
            name: F.nanvl(named(name), F.lit(None).cast(dtype))
            for name, dtype in float_types.items()
        }
    )


def fill_nulls_by_key(
    df: DataFrame,
    key: str,
    column: str,
    id_column: str,
    flag: str | None = None,
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in ``column`` with the minimum value among the rows that have the same non-null ``key``.

    ``flag`` names an optional new column that marks the filled rows. ``lookup_df`` provides additional rows
    to take values from when ``df`` is only part of a table.

    Only rows that need filling are joined; the others avoid the shuffle. The join is salted by id to spread
    hot keys, and each key's value is replicated only to the salt buckets in which it has nulls.
    """
    needs_fill = F.col(column).isNull() & F.col(key).isNotNull()
    salted_df = df.withColumn(
        "_lane", F.when(needs_fill, F.pmod(F.hash(id_column), FILL_SALT_BUCKETS))
    )
    candidates_df = (
        salted_df
        if lookup_df is None
        else salted_df.unionByName(
            lookup_df.select(key, column), allowMissingColumns=True
        )
    )
    joined_df = null_safe_join(
        salted_df.filter(needs_fill),
        _min_value_per_salt(candidates_df, key, column),
        [key, "_lane"],
        "left",
    )
    filled_df = joined_df.withColumn(column, F.col("_least")).drop("_lane", "_least")
    unchanged_df = df.filter(~needs_fill)
    if flag:
        filled_df = filled_df.withColumn(flag, F.col(column).isNotNull())
        unchanged_df = unchanged_df.withColumn(flag, F.lit(False))
    return unchanged_df.unionByName(filled_df)


def _min_value_per_salt(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return each key's minimum value once per salt (``_lane``) in its rows. Salts are aggregated as a bitmask."""
    return (
        _group_by_hashed_keys(df.filter(F.col(key).isNotNull()), [key])
        .agg(
            F.min(column).alias("_least"),
            F.bit_or(F.expr("shiftleft(1L, _lane)")).alias("_lanes"),
        )
        .filter("_least IS NOT NULL AND _lanes IS NOT NULL")
        .withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(FILL_SALT_BUCKETS - 1)))
        )
        .filter(F.getbit("_lanes", "_lane") == 1)
        .select(key, "_lane", "_least")
    )


def _group_by_hashed_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    # Spark uses sort-based aggregation for strings and structs; a leading hash resolves nearly every comparison.
    return df.groupBy(F.xxhash64(*map(named, keys)), *map(named, keys))


def find_fill_candidates(df: DataFrame, key: str, column: str) -> DataFrame:
    """For each row with a null ``column``, find the values in the other rows with the same non-null ``key``.

    Returns the row once per distinct ``peer_value``, including null, with that value's row count as ``peer_count``.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    counts_df = keyed_df.groupBy(key, F.col(column).alias("peer_value")).count()
    # Exclude the row itself from its key's null count.
    peer_count = F.col("count") - F.col("peer_value").isNull().cast("int")
    candidates_df = counts_df.select(
        key, "peer_value", peer_count.alias("peer_count")
    ).filter(F.col("peer_count") > 0)
    return fan_out_join(
        keyed_df.filter(F.col(column).isNull()).drop(column), candidates_df, [key]
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_by``. Nulls compare equal and sort first."""
    return _keep_one_per_key(df, keys, F.min(_ordering_struct(df, keys, order_by)))


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by``. Nulls compare equal and sort first."""
    return _keep_one_per_key(df, keys, F.max(_ordering_struct(df, keys, order_by)))


def _ordering_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    # Break ties on the remaining columns, so that the result never depends on input row order.
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    return F.struct(*map(named, [*order_by, *tiebreakers]))


def _keep_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated_df = _group_by_hashed_keys(df, keys).agg(agg_expr.alias("_kept"))
    return deduplicated_df.select(*map(named, keys), "_kept.*").select(
        *map(named, df.columns)
    )


def find_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    output_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the rows that :func:`keep_first` drops, with their group row number (from 2) in ``output_column``."""
    return with_group_row_number(df, keys, [id_column], output_column, hot_keys).filter(
        F.col(output_column) > 1
    )


def drop_duplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on every column except ``id_column``, keeping the row with the lowest id."""
    value_cols = [named(name) for name in df.columns if name != id_column]
    return (
        df.groupBy(*value_cols)
        .agg(F.min(id_column).alias(id_column))
        .select(*map(named, df.columns))
    )


def find_width_violations(
    df: DataFrame, id_column: str, widths: Mapping[str, int]
) -> DataFrame:
    """Return one row for each string value that has more code points than its column's declared width."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.length(named(name)).alias("value_length"),
            F.lit(width).alias("max_length"),
        )
        for name, width in widths.items()
    ]
    return df.select(id_column, F.inline(F.array(*length_structs))).filter(
        "value_length > max_length"
    )
