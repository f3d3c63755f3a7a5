"""Column profiling. Each profile covers all columns at once and treats NaN as a missing value."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyloom.functions.columns import named
from tallyloom.functions.numbers import widen_for_sum, to_bigint
from tallyloom.operators.cleaning import nan_to_null
from tallyloom.operators.ordering import get_keys_at_positions, with_rank
from tallyloom.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# A single task merges the sketches from all partitions, so cap their number.
MAX_SKETCHES = 8192
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _numeric_as_doubles(df: DataFrame) -> DataFrame:
    return nan_to_null(
        df.select(*[named(name).cast("double") for name in numeric_columns(df)])
    )


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[str, Column], Mapping[str, Column]]
) -> DataFrame:
    """Aggregate ``df`` once, returning a row per column with its ``column_name`` and ``build_metrics`` results."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[
                metric.alias(label)
                for label, metric in build_metrics(name, named(name)).items()
            ],
        )
        for name in df.columns
    ]
    return df.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts."""
    names, types = df.columns, dict(df.dtypes)
    return _aggregate_per_column(
        nan_to_null(df),
        lambda name, col: {
            "column_no": F.lit(names.index(name) + 1),
            "data_type": F.lit(types[name]),
            "non_null_count": F.count(col),
            "null_count": F.count_if(col.isNull()),
        },
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column."""
    return _aggregate_per_column(
        nan_to_null(df), lambda _, col: {"distinct_count": F.count_distinct(col)}
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return exact null counts and approximate distinct counts, in a single scan that shuffles no input rows."""

    def build_metrics(_: str, col: Column) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(
            F.when(col.isNotNull(), F.xxhash64(col)), DISTINCT_SKETCH_BITS
        )
        return {
            "null_count": F.count_if(col.isNull()),
            "non_null_count": F.count(col),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
        }

    return _aggregate_per_column(nan_to_null(df).coalesce(MAX_SKETCHES), build_metrics)


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Return one row with the duplicate row count and the table's shape before and after deduplication."""
    counts_df = (
        nan_to_null(df)
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    rows_before = F.coalesce(F.sum("_copies"), F.lit(0))
    rows_after = F.count("*")
    return counts_df.agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("duplicate_rows"),
        rows_after.alias("rows_after"),
        F.lit(len(df.columns)).alias("column_count"),
    )


def exact_quantiles(
    df: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the exact quantiles of each numeric column at ``probabilities``, using linear interpolation.

    Spark's exact ``percentile`` holds all of a column's distinct values in one task. Here all columns are
    unpivoted into a single sort order, and only the few values at the required positions are looked up.
    """
    numeric_df = _numeric_as_doubles(df)
    columns = [named(name) for name in numeric_df.columns]
    counts = list(numeric_df.agg(*map(F.count, columns)).first())
    # For each column and probability: the lower position and the interpolation weight of the next one.
    targets = [
        [
            (start + math.floor(p * (count - 1)), p * (count - 1) % 1)
            for p in probabilities
            if count
        ]
        for start, count in zip(accumulate(counts, initial=0), counts)
    ]
    positions = {
        position + offset
        for column_targets in targets
        for position, _ in column_targets
        for offset in (0, 1)
    }
    values_df = numeric_df.select(
        F.posexplode(F.array(*columns)).alias("column_no", "value")
    ).dropna()
    value_by_position = dict(
        get_keys_at_positions(values_df, values_df.columns, positions, sum(counts))
        .select("position", "value")
        .collect()
    )

    def interpolate(position: int, weight: float) -> float:
        low = value_by_position[position]
        high = value_by_position[position + 1] if weight else low
        return low if low == high else low * (1 - weight) + high * weight

    return {
        name: [interpolate(*target) for target in column_targets]
        or [None] * len(probabilities)
        for name, column_targets in zip(numeric_df.columns, targets)
    }


def describe(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    ``df`` is read several times, so materialize an expensive input first.
    """
    quartiles = exact_quantiles(df, list(QUARTILES.values()))
    return _aggregate_per_column(
        _numeric_as_doubles(df),
        lambda name, col: {
            "value_count": F.count(col),
            "mean": F.avg(col),
            "std": F.stddev_samp(col),
            "min_value": F.min(col),
            **{
                label: F.lit(value).cast("double")
                for label, value in zip(QUARTILES, quartiles[name])
            },
            "max_value": F.max(col),
        },
    )


def full_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null and distinct counts, and statistics if it is numeric."""
    counts_df = column_info(df).join(distinct_counts(df), "column_name")
    return counts_df.join(
        describe(df).drop("value_count"), "column_name", "left"
    ).orderBy("column_no")


def approximate_percentiles(
    df: DataFrame, percentiles: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Return an ``estimate`` per numeric column and ``pct``, in a single scan that shuffles no input rows."""
    probabilities = [pct / 100 for pct in percentiles]
    accuracy = math.ceil(1 / rank_error)
    estimates_df = _aggregate_per_column(
        _numeric_as_doubles(df).coalesce(MAX_SKETCHES),
        lambda _, col: {
            "value_count": F.count(col),
            "estimates": F.percentile_approx(col, probabilities, accuracy),
        },
    )
    exploded_df = estimates_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    )
    return exploded_df.select(
        "column_name",
        "pct",
        "value_count",
        F.get("estimates", "place").alias("estimate"),
    )


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Return the Pearson correlation of each ordered pair of numeric columns, over rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """
    numeric_df = _numeric_as_doubles(df)
    pairs = list(combinations_with_replacement(numeric_df.columns, 2))
    # An all-null row does not affect the statistics, and keeps every pair in the result when the input is empty.
    padded_df = numeric_df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    pair_structs = [
        F.when(
            named(a).isNotNull() & named(b).isNotNull(),
            F.struct(named(a).alias("x"), named(b).alias("y")),
        )
        for a, b in pairs
    ]
    x, y = F.col("values.x"), F.col("values.y")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    pair_stats_df = (
        padded_df.select(
            F.posexplode(F.array(*pair_structs)).alias("pair_no", "values")
        )
        .groupBy("pair_no")
        .agg(
            F.count(x).alias("pair_count"),
            F.when(has_variance, coefficient).alias("raw"),
        )
    )
    a, b = (F.lit(list(names))[F.col("pair_no")] for names in zip(*pairs))
    raw_corr = F.col("raw")
    # Floating-point error can leave a perfect correlation slightly off 1.
    correlation = F.when(
        (a == b) | (F.abs(raw_corr) > 1), F.signum(raw_corr)
    ).otherwise(raw_corr)
    symmetric_pairs = [
        F.struct(first.alias("column_a"), second.alias("column_b"))
        for first, second in ((a, b), (b, a))
    ]
    return pair_stats_df.select(
        F.inline(F.array_distinct(F.array(*symmetric_pairs))),
        "pair_count",
        correlation.alias("correlation"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value, most frequent first. Ties share a ``sort_rank``."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return with_rank(materialize(counts_df), ["row_count"], descending=True)


def category_totals(
    df: DataFrame, category: str, measure: str, id_column: str
) -> DataFrame:
    """Return the row count and ``total`` of an integer ``measure`` per non-null category.

    ``total`` is 0 if all of a category's values are null. ``appearance_no`` ranks the categories by their
    lowest ``id_column``, which must be unique.
    """
    totals_df = (
        df.filter(F.col(category).isNotNull())
        .groupBy(category)
        .agg(
            F.min(id_column).alias("first_id"),
            F.count("*").alias("row_count"),
            _sum_or_zero(measure).alias("total"),
        )
    )
    ranked_df = with_rank(materialize(totals_df), ["first_id"], name="appearance_no")
    return ranked_df.select(category, "appearance_no", "row_count", "total")


def category_summary(
    df: DataFrame, categories: Sequence[str], measure: str
) -> DataFrame:
    """Return the row count, ``total`` and ``mean`` of an integer ``measure`` per non-null value of each category."""
    unpivoted_df = df.unpivot(
        named(measure), list(categories), "category", "value"
    ).dropna(subset="value")
    mean = F.try_divide(
        F.sum(widen_for_sum(named(measure))).cast("double"), F.count(named(measure))
    )
    return unpivoted_df.groupBy("category", "value").agg(
        F.count("*").alias("row_count"),
        _sum_or_zero(measure).alias("total"),
        mean.alias("mean"),
    )


def _sum_or_zero(measure: str) -> Column:
    return to_bigint(F.coalesce(F.sum(widen_for_sum(named(measure))), F.lit(0)))
