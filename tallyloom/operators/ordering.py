"""Sorting, ranking and row numbering without sending a whole table or a hot key through one task.

The usual way to rank, an unpartitioned window, runs in a single task. These operators instead split the
sort order into ranges of roughly equal size. Each range is ranked independently and offset by the number
of rows in the preceding ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.functions.columns import array_literal, with_columns_no_pushdown
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.skew import HotKeys
from tallyloom.session import materialize, get_shuffle_partitions

MIN_SLICE_ROWS = 20_000
RANGES_PER_PARTITION = 4
# Together these cap the collected key sample at about a million keys.
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32
# The fractional parts of its multiples form a low-discrepancy sequence, evenly spread at any length.
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def sort_rows(
    df: DataFrame, order: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Sort ascending with nulls first.

    Ties are broken by source partition ID, so the rows of a hot key stay spread across as many tasks
    as before. Unlike a random salt, this is deterministic across task retries.
    """
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    sort_keys = [*order, "_origin"]
    if not (hot_keys and hot_keys.hashes):
        return salted_df.orderBy(*sort_keys).drop("_origin")
    # Duplicates compress so well that AQE would underestimate their size and coalesce the partitions.
    partitioned_df = salted_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_keys
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).drop("_origin")


@dataclass(frozen=True)
class _Slices:
    """Rows tagged with a range ID in ``_slice``, and the starting row offset of each range.

    Even ranges hold the keys between two bounds, and odd ranges the keys equal to a bound. A frequent
    key is almost certain to be sampled as a bound, so even ranges stay small under any skew.
    """

    rows: DataFrame
    starts: list[int]

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        order: Sequence[str],
        row_count: int,
        descending: bool = False,
        counted: Column | None = None,
    ) -> "_Slices":
        keyed_df = df.withColumn("_key", F.struct(*order))
        bounds = _sample_range_bounds(keyed_df, row_count, descending)
        ranged_df = _with_range_id(keyed_df, bounds, descending).drop("_key")
        counted_df = ranged_df if counted is None else ranged_df.filter(counted)
        range_sizes = (
            dict(counted_df.groupBy("_slice").count().collect()) if bounds else {}
        )
        return cls(
            ranged_df,
            [
                0,
                *accumulate(
                    range_sizes.get(range_id, 0) for range_id in range(2 * len(bounds))
                ),
            ],
        )

    @property
    def start(self) -> Column:
        return array_literal(self.starts, "bigint")[F.col("_slice")]

    @property
    def is_one_key(self) -> Column:
        return F.col("_slice") % 2 == 1


def _sample_range_bounds(
    keyed_df: DataFrame, row_count: int, descending: bool
) -> list[str]:
    """Return evenly spaced keys from a sample, sorted and as JSON. The choice of bounds never affects results."""
    max_ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(keyed_df.sparkSession), MAX_RANGES
    )
    num_ranges = min(math.ceil(row_count / MIN_SLICE_ROWS), max_ranges)
    if num_ranges <= 1:
        return []
    sample_df = keyed_df.select("_key").sample(
        min(1.0, SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
    )
    sorted_keys = F.sort_array(F.collect_list("_key"), asc=not descending)
    bounds = F.filter(sorted_keys, lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0)
    return sample_df.agg(F.transform(bounds, lambda key: F.to_json(key))).first()[0]


def _with_range_id(
    keyed_df: DataFrame, bounds: Sequence[str], descending: bool
) -> DataFrame:
    """Add ``_slice``: twice the number of bounds before the row's key, plus one if the key equals the next bound.

    The binary search is unrolled into projections, which support code generation, unlike a loop over an
    array. Each step embeds only the bounds it can reach, to keep the task size small.
    """
    key = F.col("_key")
    search_index = F.col("_passed")
    array_type = ArrayType(keyed_df.schema["_key"].dataType)

    def get_bound(json_bounds: Sequence[str], index: Column) -> Column:
        return F.get(
            F.from_json(F.lit(f"[{','.join(json_bounds)}]"), array_type), index
        )

    search_df = keyed_df.withColumn("_passed", F.lit(0))
    for step in [1 << bit for bit in reversed(range(len(bounds).bit_length()))]:
        bound = get_bound(bounds[step - 1 :: 2 * step], search_index)
        precedes_key = bound > key if descending else bound < key
        search_df = search_df.withColumn(
            "_passed", 2 * search_index + F.when(precedes_key, 1).otherwise(0)
        )
    range_id = 2 * search_index + get_bound(bounds, search_index).eqNullSafe(key).cast(
        "int"
    )
    return with_columns_no_pushdown(search_df, {"_slice": range_id}).drop("_passed")


def with_rank(
    df: DataFrame,
    order: Sequence[str],
    descending: bool = False,
    name: str = "sort_rank",
) -> DataFrame:
    """Sort ``df`` and add a global rank: 1 plus the number of rows that sort strictly earlier. Nulls are lowest.

    The rows are shuffled once, but the ``order`` columns are read several times, so materialize an
    expensive input first.
    """
    row_count = df.count()
    ranges = _Slices.cut(df, order, row_count, descending)
    num_partitions = min(get_shuffle_partitions(df.sparkSession), len(ranges.starts))
    # Range offsets are known, so ranges are assigned to partitions in order without resampling. All rows of a
    # single-key range share one rank, so they are spread across the whole range by source partition ID.
    range_size = (
        array_literal([*ranges.starts[1:], row_count], "bigint")[F.col("_slice")]
        - ranges.start
    )
    position = ranges.start + F.when(
        ranges.is_one_key, F.spark_partition_id() * _GOLDEN_RATIO % 1 * range_size
    ).otherwise(0)
    assigned_df = ranges.rows.withColumn(
        "_task",
        F.least(
            position * num_partitions / max(row_count, 1), F.lit(num_partitions - 1)
        ).cast("int"),
    )
    sort_exprs = [F.desc(column) if descending else F.asc(column) for column in order]
    return (
        assigned_df.repartitionById(num_partitions, "_task")
        .withColumn(
            name,
            ranges.start
            + F.rank().over(Window.partitionBy("_task", "_slice").orderBy(*sort_exprs)),
        )
        .sortWithinPartitions("_task", "_slice", *sort_exprs)
        .drop("_task", "_slice")
    )


def with_running_count(
    df: DataFrame, order: Sequence[str], counted: Column, name: str
) -> DataFrame:
    """Add a running count of the rows that satisfy ``counted``, including the current row. ``order`` must be unique."""
    ranges = _Slices.cut(df, order, df.count(), counted=counted)
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranges.rows.withColumn(
        name, ranges.start + F.count_if(counted).over(running_window)
    ).drop("_slice")


def get_keys_at_positions(
    df: DataFrame, order: Sequence[str], positions: Collection[int], row_count: int
) -> DataFrame:
    """Return the ``order`` columns at a few 0-based ``positions`` among the ``row_count`` rows, sorted ascending.

    Only the ranges that contain a requested position are shuffled, as counts per distinct key.
    """
    ranges = _Slices.cut(df, order, row_count)
    target_range_ids = {
        bisect_right(ranges.starts, position) - 1 for position in positions
    }
    counts_df = (
        ranges.rows.filter(F.col("_slice").isin(target_range_ids))
        .groupBy("_slice", *order)
        .count()
    )
    end_offset = ranges.start + F.sum("count").over(
        Window.partitionBy("_slice").orderBy(*order)
    )
    return (
        counts_df.withColumn("_end", end_offset)
        .withColumn("position", F.explode(array_literal(set(positions), "bigint")))
        .filter(
            F.col("position").between(F.col("_end") - F.col("count"), F.col("_end") - 1)
        )
        .select("position", *order)
    )


def top_n_rows(df: DataFrame, order: Sequence[str], count: int, name: str) -> DataFrame:
    """Return the first ``count`` rows by ``order``, with a 1-based row number as the first column."""
    top_df = df.orderBy(*order).limit(count)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(F.struct(*order), F.struct("*").alias("row")))
    )
    exploded_df = top_df.agg(sorted_rows.alias("entries")).select(
        F.posexplode("entries")
    )
    return exploded_df.select((F.col("pos") + 1).alias(name), "col.row.*")


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group by ``order``, which must be unique within a group.

    ``hot_keys`` may be computed on any subset of ``keys``, from a table that is cheaper to read than ``df``.
    """

    def number_with_window(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return subset_df.withColumn(name, F.row_number().over(window).cast("bigint"))

    def number_with_ranges(hot_df: DataFrame) -> DataFrame:
        numbered_df = materialize(
            with_running_count(materialize(hot_df), [*keys, *order], F.lit(True), name)
        )
        offsets_df = numbered_df.groupBy(*keys).agg(F.min(name).alias("_first"))
        renumbered_df = null_safe_join(numbered_df, offsets_df, keys).withColumn(
            name, F.col(name) - F.col("_first") + 1
        )
        return renumbered_df.drop("_first")

    return (hot_keys or HotKeys.find(df, keys)).route(
        df, number_with_window, number_with_ranges
    )
