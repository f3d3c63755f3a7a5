"""Change feed helpers: split a feed into incremental loads and find the rows each load affects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import any_of
from tallyloom.operators.cleaning import keep_last
from tallyloom.operators.joins import null_safe_join

# A batch with more distinct keys than this falls back to a full scan instead of key lookups.
MAX_IN_LIST_VALUES = 128


def cutoff_predicates(time_column: str, cutoff: str) -> list[Column]:
    """Return the predicates for two loads: rows before ``cutoff``, and the rest, including null timestamps."""
    is_before = F.col(time_column) < F.lit(cutoff).cast("timestamp_ntz")
    return [is_before, ~is_before | F.col(time_column).isNull()]


def with_provenance(source_df: DataFrame, delivery: str) -> DataFrame:
    """Add ``delivery`` and ``source_file`` columns, using the delivery name for rows with no input file."""
    source_file = F.coalesce(F.nullif(F.input_file_name(), F.lit("")), F.lit(delivery))
    return source_df.withColumns(
        {"delivery": F.lit(delivery), "source_file": source_file}
    )


def filter_new_rows(
    incoming_df: DataFrame, ingested_df: DataFrame, time_column: str
) -> DataFrame:
    """Return the incoming rows whose source file and timestamp have not been ingested yet.

    Loads split files by time, so rows with the same file and timestamp are always ingested together.
    """
    join_keys = ["source_file", time_column]
    return null_safe_join(
        incoming_df, ingested_df.select(*join_keys).distinct(), join_keys, "anti"
    )


def check_ingested_unchanged(
    incoming_df: DataFrame, ingested_df: DataFrame, time_column: str, delivery: str
) -> None:
    """Raise if ingested rows have changed or are missing from the delivery, since new files might duplicate them."""
    join_keys = ["source_file", time_column]
    ingested_counts_df = ingested_df.groupBy(*join_keys, "delivery").agg(
        F.count("*").alias("taken")
    )
    joined_df = null_safe_join(
        ingested_counts_df, incoming_df.groupBy(*join_keys).count(), join_keys, "left"
    )
    mismatch = joined_df.filter(
        F.coalesce(F.col("count") != F.col("taken"), F.col("delivery") == delivery)
    ).first()
    if mismatch:
        raise ValueError(
            f"{mismatch.source_file} has changed or gone since it was loaded: "
            "give new reports a load name of their own, or rebuild into a new output folder"
        )


def batch_values_predicate(batch_df: DataFrame, column: str) -> Column:
    """Return a predicate matching at least the batch's values of ``column``. Unlike a join, it can be pushed down."""
    values = batch_df.select(column).distinct().take(MAX_IN_LIST_VALUES + 1)
    return (
        F.lit(True)
        if len(values) > MAX_IN_LIST_VALUES
        else any_of(F.col(column).eqNullSafe(row[0]) for row in values)
    )


def lower_bound_predicate(batch_df: DataFrame, column: str) -> Column:
    """Return a predicate that ``column`` is at least its minimum value in ``batch_df``.

    Unlike a join, it is pushed down to the Parquet scan. If the column increases over time, a load can skip
    nearly all of the stored history.
    """
    min_value = batch_df.agg(F.min(column).cast("string")).first()[0]
    return F.col(column) >= F.lit(min_value).cast(batch_df.schema[column].dataType)


def get_pending_changes(
    changes_df: DataFrame,
    applied_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return each key's latest change by ``order_by``, unless it or a later one is already in ``applied_df``.

    Applying only these changes makes a merge idempotent and independent of delivery order.
    """
    latest_df = keep_last(changes_df, keys, order_by)
    applied_versions_df = applied_df.select(
        *keys, F.struct(*order_by).alias("_applied")
    )
    return null_safe_join(
        latest_df,
        applied_versions_df,
        keys,
        "anti",
        F.struct(*order_by) <= F.col("_applied"),
    )
