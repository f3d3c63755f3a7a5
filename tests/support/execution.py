"""Helpers for inspecting Spark query plans and execution metrics."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def get_single_scan_row_count(df: DataFrame) -> int:
    """Return the number of rows decoded by the only Parquet scan in a plan without shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows decoded by each Parquet scan in the plan."""
    return _collect_plan_metric(df, "FileSourceScanExec", "numOutputRows")


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle in the plan."""
    return _collect_plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def get_broadcast_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows that each broadcast in the plan sends through the driver."""
    return _collect_plan_metric(df, "BroadcastExchangeExec", "numOutputRows")


def _collect_plan_metric(df: DataFrame, node_type: str, metric_name: str) -> list[int]:
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        class_name, children = node.getClass().getSimpleName(), node.children()
        if class_name == node_type:
            values.append(node.metrics().apply(metric_name).value())
        elif class_name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += [children.apply(i) for i in range(children.size())]
    return values


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Yield a list that records each DataFrame written as Parquet inside the context."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **options) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs
