"""Helpers for running checkpointed streaming queries that can be stopped and restarted at any point."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.session import resolve_output_dir
from tallyloom.sources.files import glob_paths


def resolve_stream_dir(spark: SparkSession, output: str | None) -> str:
    """Return the directory for streaming tables that would otherwise collide with a batch job's output."""
    return f"{resolve_output_dir(spark, output)}/streamed"


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> None:
    """Process all available data and return, or run indefinitely given a trigger ``interval`` such as '1 minute'."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> None:
    """Call ``handler`` with the new or updated rows of each micro-batch and the batch name.

    After a restart Spark replays the unfinished batch under the same name, so processing is exactly-once
    as long as ``handler`` is idempotent. If no data has ever arrived, ``handler`` is called with one
    empty batch so that its tables are created.
    """
    writer = stream_df.writeStream.outputMode("update")
    run_stream(
        writer.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
        ),
        checkpoint_dir,
        interval,
    )
    if not any(glob_paths(stream_df.sparkSession, f"{checkpoint_dir}/offsets/*")):
        handler(stream_df.sparkSession.createDataFrame([], stream_df.schema), "empty")
