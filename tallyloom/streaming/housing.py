"""Streaming cleanup of property sales."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.housing.incremental import CleanSalesTable
from tallyloom.plans.housing.tables import SALES
from tallyloom.sources.stored import AppendOnlyTable
from tallyloom.streaming.runner import resolve_stream_dir, run_foreach_batch


def stream_housing_clean(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain a cleaned, deduplicated table of sales.

    A new sale can change a previously imputed value, which can merge or split duplicate groups. The raw
    sales are therefore stored alongside the clean ones, and each batch reprocesses the deeds it can affect.
    Both tables are stored in the ``streamed`` subdirectory, separate from the batch jobs' tables.
    """
    stream_dir = resolve_stream_dir(spark, output)
    raw_sales = AppendOnlyTable(
        spark,
        f"{stream_dir}/raw_sales",
        sorted_by="parcel_id",
        gaps_in="property_address",
    )
    clean_sales = CleanSalesTable(spark, stream_dir)

    def merge_batch(sales: DataFrame, batch_name: str) -> None:
        new_sales = raw_sales.append(sales, batch_name)
        if clean_sales.table.exists():
            clean_sales.revise(raw_sales.read(), touched=new_sales)
        else:
            clean_sales.start_from(raw_sales.read())

    run_foreach_batch(
        SALES.stream(spark, source, files_per_batch),
        merge_batch,
        f"{stream_dir}/clean_sales_checkpoint",
        interval,
    )
    return clean_sales.read()
