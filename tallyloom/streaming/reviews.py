"""Streaming extraction of reviews from crawled pages."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.reviews.cards import extract_reviews_by_fetch
from tallyloom.plans.reviews.tables import REVIEW_PAGES
from tallyloom.session import resolve_output_dir
from tallyloom.streaming.runner import run_stream


def stream_reviews_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append the reviews from each new page to a table, with exactly-once semantics across restarts.

    Pages are independent, so the job is stateless and needs no shuffle. Spark's file sink commits each batch.
    """
    path = f"{resolve_output_dir(spark, output)}/reviews"
    reviews = extract_reviews_by_fetch(
        REVIEW_PAGES.stream(spark, source, files_per_batch)
    )
    run_stream(
        reviews.writeStream.format("parquet").option("path", path),
        f"{path}_checkpoint",
        interval,
    )
    return spark.read.schema(reviews.schema).parquet(path)
