"""Reader for HTML files saved by a crawler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per UTF-8 file matching ``<folder>/<site>/<name>.html``.

    The columns are ``page_id`` (a hash of the path), ``site``, ``page_number`` (the numeric suffix of the
    file name, or null), ``path``, ``saved_at`` and ``html``.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.html")
        .load(f"{folder}/*")
    )
    return files_df.select(
        F.xxhash64("path").alias("page_id"),
        F.regexp_extract("path", r"([^/]+)/[^/]+\z", 1).alias("site"),
        F.regexp_extract("path", r"([0-9]+)\.html\z", 1)
        .try_cast("int")
        .alias("page_number"),
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("saved_at"),
        F.col("content").cast("string").alias("html"),
    )
