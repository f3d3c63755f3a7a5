"""Input tables for stored web pages: review listing fetches (unique by ``fetch_id``) and generic pages."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.page_files import read_page_files
from tallyloom.sources.tables import InputTable


def _read_fetches(spark: SparkSession, folder: str) -> DataFrame:
    column_mapping = {
        "site": "company",
        "page_id": "fetch_id",
        "path": "url",
        "saved_at": "fetched_at",
    }
    return read_page_files(spark, folder).withColumnsRenamed(column_mapping)


REVIEW_PAGES = InputTable(
    "review_pages",
    {
        "company": "string",
        "page_number": "int",
        "fetch_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    read_files=_read_fetches,
)

WEB_PAGES = InputTable(
    "pages", {"page_id": "bigint", "html": "string"}, read_files=read_page_files
)
