"""Entry points for extracting reviews from stored pages.

``source`` is the location of the input tables. Jobs that write take an ``output`` directory, which defaults to
a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.markup import Field
from tallyloom.operators.cleaning import keep_last
from tallyloom.operators.extraction import extract_records
from tallyloom.plans.reviews import cards, crawl, trends
from tallyloom.plans.reviews.tables import REVIEW_PAGES, WEB_PAGES
from tallyloom.session import materialize, resolve_output_dir, ensure_min_partitions
from tallyloom.sources.csv_files import read_export, write_export
from tallyloom.sources.stored import VersionedDirectory

# Default range of listing pages to process (inclusive).
FIRST_PAGE = 1
LAST_PAGE = 462


def _read_pages_for_parsing(spark: SparkSession, source: str) -> DataFrame:
    return ensure_min_partitions(REVIEW_PAGES.read(spark, source))


def _read_page_range(
    spark: SparkSession, source: str, first_page: int, last_page: int
) -> DataFrame:
    return REVIEW_PAGES.read(spark, source).filter(
        F.col("page_number").between(first_page, last_page)
    )


def reviews_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_page: int = FIRST_PAGE,
    last_page: int = LAST_PAGE,
    strict: bool = False,
) -> DataFrame:
    """Export the reviews in a page range as CSV files, replacing any previous export, and read them back.

    With ``strict``, fail before writing anything if a review is missing a required element.
    """
    pages_df = ensure_min_partitions(
        _read_page_range(spark, source, first_page, last_page)
    )
    if strict:
        cards.validate_pages_complete(cards.audit_pages(pages_df))
    reviews_df = cards.extract_reviews(pages_df, ["company", "page_number"])
    export_df = reviews_df.select("company", *cards.REVIEW_FIELDS, "page_number")
    export_dir = VersionedDirectory(
        spark, f"{resolve_output_dir(spark, output)}/reviews_csv"
    )
    return read_export(
        spark,
        export_dir.publish(lambda path: write_export(export_df, path)),
        export_df.schema,
    )


def reviews_scan_pages(
    spark: SparkSession,
    source: str,
    first_page: int = FIRST_PAGE,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Return the latest fetch with non-null HTML for each company and page in the range."""
    fetched_df = _read_page_range(spark, source, first_page, last_page).filter(
        F.col("html").isNotNull()
    )
    return keep_last(fetched_df, ["company", "page_number"], ["fetched_at", "fetch_id"])


def reviews_extract(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per review on each fetched page; missing fields are null."""
    return cards.extract_reviews_by_fetch(_read_pages_for_parsing(spark, source))


def reviews_rating(spark: SparkSession, source: str) -> DataFrame:
    """Return each review's rating label and its star rating as a string."""
    return cards.extract_ratings(_read_pages_for_parsing(spark, source), ["fetch_id"])


def reviews_rating_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count reviews by company and star rating."""
    ratings_df = cards.extract_ratings(
        _read_pages_for_parsing(spark, source), ["company"]
    )
    return (
        ratings_df.dropna(subset="rating")
        .groupBy("company", "rating")
        .agg(F.count("*").alias("review_count"))
    )


def reviews_distinct(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate reviews caused by pagination shifts and repeated fetches, and count the occurrences."""
    return cards.deduplicate_reviews(_read_pages_for_parsing(spark, source))


def reviews_page_audit(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Audit each fetch for missing or incomplete reviews. With ``strict``, fail on incomplete reviews."""
    audit_df = cards.audit_pages(_read_pages_for_parsing(spark, source))
    if strict:
        audit_df = materialize(audit_df)
        cards.validate_pages_complete(audit_df)
    return audit_df


def reviews_crawl_gaps(
    spark: SparkSession,
    source: str,
    first_page: int = FIRST_PAGE,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """List the pages in a range that still need to be fetched, including those never attempted."""
    return crawl.find_crawl_gaps(
        REVIEW_PAGES.read(spark, source), first_page, last_page
    )


def reviews_trend_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated reviews with parsed dates and stars, and return each company's mean rating by month."""
    return trends.write_trends(
        _read_pages_for_parsing(spark, source), resolve_output_dir(spark, output)
    )


def pages_article_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract the title and full text of each article on generic web pages."""
    fields = {"title": Field(tag="h1"), "article_text": Field()}
    return extract_records(
        ensure_min_partitions(WEB_PAGES.read(spark, source)),
        "article",
        fields,
        position="article_no",
    )
