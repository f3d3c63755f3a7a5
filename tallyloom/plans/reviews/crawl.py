"""Detect listing pages that are missing from a crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.reviews.cards import with_card_presence
from tallyloom.session import ensure_min_partitions

PAGE_KEY = ["company", "page_number"]
# Generate page numbers in chunks of this size so that a wide range does not build one large array.
RUN_PAGES = 10_000


def _list_expected_pages(
    pages_df: DataFrame, first_page: int, last_page: int
) -> DataFrame:
    """Generate each company's page numbers in the range, up to its highest fetched page. Does not read HTML."""
    end_page = (
        F.least(F.max("page_number"), F.lit(last_page)).cast("bigint").alias("end")
    )
    bounds_df = (
        pages_df.groupBy("company").agg(end_page).filter(F.col("end") >= first_page)
    )
    chunks_df = bounds_df.withColumn(
        "start", F.explode(F.sequence(F.lit(first_page), "end", F.lit(RUN_PAGES)))
    )
    page_numbers = F.sequence(
        "start", F.least(F.col("start") + (RUN_PAGES - 1), "end")
    ).cast("array<int>")
    return chunks_df.select("company", F.explode(page_numbers).alias("page_number"))


def _summarize_page_fetches(pages_df: DataFrame) -> DataFrame:
    """Return each page's fetch count, latest fetch time, and whether any fetch returned HTML or review cards."""
    flagged_df = pages_df.withColumn("has_html", F.col("html").isNotNull())
    fetches_df = with_card_presence(flagged_df, [*PAGE_KEY, "fetched_at", "has_html"])
    return fetches_df.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("fetch_count"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.bool_or("has_html").alias("has_html"),
        F.bool_or("has_cards").alias("has_cards"),
    )


def find_crawl_gaps(pages_df: DataFrame, first_page: int, last_page: int) -> DataFrame:
    """Return the expected pages for which no fetch contains a review, with fetch statistics and a ``problem``.

    ``problem`` is 'never_fetched', 'no_html' if every fetch has null HTML, or 'no_articles' otherwise. A page with
    at least one fetch containing reviews is not a gap, regardless of fetch order. Fetches beyond the range imply
    that earlier pages exist, but are not parsed.
    """
    summary_df = _summarize_page_fetches(
        ensure_min_partitions(
            pages_df.filter(F.col("page_number").between(first_page, last_page))
        )
    )
    joined_df = _list_expected_pages(pages_df, first_page, last_page).join(
        summary_df, PAGE_KEY, "left"
    )
    gaps_df = joined_df.fillna({"fetch_count": 0, "has_cards": False}).filter(
        ~F.col("has_cards")
    )
    problem = F.when(F.col("fetch_count") == 0, "never_fetched").when(
        F.col("has_html"), "no_articles"
    )
    return gaps_df.select(
        *PAGE_KEY,
        "fetch_count",
        "last_fetched_at",
        problem.otherwise("no_html").alias("problem"),
    )
