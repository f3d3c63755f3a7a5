"""Extract reviews from listing pages, where each review is one ``article`` element (a card)."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import any_of
from tallyloom.functions.markup import Field
from tallyloom.functions.text import last_token, nth_token
from tallyloom.operators.extraction import extract_records

# HTML selectors for each review field on a listing page.
REVIEW_FIELDS = {
    "name": Field(attribute="data-consumer-name-typography"),
    "review_title": Field(tag="h2"),
    "review_date_original": Field(
        attribute="data-service-review-date-of-experience-typography"
    ),
    "review_rating": Field(tag="img", inside="data-service-review-rating", take="@alt"),
    "total_reviews": Field(attribute="data-consumer-reviews-count-typography"),
    "review_text": Field(attribute="data-service-review-text-typography"),
}
OPTIONAL_FIELDS = {"review_text"}


class IncompletePagesError(ValueError):
    """Raised when reviews are missing a required element, which usually means the site layout changed."""


def _extract_cards(
    pages_df: DataFrame,
    page_columns: Sequence[str],
    fields: Mapping[str, Field],
    outer: bool = False,
) -> DataFrame:
    return extract_records(
        pages_df.select(*page_columns, "html"),
        "article",
        fields,
        position="card_no",
        outer=outer,
    )


def extract_reviews(pages_df: DataFrame, page_columns: Sequence[str]) -> DataFrame:
    """Return one row per card with ``page_columns``, ``card_no`` and the six review fields (null if missing)."""
    cards_df = _extract_cards(pages_df, page_columns, REVIEW_FIELDS)
    return cards_df.withColumn(
        "review_date_original", last_token(F.col("review_date_original"), ": ")
    )


def extract_reviews_by_fetch(pages_df: DataFrame) -> DataFrame:
    """Extract reviews from a batch or streaming DataFrame of pages, keyed by ``fetch_id`` and ``card_no``."""
    reviews_df = extract_reviews(pages_df, ["fetch_id", "page_number"])
    return reviews_df.select("fetch_id", "card_no", *REVIEW_FIELDS, "page_number")


def with_card_presence(pages_df: DataFrame, page_columns: Sequence[str]) -> DataFrame:
    """Return one row per page with ``page_columns`` and a ``has_cards`` flag."""
    first_cards_df = _extract_cards(pages_df, page_columns, {}, outer=True).filter(
        "card_no IS NULL OR card_no = 1"
    )
    return first_cards_df.select(
        *page_columns, F.col("card_no").isNotNull().alias("has_cards")
    )


def extract_rating_token(label: Column) -> Column:
    """The second word of a label such as 'Rated 4 out of 5 stars'."""
    return nth_token(label, " ", 2)


def extract_ratings(pages_df: DataFrame, page_columns: Sequence[str]) -> DataFrame:
    """Return one row per card with its rating label and the ``rating`` parsed by :func:`extract_rating_token`."""
    cards_df = _extract_cards(
        pages_df, page_columns, {"review_rating": REVIEW_FIELDS["review_rating"]}
    )
    return cards_df.withColumn("rating", extract_rating_token(F.col("review_rating")))


def deduplicate_reviews(pages_df: DataFrame) -> DataFrame:
    """Deduplicate reviews per company, keeping the position of the first occurrence and the occurrence count."""
    return (
        extract_reviews(pages_df, ["fetch_id", "company"])
        .groupBy(*REVIEW_FIELDS, "company")
        .agg(
            F.min(F.struct("fetch_id", "card_no")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("first.*", "company", *REVIEW_FIELDS, "copies")
    )


def audit_pages(pages_df: DataFrame) -> DataFrame:
    """Return one row per fetch with its ``articles`` count, ``incomplete`` count and ``status``."""
    required_fields = {
        name: replace(field, take="tag")
        for name, field in REVIEW_FIELDS.items()
        if name not in OPTIONAL_FIELDS
    }
    flagged_df = pages_df.withColumn("no_html", F.col("html").isNull())
    is_incomplete = F.col("card_no").isNotNull() & any_of(
        F.col(name).isNull() for name in required_fields
    )
    counts_df = (
        _extract_cards(flagged_df, ["fetch_id", "no_html"], required_fields, outer=True)
        .groupBy("fetch_id", "no_html")
        .agg(
            F.count("card_no").cast("int").alias("articles"),
            F.count_if(is_incomplete).cast("int").alias("incomplete"),
        )
    )
    status = (
        F.when(F.col("no_html"), "no_html")
        .when(F.col("articles") == 0, "no_articles")
        .when(F.col("incomplete") > 0, "incomplete")
        .otherwise("ok")
    )
    return counts_df.select(
        "fetch_id", "articles", "incomplete", status.alias("status")
    )


def validate_pages_complete(audit_df: DataFrame) -> None:
    """Raise :class:`IncompletePagesError` if the audit found any incomplete page."""
    count, first_id = (
        audit_df.filter(F.col("status") == "incomplete")
        .agg(F.count("*"), F.min("fetch_id"))
        .first()
    )
    if count:
        raise IncompletePagesError(
            f"{count} pages have incomplete reviews, the first being fetch {first_id}"
        )
