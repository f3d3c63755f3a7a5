"""Parse review dates and star ratings, and aggregate monthly ratings per company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import parse_day_month_year
from tallyloom.plans.reviews.cards import deduplicate_reviews, extract_rating_token
from tallyloom.session import run_concurrently
from tallyloom.sources.stored import StoredTable, write_quarantine

VALID_STAR_RATINGS = ["1", "2", "3", "4", "5"]
# Maps each typed column to the string column it is parsed from.
SOURCE_COLUMNS = {"review_date": "review_date_original", "stars": "review_rating"}


def with_typed_values(reviews_df: DataFrame) -> DataFrame:
    """Add ``review_date`` and ``stars``, which are null where the source text is missing or invalid."""
    rating_token = extract_rating_token(F.col("review_rating"))
    stars = F.when(rating_token.isin(VALID_STAR_RATINGS), rating_token).cast("int")
    return reviews_df.withColumns(
        {
            "review_date": parse_day_month_year(F.col("review_date_original")),
            "stars": stars,
        }
    )


def find_invalid_values(typed_df: DataFrame) -> DataFrame:
    """Return one row per missing or unparseable date or rating, with its ``column_name`` and ``original`` text."""
    parse_failures = [
        F.when(
            F.col(name).isNull(),
            F.struct(
                F.lit(name).alias("column_name"), F.col(source_col).alias("original")
            ),
        )
        for name, source_col in SOURCE_COLUMNS.items()
    ]
    return typed_df.select(
        "fetch_id",
        "card_no",
        "company",
        F.inline(F.array_compact(F.array(*parse_failures))),
    )


def monthly_ratings(typed_df: DataFrame) -> DataFrame:
    """Compute review count, rated count and mean stars per company and month; undated reviews get a null month."""
    return typed_df.groupBy(
        "company", F.trunc("review_date", "month").alias("month")
    ).agg(
        F.count("*").alias("review_count"),
        F.count("stars").alias("rated_count"),
        F.avg("stars").alias("mean_stars"),
    )


def write_trends(pages_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``reviews``, ``invalid_values`` and ``monthly_ratings`` tables, and return the monthly ratings.

    The pages are parsed only once. Both reports read just a few narrow columns of the stored reviews.
    """
    spark = pages_df.sparkSession
    typed_df = StoredTable(spark, f"{output_dir}/reviews").replace(
        with_typed_values(deduplicate_reviews(pages_df))
    )
    report_writers = {
        "invalid": lambda: write_quarantine(
            find_invalid_values(typed_df), f"{output_dir}/invalid_values"
        ),
        "monthly": lambda: StoredTable(spark, f"{output_dir}/monthly_ratings").replace(
            monthly_ratings(typed_df)
        ),
    }
    return run_concurrently(spark, report_writers)["monthly"]
