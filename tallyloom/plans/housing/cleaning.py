"""Cleaning transformations and data quality checks for property sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import (
    parse_qualified_name,
    recode,
    split_at_first,
    split_from_right,
    trim_to_null,
)
from tallyloom.operators.cleaning import (
    fill_nulls_by_key,
    find_duplicates,
    keep_first,
    find_fill_candidates,
    find_width_violations,
)
from tallyloom.operators.skew import HotKeys

# Rows that match on these columns after date truncation and address filling are duplicates.
DUPLICATE_KEY = [
    "parcel_id",
    "property_address",
    "sale_price",
    "sale_date",
    "legal_reference",
]
# The subset of the deduplication key that address filling cannot change.
DEED = ["parcel_id", "sale_price", "sale_date", "legal_reference"]

PROPERTY_SPLIT_COLUMNS = ["property_split_address", "property_split_city"]
OWNER_SPLIT_COLUMNS = ["owner_split_address", "owner_split_city", "owner_split_state"]
# Declared maximum lengths of the split columns, in characters.
MAX_COLUMN_LENGTHS = {
    "property_split_address": 255,
    "property_split_city": 255,
    "owner_split_address": 255,
    "owner_split_city": 255,
    "owner_split_state": 50,
}
# Maps abbreviated sold-as-vacant values to their canonical form.
VACANT_FLAG_MAPPING = {"Y": "Yes", "N": "No"}


def truncate_sale_date(sales: DataFrame) -> DataFrame:
    """Truncate ``sale_date`` from a timestamp to a date."""
    return sales.withColumn("sale_date", F.col("sale_date").cast("date"))


def find_address_candidates(sales: DataFrame) -> DataFrame:
    """For each sale with a null address, return the distinct addresses of other sales of the same parcel."""
    addresses = sales.select("unique_id", "parcel_id", "property_address")
    return find_fill_candidates(
        addresses, "parcel_id", "property_address"
    ).withColumnRenamed("peer_value", "peer_address")


def fill_addresses(
    sales: DataFrame, flag: str | None = None, peers: DataFrame | None = None
) -> DataFrame:
    """Fill each null property address with the minimum address among sales of the same parcel."""
    return fill_nulls_by_key(
        sales, "parcel_id", "property_address", "unique_id", flag, peers
    )


def split_property_address() -> dict[str, Column]:
    """Split the property address into street and city at the first comma."""
    return dict(
        zip(PROPERTY_SPLIT_COLUMNS, split_at_first(F.col("property_address"), ","))
    )


def split_owner_address() -> dict[str, Column]:
    """Split the owner address into street, city and state, parsing it as a qualified name of at most four parts.

    Periods are also delimiters, so streets containing one are truncated; :func:`split_and_trim_addresses` avoids this.
    """
    return dict(
        zip(
            OWNER_SPLIT_COLUMNS,
            parse_qualified_name(F.col("owner_address"), ",.", count=3, max_parts=4),
        )
    )


def split_and_trim_addresses() -> dict[str, Column]:
    """Split both addresses on commas only and trim all five parts, converting empty strings to null."""
    parts = split_property_address() | dict(
        zip(OWNER_SPLIT_COLUMNS, split_from_right(F.col("owner_address"), ",", count=3))
    )
    return {name: trim_to_null(part) for name, part in parts.items()}


def recode_vacant_flag() -> Column:
    """Recode abbreviated sold-as-vacant values to their canonical form."""
    return recode(F.col("sold_as_vacant"), VACANT_FLAG_MAPPING)


def clean_sales(sales: DataFrame, peers: DataFrame | None = None) -> DataFrame:
    """Truncate dates, fill addresses, deduplicate (keeping the lowest id), split addresses and recode the flag.

    Truncating and filling run first because they can expose duplicates. Splitting and recoding cannot, so they
    run after the shuffle to keep shuffled rows narrow. ``peers`` supplies addresses when ``sales`` is a subset.
    """
    deduplicated = keep_first(
        fill_addresses(truncate_sale_date(sales), peers=peers),
        DUPLICATE_KEY,
        ["unique_id"],
    )
    return deduplicated.withColumns(
        {
            "sold_as_vacant": recode_vacant_flag(),
            **split_property_address(),
            **split_owner_address(),
        }
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean_sales` drops, with their ``row_num`` within each duplicate group."""
    truncated = truncate_sale_date(sales).select("unique_id", *DUPLICATE_KEY)
    hot_keys = HotKeys.find(truncated, DEED)
    return find_duplicates(
        fill_addresses(truncated), DUPLICATE_KEY, "unique_id", "row_num", hot_keys
    )


def overlong_parts(split_sales: DataFrame) -> DataFrame:
    """Return the split address values that exceed their maximum column lengths."""
    return find_width_violations(split_sales, "unique_id", MAX_COLUMN_LENGTHS)


def audit_cleaning(sales: DataFrame) -> DataFrame:
    """Return a one-row count of the rows each step would change, computed in the pass that groups duplicates."""
    sale_timestamp = F.col("sale_date")
    address = F.col("property_address")
    flagged = sales.select(
        "unique_id",
        *DUPLICATE_KEY,
        (sale_timestamp != sale_timestamp.cast("date").cast("timestamp_ntz")).alias(
            "had_time"
        ),
        (recode_vacant_flag() != F.col("sold_as_vacant")).alias("was_recoded"),
    )
    metric_conditions = {
        "input_rows": F.lit(True),
        "times_dropped": F.col("had_time"),
        "addresses_filled": F.col("was_filled"),
        "addresses_missing": address.isNull(),
        "addresses_without_comma": ~address.contains(","),
        "flags_recoded": F.col("was_recoded"),
    }
    counts_per_sale = (
        fill_addresses(truncate_sale_date(flagged), flag="was_filled")
        .groupBy(*DUPLICATE_KEY)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )
    totals = {name: F.coalesce(F.sum(name), F.lit(0)) for name in metric_conditions}
    return counts_per_sale.agg(
        *[total.alias(name) for name, total in totals.items()],
        (totals["input_rows"] - F.count("*")).alias("duplicates_removed"),
        F.count("*").alias("output_rows"),
    )
