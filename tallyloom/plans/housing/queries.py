"""Entry points for cleaning property sales.

``source`` is the location of the input tables, which are never modified. Jobs that write take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import text_length
from tallyloom.operators.changes import cutoff_predicates
from tallyloom.operators.ordering import sort_rows, with_rank
from tallyloom.operators.profiling import approximate_profile
from tallyloom.plans.housing import cleaning
from tallyloom.plans.housing.incremental import (
    CleanSalesTable,
    RawSalesTable,
    apply_changes,
)
from tallyloom.plans.housing.tables import CHANGES, SALES
from tallyloom.session import materialize, resolve_output_dir
from tallyloom.sources.stored import StoredTable, write_quarantine


def housing_clean(
    spark: SparkSession, source: str, output: str | None = None, trim: bool = False
) -> DataFrame:
    """Clean and write the sales, with a report of the split values that exceed their maximum column lengths.

    If ``trim`` is set, addresses are split on commas only and each part is trimmed.
    """
    output_dir = resolve_output_dir(spark, output)
    cleaned = cleaning.clean_sales(SALES.read(spark, source))
    if trim:
        cleaned = cleaned.withColumns(cleaning.split_and_trim_addresses())
    snapshot = StoredTable(spark, f"{output_dir}/clean_sales").replace(cleaned)
    write_quarantine(
        cleaning.overlong_parts(snapshot), f"{output_dir}/width_violations"
    )
    return snapshot


def housing_preview(spark: SparkSession, source: str, rows: int = 1000) -> DataFrame:
    """Return the sales with the lowest ids as a deterministic preview."""
    return SALES.read(spark, source).orderBy("unique_id").limit(rows)


def housing_profile_approx(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact null count and approximate distinct count of each sales column."""
    return approximate_profile(SALES.read(spark, source))


def housing_sale_date(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the sales with ``sale_date`` truncated to a date, and return the original and converted values."""
    sales = SALES.read(spark, source)
    StoredTable(spark, f"{resolve_output_dir(spark, output)}/dated_sales").replace(
        cleaning.truncate_sale_date(sales)
    )
    return sales.select(
        "unique_id",
        "sale_date",
        F.col("sale_date").cast("date").alias("sale_date_converted"),
    )


def housing_missing_address(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales with a null property address, sorted by parcel."""
    return sort_rows(
        SALES.read(spark, source).filter(F.col("property_address").isNull()),
        ["parcel_id"],
    )


def housing_address_candidates(spark: SparkSession, source: str) -> DataFrame:
    """For each sale with a null address, return the addresses of other sales of the same parcel, with counts."""
    return cleaning.find_address_candidates(SALES.read(spark, source))


def housing_fill_address(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the sales with null addresses filled from the same parcel, and flag the filled rows in the result."""
    sales = SALES.read(spark, source)
    snapshot = StoredTable(
        spark, f"{resolve_output_dir(spark, output)}/filled_sales"
    ).replace(cleaning.fill_addresses(sales))
    null_address_ids = sales.filter(F.col("property_address").isNull()).select(
        "unique_id", F.lit(True).alias("had_gap")
    )
    was_filled = F.col("had_gap").isNotNull() & F.col("property_address").isNotNull()
    return snapshot.join(null_address_ids, "unique_id", "left").select(
        "unique_id", "parcel_id", "property_address", was_filled.alias("was_filled")
    )


def housing_split_property(spark: SparkSession, source: str) -> DataFrame:
    """Split each property address into street and city at the first comma, including the intermediate offsets."""
    address = F.col("property_address")
    comma_position = F.instr(address, ",")
    columns = {
        "comma_position": comma_position,
        "address_length": text_length(address),
        "address_with_comma": F.left(address, comma_position),
        **cleaning.split_property_address(),
    }
    return SALES.read(spark, source).withColumns(columns).select("unique_id", *columns)


def housing_split_owner(spark: SparkSession, source: str) -> DataFrame:
    """Split each owner address into street, city and state on commas and periods, starting from the right."""
    columns = cleaning.split_owner_address()
    return SALES.read(spark, source).withColumns(columns).select("unique_id", *columns)


def housing_split_trimmed(spark: SparkSession, source: str) -> DataFrame:
    """Split both addresses on commas only, preserving periods in street names, and trim each part."""
    columns = cleaning.split_and_trim_addresses()
    return SALES.read(spark, source).withColumns(columns).select("unique_id", *columns)


def housing_vacant_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each sold-as-vacant value and rank by ascending frequency; null is listed with a count of 0."""
    counts = (
        SALES.read(spark, source)
        .groupBy("sold_as_vacant")
        .agg(F.count("sold_as_vacant").alias("value_count"))
    )
    return with_rank(materialize(counts), ["value_count"])


def housing_recode_vacant(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the sales with ``sold_as_vacant`` recoded from Y/N to Yes/No, and return the old and new values."""
    sales = SALES.read(spark, source)
    recoded = cleaning.recode_vacant_flag()
    table = StoredTable(spark, f"{resolve_output_dir(spark, output)}/recoded_sales")
    table.replace(sales.withColumn("sold_as_vacant", recoded))
    return sales.select("unique_id", "sold_as_vacant", recoded.alias("recoded"))


def housing_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the duplicate rows that cleaning would drop, sorted by address for review."""
    return sort_rows(
        cleaning.find_duplicate_sales(SALES.read(spark, source)), ["property_address"]
    )


def housing_width_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return the split address values that exceed their maximum column lengths, including duplicate rows."""
    filled = cleaning.fill_addresses(SALES.read(spark, source))
    return cleaning.overlong_parts(
        filled.withColumns(
            cleaning.split_property_address() | cleaning.split_owner_address()
        )
    )


def housing_cleaning_audit(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run the cleaning and report how many sales each step would change."""
    return cleaning.audit_cleaning(SALES.read(spark, source))


def housing_merge_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the raw sales table and merge the change feed's inserts, updates and deletes into it."""
    raw_table = RawSalesTable(spark, resolve_output_dir(spark, output))
    raw_table.start_from(SALES.read(spark, source))
    raw_table.merge(CHANGES.read(spark, source))
    return raw_table.read()


def housing_clean_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = "2020-03-01",
) -> DataFrame:
    """Write the cleaned sales and update them incrementally, first with changes before ``cutoff``, then the rest."""
    output_dir = resolve_output_dir(spark, output)
    sales = SALES.read(spark, source)
    changes = CHANGES.read(spark, source)
    raw_table = RawSalesTable(spark, output_dir, gaps_in="property_address")
    clean_table = CleanSalesTable(spark, output_dir)
    raw_table.start_from(sales)
    clean_table.start_from(raw_table.read())
    for batch_predicate in cutoff_predicates("changed_at", cutoff):
        apply_changes(raw_table, clean_table, changes.filter(batch_predicate))
    return clean_table.read()
