"""Maintain the raw and clean sales tables incrementally from a CDC feed, rewriting only the affected data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.changes import batch_values_predicate, get_pending_changes
from tallyloom.operators.joins import null_safe_semi_join, split_by_bloom_filter
from tallyloom.plans.housing.cleaning import DEED, clean_sales, truncate_sale_date
from tallyloom.plans.housing.tables import CHANGES, SALES
from tallyloom.session import materialize
from tallyloom.sources.stored import UpsertTable

CHANGE_ORDER = ["changed_at", "change_id"]
INITIAL_LOAD = "opening"


def _filter_active_sales(records: DataFrame) -> DataFrame:
    return records.filter(~F.col("op").eqNullSafe("D")).select(*SALES.columns)


def _prefilter_sales_by_deeds(sales: DataFrame, deeds: DataFrame) -> DataFrame:
    """Return the date-truncated sales of the parcels in ``deeds``, plus the rows of those deeds that have no parcel.

    A Bloom filter avoids a shuffle. It lets a few false positives through, but always as whole parcels or deeds.
    """
    group_key = F.coalesce("parcel_id", "legal_reference").alias("_group")
    candidates = truncate_sale_date(
        sales.filter(batch_values_predicate(deeds, "parcel_id"))
    ).select("*", group_key)
    probable_matches, _ = split_by_bloom_filter(
        candidates, deeds.select(group_key), ["_group"]
    )
    return probable_matches.drop("_group")


class RawSalesTable:
    """Raw sales table that tracks the last change applied to each row.

    Deletes are kept as tombstones, so a late-arriving older update cannot restore a deleted sale.
    Rows are sorted for lookups by id. A raw table that feeds a clean table also keeps a copy sorted by parcel.
    ``gaps_in`` names a column whose nulls will be filled, so that they can be found without a full scan.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, gaps_in: str | None = None
    ) -> None:
        self.entries = UpsertTable(
            spark,
            f"{output_dir}/sales_register",
            ["unique_id"],
            sorted_by="unique_id",
            gaps_in=gaps_in,
        )
        self.by_parcel = UpsertTable(
            spark, f"{output_dir}/sales_by_parcel", ["unique_id"], sorted_by="parcel_id"
        )

    def start_from(self, sales: DataFrame) -> None:
        """Write the initial load, unless the table already exists."""
        if not self.entries.exists():
            null_cdc_columns = {
                name: F.lit(None).cast(CHANGES.columns[name])
                for name in (*CHANGE_ORDER, "op")
            }
            self.entries.replace(sales.withColumns(null_cdc_columns))

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each sale, if it is newer than the last one applied."""
        was_changed = F.col("change_id").isNotNull() & batch_values_predicate(
            changes, "unique_id"
        )
        applied = self.entries.look_up(lambda df: df.filter(was_changed))
        return get_pending_changes(changes, applied, ["unique_id"], CHANGE_ORDER)

    def replaced_by(self, pending: DataFrame) -> DataFrame:
        """Return the existing sales that the ``pending`` changes will update or delete."""
        ids = pending.select("unique_id").dropna()
        id_prefilter = batch_values_predicate(pending, "unique_id")
        return _filter_active_sales(
            self.entries.look_up(
                lambda df: null_safe_semi_join(
                    df.filter(id_prefilter), ids, ["unique_id"]
                )
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes in one write; an update of an unknown sale inserts it."""
        if self.by_parcel.exists():
            raise ValueError(
                f"{self.entries.path} feeds a clean table, which would miss these changes"
            )
        self.entries.upsert(self.pending(changes))

    def read(self) -> DataFrame:
        return _filter_active_sales(self.entries.read())


class CleanSalesTable:
    """Cleaned sales table keyed by deed, the smallest unit that can be cleaned independently."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = UpsertTable(spark, f"{output_dir}/clean_sales", DEED)

    def start_from(self, sales: DataFrame) -> None:
        """Clean and write the initial load, unless the table already exists. Raise if another job wrote it."""
        if not self.table.exists():
            self.table.replace(clean_sales(sales), INITIAL_LOAD)
        elif self.table.first_batch() != INITIAL_LOAD:
            raise ValueError(
                f"{self.table.path} was written by another job; choose another output folder"
            )

    def revise(self, sales: DataFrame | UpsertTable, touched: DataFrame) -> None:
        """Sync with the raw ``sales``, given the before and after images of all changed rows in ``touched``.

        A change affects its own deeds, where it can alter which rows are duplicates, and any deeds of the same parcel
        with a null address, whose fill value it can alter. One scan of ``sales`` extracts the affected parcels. Their
        other sales supply the minimum address but are not reprocessed, however many there are.
        """
        changed_deeds = materialize(
            truncate_sale_date(touched).select(*DEED).distinct()
        )
        lookup = sales.look_up if isinstance(sales, UpsertTable) else sales.transform
        candidate_sales = materialize(
            lookup(lambda df: _prefilter_sales_by_deeds(df, changed_deeds))
        )
        # Per parcel: one row with its minimum address, and one for each deed that has a row with a null address.
        parcel_summary = materialize(
            candidate_sales.filter(F.col("parcel_id").isNotNull())
            .groupBy(
                "parcel_id",
                F.when(F.col("property_address").isNull(), F.struct(*DEED)).alias(
                    "gap"
                ),
            )
            .agg(F.min("property_address").alias("property_address"))
        )
        affected_deeds = (
            parcel_summary.filter(F.col("gap").isNotNull())
            .select("gap.*")
            .union(changed_deeds)
        )
        affected_sales = materialize(
            null_safe_semi_join(candidate_sales, affected_deeds, DEED)
        )
        self.table.upsert(
            clean_sales(affected_sales, peers=parcel_summary), clearing=changed_deeds
        )

    def read(self) -> DataFrame:
        return self.table.read()


def apply_changes(
    raw_table: RawSalesTable, clean_table: CleanSalesTable, changes: DataFrame
) -> None:
    """Merge a batch of changes into both tables.

    The raw table is written last, so after a failure the batch is still pending and a retry
    reprocesses the same changes.
    """
    if not raw_table.by_parcel.exists():
        raw_table.by_parcel.replace(raw_table.read())
    pending = materialize(raw_table.pending(changes))
    raw_table.by_parcel.upsert(
        _filter_active_sales(pending), clearing=pending.filter(F.col("op") == "D")
    )
    clean_table.revise(
        raw_table.by_parcel,
        touched=raw_table.replaced_by(pending).unionByName(
            _filter_active_sales(changes)
        ),
    )
    raw_table.entries.upsert(pending)
