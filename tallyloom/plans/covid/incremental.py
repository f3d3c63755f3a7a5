"""Incrementally loaded tables that accept out-of-order and late-arriving reports.

Loads are idempotent: a rerun, even after an interruption, adds only new rows. Each stored row records its source file.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.changes import (
    check_ingested_unchanged,
    lower_bound_predicate,
    filter_new_rows,
    with_provenance,
)
from tallyloom.operators.cleaning import keep_last
from tallyloom.operators.joins import null_safe_join
from tallyloom.plans.covid.cases import filter_countries
from tallyloom.plans.covid.tables import PANEL_KEY
from tallyloom.plans.covid.vaccinations import (
    ROLLING_TOTAL_COLUMN,
    build_percent_report,
    compute_running_doses,
)
from tallyloom.session import materialize, run_concurrently
from tallyloom.sources.stored import AppendOnlyTable, UpsertTable

# Keep the most recently received report. The other columns break ties, so the result is independent of load order.
REPORT_PRECEDENCE = [
    "received_at",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "population",
    "continent",
    "iso_code",
]


def _filter_new_rows(incoming_df: DataFrame, table: AppendOnlyTable) -> DataFrame:
    return (
        filter_new_rows(incoming_df, table.read(), "received_at")
        if table.exists()
        else incoming_df
    )


def _prepare_join_inputs(
    deaths_df: DataFrame, vaccinations_df: DataFrame, *extra_cols: str
) -> list[DataFrame]:
    cases_df = filter_countries(deaths_df).select(
        "continent", *PANEL_KEY, "population", *extra_cols
    )
    doses_df = vaccinations_df.select(*PANEL_KEY, "new_vaccinations", *extra_cols)
    return [df.dropna(subset=PANEL_KEY) for df in (cases_df, doses_df)]


class LatestReports:
    """Table of the latest case report per location and date. Rows with a null in either key are quarantined."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.reports = UpsertTable(spark, f"{output_dir}/latest_reports", PANEL_KEY)
        self.quarantine = AppendOnlyTable(spark, f"{output_dir}/unkeyed_reports")

    def merge(self, deaths_df: DataFrame, delivery_id: str) -> None:
        has_key = F.col("location").isNotNull() & F.col("date").isNotNull()
        null_key_df = _filter_new_rows(
            with_provenance(deaths_df.filter(~has_key), delivery_id), self.quarantine
        )
        self.quarantine.append(
            null_key_df.hint("rebalance"), f"load-{self.quarantine.version()}"
        )
        latest_df = keep_last(deaths_df.filter(has_key), PANEL_KEY, REPORT_PRECEDENCE)
        if self.reports.exists():
            incoming_df = materialize(latest_df)
            existing_df = (
                self.reports.read()
                .filter(lower_bound_predicate(incoming_df, "date"))
                .join(incoming_df, PANEL_KEY, "semi")
            )
            latest_df = keep_last(
                incoming_df.unionByName(existing_df), PANEL_KEY, REPORT_PRECEDENCE
            )
        self.reports.upsert(latest_df)

    def read(self) -> DataFrame:
        return self.reports.read()


class VaccinationProgress:
    """Table of cumulative doses per joined row, recomputed only from each location's earliest new date onward.

    Both join inputs are also persisted, since a matching row can arrive in any later batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.deaths = AppendOnlyTable(spark, f"{output_dir}/case_reports")
        self.vaccinations = AppendOnlyTable(spark, f"{output_dir}/vaccination_reports")
        self.progress = UpsertTable(
            spark, f"{output_dir}/vaccination_progress", PANEL_KEY
        )

    def refresh(
        self, deaths_df: DataFrame, vaccinations_df: DataFrame, batch_id: str
    ) -> None:
        """Ingest a batch idempotently. ``batch_id`` must always identify the same rows, as it does in a stream."""
        if not self.progress.has_batch(batch_id):
            self._add(*_prepare_join_inputs(deaths_df, vaccinations_df), batch_id)

    def take_new(
        self,
        deaths_df: DataFrame,
        vaccinations_df: DataFrame,
        delivery_id: str,
        batch_filters: Iterable[Column],
    ) -> None:
        """Ingest the new rows of two source scans, with one write for each of the disjoint ``batch_filters``."""
        tables = (self.deaths, self.vaccinations)
        incoming_dfs = [
            with_provenance(df, delivery_id)
            for df in _prepare_join_inputs(deaths_df, vaccinations_df, "received_at")
        ]
        if any(table.has_batch(self._next_load()) for table in tables):
            # Recover from an interrupted run that wrote the input rows but not their totals.
            self._add(*[df.limit(0) for df in incoming_dfs], self._next_load())
        if self.progress.exists():
            for df, table in zip(incoming_dfs, tables):
                check_ingested_unchanged(df, table.read(), "received_at", delivery_id)
            incoming_dfs = [
                materialize(_filter_new_rows(df, table))
                for df, table in zip(incoming_dfs, tables)
            ]
            batch_filters = [
                predicate
                for predicate in batch_filters
                if not all(df.filter(predicate).isEmpty() for df in incoming_dfs)
            ]
        for predicate in batch_filters:
            self._add(*[df.filter(predicate) for df in incoming_dfs], self._next_load())

    def _next_load(self) -> str:
        return f"load-{self.progress.version()}"

    def _add(self, cases_df: DataFrame, doses_df: DataFrame, batch_id: str) -> None:
        appended_keys = run_concurrently(
            self.spark,
            {
                "cases": lambda: self.deaths.append(cases_df, batch_id).select(
                    *PANEL_KEY
                ),
                "doses": lambda: self.vaccinations.append(doses_df, batch_id).select(
                    *PANEL_KEY
                ),
            },
        )
        if self.progress.exists():
            updates_df = self._revised_rows(
                appended_keys["cases"].union(appended_keys["doses"])
            )
        else:
            updates_df = compute_running_doses(
                self.deaths.read(), self.vaccinations.read()
            )
        self.progress.upsert(updates_df, batch=batch_id)

    def read(self) -> DataFrame:
        return build_percent_report(self.progress.read())

    def _revised_rows(self, appended_keys_df: DataFrame) -> DataFrame:
        """Recompute the join and running totals for the affected dates, offset by the last stored total before them."""
        start_dates_df = materialize(
            appended_keys_df.groupBy("location").agg(F.min("date").alias("since"))
        )
        date_filter = lower_bound_predicate(
            start_dates_df.withColumnRenamed("since", "date"), "date"
        )
        is_affected = F.col("date") >= F.col("since")
        cases_df, doses_df = (
            null_safe_join(
                table.read().filter(date_filter),
                start_dates_df,
                ["location"],
                "semi",
                is_affected,
            )
            for table in (self.deaths, self.vaccinations)
        )
        unaffected_df = null_safe_join(
            self.progress.read(), start_dates_df, ["location"], "semi", ~is_affected
        )
        offsets_df = unaffected_df.groupBy("location").agg(
            F.max_by(ROLLING_TOTAL_COLUMN, "date").alias("opening")
        )
        running_df = null_safe_join(
            compute_running_doses(cases_df, doses_df),
            materialize(offsets_df),
            ["location"],
            "left",
        )
        total = F.coalesce(
            F.col("opening") + F.col(ROLLING_TOTAL_COLUMN),
            "opening",
            ROLLING_TOTAL_COLUMN,
        )
        return running_df.withColumn(ROLLING_TOTAL_COLUMN, total).drop("opening")
