"""Streaming updates of COVID metrics. No watermark is set, so late reports are never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.covid.cases import daily_totals, infection_peaks
from tallyloom.plans.covid.incremental import VaccinationProgress
from tallyloom.plans.covid.tables import DEATHS, PANEL_KEY, VACCINATIONS
from tallyloom.session import resolve_output_dir
from tallyloom.sources.stored import UpsertTable
from tallyloom.streaming.runner import resolve_stream_dir, run_foreach_batch


def _upsert_aggregates(
    agg_df: DataFrame, keys: Sequence[str], path: str, interval: str | None
) -> DataFrame:
    """Upsert the groups updated by each micro-batch. The state store holds one row per group."""
    table = UpsertTable(agg_df.sparkSession, path, keys)
    run_foreach_batch(
        agg_df,
        lambda batch_df, batch: table.upsert(batch_df, batch=batch),
        f"{path}_checkpoint",
        interval,
    )
    return table.read()


def stream_covid_global_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update a table of global daily cases, deaths and their ratio."""
    totals_df = daily_totals(DEATHS.stream(spark, source, files_per_batch))
    return _upsert_aggregates(
        totals_df,
        ["date"],
        f"{resolve_output_dir(spark, output)}/global_daily",
        interval,
    )


def stream_covid_peak_infection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update a table of each location's peak infection count and rate."""
    peaks_df = infection_peaks(DEATHS.stream(spark, source, files_per_batch))
    path = f"{resolve_output_dir(spark, output)}/peak_infection"
    return _upsert_aggregates(peaks_df, ["location", "population"], path, interval)


def stream_covid_percent_vaccinated(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the case and vaccination streams and incrementally update each country's doses per hundred people.

    A stream-stream join without a watermark would keep every report in the state store. The streams are
    unioned instead, and each micro-batch is joined with the reports already stored in tables.
    """
    output_dir = resolve_stream_dir(spark, output)
    progress = VaccinationProgress(spark, output_dir)
    cases_df = DEATHS.stream(spark, source, files_per_batch).select(
        "continent", *PANEL_KEY, "population"
    )
    doses_df = VACCINATIONS.stream(spark, source, files_per_batch).select(
        *PANEL_KEY, "new_vaccinations"
    )
    reports_df = cases_df.withColumn("is_case", F.lit(True)).unionByName(
        doses_df.withColumn("is_case", F.lit(False)), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        progress.refresh(
            batch_df.filter("is_case"), batch_df.filter("NOT is_case"), batch
        )

    run_foreach_batch(
        reports_df,
        process_batch,
        f"{output_dir}/vaccination_progress_checkpoint",
        interval,
    )
    return progress.read()
