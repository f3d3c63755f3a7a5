"""Entry points for the COVID reports.

``source`` is the directory of input tables. Jobs that write take an ``output`` directory, which defaults to a new
directory under ``spark.checkpoint.dir``. ``name_part`` filters a report to locations whose name contains it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import starts_with_ignoring_case
from tallyloom.operators.changes import cutoff_predicates
from tallyloom.operators.ordering import sort_rows, with_rank
from tallyloom.plans.covid import cases, vaccinations
from tallyloom.plans.covid.exploration import REJECTED_ROWS_TABLE, run_exploration
from tallyloom.plans.covid.incremental import LatestReports, VaccinationProgress
from tallyloom.plans.covid.tables import DEATHS, PANEL_KEY, VACCINATIONS
from tallyloom.session import resolve_output_dir
from tallyloom.sources.stored import StoredTable, write_quarantine

BACKFILL_BATCH = "backlog"


def _build_batch_filters(cutoff: str, load: str | None) -> list[Column]:
    return [F.lit(True)] if load else cutoff_predicates("received_at", cutoff)


def _read_input_tables(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return DEATHS.read(spark, source), VACCINATIONS.read(spark, source)


def covid_exploration_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Produce all fifteen outputs of the COVID exploratory analysis and return their row counts."""
    return run_exploration(spark, source, resolve_output_dir(spark, output))


def covid_vaccinations_typed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the daily doses as integers and quarantine the rows that fail to parse."""
    output_dir = resolve_output_dir(spark, output)
    parsed_df = vaccinations.parse_vaccination_reports(VACCINATIONS.read(spark, source))
    snapshot_df = StoredTable(spark, f"{output_dir}/typed_vaccinations").replace(
        parsed_df
    )
    write_quarantine(
        snapshot_df.filter(F.col("status") == "invalid"),
        f"{output_dir}/invalid_vaccinations",
    )
    return snapshot_df


def covid_panel_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return the (location, date) keys that joining the two input tables would drop or fan out."""
    return vaccinations.key_audit(*_read_input_tables(spark, source))


def covid_deaths_sorted(spark: SparkSession, source: str) -> DataFrame:
    """Return all case and death reports, ranked by location and date."""
    return with_rank(DEATHS.read(spark, source), PANEL_KEY)


def covid_vaccinations_sorted(spark: SparkSession, source: str) -> DataFrame:
    """Return all vaccination reports, ranked by location and date."""
    return with_rank(VACCINATIONS.read(spark, source), PANEL_KEY)


def covid_core_columns(spark: SparkSession, source: str) -> DataFrame:
    """Select the six columns used by the case and death analysis, sorted by location and date."""
    return cases.select_core_columns(DEATHS.read(spark, source))


def covid_death_percentage(
    spark: SparkSession, source: str, name_part: str = "states"
) -> DataFrame:
    """Compute deaths as a percentage of cases over time, for locations whose name contains ``name_part``."""
    return cases.death_percentage(DEATHS.read(spark, source), name_part)


def covid_percent_infected(
    spark: SparkSession, source: str, name_part: str | None = None
) -> DataFrame:
    """Compute cases as a percentage of population for every row, including multi-country aggregates."""
    return cases.percent_infected(
        cases.filter_by_location(DEATHS.read(spark, source), name_part)
    )


def covid_peak_infection(
    spark: SparkSession, source: str, name_part: str | None = None
) -> DataFrame:
    """Rank locations by peak infection rate. A location whose population was revised gets one row per value."""
    return cases.ranked_infection_peaks(
        cases.filter_by_location(DEATHS.read(spark, source), name_part)
    )


def covid_deaths_by_location(
    spark: SparkSession, source: str, name_part: str | None = None
) -> DataFrame:
    """Rank countries by their maximum cumulative death count."""
    return cases.ranked_death_peaks(
        cases.filter_by_location(DEATHS.read(spark, source), name_part), "location"
    )


def covid_deaths_by_continent(
    spark: SparkSession, source: str, name_part: str | None = None
) -> DataFrame:
    """Rank continents by the maximum death count of any one country, not by the sum across countries."""
    return cases.ranked_death_peaks(
        cases.filter_by_location(DEATHS.read(spark, source), name_part), "continent"
    )


def covid_death_rate_by_location(spark: SparkSession, source: str) -> DataFrame:
    """Rank countries by deaths as a percentage of population."""
    return cases.ranked_death_rates(DEATHS.read(spark, source), "location")


def covid_death_rate_by_continent(spark: SparkSession, source: str) -> DataFrame:
    """Rank continents by the total deaths of their countries as a percentage of population."""
    return cases.ranked_death_rates(DEATHS.read(spark, source), "continent")


def covid_global_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute worldwide new cases, new deaths and death percentage per day."""
    return cases.daily_totals(DEATHS.read(spark, source)).orderBy("date")


def covid_prefix_daily(
    spark: SparkSession, source: str, prefix: str = "Nig"
) -> DataFrame:
    """Compute daily cases, deaths and death percentage across countries whose name starts with ``prefix``."""
    filtered_df = DEATHS.read(spark, source).filter(
        starts_with_ignoring_case(F.col("location"), prefix)
    )
    return cases.daily_totals(filtered_df).orderBy("date")


def covid_population_vs_vaccinations(spark: SparkSession, source: str) -> DataFrame:
    """Join each country's population to its daily vaccinations."""
    input_dfs = _read_input_tables(spark, source)
    hot_keys = vaccinations.find_skewed_locations(*input_dfs)
    return sort_rows(
        vaccinations.join_reports(*input_dfs, hot_keys), PANEL_KEY, hot_keys
    )


def covid_total_vaccinations(spark: SparkSession, source: str) -> DataFrame:
    """Add each country's total doses to each of its daily rows."""
    input_dfs = _read_input_tables(spark, source)
    hot_keys = vaccinations.find_skewed_locations(*input_dfs)
    return vaccinations.build_total_report(
        vaccinations.join_reports(*input_dfs, hot_keys), hot_keys
    )


def covid_running_vaccinations(spark: SparkSession, source: str) -> DataFrame:
    """Compute each country's cumulative doses, sorted by location and date."""
    return vaccinations.build_running_report(
        vaccinations.compute_running_doses(*_read_input_tables(spark, source))
    )


def covid_percent_vaccinated(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative doses as a percentage of population for each country and date."""
    return vaccinations.build_percent_report(
        vaccinations.compute_running_doses(*_read_input_tables(spark, source))
    )


def covid_percent_vaccinated_range(
    spark: SparkSession,
    source: str,
    location: str = "Velmora",
    first_date: str = "2020-01-01",
    last_date: str = "2021-12-30",
) -> DataFrame:
    """Compute one country's vaccination progress within an inclusive date range, excluding earlier doses."""
    in_range = F.col("date").between(
        F.lit(first_date).cast("date"), F.lit(last_date).cast("date")
    )
    input_dfs = [
        df.filter((F.col("location") == location) & in_range)
        for df in _read_input_tables(spark, source)
    ]
    return vaccinations.build_percent_report(
        vaccinations.compute_running_doses(*input_dfs)
    )


def covid_vaccinated_temp_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute vaccination progress via a typed session table, quarantining rows that violate its schema."""
    rejected_df = vaccinations.rebuild_session_table(
        vaccinations.compute_running_doses(*_read_input_tables(spark, source))
    )
    write_quarantine(
        rejected_df, f"{resolve_output_dir(spark, output)}/{REJECTED_ROWS_TABLE}"
    )
    return vaccinations.build_session_table_report(spark)


def covid_vaccinated_view(
    spark: SparkSession, source: str, persistent: bool = False
) -> DataFrame:
    """Create and read the ``percent_population_vaccinated`` view of each country's cumulative doses."""
    return vaccinations.create_vaccination_view(spark, source, persistent)


def covid_latest_reports_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = "2022-01-01",
    load: str | None = None,
) -> DataFrame:
    """Upsert the latest case report for each location and date into a persisted table.

    If ``load`` is given, the source is merged as a single batch with that name. Otherwise it is backfilled in
    two batches: the rows received before ``cutoff``, then the rest. The merge is idempotent.
    """
    deaths_df = DEATHS.read(spark, source)
    latest_reports = LatestReports(spark, resolve_output_dir(spark, output))
    for batch_filter in _build_batch_filters(cutoff, load):
        latest_reports.merge(deaths_df.filter(batch_filter), load or BACKFILL_BATCH)
    return latest_reports.read()


def covid_vaccinated_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = "2021-07-01",
    load: str | None = None,
) -> DataFrame:
    """Incrementally refresh the persisted vaccination progress table with new and late-arriving reports.

    If ``load`` is given, the source is ingested as a single batch with that name. Otherwise it is backfilled in
    two batches: the rows received before ``cutoff``, then the rest. Already ingested rows are skipped, so the
    source may grow between runs. The job fails if a previously ingested file has been modified or deleted.
    """
    deaths_df, vaccinations_df = _read_input_tables(spark, source)
    progress = VaccinationProgress(spark, resolve_output_dir(spark, output))
    progress.take_new(
        deaths_df,
        vaccinations_df,
        load or BACKFILL_BATCH,
        _build_batch_filters(cutoff, load),
    )
    return progress.read()
