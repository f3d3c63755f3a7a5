"""End-to-end job for the COVID exploratory analysis."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.ordering import sort_rows, with_rank
from tallyloom.plans.covid import cases, vaccinations
from tallyloom.plans.covid.tables import DEATHS, PANEL_KEY, VACCINATIONS
from tallyloom.session import materialize, run_concurrently, create_local_df
from tallyloom.sources.stored import StoredTable, write_quarantine

REJECTED_ROWS_TABLE = "vaccination_progress_misfits"


def run_exploration(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write thirteen reports to ``output``, rebuild the session table and create the view.

    The join and its running totals are materialized once and reused by the five outputs that need them.
    Returns one row per ``report`` with the ``row_count`` read back from that output.
    """
    deaths_df = DEATHS.read(spark, source)
    vaccinations_df = VACCINATIONS.read(spark, source)
    running_df = materialize(
        vaccinations.compute_running_doses(deaths_df, vaccinations_df)
    )
    joined_df = running_df.drop(vaccinations.ROLLING_TOTAL_COLUMN)
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "covid_deaths_sorted": lambda: with_rank(deaths_df, PANEL_KEY),
        "covid_vaccinations_sorted": lambda: with_rank(vaccinations_df, PANEL_KEY),
        "covid_core_columns": lambda: cases.select_core_columns(deaths_df),
        "covid_death_percentage": lambda: cases.death_percentage(deaths_df),
        "covid_percent_infected": lambda: cases.percent_infected(deaths_df),
        "covid_peak_infection": lambda: cases.ranked_infection_peaks(deaths_df),
        "covid_deaths_by_location": lambda: cases.ranked_death_peaks(
            deaths_df, "location"
        ),
        "covid_deaths_by_continent": lambda: cases.ranked_death_peaks(
            deaths_df, "continent"
        ),
        "covid_global_daily": lambda: cases.daily_totals(deaths_df).orderBy("date"),
        "covid_population_vs_vaccinations": lambda: sort_rows(joined_df, PANEL_KEY),
        "covid_total_vaccinations": lambda: vaccinations.build_total_report(joined_df),
        "covid_running_vaccinations": lambda: vaccinations.build_running_report(
            running_df
        ),
        "covid_percent_vaccinated": lambda: vaccinations.build_percent_report(
            running_df
        ),
    }

    def write_report(name: str) -> int:
        return (
            StoredTable(spark, f"{output}/{name}")
            .replace(report_builders[name]())
            .count()
        )

    def load_session_table() -> int:
        write_quarantine(
            vaccinations.rebuild_session_table(running_df),
            f"{output}/{REJECTED_ROWS_TABLE}",
        )
        return spark.table(vaccinations.SESSION_TABLE).count()

    row_counts = run_concurrently(
        spark,
        {
            **{name: partial(write_report, name) for name in report_builders},
            "covid_vaccinated_temp_table": load_session_table,
            "covid_vaccinated_view": lambda: vaccinations.create_vaccination_view(
                spark, source
            ).count(),
        },
    )
    return create_local_df(spark, row_counts.items(), "report string, row_count bigint")
