"""Case and death reports. Source values are used as is, including duplicates and negative corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import percent
from tallyloom.functions.text import contains_ignoring_case
from tallyloom.operators.ordering import sort_rows, with_rank
from tallyloom.plans.covid.tables import PANEL_KEY
from tallyloom.session import materialize


def filter_countries(deaths_df: DataFrame) -> DataFrame:
    """Exclude multi-country aggregates, which have a null continent and would double-count their members."""
    return deaths_df.filter(F.col("continent").isNotNull())


def filter_by_location(deaths_df: DataFrame, name_part: str | None) -> DataFrame:
    """Return rows whose location contains ``name_part`` (case-insensitive), or all rows if it is None."""
    return (
        deaths_df
        if name_part is None
        else deaths_df.filter(contains_ignoring_case(F.col("location"), name_part))
    )


def select_core_columns(deaths_df: DataFrame) -> DataFrame:
    """Select cases, deaths and population, sorted by location and date."""
    core_df = deaths_df.select(
        *PANEL_KEY, "total_cases", "new_cases", "total_deaths", "population"
    )
    return sort_rows(core_df, PANEL_KEY)


def death_percentage(deaths_df: DataFrame, name_part: str = "states") -> DataFrame:
    """Compute deaths as a percentage of cases over time, for locations whose name contains ``name_part``."""
    rate = percent(F.col("total_deaths"), F.col("total_cases")).alias(
        "death_percentage"
    )
    filtered_df = filter_by_location(deaths_df, name_part)
    return sort_rows(
        filtered_df.select(*PANEL_KEY, "total_cases", "total_deaths", rate), PANEL_KEY
    )


def percent_infected(deaths_df: DataFrame) -> DataFrame:
    """Compute cases as a percentage of population, sorted by location and date."""
    rate = percent(F.col("total_cases"), F.col("population")).alias(
        "percent_population_infected"
    )
    return sort_rows(
        deaths_df.select(*PANEL_KEY, "population", "total_cases", rate), PANEL_KEY
    )


def infection_peaks(deaths_df: DataFrame) -> DataFrame:
    """Compute the maximum case count and infection rate per location and population (batch or streaming)."""
    return deaths_df.groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_infection_count"),
        F.max(percent(F.col("total_cases"), F.col("population"))).alias(
            "percent_population_infected"
        ),
    )


def ranked_infection_peaks(deaths_df: DataFrame) -> DataFrame:
    """Rank the infection peaks by infection rate, descending."""
    return with_rank(
        materialize(infection_peaks(deaths_df)),
        ["percent_population_infected"],
        descending=True,
    )


def ranked_death_peaks(deaths_df: DataFrame, group_col: str) -> DataFrame:
    """Rank locations or continents by the maximum cumulative death count in any single row."""
    peaks_df = (
        filter_countries(deaths_df)
        .groupBy(group_col)
        .agg(F.max("total_deaths").alias("total_death_count"))
    )
    return with_rank(materialize(peaks_df), ["total_death_count"], descending=True)


def ranked_death_rates(deaths_df: DataFrame, group_col: str) -> DataFrame:
    """Rank locations or continents by deaths as a percentage of population, to normalize for size.

    Each country counts once, using its maximum death count and maximum population. Countries missing either
    value are excluded, since they would contribute to only the numerator or the denominator. Names that differ
    only in case or surrounding spaces are grouped as one country, labeled with its most frequent name and continent.
    """
    countries_df = filter_countries(deaths_df).filter(F.col("location").isNotNull())
    peaks_df = countries_df.groupBy(F.upper(F.trim("location"))).agg(
        F.mode(group_col, deterministic=True).alias(group_col),
        F.max("total_deaths").alias("deaths"),
        F.max("population").alias("population"),
    )
    totals_df = (
        peaks_df.filter(F.col("deaths").isNotNull() & (F.col("population") > 0))
        .groupBy(group_col)
        .agg(
            F.sum("population").alias("population"),
            F.sum("deaths").alias("total_death_count"),
        )
    )
    rates_df = totals_df.withColumn(
        "percent_population_dead",
        percent(F.col("total_death_count"), F.col("population")),
    )
    return with_rank(
        materialize(rates_df), ["percent_population_dead"], descending=True
    )


def daily_totals(deaths_df: DataFrame) -> DataFrame:
    """Sum new cases and deaths across all countries per date (batch or streaming).

    The death percentage is 0 when a day's cases sum to 0, and null when all its case counts are null.
    """
    totals_df = (
        filter_countries(deaths_df)
        .groupBy("date")
        .agg(
            F.sum("new_cases").alias("day_cases"),
            F.sum("new_deaths").alias("day_deaths"),
        )
    )
    ratio = F.when(F.col("day_cases") == 0, 0.0).otherwise(
        percent(F.col("day_deaths"), F.col("day_cases"))
    )
    return totals_df.withColumn("death_percentage", ratio)
