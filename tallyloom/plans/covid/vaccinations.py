"""Vaccination progress: daily doses relative to each country's population.

Totals are computed after the inner join of case reports and vaccination reports, so an unmatched row
contributes nothing and a row with two matches counts twice. The totals count doses, not people, so
percentages can exceed 100.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import (
    INTEGER_PATTERN,
    parse_integer,
    percent,
    widen_for_sum,
    to_bigint,
)
from tallyloom.functions.text import trim_to_null
from tallyloom.operators.joins import hint_merge_join
from tallyloom.operators.ordering import sort_rows
from tallyloom.operators.panel import (
    audit_join_keys,
    with_group_total,
    with_running_total,
)
from tallyloom.operators.skew import HotKeys, compute_join_costs, salted_join
from tallyloom.plans.covid.cases import filter_countries
from tallyloom.plans.covid.tables import DEATHS, PANEL_KEY, VACCINATIONS
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.session_tables import SessionTable, create_view

ROLLING_TOTAL_COLUMN = "rolling_people_vaccinated"

SESSION_TABLE = "vaccination_progress"
SESSION_TABLE_COLUMNS = {
    "continent": "varchar(255)",
    "location": "varchar(255)",
    "date": "timestamp_ntz",
    "population": "decimal(18,0)",
    "new_vaccinations": "decimal(18,0)",
    ROLLING_TOTAL_COLUMN: "decimal(18,0)",
}

VIEW_NAME = "percent_population_vaccinated"
# A view cannot detect hot keys up front, so the query counts the rows per join key itself. The counts give each day's
# post-join dose total and the number of salt buckets (`lanes`) for the salted join, which runs only once. Row IDs are
# assigned directly on the scan, so they are stable across task retries. Every join is hinted as a sort-merge join:
# locations and dates compress so well that Spark would underestimate millions of rows and broadcast them.
_VIEW_QUERY = """
    WITH cases AS (
        SELECT continent, location, date, population FROM {deaths} WHERE continent IS NOT NULL),
    days AS (
        SELECT location, date, count_if(is_case) AS case_count, count_if(NOT is_case) AS report_count,
               sum(CAST(try_cast(doses AS BIGINT) AS DECIMAL(28, 0))) FILTER (WHERE doses RLIKE r'{integer}') AS doses
        FROM (SELECT location, date, true AS is_case, NULL AS doses FROM cases
              UNION ALL SELECT location, date, false, trim(new_vaccinations) FROM {vaccinations})
        WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY location, date),
    totals AS (
        SELECT struct(location, date) AS day,
               least(case_count, ceil(sqrt(case_count) * sqrt(report_count) / 8)) AS lanes,
               sum(case_count * doses) OVER (PARTITION BY location ORDER BY date) AS doses
        FROM days WHERE case_count > 0 AND report_count > 0),
    dealt AS (
        SELECT /*+ REPARTITION({tasks}, day, lane), MERGE(totals) */ continent, location, date, population, doses, day,
               pmod(xxhash64(number), lanes) AS lane
        FROM (SELECT *, monotonically_increasing_id() AS number FROM cases)
        JOIN totals ON struct(location, date) = day),
    copied AS (
        SELECT /*+ MERGE(totals) */ new_vaccinations, day, explode(sequence(0, lanes - 1)) AS lane
        FROM {vaccinations} JOIN totals ON struct(location, date) = day)
    SELECT /*+ MERGE(copied) */ continent, location, date, population, new_vaccinations,
           try_cast(doses AS BIGINT) AS rolling_people_vaccinated
    FROM dealt JOIN copied USING (day, lane)
"""


def parse_doses() -> Column:
    """Parse ``new_vaccinations`` as a bigint, returning null unless it is a valid 64-bit integer."""
    return parse_integer(F.trim("new_vaccinations"))


def parse_vaccination_reports(vaccinations_df: DataFrame) -> DataFrame:
    """Return each report's raw value, its parsed ``doses``, and a ``status`` of ok, missing or invalid."""
    status = (
        F.when(F.col("doses").isNotNull(), "ok")
        .when(trim_to_null(F.col("new_vaccinations")).isNull(), "missing")
        .otherwise("invalid")
    )
    return vaccinations_df.select(
        *PANEL_KEY, "new_vaccinations", parse_doses().alias("doses")
    ).withColumn("status", status)


def key_audit(deaths_df: DataFrame, vaccinations_df: DataFrame) -> DataFrame:
    """Return the (location, date) keys that joining the two tables would drop or fan out."""
    return (
        audit_join_keys(deaths_df, vaccinations_df, PANEL_KEY)
        .withColumnsRenamed(
            {"left_rows": "deaths_rows", "right_rows": "vaccination_rows"}
        )
        .replace(
            {"left_only": "deaths_only", "right_only": "vaccinations_only"},
            subset="problem",
        )
    )


def find_skewed_locations(deaths_df: DataFrame, vaccinations_df: DataFrame) -> HotKeys:
    """Find locations with very many input or joined rows, using only the join keys and without running the join."""
    return HotKeys.heaviest(
        compute_join_costs(filter_countries(deaths_df), vaccinations_df, PANEL_KEY),
        ["location"],
        F.col("load"),
    )


def join_reports(
    deaths_df: DataFrame, vaccinations_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join each country's population to its vaccination reports on location and date."""
    cases_df = filter_countries(deaths_df).select("continent", *PANEL_KEY, "population")
    doses_df = vaccinations_df.select(*PANEL_KEY, "new_vaccinations")
    # A skewed join key implies a skewed location, so skip the salted join's skew detection when there are none.
    joined_df = (
        salted_join(cases_df, doses_df, PANEL_KEY)
        if hot_keys.hashes
        else cases_df.join(hint_merge_join(doses_df), PANEL_KEY)
    )
    return joined_df.select(*cases_df.columns, "new_vaccinations")


def compute_running_doses(
    deaths_df: DataFrame, vaccinations_df: DataFrame
) -> DataFrame:
    """Join the inputs and add each location's cumulative doses as an exact decimal for downstream reports."""
    hot_keys = find_skewed_locations(deaths_df, vaccinations_df)
    joined_df = join_reports(deaths_df, vaccinations_df, hot_keys)
    return with_running_total(
        joined_df,
        ["location"],
        "date",
        widen_for_sum(parse_doses()),
        ROLLING_TOTAL_COLUMN,
        hot_keys,
    )


def build_total_report(
    joined_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add each location's total doses across all dates to the joined rows and sort them."""
    total_col = "total_people_vaccinated"
    totals_df = with_group_total(
        joined_df, ["location"], widen_for_sum(parse_doses()), total_col, hot_keys
    )
    return sort_rows(
        totals_df.withColumn(total_col, to_bigint(F.col(total_col))),
        PANEL_KEY,
        hot_keys,
    )


def build_running_report(running_df: DataFrame) -> DataFrame:
    """Cast the totals from :func:`compute_running_doses` to bigint and sort by location and date."""
    return sort_rows(
        running_df.withColumn(
            ROLLING_TOTAL_COLUMN, to_bigint(F.col(ROLLING_TOTAL_COLUMN))
        ),
        PANEL_KEY,
    )


def build_percent_report(running_df: DataFrame) -> DataFrame:
    """Cast the totals from :func:`compute_running_doses` to bigint and add doses as a percentage of population."""
    return _with_percent_vaccinated(
        running_df.withColumn(
            ROLLING_TOTAL_COLUMN, to_bigint(F.col(ROLLING_TOTAL_COLUMN))
        )
    )


def _with_percent_vaccinated(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "percent_vaccinated", percent(F.col(ROLLING_TOTAL_COLUMN), F.col("population"))
    )


def rebuild_session_table(running_df: DataFrame) -> DataFrame:
    """Recreate the typed session table, insert the running totals, and return the rows that violate its schema."""
    table = SessionTable(running_df.sparkSession, SESSION_TABLE, SESSION_TABLE_COLUMNS)
    table.drop_if_exists()
    table.create()
    return table.insert(running_df.withColumn("new_vaccinations", parse_doses()))


def build_session_table_report(spark: SparkSession) -> DataFrame:
    """Return the sorted session table with doses as a percentage of its rounded population."""
    return sort_rows(_with_percent_vaccinated(spark.table(SESSION_TABLE)), PANEL_KEY)


def create_vaccination_view(
    spark: SparkSession, source: str, persistent: bool = False
) -> DataFrame:
    """Create a view of cumulative doses that always reflects the current contents of the two input tables."""
    query = _VIEW_QUERY.format(
        deaths=DEATHS.relation(source),
        vaccinations=VACCINATIONS.relation(source),
        integer=INTEGER_PATTERN,
        tasks=get_shuffle_partitions(spark),
    )
    return create_view(spark, VIEW_NAME, query, persistent)
