import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyloom.plans.covid import expected_sql as sql
from tallyloom.plans.covid import queries, vaccinations
from tallyloom.plans.covid.incremental import LatestReports, VaccinationProgress
from tallyloom.plans.covid.tables import DEATHS, VACCINATIONS
from tallyloom.session import create_local_df
from tallyloom.sources.stored import StoredTable
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.execution import get_physical_plan, get_broadcast_row_counts
from tests.support.failures import stopped_while_writing
from tests.support.tables import read_rows, write_rows

PANEL_ORDER = ["location", "date"]

EXPECTED = {
    queries.covid_vaccinations_typed: (sql.TYPED_VACCINATIONS, []),
    queries.covid_panel_key_audit: (sql.JOIN_KEY_AUDIT, []),
    queries.covid_deaths_sorted: (sql.DEATHS_SORTED, PANEL_ORDER),
    queries.covid_vaccinations_sorted: (sql.VACCINATIONS_SORTED, PANEL_ORDER),
    queries.covid_core_columns: (sql.CORE_COLUMNS, PANEL_ORDER),
    queries.covid_death_percentage: (sql.DEATH_PERCENTAGE, PANEL_ORDER),
    queries.covid_percent_infected: (sql.PERCENT_INFECTED, PANEL_ORDER),
    queries.covid_peak_infection: (sql.RANKED_INFECTION_PEAKS, ["sort_rank"]),
    queries.covid_deaths_by_location: (sql.DEATHS_BY_LOCATION, ["sort_rank"]),
    queries.covid_deaths_by_continent: (sql.DEATHS_BY_CONTINENT, ["sort_rank"]),
    queries.covid_death_rate_by_location: (sql.DEATH_RATE_BY_LOCATION, ["sort_rank"]),
    queries.covid_death_rate_by_continent: (sql.DEATH_RATE_BY_CONTINENT, ["sort_rank"]),
    queries.covid_global_daily: (sql.GLOBAL_DAILY, ["date"]),
    queries.covid_prefix_daily: (sql.DAILY_BY_LOCATION_PREFIX, ["date"]),
    queries.covid_population_vs_vaccinations: (sql.JOINED_REPORTS, PANEL_ORDER),
    queries.covid_total_vaccinations: (sql.TOTAL_VACCINATIONS, PANEL_ORDER),
    queries.covid_running_vaccinations: (sql.RUNNING_VACCINATIONS, PANEL_ORDER),
    queries.covid_percent_vaccinated: (sql.PERCENT_VACCINATED, []),
    queries.covid_percent_vaccinated_range: (sql.PERCENT_VACCINATED_IN_RANGE, []),
    queries.covid_vaccinated_temp_table: (sql.TYPED_PERCENT_VACCINATED, PANEL_ORDER),
    queries.covid_vaccinated_view: (sql.RUNNING_VACCINATIONS, []),
    queries.covid_latest_reports_upsert: (sql.LATEST_REPORTS, []),
    queries.covid_vaccinated_refresh: (sql.PERCENT_VACCINATED, []),
}


def make_shuffled_batches(spark, source, table):
    rows = read_rows(source, table)
    random.Random(0).shuffle(rows)
    return [create_local_df(spark, rows[start::3], table.ddl) for start in range(3)]


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, source, query):
    expected_sql, order_by = EXPECTED[query]
    assert_matches_sql(query(spark, source), expected_sql, source, order_by)


@pytest.mark.parametrize(
    "query",
    [
        queries.covid_peak_infection,
        queries.covid_vaccinated_temp_table,
        queries.covid_vaccinated_refresh,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, query):
    assert_matches_sql(query(spark, empty_source), EXPECTED[query][0], empty_source)


@pytest.mark.parametrize(
    "query",
    [
        queries.covid_total_vaccinations,
        queries.covid_vaccinated_refresh,
        queries.covid_deaths_sorted,
    ],
)
def test_query_handles_skew_from_duplicate_reports(spark, source, tmp_path, query):
    for table, day in ((DEATHS, 3), (VACCINATIONS, 2)):
        rows = read_rows(source, table)
        duplicate_row = next(
            row for row in rows if row[2:4] == ("Odd eSTATES", date(2021, 3, day))
        )
        write_rows(tmp_path, table, rows + [duplicate_row] * 21_000)
    assert vaccinations.find_skewed_locations(
        DEATHS.read(spark, str(tmp_path)), VACCINATIONS.read(spark, source)
    ).hashes
    expected_sql, order_by = EXPECTED[query]
    assert_matches_sql(
        query(spark, str(tmp_path)), expected_sql, str(tmp_path), order_by
    )


def test_exploration_job_writes_each_report_once_after_interrupted_write(
    spark, source, tmp_path
):
    with stopped_while_writing("covid_global_daily"):
        queries.covid_exploration_job(spark, source, str(tmp_path))
    row_counts = dict(
        queries.covid_exploration_job(spark, source, str(tmp_path)).collect()
    )
    assert len(row_counts) == 15
    for report, row_count in row_counts.items():
        expected_sql, _ = EXPECTED[getattr(queries, report)]
        assert row_count == len(run_sql(expected_sql, source)[1])
        if report not in ("covid_vaccinated_temp_table", "covid_vaccinated_view"):
            assert_matches_sql(
                StoredTable(spark, f"{tmp_path}/{report}").read(), expected_sql, source
            )
    rejected_df = StoredTable(spark, f"{tmp_path}/vaccination_progress_misfits").read()
    assert (
        rejected_df.count()
        == row_counts["covid_vaccinated_view"]
        - row_counts["covid_vaccinated_temp_table"]
        > 0
    )


def test_invalid_doses_are_quarantined_with_raw_text(spark, source, tmp_path):
    queries.covid_vaccinations_typed(spark, source, str(tmp_path))
    quarantined_df = StoredTable(spark, f"{tmp_path}/invalid_vaccinations").read()
    assert_matches_sql(
        quarantined_df,
        f"FROM ({sql.TYPED_VACCINATIONS}) WHERE status = 'invalid'",
        source,
    )


def test_view_reflects_new_input_but_session_table_does_not(spark, tmp_path):
    def write_daily_reports(day: int) -> None:
        key = ("A", "Oddia", "Alpha", date(2021, 1, day))
        received_at = datetime(2021, 2, 1)
        write_rows(
            tmp_path, DEATHS, [(*key, 100.0, None, None, None, None, received_at)]
        )
        write_rows(tmp_path, VACCINATIONS, [(*key, "5", received_at)])

    write_daily_reports(1)
    queries.covid_vaccinated_view(spark, str(tmp_path))
    queries.covid_vaccinated_temp_table(spark, str(tmp_path))
    write_daily_reports(2)
    assert_same_rows(
        spark.table(vaccinations.VIEW_NAME).select(vaccinations.ROLLING_TOTAL_COLUMN),
        [(5,), (10,)],
    )
    assert_same_rows(
        spark.table(vaccinations.SESSION_TABLE).select(
            vaccinations.ROLLING_TOTAL_COLUMN
        ),
        [(5,)],
    )


def test_latest_reports_upsert_is_idempotent_and_order_independent(
    spark, source, tmp_path
):
    batches = make_shuffled_batches(spark, source, DEATHS)
    latest_reports = LatestReports(spark, str(tmp_path))
    latest_reports.merge(batches[2], "2")
    with stopped_while_writing("latest_reports"):
        latest_reports.merge(batches[0], "0")
    for batch_id in (1, 0, 0, 2):
        latest_reports.merge(batches[batch_id], str(batch_id))
    assert_matches_sql(latest_reports.read(), sql.LATEST_REPORTS, source)
    quarantined_df = latest_reports.quarantine.read().drop("delivery", "source_file")
    assert_matches_sql(
        quarantined_df,
        "FROM covid_deaths WHERE location IS NULL OR date IS NULL",
        source,
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.covid_latest_reports_upsert, "latest_reports"),
        (queries.covid_vaccinated_refresh, "vaccination_reports"),
    ],
)
def test_incremental_load_handles_new_files_and_changed_cutoff(
    spark, source, tmp_path, query, table
):
    def append_batch_and_run(batch_index, cutoff):
        for input_table in (DEATHS, VACCINATIONS):
            write_rows(
                tmp_path, input_table, read_rows(source, input_table)[batch_index::3]
            )
        return query(spark, str(tmp_path), f"{tmp_path}/out", cutoff)

    append_batch_and_run(0, "2021-07-01")
    with stopped_while_writing(table):
        append_batch_and_run(1, "2021-07-01")
    assert_matches_sql(
        append_batch_and_run(2, "2021-07-01"), EXPECTED[query][0], source
    )
    assert_matches_sql(
        query(spark, str(tmp_path), f"{tmp_path}/out", "2021-08-01"),
        EXPECTED[query][0],
        source,
    )


def test_refresh_raises_if_ingested_file_is_renamed(spark, source, tmp_path):
    for input_table in (DEATHS, VACCINATIONS):
        write_rows(tmp_path, input_table, read_rows(source, input_table))
    queries.covid_vaccinated_refresh(
        spark, str(tmp_path), f"{tmp_path}/out", load="all"
    )
    (tmp_path / "covid_deaths.parquet/0.parquet").rename(
        tmp_path / "covid_deaths.parquet/compacted.parquet"
    )
    with pytest.raises(ValueError, match="changed or gone"):
        queries.covid_vaccinated_refresh(
            spark, str(tmp_path), f"{tmp_path}/out", load="all"
        )


def test_death_rates_count_each_country_once(spark, tmp_path):
    reports = [
        ("North", "Alpha", 1000.0, 10.0),
        ("North", "Alpha", 1000.0, 20.0),
        ("North", "Alpha ", 1000.0, 30.0),
    ]
    reports += [
        ("South", "ALPHA", 900.0, 40.0),
        ("North", "Beta", 3000.0, 0.0),
        ("South", "Gamma", 100.0, 2.0),
    ]
    received_at = datetime(2021, 2, 1)
    rows = [
        ("X", *location_fields, None, population, None, None, deaths, None, received_at)
        for *location_fields, population, deaths in reports
    ]
    write_rows(tmp_path, DEATHS, rows)
    expected_by_continent = [
        ("South", 100.0, 2.0, 2.0, 1),
        ("North", 4000.0, 40.0, 1.0, 2),
    ]
    assert_same_rows(
        queries.covid_death_rate_by_continent(spark, str(tmp_path)),
        expected_by_continent,
    )
    expected_by_location = [
        ("Alpha", 1000.0, 40.0, 4.0, 1),
        ("Gamma", 100.0, 2.0, 2.0, 2),
        ("Beta", 3000.0, 0.0, 0.0, 3),
    ]
    assert_same_rows(
        queries.covid_death_rate_by_location(spark, str(tmp_path)), expected_by_location
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.covid_percent_vaccinated,
        queries.covid_total_vaccinations,
        queries.covid_vaccinated_view,
    ],
)
def test_key_skewed_by_join_fanout_is_distributed_across_tasks(
    spark, tmp_path, configure, query
):
    configure(
        {"spark.sql.files.minPartitionNum": "32", "spark.sql.shuffle.partitions": "32"}
    )
    key = ("A", "Oddia", "Alpha", date(2021, 1, 1))
    received_at = datetime(2021, 2, 1)
    write_rows(
        tmp_path, DEATHS, [(*key, 100.0, None, None, None, None, received_at)] * 2_000
    )
    write_rows(tmp_path, VACCINATIONS, [(*key, "1", received_at)] * 2_000)
    joined_df = query(spark, str(tmp_path))
    joined_df.write.parquet(f"{tmp_path}/pairs")
    task_counts = (
        spark.read.parquet(f"{tmp_path}/pairs")
        .groupBy(F.input_file_name(), joined_df.columns[5])
        .count()
        .collect()
    )
    assert (
        {total for _, total, _ in task_counts}
        == {sum(row_count for *_, row_count in task_counts)}
        == {4_000_000}
    )
    assert max(row_count for *_, row_count in task_counts) <= 1_000_000


def test_progress_refresh_is_idempotent_and_order_independent(spark, source, tmp_path):
    batches = list(
        zip(
            make_shuffled_batches(spark, source, DEATHS),
            make_shuffled_batches(spark, source, VACCINATIONS),
        )
    )
    progress = VaccinationProgress(spark, str(tmp_path))
    progress.refresh(*batches[2], "2")
    with stopped_while_writing("vaccination_progress"):
        progress.refresh(*batches[0], "0")
    for batch_id in (1, 0, 0, 2):
        progress.refresh(*batches[batch_id], str(batch_id))
    assert_matches_sql(progress.read(), sql.PERCENT_VACCINATED, source)


def test_late_arriving_data_rewrites_totals_only_from_its_date_onward(spark, tmp_path):
    def ingest_batch(load_id, case_days, dose_days):
        location_fields = ("A", "Oddia", "Alpha")
        received_at = datetime(2021, 2, 1)
        case_rows = [
            (
                *location_fields,
                date(2021, 1, day),
                100.0,
                None,
                None,
                None,
                None,
                received_at,
            )
            for day in case_days
        ]
        write_rows(tmp_path / load_id, DEATHS, case_rows)
        write_rows(
            tmp_path / load_id,
            VACCINATIONS,
            [
                (*location_fields, date(2021, 1, day), "5", received_at)
                for day in dose_days
            ],
        )
        return queries.covid_vaccinated_refresh(
            spark, f"{tmp_path}/{load_id}", f"{tmp_path}/out", load=load_id
        )

    ingest_batch("monday", case_days=[1, 2, 3, 4], dose_days=[1, 2, 4])
    refreshed_df = ingest_batch("tuesday", case_days=[], dose_days=[3])
    assert_same_rows(
        refreshed_df.select(vaccinations.ROLLING_TOTAL_COLUMN),
        [(5,), (10,), (15,), (20,)],
    )
    written_df = spark.read.parquet(
        VaccinationProgress(spark, f"{tmp_path}/out").progress.current()
    )
    assert_same_rows(written_df.selectExpr("day(date)"), [(3,), (4,)])


def test_deaths_by_location_filters_by_name_substring(spark, source):
    assert queries.covid_deaths_by_location(
        spark, source, name_part="ODD est"
    ).collect() == [("Odd eSTATES", 9.0, 1)]


def test_range_query_pushes_filters_to_both_scans_and_prunes_columns(spark, source):
    plan = get_physical_plan(
        queries.covid_percent_vaccinated_range(
            spark, source, "Huge", "2021-03-02", "2021-03-04"
        )
    )
    assert (
        plan.count("EqualTo(location,Huge)")
        == plan.count("GreaterThanOrEqual(date,2021-03-02)")
        == 2
    )
    assert "iso_code" not in plan and "total_cases" not in plan


def test_reports_are_not_broadcast_even_when_files_are_small(spark, source):
    running_doses_df = vaccinations.compute_running_doses(
        DEATHS.read(spark, source), VACCINATIONS.read(spark, source)
    )
    assert get_broadcast_row_counts(running_doses_df) == []
    assert (
        get_broadcast_row_counts(
            vaccinations.create_vaccination_view(spark, source).groupBy().count()
        )
        == []
    )
