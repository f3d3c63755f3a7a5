"""Tests for the streaming jobs, using shuffled input in multiple batches and simulated mid-batch failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tallyloom.plans.covid import expected_sql as covid_sql
from tallyloom.plans.covid.tables import DEATHS, VACCINATIONS
from tallyloom.plans.crops.queries import crop_predictions
from tallyloom.plans.crops.tables import OBSERVATIONS, REQUESTS
from tallyloom.plans.housing import expected_sql as housing_sql
from tallyloom.plans.housing.queries import housing_clean
from tallyloom.plans.housing.tables import SALES
from tallyloom.plans.reviews.queries import reviews_extract
from tallyloom.plans.reviews.tables import REVIEW_PAGES
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming import covid, crops, housing, reviews
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.execution import recorded_writes, get_scan_row_counts
from tests.support.failures import stopped_while_writing
from tests.support.tables import read_rows, write_rows


@pytest.fixture
def deliver(source, tmp_path):
    """Return a function that writes one of three batches of each table to the stream's input directory.

    Later batches get older file modification times.
    """

    def write_batch(tables, batch_index):
        for table in tables:
            rows = read_rows(source, table)
            random.Random(table.name).shuffle(rows)
            write_rows(
                tmp_path / "in", table, rows[batch_index::3], days_old=30 * batch_index
            )

    return write_batch


@pytest.fixture
def run(spark, tmp_path):
    return lambda job: job(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", files_per_batch=1
    )


@pytest.mark.parametrize(
    ("job", "tables", "output", "expected"),
    [
        (
            covid.stream_covid_global_daily,
            [DEATHS],
            "global_daily",
            covid_sql.GLOBAL_DAILY,
        ),
        (
            covid.stream_covid_peak_infection,
            [DEATHS],
            "peak_infection",
            covid_sql.INFECTION_PEAKS,
        ),
        (
            covid.stream_covid_percent_vaccinated,
            [DEATHS, VACCINATIONS],
            "vaccination_progress",
            covid_sql.PERCENT_VACCINATED,
        ),
        (housing.stream_housing_clean, [SALES], "clean_sales", housing_sql.CLEAN_SALES),
    ],
    ids=["daily", "peaks", "vaccinated", "sales"],
)
def test_stream_matches_batch_result_after_interrupted_write(
    source, deliver, run, job, tables, output, expected
):
    deliver(tables, 0)
    run(job)
    deliver(tables, 1)
    with stopped_while_writing(output):
        run(job)
    deliver(tables, 2)
    assert_matches_sql(run(job), expected, source)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (covid.stream_covid_global_daily, DEATHS),
        (housing.stream_housing_clean, SALES),
        (reviews.stream_reviews_extract, REVIEW_PAGES),
    ],
)
def test_stream_starts_with_empty_input_directory(deliver, run, tmp_path, job, table):
    (tmp_path / "in" / f"{table.name}.parquet").mkdir(parents=True)
    assert run(job).collect() == []
    deliver([table], 0)
    assert run(job).collect()


def test_stream_reads_single_file_source(spark, data_folder):
    source = str(data_folder / "sf0.001")
    assert_matches_sql(
        covid.stream_covid_global_daily(spark, source), covid_sql.GLOBAL_DAILY, source
    )


def test_stream_reads_catalog_table(spark, source, deliver, tmp_path):
    deliver([DEATHS], 0)
    spark.sql("CREATE DATABASE IF NOT EXISTS health")
    spark.catalog.createTable(
        "health.covid_deaths", f"{tmp_path}/in/covid_deaths.parquet"
    )
    covid.stream_covid_global_daily(spark, "catalog:health", f"{tmp_path}/out")
    deliver([DEATHS], 1)
    deliver([DEATHS], 2)
    daily_df = covid.stream_covid_global_daily(
        spark, "catalog:health", f"{tmp_path}/out"
    )
    assert_matches_sql(daily_df, covid_sql.GLOBAL_DAILY, source)


def test_stream_does_not_modify_batch_table_in_same_directory(
    spark, source, deliver, run, tmp_path
):
    housing_clean(spark, source, f"{tmp_path}/out")
    deliver([SALES], 0)
    assert_matches_sql(
        run(housing.stream_housing_clean), housing_sql.CLEAN_SALES, f"{tmp_path}/in"
    )
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/out/clean_sales").read(),
        housing_sql.CLEAN_SALES,
        source,
    )


def test_first_sales_batch_avoids_full_scan_for_missing_addresses(run, tmp_path):
    sales = [
        (
            n,
            f"parcel {n // 2}",
            "A RD" if n % 20 else None,
            None,
            1.0,
            str(n),
            None,
            None,
        )
        for n in range(10_000)
    ]
    write_rows(tmp_path / "in", SALES, sales)
    with recorded_writes() as writes:
        run(housing.stream_housing_clean)
    assert sum(get_scan_row_counts(writes[-1])) < 2.2 * len(sales)


def test_sales_stream_handles_missing_keys_and_duplicates(run, tmp_path):
    field_combinations = product(
        [None, "", "7"], [None, "", "A RD"], [None], [None, 1.0], [None, "7"]
    )
    sales = [(n, *fields, None, None) for n, fields in enumerate(field_combinations)]
    write_rows(tmp_path / "once", SALES, sales)
    write_rows(
        tmp_path / "in",
        SALES,
        [sale for sale in sales if sale[2] != ""] * 2,
        days_old=1,
    )
    write_rows(
        tmp_path / "in", SALES, [sale for sale in sales if sale[2] == ""] + sales[::5]
    )
    assert_matches_sql(
        run(housing.stream_housing_clean), housing_sql.CLEAN_SALES, f"{tmp_path}/once"
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, source, deliver, tmp_path
):
    deliver([DEATHS], 0)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            covid.stream_covid_global_daily,
            spark,
            f"{tmp_path}/in",
            interval="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver([DEATHS], 1)
            deliver([DEATHS], 2)
            # Wait twice: the first call may return on a trigger that listed the directory before the new files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert_matches_sql(future.result(), covid_sql.GLOBAL_DAILY, source)


def test_replayed_batch_does_not_duplicate_reviews(
    spark, source, deliver, run, tmp_path
):
    deliver([REVIEW_PAGES], 0)
    deliver([REVIEW_PAGES], 1)
    run(reviews.stream_reviews_extract)
    # Delete the last batch's commit log entry to simulate a crash between the write and the checkpoint commit.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "out/reviews_checkpoint/commits" / commit_file).unlink()
    deliver([REVIEW_PAGES], 2)
    assert_same_rows(
        run(reviews.stream_reviews_extract), reviews_extract(spark, source)
    )


def test_stream_scores_each_request_once_and_matches_batch_predictions(
    spark, source, deliver, run, tmp_path
):
    write_rows(tmp_path / "in", OBSERVATIONS, read_rows(source, OBSERVATIONS))
    deliver([REQUESTS], 0)
    run(crops.stream_crop_predictions)
    deliver([REQUESTS], 1)
    with stopped_while_writing("answers"):
        run(crops.stream_crop_predictions)
    deliver([REQUESTS], 2)
    deliver([REQUESTS], 0)
    assert_same_rows(
        run(crops.stream_crop_predictions), crop_predictions(spark, source)
    )
