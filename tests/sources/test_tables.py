from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tallyloom.session import create_local_df
from tallyloom.sources.session_tables import SessionTable, create_view
from tallyloom.sources.tables import InputTable, SchemaError
from tests.support.compare import assert_same_rows

EVENTS = InputTable("events", {"id": "bigint", "at": "timestamp_ntz"})


def test_conform_normalizes_column_names_and_casts_compatible_types(spark):
    raw_df = create_local_df(
        spark, [(date(2020, 1, 2), 1, "x")], "AT date, `Id ` int, extra string"
    )
    conformed_df = EVENTS.conform(raw_df)
    assert conformed_df.dtypes == list(EVENTS.columns.items())
    assert conformed_df.collect() == [(1, datetime(2020, 1, 2))]


def test_all_schema_errors_are_reported_together(spark):
    with pytest.raises(SchemaError, match="id is string, not bigint; at is missing"):
        EVENTS.conform(create_local_df(spark, [], "id string"))


def test_catalog_tables_and_persistent_views(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS logs")
    create_local_df(spark, [(1, None)], EVENTS.ddl).write.saveAsTable("logs.events")
    assert EVENTS.read(spark, "catalog:spark_catalog.logs").collect() == [(1, None)]
    create_view(
        spark,
        "logs.event_ids",
        f"SELECT id FROM {EVENTS.relation('catalog:logs')}",
        persistent=True,
    )
    assert spark.newSession().table("logs.event_ids").collect() == [(1,)]


def test_reads_table_from_csv_file(spark, tmp_path):
    (tmp_path / "events.csv").write_text("id,at\n1,2020-01-02 03:04:05\n2,\n")
    assert_same_rows(
        EVENTS.read(spark, f"files:{tmp_path}"),
        [(1, datetime(2020, 1, 2, 3, 4, 5)), (2, None)],
    )


def test_session_table_casts_by_position_and_rejects_overflowing_rows(spark):
    table = SessionTable(
        spark, "amounts", {"code": "varchar(2)", "amount": "decimal(3,0)"}
    )
    table.drop_if_exists()
    table.create()
    assert table.read().dtypes == [("code", "string"), ("amount", "decimal(3,0)")]
    with pytest.raises(AnalysisException):
        table.create()

    input_df = create_local_df(
        spark,
        [("ok", 2.5), (None, -2.5), ("long", 1.0), ("ok", 999.5)],
        "a string, b double",
    )
    assert_same_rows(
        table.insert(input_df), [("long", 1.0, "code"), ("ok", 999.5, "amount")]
    )
    table.insert(input_df)
    assert_same_rows(
        spark.sql("SELECT * FROM amounts"),
        [("ok", Decimal(3)), (None, Decimal(-3))] * 2,
    )
    with pytest.raises(ValueError, match="2 columns"):
        table.insert(input_df.drop("b"))
