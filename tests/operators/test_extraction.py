import tracemalloc
from datetime import date

from pyspark.sql import functions as F

from tallyloom.functions.markup import Field
from tallyloom.operators import extraction
from tallyloom.operators.extraction import extract_records
from tallyloom.session import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.execution import get_physical_plan


def test_preserves_page_columns_unless_overwritten_by_field(spark):
    rows = [
        (date(2024, 1, 1), "/list", "<li><a href=/a>A</a></li><li>B"),
        (None, "/empty", "<p>"),
        (None, "/x", None),
    ]
    pages_df = create_local_df(spark, rows, "day date, url string, body string")
    links_df = extract_records(
        pages_df,
        "li",
        {"label": Field(), "url": Field(tag="a", take="@href")},
        "no",
        html="body",
    )
    assert links_df.columns == ["day", "no", "label", "url"]
    assert_same_rows(
        links_df, [(date(2024, 1, 1), 1, "A", "/a"), (date(2024, 1, 1), 2, "B", None)]
    )
    assert "Exchange" not in get_physical_plan(links_df)


def test_replaces_invalid_utf8_without_failing(spark):
    # Deliberately corrupted text.
    pages_df = spark.range(1).select(
        F.lit(b"<p>caf\xe9</p>").cast("string").alias("html")
    )
    assert extract_records(pages_df, "p", {"text": Field()}, "no").collect() == [
        (1, "caf\N{REPLACEMENT CHARACTER}")
    ]


def test_worker_peak_memory_is_bounded(spark, monkeypatch):
    class MemoryProbe:
        """Stub for `PageReader` that reports peak memory usage in bytes between the first and last page."""

        def __init__(self, *_):
            pass

        def records(self, html):
            if html == "first":
                tracemalloc.start()
            if html != "last":
                return []
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            return [[str(peak_bytes)]]

    monkeypatch.setattr(extraction, "PageReader", MemoryProbe)
    html_expr = "CASE id WHEN 0 THEN 'first' WHEN 19999 THEN 'last' ELSE rpad(string(id), 5000, 'x') END AS html"
    (result,) = extract_records(
        spark.range(0, 20_000, 1, 1).selectExpr(html_expr), "p", {"peak": Field()}, "no"
    ).collect()
    assert int(result.peak) < 10_000_000
