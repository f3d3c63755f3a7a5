"""Helpers for writing input tables, and edge-case rows that every job must handle. All data is synthetic."""

import os
import time
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.plans.covid.tables import DEATHS, VACCINATIONS
from tallyloom.plans.crops.tables import CSV_LINES, OBSERVATIONS, REQUESTS
from tallyloom.plans.housing.tables import CHANGES, SALES
from tallyloom.plans.reviews.tables import REVIEW_PAGES, WEB_PAGES
from tallyloom.sources.tables import InputTable

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(
    source: Path | str, table: InputTable, rows: Iterable[Sequence], days_old: int = 0
) -> None:
    """Append the rows to the table's directory as a new Parquet file."""
    table_dir = Path(source) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"_{file_name}")
    os.utime(table_dir / f"_{file_name}", (time.time() - days_old * 86_400,) * 2)
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def read_rows(source: Path | str, table: InputTable) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(source) / f"{table.name}.parquet", columns=list(table.columns)
    )
    return [tuple(record.values()) for record in arrow_table.to_pylist()]


def _march_date(day: int) -> date:
    return date(2021, 3, day)


_EARLY = datetime(2021, 4, 1)
_LATE = datetime(2022, 4, 1)

_DEATHS = [
    (None, None, None, None, None, None, None, None, None, _EARLY),
    ("ODD", "Oddia", None, _march_date(1), 10.0, 1.0, 1.0, 1.0, 1.0, _LATE),
    ("ODD", "Oddia", "Odd eSTATES", None, 10.0, 0.0, None, 3.0, 3.0, _EARLY),
    ("ODD", "Oddia", "Odd eSTATES", _march_date(1), 2.5, 4.0, 4.0, 1.0, 1.0, _EARLY),
    ("ODD", "Oddia", "Odd eSTATES", _march_date(2), 0.0, 5.0, 1.0, 1.0, 0.0, _LATE),
    ("ODD", "Oddia", "Odd eSTATES", _march_date(3), -0.0, 6.0, 1.0, 2.0, 1.0, _EARLY),
    ("ODD", "Oddia", "Odd eSTATES", _march_date(3), -0.0, 6.0, 1.0, 2.0, 1.0, _EARLY),
    ("ODD", "Oddia", "Odd eSTATES", _march_date(3), 0.4, None, 9.0, 9.0, 9.0, _EARLY),
    ("ODD", None, "Odd eSTATES", _march_date(4), -2.5, 3.0, -3.0, 2.0, 0.0, _EARLY),
    ("ODD", "Oddia", "Odd eSTATES", _march_date(4), -2.5, 7.0, -3.0, 2.0, 0.0, _LATE),
    ("ODD", "Oddia", "Odd eSTATES", _march_date(5), 1e18, 3.0, 0.0, 2.0, 0.0, _EARLY),
    ("NIG", "Quiet", " Nigland", date(2030, 1, 1), 5.0, None, 0.0, None, 1.0, _EARLY),
    ("NIG", "Quiet", "nIGland", date(2030, 1, 2), 5.0, None, None, None, 1.0, _EARLY),
    ("NIG", "Quiet", "nIGland", date(2030, 1, 3), 5.0, None, 0.0, None, None, _EARLY),
    ("NIG", "Quiet", "nIGland", date(2030, 1, 4), 5.0, None, 8.0, None, None, _EARLY),
    *[
        ("BIG", "Oddia", "Huge", _march_date(day), 1.0, 1.0, 1.0, 1.0, 1.0, _EARLY)
        for day in (1, 2, 3, 4, 5)
    ],
    *[
        ("LEN", "Oddia", name, _march_date(1), 1.0, 1.0, 1.0, 1.0, 1.0, _EARLY)
        for name in ("😀" * 255, "Ａ" * 256)
    ],
]

_VACCINATIONS = [
    (None, None, None, None, "5", _EARLY),
    ("ODD", None, "Odd eSTATES", None, "5", _EARLY),
    ("ODD", None, "Odd eSTATES", _march_date(1), "12.0", _LATE),
    ("ODD", None, "Odd eSTATES", _march_date(2), " +007 ", _EARLY),
    ("ODD", None, "Odd eSTATES", _march_date(3), "10", _EARLY),
    ("ODD", None, "Odd eSTATES", _march_date(3), "-3", _LATE),
    *[
        ("ODD", None, "Odd eSTATES", _march_date(4), text, _EARLY)
        for text in (None, "", "  ", "\t1", "1\n", "٣", "+")
    ],
    ("ODD", None, "Odd eSTATES", _march_date(5), "9223372036854775808", _EARLY),
    ("ODD", None, "Odd eSTATES ", _march_date(5), "1000", _EARLY),
    ("BIG", None, "Huge", _march_date(1), "9223372036854775807", _EARLY),
    ("BIG", None, "Huge", _march_date(2), "5", _EARLY),
    ("BIG", None, "Huge", _march_date(3), "-9223372036854775808", _LATE),
    ("BIG", None, "Huge", _march_date(4), "0" * 30 + "1", _EARLY),
    *[
        ("LEN", None, name, _march_date(1), "1", _EARLY)
        for name in ("😀" * 255, "Ａ" * 256)
    ],
]

_SOLD = datetime(2015, 6, 1)
_SOLD_LATE = datetime(2015, 6, 1, 23, 59, 59, 999999)

_SALES = [
    (-1, None, None, None, None, None, None, None),
    (-2, None, None, None, None, None, "", ""),
    (-3, None, "9 LONE RD, TOWN", None, None, None, " N", "VQ"),
    (-4, "ODD 1", "2 B ST, TOWN", _SOLD, 0.0, "DEED", "y", "TOWN, VQ"),
    (
        -5,
        "ODD 1",
        "1 A ST, APT 2, TOWN  ",
        _SOLD,
        -0.0,
        "DEED",
        "n  ",
        "1 N. OAK RD, TOWN, VQ",
    ),
    (-6, "ODD 1", None, _SOLD_LATE, 0.0, "DEED", "YES", "P.O. BOX 1, TOWN, VQ"),
    (-7, "ODD 1 ", None, _SOLD, 0.0, "DEED", "Y\n", "A,, ,"),
    (-8, "ODD 2", "", datetime(1969, 12, 31, 12), 1.0, None, "N\t", "A, B, C, D, E"),
    (-9, "ODD 2", None, None, 1.0, None, "?", ",,,,"),
    (-10, "ODD 3", ",", _SOLD, 1.0, "DEED", "Y", "ST, TOWN," + "😀" * 51),
    (-11, "ODD 4", "😀" * 256 + "," + "é" * 255, _SOLD, 1.0, "DEED", "N", "A.B.C.D"),
    (-12, "ODD 4", None, _SOLD, 2.0, "DEED", "N", ",A,B,C"),
    (-13, "ODD 5", "NO COMMA", _SOLD, 1.0, "DEED", "N", "A,B,C,D,"),
    (-14, "ODD 5", "NO COMMA", _SOLD, 1.0, "DEED", "Y", None),
]

_FIRST = datetime(2020, 2, 1)
_SECOND = datetime(2020, 3, 1)
_NULL_SALE_FIELDS = (None,) * 7

_CHANGES = [
    (-1, _FIRST, "D", -5, *_NULL_SALE_FIELDS),
    (-2, _FIRST, "D", -14, *_NULL_SALE_FIELDS),
    (-2, _FIRST, "D", -14, *_NULL_SALE_FIELDS),
    (-3, _SECOND, "D", -2, *_NULL_SALE_FIELDS),
    (-4, _SECOND, "D", -99, *_NULL_SALE_FIELDS),
    (
        -5,
        _SECOND,
        "U",
        -11,
        "ODD 1 ",
        "5 MOVED RD, TOWN",
        _SOLD,
        1.0,
        "DEED",
        "N",
        None,
    ),
    (-6, _SECOND, "D", -11, *_NULL_SALE_FIELDS),
    (-7, _FIRST, "U", -20, "ODD 6", None, _SOLD, 1.0, "DEED", "N", None),
    (-8, _FIRST, "D", -10, *_NULL_SALE_FIELDS),
    (-9, _SECOND, "I", -10, *_NULL_SALE_FIELDS),
]

_OBSERVATIONS = [
    (-1, None, None, None, None, None, None, None),
    (-2, None, None, None, None, nan, nan, nan),
    (-3, "", "Barren", 2000, None, 0.0, -0.0, None),
    (-4, "", "Barren", 2000, None, -0.0, 0.0, nan),
    *[
        (-10 - n, "Oddland", "Ambergrain", 2000, 1000 * n, 500.0, 10.0, 15.0)
        for n in range(20)
    ],
    *[
        (-40 - n, "Oddland", "Ambergrain", 1990 + n, 5000, 900.0, 10.0, 15.0)
        for n in range(20)
    ],
    *[
        (-70 - n, f"Rare 😀 {n}", "Ambergrain ", 2000, 7000 + n, 600.0, 20.0, 10.0 + n)
        for n in range(10)
    ],
]

# Deliberately corrupted CSV lines.
_LINES = [
    None,
    "",
    " ",
    ",Area,Item,Year,hg/ha_yield",
    ",,,,,,,",
    'x,"A, ""B"""," ",+2000,007,1.,.5,-1E3',
    '1,"NA","",NaN,"NaN",NA,,"1"',
    '1,"""",",",2147483647,9223372036854775807,1,1,1',
    "1,A,B,2147483648,1,1,1,1",
    "1,A,B,2000,9223372036854775808,x,1,1",
    "1,A,B, 2000,1,1,1,1",
    "1,A,B,2000,1,1e999,1,1",
    "1,A,B,2000,1,1,Infinity,1",
    "1,A,B,2000,1,1,1,1d",
    '1,A"A,B,2000,1,1,1,1',
    '1,"A"A,B,2000,1,1,1,1',
    '1,"A,B,2000,1,1,1,1',
    '1,"A",B,2000,1,1,1',
    "1,A,B,2000,1,1,1,1,",
    "1,A\\,B,2000,1,1,1,1",
    '1,"' + 'long ""text"" ' * 5000 + '",B,2000,1,1,1,1',
]

_REQUESTS = [
    (-1, 2000, 500.0, 10.0, 15.0, "Oddland", "Ambergrain"),
    (-2, 2000, 500.0, 10.0, 15.0, "Oddland", "Ambergrain"),
    (-3, 2000, nan, 10.0, 15.0, "Nowhere", "Ambergrain"),
    (-3, 2000, nan, 10.0, 15.0, "Nowhere", "Ambergrain"),
    (-4, 2000, 500.0, -inf, 15.0, "Oddland", "Ambergrain"),
    (-5, 2000, 500.0, 10.0, 15.0, "Oddland", None),
    (-6, 2000, 500.0, 10.0, 15.0, "oddland", "Ambergrain"),
    (-7, None, 500.0, 10.0, 15.0, "Oddland", "Ambergrain"),
]

# Deliberately malformed HTML pages.
_HTML = [
    None,
    "",
    "<!-- <article></article> --><script>'<article>'</script><style>a>article{}</style>",
    "<article></article><article></article>",
    '<ARTICLE><H1>A<br>B</H1><H2></H2><p data-service-review-text-typography> NA \\"x",\r\n&amp;amp; 😀\r',
    "<article><div data-service-review-rating=1><img></div><img alt=x><article><h2>In</h2></article></article>",
    "<article><b data-service-review-rating><img title='1 > 0' alt='Rated  2'></b><h2>NA</h2></i></article>",
    "<article><p data-service-review-date-of-experience-typography>a: b: c<div><p data-consumer-name-typography>#",
]

EDGE_CASE_ROWS = [
    (DEATHS, _DEATHS),
    (VACCINATIONS, _VACCINATIONS),
    (SALES, _SALES),
    (CHANGES, _CHANGES),
    (OBSERVATIONS, _OBSERVATIONS),
    (CSV_LINES, [(-1 - n, f"odd-{n // 3}.csv", line) for n, line in enumerate(_LINES)]),
    (REQUESTS, _REQUESTS),
    (
        REVIEW_PAGES,
        [
            ("#odd.example", 460 + n // 3, -1 - n, "url", _EARLY, html)
            for n, html in enumerate(_HTML)
        ],
    ),
    (WEB_PAGES, [(-1 - n, html) for n, html in enumerate(_HTML)]),
]
