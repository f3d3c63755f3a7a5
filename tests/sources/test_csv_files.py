from itertools import product

from tallyloom.session import create_local_df
from tallyloom.sources.csv_files import read_csv, read_export, read_lines, write_export
from tests.support.compare import assert_same_rows

EDGE_CASE_STRINGS = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "\0",
    "#",
    "\ufeff",
    "NA",
    "null",
    "😀",
]


def test_export_round_trip(spark, tmp_path):
    texts = [
        None,
        "x" * 100_000,
        *map(
            "".join,
            [*product(EDGE_CASE_STRINGS, repeat=3), *product('",a\n', repeat=6)],
        ),
    ]
    df = create_local_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "a string, n int, b string",
    )
    write_export(df, f"{tmp_path}/export")
    expected = [(text or None, n, text or None) for n, text in enumerate(texts)]
    assert_same_rows(read_export(spark, f"{tmp_path}/export", df.schema), expected)


def test_export_uses_minimal_quoting(spark, tmp_path):
    df = create_local_df(
        spark,
        [(" a\\", 'say "hi"', None, "")],
        "a string, b string, c string, d string",
    )
    write_export(df, f"{tmp_path}/export")
    (csv_path,) = tmp_path.glob("export/*.csv")
    assert csv_path.read_text() == 'a,b,c,d\n a\\,"say ""hi""",,\n'


def test_read_csv_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "yield.csv").write_text(
        ',Area ,hg/ha_yield,avg.temp\n0,"A, ""B""",NA,1.5\n1, C,7,NaN\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("_c0", "int"),
        ("Area", "string"),
        ("hg/ha_yield", "int"),
        ("avg.temp", "double"),
    ]
    assert_same_rows(df, [(0, 'A, "B"', None, 1.5), (1, " C", 7, None)])


def test_line_numbers_follow_file_order_across_partitions(spark, configure, tmp_path):
    lines = [f"line {n}" for n in range(600)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:200]))
    (tmp_path / "b.csv").write_text("\r\n".join(lines[200:]))
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert_same_rows(
        read_lines(spark, str(tmp_path)).drop("file_name"), enumerate(lines, 1)
    )
