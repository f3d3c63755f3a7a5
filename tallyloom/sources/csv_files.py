"""Read and write standard CSV: a header row, quoting where needed, and embedded quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.cleaning import nan_to_null
from tallyloom.operators.ordering import with_running_count
from tallyloom.session import materialize

# By default Spark escapes quotes with a backslash, trims values and can drop NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
MAX_ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing: str = "NA",
) -> DataFrame:
    """Read CSV files with one record per line. Without a ``schema``, types are inferred in an extra scan.

    Empty fields, ``missing`` and NaN become null, and column names are trimmed. A header that does not match
    the schema, or a malformed line, fails the job; use :func:`read_lines` for dirty files.
    """
    read_options = {
        "inferSchema": schema is None,
        "enforceSchema": schema is None,
        "mode": "FAILFAST",
    }
    df = spark.read.csv(path, schema, nullValue=missing, **read_options, **_CSV_OPTIONS)
    return nan_to_null(df.toDF(*[name.strip() for name in df.columns]))


def write_export(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls and empty strings both become empty fields."""
    df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).csv(
        path, lineSep="\n", emptyValue="", **_CSV_OPTIONS
    )


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_export`. All non-empty values round-trip unchanged."""
    return spark.read.csv(
        path, schema, lineSep="\n", multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line``. IDs start at 1, ordered by file path, then line."""
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    numbered_df = with_running_count(
        materialize(lines_df), ["file_name", "block", "place"], F.lit(True), "line_id"
    )
    return numbered_df.select("line_id", "file_name", "line")
