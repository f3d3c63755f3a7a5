"""Ingest crop yield observations from raw CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.csv_lines import infer_types, parse_lines
from tallyloom.plans.crops.tables import OBSERVATION_COLUMNS
from tallyloom.session import materialize, run_concurrently
from tallyloom.sources.stored import StoredTable, write_quarantine

# Each file starts with a header whose first field, the saved row index, is unnamed.
HEADER_PREFIX = ",Area,Item,"
CSV_COLUMNS = {"saved_index": "string", **OBSERVATION_COLUMNS}


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out null, empty and header lines."""
    return lines.filter(
        (F.col("line") != "") & ~F.col("line").startswith(HEADER_PREFIX)
    )


def _write_rejected_lines(parsed: DataFrame, output_dir: str) -> DataFrame:
    rejected = parsed.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line", "reason", "column_name"
    )
    return write_quarantine(rejected, f"{output_dir}/rejected_lines")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the column types of each file, ignoring the declared schema."""
    return infer_types(_filter_data_lines(lines), len(CSV_COLUMNS), by=["file_name"])


def quarantine_rejects(lines: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine and return the malformed lines, each with its rejection reason."""
    return _write_rejected_lines(
        parse_lines(_filter_data_lines(lines), CSV_COLUMNS), output_dir
    )


def load_observations(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the typed observations and quarantine malformed lines, parsing each line only once."""
    spark = lines.sparkSession
    parsed = parse_lines(_filter_data_lines(lines), CSV_COLUMNS).drop("saved_index")
    parsed = materialize(
        parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    )
    accepted = parsed.filter(F.col("reason").isNull()).select(
        "line_id", "file_name", *OBSERVATION_COLUMNS
    )
    results = run_concurrently(
        spark,
        {
            "accepted": lambda: StoredTable(
                spark, f"{output_dir}/observations"
            ).replace(accepted),
            "rejected": lambda: _write_rejected_lines(parsed, output_dir),
        },
    )
    return results["accepted"]
