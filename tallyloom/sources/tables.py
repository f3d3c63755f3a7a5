"""Input tables, resolved by name and validated against their declared schema.

A *source* specifies the location of the tables in one of three forms:

* a directory containing ``<name>.parquet`` files or directories;
* ``catalog:<namespace>`` for catalog tables, as in ``catalog:spark_catalog.health``;
* ``files:<folder>`` for raw files, which are ``<name>.csv`` unless the table has a custom reader.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.columns import named, quote_identifier
from tallyloom.sources.csv_files import read_csv
from tallyloom.sources.files import is_file

CATALOG_PREFIX = "catalog:"
FILES_PREFIX = "files:"
# By default a file stream ignores files over a week older than the newest one, which would skip backfills.
MAX_FILE_AGE = "36500d"

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
# Maps each declared type to the other source types that are cast to it on read.
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": _INTEGER_TYPES | {"float"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


@dataclass(frozen=True)
class InputTable:
    """An input table definition: its name, required columns with their Spark types, and optional raw file reader."""

    name: str
    columns: Mapping[str, str]
    read_files: Callable[[SparkSession, str], DataFrame] | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote_identifier(name)} {data_type}"
            for name, data_type in self.columns.items()
        )

    def _path(self, source: str) -> str:
        if source.startswith(FILES_PREFIX):
            raise ValueError(
                f"views and streams need Parquet or catalog tables, not {source}"
            )
        return f"{source.rstrip('/')}/{self.name}.parquet"

    def relation(self, source: str) -> str:
        """Return the identifier that references the table in SQL."""
        if source.startswith(CATALOG_PREFIX):
            return f"{source.removeprefix(CATALOG_PREFIX)}.{quote_identifier(self.name)}".lstrip(
                "."
            )
        return f"parquet.{quote_identifier(self._path(source))}"

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the table; raises :class:`SchemaError` before any row is read if the schema does not conform."""
        if source.startswith(CATALOG_PREFIX):
            return self.conform(spark.table(self.relation(source)))
        if source.startswith(FILES_PREFIX):
            source_dir = source.removeprefix(FILES_PREFIX).rstrip("/")
            if self.read_files:
                return self.conform(self.read_files(spark, source_dir))
            return read_csv(
                spark, f"{source_dir}/{self.name}.csv", self.ddl, missing=""
            )
        return self.conform(spark.read.parquet(self._path(source)))

    def stream(
        self, spark: SparkSession, source: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, with at most ``files_per_batch`` new files per micro-batch."""
        reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if source.startswith(CATALOG_PREFIX):
            return self.conform(reader.table(self.relation(source)))
        path = self._path(source)
        if is_file(spark, path):
            # A file stream requires a directory or a glob, so express a single file as a glob pattern.
            path = path.removesuffix("parquet") + "{parquet}"
        return reader.schema(self.ddl).parquet(path).select(*map(named, self.columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in order. Name matching ignores case and surrounding whitespace."""
        actual_columns = {
            name.strip().lower(): (name, data_type) for name, data_type in df.dtypes
        }
        errors, select_exprs = [], []
        for name, declared_type in self.columns.items():
            actual_name, actual_type = actual_columns.get(name.lower(), (None, None))
            if actual_name is None:
                errors.append(f"{name} is missing")
            elif actual_type in {
                declared_type,
                "void",
                *_COMPATIBLE_TYPES.get(declared_type, ()),
            }:
                select_exprs.append(
                    f"CAST({quote_identifier(actual_name)} AS {declared_type}) AS {quote_identifier(name)}"
                )
            else:
                errors.append(f"{name} is {actual_type}, not {declared_type}")
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")
        return df.selectExpr(*select_exprs)
