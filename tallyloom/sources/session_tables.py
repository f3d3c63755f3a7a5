"""Session-scoped typed tables and SQL views."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import named
from tallyloom.session import materialize


def create_view(
    spark: SparkSession, name: str, query: str, persistent: bool = False
) -> DataFrame:
    """Create or replace a view and return it. A ``persistent`` view is stored in the catalog.

    The view is defined as SQL text because Spark re-resolves the text on every read. A view created from a
    DataFrame would keep the file listing from the time it was defined.
    """
    spark.sql(
        f"CREATE OR REPLACE {'' if persistent else 'TEMPORARY '}VIEW {name} AS {query}"
    )
    return spark.table(name)


def _try_cast(value: Column, declared_type: str) -> Column:
    """Cast ``value`` to the declared type, or null on failure. Enforces varchar lengths, which a cast ignores."""
    if varchar_match := re.fullmatch(r"varchar\((\d+)\)", declared_type):
        text = value.cast("string")
        return F.when(F.length(text) <= int(varchar_match[1]), text)
    return value.try_cast(declared_type)


class SessionTable:
    """A typed table that SQL can query by ``name`` until the session ends.

    Inserted rows are materialized in the shared directory, so they survive executor loss and are unaffected by
    later changes to their source tables.
    """

    def __init__(
        self, spark: SparkSession, name: str, columns: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.name = name
        self.columns = columns

    def drop_if_exists(self) -> None:
        self.spark.catalog.dropTempView(self.name)

    def create(self) -> None:
        """Create an empty table; fails if the name is already in use."""
        typed_cols = [
            _try_cast(F.lit(None), data_type).alias(name)
            for name, data_type in self.columns.items()
        ]
        self.spark.range(0).select(*typed_cols).limit(0).createTempView(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert ``df`` by column position, casting each column to its declared type.

        Returns the rejected rows with their original values. ``misfit_column`` names the first column that
        failed to cast.
        """
        if len(df.columns) != len(self.columns):
            raise ValueError(
                f"{self.name} has {len(self.columns)} columns, not {len(df.columns)}"
            )
        existing_df = self.read()
        input_cols = dict(zip(self.columns, map(named, df.columns)))
        cast_cols = {
            name: _try_cast(input_cols[name], data_type)
            for name, data_type in self.columns.items()
        }
        failed_col = F.coalesce(
            *[
                F.when(input_cols[name].isNotNull() & cast_cols[name].isNull(), name)
                for name in input_cols
            ]
        )
        rejected_row = F.when(
            failed_col.isNotNull(),
            F.struct(*input_cols.values(), failed_col.alias("misfit_column")),
        )
        staged_df = materialize(
            df.select(
                *[value.alias(name) for name, value in cast_cols.items()],
                rejected_row.alias("_refused"),
            )
        )
        valid_df = staged_df.filter(F.col("_refused").isNull()).drop("_refused")
        existing_df.union(valid_df).createOrReplaceTempView(self.name)
        return staged_df.filter(F.col("_refused").isNotNull()).select("_refused.*")
