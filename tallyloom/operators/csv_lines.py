"""Parse CSV lines into typed columns, with a rejection reason for every invalid line.

Spark's CSV reader silently repairs malformed quoting and accepts numbers such as ``1d``, so it cannot tell a
sender what to fix. These operators validate each line strictly and independently, in the JVM and without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import named, with_columns_no_pushdown
from tallyloom.functions.numbers import DECIMAL_PATTERN, parse_double, parse_integer

# Strings that are parsed as null.
NULL_VALUES = ("", "NA", "NaN")

# Matches a quoted field, in which a quote is escaped by doubling it, or an unquoted field.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _with_fields(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Add ``_fields``, the line's raw fields with quotes intact, or null unless there are exactly ``field_count``."""
    line = F.col("line")
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{field_count - 1}}}\z")
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    fields = F.when(~line.contains('"'), F.split(line, ",", field_count + 1)).when(
        is_well_formed, regex_fields
    )
    split_df = with_columns_no_pushdown(lines_df, {"_fields": fields})
    return split_df.withColumn(
        "_fields", F.when(F.size("_fields") == field_count, F.col("_fields"))
    )


def _unquote_field(field: Column, null_values: Sequence[str]) -> Column:
    """Return the unquoted field, or null if it is one of ``null_values``."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_missing = field.isin(*null_values, *[f'"{value}"' for value in null_values])
    return (
        F.when(is_missing, None).when(field.startswith('"'), unquoted).otherwise(field)
    )


def _cast_field(text: Column, data_type: str) -> Column:
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_double(text)
    raise ValueError(f"a CSV column is string, int, bigint or double, not {data_type}")


def parse_lines(
    lines_df: DataFrame,
    schema: Mapping[str, str],
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Parse the ``line`` column into the typed columns of ``schema`` and add each line's validation result.

    ``reason`` is null for a valid line, ``shape`` for malformed quoting or a wrong field count, and
    ``type`` for a value that fails to cast; ``column_name`` then names the first such column.
    """
    text_cols = {name: F.col(f"_text_{index}") for index, name in enumerate(schema)}
    split_df = _with_fields(lines_df, len(schema)).withColumns(
        {
            f"_text_{index}": _unquote_field(F.get("_fields", index), null_values)
            for index in range(len(schema))
        }
    )
    typed_df = split_df.withColumns(
        {
            name: _cast_field(text_cols[name], data_type)
            for name, data_type in schema.items()
        }
    )
    cast_failures = [
        F.when(text.isNotNull() & named(name).isNull(), name)
        for name, text in text_cols.items()
    ]
    first_failure = F.coalesce(*cast_failures)
    reason = F.when(F.col("_fields").isNull(), "shape").when(
        first_failure.isNotNull(), "type"
    )
    validated_df = with_columns_no_pushdown(
        typed_df, {"reason": reason, "column_name": first_failure}
    )
    return validated_df.drop("_fields", *text_cols.values())


def infer_types(
    lines_df: DataFrame,
    field_count: int,
    by: Sequence[str] = (),
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Infer the narrowest of bigint, double and string that fits every value of each ``column_no``.

    Malformed lines are skipped, and a column with no values has a null ``inferred_type``.
    """
    fields_df = _with_fields(lines_df, field_count).select(
        *by, F.posexplode("_fields").alias("place", "field")
    )
    text = F.col("text")
    type_rank = F.when(parse_integer(text).isNotNull(), 0).when(
        text.rlike(DECIMAL_PATTERN), 1
    )
    max_type_rank = F.max(type_rank.when(text.isNotNull(), 2))
    return (
        fields_df.withColumn("text", _unquote_field(F.col("field"), null_values))
        .groupBy(*by, (F.col("place") + 1).alias("column_no"))
        .agg(
            F.count(text).alias("value_count"),
            F.get(F.lit(["bigint", "double", "string"]), max_type_rank).alias(
                "inferred_type"
            ),
        )
    )
