"""Extract structured records from a DataFrame of HTML pages."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions import markup
from tallyloom.functions.markup import Field, PageReader

# Limit the batch size, since a worker holds a batch of pages and all their records in memory.
BATCH_BYTES = 2 << 20

# Serialize the page reader with each task, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def extract_records(
    pages_df: DataFrame,
    tag: str,
    fields: Mapping[str, Field],
    position: str,
    html: str = "html",
    outer: bool = False,
) -> DataFrame:
    """Return one row per ``tag`` element of each page. Works in batch or streaming mode, without a shuffle.

    Each row has the page's other columns, the element's 1-based ``position`` on the page, and one string column per
    field, null if the record lacks it; these replace page columns of the same name. With ``outer``, a page
    without records produces one row with a null position.

    Spark cannot prune columns through a Python UDF, so select only the page columns needed in the result.
    The Arrow batch size is a session-level setting, so this sets the session's limit to ``BATCH_BYTES``.
    """
    pages_df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    passthrough_cols = [
        name for name in pages_df.columns if name not in (html, position, *fields)
    ]
    field_specs = list(fields.values())
    record_schema = pa.schema(
        {position: pa.int32()} | dict.fromkeys(fields, pa.string())
    )
    empty_page_rows = [[None] * len(record_schema)] if outer else []

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader(tag, field_specs)
        for batch in batches:
            page_indices, rows = [], []
            for page_index, page in enumerate(batch.column(html)):
                records = reader.records(page.as_py() or "")
                numbered_rows = [
                    [number, *values] for number, values in enumerate(records, 1)
                ] or empty_page_rows
                page_indices += [page_index] * len(numbered_rows)
                rows += numbered_rows
            if rows:
                columns = {
                    name: batch.column(name).take(page_indices)
                    for name in passthrough_cols
                }
                columns |= {
                    field.name: pa.array(values, field.type)
                    for field, values in zip(record_schema, zip(*rows))
                }
                yield pa.record_batch(columns)

    output_schema = StructType(
        [
            *[pages_df.schema[name] for name in passthrough_cols],
            *from_arrow_schema(record_schema),
        ]
    )
    return pages_df.withColumn(html, F.make_valid_utf8(html)).mapInArrow(
        extract_batches, output_schema
    )
