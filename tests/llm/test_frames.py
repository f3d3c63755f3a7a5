from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.frames import AliasedInput, bloom_prefilter, cumulative_array
from tallyloom.llm.workers import iter_slices
from tallyloom.session import create_local_df


def test_result_columns_replace_input_columns_case_insensitively(spark):
    aliased = AliasedInput(spark.sql("SELECT 1 AS `a.b`, 2 AS Kept, 3 AS _carried_0"))
    restored = aliased.restore(
        aliased.rows.withColumn("kept", aliased["a.b"] + 10), "kept"
    )
    assert restored.first().asDict() == {"a.b": 1, "_carried_0": 3, "kept": 11}
    with pytest.raises(ValueError, match="no column 'text'"):
        aliased.text("text")


def test_cumulative_array_handles_any_length(spark):
    arrays = [list(range(length)) for length in (0, 1, 19, 20, 21, 44, 1_000)]
    df = create_local_df(spark, [(values,) for values in arrays], "values array<int>")
    sums = df.select(
        cumulative_array(F.col("values"), lambda acc, x: acc + x)
    ).collect()
    assert [row[0] for row in sums] == [list(accumulate(values)) for values in arrays]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    passed_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(50_000), spark.range(0, 50_000, 10), "id"
        ).collect()
    }
    assert passed_ids >= set(range(0, 50_000, 10)) and len(passed_ids) < 5_100


def test_slices_preserve_row_boundaries_and_order():
    texts = ["a" * 3, None, "b" * 50, "", "c" * 4, "d" * 4, "e" * 4]
    slices = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), 10)]
    assert sum(slices, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) <= 10 for chunk in slices)
