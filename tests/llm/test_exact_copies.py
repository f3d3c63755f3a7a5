from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tallyloom.llm.queries import EXACT_COPIES_SQL, exact_dedup
from tests.llm.corpus import make_texts_df, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.execution import get_max_partition_fraction

LONG_TEXT = "long " * 200_000
ROWS = [
    (1, "a"),
    (5, "a"),
    (5, "a"),
    (None, "a"),
    (2, None),
    (3, ""),
    (None, "b"),
    (4, "A"),
]
ROWS += [(4, LONG_TEXT), (6, LONG_TEXT + "x")]


@given(st.lists(st.lists(st.integers(0, 9), min_size=1), max_size=6), st.integers(1, 5))
def test_misra_gries_undercounts_within_error_bound(batches, counters):
    record_batches = [
        pa.record_batch({"digest": [bytes([value]) for value in batch]})
        for batch in batches
    ]
    summary = {
        row["digest"][0]: row["count"]
        for batch in misra_gries(record_batches, counters)
        for row in batch.to_pylist()
    }
    exact_counts = Counter(value for batch in batches for value in batch)
    assert len(summary) <= counters
    assert all(
        0 <= count - summary.get(value, 0) <= exact_counts.total() / (counters + 1)
        for value, count in exact_counts.items()
    )


@pytest.mark.parametrize("counters", [1, 3, 100])
def test_keeps_one_row_per_group_regardless_of_heavy_hitters(spark, counters):
    docs = with_conflicting_columns(
        make_texts_df(spark, ROWS), "digest winner place kept"
    ).repartition(3)
    expected = [
        (1, 5, 4, False),
        (5, 5, 4, True),
        (5, 5, 4, False),
        (None, 5, 4, False),
        (2, 3, 2, False),
    ]
    expected += [
        (3, 3, 2, True),
        (None, None, 1, True),
        (4, 4, 1, True),
        (4, 4, 1, True),
        (6, 6, 1, True),
    ]
    assert_same_rows(
        find_exact_duplicates(docs, counters=counters).drop("text_sha256"), expected
    )
    deduplicated = drop_exact_duplicates(docs, counters=counters)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), [ROWS[1], *ROWS[5:]])


def test_large_duplicate_group_does_not_skew_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.minPartitionNum": "8",
        }
    )
    text = F.when(F.col("id") % 2 == 0, "same").otherwise(F.col("id").cast("string"))
    result = find_exact_duplicates(
        spark.range(0, 40_000, 1, 8).select(
            F.col("id").alias("doc_id"), text.alias("text")
        )
    )
    assert get_max_partition_fraction(result) < 0.2
    assert result.filter("group_size = 20000 AND kept").first().doc_id == 39_998


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(make_texts_df(spark, [])).count()
        == drop_exact_duplicates(make_texts_df(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(exact_dedup(spark, corpus), EXACT_COPIES_SQL, corpus)
