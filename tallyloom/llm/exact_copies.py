"""Skew-resistant exact deduplication of texts.

Misra-Gries summaries identify candidate heavy-hitter digests, and an exact count verifies them. The entry to keep for
each heavy hitter is broadcast, so its duplicates are resolved without a shuffle. All remaining digests are then known
to be rare enough for a regular shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import with_columns_no_pushdown
from tallyloom.llm.frames import AliasedInput, materialize_and_release
from tallyloom.llm.workers import ship_package

# At most this many digests are broadcast. No other duplicate group exceeds 1 / DEFAULT_NUM_COUNTERS of the rows.
DEFAULT_NUM_COUNTERS = 20_000


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarize ``n`` rows as at most ``counters`` digests, each undercounted by at most ``n / (counters + 1)``."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"].cast(pa.binary()), np.ones(len(batch), np.int64)],
            summary.schema,
        )
        combined = pa.concat_tables([summary, batch_counts])
        merged = combined.group_by("digest", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = merged["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], counts], summary.schema).filter(
            counts > 0
        )
    yield from summary.to_batches()


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Find the duplicate groups that account for more than ``1 / (counters + 1)`` of the rows.

    Returns each group's ``digest``, exact ``group_size`` and ``winner``, the entry to keep.
    """
    ship_package(digests.sparkSession)
    summaries = digests.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, counters), "digest binary, count bigint"
    )
    # Merging the partition summaries and keeping the top counts gives a global summary with the same error bound.
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = merged.orderBy(F.desc("count"), "digest").limit(counters)
    verified = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max("entry").alias("winner"))
    )
    return materialize_and_release(
        verified.filter(F.col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _materialize_digests(aliased: AliasedInput, id_column: str, text: str) -> DataFrame:
    """Materialize each row's digest and ``entry``, a struct of its id and a unique tiebreaker for duplicate ids."""
    entry = F.struct(
        aliased[id_column].alias("id"), F.monotonically_increasing_id().alias("row")
    )
    return materialize_and_release(
        aliased.rows.select(
            _digest(aliased.text(text)).alias("digest"), entry.alias("entry")
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return one row per input row with its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Among identical texts, the row with the largest id is kept. Null and empty texts are equal, and null ids sort
    lowest. Exactly one row per group is kept, even if its largest id is duplicated. Other columns are ignored,
    no text is shuffled, and empty input returns no rows. ``counters`` affects the plan but never the result.
    """
    digests = _materialize_digests(AliasedInput(docs), id_column, text)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.max("entry").over(digest_window),
        }
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "digest")).select(
        F.col("entry.id").alias(id_column),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("entry.row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, unchanged. Other columns break ties on text and id."""
    aliased = AliasedInput(docs)
    heavy_hitters = find_heavy_hitters(
        _materialize_digests(aliased, id_column, text), counters
    )
    hashed = with_columns_no_pushdown(
        aliased.rows, {"digest": _digest(aliased.text(text))}
    )
    is_candidate = F.col("winner").isNull() | aliased[id_column].eqNullSafe(
        F.col("winner.id")
    )
    tiebreaker = F.struct(aliased[text].isNull(), *aliased.others(text)).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(aliased[id_column].desc(), tiebreaker)
    )
    candidates = hashed.join(F.broadcast(heavy_hitters), "digest", "left").filter(
        is_candidate
    )
    return aliased.restore(
        candidates.withColumn("place", row_number).filter(F.col("place") == 1)
    )
