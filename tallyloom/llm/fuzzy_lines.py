"""Corpus-wide exact and fuzzy line deduplication.

Each line is normalised to lower-case words without ASCII punctuation. Two lines match if their edit similarity meets
the threshold, and no match is missed. Distinct lines are grouped into length bands and salted, all salt buckets with
compatible lengths are paired, and an index prunes most comparisons. The cost is quadratic in the number of distinct
lines: editing a fifth of a line can change most of its n-grams, so no short fingerprint is guaranteed to co-locate
duplicates. Comparisons run in batches so that shuffle data on disk is never much larger than the lines themselves.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.functions.columns import with_columns_no_pushdown
from tallyloom.llm.edit_links import find_spanning_edges
from tallyloom.llm.frames import AliasedInput, to_char_class, materialize_and_release
from tallyloom.llm.linking import stars
from tallyloom.llm.workers import ship_package
from tallyloom.session import create_local_df

# Each task holds one salt bucket (lane) of longer lines and one of shorter lines in memory.
LONG_LANE_CHARACTERS = 16_000_000
SHORT_LANE_CHARACTERS = 16_000_000
# Each batch (wave) shuffles the total character count of the distinct lines, or this minimum if it is larger.
MIN_WAVE_CHARACTERS = 64_000_000
# Approximate size of the metadata shuffled with each line, in characters.
_ROW_OVERHEAD_CHARS = 32
_BATCH_SCHEMA = (
    "long_band int, short_band int, long_lanes bigint, short_lanes bigint, first_tile bigint, last_tile bigint, "
    "first_task int"
)
_BAND_RATIO = 1.25
_SEPARATORS = to_char_class(
    char for char in map(chr, range(128)) if not char.isalnum() and char != " "
)


def _tokenize(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(f"[^ {_SEPARATORS}]+"), 0)


def _explode_lines() -> Column:
    return F.posexplode(F.split("text", "\n")).alias("line_no", "line")


def _plan_batches(lines: DataFrame, percent: int) -> Iterator[tuple[DataFrame, int]]:
    """Yield, for each batch, the pairs of length bands that can contain a match and the number of tiles.

    A tile is a pair of salt buckets, numbered ``long_lane * short_lanes + short_lane`` within its band pair. A batch
    covers tiles ``first_tile`` to ``last_tile``, one per task starting at ``first_task``. Every tile belongs to exactly
    one batch.
    """
    total_chars = F.sum(F.col("length") + _ROW_OVERHEAD_CHARS).alias("characters")
    band_aggs = (
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        total_chars,
    )
    bands = sorted(lines.groupBy("band").agg(*band_aggs).collect())
    capacity = max(sum(band.characters for band in bands), MIN_WAVE_CHARACTERS)
    band_pairs, n_tiles, remaining = [], 0, capacity
    for long in bands:
        for short in bands:
            if short.band > long.band or 100 * short.longest < percent * long.shortest:
                continue
            n_salts = -(-long.characters // LONG_LANE_CHARACTERS), -(
                -short.characters // SHORT_LANE_CHARACTERS
            )
            tile_chars = long.characters // n_salts[0] + short.characters // n_salts[1]
            start = 0
            while start < n_salts[0] * n_salts[1]:
                if remaining <= 0:
                    yield create_local_df(
                        lines.sparkSession, band_pairs, _BATCH_SCHEMA
                    ), n_tiles
                    band_pairs, n_tiles, remaining = [], 0, capacity
                n_assigned = min(
                    n_salts[0] * n_salts[1] - start, -(-remaining // tile_chars)
                )
                tile_range = start, start + n_assigned - 1
                band_pairs.append(
                    (long.band, short.band, *n_salts, *tile_range, n_tiles)
                )
                start = start + n_assigned
                n_tiles = n_tiles + n_assigned
                remaining = remaining - n_assigned * tile_chars
    yield create_local_df(lines.sparkSession, band_pairs, _BATCH_SCHEMA), n_tiles


def _partner_salts(side: str) -> Column:
    """Return the other side's salts that a salt on ``side`` is paired with in this batch, or null if there are none."""
    if side == "long":
        first = F.expr("greatest(first_tile - long_lane * short_lanes, 0)")
        last = F.expr("least(last_tile - long_lane * short_lanes, short_lanes - 1)")
    else:
        first = F.expr(
            "first_tile DIV short_lanes + int(short_lane < first_tile % short_lanes)"
        )
        last = F.expr(
            "last_tile DIV short_lanes - int(short_lane > last_tile % short_lanes)"
        )
    return F.when(first <= last, F.sequence(first, last))


def _find_edges(lines: DataFrame, percent: int) -> DataFrame:
    """Return edges that span every component of lines, as (``high``, ``low``) pairs of their ``first`` occurrences.

    Materializing a batch's edges releases its shuffle data before the next batch writes its own.
    """
    ship_package(lines.sparkSession)
    batch_edges = [
        materialize_and_release(_find_batch_edges(lines, band_pairs, n_tiles, percent))
        for band_pairs, n_tiles in _plan_batches(lines, percent)
    ]
    return reduce(lambda acc, df: acc.union(df), batch_edges)


def _find_batch_edges(
    lines: DataFrame, band_pairs: DataFrame, n_tiles: int, percent: int
) -> DataFrame:
    task = F.expr(
        "int(first_task + long_lane * short_lanes + short_lane - first_tile)"
    ).alias("task")
    edge_schema = lines.select(
        F.col("first").alias("long_first"), F.col("first").alias("short_first")
    ).schema
    arrow_schema = to_arrow_schema(edge_schema)

    def assign_tasks(side: str, other_side: str) -> DataFrame:
        return (
            lines.withColumnRenamed("band", f"{side}_band")
            .join(F.broadcast(band_pairs), f"{side}_band")
            .withColumn(f"{side}_lane", F.pmod(F.hash("first"), F.col(f"{side}_lanes")))
            .withColumn(f"{other_side}_lane", F.explode(_partner_salts(side)))
            .select(
                task,
                F.lit(side == "long").alias("is_long"),
                "first",
                "length",
                "content",
            )
        )

    def find_tile_edges(rows: pa.Table) -> pa.Table:
        return pa.table(
            [
                rows["first"].take(indices)
                for indices in find_spanning_edges(rows, percent).T
            ],
            schema=arrow_schema,
        )

    replicated = (
        assign_tasks("long", "short")
        .union(assign_tasks("short", "long"))
        .repartitionById(max(n_tiles, 1), "task")
    )
    edges = replicated.groupBy("task").applyInArrow(find_tile_edges, edge_schema)
    return edges.select(
        F.greatest(*edge_schema.names).alias("high"),
        F.least(*edge_schema.names).alias("low"),
    )


def drop_duplicate_lines(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 80
) -> DataFrame:
    """Keep one line per connected component of similar lines in the text column; add ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Two lines match if, after normalisation, their edit distance is at most
    ``100 - percent`` percent of the longer line's length. The occurrence with the smallest id, then the lowest line
    number, is kept verbatim.

    Lines without words are always kept, as is every row, even if all its lines are removed. Null text stays null and
    has zero lines. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id
    and text are treated as one document and get the same result. Empty input gives empty output. The input is read
    twice, so it should be a scan of materialized data.
    """
    if not 0 < percent <= 100:
        raise ValueError("the percentage must be from 1 to 100")
    aliased = AliasedInput(docs)
    keyed = aliased.rows.withColumn("doc", aliased.identity(id_column, text))
    raw_lines = keyed.select("doc", aliased.text(text).alias("text")).select(
        "doc", _explode_lines()
    )
    normalised = with_columns_no_pushdown(
        raw_lines, {"content": F.concat_ws(" ", _tokenize(F.col("line")))}
    )
    first_occurrence = F.min(F.struct("doc", "line_no")).alias("first")
    length = F.length("content")
    distinct_lines = (
        normalised.where(length > 0).groupBy("content").agg(first_occurrence)
    )
    lines = materialize_and_release(
        distinct_lines.withColumns(
            {"length": length, "band": F.log(_BAND_RATIO, length).cast("int")}
        )
    )

    # A first occurrence is listed twice if its component has an earlier one, so the XOR clears its bit and drops it.
    occurrences = lines.select("first.*").union(
        stars(_find_edges(lines, percent)).select("high.*")
    )
    cleaned = _with_lines_removed(
        keyed.join(
            materialize_and_release(_build_parity_bitmaps(occurrences)), "doc", "left"
        ),
        aliased,
        text,
    )
    return aliased.restore(cleaned, "n_lines", "n_removed")


def _build_parity_bitmaps(occurrences: DataFrame) -> DataFrame:
    """Build a ``staying`` bitmap per ``doc``: a map of 64-bit words with a bit set for each odd-count ``line_no``."""
    doc_fields = occurrences.select("doc.*").columns
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("line_no") % 64
    )
    line_bits = occurrences.select(
        "doc.*", F.shiftright("line_no", 6).alias("word"), bit_mask.alias("bit")
    )
    words = line_bits.groupBy(*doc_fields, "word").agg(F.bit_xor("bit").alias("bits"))
    bitmap = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "staying"
    )
    return (
        words.groupBy(*reversed(doc_fields))
        .agg(bitmap)
        .select(F.struct(*doc_fields).alias("doc"), "staying")
    )


def _with_lines_removed(rows: DataFrame, aliased: AliasedInput, text: str) -> DataFrame:
    """Rebuild the text from the lines that are set in the ``staying`` bitmap or contain no words."""

    def should_keep(line: Column, line_no: Column) -> Column:
        is_bit_set = F.getbit(
            F.try_element_at("staying", F.shiftright(line_no, 6)), line_no % 64
        ).eqNullSafe(1)
        return is_bit_set | ~line.rlike(f"[^ {_SEPARATORS}]")

    lines = F.when(
        aliased.text(text) != "", F.split(aliased.text(text), "\n")
    ).otherwise(F.array())
    filtered = rows.withColumn("lines", lines).withColumn(
        "left", F.filter("lines", should_keep)
    )
    return filtered.withColumns(
        {
            aliased.private(text): F.when(
                aliased[text].isNotNull(), F.concat_ws("\n", "left")
            ),
            "n_lines": F.size("lines").cast("bigint"),
            "n_removed": (F.size("lines") - F.size("left")).cast("bigint"),
        }
    )
