"""Weighted interleaving of sources, so that every prefix of the output matches the target weights.

Uses proportionate-fair (Pfair) scheduling. Block ``j`` (zero-based) of a source with share ``w`` is released at slot
``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot goes to the released block with the earliest
deadline, which keeps every source less than one block from its share.

Sources with equal weight and block count are scheduled as one group (``team``) and share its turns round-robin. Each
turn's window lies within that of the block assigned to it, so the bound still holds for every source. Only the order
of the groups is computed on the driver, one step per slot until the schedule repeats. Sources and rows stay in
DataFrames and are processed with built-in Spark functions only.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.frames import AliasedInput, nested_literal, materialize_and_release
from tallyloom.operators.joins import null_safe_join
from tallyloom.session import get_shuffle_partitions, create_local_df

RANGES_PER_PARTITION = 4
# The schedule is materialized in batches of this many turns, so the driver never holds all of it in memory.
BATCH_TURNS = 100_000
_MAX_BIGINT = (1 << 63) - 1

# A DataFrame has one row per ``source`` with the total ``amount`` to take from it. The weight is the number of blocks
# needed for that amount, since a partial block also takes a slot. In a mapping of weights, the key None covers the
# null source and all unlisted sources.
Weights = DataFrame | Mapping[str | None, float]


def weights_to_quotas(weights: Sequence[float | str]) -> list[int]:
    """Return the smallest integers in the same ratio as the positive weights, read as exact decimals."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    unit = Fraction(
        math.gcd(*[w.numerator for w in exact_weights]),
        math.lcm(*[w.denominator for w in exact_weights]),
    )
    return [int(weight / unit) for weight in exact_weights]


def earliest_deadline_first(
    quotas: Sequence[int], n_turns: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (group, turn, slot) for each quota's first ``n_turns`` in slot order; ties go to the earlier quota."""
    cycle_length, slot = sum(quotas), 0
    release_heap = [(0, group, 0) for group in range(len(quotas))]
    deadline_heap = []
    while release_heap or deadline_heap:
        if not deadline_heap:
            slot = max(slot, release_heap[0][0])
        while release_heap and release_heap[0][0] <= slot:
            _, group, turn = heapq.heappop(release_heap)
            heapq.heappush(
                deadline_heap,
                (-(-(turn + 1) * cycle_length // quotas[group]), group, turn),
            )
        _, group, turn = heapq.heappop(deadline_heap)
        yield group, turn, slot
        slot += 1
        if turn + 1 < n_turns[group]:
            heapq.heappush(
                release_heap,
                ((turn + 1) * cycle_length // quotas[group], group, turn + 1),
            )


def _row_size(aliased: AliasedInput, size: str | None) -> Column:
    return (
        F.lit(1) if size is None else F.greatest(aliased[size].cast("bigint"), F.lit(1))
    )


def compute_balanced_weights(
    docs: DataFrame,
    source: str = "source",
    size: str | None = None,
    coverage: float = 0.8,
) -> DataFrame:
    """Compute the most uniform weights whose mix includes about ``coverage`` of the corpus or more, without repeats.

    Small sources are used in full and large sources split the remainder equally. Returns one row per ``source``,
    including null, with its ``amount``: the number of rows, or the total ``size``, that the mix should take from it.
    """
    aliased = AliasedInput(docs)
    grouped = aliased.rows.groupBy(aliased[source].cast("string").alias("source"))
    totals = materialize_and_release(
        grouped.agg(F.sum(_row_size(aliased, size)).alias("amount"))
    )
    # Safe to collect: any number of sources whose amounts sum to n have fewer than sqrt(2 n) distinct sizes.
    size_counts = sorted(totals.groupBy("amount").count().collect())
    budget = Fraction(str(coverage)) * sum(
        amount * count for amount, count in size_counts
    )
    n_remaining = sum(count for _, count in size_counts)
    cap = 0
    for amount, count in size_counts:
        cap = math.ceil(budget / n_remaining)
        if amount >= cap:
            break
        budget = budget - amount * count
        n_remaining = n_remaining - count
    return totals.select("source", F.least("amount", F.lit(cap)).alias("amount"))


def _floor_div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _ceil_div(amount: Column, block_size: int) -> Column:
    return _floor_div(amount, block_size) + F.signum(amount % block_size).cast("bigint")


def _with_offsets(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Add ``offset``, the exclusive prefix sum of ``amount`` per ``key`` in ``draw`` order; also return the totals.

    The ``draw`` values are split into ranges that are summed separately, so a skewed key is spread across all tasks.
    """
    range_bits = (
        RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    with_range = df.withColumn("range", F.shiftright("draw", 64 - range_bits))
    range_sums = materialize_and_release(
        with_range.groupBy(key, "range").agg(F.sum("amount").alias("sum"))
    )
    range_offset = F.sum("sum").over(Window.partitionBy(key).orderBy("range")) - F.col(
        "sum"
    )
    range_window = (
        Window.partitionBy(key, "range")
        .orderBy("draw", "amount")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = null_safe_join(
        with_range,
        range_sums.select(key, "range", range_offset.alias("earlier")),
        [key, "range"],
    )
    offset = F.col("earlier") + F.sum("amount").over(range_window) - F.col("amount")
    return joined.withColumn("offset", offset), range_sums.groupBy(key).agg(
        F.sum("sum").alias("total")
    )


def _resolve_streams(
    docs: DataFrame, weights: Weights, source_name: Column, block_size: int
) -> tuple[Column, DataFrame]:
    """Return each row's ``stream`` expression and each stream's positive ``weight``, as a string to keep precision."""
    if isinstance(weights, DataFrame):
        weight = _ceil_div(F.col("amount"), block_size).cast("string")
        weights_df = weights.select(
            F.col("source").cast("string").alias("stream"), weight.alias("weight")
        )
    else:
        rows = [(stream, str(weight)) for stream, weight in weights.items()]
        weights_df = create_local_df(
            docs.sparkSession, rows, "stream string, weight string"
        )
        source_name = F.when(
            F.array_contains(
                nested_literal(list(weights), "array<string>"), source_name
            ),
            source_name,
        )
    numeric_weight = F.col("weight").try_cast("double")
    is_valid = F.every(
        ((numeric_weight >= 0) & (numeric_weight < math.inf)).eqNullSafe(True)
    ) & (F.count("*") == 1)
    if (
        weights_df.groupBy("stream")
        .agg(is_valid.alias("is_valid"))
        .filter("NOT is_valid")
        .count()
    ):
        raise ValueError("weights must be finite and not negative, and one per source")
    return source_name, weights_df.filter(numeric_weight > 0)


def _build_schedule(streams: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the stream assignments, the groups' turns, and the first slot whose source is exhausted.

    Each stream is assigned a group (``team``) and a round-robin position in it (``seat``). A group's schedule repeats
    every ``n_turns`` turns, shifted by ``period`` slots.
    """
    spark = streams.sparkSession
    grouped = streams.groupBy("weight", "blocks").agg(
        F.count("*").alias("seats"), F.min("stream").alias("name")
    )
    groups = sorted(
        grouped.collect(), key=lambda group: (group.name is not None, group.name)
    )
    stream_quotas = weights_to_quotas([group.weight for group in groups])
    group_quotas = [quota * group.seats for quota, group in zip(stream_quotas, groups)]
    # Include the turn after a group's last block, which marks where the group is exhausted.
    required_turns = [group.seats * group.blocks + 1 for group in groups]
    cycle_length = sum(group_quotas)
    n_turns, period = (
        (group_quotas, cycle_length)
        if cycle_length <= sum(required_turns)
        else (required_turns, 0)
    )
    end_slots = []

    def generate_turns() -> Iterator[tuple[int | None, ...]]:
        for group_id, turn, slot in earliest_deadline_first(group_quotas, n_turns):
            cycles, last_turn = divmod(required_turns[group_id] - 1, n_turns[group_id])
            if turn == last_turn:
                end_slots.append(cycles * period + slot)
            block = turn // groups[group_id].seats
            times = (
                block * cycle_length // stream_quotas[group_id],
                -(-(block + 1) * cycle_length // stream_quotas[group_id]),
                slot,
            )
            yield group_id, turn, *[
                time if time <= _MAX_BIGINT else None for time in times
            ]

    turn_rows = generate_turns()
    schema = "team int, turn bigint, release bigint, deadline bigint, slot bigint"
    batches = [
        materialize_and_release(create_local_df(spark, batch, schema))
        for batch in iter(lambda: list(islice(turn_rows, BATCH_TURNS)), [])
    ]
    turns = reduce(
        lambda acc, df: acc.union(df), batches, create_local_df(spark, [], schema)
    )
    groups_df = create_local_df(
        spark,
        [
            (i, *group[:3], n_turns[i], period, stream_quotas[i] / cycle_length)
            for i, group in enumerate(groups)
        ],
        "team int, weight string, blocks bigint, seats bigint, n_turns bigint, period bigint, share double",
    )
    sort_key = F.when(F.col("stream").isNull(), -_MAX_BIGINT - 1).otherwise(
        F.xxhash64("stream")
    )
    members = streams.join(groups_df, ["weight", "blocks"]).withColumns(
        {"draw": sort_key, "amount": F.lit(1)}
    )
    assignments = _with_offsets(members, "team")[0].withColumnRenamed("offset", "seat")
    return (
        assignments.select(
            "stream", "team", "seat", "seats", "n_turns", "period", "share"
        ),
        turns,
        min(end_slots, default=0),
    )


def with_schedule(
    docs: DataFrame,
    weights: Weights,
    source: str = "source",
    keys: Sequence[str] = ("doc_id", "text"),
    size: str | None = None,
    block_size: int = 4,
    epochs: int = 1,
    total_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's position in the mix: ``slot`` then ``offset`` give the order, and ``selected`` marks inclusion.

    Each source's rows are shuffled by a hash of ``seed`` and ``keys`` and split into blocks of ``block_size`` rows, or
    ``block_size`` units of the ``size`` column, such as tokens; a row then belongs to the block in which it starts.
    Every row appears once per ``epoch``. The mix ends after ``total_blocks`` slots, or at the first slot whose source
    is exhausted. Also adds ``target_share`` and the ``block`` with its ``release`` and ``deadline``.

    Rows from a source without a weight have no slot and are not selected. An empty source's share is redistributed to
    the others. A size that is null or below 1 counts as 1, and null keys are hashed like any other value. Rows with
    identical ``keys`` are adjacent. Times that overflow 64 bits are null. Empty input gives empty output.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be at least 1")
    aliased = AliasedInput(docs)
    stream, stream_weights = _resolve_streams(
        docs, weights, aliased[source].cast("string"), block_size
    )
    shuffle_columns = {
        "stream": stream,
        "draw": F.xxhash64(F.lit(seed), *[aliased[key] for key in keys]),
        "amount": _row_size(aliased, size),
    }
    with_offsets, totals = _with_offsets(
        aliased.rows.withColumns(shuffle_columns), "stream"
    )
    n_blocks = _ceil_div(epochs * F.col("total"), block_size)
    assignments, turns, end_slot = _build_schedule(
        materialize_and_release(
            null_safe_join(totals, stream_weights, ["stream"]).withColumn(
                "blocks", n_blocks
            )
        )
    )

    turn = F.col("block") * F.col("seats") + F.col("seat")
    blocks = (
        null_safe_join(
            with_offsets,
            materialize_and_release(
                null_safe_join(totals, assignments, ["stream"], "left")
            ),
            ["stream"],
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("offset", F.col("offset") + F.col("epoch") * F.col("total"))
        .withColumn("block", _floor_div(F.col("offset"), block_size))
        .withColumn("start", _floor_div(turn, F.col("n_turns")) * F.col("period"))
        # Rows with a null team match no turn; the block number only salts the join key to avoid skew.
        .withColumn("turn", F.coalesce(turn % F.col("n_turns"), "block"))
    )
    schedule_columns = {
        "target_share": F.coalesce("share", F.lit(0.0)),
        **{
            name: F.col("start") + F.col(name)
            for name in ("release", "deadline", "slot")
        },
    }
    is_selected = F.coalesce(
        F.col("slot")
        < (end_slot if total_blocks is None else min(end_slot, total_blocks)),
        F.lit(False),
    )
    scheduled = (
        blocks.join(turns, ["team", "turn"], "left")
        .withColumns(schedule_columns)
        .withColumn("selected", is_selected)
    )
    return aliased.restore(
        scheduled, "epoch", "offset", "block", *schedule_columns, "selected"
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    source: str = "source",
    keys: Sequence[str] = ("doc_id", "text"),
    size: str | None = None,
    **options: int,
) -> DataFrame:
    """Return the rows that :func:`with_schedule` selects for the same arguments, unchanged and in schedule order."""
    aliased = AliasedInput(docs)
    columns = (
        aliased.private(source),
        [aliased.private(key) for key in keys],
        size and aliased.private(size),
    )
    scheduled = with_schedule(aliased.rows, weights, *columns, **options)
    return aliased.restore(scheduled.filter("selected").orderBy("slot", "offset"))
