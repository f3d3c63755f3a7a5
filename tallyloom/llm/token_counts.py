"""Compute exact token counts for every prefix of a text, in one pass and without a shuffle.

Dropping the last piece from a prefix's encoding gives the encoding of a shorter prefix, so the count at each position
is one more than the count where its last piece starts. These counts support token budget checks and truncation
without re-encoding. They are not monotonic: one more character can merge two pieces into one.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.frames import AliasedInput
from tallyloom.llm.piece_model import SPACE_MARKER, PieceModel, broadcast_model
from tallyloom.llm.workers import map_texts

_NORMALISATION_PROBE = " A  \N{LATIN SMALL LIGATURE FI}\n"


def _token_count_deltas(model: PieceModel, segment: str) -> list[int]:
    """Return the change in token count caused by each character of a segment."""
    if not model.is_known(segment):
        return (
            [len(char.encode()) for char in segment]
            if model.byte_ids
            else [1] + [0] * (len(segment) - 1)
        )
    counts, pieces = [0], model.pieces
    for piece_id in model.last_pieces(segment)[1:]:
        counts.append(counts[-len(pieces[piece_id])] + 1)
    return [current - previous for previous, current in pairwise(counts)]


def compute_prefix_counts(model: PieceModel, texts: list[str]) -> list[np.ndarray]:
    """Return one array per text, where element ``n`` is the token count of its first ``n`` code points."""
    deltas_per_text = model.map_segments(
        [model.processor.normalize(text) for text in texts], _token_count_deltas
    )
    prefix_counts = []
    for text, deltas in zip(texts, deltas_per_text):
        counts = np.cumsum(deltas.values.to_numpy(), dtype=np.int32)
        # Skip any leading space added by the model, since it has no position in the original text.
        prefix_counts.append(
            np.concatenate([np.zeros(1, np.int32), counts[len(counts) - len(text) :]])
        )
    return prefix_counts


def _broadcast_prefix_model(
    docs: DataFrame, path: str | None
) -> Callable[[], PieceModel]:
    model = broadcast_model(docs.sparkSession, path)
    if (
        not model()
        .processor.normalize(_NORMALISATION_PROBE)
        .endswith(_NORMALISATION_PROBE.replace(" ", SPACE_MARKER))
    ):
        raise ValueError(
            "prefix counts need a model that neither rewrites characters nor drops white space"
        )
    return model


def with_token_counts(
    docs: DataFrame,
    budgets: Sequence[int] = (),
    model_path: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, the length of the longest prefix that fits each token budget.

    Counts come from the SentencePiece model and exclude BOS and EOS tokens; lengths are in code points. Null or empty
    text has 0 tokens. Each row is counted independently, so duplicate rows get identical results and other columns
    have no effect. Empty input returns an empty DataFrame.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("a budget cannot be negative")
    aliased = AliasedInput(docs)
    model = _broadcast_prefix_model(docs, model_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        prefix_counts = compute_prefix_counts(model(), texts.to_pylist())
        fitting_chars = [
            [np.flatnonzero(counts <= budget)[-1] for budget in budgets]
            for counts in prefix_counts
        ]
        fields = [
            pa.array([counts[-1] for counts in prefix_counts], pa.int64()),
            pa.array(fitting_chars, pa.list_(pa.int32())),
        ]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "fitting_chars"])

    result = map_texts(
        docs.sparkSession,
        aliased.text(text),
        count_tokens,
        "struct<n_tokens:bigint, fitting_chars:array<int>>",
    )
    return aliased.restore(
        aliased.rows.withColumn("result", result).select("*", "result.*"),
        "n_tokens",
        "fitting_chars",
    )


def truncate_to_budget(
    docs: DataFrame, budget: int, model_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Truncate each text to its longest prefix of at most ``budget`` tokens. Nulls are preserved."""
    aliased = AliasedInput(docs)
    counted_df = with_token_counts(
        aliased.rows, [budget], model_path, aliased.private(text)
    )
    return aliased.restore(
        counted_df.withColumn(
            aliased.private(text), F.left(aliased[text], F.col("fitting_chars")[0])
        )
    )


def with_prefix_counts(
    docs: DataFrame, model_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add the full ``prefix_counts`` array, which can be stored to apply token budgets later.

    Element ``n`` is the number of tokens in the first ``n`` code points, so null or empty text gives ``[0]``.
    """
    aliased = AliasedInput(docs)
    model = _broadcast_prefix_model(docs, model_path)

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_prefix_counts(model(), texts.to_pylist()), pa.list_(pa.int32())
        )

    prefix_counts = map_texts(
        docs.sparkSession, aliased.text(text), count_prefix_tokens, "array<int>"
    )
    return aliased.restore(
        aliased.rows.withColumn("prefix_counts", prefix_counts), "prefix_counts"
    )


def longest_prefix_within(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix of at most ``budget`` tokens, using stored counts."""
    return F.array_max(
        F.transform(
            prefix_counts, lambda count, length: F.when(count <= budget, length)
        )
    )
