"""Encode text to SentencePiece ids and decode ids back to text. Neither operation requires a shuffle."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.frames import AliasedInput
from tallyloom.llm.piece_model import (
    SPACE_MARKER,
    PieceModel,
    encode_texts,
    broadcast_model,
)
from tallyloom.llm.workers import to_list_array, map_slices, map_texts

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


@lru_cache(maxsize=2)
def _piece_bytes(model: PieceModel) -> pa.Array:
    """Return a lookup table from piece id to decoded bytes."""
    processor = model.processor
    id_to_bytes = [piece.replace(SPACE_MARKER, " ").encode() for piece in model.pieces]
    for piece_id in range(len(id_to_bytes)):
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            id_to_bytes[piece_id] = processor.decode([piece_id]).encode()
    for byte, piece_id in model.byte_ids.items():
        id_to_bytes[piece_id] = bytes([byte])
    return pa.array(id_to_bytes, pa.binary())


def decode_id_lists(model: PieceModel, id_lists: pa.Array) -> list[str]:
    """Decode each list of ids to text, stripping the dummy prefix (the leading space that encoding adds)."""
    processor = model.processor
    id_to_bytes = _piece_bytes(model)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(id_to_bytes)), ids, processor.unk_id())
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    byte_strings = pc.binary_join(
        to_list_array(id_to_bytes.take(ids), lengths), b""
    ).to_pylist()
    adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
    texts = []
    for text_bytes, row_ids in zip(byte_strings, np.split(ids, np.cumsum(lengths))):
        first_piece = next(
            (model.pieces[i] for i in row_ids if not processor.is_control(int(i))), ""
        )
        text_bytes = (
            text_bytes[1:]
            if adds_dummy_prefix and first_piece.startswith(SPACE_MARKER)
            else text_bytes
        )
        try:
            texts.append(text_bytes.decode())
        except UnicodeDecodeError:
            texts.append(
                text_bytes.decode(errors="surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )
            )
    return texts


def with_piece_ids(
    docs: DataFrame,
    model_path: str | None = None,
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add the piece ``ids``, without BOS or EOS tokens, and their count ``n_tokens``.

    If ``verify`` is set, also add ``round_trip``, which is true when decoding the ids reproduces the text. The round
    trip fails if the model's normalization changes the text, or if the text contains SentencePiece's space marker.

    Null or empty text produces no ids, and the literal string of a special piece is encoded as ordinary text. Rows are
    encoded independently, so duplicate rows get identical results and other columns have no effect. Empty input
    produces empty output.
    """
    aliased = AliasedInput(docs)
    get_model = broadcast_model(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        originals = texts.to_pylist()
        ids = encode_texts(get_model(), originals)
        decoded = decode_id_lists(get_model(), ids) if verify else originals
        round_trip = pa.array(
            [expected == actual for expected, actual in zip(originals, decoded)],
            pa.bool_(),
        )
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    result = map_texts(
        docs.sparkSession,
        aliased.text(text),
        encode,
        "struct<ids:array<int>, round_trip:boolean>",
    )
    encoded_df = aliased.rows.withColumn("result", result).select("*", "result.*")
    output_columns = (
        ["ids", "n_tokens", "round_trip"] if verify else ["ids", "n_tokens"]
    )
    return aliased.restore(
        encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint")), *output_columns
    )


def with_decoded_text(
    df: DataFrame, model_path: str | None = None, ids: str = "ids"
) -> DataFrame:
    """Add ``text``, decoded from an array of piece ids.

    Control pieces are skipped. Null or out-of-range ids are treated as the unknown piece, and each invalid UTF-8 byte
    becomes U+FFFD. A null or empty array decodes to an empty string, and empty input produces empty output.
    """
    aliased = AliasedInput(df)
    get_model = broadcast_model(df.sparkSession, model_path)
    text = map_slices(
        df.sparkSession,
        aliased[ids],
        lambda batch: pa.array(decode_id_lists(get_model(), batch), pa.string()),
        "string",
    )
    return aliased.restore(aliased.rows.withColumn("text", text), "text")
