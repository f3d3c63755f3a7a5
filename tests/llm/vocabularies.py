"""A Hypothesis strategy for tokenizer edge cases and a builder for minimal SentencePiece models."""

import struct

from hypothesis import strategies as st

_FRAGMENTS = st.sampled_from(
    [*" \n\raé▁漢\U0001f600", "  ", "the", "tion", "ing", ");", "12"]
)
TEXTS = st.lists(_FRAGMENTS | st.text(max_size=4), max_size=12).map("".join)


def _encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Return a protobuf-serialized SentencePiece model containing the given pieces plus `<unk>`."""
    unk_field = _encode_proto_field(1, _encode_proto_field(1, b"<unk>") + b"\x18\x02")
    piece_messages = [
        _encode_proto_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    piece_fields = [_encode_proto_field(1, message) for message in piece_messages]
    return b"".join(
        [
            unk_field,
            *piece_fields,
            _encode_proto_field(3, _encode_proto_field(1, b"identity")),
        ]
    )
