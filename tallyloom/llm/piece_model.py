"""Tokenize text with a SentencePiece vocabulary, using an Aho-Corasick automaton and a single Viterbi pass.

For a unigram model, a path's score is the sum of its piece scores. A BPE model has no such scores, but a sequence is
a valid BPE encoding if and only if every adjacent pair is. Transitions are therefore restricted to valid pairs, and
the only remaining path matches the result of applying the merges. The ``sentencepiece`` package is used only to read
the model file and normalize text.
"""

import math
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.workers import to_list_array, lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Per-worker limits: entries in each of the piece-pair and segment caches, and characters in a cached segment.
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_LENGTH = 32

_START_STATE = -1
_PAIR_SLOTS = 1 << 22


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pair_slots(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * np.uint32(2053) + code_points[1:]) & np.uint32(
        _PAIR_SLOTS - 1
    )


class PieceModel:
    """A SentencePiece vocabulary and its Aho-Corasick automaton. Use :func:`load_model` to get an instance."""

    def __init__(self, content: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=content)
        self.pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        self.byte_ids = {
            int(piece[3:5], 16): i
            for i, piece in enumerate(self.pieces)
            if processor.is_byte(i)
        }
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in enumerate(self.pieces)
            if not any(check(i) for check in special_checks)
        }
        self._scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for score in self._scores.values())
        self._may_follow = (
            lru_cache(MAX_CACHE_ENTRIES)(self._survives_merging)
            if is_bpe
            else lambda *_: True
        )

        self._automaton = ahocorasick.Automaton()
        self._is_known = np.zeros(0x110000, bool)
        self._is_joinable = np.zeros(_PAIR_SLOTS, bool)
        for piece, piece_id in vocab.items():
            self._automaton.add_word(
                piece, (piece_id, len(piece), 0.0 if is_bpe else self._scores[piece])
            )
        self._automaton.make_automaton()
        self._is_known[[ord(piece) for piece in vocab if len(piece) == 1]] = True
        self._is_joinable[_pair_slots(_code_points("\0".join(vocab)))] = True
        self._remembered = lru_cache(MAX_CACHE_ENTRIES)(self._packed)

    def _survives_merging(self, previous_id: int, current_id: int) -> bool:
        """Return whether applying BPE merges to the characters of two pieces yields exactly those pieces."""
        expected = [
            self.pieces[piece_id]
            for piece_id in (previous_id, current_id)
            if piece_id != _START_STATE
        ]
        symbols = list("".join(expected))
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            if best_score == -math.inf:
                return symbols == expected
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def last_pieces(self, segment: str) -> list[int]:
        """Return the Viterbi backpointers: for each prefix length, the id of the last piece on its best path.

        At each position the automaton follows its output links to every piece that ends there, longest first.
        """
        best_scores = [0.0] + [-math.inf] * len(segment)
        backpointers = [_START_STATE] * (len(segment) + 1)
        is_valid_transition = self._may_follow
        for end, (piece_id, length, score) in self._automaton.iter(segment):
            end += 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and is_valid_transition(
                backpointers[end - length], piece_id
            ):
                best_scores[end], backpointers[end] = path_score, piece_id
        return backpointers

    def is_known(self, segment: str) -> bool:
        """Return whether a segment's characters are in the vocabulary. Segments never mix known and unknown ones."""
        return segment[0] in self._scores

    def _packed(self, segment_fn: "SegmentWork", segment: bytes) -> bytes:
        return array("i", segment_fn(self, segment.decode("utf-32-le"))).tobytes()

    def map_segments(
        self, normalized_texts: list[str], segment_fn: "SegmentWork"
    ) -> pa.Array:
        """Apply ``segment_fn`` to the segments of each text and concatenate the resulting integers per text.

        Texts are split wherever no piece can span two adjacent characters, so each distinct segment is processed once.
        """
        code_points = _code_points("".join(normalized_texts))
        in_vocab = self._is_known[code_points]
        text_starts = lengths_to_offsets([len(text) for text in normalized_texts])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (in_vocab[:-1] != in_vocab[1:]) | (
            in_vocab[1:] & ~self._is_joinable[_pair_slots(code_points)]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(code_points)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        packed_results = [
            (
                self._remembered
                if len(segment) <= 4 * MAX_CACHED_LENGTH
                else self._packed
            )(segment_fn, segment)
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        lengths = np.fromiter(map(len, packed_results), np.int64) // 4
        results = to_list_array(
            np.frombuffer(b"".join(packed_results), np.int32), lengths
        ).take(segments.indices)
        return pa.ListArray.from_arrays(
            results.offsets.take(np.searchsorted(boundaries, text_starts)),
            results.values,
        )


SegmentFunction = Callable[[PieceModel, str], list[int]]


def segment_ids(model: PieceModel, segment: str) -> list[int]:
    """Return a segment's piece ids by backtracking along the best path.

    Unknown characters use byte fallback if the model supports it, and otherwise become a single unknown piece.
    """
    if not model.is_known(segment):
        return (
            [model.byte_ids[byte] for byte in segment.encode()]
            if model.byte_ids
            else [model.processor.unk_id()]
        )
    backpointers = model.last_pieces(segment)
    ids = []
    end = len(segment)
    while end > 0:
        ids.append(backpointers[end])
        end -= len(model.pieces[backpointers[end]])
    return ids[::-1]


def encode_texts(model: PieceModel, texts: list[str]) -> pa.Array:
    return model.map_segments(
        [model.processor.normalize(text) for text in texts], segment_ids
    )


@lru_cache(maxsize=2)
def load_model(content: bytes) -> PieceModel:
    """Build a model from the bytes of a model file. The result is cached per process."""
    return PieceModel(content)


def broadcast_model(spark: SparkSession, path: str | None) -> Callable[[], PieceModel]:
    """Validate and broadcast a model file, and return a function that loads the model on the driver or an executor.

    If no path is given, ``DEFAULT_MODEL`` is read from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    model_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    if model_file.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_file} is too large for a SentencePiece model")
    content = model_file.read_bytes()
    model = load_model(content)
    # User-defined symbols have no score, and SentencePiece matches them by different rules.
    unscored = [
        piece
        for piece_id, piece in enumerate(model.pieces)
        if model.processor.get_score(piece_id) == 0
    ]
    if encode_texts(model, unscored).to_pylist() != model.processor.encode(
        unscored, num_threads=1
    ):
        raise ValueError(
            f"{model_file} has user-defined symbols, which are not supported"
        )
    broadcast_content = spark.sparkContext.broadcast(content)
    return lambda: load_model(broadcast_content.value)
