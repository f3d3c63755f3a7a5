"""Compute shingle sets and their parity sketches for a batch of texts.

A sketch is an array of blocks, and each shingle hash is XORed into one of them. Shingles shared by two sets cancel
out, so the block-level Hamming distance between two sketches is at most the size of the symmetric difference.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyloom.llm.workers import to_list_array, split_words

# Number of one-bit blocks in the short sketch.
SHORT_SKETCH_BITS = 1024
# Band b covers the set sizes below 2**b that no lower band covers.
FIRST_BAND = 8
# Target ratio of non-empty blocks to blocks allowed to differ. The headroom lets boilerplate blocks be skipped.
BLOCK_HEADROOM_FACTOR = 1.25

SKETCH_TYPE = "struct<digest:binary, size:bigint, bits:array<bigint>, bands:array<struct<tolerance:bigint, keys:array<bigint>>>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


@cache
def _block_starts(largest: int, tolerance: int) -> np.ndarray:
    """Return the lower bound of each block's hash range.

    Uses enough blocks that a set of size ``largest`` is expected to fill more than ``tolerance`` of them.
    """
    num_blocks = tolerance + 1
    while (
        num_blocks * -math.expm1(-largest / num_blocks)
        < BLOCK_HEADROOM_FACTOR * tolerance + 8
    ):
        num_blocks += num_blocks // 32 + 1
    return np.arange(num_blocks, dtype=np.uint64) * np.uint64((1 << 64) // num_blocks)


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of ``width``-word shingle sets for a similarity join at a Jaccard threshold of ``percent``."""

    width: int
    percent: int

    def __post_init__(self) -> None:
        if self.width < 1 or not 60 <= self.percent <= 100:
            raise ValueError(
                "the width must be at least 1, and the percentage from 60 to 100"
            )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
        words, text_indices = split_words(pc.ascii_lower(texts))
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]
        # ngram_hashes[n][i] is the hash of the n + 1 words starting at word i.
        ngram_hashes = [hashes]
        for offset in range(1, self.width):
            ngram_hashes.append(_mix_hashes(ngram_hashes[-1][:-1]) + hashes[offset:])
        starts = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        shingle_sets = []
        for start, end in zip(starts, starts[1:]):
            offset = max(min(self.width, end - start) - 1, 0)
            shingles = np.sort(ngram_hashes[offset][start : end - offset])
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return shingle_sets

    def _tolerance(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any set that matches it."""
        return size * (100 - self.percent) // self.percent

    def _bands(self, size: int) -> list[int]:
        """Return the size bands of a set: its own and that of its smallest possible match.

        Both are needed because a pair of sets is compared in the band of the smaller set.
        """
        sizes = (size, -(-size * self.percent // 100)) if size else ()
        return sorted({max(set_size.bit_length(), FIRST_BAND) for set_size in sizes})

    def _keys(self, shingles: np.ndarray, band: int, tolerance: int) -> np.ndarray:
        """Return a join key for each non-empty 64-bit block.

        Sets with too few non-empty blocks to guarantee a shared key also get a common fallback key.
        """
        prefix_xor = np.concatenate(
            [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(shingles)]
        )
        start_xor = prefix_xor[
            np.searchsorted(
                shingles, _block_starts(1 << band, self._tolerance(1 << band))
            )
        ]
        blocks = start_xor ^ np.concatenate([start_xor[1:], prefix_xor[-1:]])
        non_empty = blocks[blocks != 0]
        return np.concatenate(
            [non_empty, np.zeros(int(len(non_empty) <= tolerance), np.uint64)]
        ) + np.uint64(band)

    def shingles(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in self._sets(texts)],
            pa.list_(pa.int64()),
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_TYPE`` struct for each text. Equal shingle sets have equal digests."""
        shingle_sets = self._sets(texts)
        bits = []
        band_counts = []
        tolerances = []
        keys = []
        for shingles in shingle_sets:
            bit_counts = np.bincount(
                shingles.view(np.int64) & (SHORT_SKETCH_BITS - 1),
                minlength=SHORT_SKETCH_BITS,
            )
            bits.append(np.packbits(bit_counts & 1 == 1).view(np.int64))
            bands = self._bands(len(shingles))
            band_counts.append(len(bands))
            for band in bands:
                tolerances.append(self._tolerance(min(len(shingles), 1 << band)))
                keys.append(self._keys(shingles, band, tolerances[-1]).view(np.int64))
        int_list_type = pa.list_(pa.int64())
        band_arrays = [pa.array(tolerances, pa.int64()), pa.array(keys, int_list_type)]
        fields = {
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "bits": pa.array(bits, int_list_type),
            "bands": to_list_array(
                pa.StructArray.from_arrays(band_arrays, ["tolerance", "keys"]),
                band_counts,
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
