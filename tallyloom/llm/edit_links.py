"""Per-task kernel of an exact edit-distance join: finds matches between a block of longer and one of shorter lines.

An edit affects at most one segment of a line. So if a line is split into ``n`` segments, every line within ``k`` edits
contains ``n - k`` of them that have no more edits than segments on either side, which bounds their position shift
(Li et al., Pass-Join, 2011). This holds for any segmentation, so lines are split to make their segments rare, and the
segments are looked up in an inverted index. The constants here affect performance only, never the result.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.workers import SLICE_SIZE, lengths_to_offsets, iter_slices

_HASH_BITS = 20
# Number of segment buckets in the index, and number of position zones per bucket.
_NUM_TRIGRAM_BUCKETS = 1 << 16
_NUM_ZONES = 64
# Segment boundaries are optimized jointly over runs of this many consecutive segments.
_SEGMENTS_PER_RUN = 20
# Lines are segmented, and index hits are counted, in batches that fit the CPU cache.
_BATCH_SIZE = 1 << 17
_TRIGRAM_BINS = 256
_BLOCK_CHARACTERS = 64
# Very long lines are first aligned within a diagonal band of this half-width, which is far cheaper.
_NARROW_REACH = 512


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _char_lengths(lines: pa.Array) -> np.ndarray:
    return pc.utf8_length(lines).to_numpy().astype(np.int64)


def _max_edit_distance(length: np.ndarray | int, percent: int) -> np.ndarray | int:
    return length * (100 - percent) // 100


def _segment_counts(lengths: np.ndarray, percent: int) -> np.ndarray:
    """Return segment counts somewhat above the edit limit, so that a few spurious hits do not produce a candidate."""
    max_edits = _max_edit_distance(lengths, percent)
    return np.clip(max_edits + max_edits // 8 + 4, -(-lengths // 5), lengths)


def _slices_with_offsets(lines: pa.Array, size: int) -> Iterator[tuple[int, pa.Array]]:
    slices = list(iter_slices(lines, size))
    return zip(accumulate(map(len, slices), initial=0), slices)


def _concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    indices = np.repeat(starts - lengths_to_offsets(counts)[:-1], counts)
    indices += np.arange(len(indices))
    return indices


def _ngram_hashes(lines: pa.Array, sizes: range) -> Iterator[np.ndarray]:
    """For each size, yield the hash of the character n-gram at every position of the concatenated lines."""
    codes = _code_points("".join(lines.to_pylist()) + " " * sizes[-1])
    state = np.zeros(len(codes) - sizes[-1], np.uint32)
    for offset in range(sizes[-1]):
        state += codes[offset : offset + len(state)]
        state *= np.uint32(0x9E3779B1)
        if offset + 1 in sizes:
            yield state >> (32 - _HASH_BITS)


def _select_rare_segments(
    lines: pa.Array, counts: np.ndarray, sizes: range, frequency: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split each line into ``counts`` segments of minimum total frequency; return their hashes and in-line offsets."""
    lengths = _char_lengths(lines)
    num_runs = -(-counts // _SEGMENTS_PER_RUN)
    line_ids = np.repeat(np.arange(len(lines)), num_runs)
    num_before = _concat_ranges(0, num_runs) * _SEGMENTS_PER_RUN
    num_segments = np.minimum(counts[line_ids] - num_before, _SEGMENTS_PER_RUN)
    start = num_before * lengths[line_ids] // counts[line_ids]
    end = (num_before + num_segments) * lengths[line_ids] // counts[line_ids] - start
    hashes = np.stack(list(_ngram_hashes(lines, sizes)))
    run_offsets = lengths_to_offsets(lengths)[line_ids] + start
    width = end.max()
    costs = frequency.take(hashes).take(
        run_offsets + np.arange(width)[:, None], axis=1, mode="clip"
    )
    # dp[n, c, r] is the minimum cost of the first c characters of run r in n segments. A negative c hits the padding.
    dp = np.full(
        (_SEGMENTS_PER_RUN + 1, width + 2 * sizes[-1], len(line_ids)),
        np.inf,
        np.float32,
    )
    dp[0, 0] = 0
    for n in range(_SEGMENTS_PER_RUN):
        low = min(n * sizes[0], width)
        high = min(n * sizes[-1] + 1, width)
        for size, cost in zip(sizes, costs):
            next_costs = dp[n + 1, low + size : high + size]
            np.minimum(next_costs, dp[n, low:high] + cost[low:high], out=next_costs)
    selected = np.full((2, len(line_ids), _SEGMENTS_PER_RUN), -1, np.int32)
    steps = np.array(sizes)[:, None]
    for n in reversed(range(_SEGMENTS_PER_RUN)):
        run_ids = np.flatnonzero(num_segments > n)
        splits = end[run_ids] - steps
        best = (
            dp[n, splits, run_ids] + costs[steps - sizes[0], splits.clip(0), run_ids]
        ).argmin(axis=0)
        end[run_ids] -= best + sizes[0]
        selected[:, run_ids, n] = (
            hashes[best, run_offsets[run_ids] + end[run_ids]],
            start[run_ids] + end[run_ids],
        )
    return tuple(values[values >= 0] for values in selected)


def _frequent_values(values: np.ndarray, min_count: int) -> np.ndarray:
    """Return the sorted distinct values that occur at least ``min_count`` times. Sorts ``values`` in place."""
    values.sort()
    if min_count > 1:
        values = values[min_count - 1 :][
            values[min_count - 1 :] == values[: 1 - min_count]
        ]
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class _Segments:
    """The segments of a slice of longer lines. A matching line must contain at least ``needed`` of a line's segments."""

    def __init__(
        self, lines: pa.Array, percent: int, sizes: range, frequency: np.ndarray
    ):
        lengths = _char_lengths(lines)
        counts = _segment_counts(lengths, percent)
        max_edits = _max_edit_distance(lengths, percent)
        self.lines = lines
        self.shortest = lengths - max_edits
        self.needed = counts - max_edits
        self.limits = max_edits
        self.offsets = lengths_to_offsets(counts)
        self.hashes, positions = _select_rare_segments(lines, counts, sizes, frequency)
        num_before = _concat_ranges(0, counts)
        from_end = positions - np.repeat(lengths, counts)
        num_after = np.repeat(counts, counts) - 1 - num_before
        self.from_start = np.array(
            [positions - num_before, positions + num_before], np.int32
        )
        self.from_end = np.array([from_end - num_after, from_end + num_after], np.int32)


class _InvertedIndex:
    """Maps a segment and position zone to the lines of a slice that contain it.

    ``slots`` maps each hash to the slot of its first zone, or to a negative value if the hash is unused.
    """

    def __init__(self, lines: pa.Array, sizes: range, slots: np.ndarray):
        self.lengths = _char_lengths(lines)
        self.shortest, self.longest = int(self.lengths[0]), int(self.lengths[-1])
        self.zone_width = -(-self.longest // _NUM_ZONES)
        # Each entry packs its slot into the upper 32 bits and its line index into the lower 32.
        zone_keys = (
            (_concat_ranges(0, self.lengths) // self.zone_width) << 32
        ) + np.repeat(np.arange(len(lines)), self.lengths)
        entries = (
            zone_keys + (slots.take(hashes).astype(np.int64) << 32)
            for hashes in _ngram_hashes(lines, sizes)
        )
        keys = _frequent_values(
            np.concatenate([entry.compress(entry >= 0) for entry in entries]), 1
        )
        self.holders = keys.astype(np.int32)
        self.offsets = np.zeros(slots.max() + _NUM_ZONES + 1, np.int32)
        np.add.at(self.offsets[1:], keys >> 32, np.int32(1))
        np.cumsum(self.offsets, out=self.offsets)

    def holding(
        self, pieces: _Segments, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (longer line, indexed line) pairs that share enough segments."""
        low = np.maximum(pieces.from_start[0], pieces.from_end[0] + self.shortest).clip(
            0, self.longest - 1
        )
        high = np.minimum(pieces.from_start[1], pieces.from_end[1] + self.longest).clip(
            -1, self.longest - 1
        )
        base_slots = slots.take(pieces.hashes)
        posting_starts = self.offsets.take(base_slots + low // self.zone_width)
        hits = (
            self.offsets.take(base_slots + high // self.zone_width + 1) - posting_starts
        ) * (low <= high)
        hits_per_line = np.add.reduceat(hits, pieces.offsets[:-1], dtype=np.int64)
        batch_bounds = np.flatnonzero(
            np.diff(np.cumsum(hits_per_line) // _BATCH_SIZE, prepend=-1, append=-1)
        ).tolist()
        for start, end in pairwise(batch_bounds):
            batch = slice(pieces.offsets[start], pieces.offsets[end])
            num_indexed = len(self.lengths)
            line_ids = np.arange(
                start, end, dtype=np.int32 if end * num_indexed < 1 << 31 else np.int64
            )
            pairs = np.repeat(
                line_ids * num_indexed, hits_per_line[start:end]
            ) + self.holders.take(_concat_ranges(posting_starts[batch], hits[batch]))
            yield np.divmod(
                _frequent_values(pairs, pieces.needed[start:end].min()), num_indexed
            )


def _trigram_counts(lines: pa.Array, num_bins: int) -> np.ndarray:
    """Return a histogram of hashed trigrams for each line. An edit removes at most three trigrams."""
    lengths = _char_lengths(lines)
    counts = (lengths - 2).clip(0)
    hashes = next(_ngram_hashes(lines, range(3, 4))).take(
        _concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    )
    flat_bins = np.repeat(np.arange(len(lines)) * num_bins, counts) + (
        hashes * num_bins >> _HASH_BITS
    )
    return (
        np.bincount(flat_bins, minlength=len(lines) * num_bins)
        .astype(np.int32)
        .reshape(-1, num_bins)
    )


def _candidates(
    longer: pa.Array, shorter: pa.Array, num_smaller: np.ndarray, percent: int
) -> Iterator[tuple]:
    """Yield the index ``i`` of a longer line with its candidates among the first ``num_smaller[i]`` shorter lines.

    Candidates are pruned by segment, length and trigram filters.
    """
    mean_sizes = _char_lengths(longer) / _segment_counts(_char_lengths(longer), percent)
    sizes = range(max(floor(mean_sizes.min()) - 1, 1), ceil(mean_sizes.max()) + 2)
    # Estimate n-gram frequencies from an evenly spaced sample of about one slice. Every line is still indexed.
    sample = shorter[:: 1 + int(_char_lengths(shorter).sum()) // SLICE_SIZE]
    frequency = sum(
        np.bincount(hashes, minlength=1 << _HASH_BITS)
        for hashes in _ngram_hashes(sample, sizes)
    ).astype("f4")
    segments_by_offset = {
        long_offset: _Segments(lines, percent, sizes, frequency)
        for long_offset, lines in _slices_with_offsets(longer, _BATCH_SIZE)
    }
    distinct_hashes = _frequent_values(
        np.concatenate([segments.hashes for segments in segments_by_offset.values()]), 1
    )
    slots = np.full(1 << _HASH_BITS, -_NUM_ZONES, np.int32)
    slots[distinct_hashes] = (
        np.arange(len(distinct_hashes)) % _NUM_TRIGRAM_BUCKETS * _NUM_ZONES
    )
    for short_offset, lines in _slices_with_offsets(shorter, SLICE_SIZE):
        index = _InvertedIndex(lines, sizes, slots)
        trigrams = _trigram_counts(lines, min(index.shortest, _TRIGRAM_BINS))
        for long_offset, segments in segments_by_offset.items():
            if (
                num_smaller[long_offset + len(segments.lines) - 1] <= short_offset
                or segments.shortest[0] > index.longest
            ):
                continue
            for long_ids, short_ids in index.holding(segments, slots):
                eligible = (
                    short_offset + short_ids < num_smaller[long_offset + long_ids]
                ) & (index.lengths[short_ids] >= segments.shortest[long_ids])
                long_ids, group_starts = np.unique(
                    long_ids[eligible], return_index=True
                )
                for long_id, candidates in zip(
                    long_ids.tolist(), np.split(short_ids[eligible], group_starts[1:])
                ):
                    trigram_diff = (
                        _trigram_counts(
                            segments.lines.slice(long_id, 1), trigrams.shape[1]
                        )
                        - trigrams[candidates]
                    )
                    yield long_offset + long_id, short_offset + candidates[
                        trigram_diff.clip(0).sum(axis=1) <= 3 * segments.limits[long_id]
                    ]


def _within_edit_distance(
    longer: np.ndarray, shorter: np.ndarray, max_edits: int, reach: int
) -> bool:
    """Check for an alignment of at most ``max_edits`` edits in a band extending ``reach`` beyond the diagonals.

    Uses the bit-parallel algorithm of Myers (1999). Rows ``top`` to ``bottom`` of a distance matrix column are stored
    as the first value plus the bit vectors of positive (``vp``) and negative (``vn``) vertical deltas.
    """
    length_diff, top, bottom, top_value, vp, vn = (
        len(longer) - len(shorter),
        0,
        0,
        0,
        0,
        0,
    )

    def get_distance(row: int) -> int:
        prefix_mask = (1 << (row - top)) - 1
        return (
            top_value + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(shorter), _BLOCK_CHARACTERS):
        block = shorter[start : start + _BLOCK_CHARACTERS].tolist()
        shift = max(start - reach, 0) - top
        top_value, vp, vn = (
            get_distance(top + shift),
            (vp | -1 << (bottom - top)) >> shift,
            vn >> shift,
        )
        top, bottom = top + shift, min(
            start + len(block) + length_diff + reach, len(longer)
        )
        alphabet, band_mask = list(set(block)), (1 << (bottom - top)) - 1
        bits = np.packbits(
            longer[top:bottom] == np.array(alphabet, np.uint32)[:, None],
            axis=1,
            bitorder="little",
        )
        match_masks = {
            char: int.from_bytes(row.tobytes(), "little")
            for char, row in zip(alphabet, bits)
        }
        vp &= band_mask
        for char in block:
            xv = match_masks[char] | vn
            d0 = (((xv & vp) + vp) ^ vp | xv) & band_mask
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vp, vn = ((vp & d0) << 1 | band_mask ^ (d0 | hp)) & band_mask, hp & d0
        top_value += len(block)
        if get_distance(start + len(block) + length_diff) > max_edits:
            return False
    return True


def is_link(longer: str, shorter: str, percent: int) -> bool:
    """Check whether the edit distance is at most ``100 - percent`` percent of the longer line's length."""
    max_edits = _max_edit_distance(len(longer), percent)
    reach = (max_edits - len(longer) + len(shorter)) // 2
    bands = sorted({min(reach, _NARROW_REACH), reach})
    return reach >= 0 and any(
        _within_edit_distance(
            _code_points(longer), _code_points(shorter), max_edits, band
        )
        for band in bands
    )


def find_spanning_edges(tile: pa.Table, percent: int) -> np.ndarray:
    """Return a spanning forest of the match graph between the two blocks, as row index pairs (fewer than rows).

    Rows have ``content``, ``length`` and ``is_long``. A match counts only if the greater of its lines, by length and
    then content, is in the long block. Lines already in the same connected component are not compared.
    """
    sort_keys = [
        ("length", "ascending"),
        ("content", "ascending"),
        ("is_long", "descending"),
    ]
    order = pc.sort_indices(tile, sort_keys).to_numpy()
    is_long = tile["is_long"].to_numpy()[order]
    long_ranks = np.flatnonzero(is_long)
    short_ranks = np.flatnonzero(~is_long)
    if not len(long_ranks) or not len(short_ranks):
        return np.empty((0, 2), np.int64)
    longer, shorter = (
        tile["content"].take(order[ranks]).combine_chunks()
        for ranks in (long_ranks, short_ranks)
    )
    components = np.arange(len(order), dtype=np.int32)
    edges = []
    for long_id, candidates in _candidates(
        longer, shorter, np.searchsorted(short_ranks, long_ranks), percent
    ):
        rank = long_ranks[long_id]
        while len(
            candidates := candidates[
                components[short_ranks[candidates]] != components[rank]
            ]
        ):
            short_id = candidates[-1]
            candidates = candidates[:-1]
            if is_link(longer[long_id].as_py(), shorter[short_id].as_py(), percent):
                components[components == components[rank]] = components[
                    short_ranks[short_id]
                ]
                edges.append((rank, short_ranks[short_id]))
    return order[np.array(edges, np.int64).reshape(-1, 2)]
