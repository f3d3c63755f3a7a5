"""Tests for edit-distance matching. All lines are synthetic, and many are deliberately corrupted."""

import random
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from tallyloom.llm import edit_links
from tallyloom.llm.edit_links import is_link, find_spanning_edges
from tests.llm.corpus import prose, reference_connected_components
from tests.llm.test_fuzzy_lines import edit_distance


def find_links(lines, percent):
    is_long = [True] * len(lines) + [False] * len(lines)
    tile = pa.table(
        {"content": lines * 2, "length": list(map(len, lines)) * 2, "is_long": is_long}
    )
    return (find_spanning_edges(tile, percent) % len(lines)).tolist()


def apply_random_edits(line, num_edits, alphabet, rng):
    """Apply random insertions, deletions, substitutions or a mix, either toward one end of the line or anywhere."""
    edit_types = rng.choice([[(0, 1)], [(1, 0)], [(1, 1)], [(0, 1), (1, 0), (1, 1)]])
    low, high = rng.choice([(0, 0), (0, 0.5), (0, 1), (0.5, 1), (1, 1)])
    for inserted, deleted in rng.choices(edit_types, k=num_edits):
        position = int(rng.uniform(low, high) * (len(line) - deleted))
        line = (
            line[:position]
            + rng.choice(alphabet) * inserted
            + line[position + deleted :]
            or line
        )
    return line


def generate_pairs_near_threshold(count, percent, seed):
    rng = random.Random(seed)
    for _ in range(count):
        alphabet = rng.choice(
            ["ab", "abcdefgh ", "abcdefghijklmnopqrstuvwxyzé漢\U0001f600"]
        )
        line = "".join(
            rng.choices(alphabet, k=rng.randint(1, rng.choice([12, 60, 200])))
        )
        num_edits = max(len(line) * (100 - percent) // 100 + rng.randint(-1, 2), 0)
        yield sorted(
            [line, apply_random_edits(line, num_edits, alphabet, rng)],
            key=len,
            reverse=True,
        )


def reference_is_link(left, right, percent):
    max_edits = max(len(left), len(right)) * (100 - percent) // 100
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("percent", [1, 50, 70, 80, 95, 100])
def test_links_only_and_all_pairs_within_edit_threshold(monkeypatch, percent):
    monkeypatch.setattr(edit_links, "_BLOCK_CHARACTERS", 7)
    monkeypatch.setattr(edit_links, "_NARROW_REACH", 2)
    for longer, shorter in generate_pairs_near_threshold(300, percent, 0):
        assert is_link(longer, shorter, percent) == reference_is_link(
            longer, shorter, percent
        )


@pytest.mark.parametrize("slice_size", [200, 1 << 20])
@pytest.mark.parametrize("percent", [1, 50, 70, 80, 95, 100])
def test_components_match_brute_force(monkeypatch, percent, slice_size):
    monkeypatch.setattr(edit_links, "SLICE_SIZE", slice_size)
    monkeypatch.setattr(edit_links, "_BATCH_SIZE", slice_size)
    lines = sorted(
        {
            line
            for pair in generate_pairs_near_threshold(50, percent, 1)
            for line in pair
        }
    )
    nodes = range(len(lines))
    edges = [
        pair
        for pair in combinations(nodes, 2)
        if reference_is_link(lines[pair[0]], lines[pair[1]], percent)
    ]
    assert reference_connected_components(
        nodes, find_links(lines, percent)
    ) == reference_connected_components(nodes, edges)


def test_skips_most_comparisons_of_unrelated_or_already_connected_lines():
    lines = [prose(seed, 30) for seed in range(1_000)] + [
        f"{prose('notice', 30)} {i}" for i in range(500)
    ]
    with patch.object(edit_links, "is_link", wraps=is_link) as is_link_spy:
        assert len(find_links(lines, 80)) < 1_000
    assert is_link_spy.call_count < 2 * len(lines)
