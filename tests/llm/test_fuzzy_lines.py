import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyloom.llm import fuzzy_lines
from tallyloom.llm.fuzzy_lines import drop_duplicate_lines
from tallyloom.llm.queries import line_dedup
from tests.llm.corpus import (
    add_typos,
    prose,
    reference_connected_components,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.execution import recorded_writes, get_shuffle_row_counts


def normalise_line(line):
    return " ".join(re.findall(r"[0-9a-z\x80-\U0010ffff]+", line.lower()))


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    right_chars = np.array(list(right))
    row = offsets
    for char in left:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def extract_trigrams(line):
    counts = Counter(zip(line, line[1:], line[2:]))
    return {
        f"{trigram}{occurrence}"
        for trigram, count in counts.items()
        for occurrence in range(count)
    }


def reference_dedup(texts, percent=80):
    first_seen = {}
    for doc_id in sorted(texts):
        for line_number, line in enumerate(texts[doc_id].split("\n")):
            first_seen.setdefault(normalise_line(line), (doc_id, line_number))
    trigrams = {line: extract_trigrams(line) for line in first_seen if line}

    def is_near_duplicate(shorter, longer):
        """Check the edit distance after prefiltering: an edit changes at most three trigrams and the length by at most one."""
        max_edits = len(longer) * (100 - percent) // 100
        is_candidate = (
            len(longer) - len(shorter) <= max_edits
            and len(trigrams[longer] - trigrams[shorter]) <= 3 * max_edits
        )
        return is_candidate and edit_distance(shorter, longer) <= max_edits

    pairs = combinations(sorted(trigrams, key=len), 2)
    edges = [
        (first_seen[left], first_seen[right])
        for left, right in pairs
        if is_near_duplicate(left, right)
    ]
    representatives = set(
        reference_connected_components(first_seen.values(), edges).values()
    )
    rows = []
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept_lines = [
            line
            for line_number, line in enumerate(lines)
            if (doc_id, line_number) in representatives or not normalise_line(line)
        ]
        rows.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return rows


def test_matches_brute_force_and_removes_most_misspelt_lines(spark):
    line = prose("line", 100)
    long_line = prose("long", 400)
    texts = [f"{prose(seed, 20)}\n{add_typos(line, 1, seed)}" for seed in range(30)]
    texts += [
        line,
        " ".join(reversed(line.split())),
        long_line,
        add_typos(long_line, 3, 0),
        f"inserted {long_line}",
    ]
    texts += [
        "la " * repeats + "other " * (900 - repeats) for repeats in (400, 420, 800)
    ]
    result = (
        drop_duplicate_lines(make_texts_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert_same_rows(result, reference_dedup(dict(enumerate(texts))))
    assert sum(row.n_removed for row in result[:31]) >= 24
    # The reversed line has the same words, so only the edit distance distinguishes it.
    assert [row.n_removed for row in result[31:]] == [0, 0, 1, 1, 0, 1, 0]


@pytest.mark.parametrize("percent", [80, 90])
def test_removes_all_duplicates_within_edit_threshold(spark, monkeypatch, percent):
    # The lines are synthetic and deliberately corrupted, up to the threshold and one edit beyond it.
    monkeypatch.setattr(fuzzy_lines, "LONG_LANE_CHARACTERS", 4_000)
    monkeypatch.setattr(fuzzy_lines, "SHORT_LANE_CHARACTERS", 3_000)
    rng = random.Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyzé漢\u2028\U0001f600"
    mutations = [
        lambda line, edits: "".join(
            "0" if n % 4 == 0 and n < 4 * edits else c for n, c in enumerate(line)
        ),
        lambda line, edits: "".join(
            c for n, c in enumerate(line) if n % 4 or n >= 4 * edits
        ),
        lambda line, edits: line[edits:],
        lambda line, edits: line[:-edits],
        lambda line, edits: line[edits // 2 :] + "0" * (edits - edits // 2),
        lambda line, edits: "0" * (edits // 2) + line[: edits // 2 - edits],
    ]
    texts = []
    for extra_edits in (0, 1):
        for length in (10, 23, 60, 151, 400):
            for mutate in mutations:
                line = "".join(rng.choices(alphabet, k=length))
                texts.append(
                    f"{line}\n{mutate(line, length * (100 - percent) // 100 + extra_edits)}"
                )
    result = (
        drop_duplicate_lines(make_texts_df(spark, enumerate(texts)), percent=percent)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in result[:30]] == [1] * 30
    assert_same_rows(result, reference_dedup(dict(enumerate(texts)), percent))


def test_bounds_shuffle_size_per_step_without_missing_duplicates(spark, monkeypatch):
    # The lines are synthetic, and the second half is deliberately corrupted.
    monkeypatch.setattr(fuzzy_lines, "LONG_LANE_CHARACTERS", 9_000)
    monkeypatch.setattr(fuzzy_lines, "SHORT_LANE_CHARACTERS", 9_000)
    monkeypatch.setattr(fuzzy_lines, "MIN_WAVE_CHARACTERS", 1, raising=False)
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50)) for _ in range(150)
    ]
    texts = lines + [f"00{line[2:]}" for line in lines]
    with recorded_writes() as written_dfs:
        result = (
            drop_duplicate_lines(make_texts_df(spark, enumerate(texts)))
            .orderBy("doc_id")
            .collect()
        )
    assert [row.text for row in result] == lines + [""] * 150
    assert max(sum(get_shuffle_row_counts(df)) for df in written_dfs) <= 3 * len(texts)


def test_deduplicates_large_cluster_without_materializing_all_pairs(spark):
    # The lines are synthetic, and every pair is a near-duplicate.
    texts = [f"{prose('notice', 12)} {i}" for i in range(300)]
    with recorded_writes() as written_dfs:
        result = (
            drop_duplicate_lines(make_texts_df(spark, enumerate(texts)))
            .orderBy("doc_id")
            .collect()
        )
    assert [row.text for row in result] == texts[:1] + [""] * 299
    assert max(df.count() for df in written_dfs) <= 2 * len(texts)


def test_handles_edge_case_rows(spark):
    huge_line = prose("huge", 50_000)
    rows = [
        (2, "Hello, world!\n\n--\nhello   WORLD\nÉtat\r"),
        (None, "état\nlast"),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, "--\nHELLO world"),
        (1, "twice\ntwice"),
        (1, "twice\ntwice"),
        (6, f"{huge_line}\n{add_typos(huge_line, 9, 0)}"),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "doc lines staying n_removed"
    )
    expected = [
        (2, "Hello, world!\n\n--\nÉtat\r", 5, 1),
        (None, "last", 2, 1),
        (3, None, 0, 0),
        (4, "", 0, 0),
    ]
    expected += [
        (5, "--", 2, 1),
        (1, "twice", 2, 1),
        (1, "twice", 2, 1),
        (6, huge_line, 2, 1),
    ]
    cleaned = drop_duplicate_lines(docs).select(
        "doc_id", "text", "n_lines", "n_removed", "lines"
    )
    assert_same_rows(cleaned, [(*row, "mine") for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(make_texts_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    assert_same_rows(line_dedup(spark, corpus), reference_dedup(corpus_texts))
