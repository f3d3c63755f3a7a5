import string
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.near_copies import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tallyloom.llm.parity_sketch import Sketcher
from tallyloom.llm.queries import jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_typos,
    prose,
    reference_connected_components,
    make_texts_df,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_shingles(text, width=5):
    words = words_of((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(texts, width=5, percent=80):
    shingles = {doc_id: extract_shingles(text, width) for doc_id, text in texts.items()}
    for left, right in combinations(sorted(shingles), 2):
        intersection = len(shingles[left] & shingles[right])
        union = len(shingles[left]) + len(shingles[right]) - intersection
        if intersection and 100 * intersection >= percent * union:
            yield left, right, intersection / union


def reference_components(texts):
    component_ids = reference_connected_components(
        texts, [edge[:2] for edge in all_links(texts)]
    )
    return [
        (doc_id, len(extract_shingles(text)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.fixture(scope="module")
def tricky_texts():
    """Return texts covering a dense cluster, a chain, boilerplate, threshold ties and sizes around a band boundary."""
    original = prose("dense", 150)
    boilerplate = prose("notice", 40)
    texts = [add_typos(original, 1 + seed % 5, seed) for seed in range(60)]
    texts += [make_numbered_words(start, start + 104) for start in range(0, 100, 10)]
    texts += [f"{boilerplate} {prose(seed, 1 + seed)}" for seed in range(25)]
    texts += [
        make_numbered_words(1_000, 1_004 + size)
        for size in (4, 5, 79, 80, 100, 240, 300, 376)
    ]
    return dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, "ONE", "É", "é", "a b c d", "A  b\nc d", "a b c"]
        )
    )


@given(st.integers(1, 1_200), st.data(), st.sampled_from([60, 80, 95, 100]))
def test_similar_sets_share_a_blocking_key_in_any_subset_larger_than_tolerance(
    size, data, percent
):
    max_difference = size * (100 - percent) // percent
    offset = data.draw(st.integers(0, max_difference))
    texts = [
        make_numbered_words(0, size + offset),
        make_numbered_words(offset, size + max_difference),
    ]
    left, right = Sketcher(1, percent).sketches(pa.array(texts)).to_pylist()
    assert (
        sum(((a ^ b) % 2**64).bit_count() for a, b in zip(left["bits"], right["bits"]))
        <= max_difference
    )

    def bands_match(left_band, right_band):
        num_shared = len(set(left_band["keys"]) & set(right_band["keys"]))
        return num_shared > 0 and all(
            len(band["keys"]) - num_shared <= band["tolerance"]
            for band in (left_band, right_band)
        )

    assert any(
        bands_match(left_band, right_band)
        for left_band in left["bands"]
        for right_band in right["bands"]
    )


def test_components_match_brute_force(spark, tricky_texts):
    assert_same_rows(
        find_near_duplicates(make_texts_df(spark, tricky_texts.items())),
        reference_components(tricky_texts),
    )


def test_pairs_match_brute_force_with_custom_width_and_threshold(spark, tricky_texts):
    first_by_shingles = {
        frozenset(extract_shingles(text, 3)): (doc_id, text)
        for doc_id, text in reversed(tricky_texts.items())
    }
    result = find_similar_pairs(
        make_texts_df(spark, tricky_texts.items()), width=3, percent=70
    )
    assert_same_rows(result, all_links(dict(first_by_shingles.values()), 3, 70))


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    long_text = prose("long", 60_000)
    short_text = prose("short", 30)
    rows = [
        (None, long_text),
        (7, add_typos(long_text, 50, 0)),
        (3, short_text),
        (3, short_text),
        (3, "other"),
        (None, "alone"),
    ]
    rows += [(5, ""), (5, "")]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "doc id place sketch component_id"
    )
    components = find_near_duplicates(docs).select("doc_id", "component_id")
    assert_same_rows(
        components,
        [(None, 7), (7, 7), (3, 3), (3, 3), (3, 3), (None, None), (5, 5), (5, 5)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_texts_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    assert_same_rows(jaccard_join(spark, corpus), reference_components(corpus_texts))
