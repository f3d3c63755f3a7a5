import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import quality
from tallyloom.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    fit_profiles,
    jensen_shannon_distance,
    with_quality_metrics,
)
from tallyloom.llm.queries import quality_rules
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support.execution import (
    get_physical_plan,
    recorded_writes,
    get_shuffle_row_counts,
)


def plain_counts(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def reference_js_distance(left_counts, right_counts):
    p, q = (np.array(counts) / sum(counts) for counts in (left_counts, right_counts))
    return np.sqrt(
        sum(x * np.log2(2 * x / (x + y)) for x, y in [*zip(p, q), *zip(q, p)] if x) / 2
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, prose(n, 300, language), language, "web")
        for language in COMMON_WORDS
        for n in range(15)
    ]
    return fit_profiles(
        make_documents_df(spark, [*rows, (99, prose(0, 300), "rare", "web")]),
        common_words=10,
    )


def test_profiles_contain_common_words_for_languages_with_enough_documents(profiles):
    assert {profile.language: set(profile.words) for profile in profiles} == {
        language: set(words) for language, words in COMMON_WORDS.items()
    }


def test_profiles_support_long_common_words_and_empty_word_lists(spark):
    def make_digit_suffixed_text(seed):
        return " ".join(f"{word}1" for word in prose(seed, 200).split())

    rows = [
        (n, prose(n, 200).replace(" the ", " kuitenkin kuitenkin "), "long", None)
        for n in range(12)
    ]
    rows += [(n, make_digit_suffixed_text(n), "numbered", None) for n in range(12)]
    fitted_profiles = fit_profiles(make_documents_df(spark, rows), common_words=1)
    assert {profile.language: profile.words for profile in fitted_profiles} == {
        "long": ["kuitenkin"],
        "numbered": [],
    }
    # The last text is synthetic and deliberately corrupted.
    texts = [
        make_digit_suffixed_text(20),
        f"kuitenkin {make_digit_suffixed_text(21)}",
        make_digit_suffixed_text(22).upper(),
    ]
    metrics_df = with_quality_metrics(
        make_documents_df(
            spark, [(n, text, "numbered", None) for n, text in enumerate(texts)]
        ),
        fitted_profiles,
    )
    actual = metrics_df.orderBy("doc_id").select("profile_language", "kept").collect()
    assert actual == [("numbered", True), ("numbered", True), ("numbered", False)]


def test_fit_profiles_does_not_shuffle_full_vocabulary(spark):
    texts = [prose(n, 3_000) for n in range(60)]
    with recorded_writes() as writes:
        fit_profiles(
            make_documents_df(
                spark, [(n, text, "en", None) for n, text in enumerate(texts)]
            ).coalesce(2)
        )
    vocabulary = {word for text in texts for word in words_of(text)}
    assert (
        0
        < sum(count for write in writes for count in get_shuffle_row_counts(write))
        < len(vocabulary) / 10
    )


@pytest.mark.parametrize("buckets", [1, 2048])
def test_common_words_are_exact_for_any_word_length_and_bucket_count(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(quality, "WORD_BUCKETS", buckets, raising=False)
    # All texts are synthetic.
    corpus = {
        "mixed": [
            prose(1, 300).replace(" the ", "\tkuitenkin\x0bkuitenkin\n"),
            "uncounted " * 49,
            *EDGE_CASE_TEXTS,
        ],
        "tied": ["zz yy xx " * 20 + "alphabetical " * 20],
        "flat": [" ".join(word for word in prose(2, 400).split() if len(word) > 5)],
        "unlettered": [
            "12345 often, " * 30 + "\u6f22\u5b57 " + "na\u00efvet\u00e9 " * 2
        ],
        None: [prose(3, 100)],
    }
    rows = [
        (None, text, language, None)
        for language, texts in corpus.items()
        for text in texts * 2
    ]
    fitted_profiles = fit_profiles(
        make_documents_df(spark, rows), common_words=3, min_documents=2
    )
    assert [profile.language for profile in fitted_profiles] == [
        "flat",
        "mixed",
        "tied",
        "unlettered",
    ]
    for profile in fitted_profiles:
        word_counts = Counter(
            word
            for words in map(words_of, corpus[profile.language])
            if len(words) >= 50
            for word in words
        )
        expected = sorted(
            filter(str.isalpha, word_counts),
            key=lambda word: (-word_counts[word], word),
        )[:3]
        assert (profile.words, profile.shares) == (
            expected,
            [word_counts[word] / word_counts.total() for word in expected],
        )


def test_counts_match_python_reference(spark, profiles):
    repeated_passage = prose(3, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b",
        "x <y>\n \nx <y>\n \nx <y>\r\n#",
        f"{repeated_passage} {prose(4, 50)} {repeated_passage}",
    ]
    texts.append(prose(1, 40_000) + "\n" + prose(1, 100))
    metrics_df = with_quality_metrics(
        make_documents_df(
            spark, [(n, text, "en", None) for n, text in enumerate(texts)]
        ),
        profiles,
    )
    actual = (
        metrics_df.orderBy("doc_id").select(*COUNT_COLUMNS, "base_failed").collect()
    )
    assert list(map(tuple, actual)) == list(map(plain_counts, texts))
    assert not re.search("Python|Exchange", get_physical_plan(metrics_df))


def test_jensen_shannon_distance_matches_reference(spark, profiles):
    pairs = [([1, 0], [0, 2]), ([3, 1, 0], [3, 1, 0]), ([5, 1, 0, 2], [1, 1, 1, 0])]
    actual = (
        spark.range(1)
        .select(
            [
                jensen_shannon_distance(F.lit(left), F.lit(right))
                for left, right in pairs
            ]
        )
        .first()
    )
    assert list(actual) == pytest.approx(
        [reference_js_distance(*pair) for pair in pairs]
    )
    text = prose(77, 200)
    english_profile = profiles[1]
    counts = [words_of(text).count(word) for word in english_profile.words]
    expected = reference_js_distance(
        [*counts, 200 - sum(counts)],
        [*english_profile.shares, 1 - sum(english_profile.shares)],
    )
    metrics_df = with_quality_metrics(
        make_documents_df(spark, [(1, text, "en", None)]), profiles
    )
    assert metrics_df.first().word_distance == pytest.approx(expected)


def test_drop_low_quality_keeps_prose_and_removes_corrupted_text(spark, profiles):
    # The low-quality texts are deliberately corrupted prose.
    text = prose(50, 600)
    keywords = " ".join(word for word in text.split() if len(word) > 5)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        text.replace(" ", " | "),
        keywords,
        None,
        "too short",
    ]
    rows = [
        (1, text, "en"),
        (1, text, "en"),
        (None, text, None),
        (2, text, "de"),
        (3, keywords, "unprofiled"),
    ]
    rows += [(9, bad_text, "en") for bad_text in low_quality_texts]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(*row, None) for row in rows]),
        "words kept n_words profile",
    )
    filtered_df = drop_low_quality(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.kept) for row in filtered_df.collect()) == {
        (1, "mine"): 2,
        (None, "mine"): 1,
        (2, "mine"): 1,
        (3, "mine"): 1,
    }


def test_only_base_rules_apply_without_profiles(spark):
    assert fit_profiles(make_documents_df(spark, [])) == []
    docs_df = make_documents_df(
        spark, [(1, prose(1, 60).upper(), None, None), (2, "short", "en", None)]
    )
    assert [row.doc_id for row in drop_low_quality(docs_df, []).collect()] == [1]


def test_quality_rules_query_matches_reference_counts_and_labels(
    spark, corpus, corpus_texts
):
    rows_by_id = {row.doc_id: row for row in quality_rules(spark, corpus).collect()}
    assert {doc_id: tuple(row[1:7]) for doc_id, row in rows_by_id.items()} == {
        k: plain_counts(t) for k, t in corpus_texts.items()
    }
    all_labels = spark.read.parquet(f"{corpus}/labels.parquet").collect()
    labels = [label for label in all_labels if not rows_by_id[label.doc_id].base_failed]
    assert (
        np.mean([rows_by_id[label.doc_id].kept == label.quality for label in labels])
        >= 0.95
    )
