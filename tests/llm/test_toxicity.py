"""Tests for toxicity scoring. The insulting sentences and their obfuscated spellings are synthetic."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.queries import toxicity_scores
from tallyloom.llm.string_kernel import (
    GAP_DECAY,
    MAX_SKIPPED,
    SUBSEQUENCE_LENGTHS,
    Landmarks,
)
from tallyloom.llm.tables import LABELS
from tallyloom.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    label_sentences,
    with_toxicity,
)
from tallyloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

INSULTS = ["blockhead", "nitwit", "dimwit", "scoundrel"]


def reference_kernel(left, right):
    def compute_subsequence_weights(word):
        padded, subsequences = f"<{word}>", []
        for length in SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(padded)), length):
                if (skipped := indices[-1] - indices[0] + 1 - length) <= MAX_SKIPPED:
                    subsequences.append(
                        (
                            "".join(padded[index] for index in indices),
                            GAP_DECAY**skipped,
                        )
                    )
        norm = np.linalg.norm([weight for _, weight in subsequences])
        totals = Counter()
        for subsequence, weight in subsequences:
            totals[subsequence] += weight / norm
        return totals

    right_weights = compute_subsequence_weights(right)
    return sum(
        weight * right_weights[subsequence]
        for subsequence, weight in compute_subsequence_weights(left).items()
    )


def test_kernel_and_feature_dot_products_match_reference():
    landmark_words = ["nitwit", "dimwit", "banana", "é"]
    words = ["nitxwit", "bandana", "", "a", "é", "zzz"]
    landmarks = Landmarks(landmark_words)
    expected = np.array(
        [
            [reference_kernel(word, landmark) for landmark in landmark_words]
            for word in words
        ]
    )
    assert landmarks.kernel(words) == pytest.approx(expected, abs=1e-5)
    assert landmarks.features(words) @ landmarks.features(
        landmark_words
    ).T == pytest.approx(expected, abs=1e-4)


@pytest.fixture(scope="module")
def sentences(spark):
    rows = [
        (
            n,
            (
                f"{prose(n, 60)} The {INSULTS[n % 4]} {prose(-n, 30)}"
                if n < 40
                else prose(n, 90)
            ),
        )
        for n in range(160)
    ]
    labels = [(n, int(n < 40)) for n in range(160)] + [
        (0, 0),
        (None, 1),
        (50, None),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [*rows, rows[0], (None, "stray"), (998, None)]),
        "key toxic",
    )
    return label_sentences(docs_df, create_local_df(spark, labels, LABELS.ddl))


@pytest.fixture(scope="module")
def model(sentences):
    return fit_toxicity(
        sentences, training=TrainingConfig(words_per_pass=500, passes=2, landmarks=100)
    )


def test_labels_only_insulting_sentences_as_toxic(sentences):
    toxic_sentences = [row.sentence for row in sentences.filter("toxic").collect()]
    assert len(toxic_sentences) == 40 and all(
        any(insult in sentence for insult in INSULTS) for sentence in toxic_sentences
    )


def test_flags_obfuscated_insults_at_any_position_but_not_clean_text(spark, model):
    obfuscated_insults = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "d i m w i t",
        "blockxhead",
        "scouundrel",
        "dim7wit",
        "bloockheead",
    ]
    toxic_texts = [
        f"{prose(word, 40)} {word} {prose(0, 10)}" for word in obfuscated_insults
    ] + [f"{prose(1, 100_000)} nitwit"]
    clean_texts = [
        *[prose(seed, 300) for seed in range(1_000, 1_030)],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in toxic_texts + clean_texts]),
        "score margin",
    )
    rows = with_toxicity(docs_df, model).collect()
    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= row.score <= 1 and row.margin == "mine" for row in rows)
    assert {row.score for row in rows if not row.text} == {0.0}


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs_df = make_texts_df(spark, [(1, "nitwit")])
    untrained_model = fit_toxicity(
        label_sentences(docs_df.limit(0), create_local_df(spark, [], LABELS.ddl))
    )
    assert [
        row.predicted for row in with_toxicity(docs_df, untrained_model).collect()
    ] == [0]
    assert with_toxicity(docs_df.limit(0), untrained_model).count() == 0


def test_toxicity_query_is_accurate_on_held_out_documents(spark, larger_source):
    held_out_df = (
        toxicity_scores(spark, larger_source)
        .filter("held_out")
        .join(LABELS.read(spark, larger_source), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.08
