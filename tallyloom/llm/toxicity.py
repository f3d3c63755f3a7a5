"""Score texts for toxicity with a string-kernel support vector machine (SVM) trained on labelled sentences.

A sentence's score is the maximum over its words, and a text's score is the maximum over its sentences, so an insult
scores the same regardless of text length. Training is therefore multiple-instance learning (Andrews et al., 2002):
every word of a clean sentence is a negative example, and a toxic sentence is represented by the words that best
explain its label. Spark finds these words and mines hard negatives; the SVM is fitted on a bounded working set.
"""

import random
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.frames import AliasedInput, materialize_and_release
from tallyloom.llm.string_kernel import WordClassifier
from tallyloom.llm.workers import SLICE_SIZE, to_list_array, map_texts, split_words

SENTENCE_END = r"[.!?]\s|\n"
# Prefix lengths used as stems. Evidence is aggregated across words that share a stem.
STEM_LENGTHS = (3, 4, 5, 6, 8)
# A word explains a toxic label if its evidence is at least this fraction of the maximum in the same text.
NEAR_BEST_RATIO = 0.7
MIN_SPACED_LETTERS = 4


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the normalized words and the index of the text each came from.

    Words are lowercased and stripped of non-letters, so "d.o.l.t" becomes "dolt". A run of single letters, as in
    "d o l t", is joined and added as an extra word.
    """
    tokens, text_indices = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL]+", ""
    )
    token_ids = tokens.indices.to_numpy()
    letter_positions = np.flatnonzero(
        pc.utf8_length(normalized).to_numpy()[token_ids] == 1
    )
    run_bounds = np.flatnonzero(
        np.diff(
            letter_positions + text_indices[letter_positions], prepend=-2, append=-2
        )
        != 1
    )
    runs = [
        letter_positions[run_bounds[i] : run_bounds[i + 1]]
        for i in np.flatnonzero(np.diff(run_bounds) >= MIN_SPACED_LETTERS)
    ]
    joined_words = pa.array(
        ["".join(normalized.take(token_ids[run]).to_pylist()) for run in runs],
        normalized.type,
    )
    vocabulary = pa.concat_arrays([normalized, joined_words]).dictionary_encode()
    token_ids = np.concatenate([token_ids, len(normalized) + np.arange(len(runs))])
    return vocabulary.take(token_ids), np.concatenate(
        [text_indices, text_indices[[run[0] for run in runs]]]
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    words, text_indices = _tokenize(texts)
    text_indices, word_ids = np.divmod(
        np.unique(text_indices << 32 | words.indices.to_numpy()), 1 << 32
    )
    return to_list_array(
        words.dictionary.take(word_ids), np.bincount(text_indices, minlength=len(texts))
    )


def _with_words(df: DataFrame, text: Column) -> DataFrame:
    words = map_texts(df.sparkSession, text, _distinct_words, "array<string>")
    return df.withColumn("words", words).withColumn(
        "words", F.array_remove("words", "")
    )


def _word_counts(bags_df: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` bags that contain each word."""
    by_word = bags_df.select("toxic", F.explode("words").alias("word")).groupBy("word")
    return materialize_and_release(
        by_word.agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )


def _find_evidence_words(bags_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return the (``bag``, ``word``) pairs that explain each toxic label.

    A word qualifies when its stem is common in toxic bags and rare in clean ones.
    """
    toxic_total, clean_total = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    clean_weight = max(1, (toxic_total or 0) / (clean_total or 1))
    stems = F.array_distinct(
        F.array(
            *[F.substring(F.concat("word", F.lit(" ")), 1, n) for n in STEM_LENGTHS]
        )
    )
    stemmed_df = counts_df.withColumn("stem", F.explode(stems))
    odds = (F.sum("toxic") + 1) / (F.sum("clean") * clean_weight + 1)
    stem_scores_df = (
        stemmed_df.groupBy("stem")
        .agg(F.log2(odds).alias("evidence"))
        .filter("evidence > 1")
    )
    word_scores_df = (
        stemmed_df.filter("toxic > 0")
        .join(stem_scores_df, "stem")
        .groupBy("word")
        .agg(F.max("evidence").alias("evidence"))
    )
    candidates_df = (
        bags_df.filter("toxic")
        .select("bag", F.explode("words").alias("word"))
        .join(word_scores_df, "word")
    )
    max_evidence = F.max("evidence").over(Window.partitionBy("bag"))
    return (
        candidates_df.withColumn("best", max_evidence)
        .filter(F.col("evidence") >= NEAR_BEST_RATIO * F.col("best"))
        .select("bag", "word")
    )


def _sample_per_label(df: DataFrame, max_per_label: int) -> DataFrame:
    """Return distinct (``key``, ``toxic``) rows for up to ``max_per_label`` of the smallest keys per label."""
    keys_df = df.groupBy("key").agg(F.max("toxic").alias("toxic"))
    toxic_df, clean_df = (
        keys_df.filter(F.col("toxic") == label).orderBy("key").limit(max_per_label)
        for label in (True, False)
    )
    return toxic_df.union(clean_df)


def label_sentences(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_documents: int = 4_000,
) -> DataFrame:
    """Derive labelled sentences (``sentence``, ``toxic``) from up to ``max_documents`` documents per label.

    All sentences of a clean document are labelled clean. For a toxic document, only sentences with a word that explains
    its label are returned, since most of the others are harmless. Null ids and labels are ignored, a document with both
    labels is treated as toxic, and identical texts are deduplicated. Documents are sampled by a hash of their ids.
    """
    aliased_docs = AliasedInput(docs)
    aliased_labels = AliasedInput(labels)
    labels_df = aliased_labels.rows.filter(
        aliased_labels[id_column].isNotNull()
    ).select(
        F.xxhash64(aliased_labels[id_column].cast("string")).alias("key"),
        aliased_labels[label].cast("boolean").alias("toxic"),
    )
    texts_df = aliased_docs.rows.select(
        F.xxhash64(aliased_docs[id_column].cast("string")).alias("key"),
        aliased_docs.text(text).alias("text"),
    )
    sampled_by_text = texts_df.join(
        F.broadcast(_sample_per_label(labels_df, max_documents)), "key"
    ).groupBy("text")
    exploded_df = sampled_by_text.agg(
        F.max("toxic").alias("toxic"), F.xxhash64("text").alias("bag")
    ).select("bag", "toxic", F.explode(F.split("text", SENTENCE_END)).alias("sentence"))
    sentences_df = materialize_and_release(_with_words(exploded_df, F.col("sentence")))
    bags_df = sentences_df.groupBy("bag", "toxic").agg(
        F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")
    )
    evidence_df = (
        _find_evidence_words(bags_df, _word_counts(bags_df))
        .groupBy("bag")
        .agg(F.collect_list("word").alias("witnesses"))
    )
    toxic_df = (
        sentences_df.filter("toxic")
        .join(evidence_df, "bag")
        .filter(F.arrays_overlap("words", "witnesses"))
    )
    return materialize_and_release(
        toxic_df.select("sentence", "toxic").union(
            sentences_df.filter("NOT toxic").select("sentence", "toxic")
        )
    )


def _insert_random_letter(word: str) -> str:
    rng = random.Random(word)
    position = rng.randrange(len(word)) + 1
    return word[:position] + rng.choice(string.ascii_lowercase) + word[position:]


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    Up to ``max_sentences`` sentences per label are used. The working set starts with the ``words_per_pass`` most
    frequent words of each class, and each later pass adds up to that many hard negatives (the highest-scoring clean
    words). Up to half of the ``landmarks`` are the most frequent toxic words; the rest are hard negatives.
    """

    max_sentences: int = 500_000
    words_per_pass: int = 3_000
    passes: int = 4
    landmarks: int = 600
    cost: float = 10.0


def fit_toxicity(
    sentences: DataFrame,
    sentence: str = "sentence",
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> WordClassifier:
    """Train a classifier on labelled sentences, ignoring null labels and deduplicating identical sentences.

    Each toxic word is augmented with a copy that has a random letter inserted. If the input is empty or no stem occurs
    in two toxic sentences, the classifier flags nothing as toxic.
    """
    aliased = AliasedInput(sentences)
    labelled_df = aliased.rows.select(
        aliased.text(sentence).alias("text"),
        aliased[label].cast("boolean").alias("toxic"),
    )
    keyed_df = labelled_df.withColumn("key", F.xxhash64("text"))
    sampled_df = (
        keyed_df.select("key", "text")
        .distinct()
        .join(_sample_per_label(keyed_df, training.max_sentences), "key")
    )
    bags_df = materialize_and_release(
        _with_words(sampled_df, F.col("text")).select(
            F.col("key").alias("bag"), "toxic", "words"
        )
    )
    counts_df = _word_counts(bags_df)

    def collect_top_words(words_df: DataFrame, sort_key: Column) -> dict[str, int]:
        top_df = (
            words_df.withColumn("by", sort_key)
            .orderBy(F.desc("by"), "word")
            .limit(training.words_per_pass)
        )
        return {row["word"]: row["count"] for row in top_df.collect()}

    toxic_counts = collect_top_words(
        _find_evidence_words(bags_df, counts_df).groupBy("word").count(), F.col("count")
    )
    if not toxic_counts:
        return WordClassifier(np.zeros(0, np.uint64), np.zeros(0), -1.0)
    positives = {
        _insert_random_letter(word): count / 4 for word, count in toxic_counts.items()
    } | toxic_counts
    clean_words_df = counts_df.filter("clean > 0").select(
        "word", F.col("clean").alias("count")
    )
    negatives = collect_top_words(clean_words_df, F.col("count"))

    def fit_classifier(hard_negatives: list[str]) -> WordClassifier:
        landmarks = [*list(toxic_counts)[: training.landmarks // 2], *hard_negatives][
            : training.landmarks
        ]
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        costs = training.cost * np.sqrt([*positives.values(), *negatives.values()])
        return WordClassifier.fit([*positives, *negatives], labels, costs, landmarks)

    model = fit_classifier(list(negatives))
    for _ in range(training.passes - 1):
        negatives |= collect_top_words(
            clean_words_df, _max_margin(clean_words_df, F.col("word"), model)
        )
        negative_words = list(negatives)
        model = fit_classifier(
            [
                negative_words[i]
                for i in np.argsort(-model.margins(negative_words), kind="stable")
            ]
        )
    return model


def _max_margin(df: DataFrame, text: Column, model: WordClassifier) -> Column:
    """Return the maximum decision value over a text's words, or negative infinity if it has none."""

    def compute_max_margins(texts: pa.Array) -> pa.Array:
        words, text_indices = _tokenize(texts)
        margins = model.margins(words.dictionary.to_numpy(zero_copy_only=False))
        max_margins = np.full(len(texts), -np.inf)
        np.maximum.at(max_margins, text_indices, margins[words.indices.to_numpy()])
        return pa.array(max_margins)

    return map_texts(
        df.sparkSession, text, compute_max_margins, "double", 4 * SLICE_SIZE
    )


def with_toxicity(
    docs: DataFrame, model: WordClassifier, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1, with 0.5 at the decision boundary) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Null or empty text scores 0. Each row is scored from its text alone and without a shuffle, so duplicate rows get
    identical results. Empty input returns an empty DataFrame.
    """
    aliased = AliasedInput(docs)
    margins_df = aliased.rows.withColumn(
        "margin", _max_margin(docs, aliased.text(text), model)
    )
    scored_df = margins_df.withColumn("score", 1 / (1 + F.exp(-4 * F.col("margin"))))
    return aliased.restore(
        scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int")),
        "score",
        "predicted",
    )
