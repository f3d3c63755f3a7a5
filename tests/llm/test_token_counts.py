import pytest
from hypothesis import given
from pyspark.sql import functions as F

from tallyloom.llm.queries import token_counts
from tallyloom.llm.token_counts import (
    longest_prefix_within,
    compute_prefix_counts,
    truncate_to_budget,
    with_prefix_counts,
    with_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.llm.vocabularies import TEXTS, build_unigram_model


def count_prefix_tokens(tokenizer, text):
    return [len(tokenizer.encode(text[:length])) for length in range(len(text) + 1)]


@given(first=TEXTS, second=TEXTS)
def test_prefix_counts_match_reference_tokenizer(piece_model, library, first, second):
    prefix_counts = compute_prefix_counts(piece_model, [first, second])
    assert [counts.tolist() for counts in prefix_counts] == [
        count_prefix_tokens(library, text) for text in (first, second)
    ]


def test_selects_longest_prefix_within_token_budget(spark, library):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "internationalization of the thing",
        prose(1, 30),
        prose(1, 30),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in texts]), "result n_tokens"
    )
    prefix_counts = [count_prefix_tokens(library, text or "") for text in texts]
    budgets = [0, 1, 5, 1_000]
    max_lengths = [
        [
            max(n for n, count in enumerate(counts) if count <= budget)
            for budget in budgets
        ]
        for counts in prefix_counts
    ]
    counted_rows = with_token_counts(docs_df, budgets).collect()
    assert [(row.n_tokens, row.fitting_chars) for row in counted_rows] == [
        (counts[-1], lengths) for counts, lengths in zip(prefix_counts, max_lengths)
    ]
    prefix_df = with_prefix_counts(docs_df).select(
        "prefix_counts", longest_prefix_within(F.col("prefix_counts"), 5)
    )
    assert list(map(tuple, prefix_df.collect())) == [
        (counts, lengths[2]) for counts, lengths in zip(prefix_counts, max_lengths)
    ]
    truncated_rows = truncate_to_budget(docs_df, 5).collect()
    assert [(row.text, row.n_tokens) for row in truncated_rows] == [
        (text and text[: lengths[2]], "mine")
        for text, lengths in zip(texts, max_lengths)
    ]


def test_handles_very_long_text_and_empty_input(spark, library):
    text = prose(2, 300_000)
    docs_df = make_texts_df(spark, [(1, text)])
    assert [row.n_tokens for row in with_token_counts(docs_df).collect()] == [
        len(library.encode(text))
    ]
    assert with_token_counts(docs_df.limit(0)).count() == 0


def test_rejects_model_that_drops_whitespace(spark, tmp_path):
    path = tmp_path / "tiny.model"
    path.write_bytes(build_unigram_model({"▁": -1.5, "a": -2.5}))
    with pytest.raises(ValueError, match="drops white space"):
        with_token_counts(make_texts_df(spark, []), model_path=str(path))


def test_token_counts_query_matches_reference_tokenizer(
    spark, corpus, corpus_texts, library
):
    counts = {
        doc_id: (len(text.encode()), len(library.encode(text)))
        for doc_id, text in corpus_texts.items()
    }
    actual = {
        row.doc_id: (row.n_bytes, row.n_tokens, row.over_limit)
        for row in token_counts(spark, corpus).collect()
    }
    assert actual == {
        doc_id: (n_bytes, n_tokens, n_tokens > 4096)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    }
