from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.piece_model import PieceModel, encode_texts
from tallyloom.llm.pieces import with_decoded_text, with_piece_ids
from tallyloom.llm.queries import piece_encoding
from tallyloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.llm.vocabularies import TEXTS, build_unigram_model


@given(texts=st.lists(TEXTS, max_size=5))
def test_best_path_encoding_matches_bpe_merges(piece_model, library, texts):
    assert encode_texts(piece_model, texts).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_repeated_characters_with_tied_merges_match_sentencepiece(piece_model, library):
    texts = [f"a{character * length}b" for character in " -=." for length in range(70)]
    assert encode_texts(piece_model, texts).to_pylist() == library.encode(texts)


def test_unigram_model_maximizes_total_score():
    scores = {
        "▁": -2.1,
        "a": -3.3,
        "b": -3.7,
        "c": -4.1,
        "ab": -4.9,
        "bc": -2.3,
        "▁a": -2.9,
        "abc": -9.5,
        "cab": -3.05,
    }
    model_proto = build_unigram_model(scores)
    texts = ["abc", "abcab  cabc", " a漢字b ", "", "ccabab bca"]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert encode_texts(PieceModel(model_proto), texts).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41>",
        "same",
        "same",
        prose(1, 200_000),
        "ab" * 50_000,
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in texts]), "ids result round_trip"
    )
    encoded = with_piece_ids(docs).withColumnRenamed("text", "original")
    rows = with_decoded_text(encoded).collect()
    assert [(row.ids, row.text, row.round_trip) for row in rows] == [
        (library.encode(text or ""), text or "", "mine") for text in texts
    ]
    assert with_decoded_text(with_piece_ids(docs.limit(0))).count() == 0


def test_decoding_matches_sentencepiece_for_arbitrary_ids(spark, library):
    id_lists = [
        [],
        [1, 272, 2, 272],
        [0, 272],
        [35, 272],
        [229, 133, 272, 258],
        [259, 259],
        [28705, 272],
    ]
    df = create_local_df(
        spark,
        [(ids,) for ids in [*id_lists, None, [None, -1, 10**6]]],
        "ids array<int>",
    )
    expected = [*map(library.decode, id_lists), "", library.decode([0, 0, 0])]
    assert [row.text for row in with_decoded_text(df).collect()] == expected


def test_query_matches_sentencepiece(spark, corpus, corpus_texts, library):
    result = {
        row.doc_id: (row.ids, row.round_trip)
        for row in piece_encoding(spark, corpus).collect()
    }
    assert result == {
        doc_id: (library.encode(text), True) for doc_id, text in corpus_texts.items()
    }
