"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.queries import secret_scan
from tallyloom.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    with_secret_spans,
)
from tallyloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support.execution import get_physical_plan

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def pattern_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        build_training_samples(
            make_texts_df(spark, [(n, prose(n, 400)) for n in range(40)])
        )
    )


def scan_secrets(spark, model, texts):
    rows = (
        with_secret_spans(make_texts_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.secrets] for row in rows]


def test_pattern_spans_match_python_regex_search(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        '\U0001f600é PassWord\' :  "hunter22" and apikey=short and API_KEY=longer',
        "token=token: swallowed, toKen=notascii",
        "AKIA" + "A" * 15 + " AKIAAKIA" + "7" * 12,
        "secret=" + "0a" * 12 + " " + "f" * 23,
        "ab" * 12 + "api_key=abcdef",
        " é ".join(f"passwd={number:06d}" for number in range(3_000))
        + prose(0, 30_000)
        + "token=lastone",
    ]
    actual = scan_secrets(spark, model, texts)
    assert [
        [span for span in spans if span[0] != "random"] for spans in actual
    ] == list(map(pattern_spans, texts))


def test_model_flags_random_tokens_but_not_identifiers(spark, model):
    key = "x8Kq2LmZ9vTb4RwYc7NdQe1"
    texts = [
        f"é {key} end",
        f"token = {key}",
        "bacedi_foguha_jekilo BacediFoguhaJekilo 4000123412341234",
    ]
    assert scan_secrets(spark, model, texts) == [
        [("random", 2, 25)],
        [("assign", 0, 31)],
        [],
    ]


def test_model_classifies_held_out_samples_accurately(spark, model):
    held_out_df = build_training_samples(
        make_texts_df(spark, [(n, prose(-n, 400)) for n in range(1, 9)])
    )
    is_correct = (model.score(F.col("token")) > 1.0) == F.col("is_random")
    assert (
        held_out_df.filter(F.length("token") >= 16)
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.99
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [(None, "token=abcdef")] * 2), "secrets hash token"
    )
    invalid_samples_df = create_local_df(
        spark, [(None, True), ("abc", None)], "token string, is_random boolean"
    )
    untrained_model = RandomnessModel.fit(invalid_samples_df)
    scanned_df = with_secret_spans(docs_df, untrained_model)
    assert [
        (row.hash, [tuple(span) for span in row.secrets])
        for row in scanned_df.collect()
    ] == [("mine", [("assign", 0, 12)])] * 2
    assert not re.search("Python|Exchange", get_physical_plan(scanned_df))
    assert (
        with_secret_spans(
            docs_df.limit(0),
            RandomnessModel.fit(build_training_samples(docs_df.limit(0))),
        ).count()
        == 0
    )


def test_secret_scan_query_hashes_pattern_spans(spark, corpus, corpus_texts):
    rows = secret_scan(spark, corpus).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in pattern_spans(corpus_texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
