from collections import Counter

import corpus_pipeline
from tallyloom.llm.frames import materialize_and_release
from tests.llm.corpus import (
    make_documents_df,
    add_typos,
    prose,
    with_conflicting_columns,
)


def run_stages(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_and_release(stage(spark, results[-1] if results else docs, ""))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_processes_previous_stage_output(spark, library):
    clean = [(n, prose(n, 200), "en", "large" if n < 64 else None) for n in range(79)]
    clean.append((None, prose("long", 20_000), None, None))
    low_quality = [
        (100, None, None, None),
        (101, "", "en", "large"),
        (102, prose(0, 200).upper(), "en", "large"),
    ]
    duplicates = [
        clean[0],
        (-1, *clean[1][1:]),
        (110, add_typos(clean[2][1], 1, 0), "en", "large"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean + low_quality + duplicates),
        "kept digest doc slot ids",
    )
    filtered, exact_deduped, near_deduped, mixed, encoded = run_stages(spark, docs)
    for rows, expected in (
        (filtered, clean + duplicates),
        (exact_deduped, clean + duplicates[2:]),
        (near_deduped, clean),
    ):
        assert Counter(tuple(row)[:4] for row in rows) == Counter(expected)
    source_counts = Counter(row.source for row in mixed)
    assert source_counts[None] == 16 and 48 <= source_counts["large"] < 64
    assert {row.doc_id: row.ids for row in encoded} == {
        row.doc_id: library.encode(row.text) for row in mixed
    }


def test_empty_input_returns_no_rows(spark):
    assert run_stages(spark, make_documents_df(spark, [])) == [[]] * 5


def test_sample_corpus_is_deduplicated_and_round_trips(spark, corpus, corpus_texts):
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert (
        len(corpus_texts) / 2
        < len({corpus_texts[row.doc_id] for row in rows})
        == len(rows)
        < len(corpus_texts)
    )
    assert all(row.round_trip for row in rows)
