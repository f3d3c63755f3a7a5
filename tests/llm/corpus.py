"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.tables import DOCUMENTS
from tallyloom.session import create_local_df

COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit sich".split(),
}
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ren mal tor sin".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\x0bb\x0cc\rd e",
    "\U0001f600 naïve 漢字 \x00",
    "x" * 3_000,
]


def prose(seed: object, num_words: int, language: str = "en") -> str:
    """Generate sentences of random pseudo-words mixed with the language's stop words."""
    rng = random.Random(str(seed))
    stop_words = COMMON_WORDS[language]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(3, 4)))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def add_typos(text: str, num_typos: int, seed: object) -> str:
    """Return the text with ``num_typos`` randomly chosen words misspelt."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_typos):
        words[index] = rng.choice("bcdfghklmnpqrstvwxz") + words[index]
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (id, text, language, source) rows."""
    return create_local_df(
        spark, [(*row, row[1] and len(row[1]) or None) for row in rows], DOCUMENTS.ddl
    )


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.select(
        "*",
        *[F.lit("mine").alias(name) for name in [*names.split(), "_carried_0", "a.b"]],
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
