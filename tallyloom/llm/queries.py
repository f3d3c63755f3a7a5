"""Queries that run each corpus operator on its full input table with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.exact_copies import find_exact_duplicates
from tallyloom.llm.fuzzy_lines import drop_duplicate_lines
from tallyloom.llm.main_text import extract_main_text
from tallyloom.llm.mixing import compute_balanced_weights, with_schedule
from tallyloom.llm.near_copies import find_near_duplicates
from tallyloom.llm.pieces import with_piece_ids
from tallyloom.llm.quality import fit_profiles, with_quality_metrics
from tallyloom.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    with_secret_spans,
)
from tallyloom.llm.tables import DOCUMENTS, LABELS, PAGES
from tallyloom.llm.token_counts import with_token_counts
from tallyloom.llm.toxicity import fit_toxicity, label_sentences, with_toxicity

CONTEXT_TOKENS = 4096
NUM_FOLDS = 5

# DuckDB equivalent of ``exact_dedup``.
EXACT_COPIES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts per kind and a digest of pattern matches."""
    docs = DOCUMENTS.read(spark, source)
    scanned_df = with_secret_spans(
        docs, RandomnessModel.fit(build_training_samples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    pattern_kinds = ("assign", "access", "hex")
    return scanned_df.select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans("random"),
    )


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return, for each document, the id retained from its exact-duplicate group and the size of that group."""
    return find_exact_duplicates(DOCUMENTS.read(spark, source))


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using language profiles fitted on the full corpus."""
    docs = DOCUMENTS.read(spark, source).select("doc_id", "text", "lang")
    return with_quality_metrics(docs, fit_profiles(docs)).drop("text", "lang")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's position in a mixing schedule that weights sources as evenly as their sizes allow."""
    docs = DOCUMENTS.read(spark, source).select("doc_id", "text", "source")
    return with_schedule(docs, compute_balanced_weights(docs)).drop("text")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold (20% of ids)."""
    docs = DOCUMENTS.read(spark, source).select("doc_id", "text")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )
    model = fit_toxicity(
        label_sentences(docs, LABELS.read(spark, source).filter(~held_out))
    )
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def piece_encoding(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = DOCUMENTS.read(spark, source).select("doc_id", "text")
    return with_piece_ids(docs, model_path, verify=True).drop("text")


def token_counts(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context window, and how many chars fit."""
    docs = DOCUMENTS.read(spark, source).select("doc_id", "text")
    return with_token_counts(docs, [CONTEXT_TOKENS], model_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        F.col("fitting_chars")[0].alias("fitting_chars"),
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return drop_duplicate_lines(DOCUMENTS.read(spark, source).select("doc_id", "text"))


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return extract_main_text(PAGES.read(spark, source))


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking pairs with 5-word-shingle Jaccard similarity >= 0.8."""
    return find_near_duplicates(DOCUMENTS.read(spark, source))
