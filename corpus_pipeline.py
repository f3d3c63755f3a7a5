"""Pipeline from raw documents to a source-mixed stream of token ids. This module belongs to ``tallyloom.llm``.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages but the last
return a subset of their input rows with every column unchanged, regardless of its name. Every stage treats null text
as empty, processes texts without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.exact_copies import drop_exact_duplicates
from tallyloom.llm.frames import materialize_and_release
from tallyloom.llm.mixing import compute_balanced_weights, mix
from tallyloom.llm.near_copies import drop_near_duplicates
from tallyloom.llm.pieces import with_piece_ids
from tallyloom.llm.quality import drop_low_quality, fit_profiles
from tallyloom.llm.tables import DOCUMENTS


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short, repetitive or atypical of their language. Duplicates are treated alike."""
    return drop_low_quality(docs, fit_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id; null ids sort lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster; null ids sort last."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources as evenly as their sizes allow, dropping excess rows. Null counts as a separate source."""
    return mix(docs, compute_balanced_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, ``n_tokens`` and a flag for whether the encoding round-trips."""
    return with_piece_ids(docs, verify=True).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs
