"""Detect credentials in text using regex patterns and a character-level randomness model.

Two character-level Markov models are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long token is flagged when it is much more likely under the first model than under the second.
Training and scanning use only built-in Spark functions, and scanning needs no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import with_columns_no_pushdown
from tallyloom.llm.frames import (
    AliasedInput,
    nested_literal,
    let,
    to_char_class,
    cumulative_array,
)

# Span kinds, in the sort order used for spans with the same start. The last kind comes from the randomness model.
SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0123456789abcdef]{24,}"

# Characters allowed in the tokens that the randomness model scores.
TOKEN_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_ASCII_CODES = 128


def _bigram_codes(token: Column) -> Column:
    """Encode each character of an ASCII token and its predecessor (0 for the first) as one integer."""

    def encode_bigrams(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0)) * _NUM_ASCII_CODES
            + code,
        )

    return let(
        F.transform(F.split(token, ""), lambda char: F.ascii(char)), encode_bigrams
    )


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio of each ASCII character transition, in random strings versus ordinary ones."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        token: str = "token",
        label: str = "is_random",
        smoothing: float = 0.05,
    ) -> "RandomnessModel":
        """Fit the model from the bigram counts of labelled samples; only the counts are collected to the driver.

        Each Markov model is interpolated with a uniform distribution, weighted by ``smoothing``. Characters outside
        ``TOKEN_ALPHABET`` and rows with a null are ignored. With no samples, both models are equal and flag nothing.
        """
        aliased = AliasedInput(samples)
        cleaned = F.regexp_replace(
            aliased.text(token), f"[^{to_char_class(TOKEN_ALPHABET)}]", ""
        )
        bigrams_df = aliased.rows.filter(
            aliased[label].isNotNull() & (cleaned != "")
        ).select(
            aliased[label].cast("boolean").alias("is_random"),
            F.explode(_bigram_codes(cleaned)).alias("step"),
        )
        counts, totals = Counter(), Counter()
        for is_random, bigram, count in (
            bigrams_df.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random, bigram] = count
            totals[is_random, bigram // _NUM_ASCII_CODES] += count

        def transition_prob(is_random: bool, bigram: int) -> float:
            estimate = (counts[is_random, bigram] + 1 / len(TOKEN_ALPHABET)) / (
                totals[is_random, bigram // _NUM_ASCII_CODES] + 1
            )
            return (1 - smoothing) * estimate + smoothing / len(TOKEN_ALPHABET)

        return cls(
            tuple(
                round(
                    math.log2(
                        transition_prob(True, bigram) / transition_prob(False, bigram)
                    ),
                    3,
                )
                for bigram in range(_NUM_ASCII_CODES**2)
            )
        )

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a non-empty ASCII token in bits per character; positive means random."""
        lookup = nested_literal(self.log_ratios, "array<double>")
        return F.aggregate(
            _bigram_codes(token), F.lit(0.0), lambda acc, bigram: acc + lookup[bigram]
        ) / F.length(token)


def build_training_samples(
    docs: DataFrame, text: str = "text", max_documents: int = 1_000
) -> DataFrame:
    """Generate labelled samples (``token``, ``is_random``) from an unlabelled corpus.

    Ordinary samples are words from the ``max_documents`` texts with the smallest hashes, either alone or joined in
    common identifier styles. Random samples are digests of the same words in common key encodings.
    """
    aliased = AliasedInput(docs)
    texts_df = aliased.rows.select(aliased.text(text).alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )
    sampled_hashes_df = (
        texts_df.select("hash").distinct().orderBy("hash").limit(max_documents)
    )
    sampled_df = texts_df.join(F.broadcast(sampled_hashes_df), "hash", "left_semi")
    word_pairs_df = sampled_df.select(
        F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]+ [A-Za-z]+"), 0)).alias(
            "pair"
        )
    )
    pair = F.lower("pair")
    digest = F.sha2(pair, 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    checksum = F.crc32(pair).cast("string")
    ordinary_variants = [
        F.substring_index(pair, " ", 1),
        F.translate(pair, " ", "_"),
        F.translate(pair, " ", "-"),
        F.translate(pair, " ", "/"),
        F.translate(F.initcap(pair), " ", ""),
        F.translate(F.upper(pair), " ", "_"),
        F.concat(F.translate(pair, " ", "_"), F.lit("_"), F.left(checksum, F.lit(4))),
        checksum,
    ]
    random_variants = [
        digest,
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(F.translate(base64, "+/", "")),
    ]

    def build_sample(variants: list[Column], is_random: bool) -> Column:
        token = F.elt(F.pmod(F.hash(pair), len(variants)) + 1, *variants)
        return F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))

    return word_pairs_df.distinct().select(
        F.inline(
            F.array(
                build_sample(ordinary_variants, False),
                build_sample(random_variants, True),
            )
        )
    )


def _find_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy ``predicate``.

    Offsets are derived from the lengths of the matches and of the text between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = (
            (end - F.length(match)).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("kind"),
            end.alias("end"),
        )
        return F.when(predicate(match), F.struct(*fields))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches,
            cumulative_array(offset_deltas, lambda acc, delta: acc + delta),
            build_span,
        )
        return F.when(
            F.exists(matches, lambda match: predicate(match)), F.array_compact(spans)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _drop_covered_model_spans(spans: Column) -> Column:
    """Drop ``random`` spans that are contained in an earlier span. ``spans`` must be sorted."""

    def filter_covered(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["kind"] != SECRET_KINDS.index("random"))
                | (i == 0)
                | (F.get(running_max_end, i - 1) < span["end"])
            )

        return F.filter(spans, should_keep)

    return let(
        cumulative_array(spans["end"], lambda acc, end: F.greatest(acc, end)),
        filter_covered,
    )


def with_secret_spans(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_length: int = 16,
    min_bits: float = 1.0,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) with zero-based, end-exclusive code point offsets.

    ``assign`` is a whole assignment of six or more characters to a name such as ``password``, ``access`` is a cloud
    access key and ``hex`` is a long hexadecimal string. Spans of different kinds may overlap. ``random`` is a token of
    at least ``min_length`` characters that scores above ``min_bits`` and is not contained in another span.

    Each row is scanned independently, so duplicate rows get identical results and other columns have no effect. Null
    or empty text has no spans, and empty input returns an empty DataFrame.
    """
    aliased = AliasedInput(docs)
    text_col = aliased.text(text)
    token_pattern = f"[{to_char_class(TOKEN_ALPHABET)}]{{{min_length},}}={{0,2}}"

    def is_long_enough(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    candidate_spans = F.concat(
        _find_spans(text_col, "assign", ASSIGNMENT_PATTERN, is_long_enough),
        _find_spans(text_col, "access", ACCESS_KEY_PATTERN),
        _find_spans(text_col, "hex", HEX_PATTERN),
        _find_spans(
            text_col,
            "random",
            token_pattern,
            lambda match: model.score(F.rtrim(match, F.lit("="))) > min_bits,
        ),
    )
    secrets = F.transform(
        let(F.sort_array(candidate_spans), _drop_covered_model_spans), resolve_kind_name
    )
    return aliased.restore(
        with_columns_no_pushdown(aliased.rows, {"secrets": secrets}), "secrets"
    )
