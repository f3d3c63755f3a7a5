"""Filter out documents that are too short, too repetitive, or statistically unlike prose in their language.

Each document's character-class and common-word histograms are compared with a language profile using Jensen-Shannon
distance. Only built-in Spark functions are used, and scoring requires no shuffle.
"""

import math
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import with_columns_no_pushdown
from tallyloom.llm.frames import (
    AliasedInput,
    nested_literal,
    let,
    to_char_class,
    materialize_and_release,
)

SYMBOLS = "#*$%&|<>"
# The character histogram has bins for whitespace, lowercase letters, each of these classes, and everything else.
CHARACTER_CLASSES = (SYMBOLS, ".,;:", r"\p{Lu}", "!?", r"\p{N}", r"\p{L}\p{M}")
_LOWERCASE_AND_SPACE = " \n" + "".join(
    letter for letter in map(chr, range(256)) if unicodedata.category(letter) == "Ll"
)
_RARE_WHITESPACE = r"[\t\x0B\f\r]"

# Frequent words tend to be short, so longer ones are first counted by hash bucket. These only affect performance.
SHORT_WORD_LENGTH = 4
WORD_BUCKETS = 2048
_NO_BUCKET = -1

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILES_TYPE = "array<struct<language:string, characters:array<double>, words:array<string>, shares:array<double>>>"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character-class distribution, and its common words with their relative frequencies."""

    language: str
    characters: Sequence[float]
    words: Sequence[str]
    shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances range from 0 to 1.

    A distance check is skipped when the sample is smaller than ``min_histogram_characters`` or
    ``min_histogram_words``. Otherwise its threshold is relaxed to allow for sampling noise at the document's length.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.17
    max_word_distance: float = 0.25
    min_histogram_characters: int = 100
    min_histogram_words: int = 100


def _split_on_whitespace(text: Column, has_rare_whitespace: Column) -> Column:
    """Split the text on each whitespace character. Consecutive whitespace produces empty tokens."""
    normalized = F.when(
        has_rare_whitespace, F.regexp_replace(text, _RARE_WHITESPACE, " ")
    ).otherwise(text)
    return F.split(F.replace(normalized, F.lit("\n"), F.lit(" ")), " ")


def _with_words_and_characters(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``words``, ``word_chars``, ``n_symbols`` and the histogram ``characters``."""
    # Prose is mostly lowercase letters and spaces, so strip those first and count the other classes in the remainder.
    stripped_df = with_columns_no_pushdown(
        rows,
        {
            "rest": F.regexp_replace(
                text, f"[{to_char_class(_LOWERCASE_AND_SPACE)}]+", ""
            )
        },
    )
    tokens = _split_on_whitespace(text, F.col("rest").rlike(_RARE_WHITESPACE))
    tokenized_df = with_columns_no_pushdown(
        stripped_df, {"pieces": tokens, "length": F.length(text)}
    )

    def remaining_lengths(remainder: Column, classes: Sequence[str]) -> Column:
        """Return the remaining string length after removing each character class in turn."""
        stripped = F.regexp_replace(remainder, f"[{classes[0]}]+", "")
        if len(classes) == 1:
            return F.array(F.length(stripped))
        return let(
            stripped,
            lambda s: F.array_prepend(remaining_lengths(s, classes[1:]), F.length(s)),
        )

    whitespace_count = F.size("pieces") - 1
    lengths = remaining_lengths(F.col("rest"), [r"\p{Ll}\s", *CHARACTER_CLASSES])
    histogram = let(
        F.concat(F.array("length", F.col("length") - whitespace_count), lengths),
        lambda remaining: F.transform(
            remaining,
            lambda length, i: length - F.coalesce(F.get(remaining, i + 1), F.lit(0)),
        ),
    )
    histogram_df = with_columns_no_pushdown(
        tokenized_df, {"words": F.array_remove("pieces", ""), "characters": histogram}
    )
    char_counts = F.col("characters")
    return histogram_df.withColumns(
        {"word_chars": F.col("length") - char_counts[0], "n_symbols": char_counts[2]}
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) of two histograms with the same bins, or null if either is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        let(first, _normalize_counts),
        let(second, _normalize_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _with_bucket(items_df: DataFrame) -> DataFrame:
    """Add a hash ``bucket`` for each ``item`` that is a long word. Other items get ``_NO_BUCKET``."""
    item = F.col("item")
    is_long_word = (F.length(item) > SHORT_WORD_LENGTH) & ~item.contains(" ")
    return items_df.withColumn(
        "bucket",
        F.when(is_long_word, F.pmod(F.hash(item), WORD_BUCKETS)).otherwise(_NO_BUCKET),
    )


def _top_items_per_language(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent alphabetic items per language in the array column ``common``."""
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "item")
    )
    ranked_df = counts.filter(F.col("item").rlike(r"^[\p{L}\p{M}]+$")).withColumn(
        "rank", rank
    )
    return (
        ranked_df.filter(F.col("rank") <= top_n)
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "item", "count"))).alias(
                "common"
            )
        )
    )


def _count_long_words(
    labeled_df: DataFrame,
    text: Column,
    min_words: int,
    buckets_df: DataFrame,
    min_counts: Mapping[str, int],
) -> DataFrame:
    """Return exact counts for the words in buckets that reach their language's threshold in ``min_counts``."""
    words = F.array_remove(_split_on_whitespace(text, text.rlike(_RARE_WHITESPACE)), "")
    tokenized_df = with_columns_no_pushdown(
        labeled_df.filter(F.col("language").isin(*min_counts)), {"words": words}
    )
    items_df = tokenized_df.filter(F.size("words") >= min_words).select(
        "language", F.explode("words").alias("item")
    )
    # Safe to broadcast: at most WORD_BUCKETS rows per profile, regardless of corpus size.
    frequent_buckets_df = buckets_df.filter(
        F.col("count")
        >= nested_literal(min_counts, "map<string, bigint>")[F.col("language")]
    )
    candidates_df = _with_bucket(items_df).join(
        F.broadcast(frequent_buckets_df), ["language", "bucket"], "semi"
    )
    return candidates_df.groupBy("language", "item").count()


def fit_profiles(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    common_words: int = 20,
    min_words: int = 50,
    min_documents: int = 10,
    max_languages: int = 1_000,
) -> list[LanguageProfile]:
    """Fit a profile for each language that has at least ``min_documents`` documents of ``min_words`` or more words.

    All qualifying documents are used, and those with a null language are ignored. Character frequencies are medians
    across documents, so they are robust to a minority of outliers. Common words are the most frequent alphabetic
    words, with ties broken alphabetically; a language may have none. Raises ``ValueError`` if there are more than
    ``max_languages`` profiles, because profiles are embedded in the query plan.

    Long words make up most of a vocabulary, so they are aggregated by hash bucket instead of shuffled individually. A
    bucket's count is an upper bound on the count of each of its words, so a language is rescanned only if a bucket
    could contain a common word, and only the words in such buckets are counted.
    """
    aliased = AliasedInput(docs)
    labeled_df = aliased.rows.withColumn(
        "language", aliased[language].cast("string")
    ).filter("language IS NOT NULL")
    eligible_df = _with_words_and_characters(labeled_df, aliased.text(text)).filter(
        F.size("words") >= min_words
    )
    # Quantize frequencies to thousandths, so one pass yields both word counts and compact input for exact medians.
    frequencies = _normalize_counts(F.col("characters"))
    levels = F.transform(
        frequencies, lambda frequency, i: F.concat_ws(" ", i, F.ceil(frequency * 1000))
    )
    quantized_df = with_columns_no_pushdown(eligible_df, {"levels": levels})
    items_df = quantized_df.select(
        "language", F.explode(F.concat("words", "levels")).alias("item")
    )
    is_level = F.col("item").contains(" ")
    is_bucket = F.col("bucket") != _NO_BUCKET
    bucketed_df = _with_bucket(items_df).withColumn(
        "item", F.when(is_bucket, "").otherwise(F.col("item"))
    )
    counts_df = materialize_and_release(
        bucketed_df.groupBy("language", "item", "bucket").count()
    )

    bin_index, level = (
        F.substring_index("item", " ", side).cast("int") for side in (1, -1)
    )
    medians_df = (
        counts_df.filter(is_level)
        .groupBy("language", bin_index.alias("place"))
        .agg(
            (F.percentile(level, 0.5, F.col("count")) / 1000).alias("share"),
            F.sum("count").alias("documents"),
        )
    )
    characters_df = (
        medians_df.filter(F.col("documents") >= min_documents)
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "share")))["share"].alias(
                "characters"
            )
        )
    )
    totals_df = (
        counts_df.filter(~is_level)
        .groupBy("language")
        .agg(
            F.sum("count").alias("total"),
            F.max(F.when(is_bucket, F.col("count")).otherwise(0)).alias(
                "fullest_bucket"
            ),
        )
    )
    profiles_df = characters_df.join(totals_df, "language").join(
        _top_items_per_language(counts_df, common_words), "language", "left"
    )
    cutoff_count = F.coalesce(F.get("common", common_words - 1)["count"], F.lit(1))
    profile_rows = (
        profiles_df.withColumn("needed", cutoff_count)
        .orderBy("language")
        .take(max_languages + 1)
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"column {language} names more than {max_languages} languages")

    top_words = {row.language: row.common or [] for row in profile_rows}
    if min_counts := {
        row.language: row.needed
        for row in profile_rows
        if row.fullest_bucket >= row.needed
    }:
        long_words_df = _count_long_words(
            labeled_df,
            aliased.text(text),
            min_words,
            counts_df.filter(is_bucket),
            min_counts,
        )
        short_words_df = counts_df.filter(F.col("language").isin(*min_counts)).drop(
            "bucket"
        )
        top_words.update(
            _top_items_per_language(
                short_words_df.unionByName(long_words_df), common_words
            ).collect()
        )
    return [
        LanguageProfile(
            row.language,
            row.characters,
            [word for _, word, _ in top_words[row.language]],
            [count / row.total for _, _, count in top_words[row.language]],
        )
        for row in profile_rows
    ]


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Sorted hashes identify candidate duplicate trigrams; only those are compared as text."""
    words = F.col("words")
    position_mask = F.lit((1 << 32) - 1)

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)]

    def find_duplicates(
        sorted_entries: Column, key: Callable[[Column], Column]
    ) -> Column:
        def matches_neighbor(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i + 1))) | (
                key(entry) == key(F.get(sorted_entries, i - 1))
            )

        return F.filter(sorted_entries, matches_neighbor)

    def resolve_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    # The last two trigrams are incomplete, so they never match another trigram.
    hashed_df = with_columns_no_pushdown(
        rows, {"hashes": F.sort_array(F.transform(words, pack_hash_and_position))}
    )
    candidates = F.transform(
        find_duplicates(F.col("hashes"), lambda packed: F.shiftright(packed, 32)),
        resolve_trigram,
    )
    duplicates = let(
        F.sort_array(candidates),
        lambda entries: find_duplicates(entries, lambda entry: entry["text"]),
    )
    positions = F.flatten(
        F.transform(
            duplicates["start"], lambda start: F.array(start, start + 1, start + 2)
        )
    )
    return hashed_df.withColumn("n_repeat_words", F.size(F.array_distinct(positions)))


def _with_profile_distances(
    rows: DataFrame, declared_language: Column, profiles: Sequence[LanguageProfile]
) -> DataFrame:
    """Add the best-matching ``profile`` and the character and word distances from it.

    The best match has the most distinct common words present in the document. Ties go to the declared language.
    """
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    candidates = nested_literal(
        [asdict(profile) for profile in profiles], _PROFILES_TYPE
    )
    matched_words = F.col("common")
    profile = F.col("profile")

    def select_best_profile(distinct_words: Column) -> Column:
        def ranking_key(candidate: Column) -> Column:
            overlap = F.size(F.array_intersect(candidate["words"], distinct_words))
            is_declared = candidate["language"].eqNullSafe(declared_language)
            # Prioritize a declared language with no common words; otherwise a single foreign word would outrank it.
            has_priority = is_declared & (F.size(candidate["words"]) == 0)
            return F.struct(
                has_priority, overlap, is_declared, candidate.alias("profile")
            )

        return F.array_max(F.transform(candidates, ranking_key))["profile"]

    def count_profile_words(delimited: Column) -> Column:
        def count_word(word: Column) -> Column:
            stripped = F.replace(delimited, F.concat(F.lit("<"), word, F.lit(">")))
            return (F.octet_length(delimited) - F.octet_length(stripped)) / (
                F.octet_length(word) + 2
            )

        return F.transform(profile["words"], count_word)

    def append_other_bin(counts: Column, total: Column) -> Column:
        return let(
            counts,
            lambda bins: F.array_append(
                bins, F.greatest(total - _array_sum(bins), F.lit(0.0))
            ),
        )

    is_scorable = declared_language.isNull() | declared_language.isin(
        [profile.language for profile in profiles]
    )
    common_words_df = with_columns_no_pushdown(
        rows, {"common": F.filter("words", lambda word: word.isin(vocabulary))}
    )
    matched_df = with_columns_no_pushdown(
        common_words_df,
        {
            "profile": F.when(
                is_scorable, let(F.array_distinct(matched_words), select_best_profile)
            )
        },
    )
    counts = let(
        F.concat(F.lit("<"), F.concat_ws("><", matched_words), F.lit(">")),
        count_profile_words,
    )
    return with_columns_no_pushdown(
        matched_df,
        {
            "character_distance": jensen_shannon_distance(
                F.col("characters"), profile["characters"]
            ),
            "word_distance": jensen_shannon_distance(
                append_other_bin(counts, F.col("n_words")),
                append_other_bin(profile["shares"], F.lit(1)),
            ),
        },
    )


def _exceeds_distance_limit(
    distance_col: str, limit: float, num_bins: Column, size: Column, min_size: int
) -> Column:
    """Return whether the distance exceeds ``limit`` after allowing for sampling noise. False below ``min_size``.

    Noise alone gives a squared distance of about ``num_bins / (8 ln 2 size)``; twice that is added to ``limit**2``.
    """
    max_squared_distance = limit**2 + F.try_divide(num_bins, 4 * math.log(2) * size)
    return F.coalesce(
        (size >= min_size) & (F.col(distance_col) ** 2 > max_squared_distance),
        F.lit(False),
    )


def with_quality_metrics(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    text: str = "text",
    language: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add each document's quality counts, its distances from a language profile, and the ``kept`` flag.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    trigrams that occur more than once). ``base_failed`` flags documents with too few words or too many repeated words.
    Other documents are kept unless ``character_distance`` or ``word_distance`` from ``profile_language`` is too large.

    A null or incorrect language label is tolerated because the best-matching profile is used. If the declared language
    has no profile, the distances are null and only the base rules apply. Null or empty text gets zero counts and is
    rejected. Rows are scored independently, so duplicate rows get identical results. Empty input produces empty output.
    """
    aliased = AliasedInput(docs)
    text_col = aliased.text(text)
    non_blank_lines = F.filter(F.split(text_col, "\n"), lambda line: line.rlike(r"\S"))
    metrics_df = _with_repeated_words(
        _with_words_and_characters(aliased.rows, text_col)
    ).withColumns(
        {
            "n_words": F.size("words"),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
        }
    )
    metrics_df = metrics_df.withColumns(
        {name: F.col(name).cast("bigint") for name in COUNT_COLUMNS}
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    is_character_outlier = _exceeds_distance_limit(
        "character_distance",
        rules.max_character_distance,
        F.size("characters"),
        _array_sum(F.col("characters")),
        rules.min_histogram_characters,
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance",
        rules.max_word_distance,
        F.size("profile.words"),
        n_words,
        rules.min_histogram_words,
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~(base_failed | is_character_outlier | is_word_outlier),
        "profile_language": F.col("profile.language"),
    }
    scored_df = with_columns_no_pushdown(
        _with_profile_distances(metrics_df, aliased[language].cast("string"), profiles),
        result_columns,
    )
    return aliased.restore(
        scored_df,
        *COUNT_COLUMNS,
        *result_columns,
        "character_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    text: str = "text",
    language: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that :func:`with_quality_metrics` flags as ``kept``, with the input schema unchanged."""
    aliased = AliasedInput(docs)
    scored_df = with_quality_metrics(
        aliased.rows, profiles, aliased.private(text), aliased.private(language), rules
    )
    return aliased.restore(scored_df.filter("kept"))
