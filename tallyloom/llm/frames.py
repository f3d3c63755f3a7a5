"""DataFrame and column helpers shared by the corpus operators. None of them runs Python on an executor."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Size of the filter in ``bloom_prefilter``: at most this many 16-byte rows are broadcast.
BLOOM_FILTER_WORDS = 1 << 17


class AliasedInput:
    """An operator's input with its columns renamed to internal aliases, so intermediate columns cannot collide."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.rows = df.toDF(*[f"_carried_{index}" for index in range(len(self._names))])

    def private(self, name: str) -> str:
        """Return the alias of input column ``name`` in ``rows``."""
        if name not in self._names:
            raise ValueError(f"no column {name!r} among {self._names}")
        return self.rows.columns[self._names.index(name)]

    def __getitem__(self, name: str) -> Column:
        return F.col(self.private(name))

    def text(self, name: str) -> Column:
        """Return the column cast to string, with null replaced by the empty string."""
        return F.coalesce(self[name].cast("string"), F.lit(""))

    def identity(self, id_column: str, text: str) -> Column:
        """Build a join key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
        doc_id = self[id_column]
        return F.struct(
            doc_id.isNull().alias("no_id"),
            doc_id.alias("id"),
            F.xxhash64(self.text(text)).alias("text_hash"),
        )

    def others(self, *names: str) -> list[Column]:
        """Return all columns except ``names``."""
        return [
            F.col(alias)
            for name, alias in zip(self._names, self.rows.columns)
            if name not in names
        ]

    def restore(
        self, df: DataFrame, *added: str, without: str | None = None
    ) -> DataFrame:
        """Select the input columns under their original names, then ``added``, which replace same-named inputs."""
        replaced = {name.lower() for name in added}
        aliases = [
            (name, alias)
            for name, alias in zip(self._names, self.rows.columns)
            if name != without
        ]
        return df.select(
            *[
                F.col(alias).alias(name)
                for name, alias in aliases
                if name.lower() not in replaced
            ],
            *added,
        )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files immediately, so they do not accumulate across chained steps."""
    conf = df.sparkSession.conf
    previous = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous)


def to_char_class(characters: Iterable[str]) -> str:
    """Build the body of a regex character class, listing each character individually.

    Java matches listed Latin-1 characters with a lookup table, but tests ranges sequentially.
    """
    return "".join(c if c.isalnum() else f"\\x{ord(c):02x}" for c in characters)


def nested_literal(value: object, ddl: str) -> Column:
    """Build a nested literal, such as a small model, in a single JVM call."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once, even if ``body`` references it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_array(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so the scan runs over about sqrt(n) chunks of about sqrt(n) elements each.
    """

    def scan(array: Column, initial: Column) -> Column:
        def step(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(array, F.array(initial), step)

    def scan_chunks(chunks: Column) -> Column:
        prefixes = scan(
            F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)),
            F.lit(0),
        )
        scans = F.zip_with(
            chunks,
            prefixes,
            lambda chunk, prefix: F.slice(scan(chunk, prefix), 2, F.array_size(chunk)),
        )
        return F.flatten(F.array_compact(scans))

    def split_into_chunks(array: Column) -> Column:
        chunk_size = F.sqrt(F.size(array)).cast("int") + 16
        return F.transform(
            F.sequence(F.lit(0), F.size(array), chunk_size),
            lambda start: F.slice(array, start + 1, chunk_size),
        )

    return let(let(values, split_into_chunks), scan_chunks)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``keys_df``, plus some false positives, without shuffling ``df``.

    Use this fixed-size Bloom filter ahead of an exact join on wide rows. The false positive rate grows with
    the number of distinct keys in ``keys_df``.
    """
    key_hash = F.xxhash64(*keys)
    word = F.pmod(key_hash, BLOOM_FILTER_WORDS)
    bit = F.shiftrightunsigned(key_hash, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bloom_filter = keys_df.groupBy(word.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word == F.col("_word")) & (F.getbit("_bits", bit) == 1),
        "left_semi",
    )
