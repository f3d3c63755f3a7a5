"""Exact Jaccard similarity join on word shingles, using parity sketches.

Matching sets differ in few shingles, so their sketches differ in at most k blocks. By the pigeonhole principle, any
k + 1 blocks include a shared one. Each set therefore joins on only its k + 1 rarest blocks per size band (prefix
filtering), which keeps boilerplate out of the join. Candidates are prefiltered by the Hamming distance of a short
sketch and verified on their shingles. Identical sets are deduplicated first, and only candidate texts are shuffled.

Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than the shingle width yields a
single shingle of all its words. A text that is null or has no words yields no shingles and matches nothing. Shingles
are compared by 64-bit hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.frames import AliasedInput, bloom_prefilter, materialize_and_release
from tallyloom.llm.linking import (
    Matcher,
    find_bucket_components,
    find_candidate_pairs,
    with_component_id,
)
from tallyloom.llm.parity_sketch import SHORT_SKETCH_BITS, SKETCH_TYPE, Sketcher
from tallyloom.llm.workers import map_texts
from tallyloom.operators.joins import null_safe_join


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right)).cast("bigint")


class _SketchJoin:
    """Stages shared by all variants of the similarity join.

    ``sketches`` has one row per input row. ``sets`` has one row per distinct shingle set, identified by the smallest
    ``id`` among its sketches.
    """

    def __init__(self, docs: DataFrame, id_column: str, text: str, sketcher: Sketcher):
        self.given = AliasedInput(docs)
        self.sketcher = sketcher
        self.text = self.given.text(text)
        self.rows = self.given.rows.withColumn(
            "doc", self.given.identity(id_column, text)
        )
        sketch = map_texts(docs.sparkSession, self.text, sketcher.sketches, SKETCH_TYPE)
        with_ids = self.rows.select(
            "doc", F.monotonically_increasing_id().alias("id"), sketch.alias("sketch")
        )
        self.sketches = materialize_and_release(
            with_ids.select("doc", "id", "sketch.*")
        )
        by_digest = self.sketches.filter("size > 0").groupBy(
            "digest", F.col("bands.tolerance").alias("tolerances")
        )
        self.sets = materialize_and_release(
            by_digest.agg(F.min("id").alias("id"), F.min("doc").alias("first"))
        )
        self.members = self._rarest_blocks(self._crowded_sketches())
        self.matcher = Matcher(self._candidates(), self._may_match, self._matches)

    def _crowded_sketches(self) -> DataFrame:
        """Return the sketches that may have a match, pruning those with more unique blocks than their tolerance."""
        owner = F.xxhash64("digest", "place")
        bands = self.sketches.select(
            "id", "digest", F.posexplode("bands").alias("place", "band")
        )
        blocks = bands.select(owner.alias("owner"), "band").select(
            "owner", F.explode("band.keys").alias("key")
        )
        owners = blocks.groupBy("key").agg(
            F.min("owner").alias("owner"), F.max("owner").alias("last")
        )
        unique_counts = owners.filter("owner = last").groupBy("owner").count()
        tolerances = self.sets.select(
            "id", "digest", F.posexplode("tolerances").alias("place", "tolerance")
        )
        with_counts = tolerances.withColumn("owner", owner).join(
            unique_counts, "owner", "left"
        )
        candidates = materialize_and_release(
            with_counts.filter("coalesce(count, 0) <= tolerance").select("id", "place")
        )
        return bloom_prefilter(bands, candidates, "id", "place").join(
            candidates, ["id", "place"]
        )

    @staticmethod
    def _rarest_blocks(sketches: DataFrame) -> DataFrame:
        """Select each sketch's rarest blocks as join buckets. Unique blocks rank first but need no bucket."""
        blocks = sketches.select(
            "id",
            "place",
            "band.tolerance",
            F.size("band.keys").alias("blocks"),
            F.col("band.keys").alias("bucket"),
        ).withColumn("bucket", F.explode("bucket"))
        shared_blocks = null_safe_join(
            blocks, blocks.groupBy("bucket").count().filter("count > 1"), ["bucket"]
        )
        rarity_window = Window.partitionBy("id", "place").orderBy("count", "bucket")
        full_window = rarity_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = shared_blocks.withColumns(
            {
                "rank": F.col("blocks") - F.count("*").over(full_window),
                "order": F.row_number().over(rarity_window),
            }
        )
        return materialize_and_release(
            ranked.filter("rank + order <= tolerance + 1").select(
                "bucket", "id", "rank"
            )
        )

    def _candidates(self) -> DataFrame:
        candidate_sketches = self.sketches.join(
            self.members.select("id").distinct(), "id"
        )
        summaries = materialize_and_release(
            candidate_sketches.select(
                "id", "doc", F.struct("size", "bits").alias("summary")
            )
        )
        texts = (
            bloom_prefilter(self.rows, summaries, "doc")
            .select("doc", self.text.alias("text"))
            .dropDuplicates(["doc"])
        )
        shingles = map_texts(
            summaries.sparkSession,
            F.col("text"),
            self.sketcher.shingles,
            "array<bigint>",
        )
        return materialize_and_release(
            texts.join(summaries, "doc").select(
                "id", "summary", shingles.alias("content")
            )
        )

    def _may_match(self, left: Column, right: Column) -> Column:
        hamming_distance = sum(
            F.bit_count(left["bits"][i].bitwiseXOR(right["bits"][i]))
            for i in range(SHORT_SKETCH_BITS // 64)
        )
        percent = self.sketcher.percent
        max_scaled_distance = (left["size"] + right["size"]) * (100 - percent)
        return (
            F.abs(left["size"] - right["size"]) * (100 + percent) <= max_scaled_distance
        ) & (hamming_distance * (100 + percent) <= max_scaled_distance)

    def _matches(self, left: Column, right: Column) -> Column:
        percent = self.sketcher.percent
        return (100 + percent) * _intersection_size(left, right) >= percent * (
            F.size(left).cast("bigint") + F.size(right)
        )

    def grouped_sets(self) -> DataFrame:
        """Return each set's ``digest`` and ``first`` document, plus ``head``, the first document in its component."""
        components = with_component_id(
            self.sets, find_bucket_components(self.members, self.matcher)
        )
        return null_safe_join(
            components,
            components.groupBy("group").agg(F.min("first").alias("head")),
            ["group"],
        )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Return each input row's id, ``n_shingles``, and ``component_id``, the smallest id in its connected component.

    Two documents match when their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``;
    the threshold is inclusive. A text without words forms its own component. Duplicate rows get the same result, and
    rows that share only an id are separate documents. ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input gives empty output.
    """
    join = _SketchJoin(docs, id_column, text, Sketcher(width, percent))
    return join.sketches.join(
        join.grouped_sets().select("digest", "head"), "digest", "left"
    ).select(
        F.col("doc.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("head", "doc")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of :func:`find_near_duplicates`.

    Ties on id and text are broken by the remaining columns. Rows without words are always kept.
    """
    join = _SketchJoin(docs, id_column, text, Sketcher(width, percent))
    representatives = (
        join.grouped_sets().filter("first = head").select(F.col("head").alias("doc"))
    )
    has_words = join.text.rlike(r"\S")
    tie_breaker = F.struct(*join.given.others(text)).cast("string")
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy(tie_breaker))
    distinct_docs = (
        join.rows.filter(has_words).withColumn("place", row_number).filter("place = 1")
    )
    deduplicated = distinct_docs.join(representatives, "doc", "left_semi").drop("place")
    return join.given.restore(deduplicated.unionByName(join.rows.filter(~has_words)))


def find_similar_pairs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Return every matching pair of distinct shingle sets as ``left_id``, ``right_id`` and ``jaccard``.

    Each set is identified by the smallest id among its documents. A dense component has quadratically many pairs, so
    prefer :func:`find_near_duplicates` when only the components are needed. Edge cases are handled the same way.
    """
    join = _SketchJoin(docs, id_column, text, Sketcher(width, percent))
    high = F.col("high_content")
    low = F.col("low_content")
    pairs = join.matcher.with_both(
        find_candidate_pairs(join.members, join.matcher), "content"
    )
    jaccard = _intersection_size(high, low) / (
        F.size(high) + F.size(low) - _intersection_size(high, low)
    )
    pairs = pairs.filter(join.matcher.matches(high, low)).select(
        "high", "low", jaccard.alias("jaccard")
    )
    for side in ("high", "low"):
        pairs = pairs.join(
            join.sets.select(
                F.col("id").alias(side), F.col("first").alias(f"{side}_doc")
            ),
            side,
        )
    left = F.least("high_doc", "low_doc")
    right = F.greatest("high_doc", "low_doc")
    return pairs.select(
        left["id"].alias("left_id"), right["id"].alias("right_id"), "jaccard"
    )
