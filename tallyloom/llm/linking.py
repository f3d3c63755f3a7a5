"""Connected components from candidate buckets, without enumerating all pairs in a bucket.

Each member is first compared with one pivot from its bucket, which connects most of a near-duplicate cluster in linear
time. After that, only members of different components are compared, so no edge that affects the result is missed.
Only built-in Spark functions are used, and every step is materialized to shared storage.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.frames import materialize_and_release
from tallyloom.operators.joins import null_safe_join

# Large buckets are salted across tasks, with about this many members per salt.
ROWS_PER_SALT = 512
# Try up to MAX_PIVOTS pivots per bucket while the remaining comparisons per member exceed COMPARISONS_PER_MEMBER.
MAX_PIVOTS = 4
COMPARISONS_PER_MEMBER = 2_000

Test = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Matcher:
    """Materialized ``items`` (``id``, a small ``summary``, a large ``content``) and the predicates that match them.

    ``may_match`` is a prefilter on two summaries and must have no false negatives. ``matches`` is the exact check on
    two contents.
    """

    items: DataFrame
    may_match: Test
    matches: Test

    def with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        """Add ``high_<column>`` and ``low_<column>`` to pairs of ids."""
        for side in ("high", "low"):
            values = self.items.select(
                F.col("id").alias(side), F.col(column).alias(f"{side}_{column}")
            )
            pairs = pairs.join(values, side)
        return pairs

    def screened(self, pairs: DataFrame) -> DataFrame:
        is_candidate = self.may_match(F.col("high_summary"), F.col("low_summary"))
        return (
            self.with_both(pairs, "summary").filter(is_candidate).select("high", "low")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        is_match = self.matches(F.col("high_content"), F.col("low_content"))
        return self.with_both(pairs, "content").filter(is_match).select("high", "low")


def _canonical_edge(first: str, second: str) -> list[Column]:
    return [
        F.greatest(first, second).alias("high"),
        F.least(first, second).alias("low"),
    ]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.select(F.posexplode(F.array("high", "low"))).groupBy("col")
    return (
        nodes.agg(((F.min("pos") == 0) & (F.count("*") > 1)).alias("is_open"))
        .filter("is_open")
        .count()
        == 0
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    with_min_neighbour = null_safe_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min_neighbour.select(
        new_high.alias("high"), F.col("least").alias("low")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return null_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def stars(edges: DataFrame) -> DataFrame:
    """Reduce edges (``high`` > ``low``) to one edge from each node to the smallest node in its connected component.

    Uses the small-star and large-star operations of Kiveris et al. (2014), which never increase the edge count. Each
    large-star step halves the length of a chain, and two of them run per materialization.
    """
    edges = materialize_and_release(edges)
    while not _is_star_forest(edges):
        edges = materialize_and_release(
            _large_star(_large_star(_small_star(edges))).distinct()
        )
    return edges


def with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``group``, the smallest id connected to the row's ``id`` in the star forest ``components``."""
    joined = rows.join(
        components.select(F.col("high").alias("id"), F.col("low").alias("group")),
        "id",
        "left",
    )
    return joined.withColumn("group", F.coalesce("group", "id"))


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with the bucket's ``size`` and largest component, ``main``."""
    counts = members.groupBy("bucket", "group").count().groupBy("bucket")
    bucket_stats = counts.agg(
        F.max(F.struct("count", "group")).alias("largest"), F.sum("count").alias("size")
    )
    mixed_buckets = bucket_stats.filter("size > largest.count").select(
        "bucket", "size", F.col("largest.group").alias("main")
    )
    return materialize_and_release(null_safe_join(members, mixed_buckets, ["bucket"]))


def _cross_component_pairs(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return cross-component candidate pairs in each bucket. Two members of ``main`` are never joined to each other."""
    with_summary = members.join(matcher.items.select("id", "summary"), "id")
    n_salts = F.ceil(F.col("size") / ROWS_PER_SALT)
    other_columns = [
        F.col(name).alias(f"other_{name}") for name in ("id", "group", "summary")
    ]
    salted = with_summary.select(
        "bucket", F.pmod(F.xxhash64("id"), n_salts).alias("lane"), *other_columns
    )
    replicated = with_summary.filter("group != main").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        replicated.join(salted, ["bucket", "lane"])
        .filter("group != other_group AND (other_group = main OR id < other_id)")
        .filter(matcher.may_match(F.col("summary"), F.col("other_summary")))
        .select(*_canonical_edge("id", "other_id"))
        .distinct()
    )


def find_bucket_components(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the connected components of matching items that share a bucket, in the format of :func:`stars`.

    ``members`` must be materialized and have ``bucket``, ``id`` and ``rank``. The lowest-ranked member is the bucket's
    pivot, so it should be representative; the choice affects only performance.
    """
    components = members.select(*_canonical_edge("id", "id")).limit(0)
    for _ in range(MAX_PIVOTS):
        pivots = members.groupBy("bucket").agg(
            F.min(F.struct("rank", "id"))["id"].alias("leader")
        )
        non_pivots = materialize_and_release(
            null_safe_join(members, pivots, ["bucket"]).filter("id != leader")
        )
        edges = matcher.verified(
            matcher.screened(
                non_pivots.select(*_canonical_edge("id", "leader")).distinct()
            )
        )
        components = stars(components.union(edges))
        unresolved = _unresolved_members(
            with_component_id(non_pivots.drop("leader"), components)
        )
        avg_comparisons = unresolved.agg(
            F.expr("avg(IF(group = main, 0, size))")
        ).first()[0]
        if avg_comparisons is None:
            return components
        if avg_comparisons <= COMPARISONS_PER_MEMBER:
            break
        members = unresolved.select("bucket", "id", "rank")
    return stars(
        components.union(matcher.verified(_cross_component_pairs(unresolved, matcher)))
    )


def find_candidate_pairs(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return every (``high``, ``low``) pair that shares a bucket and may match, for callers that need all edges."""
    return _cross_component_pairs(
        _unresolved_members(members.withColumn("group", F.col("id"))), matcher
    )
