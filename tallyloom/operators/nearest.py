"""k-nearest-neighbour search using equi-joins instead of a cross join.

Points are sorted along a Z-order curve and split into small leaf blocks, which are grouped into a tree of
bounding boxes. Each query gets an initial search radius from the points adjacent to it on the curve, then
descends the tree, pruning boxes outside the radius and tightening it at each level. Blocks are split by
row position rather than by value, so they stay small however the points cluster.

A category mismatch adds a fixed distance, so categories are searched in tiers. Each point is indexed under its own
category and a wildcard. A query searches its own category, category 0 and the wildcard, skipping any tier whose fixed
distance exceeds its radius. The result is exact for any data. With a handful of numeric axes, each query needs only a
few hundred distance computations, however sparse the categories are.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import named
from tallyloom.operators.joins import hint_merge_join
from tallyloom.operators.ordering import with_running_count
from tallyloom.session import materialize, get_shuffle_partitions

POINTS_PER_BLOCK = 32
BOXES_PER_PARENT = 32
# A tree level is broadcast only if it holds at most this many child boxes.
MAX_BROADCAST_BOXES = 100_000
# The Z-order curve covers this many scale units around each centre. Points outside are clamped but still found.
CURVE_SEARCH_RADIUS = 8
# Each tiered column doubles the index size. Further columns count towards distances but are not used for pruning.
MAX_TIERED_SLOTS = 3
_WILDCARD = -1
_NEIGHBOR_COLUMNS = ("point_id", "point_value", "squared")
_TIER_DISTANCE = "if(tier{n} = slot{n}, 0, int(slot{n} > 0) + int(tier{n} != 0))"


@dataclass(frozen=True)
class FeatureSpace:
    """Euclidean space over scaled numeric features and one-hot encoded categorical features.

    ``axes`` maps each numeric column to its centre and scale. ``slots`` names the integer columns that hold
    category indices, where 0 is the reference category and has no indicator. Two different categories
    therefore add 2 to a squared distance, or 1 if either is category 0.
    """

    axes: Mapping[str, tuple[float, float]]
    slots: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """Internal names of the coordinate columns, used during a search to avoid name collisions."""
        return [f"slot{n}" for n in range(len(self.slots))] + [
            f"axis{n}" for n in range(len(self.axes))
        ]

    @property
    def tiers(self) -> list[str]:
        """For each tiered slot, the name of the column with the category a row is indexed or searched under."""
        return [f"tier{n}" for n in range(min(len(self.slots), MAX_TIERED_SLOTS))]

    def in_tiers(self, df: DataFrame, *extra_categories: int) -> DataFrame:
        """Explode each row into every combination of its own and ``extra_categories``, hashing each as ``shelf``."""
        for n, tier in enumerate(self.tiers):
            df = df.withColumn(
                tier,
                F.explode(
                    F.array_distinct(F.array(f"slot{n}", *map(F.lit, extra_categories)))
                ),
            )
        return df.withColumn(
            "shelf",
            F.xxhash64(F.lit(0), *[F.col(tier).cast("bigint") for tier in self.tiers]),
        )

    def coordinates(self) -> list[Column]:
        source_cols = [
            *map(named, self.slots),
            *[named(axis).cast("double") for axis in self.axes],
        ]
        return [col.alias(name) for col, name in zip(source_cols, self.columns)]

    def with_curve(self, df: DataFrame) -> DataFrame:
        """Add ``curve``, the Z-order (Morton) code of the row's grid cell. Close codes indicate nearby rows."""
        num_axes = len(self.axes)
        bits_per_axis = min(62 // max(num_axes, 1), 20)
        cells, terms = {}, ["0L"]
        for n, (centre, scale) in enumerate(self.axes.values()):
            normalized = (F.col(f"axis{n}") - centre) / (
                2 * CURVE_SEARCH_RADIUS * scale
            ) + 0.5
            cells[f"cell{n}"] = (
                F.least(F.greatest(normalized, F.lit(0)), F.lit(1))
                * (2**bits_per_axis - 1)
            ).cast("bigint")
            shifted_bits = [
                f"shiftleft(cell{n} & {1 << bit}, {bit * (num_axes - 1) + n})"
                for bit in range(bits_per_axis)
            ]
            terms.append(f"({' | '.join(shifted_bits)})")
        return (
            df.withColumns(cells)
            .withColumn("curve", F.expr(" | ".join(terms)))
            .drop(*cells)
        )

    def to_point(self) -> Column:
        """Return the squared distance from a row to its struct column ``point``."""
        slot_distance = (
            "if(point.slot{n} = slot{n}, 0, int(slot{n} > 0) + int(point.slot{n} > 0))"
        )
        return self._squared(
            "point.{x} - {x}", tiered=slot_distance, untiered=slot_distance
        )

    def to_tier(self) -> Column:
        """Return the squared distance contributed by the row's tier."""
        return self._squared("0D", _TIER_DISTANCE, untiered="0")

    def to_nearest_corner(self, stretch: float) -> Column:
        """Return a lower bound on the squared distance to the tier's own points in the box from ``low`` to ``high``.

        The difference along each axis is multiplied by ``stretch``.
        """
        axis_diff = "greatest(low.{x} - {x}, {x} - high.{x}, 0D)" + f" * {stretch}D"
        may_contain_tier = F.col("shelf").between(
            F.col("low.shelf"), F.col("high.shelf")
        )
        return F.when(
            may_contain_tier, self._squared(axis_diff, _TIER_DISTANCE, untiered="0")
        ).otherwise(math.inf)

    def to_farthest_corner(self) -> Column:
        """Return an upper bound on the squared distance to any point in the box from ``low`` to ``high``."""
        tiered = f"if(shelf = low.shelf AND shelf = high.shelf, {_TIER_DISTANCE}, 2)"
        return self._squared(
            "greatest({x} - low.{x}, high.{x} - {x})", tiered, untiered="2"
        )

    def _squared(self, axis_diff: str, tiered: str, untiered: str) -> Column:
        """Build a squared distance from SQL templates for each axis's difference and each slot's contribution.

        Differences are scaled after subtracting, so equal differences tie exactly. The point distance and both
        bounds use the same operations, so floating-point error cannot put a point outside the bounds of its box.
        """
        scales = [scale for _, scale in self.axes.values()]
        axis_terms = [
            f"pow(({axis_diff}) * {1 / scale}D, 2)".format(x=f"axis{n}")
            for n, scale in enumerate(scales)
        ]
        slot_terms = [
            (tiered if n < len(self.tiers) else untiered).format(n=n)
            for n in range(len(self.slots))
        ]
        return F.expr(
            f"({' + '.join(axis_terms) or '0D'}) + ({' + '.join(slot_terms) or '0'})"
        )


def find_nearest_neighbors(
    points: DataFrame,
    queries: DataFrame,
    space: FeatureSpace,
    k: int,
    slack: float = 0.0,
) -> DataFrame:
    """Return ``query_id``, ``point_id``, ``point_value`` and ``distance`` for each query's ``k`` nearest points.

    ``points`` needs a unique ``point_id`` and a pass-through ``point_value``, and ``queries`` a unique ``query_id``.
    Both need the feature columns of ``space``, finite and non-null. Ties are broken by the lower ``point_id``.

    With ``slack`` above 0 the search is approximate and visits fewer boxes: each returned point is then at
    most ``1 + slack`` times as far away as the true neighbour of the same rank.
    """
    if k < 1 or slack < 0:
        raise ValueError(
            f"k must be at least 1 and slack at least 0, not {k} and {slack}"
        )
    # An approximate search does not need a tight initial radius, so it starts from one block per tier.
    blocks, block_count, assigned_queries = _build_leaf_blocks(
        points, queries, space, k, reach=0 if slack else POINTS_PER_BLOCK // 4
    )
    initial_neighbors = _top_k_neighbors(
        _candidates(
            assigned_queries.withColumn("box", F.explode("homes")), blocks, space
        ),
        k,
    )
    neighbor_list = F.collect_list(F.struct(*_NEIGHBOR_COLUMNS)).alias("best")
    radii = initial_neighbors.groupBy("query_id").agg(
        F.max("squared").alias("radius"), neighbor_list
    )
    seeded_queries = materialize(
        assigned_queries.join(hint_merge_join(radii), "query_id")
    )

    levels = _build_tree_levels(blocks, block_count, space)
    root = F.expr(f"homes[0] DIV {BOXES_PER_PARENT ** len(levels)}")
    searches = space.in_tiers(
        _repartition_queries(seeded_queries.drop("best")), 0, _WILDCARD
    ).filter(space.to_tier() <= F.col("radius"))
    searches = searches.withColumns({"box": root, "enclosed": F.lit(False)})
    for height, level in reversed(list(enumerate(levels))):
        can_broadcast = block_count <= MAX_BROADCAST_BOXES * BOXES_PER_PARENT**height
        searches = _descend_level(
            searches,
            F.broadcast(level) if can_broadcast else hint_merge_join(level),
            space,
            slack,
        )
    unvisited = searches.filter("NOT array_contains(homes, box)")
    new_candidates = _candidates(
        unvisited, blocks, space, "point.shelf = shelf OR enclosed"
    ).filter("squared <= radius")
    nearest = _top_k_neighbors(
        seeded_queries.select("query_id", F.inline("best")).union(
            new_candidates.select("query_id", *_NEIGHBOR_COLUMNS)
        ),
        k,
    )
    return nearest.select(
        "query_id", "point_id", "point_value", F.sqrt("squared").alias("distance")
    )


def _repartition_queries(queries: DataFrame) -> DataFrame:
    """Repartition by ``query_id`` before the rows fan out, so AQE does not coalesce them while they are still few."""
    return queries.repartition(get_shuffle_partitions(queries.sparkSession), "query_id")


def _build_leaf_blocks(
    points: DataFrame, queries: DataFrame, space: FeatureSpace, k: int, reach: int
) -> tuple[DataFrame, int, DataFrame]:
    """Return the leaf blocks with their points and bounds, the block count, and the queries.

    Each query gets a ``homes`` array of its initial blocks: those within ``reach`` positions of it on the curve.
    """
    point_coords = points.select("point_id", "point_value", *space.coordinates())
    # Among points with identical coordinates only the first k can be neighbours, as they tie in every search.
    # Spark also applies this limit before the shuffle, so a large set of duplicates never ends up in one task.
    coords_window = Window.partitionBy(*space.columns).orderBy("point_id")
    eligible_points = (
        point_coords.withColumn("copy", F.row_number().over(coords_window))
        .filter(F.col("copy") <= k)
        .drop("copy")
    )
    combined_df = eligible_points.unionByName(
        queries.select("query_id", *space.coordinates()), allowMissingColumns=True
    )
    is_point = F.col("point_id").isNotNull()
    order = [
        "shelf",
        "curve",
        *space.columns[len(space.slots) :],
        "point_id",
        "query_id",
    ]
    z_order_df = materialize(space.with_curve(combined_df))
    numbered_df = materialize(
        with_running_count(
            space.in_tiers(z_order_df, _WILDCARD), order, is_point, "place"
        )
    )

    # A block is large enough to hold k distinct points even if it spans all tiers.
    block_size = max(POINTS_PER_BLOCK, k << len(space.tiers))
    block_count = max(
        (z_order_df.filter(is_point).count() << len(space.tiers)) // block_size, 1
    )

    def get_block_id(offset: int) -> Column:
        # The last block takes the remainder, so every block has at least k points unless there are fewer in total.
        return F.expr(
            f"least(greatest(place - 1 + {offset}, 0) DIV {block_size}, {block_count - 1})"
        )

    point_list = F.collect_list(
        F.struct("point_id", "point_value", "shelf", *space.columns)
    ).alias("points")
    blocks = (
        numbered_df.filter(is_point)
        .groupBy(get_block_id(0).alias("box"))
        .agg(point_list, *_bounding_box(space))
    )
    adjacent_block_ids = F.array(get_block_id(-reach), get_block_id(reach))
    initial_block_ids = F.array_distinct(
        F.flatten(F.collect_list(adjacent_block_ids))
    ).alias("homes")
    assigned_queries = (
        _repartition_queries(numbered_df.filter(~is_point))
        .groupBy("query_id", *space.columns)
        .agg(initial_block_ids)
    )
    return materialize(blocks), block_count, assigned_queries


def _bounding_box(
    space: FeatureSpace, low_prefix: str = "", high_prefix: str = ""
) -> list[Column]:
    """Return aggregates for a group's bounding box. The prefixes select each input row's own low and high corners."""
    names = ["shelf", *space.columns[len(space.slots) :]]
    return [
        F.struct(*[F.min(f"{low_prefix}{name}").alias(name) for name in names]).alias(
            "low"
        ),
        F.struct(*[F.max(f"{high_prefix}{name}").alias(name) for name in names]).alias(
            "high"
        ),
    ]


def _build_tree_levels(
    blocks: DataFrame, block_count: int, space: FeatureSpace
) -> list[DataFrame]:
    """Build the tree levels above the leaf blocks, up to the root. Each row is a ``box`` with its ``children``."""
    agg_exprs = [
        F.collect_list(F.struct("box", "low", "high")).alias("children"),
        *_bounding_box(space, "low.", "high."),
    ]
    levels, current_level = [], blocks
    while BOXES_PER_PARENT ** len(levels) < block_count:
        parents = current_level.groupBy(
            F.expr(f"box DIV {BOXES_PER_PARENT}").alias("parent")
        ).agg(*agg_exprs)
        current_level = materialize(parents.withColumnRenamed("parent", "box"))
        levels.append(current_level)
    return levels


def _descend_level(
    searches: DataFrame, level: DataFrame, space: FeatureSpace, slack: float
) -> DataFrame:
    """Expand each candidate box into its children, tighten the search radius and prune the children outside it."""
    children_df = (
        searches.join(level.select("box", "children"), "box")
        .drop("box")
        .select("*", F.inline("children"))
    )
    lower_bound = space.to_nearest_corner(stretch=1 + slack)
    upper_bound = space.to_farthest_corner()
    bounds_df = children_df.select(
        *searches.columns, lower_bound.alias("near"), upper_bound.alias("far")
    )
    # Keep the box that set the radius, so that an approximate search still finds k points within it.
    is_within_radius = (F.col("near") <= F.col("radius")) | (
        F.col("enclosed") & F.lit(slack > 0)
    )
    # Every box holds at least k points, so no neighbour lies beyond the farthest corner of any box.
    new_radius = F.least("radius", F.min("far").over(Window.partitionBy("query_id")))
    return (
        bounds_df.filter(is_within_radius)
        .withColumn("radius", new_radius)
        .withColumn("enclosed", F.col("far") <= F.col("radius"))
        .filter(is_within_radius)
        .drop("near", "far")
    )


def _candidates(
    searches: DataFrame, blocks: DataFrame, space: FeatureSpace, condition: str = "true"
) -> DataFrame:
    """Return the points in each candidate block that satisfy ``condition``, with their ``squared`` distance."""
    joined_df = searches.join(hint_merge_join(blocks.select("box", "points")), "box")
    joined_df = joined_df.withColumn("point", F.explode("points")).filter(condition)
    return joined_df.select(
        *searches.columns,
        "point.point_id",
        "point.point_value",
        space.to_point().alias("squared"),
    )


def _top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` closest points, deduplicating points found in several tiers."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("squared", "point_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .dropDuplicates(["query_id", "point_id"])
    )
