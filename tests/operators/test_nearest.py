import numpy as np
import pytest

from tallyloom.operators import nearest
from tallyloom.operators.nearest import FeatureSpace, find_nearest_neighbors
from tallyloom.session import create_local_df
from tests.support.execution import (
    get_physical_plan,
    recorded_writes,
    get_broadcast_row_counts,
)

# The second feature name deliberately collides with a column that the search uses internally.
FEATURE_SPACE = FeatureSpace({"x": (0.0, 2.0), "radius": (10.0, 0.5)}, ["kind"])


def generate_points(count: int, seed: int) -> list[tuple]:
    """Generate (kind, x, y) rows: a third are identical, a third lie on a grid to create ties, and a few are outliers."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        kind, (x, y) = int(rng.geometric(0.4)) - 1, rng.normal((0, 10), (6, 2)).tolist()
        outlier_scale = 1000 if i % 100 == 2 else 1
        rows.append(
            [(1, 0.0, 10.0), (kind, x // 1, y // 1), (kind, x * outlier_scale, y)][
                i % 3
            ]
        )
    return rows


def compute_pairwise_distances(points: list[tuple], queries: list[tuple]) -> np.ndarray:
    """Return the query-by-point Euclidean distance matrix, using explicit one-hot encoding for the category."""
    num_categories = 1 + max(row[0] for row in points + queries)
    point_vectors, query_vectors = (
        np.array(
            [[x / 2, y / 0.5, *np.eye(num_categories)[kind, 1:]] for kind, x, y in rows]
        )
        for rows in (points, queries)
    )
    squared_diffs = ((point_vectors - query) ** 2 for query in query_vectors)
    # Sum the one-hot terms separately so that they stay exact and rounding does not break true ties.
    return np.sqrt(
        [terms[:, :2].sum(axis=1) + terms[:, 2:].sum(axis=1) for terms in squared_diffs]
    )


def search(spark, points, queries, k, slack=0.0):
    feature_schema = "kind int, x double, radius double"
    point_rows = [(n, -n, *row) for n, row in enumerate(points)]
    neighbors_df = find_nearest_neighbors(
        create_local_df(
            spark, point_rows, f"point_id bigint, point_value int, {feature_schema}"
        ),
        create_local_df(
            spark,
            [(n, *row) for n, row in enumerate(queries)],
            f"query_id bigint, {feature_schema}",
        ),
        FEATURE_SPACE,
        k,
        slack,
    )
    assert "NestedLoop" not in get_physical_plan(
        neighbors_df
    ) and "Cartesian" not in get_physical_plan(neighbors_df)
    neighbors_pdf = neighbors_df.toPandas().sort_values(
        ["query_id", "distance", "point_id"]
    )
    assert (neighbors_pdf.point_value == -neighbors_pdf.point_id).all()
    return [
        neighbors_pdf[name].to_numpy().reshape(len(queries), -1)
        for name in ("point_id", "distance")
    ]


@pytest.mark.parametrize(("point_count", "k"), [(3000, 5), (300, 40), (3, 5)])
def test_exact_search_matches_brute_force(spark, point_count, k):
    points = generate_points(point_count, seed=1)
    queries = generate_points(400, seed=2)
    ids, distances = search(spark, points, queries, k)
    all_distances = compute_pairwise_distances(points, queries)
    assert (ids == np.argsort(all_distances, axis=1, kind="stable")[:, :k]).all()
    assert distances == pytest.approx(np.sort(all_distances, axis=1)[:, :k])


def test_approximate_search_stays_within_error_bound(spark):
    points = generate_points(3000, seed=3)
    queries = generate_points(400, seed=4)
    _, distances = search(spark, points, queries, k=5, slack=2.0)
    assert (
        distances
        <= 3 * np.sort(compute_pairwise_distances(points, queries), axis=1)[:, :5]
        + 1e-12
    ).all()


@pytest.mark.parametrize(
    ("areas", "items"), [(200, 50), (1, 1)], ids=["sparse", "dense"]
)
def test_exact_search_prunes_candidates_and_approximate_search_prunes_more(
    spark, monkeypatch, areas, items
):
    axes = {f"x{n}": (0.0, 1.0) for n in range(4)}
    category_exprs = [
        f"pmod(hash(id, 8), {areas}) AS area",
        f"pmod(hash(id, 9), {items}) AS item",
    ]
    df = spark.range(20_300).selectExpr(
        "id",
        *category_exprs,
        *[f"hash(id, '{axis}') / 1.24e9 AS {axis}" for axis in axes],
    )
    points_df = df.where("id < 20000").selectExpr(
        "*", "id AS point_id", "0 AS point_value"
    )
    queries_df = df.where("id >= 20000").withColumnRenamed("id", "query_id")
    candidate_dfs = []
    original_candidates = nearest._candidates
    monkeypatch.setattr(
        nearest,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[-1],
    )

    def search_and_count_candidates(slack):
        neighbors_pdf = find_nearest_neighbors(
            points_df, queries_df, FeatureSpace(axes, ["area", "item"]), 5, slack
        ).toPandas()
        return (
            set(zip(neighbors_pdf.query_id, neighbors_pdf.point_id)),
            (candidate_dfs.pop().count() + candidate_dfs.pop().count()) / 300,
        )

    data, expected = df.toPandas().to_numpy(), set()
    for query in data[20_000:]:
        category_indices = data[:20_000, 1:3]
        one_hot_mismatches = (
            (category_indices != query[1:3])
            * (1 * (category_indices > 0) + (query[1:3] > 0))
        ).sum(axis=1)
        squared_distances = ((data[:20_000, 3:] - query[3:]) ** 2).sum(
            axis=1
        ) + one_hot_mismatches
        expected |= {
            (query[0], point_id) for point_id in np.argsort(squared_distances)[:5]
        }
    (exact_pairs, exact_candidates), (approx_pairs, approx_candidates) = (
        search_and_count_candidates(0.0),
        search_and_count_candidates(1.0),
    )
    assert exact_pairs == expected and len(approx_pairs & expected) >= 0.9 * len(
        expected
    )
    assert exact_candidates < 1_000 and approx_candidates < 0.85 * exact_candidates


def test_does_not_broadcast_index_levels_above_size_limit(spark, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_BROADCAST_BOXES", 32, raising=False)
    points = generate_points(1500, seed=1)
    queries = generate_points(50, seed=2)
    with recorded_writes() as writes:
        ids, _ = search(spark, points, queries, 5)
    assert (
        ids
        == np.argsort(
            compute_pairwise_distances(points, queries), axis=1, kind="stable"
        )[:, :5]
    ).all()
    assert [
        count for write in writes for count in get_broadcast_row_counts(write)
    ] == []
