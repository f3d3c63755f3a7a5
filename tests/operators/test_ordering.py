import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators import ordering
from tallyloom.operators.skew import HotKeys
from tests.support.compare import assert_same_rows, assert_sorted
from tests.support.execution import get_max_partition_fraction, get_physical_plan


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Lower the minimum slice size so that the test data is split into as many slices as a large table."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 10)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where one key has a third of the rows and the rest include nulls, ties and edge cases."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "id",
        """if(id % 3 = 0, 'hot', array(NULL, '', 'a"b', 'Z', 'Ａ', '😀', 'a')[id % 7]) AS name""",
        """CASE WHEN id % 3 = 0 THEN 1D
                WHEN id % 10 = 1 THEN array(NULL, -0D, 0D, double('inf'), double('-inf'))[id DIV 10 % 5]
                ELSE hash(id) % 300 / 7D END AS score""",
    )


@pytest.mark.parametrize("descending", [False, True])
def test_rank_matches_global_window(rows, descending):
    direction = F.desc if descending else F.asc
    ranked_rows = ordering.with_rank(rows, ["name", "score"], descending).collect()
    global_window = Window.orderBy(direction("name"), direction("score"))
    assert_same_rows(ranked_rows, rows.withColumn("rank", F.rank().over(global_window)))
    assert [row.sort_rank for row in ranked_rows] == sorted(
        row.sort_rank for row in ranked_rows
    )


def test_rank_shuffles_once_and_splits_hot_key(rows, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = ordering.with_rank(rows, ["name", "score"])
    assert get_physical_plan(ranked_df).count(") Exchange") == 1
    assert get_max_partition_fraction(ranked_df) < 0.25


def test_sort_splits_hot_key_across_partitions(rows, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_df = ordering.sort_rows(rows.drop("id"), ["name", "score"])
    assert_sorted(sorted_df.collect(), ["name", "score"])
    assert get_max_partition_fraction(sorted_df) < 0.25


def test_running_count_matches_global_window(rows):
    condition = F.col("id") % 5 > 0
    expected_df = rows.withColumn(
        "n", F.count_if(condition).over(Window.orderBy("name", "id"))
    )
    assert_same_rows(
        ordering.with_running_count(rows, ["name", "id"], condition, "n"), expected_df
    )


def test_get_keys_at_positions(rows):
    scores_df = rows.dropna(subset="score")
    sorted_scores = sorted(row.score for row in scores_df.collect())
    positions = [*range(0, len(sorted_scores), 97), len(sorted_scores) - 1]
    actual = ordering.get_keys_at_positions(
        scores_df, ["score"], [*positions, len(sorted_scores)], len(sorted_scores)
    )
    assert_same_rows(
        actual, [(position, sorted_scores[position]) for position in positions]
    )


def test_top_n_rows_adds_row_numbers(rows):
    top_df = ordering.top_n_rows(rows.select("id").repartition(3), ["id"], 2, "no")
    assert top_df.collect() == [(1, 0), (2, 1)]


def test_group_row_number_matches_window_with_hot_keys(rows):
    hashes = (
        rows.filter("name = 'hot' OR name IS NULL")
        .select(F.xxhash64("name"))
        .distinct()
        .collect()
    )
    hot_keys = HotKeys(("name",), tuple(row[0] for row in hashes))
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy("name", "score").orderBy("id"))
    )
    assert_same_rows(
        ordering.with_group_row_number(rows, ["name", "score"], ["id"], "n", hot_keys),
        expected_df,
    )
