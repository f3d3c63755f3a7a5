from math import nan

from tallyloom.operators import cleaning
from tallyloom.operators.changes import get_pending_changes
from tallyloom.session import create_local_df
from tests.support.compare import assert_same_rows

ROWS_WITH_NULLS = [
    (1, "p", None),
    (2, "p", "B"),
    (3, "p", "A"),
    (4, None, None),
    (5, None, "A"),
    (6, "q", None),
    (7, "p", None),
]


def test_fill_nulls_uses_minimum_value_per_non_null_key(spark):
    df = create_local_df(spark, ROWS_WITH_NULLS, "id int, key string, value string")
    filled_df = cleaning.fill_nulls_by_key(df, "key", "value", "id", flag="filled")
    unchanged_rows = [(*row, False) for row in ROWS_WITH_NULLS[1:-1]]
    assert_same_rows(
        filled_df, [(1, "p", "A", True), *unchanged_rows, (7, "p", "A", True)]
    )
    assert_same_rows(
        cleaning.fill_nulls_by_key(filled_df, "key", "value", "id"), filled_df
    )


def test_fill_candidates_exclude_self_matches(spark):
    df = create_local_df(spark, ROWS_WITH_NULLS, "id int, key string, value string")
    expected = [
        (row_id, "p", value, 1) for row_id in (1, 7) for value in ("A", "B", None)
    ]
    assert_same_rows(cleaning.find_fill_candidates(df, "key", "value"), expected)


def test_keep_first_and_find_duplicates_are_complementary(spark):
    rows = [(7, None, "a"), (3, None, "z"), (5, None, None), (9, "k", "b")]
    df = create_local_df(spark, rows, "id int, key string, note string")
    assert_same_rows(
        cleaning.keep_first(df, ["key"], ["id"]), [(3, None, "z"), (9, "k", "b")]
    )
    assert_same_rows(
        cleaning.find_duplicates(df, ["key"], "id", "n"),
        [(5, None, None, 2), (7, None, "a", 3)],
    )


def test_keep_last_preserves_nulls_in_latest_row(spark):
    rows = [("k", 1, "old"), ("k", 2, None), ("k", None, "undated")]
    df = create_local_df(spark, rows, "key string, at int, note string")
    assert_same_rows(cleaning.keep_last(df, ["key"], ["at"]), [("k", 2, None)])


def test_deduplicates_missing_values_and_signed_zeros(spark):
    df = create_local_df(
        spark, [(4, nan), (2, None), (3, 0.0), (5, -0.0)], "id int, `a.b` double"
    )
    assert_same_rows(
        cleaning.drop_duplicate_rows(cleaning.nan_to_null(df), "id"),
        [(2, None), (3, 0.0)],
    )


def test_pending_changes_exclude_stale_and_already_applied_changes(spark):
    change_rows = [
        ("old", 1),
        ("same", 2),
        ("new", 3),
        ("new", 4),
        ("new", 4),
        ("first", 1),
    ]
    changes_df = create_local_df(spark, change_rows, "key string, at int")
    applied_df = create_local_df(
        spark, [("old", 2), ("same", 2), ("new", 2)], "key string, at int"
    )
    assert_same_rows(
        get_pending_changes(changes_df, applied_df, ["key"], ["at"]),
        [("new", 4), ("first", 1)],
    )
