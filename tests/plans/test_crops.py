import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.ml.model import Model
from tallyloom.plans.crops import expected_sql as sql
from tallyloom.plans.crops import queries, study
from tallyloom.plans.crops.tables import (
    CSV_LINES,
    OBSERVATIONS,
    REQUESTS,
    YIELD_PROBLEM,
)
from tallyloom.sources.stored import StoredTable
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.failures import stopped_while_writing
from tests.support.models import DesignMatrix, metrics
from tests.support.tables import read_rows, write_rows

EXPECTED = {
    queries.crop_csv_ingest: (sql.ACCEPTED_LINES, []),
    queries.crop_csv_rejects: (sql.REJECTED_LINES, []),
    queries.crop_csv_infer_types: (sql.INFERRED_TYPES, []),
    queries.crop_head: (sql.FIRST_OBSERVATIONS, ["row_no"]),
    queries.crop_clean: (sql.DISTINCT_OBSERVATIONS, []),
    queries.crop_column_info: (sql.COLUMN_INFO, []),
    queries.crop_duplicate_count: (sql.DUPLICATE_COUNT, []),
    queries.crop_describe: (sql.STATISTICS, []),
    queries.crop_profile: (sql.PROFILE, ["column_no"]),
    queries.crop_correlation: (sql.CORRELATIONS, []),
    queries.crop_distinct_counts: (sql.DISTINCT_COUNTS, []),
    queries.crop_item_counts: (sql.ITEM_COUNTS, ["sort_rank"]),
    queries.crop_area_totals: (sql.AREA_TOTALS, ["appearance_no"]),
    queries.crop_item_totals: (sql.ITEM_TOTALS, ["appearance_no"]),
    queries.crop_category_totals: (sql.CATEGORY_TOTALS, []),
    queries.crop_split: (sql.SPLIT_EXAMPLES, []),
    queries.crop_standard_scale: (sql.STANDARDIZED, []),
    queries.crop_one_hot: (sql.CATEGORY_INDICES, []),
    queries.crop_features: (sql.FEATURE_VECTORS, []),
    queries.crop_knn_regression: (sql.NEAREST_NEIGHBOURS, []),
}


def build_design_and_test_set(
    source: str, examples_sql: str = sql.SPLIT_EXAMPLES
) -> tuple[DesignMatrix, pd.DataFrame]:
    columns, rows = run_sql(examples_sql, source)
    examples = (
        pd.DataFrame(rows, columns=[name for name, _ in columns])
        .set_index("row_id")
        .sort_index()
    )
    design = DesignMatrix(YIELD_PROBLEM, examples[examples.split == "train"])
    return design, design.known(examples[examples.split == "test"])


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index(df.columns[0]).sort_index()


def assert_tree_accuracy(
    mae: float, r2: float, design: DesignMatrix, test_set: pd.DataFrame
) -> None:
    item_means = test_set["item"].map(design.train.groupby("item").hg_ha_yield.mean())
    assert mae <= 0.6 * metrics(test_set.hg_ha_yield, item_means)[1]
    assert r2 >= 0.8


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, source, query):
    expected_sql, order_by = EXPECTED[query]
    assert_matches_sql(query(spark, source), expected_sql, source, order_by)


@pytest.mark.parametrize(
    "query",
    [
        queries.crop_duplicate_count,
        queries.crop_profile,
        queries.crop_correlation,
        queries.crop_features,
        queries.crop_knn_regression,
    ],
)
def test_query_handles_empty_input(spark, empty_source, query):
    assert_matches_sql(query(spark, empty_source), EXPECTED[query][0], empty_source)


def test_nan_counts_as_missing_in_column_without_nulls(spark, data_folder):
    sample_source = str(data_folder / "sf0.001")
    assert_matches_sql(
        queries.crop_column_info(spark, sample_source), sql.COLUMN_INFO, sample_source
    )


def test_models_handle_empty_training_set(spark, source, empty_source, tmp_path):
    assert queries.crop_lasso(spark, empty_source).collect() == []
    assert_same_rows(
        queries.crop_model_leaderboard(spark, empty_source).drop("model"),
        [(0, None, None, 1)] * 5,
    )
    queries.crop_predictions(spark, empty_source, str(tmp_path))
    predictions_df = queries.crop_scoring_job(spark, source, f"{tmp_path}/model")
    assert_same_rows(
        predictions_df.drop("request_id").distinct(),
        [("missing", None), ("unseen", None)],
    )


def test_csv_file_ingest_matches_line_table_ingest(spark, source, tmp_path):
    (tmp_path / "harvest.csv").write_text(
        "\n".join(line or "" for _, _, line in read_rows(source, CSV_LINES))
    )
    ingested_df = queries.crop_csv_ingest(spark, f"files:{tmp_path}").drop(
        "line_id", "file_name"
    )
    assert_matches_sql(
        ingested_df,
        f"SELECT * EXCLUDE (line_id, file_name) FROM ({sql.ACCEPTED_LINES})",
        source,
    )


def test_rows_with_unseen_categories_are_reported(spark, source, tmp_path):
    features_df = queries.crop_features(spark, source, str(tmp_path))
    reported_rows = (
        StoredTable(spark, f"{tmp_path}/unseen_categories")
        .read()
        .select("row_id")
        .collect()
    )
    assert reported_rows
    assert_same_rows(
        reported_rows, features_df.where("features IS NULL").select("row_id")
    )


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, larger_source):
    columns, rows = run_sql(sql.DISTINCT_OBSERVATIONS, larger_source)
    observations = pd.DataFrame(rows, columns=[name for name, _ in columns])
    estimates = queries.crop_quartiles_approx(spark, larger_source).collect()
    assert len(estimates) == 15
    for name, percentile, count, estimate in estimates:
        values = observations[name].dropna()
        assert count == len(values)
        assert (
            (values < estimate).mean() - 0.01
            <= percentile / 100
            <= (values <= estimate).mean() + 0.01
        )


def test_linear_regression_predictions_and_per_crop_metrics(spark, source):
    design, test_set = build_design_and_test_set(source)
    expected = design.predict(design.ridge(0), test_set)
    assert to_pandas_by_id(
        queries.crop_linear_regression(spark, source)
    ).predicted.to_dict() == pytest.approx(expected.to_dict())
    expected_metrics = [
        (item, *metrics(rows.hg_ha_yield, expected[rows.index]))
        for item, rows in test_set.groupby("item")
    ]
    assert_same_rows(queries.crop_metrics_by_item(spark, source), expected_metrics)


def test_ridge_and_lasso_coefficients(spark, source):
    design, _ = build_design_and_test_set(source)
    assert dict(queries.crop_ridge(spark, source).collect()) == pytest.approx(
        design.ridge(1)
    )
    design.assert_lasso_optimum(
        dict(queries.crop_lasso(spark, source).collect()), alpha=1.0
    )


def test_decision_tree_is_accurate_without_test_label_leakage(spark, larger_source):
    design, test_set = build_design_and_test_set(larger_source)
    predicted = to_pandas_by_id(
        queries.crop_decision_tree(spark, larger_source)
    ).predicted
    assert predicted.index.equals(test_set.index)
    assert predicted.between(
        design.train.hg_ha_yield.min(), design.train.hg_ha_yield.max()
    ).all()
    assert_tree_accuracy(
        *metrics(test_set.hg_ha_yield, predicted)[1:], design, test_set
    )

    corrupted_label = F.when(F.col("split") == "test", -F.col("row_id")).otherwise(
        F.col(YIELD_PROBLEM.label)
    )
    training, held_out = study.prepare_train_test(
        queries.crop_split(spark, larger_source).withColumn(
            YIELD_PROBLEM.label, corrupted_label
        )
    )
    assert to_pandas_by_id(
        Model.fit("tree", training).predict(held_out)
    ).predicted.equals(predicted)


def test_decision_tree_is_accurate_with_many_areas_and_few_rows_per_area(
    spark, data_folder, tmp_path
):
    write_rows(
        tmp_path,
        OBSERVATIONS,
        sorted(read_rows(data_folder / "sf0.1", OBSERVATIONS))[::15],
    )
    design, test_set = build_design_and_test_set(str(tmp_path))
    predicted = to_pandas_by_id(
        queries.crop_decision_tree(spark, str(tmp_path))
    ).predicted
    assert_tree_accuracy(
        *metrics(test_set.hg_ha_yield, predicted)[1:], design, test_set
    )


def test_approximate_knn_recall_is_at_least_90_percent(spark, larger_source):
    design, test_set = build_design_and_test_set(larger_source)
    result = to_pandas_by_id(queries.crop_knn_approx(spark, larger_source))
    assert result.index.equals(test_set.index)
    train_matrix = design.matrix(design.train).to_numpy()
    hits = 0
    for vector, neighbour_ids, predicted in zip(
        design.matrix(test_set).to_numpy(), result.neighbour_ids, result.predicted
    ):
        assert (
            list(neighbour_ids) == sorted(set(neighbour_ids))
            and len(neighbour_ids) == 5
        )
        assert predicted == pytest.approx(
            design.train.hg_ha_yield[neighbour_ids].mean()
        )
        distances = np.linalg.norm(train_matrix - vector, axis=1)
        hits += (
            distances[design.train.index.get_indexer(neighbour_ids)]
            <= np.sort(distances)[4] + 1e-12
        ).sum()
    assert hits >= 0.9 * 5 * len(test_set)


def test_leaderboard_matches_individual_model_metrics(spark, source):
    design, test_set = build_design_and_test_set(source)
    leaderboard = queries.crop_model_leaderboard(spark, source).collect()
    assert [row.sort_rank for row in leaderboard] == [1, 2, 3, 4, 5]
    assert [row.r2 for row in leaderboard] == sorted(
        (row.r2 for row in leaderboard), reverse=True
    )
    assert {row.test_rows for row in leaderboard} == {len(test_set)}
    predictions = {
        "Linear Regression": design.predict(design.ridge(0), test_set),
        "Ridge": design.predict(design.ridge(1), test_set),
        "KNN": pd.Series(
            {row[0]: row[-1] for row in run_sql(sql.NEAREST_NEIGHBOURS, source)[1]}
        ),
    }
    expected = [
        (model, *metrics(test_set.hg_ha_yield, predicted))
        for model, predicted in predictions.items()
    ]
    assert_same_rows(
        [row[:4] for row in leaderboard if row.model in predictions], expected
    )
    lasso_coefficients = dict(queries.crop_lasso(spark, source).collect())
    design.assert_lasso_optimum(lasso_coefficients, alpha=1.0)
    lasso_metrics = next(row[1:4] for row in leaderboard if row.model == "Lasso")
    assert lasso_metrics == pytest.approx(
        metrics(test_set.hg_ha_yield, design.predict(lasso_coefficients, test_set)),
        rel=0.005,
    )


def test_tree_is_saved_with_requested_depth_and_predictions_correlate_with_crop_means(
    spark, larger_source, tmp_path
):
    predictions = to_pandas_by_id(
        queries.crop_predictions(spark, larger_source, str(tmp_path), max_depth=6)
    )
    assert Model.load(spark, f"{tmp_path}/model").regressor.tree.depth == 6
    assert to_pandas_by_id(
        queries.crop_predictions(spark, larger_source, model=f"{tmp_path}/model")
    ).equals(predictions)
    item_means = (
        build_design_and_test_set(larger_source)[0]
        .train.groupby("item")
        .hg_ha_yield.mean()
    )
    expected = to_pandas_by_id(
        REQUESTS.read(spark, larger_source).select("request_id", "item").distinct()
    )["item"].map(item_means)
    assert (
        to_pandas_by_id(queries.crop_predictions(spark, larger_source)).predicted.corr(
            expected
        )
        >= 0.6
    )


def test_saved_model_scores_requests_without_training_data(spark, source, tmp_path):
    design, _ = build_design_and_test_set(source)
    requests = pd.DataFrame(read_rows(source, REQUESTS), columns=list(REQUESTS.columns))
    requests = requests.drop_duplicates().set_index("request_id").sort_index()
    complete_requests = requests.replace([np.inf, -np.inf], np.nan).dropna()
    expected = design.predict(design.ridge(1), design.known(complete_requests))

    predictions = to_pandas_by_id(
        queries.crop_predictions_ridge(spark, source, str(tmp_path))
    )
    assert predictions.index.equals(requests.index)
    assert predictions.index[predictions.status != "missing"].equals(
        complete_requests.index
    )
    assert predictions.index[predictions.status == "scored"].equals(expected.index)
    assert predictions.predicted.dropna().to_dict() == pytest.approx(expected.to_dict())

    write_rows(tmp_path, REQUESTS, read_rows(source, REQUESTS))
    assert to_pandas_by_id(
        queries.crop_scoring_job(spark, str(tmp_path), f"{tmp_path}/model")
    ).equals(predictions)


def test_training_job_end_to_end(spark, larger_source, tmp_path):
    observations_cte = (
        f"WITH crop_yield AS (SELECT line_id AS row_id, * FROM ({sql.ACCEPTED_LINES}))"
    )
    design, test_set = build_design_and_test_set(
        larger_source, f"{observations_cte} {sql.SPLIT_EXAMPLES}"
    )
    leaderboard = {
        row.model: row
        for row in queries.crop_training_job(
            spark, larger_source, str(tmp_path)
        ).collect()
    }
    assert {(row.train_rows, row.test_rows) for row in leaderboard.values()} == {
        (len(design.train), len(test_set))
    }
    assert len(leaderboard) == 5 and [
        model for model, row in leaderboard.items() if row.saved
    ] == ["Decision Tree"]
    assert leaderboard["Ridge"][2:5] == pytest.approx(
        metrics(test_set.hg_ha_yield, design.predict(design.ridge(1), test_set))
    )
    assert_tree_accuracy(
        leaderboard["Decision Tree"].mae,
        leaderboard["Decision Tree"].r2,
        design,
        test_set,
    )
    assert Model.load(spark, f"{tmp_path}/model").kind == "tree"
    predictions_df = queries.crop_scoring_job(spark, larger_source, f"{tmp_path}/model")
    assert to_pandas_by_id(queries.crop_scoring_job(spark, larger_source)).equals(
        to_pandas_by_id(predictions_df)
    )

    expected_sql_by_table = {
        "rejected_lines": sql.REJECTED_LINES,
        "profile/column_info": sql.COLUMN_INFO,
        "profile/duplicate_count": sql.DUPLICATE_COUNT,
        "profile/statistics": sql.STATISTICS,
        "profile/correlations": sql.CORRELATIONS,
        "profile/area_totals": sql.AREA_TOTALS,
    }
    for table_name, expected_sql in expected_sql_by_table.items():
        stored_df = StoredTable(spark, f"{tmp_path}/{table_name}").read()
        assert_matches_sql(
            stored_df, f"{observations_cte} FROM ({expected_sql})", larger_source
        )


def test_tuning_saves_tree_with_lowest_test_error(spark, larger_source, tmp_path):
    design, test_set = build_design_and_test_set(larger_source)
    predictions = queries.crop_tree_tuning_job(
        spark, larger_source, str(tmp_path)
    ).toPandas()
    depth_metrics = to_pandas_by_id(
        StoredTable(spark, f"{tmp_path}/depth_metrics").read()
    )
    assert (
        list(depth_metrics.index)
        == sorted(set(predictions.max_depth))
        == [4, 8, 12, 16]
    )
    for depth, depth_rows in (
        predictions.set_index("row_id").sort_index().groupby("max_depth")
    ):
        train_rows = depth_rows[depth_rows.split == "train"]
        test_rows = depth_rows[depth_rows.split == "test"]
        assert train_rows.index.equals(design.train.index) and test_rows.index.equals(
            test_set.index
        )
        leaf_means = train_rows.groupby("predicted").hg_ha_yield.mean()
        assert len(leaf_means) <= 2 ** depth and list(leaf_means) == pytest.approx(
            list(leaf_means.index)
        )
        assert tuple(depth_metrics.loc[depth])[:3] == pytest.approx(
            metrics(test_set.hg_ha_yield, test_rows.predicted)
        )

    sse = (
        ((predictions.hg_ha_yield - predictions.predicted) ** 2)
        .groupby([predictions.split, predictions.max_depth])
        .sum()
    )
    best_depth = sse["test"].idxmin()
    assert (sse["train"].diff().dropna() < 0).all() and depth_metrics.r2[
        best_depth
    ] >= 0.8
    assert predictions.saved.equals(predictions.max_depth == best_depth) and list(
        depth_metrics.index[depth_metrics.saved]
    ) == [best_depth]
    reloaded_predictions = to_pandas_by_id(
        Model.load(spark, f"{tmp_path}/model").predict(
            queries.crop_split(spark, larger_source)
        )
    )
    assert reloaded_predictions.predicted.equals(
        predictions[predictions.saved].set_index("row_id").sort_index().predicted
    )


def test_tuning_breaks_ties_by_lowest_max_depth(spark, tmp_path):
    base_row = dict.fromkeys(OBSERVATIONS.columns) | dict.fromkeys(
        YIELD_PROBLEM.numeric, 1
    )
    rows = [
        base_row
        | {
            "row_id": n,
            "year": n,
            "area": "A",
            "item": "xy"[n % 2],
            YIELD_PROBLEM.label: 7 + n % 2,
        }
        for n in range(60)
    ]
    write_rows(tmp_path, OBSERVATIONS, [list(row.values()) for row in rows])
    result = queries.crop_tree_tuning_job(
        spark, str(tmp_path), depths=[3, 0, 2, 3]
    ).toPandas()
    assert result.groupby("max_depth").saved.sum().to_dict() == {0: 0, 2: 60, 3: 0}


def test_scoring_raises_on_missing_or_partially_saved_model(
    spark, source, empty_source, tmp_path
):
    with stopped_while_writing("model"):
        queries.crop_tree_tuning_job(spark, empty_source, str(tmp_path))
    for model_dir in ("model", "absent"):
        with pytest.raises(FileNotFoundError):
            queries.crop_scoring_job(
                spark, source, f"{tmp_path}/{model_dir}", f"{tmp_path}/answers"
            )
    assert [path.name for path in tmp_path.iterdir()] == ["model"]

    assert (
        queries.crop_tree_tuning_job(spark, empty_source, str(tmp_path)).collect() == []
    )
    assert set(
        to_pandas_by_id(
            queries.crop_scoring_job(spark, source, f"{tmp_path}/model")
        ).status
    ) == {"missing", "unseen"}
