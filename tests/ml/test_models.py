import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.ml import encoding, linear, moments
from tallyloom.ml.encoding import Encoder
from tallyloom.ml.evaluation import compare_models, regression_metrics
from tallyloom.ml.model import MODEL_SPECS, Model
from tallyloom.ml.problem import RegressionProblem, with_split
from tallyloom.ml.training import TrainingSet
from tallyloom.session import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_while_writing
from tests.support.models import DesignMatrix

PROBLEM = RegressionProblem(
    "id",
    numeric=["x", "rain", "constant"],
    categorical=["place", "crop", "era"],
    label="y",
)


@pytest.fixture(scope="module")
def design():
    """Build a design where `rain` is collinear with `place`, `constant` and `era` are fixed, and one crop has no effect."""
    rng = np.random.default_rng(0)
    place = rng.integers(0, 5, 300)
    crop = rng.integers(0, 3, 300)
    x = rng.normal(50, 10, 300)
    data = {
        "id": range(300),
        "x": x,
        "rain": np.array([100.1, 250.7, 80.3, 900.9, 410.2])[place],
        "constant": 0.1,
        "place": np.array(["", "B", "a", "Ａ", "😀"])[place],
        "crop": np.array(["oats", "rye", "spelt"])[crop],
        "era": "modern",
        "y": 3 * x + 40 * place**2 - 70 * (crop == 1) + rng.normal(0, 5, 300),
    }
    return DesignMatrix(PROBLEM, pd.DataFrame(data))


@pytest.fixture(scope="module")
def rows(spark, design):
    schema = "id bigint, x double, rain double, constant double, place string, crop string, era string, y double"
    return create_local_df(spark, design.train.itertuples(index=False), schema)


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet(PROBLEM, rows)


def coefficients(spark, kind, training, **settings):
    return dict(Model.fit(kind, training, **settings).coefficients(spark).collect())


def test_split_respects_test_share_and_seed(spark):
    def get_test_ids(**settings):
        return {
            row.id
            for row in with_split(spark.range(4000), "id", **settings)
            .where("split = 'test'")
            .collect()
        }

    assert len(get_test_ids()) == pytest.approx(800, rel=0.1)
    assert get_test_ids(test_share=0.1) < get_test_ids() != get_test_ids(seed=1)


def test_encoder_is_fitted_on_training_rows_only(spark):
    train_df = create_local_df(
        spark, [(1, "b"), (3, "a"), (1, "c"), (3, "c")], "x int, kind string"
    )
    test_df = create_local_df(
        spark, [(5, "a"), (2, "c"), (2, "d")], "x int, kind string"
    )
    encoded_df = Encoder.fit(train_df, ["x"], ["kind"]).with_features(test_df)
    assert [row.features for row in encoded_df.collect()] == [
        [3.0, 0.0, 0.0],
        [0.0, 0.0, 1.0],
        None,
    ]


def test_category_index_supports_cardinality_above_one_hot_limit(
    rows, design, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 4)
    indexed_df, width = encoding.with_category_index(rows, rows, "place")
    assert width == 4
    assert_same_rows(
        indexed_df.select("place_slot", "place").distinct(),
        enumerate(design.categories("place")),
    )
    with pytest.raises(ValueError, match="too many"):
        encoding.OneHot.fit(rows, ["place"])


@pytest.mark.parametrize(
    ("kind", "settings"),
    [("linear", {}), ("ridge", {"alpha": 0}), ("lasso", {"alpha": 0})],
)
def test_least_squares_returns_minimum_norm_solution(
    spark, training, design, kind, settings
):
    assert coefficients(spark, kind, training, **settings) == pytest.approx(
        design.ridge(0), abs=1e-7
    )


def test_ridge(spark, training, design):
    assert coefficients(spark, "ridge", training, alpha=3.0) == pytest.approx(
        design.ridge(3), abs=1e-7
    )


def test_lasso(spark, training, design):
    lasso_coefs = coefficients(spark, "lasso", training, alpha=0.5)
    design.assert_lasso_optimum(lasso_coefs, alpha=0.5)
    assert lasso_coefs["crop=spelt"] == lasso_coefs["constant"] == 0


@pytest.mark.parametrize(
    "label", ["1e16 * y", "1e6 * x", "7D"], ids=["huge", "noiseless", "constant"]
)
def test_lasso_converges_when_penalty_is_negligible(spark, rows, label):
    training = TrainingSet(PROBLEM, rows.withColumn("y", F.expr(label)))
    lasso_coef, ols_coef = (
        coefficients(spark, kind, training)["x"] for kind in ("lasso", "linear")
    )
    assert lasso_coef == pytest.approx(ols_coef, rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("kind", MODEL_SPECS)
def test_model_fitted_on_single_row_predicts_its_label(rows, design, kind):
    single_row_df = rows.where("id = 0")
    predictions_df = Model.fit(kind, TrainingSet(PROBLEM, single_row_df)).predict(
        single_row_df.withColumn("x", F.lit(1e6))
    )
    assert predictions_df.first().predicted == pytest.approx(design.train.y[0])


@pytest.mark.parametrize(
    "problem",
    [
        RegressionProblem("id", ["x"], [], "y"),
        RegressionProblem("id", [], ["place"], "y"),
    ],
)
def test_supports_numeric_only_or_categorical_only_features(rows, problem):
    leaderboard = compare_models(TrainingSet(problem, rows), rows).leaderboard.collect()
    assert len(leaderboard) == 5 and all(
        row.test_rows == 300 and row.r2 > 0 for row in leaderboard
    )


def test_wide_models_converge_to_exact_optimum(spark, training, design, monkeypatch):
    monkeypatch.setattr(linear, "MAX_EXACT_TERMS", 2)
    assert coefficients(spark, "linear", training) == pytest.approx(
        design.ridge(0), abs=1e-7
    )
    assert coefficients(spark, "ridge", training, alpha=3.0) == pytest.approx(
        design.ridge(3), abs=1e-7
    )
    design.assert_lasso_optimum(
        coefficients(spark, "lasso", training, alpha=5.0), alpha=5.0
    )


def test_fits_when_category_pairs_exceed_collect_limit(
    spark, rows, design, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_EXACT_TERMS", 2)
    monkeypatch.setattr(moments, "MAX_COLLECTED_PAIRS", 2)
    assert coefficients(spark, "linear", TrainingSet(PROBLEM, rows)) == pytest.approx(
        design.ridge(0), abs=1e-7
    )


@pytest.mark.parametrize(("places", "crops"), [(4_200, 3), (1_001, 1_001)])
def test_high_cardinality_features_yield_minimum_norm_solution(spark, places, crops):
    """`rain` is collinear with `place`, so an exact fit can shift weight between them along one null-space direction."""
    df = spark.range(12 * places).selectExpr(
        "id", f"id % {places} AS p", f"pmod(hash(id), {crops}) AS c"
    )
    df = df.selectExpr(
        "id",
        "p % 10 AS rain",
        "string(1e4 + p) place",
        "string(c) crop",
        "3 * rain + c AS y",
    )
    training = TrainingSet(
        RegressionProblem("id", ["rain"], ["place", "crop"], "y"), df
    )
    model = Model.fit("linear", training)
    assert regression_metrics(model.predict(df), "y").first().mae < 1e-6
    rain_coef, *category_coefs = model.regressor.coefficients
    rain_by_place = np.arange(1, places) % 10 / training.encoder.scaler.scales["rain"]
    assert rain_coef == pytest.approx(
        rain_by_place @ category_coefs[: places - 1], abs=1e-4
    )
    assert Model.fit("lasso", training, alpha=0.01).regressor.coefficients[0] > 0


def test_lasso_raises_when_optimality_cannot_be_verified(training, monkeypatch):
    monkeypatch.setattr(linear, "LASSO_RESOLUTION", 0.1)
    with pytest.raises(ArithmeticError):
        Model.fit("lasso", training)


def test_tree_fits_step_function_exactly(spark):
    step_df = spark.range(400).selectExpr(
        "id",
        "id % 20 AS x",
        "string(id % 7) AS kind",
        "int(x > 9) + id % 7 % 2 * 10 AS y",
    )
    model = Model.fit(
        "tree", TrainingSet(RegressionProblem("id", ["x"], ["kind"], "y"), step_df)
    )
    assert regression_metrics(model.predict(step_df), "y").first() == (400, 0.0, 1.0)
    assert model.regressor.tree.depth == 2


def test_tree_is_independent_of_partitioning(spark):
    noisy_df = spark.range(30_000).selectExpr(
        "id", "hash(id) / 1e6 AS x", "string(id % 3) AS kind", "int(x) + id % 99 AS y"
    )
    problem = RegressionProblem("id", ["x"], ["kind"], "y")
    original_tree, repartitioned_tree = (
        Model.fit(
            "tree", TrainingSet(problem, df), max_depth=3
        ).regressor.tree.toDebugString.splitlines()[1:]
        for df in (noisy_df, noisy_df.repartition(3, "x"))
    )
    assert original_tree == repartitioned_tree


@pytest.mark.parametrize("kind", ["ridge", "tree", "knn"])
def test_save_and_load_preserves_predictions(spark, training, rows, kind, tmp_path):
    model = Model.fit(kind, training)
    model.save(spark, str(tmp_path))
    assert sorted(Model.load(spark, str(tmp_path)).predict(rows).collect()) == sorted(
        model.predict(rows).collect()
    )


def test_interrupted_or_invalid_save_preserves_previous_model(
    spark, training, rows, tmp_path, monkeypatch
):
    path = f"{tmp_path}/model"
    Model.fit("ridge", training).save(spark, path)
    with stopped_while_writing("model"):
        Model.fit("lasso", training).save(spark, path)
    monkeypatch.setattr(
        linear.LinearRegressor, "save", lambda self, _: {**vars(self), "intercept": 0.0}
    )
    with pytest.raises(RuntimeError, match="does not predict"):
        Model.fit("lasso", training).save(spark, path, check_rows=rows)
    assert Model.load(spark, path).kind == "ridge"


def test_regression_metrics(spark):
    predictions = [("bad", 1, 3.0), ("bad", 3, 1.0), ("flat", 2, 1.0), ("flat", 2, 2.0)]
    metrics_df = regression_metrics(
        create_local_df(spark, predictions, "item string, y int, predicted double"),
        "y",
        ["item"],
    )
    assert_same_rows(metrics_df, [("bad", 2, 2.0, -3.0), ("flat", 2, 0.5, None)])
