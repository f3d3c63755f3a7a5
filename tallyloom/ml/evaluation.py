"""Evaluate predictions against held-out labels and compare model types."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.ml.model import MODEL_SPECS, Model
from tallyloom.ml.training import TrainingSet
from tallyloom.session import run_concurrently, create_local_df


def metric_columns(label: str, predicted: str = "predicted") -> list[Column]:
    """Return aggregate expressions for ``test_rows``, ``mae`` (mean absolute error) and ``r2``.

    ``r2`` compares the squared error with a baseline that predicts the group's mean label, so it can be
    negative. It is null when the label is constant.
    """
    actual = F.col(label).cast("double")
    error = actual - F.col(predicted)
    r2 = 1 - F.try_divide(F.avg(error * error), F.var_pop(actual))
    return [
        F.count("*").alias("test_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(F.min(actual) < F.max(actual), r2).alias("r2"),
    ]


def regression_metrics(
    predictions: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`metric_columns` in one pass, overall or per group."""
    return predictions.groupBy(*by).agg(*metric_columns(label))


@dataclass(frozen=True)
class ModelComparison:
    """Fitted models keyed by model type, and a leaderboard of their metrics sorted by descending ``r2``."""

    models: dict[str, Model]
    leaderboard: DataFrame


def compare_models(
    training: TrainingSet,
    test: DataFrame,
    kinds: Iterable[str] = MODEL_SPECS,
    settings: Mapping[str, Mapping[str, float]] | None = None,
) -> ModelComparison:
    """Fit the model types concurrently, each with its ``settings``, and evaluate them on the same test set."""
    spark = test.sparkSession

    def fit_and_evaluate(kind: str) -> tuple[Model, Row]:
        model = Model.fit(kind, training, **(settings or {}).get(kind, {}))
        return (
            model,
            regression_metrics(model.predict(test), training.problem.label).first(),
        )

    results = run_concurrently(
        spark, {kind: partial(fit_and_evaluate, kind) for kind in kinds}
    )
    r2_scores = [
        metrics.r2 for _, metrics in results.values() if metrics.r2 is not None
    ]
    rows = [
        (
            MODEL_SPECS[kind].title,
            *metrics,
            1 + sum(score > metrics.r2 for score in r2_scores),
        )
        for kind, (_, metrics) in results.items()
    ]
    leaderboard = create_local_df(
        spark,
        sorted(rows, key=lambda row: row[-1]),
        "model string, test_rows bigint, mae double, r2 double, sort_rank int",
    )
    return ModelComparison(
        {kind: model for kind, (model, _) in results.items()}, leaderboard
    )
