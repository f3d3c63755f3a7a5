"""Tune a regression tree's maximum depth on held-out data."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.ml.evaluation import metric_columns
from tallyloom.ml.model import Model
from tallyloom.ml.training import TrainingSet
from tallyloom.session import run_concurrently, create_local_df

_REPORT_SCHEMA = "max_depth int, test_rows bigint, mae double, r2 double, squared_error double, saved boolean"


def _prediction_column(depth: int) -> str:
    return f"_predicted_{depth}"


def _with_predictions(df: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Return the scorable rows with one prediction column per tree, computed in a single pass."""
    for depth, model in models.items():
        df = model.predict(df).withColumnRenamed("predicted", _prediction_column(depth))
    return df


@dataclass(frozen=True)
class DepthSearchResult:
    """The fitted tree for each candidate depth, the best depth, and a ``report`` of test metrics per depth."""

    models: Mapping[int, Model]
    best_depth: int
    report: DataFrame

    @property
    def best(self) -> Model:
        return self.models[self.best_depth]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return each scorable row once per ``max_depth``, with that tree's ``predicted`` value."""
        prediction_structs = [
            F.struct(
                F.lit(depth).alias("max_depth"),
                F.col(_prediction_column(depth)).alias("predicted"),
            )
            for depth in self.models
        ]
        scored_df = _with_predictions(rows, self.models).select(
            "*", F.inline(F.array(*prediction_structs))
        )
        return scored_df.drop(*map(_prediction_column, self.models))


def tune_max_depth(
    training: TrainingSet, test_df: DataFrame, depths: Iterable[int]
) -> DepthSearchResult:
    """Fit a tree per depth and select the lowest sum of squared test errors, breaking ties by smallest depth.

    All trees use the same candidate splits, so each refines the shallower ones. Their errors are summed
    in the same row order, so trees with identical predictions tie exactly.
    """
    spark = test_df.sparkSession
    label = training.problem.label
    depth_grid = sorted(set(depths))
    if not depth_grid:
        raise ValueError("give at least one depth limit")
    models = run_concurrently(
        spark,
        {
            depth: partial(Model.fit, "tree", training, max_depth=depth)
            for depth in depth_grid
        },
    )
    metric_exprs = [
        F.struct(
            *metric_columns(label, name),
            F.sum((F.col(label) - F.col(name)) ** 2).alias("squared_error"),
        )
        for name in map(_prediction_column, depth_grid)
    ]
    metrics = dict(
        zip(depth_grid, _with_predictions(test_df, models).agg(*metric_exprs).first())
    )
    best_depth = min(depth_grid, key=lambda depth: metrics[depth].squared_error or 0.0)
    report_df = create_local_df(
        spark,
        [(depth, *metrics[depth], depth == best_depth) for depth in depth_grid],
        _REPORT_SCHEMA,
    )
    return DepthSearchResult(models, best_depth, report_df)
