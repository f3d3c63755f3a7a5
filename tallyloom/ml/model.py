"""A regressor bundled with its preprocessing, so both are fitted, applied to raw rows, saved and loaded together."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ml.encoding import Encoder, OneHot, Scaler
from tallyloom.ml.linear import LinearRegressor, fit_lasso, fit_least_squares, fit_ridge
from tallyloom.ml.neighbours import NeighbourRegressor, fit_neighbours
from tallyloom.ml.problem import RegressionProblem
from tallyloom.ml.training import TrainingSet
from tallyloom.ml.tree import TreeRegressor, fit_tree
from tallyloom.session import create_local_df
from tallyloom.sources.files import read_text, write_text
from tallyloom.sources.stored import VersionedDirectory


class Regressor(Protocol):
    """Interface for a fitted regressor that operates on encoded rows."""

    def predict(self, rows: DataFrame, encoder: Encoder, id_column: str) -> DataFrame:
        """Add a ``predicted`` column. Rows must have a unique id, all features and all category indices (slots)."""

    def save(self, folder: str) -> dict:
        """Write any large artifacts to ``folder`` and return the remaining state, to be stored as JSON."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: dict) -> "Regressor":
        """Load a regressor written by :meth:`save`."""


class ModelSpec(NamedTuple):
    """A model type's report title, fit function and regressor class."""

    title: str
    fit: Callable[..., Regressor]
    regressor: type[Regressor]


MODEL_SPECS = {
    "linear": ModelSpec("Linear Regression", fit_least_squares, LinearRegressor),
    "lasso": ModelSpec("Lasso", fit_lasso, LinearRegressor),
    "ridge": ModelSpec("Ridge", fit_ridge, LinearRegressor),
    "tree": ModelSpec("Decision Tree", fit_tree, TreeRegressor),
    "knn": ModelSpec("KNN", fit_neighbours, NeighbourRegressor),
}


@dataclass(frozen=True)
class Model:
    """A fitted encoder and regressor. With no training rows, ``regressor`` is None and complete rows are 'unseen'."""

    kind: str
    problem: RegressionProblem
    encoder: Encoder
    regressor: Regressor | None

    @classmethod
    def fit(cls, kind: str, training: TrainingSet, **settings: float) -> "Model":
        """Fit a model type from :data:`MODEL_SPECS`, passing ``settings`` to its fit function."""
        if kind not in MODEL_SPECS:
            raise ValueError(
                f"the kind of model is one of {', '.join(MODEL_SPECS)}, not {kind!r}"
            )
        regressor = (
            MODEL_SPECS[kind].fit(training, **settings) if training.row_count else None
        )
        return cls(kind, training.problem, training.encoder, regressor)

    def predict(self, rows: DataFrame, id_column: str | None = None) -> DataFrame:
        """Return the raw rows that the model can score, with a ``predicted`` column."""
        scorable_df = self.encoder.one_hot.with_slots(rows).filter(self._is_scorable())
        return self._apply(scorable_df, id_column or self.problem.id_column).drop(
            *self.encoder.slots()
        )

    def score(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Return the id, ``status`` and ``predicted`` value of every raw row.

        The status is 'missing' if a feature is null, NaN or infinite, 'unseen' if a category did not
        occur in training, and otherwise 'scored'.
        """
        is_scorable = self._is_scorable()
        status = (
            F.when(is_scorable, "scored")
            .when(self.problem.has_features(), "unseen")
            .otherwise("missing")
        )
        # Impute unscorable rows and pass them through the regressor too, so that the input is read only once.
        defaults = {
            **self.encoder.scaler.means,
            **dict.fromkeys(self.encoder.slots(), 0),
        }
        imputed_cols = {
            name: F.when(is_scorable, F.col(name)).otherwise(value)
            for name, value in defaults.items()
        }
        encoded_df = self.encoder.one_hot.with_slots(rows).withColumns(
            {"_status": status, **imputed_cols}
        )
        predicted = F.when(F.col("_status") == "scored", F.col("predicted")).alias(
            "predicted"
        )
        return self._apply(encoded_df, id_column).select(
            id_column, F.col("_status").alias("status"), predicted
        )

    def _apply(self, encoded_df: DataFrame, id_column: str) -> DataFrame:
        if self.regressor is None:
            return encoded_df.withColumn("predicted", F.lit(None).cast("double"))
        return self.regressor.predict(encoded_df, self.encoder, id_column)

    def _is_scorable(self) -> Column:
        return (
            self.problem.has_features()
            & self.encoder.one_hot.is_known()
            & F.lit(self.regressor is not None)
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a linear model's ``coefficient`` for each ``term``, starting with the intercept."""
        if MODEL_SPECS[self.kind].regressor is not LinearRegressor:
            raise TypeError(f"a {self.kind} model has no coefficients")
        values = (
            [self.regressor.intercept, *self.regressor.coefficients]
            if self.regressor
            else []
        )
        return create_local_df(
            spark,
            zip(["intercept", *self.encoder.terms], values),
            "term string, coefficient double",
        )

    def save(
        self, spark: SparkSession, path: str, check_rows: DataFrame | None = None
    ) -> None:
        """Publish the model to ``path``. The previous version stays current until the write completes.

        If ``check_rows`` is given, publish only if the reloaded model gives the same predictions for those rows.
        """

        def write_model(folder: str) -> None:
            metadata = {
                "kind": self.kind,
                "problem": asdict(self.problem),
                "scaler": asdict(self.encoder.scaler),
                "one_hot": asdict(self.encoder.one_hot),
                "regressor": self.regressor and self.regressor.save(folder),
            }
            write_text(spark, f"{folder}/model.json", json.dumps(metadata, indent=1))
            if check_rows is not None and self._read(spark, folder)._digest(
                check_rows
            ) != self._digest(check_rows):
                raise RuntimeError(
                    f"the model written to {folder} does not predict as the fitted one does"
                )

        VersionedDirectory(spark, path).publish(write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load the current model version from ``path``."""
        return cls._read(spark, VersionedDirectory(spark, path).current())

    @classmethod
    def _read(cls, spark: SparkSession, folder: str) -> "Model":
        metadata = json.loads(read_text(spark, f"{folder}/model.json"))
        kind = metadata["kind"]
        settings = metadata["regressor"]
        regressor = (
            None
            if settings is None
            else MODEL_SPECS[kind].regressor.load(spark, folder, settings)
        )
        encoder = Encoder(Scaler(**metadata["scaler"]), OneHot(**metadata["one_hot"]))
        return cls(kind, RegressionProblem(**metadata["problem"]), encoder, regressor)

    def _digest(self, rows: DataFrame) -> int | None:
        return (
            self.predict(rows)
            .agg(F.bit_xor(F.xxhash64(self.problem.id_column, "predicted")))
            .first()[0]
        )
