"""Training data with its encoder and statistics, computed once and shared by all models."""

import threading

from pyspark.sql import DataFrame

from tallyloom.ml.encoding import Encoder
from tallyloom.ml.moments import Moments
from tallyloom.ml.problem import RegressionProblem


class TrainingSet:
    """Complete training rows with their category indices (slots), and the encoder fitted on them.

    The rows are read several times, so materialize an expensive input first.
    """

    def __init__(self, problem: RegressionProblem, train_df: DataFrame) -> None:
        self.problem = problem
        self.encoder = Encoder.fit(train_df, problem.numeric, problem.categorical)
        self.rows = self.encoder.one_hot.with_slots(train_df)
        self.row_count = self.encoder.scaler.row_count
        self._moments: Moments | None = None
        self._lock = threading.Lock()

    def moments(self) -> Moments:
        """Return the sufficient statistics for linear models, computed on first use and then cached."""
        with self._lock:
            self._moments = self._moments or Moments(
                self.rows, self.encoder, self.problem.label
            )
            return self._moments
