"""Sufficient statistics for linear models, in a form that stays compact for high-cardinality features.

One-hot indicators are constant within a category, so their products with numeric features are per-category sums,
and their products with each other are co-occurrence counts of category pairs.
"""

from itertools import accumulate, combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import array_literal
from tallyloom.ml.encoding import Encoder
from tallyloom.session import materialize

# Above this many category pairs the counts stay in Spark, where each matrix-vector product is one aggregation.
MAX_COLLECTED_PAIRS = 10_000_000


class Moments:
    """The means and population covariances of the encoded features, and their covariances with the label.

    Internal indices cover a constant 1, each numeric feature, the label, and every category including the first.
    """

    def __init__(self, rows: DataFrame, encoder: Encoder, label: str) -> None:
        slots = encoder.slots()
        self._row_count = encoder.scaler.row_count
        dense_cols = [F.lit(1.0), *encoder.numbers(), F.col(label).cast("double")]
        *offsets, size = accumulate(slots.values(), initial=len(dense_cols))
        index_cols = [F.col(slot) + offset for slot, offset in zip(slots, offsets)]
        self._terms = np.setdiff1d(np.arange(1, size), [len(dense_cols) - 1, *offsets])

        dense_pairs = list(combinations_with_replacement(range(len(dense_cols)), 2))
        exploded_df = rows.select(
            F.explode(F.array(F.lit(0), *index_cols)).alias("place"),
            F.array(*dense_cols).alias("values"),
        )
        agg_exprs = [
            F.sum(F.col("values")[i] * F.col("values")[j]) / self._row_count
            for i, j in dense_pairs
        ]
        indices, *means = (
            column.to_numpy()
            for column in exploded_df.groupBy("place").agg(*agg_exprs).toArrow()
        )
        # Dense rows of the second-moment matrix: the mean product of each dense column with every column.
        self._border = np.zeros((len(dense_cols), size))
        for (i, j), mean in zip(dense_pairs, means):
            if i == 0:
                self._border[j, indices] = mean
            self._border[i, j] = self._border[j, i] = mean[indices == 0][0]

        max_pairs = sum(
            min(left * right, self._row_count)
            for left, right in combinations(slots.values(), 2)
        )
        self._stored_pairs = None
        self._pairs = [np.zeros(0, int)] * 3
        if max_pairs:
            pair_structs = [
                F.struct(left.alias("one"), right.alias("other"))
                for left, right in combinations(index_cols, 2)
            ]
            self._keep_pairs(
                rows.select(F.inline(F.array(*pair_structs)))
                .groupBy("one", "other")
                .count(),
                max_pairs,
            )

        mean_squares = np.concatenate(
            [np.diag(self._border), self._border[0, len(dense_cols) :]]
        )
        self.means, self.label_mean = self._border[0, self._terms], self._border[-1, 0]
        self.variances = mean_squares[self._terms] - self.means**2
        self.label_variance = mean_squares[len(dense_cols) - 1] - self.label_mean**2
        self.with_label = self._border[-1, self._terms] - self.means * self.label_mean
        # A numeric feature adds at most 1 to an eigenvalue of the correlation matrix, and a categorical one at most 2.
        self.eigenvalue_bound = len(dense_cols) - 2 + 2 * len(slots)

    def _keep_pairs(self, pairs_df: DataFrame, max_pairs: int) -> None:
        if max_pairs > MAX_COLLECTED_PAIRS:
            pairs_df = materialize(pairs_df)
            max_pairs = pairs_df.count()
        if max_pairs > MAX_COLLECTED_PAIRS:
            self._stored_pairs = pairs_df
        else:
            self._pairs = [column.to_numpy() for column in pairs_df.toArrow()]

    def _pairs_times(self, vector: np.ndarray) -> np.ndarray:
        if self._stored_pairs is None:
            left, right, counts = self._pairs
            size = len(vector)
            return np.bincount(left, counts * vector[right], size) + np.bincount(
                right, counts * vector[left], size
            )
        symmetric_df = self._stored_pairs.selectExpr(
            "count", "stack(2, one, other, other, one) AS (one, other)"
        )
        element = array_literal(vector.tolist(), "double")[F.col("other")]
        left, totals = (
            symmetric_df.groupBy("one").agg(F.sum(F.col("count") * element)).toArrow()
        )
        return np.bincount(left.to_numpy(), totals.to_numpy(), len(vector))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by a vector without building the matrix."""
        num_dense, size = self._border.shape
        centred = np.zeros(size)
        centred[self._terms], centred[0] = weights, -self.means @ weights
        product = centred[:num_dense] @ self._border + self._border[0] * centred
        product += self._pairs_times(centred) / self._row_count
        product[:num_dense] = self._border @ centred
        return product[self._terms]

    def matrix(self) -> np.ndarray:
        """Return the covariance matrix. Only valid if the category pairs were collected to the driver."""
        num_dense = len(self._border)
        left, right, counts = self._pairs
        second_moments = np.diag(self._border[0])
        second_moments[left, right] = second_moments[right, left] = (
            counts / self._row_count
        )
        second_moments[:num_dense], second_moments[:, :num_dense] = (
            self._border,
            self._border.T,
        )
        return second_moments[np.ix_(self._terms, self._terms)] - np.outer(
            self.means, self.means
        )
