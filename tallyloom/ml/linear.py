"""Least squares, ridge and lasso regression, each with an unpenalized intercept.

Spark aggregates the training rows into moments, from which the coefficients are solved. Every fit gives the same
accuracy guarantee for any number of features, and raises ``ArithmeticError`` if it cannot.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import array_literal
from tallyloom.ml.encoding import Encoder
from tallyloom.ml.moments import Moments
from tallyloom.ml.training import TrainingSet

# Build the dense covariance matrix for up to this many terms. Wider models use matrix-free products.
MAX_EXACT_TERMS = 4096
# Eigenvalues below this fraction of the largest one are treated as exact collinearity.
COLLINEAR_VARIANCE = 1e-10
# Conjugate gradient tolerance: the residual norm relative to the magnitude of the labels.
GRADIENT_TOLERANCE = 1e-12
# Lasso tolerance: the duality gap relative to the objective.
LASSO_TOLERANCE = 1e-11
# Once relative updates are this small, near double precision, the looser LASSO_MAX_DUALITY_GAP applies.
LASSO_RESOLUTION = 1e-15
LASSO_MAX_DUALITY_GAP = 1e-6
MAX_ITERATIONS = 1_000_000


@dataclass(frozen=True)
class LinearRegressor:
    """A fitted linear model with an intercept and one coefficient per encoder term."""

    intercept: float
    coefficients: Sequence[float]

    def predict(self, rows: DataFrame, encoder: Encoder, id_column: str) -> DataFrame:
        weights = iter(self.coefficients)
        contributions = [
            feature * weight for feature, weight in zip(encoder.numbers(), weights)
        ]
        for slot, num_categories in encoder.slots().items():
            contributions.append(
                array_literal([0.0, *islice(weights, num_categories - 1)], "double")[
                    F.col(slot)
                ]
            )
        return rows.withColumn("predicted", sum(contributions, F.lit(self.intercept)))

    def save(self, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, settings: dict
    ) -> "LinearRegressor":
        return cls(**settings)


def fit_least_squares(training: TrainingSet) -> LinearRegressor:
    """Minimize the sum of squared errors, returning the minimum-norm solution if there are several."""
    return fit_ridge(training, alpha=0.0)


def fit_ridge(training: TrainingSet, alpha: float = 1.0) -> LinearRegressor:
    """Minimize the sum of squared errors plus ``alpha`` times the squared L2 norm of the coefficients."""
    moments = training.moments()
    return _build_regressor(moments, _solve_ridge(moments, alpha / training.row_count))


def fit_lasso(training: TrainingSet, alpha: float = 1.0) -> LinearRegressor:
    """Minimize half the mean squared error plus ``alpha`` times the L1 norm of the coefficients."""
    if alpha == 0:
        return fit_least_squares(training)
    return _build_regressor(training.moments(), _solve_lasso(training.moments(), alpha))


def _build_regressor(moments: Moments, coefficients: np.ndarray) -> LinearRegressor:
    return LinearRegressor(
        float(moments.label_mean - moments.means @ coefficients), coefficients.tolist()
    )


def _standard_deviations(moments: Moments) -> np.ndarray:
    """Return each term's scale. Standardizing keeps a rare category's tiny variance distinct from rounding error."""
    return np.sqrt(np.where(moments.variances > 0, moments.variances, 1.0))


def _solve_ridge(moments: Moments, penalty: float) -> np.ndarray:
    if len(moments.means) > MAX_EXACT_TERMS:
        return _solve_conjugate_gradient(moments, penalty)
    if penalty:
        return np.linalg.solve(
            moments.matrix() + penalty * np.eye(len(moments.means)), moments.with_label
        )
    stddevs = _standard_deviations(moments)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.matrix() / np.outer(stddevs, stddevs)
    )
    is_nonzero = eigenvalues > COLLINEAR_VARIANCE * eigenvalues.max()
    basis = eigenvectors[:, is_nonzero]
    solution = (
        basis
        @ (basis.T @ (moments.with_label / stddevs) / eigenvalues[is_nonzero])
        / stddevs
    )
    # The null-space component does not affect the fitted values, so project it out.
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero] / stddevs[:, None])
    return solution - null_basis @ (null_basis.T @ solution)


def _solve_conjugate_gradient(moments: Moments, penalty: float) -> np.ndarray:
    """Solve the normal equations. A zero start and no preconditioning keep the iterates out of the null space."""
    stddevs = _standard_deviations(moments)
    tolerance = GRADIENT_TOLERANCE * math.sqrt(
        moments.label_variance + moments.label_mean**2
    )
    weights = np.zeros_like(stddevs)
    residual = moments.with_label
    direction = moments.with_label
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(residual / stddevs) <= tolerance:
            return weights
        product = moments.times(direction) + penalty * direction
        if not direction @ product > 0:
            break
        step = residual @ residual / (direction @ product)
        weights = weights + step * direction
        new_residual = residual - step * product
        residual, direction = (
            new_residual,
            new_residual
            + new_residual @ new_residual / (residual @ residual) * direction,
        )
    raise ArithmeticError("conjugate gradients did not converge")


def _solve_lasso(moments: Moments, alpha: float) -> np.ndarray:
    """Solve the lasso with FISTA (Beck and Teboulle, 2009), using the duality gap as the stopping criterion."""
    stddevs = _standard_deviations(moments)
    label_cov = moments.with_label / stddevs
    penalties = alpha / stddevs
    cov_matvec = (
        moments.times if len(label_cov) > MAX_EXACT_TERMS else moments.matrix().dot
    )

    def corr_matvec(vector: np.ndarray) -> np.ndarray:
        return cov_matvec(vector / stddevs) / stddevs

    weights = lookahead = np.zeros_like(label_cov)
    neg_grad = lookahead_neg_grad = label_cov
    step = 1 / moments.eigenvalue_bound
    momentum_iters = 0
    for _ in range(MAX_ITERATIONS):
        loss = max(moments.label_variance - (label_cov + neg_grad) @ weights, 0.0) / 2
        l1_term = penalties @ np.abs(weights)
        dual_scale = 1 / max(np.max(np.abs(neg_grad) / penalties), 1.0)
        gap = (1 - dual_scale) ** 2 * loss + l1_term - dual_scale * neg_grad @ weights
        if gap <= LASSO_TOLERANCE * (loss + l1_term):
            return weights / stddevs
        prox_input = lookahead + step * lookahead_neg_grad
        new_weights = prox_input - np.clip(
            prox_input, -step * penalties, step * penalties
        )
        if (
            np.abs(new_weights - lookahead).max()
            <= LASSO_RESOLUTION * np.abs(new_weights).max()
        ):
            # When the penalty is lost to rounding, the least-squares loss is a tighter lower bound on the objective.
            ols_diff = weights - _solve_ridge(moments, 0.0) * stddevs
            if min(
                gap, l1_term + ols_diff @ corr_matvec(ols_diff) / 2
            ) <= LASSO_MAX_DUALITY_GAP * (loss + l1_term):
                return weights / stddevs
            break
        # Adaptive restart: reset the momentum whenever the update points in an ascent direction.
        momentum_iters = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_iters + 1
        )
        momentum = momentum_iters / (momentum_iters + 3)
        new_neg_grad = label_cov - corr_matvec(new_weights)
        lookahead = new_weights + momentum * (new_weights - weights)
        lookahead_neg_grad = new_neg_grad + momentum * (new_neg_grad - neg_grad)
        weights, neg_grad = new_weights, new_neg_grad
    raise ArithmeticError(
        "the lasso could not be brought provably close to its minimum"
    )
