"""In-memory NumPy reference implementations of the regression models."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyloom.ml.problem import RegressionProblem


@dataclass
class DesignMatrix:
    problem: RegressionProblem
    train: pd.DataFrame

    def categories(self, column: str) -> list[str]:
        return sorted(self.train[column].unique())

    def known(self, df: pd.DataFrame) -> pd.DataFrame:
        known_masks = [
            df[name].isin(self.categories(name)) for name in self.problem.categorical
        ]
        return df[np.all(known_masks, axis=0)]

    def matrix(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {}
        for name in self.problem.numeric:
            values = self.train[name]
            columns[name] = (df[name] - values.mean()) / (
                values.std(ddof=0) if values.nunique() > 1 else 1
            )
        for name in self.problem.categorical:
            columns |= {
                f"{name}={value}": (df[name] == value) * 1.0
                for value in self.categories(name)[1:]
            }
        return pd.DataFrame(columns)

    def ridge(self, alpha: float) -> dict[str, float]:
        """Return ridge coefficients by term. With ``alpha=0`` this is the minimum-norm least-squares solution."""
        x = self.matrix(self.train)
        y = self.train[self.problem.label]
        x_augmented = np.vstack([x - x.mean(), np.sqrt(alpha) * np.eye(x.shape[1])])
        weights = np.linalg.lstsq(
            x_augmented, np.r_[y - y.mean(), np.zeros(x.shape[1])], rcond=1e-10
        )[0]
        return {
            "intercept": y.mean() - x.mean() @ weights,
            **dict(zip(x.columns, weights)),
        }

    def predict(self, coefficients: dict[str, float], df: pd.DataFrame) -> pd.Series:
        x = self.matrix(df)
        return (
            x @ np.array([coefficients[term] for term in x.columns])
            + coefficients["intercept"]
        )

    def assert_lasso_optimum(
        self, coefficients: dict[str, float], alpha: float
    ) -> None:
        """Assert the KKT conditions: the L1 subgradient is sign(weight), or within [-1, 1] for a zero weight."""
        x = self.matrix(self.train)
        residuals = self.train[self.problem.label] - self.predict(
            coefficients, self.train
        )
        assert abs(residuals.mean()) < 1e-3 * alpha
        for term, subgradient in (x.T @ residuals / len(x) / alpha).items():
            weight = coefficients[term]
            assert (
                abs(subgradient - np.sign(weight)) < 1e-3
                if weight
                else abs(subgradient) < 1 + 1e-3
            ), term


def metrics(actual: pd.Series, predicted: pd.Series) -> tuple[int, float, float | None]:
    """Return the row count, mean absolute error and coefficient of determination (R-squared)."""
    errors = actual - predicted
    r2 = (
        float(1 - (errors**2).mean() / actual.var(ddof=0))
        if actual.nunique() > 1
        else None
    )
    return len(actual), float(errors.abs().mean()), r2
