"""Regression problem definition and deterministic train/test splitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_of
from tallyloom.functions.numbers import is_finite


@dataclass(frozen=True)
class RegressionProblem:
    """The columns of a regression: a unique id, the numeric and categorical features, and the label."""

    id_column: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    label: str

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def has_features(self) -> Column:
        """Return a non-null predicate that is true if no feature is null, NaN or infinite."""
        not_null_checks = [F.col(name).isNotNull() for name in self.features]
        return all_of(
            [*not_null_checks, *[is_finite(F.col(name)) for name in self.numeric]]
        )

    def examples(self, df: DataFrame) -> DataFrame:
        """Select the id, features and label of the rows with complete features and a finite label."""
        valid_df = df.filter(self.has_features() & is_finite(F.col(self.label)))
        return valid_df.select(self.id_column, *self.features, self.label)


def with_split(
    df: DataFrame, id_column: str, test_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Add a ``split`` column that is 'test' for about ``test_share`` of the rows and 'train' for the rest.

    The assignment depends only on a hash of the seed and the id. Unlike ``randomSplit``, it is stable
    when the data is repartitioned, a task is retried or other rows are added.
    """
    if not 0 <= test_share < 1:
        raise ValueError(f"test_share must be at least 0 and below 1, not {test_share}")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")))
    return df.withColumn(
        "split",
        F.when(digest < f"{int(test_share * 16**8):08x}", "test").otherwise("train"),
    )


def split_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame produced by :func:`with_split`."""
    return split_df.filter(F.col("split") == "train"), split_df.filter(
        F.col("split") == "test"
    )
