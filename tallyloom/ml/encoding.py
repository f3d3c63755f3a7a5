"""Feature preprocessing that is fitted on training data and then applied unchanged to any DataFrame.

A category is stored as its index among the training categories (the ``<column>_slot`` column) rather than as a
one-hot vector. Models use these indices directly, so rows stay narrow regardless of cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_of
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.ordering import with_rank
from tallyloom.session import materialize

# Categories are stored in the model and sent to every executor, so their number is limited.
MAX_CATEGORIES = 1_000_000


def index_column_name(name: str) -> str:
    return f"{name}_slot"


def with_category_index(
    rows: DataFrame, train: DataFrame, name: str
) -> tuple[DataFrame, int]:
    """Return ``rows`` with the category index that :class:`OneHot` would assign, and the number of indicators.

    No model is built and no categories are collected to the driver, so there is no cardinality limit.
    """
    categories_df = materialize(train.select(name).dropna().distinct())
    index_col = index_column_name(name)
    indexed_df = with_rank(categories_df, [name], name=index_col).withColumn(
        index_col, (F.col(index_col) - 1).cast("int")
    )
    return null_safe_join(rows, indexed_df, [name], "left"), max(
        categories_df.count() - 1, 0
    )


@dataclass(frozen=True)
class Scaler:
    """Standardizes by the training mean and population standard deviation; constant columns are only centred."""

    row_count: int
    means: Mapping[str, float | None]
    scales: Mapping[str, float]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "Scaler":
        def compute_stats(values: Column) -> Column:
            # Detect constant columns by min == max, since rounding can give them a tiny nonzero standard deviation.
            constant_case = F.when(
                F.min(values) == F.max(values), F.array(F.min(values), F.lit(1.0))
            )
            return constant_case.otherwise(F.array(F.avg(values), F.stddev_pop(values)))

        row_count, *stats = train.agg(
            F.count("*"), *[compute_stats(F.col(c).cast("double")) for c in columns]
        ).first()
        means = {name: mean for name, (mean, _) in zip(columns, stats)}
        return cls(
            row_count,
            means,
            {name: stddev or 1.0 for name, (_, stddev) in zip(columns, stats)},
        )

    def scaled(self, name: str) -> Column:
        """Return the standardized column, which is null if there were no training rows."""
        return (F.col(name).cast("double") - self.means[name]) / self.scales[name]


@dataclass(frozen=True)
class OneHot:
    """One-hot encodes each column's training categories in code-point order. The first (index 0) has no indicator."""

    categories: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "OneHot":
        values_df = train.select(
            F.posexplode(F.array(*[F.col(name).cast("string") for name in columns]))
        )
        category_rows = (
            values_df.dropna().distinct().limit(MAX_CATEGORIES + 1).collect()
        )
        if len(category_rows) > MAX_CATEGORIES:
            raise ValueError(
                f"{list(columns)} hold over {MAX_CATEGORIES} categories, too many for indicators"
            )
        return cls(
            {
                name: sorted(v for pos, v in category_rows if pos == i)
                for i, name in enumerate(columns)
            }
        )

    def width(self, name: str) -> int:
        """Return the number of indicators for a column."""
        return max(len(self.categories[name]) - 1, 0)

    @cached_property
    def _indexers(self) -> dict[str, StringIndexerModel]:
        return {
            name: StringIndexerModel.from_labels(
                list(categories), name, index_column_name(name), handleInvalid="keep"
            )
            for name, categories in self.categories.items()
        }

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add a ``<column>_slot`` category index for each column. Categories unseen in training get null, never 0."""
        for name, categories in self.categories.items():
            index_col = index_column_name(name)
            indexer = self._indexers[name]
            df = indexer.transform(df).withColumn(
                index_col,
                F.nullif(F.col(index_col).cast("int"), F.lit(len(categories))),
            )
        return df

    def is_known(self) -> Column:
        """Return whether all of a row's categories were seen in training. Requires the index columns."""
        return all_of(
            F.col(index_column_name(name)).isNotNull() for name in self.categories
        )

    def indicators(self, name: str) -> Column:
        """Build a column's 0/1 indicator array from its category index."""
        index = F.col(index_column_name(name))
        zero = F.lit(0.0)
        width = self.width(name)
        full_vector = F.concat(
            F.array_repeat(zero, index),
            F.array(F.lit(1.0)),
            F.array_repeat(zero, width - index),
        )
        return F.slice(full_vector, 2, width)


@dataclass(frozen=True)
class Encoder:
    """The full preprocessing pipeline: standardized numeric features, then each categorical column's indicators."""

    scaler: Scaler
    one_hot: OneHot

    @classmethod
    def fit(
        cls, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> "Encoder":
        return cls(Scaler.fit(train, numeric), OneHot.fit(train, categorical))

    @property
    def terms(self) -> list[str]:
        """The feature names, in feature vector order."""
        categories = self.one_hot.categories
        return [
            *self.scaler.means,
            *[
                f"{name}={value}"
                for name in categories
                for value in categories[name][1:]
            ],
        ]

    def numbers(self) -> list[Column]:
        return [self.scaler.scaled(name) for name in self.scaler.means]

    def slots(self) -> dict[str, int]:
        """Return the number of categories for each index column, keyed by its name."""
        return {
            index_column_name(name): len(values)
            for name, values in self.one_hot.categories.items()
        }

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the index columns and the dense ``features`` array, which is null for rows with an unseen category."""
        vector = F.concat(
            F.array(*self.numbers()),
            *map(self.one_hot.indicators, self.one_hot.categories),
        )
        return self.one_hot.with_slots(df).withColumn(
            "features", F.when(self.one_hot.is_known(), vector)
        )
