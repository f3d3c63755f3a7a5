"""An unpruned squared-error regression tree, trained with MLlib.

Each column's categories are ranked once by mean training label and then split like a numeric feature (Wright
and König, 2019). One-hot encoding would split off one category per level and need a very deep tree. MLlib's own
categorical splits reorder at every node, which overfits badly on rare categories.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import array_literal
from tallyloom.ml.encoding import Encoder
from tallyloom.ml.training import TrainingSet

# Each level costs one pass over the data and doubles the size of the model.
MAX_DEPTH = 12
BINS_PER_FEATURE = 64
MAX_PARTITION_ROWS = 2_000_000


@dataclass(frozen=True)
class TreeRegressor:
    """Predicts the mean training label of a row's leaf. ``ranks`` maps category indices to their rank by mean label."""

    tree: DecisionTreeRegressionModel
    ranks: Mapping[str, Sequence[int]]

    def predict(self, rows: DataFrame, encoder: Encoder, id_column: str) -> DataFrame:
        return self.tree.transform(
            rows.withColumn("_features", _assemble_features(encoder, self.ranks))
        ).drop("_features")

    def save(self, folder: str) -> dict:
        self.tree.write().save(f"{folder}/tree")
        return {"ranks": self.ranks}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: dict) -> "TreeRegressor":
        return cls(
            DecisionTreeRegressionModel.read().session(spark).load(f"{folder}/tree"),
            **settings,
        )


def fit_tree(
    training: TrainingSet, max_depth: int = MAX_DEPTH, seed: int = 0
) -> TreeRegressor:
    """Fit a tree deterministically, regardless of row order or cluster size."""
    problem = training.problem
    ranks = _category_ranks(training)
    train_df = training.rows.select(
        problem.id_column, problem.label, *problem.numeric, *ranks
    )
    # MLlib samples candidate splits per partition, so partition and sort by id for reproducibility. Each
    # partition also sends a histogram per node; the square root balances that cost against the scan.
    num_partitions = math.ceil(
        max(math.sqrt(training.row_count) / 50, training.row_count / MAX_PARTITION_ROWS)
    )
    partitioned_df = train_df.repartition(
        num_partitions, problem.id_column
    ).sortWithinPartitions(problem.id_column)
    estimator = DecisionTreeRegressor(
        featuresCol="_features",
        labelCol=problem.label,
        predictionCol="predicted",
        maxDepth=max_depth,
        maxBins=BINS_PER_FEATURE,
        seed=seed,
    )
    return TreeRegressor(
        estimator.fit(
            partitioned_df.withColumn(
                "_features", _assemble_features(training.encoder, ranks)
            )
        ),
        ranks,
    )


def _category_ranks(training: TrainingSet) -> dict[str, list[int]]:
    slots = training.encoder.slots()
    label = training.problem.label
    if not slots:
        return {}
    means_df = (
        training.rows.unpivot(label, list(slots), "_column", "_slot")
        .groupBy("_column", "_slot")
        .avg(label)
    )
    ranks = {column: [0] * count for column, count in slots.items()}
    for rank, (column, slot, _) in enumerate(
        sorted(means_df.collect(), key=lambda row: row[::-1])
    ):
        ranks[column][slot] = rank
    return ranks


def _assemble_features(encoder: Encoder, ranks: Mapping[str, Sequence[int]]) -> Column:
    # Trees are invariant to feature scaling, so numeric features stay unscaled.
    numeric_cols = [F.col(name).cast("double") for name in encoder.scaler.means]
    categorical_cols = [
        array_literal(slot_ranks, "double")[F.col(slot)]
        for slot, slot_ranks in ranks.items()
    ]
    return array_to_vector(F.array(*numeric_cols, *categorical_cols))
