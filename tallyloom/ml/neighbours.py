"""K-nearest neighbours regression: predict the mean label of the nearest training rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ml.encoding import Encoder
from tallyloom.ml.training import TrainingSet
from tallyloom.operators.joins import hint_merge_join
from tallyloom.operators.nearest import FeatureSpace, find_nearest_neighbors


@dataclass(frozen=True)
class NeighbourRegressor:
    """A KNN regressor that stores its training rows as a DataFrame and adds ``neighbour_ids`` to each prediction."""

    points: DataFrame
    k: int
    slack: float

    def predict(self, rows: DataFrame, encoder: Encoder, id_column: str) -> DataFrame:
        scaling = {
            name: (mean, encoder.scaler.scales[name])
            for name, mean in encoder.scaler.means.items()
        }
        space = FeatureSpace(scaling, slots=list(encoder.slots()))
        queries_df = rows.withColumn("query_id", F.col(id_column))
        neighbours_df = find_nearest_neighbors(
            self.points, queries_df, space, self.k, self.slack
        )
        predictions_df = neighbours_df.groupBy(F.col("query_id").alias(id_column)).agg(
            F.sort_array(F.collect_list("point_id")).alias("neighbour_ids"),
            F.avg("point_value").alias("predicted"),
        )
        return rows.join(hint_merge_join(predictions_df), id_column)

    def save(self, folder: str) -> dict:
        self.points.write.parquet(f"{folder}/points")
        return {"k": self.k, "slack": self.slack}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, settings: dict
    ) -> "NeighbourRegressor":
        return cls(spark.read.parquet(f"{folder}/points"), **settings)


def fit_neighbours(
    training: TrainingSet, k: int = 5, slack: float = 0.0
) -> NeighbourRegressor:
    """Fit a ``k``-nearest neighbours regressor on the encoded features; ``slack`` > 0 makes the search approximate."""
    problem = training.problem
    points_df = training.rows.select(
        F.col(problem.id_column).alias("point_id"),
        F.col(problem.label).alias("point_value"),
        *problem.numeric,
        *training.encoder.slots(),
    )
    return NeighbourRegressor(points_df, k, slack)
