"""Crop yield pipeline: clean and profile observations, compare models and save one for scoring."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ml.evaluation import compare_models
from tallyloom.ml.model import MODEL_SPECS, Model
from tallyloom.ml.problem import split_train_test, with_split
from tallyloom.ml.training import TrainingSet
from tallyloom.ml.tree import MAX_DEPTH
from tallyloom.ml.tuning import tune_max_depth
from tallyloom.operators import profiling
from tallyloom.operators.cleaning import drop_duplicate_rows, nan_to_null
from tallyloom.plans.crops.ingest import load_observations
from tallyloom.plans.crops.tables import YIELD_PROBLEM
from tallyloom.session import materialize, run_concurrently
from tallyloom.sources.stored import StoredTable


def ingest_observations(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load CSV lines into ``output_dir`` and return the observations, with ``line_id`` renamed to ``row_id``."""
    return (
        load_observations(lines, output_dir)
        .withColumnRenamed("line_id", "row_id")
        .drop("file_name")
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Convert NaN to null and deduplicate on all columns except ``row_id``, keeping the first occurrence."""
    return drop_duplicate_rows(nan_to_null(observations), "row_id")


def compute_yield_totals(deduplicated: DataFrame, category_column: str) -> DataFrame:
    """Return the observation count and total yield per area or item, in order of first appearance."""
    totals = profiling.category_totals(
        deduplicated, category_column, YIELD_PROBLEM.label, "row_id"
    )
    return totals.withColumnRenamed("total", "total_yield")


def split_examples(observations: DataFrame) -> DataFrame:
    """Assign a ``split`` to the complete observations, deduplicating first to prevent train/test leakage."""
    examples = with_split(
        drop_duplicate_rows(YIELD_PROBLEM.examples(observations), "row_id"), "row_id"
    )
    return examples.select(
        "row_id", "split", *YIELD_PROBLEM.features, YIELD_PROBLEM.label
    )


def prepare_train_test(observations: DataFrame) -> tuple[TrainingSet, DataFrame]:
    """Return the training set, with preprocessing fitted on it alone, and the raw test rows."""
    train, test = split_train_test(materialize(split_examples(observations)))
    return TrainingSet(YIELD_PROBLEM, train), test


def fit_and_save(
    observations: DataFrame, model_path: str, kind: str, max_depth: int = MAX_DEPTH
) -> None:
    """Fit a model and publish it after verifying that the saved copy reproduces its test set predictions."""
    training_set, test = prepare_train_test(observations)
    hyperparams = {"max_depth": max_depth} if kind == "tree" else {}
    Model.fit(kind, training_set, **hyperparams).save(
        observations.sparkSession, model_path, check_rows=test
    )


def tune_and_save(
    observations: DataFrame, output_dir: str, depths: Sequence[int]
) -> DataFrame:
    """Save the best tree as ``model``, write ``depth_metrics`` and return every tree's prediction for every row."""
    spark = observations.sparkSession
    examples = materialize(split_examples(observations))
    train, test = split_train_test(examples)
    search = tune_max_depth(TrainingSet(YIELD_PROBLEM, train), test, depths)
    search.best.save(spark, f"{output_dir}/model", check_rows=test)
    StoredTable(spark, f"{output_dir}/depth_metrics").replace(search.report)
    is_saved = (F.col("max_depth") == search.best_depth).alias("saved")
    return search.predict(examples).select(
        "max_depth", "row_id", "split", YIELD_PROBLEM.label, "predicted", is_saved
    )


def score_requests(
    spark: SparkSession, model_path: str, requests: DataFrame
) -> DataFrame:
    """Deduplicate the requests and score them using only the saved model."""
    return Model.load(spark, model_path).score(requests.distinct(), "request_id")


def write_profile(
    observations: DataFrame, deduplicated: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write missing-value and duplicate reports for the raw data, and statistics for the deduplicated data."""
    spark = observations.sparkSession
    raw_values = observations.drop("row_id")
    deduplicated_values = deduplicated.drop("row_id")
    reports: dict[str, Callable[[], DataFrame]] = {
        "column_info": lambda: profiling.column_info(raw_values),
        "duplicate_count": lambda: profiling.duplicate_summary(raw_values),
        "statistics": lambda: profiling.describe(deduplicated_values),
        "correlations": lambda: profiling.correlation_matrix(deduplicated_values),
        "distinct_counts": lambda: profiling.distinct_counts(deduplicated_values),
        "area_totals": lambda: compute_yield_totals(deduplicated, "area"),
        "item_totals": lambda: compute_yield_totals(deduplicated, "item"),
    }

    def write_report(name: str) -> DataFrame:
        return StoredTable(spark, f"{output_dir}/{name}").replace(reports[name]())

    return run_concurrently(
        spark, {name: partial(write_report, name) for name in reports}
    )


def compare_and_save(
    deduplicated: DataFrame, output_dir: str, selected_kind: str, max_depth: int
) -> DataFrame:
    """Write the leaderboard of all model kinds and save the ``selected_kind`` model regardless of its rank."""
    spark = deduplicated.sparkSession
    selected_title = MODEL_SPECS[selected_kind].title
    train, test = split_train_test(
        with_split(YIELD_PROBLEM.examples(deduplicated), "row_id")
    )
    training_set = TrainingSet(YIELD_PROBLEM, train)
    comparison = compare_models(
        training_set, test, settings={"tree": {"max_depth": max_depth}}
    )
    comparison.models[selected_kind].save(spark, f"{output_dir}/model", check_rows=test)
    summary = comparison.leaderboard.select(
        "model",
        F.lit(training_set.row_count).cast("bigint").alias("train_rows"),
        *comparison.leaderboard.columns[1:],
        (F.col("model") == selected_title).alias("saved"),
    )
    StoredTable(spark, f"{output_dir}/leaderboard").replace(summary)
    return summary


def run_training_pipeline(
    lines: DataFrame,
    output_dir: str,
    selected_kind: str = "tree",
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Ingest CSV lines, write the observations, profile, leaderboard and model, and return the leaderboard."""
    observations = ingest_observations(lines, output_dir)
    deduplicated = materialize(deduplicate_observations(observations))
    steps = {
        "profile": lambda: write_profile(
            observations, deduplicated, f"{output_dir}/profile"
        ),
        "models": lambda: compare_and_save(
            deduplicated, output_dir, selected_kind, max_depth
        ),
    }
    return run_concurrently(lines.sparkSession, steps)["models"]
