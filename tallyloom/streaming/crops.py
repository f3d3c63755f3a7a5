"""Streaming inference for crop yield requests."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.ml.model import Model
from tallyloom.operators.changes import lower_bound_predicate
from tallyloom.plans.crops.study import fit_and_save
from tallyloom.plans.crops.tables import OBSERVATIONS, REQUESTS
from tallyloom.session import materialize, resolve_output_dir
from tallyloom.sources.stored import AppendOnlyTable, VersionedDirectory
from tallyloom.streaming.runner import run_foreach_batch


def _filter_unscored_requests(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    requests = materialize(requests)
    # The semi join can broadcast the batch, whereas a direct anti join would shuffle all stored predictions.
    already_scored = predictions.filter(
        lower_bound_predicate(requests, "request_id")
    ).join(requests, "request_id", "semi")
    return requests.join(already_scored, "request_id", "anti")


def stream_crop_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Append one prediction per request to a table, using a saved model or a tree fitted on the first run.

    Retried requests can arrive arbitrarily late. They are deduplicated against the stored predictions, so
    executors hold no state that grows with the number of requests.
    """
    output_dir = resolve_output_dir(spark, output)
    if model is None:
        model = f"{output_dir}/model"
        if not VersionedDirectory(spark, model).exists():
            fit_and_save(OBSERVATIONS.read(spark, source), model, "tree")
    loaded_model = Model.load(spark, model)
    predictions = AppendOnlyTable(spark, f"{output_dir}/answers")

    def score_batch(requests: DataFrame, batch_name: str) -> None:
        unscored = (
            _filter_unscored_requests(requests.distinct(), predictions.read())
            if predictions.exists()
            else requests.distinct()
        )
        predictions.append(loaded_model.score(unscored, "request_id"), batch_name)

    run_foreach_batch(
        REQUESTS.stream(spark, source, files_per_batch),
        score_batch,
        f"{output_dir}/answers_checkpoint",
        interval,
    )
    return predictions.read()
