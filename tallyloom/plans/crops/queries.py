"""Entry points for crop yield analysis and modeling.

``source`` is the location of the input tables. Jobs that write take an ``output`` directory, which defaults to
a new directory under ``spark.checkpoint.dir``. Models use only complete, deduplicated observations, are fitted
on the training set alone, and are evaluated on the test rows whose area and item occur in the training set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.ml.encoding import (
    Encoder,
    Scaler,
    index_column_name,
    with_category_index,
)
from tallyloom.ml.evaluation import compare_models, regression_metrics
from tallyloom.ml.model import Model
from tallyloom.ml.problem import split_train_test
from tallyloom.ml.tree import MAX_DEPTH
from tallyloom.operators import profiling
from tallyloom.operators.cleaning import nan_to_null
from tallyloom.operators.ordering import top_n_rows
from tallyloom.plans.crops import ingest, study
from tallyloom.plans.crops.tables import (
    CSV_LINES,
    OBSERVATIONS,
    REQUESTS,
    YIELD_PROBLEM,
)
from tallyloom.session import materialize, resolve_output_dir
from tallyloom.sources.stored import StoredTable, write_quarantine


def _read_observation_values(spark: SparkSession, source: str) -> DataFrame:
    return OBSERVATIONS.read(spark, source).drop("row_id")


def _read_distinct_observations(spark: SparkSession, source: str) -> DataFrame:
    return study.deduplicate_observations(OBSERVATIONS.read(spark, source))


def _load_examples_and_train(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(crop_split(spark, source))
    return examples, split_train_test(examples)[0]


def _fit_coefficients(
    spark: SparkSession, source: str, kind: str, alpha: float
) -> DataFrame:
    training_set, _ = study.prepare_train_test(OBSERVATIONS.read(spark, source))
    return Model.fit(kind, training_set, alpha=alpha).coefficients(spark)


def _predict_test_set(
    spark: SparkSession, source: str, kind: str, **settings: float
) -> DataFrame:
    training_set, test = study.prepare_train_test(OBSERVATIONS.read(spark, source))
    return Model.fit(kind, training_set, **settings).predict(test)


def _to_knn_schema(predictions: DataFrame) -> DataFrame:
    # Unlike select(), to() also works when the training set was empty and neighbour_ids is therefore missing.
    schema_ddl = "row_id bigint, hg_ha_yield bigint, neighbour_ids array<bigint>, predicted double"
    return predictions.to(StructType.fromDDL(schema_ddl))


def crop_training_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    kind: str = "tree",
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Run the training pipeline: ingest raw CSV, profile the data, compare five regressors and save one model."""
    return study.run_training_pipeline(
        CSV_LINES.read(spark, source),
        resolve_output_dir(spark, output),
        kind,
        max_depth,
    )


def crop_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load raw CSV lines into a typed table, dropping the index column and quarantining malformed lines."""
    return ingest.load_observations(
        CSV_LINES.read(spark, source), resolve_output_dir(spark, output)
    )


def crop_csv_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return malformed CSV lines with their rejection reasons, so they can be fixed upstream."""
    return ingest.quarantine_rejects(
        CSV_LINES.read(spark, source), resolve_output_dir(spark, output)
    )


def crop_csv_infer_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each CSV file's column types from all of its values."""
    return ingest.infer_column_types(CSV_LINES.read(spark, source))


def crop_head(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the first observations in file order, without the index column."""
    return top_n_rows(
        nan_to_null(OBSERVATIONS.read(spark, source)), ["row_id"], rows, "row_no"
    ).drop("row_id")


def crop_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated observations and verify that the written table has no duplicates."""
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, output)}/clean_observations"
    )
    snapshot = table.replace(_read_distinct_observations(spark, source))
    if (
        duplicate_count := profiling.duplicate_summary(snapshot.drop("row_id"))
        .first()
        .duplicate_rows
    ):
        raise RuntimeError(f"{duplicate_count} duplicates remain in {table.path}")
    return snapshot


def crop_column_info(spark: SparkSession, source: str) -> DataFrame:
    """Return each column's position, type, and counts of non-missing and missing values."""
    return profiling.column_info(_read_observation_values(spark, source))


def crop_duplicate_count(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of duplicate observations and the table's shape after deduplication."""
    return profiling.duplicate_summary(_read_observation_values(spark, source))


def crop_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column after deduplication."""
    return profiling.describe(
        materialize(
            _read_distinct_observations(spark, source).drop(
                "row_id", *YIELD_PROBLEM.categorical
            )
        )
    )


def crop_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile all columns after deduplication: types, missing and distinct counts, and exact statistics."""
    return profiling.full_profile(
        materialize(_read_distinct_observations(spark, source).drop("row_id"))
    )


def crop_quartiles_approx(
    spark: SparkSession, source: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate each numeric column's quartiles after deduplication, in fewer passes than exact quartiles need."""
    return profiling.approximate_percentiles(
        _read_distinct_observations(spark, source).drop("row_id"),
        [25, 50, 75],
        rank_error,
    )


def crop_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns after deduplication."""
    return profiling.correlation_matrix(
        _read_distinct_observations(spark, source).drop("row_id")
    )


def crop_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact distinct count of each column."""
    return profiling.distinct_counts(_read_observation_values(spark, source))


def crop_item_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rank crops by their number of distinct observations."""
    return profiling.value_counts(_read_distinct_observations(spark, source), "item")


def crop_area_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct observation count and total yield per country, in order of first appearance."""
    return study.compute_yield_totals(
        _read_distinct_observations(spark, source), "area"
    )


def crop_item_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct observation count and total yield per crop, in order of first appearance."""
    return study.compute_yield_totals(
        _read_distinct_observations(spark, source), "item"
    )


def crop_category_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distinct observation count and total and mean yield per country and per crop in one pass."""
    return profiling.category_summary(
        _read_distinct_observations(spark, source),
        YIELD_PROBLEM.categorical,
        YIELD_PROBLEM.label,
    )


def crop_split(spark: SparkSession, source: str) -> DataFrame:
    """Return the features and label of each valid observation, with a deterministic 80/20 train/test split."""
    return study.split_examples(OBSERVATIONS.read(spark, source))


def crop_standard_scale(spark: SparkSession, source: str) -> DataFrame:
    """Standardize the four numeric features using training set statistics."""
    examples, train = _load_examples_and_train(spark, source)
    scaler = Scaler.fit(train, YIELD_PROBLEM.numeric)
    column_aliases = zip(
        YIELD_PROBLEM.numeric, ["year_z", "rain_z", "pesticides_z", "temp_z"]
    )
    return examples.select(
        "row_id",
        "split",
        *[scaler.scaled(column).alias(alias) for column, alias in column_aliases],
    )


def crop_one_hot(spark: SparkSession, source: str) -> DataFrame:
    """Encode country and crop as indices into the training categories, with the one-hot vector size of each."""
    examples, train = _load_examples_and_train(spark, source)
    columns = ["row_id", "split"]
    for name in YIELD_PROBLEM.categorical:
        examples, vector_size = with_category_index(examples, train, name)
        columns += [index_column_name(name), F.lit(vector_size).alias(f"{name}_width")]
    return examples.select(*columns)


def crop_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build each observation's feature vector; test rows with an unseen category get none and are quarantined."""
    examples, train = _load_examples_and_train(spark, source)
    encoder = Encoder.fit(train, YIELD_PROBLEM.numeric, YIELD_PROBLEM.categorical)
    encoded = encoder.with_features(examples)
    unseen = encoded.filter(~encoder.one_hot.is_known()).select(
        "row_id", *YIELD_PROBLEM.categorical
    )
    write_quarantine(unseen, f"{resolve_output_dir(spark, output)}/unseen_categories")
    return encoded.select("row_id", "split", "features", YIELD_PROBLEM.label)


def crop_linear_regression(spark: SparkSession, source: str) -> DataFrame:
    """Predict test set yields with ordinary least squares regression."""
    return _predict_test_set(spark, source, "linear").select(
        "row_id", YIELD_PROBLEM.label, "predicted"
    )


def crop_lasso(spark: SparkSession, source: str, alpha: float = 1.0) -> DataFrame:
    """Fit a lasso (L1-regularized) regression of yield and return its coefficients."""
    return _fit_coefficients(spark, source, "lasso", alpha)


def crop_ridge(spark: SparkSession, source: str, alpha: float = 1.0) -> DataFrame:
    """Fit a ridge (L2-regularized) regression of yield and return its coefficients."""
    return _fit_coefficients(spark, source, "ridge", alpha)


def crop_decision_tree(
    spark: SparkSession, source: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Predict test set yields with a regression tree."""
    return _predict_test_set(spark, source, "tree", max_depth=max_depth).select(
        "row_id", YIELD_PROBLEM.label, "predicted"
    )


def crop_tree_tuning_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    depths: Sequence[int] = (4, 8, 12, 16),
) -> DataFrame:
    """Tune the tree's maximum depth on the test set and save the best tree for scoring."""
    return study.tune_and_save(
        OBSERVATIONS.read(spark, source), resolve_output_dir(spark, output), depths
    )


def crop_knn_regression(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Predict each test set yield as the mean of its exact k nearest neighbours in the training set."""
    return _to_knn_schema(_predict_test_set(spark, source, "knn", k=k))


def crop_knn_approx(
    spark: SparkSession, source: str, k: int = 5, slack: float = 1.0
) -> DataFrame:
    """Predict test set yields from approximate neighbours, at most ``1 + slack`` times as far as the exact ones."""
    return _to_knn_schema(_predict_test_set(spark, source, "knn", k=k, slack=slack))


def crop_model_leaderboard(
    spark: SparkSession, source: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Evaluate five regressors on the same test set and rank them by descending R-squared."""
    training_set, test = study.prepare_train_test(OBSERVATIONS.read(spark, source))
    return compare_models(
        training_set, test, settings={"tree": {"max_depth": max_depth}}
    ).leaderboard


def crop_metrics_by_item(
    spark: SparkSession, source: str, kind: str = "linear"
) -> DataFrame:
    """Compute a model's test set metrics per crop, to show where it performs poorly."""
    return regression_metrics(
        _predict_test_set(spark, source, kind), YIELD_PROBLEM.label, by=["item"]
    )


def crop_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    kind: str = "tree",
    max_depth: int = MAX_DEPTH,
    model: str | None = None,
) -> DataFrame:
    """Score the prediction requests and write the results, first fitting and saving a model if none is given."""
    output_dir = resolve_output_dir(spark, output)
    if model is None:
        model = f"{output_dir}/model"
        study.fit_and_save(OBSERVATIONS.read(spark, source), model, kind, max_depth)
    return crop_scoring_job(spark, source, model, output_dir)


def crop_predictions_ridge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ridge regression, then use it to score the prediction requests."""
    return crop_predictions(spark, source, output, kind="ridge")


def crop_scoring_job(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the prediction requests with a saved model and write the results, flagging unscorable requests.

    A given ``model`` path is read-only; a missing or partially written model is an error. If omitted, the tree
    from :func:`crop_training_job` is first fitted on the CSV lines and saved under ``training`` in the output.
    """
    output_dir = resolve_output_dir(spark, output)
    if model is None:
        model = f"{output_dir}/training/model"
        observations = study.ingest_observations(
            CSV_LINES.read(spark, source), f"{output_dir}/training"
        )
        study.fit_and_save(observations, model, "tree")
    predictions = study.score_requests(spark, model, REQUESTS.read(spark, source))
    return StoredTable(spark, f"{output_dir}/predictions").replace(predictions)
