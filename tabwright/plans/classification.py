"""Jobs that train and compare binary classifiers.

Every job splits the data first, so test rows never leak into preprocessing, tuning or fitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabwright.concurrency import map_concurrently, run_concurrently
from tabwright.functions.columns import column
from tabwright.models.boosting import BoostedClassifier
from tabwright.models.forest import ForestClassifier
from tabwright.models.logistic import Logistic
from tabwright.models.training import (
    PROBABILITY,
    PreprocessingStages,
    prepare_features,
    fit_pipeline,
    predict,
)
from tabwright.models.trees import TreeLearner
from tabwright.models.tuning import (
    Grid,
    Search,
    cross_predict,
    grid_search,
    prepare_folds,
)
from tabwright.operators.cleaning import filter_binary_labels, check_no_leakage
from tabwright.operators.frames import (
    create_local_df,
    select_columns,
    ensure_min_partitions,
)
from tabwright.operators.joins import reindex_to_domain
from tabwright.operators.metrics import (
    ACTUAL,
    CONFUSION_CELLS,
    CLASSIFICATION_SCORES,
    PREDICTED,
    add_gain_over_baseline,
    classification_metrics,
)
from tabwright.operators.schema import Features, infer_features
from tabwright.operators.splits import (
    FOLD,
    SPLIT,
    TEST,
    TRAIN,
    part,
    stratified_kfold,
    stratified_split,
)
from tabwright.plans.study import Study
from tabwright.preprocessing import Preprocessor
from tabwright.sources.outputs import OutputFolder
from tabwright.sources.tables import Source
from tabwright.stages import Stage
from tabwright.storage import materialise

FOREST_GRID: Grid = {"trees": (100, 200), "max_depth": (None, 5, 10)}
BOOSTED_GRID: Grid = {"trees": (100, 200), "learning_rate": (0.05, 0.1)}
BROAD_FOREST_GRID: Grid = {
    "trees": (200, 400),
    "max_depth": (None, 5, 10),
    "min_split": (2, 10),
    "min_leaf": (1, 2),
}
BROAD_BOOSTED_GRID: Grid = {
    "trees": (100, 200),
    "max_depth": (2, 3),
    "min_split": (2, 10),
    "learning_rate": (0.05, 0.1),
}
# Hyperparameters that search_models reports for every candidate, mapped to their Spark SQL types.
HYPERPARAMETER_TYPES = {
    "trees": "int",
    "max_depth": "int",
    "min_split": "int",
    "min_leaf": "int",
    "learning_rate": "double",
}


class FeatureEngineering(NamedTuple):
    """Feature engineering transformers, the features they add, and the extra input columns they require."""

    steps: Sequence[Transformer] = ()
    adds: Features = Features()
    needs: Sequence[str] = ()

    def preparation(self, study: Study, scale: bool = True) -> PreprocessingStages:
        """Return the transformers followed by a one-hot preprocessor for the study's and the added features."""
        features = Features(
            *((*base, *added) for base, added in zip(study.features, self.adds))
        )
        return [*self.steps, Preprocessor(features, scale)]


def filter_labelled_rows(df: DataFrame, study: Study) -> DataFrame:
    """Keep the rows labelled 0 or 1 and copy the label to ``actual``."""
    return filter_binary_labels(df, study.target).withColumn(
        ACTUAL, column(study.target).cast("bigint")
    )


def split_train_test(df: DataFrame, study: Study) -> DataFrame:
    """Assign the labelled rows to a stratified 80/20 train/test split."""
    return stratified_split(
        filter_labelled_rows(df, study), study.key, ACTUAL, seed=study.seed
    )


def fit_logistic(
    train_df: DataFrame, study: Study, features: Features | None = None
) -> PipelineModel:
    """Fit one-hot preprocessing and a logistic regression. The input must have an ``actual`` column."""
    features = features or study.features
    check_no_leakage(features.names, [study.target, *study.leakage])
    preprocessor = Preprocessor(features).fit(train_df)
    learner = Logistic(key=study.key)
    return PipelineModel(
        [
            preprocessor,
            learner.fit(
                prepare_features(
                    learner, [preprocessor], ensure_min_partitions(train_df)
                )
            ),
        ]
    )


def evaluate_baseline_classifier(
    spark: SparkSession, source: Source, study: Study, features: Features | None = None
) -> DataFrame:
    """Train a logistic regression on ``features`` (by default the study's) and evaluate it on the test set.

    Returns a single row with the train and test row counts, the number of features after encoding, the
    confusion matrix counts, accuracy, precision, recall and F1.
    """
    features = features or study.features
    return _evaluate_on_holdout(
        study.load(spark, source, [study.target, *features.names]), study, features
    )


def evaluate_all_columns_classifier(
    spark: SparkSession, source: Source, study: Study
) -> DataFrame:
    """Like ``evaluate_baseline_classifier``, but infer features by type from all non-target, non-leakage columns."""
    df = study.load(spark, source, [study.target])
    return _evaluate_on_holdout(df, study, _infer_all_features(df, study))


def engineered_classifier(
    spark: SparkSession,
    source: Source,
    study: Study,
    engineering: FeatureEngineering,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a logistic regression with the engineered features and predict a probability for every labelled row.

    The engineered features are returned without imputation. Test metrics are written to the text file ``report``.
    """
    split_df = split_train_test(
        study.load(
            spark, source, [study.target, *study.features.names, *engineering.needs]
        ),
        study,
    )
    *transformers, preprocessor = engineering.preparation(study)
    engineered_df = PipelineModel(transformers).transform(split_df)
    model = fit_logistic(part(engineered_df, TRAIN), study, preprocessor.features)
    metrics = _evaluate_model(model, part(engineered_df, TEST)).first()
    report = {"test rows": metrics.n, "accuracy": metrics.accuracy, "f1": metrics.f1}
    OutputFolder.at(spark, output_dir).write_report("report", report)
    added_columns = [*engineering.adds.categorical, *engineering.adds.numeric]
    unimputed_row = F.struct(
        *map(column, [study.key, SPLIT, study.target, *added_columns])
    )
    return predict(
        model, engineered_df.withColumn("_row", unimputed_row), ["_row"]
    ).select("_row.*", PROBABILITY, PREDICTED)


def _infer_all_features(df: DataFrame, study: Study) -> Features:
    return infer_features(df, exclude=[study.target, *study.leakage])


def _evaluate_on_holdout(df: DataFrame, study: Study, features: Features) -> DataFrame:
    split_df = split_train_test(df, study)
    train_df = part(split_df, TRAIN)
    model = fit_logistic(train_df, study, features)
    return _evaluate_model(model, part(split_df, TEST)).selectExpr(
        f"{train_df.count()}L AS train_rows",
        "n AS test_rows",
        f"{model.stages[0].width}L AS feature_count",
        *CONFUSION_CELLS,
        *CLASSIFICATION_SCORES,
    )


def predict_all_rows(
    df: DataFrame, study: Study, preprocessing: PreprocessingStages, learner: Stage
) -> DataFrame:
    """Fit on the training set and return the key, split, label and predicted class of every labelled row."""
    split_df = split_train_test(df, study)
    model = fit_pipeline(preprocessing, learner, part(split_df, TRAIN))
    passthrough_columns = [study.key, SPLIT, study.target]
    return select_columns(
        predict(model, ensure_min_partitions(split_df), passthrough_columns),
        [*passthrough_columns, PREDICTED],
    )


def cross_validate(
    df: DataFrame, study: Study, num_folds: int = 5, shuffle: bool = False
) -> DataFrame:
    """Return the logistic baseline's metrics per stratified fold, refitting the whole pipeline on the other folds."""
    folds_df = stratified_kfold(
        filter_labelled_rows(df, study),
        study.key,
        ACTUAL,
        num_folds,
        shuffle,
        study.seed,
    )
    predictions_df = cross_predict(
        folds_df,
        study.key,
        [Preprocessor(study.features)],
        Logistic(key=study.key),
        num_folds,
    )
    metrics_df = classification_metrics(predictions_df, [FOLD]).withColumn(
        "positives", F.expr("tp + fn")
    )
    return reindex_to_domain(metrics_df, FOLD, range(num_folds)).fillna(0)


def tune_classifier(
    train_df: DataFrame,
    study: Study,
    engineering: FeatureEngineering,
    learner: Stage,
    grid: Grid,
    num_folds: int = 5,
    shuffle: bool = False,
) -> Search:
    """Grid-search a tree learner's hyperparameters by mean F1 over stratified folds, and refit the best model."""
    folds_df = stratified_kfold(
        train_df, study.key, ACTUAL, num_folds, shuffle, study.seed
    )
    return grid_search(
        folds_df,
        study.key,
        engineering.preparation(study, scale=False),
        learner,
        grid,
        "f1",
        num_folds,
    )


def compare_engineered_classifiers(
    spark: SparkSession,
    source: Source,
    study: Study,
    engineering: FeatureEngineering,
    output_dir: str | None = None,
    forest_grid: Grid = FOREST_GRID,
    boosted_grid: Grid = BOOSTED_GRID,
    shuffle: bool = False,
) -> DataFrame:
    """Compare the logistic baseline with three models on engineered features, using the same train/test split.

    The models are a logistic regression, a tuned random forest and tuned gradient-boosted trees. Writes
    ``comparison`` as CSV and a text ``summary`` with the best hyperparameters.
    """
    df = study.load(
        spark, source, [study.target, *study.features.names, *engineering.needs]
    )
    split_df = split_train_test(df, study)
    train_df = part(split_df, TRAIN)
    test_df = part(split_df, TEST)

    def evaluate_logistic(feature_engineering: FeatureEngineering) -> _CandidateModel:
        model = fit_pipeline(
            feature_engineering.preparation(study), Logistic(key=study.key), train_df
        )
        return _CandidateModel(_evaluate_model(model, test_df).first())

    baseline, engineered, tuned_models = run_concurrently(
        spark,
        lambda: evaluate_logistic(FeatureEngineering()),
        lambda: evaluate_logistic(engineering),
        lambda: _tune_tree_models(
            split_df, study, engineering, forest_grid, boosted_grid, shuffle
        ),
    )
    models = {"baseline": baseline, "engineered": engineered, **tuned_models}
    comparison_df = _build_comparison_table(spark, models)
    output = OutputFolder.at(spark, output_dir)
    output.write_csv("comparison", comparison_df.coalesce(1))
    output.write_report("summary", _build_summary(models))
    return comparison_df


def search_models(
    spark: SparkSession,
    source: Source,
    study: Study,
    engineering: FeatureEngineering,
    output_dir: str | None = None,
    forest_grid: Grid = BROAD_FOREST_GRID,
    boosted_grid: Grid = BROAD_BOOSTED_GRID,
) -> DataFrame:
    """Search both tree grids on the same shuffled folds, and compare each grid's best model with a baseline.

    The baseline is ``evaluate_all_columns_classifier``. Returns one row for it and one per candidate, with the
    candidate's mean cross-validation F1. Only the best candidates are refitted and have test metrics and gains,
    which are also written with their hyperparameters to the text file ``summary``.
    """
    df = study.load(
        spark, source, [study.target, *study.features.names, *engineering.needs]
    )
    split_df = split_train_test(df, study)
    baseline, tuned_models = run_concurrently(
        spark,
        lambda: _CandidateModel(
            _evaluate_on_holdout(df, study, _infer_all_features(df, study)).first()
        ),
        lambda: _tune_tree_models(
            split_df, study, engineering, forest_grid, boosted_grid, shuffle=True
        ),
    )
    models = {"baseline": baseline, **tuned_models}
    baseline_metrics = models["baseline"].metrics
    summary = _build_summary(models)
    result_rows = []
    for name, (metrics, search) in models.items():
        gains = {
            f"{name} {metric} gain": metrics[metric] - baseline_metrics[metric]
            for metric in ("accuracy", "f1")
        }
        summary |= gains
        candidates = (
            [row.asDict() for row in search.scores.filter("fold = 0").collect()]
            if search
            else [{"is_best": True}]
        )
        for candidate_id, candidate in enumerate(candidates, start=1):
            test_scores = (
                (metrics.accuracy, metrics.f1, *gains.values())
                if candidate["is_best"]
                else (None,) * 4
            )
            tuning_values = map(
                candidate.get, [*HYPERPARAMETER_TYPES, "mean_f1", "is_best"]
            )
            result_rows.append(
                (
                    name,
                    candidate_id,
                    *tuning_values,
                    baseline_metrics.test_rows,
                    *test_scores,
                )
            )
    OutputFolder.at(spark, output_dir).write_report("summary", summary)
    schema = (
        f"model_name string, candidate int, {', '.join(map(' '.join, HYPERPARAMETER_TYPES.items()))}, cv_f1 double, "
        "is_best boolean, test_rows bigint, accuracy double, f1 double, accuracy_gain double, f1_gain double"
    )
    return create_local_df(spark, result_rows, schema)


class _CandidateModel(NamedTuple):
    metrics: Row
    search: Search | None = None


def _tune_tree_models(
    split_df: DataFrame,
    study: Study,
    engineering: FeatureEngineering,
    forest_grid: Grid,
    boosted_grid: Grid,
    shuffle: bool,
    num_folds: int = 5,
) -> dict[str, _CandidateModel]:
    """Search both grids on shared training folds, preprocessed once, and evaluate the best models on the test set."""
    folds_df = stratified_kfold(
        part(split_df, TRAIN), study.key, ACTUAL, num_folds, shuffle, study.seed
    )
    preprocessing = engineering.preparation(study, scale=False)
    forest, boosted = (
        learner_cls(study.key, seed=study.seed)
        for learner_cls in (ForestClassifier, BoostedClassifier)
    )
    prepared_folds = prepare_folds(
        folds_df, study.key, preprocessing, num_folds, forest
    )
    grids = {forest: forest_grid, boosted: boosted_grid}

    def tune_and_evaluate(learner: TreeLearner) -> _CandidateModel:
        search = grid_search(
            folds_df,
            study.key,
            preprocessing,
            learner,
            grids[learner],
            "f1",
            num_folds,
            prepared=prepared_folds,
        )
        return _CandidateModel(
            _evaluate_model(search.model, part(split_df, TEST)).first(), search
        )

    return dict(
        zip(
            ("forest", "boosted"),
            map_concurrently(split_df.sparkSession, tune_and_evaluate, grids),
        )
    )


def _build_comparison_table(
    spark: SparkSession, models: Mapping[str, _CandidateModel]
) -> DataFrame:
    def get_tuning_values(search: Search | None) -> tuple:
        if search is None:
            return None, None, None, None
        best = search.best_learner
        return (
            search.best_score,
            best.trees,
            best.max_depth or 0,
            getattr(best, "learning_rate", None),
        )

    comparison_df = create_local_df(
        spark,
        [
            (name, metrics.n, metrics.accuracy, metrics.f1, *get_tuning_values(search))
            for name, (metrics, search) in models.items()
        ],
        "model_name string, test_rows bigint, accuracy double, f1 double, "
        "cv_f1 double, trees int, max_depth int, learning_rate double",
    )
    metric_columns = comparison_df.columns[:4]
    tuning_columns = comparison_df.columns[4:]
    return materialise(
        add_gain_over_baseline(comparison_df).select(
            *metric_columns, "accuracy_gain", "f1_gain", *tuning_columns
        )
    )


def _build_summary(models: Mapping[str, _CandidateModel]) -> dict[str, object]:
    summary = {}
    for name, (metrics, search) in models.items():
        if search is not None:
            summary |= {
                f"{name} best parameters": search.best_settings,
                f"{name} mean fold f1": search.best_score,
            }
        summary |= {
            f"{name} test accuracy": metrics.accuracy,
            f"{name} test f1": metrics.f1,
        }
    return summary


def _evaluate_model(model: PipelineModel, test_df: DataFrame) -> DataFrame:
    return classification_metrics(predict(model, test_df, [ACTUAL]))
