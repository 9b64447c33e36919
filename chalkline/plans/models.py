"""Queries that fit, evaluate and apply correctness models. All models are fitted without downsampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chalkline.jobs import experiments, scoring
from chalkline.ml import ability, baselines, classifiers, correctness, history, metrics
from chalkline.scratch import create_scratch_folder
from chalkline.sources.tables import TableReader


def holdout_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all eight models on the training set and rank them on the test set."""
    return experiments.holdout_experiment(
        spark, data_dir, create_scratch_folder(spark, "experiment")
    )


def random_split_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all eight models on 75% of the training set and rank them on the remaining 25%."""
    return experiments.random_split_experiment(
        spark, data_dir, create_scratch_folder(spark, "experiment")
    )


def generalization_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logistic regression on unseen students and on a temporal holdout."""
    output_dir = create_scratch_folder(spark, "experiment")
    return experiments.generalization_experiment(spark, data_dir, output_dir).drop(
        "n_left_out"
    )


def mlp_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MLP's validation accuracy per training round and the test AUC of the selected round."""
    return experiments.train_network(
        spark, data_dir, create_scratch_folder(spark, "network")
    )


def history_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the history model and score every attempt in the interaction log."""
    return scoring.train_history_model(
        spark, data_dir, create_scratch_folder(spark, "history")
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model, then reload it and score the test set."""
    model_dir = create_scratch_folder(spark, "model")
    scoring.train_scorer(spark, data_dir, model_dir)
    return scoring.score_answers(
        spark, data_dir, model_dir, create_scratch_folder(spark, "scores")
    )


def model_guided_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each student's next question using the history model's predicted success probability."""
    tables = TableReader(spark, data_dir)
    return history.recommend_with_model(tables["interactions"], tables["question_bank"])


def fit_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training set's majority class for every test answer."""
    tables = TableReader(spark, data_dir)
    label = classifiers.majority_label(
        *classifiers.count_labels(tables["answers"], "is_correct")
    )
    test_labels = tables["test_answers"].select(
        "answer_id", col("is_correct").cast("int")
    )
    return test_labels.withColumns(
        {"probability": lit(float(label)), "prediction": lit(label)}
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on standardised and one-hot features and return test predictions."""
    return _predict_test_set(spark, data_dir, classifiers.LOGISTIC)


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM and return its margins on the test set."""
    return _predict_test_set(spark, data_dir, classifiers.LINEAR_SVM)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree and return test predictions."""
    return _predict_test_set(spark, data_dir, classifiers.DECISION_TREE)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest with 80 trees and return test predictions."""
    return _predict_test_set(spark, data_dir, classifiers.RANDOM_FOREST)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 120 gradient-boosted trees on the numeric features and return test predictions."""
    return _predict_test_set(spark, data_dir, classifiers.GRADIENT_BOOSTING)


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small MLP on the standardised numeric features and return test predictions."""
    return _predict_test_set(spark, data_dir, classifiers.NEURAL_NETWORK)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes and return test predictions."""
    return _predict_test_set(spark, data_dir, classifiers.NAIVE_BAYES)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the three tree-based models."""
    return correctness.feature_importance(_load_train_log(spark, data_dir))


def demographic_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model performance with and without demographic features."""
    return correctness.demographic_ablation(
        _load_train_log(spark, data_dir), TableReader(spark, data_dir)["test_answers"]
    )


def ability_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate student accuracy adjusted for question difficulty, and question accuracy adjusted for ability."""
    return ability.ability_difficulty_fit(TableReader(spark, data_dir)["answers"])


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold and probability metrics for the three prior-rate baselines."""
    return metrics.prediction_metrics(_predict_baselines(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for the three prior-rate baselines."""
    return metrics.roc_auc(_predict_baselines(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for the three prior-rate baselines."""
    return metrics.class_report(_predict_baselines(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate probability calibration for the three prior-rate baselines."""
    return metrics.calibration(_predict_baselines(spark, data_dir))


def cohort_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction quality and bias across student cohorts."""
    tables = TableReader(spark, data_dir)
    return baselines.cohort_prediction_quality(
        tables["answers"], tables["test_answers"], tables["student_meta"]
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predictions for each month using only data from earlier months."""
    tables = TableReader(spark, data_dir)
    return baselines.monthly_backtest(tables["answers"], tables["answer_meta"])


def _load_train_log(spark: SparkSession, data_dir: str) -> correctness.TrainLog:
    tables = TableReader(spark, data_dir)
    return correctness.TrainLog.of(
        tables["answers"], tables["question_meta"], tables["student_meta"]
    )


def _predict_test_set(
    spark: SparkSession, data_dir: str, classifier: classifiers.Classifier
) -> DataFrame:
    train_log = _load_train_log(spark, data_dir)
    test_df = train_log.test_features(TableReader(spark, data_dir)["test_answers"])
    predictions = train_log.fit(classifier).predict(
        test_df, ["answer_id", "is_correct"]
    )
    score_col = "probability" if classifier.gives_probability else "margin"
    return predictions.drop("probability").withColumnRenamed("score", score_col)


def _predict_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return baselines.baseline_predictions(tables["answers"], tables["test_answers"])
