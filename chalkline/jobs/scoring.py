"""Jobs for training models and batch scoring answers with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkline.concurrency import run_concurrently
from chalkline.ml.classifiers import LOGISTIC, Classifier
from chalkline.ml.correctness import Scorer, TrainLog, format_predictions, save_scorer
from chalkline.ml.history import fit_history_model, split_history
from chalkline.ml.metrics import all_metrics, class_report
from chalkline.operators.sampling import DEFAULT_SEED
from chalkline.scratch import scratch_scope
from chalkline.sources.results import ResultFolder
from chalkline.sources.tables import TableReader


@scratch_scope()
def train_scorer(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    seed: int = DEFAULT_SEED,
    classifier: Classifier = LOGISTIC,
) -> None:
    """Fit a correctness model on the full training log and save it with the artifacts needed for scoring."""
    tables = TableReader(spark, input_dir)
    train_log = TrainLog.of(
        tables["answers"], tables["question_meta"], tables["student_meta"]
    )
    save_scorer(train_log.fit(classifier, seed), train_log.totals, model_dir)


@scratch_scope()
def score_answers(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score the test log with a saved model, without reading the training log.

    Writes ``predictions`` as CSV, overwriting previous output, and returns the rows read back from the written files.
    """
    tables = TableReader(spark, input_dir)
    scorer = Scorer.load(
        spark, model_dir, tables["question_meta"], tables["student_meta"]
    )
    predictions = format_predictions(scorer.score(tables["test_answers"]), scorer.model)
    return ResultFolder(output_dir).csv("predictions", predictions)


@scratch_scope()
def train_history_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    by_time: bool = False,
) -> DataFrame:
    """Fit and evaluate the history model on a 75/25 train/test split of the tutor's interaction log.

    Writes ``model``, ``predictions``, ``class_report`` and ``metrics``. The ``auc`` metric is null if the test
    set has only one class. Returns the prediction and split for every attempt.
    """
    results = ResultFolder(output_dir)
    attempts = split_history(
        TableReader(spark, input_dir)["interactions"], seed, by_time
    )
    model = fit_history_model(attempts.where(col("split") == "train"))
    predictions = results.parquet(
        "predictions", model.predict(attempts, ["seq", "correct", "split"])
    )
    test_predictions = predictions.where(col("split") == "test").withColumnRenamed(
        "correct", "is_correct"
    )
    writes = [
        lambda: model.save(spark, ResultFolder(results.path("model"))),
        lambda: results.json("metrics", all_metrics(test_predictions, ["split"])),
        lambda: results.csv("class_report", class_report(test_predictions, ["split"])),
    ]
    run_concurrently(spark, writes)
    return predictions.drop("score")
