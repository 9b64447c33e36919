"""Test models against NumPy reference solutions where available, and on held-out data otherwise."""

import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from chalkline.ml import ability, classifiers
from chalkline.ml.ability import ability_difficulty_fit
from chalkline.ml.correctness import Scorer, TrainLog, demographic_ablation, save_scorer
from chalkline.ml.model import training_on
from chalkline.ml.preprocessing import FeatureSet
from chalkline.operators.history import HISTORY_FEATURES
from chalkline.operators.priors import PRIOR_FEATURES
from chalkline.plans import models
from chalkline.plans.sql import load_statement
from chalkline.scratch import get_checkpoint_root
from chalkline.sources import schemas
from chalkline.streaming.answers import ScoringStream
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    auc,
    create_df,
    run_sql,
    to_sorted_tuples,
    check_declared_columns,
)


@pytest.fixture(scope="module")
def log(awkward):
    return TrainLog.of(
        awkward["answers"], awkward["question_meta"], awkward["student_meta"]
    )


@pytest.fixture(scope="module")
def learnable_dir(tmp_path_factory):
    """Edge-case tables with 21,000 training rows. With far fewer, flexible models overfit the leave-one-out priors."""
    data_dir = tmp_path_factory.mktemp("learnable")
    write_edge_case_tables(data_dir, quiz_scale=14)
    return str(data_dir)


def run_sql_indexed_by_answer(data_dir, query_name):
    return (
        run_sql(data_dir, load_statement(query_name))
        .to_pandas()
        .set_index(["split", "answer_id"])
        .sort_index()
    )


def collect_probabilities(predictions):
    return predictions.toPandas().sort_values("answer_id").probability.to_numpy()


def sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_l2_logistic_regression(inputs, labels, penalties):
    """Minimize the summed log loss plus ``0.5 * sum(penalties * weights**2)`` using Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(40):
        probabilities = sigmoid(inputs @ weights)
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs + np.diag(
            penalties
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) + penalties * weights
        )
    return weights


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    df = create_df(
        spark, [(n, label, n % 3) for n in range(9)], "id bigint, result int, x int"
    )
    with training_on(df, 9, FeatureSet("id", "result", ["x"], [])) as trainer:
        for classifier in (
            classifiers.LOGISTIC,
            classifiers.NAIVE_BAYES,
            classifiers.DECISION_TREE,
        ):
            model = trainer.fit(classifier)
            assert set(to_sorted_tuples(model.predict(df, []))) == {
                (label, label, label)
            }
            assert not any(entry["importance"] for entry in model.importances())


def test_random_forest_is_reproducible_after_cache_eviction(log):
    with log.training() as trainer:
        expected = trainer.fit(classifiers.RANDOM_FOREST).importances()
        trainer.rows.unpersist(blocking=True)
        assert trainer.fit(classifiers.RANDOM_FOREST).importances() == expected


def test_random_forest_ignores_test_labels_and_input_order(log, awkward):
    shuffled_df = awkward["answers"].repartition(3).sortWithinPartitions("user_id")
    shuffled_log = TrainLog.of(
        shuffled_df, awkward["question_meta"], awkward["student_meta"]
    )
    flipped_df = awkward["test_answers"].withColumn("is_correct", 1 - col("is_correct"))
    assert_same_rows(
        shuffled_log.fit(classifiers.RANDOM_FOREST).predict(
            shuffled_log.test_features(flipped_df), ["answer_id"]
        ),
        log.fit(classifiers.RANDOM_FOREST).predict(
            log.test_features(awkward["test_answers"]), ["answer_id"]
        ),
    )


@pytest.mark.parametrize(
    "classifier",
    [classifiers.LOGISTIC, classifiers.LINEAR_SVM, classifiers.NAIVE_BAYES],
    ids=lambda c: c.name,
)
def test_reloaded_model_reproduces_scores_in_batch_and_streaming(
    spark, log, awkward, tmp_path, classifier
):
    model = log.fit(classifier)
    expected = model.predict(log.test_features(awkward["test_answers"]), ["answer_id"])
    save_scorer(model, log.totals, f"{tmp_path}/model")
    scorer = Scorer.load(
        spark, f"{tmp_path}/model", awkward["question_meta"], awkward["student_meta"]
    )
    assert_same_rows(scorer.score(awkward["test_answers"]), expected)
    for label in (0, 1):
        awkward["test_answers"].where(col("is_correct") == label).write.parquet(
            f"{tmp_path}/inbox/{label}"
        )
        stream = ScoringStream(spark, f"{tmp_path}/stream", scorer)
        stream.run(f"{tmp_path}/inbox")
    score_col = "probability" if classifier.gives_probability else "margin"
    assert_same_rows(
        stream.result(),
        expected.drop("probability").withColumnRenamed("score", score_col),
    )


@pytest.fixture(scope="module")
def tree_dir(tmp_path_factory):
    """Sample tables with 67,000 answers, enough for training to span multiple tasks."""
    data_dir = tmp_path_factory.mktemp("trees")
    for name in ("answers.parquet", "question_meta.parquet", "student_meta.parquet"):
        pq.write_table(
            pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", name))[
                :67_000
            ],
            data_dir / name,
        )
    return str(data_dir)


def test_importances_are_normalized_ranked_and_independent_of_core_count(
    spark, tree_dir, tmp_path
):
    command = [
        sys.executable,
        "-m",
        "chalkline",
        "--cores",
        "1",
        "--memory",
        "2g",
        "query",
    ]
    command += [
        "--query",
        "feature_importance",
        "--input-dir",
        tree_dir,
        "--output-dir",
        str(tmp_path),
    ]
    with subprocess.Popen(
        command, cwd=os.path.dirname(os.path.dirname(__file__))
    ) as single_core_process:
        actual = check_declared_columns(
            "feature_importance", models.feature_importance(spark, tree_dir)
        )
    assert single_core_process.returncode == 0
    assert_same_rows(actual, spark.read.parquet(f"{tmp_path}/feature_importance"))

    importances = actual.toPandas()
    feature_counts = {"decision_tree": 15, "random_forest": 15, "gradient_boosting": 10}
    assert importances.model.value_counts().to_dict() == feature_counts
    for _, model_pdf in importances.groupby("model"):
        assert (
            model_pdf.importance.sum() == pytest.approx(1)
            and (model_pdf.importance >= 0).all()
        )
        assert model_pdf.importance[model_pdf.feature.isin(PRIOR_FEATURES)].sum() > 0.5
        ranked = model_pdf.sort_values(
            ["importance", "feature"], ascending=[False, True]
        )
        assert ranked.place.tolist() == list(range(1, len(ranked) + 1))


def test_demographic_ablation_drops_five_features(log, awkward):
    actual = to_sorted_tuples(
        check_declared_columns(
            "demographic_ablation", demographic_ablation(log, awkward["test_answers"])
        )
    )
    assert [row[:4] for row in actual] == [
        ("all", 15, 1501, 310),
        ("no_demographics", 10, 1501, 310),
    ]
    assert all(row[4] > 0.6 for row in actual)


@pytest.mark.parametrize("is_huge", [False, True])
def test_ability_fit_converges_with_constant_checkpoint_count(
    spark, awkward, request, monkeypatch, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    checkpoint_counts = []
    original_release = ability.release

    def count_and_release(df):
        checkpoint_counts.append(len(os.listdir(get_checkpoint_root(spark))))
        original_release(df)

    monkeypatch.setattr(ability, "release", count_and_release)
    # Add a disconnected student who only attempts one question and always answers it correctly.
    answers = awkward["answers"].union(
        create_df(
            spark, [(-n, 500, 500, 1, 1, 1) for n in range(1, 60)], schemas.ANSWERS
        )
    )
    pdf = answers.toPandas()
    students = pd.get_dummies(pdf.user_id, dtype=float)
    questions = pd.get_dummies(pdf.question_id, dtype=float)
    inputs = np.hstack([questions, students])
    expected = sigmoid(
        fit_l2_logistic_regression(
            inputs, pdf.is_correct.to_numpy(), np.ones(inputs.shape[1])
        )
    )
    actual = check_declared_columns(
        "ability_difficulty_fit", ability_difficulty_fit(answers)
    )
    actual = actual.toPandas().sort_values(["entity", "entity_id"])
    assert actual.entity_id.tolist() == [*questions, *students]
    assert actual.attempts.tolist() == inputs.sum(axis=0).tolist()
    assert actual.adjusted_accuracy.to_numpy() == pytest.approx(expected, rel=0.01)
    assert len(checkpoint_counts) > 3 and len(set(checkpoint_counts)) == 1


def fit_reference_history_model(train_pdf):
    """Fit the history model in NumPy and return a function that maps feature rows to probabilities."""
    numeric_features = train_pdf[list(HISTORY_FEATURES)]
    skills = train_pdf.skill_id.unique()

    def build_design_matrix(pdf):
        scaled = (
            pdf[numeric_features.columns] - numeric_features.mean()
        ) / numeric_features.std(ddof=0)
        return np.column_stack(
            [np.ones(len(pdf)), scaled, *(pdf.skill_id == skill for skill in skills)]
        )

    penalties = np.array([0.0] + [1.0] * (len(HISTORY_FEATURES) + len(skills)))
    weights = fit_l2_logistic_regression(
        build_design_matrix(train_pdf), train_pdf.correct.to_numpy(), penalties
    )
    return lambda pdf: sigmoid(build_design_matrix(pdf) @ weights)


def test_history_model_matches_reference_fit_on_train_split(spark, awkward_dir):
    features = run_sql(awkward_dir, load_statement("history_features")).to_pandas()
    actual = (
        check_declared_columns(
            "history_model", models.history_model(spark, awkward_dir)
        )
        .toPandas()
        .merge(features)
    )
    assert len(actual) == len(features)
    expected = fit_reference_history_model(actual[actual.split == "train"])(actual)
    assert actual.probability.to_numpy() == pytest.approx(expected, abs=0.005)
