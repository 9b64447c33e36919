"""End-to-end tests that jobs write the expected outputs and that those outputs match their return values."""

import json

import pandas as pd
import pytest

from chalkline import cli
from chalkline.jobs import scoring
from chalkline.jobs.profile import profile_answer_log
from chalkline.ml import classifiers
from chalkline.ml.early_stopping import should_stop
from chalkline.ml.history import split_history
from chalkline.ml.model import Model
from chalkline.plans.sql import load_statement
from chalkline.sources.results import ResultFolder
from chalkline.sources.tables import TableReader
from tests.helpers import assert_same_rows, auc, run_sql, to_sorted_tuples, write_table

# How far each model's test AUC may fall below the baseline AUC of the summed student and question priors.
AUC_TOLERANCE = {
    "logistic_regression": 0.02,
    "linear_svm": 0.03,
    "neural_network_mlp": 0.03,
    "gradient_boosting": 0.03,
    "random_forest": 0.03,
    "decision_tree": 0.04,
}


def read_csv(directory):
    return pd.concat(
        [pd.read_csv(path, keep_default_na=False) for path in directory.glob("*.csv")],
        ignore_index=True,
    )


def read_json(directory):
    return [
        json.loads(line)
        for path in directory.glob("*.json")
        for line in path.read_text().splitlines()
    ]


def test_profile_job_overwrites_only_its_own_outputs(
    spark, small_dir, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    profile_answer_log(spark, small_dir, str(tmp_path))
    outputs = to_sorted_tuples(profile_answer_log(spark, awkward_dir, str(tmp_path)))
    assert len(outputs) == 16 and (tmp_path / "notes.txt").exists()
    for name, file_format, n_rows in outputs:
        expected = run_sql(awkward_dir, load_statement(name))
        written = (
            read_csv(tmp_path / name)
            if file_format == "csv"
            else pd.DataFrame(read_json(tmp_path / name))
        )
        assert (list(written), len(written), n_rows) == (
            expected.column_names,
            len(expected),
            len(expected),
        )
    assert {'Number, "basic" ', "Two\nlines", "back\\slash"} <= set(
        read_csv(tmp_path / "subject_stats").subject_name
    )


def test_training_stops_after_six_rounds_without_improvement_or_fifty_total():
    assert not should_stop([]) and not should_stop([0.7] * 6) and should_stop([0.7] * 7)
    assert should_stop([0.7 + 0.00005 * i for i in range(7)]) and not should_stop(
        [0.7] * 6 + [0.71]
    )
    assert should_stop([i / 100 for i in range(50)])


def test_scoring_does_not_require_training_data(spark, awkward, tmp_path):
    scoring.train_scorer(
        spark, awkward.folder, f"{tmp_path}/model", classifier=classifiers.LINEAR_SVM
    )
    for name in ("test_answers", "question_meta", "student_meta"):
        awkward[name].write.parquet(f"{tmp_path}/tables/{name}.parquet")
    scoring.score_answers(
        spark, f"{tmp_path}/tables", f"{tmp_path}/model", str(tmp_path)
    )
    written = read_csv(tmp_path / "predictions")
    assert len(written) == awkward["test_answers"].count()
    assert (written.predicted_is_correct == (written.decision_score_correct > 0)).all()


def test_history_model_meets_prior_accuracy_baseline_and_reloads(
    spark, medium_dir, tmp_path
):
    predictions = scoring.train_history_model(spark, medium_dir, str(tmp_path))
    features = run_sql(medium_dir, load_statement("history_features")).to_pandas()
    test_pdf = predictions.toPandas().merge(features).query("split == 'test'")
    assert len(test_pdf) == -(-len(features) // 4)
    assert (
        auc(test_pdf.correct, test_pdf.probability)
        >= auc(test_pdf.correct, test_pdf.student_prior_accuracy) - 0.01
    )
    assert read_json(tmp_path / "metrics")[0]["auc"] == pytest.approx(
        auc(test_pdf.correct, test_pdf.probability)
    )
    assert len(read_csv(tmp_path / "class_report")) == 4
    model = Model.load(spark, ResultFolder(f"{tmp_path}/model"))
    attempts = split_history(TableReader(spark, medium_dir)["interactions"])
    assert_same_rows(model.predict(attempts, ["seq", "correct", "split"]), predictions)


def test_cli_parses_classifiers_and_applies_defaults():
    argv = [
        "holdout-experiment",
        "--input-dir",
        "in",
        "--output-dir",
        "out",
        "--classifiers",
        "linear_svm",
    ]
    args = cli.build_parser().parse_args(argv)
    assert (args.classifiers, args.seed, args.sample_size) == (
        [classifiers.LINEAR_SVM],
        42,
        None,
    )
