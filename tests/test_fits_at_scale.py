"""Model training stays exact while limiting data passes, shuffles and materialized copies of the data."""

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import avg, col, expr, xxhash64
from chalkline.ml import ability, boosting, classifiers, forest, network
from chalkline.ml.blocks import BLOCK_ROWS, Blocks, in_blocks
from chalkline.ml.boosting import fit_boosted_trees
from chalkline.ml.correctness import (
    ANSWER_FEATURES,
    TrainLog,
    demographic_ablation,
    feature_importance,
)
from chalkline.ml.early_stopping import VALIDATION_FRACTION, EarlyStoppingResult
from chalkline.ml.model import training_on
from chalkline.ml.preprocessing import FeatureSet, Preprocessor
from chalkline.ml.trees import DRAW_RANGE, NO_SPLIT, draw_uniform_ints, in_bins
from chalkline.operators.priors import DEMOGRAPHIC_FEATURES
from chalkline.operators.sampling import stratified_split
from tests.helpers import auc, get_physical_plan, to_sorted_tuples
from tests.test_models import fit_l2_logistic_regression, sigmoid

STEP_FEATURE_SET = FeatureSet("id", "result", ["x", "noise"], [])
STEP_CORRECT_RATES = [0.6, 0.7, 0.8, 0.9]


@pytest.fixture
def vector_copies(monkeypatch):
    """Record the MLlib vector DataFrames checkpointed during training, each a full copy of the training data."""
    checkpointed_dfs = []
    original_checkpointed = classifiers.checkpointed

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpointed(df)

    monkeypatch.setattr(classifiers, "checkpointed", checkpoint_spy)
    return checkpointed_dfs


@pytest.fixture(scope="module")
def log(awkward):
    return TrainLog.of(
        awkward["answers"], awkward["question_meta"], awkward["student_meta"]
    )


def make_step_df(spark, n_rows):
    """Build a DataFrame whose correct rate is ``STEP_CORRECT_RATES[x]``, independent of ``noise``."""
    label_expr = "int((id div 4) % 10 < 6 + id % 4) AS result"
    return spark.range(n_rows).selectExpr(
        "id", label_expr, "id % 4 AS x", "(id div 40) % 5 AS noise"
    )


def mean_scores(model, df):
    return [
        score
        for _, score in to_sorted_tuples(
            model.predict(df, ["x"]).groupBy("x").agg(avg("score"))
        )
    ]


@pytest.mark.parametrize("size", [2, 1 << 30], ids=["collected", "shuffled"])
def test_blocks_contain_each_row_exactly_once(spark, size):
    n_rows = 2 * BLOCK_ROWS + 48
    with in_blocks(
        make_step_df(spark, n_rows).coalesce(1),
        n_rows,
        "result",
        ["id"],
        lambda ids: {"ids": ids[0]},
    ) as blocks:
        totals = blocks.total(
            lambda block: np.array([block["labels"].sum(), block["ids"].sum()]), size
        )
    assert totals.tolist() == [0.75 * n_rows, n_rows * (n_rows - 1) / 2]


def test_random_forest_learns_correct_rates_without_checkpointing_vectors(
    spark, vector_copies
):
    df = make_step_df(spark, 80_000)
    with training_on(df, 80_000, STEP_FEATURE_SET) as trainer:
        model = trainer.fit(classifiers.RANDOM_FOREST)
    assert not vector_copies
    assert mean_scores(model, df) == pytest.approx(STEP_CORRECT_RATES, abs=0.002)
    assert (
        model.importances()[0]["feature"] == "x"
        and model.importances()[0]["importance"] > 0.99
    )
    leaves = model.fitted.stages[0].arrays()["leaves"]
    assert (
        leaves.shape == (80, 1 << 14) and len({tree.tobytes() for tree in leaves}) == 80
    )


@pytest.mark.parametrize("depth", [0, 3, 7, 10])
def test_bitmap_routing_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    row_indices = np.arange(0, 1003, 3)
    bins = rng.integers(32, size=(5, 1003), dtype=np.uint8)
    features = rng.integers(5, size=(3, 1 << depth), dtype=np.uint8)
    thresholds = rng.choice(np.array([*range(31), NO_SPLIT], np.uint8), features.shape)
    router = forest._TreeRouter(features, thresholds, depth)
    prepared_rows = router.prepared(bins)
    assert len(prepared_rows.go_right) <= 5 * 32
    for tree in range(3):
        nodes = np.ones(len(row_indices), int)
        for _ in range(depth):
            nodes = 2 * nodes + (
                bins[features[tree, nodes], row_indices] > thresholds[tree, nodes]
            )
        assert (
            router.places(tree, prepared_rows, row_indices, 5 * row_indices).tolist()
            == (nodes - (1 << depth)).tolist()
        )


def test_boosting_matches_reference_updates_on_per_round_subsamples(spark):
    df = make_step_df(spark, 80_000).withColumn("x", col("x") % 2)
    with in_bins(df, 80_000, "id", "result", ["x"]) as binned:
        model = fit_boosted_trees(
            *binned,
            ["x"],
            n_rounds=12,
            learning_rate=0.05,
            max_depth=2,
            row_share=0.8,
            seed=1,
        )
    pdf = df.withColumn("hash", xxhash64("id")).toPandas()
    log_odds = np.zeros(2)
    for round_index in range(12):
        subsample = pdf[
            draw_uniform_ints(pdf.hash.to_numpy().astype(np.uint32), 1, round_index)
            < 0.8 * DRAW_RANGE
        ]
        assert len(subsample) == pytest.approx(64_000, rel=0.01)
        residuals = subsample.groupby("x").result.mean().to_numpy() - 1 / (
            1 + np.exp(-log_odds)
        )
        log_odds += 4 * residuals * (0.05 if round_index else 1)
    actual = [
        score
        for _, score in to_sorted_tuples(
            model.transform(df).select("x", "score").distinct()
        )
    ]
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_boosting_root_split_prediction_saves_passes_without_changing_trees(
    spark, monkeypatch
):
    df = make_step_df(spark, 8000).withColumn(
        "result", expr("int(pmod(xxhash64(id), 100) < 10 + 12 * x + 9 * noise)")
    )
    passes, original_total = [], Blocks.total
    monkeypatch.setattr(
        Blocks, "total", lambda *args: passes.append(args) or original_total(*args)
    )
    params = {
        "n_rounds": 8,
        "learning_rate": 0.5,
        "max_depth": 3,
        "row_share": 0.8,
        "seed": 1,
    }
    with in_bins(df, 8000, "id", "result", ["x", "noise"]) as binned:
        baseline = fit_boosted_trees(*binned, ["x", "noise"], **params).arrays()
        n_passes = len(passes)
        assert n_passes <= 2 * 8 + 1
        monkeypatch.setattr(boosting, "_LIKELY_ROOTS", 1)
        with_misses = fit_boosted_trees(*binned, ["x", "noise"], **params).arrays()
    assert len(passes) > 2 * n_passes
    assert all(np.array_equal(baseline[name], with_misses[name]) for name in baseline)


def test_feature_importance_does_not_checkpoint_vectors(log, vector_copies):
    importances = feature_importance(
        log, [classifiers.DECISION_TREE, classifiers.RANDOM_FOREST]
    ).toPandas()
    assert len(vector_copies) == 0
    assert (
        importances.groupby("model").importance.sum().tolist() == pytest.approx([1, 1])
        and len(importances) == 30
    )


def test_decision_tree_matches_exhaustive_gini_split_search(spark, vector_copies):
    features = ["a", "b", "c"]
    df = spark.range(6000).withColumns(
        {name: expr(f"pmod(xxhash64(id, '{name}'), 9)") for name in features}
    )
    df = df.withColumn(
        "result", expr("int(pmod(xxhash64(id), 100) < 10 + a * b + 2 * c)")
    )
    with training_on(df, 6000, FeatureSet("id", "result", features, [])) as trainer:
        predictions = (
            trainer.fit(classifiers.DECISION_TREE)
            .predict(df, ["result", *features])
            .toPandas()
        )

    def weighted_impurity(node):
        return len(node) * node.result.mean() * (1 - node.result.mean())

    def predict_reference(node, depth):
        splits = [
            (node[node[name] <= threshold], node[node[name] > threshold])
            for name in features
            for threshold in range(8)
        ]
        valid_splits = [
            children
            for children in splits
            if depth < 8 and min(map(len, children)) >= 200
        ]
        if not valid_splits:
            return pd.Series(node.result.mean(), node.index)
        best_split = min(
            valid_splits, key=lambda children: sum(map(weighted_impurity, children))
        )
        return pd.concat([predict_reference(child, depth + 1) for child in best_split])

    assert not vector_copies
    assert predictions.probability.tolist() == pytest.approx(
        predict_reference(predictions, 0).sort_index().tolist()
    )


def test_tree_models_reuse_blocks_without_shuffling_or_caching_input(
    spark, monkeypatch
):
    df = make_step_df(spark, 4000)
    trees = [classifiers.DECISION_TREE, classifiers.RANDOM_FOREST]
    binning_calls = []
    with training_on(df, 4000, STEP_FEATURE_SET) as trainer:
        expected = [trainer.fit(tree).importances() for tree in trees]
    monkeypatch.setattr(
        classifiers,
        "in_bins",
        lambda *args: binning_calls.append(args) or in_bins(*args),
    )
    with training_on(df, 4000, STEP_FEATURE_SET, trees) as trainer:
        assert (
            "Exchange" not in get_physical_plan(trainer.rows)
            and not trainer.rows.is_cached
        )
        assert [model.importances() for model in trainer.fit_each(trees)] == expected
    assert len(binning_calls) == 1


def test_block_aggregation_leaves_no_shuffle_files_and_survives_cache_eviction(spark):
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))
    with in_blocks(
        make_step_df(spark, 4000), 4000, "result", ["id"], lambda ids: {"ids": ids[0]}
    ) as blocks:
        assert blocks.total(
            lambda block: block["labels"].sum(keepdims=True), 1 << 30
        ).tolist() == [3000]
        assert set(local_dir.glob("blockmgr-*/*/shuffle_*.data")) <= existing_files
        blocks.table.unpersist(blocking=True)
        assert blocks.total(
            lambda block: block["labels"].sum(keepdims=True), 1
        ).tolist() == [3000]


def test_mlp_gradient_matches_finite_differences_of_log_loss():
    rng = np.random.default_rng(0)
    layer_sizes = [3, 5, 4, 2]
    inputs = rng.normal(size=(3, 2500))
    labels = rng.integers(2, size=2500, dtype=np.uint8)
    weights = rng.normal(size=len(network.initialize_weights(layer_sizes, 0)))

    def log_loss(trial_weights):
        probabilities = network.MLPScorer.score(
            {"weights": trial_weights, "sizes": layer_sizes}, inputs
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    numerical_grad = [
        (log_loss(weights + step) - log_loss(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    actual = network._loss_and_gradient(
        {"labels": labels, **network.pack_inputs(inputs)}, weights, layer_sizes
    )
    assert actual == pytest.approx(
        [log_loss(weights), *numerical_grad], rel=1e-4, abs=1e-3
    )


def test_mlp_learns_correct_rates_without_checkpointing_vectors(spark, vector_copies):
    df = make_step_df(spark, 4000)
    with training_on(df, 4000, STEP_FEATURE_SET) as trainer:
        model = trainer.fit(classifiers.NEURAL_NETWORK)
    assert not vector_copies
    assert mean_scores(model, df) == pytest.approx(STEP_CORRECT_RATES, abs=0.01)


def test_early_stopping_reports_best_model_accuracy_without_checkpointing_vectors(
    log, vector_copies
):
    result = EarlyStoppingResult.fit(log)
    assert not vector_copies
    validation_df = stratified_split(
        log.answers, "answer_id", "is_correct", VALIDATION_FRACTION
    ).where("split = 'test'")
    predictions = result.model.predict(
        log.train_features(validation_df), ["is_correct"]
    ).toPandas()
    assert len(predictions) == result.n_validation
    assert (predictions.prediction == predictions.is_correct).mean() == pytest.approx(
        max(result.accuracies)
    )


def test_logistic_regression_on_nested_categories_converges_in_few_jobs(spark):
    category_cols = {
        name: expr(f"string(id % {n})")
        for name, n in (("leaf", 120), ("branch", 20), ("root", 2))
    }
    label_expr = expr("int(pmod(xxhash64(id), 100) < 20 + 10 * x + (id % 120) / 4)")
    df = make_step_df(spark, 12_000).withColumns(
        {**category_cols, "result": label_expr}
    )
    sc = spark.sparkContext
    with training_on(
        df, 12_000, FeatureSet("id", "result", ["x"], list(category_cols))
    ) as trainer:
        sc.setLocalProperty("spark.jobGroup.id", "nested categories")
        model = trainer.fit(classifiers.LOGISTIC)
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("nested categories")) < 60
    predictions = model.predict(df, ["result", "x", *category_cols]).toPandas()
    scaled = (predictions.x - predictions.x.mean()) / predictions.x.std(ddof=0)
    inputs = np.column_stack(
        [
            np.ones(len(predictions)),
            scaled,
            pd.get_dummies(predictions[list(category_cols)]),
        ]
    )
    weights = fit_l2_logistic_regression(
        inputs,
        predictions.result.to_numpy(),
        np.minimum(np.arange(inputs.shape[1]), 1.0),
    )
    assert predictions.probability.to_numpy() == pytest.approx(
        sigmoid(inputs @ weights), abs=5e-4
    )


def test_ablation_fits_preprocessor_once_and_matches_separate_fit(
    log, awkward, monkeypatch
):
    with log.training(ANSWER_FEATURES.without(DEMOGRAPHIC_FEATURES)) as trainer:
        model = trainer.fit(classifiers.LOGISTIC)
    scored = model.predict(
        log.test_features(awkward["test_answers"]), ["is_correct"]
    ).toPandas()
    fit_calls, original_fit = [], Preprocessor.fit
    monkeypatch.setattr(
        Preprocessor, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    metrics = (
        demographic_ablation(log, awkward["test_answers"])
        .toPandas()
        .set_index("feature_set")
    )
    assert len(fit_calls) == 1
    assert metrics.brier_score["no_demographics"] == pytest.approx(
        ((scored.probability - scored.is_correct) ** 2).mean()
    )


def test_ability_fit_iteration_does_not_shuffle_student_question_pairs(
    awkward, as_if_huge, monkeypatch
):
    plans, original_of = [], ability._Iterate.of
    monkeypatch.setattr(
        ability._Iterate,
        "of",
        lambda df: plans.append(get_physical_plan(df)) or original_of(df),
    )
    ability.ability_difficulty_fit(awkward["answers"], tolerance=1e9)
    shuffles = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plans[-1])
    estimate_shuffles = [
        columns for columns in shuffles if re.search(r"\b(student|question)#", columns)
    ]
    assert estimate_shuffles and not any(
        "attempts#" in columns for columns in estimate_shuffles
    )
