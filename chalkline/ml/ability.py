"""Jointly estimate student ability and question difficulty (a Rasch model with a standard normal prior).

A student of ability *a* answers a question of difficulty *d* correctly with probability sigmoid(a - d).
The estimates minimise the summed log loss plus half the sum of their squares. There is one parameter
per student and question, far too many for an MLlib coefficient vector, so the parameters stay in a table
and L-BFGS runs on their inner products alone (Chen, Wang and Zhou, "Large-scale L-BFGS using
MapReduce", 2014).

The objective's Hessian is the identity plus a graph Laplacian. The largest absolute gradient component therefore
bounds every parameter's distance from its optimum, so the stopping criterion guarantees the tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    ln,
    log1p,
    pmod,
    sequence,
    when,
    xxhash64,
)

from chalkline.functions.numeric import sigmoid
from chalkline.functions.rows import explode_rows
from chalkline.operators.answers import accuracy, aggregate_answer_totals, sum_totals
from chalkline.scratch import (
    cached,
    materialize_and_clean_up,
    materialize_and_aggregate,
    release,
)
from chalkline.session import get_broadcast_threshold, changed_settings

_ENTITY_KEYS = ["entity", "entity_id"]
_ENTITY_SPECS = {"student": ("user_id", 1.0), "question": ("question_id", -1.0)}
_HISTORY_SIZE = 3
_STEP_COLUMNS = [f"step_{lag}" for lag in range(_HISTORY_SIZE)]
_GRADIENT_CHANGE_COLUMNS = [f"gradient_change_{lag}" for lag in range(_HISTORY_SIZE)]
# Damp the steps: student and question parameters update simultaneously and would both correct the same error.
_DAMPING = 0.85
_LOSS_TOLERANCE = 1e-9
_BYTES_PER_ESTIMATE = 32
_PAIRS_PER_TILE = 1 << 24
# By default Spark reshuffles both sides of a join unless they are partitioned by all the join keys.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def ability_difficulty_fit(
    answers: DataFrame, tolerance: float = 0.009, max_passes: int = 500
) -> DataFrame:
    """Return each student's and question's raw accuracy and expected accuracy against an average counterpart.

    Each estimate converges to within ``tolerance`` log odds of the optimum, which bounds the relative error of
    ``adjusted_accuracy`` by roughly the same amount.
    """
    with ExitStack() as exit_stack:
        return materialize_and_clean_up(
            answers.sparkSession,
            lambda: _minimize(_Objective(answers, exit_stack), tolerance, max_passes),
        )


def _minimize(objective: _Objective, tolerance: float, max_passes: int) -> DataFrame:
    """Run L-BFGS with backtracking line search, keeping only the current and trial parameters materialized."""
    current = objective.at(objective.start)
    step_size = 1.0
    for _ in range(max_passes):
        if (current.largest_gradient or 0.0) <= tolerance:
            log_odds = when(col("entity") == "student", col("estimate")).otherwise(
                -col("estimate")
            )
            adjusted_accuracy = sigmoid(log_odds).alias("adjusted_accuracy")
            return current.table.select(
                *_ENTITY_KEYS,
                "attempts",
                accuracy().alias("accuracy"),
                adjusted_accuracy,
            )
        trial = objective.at(current.moved(step_size))
        if trial.loss <= current.loss * (1 + _LOSS_TOLERANCE):
            release(current.table)
            current, step_size = trial, 1.0
        else:
            release(trial.table)
            step_size /= 2
    raise RuntimeError(f"The estimates did not settle in {max_passes} passes.")


@dataclass(frozen=True)
class _Iterate:
    """The parameter table at one iterate, with the aggregates needed to compute the next step.

    The *basis* is the history of gradient changes, newest first, followed by the current gradient.
    """

    table: DataFrame
    loss: float
    largest_gradient: float | None
    n_parameters: int
    basis_sums: list[float]
    step_products: list[list[float]]
    scaled_products: list[list[float]]

    @classmethod
    def of(cls, table: DataFrame) -> _Iterate:
        basis = cls._basis()

        def inner_products(vectors: Sequence[Column]) -> Column:
            return array(
                *(array(*(F.sum(left * right) for right in basis)) for left in vectors)
            )

        materialized, stats = materialize_and_aggregate(
            table,
            loss=F.sum("loss"),
            largest_gradient=F.max(F.abs("gradient")),
            n_parameters=count("*"),
            basis_sums=array(*map(F.sum, basis)),
            step_products=inner_products([col(name) for name in _STEP_COLUMNS]),
            scaled_products=inner_products(
                [vector / col("curvature") for vector in basis]
            ),
        )
        return cls(materialized, **stats)

    def moved(self, length: float) -> DataFrame:
        """Return the parameter table after a step of size ``length`` along the L-BFGS direction.

        The two-loop recursion's initial inverse Hessian uses the diagonal curvature plus an exact correction for
        a uniform shift of all parameters, a direction constrained only by the prior.
        """
        step_products = np.array(self.step_products)
        basis_sums = np.array(self.basis_sums)
        initial_products = (
            _DAMPING * np.array(self.scaled_products)
            + np.outer(basis_sums, basis_sums) / self.n_parameters
        )
        valid_lags = [
            lag for lag in range(_HISTORY_SIZE) if step_products[lag, lag] > 0
        ]
        basis_coefs = np.eye(_HISTORY_SIZE + 1)[_HISTORY_SIZE]
        step_coefs = np.zeros(_HISTORY_SIZE)
        for lag in valid_lags:
            basis_coefs[lag] = (
                -(step_products[lag] @ basis_coefs) / step_products[lag, lag]
            )
        for lag in reversed(valid_lags):
            inner_product = (
                initial_products[lag] @ basis_coefs + step_products[:, lag] @ step_coefs
            )
            step_coefs[lag] = (
                -basis_coefs[lag] - inner_product / step_products[lag, lag]
            )
        direction = (
            _DAMPING
            * _linear_combination(basis_coefs, self._basis())
            / col("curvature")
            + float(basis_sums @ basis_coefs) / self.n_parameters
            + _linear_combination(step_coefs, [col(name) for name in _STEP_COLUMNS])
        )
        return self.table.select(
            *_ENTITY_KEYS,
            "attempts",
            "correct",
            (col("estimate") - length * direction).alias("estimate"),
            col("gradient").alias("last_gradient"),
            (-length * direction).alias(_STEP_COLUMNS[0]),
            *(
                col(newer).alias(older)
                for names in (_STEP_COLUMNS, _GRADIENT_CHANGE_COLUMNS)
                for newer, older in zip(names, names[1:])
            ),
        )

    @staticmethod
    def _basis() -> list[Column]:
        return [col(name) for name in (*_GRADIENT_CHANGE_COLUMNS, "gradient")]


class _Objective:
    """Evaluates the loss, gradient and curvature in one pass over the totals per student-question pair.

    Pairs are partitioned once into a square grid of tiles by student hash and question hash, and never reshuffled.
    Each student maps to a grid row and each question to a grid column, so a pass shuffles one estimate and one partial
    sum per tile in that row or column, regardless of answer count. Hot keys are spread across all of those tiles.
    """

    def __init__(self, answers: DataFrame, exit_stack: ExitStack):
        spark = answers.sparkSession
        pairs, pair_stats = materialize_and_aggregate(
            aggregate_answer_totals(answers, "user_id", "question_id"),
            log_odds=_smoothed_log_odds(F.sum("attempts"), F.sum("correct")),
            n_pairs=count("*"),
        )
        n_tiles = max(
            spark.sparkContext.defaultParallelism,
            pair_stats["n_pairs"] / _PAIRS_PER_TILE,
        )
        self._side = math.ceil(math.sqrt(n_tiles))
        tile_id = sum(
            self._line(col(key)) * self._strides(entity)[0]
            for entity, (key, _) in _ENTITY_SPECS.items()
        )
        self._pairs = exit_stack.enter_context(cached(self._dealt(pairs, tile_id)))
        # Initialize the estimates from each student's and question's own accuracy, with an empty L-BFGS history.
        entity_log_odds = (
            _smoothed_log_odds(col("attempts"), col("correct"))
            - (pair_stats["log_odds"] or 0.0) / 2
        )
        estimates, estimate_stats = materialize_and_aggregate(
            self._per_entity(self._pairs, *sum_totals()).withColumn(
                "estimate", col("sign") * entity_log_odds
            ),
            mean=coalesce(avg("estimate"), lit(0.0)),
            **{entity: count_if(col("entity") == entity) for entity in _ENTITY_SPECS},
        )
        history = {
            name: lit(0.0)
            for name in ("last_gradient", *_STEP_COLUMNS, *_GRADIENT_CHANGE_COLUMNS[1:])
        }
        self.start = estimates.drop("sign").withColumns(
            {"estimate": col("estimate") - estimate_stats["mean"], **history}
        )
        self._large = [
            entity
            for entity in _ENTITY_SPECS
            if estimate_stats[entity] * _BYTES_PER_ESTIMATE
            > get_broadcast_threshold(spark)
        ]
        if self._large:
            exit_stack.enter_context(changed_settings(spark, _COPARTITION_JOIN_CONF))

    def at(self, parameters: DataFrame) -> _Iterate:
        pairs = self._pairs
        for entity, (key, _) in _ENTITY_SPECS.items():
            entity_parameters = parameters.where(col("entity") == entity)
            estimates = entity_parameters.select(
                col("entity_id").alias(key), col("estimate").alias(entity)
            )
            if entity in self._large:
                bucket_stride, tile_stride = self._strides(entity)
                first_tile = self._line(col(key)) * bucket_stride
                tile_ids = explode(
                    sequence(
                        first_tile,
                        first_tile + (self._side - 1) * tile_stride,
                        lit(tile_stride),
                    )
                )
                pairs = pairs.join(
                    self._dealt(estimates, tile_ids).hint("shuffle_hash"), ["tile", key]
                )
            else:
                pairs = pairs.join(broadcast(estimates), key)
        log_odds = col("student") - col("question")
        attempts = col("attempts")
        correct = col("correct")
        probability = col("chance")
        softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
        terms = pairs.withColumn("chance", sigmoid(log_odds)).withColumns(
            {
                "excess": attempts * probability - correct,
                "weight": attempts * probability * (1.0 - probability),
                "log_loss": attempts * softplus - correct * log_odds,
            }
        )
        totals = self._per_entity(
            terms,
            *(F.sum(name).alias(name) for name in ("excess", "weight", "log_loss")),
        )
        estimate = col("estimate")
        gradient = col("sign") * col("excess") + estimate
        objective_columns = {
            "gradient": gradient,
            _GRADIENT_CHANGE_COLUMNS[0]: gradient - col("last_gradient"),
            "curvature": col("weight") + 1.0,
            # Each answer's loss is counted twice: once for its student and once for its question.
            "loss": (col("log_loss") + estimate * estimate) / 2,
        }
        table = totals.join(parameters, _ENTITY_KEYS).withColumns(objective_columns)
        return _Iterate.of(
            table.drop("sign", "excess", "weight", "log_loss", "last_gradient")
        )

    def _line(self, key: Column) -> Column:
        return pmod(xxhash64(key.cast("bigint")), lit(self._side)).cast("int")

    def _strides(self, entity: str) -> tuple[int, int]:
        """Return the tile id strides between the entity's hash buckets (grid rows or columns) and within one."""
        return (self._side, 1) if entity == "student" else (1, self._side)

    def _dealt(self, rows: DataFrame, tile_id: Column) -> DataFrame:
        return rows.withColumn("tile", tile_id).repartitionById(
            self._side**2, col("tile")
        )

    @staticmethod
    def _per_entity(pairs: DataFrame, *aggregates: Column) -> DataFrame:
        entity_rows = (
            {"entity": entity, "entity_id": col(key), "sign": sign}
            for entity, (key, sign) in _ENTITY_SPECS.items()
        )
        return (
            pairs.select(explode_rows(entity_rows), "*")
            .groupBy(*_ENTITY_KEYS, "sign")
            .agg(*aggregates)
        )


def _smoothed_log_odds(attempts: Column, correct: Column) -> Column:
    return ln((correct + 2) / (attempts - correct + 2))


def _linear_combination(coefficients: np.ndarray, vectors: Sequence[Column]) -> Column:
    return sum(
        float(coefficient) * vector
        for coefficient, vector in zip(coefficients, vectors)
    )
