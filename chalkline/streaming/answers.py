"""Streaming jobs that compute activity counts and predictions from the quiz logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.ml.correctness import Scorer
from chalkline.operators.metadata import answer_activity
from chalkline.sources import schemas
from chalkline.stores.batches import VERSION, BatchLog, KeyedTable
from chalkline.streaming.base import StreamingJob


class ActivityStream(StreamingJob):
    """Counts answers by month and hour of day with a stateful aggregation, upserting each micro-batch's changes."""

    input_schema = schemas.ANSWER_META
    output_mode = "update"
    # Use few partitions: there are only a few hundred keys a year, and each state partition writes files every batch.
    stream_settings = {"spark.sql.shuffle.partitions": "2"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "answer_month string, answer_hour string, n_answers bigint"
        self._counts = KeyedTable(
            spark, f"{folder}/activity", schema, ["answer_month", "answer_hour"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return answer_activity(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._counts.read().drop(VERSION)


class ScoringStream(StreamingJob):
    """Scores incoming answers with a saved model and appends the predictions. Priors are not updated.

    The score is stored as ``probability``, or as ``margin`` if the model does not output probabilities.
    """

    input_schema = schemas.TEST_ANSWERS

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._score = (
            "probability" if scorer.model.classifier.gives_probability else "margin"
        )
        schema = f"answer_id bigint, user_id bigint, question_id bigint, {self._score} double, prediction int"
        self._predictions = BatchLog(spark, f"{folder}/predictions", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("is_correct")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self._scorer.score(batch_df).drop("probability")
        self._predictions.append(
            batch_id, scored_df.withColumnRenamed("score", self._score)
        )

    def result(self) -> DataFrame:
        return self._predictions.read()
