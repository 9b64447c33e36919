"""A fitted model backed by NumPy arrays that can be applied, saved and loaded as an MLlib pipeline stage."""

from __future__ import annotations

import base64
import io
from abc import abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from chalkline.workers import prepare_workers

SCORE = "score"

Arrays = dict[str, np.ndarray]


class ArrayModel(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a ``score`` column, which subclasses compute from the model arrays and the numeric input columns."""

    def __init__(self) -> None:
        super().__init__()
        self.encoded = Param(self, "encoded", "the arrays, as an NPZ archive in Base64")

    @classmethod
    def of(cls, inputs: Sequence[str], **arrays: np.ndarray) -> ArrayModel:
        """Create a model from the given input column names and arrays."""
        archive, model = io.BytesIO(), cls()
        np.savez_compressed(archive, **arrays)
        model.set(model.inputCols, list(inputs))
        model.set(model.encoded, base64.b64encode(archive.getvalue()).decode())
        return model

    def arrays(self) -> Arrays:
        """Decode and return the model's arrays."""
        return _decode_arrays(self.getOrDefault(self.encoded))

    @staticmethod
    @abstractmethod
    def score(arrays: Arrays, columns: list[np.ndarray]) -> np.ndarray:
        """Score each row in a batch."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prepare_workers(dataset.sparkSession)
        score = self.score
        encoded = self.getOrDefault(self.encoded)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            arrays = _decode_arrays(encoded)
            for batch in batches:
                yield pa.array(
                    score(arrays, [column.to_numpy() for column in batch.flatten()]),
                    pa.float64(),
                )

        return dataset.withColumn(
            SCORE, arrow_udf(score_batches, "double")(struct(*self.getInputCols()))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Return the summed log loss for 0/1 labels."""
    return (
        np.maximum(log_odds, 0)
        - labels * log_odds
        + np.log(1 + np.exp(-np.abs(log_odds)))
    ).sum(dtype=float)


def _decode_arrays(encoded: str) -> Arrays:
    return dict(np.load(io.BytesIO(base64.b64decode(encoded))))
