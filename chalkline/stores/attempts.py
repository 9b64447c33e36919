"""Persistent storage for the tutor's attempt log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chalkline.operators.ordered import build_ordered_groups
from chalkline.scratch import materialize
from chalkline.sources import schemas
from chalkline.stores.batches import BatchLog


class AttemptLog(BatchLog):
    """An append-only log with row order recorded in ``seq``. Rows are not deduplicated."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, schemas.INTERACTIONS)

    def append_in_order(
        self,
        batch_id: str | int,
        attempts_df: DataFrame,
        order_by: Sequence[Column | str],
    ) -> None:
        """Append a batch idempotently, assigning consecutive ``seq`` values after the current maximum."""
        if self.skips(batch_id):
            return
        numbered_df = (
            build_ordered_groups(materialize(attempts_df), [], order_by)
            .numbered("seq")
            .rows()
        )
        self.append(
            batch_id, numbered_df.withColumn("seq", col("seq") + self._highest_seq())
        )

    def _highest_seq(self) -> int:
        """Return the maximum ``seq``, or 0. It increases across batches, so the latest non-empty batch contains it."""
        for batch_name in reversed(self.batches()):
            if (
                max_seq := self._scan([f"{self.folder}/{batch_name}"])
                .agg(F.max("seq"))
                .first()[0]
            ) is not None:
                return max_seq
        return 0
