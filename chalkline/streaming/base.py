"""Base class for streaming jobs: a declared input schema, checkpointing and idempotent micro-batches.

Spark replays an interrupted micro-batch with the same batch id, and the output tables skip batch ids
they have already committed. Together this gives exactly-once results across restarts and failures. No job
sets a watermark: every result covers the full history, so dropping late data would change it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chalkline.scratch import materialize, scratch_scope
from chalkline.session import changed_settings
from chalkline.stores.batches import BatchLog


def deduplicate_against_log(batch_df: DataFrame, log: BatchLog) -> DataFrame:
    """Return the distinct rows of the batch whose id (the log's sort key) is not already in the log.

    Duplicates can arrive arbitrarily late, so Spark's ``dropDuplicates`` would keep every id in state
    indefinitely and shuffle all duplicates of a row to one task. This deduplicates within each task first
    and reads only the stored pages near the batch's ids.
    """
    id_col = log.sorted_by
    return batch_df.distinct().join(
        log.read(matching=batch_df.select(id_col)).select(id_col), id_col, "left_anti"
    )


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``base_dir``, which must be on shared storage."""

    input_schema: ClassVar[StructType]
    output_mode: ClassVar[str] = "append"
    stream_settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, possibly stateful, that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on any stream that matches the input schema.

        Trigger at ``interval`` (e.g. ``"30 seconds"``) if given; otherwise process the available data and stop.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
        )
        # A query snapshots the session config when it starts.
        with changed_settings(stream_df.sparkSession, self.stream_settings):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def run(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Process the Parquet files under ``input_dir``, and keep polling for new files if ``interval`` is set."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        self.start(reader.parquet(input_dir), interval).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch reads it exactly once, which commits Spark's state even on a replay, and moves
        # it to the main session, where adaptive query execution is not disabled.
        with scratch_scope():
            self.process(materialize(batch_df, self.spark), batch_id)
