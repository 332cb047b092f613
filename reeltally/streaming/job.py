"""Base class and deduplication helpers for streaming jobs."""

from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in one folder.

    On restart, Spark replays the uncommitted batch with the same rows and batch id. Each job writes
    under that id and reads its tables as they were before that batch, so the replay overwrites the
    first attempt, giving exactly-once results.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the latest batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(stream, every).awaitTermination()
        return self.result()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``event_id``, regardless of how late duplicates arrive."""
    return deduplicate_within_batches(events).dropDuplicates(["event_id"])


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, before any shuffle.

    Streaming deduplication has no map-side partial aggregation, so every copy of a heavily
    duplicated event would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
