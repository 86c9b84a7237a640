"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Base class for jobs that update stored tables from a stream using `foreachBatch`.

    On restart, Spark replays the unfinished micro-batch with the same batch id. `apply` must
    therefore be idempotent, regardless of where a previous attempt was interrupted.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or availableNow if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream).awaitTermination()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the `with` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def expand_day_range(keys: DataFrame, days_before: int, days_after: int) -> DataFrame:
    """Expand each key's epoch `day` by offsets -`days_before` to `days_after`, and deduplicate."""
    days = F.sequence(F.col("day") - days_before, F.col("day") + days_after)
    return keys.withColumn("day", F.explode(days)).distinct()
