"""Validate, score and report seller price requests as they stream in.

Retries are removed with Spark's streaming de-duplication on
``request_id``, whose state is checkpointed with the query.  Outputs are
written per micro-batch into a ``batch_id=<n>`` folder with overwrite, so a
batch replayed after a failure replaces its own output and each request is
written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def dedupe_requests(requests: DataFrame, lateness: str | None = None) -> DataFrame:
    """Keep the first arrival of each request id.

    Without ``lateness`` the state holds every id seen.  With it, ids are
    forgotten once ``sent_at`` falls that far behind the newest request,
    which bounds the state but drops retries arriving later than that.
    """
    if lateness:
        # Watermarks need a zoned timestamp; sent_at is recorded without a zone.
        timed = requests.withColumn("_event_time", F.col("sent_at").cast("timestamp"))
        return (timed.withWatermark("_event_time", lateness)
                .dropDuplicatesWithinWatermark(["request_id"]).drop("_event_time"))
    return requests.dropDuplicates(["request_id"])


def start_batches(stream: DataFrame, outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]],
                  checkpoint: str, available_now: bool = True,
                  interval: str = "30 seconds") -> StreamingQuery:
    """Write each micro-batch through every ``(path, transform)`` output.

    Each output gets the batch's transformed rows in ``<path>/batch_id=<n>``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for path, transform in outputs.values():
                transform(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
