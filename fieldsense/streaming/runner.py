"""Starting stream jobs and driving them until their input is drained."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def trigger(writer: DataStreamWriter, available_now: bool = True, every: str | None = None) -> DataStreamWriter:
    """``availableNow`` processes what has arrived and stops; ``every`` runs continuously."""
    if every:
        return writer.trigger(processingTime=every)
    return writer.trigger(availableNow=True) if available_now else writer


def drain(queries: Iterable[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None,
                  available_now: bool = True, every: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` per micro-batch with progress kept in ``checkpoint``.

    ``fn`` must be idempotent per ``batch_id``: after a failure Spark may hand
    the same batch again.
    """
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    return trigger(w, available_now, every).start()
