"""Running streaming queries to the end of the available input."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Start with ``availableNow``: process everything present, then stop.

    Restarting with the same ``checkpoint`` continues after the last
    committed batch, so nothing is lost or repeated.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()
    return query
