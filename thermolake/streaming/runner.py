"""Running a streaming query over what is available, with bounded restarts."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, attempts: int = 3, backoff_seconds: float = 2.0) -> None:
    """Process everything available now, then stop.

    The writer must carry a ``checkpointLocation``: after a failure the
    query restarts from its last committed offsets and state, so no row
    is lost or written twice.  After ``attempts`` failures the error is
    raised.
    """
    for attempt in range(1, attempts + 1):
        query: StreamingQuery = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
            return
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(backoff_seconds * attempt)
