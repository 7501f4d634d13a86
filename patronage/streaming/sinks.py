"""Appending a stream to a Parquet table by Spark's own file sink.

The sink records which files belong to each micro-batch, so a batch that is run
again after a stop is neither lost nor counted twice, and readers never see half of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_stream(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (), max_batches: int | None = None) -> None:
    """Write all that is available now to ``path``; with ``max_batches``, stop after about so many micro-batches."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start()
    while max_batches is not None and query.isActive and len(query.recentProgress) < max_batches:
        query.awaitTermination(0.2)
    if max_batches is not None:
        query.stop()
    query.awaitTermination()
