"""Ingest extract lines as they arrive, with the batch ingest's rules and result.

Files in the landing folder are read oldest first (``maxFilesPerTrigger`` bounds a
micro-batch).  Each micro-batch is loaded with ``ingest_lines``, which skips keys already in
the target, so a micro-batch replayed after a crash, a re-delivered file or a late copy of
a line never writes a row twice; the target table itself is the deduplication state, so
no state store grows with the number of lines.  Progress is kept in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablesmith.sources.extract import EXTRACT_LINE_SCHEMA, ingest_lines


def start_extract_stream(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest stream from parquet files of extract lines under ``source``."""
    reader = spark.readStream.schema(EXTRACT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(batch, target, quarantine)

    writer = lines.writeStream.queryName(f"extract_ingest_{abs(hash(target))}").foreachBatch(load).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
