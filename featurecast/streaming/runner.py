"""Running streaming jobs to completion with exactly-once file sinks.

Jobs here run with the ``availableNow`` trigger: they process everything that
has landed in the source, commit, and stop; run again later (or run with a
processing-time trigger) to continue from the checkpoint.  The Parquet file
sink and the checkpoint together make a restart neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming write, process all available input, and wait."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_to_table(stream: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Append a stream to a Parquet table, exactly once, until input runs dry."""
    run_available_now(
        stream.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append"))
