"""File source and checkpoint setup shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableferry import storage

# Cap the batch size so a restart reprocesses at most this much, however large the backlog is.
BYTES_PER_BATCH = 256 * 2**30


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet folder or single file at ``path`` as a stream."""
    folder, _, name = storage.escape_glob(storage.qualify_path(spark, path)).rpartition(
        "/"
    )
    # The file source treats a plain path as a folder, but a glob can also match a single file.
    pattern = storage.join(folder, "{" + name.replace(",", r"\,") + "}")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default Spark ignores files modified over a week before the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` per micro-batch, checkpointing alongside the output in ``folder``.

    With an ``interval`` such as '5 minutes', the query runs until it is stopped. Without one, it
    terminates after processing all available data. A batch may be replayed after a restart.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", storage.join(folder, "_progress"))
        .trigger(**trigger)
        .start()
    )
