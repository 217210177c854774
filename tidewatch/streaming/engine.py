"""Shared plumbing for the continuous jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from tidewatch.sources.tables import read_if_there

BatchHandler = Callable[[DataFrame, int], None]


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder or path pattern; new files are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start(stream: DataFrame, handler: BatchHandler, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "5 seconds"}`` for a continuously polling job or
    ``{"availableNow": True}`` to drain what is there and stop).  Offsets are
    committed to ``checkpoint`` after the handler succeeds, so a restart
    replays at most the last batch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's partial result to its own folder (overwritten on replay)."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType, before: int | None = None,
                 keep_batch: bool = False) -> DataFrame:
    """All results written so far, or by batches ``before`` one (empty when there are none).

    With ``keep_batch``, the column ``batch`` tells which batch wrote a row."""
    rows = read_if_there(spark, folder, StructType([*schema.fields]).add("batch", IntegerType()))
    rows = rows if before is None else rows.filter(F.col("batch") < before)
    return rows if keep_batch else rows.drop("batch")


def with_first_lines(lines: DataFrame, folder: str, batch_id: int, can_be_first: Column) -> DataFrame:
    """A batch of file lines, and the first line that earlier batches saw of each of its files.

    Parsers take a file's first line for its header and load the others.  When a
    file is spread over batches, its first line so far, kept in ``folder``, is
    judged again together with the lines that follow, so that every line but the
    file's true first one is loaded, and only once, in whatever order they arrive.
    """
    def first(df: DataFrame) -> DataFrame:
        row = F.struct(*[F.col(c) for c in lines.columns])
        return df.filter(can_be_first).groupBy("file").agg(F.min_by(row, "line_no").alias("_l")).select("_l.*")

    known = first(read_batches(lines.sparkSession, folder, lines.schema, before=batch_id))
    both = lines.unionByName(known.join(lines.select("file").distinct(), "file", "left_semi").select(*lines.columns))
    write_batch(first(both), folder, batch_id)
    return both


def drain(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish; surface its error."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
