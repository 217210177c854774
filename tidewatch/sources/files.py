"""Text and CSV file sources, and result sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as a ``value`` column.

    As a stream the folder is polled for new files; files are split across
    executors and can be replayed, unlike a socket.
    """
    if not stream:
        return spark.read.text(path)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def read_file_lines(spark: SparkSession, folder: str, stream: bool = False,
                    max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Lines of all text files below ``folder`` with what :func:`number_lines` needs to number them.

    Columns: ``file`` (path below the folder), ``block`` (where the part of the file that
    Spark reads as one begins), ``modified`` (when the file was last written) and ``value``.
    Only a line feed ends a line.  A stream's batches can be bounded by files or by bytes;
    bytes suit folders of many small files, as every batch has its own cost.
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if stream and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    lines = reader.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    # Paths come encoded as in an address, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = folder.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    file = F.substring(path, F.instr(path, root) + F.lit(len(root)), F.length(path))
    return lines.select(file.alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("_metadata.file_modification_time").alias("modified"), "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1 (``line_no``, in place of ``block``).

    A file may be spread over many tasks.  Each counts the lines of its blocks, and running
    sums over these counts, one row per block, give every block the number it starts from.
    Pass persisted ``lines``, straight from :func:`read_file_lines` or one batch of its
    stream, as they are read twice and must be dealt to tasks alike.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    blocks = placed.groupBy("file", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    shifts = blocks.select("file", "block", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (placed.join(shifts, ["file", "block"])
            .withColumn("line_no", (F.col("_at") + F.col("_shift")).cast("int")).drop("block", "_at", "_shift"))


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
             quote: str | None = '"', stream: bool = False) -> DataFrame:
    """Typed CSV scan with a declared schema (nothing is inferred).

    ``quote=None`` turns quoting off.  Malformed cells become null
    (permissive mode); use the line-level ingest jobs when rejected lines must
    be kept with a reason.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schema).option("header", header).option("mode", "PERMISSIVE")
    reader = reader.option("quote", quote if quote is not None else "\u0000")
    return reader.csv(path)


def write_results(df: DataFrame, fmt: str = "console", path: str | None = None,
                  checkpoint: str | None = None, trigger: dict | None = None,
                  mode: str = "append") -> StreamingQuery | None:
    """Emit result rows: ``console`` for inspection, ``parquet`` (or any file
    format) at scale.  Streams need ``checkpoint``; batch frames are written
    directly."""
    if df.isStreaming:
        writer = df.writeStream.format(fmt).outputMode(mode)
        if path:
            writer = writer.option("path", path)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
    if fmt == "console":
        df.show(truncate=False)
        return None
    df.write.mode(mode).format(fmt).save(path)
    return None
