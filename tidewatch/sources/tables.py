"""Stored Parquet tables, one file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, spread_out: bool = False) -> DataFrame:
    """Scan one table; projections and filters applied later are pushed into the scan.

    ``spread_out`` is for tables whose rows get CPU-heavy per-row work (decoding,
    parsing): see :func:`spread`.
    """
    df = spark.read.parquet(table_path(base, name))
    return spread(df) if spread_out else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer
    partitions than there are cores.

    A large input already arrives in many splits and is returned unchanged (no
    shuffle); a small file that Parquet cannot split would otherwise leave all
    per-row work to a single task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df


def read_if_there(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet folder ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the folder does not hold yet, so that a rerun adds nothing twice."""
    there = read_if_there(rows.sparkSession, path, rows.schema).select(*keys)
    rows.join(there, keys, "left_anti").select(*rows.columns).write.mode("append").parquet(path)


def table_glob(base: str, name: str) -> str:
    """A path pattern a file stream source accepts for the table's files.

    Stream sources need a folder or a pattern rather than a single file path;
    the bracket keeps the pattern matching exactly the table itself.
    """
    return f"{base.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
