"""Turn raw documents into training tokens: a pipeline of five stages.

Each stage takes ``(spark, docs, base)``, where ``base`` is the folder of tables
that holds labels and benchmark items, and works on all that the stage before it
kept.  ``run`` applies them in order and stores every stage's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.decontaminate import benchmark_overlaps
from tidewatch.llm.minhash import near_duplicates
from tidewatch.llm.mixing import mix_sources, repeat_documents
from tidewatch.llm.quality import quality_scores
from tidewatch.llm.token_files import default_tokenizer, read_tokens, with_checksum, write_tokens
from tidewatch.session import scratch_path
from tidewatch.sources.tables import read_table

END_ID = 1


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality_scores(docs, read_table(spark, base, "labels"))
    return without(docs, scores.filter(~F.col("kept")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return without(docs, near_duplicates(docs).filter(~F.col("kept")))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    return without(docs, benchmark_overlaps(docs, read_table(spark, base, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take every source's documents as often as its weight asks for; repeats are rows of their own."""
    return repeat_documents(docs, mix_sources(docs))


def to_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the mix as token files and return each document's place, length and checksum in them."""
    path = scratch_path(spark, "tokens")
    write_tokens(docs, path, default_tokenizer(), END_ID)
    return with_checksum(read_tokens(spark, path))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix),
    ("token files", to_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` of ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``gone``; rows without an id cannot be named and stay."""
    ids = gone.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["_gone"], "left_anti")
