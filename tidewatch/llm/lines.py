"""Remove lines that many documents share, keeping each in one document.

The lines' hashes are range-partitioned by hash and document, so that the
documents of a hash are counted where they lie.  The document with the largest id
keeps its lines.  Decisions come back
as sparse bitmaps per document, not as text: ``dropped`` maps the index of a
64-line block to the bits of the lines that go, and holds only blocks where a
line goes.  Everything runs as built-in expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import ensure_checkpoint_dir
from tidewatch.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` and ``dropped`` for every document that loses a line.

    A line whose key has ``min_chars`` characters and occurs in ``min_docs``
    documents loses all its occurrences except those in the document with the
    largest id.  Rows with the same id are one document for that count, and each
    text of such an id has its own bitmap, told apart by ``text_key``.  A null id
    counts as one more document, smaller than all others.  Null texts are empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                         F.posexplode(F.split(text, "\n")).alias("pos", "line"))
             .withColumn("key", line_key(F.col("line")))
             .filter(F.char_length("key") >= min_chars))
    # Two hashes with different seeds: 128 bits, as 64 would collide over many billions of lines.
    found = (lines.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                          "doc_id", "text_key", "pos")
             .repartitionByRange("h1", "h2", "doc_id")
             .sortWithinPartitions("h1", "h2", F.desc("doc_id"), "pos")
             .checkpoint())
    # The ranges keep a (hash, document) together, so this needs no shuffle, and a hash
    # that many documents hold spreads over ranges and reaches the next one as partial counts.
    shared = (found.groupBy("h1", "h2", "doc_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
              .filter(F.col("n_docs") >= min_docs))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)
    return (found.join(shared, ["h1", "h2"])
            .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_key", F.floor(F.col("pos") / 64).cast("int").alias("block"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id", "text_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``kept_text``, ``n_lines`` and ``n_dropped`` for every row of ``docs``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("whole"), F.xxhash64(text).alias("text_key"))
    marks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "dropped")
    both = rows.join(marks, rows["doc_id"].eqNullSafe(marks["_id"]) & (rows["text_key"] == marks["_key"]), "left")
    stays = lambda _, i: F.getbit(
        F.coalesce(F.element_at("dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("long")), i % 64) == 0
    kept = F.array_join(F.filter(F.split("whole", "\n"), stays), "\n")
    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, b: n + F.bit_count(b))
    return both.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("whole")).otherwise(kept).alias("kept_text"),
        (F.char_length("whole") - F.char_length(F.translate("whole", "\n", "")) + 1).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0).cast("long")).alias("n_dropped"))


def shared_lines_query(spark: SparkSession, base: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one of them;
    per document, how many lines it had and lost, and a digest of what stays."""
    docs = read_table(spark, base, "documents")
    kept = apply_bitmaps(docs, line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
