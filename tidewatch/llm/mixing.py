"""Mix sources to target weights by systematic sampling.

Each document of a source is expected in the mix ``target / source size`` times.
The documents of a source are laid on a line, each as long as its expected
copies; after one random shift, a document is taken once for every whole number
that its stretch crosses.  Ordered by size, the taken documents have the sizes
of all documents, so a source's words come close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators.keyed import join_on
from tidewatch.operators.ordering import global_sequence
from tidewatch.session import ensure_checkpoint_dir
from tidewatch.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
#: Documents of a source are numbered in this many parts per size class, in parallel.
PARTS = 64


def word_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table with ``source`` and ``size``.

    Sources in code point order, null last, get ``weights`` in turn and divide
    ``share`` of all words by weight.  A target stops at ``max_repeats`` times
    its source's size and leaves the rest to the others, by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_sequence(per_source.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    table = ranked.select("source", "source_size", weight.alias("weight"),
                          (F.col("source_size") * max_repeats).alias("most")).checkpoint()
    budget = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    # Raise the words per unit of weight until the sources below their limit use up the budget.
    level, full = 0.0, -1
    while True:
        above = F.col("most") <= F.col("weight") * level
        n_full, used, free = table.agg(
            F.count_if(above), F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight")))).first()
        if n_full == full or not free:
            break
        full, level = n_full, (budget - (used or 0.0)) / free
    reached = F.least("most", F.col("weight") * level) if free else F.col("most")
    return table.select("source", "source_size", reached.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS,
                seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key``, ``size``, ``source_size``,
    ``target`` and ``copies``, how often the mix takes the document.

    Null texts have size 0, a null source is a source of its own, and a source
    without words is not taken.  The same rows give the same mix; rows that are
    equal in id and text share their place and may be swapped.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size_class = F.floor(F.log2(F.col("size") + 1) * 8).cast("int")
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
            .withColumn("_class", size_class)
            .withColumn("_part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(PARTS)))
            .checkpoint())
    targets = source_targets(rows, weights, share, max_repeats)
    # A row's number within its source: its number within its part, after all earlier parts.
    part = ["source", "_class", "_part"]
    counts = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy(*part).orderBy("size", "doc_id", "text_key")
    numbered = join_on(join_on(rows.withColumn("_own", F.row_number().over(own)), offsets, part, null_safe=True),
                       targets, ["source"], null_safe=True)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shift = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    number = F.col("_before") + F.col("_own")
    copies = F.floor(number * expected + shift) - F.floor((number - 1) * expected + shift)
    return numbered.select("doc_id", "text_key", "source", "size", "source_size", "target", copies.alias("copies"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix`` takes it, with all its columns."""
    take = mix.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("copies").alias("_copies")).filter("_copies > 0")
    take = take.groupBy("_id", "_key").agg(F.max("_copies").alias("_copies"))
    same = docs[id_col].eqNullSafe(take["_id"]) & (F.xxhash64(docs[text_col]) == take["_key"])
    return (docs.join(take, same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[docs[c] for c in docs.columns]))


def source_mix_query(spark: SparkSession, base: str) -> DataFrame:
    """Mix all documents by source weight; per document, its size in words, its
    source's size and target, and the words that the mix takes from it."""
    return mix_sources(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
