"""Near-duplicate documents by bottom-k sketches.

One hash function gives every word shingle a number, and a document's sketch is
its ``k`` smallest.  Similar documents share most of their sketch, so they meet
in the inverted list of one of their rarest retained values; frequent passages
fill long lists only for documents that consist of little else.  Within the
groups that the lists connect, the sketches of two documents estimate their
similarity, and what passes is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.blocks import CHUNK_ROWS, chunk_pairs, chunked, common_values, smallest_reachable
from tidewatch.llm.graph import connected_components
from tidewatch.llm.shingles import shingle_set
from tidewatch.session import ensure_checkpoint_dir, ship_package
from tidewatch.sources.tables import read_table

SKETCH_SIZE = 64
#: How many standard deviations a sketch may fall short of the similarity it stands for.
MARGIN = 4.5
SKETCH = "n_shingles long, key_1 long, key_2 long, sketch array<long>"


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the intersection of their shingle sets is at least
    ``percent`` of the union.  ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the document that has it.  Documents without words
    are linked with nothing.  Rows with the same id are one document; a row
    without an id joins the group of its exact copies, else stays alone.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    sketched = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
                .select("doc_id", _sketcher(sketch_size)("text").alias("s")).select("doc_id", "s.*").checkpoint())
    # Exact copies share one set, which is compared once.
    sets = (sketched.filter("n_shingles > 0").groupBy("key_1", "key_2")
            .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")).checkpoint())
    spread = MARGIN * math.sqrt(percent / 100 * (1 - percent / 100) / sketch_size)
    least = percent / 100 - spread

    nodes = sets.filter("node IS NOT NULL").select("node", "sketch")
    met = connected_components(_list_links(nodes, least)).withColumnRenamed("component", "group")
    alike = _links(met.join(nodes, "node").withColumnRenamed("sketch", "content"), least, sketch_size)
    groups = connected_components(alike).withColumnRenamed("component", "group")
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).cast("binary").alias("content")).filter("content IS NOT NULL")
    confirmed = _links(groups.join(texts, "node"), percent, None)
    components = connected_components(confirmed)

    of_set = (sets.join(components, "node", "left")
              .select("key_1", "key_2", F.coalesce("component", "node").alias("component")))
    found = F.coalesce("component", "doc_id")
    return sketched.drop("sketch").join(of_set, ["key_1", "key_2"], "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), F.col("doc_id").eqNullSafe(found).alias("kept"))


def near_duplicates_query(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicates(read_table(spark, base, "documents"), percent=85)


def _sketcher(size: int):
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            values = shingle_set(text)
            if not len(values):
                rows.append((0, None, None, values.view(np.int64)))
                continue
            key = xxhash.xxh3_128_digest(values.tobytes())
            rows.append((len(values), *np.frombuffer(key, "<i8").tolist(), values[:size].view(np.int64)))
        out = pd.DataFrame(rows, columns=["n_shingles", "key_1", "key_2", "sketch"])
        return out.astype({"n_shingles": "int64", "key_1": "Int64", "key_2": "Int64"})

    return F.pandas_udf(sketch, SKETCH)


def _list_links(nodes: DataFrame, least: float) -> DataFrame:
    """Link the documents of every inverted list with the list's smallest one.

    Two similar documents share ``least`` of their sketches.  Then they also
    share one of the rarest values that remain after setting that many aside, so
    only those values need a list.
    """
    values = nodes.select("node", F.size("sketch").alias("n"), F.explode("sketch").alias("value"))
    frequent = values.groupBy("value").agg(F.count(F.lit(1)).alias("held_by")).filter("held_by > 1")
    own = Window.partitionBy("node")
    # Values that only one document holds come first in its order and need no list.
    listed = (values.join(frequent, "value")
              .withColumn("rank", F.row_number().over(own.orderBy("held_by", "value")))
              .withColumn("alone", F.col("n") - F.count(F.lit(1)).over(own))
              .filter(F.col("alone") + F.col("rank") <= F.col("n") - F.ceil(F.col("n") * least) + 1)
              .select("node", "value").checkpoint())
    first = listed.groupBy("value").agg(F.min("node").alias("first"))
    return listed.join(first, "value").filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def _links(members: DataFrame, least: float, sketch_size: int | None) -> DataFrame:
    """Links (``a``, ``b``) that connect what is similar within each ``group``.

    ``content`` is a sketch, or a text if ``sketch_size`` is None; ``group`` is
    its smallest node.  Each chunk of a group is compared within itself and with
    that first node.  Most large groups are copies of one text and are connected
    then; only documents that are not meet the other chunks.
    """
    linker = _linker(least, sketch_size)
    rows = chunked(members).checkpoint()
    is_first = F.col("node") == F.col("group")
    near = rows.withColumn("at", F.explode(F.when(is_first, F.sequence(F.lit(0), F.col("n_chunks") - 1)).otherwise(F.array("chunk"))))
    links = near.groupBy("group", "at").applyInPandas(linker, "a long, b long").checkpoint()
    large = rows.filter("n_chunks > 1")
    if large.isEmpty():
        return links
    reached = connected_components(links).filter("node != component")
    apart = (large.drop("chunk", "n_chunks").join(reached, "node", "left")
             .withColumn("rest", F.coalesce("component", "node") != F.col("group")).drop("component"))
    counts = apart.groupBy("group").agg(F.count_if("rest").alias("n_rest"), F.count_if(~F.col("rest")).alias("n_main"))
    chunks = lambda n: F.ceil(F.col(n) / CHUNK_ROWS).cast("int")
    numbered = (apart.join(counts.filter("n_rest > 0"), "group")
                .withColumn("n_chunks", chunks("n_rest") + chunks("n_main"))
                .withColumn("chunk", F.when(F.col("rest"), F.pmod(F.xxhash64("node"), chunks("n_rest")))
                            .otherwise(chunks("n_rest") + F.pmod(F.xxhash64("node"), chunks("n_main"))).cast("int")))
    across = chunk_pairs(numbered, lambda i, j: i < chunks("n_rest"))
    return links.unionByName(across.groupBy("group", "i", "j").applyInPandas(linker, "a long, b long"))


def _linker(least: float, sketch_size: int | None):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        node = rows["node"].to_numpy()
        if sketch_size is None:
            sets = [shingle_set(t) for t in rows["content"]]
            common, size = common_values(sets), np.array([len(s) for s in sets])
            linked = 100 * common >= least * (size[:, None] + size[None, :] - common)
        else:
            linked = sketch_similarity([np.asarray(s).view(np.uint64) for s in rows["content"]], sketch_size) >= least
        linked |= node[:, None] == node[None, :]
        first = smallest_reachable(linked)
        keep = node != node[first]
        return pd.DataFrame({"a": node[keep], "b": node[first][keep]})

    return link


def sketch_similarity(sketches: list[np.ndarray], size: int) -> np.ndarray:
    """Estimated Jaccard similarity of all pairs.

    A full sketch knows a set only up to its largest value, so two sketches are
    compared up to the smaller of theirs: the sketch of the union ends there.
    """
    top = np.array([s[-1] if len(s) == size else np.iinfo(np.uint64).max for s in sketches], np.uint64)
    known = np.stack([np.searchsorted(s, top, side="right") for s in sketches])
    known = np.minimum(known, np.array([len(s) for s in sketches])[:, None])
    common = common_values(sketches)
    return common / np.maximum(known + known.T - common, 1)
