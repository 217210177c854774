"""How far the sources of each language differ in the words that they use.

Every source of a language gives each kept term a share, and two sources differ by
the squared difference of their shares over the sum, summed over all terms.  Most
terms are missing from most sources.  So the counts of a set of terms form a matrix
of sources and terms, kept as a quadtree of what is not zero.  The tree is walked
for all pairs of sources at once and never enters a quadrant that is empty for both:
terms that a pair never meets all cost the same and are priced in one product.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators.ordering import top_k
from tidewatch.session import ensure_checkpoint_dir, ship_package
from tidewatch.sources.tables import read_table

#: Bytes that end a term, as spaces, and A-Z in lower case; all other bytes stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Bytes of text that are split into words at once.
PIECE = 4 << 20
#: Counted terms that a task holds before it passes them on.
HELD_TERMS = 300_000
#: Cells of one matrix of sources and terms.
CELLS = 1 << 17
#: Combinations of two sources and a term that are looked at in one step.
STEP = 1 << 20

SHARE = "1 + (1000000000BD * ({n} + 2)) div ({total} + 2 * terms)"
COST = "(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first).

    Terms are runs of letters, A-Z in lower case, where every character outside ASCII
    counts as a letter.  A language keeps the terms that at least ``min_documents`` of
    its documents hold.  Part ``pair`` lists how far each other source of the language
    is from this one; part ``term`` lists the ``top_terms`` terms that this source uses
    most in excess of the whole language.  Null languages, sources and texts count as
    empty ones.  A source without kept terms has pairs only; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).cast("binary").alias("text"))

    of_term = Window.partitionBy("lang", "term")
    cells = (docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
             .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
             .withColumns({"held_by": F.sum("documents").over(of_term), "lang_n": F.sum("n").over(of_term),
                           "is_first": F.row_number().over(of_term.orderBy("source")) == 1})
             .filter(F.col("held_by") >= min_documents).drop("documents", "held_by").checkpoint())
    langs = cells.groupBy("lang").agg(F.count_if("is_first").alias("terms"), F.sum("n").alias("lang_total"))
    sources = (docs.select("lang", "source").distinct()
               .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
               .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
               .withColumn("absent", F.when(F.col("terms") > 0, F.expr(SHARE.format(n="0L", total="total"))).otherwise(1))
               .checkpoint())
    priced = (cells.join(sources, ["lang", "source"])
              .withColumns({"p": F.expr(SHARE.format(n="n", total="total")),
                            "q": F.expr(SHARE.format(n="lang_n", total="lang_total"))}))

    own = (priced.filter("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(COST.format(p="p", q="q")).alias("value")))
    own = top_k(own, ["lang", "source"], [F.col("value").desc(), F.col("item")], top_terms)
    return (_pairs(priced, sources).withColumn("part", F.lit("pair"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
            .unionByName(own.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def source_divergence_query(spark: SparkSession, base: str) -> DataFrame:
    """The sources of each language compared by the words of all documents."""
    return source_divergence(read_table(spark, base, "documents"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term per language and source, and the documents that hold it."""
    uses, holders, held = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, holders[group][term]) for group, terms in uses.items() for term, n in terms.items()]
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms, seen = uses[lang, source], set()
            held -= len(terms)
            for words in _word_lists(text.translate(LETTERS)):
                terms.update(words)
                seen.update(words)
            holders[lang, source].update(seen)
            held += len(terms)
            if held > HELD_TERMS:
                yield counted()
                uses.clear(), holders.clear()
                held = 0
    yield counted()


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _pairs(priced: DataFrame, sources: DataFrame) -> DataFrame:
    """``value`` for every two sources of a language, in both directions."""
    # Each matrix holds all sources of a language and part of its terms.
    parts = (sources.groupBy("lang").agg(F.max("terms").alias("terms"), F.count(F.lit(1)).alias("n_sources"))
             .select("lang", F.ceil(F.col("terms") * F.col("n_sources") / CELLS).cast("int").alias("n_parts")))
    cells = priced.join(parts, "lang").select("lang", F.pmod(F.xxhash64("term"), "n_parts").cast("int").alias("at"), "source", "term", "p")
    rows = (sources.join(parts.filter("n_parts > 0"), "lang")
            .select("lang", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("at"), "source",
                    F.lit(None).cast("string").alias("term"), F.col("absent").alias("p")))
    met = (cells.unionByName(rows).groupBy("lang", "at").applyInPandas(_compare, "lang string, a string, b string, value long, n_met long")
           .groupBy("lang", "a", "b").agg(F.sum("value").alias("met_value"), F.sum("n_met").alias("n_met")))
    side = lambda name: sources.select("lang", "terms", F.col("source").alias(name), F.col("absent").alias(f"absent_{name}"))
    unmet = F.expr(f"(terms - coalesce(n_met, 0)) * ({COST.format(p='absent_a', q='absent_b')})")
    pairs = (side("a").join(side("b").drop("terms"), "lang").filter("a < b").join(met, ["lang", "a", "b"], "left")
             .select("lang", "a", "b", (F.coalesce("met_value", F.lit(0)) + unmet).alias("value")))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return pairs.select("lang", both.alias("_p"), "value").select("lang", "_p.source", "_p.item", "value")


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Walk one matrix for all pairs of its sources."""
    absent = rows[rows["term"].isna()].sort_values("source", key=lambda s: s.str.encode("utf-8"))
    cells = rows[rows["term"].notna()]
    names, n = absent["source"].to_numpy(), len(absent)
    row = pd.Series(np.arange(n), index=names)[cells["source"]].to_numpy()
    column, terms = pd.factorize(cells["term"])
    # Terms that the same sources lack stand side by side, which makes empty quadrants large.
    shape = (n, max(len(terms), 1))
    held = np.zeros(shape, bool)
    held[row, column] = True
    order = np.lexsort(held)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    price = np.repeat(absent["p"].to_numpy()[:, None], shape[1], axis=1)
    price[row, place[column]] = cells["p"].to_numpy()
    value, met = pair_costs(quadtree(held[:, order]), price)
    a, b = np.nonzero(met)
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "a": names[a], "b": names[b], "value": value[a, b], "n_met": met[a, b]})


def quadtree(held: np.ndarray) -> list[np.ndarray]:
    """Which quadrants hold anything: single cells first, then ever larger quadrants up to the whole matrix."""
    levels = [held]
    while levels[-1].size > 1:
        cells = np.pad(levels[-1], [(0, size % 2) for size in levels[-1].shape])
        levels.append(cells[::2, ::2] | cells[1::2, ::2] | cells[::2, 1::2] | cells[1::2, 1::2])
    return levels


def pair_costs(levels: list[np.ndarray], price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows ``a < b``: the summed cost of all columns where either holds something, and their number."""
    n = len(price)
    value, met = np.zeros(n * n, np.int64), np.zeros(n * n, np.int64)
    start = np.zeros(1, np.int64)
    todo = [(len(levels) - 1, start, start, start)]
    while todo:
        level, a, b, column = todo.pop()
        if len(a) > STEP:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half], column[:half]), (level, a[half:], b[half:], column[half:])]
            continue
        here = levels[level]
        inside = (a < here.shape[0]) & (b < here.shape[0]) & (column < here.shape[1]) & (a <= b)
        a, b, column = a[inside], b[inside], column[inside]
        used = here[a, column] | here[b, column]
        a, b, column = a[used], b[used], column[used]
        if level:
            a, b, column = (2 * v[:, None] + np.array(bit) for v, bit in (
                (a, [0, 0, 0, 0, 1, 1, 1, 1]), (b, [0, 0, 1, 1, 0, 0, 1, 1]), (column, [0, 1, 0, 1, 0, 1, 0, 1])))
            todo.append((level - 1, a.ravel(), b.ravel(), column.ravel()))
            continue
        two = a < b
        a, b, column = a[two], b[two], column[two]
        p, q = price[a, column], price[b, column]
        pair = a * n + b
        np.add.at(value, pair, (p - q) ** 2 // (p + q))
        met += np.bincount(pair, minlength=n * n)
    return value.reshape(n, n), met.reshape(n, n)
