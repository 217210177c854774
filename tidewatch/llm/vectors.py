"""Near-duplicate vectors by neighbour descent.

Every vector keeps a list of its nearest vectors.  The lists start from blocks
of rows that lie next to each other on random orders of the space, and improve
by joins with the neighbours of neighbours.  A vector can have more links than its list holds,
so every comparison also reports which of its rows hang together by links of any
number.  Within the groups that this connects, all vectors are compared once
more, in double precision and in blocks.

Two audits decide when the search may end.  Some probe vectors get an invented
neighbour just at the threshold, the hardest link to find; so the audit works
for tables with few links too, and larger tables get more random orders.  Then
the links counted for the probes are held against a comparison with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.blocks import chunk_pairs, chunked, smallest_reachable
from tidewatch.llm.graph import connected_components
from tidewatch.session import ensure_checkpoint_dir, ship_package
from tidewatch.sources.tables import read_table

THRESHOLD = 0.9
LIST_SIZE = 12
ORDERS = 8
BLOCK_ROWS = 512
PROBES = 512
RECALL = 0.99
LISTS = "node long, ids array<long>, sims array<float>, joined array<long>, met boolean"


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                 vector_col: str = "embedding", list_size: int = LIST_SIZE, recall: float = RECALL,
                 seed: int = 11) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose cosine is ``threshold`` or more,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    that row.  Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing; vectors of different lengths never link.
    Repeated rows are further copies of a vector and count as links.  An id that
    comes with several vectors links wherever one of them does.  Rows without an
    id take part only through copies of their vector that have one.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.withColumn("v", F.when(_usable(F.col("v")), F.col("v")))
    # Equal vectors are one node with a number of copies.
    classes = (rows.filter("v IS NOT NULL").withColumn("key", F.xxhash64("v"))
               .groupBy("key").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))
               .checkpoint())
    nodes = classes.filter("node IS NOT NULL").select("node", "copies", "v")
    counted = _counted_links(nodes, threshold, list_size, recall, seed)
    components = connected_components(counted.select(F.col("node").alias("a"), F.col("first").alias("b")))
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    of_class = (classes.drop("v").join(links, "node", "left").join(components, "node", "left")
                .select("key", F.coalesce("component", "node").alias("component"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    found = F.coalesce("component", "vec_id")
    return (rows.select("vec_id", F.when(F.col("v").isNotNull(), F.xxhash64("v")).alias("key"))
            .join(of_class, "key", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), found.alias("component_id"),
                    F.col("vec_id").eqNullSafe(found).alias("kept")))


def near_vectors_query(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings that are nearly the same (cosine of 0.9 or more), as groups."""
    return near_vectors(read_table(spark, base, "embeddings"))


def _usable(v):
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def _counted_links(nodes: DataFrame, threshold: float, size: int, recall: float, seed: int) -> DataFrame:
    """``node``, ``links`` and ``first`` of every comparison within the groups that a search finds.

    The search goes on until the probes have ``recall`` of their links on
    average.  Once it has cost as much as comparing all rows, that is done.
    """
    unit = nodes.select("node", "copies", F.pandas_udf(_unit, "array<float>")("v").alias("u")).checkpoint()
    probes = unit.orderBy(F.xxhash64(F.lit(seed), "node")).limit(PROBES).toPandas()
    truth = _probe_links(unit, probes, threshold)
    invented = _at_threshold(probes, threshold, seed)
    placed = unit.select("node", "u", F.lit(False).alias("invented")).unionByName(
        unit.sparkSession.createDataFrame(invented, "node long, u array<float>, invented boolean"))
    n_rows, n_orders, turn, lists = unit.count(), 0, 0, None
    while n_orders * BLOCK_ROWS < n_rows or turn == 1:
        if turn % 2 == 0:
            fresh, n_orders = _by_order(placed, threshold, size, seed + turn), n_orders + ORDERS
        else:
            fresh = _by_neighbours(unit, lists, threshold, size)
        lists = _merged(fresh if lists is None else lists.unionByName(fresh), size).checkpoint()
        turn += 1
        if turn > 1 and lists.filter("met").count() >= recall * len(invented):
            groups = connected_components(lists.select(F.col("node").alias("a"), F.explode("joined").alias("b")))
            counted = _compared(groups.withColumnRenamed("component", "group"), nodes, threshold)
            links = counted.groupBy("node").agg(F.sum("links").alias("links"))
            held = (truth.join(links, "node", "left")
                    .agg(F.avg(F.least(F.coalesce("links", F.lit(0)), F.col("n")) / F.col("n"))).first()[0])
            if held is None or held >= recall:
                return counted
    return _compared(unit.select("node", F.size("u").cast("long").alias("group")), nodes, threshold)


def _compared(groups: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    return (chunk_pairs(chunked(groups.join(nodes, "node"), 2 * BLOCK_ROWS))
            .groupBy("group", "i", "j").applyInPandas(_counter(threshold), "node long, links long, first long").checkpoint())


def _at_threshold(probes: pd.DataFrame, threshold: float, seed: int) -> list[tuple]:
    """For each probe, an invented vector whose cosine with it is ``threshold``."""
    rng, out = np.random.default_rng(seed), []
    for node, u in zip(probes["node"], probes["u"]):
        if len(u) > 1:
            u = np.asarray(u, np.float64)
            across = rng.standard_normal(len(u))
            across -= (across @ u) * u
            across *= np.sqrt(max(0, 1 - threshold ** 2) / (across @ across))
            out.append((int(node), (threshold * u + across).tolist(), True))
    return out


def _probe_links(unit: DataFrame, probes: pd.DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``n``, the number of links, of the probes that have any, by brute force."""
    ids, by_length = probes["node"].to_numpy(), {}
    for i, u in enumerate(probes["u"]):
        by_length.setdefault(len(u), []).append(i)
    blocks = {n: (np.array(at), np.stack(probes["u"].iloc[at])) for n, at in by_length.items()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            lengths = batch["u"].map(len).to_numpy()
            for n, (at, probe) in blocks.items():
                if (lengths == n).any():
                    own, copies = (batch[c].to_numpy()[lengths == n] for c in ("node", "copies"))
                    # Single precision: what may lie below the threshold is not asked for.
                    hit = np.stack(batch["u"][lengths == n]) @ probe.T >= threshold + 1e-5
                    total[at] += copies @ (hit & (own[:, None] != ids[at][None, :]))
        yield pd.DataFrame({"node": ids, "n": total})

    return unit.mapInPandas(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).filter("n > 0").checkpoint()


def _by_order(unit: DataFrame, threshold: float, size: int, seed: int) -> DataFrame:
    """Lists from blocks of rows that are next to each other on several random orders.

    The order follows the signs of random projections, so that close vectors
    mostly share a long prefix; rows that share it all are ordered by one more.
    Invented rows enter no list; ``met`` tells that one came upon a link.
    """
    def place(us: pd.Series) -> pd.Series:
        out = np.empty(len(us), object)
        lengths = us.map(len).to_numpy()
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            planes = np.random.default_rng((seed, n)).standard_normal((n, ORDERS * 25)).astype(np.float32)
            side = (np.stack(us.iloc[at]) @ planes).reshape(len(at), ORDERS, 25)
            code = (side[:, :, :24] > 0) @ (1 << np.arange(23, -1, -1)) + 1 / (1 + np.exp(-side[:, :, 24].astype(np.float64)))
            for i, row in zip(at, code):
                out[i] = row.tolist()
        return pd.Series(out)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _blocks(batches, BLOCK_ROWS):
            for _, rows in batch.groupby(batch["u"].map(len)):
                node, u, invented = rows["node"].to_numpy(), np.stack(rows["u"]), rows["invented"].to_numpy(bool)
                yield _top(node[~invented], u[~invented], threshold, size)
                met = node[invented][(u[invented] @ u[~invented].T >= threshold - 1e-5).any(axis=1)]
                none = pd.Series([[]] * len(met), dtype=object)
                yield pd.DataFrame({"node": met, "ids": none, "sims": none, "joined": none, "met": True})

    placed = unit.select("node", "u", "invented", F.posexplode(F.pandas_udf(place, "array<double>")("u")).alias("order", "place"))
    return (placed.repartitionByRange("order", "place").sortWithinPartitions("order", "place").select("node", "u", "invented")
            .mapInPandas(nearest, LISTS))


def _by_neighbours(unit: DataFrame, lists: DataFrame, threshold: float, size: int) -> DataFrame:
    """Lists from comparing the members of every list with each other."""
    members = lists.select(F.col("node").alias("via"), F.explode(F.array_append("ids", F.col("node"))).alias("node"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, "via"):
            ends = np.flatnonzero(np.diff(rows["via"].to_numpy())) + 1
            node, u = rows["node"].to_numpy(), rows["u"].to_numpy()
            for a, b in zip([0, *ends], [*ends, len(rows)]):
                yield _top(node[a:b], np.stack(u[a:b]), threshold, size)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for frame in compare(batches):
            held.append(frame)
            if len(held) == 500:
                yield pd.concat(held)
                held = []
        if held:
            yield pd.concat(held)

    # Lists hold vectors of one length only, so each group can be stacked.
    return (members.join(unit, "node").select("via", "node", "u").repartition("via").sortWithinPartitions("via")
            .mapInPandas(packed, LISTS))


def _merged(lists: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest of all lists of a node, and all that it is joined to."""
    def merge(ids: pd.Series, sims: pd.Series) -> pd.DataFrame:
        best = []
        for i, s in zip(ids, sims):
            order = np.argsort(-s, kind="stable")
            _, first = np.unique(i[order], return_index=True)
            keep = order[np.sort(first)[:size]]
            best.append((i[keep], s[keep]))
        return pd.DataFrame(best, columns=["ids", "sims"])

    all_of = lambda c: F.flatten(F.collect_list(c))
    return (lists.groupBy("node").agg(all_of("ids").alias("ids"), all_of("sims").alias("sims"),
                                       F.array_distinct(all_of("joined")).alias("joined"), F.max("met").alias("met"))
            .select("node", F.pandas_udf(merge, "ids array<long>, sims array<float>")("ids", "sims").alias("m"), "joined", "met")
            .select("node", "m.*", "joined", "met"))


def _top(node: np.ndarray, unit: np.ndarray, threshold: float, size: int) -> pd.DataFrame:
    """Each row's nearest other nodes among the given ones.

    ``joined`` holds one node for all rows that links connect here, so that links
    beyond the nearest ``size`` count too.
    """
    sims = unit @ unit.T
    sims[node[:, None] == node[None, :]] = -2
    k = min(size, len(node) - 1)
    if k < 1:
        none = pd.Series(dtype=object)
        return pd.DataFrame({"node": node[:0], "ids": none, "sims": none, "joined": none, "met": False})
    at = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    best = np.take_along_axis(sims, at, axis=1)
    linked = sims >= threshold - 1e-5
    first = node[smallest_reachable(linked)] if linked.any() else node
    return pd.DataFrame({"node": node, "ids": list(node[at]), "sims": list(best),
                         "joined": [[b] if a != b else [] for a, b in zip(node, first)], "met": False})


def _counter(threshold: float):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        node, copies, chunk = (rows[c].to_numpy() for c in ("node", "copies", "chunk"))
        v = np.stack(rows["v"]).astype(np.float64)
        v /= np.abs(v).max(axis=1, keepdims=True)
        v /= np.sqrt((v * v).sum(axis=1, keepdims=True))
        linked = v @ v.T >= threshold
        first = node[smallest_reachable(linked | np.eye(len(node), dtype=bool))]
        np.fill_diagonal(linked, False)
        if rows["i"].iloc[0] != rows["j"].iloc[0]:  # links within a chunk are counted where it meets itself
            linked &= chunk[:, None] != chunk[None, :]
        return pd.DataFrame({"node": node, "links": linked @ copies, "first": first})

    return count


def _unit(v: pd.Series) -> pd.Series:
    scaled = [x / np.abs(x).max() for x in v]
    return pd.Series([(x / np.sqrt(x @ x)).astype(np.float32) for x in scaled], dtype=object)


def _blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Cut a stream of rows into blocks of ``rows``, across batches."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        while len(held) >= 2 * rows:
            yield held[:rows]
            held = held[rows:].reset_index(drop=True)
    if held is not None and len(held):
        yield held


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches of a sorted stream, cut so that no group is divided."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        cut = int(np.searchsorted(held[key].to_numpy(), held[key].iloc[-1]))
        if cut:
            yield held[:cut]
            held = held[cut:].reset_index(drop=True)
    if held is not None:
        yield held
