"""Near-duplicate embeddings by robust-pruned neighbour graphs over overlapping shards.

Equal vectors form a class first. The classes are dealt to shards around pivot
vectors, each to its ``OVERLAP`` nearest, so that two similar vectors share a
shard. Each shard gets a flat graph whose edges are pruned to lead in different
directions. A search goes greedily from the shard's medoid, and from the
vector's own place, to the vector and then expands along edges for as long as it
finds vectors in range. Each search is audited against all pairs of its shard, and
links that it missed are added. What the shards find is united: a pair that shares several
shards counts in the first of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.components import connected_components
from epiflow.operators.layout import write_and_reread
from epiflow.session import ship_library
from epiflow.sources.tables import read_table

SIMILARITY = 0.95
# Classes for each pivot, and the most pivots: their table is broadcast.
SHARD_ROWS, MOST_PIVOTS = 1000, 65_536
# Pivots are less alike than this, so a dense group is not cut up between them.
PIVOT_SIMILARITY = 0.8
OVERLAP = 4
# A larger shard is cut into blocks, and every two of its blocks are searched together.
BLOCK_ROWS = 4000
CANDIDATES, DEGREE, SPREAD = 48, 24, 1.2


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors: ``vec_id`` and ``unit`` (length 1, double)."""
    own = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.expr("transform(embedding, x -> CAST(x AS DOUBLE))").alias("own"))
    usable = "size(own) > 0 AND forall(own, x -> coalesce(NOT isnan(x) AND abs(x) < double('infinity'), false))"
    largest = "array_max(transform(own, x -> abs(x)))"
    scaled = own.where(usable).where(f"{largest} > 0").withColumn("own", F.expr(f"transform(own, x -> x / {largest} + 0D)"))
    length = "sqrt(aggregate(own, 0D, (s, x) -> s + x * x))"
    return scaled.select("vec_id", F.expr(f"transform(own, x -> x / {length})").alias("unit"))


def unit_classes(units: DataFrame) -> DataFrame:
    """Distinct vectors: ``id`` (the smallest of the class), ``copies`` (its number of ids) and ``unit``."""
    return units.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").cast("int").alias("copies"))


def unit_key() -> list[Column]:
    """A pair of independent 64-bit hashes that stands for ``unit``."""
    return [F.xxhash64("unit").alias("key_a"), F.xxhash64(F.lit(1), "unit").alias("key_b")]


def choose_pivots(classes: DataFrame) -> np.ndarray:
    """Pivots from a bounded sample, one for about ``SHARD_ROWS`` classes, none close to another."""
    wanted = min(MOST_PIVOTS, 1 + classes.count() // SHARD_ROWS)
    rows = classes.select("id", "unit").orderBy(F.xxhash64("id"), "id").limit(2 * wanted).collect()
    chosen: list[np.ndarray] = []
    for row in rows:
        unit = np.array(row["unit"])
        if len(chosen) < wanted and all(len(p) != len(unit) or p @ unit < PIVOT_SIMILARITY for p in chosen):
            chosen.append(unit)
    width = max((len(p) for p in chosen), default=0)
    return np.array([p for p in chosen if len(p) == width]).reshape(len(chosen) and -1, width)


def shard_classes(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each class in its ``OVERLAP`` nearest shards: ``id, copies, unit, shards, shard``. Other lengths get shard -1."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def run(frames):
        pivots = shared.value
        for frame in frames:
            near = [[-1 - len(unit)] for unit in frame["unit"]]
            fits = [i for i, unit in enumerate(frame["unit"]) if len(unit) == pivots.shape[1]]
            if fits:
                closeness = np.stack([frame["unit"].iloc[i] for i in fits]) @ pivots.T
                k = min(OVERLAP, len(pivots))
                nearest = np.sort(np.argpartition(-closeness, k - 1, axis=1)[:, :k], axis=1)
                for i, own in zip(fits, nearest.tolist()):
                    near[i] = own
            yield frame.assign(shards=near)

    ship_library()
    dealt = classes.select("id", "copies", "unit").mapInPandas(run, "id long, copies int, unit array<double>, shards array<int>")
    return dealt.withColumn("shard", F.explode("shards"))


def block_pairs(sharded: DataFrame) -> DataFrame:
    """Deal every shard's rows to groups in which any two of its blocks meet once: adds ``block, low, high``."""
    sizes = sharded.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = sharded.join(sizes, "shard").withColumn("block", F.expr("CAST(pmod(xxhash64(id), blocks) AS INT)"))
    meets = "transform(sequence(0, blocks - 1), b -> named_struct('low', least(b, block), 'high', greatest(b, block)))"
    return rows.withColumn("pair", F.explode(F.expr(meets))).selectExpr("id", "copies", "unit", "shards", "shard", "block", "pair.low", "pair.high")


def pruned_graph(units: np.ndarray) -> np.ndarray:
    """Neighbours of each vector (-1 where there are fewer than ``DEGREE``).

    From the nearest ``CANDIDATES`` on, a candidate is dropped when a neighbour taken before
    it is closer to it, by the factor ``SPREAD``, than the vector itself is.
    """
    n = len(units)
    k = min(CANDIDATES, n - 1)
    graph = np.full((n, DEGREE), -1)
    for start in range(0, n, 512):
        rows = np.arange(start, min(n, start + 512))
        closeness = units[rows] @ units.T
        closeness[np.arange(len(rows)), rows] = -2
        near = np.argpartition(-closeness, k - 1, axis=1)[:, :k]
        own = np.take_along_axis(closeness, near, axis=1)
        order = np.argsort(-own, axis=1, kind="stable")
        near, own = np.take_along_axis(near, order, axis=1), np.take_along_axis(own, order, axis=1)
        among = np.einsum("qid,qjd->qij", units[near], units[near])
        open_, taken = np.ones(near.shape, bool), np.zeros(len(rows), int)
        for c in range(k):
            take = np.flatnonzero(open_[:, c] & (taken < DEGREE))
            graph[rows[take], taken[take]] = near[take, c]
            taken[take] += 1
            open_[take] &= SPREAD * (1 - among[take, c]) > 1 - own[take]
    return graph


def range_search(units: np.ndarray, graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, found) with a similarity of at least ``SIMILARITY``, each vector being a query."""
    n = len(units)
    back = np.argwhere(graph >= 0)
    ends = np.concatenate([graph[back[:, 0], back[:, 1]], back[:, 0]])
    starts = np.concatenate([back[:, 0], graph[back[:, 0], back[:, 1]]])
    order = np.argsort(starts, kind="stable")
    ends, first = ends[order], np.searchsorted(starts[order], np.arange(n + 1))
    # Greedy descent of all queries at once, from the medoid.
    at = np.full(n, int(np.argmax(units @ units.mean(axis=0))))
    best = np.einsum("qd,qd->q", units, units[at])
    moving = np.arange(n)
    while len(moving):
        near = graph[at[moving]]
        closeness = np.where(near >= 0, np.einsum("qd,qkd->qk", units[moving], units[near]), -2)
        top = closeness.argmax(axis=1)
        value = closeness[np.arange(len(moving)), top]
        better = value > best[moving] + 1e-12
        moving, top, value, near = moving[better], top[better], value[better], near[better]
        at[moving], best[moving] = near[np.arange(len(moving)), top], value
    seen = np.zeros((n, n), bool)
    queries, nodes = np.concatenate([np.arange(n), np.flatnonzero(best >= SIMILARITY)]), np.concatenate([np.arange(n), at[best >= SIMILARITY]])
    seen[queries, nodes] = True
    found = [(queries, nodes)]
    while len(queries):
        counts = first[nodes + 1] - first[nodes]
        offsets = np.repeat(first[nodes] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        queries, nodes = np.repeat(queries, counts), ends[offsets]
        fresh = np.flatnonzero(~seen[queries, nodes])
        key = np.unique(queries[fresh] * n + nodes[fresh])
        queries, nodes = key // n, key % n
        seen[queries, nodes] = True
        near = np.concatenate([np.einsum("pd,pd->p", units[queries[i : i + 65536]], units[nodes[i : i + 65536]]) for i in range(0, len(key), 65536)] or [np.zeros(0)]) >= SIMILARITY
        queries, nodes = queries[near], nodes[near]
        found.append((queries, nodes))
    queries, nodes = (np.concatenate(x) for x in zip(*found))
    pairs = np.unique(queries * n + nodes)
    queries, nodes = pairs // n, pairs % n
    other = queries != nodes
    return queries[other], nodes[other]


def both_ways(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct links among ``n`` vectors, each from both of its ends."""
    pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
    return pairs // n, pairs % n


def missed_links(units: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All links of the vectors that have more of them than they have places in ``a``, by comparing every pair."""
    found = np.bincount(a, minlength=len(units))
    missed = []
    for start in range(0, len(units), 512):
        close = units[start : start + 512] @ units.T >= SIMILARITY
        close[np.arange(len(close)), np.arange(start, start + len(close))] = False
        short = np.flatnonzero(close.sum(axis=1) > found[start : start + 512])
        own, other = np.nonzero(close[short])
        missed.append((short[own] + start, other))
    return tuple(np.concatenate(x) for x in zip(*missed))


def search_group(frame: pd.DataFrame) -> pd.DataFrame:
    """Links within one group of a shard: per class its number of links that count here, and a root to join it to."""
    frame = frame.sort_values("id", ignore_index=True)
    ids, roots, links = frame["id"].to_numpy(), np.arange(len(frame)), np.zeros(len(frame), np.int64)
    if len(frame) > 1:
        units = np.stack(frame["unit"].to_list())
        a, b = range_search(units, pruned_graph(units))
        # Links hold both ways, whichever end found them.
        a, b = both_ways(a, b, len(units))
        more, others = missed_links(units, a)
        if len(more):
            a, b = both_ways(np.concatenate([a, more]), np.concatenate([b, others]), len(units))
        block = frame["block"].to_numpy()
        if frame["low"][0] != frame["high"][0]:
            across = block[a] != block[b]
            a, b = a[across], b[across]
        shards, here = np.stack(frame["shards"].to_list()), frame["shard"][0]
        common = (shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2)
        mine = np.where(common, shards[a], np.iinfo(np.int32).max).min(axis=1) == here
        np.add.at(links, a[mine], frame["copies"].to_numpy()[b[mine]])
        while True:
            lower = roots.copy()
            np.minimum.at(lower, a, roots[b])
            lower = lower[lower]
            if (lower == roots).all():
                break
            roots = lower
    return pd.DataFrame({"id": ids, "root": ids[roots], "links": links})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row.

    Vectors that are null, zero, or hold a null or non-finite number link with
    nothing, nor do vectors of different lengths. Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    units = unit_vectors(vectors)
    classes = write_and_reread(spark, unit_classes(units), "vectors")
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    pivots = choose_pivots(classes)
    groups = block_pairs(shard_classes(classes, pivots)).groupBy("shard", "low", "high")
    found = write_and_reread(spark, groups.applyInPandas(search_group, "id long, root long, links long"), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    merged = connected_components(found.select("id", "root"))
    of_class = classes.join(counts, "id", "left").join(merged, "id", "left")
    of_class = of_class.select(*unit_key(), F.expr("copies - 1 + coalesce(links, 0)").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    own = units.select("vec_id", *unit_key()).join(of_class, ["key_a", "key_b"])
    own = own.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return ids.join(own, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more; of each linked group the smallest id is kept."""
    linked = link_vectors(read_table(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
