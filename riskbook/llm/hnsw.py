"""Approximate nearest neighbours by cosine: one navigable small-world graph per shard.

Rows are dealt to shards by a hash of their id.  Each shard is a hierarchical graph: every node is on
level 0, and each level above holds a random part of the one below.  A search walks greedily from the
top to a node near the query, then widens on level 0.  The neighbours of a level lie in one flat array
of fixed width, so a search of many queries at once is a few array operations per step, and a shard is
one row of binary columns in a table that any task can read.  Each shard answers every query with its
own nearest rows, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.llm.common import read_table, stored
from riskbook.llm.embedding_dedup import unit, usable

SHARD_ROWS = 8192
#: Queries that a task answers from one copy of a shard, and that walk its graph at once.
BLOCK_QUERIES = 8192
QUERY_ROWS = 1024
#: Neighbours of a node on an upper level; level 0 has twice as many.
LINKS = 16
#: Nodes a search keeps while a node is inserted, and while a query is answered.
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
INSERT_ROWS = 128

SHARDS = "shard int, dims int, nodes binary, vectors binary, levels array<binary>, rows binary, starts binary"


def search_level(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nodes nearest to each query that a walk from its entry nodes finds, nearest first, -1 where fewer.

    All queries take a step at the same time: each looks at the neighbours of its nearest node that it
    has not looked at yet, until none is left among its ``width`` best.
    """
    n = len(queries)
    seen = np.zeros((n, len(x) + 1), bool)
    seen[:, -1] = True  # where -1 points to
    np.put_along_axis(seen, entry, True, 1)
    ids = np.full((n, width), -1)
    near = np.full((n, width), -np.inf, np.float32)
    k = min(width, entry.shape[1])
    start = np.where(entry >= 0, np.einsum("qkd,qd->qk", x[entry], queries), -np.inf)
    order = np.argsort(-start, axis=1, kind="stable")[:, :k]
    ids[:, :k], near[:, :k] = np.take_along_axis(entry, order, 1), np.take_along_axis(start, order, 1)
    open_ = ids >= 0
    active = np.arange(n)
    while len(active):
        at = open_[active].argmax(1)
        going = open_[active, at]
        active, at = active[going], at[going]
        if not len(active):
            break
        open_[active, at] = False
        around = links[ids[active, at]]
        new = ~seen[active[:, None], around]
        seen[active[:, None], around] = True
        product = np.einsum("qkd,qd->qk", x[around], queries[active])
        product = np.where(new, product, -np.inf).astype(np.float32)
        better = (product > near[active, -1:]).any(1)
        rows, around, product = active[better], around[better], product[better]
        if len(rows):
            all_near = np.concatenate([near[rows], product], 1)
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
            near[rows] = np.take_along_axis(all_near, order, 1)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], around], 1), order, 1)
            fresh = np.concatenate([open_[rows], np.isfinite(product)], 1)
            open_[rows] = np.take_along_axis(fresh, order, 1)
    return np.where(np.isfinite(near), ids, -1), near


def choose(x: np.ndarray, candidates: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` neighbours for each node from candidates sorted by nearness, -1 where fewer.

    A candidate nearer to a neighbour already chosen than to the node itself is put back, so that links
    lead in different directions; such candidates fill the places that stay free.
    """
    n, width = candidates.shape
    between = np.matmul(x[candidates], x[candidates].transpose(0, 2, 1))
    usable_ = np.isfinite(near)
    covered = np.full((n, width), -np.inf, np.float32)
    chosen = np.zeros((n, width), bool)
    for k in range(width):
        take = usable_[:, k] & (covered[:, k] < near[:, k]) & (chosen.sum(1) < count)
        chosen[:, k] = take
        covered[take] = np.maximum(covered[take], between[take, k])
    rank = np.where(chosen, 0, np.where(usable_, 1, 2))
    order = np.argsort(rank, axis=1, kind="stable")[:, :count]
    out = np.where(np.take_along_axis(usable_, order, 1), np.take_along_axis(candidates, order, 1), -1)
    return np.pad(out, ((0, 0), (0, count - out.shape[1])), constant_values=-1)


def connect(x: np.ndarray, links: np.ndarray, nodes: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Insert nodes into a level at once; returns the nodes found near each, to enter the level below."""
    found, near = search_level(x, links, x[nodes], entry, BUILD_WIDTH)
    among = x[nodes] @ x[nodes].T  # nodes inserted together don't find each other in the graph
    np.fill_diagonal(among, -np.inf)
    candidates = np.concatenate([found, np.broadcast_to(nodes, among.shape)], 1)
    near = np.concatenate([near, among], 1)
    order = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_WIDTH]
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    links[nodes] = choose(x, candidates, near, links.shape[1])

    source, target = np.repeat(nodes, links.shape[1]), links[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    to, first, count = np.unique(target, return_index=True, return_counts=True)
    back = np.full((len(to), count.max(initial=0)), -1)
    back[np.repeat(np.arange(len(to)), count), np.arange(len(target)) - np.repeat(first, count)] = source
    back[(back[:, :, None] == links[to][:, None, :]).any(2)] = -1
    for start in range(0, len(to), INSERT_ROWS):
        part = slice(start, start + INSERT_ROWS)
        both = np.concatenate([links[to[part]], back[part]], 1)
        near = np.where(both >= 0, np.einsum("qkd,qd->qk", x[both], x[to[part]]), -np.inf)
        order = np.argsort(-near, axis=1, kind="stable")[:, :2 * BUILD_WIDTH]
        links[to[part]] = choose(x, np.take_along_axis(both, order, 1), np.take_along_axis(near, order, 1), links.shape[1])
    return found


def build(x: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Neighbour arrays of the levels, from 0 up, over unit vectors; node 0 is on the top level.

    Nodes come in falling order of their level, and in growing batches, so that each batch finds a graph
    of at least its own size.
    """
    levels = level_of(len(x), seed)
    graph = [np.full((len(x), LINKS if k else 2 * LINKS), -1) for k in range(levels[0] + 1)]
    done = 1
    while done < len(x):
        new = np.arange(done, min(len(x), done + min(done, INSERT_ROWS)))
        new = new[levels[new] == levels[done]]
        entry = np.zeros((len(new), 1), int)
        for k in range(len(graph) - 1, -1, -1):
            if k > levels[done]:
                entry = search_level(x, graph[k], x[new], entry, 1)[0]
            else:
                entry = connect(x, graph[k], new, entry)[:, :LINKS]
        done += len(new)
    return graph


def level_of(count: int, seed: int) -> np.ndarray:
    """Random levels in falling order: each level holds about 1 in LINKS nodes of the one below."""
    draws = np.random.default_rng(seed).random(count)
    return -np.sort(-np.floor(-np.log1p(-draws) / np.log(LINKS)).astype(int))


def search(x: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    entry = np.zeros((len(queries), 1), int)
    for links in graph[:0:-1]:
        entry = search_level(x, links, queries, entry, 1)[0]
    return search_level(x, graph[0], queries, entry, width)


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A stored table with one graph per shard over every usable row of ``vec_id, embedding``.

    Equal vectors of a shard are one node, whose rows are listed beside the graph.  Rows without an id and vectors that
    are null, zero or hold null or non-finite components are left out; an empty table gives an empty index.  Vectors of
    different length get graphs of their own.  Repeated rows are all listed, and other columns are ignored.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        x, node = np.unique(_stack(rows["embedding"]), axis=0, return_inverse=True)
        shuffled = np.random.default_rng(0).permutation(len(x))
        place = np.empty(len(x), int)
        place[shuffled] = np.arange(len(x))
        x, node = x[shuffled], place[node.ravel()]
        order = np.argsort(node, kind="stable")
        starts = np.searchsorted(node[order], np.arange(len(x) + 1))
        graph = build(unit(x).astype(np.float32))
        return pd.DataFrame([{
            "shard": rows["shard"].iloc[0], "dims": x.shape[1], "nodes": np.int64(len(x)).tobytes(), "vectors": x.tobytes(),
            "levels": [k.astype(np.int32).tobytes() for k in graph],
            "rows": rows["vec_id"].to_numpy()[order].astype(np.int64).tobytes(), "starts": starts.astype(np.int64).tobytes()}])

    rows = vectors.selectExpr("CAST(vec_id AS LONG)", "embedding").where(f"vec_id IS NOT NULL AND {usable('embedding')}")
    shards = max(1, -(-rows.count() // shard_rows))
    dealt = rows.withColumn("shard", F.expr(f"CAST(pmod(xxhash64(vec_id), {shards}) AS INT)"))
    return stored(dealt.groupBy("shard", F.size("embedding")).applyInPandas(run, SHARDS))


def search_index(index: DataFrame, queries: DataFrame, k: int = 5, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    ``queries`` has ``vec_id, embedding``; rows with a query's own id are left out.  Every shard answers
    blocks of queries, so a task holds one shard and one block.  Scores are cosines of the original
    vectors in double precision; equal scores come in order of vec_id.  Queries without an id or a usable vector, and
    those for whose length the index has no vector, get no rows.
    """
    def run(key: tuple, shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(asked):
            s = shard.iloc[0]
            exact = np.frombuffer(s["vectors"]).reshape(-1, s["dims"])
            x = unit(exact)
            graph = [np.frombuffer(v, np.int32).reshape(len(x), -1) for v in s["levels"]]
            rows, starts = np.frombuffer(s["rows"], np.int64), np.frombuffer(s["starts"], np.int64)
            q = unit(_stack(asked["embedding"]))
            x32, q32 = x.astype(np.float32), q.astype(np.float32)
            found = np.concatenate([search(x32, graph, q32[i:i + QUERY_ROWS], max(width, k + 1))[0]
                                    for i in range(0, len(q), QUERY_ROWS)])
            for own, vector, nodes in zip(asked["vec_id"].to_numpy(), q, found):
                nodes = nodes[nodes >= 0]
                score = (x[nodes] * vector).sum(1)  # the same for equal vectors, whatever stands beside them
                nodes, score = nodes[order := np.argsort(-score, kind="stable")[:2 * k + 2]], score[order]
                ids = [rows[starts[i]:starts[i + 1]][:k + 1] for i in nodes]
                score, ids = np.repeat(score, [len(i) for i in ids]), np.concatenate(ids)
                score, ids = score[ids != own], ids[ids != own]
                best = np.lexsort((ids, -score))[:k]
                out["query_id"].append(np.full(len(best), own))
                out["vec_id"].append(ids[best])
                out["score"].append(score[best])
        return pd.DataFrame({name: np.concatenate(v) if v else np.zeros(0, np.int64) for name, v in out.items()})

    asked = queries.selectExpr("CAST(vec_id AS LONG)", "embedding", "size(embedding) AS dims").where(
        f"vec_id IS NOT NULL AND {usable('embedding')}")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    shards = [r[0] for r in index.select(F.max("shard") + 1).collect()][0] or 0
    asked = asked.withColumn("block", F.expr(f"CAST(pmod(xxhash64(vec_id, 1), {blocks}) AS INT)")).withColumn(
        "shard", F.expr(f"explode(sequence(0, {max(shards, 1) - 1}))"))
    index = index.withColumn("block", F.expr(f"explode(sequence(0, {blocks - 1}))"))
    keys = ("shard", "dims", "block")
    near = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(run, "query_id long, vec_id long, score double")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return search_index(build_index(vectors), vectors.where("vec_id % 50 = 0"))
