"""Approximate nearest neighbours on robustly pruned graphs, one for each shard.

Every distinct vector is a node of a directed graph. A greedy search for the vector itself
proposes its neighbours; pruning then goes from the nearest outwards and drops a candidate
that lies much closer to a neighbour already kept, which leaves edges in all directions. A
beam search follows these edges from the middle of the shard towards a query.

Vectors are spread over shards of bounded size by a hash of their ids, each query searches
every shard, and the best of all shards are merged. One more coordinate makes all vectors
equally long, so that the nearest vector is the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 10_000
#: Queries that meet a shard at once.
QUERY_BLOCK = 50_000
EDGES = 32
BEAM = 96
#: How much closer a kept neighbour must be to a candidate to make its edge redundant.
RELAXED = 1.2
_BATCH = 256
_AT_ONCE = 4


def _beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes nearest to each query, nearest first, and their squared distances; -1 fills up."""
    n, row = len(queries), np.arange(len(queries))[:, None]
    norms = np.einsum("ij,ij->i", points, points)
    seen = np.zeros((n, len(points) + 1), bool)
    nodes, far = np.full((n, beam), -1), np.full((n, beam), np.inf, "f4")
    done = np.ones((n, beam), bool)
    nodes[:, 0], done[:, 0], seen[:, start] = start, False, True
    far[:, 0] = norms[start] - 2 * queries @ points[start]
    while not done.all():
        turn = np.argsort(done, axis=1, kind="stable")[:, :_AT_ONCE]
        chosen = np.where(done[row, turn], -1, nodes[row, turn])
        done[row, turn] = True
        around = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(n, -1)
        around = np.sort(around, axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        around[seen[row, around]] = -1
        seen[row, around] = True
        seen[:, -1] = False
        near = norms[around] - 2 * np.einsum("bcd,bd->bc", points[around], queries)
        near[around < 0] = np.inf
        nodes, far = np.concatenate([nodes, around], 1), np.concatenate([far, near], 1)
        done = np.concatenate([done, around < 0], 1)
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        nodes, far, done = nodes[row, best], far[row, best], done[row, best]
    return nodes, far


def _pruned(points: np.ndarray, node: np.ndarray, offered: np.ndarray) -> np.ndarray:
    """Up to EDGES diverse neighbours for each node out of those offered (-1 for none)."""
    row = np.arange(len(node))[:, None]
    offered = np.sort(offered, axis=1)
    offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = -1
    offered[offered == node[:, None]] = -1
    there = points[offered]
    far = ((there - points[node][:, None]) ** 2).sum(2)
    far[offered < 0] = np.inf
    order = np.argsort(far, axis=1)
    offered, far, there = offered[row, order], far[row, order], there[row, order]
    square = (there**2).sum(2)
    between = square[:, :, None] + square[:, None] - 2 * there @ there.transpose(0, 2, 1)
    open_, kept = offered >= 0, np.full((len(node), EDGES), -1)
    for edge in range(EDGES):
        some = open_.any(1)
        if not some.any():
            break
        first = open_.argmax(1)
        kept[some, edge] = offered[some, first[some]]
        open_ &= RELAXED**2 * between[row[:, 0], first] > far
        open_[row[:, 0], first] = False
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """The edges of each point, filled up with -1, and the node where searches start."""
    n, chance = len(points), np.random.default_rng(7)
    start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    graph = chance.integers(0, n, (n, EDGES))
    for _ in range(2):
        for batch in np.array_split(chance.permutation(n), -(-n // _BATCH)):
            found, _far = _beam_search(points, graph, start, points[batch], BEAM // 2)
            graph[batch] = _pruned(points, batch, np.concatenate([found, graph[batch]], 1))
            # Edges back, so that what was found can also be left again.
            source, target = np.repeat(batch, EDGES), graph[batch].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(ends), count.max()), -1)
            back[np.repeat(np.arange(len(ends)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            free = (graph[ends] < 0).sum(1) >= count
            for some, merge in ((free, False), (~free, True)):
                for part in np.array_split(np.flatnonzero(some), some.sum() // _BATCH + 1):
                    both = np.concatenate([graph[ends[part]], back[part]], 1)
                    graph[ends[part]] = _pruned(points, ends[part], both) if merge else -np.sort(-both, axis=1)[:, :EDGES]
    return graph, start


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten()).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers); a query's own id is
    no answer to it. Returns query_id, rank (from 1), vec_id and score, the inner product of
    the original vectors in double precision; equal scores are ranked by vec_id. If there are
    fewer than ``k`` others, all are returned. Null, empty and zero vectors and those with
    null or non-finite components take no part, and only vectors of equal length meet. Of rows
    that repeat a vec_id with the same vector, one counts.

    Copies of one vector are a single node. Only its ``k + 1`` smallest ids can ever be among
    the answers, and these are put in its place afterwards.
    """
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
                    " and exists(embedding, x -> x <> 0)")
    pick = lambda rows: rows.where("vec_id is not null").where(usable).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).distinct()
    same = Window.partitionBy("embedding").orderBy("vec_id")
    copies = pick(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    copies = copies.withColumn("node", F.min("vec_id").over(Window.partitionBy("embedding"))).checkpoint()
    nodes = copies.where("copy = 1").select("node", "embedding", F.size("embedding").alias("width"))
    total, longest = nodes.select(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()
    asked = pick(queries).select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("width")).checkpoint()
    shards, blocks = max(1, -(-total // SHARD_VECTORS)), max(1, -(-asked.count() // QUERY_BLOCK))
    longest = float(longest or 0.0)

    def lifted(x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, longest - np.einsum("ij,ij->i", x, x, dtype="f8")))
        return np.concatenate([x, rest[:, None].astype("f4")], 1)

    def build(table: pa.Table) -> pa.Table:
        graph, start = build_graph(lifted(_matrix(table["embedding"])))
        edges = pa.ListArray.from_arrays(pa.array(np.arange(0, graph.size + 1, EDGES, dtype="i4")), pa.array(graph.ravel().astype("i4")))
        return table.append_column("place", pa.array(np.arange(len(table), dtype="i4"))).append_column("edges", edges).append_column(
            "start", pa.array(np.full(len(table), start, "i4")))

    spread = nodes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")).select("width", "shard", "node", "embedding")
    index = spread.groupBy("width", "shard").applyInArrow(
        build, "width int, shard int, node long, embedding array<float>, place int, edges array<int>, start int").checkpoint()

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [np.empty(0, "i8")], "node": [np.empty(0, "i8")], "score": [np.empty(0)]}
        if len(left) and len(right):
            left = left.sort_by("place")
            raw, graph, start = _matrix(left["embedding"]), _matrix(left["edges"]), left["start"][0].as_py()
            points, node, wanted = lifted(raw), left["node"].to_numpy(), _matrix(right["embedding"])
            for part in np.array_split(np.arange(len(right)), len(right) // _BATCH + 1):
                level = np.concatenate([wanted[part], np.zeros((len(part), 1), "f4")], 1)
                found, _far = _beam_search(points, graph, start, level, max(BEAM, 2 * k))
                row, at = np.nonzero(found >= 0)
                score = np.einsum("ij,ij->i", raw[found[row, at]].astype("f8"), wanted[part][row].astype("f8"))
                order = np.lexsort((node[found[row, at]], -score, row))
                row, at, score = row[order], at[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                best = place <= k
                out["query_id"].append(right["query_id"].to_numpy()[part][row[best]])
                out["node"].append(node[found[row[best], at[best]]])
                out["score"].append(score[best])
        return pa.table({name: np.concatenate(parts) for name, parts in out.items()})

    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    places = index.withColumn("block", every(blocks)).groupBy("width", "shard", "block")
    meets = asked.withColumn("block", block).withColumn("shard", every(shards)).groupBy("width", "shard", "block")
    found = places.cogroup(meets).applyInArrow(search, "query_id long, node long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "node"))
    found = found.withColumn("best", best).where(F.col("best") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    answers = found.join(copies.select("node", "vec_id"), "node").where("vec_id <> query_id").withColumn("rank", rank)
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
