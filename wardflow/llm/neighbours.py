"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Trees are grown on a bounded sample and then hold every vector in their leaves; their depth follows the size of the
table. An inner split is a random hyperplane through the median of the node's sample. A query keeps one priority queue
over all trees: the branch that most likely holds a near vector is opened next. How many leaves a query opens is
measured, not guessed: the true neighbours of a few trial queries, found by comparing those with the whole table, must
lie in the opened leaves to the wanted share. Clustered vectors need few leaves, vectors without structure many. The
vectors in opened leaves are ranked by their exact inner product. To make inner products agree with distances, stored
vectors get one more component that brings all to the same length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.vectors import finite, matrix, usual_length

SAMPLE = 20_000  # vectors that the trees are grown on at most
TREES = 8
LEAF = 64  # vectors that a leaf holds, as long as it gets LEAST of the sample
LEAST = 8
TRIALS = 128  # queries that the number of opened leaves is measured on
RECALL = 0.95  # share of the trial queries' neighbours that must lie in opened leaves
PART = 25_000  # entries of the index that one task holds in memory, and query rows that it gets for them at most


class Forest:
    """Complete binary trees of hyperplanes; node i's children are 2i + 1 and 2i + 2."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 1):
        random = np.random.default_rng(seed)
        self.longest = float(np.sqrt((sample ** 2).sum(1).max()))
        points, self.depth, inner = self.lift(sample), depth, 2 ** depth - 1
        self.normals = random.normal(size=(trees, inner, points.shape[1])).astype(np.float32)
        self.normals /= np.linalg.norm(self.normals, axis=2, keepdims=True)
        self.middles = np.zeros((trees, inner), dtype=np.float32)
        self.spreads = np.ones((trees, inner), dtype=np.float32)
        for t in range(trees):
            members = {0: np.arange(len(points))}
            for node in range(inner):
                own = members.pop(node)
                side = points[own] @ self.normals[t, node]
                if len(own):
                    self.middles[t, node], self.spreads[t, node] = np.median(side), max(side.std(), 1e-6 * self.longest)
                right = side > self.middles[t, node]
                members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
        self.near = 0.5  # cosine expected between a query and its neighbours

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that brings them to the sample's greatest length (0 for longer ones)."""
        rest = np.sqrt(np.maximum(0.0, self.longest ** 2 - (vectors.astype(np.float64) ** 2).sum(1)))
        return np.column_stack([vectors, rest]).astype(np.float32)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in each tree, as one number over all trees."""
        points, out = self.lift(vectors), []
        for t, (normals, middles) in enumerate(zip(self.normals, self.middles)):
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + ((points * normals[node]).sum(1) > middles[node])
            out.append(node - (2 ** self.depth - 1) + t * 2 ** self.depth)
        return np.column_stack(out)

    def search(self, vector: np.ndarray, wanted: int) -> list[int]:
        """The first `wanted` leaves to open, likeliest first. Only a query's direction counts."""
        inner, size = 2 ** self.depth - 1, 2 ** self.depth
        query = np.append(vector / np.linalg.norm(vector) * self.longest, 0.0).astype(np.float32)
        # A neighbour's place along a normal scatters around the query's, drawn towards the centre.
        lean = (self.near * (self.normals @ query) - self.middles) / (self.spreads * math.sqrt(1 - self.near ** 2))
        left = np.logaddexp(0, 1.702 * lean).tolist()  # minus the logarithm of each side's probability
        right = np.logaddexp(0, -1.702 * lean).tolist()
        queue, found = [(0.0, t, 0) for t in range(len(left))], []
        while queue and len(found) < wanted:
            cost, t, node = heapq.heappop(queue)
            if node >= inner:
                found.append(node - inner + t * size)
                continue
            heapq.heappush(queue, (cost + left[t][node], t, 2 * node + 1))
            heapq.heappush(queue, (cost + right[t][node], t, 2 * node + 2))
        return found


def best_of(scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's `keep` greatest scores; all that equal the last one stay."""
    if scores.shape[1] <= keep:
        return np.nonzero(np.isfinite(scores))
    edge = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1:keep]
    return np.nonzero((scores >= edge - 1e-9 * np.abs(edge)) & np.isfinite(scores))


def measure(forest: Forest, classes: DataFrame, names: np.ndarray, trials: np.ndarray, k: int) -> int:
    """How many leaves queries must open for `RECALL`; also tells the forest how near neighbours are.

    The trial queries are compared with every stored vector; each task passes on the best k for each of them.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for b in batches:
            points = matrix(b["embedding"])
            if not len(points):
                continue
            scores = trials @ points.T
            scores[names[:, None] == b["node"].to_numpy()] = -np.inf  # a trial query itself
            row, column = best_of(scores, k)
            sizes = np.linalg.norm(points, axis=1)
            few, which = np.unique(column, return_inverse=True)
            new = pd.DataFrame({"trial": row, "score": scores[row, column], "size": sizes[column],
                                "leaves": list(forest.leaves(points[few])[which]) if len(few) else []})
            best = pd.concat([best, new]).sort_values("score", ascending=False).groupby("trial").head(k)
        if best is not None:
            yield best

    order = Window.partitionBy("trial").orderBy(F.desc("score"))
    near = classes.select("node", "embedding").mapInPandas(scan, "trial long, score double, size double, leaves array<long>")
    near = near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k).toPandas()
    if near.empty:
        return 1
    cosines = near["score"] / near["size"] / np.linalg.norm(trials, axis=1)[near["trial"]]
    forest.near = float(np.clip(cosines.mean(), 0.05, 0.99))
    needed = []
    for trial, rows in near.groupby("trial"):
        place = {leaf: i for i, leaf in enumerate(forest.search(trials[trial], len(forest.normals) * 2 ** forest.depth), 1)}
        needed += [min(place[leaf] for leaf in leaves) for leaves in rows["leaves"]]
    return int(np.quantile(needed, RECALL, method="higher"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = SAMPLE, part: int = PART) -> DataFrame:
    """The `k` nearest found for each query: query_id, rank (from 1), vec_id, score (inner product in doubles).

    Both tables have vec_id and embedding; a query's own vec_id is no candidate. Nearest first, ties to smaller
    vec_id. Vectors that are null, empty or zero or hold null or non-finite components, whose vec_id is null, or whose
    length isn't the most common one take no part. Repeated rows count once; other columns are ignored. Equal vectors
    are searched for and compared once, and stand for their k + 1 smallest vec_ids, which are all that can be among the
    k nearest.
    """
    clean = lambda t: t.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0))
    length = usual_length(clean(vectors))
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == length
    order = Window.partitionBy("embedding").orderBy("vec_id")
    classes = clean(vectors).where(fits).distinct().withColumn("nth", F.row_number().over(order)).where(
        F.col("nth") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn(
            "node", F.col("ids")[0]).checkpoint()
    count = classes.count()
    lot = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1 << 40))
    chosen = classes if count <= sample else classes.where(lot < int(1.2 * sample / count * (1 << 40)))
    drawn = chosen.orderBy(lot, "node").limit(sample).select("node", "embedding").toPandas()
    picked = matrix(drawn["embedding"])
    depth = max(0, int(math.log2(max(1, min(count / LEAF, len(picked) / LEAST)))))
    forest = Forest(picked, depth)
    opened = measure(forest, classes, drawn["node"].to_numpy()[:TRIALS], picked[:TRIALS], k)

    asked = clean(queries).where(fits).distinct()
    once = asked.groupBy("embedding").agg(F.min("vec_id").alias("query")).checkpoint()
    total = TREES * 2 ** depth
    # Leaves are dealt to parts of about `part` entries; leaves larger than that are split over several parts.
    parts = math.ceil(TREES * count / part)
    split, parts = math.ceil(parts / total), min(parts, total)
    turns = math.ceil(max(1, once.count()) * min(1.0, opened / parts) / part)  # each part is held once for each turn of queries

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 2000):
                some = b.iloc[at:at + 2000]
                leaves = forest.leaves(matrix(some["embedding"]))
                row = np.repeat(np.arange(len(some)), leaves.shape[1])
                node = some["node"].to_numpy()[row]
                held = pd.DataFrame({"part": leaves.ravel() % parts * split + node % split, "id": node, "asks": False,
                                     "embedding": some["embedding"].to_numpy()[row], "leaves": list(leaves.reshape(-1, 1))})
                for turn in range(turns):
                    yield held.assign(turn=turn)

    def open_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 200):
                rows = []
                for query, vector in zip(b["query"].iloc[at:at + 200], b["embedding"].iloc[at:at + 200]):
                    leaves = np.array(forest.search(vector, opened))
                    for p in np.unique(leaves % parts).tolist():
                        rows += [(p * split + s, query, True, vector, leaves[leaves % parts == p], query % turns) for s in range(split)]
                yield pd.DataFrame(rows, columns=["part", "id", "asks", "embedding", "leaves", "turn"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by part and turn, the stored vectors of each before its queries, which pass in batches."""
        key, stored, leaves = None, [], None
        for b in batches:
            for now, rows in b.groupby(["part", "turn"]):
                if now != key:
                    key, stored, leaves = now, [], None
                asks = rows["asks"].to_numpy()
                if not asks.all():
                    held = rows[~asks]
                    stored.append((np.concatenate(held["leaves"].to_list()), held["id"].to_numpy(), matrix(held["embedding"], None)))
                if asks.any() and stored:
                    if leaves is None:
                        own = np.concatenate([s[0] for s in stored])
                        by = np.argsort(own, kind="stable")
                        nodes, points = (np.concatenate([s[i] for s in stored])[by] for i in (1, 2))
                        names, starts = np.unique(own[by], return_index=True)
                        leaves = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(own)])))
                        stored = [(own[:0], nodes[:0], points[:0])]
                    for at in range(0, int(asks.sum()), 2000):
                        yield rank(rows[asks].iloc[at:at + 2000], leaves, nodes, points)

    def rank(asked: pd.DataFrame, leaves: dict, nodes: np.ndarray, points: np.ndarray) -> pd.DataFrame:
        """The best k + 1 stored vectors in the leaves that each query opened."""
        vectors, found = matrix(asked["embedding"]), []
        wanted = np.concatenate(asked["leaves"].to_list())
        row = np.repeat(np.arange(len(asked)), asked["leaves"].map(len))
        by = np.argsort(wanted, kind="stable")
        names, starts = np.unique(wanted[by], return_index=True)
        for leaf, rows in zip(names.tolist(), np.split(row[by], starts[1:])):
            lo, hi = leaves.get(leaf, (0, 0))
            if hi > lo:
                scores = vectors[rows] @ points[lo:hi].astype(np.float64).T
                q, n = best_of(scores, k + 1)
                found.append((rows[q], n + lo, scores[q, n]))
        if not found:
            return pd.DataFrame({"query": [], "node": [], "score": []})
        q, n, score = map(np.concatenate, zip(*found))
        best = pd.DataFrame({"q": q, "n": n, "node": nodes[n], "score": score}).drop_duplicates(["q", "node"])
        best = best.sort_values(["q", "score"], ascending=[True, False])
        edge = best[best.groupby("q").cumcount() == k].set_index("q")["score"]
        edge = best["q"].map(edge).fillna(-np.inf)
        best = best[best["score"] >= edge - 1e-9 * edge.abs()]  # equal ones at the edge stay
        exact = (vectors[best["q"]] * points[best["n"]].astype(np.float64)).sum(1)
        return pd.DataFrame({"query": asked["id"].to_numpy()[best["q"]], "node": best["node"], "score": exact})

    vector = classes.schema["embedding"].dataType.simpleString()
    schema = f"part long, turn long, asks boolean, id long, embedding {vector}, leaves array<long>"
    index = classes.select("node", "embedding").mapInPandas(place, schema)
    fanned = once.mapInPandas(open_leaves, schema)
    found = index.union(fanned).repartition("part", "turn").sortWithinPartitions("part", "turn", "asks").mapInPandas(
        compare, "query long, node long, score double").dropDuplicates(["query", "node"])
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    top = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    # At most (k + 1) classes of k + 1 ids each.
    lists = top.join(classes.select("node", "ids"), "node").select(
        "query", F.explode("ids").alias("vec_id"), "score").groupBy("query").agg(
            F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near"))
    answers = asked.join(once, "embedding").select("vec_id", "query").join(lists, "query").select(
        F.col("vec_id").cast("long").alias("query_id"),
        F.posexplode(F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("vec_id")), 1, k)).alias("place", "n"))
    return answers.select("query_id", (F.col("place") + 1).cast("int").alias("rank"),
                          F.col("n.vec_id").cast("long").alias("vec_id"), (-F.col("n.far")).alias("score"))
