"""Approximate nearest neighbours with a tree of k-means clusters.

The tree is fitted on a bounded sample; then every vector is put into the leaf it
leads to. A query visits leaves best bin first: of all open branches it always
follows the one whose centre is closest. How many leaves it visits is calibrated:
for some queries the true neighbours are found by comparing them with all vectors,
and visits are widened until enough of those lie in visited leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackpulse.llm.tables import stored

SAMPLE = 20_000          # vectors that the tree is fitted on
CHECKED = 300            # queries that calibrate the visits
RECALL = 0.95            # share of their true neighbours to be found
BRANCHES = 8
LEAF_ROWS = 2_000        # vectors of a leaf, as far as the sample can tell
LEAST_SAMPLE = 16        # sampled vectors of a leaf
BLOCK = 4_000            # vectors, or queries, of a leaf that are compared at once

FOUND = pa.schema([("query_id", pa.int64()), ("leaf", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
FOUND_DDL = "query_id long, leaf long, vec_id long, score double"


def matrix(vectors, size: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def closeness(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Orders ``centres`` by their distance from each point, largest first."""
    return points @ centres.T - (centres * centres).sum(1) / 2


def clusters(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of the clusters that are not empty."""
    centres = np.unique(points[np.random.default_rng(len(points)).permutation(len(points))[:k]], axis=0)
    for _ in range(rounds):
        near = closeness(points, centres).argmax(1)
        centres = np.array([points[near == j].mean(0) for j in np.unique(near)])
    return centres


@dataclass
class ClusterTree:
    """Nodes by number: ``centres`` of a node's children, and the children; a
    leaf has none."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, points: np.ndarray, most: float) -> int:
        """Add a node over ``points``, divided until leaves have ``most`` of them."""
        node = len(self.children)
        self.children.append([])
        self.centres.append(points[:0])
        if len(points) > most:
            centres = clusters(points, BRANCHES)
            near = closeness(points, centres).argmax(1)
            if len(np.unique(near)) == len(centres) > 1:
                self.centres[node] = centres
                self.children[node] = [self.grow(points[near == j], most) for j in range(len(centres))]
        return node

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point leads to."""
        leaves, open_ = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while open_:
            node, at = open_.pop()
            leaves[at] = node
            if self.children[node] and len(at):
                near = closeness(points[at], self.centres[node]).argmax(1)
                open_ += [(child, at[near == j]) for j, child in enumerate(self.children[node])]
        return leaves

    def visits(self, point: np.ndarray, most: int) -> list[int]:
        """The first leaves for a query, best bin first."""
        queue, leaves = [(0.0, 0)], []
        while queue and len(leaves) < most:
            _, node = heappop(queue)
            if self.children[node]:
                for value, child in zip(closeness(point, self.centres[node]).tolist(), self.children[node], strict=True):
                    heappush(queue, (-value, child))
            else:
                leaves.append(node)
        return leaves


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` nearest of ``vectors``, itself aside: places in
    ``queries`` and ``vectors``, and scores. A matrix product finds who may be among
    them; scores are then summed in one fixed order, so that equal vectors tie."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.finfo(float).max)
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
    who, what = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    score = np.empty(len(who))
    for a in range(0, len(who), 1 << 16):
        part = slice(a, a + (1 << 16))
        score[part] = (queries[who[part]] * vectors[what[part]]).sum(1)
    order = np.lexsort((ids[what], -score, who))
    who, what, score = who[order], what[order], score[order]
    first = np.arange(len(who)) - np.searchsorted(who, who) < k
    return who[first], what[first], score[first]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part, one for each id."""
    whole = ("vec_id is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null "
             "and not isnan(x) and abs(x) < double('infinity'))")
    return vectors.filter(whole).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def bounded_sample(vectors: DataFrame, most: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` vectors, the same ones each time."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).toPandas()
    return rows["vec_id"].to_numpy(np.int64), matrix(rows["embedding"], size)


def best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def leaves_to_visit(indexed: DataFrame, queries: DataFrame, tree: ClusterTree, size: int, k: int, recall: float) -> int:
    """The fewest visits that find enough true neighbours of some queries."""
    query_ids, points = bounded_sample(queries, CHECKED, size)
    shared = indexed.sparkSession.sparkContext.broadcast((query_ids, points))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, points = shared.value
        for batch in batches:
            leaf, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            who, what, score = nearest(query_ids, points, ids, matrix(batch.column(2).to_numpy(False), size), k)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[who], leaf[what], ids[what], score)],
                                             schema=FOUND)

    true = best(indexed.select("leaf", "vec_id", "embedding").mapInArrow(compare, FOUND_DDL), k).toPandas()
    turn = {q: {leaf: i for i, leaf in enumerate(tree.visits(p, len(tree.children)))}
            for q, p in zip(query_ids.tolist(), points, strict=True)}
    needed = np.sort([turn[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"], strict=True)])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL,
                       leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: for each query the
    ``k`` vectors found with the largest inner product, in double precision; equal
    scores by ``vec_id``. Both tables have ``vec_id`` and ``embedding``, and a
    vector with the query's own id is no candidate.

    About ``recall`` of the true neighbours are found. Vectors that are null or
    zero or hold null or non-finite numbers take no part, nor do rows without an
    id. Of a repeated id the smallest vector counts; shorter vectors count as if
    they ended in zeros. A leaf with very many vectors or queries is compared in
    blocks, each in a task of its own.
    """
    spark = vectors.sparkSession
    vectors, queries = stored(usable(vectors), "vectors"), stored(usable(queries), "queries")
    rows, size = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    size = max(size or 1, queries.agg(F.max(F.size("embedding"))).first()[0] or 1)
    _, sample = bounded_sample(vectors, SAMPLE, size)
    tree = ClusterTree()
    tree.grow(sample, max(LEAST_SAMPLE, leaf_rows * len(sample) / max(rows, 1)))
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("long")
    def leaf_of(embedding: pd.Series) -> pd.Series:
        return pd.Series(shared.value.place(matrix(embedding, size)))

    indexed = stored(vectors.withColumn("leaf", leaf_of("embedding")), "vector-index")
    most = leaves_to_visit(indexed, queries, tree, size, k, recall)

    @F.pandas_udf("array<long>")
    def leaves_for(embedding: pd.Series) -> pd.Series:
        return pd.Series([shared.value.visits(point, most) for point in matrix(embedding, size)])

    visits = stored(queries.select("*", F.posexplode(leaves_for("embedding")).alias("turn", "leaf")), "query-visits")
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    first, last = 0, 1
    while first < most:
        # What a query has found so far leaves out all that can't be among its nearest.
        least = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        now = visits.filter(F.col("turn").between(first, last - 1)).join(
            least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        found = stored(best(found.union(compared(now, indexed, size, k)), k).drop("rank"), "neighbours")
        first, last = last, 4 * last
    return best(found, k).select("query_id", "rank", "vec_id", "score")


def compared(visits: DataFrame, indexed: DataFrame, size: int, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the ``k`` nearest in each block of a
    visited leaf, if they reach the ``least`` score of their query."""

    def blocks(table: DataFrame) -> DataFrame:
        """``leaf`` and how many blocks its rows make; one row for each leaf."""
        return table.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("n"))

    of_leaf = F.broadcast(blocks(indexed).withColumnRenamed("n", "vector_blocks").join(
        blocks(visits).withColumnRenamed("n", "query_blocks"), "leaf"))
    block = ["leaf", "vector_block", "query_block"]

    def dealt(table: DataFrame, own: str, other: str, *more: str) -> DataFrame:
        """Each row in its own block, against every block of the other side."""
        return (table.join(of_leaf, "leaf").withColumn(own, F.expr(f"pmod(xxhash64(vec_id), {own}s)"))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {other}s - 1)")))
                .select(*block, "vec_id", "embedding", *more).groupBy(*block))

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        least = queries["least"].astype(float).fillna(-np.inf).to_numpy()
        held, out = matrix(vectors["embedding"], size), []
        for a in range(0, len(queries), 500):
            part = slice(a, a + 500)
            who, what, score = nearest(query_ids[part], matrix(queries["embedding"][part], size), ids, held, k)
            near = score >= least[part][who]
            out.append(pd.DataFrame({"query_id": query_ids[part][who[near]], "vec_id": ids[what[near]],
                                     "score": score[near]}))
        return pd.concat(out)

    return (dealt(visits, "query_block", "vector_block", "least")
            .cogroup(dealt(indexed, "vector_block", "query_block"))
            .applyInPandas(compare, "query_id long, vec_id long, score double"))


def neighbours_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
