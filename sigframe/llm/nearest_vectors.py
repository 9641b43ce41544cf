"""Approximate nearest neighbours by cosine: a forest of random-projection trees.

Each node of a tree splits the vectors at the median of their projections on a
random direction. The trees are fitted on a bounded sample; every vector is
then put into one leaf of each tree. A query walks all trees at once with one
shared priority queue, nearest part of the space first, and so chooses the
leaves to read. Spark brings each leaf together with its queries, where all
candidates are ranked by their exact cosine.

How many leaves a query reads is measured, not guessed: a bounded sample of
queries is compared with all vectors, and the leaves that hold the wanted share
of the true neighbours, and no more, are read. Vectors without structure need
many leaves, clustered ones few.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigframe.llm.joins import join_measured, stored
from sigframe.session import table_path

TREES = 3
# Vectors that the trees are fitted on, and queries that are compared with all vectors: about so many at any size.
FIT_ROWS = 1 << 15
TRIAL_QUERIES = 256
# Share of the true neighbours that the trial queries must find.
RECALL = 0.96
# Most vectors and most queries that one task compares at a time.
BLOCK = 1 << 15


class Forest:
    """Trees of equal depth, each as the directions and thresholds of its nodes in heap order."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.depth, self.trees = depth, trees
        self.directions = rng.standard_normal((trees, 2**depth - 1, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.thresholds = np.zeros((trees, 2**depth - 1))
        for tree in range(trees):
            held = {0: sample}
            for node in range(2**depth - 1):
                rows = held.pop(node)
                place = rows @ self.directions[tree, node]
                if len(rows):
                    self.thresholds[tree, node] = np.median(place)
                right = place >= self.thresholds[tree, node]
                held[2 * node + 1], held[2 * node + 2] = rows[~right], rows[right]

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector in each tree, as one number for leaf and tree."""
        out = np.empty((len(unit), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.zeros(len(unit), np.int64)
            for _ in range(self.depth):
                place = np.einsum("ij,ij->i", unit, self.directions[tree, node])
                node = 2 * node + 1 + (place >= self.thresholds[tree, node])
            out[:, tree] = (node - (2**self.depth - 1)) * self.trees + tree
        return out

    def visit(self, unit: np.ndarray) -> Iterator[int]:
        """Leaves of all trees, nearest to the vector first.

        A part of the space is as far away as the planes between it and the
        vector together: the sum of their squared distances.
        """
        beyond = np.einsum("tnd,d->tn", self.directions, unit) - self.thresholds
        beyond = beyond.tolist()
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        first_leaf = 2**self.depth - 1
        while queue:
            far, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                side = beyond[tree][node]
                near = 2 * node + 1 + (side >= 0)
                heapq.heappush(queue, (far + side * side, tree, 4 * node + 3 - near))
                node = near
            yield (node - first_leaf) * self.trees + tree


def to_matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def to_unit(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled by their largest value first, so that no square is lost or too large."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def best_of_block(queries: pd.DataFrame, ids: np.ndarray, unit: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of a block for each query, its own row apart: ``(query_id, vec_id, score)``.

    Products of matrices choose the candidates, with room for their rounding
    error; these are ranked by cosines that are equal for equal vectors.
    """
    out = []
    step = max(1, (1 << 22) // max(len(ids), 1))
    for top in range(0, len(queries), step):
        part = queries[top : top + step]
        asked = to_unit(to_matrix(part.vector))
        own = part.id.to_numpy()
        near = asked @ unit.T
        near[own[:, None] == ids] = -np.inf
        if len(ids) > k:
            least = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k, None]
            keep = near >= least - 1e-9
        else:
            keep = np.ones(near.shape, bool)
        i, j = np.nonzero(keep & np.isfinite(near))
        for cut in range(0, len(i), 1 << 16):
            x, y = i[cut : cut + (1 << 16)], j[cut : cut + (1 << 16)]
            score = np.einsum("ij,ij->i", asked[x], unit[y])
            found = pd.DataFrame({"query_id": own[x], "vec_id": ids[y], "score": score})
            found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(found.groupby("query_id").head(k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


FOUND = "query_id long, vec_id long, score double"


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _without_far_copies(rows: DataFrame, k: int) -> DataFrame:
    """Of equal vectors keep those with the ``k + 1`` smallest ids: with ties going to these, no query can have others."""
    alike = [F.xxhash64("vector").alias("h"), F.hash("vector").alias("g")]
    first = Window.partitionBy("h", "g").orderBy("id")
    last = rows.select("id", *alike).distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    last = last.where(F.col("place") == k + 1).select("h", "g", F.col("id").alias("last"))
    marked = join_measured(rows.select("*", *alike), last, ["h", "g"])
    return marked.where("last is null or id <= last").select("id", "vector")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of what was found for each query, each vector once."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def leaves_to_read(forest: Forest, rows: DataFrame, queries: DataFrame, n_queries: int, k: int, recall: float) -> int:
    """How many leaves the trial queries must visit to find the share ``recall`` of their true neighbours."""
    share = max(1, n_queries // TRIAL_QUERIES)
    trial = queries.where(F.pmod(F.xxhash64("id", F.lit(2)), F.lit(share)) == 0).toPandas()
    if trial.empty:
        trial = queries.limit(1).toPandas()

    def compare(batches):
        for batch in batches:
            if len(batch):
                yield best_of_block(trial, batch.id.to_numpy(), to_unit(to_matrix(batch.vector)), k)

    true = _best(rows.mapInPandas(compare, FOUND), k)
    true = true.join(rows.withColumnRenamed("id", "vec_id"), "vec_id").select("query_id", "vector").toPandas()
    if true.empty:
        return 1
    places = []
    unit = dict(zip(trial.id, to_unit(to_matrix(trial.vector)), strict=True))
    for query, near in true.groupby("query_id"):
        order = {leaf: place for place, leaf in enumerate(forest.visit(unit[query]))}
        places += [min(order[leaf] for leaf in held) for held in forest.leaves(to_unit(to_matrix(near.vector))).tolist()]
    return int(np.quantile(places, recall, method="higher")) + 1


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = RECALL,
) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine: ``(query_id, rank, vec_id, score)``.

    ``queries`` has the columns of ``vectors``; a query's own id is no answer
    to it. Nearest first, ties to the smaller id; fewer than ``k`` rows if
    there are no more vectors. ``recall`` is the share of true neighbours that
    a sample of the queries finds. Rows with a null id, and vectors that are
    null, empty, zero or hold a null or non-finite value take no part, nor do
    those of another length than most. Rows with the same id and different
    vectors count as one, with the better score. The forest is fitted on about
    ``FIT_ROWS`` vectors and compared with ``TRIAL_QUERIES`` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
        return rows.where(F.col("id").isNotNull() & _usable("vector"))

    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = usable(vectors).groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    commonest = lengths.orderBy(F.desc("n"), "length").first()
    if commonest is None:
        return none
    length, n = commonest
    rows = _without_far_copies(usable(vectors).where(F.size("vector") == length), k)
    asked = usable(queries).where(F.size("vector") == length).dropDuplicates(["id"])
    n_queries = asked.count()
    if not n_queries:
        return none

    # More leaves for more vectors, but slower than these: each query is sent to every leaf that it reads.
    depth = min(max(round(np.log2(n) / 3), 1), 11)
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, n // FIT_ROWS))) == 0)
    fitted = sample.select("vector").toPandas()
    forest = Forest(to_unit(to_matrix(fitted.vector)) if len(fitted) else np.zeros((0, length)), depth)
    reads = leaves_to_read(forest, rows, asked, n_queries, k, recall)

    @F.pandas_udf("array<long>")
    def held_in(batch: pd.Series) -> pd.Series:
        return pd.Series(list(forest.leaves(to_unit(to_matrix(batch)))) if len(batch) else [], dtype=object)

    @F.pandas_udf("array<long>")
    def read_by(batch: pd.Series) -> pd.Series:
        chosen = [[leaf for leaf, _ in zip(forest.visit(u), range(reads))] for u in to_unit(to_matrix(batch))] if len(batch) else []
        return pd.Series(chosen, dtype=object)

    # A leaf with very many rows or queries is dealt into blocks, and each block of rows meets each of queries.
    held = rows.withColumn("leaves", held_in("vector"))
    read = stored(asked.withColumn("leaves", read_by("vector")))
    sizes = held.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("rows"))
    loads = read.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("asked"))
    blocks = sizes.join(loads, "leaf").select(
        "leaf", F.ceil(F.col("rows") / BLOCK).alias("row_blocks"), F.ceil(F.col("asked") / BLOCK).alias("query_blocks")
    )
    blocks = stored(blocks)

    def dealt(table: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        placed = join_measured(table.select("id", "vector", F.explode("leaves").alias("leaf")), blocks, "leaf", "inner")
        mine = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).alias(own)
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other)
        return placed.select("id", "vector", "leaf", mine, each, F.lit(is_query).alias("is_query"))

    together = dealt(held, "row", "query", False).unionByName(dealt(read, "query", "row", True))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        of_query = group.is_query.to_numpy()
        block, asking = group[~of_query], group[of_query]
        if block.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_of_block(asking, block.id.to_numpy(), to_unit(to_matrix(block.vector)), k)

    found = together.groupBy("leaf", "row", "query").applyInPandas(search, FOUND)
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
