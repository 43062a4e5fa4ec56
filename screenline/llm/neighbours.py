"""Nearest neighbours by inner product with multi-probe p-stable hashing.

Rows are dealt into blocks. A task hashes one block into several tables of random projections,
and each query visits its own bucket and then neighbouring ones, those first that are most likely
to hold near vectors. A few queries are answered exactly first, to find how many buckets it takes. The candidates of all tables are ranked by their exact inner product, and
the best of every block are merged.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline.llm.tables import written
from screenline.tables import read_table

TABLES = 12
HASHES = 8           # projections per table
WIDTH = 2.0          # of a bucket, in units of the vectors' spread around the longest one
PROBES = 60          # buckets per table and query, at first
CALIBRATED = 20      # queries of a block whose neighbours are looked up exactly, to see if the probes are enough
ENOUGH = 0.97        # share of those neighbours that the probed buckets have to hold
ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 1_000


def probe_order(hashes: int, probes: int) -> list[tuple[int, ...]]:
    """Which bucket borders to cross in each probe, as ranks by their distance from the query.

    Rank 0 is the nearest of the ``2 * hashes`` borders. Sets are ordered by the expected sum of
    squared distances; a set never crosses both borders of one projection.
    """
    m, n = hashes, 2 * hashes
    cost = [(j + 1) * (j + 2) / (4 * (m + 1) * (m + 2)) if j < m else 1 - (n - j) / (m + 1) + (n - j) * (n - j + 1) / (4 * (m + 1) * (m + 2))
            for j in range(n)]
    sets = (s for size in range(m + 1) for s in itertools.combinations(range(min(n, m + 4)), size) if not any(n - 1 - j in s for j in s))
    return sorted(sets, key=lambda s: (sum(cost[j] for j in s), s))[:probes]


class Index:
    """The hash tables of one block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.longest = longest
        # A further coordinate gives all vectors the same length, so near means a large inner product.
        unit = vectors / longest
        rest = np.sqrt(np.maximum(0.0, 1 - (unit ** 2).sum(1, keepdims=True)))
        self.project = rng.normal(size=(TABLES, vectors.shape[1] + 1, HASHES)) / WIDTH
        self.shift = rng.uniform(0, 1, (TABLES, HASHES))
        self.fold = rng.integers(1, 1 << 40, HASHES)
        self.order, self.keys = [], []
        for t in range(TABLES):
            key = np.floor(np.hstack([unit, rest]) @ self.project[t] + self.shift[t]).astype(np.int64) @ self.fold
            self.order.append(np.argsort(key, kind="stable"))
            self.keys.append(key[self.order[-1]])

    def candidates(self, queries: np.ndarray, probes: int = PROBES) -> list[np.ndarray]:
        """For each query the rows found in any table."""
        n = len(queries)
        unit = np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((n, 1))])
        steps, every = probe_order(HASHES, probes), np.arange(n)
        spans = []
        for t in range(TABLES):
            at = unit @ self.project[t] + self.shift[t]
            own = np.floor(at).astype(np.int64)
            near = np.argsort(np.hstack([at - own, 1 - (at - own)]), axis=1)
            move = np.where(near < HASHES, -1, 1) * self.fold[near % HASHES]
            key = np.stack([own @ self.fold + sum((move[every, j] for j in s), np.zeros(n, np.int64)) for s in steps], 1)
            spans.append((np.searchsorted(self.keys[t], key), np.searchsorted(self.keys[t], key, "right")))
        found = []
        for q in range(n):
            seen = np.zeros(len(self.order[0]), bool)
            for order, (low, high) in zip(self.order, spans):
                for a, b in zip(low[q], high[q]):
                    if b > a:
                        seen[order[a:b]] = True
            found.append(np.flatnonzero(seen))
        return found


def enough_probes(index: Index, block: np.ndarray, queries: np.ndarray, k: int) -> int:
    """The probes that find nearly all ``k`` neighbours of a few queries: ``PROBES``, doubled as often as needed."""
    sample = queries[:: -(-len(queries) // CALIBRATED)]
    true = np.argsort(-(sample @ block.T), axis=1, kind="stable")[:, :k]
    probes = PROBES
    while True:
        found = np.mean([np.isin(t, c).mean() for t, c in zip(true, index.candidates(sample, probes))])
        if found >= ENOUGH or len(probe_order(HASHES, probes)) < probes:
            return probes
        probes *= 2


def _search(k: int, longest: float):
    """Each query vector's ``k`` best vectors of a block."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query": [], "vector": [], "score": []}
        if queries.num_rows and rows.num_rows:
            matrix = lambda t: np.stack([np.asarray(v, np.float64) for v in t["embedding"].to_numpy()])
            asked, block, name = matrix(queries), matrix(rows), rows["vector"].to_numpy()
            index = Index(block, longest)
            for q, at in enumerate(index.candidates(asked, enough_probes(index, block, asked, k))):
                if len(at) < min(k, len(block)):
                    at = np.arange(len(block))      # too few in the probed buckets: visit all of them
                score = np.einsum("ij,j->i", block[at], asked[q])
                if len(at) > k:
                    # Everything at least as good as the k-th, so ties are settled by id later.
                    good = score >= np.partition(score, len(score) - k)[len(score) - k]
                    at, score = at[good], score[good]
                best = np.lexsort((name[at], -score))[:k]
                out["query"].append(np.full(len(best), queries["vector"][q].as_py()))
                out["vector"].append(name[at[best]])
                out["score"].append(score[best])
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.table({"query": join(out["query"], pa.int64()), "vector": join(out["vector"], pa.int64()), "score": join(out["score"], pa.float64())})

    return run


def nearest(rows: DataFrame, is_query, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows nearest to each row where ``is_query`` holds.

    Nearest is the largest inner product in double precision, ties go to the smaller id, and a row
    is never its own neighbour. Vectors that are null, empty, zero or hold null or non-finite
    components take no part, and vectors of different lengths are not compared. Rows that share an
    id count as one, the first by vector.

    Equal vectors are searched for, and compared, once: only the ``k + 1`` smallest ids of each
    can be among anyone's nearest.
    """
    value = F.col(embedding).cast("array<double>")
    sound = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    usable = written(rows.where(F.col(vec_id).isNotNull() & sound).groupBy(F.col(vec_id).cast("long").alias("id"))
                     .agg(F.min(value).alias("embedding"), F.max(F.when(is_query, 1).otherwise(0)).alias("asks")), "vectors")
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("id"))
    distinct = written(usable.select("id", "embedding", place.alias("place")).where(F.col("place") <= k + 1)
                       .groupBy("embedding").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                       .select("embedding", "ids", F.col("ids")[0].alias("vector")), "distinct-vectors")
    asking = written(usable.where("asks = 1").select("id", "embedding").join(distinct.select("embedding", "vector"), "embedding")
                     .select("id", "vector"), "queries")
    asked = written(distinct.join(asking.select("vector").distinct(), "vector", "left_semi"), "asked-vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    n, longest = distinct.agg(F.count(F.lit(1)), F.max(norm)).first()
    blocks, parts = -(-n // ROWS_PER_BLOCK) or 1, -(-asking.count() // QUERIES_PER_BLOCK) or 1
    deal = lambda count, seed: F.pmod(F.xxhash64("vector", F.lit(seed)), F.lit(count)).cast("int")
    data = (distinct.select("vector", "embedding", F.size("embedding").alias("size"), deal(blocks, 1).alias("block"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    queries = (asked.select("vector", "embedding", F.size("embedding").alias("size"), deal(parts, 2).alias("part"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    key = ["size", "block", "part"]
    found = (queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInArrow(_search(k + 1, float(longest or 1) * (1 + 1e-9)), "query long, vector long, score double"))
    best = (found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vector"))).where(F.col("place") <= k + 1)
            .join(distinct.select("vector", "ids"), "vector").select("query", "score", F.explode("ids").alias("near"))
            .groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "near"))), 1, k + 1).alias("best")))
    ranked = (asking.join(best.withColumnRenamed("query", "vector"), "vector")
              .select("id", F.posexplode(F.slice(F.filter("best", lambda x: x["near"] != F.col("id")), 1, k)).alias("pos", "hit")))
    return ranked.select(F.col("id").alias("query_id"), (F.col("pos") + 1).alias("rank"), F.col("hit.near").alias("vec_id"), (-F.col("hit.order")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0)
