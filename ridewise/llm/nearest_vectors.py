"""Approximate nearest neighbours with balanced posting lists.

Centroids are fitted on a bounded sample and linked into a graph that every task
holds in memory and searches greedily.  Each vector goes to its nearest centroid's
list, and to those of other centroids that are almost as near, so that vectors at a
boundary are found from either side.  A query reads the lists whose centroids are
within a ratio of its nearest one.  Long lists are dealt out in blocks by a hash, so
none is one task's work, and each block returns its best for a final merge.  A block is
compared with all its queries in one matrix product, which chooses the candidates whose
distances are then computed exactly.

Nearness is the Euclidean distance in double precision, on the original vectors.
Equal vectors are searched once and expanded afterwards, ties going to the smaller id.
Vectors that are null, zero, or hold null or non-finite components take no part.  Vectors
are near only to others of their length; those of the most common length are searched by
centroids, all others length by length.  Rows that repeat both id and vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.tables import keep, read

NEIGHBOURS = 10
QUERY_EVERY = 100
#: Centroids are fitted on at most so many vectors, and number at most so many.
SAMPLE_VECTORS = 20_000
MAX_CENTROIDS = 1024
LIST_VECTORS = 256
BLOCK_VECTORS = 4096
#: Distance to the nearest centroid, times this, still joins or reads a list.
JOIN_RATIO = 1.01
READ_RATIO = 1.13
#: A query reads at least the lists that hold so many vectors.
LEAST_VECTORS = 2048
#: Nearest centroids that a walk remembers; it ends when it has left all of them.
JOIN_WIDTH, READ_WIDTH = 8, 256
_DEGREE = 16
_BATCH = 1024


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class CentroidGraph:
    """Centroids of balanced clusters, each linked to its nearest ones."""

    def __init__(self, sample: np.ndarray, k: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        centroids = sample[rng.choice(len(sample), k, replace=False)]
        load = np.zeros(k)
        for _ in range(12):
            d = distances(sample, centroids)
            # A full cluster looks further away, which evens the lists out.
            nearest = (d + load * d.mean() * 0.2).argmin(1)
            sizes = np.bincount(nearest, minlength=k)
            load = sizes / max(1, len(sample)) * k - 1
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, sample)
            filled = sizes > 0
            centroids[filled] = sums[filled] / sizes[filled, None]
        self.centroids = centroids
        self.share = np.bincount(distances(sample, centroids).argmin(1), minlength=k) / len(sample)
        between = distances(centroids, centroids)
        # Near links find the way at the end, random ones lead there.
        order = between.argsort(1)[:, 1:]
        far = np.sort(rng.permutation(max(0, k - 1 - _DEGREE))[:4]) + _DEGREE
        self.links = order[:, np.concatenate((np.arange(min(_DEGREE, k - 1)), far)).astype(int)]
        self.entries = np.arange(0, k, max(1, k // 32))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids that a greedy walk meets, and their distances.

        Both have ``width`` columns, nearest first; distances are infinite where there are
        fewer.  All vectors walk at once, and each step visits the links of the nearest
        centroid not yet left.
        """
        n, every = len(vectors), np.arange(len(vectors))
        seen = np.zeros((n, len(self.centroids)), bool)
        seen[:, self.entries] = True
        met = np.hstack([distances(vectors, self.centroids[self.entries]), np.full((n, width), np.inf)])
        at = np.hstack([np.tile(self.entries, (n, 1)), np.zeros((n, width), int)])
        order = met.argsort(1)[:, :width]
        met, at = np.take_along_axis(met, order, 1), np.take_along_axis(at, order, 1)
        left = np.zeros((n, width), bool)
        while True:
            ahead = np.where(left, np.inf, met)
            nearest = ahead.argmin(1)
            going = np.flatnonzero(np.isfinite(ahead[every, nearest]))
            if not len(going):
                return at, met
            left[going, nearest[going]] = True
            to = self.links[at[going, nearest[going]]]
            new = ~seen[going[:, None], to]
            seen[going[:, None], to] = True
            step = self.centroids[to] - vectors[going][:, None]
            gap = np.where(new, np.sqrt(np.einsum("ijk,ijk->ij", step, step)), np.inf)
            both = np.hstack([met[going], gap])
            order = both.argsort(1)[:, :width]
            met[going] = np.take_along_axis(both, order, 1)
            at[going] = np.take_along_axis(np.hstack([at[going], to]), order, 1)
            left[going] = np.take_along_axis(np.hstack([left[going], np.zeros_like(new)]), order, 1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _searchable(vectors: DataFrame, neighbours: int) -> DataFrame:
    """Each distinct vector with its smallest ids: enough for any result and its own query."""
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull()).filter(_usable(F.col("vector"))).distinct())
    order = Window.partitionBy("vector").orderBy("vec_id")
    return (rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= neighbours + 1)
            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))


def _fitted(distinct: DataFrame) -> CentroidGraph | None:
    """The centroids of the vectors of the most common length."""
    usual = distinct.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return None
    distinct, n = distinct.filter(F.size("vector") == usual["n"]), usual["count"]
    share = min(1.0, SAMPLE_VECTORS / n)
    drawn = (distinct.select("vector").filter(
        F.pmod(F.xxhash64("vector"), F.lit(1_000_003)) < F.lit(int(share * 1_000_003) + 1))
        .orderBy(F.xxhash64("vector")).limit(SAMPLE_VECTORS).toPandas()["vector"])
    k = int(np.clip(n // LIST_VECTORS, 1, min(MAX_CENTROIDS, len(drawn))))
    return CentroidGraph(np.stack(drawn.to_numpy()).astype(float), k)


def _listed(rows: DataFrame, graph, ratio: float, width: int, least: float = 0.0) -> DataFrame:
    """``rows`` once per list whose centroid is within the ratio.  ``least`` is the share
    of all vectors that these lists hold at least.

    Vectors of another length than the centroids' are in one list for each length.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField("list", T.IntegerType())])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = graph.value
        for batch in batches:
            length = batch["vector"].str.len()
            usual = length == g.centroids.shape[1]
            yield batch[~usual].assign(list=-length[~usual].astype("int32"))
            batch = batch[usual]
            for start in range(0, len(batch), _BATCH):
                part = batch.iloc[start:start + _BATCH]
                at, met = g.search(np.stack(part["vector"].to_numpy()), width)
                before = np.cumsum(g.share[at], 1) - g.share[at]
                chosen = (met <= met[:, :1] * ratio) | (before < least)
                row, column = np.nonzero(chosen & np.isfinite(met))
                yield part.iloc[row].assign(list=at[row, column].astype("int32"))

    return rows.mapInPandas(assign, schema)


def _nearest_of_block(base: np.ndarray, first_id: np.ndarray, asked: np.ndarray,
                      neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and distance of the nearest vectors to each query, ties to smaller ids."""
    sizes = (base * base).sum(1)
    squares = (asked * asked).sum(1)[:, None] + sizes - 2 * asked @ base.T
    last = min(neighbours, len(base)) - 1
    # The product is rounded; whatever may be near enough is measured exactly.
    limit = np.partition(squares, last, axis=1)[:, last] + 1e-9 * (sizes.max() + (asked * asked).sum(1))
    query, vector = np.nonzero(squares <= limit[:, None])
    gap = base[vector] - asked[query]
    exact = np.sqrt((gap * gap).sum(1))
    order = np.lexsort((first_id[vector], exact, query))
    query, vector, exact = query[order], vector[order], exact[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < neighbours
    return query[best], vector[best], exact[best]


def nearest_vectors(vectors: DataFrame, queries: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest vectors to each query row.

    ``queries`` is a condition on vec_id.  If fewer candidates exist, all are returned.
    """
    spark = vectors.sparkSession
    distinct = keep(_searchable(vectors, neighbours), "distinct-vectors")
    asked = (vectors.filter(queries).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .distinct().join(distinct.select("vector"), "vector", "left_semi"))
    fitted = _fitted(distinct)
    if fitted is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = spark.sparkContext.broadcast(fitted)
    n = distinct.count()

    postings = keep(_listed(distinct, graph, JOIN_RATIO, JOIN_WIDTH), "postings")
    blocks = postings.groupBy("list").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = postings.join(blocks, "list").withColumn(
        "block", F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int"))
    sought = _listed(asked, graph, READ_RATIO, READ_WIDTH,
                     min(1.0, LEAST_VECTORS / n)).join(blocks, "list")
    sought = sought.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def best(_, found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found):
            base, first_id = np.stack(found["vector"].to_numpy()), found["ids"].str[0].to_numpy()
            for start in range(0, len(wanted), _BATCH):
                part = wanted.iloc[start:start + _BATCH]
                query, vector, score = _nearest_of_block(
                    base, first_id, np.stack(part["vector"].to_numpy()), neighbours + 1)
                out.append(pd.DataFrame({"query_id": part["query_id"].to_numpy()[query],
                                         "ids": found["ids"].to_numpy()[vector], "score": score}))
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": [], "ids": [], "score": []}).astype({"query_id": "int64", "ids": object})

    near = dealt.select("list", "block", "vector", "ids").groupBy("list", "block").cogroup(
        sought.select("list", "block", "query_id", "vector").groupBy("list", "block")).applyInPandas(
        best, "query_id long, ids array<long>, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.select("query_id", F.explode("ids").alias("vec_id"), "score")
            .filter("vec_id != query_id").distinct()
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest vectors to each of the ``embeddings`` whose id is divisible by 100."""
    return nearest_vectors(read(spark, sf_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
