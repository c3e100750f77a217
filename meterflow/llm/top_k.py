"""Exact top-k inner products by the threshold algorithm over sorted lists."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that one task searches, and queries that it answers at once.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000

#: Queries that read the lists together.
GROUP_QUERIES = 256


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k best of `vectors`, other than itself, ties to the smaller id.

    Every dimension has its list of vectors in order of value.  The lists are read
    from the ends that suit the queries' signs, to a common depth that doubles; the
    values at that depth bound the score of every vector not seen yet.  A query is done
    when this bound is below its kth score, or when all vectors have been seen.  What
    one query of a group reads is scored for the whole group, each vector once.

    The column `seen` says how many vectors had been scored when the query was done.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order].astype(np.float64)
    lists = np.argsort(-vectors, axis=0, kind="stable")
    ordered = np.take_along_axis(vectors, lists, axis=0)
    n, results = len(ids), []
    for start in range(0, len(queries), GROUP_QUERIES):
        names, group = query_ids[start : start + GROUP_QUERIES], queries[start : start + GROUP_QUERIES].astype(np.float64)
        up, down = np.maximum(group, 0), np.minimum(group, 0)
        scores, top = np.full((len(group), n), -np.inf), np.full((len(group), k), -np.inf)
        seen, waiting, depth = np.zeros(n, bool), np.arange(len(group)), max(1, n // (8 * vectors.shape[1]))
        while len(waiting):
            reached = np.full(n, depth >= n)
            reached[lists[:depth, up[waiting].any(axis=0)]] = True
            reached[lists[max(0, n - depth) :, down[waiting].any(axis=0)]] = True
            fresh = np.flatnonzero(reached & ~seen)
            seen[fresh] = True
            found = np.where(ids[fresh] == names[waiting, None], -np.inf, group[waiting] @ vectors[fresh].T)
            scores[np.ix_(waiting, fresh)] = found
            top[waiting] = np.partition(np.hstack([top[waiting], found]), -k, axis=1)[:, -k:]
            kth = top[waiting].min(axis=1)
            done = np.full(len(waiting), True) if seen.all() else kth > up[waiting] @ ordered[depth] + down[waiting] @ ordered[n - 1 - depth]
            for query, least in zip(waiting[done], kth[done]):
                score = scores[query]
                best = np.flatnonzero((score >= least) & (score > -np.inf))
                best = best[np.argsort(-score[best], kind="stable")][:k]
                results.append((np.full(len(best), names[query]), ids[best], score[best].astype(np.int64), np.full(len(best), seen.sum())))
            waiting, depth = waiting[~done], 2 * depth
    columns = [np.concatenate(c) for c in zip(*results)] if results else [np.zeros(0, np.int64)] * 4
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score", "seen"), columns)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` highest integer inner products of each query with all other vectors.

    Both have columns vec_id and vector, an array of integers whose products stay
    below 2**53.  Returns query_id, rank from 1, vec_id and score; of equal scores the
    smaller vec_id comes first, and a query never meets its own vec_id.

    Vectors are searched in blocks against blocks of queries, and the blocks' results
    are merged.  Rows without a vec_id or with a NULL vector or component take no
    part; vectors only meet those of the same length; repeated rows count each.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    usable = lambda df: df.where(whole & (F.size("vector") > 0)).select("vec_id", "vector", F.size("vector").alias("width"))
    vectors, queries = usable(vectors), usable(queries)
    blocks = lambda df, rows: df.count() // rows + 1
    query_blocks, vector_blocks = blocks(queries, BLOCK_QUERIES), blocks(vectors, BLOCK_ROWS)
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("asked", number(query_blocks)).withColumn("searched", every(vector_blocks))
    searched = vectors.withColumn("searched", number(vector_blocks)).withColumn("asked", every(query_blocks))
    keys = ["asked", "searched", "width"]

    def search(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(some.vec_id.to_numpy(), np.stack(some.vector), others.vec_id.to_numpy(), np.stack(others.vector), k).drop(columns="seen")

    found = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark, sf_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding, by components in 256ths."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.where(~odd).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 256)).alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)
