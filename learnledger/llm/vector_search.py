"""Exact top-k search by inner product with MaxScore.

Every dimension is a term, and its postings hold the values of all vectors of a shard. What a
term can add to a score is bounded by its largest posting. Terms with high bounds are essential:
their postings are added up for all vectors. The others are only looked up for vectors that can
still reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SHARD_VECTORS = 16_384
QUERY_BLOCK = 8192
PROBED_TERMS = 8
RESULT = "query_id long, vec_id long, score long"


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_shard(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, own_id: int,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of a shard, ties to the smaller id.

    ``postings`` has a row of integers per term and a column per vector; ``own_id`` takes no part.
    """
    bounds = np.maximum(query * postings.max(axis=1), query * postings.min(axis=1))
    spread = bounds - np.minimum(query * postings.max(axis=1), query * postings.min(axis=1))
    terms = np.argsort(-spread, kind="stable")
    rest = np.concatenate((np.cumsum(bounds[terms][::-1])[::-1], [0]))
    # The first vectors give a first k-th best score, below which no vector is wanted.
    first = np.flatnonzero(ids[:4 * k + 1] != own_id)
    known = query @ postings[:, first]
    least = np.sort(known)[-k] if len(known) >= k else np.iinfo(np.int64).min
    # The last terms whose bounds together stay below that score are not essential.
    half = next((i for i, bound in enumerate(rest) if i and bound < least), len(terms))
    alive = np.flatnonzero(ids != own_id)
    chosen = terms[:half]
    scores = (query[chosen] @ postings[chosen])[alive]
    while half < len(terms) and len(alive):
        if len(alive) > k:
            # The smallest possible final scores of the best vectors so far may raise the limit.
            low = scores + (bounds[terms[half:]] - spread[terms[half:]]).sum()
            least = max(least, np.partition(low, len(low) - k)[len(low) - k])
        keep = scores + rest[half] >= least
        alive, scores = alive[keep], scores[keep]
        chosen = terms[half:half + PROBED_TERMS]
        scores = scores + query[chosen] @ postings[np.ix_(chosen, alive)]
        half += PROBED_TERMS
    return _top(ids[alive], scores, k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "vector", shard_vectors: int = SHARD_VECTORS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself left out.

    Both tables have a long id and an array of longs; sums must fit into 64 bits. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id, and fewer
    than ``k`` rows where there are fewer vectors. Rows with a null id or vector, or a null in
    it, take no part; shorter vectors count as filled up with zeros. Repeated rows are ranked
    each for itself. Further columns are ignored; empty tables give no rows.

    Vectors are dealt over shards and queries over blocks, both of bounded size, and every shard
    meets every block once. Only ``k`` rows per query leave a shard.
    """
    def usable(df: DataFrame, name: str) -> DataFrame:
        whole = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
        return df.where(whole).select(F.col(id_col).alias(name), F.col(vector_col).alias("vector"))

    candidates, asked = usable(vectors, "vec_id"), usable(queries, "query_id")
    shards = 1 + candidates.count() // shard_vectors
    blocks = 1 + asked.count() // query_block
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")
    left = candidates.select("vec_id", "vector", shard, every_block).groupBy("shard", "block")
    right = asked.select("query_id", "vector", block, every_shard).groupBy("shard", "block")

    def search(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if found.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(found["vector"].map(len).max(), asking["vector"].map(len).max())
        found = found.sort_values("vec_id")
        ids = found["vec_id"].to_numpy()
        postings = np.zeros((width, len(ids)), dtype=np.int64)
        for i, vector in enumerate(found["vector"]):
            postings[:len(vector), i] = vector
        parts = []
        for query_id, vector in zip(asking["query_id"], asking["vector"]):
            query = np.zeros(width, dtype=np.int64)
            query[:len(vector)] = vector
            best, scores = search_shard(postings, ids, query, query_id, k)
            parts.append(pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores}))
        return pd.concat(parts)

    best = left.cogroup(right).applyInPandas(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def scaled_vectors(df: DataFrame, vector_col: str, scale: int = 1024) -> DataFrame:
    """Rows whose vector is complete and finite, with ``vector``: each component times ``scale``, rounded down."""
    sound = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return df.where(sound).withColumn("vector", F.transform(
        vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))
