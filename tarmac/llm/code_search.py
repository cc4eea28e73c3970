"""Exact nearest binary codes by incremental multi-index hashing.

A code of ``m`` bytes within distance ``d`` of a query differs by at most ``d / m``
bits in one of its bytes. So tables keyed by each byte are probed at growing radii
``r``; all codes within ``m (r + 1) - 1`` are then known, and a query is done once
its k-th best verified distance lies within that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tarmac.llm.common import compute_columns, stored, table

FLIPS = [np.array([sum(1 << b for b in c) for c in combinations(range(8), r)], np.int64) for r in range(9)]


def sign_codes(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id, code``: one bit per dimension, set where it is above zero.

    Rows without an id, and vectors that are null, hold nulls or have other than
    ``dims`` dimensions, have no code and are left out.
    """

    def build():
        def code(v):
            whole = v is not None and len(v) == dims and None not in v
            return np.packbits(np.array(v) > 0).tobytes() if whole else None

        return lambda rows: [[code(v) for v in rows]]

    coded = compute_columns(vectors.select("vec_id", "embedding"), "embedding", StructType([StructField("code", BinaryType())]), build)
    return coded.select("vec_id", "code").filter("code is not null and vec_id is not null")


def nearest_in_block(queries: np.ndarray, codes: np.ndarray, k: int, known: np.ndarray) -> np.ndarray:
    """Distances of each query to the codes found, 32767 where not found.

    The ``k`` nearest codes and all that tie with them are among those found, except
    codes farther away than ``known``, each query's ``k``-th distance elsewhere.
    """
    m = codes.shape[1]
    found = np.full((len(queries), len(codes)), 32767, np.int16)
    order = np.argsort(codes, axis=0, kind="stable")
    starts = np.stack([np.searchsorted(codes[order[:, s], s], np.arange(257)) for s in range(m)])
    active = np.arange(len(queries))
    for radius in range(9):
        for s in range(m):
            probes = queries[active, s].astype(np.int64)[:, None] ^ FLIPS[radius]
            first, last = starts[s][probes].ravel(), starts[s][probes + 1].ravel()
            sizes = last - first
            q = np.repeat(np.repeat(active, len(FLIPS[radius])), sizes)
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            c = order[np.repeat(first, sizes) + within, s]
            found[q, c] = np.bitwise_count(queries[q] ^ codes[c]).sum(axis=1)
        kth = known[active]
        if len(codes) > k:
            kth = np.minimum(kth, np.partition(found[active], k - 1, axis=1)[:, k - 1])
        active = active[kth > m * (radius + 1) - 1]
        if not len(active):
            break
    return found


class NearestSoFar:
    """The ``k`` nearest codes of a block of queries while the index streams by."""

    def __init__(self, queries: list[bytes], k: int):
        self.queries, self.k = queries, k
        self.codes = np.frombuffer(b"".join(queries), np.uint8).reshape(len(queries), -1)
        self.distance = np.full((len(queries), k), 32767, np.int16)
        self.first = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.ids = np.full((len(queries), k), None, object)

    def meet(self, codes: list[bytes], ids: list[list[int]]) -> None:
        """Search one chunk of the index; of equal distances the smaller first id is nearer."""
        chunk = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
        first = np.array([i[0] for i in ids])
        by_id = np.argsort(first)
        found = nearest_in_block(self.codes, chunk[by_id], self.k, self.distance[:, -1])
        near = np.argsort(found, axis=1, kind="stable")[:, : self.k]
        lists = np.empty(len(ids), object)
        lists[:] = ids
        distance = np.hstack([self.distance, np.take_along_axis(found, near, 1)])
        firsts = np.hstack([self.first, first[by_id][near]])
        both = np.hstack([self.ids, lists[by_id][near]])
        order = np.lexsort((firsts, distance), axis=1)[:, : self.k]
        self.distance, self.first, self.ids = (np.take_along_axis(x, order, 1) for x in (distance, firsts, both))

    def rows(self) -> pa.RecordBatch:
        rows = []
        for query, distances, lists in zip(self.queries, self.distance.tolist(), self.ids, strict=True):
            near = sorted((d, i) for d, ids in zip(distances, lists, strict=True) if d < 32767 for i in ids)
            rows += [(query, i, d) for d, i in near[: self.k]]
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        kinds = pa.binary(), pa.int64(), pa.int32()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["code", "id", "distance"])


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int, index_rows: int = 1024, query_rows: int = 8192, parts: int = 16) -> DataFrame:
    """The ``k`` nearest other rows of ``codes`` for each row of ``queries``, both ``vec_id, code``.

    Returns ``vec_id, rank, neighbour_id, distance``; equal distances rank by id. A query
    without other rows to find has none. Codes are searched once per distinct value:
    an index entry holds the ``k + 1`` smallest ids of its code, which is all an answer
    can use. Every block of queries meets each of the index's parts in one task, chunk
    by chunk, so a query brings back ``k + 1`` hits from each of the ``parts`` however
    large the index is. More queries mean more tasks, more codes longer ones.
    """
    ranked = codes.withColumn("_n", F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))).filter(F.col("_n") <= k + 1)
    index = stored(ranked.groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "code-index")
    asked = stored(queries.select("code").distinct(), "code-queries")
    query_blocks = -(-max(1, asked.count()) // query_rows)
    place = F.xxhash64("code")

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    left = asked.select(
        F.pmod(place, F.lit(query_blocks)).alias("block"), each(parts).alias("part"),
        "code", F.lit(None).cast("array<bigint>").alias("ids"),
    )
    right = index.select(each(query_blocks).alias("block"), F.pmod(place, F.lit(parts)).alias("part"), "code", "ids")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, queries, codes, ids = None, [], [], []

        def finish() -> Iterator[pa.RecordBatch]:
            if queries and codes:
                nearest = met or NearestSoFar(queries, k + 1)
                nearest.meet(codes, ids)
                yield nearest.rows()
            elif met:
                yield met.rows()

        key = None
        for batch in batches:
            for *at, code, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != key:
                    yield from finish()
                    key, met, queries, codes, ids = at, None, [], [], []
                if held is None:
                    queries.append(code)
                    continue
                codes.append(code)
                ids.append(held)
                if len(codes) == index_rows and queries:
                    met = met or NearestSoFar(queries, k + 1)
                    met.meet(codes, ids)
                    codes, ids = [], []
                elif not queries:
                    codes, ids = [], []
        yield from finish()

    # Within a block and part the queries, which have no ids, come first.
    both = left.unionByName(right).repartition("block", "part").sortWithinPartitions("block", "part", F.col("ids").isNotNull())
    met = both.mapInArrow(search, "code binary, id long, distance int")
    best = met.withColumn("_n", F.row_number().over(Window.partitionBy("code").orderBy("distance", "id"))).filter(F.col("_n") <= k + 1)
    lists = best.groupBy("code").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("vec_id")), 1, k)
    return queries.join(lists, "code").select("vec_id", F.posexplode(others).alias("rank", "hit")).select(
        "vec_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("neighbour_id"), F.col("hit.distance").alias("distance")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest sign codes for every embedding whose id is divisible by 20."""
    codes = stored(sign_codes(table(spark, tables_dir, "embeddings"), 64), "sign-codes")
    return nearest_codes(codes.filter("vec_id % 20 = 0"), codes, 10)
