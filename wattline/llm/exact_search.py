"""Exact nearest rows by integer inner product.

Vectors are dealt to shards and queries to blocks; each task multiplies one block with one shard,
a few queries at a time, and selects the best rows of every product. A query's lists from all
shards are then merged in a tree, a few lists at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.session import settle

SCALE = 256
#: Most rows, on average, of a shard and of a block of queries.
SHARD = 65_536
#: Fewer rows than this are not worth a task of their own.
LEAST = 4_096
#: Scores that a task holds at a time.
TILE = 8_000_000
#: Lists merged at once.
MERGED = 16
FOUND = "asker bigint, query_id bigint, own bigint, shard int, best array<struct<below: bigint, vec_id: bigint>>"
LEAST_LONG, MOST_LONG = -2 ** 63, 2 ** 63 - 1


def integers(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rounded down multiples of 1 / ``SCALE``, one row for each vector, filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy().astype(float)
    return np.floor(out * SCALE)


def best_rows(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of each query's ``k`` highest rows, highest first, ties to the earlier row."""
    n, k = len(rows), min(k, len(rows))
    # Scores times n, less the row's number, all differ. Doubles hold them exactly up to 2 ** 53.
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] * n < 2 ** 52:
        keys = np.arange(n) - (queries @ rows.T) * n
        part = np.argpartition(keys, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(part, np.take_along_axis(keys, part, axis=1).argsort(axis=1), axis=1)
        return order, -np.floor_divide(np.take_along_axis(keys, order, axis=1), n).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    scores = np.clip(whole(queries) @ whole(rows).T, LEAST_LONG, MOST_LONG).astype(np.int64)
    order = np.argsort(~scores, axis=1, kind="stable")[:, :k]
    return order, np.take_along_axis(scores, order, axis=1)


def _merged(lists: DataFrame, shards: int, k: int) -> DataFrame:
    """One list for each query, from those of all shards."""
    while shards > 1:
        shards = -(-shards // MERGED)
        lists = (lists.groupBy("asker", F.expr(f"shard div {MERGED}").cast("int").alias("shard"))
                 .agg(F.first("query_id").alias("query_id"), F.first("own").alias("own"),
                      F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
    return lists


def highest(vectors: DataFrame, queries: Column, k: int = 5, shard: int = SHARD) -> DataFrame:
    """The ``k`` other rows with the highest score for each row where ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; the score is the inner product of their components
    times 256, rounded down. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``. Rows with a null ``vec_id``, a null vector or a null or non-finite
    component take no part. A shorter vector counts as ending in zeros. Rows that repeat a ``vec_id``
    are rows of their own, as queries too. Scores beyond a long's range are given as its end.
    """
    bad = f"exists(embedding, x -> x is null or isnan(x) or abs({SCALE}D * x) = double('infinity'))"
    rows = settle(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"),
                                 "embedding", F.coalesce(queries, F.lit(False)).alias("asks"))
                  .where(f"vec_id is not null and embedding is not null and not {bad}"), "searched_vectors")
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("embedding"))).first()
    if not asking:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    shards = max(-(-n // shard), min(4 * vectors.sparkSession.sparkContext.defaultParallelism, -(-n // LEAST)))
    blocks = -(-asking // shard)

    def tiles(q: pa.Table, v: pa.Table) -> pa.Table:
        v = v.sort_by("id")
        asked, held, ids = integers(q["embedding"], width), integers(v["vector"], width), v["id"].to_numpy()
        best, step = [], max(1, TILE // max(1, len(v)))
        for at in range(0, len(q) if len(v) else 0, step):
            order, scores = best_rows(asked[at:at + step], held, k + 1)
            best += [[{"below": b, "vec_id": i} for b, i in zip(*x)] for x in zip((~scores).tolist(), ids[order].tolist())]
        own = [max(LEAST_LONG, min(MOST_LONG, sum(int(x) ** 2 for x in row))) for row in asked.tolist()] if best else []
        q = q.slice(0, len(best))
        number = v["shard"][0].as_py() if len(v) else 0
        return pa.table([q["row"], q["vec_id"], pa.array(own, pa.int64()), pa.array([number] * len(best), pa.int32()),
                         pa.array(best, pa.list_(pa.struct([("below", pa.int64()), ("vec_id", pa.int64())])))],
                        ["asker", "query_id", "own", "shard", "best"])

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")

    blocks_of = rows.where("asks").select("row", "vec_id", "embedding", dealt(blocks).alias("block"), every(shards).alias("shard"))
    shards_of = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), dealt(shards).alias("shard"), every(blocks).alias("block"))
    found = blocks_of.groupBy("shard", "block").cogroup(shards_of.groupBy("shard", "block")).applyInArrow(tiles, FOUND)
    # A query is its own candidate in one shard: one row with its id and its own score goes.
    at = F.expr("array_position(best, named_struct('below', ~own, 'vec_id', query_id))")
    others = _merged(found, shards, k + 1).withColumn("at", at).select(
        "query_id", F.posexplode(F.expr(f"slice(filter(best, (x, i) -> i + 1 <> at), 1, {k})")).alias("place", "x"))
    return others.select("query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", F.expr("~x.below").alias("score"))
