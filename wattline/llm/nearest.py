"""Approximate nearest neighbours by largest inner product.

One more component makes all vectors equally long, so that the largest inner product is the
smallest distance. Vectors are projected to a few dimensions by Gaussian weights; the projected
squared distance over the real one then follows a chi-square distribution. The projections are
divided by a kd-tree into cells, and within a cell into leaves. A query verifies projected
neighbours leaf by leaf from the nearest on, first in its own cell, then in every cell that can
still hold one, and stops when the chi-square test says that an unseen vector is unlikely to be
closer than the last of its best. Queries that have come to the same leaf are verified together, by
one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import settle

DIMENSIONS = 8
#: Chance that a true neighbour has been seen when the search for it ends.
SURE = 0.97
#: Vectors that one task searches, those of a leaf, and queries that it searches for.
BLOCK = 8_192
LEAF = 256
QUERIES = 50_000
#: Vectors from which the tree's cuts are taken; all vectors are in the tree.
SAMPLE = 20_000
MOST_CELLS = 1_024


def chi_square_limit(sure: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below so surely."""
    low, high = 0.0, 1_000.0
    for _ in range(80):
        mid = (low + high) / 2
        above = math.exp(-mid / 2) * sum((mid / 2) ** k / math.factorial(k) for k in range(dimensions // 2))
        low, high = (mid, high) if 1 - above < sure else (low, mid)
    return high


def cell_boxes(points: np.ndarray, cells: int) -> np.ndarray:
    """Lower and upper corners of kd-tree cells, cut at medians across the widest side."""
    boxes = [(points, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    while len(boxes) < cells:
        k = max(range(len(boxes)), key=lambda k: len(boxes[k][0]))
        own, low, high = boxes[k]
        side = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
        cut = float(np.median(own[:, side])) if len(own) else 0.0
        under = own[:, side] < cut
        if not under.any():
            break
        left, right = high.copy(), low.copy()
        left[side] = right[side] = cut
        boxes[k] = own[under], low, left
        boxes.append((own[~under], right, high))
    return np.array([[low, high] for _, low, high in boxes])


def box_distances(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Squared distance of each point from each box."""
    return np.stack([(np.maximum(0, np.maximum(low - points, points - high)) ** 2).sum(axis=1) for low, high in boxes], axis=1)


def leaves_of(points: np.ndarray) -> list[np.ndarray]:
    """Places of the points of each kd-tree leaf."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            leaves.append(own)
        else:
            side = int(np.argmax(np.ptp(points[own], axis=0)))
            own = own[np.argpartition(points[own, side], len(own) // 2)]
            todo += [own[:len(own) // 2], own[len(own) // 2:]]
    return leaves


def search(queries: np.ndarray, flat_queries: np.ndarray, own: np.ndarray, bound: np.ndarray, vectors: np.ndarray,
           flat: np.ndarray, rows: np.ndarray, k: int, radius: float, limit: float) -> np.ndarray:
    """Places of each query's best ``k`` vectors of a block, best first, ties to the earlier; -1: none left.

    ``flat_queries`` and ``flat`` are projected; ``own`` names the row among ``rows`` that is the
    query itself; ``bound`` is the squared distance to beat.
    """
    leaves, n = leaves_of(flat), len(vectors)
    far = box_distances(flat_queries, np.array([[flat[x].min(axis=0), flat[x].max(axis=0)] for x in leaves]))
    turn = far.argsort(axis=1)
    # A key holds a rounded score and a place, so that equal vectors are told apart by place alone,
    # although a matrix product may give their scores different last digits.
    lengths = (queries * queries).sum(axis=1)
    scale = 2.0 ** 36 / (math.sqrt(radius * max(radius, lengths.max(initial=0))) or 1)
    best = np.full((len(queries), k), np.inf)
    for step in range(len(leaves)):
        last = best[:, -1]
        worst = np.where(np.isinf(last), -np.inf, -np.floor(np.where(np.isinf(last), 0, last) / n) / scale)
        reach = limit * np.minimum(bound, np.maximum(0, lengths + radius - 2 * worst)) + 1e-9 * radius
        asking = np.flatnonzero(far[np.arange(len(queries)), turn[:, step]] <= reach)
        if not len(asking):
            break
        asking = asking[turn[asking, step].argsort(kind="stable")]
        for part in np.split(asking, np.flatnonzero(np.diff(turn[asking, step])) + 1):
            leaf = leaves[turn[part[0], step]]
            keys = leaf - np.rint(queries[part] @ vectors[leaf].T * scale) * n
            keys[own[part][:, None] == rows[leaf]] = np.inf
            best[part] = np.sort(np.partition(np.concatenate([best[part], keys], axis=1), k - 1, axis=1)[:, :k], axis=1)
    return np.where(np.isinf(best), -1, np.where(np.isinf(best), 0, best) % n).astype(np.int64)


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, sure: float = SURE, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest other rows of each row where ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the inner product in double precision; ties go to the smaller ``vec_id``.
    Vectors that are null, zero, of an unusual length or with a null or non-finite component take
    no part, nor do rows without a ``vec_id``. Rows that repeat a ``vec_id`` are rows of their own.
    """
    bad = "exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    rows = (vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"), "embedding",
                           F.coalesce(queries, F.lit(False)).alias("asks"))
            .where(f"vec_id is not null and embedding is not null and not {bad} and exists(embedding, x -> x <> 0)"))
    square = F.expr("aggregate(embedding, 0D, (s, x) -> s + double(x) * double(x))")
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("most"),
                                                                F.count_if("asks").alias("asking")).collect()
    out = "query_id bigint, rank int, vec_id bigint, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], out)
    size, count, radius, asking = max(sizes, key=lambda r: (r.n, r.size))
    turn = np.random.default_rng(5).normal(size=(size + 1, DIMENSIONS))
    limit, rows = chi_square_limit(sure), rows.where(F.size("embedding") == size)

    def projected(data: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(data)) if query else np.sqrt(np.maximum(0, radius - (data * data).sum(axis=1)))
        return np.concatenate([data, rest[:, None]], axis=1) @ turn

    sample = rows.select("embedding").sample(min(1.0, SAMPLE / count), seed=3).limit(2 * SAMPLE).collect()
    points = projected(np.array([r.embedding for r in sample]).reshape(-1, size), False)
    boxes = cell_boxes(points, min(MOST_CELLS, -(-count // block)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = matrix(batch["embedding"], size)
            cell, home = (box_distances(projected(data, query), boxes).argmin(axis=1) for query in (False, True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(home, pa.int32())],
                                             [*batch.schema.names, "cell", "home"])

    placed = settle(rows.mapInArrow(place, ", ".join(f"{n} {t}" for n, t in rows.dtypes) + ", cell int, home int"), "placed_vectors")
    held = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}
    parts = F.element_at(F.create_map(*[F.lit(x) for c, n in held.items() for x in (c, -(-n // block))]), F.col("cell"))
    turns = max(1, -(-asking // QUERIES))
    blocks = placed.select(F.col("row").alias("place"), F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.col("cell").alias("in"),
                           F.pmod(F.xxhash64("row"), parts).cast("int").alias("of"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("at"))

    def look(asked: DataFrame) -> DataFrame:
        """Best of each block for each query; ``asked`` has ``cells`` and ``bound``."""
        asked = (asked.select("row", "vec_id", "embedding", "bound", F.explode("cells").alias("cell"))
                 .where(F.col("cell").isin([*held]))
                 .select("*", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))).alias("part"),
                         F.pmod(F.hash("row"), F.lit(turns)).cast("int").alias("turn")))

        def run(q: pa.Table, v: pa.Table) -> pa.Table:
            asker, place, scores = np.zeros((3, 0), np.int64)
            if len(q) and len(v):
                v = v.sort_by([("id", "ascending"), ("place", "ascending")])
                query, data = matrix(q["embedding"], size), matrix(v["vector"], size)
                best = search(query, projected(query, True), q["row"].to_numpy(), q["bound"].to_numpy(), data, projected(data, False),
                              v["place"].to_numpy(), k, radius, limit)
                asker, nth = np.nonzero(best >= 0)
                place = best[asker, nth]
                scores = (data[place] * query[asker]).sum(axis=1)
            return pa.table([q["row"].take(pa.array(asker)), q["vec_id"].take(pa.array(asker)), v["id"].take(pa.array(place)),
                             pa.array(scores, pa.float64())], ["row", "query_id", "vec_id", "score"])

        return (asked.groupBy("cell", "part", "turn").cogroup(blocks.groupBy("in", "of", "at"))
                .applyInArrow(run, "row bigint, query_id bigint, vec_id bigint, score double"))

    asks = placed.where("asks")
    first = settle(look(asks.select("row", "vec_id", "embedding", F.lit(float("inf")).alias("bound"), F.array("home").alias("cells"))), "home_cell")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    last = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("row", "score")

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = matrix(batch["embedding"], size)
            worst = batch["score"].to_numpy(zero_copy_only=False).astype(float)
            bound = np.where(np.isnan(worst), np.inf, np.maximum(0, (data * data).sum(axis=1) + radius - 2 * worst))
            open_ = box_distances(projected(data, True), boxes) <= limit * bound[:, None] + 1e-9 * radius
            open_[np.arange(len(data)), batch["home"].to_numpy()] = False
            cells = pa.array([np.flatnonzero(x).tolist() for x in open_], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["vec_id"], batch["embedding"], pa.array(bound), cells],
                                             ["row", "vec_id", "embedding", "bound", "cells"])

    onward = (asks.join(last, "row", "left").select("row", "vec_id", "embedding", "home", "score")
              .mapInArrow(reach, f"row bigint, vec_id bigint, embedding {dict(asks.dtypes)['embedding']}, bound double, cells array<int>"))
    return (first.unionByName(look(onward)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
