"""Exact top-k search by inner product with a pivot-distance index.

Every vector belongs to its nearest pivot and is sorted by its distance from it, so a run of
neighbours forms an annulus.  A query's distance from the pivot then bounds how near any
vector of an annulus can be (triangle inequality).

Inner products become distances by one more coordinate that brings all indexed vectors to
the same length: the nearest vector is then the one with the largest product.

A first pass packs the annuli and searches each query's own one, which gives it a k-th best
score to beat.  A second pass visits the other annuli, and skips all whose bound can't reach
that score.  The result is exact whatever the pivots are; they only decide what is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Pivots are this many vectors, the first in hash order.
PIVOTS = 32
#: Vectors of an annulus, and queries that visit it together.
ANNULUS = 4096
QUERIES = 512


def whole_components(vector: str, scale: int) -> Column:
    """Each component x as floor(scale * x); null where a component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, ties to smaller ids; -inf takes no part."""
    usable = np.flatnonzero(scores > -np.inf)
    if len(usable) > k:
        usable = usable[scores[usable] >= np.partition(scores[usable], len(usable) - k)[len(usable) - k]]
    return usable[np.lexsort((ids[usable], -scores[usable]))][:k]


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """The ``k`` highest inner products of each row for which ``is_query`` holds with all
    other rows: query_id, rank from 1, the other row's key, and the score.

    Components count as floor(scale * x), so scores are whole numbers, and exact below 2**53.
    Rows whose vector is null, empty, of another length than most, or has a null or
    non-finite component take no part, nor do null keys.  Ties go to the smaller key.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
        whole_components(vector, scale).alias("v"),
    ).where("id is not null and size(v) > 0")
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    shape = rows.agg(F.mode(F.size("v"), True).alias("size"), F.max(norm).alias("most")).first()
    if shape["size"] is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score long")
    size, most = shape["size"], shape["most"]
    rows = rows.where(F.size("v") == size)
    chosen = np.array([r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()], float)
    pivots = np.column_stack([chosen, np.sqrt(np.maximum(most - (chosen**2).sum(axis=1), 0))])

    def distances(v: np.ndarray, last: np.ndarray) -> np.ndarray:
        """From each vector, with its last coordinate, to every pivot."""
        square = (v**2).sum(axis=1) + last**2
        product = v @ pivots[:, :-1].T + np.outer(last, pivots[:, -1])
        return np.sqrt(np.maximum(square[:, None] + (pivots**2).sum(axis=1) - 2 * product, 0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["v"], size)
            far = distances(v, np.sqrt(np.maximum(most - (v**2).sum(axis=1), 0)))
            nearest = far.argmin(axis=1)
            yield pa.RecordBatch.from_pydict(
                {
                    "pivot": nearest.astype(np.int32),
                    "distance": far[np.arange(len(v)), nearest],
                    "id": batch["id"],
                    "query": batch["query"],
                    "v": batch["v"],
                }
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per annulus, with its queries' k-th best scores so far."""
        for batch in batches:
            pivot = batch["pivot"].to_numpy()
            for part in np.split(np.arange(len(pivot)), np.flatnonzero(np.diff(pivot)) + 1):
                for at in range(0, len(part), ANNULUS):
                    rows = batch.slice(part[at], min(ANNULUS, len(part) - at))
                    v, ids = _matrix(rows["v"], size), rows["id"].to_numpy()
                    asked = np.flatnonzero(rows["query"].to_numpy(zero_copy_only=False))
                    reach = []
                    for q in asked:
                        scores = np.where(ids == ids[q], -np.inf, v @ v[q])
                        best = _best(scores, ids, k)
                        reach.append(scores[best[-1]] if len(best) == k else -np.inf)
                    far = rows["distance"].to_numpy()
                    yield pa.RecordBatch.from_pylist(
                        [
                            dict(
                                pivot=int(pivot[part[at]]),
                                low=far.min(),
                                high=far.max(),
                                ids=ids.tobytes(),
                                vectors=v.tobytes(),
                                asked=ids[asked].tobytes(),
                                questions=v[asked].tobytes(),
                                reach=np.array(reach, float).tobytes(),
                            )
                        ],
                        schema=annulus,
                    )

    annulus = pa.schema(
        [("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64())]
        + [(name, pa.binary()) for name in ("ids", "vectors", "asked", "questions", "reach")]
    )
    assigned = rows.mapInArrow(assign, "pivot int, distance double, id long, query boolean, v array<bigint>")
    index = stored(
        assigned.repartitionByRange("pivot", "distance", "id")
        .sortWithinPartitions("pivot", "distance", "id")
        .mapInArrow(
            pack,
            "pivot int, low double, high double, ids binary, vectors binary, "
            "asked binary, questions binary, reach binary",
        ),
        "vector-annuli",
    )

    block = pa.schema(
        [("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64())]
        + [(name, pa.binary()) for name in ("asked", "questions", "rings")]
    )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries once per pivot, with the rings around it that it must visit."""
        for batch in batches:
            for row in batch.to_pylist():
                asked = np.frombuffer(row["asked"], np.int64)
                v = np.frombuffer(row["questions"]).reshape(-1, size)
                reach = np.frombuffer(row["reach"])
                for at in range(0, len(asked), QUERIES):
                    part = slice(at, at + QUERIES)
                    far = distances(v[part], np.zeros(len(v[part])))
                    # A vector with score s lies at this distance; nothing farther can matter.
                    square = (v[part] ** 2).sum(axis=1) + most - 2 * np.maximum(reach[part], -1e300)
                    radius = np.sqrt(np.maximum(square, 0)) * (1 + 1e-9) + 1e-6
                    yield pa.RecordBatch.from_pylist(
                        [
                            dict(
                                pivot=p,
                                near=(far[:, p] - radius).min(),
                                far=(far[:, p] + radius).max(),
                                asked=asked[part].tobytes(),
                                questions=v[part].tobytes(),
                                rings=np.stack([far[:, p] - radius, far[:, p] + radius]).tobytes(),
                            )
                            for p in range(len(pivots))
                        ],
                        schema=block,
                    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["asked"], np.int64)
                near, far = np.frombuffer(row["rings"]).reshape(2, -1)
                visit = np.flatnonzero((near <= row["high"]) & (far >= row["low"]))
                questions = np.frombuffer(row["questions"]).reshape(-1, size)[visit]
                scores = questions @ np.frombuffer(row["vectors"]).reshape(-1, size).T
                scores[asked[visit][:, None] == ids] = -np.inf
                for query, own in zip(asked[visit], scores):
                    best = _best(own, ids, k)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "query_id": np.full(len(best), query),
                            "id": ids[best],
                            "score": own[best].astype(np.int64),
                        }
                    )

    blocks = index.where("length(asked) > 0").select("asked", "questions", "reach").mapInArrow(
        spread, "pivot int, near double, far double, asked binary, questions binary, rings binary"
    )
    met = blocks.join(index.select("pivot", "low", "high", "ids", "vectors"), "pivot").where(
        "near <= high and far >= low"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        met.select("low", "high", "ids", "vectors", "asked", "questions", "rings")
        .mapInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
