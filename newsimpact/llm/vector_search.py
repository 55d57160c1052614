"""Exact search for the vectors with the highest inner products, by pivot-table elimination.

The distances of all vectors to a few pivots are kept in a table. For a vector x and a query q the
largest difference of their distances to a pivot is a lower bound of the distance between them, and
as 2 q.x = |q|^2 + |x|^2 - |q - x|^2 that gives an upper bound of their product. Queries near the
same pivot are answered together: the vectors are taken in the order of the bounds that hold for all
of these queries, some at a time as one matrix product, until no bound reaches the scores found. On
vectors without any structure few are ruled out, and the search costs as much as a full one.

Products are exact and have to fit in 64 bits. Defined cases: a vector that is null or holds a null takes no
part; shorter vectors are continued with zeros; repeated rows are rows of their own, and a query is
compared with all rows but itself; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsimpact.llm.blocks import FOUND, Best, block_count, meet, top

PIVOTS = 32
# Vectors from which the pivots are chosen. The choice affects only the speed.
SAMPLE = 1024
# Components that a task holds at a time, and queries that are answered together.
CELLS = 1 << 24
TOGETHER = 256
TILE = 4096
# Rounding of distances, relative to the squares they come from.
SLACK = 1e-6


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.float64) -> np.ndarray:
    """Arrays of numbers as the rows of a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), kind)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the vectors, each as far as possible from those before."""
    chosen, gap = [], np.full(len(vectors), np.inf)
    while len(chosen) < n and gap.max(initial=0) > 0:
        chosen.append(vectors[gap.argmax()])
        gap = np.minimum(gap, ((vectors - chosen[-1]) ** 2).sum(axis=1))
    return np.reshape(chosen, (len(chosen), vectors.shape[1]))


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class Block:
    """Vectors of one block, in the order of their ids, with their pivot table."""

    def __init__(self, table: pa.Table, width: int, kind: type, pivots: np.ndarray):
        self.ids, self.row = table.column("id").combine_chunks(), table.column("row").to_numpy()
        vectors = matrix(table.column("vector"), width)
        self.squares, self.table = (vectors ** 2).sum(axis=1), distances(vectors, pivots)
        self.vectors = vectors if kind is np.float64 else matrix(table.column("vector"), width, kind)

    def search(self, row: np.ndarray, queries: np.ndarray, near: np.ndarray, k: int) -> Best:
        """``near``: distances of the queries to the pivots."""
        gap = np.zeros(len(self.row))
        for own, low, high in zip(self.table.T, near.min(axis=0), near.max(axis=0)):
            np.maximum(gap, np.maximum(own - high, low - own), out=gap)
        both = (queries.astype(float) ** 2).sum(axis=1).max() + self.squares
        bound = (both - gap ** 2) / 2 + SLACK * both
        order = np.argsort(-bound)
        best, start, size = Best(len(row), k, np.iinfo(np.int64).min + 1), 0, 64
        while start < len(order):
            at = order[start:start + size]
            open_ = np.flatnonzero(best.least <= bound[at[0]])
            if not len(open_):
                break
            scores = (queries[open_] @ self.vectors[at].T).astype(np.int64)
            scores[row[open_, None] == self.row[at]] = np.iinfo(np.int64).min
            best.add(scores, at, open_)
            start, size = start + size, min(2 * size, TILE)
        return best


def highest_products(vectors: DataFrame, asks: Column, store: Callable[[DataFrame, str], DataFrame], k: int = 5,
                     key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with other rows of ``vectors``.

    ``vector`` is a column of integer arrays, and the rows for which ``asks`` holds are the queries.
    Returns ``ask`` (a number for each query row), ``ask_id``, ``rank`` from 1, ``id`` and ``score``;
    equal scores are ranked by ascending key. ``store(df, name)`` writes a table that several steps read.
    """
    rows = store(vectors.where(F.forall(vector, lambda x: x.isNotNull())).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
        F.col(vector).cast("array<long>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("query")), "search_vectors")
    size = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))).first()
    width, largest = size[1] or 0, size[2] or 0
    # No partial sum of a product exceeds the largest square.
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").toArrow()
    pivots = far_apart(matrix(sample.column(0), width), PIVOTS)

    def prepare(table: pa.Table) -> Block:
        return Block(table, width, kind, pivots)

    def with_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = distances(matrix(batch.column("vector"), width), pivots)
            place = near.argmin(axis=1) if len(pivots) else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place.astype(np.int32))],
                                             names=[*batch.schema.names, "pivot"])

    def answer(block: Block, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            queries = matrix(part.column("vector"), width, kind)
            near = distances(queries.astype(float), pivots)
            yield block.search(part.column("row").to_numpy(), queries, near, k).rows(part, block.ids)

    asked = rows.where("query").drop("query")
    id_type = rows.schema["id"].dataType.simpleString()
    asked = asked.mapInArrow(with_pivot, f"row long, id {id_type}, vector array<long>, pivot int")
    rows = rows.drop("query").withColumn("pivot", F.lit(0))
    blocks = block_count(rows, size[0] * width, CELLS)
    return top(meet(rows, asked, blocks, ["pivot", "id"], prepare, answer, FOUND.format(id_type)), k)
