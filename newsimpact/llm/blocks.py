"""Show a stated set of queries every row of a table, and keep the best rows of each.

Rows are dealt over blocks by hash, so that blocks are of one size whatever the rows hold. Every
query goes to every block and passes by it in a stream: a task holds one block and a few queries
at a time. Neither rows nor queries go through the driver, and a lost executor costs its blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "ask long, ask_id {0}, id {0}, score long"


def block_count(rows: DataFrame, cells: int, most: int) -> int:
    """Blocks of up to ``most`` cells each, and enough of them to keep all cores busy."""
    return max(4 * rows.sparkSession.sparkContext.defaultParallelism, -(-cells // most))


def meet(rows: DataFrame, queries: DataFrame, blocks: int, order: list[str], prepare: Callable[[pa.Table], object],
         answer: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``answer(prepare(block), some queries)`` for every block of ``rows`` and all ``queries``.

    Both tables have the same columns; ``row`` holds a number of its own for each row. The rows of
    a block and the queries come in the given ``order``.
    """
    dealt = rows.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"), "*")
    copies = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"), "*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, prepared = None, [], None
        for batch in batches:
            side = np.stack((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            borders = np.flatnonzero((side[:, 1:] != side[:, :-1]).any(axis=0)) + 1
            for start, end in pairwise([0, *borders.tolist(), batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if side[0, start] != at:
                    at, held, prepared = side[0, start], [], None
                if not side[1, start]:
                    held.append(part)
                    continue
                if held:
                    prepared, held = prepare(pa.Table.from_batches(held)), []
                if prepared is not None:
                    yield from answer(prepared, part)

    return dealt.unionByName(copies).repartition(blocks, "block") \
        .sortWithinPartitions("block", "asks", *order).mapInArrow(run, schema)


class Best:
    """The ``k`` highest scores of each query so far; of equal ones, those with the least places."""

    def __init__(self, queries: int, k: int, least: int):
        self.k, self.ask = k, np.zeros(0, np.int64)
        self.score, self.place = np.zeros(0, np.int64), np.zeros(0, np.int64)
        #: What a score has to reach to be among the best.
        self.least = np.full(queries, least, np.int64)

    def add(self, scores: np.ndarray, places: np.ndarray, asks: np.ndarray) -> None:
        """Scores of the queries ``asks`` (one a row) and the rows ``places`` (one a column)."""
        good = scores >= self.least[asks, None]
        ask, at = np.nonzero(good)
        if not len(ask):
            return
        ask = np.concatenate((self.ask, asks[ask]))
        score = np.concatenate((self.score, scores[good]))
        place = np.concatenate((self.place, places[at]))
        order = np.lexsort((place, -score, ask))
        ask, score, place = ask[order], score[order], place[order]
        nth = np.arange(len(ask)) - np.searchsorted(ask, ask)
        last = nth == self.k - 1
        self.least[ask[last]] = score[last]
        keep = nth < self.k
        self.ask, self.score, self.place = ask[keep], score[keep], place[keep]

    def rows(self, queries: pa.RecordBatch, ids: pa.Array) -> pa.RecordBatch:
        """As a batch with the columns of ``FOUND``."""
        return pa.RecordBatch.from_arrays(
            [queries.column("row").take(pa.array(self.ask)), queries.column("id").take(pa.array(self.ask)),
             ids.take(pa.array(self.place)), pa.array(self.score)], names=["ask", "ask_id", "id", "score"])


def top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all blocks for each query, ranked from 1; equal scores by ascending id."""
    best_first = Window.partitionBy("ask").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
