"""Rank all documents for every item of a query set by the words they share.

A document's words raise its score by their weight, which falls with the number of documents that
hold them, times an impact that grows with their count and levels off, the earlier the shorter the
document. Scores of many items and documents are one matrix product: the items' weights over a tile
of their vocabulary, times the impacts of a tile of documents. Weights and impacts are whole
numbers, and a product is cut into narrower tiles until no sum in it can reach 2^53, so doubles
hold it exactly and equal scores are equal.

Words are runs of letters and digits of ASCII and of all other characters; A-Z count as lower case.
They are compared by 64-bit hashes. Defined cases: a null or empty text has no words, is found by
nothing and finds nothing; repeated rows are rows of their own; empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsimpact.llm import hashing
from newsimpact.llm.blocks import FOUND, Best, block_count, meet, top

# ASCII characters between words become spaces.
WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# An impact lies below this.
MOST = 1_000_000
# Words of the items up to which documents leave out all others at once.
KNOWN = 1 << 20
# Words of documents that a task holds at a time; items, words and documents of a tile.
CELLS = 1 << 22
ITEMS, TERMS, DOCS = 128, 4096, 512


def word_counts(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """``row``, ``id``, all words ``n``, and the distinct words ``terms`` with their counts ``amounts``.

    ``texts`` has columns row, id and text. ``known`` are the only words to list, sorted.
    """
    held = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value
        for batch in batches:
            for first, group in hashing.batches(batch.column("text").to_pylist()):
                terms, sizes = hashing.words([text.translate(WORDS_ONLY) for text in group])
                owner = np.repeat(np.arange(len(group)), sizes)
                if known is not None:
                    at = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
                    listed = known[at] == terms if len(known) else np.zeros(len(terms), bool)
                    terms, owner = terms[listed], owner[listed]
                order = np.lexsort((terms, owner))
                terms, owner = terms[order], owner[order]
                new = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])))[:len(terms)])
                amounts = np.diff(np.append(new, len(terms)))
                offsets = pa.array(np.searchsorted(owner[new], np.arange(len(group) + 1)), pa.int32())
                part = batch.slice(first, len(group))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), pa.array(sizes.astype(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(terms[new].view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(amounts))], names=["row", "id", "n", "terms", "amounts"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"row long, id {kind}, n long, terms array<long>, amounts array<long>")


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers, in doubles as far as these hold every sum exactly."""
    if weights.sum(axis=1).max(initial=0) * MOST < 1 << 53:
        return (weights.astype(float) @ impacts.astype(float)).astype(np.int64)
    if weights.shape[1] == 1:
        return weights * impacts
    half = weights.shape[1] // 2
    return exact_product(weights[:, :half], impacts[:half]) + exact_product(weights[:, half:], impacts[half:])


class Lists:
    """A column of arrays as one array and the row that each value belongs to."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        terms, amounts = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c
                          for c in (table.column("terms"), table.column("amounts")))
        sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
        self.terms, self.amounts = terms.flatten().to_numpy(), amounts.flatten().to_numpy()
        self.owner, self.ends = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(([0], np.cumsum(sizes)))


def dense(lists: Lists, part: slice, columns: np.ndarray, first_row: int, rows: int, first: int, width: int) -> np.ndarray:
    """The values of ``part`` as a matrix of some rows and of the columns ``first`` and on."""
    out, column = np.zeros((rows, width), np.int64), columns[part] - first
    inside = (column >= 0) & (column < width)
    out[lists.owner[part][inside] - first_row, column[inside]] = lists.amounts[part][inside]
    return out


def rank_documents(docs: DataFrame, items: DataFrame, store: Callable[[DataFrame, str], DataFrame], k: int = 10,
                   doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text", known: int = KNOWN) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every row of ``items``.

    Returns ``ask`` (a number for each item row), ``ask_id``, ``rank`` from 1, ``id`` and ``score``; equal
    scores are ranked by ascending document key. Keys of both tables are of one type.
    ``store(df, name)`` writes a table that several steps read.
    """
    def numbered(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))

    asked = store(word_counts(numbered(items, item_key)), "search_items")
    vocabulary = asked.select(F.explode("terms").alias("term")).distinct()
    few = vocabulary.limit(known + 1).toArrow().column(0).to_numpy()
    few = np.sort(few.view(np.uint64)) if len(few) <= known else None
    listed = store(word_counts(numbered(docs, doc_key), few), "search_documents")

    total = listed.where("n > 0").agg(F.count("*"), F.sum("n"), F.sum(F.size("terms"))).first()
    n_docs, n_words = total[0], total[1] or 1
    held_by = listed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(F.lit(1000.0) * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighted = asked.select("row", "id", F.explode(F.arrays_zip("terms", "amounts")).alias("t")) \
        .select("row", "id", F.col("t.terms").alias("term"), F.col("t.amounts").alias("amount")).join(held_by, "term") \
        .groupBy("row", "id").agg(F.sort_array(F.collect_list(F.struct("term", (F.col("amount") * weight).alias("amount")))).alias("t")) \
        .select("row", "id", F.lit(0).cast("long").alias("n"), F.col("t.term").alias("terms"), F.col("t.amount").alias("amounts"))

    def prepare(table: pa.Table) -> tuple[pa.Array, Lists]:
        lists = Lists(table)
        # Python's integers don't overflow, however long a text is.
        length = np.array([25 + 75 * n * n_docs // n_words for n in table.column("n").to_pylist()])
        count = lists.amounts
        lists.amounts = 1_000_000_000 * count // (1000 * count + 8 * length[lists.owner])
        return table.column("id").combine_chunks(), lists

    def answer(block: tuple[pa.Array, Lists], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, found = block
        for start in range(0, batch.num_rows, ITEMS):
            part = batch.slice(start, ITEMS)
            asked, best = Lists(part), Best(part.num_rows, k, 1)
            terms, columns = np.unique(asked.terms, return_inverse=True)
            place = np.minimum(np.searchsorted(terms, found.terms), len(terms) - 1)
            place[terms[place] != found.terms] = -1
            for doc in range(0, len(ids), DOCS):
                docs = min(DOCS, len(ids) - doc)
                own, scores = slice(found.ends[doc], found.ends[doc + docs]), 0
                for first in range(0, len(terms), TERMS):
                    width = min(TERMS, len(terms) - first)
                    weights = dense(asked, slice(None), columns, 0, part.num_rows, first, width)
                    scores = scores + exact_product(weights, dense(found, own, place, doc, docs, first, width).T)
                best.add(scores, np.arange(doc, doc + docs), np.arange(part.num_rows))
            yield best.rows(part, ids)

    blocks = block_count(listed, total[2] or 0, CELLS)
    kind = listed.schema["id"].dataType.simpleString()
    return top(meet(listed.where(F.size("terms") > 0), weighted, blocks, ["id"], prepare, answer, FOUND.format(kind)), k)
