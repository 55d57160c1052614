"""Benchmark passages in documents, found by fingerprints of item-sized windows.

A window of a document is laid where an item would stand if a shingle that both have in common
stood at the same place in both; a window without a common shingle has no similarity at all. An item
that is similar enough holds at least one of the window's rarest shingles, as the others alone don't
weigh enough, so only the items listed under these are looked at, whatever the size of the benchmark.
Those whose SimHash differs from the window's in at most RADIUS bits are verified by the exact similarity
of their shingles: the weights of those in both over the weights of those in either, where a shingle that
n different texts of the benchmark share weighs 1 / n. A near copy of a text that the benchmark has in
many versions differs in shingles that outweigh the common ones, so all is done with equal weights
too, and the greater similarity counts.

The benchmark is held by every task in blocks of bounded size, so documents aren't shuffled.

Defined cases: null and empty texts have no passages; an item with fewer words than a shingle is
too short to tell and is never found; repeated items and rows give repeated findings once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsimpact.llm import hashing

WIDTH = 5
SIMILARITY = 0.8
# Two texts of that similarity differ in 10 of 64 bits on average and in more than 23 never in practice.
RADIUS = 23
# Characters of benchmark text that a task holds at a time.
BLOCK_CHARS = 8_000_000


def simhash(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The eight bytes of a fingerprint: each bit is the weighted majority of that bit."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits((weights @ bits) * 2 > weights.sum())


class Items:
    """Benchmark items with their shingles, where these stand, and fingerprints."""

    def __init__(self, texts: list[str], known: np.ndarray, shared: np.ndarray, width: int = WIDTH):
        """``known`` are the shingles, in order, that several texts share, and ``shared`` how many do."""
        self.width, self.sizes, self.sets = width, [], []
        places = []
        for k, text in enumerate(texts):
            words, _ = hashing.words([text.encode("utf-8", "surrogatepass")])
            found = hashing.windows(words, width)
            self.sizes.append(len(words))
            self.sets.append(np.unique(found))
            places.append((found, np.full(len(found), k), np.arange(len(found))))
        value, item, at = (np.concatenate(c) for c in zip(*places))
        order = np.argsort(value, kind="stable")
        self.value, self.item, self.at = value[order], item[order], at[order]
        self.known, self.weight = known, 1 / shared
        # Most shingles of a document are in no item; one look at this table tells.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.value >> np.uint64(42)] = True
        weights = [self.weights(s) for s in self.sets]
        self.totals = [w.sum() for w in weights]
        # Every item has a second fingerprint, with equal weights.
        self.prints = np.array([[simhash(s, w), simhash(s, np.ones(len(s)))] if len(s) else np.zeros((2, 8), np.uint8)
                                for s, w in zip(self.sets, weights)])

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weight[at], 1.0)

    def near(self, shingles: np.ndarray, weights: np.ndarray, least: float) -> np.ndarray:
        """Items that may have the similarity ``least`` and have a fingerprint within the radius."""
        low = np.searchsorted(self.value, shingles)
        n = np.searchsorted(self.value, shingles, "right") - low
        rarest = np.argsort(n, kind="stable")
        # Without the first of these shingles an item can't be similar enough, by either kind of weights.
        spare = (1 - least) + 1e-9
        missed = (np.cumsum(weights[rarest]) > spare * weights.sum()) & (np.arange(1, len(n) + 1) > spare * len(n))
        first = rarest[:np.argmax(missed) + 1] if missed.any() else rarest
        items = np.unique(np.concatenate([self.item[low[k]:low[k] + n[k]] for k in first]))
        if not len(items):
            return items
        prints = np.stack([simhash(shingles, weights), simhash(shingles, np.ones(len(weights)))])
        differ = np.bitwise_count(self.prints[items][:, :, None] ^ prints).sum(axis=-1)
        return items[(differ <= RADIUS).any(axis=(1, 2))]

    def find(self, words: np.ndarray, counts: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, item, first word, words and similarity of passages in texts of hashed words."""
        shingles = hashing.windows(words, self.width)
        hits = np.flatnonzero(self.seen[shingles >> np.uint64(42)])
        low, high = np.searchsorted(self.value, shingles[hits]), np.searchsorted(self.value, shingles[hits], "right")
        n = high - low
        at = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        ends = np.cumsum(counts)
        where = np.repeat(hits, n)
        text = np.searchsorted(ends, where, "right")
        size = np.array(self.sizes, np.int64)[self.item[at]]
        start = np.maximum(where - self.at[at], (ends - counts)[text])
        spans = np.unique(np.stack((text, start, np.minimum(start + size, ends[text]))), axis=1).T
        for text, start, end in spans.tolist():
            if end - start < self.width:
                continue
            own = np.unique(shingles[start:end - self.width + 1])
            weights = self.weights(own)
            total = weights.sum()
            for item in self.near(own, weights, least).tolist():
                common = np.isin(own, self.sets[item], assume_unique=True)
                both, n = weights[common].sum(), common.sum()
                similarity = max(both / (total + self.totals[item] - both), n / (len(own) + len(self.sets[item]) - n))
                if similarity >= least:
                    yield text, item, start - int(ends[text] - counts[text]), end - start, similarity


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``key``, ``item``, ``first_word``, ``n_words`` and ``similarity`` of benchmark passages in
    ``docs``: the most similar place for each document and item."""
    rows = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = source.schema["key"].dataType.simpleString(), rows.schema["item"].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, first_word long, n_words long, similarity double"
    blocks = -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    shared = rows.select("text").distinct().mapInArrow(_shingles, "shingle long") \
        .groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").persist()
    found = []
    for k in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        part = block.collect()
        if any(len(r.text.split()) >= WIDTH for r in part):
            # A task holds the counts of its own block's shingles only.
            own = shared if blocks == 1 else shared.join(
                block.select("text").mapInArrow(_shingles, "shingle long"), "shingle", "left_semi")
            counts = own.toArrow()
            known, n = counts["shingle"].to_numpy().view(np.uint64), counts["n"].to_numpy()
            order = np.argsort(known)
            found.append(source.mapInArrow(
                _search([r.item for r in part], [r.text for r in part], known[order], n[order], least, docs), schema))
    shared.unpersist()
    if not found:
        return docs.sparkSession.createDataFrame([], schema).withColumnsRenamed({"key": key, "item": item})
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word")))
    return reduce(DataFrame.unionByName, found).groupBy("key", "item").agg(best.alias("best")) \
        .select(F.col("key").alias(key), F.col("item").alias(item), "best.*")


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text."""
    for batch in batches:
        for text in batch.column(0).to_pylist():
            words, _ = hashing.words([text.encode("utf-8", "surrogatepass")])
            found = np.unique(hashing.windows(words, WIDTH)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found)], names=["shingle"])


def _search(names: list, texts: list[str], known: np.ndarray, shared: np.ndarray, least: float, docs: DataFrame):
    held = docs.sparkSession.sparkContext.broadcast((names, texts, known, shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, known, shared = held.value
        items = Items(texts, known, shared)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, group in hashing.batches(batch.column(1).to_pylist()):
                rows = [(keys[first + k], names[item], *rest) for k, item, *rest in items.find(*hashing.words(group), least)]
                if rows:
                    key, item, start, size, similarity = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key, batch.schema.field(0).type), pa.array(item), pa.array(start, pa.int64()),
                         pa.array(size, pa.int64()), pa.array(similarity, pa.float64())],
                        names=["key", "item", "first_word", "n_words", "similarity"])

    return run
