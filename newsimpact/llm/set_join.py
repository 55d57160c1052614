"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Documents with the same set of shingles are one class, and classes are joined. Similar sets have
similar sizes, so classes are compared within bands of size. For each band the universe of
shingles is cut into segments by hash. Two similar sets differ in at most H shingles, so with H + 1
segments or more, at least one holds the same shingles in both: that segment's content is a key
under which both are found. Small sets have only a few shingles in a segment and would meet by
chance, so they are cut into half as many segments and also indexed without each one of their
shingles (one-deletion neighbourhoods), as one of these segments differs in one shingle at most.

Some contents are common: an empty segment, or one that lies within a passage that many documents
share. Bands of large sets therefore get a few segments to spare. A pair then has more keys in
common than there are spare segments, so each class can do without that many of its most common
keys. Most classes have no common key left then; those that have are members of large groups of
near copies. They are compared with one member of each group first, then only with members of
components that they aren't connected with. No candidate is ever dropped unchecked.

Every candidate pair is verified: first by sketches, which tell how many shingles it can have in common
at most, and then, if these are enough, on the whole sets. Defined cases: a text with fewer words than a
shingle has one shingle of all of them; one without words, or null, has none and is linked with
nothing; rows with the same text are in one component, whatever their keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsimpact.llm import hashing
from newsimpact.llm.components import components
from newsimpact.sources.tables import bounded_broadcast

# Keys shared by up to this many classes are expanded into pairs at once.
GROUP = 32
# Sets that may differ in up to this many shingles use one-deletion neighbourhoods.
FEW = 3
LABELS = 160
# 64-bit words of a sketch.
SKETCH = 32
# Shingles of sets that are compared with all members of large groups at a time.
BLOCK = 1 << 20


class Bands:
    """Bands of set sizes for a similarity of ``percent``, and how each is cut into segments."""

    def __init__(self, percent: int):
        low, high, at = [], [], 1
        while at < 1 << 40 and len(low) < LABELS:
            low.append(at)
            high.append(at * 100 // percent)
            at = high[-1] + 1
        self.percent, self.low, self.high = percent, np.array(low), np.array(high)
        # Most shingles in which two similar sets of the band, or of it and the one below, differ.
        self.differ = 2 * self.high * (100 - percent) // (100 + percent)
        self.deletes = (self.differ > 0) & (self.differ <= FEW)
        self.spare = np.where(self.differ > FEW, self.differ // 10 + 2, 0)
        self.segments = np.where(self.deletes, self.differ // 2 + 1, self.differ + 1 + self.spare)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.high, sizes)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _classes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashing.mix(shingles), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return hashing.mix((total[ends] - total[ends - sizes]) ^ sizes.astype(np.uint64))


def keys(shingles: np.ndarray, sizes: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sets, and the number of the set that each belongs to. ``shingles`` are sorted
    within each set. The band stands in a key's lowest eight bits."""
    first = np.cumsum(sizes) - sizes
    own = bands.of(sizes)
    found, owners = [], []
    for above in (0, 1):
        band = own + above
        use = (sizes > 0) & (bands.differ[band] > 0) & (sizes * 100 >= bands.low[band] * bands.percent)
        chosen = np.flatnonzero(use)
        if not len(chosen):
            continue
        n, band = sizes[chosen], band[chosen]
        m = bands.segments[band]
        tokens = np.repeat(first[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        values, owner = shingles[tokens], np.repeat(np.arange(len(chosen)), n)
        # Sorted shingles fall into ascending segments, so each segment is one stretch of them.
        segment = (np.cumsum(m) - m)[owner] + ((values >> np.uint64(32)) * m[owner].astype(np.uint64)
                                               >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(segment, minlength=m.sum())
        ends = np.cumsum(counts)
        mixed = hashing.mix(values + np.uint64(1))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)))
        of = np.repeat(np.arange(len(chosen)), m)
        place = (np.arange(len(of)) - (np.cumsum(m) - m)[of]) * 256 + band[of]
        salt = hashing.mix(place.astype(np.uint64) + np.uint64(1))
        content = total[ends] - total[ends - counts]
        for value, where in ((content, np.arange(len(of))), (content[segment] - mixed, segment)):
            if where is segment:
                near = bands.deletes[band[owner]]
                value, where = value[near], where[near]
            key = hashing.mix(value + salt[where])
            found.append((key & ~np.uint64(255)) | band[of[where]].astype(np.uint64))
            owners.append(chosen[of[where]])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def sketches(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bit for each shingle of a set, by hash, as rows of SKETCH words; and how many shingles more than
    bits each set has. ``shingles`` are sorted within each set, so those of a word stand together."""
    bit = shingles >> np.uint64(64 - (64 * SKETCH - 1).bit_length())
    word = np.repeat(np.arange(len(sizes)) * SKETCH, sizes) + (bit >> np.uint64(6)).astype(np.int64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    rows = np.zeros(len(sizes) * SKETCH, np.uint64)
    if len(starts):
        rows[word[starts]] = np.bitwise_or.reduceat(np.uint64(1) << (bit & np.uint64(63)), starts)
    rows = rows.reshape(-1, SKETCH)
    return rows, sizes - np.bitwise_count(rows).sum(axis=1, dtype=np.int64)


def _per_batch(docs: DataFrame, width: int, rows: Callable, schema: str) -> DataFrame:
    """``rows(first columns, shingles, sizes)`` for groups of texts; the text is the last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in hashing.batches(batch.column(batch.num_columns - 1).to_pylist()):
                shingles, sizes = hashing.shingles(group, width)
                part = batch.slice(first, len(group))
                yield from rows(part.columns[:-1], shingles, sizes)

    return docs.mapInArrow(run, schema)


def _candidates(keyed: DataFrame) -> DataFrame:
    """Pairs of classes with a key in common, and the rows of keys that over GROUP classes share.

    Columns ``a``, ``b``, ``band`` and ``common``: a pair for each of its keys, or a common key and
    one of its classes. Rows arrive sorted by key, and no more than GROUP rows of a key are held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        common = None  # the key at hand, once it is known to be common

        def done(key: np.ndarray, node: np.ndarray) -> Iterator[pa.RecordBatch]:
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            group = np.cumsum(new) - 1
            size = np.bincount(group)[group] if len(key) else group
            many = (size > GROUP) | (key == common if common is not None else False)
            a, b, band = [key[many]], [node[many]], [key[many] & 255]
            key, node, size = key[~many], node[~many], size[~many]
            for gap in range(1, int(size.max(initial=1))):
                same = np.flatnonzero(key[gap:] == key[:-gap])
                a.append(node[same])
                b.append(node[same + gap])
                band.append(key[same] & 255)
            flags = np.repeat([True, False], [len(a[0]), sum(map(len, a[1:]))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(a)), pa.array(np.concatenate(b)),
                 pa.array(np.concatenate(band).astype(np.int16)), pa.array(flags)], names=["a", "b", "band", "common"])

        for batch in batches:
            key = np.concatenate((key, batch.column(0).to_numpy()))
            node = np.concatenate((node, batch.column(1).to_numpy()))
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
            key, node = key[new], node[new]
            if not len(key):
                continue
            # The last key may go on in the next batch; it waits unless it is known to be common.
            at = int(np.searchsorted(key, key[-1]))
            waits = len(key) - at <= GROUP and key[-1] != common
            cut = at if waits else len(key)
            yield from done(key[:cut], node[:cut])
            if not waits:
                common = key[-1]
            key, node = key[cut:], node[cut:]
        yield from done(key, node)

    return keyed.repartition("key").sortWithinPartitions("key", "node") \
        .mapInArrow(run, "a long, b long, band short, common boolean")


def _blocks(queries: DataFrame, sets: DataFrame, percent: int) -> Iterator[DataFrame]:
    """``queries`` in blocks of about BLOCK shingles, without those that can't be similar to any.

    A set has no partner among ``sets`` if too many of its shingles occur in no other set.
    """
    alone = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").count()
    size = F.size("shingles")
    able = queries.join(alone, "node", "left").where(
        (size - F.coalesce("count", F.lit(0))) * 100 >= size * percent).select("node", "shingles")
    count = -(-(able.agg(F.sum(F.size("shingles"))).first()[0] or 0) // BLOCK)
    for k in range(count):
        yield able.where(F.pmod(F.xxhash64("node"), F.lit(count)) == k)


def _against(block: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of a ``block``, which is small enough for every task, and ``sets``."""
    rows = block.toArrow()
    lists = rows.column("shingles").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values, nodes = lists.flatten().to_numpy(), rows.column("node").to_numpy()
    order = np.argsort(values, kind="stable")
    held = sets.sparkSession.sparkContext.broadcast(
        (values[order], np.repeat(np.arange(len(sizes)), sizes)[order], sizes, nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, owner, sizes, nodes = held.value
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for node, shingles in zip(batch.column(0).to_numpy(), batch.column(1)):
                own = shingles.values.to_numpy()
                low, high = np.searchsorted(values, own), np.searchsorted(values, own, "right")
                n = high - low
                at = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
                shared = np.bincount(owner[at], minlength=len(sizes))
                near = nodes[(shared * (100 + percent) >= (sizes + len(own)) * percent) & (nodes != node)]
                a.append(np.minimum(near, node))
                b.append(np.maximum(near, node))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return sets.select("node", "shingles").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, store: Callable[[DataFrame, str], DataFrame], key: str = "doc_id",
                      text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Rows are linked when their shingles of ``width`` words have a Jaccard similarity of at least
    ``percent``; a component's id is the least key that is reachable by links. ``store(df, name)``
    writes a table that several steps read.
    """
    bands = Bands(percent)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()

    def sized(columns, shingles, sizes):
        yield pa.RecordBatch.from_arrays(
            [columns[0], pa.array(_signed(_classes(shingles, sizes))), pa.array(sizes.astype(np.int64))],
            names=["key", "node", "n"])

    def keyed(columns, shingles, sizes):
        node = _signed(_classes(shingles, sizes))
        found, owner = keys(shingles, sizes, bands)
        for at in range(0, len(found), 1 << 19):
            part = slice(at, at + (1 << 19))
            yield pa.RecordBatch.from_arrays([pa.array(_signed(found[part])), pa.array(node[owner[part]])],
                                             names=["key", "node"])

    members = store(_per_batch(docs, width, sized, f"key {kind}, node long, n long"), "set_classes")
    found = store(_candidates(_per_batch(docs.select("text"), width, keyed, "key long, node long")), "set_candidates")

    def sets_of(nodes: DataFrame, name: str) -> DataFrame:
        """The shingles of each class in ``nodes``, from one of its documents."""
        sizes = members.groupBy("node").agg(F.min(F.struct("key")).alias("first"))
        chosen = store(sizes.join(nodes, "node").select(F.col("first.key").alias("chosen")).distinct(), f"{name}_chosen")
        texts = docs.join(bounded_broadcast(chosen), F.col("key").eqNullSafe(F.col("chosen")), "left_semi").select("text")

        def whole(_, shingles, sizes):
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(_signed(shingles)))
            rows, more = sketches(shingles, sizes)
            words = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * SKETCH, pa.int32()), pa.array(_signed(rows.ravel())))
            yield pa.RecordBatch.from_arrays([pa.array(_signed(_classes(shingles, sizes))), values, words, pa.array(more)],
                                             names=["node", "shingles", "sketch", "more"])

        # Rows with equal keys can hold other texts, so classes are matched once more.
        return store(_per_batch(texts, width, whole, "node long, shingles array<long>, sketch array<long>, more long")
                     .join(nodes, "node", "left_semi").dropDuplicates(["node"]), f"{name}_sets")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs, of classes ``a`` and ``b``, that are similar."""
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "set_pairs")
        brief = [sets.select(F.col("node").alias(n), F.size("shingles").alias(f"n_{n}"), F.col("sketch").alias(f"s_{n}"),
                             F.col("more").alias(f"more_{n}")) for n in ("a", "b")]
        common = F.aggregate(F.zip_with("s_a", "s_b", lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0), lambda n, x: n + x)
        most = common + F.least("more_a", "more_b")
        pairs = pairs.join(brief[0], "a").join(brief[1], "b") \
            .where(most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b")
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a") \
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        shared = F.size(F.array_intersect("x", "y"))
        return store(both.where(shared * (100 + percent) >= (F.size("x") + F.size("y")) * percent)
                     .select("a", "b"), "set_links")

    # Similar sets have more keys in common than their band has segments to spare; some of these
    # may be common ones, of which a pair shares no more than either class has.
    spare = F.get(F.array(*[F.lit(int(x)) for x in bands.spare]), F.col("band").cast("int"))
    common = found.where("common").select(F.col("a").alias("key"), F.col("b").alias("node"), "band")
    held = common.groupBy(F.col("node").alias("a"), "band").agg(F.count("*").alias("held"))
    pairs = found.where("not common").groupBy("a", "b", "band").agg(F.count("*").alias("shared")) \
        .join(held, ["a", "band"], "left").where(F.col("shared") + F.coalesce("held", F.lit(0)) > spare)

    # A pair that shares only common keys still shares one when each class drops as many of its
    # most common ones as there are segments to spare.
    by_size = Window.partitionBy("node", "band").orderBy(F.desc("size"), "key")
    common = common.join(common.groupBy("key").agg(F.count("*").alias("size")), "key") \
        .withColumn("place", F.row_number().over(by_size))
    common = store(common.where(F.col("place") > spare).select("key", "node"), "set_common")

    stars = common.join(common.groupBy("key").agg(F.min("node").alias("pivot")), "key") \
        .select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    pairs = pairs.select("a", "b").unionByName(stars).where("a != b").distinct()
    links = verified(store(pairs, "set_pairs"))
    linked = components(links, lambda df: store(df, "set_components"))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))

    # Members outside the main component of a group are compared with all crowded classes.
    spread = placed(common)
    main = spread.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    rest = store(spread.join(main.where("parts > 1"), "key").where("component != main")
                 .select("node").distinct(), "set_rest")
    if not rest.isEmpty():
        crowded = sets_of(common.select("node").distinct(), "set_crowded")
        more = [_against(block, crowded, percent) for block in _blocks(crowded.join(rest, "node", "left_semi"), crowded, percent)]
        links = store(reduce(DataFrame.unionByName, more, links), "set_links")
        linked = components(links, lambda df: store(df, "set_components"))

    every = placed(members)
    least = every.where("n > 0").groupBy("component").agg(F.min("key").alias("least"))
    return every.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))
