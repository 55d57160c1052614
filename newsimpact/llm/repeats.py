"""Removing long strings that occur more than once in a corpus, exactly and to the byte.

A suffix array over all text would be far larger than the text, so only suffixes at anchors are
kept: in every window of ``length`` bytes, the ``GRAM`` bytes with the least hash are its anchor.
Equal windows have equal anchors, so all occurrences of a repeated string meet at one of them. The
windows of a text that share an anchor form a segment; equal segments are counted, not compared.

Where different segments share an anchor, the suffixes from the anchor on are sorted. A stack scan
over the common prefixes of neighbours yields their common-prefix intervals, which are the
repeated strings to the right. Within an interval, sorting what stands before the anchor shows how
far which members extend to the left: where they part, a repeat is maximal, and its group holds
all its occurrences, not just neighbours. An anchor with very many different segments isn't sorted
in one task; each of its windows is counted on its own.

Defined cases: a null or empty text, or one shorter than ``length``, has no repeats; of repeated
rows all copies are removed, like any other repeated text; matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsimpact.llm import hashing
from newsimpact.sources.tables import bounded_broadcast

LENGTH = 200
GRAM = 64
# More different segments than this at one anchor aren't sorted in one task.
MANY = 20_000


def segments(group: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, number of windows, bytes from there to
    the anchor, hash of the anchor, hash of the whole run."""
    data = np.frombuffer(b"".join(group), np.uint8)
    sizes = np.array([len(g) for g in group])
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    total, inverse = hashing.sums(data), hashing.powers(hashing.INVERSE, len(data) + 1)
    grams = hashing.mix((total[GRAM:] - total[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    # The least hash with its place; among equal hashes the first wins in every copy.
    least = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(group)), sizes)[:len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= ends[text])
    anchor, text = anchor[inside], text[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(inside)))
    start, text, anchor = inside[first], text[first], anchor[first]
    content = hashing.mix((total[start + count - 1 + length] - total[start]) * inverse[start] + count.astype(np.uint64))
    return text, start - (ends - sizes)[text], count, anchor - start, grams[anchor], content


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals (length, first, last) of a suffix array, inner ones first.

    ``prefixes[k]`` is the common prefix of suffixes k and k + 1.
    """
    stack = [(0, 0)]
    for k, prefix in enumerate([*prefixes, 0]):
        first = k
        while stack[-1][0] > prefix:
            length, first = stack.pop()
            yield length, first, k
        if stack[-1][0] < prefix:
            stack.append((prefix, first))


def repeats(members: list[tuple[bytes, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats of at least ``length`` bytes around the anchor that all members share.

    ``members`` hold what stands before the anchor, reversed, and what follows from it on. Yields
    member, bytes before and bytes from the anchor on, once for each repeat that it is part of.
    """
    order = sorted(range(len(members)), key=lambda k: members[k][1])
    prefixes = [common_prefix(members[a][1], members[b][1]) for a, b in zip(order, order[1:])]
    for right, first, last in intervals(prefixes):
        inside = sorted(order[first:last + 1], key=lambda k: members[k][0])
        left = [-1, *(common_prefix(members[a][0], members[b][0]) for a, b in zip(inside, inside[1:])), -1]
        for k, member in enumerate(inside):
            if (most := max(left[k], left[k + 1])) >= 0 and most + right >= length:
                yield member, most, right


def find_repeats(docs: DataFrame, store: Callable[[DataFrame, str], DataFrame], length: int = LENGTH) -> DataFrame:
    """``id``, ``start`` and ``end`` of repeated strings in the texts of ``docs`` (``id``, ``text``).

    Every byte that a repeated string of ``length`` bytes covers lies in one of the spans, which may
    overlap. ``store(df, name)`` writes a table that several steps read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, group in hashing.batches(batch.column(1).to_pylist()):
                text, start, count, ahead, anchor, content = segments(group, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[at + text]),
                     pa.array(start), pa.array(count.astype(np.int32)), pa.array(ahead.astype(np.int32))],
                    names=["anchor", "content", "id", "start", "count", "ahead"])

    found = docs.mapInArrow(cut, "anchor long, content long, id long, start long, count int, ahead int")
    places = store(found.repartition("anchor")
                   .withColumn("equal", F.count("*").over(Window.partitionBy("anchor", "content")))
                   .withColumn("all", F.count("*").over(Window.partitionBy("anchor")))
                   .where("all > 1"), "repeat_places")
    mixed = places.where("all > equal")

    # One copy of each different segment, with its text, for the anchors that have several.
    copies = mixed.groupBy("anchor", "content").agg(
        F.min(F.struct("id", "start", "count", "ahead")).alias("of"), F.count("*").alias("equal"))
    many = copies.groupBy("anchor").count().where(F.col("count") > MANY).select("anchor", F.lit(True).alias("many"))
    copies = store(copies.join(many, "anchor", "left"), "repeat_copies")
    wanted = copies.groupBy(F.col("of.id").alias("id")).agg(
        F.collect_list(F.struct("anchor", "content", "equal", "of.start", "of.count", "of.ahead", "many")).alias("cuts"))
    texts = docs.join(bounded_broadcast(copies.select(F.col("of.id").alias("id")).distinct()), "id", "left_semi") \
        .dropDuplicates(["id"]).join(wanted, "id").select("text", "cuts")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                rows += [(c["anchor"], c["content"], c["equal"], c["ahead"], bool(c["many"]),
                          data[c["start"]:c["start"] + c["count"] - 1 + length]) for c in cuts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 6, kinds)],
                names=["anchor", "content", "equal", "ahead", "many", "text"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
    cuts = store(texts.mapInArrow(take, "anchor long, content long, equal long, ahead int, many boolean, text binary"),
                 "repeat_texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeats at each anchor; rows arrive sorted by anchor."""
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple] = []
        for anchor, group in groupby(rows, key=lambda r: r[0]):
            group = list(group)
            members = [(text[:ahead][::-1], text[ahead:ahead + length]) for _, _, ahead, text in group]
            out += [(anchor, group[k][1], group[k][2] - left, group[k][2] + right)
                    for k, left, right in repeats(members, length)]
            if len(out) > 50_000:
                yield spans(out)
                out = []
        yield spans(out)

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 4],
                                          names=["anchor", "content", "from", "to"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text, np.uint8)
                total, n = hashing.sums(data), len(data) - length + 1
                value = hashing.mix((total[length:] - total[:-length]) * hashing.powers(hashing.INVERSE, n)[:n])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(np.full(n, anchor)), pa.array(np.full(n, content)),
                     pa.array(np.arange(n))], names=["window", "anchor", "content", "from"])

    shape = "anchor long, content long, `from` long, `to` long"
    part = cuts.where("not many").select("anchor", "content", "ahead", "text") \
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, shape)
    if not many.isEmpty():
        each = store(cuts.where("many").select("anchor", "content", "text")
                     .mapInArrow(windows, "window long, anchor long, content long, `from` long"), "repeat_windows")
        again = each.groupBy("window").count().where("count > 1").select("window")
        part = part.unionByName(each.join(again, "window", "left_semi").select(
            "anchor", "content", "from", (F.col("from") + length).alias("to")))
    part = part.distinct()
    whole = places.where("equal > 1").select("id", "start", (F.col("start") + F.col("count") - 1 + length).alias("end"))
    edges = mixed.where("equal = 1").join(part, ["anchor", "content"]).select(
        "id", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    return whole.unionByName(edges)


def without_repeats(docs: DataFrame, store: Callable[[DataFrame, str], DataFrame], text: str = "text",
                    key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``key`` of every row with what is left of its text.

    Columns: ``kept`` (binary, UTF-8 unless a repeat ended within a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of stretches that were removed.
    """
    # Rows with equal ids have equal texts, so they share their spans.
    rows = docs.select(F.xxhash64(key, text).alias("id"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    spans = find_repeats(rows.select("id", "text"), store, length)
    by_row = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, stretches = [], [], []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                parts, at, gone, n = [], 0, 0, 0
                for span in spans or ():
                    start, end = span["start"], span["end"]
                    if start > at or n == 0:
                        parts.append(data[at:start])
                        n += 1
                        gone += end - start
                    elif end > at:
                        gone += end - at
                    at = max(at, end)
                kept.append(b"".join([*parts, data[at:]]))
                removed.append(gone)
                stretches.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array([len(k) + g for k, g in zip(kept, removed)], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(stretches, pa.int64())],
                names=["key", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.join(by_row, "id", "left").select("key", F.col("text").cast("binary").alias("text"), "spans") \
        .mapInArrow(remove, f"key {kind}, kept binary, n_bytes long, n_removed long, n_spans long") \
        .withColumnRenamed("key", key)
