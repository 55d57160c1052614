"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers encode the whole text. Where tokens of both start at the same byte, and each with a
space, the text is cut into windows; a window's alignment follows from its token ids alone, so it
is worked out once and remembered under them. Within a window, the places where tokens of both end cut
the tokens into groups, and every stretch between two ends links the two tokens that cover it.

Links are also counted over the whole corpus, which tells the usual partners of a token from chance
ones. Frequent links are looked up in a table of bounded size that every task gets; the rest are rare by
definition and are joined.

Defined cases: a text that is null or empty, or whose tokens don't spell it again, has no tokens;
repeated rows count as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsimpact.llm.subwords import byte_names

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern runs out of stack on much longer stretches of white space than this.
BLANK = re.compile(r"\s{1000}")
# Characters of the texts that are aligned together, and windows that are remembered.
CHARACTERS = 1 << 20
WINDOWS = 500_000
# Links in the table that every task gets.
FREQUENT = 1 << 20
# Stands between the ids of both tokenizers in a window's key.
BORDER = np.uint32(0xFFFFFFFF)


class ByteLevel:
    """A byte-level vocabulary file; ids are those of its own library, which is slower."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {token["id"] for token in vocabulary["added_tokens"]}
        value = {name: byte for byte, name in enumerate(byte_names())}
        self.bytes = {id_: bytes(map(value.__getitem__, token))
                      for token, id_ in vocabulary["model"]["vocab"].items() if id_ not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens={},
                                      mergeable_ranks={token: id_ for id_, token in self.bytes.items()})
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.slow.encode(" " + text, add_special_tokens=False).ids if BLANK.search(text)
                else self.fast.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A piece vocabulary with byte fallback, which puts a space before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = {k: bytes([int(self.model.id_to_piece(k)[3:5], 16)]) if self.model.is_byte(k)
                      else self.model.id_to_piece(k).replace("▁", " ").encode()
                      for k in range(self.model.get_piece_size())}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Side:
    """Lengths and first bytes of a tokenizer's tokens."""

    def __init__(self, tokenizer: ByteLevel | Pieces):
        self.tokenizer, n = tokenizer, max(tokenizer.bytes) + 1
        # Bytes merged from all bytes of a text always spell it again.
        self.lossless = isinstance(tokenizer, ByteLevel)
        self.token = [tokenizer.bytes.get(k, b"") for k in range(n)]
        self.length = np.array(list(map(len, self.token)))
        self.spaced = np.array([token.startswith(b" ") for token in self.token])


def flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """All values in a row, and where each list starts, with the end of the last."""
    ends = np.concatenate(([0], np.cumsum(list(map(len, lists)), dtype=np.int64)))
    return np.fromiter(chain.from_iterable(lists), np.int64, ends[-1]), ends


def interleaved(first_a: np.ndarray, first_b: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of A's and B's tokens when both are laid out group by group, A's first.

    ``first_a`` and ``first_b`` tell where each group starts, with the end of the last. ``gap`` places
    between the two are left free. Also returns where each group starts.
    """
    groups = np.arange(len(first_a)) * gap
    starts = first_a + first_b + groups
    a = np.arange(first_a[-1]) + np.repeat((first_b + groups)[:-1], np.diff(first_a))
    b = np.arange(first_b[-1]) + np.repeat(first_a[1:] + groups[:-1] + gap, np.diff(first_b))
    return a, b, starts


class Numbers(dict):
    """Numbers windows in the order in which they are first looked up; ``new`` lists those not yet aligned."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class Aligner:
    """Aligns texts and remembers windows."""

    def __init__(self, a: ByteLevel | Pieces, b: ByteLevel | Pieces):
        self.a, self.b = Side(a), Side(b)
        # Each id as text with what may follow it: a comma within a group, a bar after the last id of A, a
        # semicolon after the last of B.
        self.size = max(len(self.a.token), len(self.b.token))
        self.names = [f"{k}{mark}" for mark in ",|;" for k in range(self.size)]
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.text: list[str] = []
        self.groups: list[np.ndarray] = []
        self.links: list[np.ndarray] = []
        self.link_ends: list[np.ndarray] = [np.zeros(1, np.int64)]

    def learn(self, keys: list[bytes]) -> None:
        """Align windows that are new, all in one go."""
        ids = np.frombuffer(b"".join(keys), np.uint32)
        window = np.repeat(np.arange(len(keys)), np.array(list(map(len, keys))) // 4)
        border = ids == BORDER
        of_b = (np.cumsum(border) - window) > 0
        a, b = ids[~of_b].astype(np.int64), ids[of_b & ~border].astype(np.int64)
        window_a = window[~of_b]
        end_a, end_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        # Windows cover the same bytes on both sides, so ends in a row of windows can be compared.
        sides = np.zeros(end_a[-1] + 1, np.int8)
        sides[end_a] = 1
        sides[end_b] += 2
        ends = np.flatnonzero(sides)
        sides = sides[ends]
        # The token of each side that covers the bytes up to an end.
        at_a, at_b = np.cumsum(sides & 1) - (sides & 1), np.cumsum(sides >> 1) - (sides >> 1)
        both = sides == 3
        last_a, last_b = at_a[both], at_b[both]
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = self.size, 2 * self.size
        place_a, place_b, starts = interleaved(np.append(0, last_a + 1), np.append(0, last_b + 1), 0)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[place_a], codes[place_b] = a + mark_a, b + mark_b
        names = list(map(self.names.__getitem__, codes.tolist()))
        group_window = window_a[last_a]
        cuts = starts[np.searchsorted(group_window, np.arange(len(keys) + 1))].tolist()
        self.text.extend("".join(names[i:j])[:-1] for i, j in zip(cuts, cuts[1:]))
        self.groups.append(np.bincount(group_window, minlength=len(keys)))
        self.links.append(b[at_b] << 32 | a[at_a])
        self.link_ends.append(self.link_ends[-1][-1] + np.cumsum(np.bincount(window_a[at_a], minlength=len(keys))))

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Keys of all windows of texts whose tokens stand in a row, and the bytes before each."""
        start_a = np.cumsum(self.a.length[a]) - self.a.length[a]
        start_b = np.cumsum(self.b.length[b]) - self.b.length[b]
        spaced = np.zeros(int(start_a[-1]) + 1, np.int8)
        spaced[start_a[self.a.spaced[a]]] = 1
        inside = start_b[self.b.spaced[b]]
        inside = inside[inside < len(spaced)]
        spaced[inside] += 1
        first_a = np.flatnonzero(spaced[start_a] == 2)
        first_b = np.searchsorted(start_b, start_a[first_a])
        place_a, place_b, starts = interleaved(np.append(first_a, len(a)), np.append(first_b, len(b)), 1)
        row = np.full(len(a) + len(b) + len(first_a), BORDER)
        row[place_a], row[place_b] = a, b
        raw, cuts = row.tobytes(), (4 * starts).tolist()
        return list(map(raw.__getitem__, map(slice, cuts, cuts[1:]))), start_a[first_a]

    def __call__(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: tokens of A and B, groups, all groups written out, links and their counts."""
        data = [b" " + text.encode("utf-8", "surrogatepass") for text in texts]
        encoded = [side.tokenizer.encode(texts) for side in (self.a, self.b)]
        chosen = [k for k, text in enumerate(texts) if text and all(
            side.lossless or b"".join(map(side.token.__getitem__, ids[k])) == data[k]
            for side, ids in zip((self.a, self.b), encoded))]
        done: dict[int, tuple] = {}
        if chosen:
            (a, ends_a), (b, ends_b) = (flat([ids[k] for k in chosen]) for ids in encoded)
            keys, before = self.windows(a, b)
            if len(self.known) > WINDOWS:
                self.forget()
            at = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
            if self.known.new:
                self.learn(self.known.new)
                self.known.new = []
            groups, links, ends = np.concatenate(self.groups), np.concatenate(self.links), np.concatenate(self.link_ends)
            cuts = np.searchsorted(before, np.cumsum([0] + [len(data[k]) for k in chosen]))
            for n, k in enumerate(chosen):
                own = at[cuts[n]:cuts[n + 1]]
                sizes = ends[own + 1] - ends[own]
                place = np.repeat(ends[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                found, times = np.unique(links[place], return_counts=True)
                done[k] = (int(ends_a[n + 1] - ends_a[n]), int(ends_b[n + 1] - ends_b[n]), int(groups[own].sum()),
                           ";".join(map(self.text.__getitem__, own.tolist())), found, times)
        for k in range(len(texts)):
            yield done.get(k) or (0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))


@lru_cache(1)
def aligner(bytes_file: str, pieces_file: str) -> Aligner:
    """Kept by each Python worker, so that its next task need not load the vocabularies again."""
    return Aligner(ByteLevel(bytes_file), Pieces(pieces_file))


def align(docs: DataFrame, bytes_file: str, pieces_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of every text by two vocabulary files.

    Returns ``row`` (a number for each row), ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``
    (as ``a1,a2|b1;a3|b2,b3``), and the distinct ``links`` (``b << 32 | a``) with their ``times``.
    """
    kind = docs.schema[key].dataType.simpleString()
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(bytes_file, pieces_file)
        for batch in batches:
            texts = [text or "" for text in batch.column(2).to_pylist()]
            size = np.cumsum(list(map(len, texts))) // CHARACTERS
            for first, last in zip(starts := np.flatnonzero(np.diff(size, prepend=-1)), [*starts[1:], len(texts)]):
                n_a, n_b, groups, names, links, times = zip(*align(texts[first:last]))
                offsets = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                n_links = [a + b - g for a, b, g in zip(n_a, n_b, groups)]
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], *[pa.array(c, pa.int64()) for c in (n_a, n_b, groups, n_links)], pa.array(names, pa.string()),
                     *[pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c))) for c in (links, times)]],
                    names=["row", key, *numbers, "groups", "links", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), key, text)
    return rows.mapInArrow(run, f"row long, `{key}` {kind}, {', '.join(n + ' long' for n in numbers)}, "
                                "groups string, links array<long>, times array<long>")


def count_links(aligned: DataFrame, store: Callable[[DataFrame, str], DataFrame], frequent: int = FREQUENT) -> DataFrame:
    """``aligned``, a stored table, with ``count_sum`` and ``n_best`` in place of its links.

    ``count_sum`` adds up how often each link of the text occurs in all texts; ``n_best`` is the number
    of links that no other link of the same token of B outnumbers.
    """
    each = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l")).select("l.links", "l.times")
    counts = each.groupBy(F.col("links").alias("link")).agg(F.sum("times").alias("n")).withColumn("b", F.shiftright("link", 32))
    counts = store(counts, "link_counts")
    # One row for each token of B.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(F.broadcast(most), "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))
    above = counts.agg(*[F.count_if(F.col("n") >= 1 << k).alias(f"n{k}") for k in range(63)]).first()
    least = 1 << next((k for k in range(63) if above[k] <= frequent), 62)
    table = counts.where(F.col("n") >= least).toArrow().sort_by("link")
    # A last entry that no link equals, so that every search ends at one.
    held = aligned.sparkSession.sparkContext.broadcast(
        [np.append(table.column(name).to_numpy(), -1) for name in ("link", "n", "best")])
    kept = [f for f in aligned.schema if f.name not in ("links", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = held.value
        for batch in batches:
            lists, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            links, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            at = np.searchsorted(link[:-1], links)
            known = link[at] == links
            sums = [np.append(0, np.cumsum(values[at] * known * times)) for values in (n, best.astype(np.int64))]
            rare_ends = np.append(0, np.cumsum(~known))[ends]
            rare = [pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(v[~known])) for v in (links, times)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], *[pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums], *rare],
                names=[*[f.name for f in kept], "count_sum", "n_best", "rare", "rare_times"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    counted = aligned.mapInArrow(run, f"{schema}, count_sum long, n_best long, rare array<long>, rare_times array<long>")
    if least == 1:
        return counted.drop("rare", "rare_times")
    counted = store(counted, "link_sums")
    rare = counted.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("l")) \
        .select("row", F.col("l.rare").alias("link"), F.col("l.rare_times").alias("times")) \
        .join(counts.where(F.col("n") < least), "link").groupBy("row") \
        .agg(F.sum(F.col("n") * F.col("times")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
    return counted.drop("rare", "rare_times").join(rare, "row", "left") \
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0))) \
        .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0))).drop("more", "more_best")
