"""Packing tokenised documents into training sequences of balanced cost.

Attention makes long pieces dearer than short ones, so sequences of equal length can differ in
cost. Within a block of documents, the longest goes first, to the sequence that so far costs
least and still has room for it; a document that fits nowhere whole is cut. Sequences of a block
are filled to the last token; what is left over moves to the next block, so that only the last
sequence of a partition is padded.

Documents are packed in the partition where they lie: no text is shuffled, and a task holds one
block at a time. Each document ends with an end token.

Defined cases: a null or empty text is a document of the end token alone; repeated rows are
documents of their own; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from newsimpact.llm.subwords import PLAIN, Merges

LENGTH = 4096
END_ID = 2
# Tokens of the documents that are packed together.
BLOCK_TOKENS = 1 << 20
# Bytes of the texts whose words are encoded together.
TEXT_BYTES = 1 << 24
# Words that the tokenizer takes at once: it returns much more than the ids.
TOGETHER = 10_000
# Attention over a piece of this many tokens costs as much as everything that is linear in it.
EVEN = 2048


class WordIds:
    """Ids of texts as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never joins words, so a text's ids are those of its words
    in a row. Most words of a corpus are seen again and again, so some megabytes of text are encoded
    together, and each distinct word in them once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.merges = Tokenizer.from_file(path), Merges(path)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for start in range(0, len(texts), TOGETHER)
                for e in self.tokenizer.encode_batch(texts[start:start + TOGETHER], add_special_tokens=False)]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words: plain ones are merged together, the tokenizer takes the rest."""
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring(words, "<|"))
        found, odd = self.merges.encode(pc.if_else(plain, words, "")), pc.invert(plain)
        return pc.replace_with_mask(found, odd, pa.array(self.encode(words.filter(odd).to_pylist()), found.type))

    def __call__(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TEXT_BYTES
        starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self.together(texts[start:end])

    def together(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of some texts, whose distinct words are encoded in one go."""
        # Only white space that every pattern takes for such; words that hold other kinds aren't plain.
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = self.encode_words(words.dictionary).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        data = ids.buffers()[2]
        return (data[start:end].to_pybytes() for start, end in zip(ends, ends[1:]))


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """Kept by each Python worker, so that its next task need not load the vocabulary again."""
    return WordIds(path)


def balance(lengths: list[int], rooms: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut and place documents so that every sequence is filled: the rooms add up to the lengths.

    Yields document, start within it, length, sequence and offset.
    """
    room, costs, used = np.array(rooms), np.zeros(len(rooms)), [0] * len(rooms)
    waiting = [(length, k, 0) for k, length in enumerate(lengths) if length]
    waiting.sort(key=lambda w: (w[0], -w[1]))
    while waiting:
        length, k, start = waiting.pop()
        fits = np.flatnonzero(room >= length)
        at = int(fits[np.argmin(costs[fits])]) if len(fits) else int(np.argmax(room))
        part = min(length, int(room[at]))
        yield k, start, part, at, used[at]
        used[at] += part
        room[at] -= part
        costs[at] += part + part * part / EVEN
        if part < length:
            # The rest is placed at once: most of what still waits is shorter.
            waiting.append((length - part, k, start + part))


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: ``key``, ``start``, ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a byte-level vocabulary file with word ends, in lower case, that drops
    white space. Sequence ids
    are unique within the result; other columns of ``docs`` are left out.
    """
    names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    source = docs.select(docs[key], docs[text])
    schema = StructType([StructField(key, source.schema[0].dataType),
                         *[StructField(n, BinaryType() if n == "ids" else LongType()) for n in names]])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = word_ids(tokenizer), count(TaskContext.get().partitionId() << 32)
        # A piece: key, start, ids, tokens of its document.
        block: list[tuple] = []
        tokens = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal block, tokens
            full, rest = divmod(tokens, length)
            rooms = [length] * full + [rest] * (rest > 0)
            numbers = [next(sequence) for _ in range(full + (last and rest > 0))]
            rows, left = [], []
            for k, start, part, at, offset in balance([len(b[2]) // 4 for b in block], rooms):
                name, before, ids, total = block[k]
                ids = ids[4 * start:4 * (start + part)]
                if at < len(numbers):
                    rows.append((name, before + start, part, ids, total, numbers[at], offset))
                else:
                    left.append((name, before + start, ids, total))
            block, tokens = left, sum(len(b[2]) // 4 for b in left)
            columns = list(zip(*rows)) or [()] * len(out)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

        out = None
        for batch in batches:
            if out is None:
                out = pa.schema([pa.field(key, batch.schema.field(0).type)]
                                + [pa.field(n, pa.binary() if n == "ids" else pa.int64()) for n in names])
            for name, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                block.append((name, 0, ids + end, len(ids) // 4 + 1))
                tokens += len(ids) // 4 + 1
                if tokens >= BLOCK_TOKENS:
                    yield packed(last=False)
        if block:
            yield packed(last=True)

    return source.mapInArrow(run, schema)
