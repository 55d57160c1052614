"""Byte-pair ids of many words at once.

`tokenizers` also normalises every text and keeps track of positions, which plain words don't need.
They are joined into one text instead and merged by `tiktoken`, which does nothing else. The ids are
the same; words outside plain Latin text are left to `tokenizers`.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words whose lower case and split are the same by Python's rules and the tokenizer's. Longer ones
# are rare, and `tokenizers` merges them in fewer steps.
PLAIN = "^[!-~À-ÿ]{1,64}$"
# How the vocabulary's own pattern splits such words in lower case.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+")


def byte_names() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: visible ones stand for
    themselves, the rest are numbered from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Merges:
    """The merge table of a byte-level vocabulary that marks word ends.

    A space stands for the mark: merging it to the byte before it comes first, as every word starts
    with its last byte marked. `tiktoken` merges any two neighbours that make up an entry, the table only
    the two it names. Both agree when each entry is what the table makes of its bytes, as in any
    table learned from text.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        end, names = model["end_of_word_suffix"], byte_names()
        made = {name: bytes([b]) for b, name in enumerate(names)}
        made |= {name + end: bytes([b]) + b" " for b, name in enumerate(names)}
        for left, right in model["merges"]:
            made.setdefault(left + right, made[left] + made[right])
        self.ids = np.array([model["vocab"][name] for name in made], "<u4")
        self.encoding = Encoding("words", pat_str=r"[^ \n]+ |\n", special_tokens={},
                                 mergeable_ranks={data: rank for rank, data in enumerate(made.values())})

    def encode(self, words: pa.Array) -> pa.Array:
        """Little-endian unsigned 32-bit ids of every word, none for an empty one."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py() + "\n"
        ranks = self.encoding.encode_to_numpy(PARTS.sub(r"\g<0> ", lines.lower()))
        # Bytes come first in the table, so a line's end has its own number.
        ends = ranks == ord("\n")
        offsets = np.append(0, np.flatnonzero(ends)[:len(words)] - np.arange(len(words))) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(words),
                                     [None, pa.py_buffer(offsets), pa.py_buffer(self.ids[ranks[~ends]])])
