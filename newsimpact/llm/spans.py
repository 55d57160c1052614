"""Positions of pattern matches in a text column, with built-in functions only.

Spark returns the matches of a pattern but not where they are. ``split`` returns what lies
between them, so a running sum over both gives every position. Positions count code points
from 0 and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsimpact.functions.bind import let

# A growing array is copied at every append, so states are gathered in blocks of this size.
BLOCK = 256


def running(items: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states of a fold over ``items``, one after each item, as an array."""
    def blocks(items: Column) -> Column:
        count = F.ceil(F.size(items) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(1), count),
                           lambda b: F.slice(items, (b - 1) * BLOCK + 1, BLOCK))

    def one_block(done: Column, block: Column) -> Column:
        last = F.element_at(F.element_at(done, -1), -1)
        states = F.aggregate(block, F.array(last),
                             lambda acc, x: F.array_append(acc, step(F.element_at(acc, -1), x)))
        return F.array_append(done, states)

    def whole(items: Column) -> Column:
        states = F.aggregate(blocks(items), F.array(F.array(zero)), one_block)
        # Every block starts with the state it was handed, which is not a state of its own.
        return F.flatten(F.transform(states, lambda block: F.slice(block, 2, BLOCK)))

    return let(items, lambda x: F.when(F.size(x) > 0, whole(x)).otherwise(
        F.slice(F.array(zero), 1, 0)))


def find_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of structs.

    Fields: ``start`` and ``end``, ``match``, and up to ``context`` characters ``before`` and
    ``after`` the match, other matches included. A null text has no matches.
    """
    def contexts(found: Column, gaps: Column) -> tuple[Column, Column]:
        """What stands before and after each match, carried from match to match: taking it from the
        text by position would read the text once per match."""
        if not context:
            none = F.transform(found, lambda m: F.lit(""))
            return none, none
        size, nothing = F.lit(context), F.lit("")
        left = F.transform(found, lambda m, i: F.concat(F.coalesce(F.get(found, i - 1), nothing), F.get(gaps, i)))
        right = F.transform(found, lambda m, i: F.concat(F.get(gaps, i + 1), F.coalesce(F.get(found, i + 1), nothing)))
        return (running(left, nothing, lambda near, piece: F.right(F.concat(near, piece), size)),
                F.reverse(running(F.reverse(right), nothing, lambda near, piece: F.left(F.concat(piece, near), size))))

    def located(found: Column, gaps: Column) -> Column:
        sizes = F.zip_with(found, F.slice(gaps, 1, F.size(found)),
                           lambda m, gap: F.length(m) + F.length(gap))
        ends = running(sizes, F.lit(0).cast("long"), lambda end, size: end + size)
        before, after = contexts(found, gaps)
        return let(ends, lambda ends: let(before, lambda before: let(after, lambda after: F.transform(
            found, lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m)).alias("start"),
                F.get(ends, i).alias("end"),
                m.alias("match"),
                F.get(before, i).alias("before"),
                F.get(after, i).alias("after"))))))

    empty = F.array().cast(
        "array<struct<start:bigint,end:bigint,match:string,before:string,after:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0,
                                    let(F.split(text, pattern, -1),
                                        lambda gaps: located(found, gaps))).otherwise(empty))


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
