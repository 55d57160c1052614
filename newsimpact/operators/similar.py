"""The most similar earlier texts of each text, by shared words.

Texts with the same words are searched once, and of earlier texts with the same words only the best
ranked take part, so repeats cost nothing. A large group's texts are dealt over blocks, and each block
of searching texts meets each block of earlier ones. There an index of words finds the best rows, and
only those leave the task: pairs that merely share a word are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from newsimpact.operators.ranking import top_k_per_group
from newsimpact.sources.tables import bounded_broadcast

# Texts of a group that share a block, about.
PER_KEY = 50_000


def _nearest(words: np.ndarray, sizes: np.ndarray, past: np.ndarray, past_sizes: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, past text and similarity of the ``k`` past texts nearest to each text, the first ones of equals.

    Texts are given as the numbers of their words in a row and how many words each has.
    """
    order = np.argsort(past, kind="stable")
    holders, ordered = np.repeat(np.arange(len(past_sizes)), past_sizes)[order], past[order]
    starts, stops = np.searchsorted(ordered, words, "left"), np.searchsorted(ordered, words, "right")
    found, end = [], 0
    for text, size in enumerate(sizes):
        start, end = end, end + size
        both = np.bincount(np.concatenate([holders[a:b] for a, b in zip(starts[start:end], stops[start:end])]))
        near = np.flatnonzero(both)
        similarity = both[near] / (size + past_sizes[near] - both[near])
        if len(near) > k:
            enough = similarity >= np.partition(similarity, -k)[-k]
            near, similarity = near[enough], similarity[enough]
        best = np.argsort(-similarity, kind="stable")[:k]
        found.append((np.full(len(best), text), near[best], similarity[best]))
    return tuple(map(np.concatenate, zip(*found)))


def most_similar(asked: DataFrame, past: DataFrame, group: str, key: str, past_key: str, words: str,
                 ties: list[Column], k: int = 5, per_key: int = PER_KEY) -> DataFrame:
    """For each row of ``asked`` the ``k`` rows of ``past`` in its ``group`` with the most similar ``words``.

    ``words`` are arrays of distinct words; similarity is the share of words in both among those in
    either, and only rows above 0 are returned. Equal ones are ranked by ``ties``, columns of ``past``.
    Returns ``group``, ``key``, ``rank``, ``similarity`` and all columns of ``past`` but the words.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return rows.withColumn(words, F.array_sort(words)).where((F.size(words) > 0) & F.col(group).isNotNull())

    def block_counts(rows: DataFrame, name: str) -> DataFrame:
        """Into how many blocks the rows of each large group are dealt."""
        return bounded_broadcast(rows.groupBy(group).count().where(F.col("count") > per_key)
                                 .select(group, F.ceil(F.col("count") / per_key).cast("int").alias(name)))

    # Both may come from one table, whose columns have to be told apart.
    asked, past = prepared(asked), prepared(past.select(*[F.col(c).alias(c) for c in past.columns]))
    sets = asked.select(group, words).distinct()
    past = top_k_per_group(past, [group, words], ties, k).drop("rank")
    counts = {"_set": block_counts(sets, "_sets"), "_past": block_counts(past, "_pasts")}
    cell = [group, *counts]

    def dealt(rows: DataFrame, by: str, own: str, other: str) -> DataFrame:
        """``rows`` in one block of their ``own`` kind each, copied to all blocks of the ``other``."""
        for table in counts.values():
            rows = rows.join(table, group, "left")
        return (rows.withColumn(own, F.pmod(F.xxhash64(by), F.coalesce(f"{own}s", F.lit(1))).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(f"{other}s", F.lit(1)) - 1)))
                .drop("_sets", "_pasts"))

    texts = dealt(sets, words, "_set", "_past")
    earlier = dealt(past, past_key, "_past", "_set") \
        .withColumn("_place", F.row_number().over(Window.partitionBy(*cell).orderBy(*ties)))
    kept = [c for c in past.columns if c not in (group, words)]
    schema = StructType([*sets.schema.fields, *past.select(*kept).schema.fields]).add("similarity", DoubleType())

    def search(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        earlier = earlier.sort_by("_place") if len(earlier) else earlier
        lists = [table[words].combine_chunks() for table in (texts, earlier)]
        flat = pa.concat_arrays([found.flatten() for found in lists]).dictionary_encode("encode").indices.to_numpy()
        sizes = [found.value_lengths().to_numpy(zero_copy_only=False) for found in lists]
        cut = int(sizes[0].sum())
        rows, places, similarity = _nearest(flat[:cut], sizes[0], flat[cut:], sizes[1], k)
        found = texts.select([group, words]).take(pa.array(rows))
        for name in kept:
            found = found.append_column(name, earlier[name].take(pa.array(places)))
        return found.append_column("similarity", pa.array(similarity, pa.float64()))

    # Only blocks with texts of both kinds are worth a search.
    both = texts.select(*cell).distinct()
    found = texts.groupBy(*cell).cogroup(earlier.join(both, cell, "left_semi").groupBy(*cell)).applyInArrow(search, schema)
    best = top_k_per_group(found, [group, words], [F.desc("similarity"), *ties], k)
    return asked.select(group, key, words).join(best, [group, words]).drop(words)
