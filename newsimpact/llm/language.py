"""Language identification by compression.

A compressor that has just seen German shortens German text more than French text. For each
language a zstandard dictionary of raw sample text is built; a document is compressed with every
dictionary and gets the language of the shortest result. Where the two shortest are nearly equal
the decision is marked as not accepted.

The dictionaries come from a bounded sample of labelled rows; every document is compressed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Labelled documents per language, and characters taken of each, for the dictionaries.
SAMPLE_DOCS = 300
SAMPLE_CHARS = 2000
DICTIONARY_BYTES = 256 * 1024
LEVEL = 3
# The best language must be this much shorter than the next for a decision to be accepted.
LEAST_MARGIN = 0.01
UNKNOWN = "und"


def fit_dictionaries(labelled: DataFrame, key: str = "doc_id", text: str = "text",
                     lang: str = "lang") -> dict[str, bytes]:
    """Sample text per language, from at most ``SAMPLE_DOCS`` rows each.

    The rows are those with the smallest hashes of their key, so the sample doesn't depend on how
    the table is stored. Only keys are ranked; texts are read for the chosen rows alone.
    """
    order = Window.partitionBy("lang").orderBy("hash", "key")
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(lang).alias("lang"), F.xxhash64(key).alias("hash"))
    chosen = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCS)
    keys = [row.key for row in chosen.select("key").distinct().collect()]
    sample = labelled.where(F.col(key).isin(keys) & F.col(lang).isNotNull()) \
        .select(F.xxhash64(key).alias("hash"), F.col(lang).alias("lang"),
                F.left(text, F.lit(SAMPLE_CHARS)).alias("text")).collect()
    found: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r.lang, r.hash, r.text or "")):
        found.setdefault(row.lang, []).append(row.text or "")
    return {name: "\n".join(texts).encode()[:DICTIONARY_BYTES] for name, texts in found.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` from 0 to 1, and ``accepted``.

    A text that is null or has no letter gets ``und``, score 0 and is not accepted; so does every
    text when there are no dictionaries.
    """
    names = sorted(dictionaries)

    @F.pandas_udf("struct<lang:string,score:double,accepted:boolean>")
    def shortest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = []
        for name in names:
            data = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False))
        for texts in batches:
            rows = []
            for raw in (t.encode() if isinstance(t, str) else None for t in texts):
                if raw is None or not names:
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                sizes = sorted((len(c.compress(raw)), name) for c, name in zip(compressors, names))
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                rows.append((sizes[0][1], min(1.0, margin * 5), margin >= LEAST_MARGIN))
            yield pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    found: Column = shortest(F.when(F.col(text).rlike(r"\p{L}"), F.col(text)))
    return docs.withColumn("found", found).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score", "accepted")],
        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.accepted").alias("accepted"))
