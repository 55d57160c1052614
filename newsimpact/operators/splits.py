"""Exact train/test splits without a global sort in one task.

A split needs each row's position in some total order. ``row_number`` over the whole table
would run in a single task, so positions are computed from buckets instead: rows are put in
ordered buckets (by second of time, or by the top 20 bits of a hash), each bucket is counted,
a running sum over the counts gives every bucket's offset, and the rank inside the bucket is
added to it. A bucket holds the rows of one second or one hash range, so even a burst of news
in one hour is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 20
# Fine buckets are grouped 4096 to a coarse bucket for the two-level running sum.
COARSE_SHIFT = 12
MICROS_PER_SECOND = 1_000_000


def positions(df: DataFrame, bucket: Column, order: list[Column], by: list[str] | None = None,
              name: str = "_position") -> DataFrame:
    """1-based position of each row in the order (by..., bucket, order...), within ``by``.

    ``bucket`` must be a non-negative integer monotone in the order, so that sorting by bucket
    first keeps the order. Buckets are counted, a running sum gives each bucket's offset, and
    each row adds its rank inside its bucket. The running sum is two-level: within groups of
    4096 consecutive buckets, then across groups, so no window holds more than one group of
    counts and the rank window holds only one bucket's rows.
    """
    keys = list(by or [])
    with_b = df.withColumn("_bucket", bucket)
    counts = (with_b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_group", F.shiftright("_bucket", COARSE_SHIFT)))
    within = Window.partitionBy(*keys, "_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    fine = counts.withColumn("_in_group", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    groups = counts.groupBy(*keys, "_group").agg(F.sum("_n").alias("_gn"))
    across = Window.partitionBy(*keys).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    group_offsets = groups.withColumn("_before", F.coalesce(F.sum("_gn").over(across), F.lit(0))).drop("_gn")
    offsets = (fine.join(group_offsets, [*keys, "_group"], "inner")
               .select(*keys, "_bucket", (F.col("_before") + F.col("_in_group")).alias("_offset")))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    ranked = with_b.withColumn("_rank", F.row_number().over(inner))
    return (ranked.join(offsets, [*keys, "_bucket"], "inner")
            .withColumn(name, F.col("_offset") + F.col("_rank"))
            .drop("_bucket", "_rank", "_offset"))


def seeded_hash(seed: int, key: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _hash_bucket(h: Column) -> Column:
    # The top bits of the hash as a non-negative bucket number, monotone in the signed hash.
    return F.shiftright(h, 64 - HASH_BUCKET_BITS) + F.lit(1 << (HASH_BUCKET_BITS - 1))


def _second_bucket(time: str) -> Column:
    return F.floor(F.unix_micros(F.col(time)) / F.lit(MICROS_PER_SECOND)).cast("long") + F.lit(1 << 40)


def temporal_split(df: DataFrame, time: str, tiebreak: str, test_size: float = 0.2) -> DataFrame:
    """The oldest floor(N * (1 - test_size)) rows are 'train', the rest 'test'."""
    n = df.count()
    n_train = math.floor(n * (1 - test_size))
    pos = positions(df, _second_bucket(time), [F.col(time), F.col(tiebreak)])
    return pos.withColumn("split", F.when(F.col("_position") <= n_train, "train").otherwise("test")).drop("_position")


def random_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(N * test_size) 'test' rows chosen by a seeded hash of ``key``."""
    n = df.count()
    n_test = math.ceil(n * test_size)
    h = seeded_hash(seed, key)
    pos = positions(df.withColumn("_h", h), _hash_bucket(F.col("_h")), [F.col("_h"), F.col(key)])
    return pos.withColumn("split", F.when(F.col("_position") <= n_test, "test").otherwise("train")).drop("_position", "_h")


def stratified_quotas(label_counts: dict, n_test: int) -> dict:
    """Test rows per label: floor of the proportional share, then one more to the labels with
    the largest remainders, ties to the smaller label."""
    total = sum(label_counts.values())
    shares = {c: n_test * n_c / total for c, n_c in label_counts.items()}
    quota = {c: math.floor(s) for c, s in shares.items()}
    left = n_test - sum(quota.values())
    for c in sorted(label_counts, key=lambda c: (-(shares[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split keeping each label's share; quotas by largest remainder."""
    # One row per label comes back to the driver.
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    quotas = stratified_quotas(counts, math.ceil(n * test_size)) if n else {}
    quota_col = F.lit(0)
    for c, q in quotas.items():
        quota_col = F.when(F.col(label) == c, F.lit(q)).otherwise(quota_col)
    h = seeded_hash(seed, key)
    pos = positions(df.withColumn("_h", h), _hash_bucket(F.col("_h")), [F.col("_h"), F.col(key)], by=[label])
    return pos.withColumn("split", F.when(F.col("_position") <= quota_col, "test").otherwise("train")) \
              .drop("_position", "_h")
