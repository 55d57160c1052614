"""Reading the landed tables of one folder.

Each table is one Parquet dataset named after the table. Columns are selected right at the
scan, so Parquet reads only what a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan yields fewer partitions than there are cores.

    CPU-heavy per-row work (tokenising, subword encoding) on a table stored as a few large
    row groups would otherwise run in a handful of tasks. On large inputs the scan already
    has more partitions than cores and this is a no-op, so no shuffle is added there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


# Lookup tables up to this many rows are broadcast once their size has been counted.
BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows, else unchanged.

    The count stops at ``limit + 1`` rows, so checking a large table costs little; a table
    above the limit is joined by shuffle instead.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


_COUNTS: dict[tuple, int] = {}


def _stamp(local: str) -> tuple:
    """Names, sizes and modification times of a table's files."""
    files = [os.path.join(local, f) for f in sorted(os.listdir(local))] if os.path.isdir(local) else [local]
    return tuple((f, os.stat(f).st_size, os.stat(f).st_mtime_ns) for f in files)


def row_count(spark: SparkSession, root: str, name: str) -> int:
    """Rows of landed table ``name``, counted once per version of its files.

    Used for size bounds of small lookup tables; the count is remembered for as long as the
    table's files keep their names, sizes and modification times.
    """
    path = table_path(root, name)
    local = path[5:] if path.startswith("file:") else path
    if not os.path.exists(local):
        return spark.read.parquet(path).count()
    key = (path, _stamp(local))
    if key not in _COUNTS:
        _COUNTS[key] = spark.read.parquet(path).count()
    return _COUNTS[key]
