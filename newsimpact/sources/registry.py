"""Saved models, and which of them is current for a purpose and a folder of tables.

A training job stores its model and publishes the folder; scoring jobs ask for the current one and
never fit. Entries are only ever added, so a reader sees the old model or the new one, whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from newsimpact.session import checkpoint_root, exists

ENTRY = "data string, folder string, published_at timestamp"


def _entries(spark: SparkSession, purpose: str) -> str:
    return f"{checkpoint_root(spark)}/newsimpact/models/{purpose}"


def publish(spark: SparkSession, purpose: str, data: str, folder: str) -> None:
    """Make the model stored in ``folder`` the current one for ``data``, the tables it was trained on."""
    entry = spark.createDataFrame([(data.rstrip("/"), folder, dt.datetime.now(dt.timezone.utc))], ENTRY)
    entry.coalesce(1).write.mode("append").parquet(_entries(spark, purpose))


def current(spark: SparkSession, purpose: str, data: str) -> str | None:
    """The folder published last for ``data``; None if there is none."""
    if not exists(spark, _entries(spark, purpose)):
        return None
    entries = spark.read.schema(ENTRY).parquet(_entries(spark, purpose)).where(F.col("data") == data.rstrip("/"))
    return entries.agg(F.max_by("folder", "published_at")).first()[0]


def current_or_trained(spark: SparkSession, purpose: str, data: str, train: Callable[[SparkSession, str], object]) -> str:
    """The current model's folder. Where none was published yet, ``train`` runs once and publishes one."""
    folder = current(spark, purpose, data)
    if folder is None:
        train(spark, data)
        folder = current(spark, purpose, data)
    return folder
