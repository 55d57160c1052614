"""Stored datasets: the labelled training set as one Parquet table, written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsimpact.session import run_folder

TRAINING_COLUMNS = ["news_id", "text", "features", "label", "timestamp"]


def store_training_set(spark: SparkSession, rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write labelled rows as one Parquet table and return the table read back.

    Adds ``features`` = [open, high, low, close] and ``timestamp`` = news time beside the
    original columns. Rows stay aligned by ``news_id``, never by position. An empty input
    writes an empty table with the full schema.
    """
    target = path or f"{run_folder(spark, 'training_set')}/table"
    out = rows.withColumn("features", F.array("open", "high", "low", "close")) \
              .withColumn("timestamp", F.col("news_ts"))
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def load_training_set(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TRAINING_COLUMNS)
