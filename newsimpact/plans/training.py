"""Jobs preparing model inputs from the flagship dataset: splits, weights, sequences, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsimpact.operators import metrics, sequences, splits
from newsimpact.operators.indicators import add_indicators
from newsimpact.plans.common import hourly_bars
from newsimpact.plans.matching import flagship_rows, paired_rows
from newsimpact.session import run_folder
from newsimpact.sources.store import TRAINING_COLUMNS, store_training_set

TEST_SIZE = 0.2
SEED = 42
SEQUENCE_BARS = 24


def flagship_table(spark: SparkSession, root: str) -> DataFrame:
    """The flagship dataset written once and read back, so later steps reuse stored rows."""
    return store_training_set(spark, flagship_rows(spark, root))


def training_set_store(spark: SparkSession, root: str) -> DataFrame:
    """The flagship dataset stored as aligned text, OHLC vector, label and time, reloaded."""
    return flagship_table(spark, root).select(*TRAINING_COLUMNS)


def temporal_split(spark: SparkSession, root: str, test_size: float = TEST_SIZE) -> DataFrame:
    """Oldest 80 percent of the flagship rows train, the rest test."""
    rows = flagship_table(spark, root).select("news_id", "news_ts")
    return splits.temporal_split(rows, "news_ts", "news_id", test_size).select("news_id", "split")


def random_split(spark: SparkSession, root: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Seeded split with exactly ceil(N * 0.2) test rows."""
    rows = flagship_table(spark, root).select("news_id")
    return splits.random_split(rows, "news_id", test_size, seed).select("news_id", "split")


def stratified_split(spark: SparkSession, root: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Seeded split keeping each label's share of the test rows."""
    rows = flagship_table(spark, root).select("news_id", "label")
    return splits.stratified_split(rows, "news_id", "label", test_size, seed).select("news_id", "label", "split")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced weights of the labels of the temporal training rows."""
    rows = flagship_table(spark, root).select("news_id", "news_ts", "label")
    train = splits.temporal_split(rows, "news_ts", "news_id", TEST_SIZE).where(F.col("split") == "train")
    return metrics.class_weights(train, "label")


def sequence_rows(spark: SparkSession, root: str, rows: DataFrame | None = None,
                  length: int = SEQUENCE_BARS) -> DataFrame:
    """Flagship rows with the ``length`` hourly bars ending at their matched bar."""
    rows = rows if rows is not None else flagship_table(spark, root)
    return sequences.with_histories(rows, hourly_bars(spark, root), length)


def price_sequences(spark: SparkSession, root: str) -> DataFrame:
    """For each flagship row, its 24 hourly OHLC bars ending at the matched bar, oldest first."""
    return sequence_rows(spark, root).select("news_id", "seq")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per-feature mean and population deviation over all price sequences.

    The statistics are stored for reuse and the sequences are written scaled with them.
    """
    seqs = spark.read.parquet(_write(spark, sequence_rows(spark, root).select("news_id", "seq"), "sequences"))
    stats_path = _write(spark, sequences.scaling_stats(seqs), "scaling_stats")
    stats = spark.read.parquet(stats_path)
    scaled = sequences.scale_sequences(seqs, sequences.collect_stats(stats))
    _write(spark, scaled, "scaled_sequences")
    return stats


def news_features(spark: SparkSession, root: str) -> DataFrame:
    """Each flagship row with the indicators of its matched bar."""
    rows = flagship_table(spark, root).select("news_id", "symbol", "b0_ts", "label")
    bars = hourly_bars(spark, root).select("symbol", "bar_ts", "open", "high", "low", "close")
    ind = add_indicators(bars, "symbol").select("symbol", F.col("bar_ts").alias("b0_ts"), "ret", "sma10",
                                               "ema12", "rsi14", "atr14")
    return rows.join(ind, ["symbol", "b0_ts"], "inner").select(
        "news_id", "label", "ret", "sma10", "ema12", "rsi14", "atr14")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validated (text, label) rows of the paired dataset."""
    return validated_training_rows(paired_rows(spark, root))


def validated_training_rows(df: DataFrame, key: str = "news_id") -> DataFrame:
    """Check the schema before reading rows: a label is required, text defaults to ''."""
    if "label" not in df.columns:
        raise ValueError(f"training input has no 'label' column; columns are {df.columns}")
    text = F.col("text") if "text" in df.columns else F.lit("")
    return df.select(key, text.cast("string").alias("text"), F.col("label").cast("int").alias("label")) \
             .where(F.col("label").isNotNull())


def _write(spark: SparkSession, df: DataFrame, name: str) -> str:
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return path
