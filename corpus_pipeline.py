"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and writes its own result, so a run that is
cut short has lost one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsimpact.llm import contamination, packing, quality, secrets, set_join
from newsimpact.llm.jobs import stored, word_vocabulary
from newsimpact.sources.tables import bounded_broadcast, load


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the voting rules take for worth training on."""
    signals = quality.with_signals(docs)
    return signals.where(quality.kept(quality.fit_votes(signals))).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the least id, of each group of near duplicates."""
    groups = set_join.similar_documents(docs, stored)
    kept = stored(groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                  .groupBy(F.col("doc_id").alias("kept_id")).count(), "kept_documents")
    # Whole documents move only where there are too many ids to send to every task.
    left = docs.join(bounded_broadcast(kept), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    # Ids are unique as a rule; only repeated rows need a second look.
    return left if kept.where("count > 1").isEmpty() else left.dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    passages = contamination.find_passages(docs, load(spark, folder, "benchmark", ["item_id", "text"]))
    leaks = stored(passages.select(F.col("doc_id").alias("leak_id")).distinct(), "benchmark_leaks")
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak_id")), "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    found = secrets.find_secrets(docs, output="_secrets").withColumn("_secrets", secrets.credentials(F.col("_secrets")))
    text = F.when(F.size("_secrets") > 0, secrets.redact(F.col("text"), F.col("_secrets"))).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids, packed into training sequences."""
    return packing.pack(docs, word_vocabulary())


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus_" + name.replace(" ", "_"))
    return docs
