"""The corpus operators applied to whole stored tables.

Every job takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsimpact.llm import (alignment, contamination, extraction, language, lexical_search, packing, pii, quality, repeats,
                            secrets, set_join, vector_search, warc)
from newsimpact.llm.spans import join_spans
from newsimpact.session import run_folder
from newsimpact.sources.tables import load


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Several later steps read it without computing it again, and a lost executor loses none of it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and the places of all spans."""
    found = pii.find_personal_data(load(spark, folder, "documents", ["doc_id", "text"]))
    base = ["email", "ip", "card", "phone"]
    spans = found.select("doc_id", "personal_data",
                         F.filter("personal_data", lambda s: s["kind"].isin(*base)).alias("base"))
    return spans.select(
        "doc_id", *[_count("base", kind) for kind in base],
        F.sha2(join_spans(F.col("base")), 256).alias("base_sha256"),
        join_spans(F.col("personal_data")).alias("spans"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and the places of all spans."""
    found = secrets.find_secrets(load(spark, folder, "documents", ["doc_id", "text"]))
    base = ["assign", "access", "hex"]
    spans = found.select("doc_id", "secrets", F.filter("secrets", lambda s: s["kind"].isin(*base)).alias("base"))
    return spans.select(
        "doc_id", *[_count("base", kind) for kind in base],
        F.sha2(join_spans(F.col("base")), 256).alias("base_sha256"),
        join_spans(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals of every document and whether it is worth training on."""
    signals = stored(quality.with_signals(load(spark, folder, "documents", ["doc_id", "text"]))
                     .select("doc_id", "signals"), "quality_signals")
    odds = quality.fit_votes(signals)
    return signals.select(
        "doc_id", *[f"signals.{name}" for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality.base_failed().alias("base_failed"), quality.kept(odds).alias("kept"),
        quality.quality(odds).alias("quality"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, with the digest of its payload."""
    pages = load(spark, folder, "pages", ["page_id", "url", "html"])
    path = run_folder(spark, "archives")
    warc.write_archives(pages, path)
    records = warc.resolve_revisits(warc.read_archives(spark, path))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_key").cast(kind).alias("page_id"), F.col("bytes").alias("payload_bytes"),
                          F.col("digest").alias("payload_digest"), "record_type",
                          F.col("refers_to_key").cast(kind).alias("refers_to"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = load(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    dictionaries = language.fit_dictionaries(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenised and packed into training sequences of up to 4096 tokens."""
    pieces = packing.pack(load(spark, folder, "documents", ["doc_id", "text"]), word_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def word_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without what surrounds the article."""
    pages = extraction.extract_text(load(spark, folder, "pages", ["page_id", "url", "html"]), store=stored)
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 85 percent of their shingles of four words are shared."""
    return set_join.similar_documents(load(spark, folder, "documents", ["doc_id", "text"]), stored,
                                      width=4, percent=85)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 200 bytes or more that occur elsewhere too."""
    left = repeats.without_repeats(load(spark, folder, "documents", ["doc_id", "text"]), stored)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and where."""
    return contamination.find_passages(load(spark, folder, "documents", ["doc_id", "text"]),
                                       load(spark, folder, "benchmark", ["item_id", "text"]))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector, in whole numbers."""
    vectors = load(spark, folder, "embeddings", ["vec_id", "embedding"]) \
        .withColumn("vector", vector_search.whole_numbers(F.col("embedding"), 256))
    found = vector_search.highest_products(vectors, F.col("vec_id") % 50 == 0, stored)
    return found.select(F.col("ask_id").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how usual these links are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(load(spark, folder, "documents", ["doc_id", "text"]), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = alignment.count_links(stored(aligned.select("*", digest).drop("groups"), "alignments"), stored)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    found = lexical_search.rank_documents(load(spark, folder, "documents", ["doc_id", "text"]),
                                          load(spark, folder, "benchmark", ["item_id", "text"]), stored)
    return found.select(F.col("ask_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
