"""Text jobs: polarity, the word vocabulary and its ids, padding and subword encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsimpact.functions.text import compose_text
from newsimpact.operators import textops
from newsimpact.plans.common import news_rows
from newsimpact.sources import news as news_src
from newsimpact.sources.tables import load, spread

SEQUENCE_LENGTH = 100
SUBWORD_LENGTH = 128


def _all_lines(spark: SparkSession, root: str) -> DataFrame:
    rows = spread(news_rows(spark, root, ["line_no", "title", "description"]))
    return rows.select("line_no", compose_text("title", "description").alias("text"))


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose publication time parses, with their 'title - description' text."""
    rows = news_rows(spark, root, ["line_no", "published_at", "title", "description"])
    return (news_src.with_news_time(rows).where(F.col("news_ts").isNotNull())
            .select("line_no", compose_text("title", "description").alias("text")))


def sentiment_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon polarity in [-1, 1] of every line's text, with the number of matched words."""
    lexicon = load(spark, root, "lexicon", ["term", "score", "kind"])
    scored = textops.polarity(_all_lines(spark, root), lexicon, "line_no")
    return scored.select("line_no", "polarity", "n_matched")


def vocabulary_fit(spark: SparkSession, root: str, num_words: int = textops.NUM_WORDS) -> DataFrame:
    """The 5000-id word vocabulary of the corpus: padding 0, out-of-vocabulary 1, words from 2."""
    return textops.fit_vocabulary(corpus_lines(spark, root), "line_no", num_words=num_words)


def encoded_lines(spark: SparkSession, root: str) -> DataFrame:
    corpus = corpus_lines(spark, root)
    vocab = textops.vocabulary_ids(textops.fit_vocabulary(corpus, "line_no"))
    return corpus.select("line_no", textops.encode_words(F.col("text"), vocab).alias("ids"))


def encode_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each corpus line's words as vocabulary ids in text order; unknown words get 1."""
    return encoded_lines(spark, root)


def pad_tokens(spark: SparkSession, root: str, maxlen: int = SEQUENCE_LENGTH) -> DataFrame:
    """Id sequences fixed to 100: zeros after short ones, long ones cut at the end."""
    return encoded_lines(spark, root).select("line_no", textops.pad_sequence(F.col("ids"), maxlen).alias("padded"))


def subword_encode(spark: SparkSession, root: str, max_length: int = SUBWORD_LENGTH) -> DataFrame:
    """Subword ids and attention mask of length 128 for every line, from the piece table."""
    piece_ids, special = textops.piece_lookup(load(spark, root, "word_pieces", ["piece_id", "piece"]))
    encoded = textops.subword_encode(_all_lines(spark, root), "text", piece_ids, special, max_length)
    return encoded.select("line_no", "input_ids", "attention_mask")
