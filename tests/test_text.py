"""Text expressions and encoders: hand-computed cases and a brute-force subword encoder."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from newsimpact.functions.text import clean_text, compose_text
from newsimpact.operators import textops
from newsimpact.plans import text as text_jobs
from newsimpact.sources.tables import load


def one(spark, expr, value="x", schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def test_compose_keeps_separator(spark):
    df = spark.createDataFrame([("a", None)], "title string, description string")
    assert df.select(compose_text("title", "description").alias("t")).first()["t"] == "a -"
    assert df.select(compose_text("title", "description", " ", strip=False).alias("t")).first()["t"] == "a "


def test_compose_strips_unicode_space(spark):
    df = spark.createDataFrame([(" \tTitle ", "Body\n　")], "title string, description string")
    assert df.select(compose_text("title", "description").alias("t")).first()["t"] == "Title  - Body"


@pytest.mark.parametrize("raw,want", [
    ("EUR/JPY +5% http://x.y ¡Sí!", "eur jpy 5 ¡sí!"),
    ("awwwesome", "a"),
    ("  Precio   del  ORO (sube) ", "precio del oro (sube)"),
    (None, ""),
])
def test_clean_text(spark, raw, want):
    assert one(spark, clean_text(F.col("v")), raw) == want


def test_pad_both_ways(spark):
    df = spark.createDataFrame([([5, 6, 7],), ([],)], "ids array<int>")
    post = [r["p"] for r in df.select(textops.pad_sequence(F.col("ids"), 2).alias("p")).collect()]
    pre = [r["p"] for r in df.select(textops.pad_sequence(F.col("ids"), 2, "pre", "pre").alias("p")).collect()]
    assert post == [[5, 6], [0, 0]] and pre == [[6, 7], [0, 0]]


def test_polarity_rules(spark):
    # A made-up lexicon for the test.
    lexicon = spark.createDataFrame([("good", 0.5, "word"), ("bad", -0.6, "word"), ("great", 0.9, "word"),
                                     ("very", 1.5, "intensifier"), ("extremely", 2.0, "intensifier"),
                                     ("not", -1.0, "negator")], "term string, score double, kind string")
    texts = spark.createDataFrame([(1, "Very good"), (2, "not GOOD"), (3, "good, bad"), (4, "nothing here"),
                                   (5, "very very good"), (6, "extremely great"), (7, "")], "id long, text string")
    for scored in (textops.polarity(texts, lexicon, "id"), textops.polarity_by_join(texts, lexicon, "id", "text")):
        got = {r["id"]: (r["polarity"], r["n_matched"]) for r in scored.collect()}
        assert got[1] == (pytest.approx(0.75), 1) and got[2] == (pytest.approx(-0.25), 1)
        assert got[3] == (pytest.approx(-0.05), 2) and got[4] == (0.0, 0) and got[7] == (0.0, 0)
        assert got[5] == (pytest.approx(0.75), 1) and got[6] == (pytest.approx(1.0), 1)


def _pre_tokens(text):
    out, word = [], ""
    for ch in text.lower():
        if ch.isspace() or ch in "\x1c\x1d\x1e\x1f":
            if word:
                out.append(word)
            word = ""
        elif unicodedata.category(ch)[0] in "PS":
            if word:
                out.append(word)
            out.append(ch)
            word = ""
        else:
            word += ch
    if word:
        out.append(word)
    return out


def _wordpiece(word, vocab):
    if len(word) > 100:
        return ["[UNK]"]
    pieces, pos = [], 0
    while pos < len(word):
        for end in range(len(word), pos, -1):
            cand = ("##" if pos else "") + word[pos:end]
            if cand in vocab:
                pieces.append(cand)
                pos = end
                break
        else:
            return ["[UNK]"]
    return pieces


def test_subwords_match_brute_force(spark, small_dir):
    pieces = {r["piece"]: r["piece_id"] for r in load(spark, small_dir, "word_pieces").collect()}
    rows = text_jobs.subword_encode(spark, small_dir).collect()
    lines = {r["line_no"]: r for r in load(spark, small_dir, "news_rows").collect()}
    assert len(rows) == len(lines)
    for r in rows:
        src = lines[r["line_no"]]
        text = ((src["title"] or "") + " - " + (src["description"] or "")).strip()
        ids = [pieces[p] for w in _pre_tokens(text) for p in _wordpiece(w, pieces)][:126]
        want = [pieces["[CLS]"], *ids, pieces["[SEP]"]]
        assert r["input_ids"] == want + [0] * (128 - len(want))
        assert r["attention_mask"] == [1] * len(want) + [0] * (128 - len(want))


def test_large_piece_tables_encode_like_small_ones(spark):
    few = [(i, p) for i, p in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "euro", "##zone", "falls", "e", "##u"])]
    many = few + [(i, f"##\u00e9{i}") for i in range(len(few), 150_000)]
    texts = spark.createDataFrame([("Eurozone falls eu xyz",), ("",), (None,)], "text string")

    def encoded(pieces):
        table = spark.createDataFrame(pieces, "piece_id long, piece string")
        rows = textops.subword_encode(texts, "text", *textops.piece_lookup(table), max_length=10).collect()
        return [r["input_ids"] for r in rows]

    assert encoded(many) == encoded(few)
    assert encoded(many)[0] == [2, 4, 5, 6, 7, 8, 1, 3, 0, 0]


def test_pieces_by_pattern_equal_those_by_length(spark):
    """Both searches give the pieces of a step-by-step encoder, whatever characters pieces and words hold."""
    pieces = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "a", "ab", "abc", "b", "##b", "##ba", "##c", "##cab", "##a\U0001f4c8", "é",
              "##é", "#", "##", "", " ", "a b", "## c", "##-", "-", ".", "$", "\\", "(", "[", "^", "##^", "\U0001f4c8",
              "a" * 101, "##" + "c" * 99, "##" + "c" * 100, "A"]
    ids = {p: i for i, p in enumerate(pieces)}
    table = spark.createDataFrame([*((i, p) for p, i in ids.items()), (99, None)], "piece_id long, piece string")
    # Made-up texts: random runs of the characters above, white space and a letter that no piece has.
    rng = random.Random(5)
    texts = ["".join(rng.choices("aaabbbcccé#-.$\\([^A\U0001f4c8x \n\u00a0\x1c", k=rng.randrange(60))) for _ in range(400)]
    texts += ["a" + "c" * 99, "a" + "c" * 100, "a" * 100, "a" * 101, "abcab-c a b", "\n", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, text string")

    def encoded(**limit):
        piece_ids, special = textops.piece_lookup(table, **limit)
        return {r["k"]: r["input_ids"] for r in textops.subword_encode(rows, "text", piece_ids, special, 60).collect()}

    by_pattern = encoded()
    assert by_pattern == encoded(most=0)
    for k, text in enumerate(texts):
        body = [ids[p] for w in _pre_tokens(text or "") for p in _wordpiece(w, ids)][:58]
        assert by_pattern[k] == [2, *body, 3] + [0] * (58 - len(body)), text
