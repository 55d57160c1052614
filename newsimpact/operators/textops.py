"""Text features: lexicon polarity, word vocabulary and ids, padding, subword encoding.

Lookup tables (the polarity lexicon, the subword piece table, a fitted vocabulary) are as large as
their makers chose, not as the data. They travel with the plan as hashed tables and every text is
encoded by one projection with built-in higher-order functions: no shuffle, no join, no Python
worker. A lexicon beyond a stated size is joined with the words instead.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsimpact.functions.lookup import lookup
from newsimpact.functions.text import letter_digit_words, subword_pre_tokens, vocab_words

NEGATOR_FACTOR = -0.5
PAD_ID, OOV_ID = 0, 1
NUM_WORDS = 5000
MAX_WORD_CHARS = 100
# Lexicon entries that may travel with a plan.
LEXICON_ROWS = 200_000
# Piece tables up to this size are searched by one pattern, which Spark compares with the last one for
# every text. With more pieces that costs more than it saves.
PATTERN_PIECES = 5_000


# ---------------------------------------------------------------- polarity

def polarity(texts: DataFrame, lexicon: DataFrame, key: str, text: str = "text", most: int = LEXICON_ROWS) -> DataFrame:
    """Adds ``polarity`` in [-1, 1] and ``n_matched`` to every row of ``texts``.

    Words are maximal runs of Unicode letters and digits, case ignored. A lexicon word scores
    its value, times the preceding word's score if that is an intensifier, or times -0.5 if it
    is a negator; each score is clipped to [-1, 1] and the polarity is their mean (0 if none).
    A lexicon of more than ``most`` entries is joined instead of travelling with the plan.
    """
    lexicon = lexicon.where(F.col("term").isNotNull())
    rows = lexicon.select(F.lower("term").alias("term"), "score", "kind").limit(most + 1).collect()
    if len(rows) > most:
        return polarity_by_join(texts, lexicon, key, text)
    words = {r["term"]: float(r["score"]) for r in rows if r["kind"] == "word"}
    mods = {r["term"]: (float(r["score"]) if r["kind"] == "intensifier" else NEGATOR_FACTOR)
            for r in rows if r["kind"] in ("intensifier", "negator")}
    word_score, factor = lookup(words, "double"), lookup(mods, "double")
    # Each array is its own column, computed once per row: higher-order functions get no
    # common-subexpression elimination, so an expression used inside a lambda would be
    # re-evaluated for every element.
    with_words = texts.withColumn("_w", letter_digit_words(F.col(text)))
    with_prev = with_words.withColumn(
        "_p", F.concat(F.array(F.lit(None).cast("string")), F.slice("_w", 1, F.greatest(F.size("_w") - 1, F.lit(0)))))

    def score(w, p):
        base = word_score(w)
        mult = F.coalesce(factor(p), F.lit(1.0))
        return F.when(base.isNotNull(), F.least(F.greatest(base * mult, F.lit(-1.0)), F.lit(1.0)))

    scored = with_prev.withColumn("_scores", F.filter(F.zip_with("_w", "_p", score), lambda v: v.isNotNull()))
    return (scored.withColumn("n_matched", F.size("_scores").cast("bigint"))
            .withColumn("polarity", F.when(F.col("n_matched") > 0,
                                           F.aggregate("_scores", F.lit(0.0), lambda a, v: a + v) / F.col("n_matched"))
                        .otherwise(F.lit(0.0)))
            .drop("_w", "_p", "_scores"))


def polarity_by_join(texts: DataFrame, lexicon: DataFrame, key: str, text: str) -> DataFrame:
    """The same by joins, for a lexicon too large to travel with the plan."""
    lex = lexicon.select(F.lower("term").alias("term"), "score", "kind")
    words = lex.where(F.col("kind") == "word").select(F.col("term").alias("_w"), F.col("score").alias("_base"))
    mods = lex.where(F.col("kind").isin("intensifier", "negator")).select(
        F.col("term").alias("_p"),
        F.when(F.col("kind") == "negator", F.lit(NEGATOR_FACTOR)).otherwise(F.col("score")).alias("_mult"))
    arr = letter_digit_words(F.col(text))
    exploded = texts.select(key, F.posexplode(arr).alias("_i", "_w"), arr.alias("_arr")) \
        .withColumn("_p", F.when(F.col("_i") > 0, F.element_at("_arr", F.greatest(F.col("_i"), F.lit(1)))))
    hits = (exploded.join(words, "_w", "inner").join(mods, "_p", "left")
            .select(key, F.least(F.greatest(F.col("_base") * F.coalesce("_mult", F.lit(1.0)), F.lit(-1.0)),
                                 F.lit(1.0)).alias("_s")))
    agg = hits.groupBy(key).agg(F.avg("_s").alias("polarity"), F.count(F.lit(1)).alias("n_matched"))
    return (texts.join(agg, key, "left")
            .withColumn("polarity", F.coalesce("polarity", F.lit(0.0)))
            .withColumn("n_matched", F.coalesce("n_matched", F.lit(0)).cast("bigint")))


# ---------------------------------------------------------------- word vocabulary

def fit_vocabulary(corpus: DataFrame, key: str, text: str = "text", num_words: int = NUM_WORDS) -> DataFrame:
    """(token, token_id, frequency): the most frequent words, ids from 2, ids below num_words.

    Ties in frequency go to the word seen first in (key, position) order. Counting is a
    grouped aggregate with map-side combining; the ranking keeps only the top words with a
    per-partition top-k, never a full sort of all words.
    """
    words = corpus.select(key, F.posexplode(vocab_words(F.col(text))).alias("_pos", "token"))
    counted = words.groupBy("token").agg(F.count(F.lit(1)).alias("frequency"),
                                         F.min(F.struct(F.col(key).alias("k"), F.col("_pos").alias("p"))).alias("_first"))
    keep = max(0, num_words - 2)
    order = [F.col("frequency").desc(), F.col("_first").asc()]
    top = counted.orderBy(*order).limit(keep)
    # At most num_words - 2 rows remain, so numbering them in one partition is bounded.
    ranked = top.coalesce(1).withColumn("token_id", (F.row_number().over(Window.orderBy(*order)) + 1).cast("int"))
    return ranked.select("token", "token_id", F.col("frequency").cast("bigint").alias("frequency"))


def vocabulary_ids(vocabulary: DataFrame) -> Callable[[Column], Column]:
    """A function from a word column to its id in ``vocabulary``, null for unknown words."""
    rows = vocabulary.select("token", "token_id").collect()
    return lookup({r["token"]: int(r["token_id"]) for r in rows}, "int")


def encode_words(text: Column, word_id: Callable[[Column], Column], oov_id: int | None = OOV_ID) -> Column:
    """Word ids in text order; unknown words become ``oov_id`` (or vanish if it is None)."""
    ids = F.transform(vocab_words(text), word_id)
    if oov_id is None:
        return F.filter(ids, lambda i: i.isNotNull())
    return F.transform(ids, lambda i: F.coalesce(i, F.lit(oov_id)))


def pad_sequence(ids: Column, maxlen: int, padding: str = "post", truncating: str = "post",
                 value: int = PAD_ID) -> Column:
    """Fix an id array to ``maxlen``: pad with ``value`` and cut at the end or the front."""
    n = F.size(ids)
    if truncating == "post":
        cut = F.slice(ids, 1, maxlen)
    else:
        cut = F.slice(ids, F.greatest(n - maxlen + 1, F.lit(1)), maxlen)
    fill = F.array_repeat(F.lit(value), F.greatest(F.lit(maxlen) - F.size(cut), F.lit(0)))
    return F.concat(cut, fill) if padding == "post" else F.concat(fill, cut)


# ---------------------------------------------------------------- subwords

def piece_lookup(word_pieces: DataFrame, most: int = PATTERN_PIECES) -> tuple[Callable[[Column], Column], dict]:
    """A function from an array of words to the ids of all their pieces, and the special ids.

    A word's pieces are the longest that match, from its start on; a word that they cannot cover, or
    of more than 100 characters, is one unknown id. Tables of more than ``most`` pieces are searched
    by trying every length at every position instead of by a pattern.
    """
    rows = word_pieces.select("piece", "piece_id").where(F.col("piece").isNotNull()).collect()
    ids = {r["piece"]: int(r["piece_id"]) for r in rows}
    special = {p: ids[p] for p in ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]") if p in ids}
    if len(ids) <= most:
        return _by_pattern(ids, special["[UNK]"]), special
    piece_id, longest = lookup(ids, "bigint"), max(map(len, ids))
    return lambda words: F.flatten(F.transform(words, lambda w: _encode_word(w, piece_id, special["[UNK]"], longest))), special


def _longest_of(pieces: Iterable[str]) -> str:
    """A pattern for the longest of ``pieces`` that the text goes on with; it shares their common beginnings."""
    rests = defaultdict(list)
    for piece in pieces:
        rests[piece[:1]].append(piece[1:])
    if not rests:
        return "(?!)"
    ends = rests.pop("", None)
    # Branches are tried in order, so those with the most pieces come first.
    branches = [re.escape(char) + _longest_of(rest) for char, rest in sorted(rests.items(), key=lambda r: -len(r[1]))]
    return f"(?:{'|'.join(branches)})" + ("?" if ends else "") if branches else ""


def _by_pattern(ids: dict[str, int], unknown: int) -> Callable[[Column], Column]:
    """Finds the pieces of all words in one pass over the words joined by spaces.

    Pieces that start a word are found, and looked up, with the space before them.
    """
    usable = [p for p in ids if 0 < len(p.removeprefix("##")) <= MAX_WORD_CHARS and " " not in p]
    starts = [p for p in usable if not p.startswith("##")]
    later = [p[2:] for p in usable if p.startswith("##")]
    more = f"(?>{_longest_of(later)})"
    pattern = "|".join([
        # The start of a word that is short enough and that further pieces cover to its end.
        f" (?![^ ]{{{MAX_WORD_CHARS + 1}}})(?>{_longest_of(starts)})(?={more}*+(?![^ ]))",
        # The next piece of such a word.
        rf"\G{more}",
        # Any other word as a whole.
        " [^ ]+"])
    piece_id = lookup({f" {p}": ids[p] for p in starts} | {p: ids[f"##{p}"] for p in later}, "bigint")

    def encode(words: Column) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit(" "), F.array_join(words, " ")), F.lit(pattern), F.lit(0))
        return F.transform(found, lambda p: F.coalesce(piece_id(p), F.lit(unknown).cast("bigint")))

    return encode


def _encode_word(word: Column, piece_id: Callable[[Column], Column], unknown: int, longest: int) -> Column:
    """Ids of the greedy longest-match pieces of one word; the unknown id if it cannot be covered.

    At each position the candidate lengths are tried from the longest down and the search
    stops at the first piece found (``coalesce`` evaluates lazily).
    """
    n = F.length(word)
    init = F.struct(F.lit(0).alias("pos"), F.array().cast("array<bigint>").alias("pieces"),
                    F.lit(False).alias("bad"))

    def piece_at(pos: Column, length: Column) -> Column:
        prefix = F.when(pos == 0, F.lit("")).otherwise(F.lit("##"))
        return F.concat(prefix, F.substring(word, pos + 1, length))

    def step(acc, _):
        pos = acc["pos"]
        top = F.least(n - pos, F.lit(longest))
        found = F.aggregate(F.sequence(F.greatest(top, F.lit(1)), F.lit(1), F.lit(-1)), F.lit(None).cast("int"),
                            lambda hit, L: F.coalesce(hit, F.when(piece_id(piece_at(pos, L)).isNotNull(), L)))

        def advance(L):
            return (F.when(L.isNull(), F.struct(pos.alias("pos"), acc["pieces"].alias("pieces"), F.lit(True).alias("bad")))
                    .otherwise(F.struct((pos + L).alias("pos"),
                                        F.array_append(acc["pieces"], piece_id(piece_at(pos, L))).alias("pieces"),
                                        F.lit(False).alias("bad"))))

        # The match length is bound once through a one-element array, so it is not re-searched.
        moved = F.element_at(F.transform(F.array(found), advance), 1)
        return F.when(acc["bad"] | (pos >= n), acc).otherwise(moved)

    def finish(acc):
        return F.when((n > MAX_WORD_CHARS) | acc["bad"], F.array(F.lit(unknown).cast("bigint"))).otherwise(acc["pieces"])

    return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), init, step, finish)


def subword_encode(texts: DataFrame, text: str, piece_ids: Callable[[Column], Column], special: dict,
                   max_length: int = 128) -> DataFrame:
    """Adds ``input_ids`` and ``attention_mask`` of fixed length: [CLS] pieces [SEP], then [PAD].

    The piece ids are computed once into a column and both outputs are read from it.
    """
    body = F.slice(piece_ids(subword_pre_tokens(F.col(text))), 1, max_length - 2)
    seq = F.concat(F.array(F.lit(special["[CLS]"]).cast("bigint")), body,
                   F.array(F.lit(special["[SEP]"]).cast("bigint")))
    with_seq = texts.withColumn("_seq", seq).withColumn("_real", F.size("_seq"))
    pad = F.lit(max_length) - F.col("_real")
    return (with_seq
            .withColumn("input_ids", F.concat("_seq", F.array_repeat(F.lit(special["[PAD]"]).cast("bigint"), pad)))
            .withColumn("attention_mask", F.concat(F.array_repeat(F.lit(1), F.col("_real")), F.array_repeat(F.lit(0), pad)))
            .drop("_seq", "_real"))
