"""Quality filtering by weak supervision: rules vote, and their accuracies are estimated.

No single rule separates prose from junk, and a document that fails one of many hard limits is
often fine. Here each rule votes to keep or to reject a document, or abstains. Expectation
maximisation over the counts of vote patterns estimates how often each rule votes which way on
good and on bad documents, without any labels. The posterior probability that a document is
good then decides.

Counting words and windows and scoring are built-in functions on one row; the only shuffle is
the count of vote patterns, of which there are at most 3 to the power of the number of rules.
A null or empty text has no words and is always rejected.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsimpact.functions.bind import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

# Hard limits: a text below this many words, or with over half of its words in repeated
# windows, is rejected whatever the rules say.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

# A word of letters with at most one punctuation mark behind it.
PLAIN_WORD = (r"(?<![^\x20\x09-\x0D])[(\"'\u00bf\u00a1\u201c]?\p{L}[\p{L}\p{M}'\u2019-]*+[.,;:?!)\"'\u201d]?"
              r"(?![^\x20\x09-\x0D])")

# Each rule rejects at or above its first limit, keeps at or below its second, and abstains
# otherwise. A rule without a second limit only ever rejects. Values are shares of a text's
# words, or of its lines for ``dup_lines``.
RULES = {
    "odd_words": ("1 - n_plain / n_words", 0.4, 0.2),
    "no_short_words": ("1 - n_short / n_words", 0.97, 0.85),
    "symbols": ("n_symbols / n_words", 0.3, None),
    "shouting": ("n_upper / n_words", 0.5, None),
    "repeats": ("n_repeat_words / n_words", 0.35, None),
    "few_distinct": ("1 - n_distinct / n_words", 0.9, None),
    "dup_lines": ("n_dup_lines / n_lines", 0.4, None),
}
# Where the estimate starts: good documents are the majority, a vote to reject is strong
# evidence and a vote to keep is weak evidence, since junk is seldom bad in every way.
START_ODDS = {"good": 1.5, "reject": -2.5, "keep": 0.5}
ROUNDS = 50


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text."""
    def shared(hashes: Column) -> Column:
        def again(placed: Column) -> Column:
            """Windows whose neighbour in hash order is the same window."""
            same = lambda x, k: F.coalesce(F.get(placed, k)["h"] == x["h"], F.lit(False))
            return F.filter(placed, lambda x, k: same(x, k - 1) | same(x, k + 1))

        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.size(F.array_distinct(F.flatten(F.transform(
            let(F.sort_array(placed), again), lambda x: F.array(*[x["i"] + k for k in range(WINDOW)])))))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(shared(h))))


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``signals`` of counts over each whole text.

    Words are runs without white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in three-word windows that occur twice or more.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(body, F.lit(PLAIN_WORD)).cast("long").alias("n_plain"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            F.size(F.filter(words, lambda w: F.length(w) <= 3)).cast("long").alias("n_short"),
            F.size(F.filter(words, lambda w: (F.length(w) > 1) & (F.upper(w) == w)
                            & (F.lower(w) != w))).cast("long").alias("n_upper"))

    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    return docs.withColumn("signals", let(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)),
                                          lambda words: let(lines, lambda ls: counts(words, ls))))


def votes() -> dict[str, Column]:
    """Each rule's vote on a row with ``signals``: 0 rejects, 2 keeps, 1 abstains."""
    def vote(value: str, reject: float, keep: float | None) -> Column:
        for name in ("n_symbols", "n_words", "n_plain", "n_dup_lines", "n_lines",
                     "n_repeat_words", "n_distinct", "n_short", "n_upper"):
            value = re.sub(rf"\b{name}\b", f"signals.{name}", value)
        share = F.expr(re.sub(r"/ ([\w.]+)", r"/ nullif(\1, 0)", value))
        return F.when(share >= reject, 0).when(share <= F.lit(keep), 2).otherwise(1)

    return {name: vote(*rule) for name, rule in RULES.items()}


def fit_votes(signals: DataFrame) -> list[list[float]]:
    """Log odds that a document is good, per rule and vote; the last entry is the prior.

    ``signals`` is counted whole. Only the counts per vote pattern reach the driver, at most
    3 ** len(RULES) rows whatever the size of the input.
    """
    patterns = [(row[:-1], row[-1]) for row in
                signals.groupBy(*[v.alias(n) for n, v in votes().items()]).count().collect()]
    odds = [[START_ODDS["reject"], 0.0, START_ODDS["keep"]] for _ in RULES] + [[START_ODDS["good"]]]
    for _ in range(ROUNDS):
        # One more document of either class with each vote keeps every share above 0.
        seen = [[[1.0, 1.0] for _ in range(3)] for _ in RULES]
        total = [1.0, 1.0]
        for pattern, count in patterns:
            good = 1 / (1 + math.exp(-sum(o[v] for o, v in zip(odds, pattern)) - odds[-1][0]))
            for k, share in enumerate((1 - good, good)):
                total[k] += count * share
                for rule, vote in enumerate(pattern):
                    seen[rule][vote][k] += count * share
        odds = [[math.log(good / (total[1] + 2)) - math.log(bad / (total[0] + 2)) for bad, good in rule]
                for rule in seen] + [[math.log(total[1] / total[0])]]
        # A vote to keep never speaks against a document, nor one to reject for it.
        for rule in odds[:-1]:
            rule[0], rule[2] = min(rule[0], 0.0), max(rule[2], 0.0)
    return odds


def quality(odds: list[list[float]]) -> Column:
    """Posterior probability that a row with ``signals`` is a good document."""
    total = F.lit(odds[-1][0])
    for vote, (reject, abstain, keep) in zip(votes().values(), odds):
        total += F.when(vote == 0, reject).when(vote == 2, keep).otherwise(abstain)
    return 1 / (1 + F.exp(-total))


def base_failed() -> Column:
    """Whether a row with ``signals`` is beyond the hard limits."""
    words = F.col("signals.n_words")
    return (words < LEAST_WORDS) | (F.col("signals.n_repeat_words") > MOST_REPEATED * words)


def kept(odds: list[list[float]]) -> Column:
    """Whether a row with ``signals`` is within the hard limits and more likely good than not."""
    return ~base_failed() & (quality(odds) >= 0.5)
