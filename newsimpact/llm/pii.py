"""Personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is built-in functions on one row, so no text is shuffled and nothing runs in Python.

Kinds and what confirms them:

- ``email``, ``ip`` (four parts up to 255), ``card`` (13 to 19 digits, Luhn) and ``phone``
  (a plus sign and 9 to 15 digits) always count once confirmed; words nearby raise their score;
- ``iban`` counts when its remainder modulo 97 is 1;
- ``national_id`` (``123-45-6789``) has no checksum and counts only beside a word that names it.

A null or empty text has no personal data. Repeated rows each get their own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsimpact.functions.bind import let
from newsimpact.llm.spans import find_spans

# Possessive quantifiers keep long runs of letters or digits linear: a match can only start
# where such a run starts, or where the match before it ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
        r"(?![A-Za-z0-9])")
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Words that name a kind of personal data; one of them within CONTEXT characters raises a score.
NEARBY = {
    "email": r"(?i)e-?mail|contact|write to|correo|courriel",
    "ip": r"(?i)\bip\b|address|host|server",
    "card": r"(?i)card|visa|mastercard|credit|payment|karte|carte|tarjeta",
    "phone": r"(?i)phone|\btel\b|call|mobile|fax|telefon",
    "iban": r"(?i)iban|account|bank|konto|compte|cuenta",
    "national_id": r"(?i)\bssn\b|social security|national id",
}
CONTEXT = 40
# Score of a confirmed span on its own, and what a word nearby adds.
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
NEARBY_SCORE = 0.3
# National identifiers need at least this score, which they reach only with a word nearby.
LEAST_SCORE = 0.5


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account number without spaces has remainder 1 modulo 97."""
    turned = F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        value = F.conv(sign, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: let(F.ltrim(part, F.lit("0")), lambda n: (
            F.length(n) <= 3) & (F.coalesce(n.try_cast("int"), F.lit(0)) <= 255)))
    if kind == "card":
        return let(_digits(match), lambda d: F.length(d).between(13, 19) & luhn(d))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return mod97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str) -> Column:
    def scored(s: Column) -> Column:
        near = s["before"].rlike(NEARBY[kind]) | s["after"].rlike(NEARBY[kind])
        score = F.lit(BASE_SCORE[kind]) + F.when(near, NEARBY_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))

    found = F.filter(find_spans(text, pattern, CONTEXT), lambda s: _confirmed(kind, s["match"]))
    return F.transform(found, scored)


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "personal_data") -> DataFrame:
    """``docs`` with an array column of spans (kind, start, end, score), by kind, then start.

    Kinds come in the order email, ip, card, phone, iban, national_id. Columns of ``docs`` are
    kept; one that is named as ``output`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")

    def only_with(sign: str, spans: Column) -> Column:
        """Skip a text without the character that every match of the kind holds."""
        return F.when(F.contains(body, F.lit(sign)), spans).otherwise(none)

    national = F.filter(_spans(body, "national_id", NATIONAL_ID), lambda s: s["score"] >= LEAST_SCORE)
    return docs.withColumn(output, F.concat(
        only_with("@", _spans(body, "email", EMAIL)),
        only_with(".", _spans(body, "ip", IP)),
        _spans(body, "card", CARD),
        only_with("+", _spans(body, "phone", PHONE)),
        _spans(body, "iban", IBAN),
        only_with("-", national)))
