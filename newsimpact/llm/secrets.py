"""Credentials in texts, with weak parts reported only beside what completes them.

Some strings are credentials on their own: an assignment to a name such as ``password``, an
access identifier, a long hexadecimal string. Others, such as 40 random letters and digits or
a service address, mean nothing alone. The parts of one credential stand close together, so
parts are joined by interval: a weak secret is reported when an access identifier lies in the
same scope, and an endpoint when a secret does. Texts are swept once from either side, which
keeps the join linear in the number of parts, on one row and with built-in functions only.

A null or empty text has no secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsimpact.functions.bind import let
from newsimpact.llm.spans import find_spans, running

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
# Forty letters and digits standing free, or right after the equals sign of an assignment; upper and
# lower case and a digit must be among them.
WEAK = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
WEAK_HOLDS = ["[0-9]", "[A-Z]", "[a-z]"]
ENDPOINT = r"(?i)\bhttps?://[a-z0-9.-]+(?::[0-9]+)?"
LEAST_ASSIGNED = 12
# Parts of one credential lie within this many characters of each other.
SCOPE = 300

KINDS = ["assign", "access", "hex", "weak_secret", "endpoint"]
CREDENTIALS = ["assign", "access", "weak_secret"]
# What must lie in the scope of a weak part for it to count.
PARTNERS = {"weak_secret": ["access"], "endpoint": ["assign", "access", "hex"]}


def _spans(text: Column, kind: str, pattern: str) -> Column:
    found = find_spans(text, pattern)
    if kind == "assign":
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["match"], pattern, 2))
                         >= LEAST_ASSIGNED)
    if kind == "weak_secret":
        found = F.filter(found, lambda s: s["match"].rlike(WEAK_HOLDS[0])
                         & s["match"].rlike(WEAK_HOLDS[1]) & s["match"].rlike(WEAK_HOLDS[2]))
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
        F.lit(kind).alias("kind"), s["end"].alias("end")))


def _linked(parts: Column) -> Column:
    """``parts``, in order of their start, without the weak ones that nothing completes."""
    far = F.lit(-(1 << 40)).cast("long")

    def nearest(acc: Column, part: Column, edge: Column, latest) -> Column:
        """Per partner kind, the edge of the last such part that the sweep has passed."""
        return F.struct(*[F.when(part["kind"] == k, latest(acc[k], edge)).otherwise(acc[k]).alias(k)
                          for k in ("assign", "access", "hex")])

    nothing = F.struct(*[far.alias(k) for k in ("assign", "access", "hex")])
    ahead = running(parts, nothing,
                    lambda acc, p: nearest(acc, p, p["end"], F.greatest))
    behind = F.reverse(running(F.reverse(parts), nothing,
                               lambda acc, p: nearest(acc, p, -p["start"], F.greatest)))

    def counts(part: Column, left: Column, right: Column) -> Column:
        keep = F.lit(True)
        for kind, partners in PARTNERS.items():
            beside = F.lit(False)
            for k in partners:
                beside |= (part["start"] - left[k] <= SCOPE) | (-right[k] - part["end"] <= SCOPE)
            keep &= (part["kind"] != kind) | beside
        return keep

    return let(ahead, lambda left: let(behind, lambda right: F.filter(
        parts, lambda part, i: counts(part, F.get(left, i), F.get(right, i)))))


def find_secrets(docs: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """``docs`` with an array column of spans (start, rank, kind, end), by start, then kind.

    Columns of ``docs`` are kept; one that is named as ``output`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    access = F.when(F.contains(body, F.lit("AKIA")), _spans(body, "access", ACCESS)).otherwise(none)
    endpoints = F.when(F.contains(body, F.lit("://")), _spans(body, "endpoint", ENDPOINT)).otherwise(none)

    def whole(access: Column) -> Column:
        # Weak secrets count only beside an access identifier, so other texts need no search.
        weak = F.when(F.size(access) > 0, _spans(body, "weak_secret", WEAK)).otherwise(none)
        parts = F.concat(_spans(body, "assign", ASSIGN), access, _spans(body, "hex", HEX), weak, endpoints)
        return let(F.sort_array(parts), lambda p: F.when(
            F.exists(p, lambda s: s["kind"].isin(*PARTNERS)), _linked(p)).otherwise(p))

    return docs.withColumn(output, let(access, whole))


def credentials(spans: Column) -> Column:
    """The ``spans`` that their surroundings make credentials: assigned values, access identifiers and the
    secrets beside them. A hexadecimal string alone may be an order number or a commit, and an address public."""
    return F.filter(spans, lambda s: s["kind"].isin(*CREDENTIALS))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that ``spans``, in order of their start, cover replaced by ``mark``."""
    # What stands before each span, from the furthest end so far; overlapping spans leave nothing.
    ends = running(F.transform(spans, lambda s: s["end"]), F.lit(0).cast("long"), F.greatest)

    def pieces(ends: Column) -> Column:
        def piece(span: Column, k: Column) -> Column:
            before = F.coalesce(F.get(ends, k - 1), F.lit(0))
            return F.when((span["start"] < before) & (k > 0), "").otherwise(F.concat(
                F.substring(text, (before + 1).cast("int"), (span["start"] - before).cast("int")), F.lit(mark)))

        rest = F.substring(text, (F.element_at(ends, -1) + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    return F.when(F.size(spans) > 0, let(ends, pieces)).otherwise(text)
