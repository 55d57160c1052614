"""Text expressions: composing article text, cleaning it and splitting it into words.

All are built-in Spark expressions. Patterns carry ``(?U)`` so that ``\\s`` and friends follow
Unicode, which makes a no-break space count as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at the ends of a string: Unicode white space plus the four information
# separators that Python's str.strip also removes.
_OUTER_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Characters kept by the modelling cleaner; everything else becomes a space.
CLEAN_ALLOWED = "a-z0-9áéíóúüñ.,;:¡!¿?() "
# Links removed by the cleaner: 'http' or 'www' plus any one character, then non-space text.
CLEAN_LINKS = r"(?Ud)http\S+|www.\S+"

# ASCII punctuation, apart from the apostrophe, that the vocabulary splitter turns into spaces,
# together with tab and newline.
VOCAB_FILTERS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove outer Unicode white space, tabs and newlines included; inner text is untouched."""
    return F.regexp_replace(_c(col), _OUTER_WS, "")


def compose_text(title: Column | str, description: Column | str, sep: str = " - ",
                 strip: bool = True) -> Column:
    """``title + sep + description`` with nulls as ''; the separator stays if a side is empty."""
    joined = F.concat(F.coalesce(_c(title), F.lit("")), F.lit(sep),
                      F.coalesce(_c(description), F.lit("")))
    return strip_ws(joined) if strip else joined


def clean_text(col: Column | str) -> Column:
    """Lower-case, drop links, keep only the allowed characters, single spaces, trimmed."""
    text = F.lower(F.coalesce(_c(col), F.lit("")))
    text = F.regexp_replace(text, CLEAN_LINKS, "")
    text = F.regexp_replace(text, f"[^{CLEAN_ALLOWED}]", " ")
    text = F.regexp_replace(text, " +", " ")
    return F.regexp_replace(text, "^ +| +$", "")


def _char_class(chars: str) -> str:
    escaped = "".join("\\" + ch if ch in "\\[]^-&" else ch for ch in chars)
    return "[" + escaped.replace("\t", "\\t").replace("\n", "\\n") + "]"


def vocab_words(col: Column | str) -> Column:
    """Words for the frequency vocabulary: lower-case, filters to spaces, split on spaces.

    Other characters (curly quotes, accents, no-break spaces) stay inside words.
    """
    text = F.regexp_replace(F.lower(F.coalesce(_c(col), F.lit(""))), _char_class(VOCAB_FILTERS), " ")
    return F.filter(F.split(text, " "), lambda w: w != "")


def letter_digit_words(col: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased, in text order."""
    text = F.lower(F.coalesce(_c(col), F.lit("")))
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def subword_pre_tokens(col: Column | str) -> Column:
    """Lower-case words split on white space, each punctuation or symbol character on its own."""
    text = F.lower(F.coalesce(_c(col), F.lit("")))
    spaced = F.regexp_replace(text, r"([\p{P}\p{S}])", " $1 ")
    return F.filter(F.split(spaced, r"(?U)[\s\x1c-\x1f]+"), lambda w: w != "")
