"""Main text of web pages, with the template of each site deduced from its pages.

Pages of one site come from a template: the same elements and labels around texts that differ. A
token, which is an element with its class or a block of text, has an occurrence vector: how often
it stands on each page of the site. Tokens with equal vectors form an equivalence class. A class
that holds elements and is found on enough pages is a part of the template, nested in the part
whose pages include its own, so its texts are labels and notices rather than content. What remains
are the slots that pages fill, and the main text is what stands in the slots: a sentence that every
story holds stays where it shares an element with texts that differ. Pages with the same
content count once, as copies of a page say nothing about what its site repeats; and an article that
is marked as one is kept whole.

Only hashes of tokens are grouped. Vectors are folded into fixed-size sums before the shuffle, so
a site with most of all pages costs no more per task than any other.

Defined cases: a null or empty page has an empty text; a null address counts as a site of its own;
a site with few pages has no template, and its articles are found by their elements alone.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from newsimpact.sources.tables import bounded_broadcast

# A part of a template is found on at least this many pages of its site.
LEAST_PAGES = 8
# Sites whose templates may be sent to all tasks.
SITES = 20_000

ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*"
# Elements whose content is no text of the page. The first kind runs to the end of the page if it
# isn't closed, as in browsers.
RAW = re.compile(rf"<(script|style|title|textarea|iframe)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
                 rf"|<(noscript|template|svg|select|object|canvas)\b{ATTRIBUTES}>.*?</\2\s*>", re.I | re.S)
COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>|<[!?][^>]*>")
MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that hold other blocks, and those that start a new block of text.
CONTAINERS = set("article aside blockquote body details dialog div dl fieldset figure footer form header "
                 "main menu nav ol section table ul".split())
BLOCKS = CONTAINERS | set("address caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend li "
                          "p pre summary tbody td tfoot th thead tr".split())
# Elements, and words in classes, ids and roles, of what surrounds an article.
ASIDE = set("aside dialog footer menu nav".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|aside|footer|"
    r"masthead|notices?|cookies?|consent|gdpr|popup|modal|comments?|replies|disqus|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|signup|login|search|pagination|pager)(?:$|[\s_-])", re.I)
# Classes that tell how a page is laid out or what is switched on, not what the element holds.
LAYOUT = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed))(?!\S)", re.I)


def token(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


# Where less than this share of an unmarked page's text stands outside all elements that are named as
# surroundings, the outermost of them hold the page itself.
LITTLE = 0.1


def blocks(page: str) -> Iterator[tuple[str, str, tuple[int, float] | None, float, int]]:
    """Elements and texts of ``page`` in order: the element's name and class, or an empty string; the
    text; the article it stands in, as its number and depth; its own depth; and the number of the
    innermost element around it. Depth counts the forms and the elements around it whose classes name what
    surrounds an article; it is infinite in an element that is made for that, such as ``nav``."""
    page = COMMENT.sub(" ", page)
    page = RAW.sub(" ", page)
    # Open containers: element, article, depth and number.
    stack = [("", None, 0, 0)]
    block_depth, words, at, articles, opened = 0, [], 0, 0, 0

    def text() -> str:
        found = " ".join(html.unescape("".join(words)).split())
        words.clear()
        return found

    for tag in [*TAG.finditer(page), None]:
        words.append(page[at:tag.start() if tag else len(page)])
        at = tag.end() if tag else at
        name = (tag[2] or "").lower() if tag else "html"
        if name == "br":
            words.append(" ")
        if name not in BLOCKS:
            continue
        _, article, depth, number = stack[-1]
        if found := text():
            yield "", found, article, depth + block_depth, number
        block_depth = 0
        if tag is None:
            return
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            continue
        marks = " ".join("".join(m) for m in MARKED.findall(tag[3])) if tag[3] else ""
        if name in ASIDE or name == "header" and not article:
            more = math.inf
        else:
            # The class of an article says what it is about, not that it is none.
            more = int(name == "form" or name not in ("article", "main", "body") and bool(ASIDE_WORDS.search(LAYOUT.sub("", marks))))
        yield f"{name}.{marks}", "", article, depth, number
        if name in ("article", "main"):
            articles += 1
            article = articles, depth
        if name in CONTAINERS:
            opened += 1
            stack.append((name, article, depth + more, opened))
        else:
            block_depth = more


def content(found: Iterable[tuple]) -> tuple[list[tuple[str, int]], bool]:
    """Of a page's ``blocks``, the texts of the article, or all if none is marked, each with the number of
    its element, and whether an article is marked.

    An element whose class names a surrounding, but which holds the longest article, is none; nor is one
    that holds nearly all of a page without a marked article.
    """
    texts = [(found, article, depth, number) for _, found, article, depth, number in found if found and depth < math.inf]
    sizes = Counter()
    if any(article for _, article, _, _ in texts):
        for found, article, depth, _ in texts:
            if depth == (article[1] if article else 0):
                sizes[article or (0, 0)] += len(found)
        deepest = max(sizes, key=sizes.get)[1] if sizes else 0
    else:
        for found, _, depth, _ in texts:
            sizes[depth] += len(found)
        deepest, outside = 0, 0
        for deepest in sorted(sizes):
            outside += sizes[deepest]
            if outside >= LITTLE * sizes.total():
                break
    texts = [(found, article, number) for found, article, depth, number in texts if depth <= deepest]
    marked = any(article for _, article, _ in texts)
    return [(found, number) for found, article, number in texts if article or not marked], marked


def main_text(page: str | None, template: set[int]) -> str:
    """The content of ``page``. If no article is marked, without the texts in ``template`` that don't
    share their element with others."""
    texts, marked = content(blocks(page or ""))
    slots = {number for found, number in texts if marked or token(found) not in template}
    return "\n".join(found for found, number in texts if number in slots)


def site(url: str):
    """The host of an address column, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def deduce_templates(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Per ``site``, the hashes of the texts that belong to its template."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(*(c.to_pylist() for c in batch.columns)):
                parts = list(blocks(source or ""))
                counts = Counter((token(name or found), not name) for name, found, *_ in parts)
                rows.append((host, token("\n".join(text for text, _ in content(parts)[0])),
                             [{"token": t, "is_text": is_text, "n": n} for (t, is_text), n in sorted(counts.items())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 3, kinds)],
                names=["site", "page", "tokens"])

    kinds = [pa.string(), pa.int64(), pa.list_(pa.struct([("token", pa.int64()), ("is_text", pa.bool_()), ("n", pa.int32())]))]
    found = pages.select(site(url).alias("site"), F.col(page).alias("page")) \
        .mapInArrow(tokens, "site string, page long, tokens array<struct<token:long,is_text:boolean,n:int>>") \
        .groupBy("site", "page").agg(F.min("tokens").alias("tokens")).select("site", "page", F.inline("tokens"))
    vectors = found.groupBy("site", "token", "is_text").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"))
    classes = vectors.where(F.col("pages") >= LEAST_PAGES).groupBy("site", "pages", "vector").agg(
        F.bool_or(~F.col("is_text")).alias("has_element"),
        F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
    return classes.where(F.col("has_element") & (F.size("texts") > 0)) \
        .groupBy("site").agg(F.flatten(F.collect_list("texts")).alias("template"))


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", output: str = "text",
                 store: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """``pages`` with their main text: blocks in page order, one on each line.

    ``store(df, name)`` writes a table. With it, templates of up to ``SITES`` sites are sent to the pages,
    which then don't move; otherwise pages meet their template by site.
    """
    @F.pandas_udf(StringType())
    def extracted(page: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, set() if t is None else set(t)) for p, t in zip(page, template)], dtype=object)

    templates = deduce_templates(pages, url, page).withColumnRenamed("site", "_site") \
        .withColumnRenamed("template", "_template")
    if store:
        templates = bounded_broadcast(store(templates, "site_templates"), SITES)
    kept = [c for c in pages.columns if c != output]
    joined = pages.withColumn("_of", site(url)).join(templates, F.col("_of") == F.col("_site"), "left")
    return joined.withColumn("_found", extracted(F.col(page), F.col("_template"))) \
        .select(*kept, F.col("_found").alias(output))
