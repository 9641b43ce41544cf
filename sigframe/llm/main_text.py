"""Main text of web pages, by the maximum-scoring run of words and tags.

Words score positive and tags negative, with weights learned from pages that
mark their article themselves. One linear scan finds the contiguous run with
the highest sum; the innermost element around that run is the main content.
Menus, adverts, comments and other side matter inside it are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.session import table_path

# Comments and declarations, elements whose content is no markup, and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b[^>]*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|title|canvas|audio|video)\b"
    r"[^>]*+>.*?(?:</\1[^>]*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>?"
    r"|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIDE_TAGS = frozenset("nav aside footer form button menu dialog head".split())
# Words of class, id and role attributes that name side matter.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs byline comment comments"
    " complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice notices notification pagination pager popup promo promotion promoted recommended"
    " related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription"
    " tags toolbar widget widgets".split()
)
MAIN_NAMES = frozenset("article body content entry main post story text".split())
CONTENT_TAGS = frozenset({"article", "main"})
WEIGHTS = {"": 0.5, "a": -2.0, "li": -2.0, "td": -1.0}
OTHER_TAG = -0.2


def _names(attributes: str) -> set[str]:
    return {w for value in NAMES.findall(attributes) for w in re.findall(r"[a-z]+", value.lower())}


def _is_side(name: str, attributes: str, in_content: bool) -> bool:
    """Whether an element holds side matter, by its tag or by what its attributes say."""
    if name in SIDE_TAGS:
        return True
    if name == "header":
        return not in_content
    if not attributes or name in ("html", "body", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    names = _names(attributes)
    if not in_content and "header" in names and not names & MAIN_NAMES:
        return True
    return bool(names & SIDE_NAMES) and not (names & MAIN_NAMES and not names & {"comment", "comments", "ad", "ads"})


class Page:
    """A page as tokens in order: tag names, and stretches of text with the elements that hold them."""

    def __init__(self, source: str):
        self.parent, self.name = [0], ["#page"]
        # Each token: tag name or "", text, element, whether it is side matter, whether it parts blocks.
        self.tokens: list[tuple[str, str, int, bool, bool]] = []
        stack: list[tuple[str, int, bool, bool]] = [("#page", 0, False, False)]
        at = 0
        for m in MARKUP.finditer(source):
            if m.start() > at:
                self._text(source[at : m.start()], stack)
            at = m.end()
            if not m[3]:
                if m[1]:
                    self.tokens.append((m[1].lower(), "", stack[-1][1], True, False))
                continue
            name = m[3].lower()
            if m[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    side = stack[depth][2]
                    del stack[depth:]
                    self.tokens.append((name, "", stack[-1][1], side, name not in INLINE))
                continue
            if name not in INLINE and stack:
                # A block ends an open paragraph, an item the item before it.
                ends = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
                if ends and (stack[ends][0] == "p" and name != "br" or name == "li" == stack[ends][0]):
                    del stack[ends:]
            _, element, side, content = stack[-1]
            if name not in VOID:
                side = side or _is_side(name, m[4], content)
                element = len(self.name)
                self.parent.append(stack[-1][1])
                self.name.append(name)
                stack.append((name, element, side, content or name in CONTENT_TAGS))
            self.tokens.append((name, "", element, side, name not in INLINE))
        if at < len(source):
            self._text(source[at:], stack)

    def _text(self, text: str, stack: list) -> None:
        self.tokens.append(("", html.unescape(text), stack[-1][1], stack[-1][2], False))

    def holders(self, element: int) -> list[int]:
        """The element and all around it, innermost first."""
        out = [element]
        while element:
            element = self.parent[element]
            out.append(element)
        return out

    def run(self, weights: dict[str, float]) -> tuple[int, int]:
        """First and last token of the highest-scoring run outside side matter; the first of equal ones."""
        best, span, total, start = 0.0, (0, -1), 0.0, 0
        for i, (name, text, _, side, _) in enumerate(self.tokens):
            if side:
                continue
            score = weights.get(name, OTHER_TAG) if name else weights[""] * len(text.split())
            if total <= 0:
                total, start = 0.0, i
            total += score
            if total > best:
                best, span = total, (start, i)
        return span

    def main_text(self, weights: dict[str, float]) -> str:
        first, last = self.run(weights)
        inside = [t[2] for t in self.tokens[first : last + 1] if not t[3] and t[1].strip()]
        if not inside:
            return ""
        common = self.holders(inside[0])
        for element in dict.fromkeys(inside[1:]):
            around = set(self.holders(element))
            common = [e for e in common if e in around]
        common = [e for e in common if self.name[e] not in INLINE and self.name[e] != "p"]
        article = next((e for e in common if self.name[e] in CONTENT_TAGS), None)
        holder = common[0] if article is None else article
        if self.name[holder] in ("#page", "html", "body"):
            tokens = self.tokens[first : last + 1]
        else:
            held = [False] * len(self.name)
            held[holder] = True
            for e in range(holder + 1, len(held)):
                held[e] = held[self.parent[e]]
            tokens = [t for t in self.tokens if held[t[2]]]
        return " ".join("".join(" " if t[4] else t[1] for t in tokens if t[4] or not t[3]).split())


def learn_weights(pages: Iterable[str]) -> dict[str, float]:
    """Weights of words (key ``""``) and tags from pages with exactly one article or main element.

    A weight is the log-odds of the token inside against outside that element,
    held positive for words and between -2 and -0.1 for tags. Without such pages the
    built-in weights are returned.
    """
    counts = (Counter(), Counter())
    for source in pages:
        page = Page(source or "")
        marked = [e for e, name in enumerate(page.name) if name in CONTENT_TAGS]
        if len(marked) != 1:
            continue
        for name, text, element, _, _ in page.tokens:
            counts[marked[0] in page.holders(element)][name] += 1 if name else len(text.split())
    outside, inside = counts
    if not inside[""] or not outside:
        return WEIGHTS
    kinds = len(inside | outside)
    odds = {
        k: math.log((inside[k] + 1) / (inside.total() + kinds)) - math.log((outside[k] + 1) / (outside.total() + kinds))
        for k in inside | outside
    }
    return {k: max(v, 0.1) if k == "" else max(min(v, -0.1), -2.0) for k, v in odds.items()}


def main_text(source: Column, weights: dict[str, float] = WEIGHTS) -> Column:
    """Main text of an html column, read whole; empty for null, empty and wordless pages."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([Page(p.as_py() or "").main_text(weights) for p in pages], pa.string())

    return text(source)


def sample_weights(pages: DataFrame, source: str = "html", sample: int = 500) -> dict[str, float]:
    """Weights from about ``sample`` pages, chosen by a hash of their html; those that mark no article teach nothing."""
    share = min(1.0, sample / max(pages.count(), 1))
    place = F.pmod(F.xxhash64(source), F.lit(1 << 30)) / float(1 << 30)
    chosen = pages.select(source).where(place < share).where(F.col(source).rlike("(?i)<(article|main)[ >]"))
    return learn_weights(row[0] for row in chosen.toLocalIterator())


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    text = main_text(F.col("html"), sample_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
