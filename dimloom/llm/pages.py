"""The main text of web pages as the best contiguous region.

Words score positive and tags negative; one linear scan finds the region with the highest
sum.  The weights come from pages that mark their text with an ``article`` element: they
tell how much more often a tag, or text in a kind of element, occurs inside than outside.
Text of elements that labelled pages keep outside their article scores negative and is left
out even within the region.  Inside the element that holds the region's text so far, such as
an advert between two paragraphs, it scores nothing and the region goes on behind it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 2_000  # expected number of labelled pages used

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?\s*([\w-]+)", re.IGNORECASE)

# Elements inside a line of text: they do not end a word.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements that never hold others, or whose end tags are often missing.
LOOSE = frozenset("area base br col dd dt embed h1 h2 h3 h4 h5 h6 hr img input li link meta option p param source td th tr track".split())
# Elements around the whole page say nothing about what they hold.
OUTER = frozenset("html body main article".split())
# Elements that hold paragraphs rather than being one.
HOLDERS = frozenset("article main section div td".split())
# Kinds of elements that hold no main text, used until labelled pages say otherwise.
ASIDE = re.compile(
    r"(head|nav|header|footer|aside|form|button|select|iframe|dialog|menu)(\.|$)"
    r"|.*\.(.*[-_])?(ads?|adverts?|banner|comments?|cookies?|footer|header|menu|nav|navigation|newsletter|notice|popup|promo|related|share|sidebar|social)([-_]|$)",
    re.IGNORECASE,
)


class Piece:
    """A stretch of text or a tag, with the elements around it."""

    __slots__ = ("text", "tag", "around")

    def __init__(self, text: str, tag: str, around: tuple[str, ...]):
        self.text, self.tag, self.around = text, tag, around


def pieces(page: str) -> Iterator[Piece]:
    """Cuts a page into text and tags; scripts, styles and comments are passed over."""
    open_tags: list[str] = []
    around: tuple[str, ...] = ()
    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            yield Piece(page[at : found.start()], "", around)
        at = found.end()
        if not (tag := (found["tag"] or "").lower()):
            continue
        if tag in INLINE:
            yield Piece("", "", around)
            continue
        yield Piece("", found["close"] + tag, around)
        if tag in LOOSE:
            continue
        if not found["close"]:
            if not found["more"].endswith("/"):
                name = _CLASS.search(found["more"])
                open_tags.append(tag)
                around = (*around, f"{tag}.{name[1].lower()}" if name else tag)
        elif tag in open_tags:
            depth = len(open_tags) - 1 - open_tags[::-1].index(tag)
            del open_tags[depth:]
            around = around[:depth]
    if at < len(page):
        yield Piece(page[at:], "", around)


def _kind(around: tuple[str, ...]) -> str:
    """The outermost element that says something about the text in it."""
    return next((a for a in around if a not in OUTER), "")


def _observed(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, bool]] = Counter()
    for batch in pages:
        for page in batch.column(0).to_pylist():
            for piece in pieces(page):
                inside = "article" in (a.partition(".")[0] for a in piece.around) and piece.tag != "/article"
                if piece.tag:
                    counts[f"<{piece.tag}>", inside] += 1
                elif words := len(piece.text.split()):
                    counts[_kind(tuple(a for a in piece.around if not a.startswith("article"))), inside] += words
    rows = [{"feature": f, "inside": i, "n": n} for (f, i), n in counts.items()]
    kind = pa.schema([("feature", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])
    yield pa.RecordBatch.from_pylist(rows, kind)


def train(pages: DataFrame) -> dict[str, float]:
    """Weights of tags and of kinds of text, from a sample of the pages with an article element."""
    labelled = pages.select("page_id", "html").where(F.lower("html").contains("<article"))
    share = TRAINING_PAGES / max(labelled.count(), 1)
    chosen = labelled.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(min(share, 1) * 1e6))
    seen = chosen.select("html").mapInArrow(_observed, "feature string, inside boolean, n bigint")
    seen = seen.groupBy("feature").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("within"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("beyond"),
    )
    # Only features seen often enough to judge, at most one for every ten observations.
    return {r["feature"]: float(np.log((r["within"] + 0.5) / (r["beyond"] + 0.5))) for r in seen.where("within + beyond >= 10").collect()}


def _holder(around: tuple[str, ...], before: tuple[str, ...] | None) -> tuple[str, ...]:
    """The innermost element that holds this text and the region's earlier ones, as the path to it."""
    path = around if around and around[-1].partition(".")[0] in HOLDERS else around[:-1]
    while before is not None and path[: len(before)] != before:
        before = before[:-1]
    return path if before is None else before


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the region with the highest score; the first one among equals."""
    best, best_from, best_to = 0.0, 0, 0
    score, start = 0.0, 0
    texts: list[str] = []
    worth: dict[tuple[str, ...], float] = {}
    holder: tuple[str, ...] | None = None

    def within(piece: Piece) -> bool:
        """Whether the piece stands in an element, smaller than the page, that holds the region."""
        return bool(holder) and holder[-1] not in ("html", "body") and piece.around[: len(holder)] == holder

    for piece in pieces(page):
        if piece.tag:
            texts.append(" ")
            score += -0.1 if within(piece) else min(weights.get(f"<{piece.tag}>", 0.0), -0.1)
        elif piece.text:
            value = worth.get(piece.around)
            if value is None:
                known = [weights.get(a, -2.0 if ASIDE.match(a) else 1.0) for a in piece.around if a not in OUTER]
                value = worth[piece.around] = float(np.clip(min(known, default=1.0), -2, 1))
            words = len(piece.text.split())
            texts.append(piece.text if value > 0 else "")
            if value > 0 or not within(piece):
                score += value * words
            if value > 0 and words:
                holder = _holder(piece.around, holder)
        else:
            continue
        if score <= 0:
            score, start, holder = 0.0, len(texts), None
        elif score > best:
            best, best_from, best_to = score, start, len(texts)
    return " ".join(html.unescape("".join(texts[best_from:best_to])).split())


def page_text(page: Column, weights: dict[str, float]) -> Column:
    """The main text of an HTML page; null counts as empty."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p or "", weights) for p in pages.to_pylist()], pa.string()), "string")(page)


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Null and empty pages, and pages without text, give the empty string.  Cut-off tags,
    scripts and comments at the end of a page are dropped.  Repeated rows stay; further
    columns are not read.
    """
    weights = train(pages)
    out = pages.select("page_id", "url", page_text(F.col("html"), weights).alias("text"))
    return out.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
