"""Find the main text of web pages.

Menus, footers, adverts, forms, reader comments and the like are cut out first,
wherever they stand. What is left is a row of text runs and tags. Each word
scores zero or more and each tag below zero; the stretch of the page with the
highest sum is its main text. One scan finds it. How much they score is learned
from pages that mark their own article: a word scores the share of words in the
same kinds of enclosing elements that lie in articles, and tags cost the more
the rarer they are in articles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, sample_by_hash

MAX_LABELLED = 2000  # pages from which the scores are learned
MAX_LABELLED_CHARS = 50_000  # longer pages are not learned from
LEAST = 0.001  # what a tag costs at least
UNKNOWN = 0.7  # share in articles of tags and elements that were not learned
DEEPEST = 200  # enclosing elements that count; those further in are taken for text of the last one

#: Tags that stand inside a line of text; all others begin a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out before another one of their kind.
OPEN_ENDED = set("dd dt li option p td th tr".split())

#: Elements that are no part of an article, even inside one.
EXCLUDED = set("aside button dialog fieldset footer form head iframe menu nav object select title".split())
#: Words in a class or id that name such parts.
EXCLUDED_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disclaimer disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion promotions recommended "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Elements that hold an article; a class or id never excludes them.
HOLDERS = {"html", "body", "main", "article", "h1"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?[a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Run(NamedTuple):
    """A stretch of text (tag is empty), a tag, or a place where something was cut out (both are empty)."""

    tag: str
    text: str
    inside: tuple[str, ...]  # kinds of the enclosing elements: their name with its classes


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Text runs as ("", "", text), tags as (name, attributes, ""); scripts, styles and comments are left out."""
    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield "", "", page[at : found.start()]
        at = found.end()
        if found[2]:
            yield found[2].lower(), found[3], ""
    if at < len(page):
        yield "", "", page[at:]


def runs_of(page: str) -> list[Run]:
    """The text and tags of a page, without the elements that are no part of an article.

    Such an element ends at its end tag or at that of an element around it. If
    there is neither, only its text up to the next tag is cut out.
    """
    runs: list[Run] = []
    opened: list[tuple[str, str, int, bool]] = []  # name, kind, index of the first run, excluded
    still_open: Counter[str] = Counter()
    inside: tuple[str, ...] = ()

    def close(count: int) -> None:
        nonlocal inside
        for _ in range(count):
            name, _, begin, excluded = opened.pop()
            still_open[name] -= 1
            if excluded and not (name not in EXCLUDED and any(r.tag in HOLDERS for r in runs[begin + 1 :])):
                runs[begin:] = [Run("", "", ())]
        inside = tuple(kind for _, kind, _, _ in opened[:DEEPEST])

    for tag, attributes, text in tokens(page):
        name = tag.removeprefix("/")
        if not tag:
            runs.append(Run("", text, inside))
        elif tag != name:
            if still_open[name]:
                close(1 + next(k for k, o in enumerate(reversed(opened)) if o[0] == name))
            runs.append(Run(tag, "", inside))
        else:
            if name in OPEN_ENDED and opened and opened[-1][0] == name:
                close(1)
            names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(attributes)}
            kind = ".".join([name, *names.get("class", "").split()])
            named = name not in HOLDERS and not EXCLUDED_NAMES.isdisjoint(re.split(r"[\W_]+", " ".join(names.values())))
            excluded = name in EXCLUDED or named or (name == "header" and not still_open["article"])
            runs.append(Run(name, "", inside))
            if name not in EMPTY:
                opened.append((name, kind, len(runs) - 1, excluded))
                still_open[name] += 1
                if len(inside) < DEEPEST:
                    inside = (*inside, kind)
    for _, _, begin, excluded in reversed(opened):
        if excluded:
            end = next((k for k in range(begin + 1, len(runs)) if runs[k].tag), len(runs))
            runs[begin:end] = [Run("", "", ())]
    return runs


def learn_scores(pages: list[str]) -> dict[str, float]:
    """For each kind of element, the share of its words that lie in the article of the given pages; for each tag, that of its places.

    Elements are named like ``div.content``, tags like ``<div`` and ``</div``.
    """
    inside, everywhere = Counter(), Counter()
    for page in pages:
        for tag, text, around in runs_of(page):
            within = tag in ("article", "/article") or any(kind.partition(".")[0] == "article" for kind in around)
            for key, n in [(f"<{tag}", 1)] if tag else [(kind, len(text.split())) for kind in set(around)]:
                everywhere[key] += n
                inside[key] += n * within
    return {key: inside[key] / n for key, n in everywhere.items() if n}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """First and last + 1 of the neighbouring scores with the highest sum above zero, the first and shortest of equals."""
    best, stretch, total, begin = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        total += score
        if total > best:
            best, stretch = total, (begin, k + 1)
        if total <= 0:
            total, begin = 0.0, k + 1
    return stretch


def main_text(page: str, scores: dict[str, float]) -> str:
    """The blocks of the best stretch of a page, one a line.

    Where a page marks an article, words outside it score nothing.
    """
    runs = runs_of(page)
    marked = any(run.tag == "article" for run in runs)

    def score(run: Run) -> float:
        if run.tag:
            return -max(LEAST, 1 - scores.get(f"<{run.tag}", UNKNOWN))
        if marked and not any(kind.partition(".")[0] == "article" for kind in run.inside):
            return 0.0
        return min([scores.get(kind, 1.0) for kind in run.inside], default=UNKNOWN) * len(run.text.split())

    parts: list[str] = []
    for tag, text, _ in runs[slice(*best_stretch([score(run) for run in runs]))]:
        parts.append(text or (" " if tag == "br" else "" if tag.removeprefix("/") in INLINE else "\0"))
    blocks = (" ".join(unescape(block).split()) for block in "".join(parts).split("\0"))
    return "\n".join(block for block in blocks if block)


def extract_text(pages: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The main text of each page (page_id, url, html; other columns are not read).

    Scores are learned from up to MAX_LABELLED pages of ``labelled`` (by default
    the pages themselves) that have an article tag; without any such page every
    word scores alike. Menus, footers, adverts, forms, notices and reader comments are left out
    inside the article as well. Returns page_id, url, text and n_chars. Null and empty
    pages and pages without words have an empty text. Repeated rows stay.
    """
    html = F.col("html")
    learn = (labelled or pages).where(html.contains("<article") & (F.length(html) <= MAX_LABELLED_CHARS)).select("html")
    sample = sample_by_hash(learn, "html", MAX_LABELLED).toPandas()["html"].tolist()
    scores = learn_scores(sample)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text = [main_text(page or "", scores) for page in rows["html"]]
            yield rows[["page_id", "url"]].assign(text=text, n_chars=[len(x) for x in text])

    kinds = [f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url")]
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"{', '.join(kinds)}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_text(read(spark, data_dir, "pages"))
