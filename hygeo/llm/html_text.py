"""Main text of web pages as the maximum-scoring subsequence of their words and tags.

Words score by the elements around them and tags score below zero, with weights learnt from
labelled pages: those that mark their content with an ``article`` element. One linear scan finds
the contiguous stretch with the highest sum, whether or not a page marks its content. Menus,
adverts, forms and the like count as nothing, so that they neither join nor divide a stretch, and
are left out of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.session import ship_package
from hygeo.sources.tables import read_table

#: Labelled pages that weights are learnt from at most; beyond it a fixed share of them by hash.
MAX_LABELLED_PAGES = 20_000
#: Contexts and tags with a weight of their own, the most frequent ones.
MAX_WEIGHTS = 20_000
UNKNOWN_WORD, UNKNOWN_TAG = 0.5, -0.7

#: Elements whose text is never part of an article.
ASIDE_TAGS = frozenset("nav header footer aside form button select textarea script style noscript template iframe "
                       "svg head title menu dialog".split())
#: Words in an element's class, id or role that mark text beside the article. Inside an article only
#: whole names count: an "article-header" belongs to it.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner comment comments cookie cookies consent footer "
                        "header menu nav navigation newsletter notice popup promo related share sidebar social sponsor "
                        "sponsored subscribe widget".split())
#: Elements that run on within a line of text.
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                        "strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an open one of the same name ends at.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


class PageTokens(HTMLParser):
    """Reads a page into tokens: [weight key, words, text, in an article, beside the article].

    Whether an element lies beside the article is settled at the end of the page, when its content
    is known: a wrapper such as "content has-sidebar" around the article is none.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, int]] = [("", "", False, 0)]
        #: Of each element: tag, the element around it, and whether its tag or names mark an aside.
        self.elements: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self.found: list[tuple[str, int, str, bool, int]] = []
        self.feed(html)
        self.close()
        beside = self._beside()
        self.tokens = [(key, words, text, article, beside[at]) for key, words, text, article, at in self.found]

    def _beside(self) -> list[bool]:
        """Whether each element lies beside the article."""
        elements = self.elements
        hidden, words = [False] * len(elements), [0] * len(elements)
        for i, (_, around, by_tag, _) in enumerate(elements):
            hidden[i] = hidden[around] or by_tag
        for _, count, _, _, at in self.found:
            words[at] += 0 if hidden[at] else count
        for i in range(len(elements) - 1, 0, -1):
            words[elements[i][1]] += words[i]
        # The longest article, or else the main element; other articles may be comments or teasers.
        marked = max((i for i, e in enumerate(elements) if e[0] in ("article", "main")),
                     key=lambda i: (elements[i][0] == "article", words[i], -i), default=0)
        holds = set()
        labelled = elements[marked][0] == "article"
        while marked:
            holds.add(marked)
            marked = elements[marked][1]
        beside = [False] * len(elements)
        for i, (_, around, by_tag, by_name) in enumerate(elements):
            most = not labelled and 2 * words[i] > words[0]
            beside[i] = beside[around] or by_tag or (by_name and i not in holds and not most)
        return beside

    def _tag(self, key: str, at: int) -> None:
        space = "" if key.strip("</>") in INLINE_TAGS else " "
        self.found.append((key, 0, space, self.open[-1][2], at))

    def handle_starttag(self, tag, attrs):
        if tag in SELF_CLOSING and self.open[-1][0] == tag:
            self.open.pop()
        if tag in VOID_TAGS:
            return self._tag(f"<{tag}>", self.open[-1][3])
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        _, _, article, around = self.open[-1]
        # A page's own header lies beside the article; an article's header holds its heading.
        by_tag = tag in ASIDE_TAGS and tag != "form" and not (tag == "header" and article)
        # Some pages stand in a form as a whole, so that a form is judged by its content like a name.
        by_name = tag == "form" or tag not in ("html", "body", "article", "main") and not ASIDE_NAMES.isdisjoint(
            names.split() if article else re.split(r"[^a-z0-9]+", names))
        at = len(self.elements)
        self.elements.append((tag, around, by_tag, by_name))
        self._tag(f"<{tag}>", at)
        self.open.append((tag, f"{tag}.{names}" if names else tag, article or tag == "article", at))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        at = self.open[-1][3]
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
        self._tag(f"</{tag}>", at)

    def handle_data(self, data):
        _, key, article, at = self.open[-1]
        self.found.append((key, len(data.split()), data, article, at))


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Text of the best contiguous stretch of a page, blocks joined by single spaces."""
    tokens = PageTokens(html or "").tokens
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for at, (key, words, text, _, beside) in enumerate(tokens):
        if beside:
            continue
        if words:
            total += weights.get(key, UNKNOWN_WORD) * words
        elif key[0:1] == "<":
            total += weights.get(key, UNKNOWN_TAG)
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, best_range = total, (start, at + 1)
    kept = "".join(" " if beside else text for _, _, text, _, beside in tokens[slice(*best_range)])
    return " ".join(kept.split())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for html in batch.column("html"):
            for key, words, _, article, beside in PageTokens(html.as_py()).tokens:
                if words or key[0:1] == "<":
                    (inside if article and not beside else outside)[key] += words or 1
    keys = list(inside.keys() | outside.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.string()), pa.array([inside[k] for k in keys], pa.int64()), pa.array([outside[k] for k in keys], pa.int64())],
        names=["key", "inside", "outside"])


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Log-odds of lying inside the article, for words by their element and for tags.

    Learnt from pages with an ``article`` element, a bounded share of them. Tags always score
    below zero.
    """
    ship_package(pages.sparkSession)
    labelled = pages.select("html").filter(F.lower("html").contains("<article"))
    share = min(1.0, MAX_LABELLED_PAGES / max(labelled.count(), 1))
    sample = labelled.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = (sample.mapInArrow(_count, "key string, inside long, outside long").groupBy("key")
             .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
             .orderBy(F.desc(F.col("inside") + F.col("outside")), "key").limit(MAX_WEIGHTS).collect())
    weights = {}
    for r in found:
        odds = math.log((r.inside + 1) / (r.outside + 1))
        weights[r.key] = max(-3.0, min(odds, -0.05)) if r.key[0:1] == "<" else max(-2.0, min(odds, 1.0))
    return weights


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages (page_id, url, html).

    Character references are decoded and white space becomes single spaces. A null or empty page,
    or one without text of its own, has the empty text.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts = [main_text(html.as_py(), weights) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(pages))
