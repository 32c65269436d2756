"""Extract a page's article as the stretch of the page that scores highest.

Words score positive and tags negative. Pages whose author marked an article show
how much: a word counts as far as words in the same surroundings lie within the
article, and a tag costs as far as it stands outside. One linear scan then finds
the contiguous stretch with the highest sum. That needs no mark on the page at hand.

Within the stretch, menus, adverts and the like are left out. These are elements whose
class never stands in a marked article, and those that are named as such, since
many authors put adverts and reader comments inside the mark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marked pages to learn from, about.
MAX_LABELLED = 5_000
#: What each tag costs at least, so that a stretch never grows by tags alone.
TAG_COST = 0.01
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<raw>script|style|noscript|template|textarea|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*)>|(?P<text>[^<]+|<)""",
    re.I | re.S,
)
LABELS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without an end tag, and those that don't part blocks of text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that are no part of an article even in its midst, by element name and by what their class calls them.
ASIDE_NAMES = frozenset("nav aside footer form button select dialog iframe".split())
ASIDE_LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner comment comments cookie cookies menu newsletter notice promo related share sharing sidebar sponsor sponsored".split()
)
#: Words that say where or how an element is laid out, not what it holds.
LAYOUT = frozenset("area bar block bottom box buttons container content group inner item left links list main outer panel right section top widget wrap wrapper".split())


@dataclass
class Token:
    """A tag (``text`` is None) or text, with the elements open around it.

    An element's kind is its name, then its classes, id and role, joined by dots.
    """

    kind: str
    text: str | None
    around: tuple[str, ...]


def page_tokens(html: str) -> Iterator[Token]:
    """Tags and texts in page order; scripts, styles and comments are left out."""
    around: tuple[str, ...] = ()
    for m in TOKEN.finditer(html):
        if m["text"] is not None:
            yield Token("", m["text"], around)
        elif m["name"]:
            name = m["name"].lower()
            if m["close"]:
                yield Token("/" + name, None, around)
                depth = next((i for i in range(len(around) - 1, -1, -1) if around[i].partition(".")[0] == name), None)
                around = around if depth is None else around[:depth]
            else:
                labels = " ".join("".join(filter(None, found)) for found in LABELS.findall(m["rest"]))
                kind = ".".join([name, *labels.lower().split()])
                if name == "p" and around and around[-1] == "p":
                    around = around[:-1]
                yield Token(kind, None, around)
                if name not in VOID and not m["rest"].endswith("/"):
                    around = (*around, kind)


@lru_cache(maxsize=1 << 16)
def signs(kind: str) -> tuple[str, ...]:
    """What is counted of an element: its name with each of its labels, or the name alone if it has none."""
    name, *labels = kind.split(".")
    return tuple(f"{name}.{label}" for label in labels) or (name,)


@lru_cache(maxsize=1 << 16)
def named_aside(kind: str) -> bool:
    """Whether the element's name, or the last word of a label that isn't about layout, stands for an aside."""
    name, *labels = kind.split(".")
    words = ([w for w in re.split(r"[-_\d]+", label) if w and w not in LAYOUT] for label in labels)
    return name in ASIDE_NAMES or any(w and w[-1] in ASIDE_LABELS for w in words)


@dataclass
class Weights:
    """Words and tags of marked pages, inside and outside of the article; what was never seen counts half."""

    inside: Counter = field(default_factory=Counter)
    outside: Counter = field(default_factory=Counter)

    def share(self, key: str) -> float:
        a, b = self.inside[key], self.outside[key]
        return (a + 0.5) / (a + b + 1)

    def score(self, token: Token) -> float:
        if token.text is None:
            return -TAG_COST - (1 - min(map(self.share, signs(token.kind))))
        return len(token.text.split()) * min((self.share("in " + x) for kind in token.around for x in signs(kind)), default=0.5)

    def is_aside(self, kind: str) -> bool:
        """Whether an element is no part of an article: by its name, or as one of its labels was only seen outside."""
        return named_aside(kind) or any("." in x and self.outside["in " + x] and not self.inside["in " + x] for x in signs(kind))


def marked_counts(html: str) -> tuple[Counter, Counter] | None:
    """Counts for :class:`Weights` if the page marks exactly one article."""
    if len(re.findall(r"<article\b", html, re.I)) != 1:
        return None
    inside, outside = Counter(), Counter()
    for token in page_tokens(html):
        within = any(x.partition(".")[0] == "article" for x in token.around) and token.kind != "/article"
        counts = inside if within else outside
        if token.text is None:
            counts.update(signs(token.kind))
        else:
            for x in {x for kind in token.around for x in signs(kind)}:
                counts["in " + x] += len(token.text.split())
    return inside, outside


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum, the first and shortest of equal ones."""
    best, stretch, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, stretch = total, (start, i + 1)
    return stretch


def main_text(html: str, weights: Weights) -> str:
    """The article's blocks, parted by an empty line; white space within a block is one blank."""
    tokens = list(page_tokens(html))
    start, end = best_stretch([weights.score(token) for token in tokens])
    blocks = [""]
    for token in tokens[start:end]:
        name = token.kind.lstrip("/").partition(".")[0]
        if token.text is not None:
            if not any(map(weights.is_aside, token.around)):
                blocks[-1] += unescape(token.text)
        elif name == "br":
            blocks[-1] += " "
        elif name not in INLINE:
            blocks.append("")
    return "\n\n".join(x for x in (" ".join(block.split()) for block in blocks) if x)


def learn_weights(pages: DataFrame, max_labelled: int = MAX_LABELLED) -> Weights:
    """Count words and tags on about ``max_labelled`` of the pages that mark one article, chosen by a hash of id and url."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch["html"].to_pylist():
                if found := marked_counts(html):
                    inside += found[0]
                    outside += found[1]
        keys = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array([inside[k] for k in keys], pa.int64()), pa.array([outside[k] for k in keys], pa.int64())], ["key", "inside", "outside"]
        )

    marked = pages.filter(F.regexp_count("html", F.lit(r"(?i)<article\b")) == 1)
    step = max(1, marked.count() // max_labelled)
    chosen = marked.filter(F.pmod(F.xxhash64("page_id", "url"), F.lit(step)) == 0).select("html")
    counts = chosen.mapInArrow(count, "key string, inside long, outside long").groupBy("key").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    rows = counts.collect()
    return Weights(Counter({r["key"]: r["inside"] for r in rows}), Counter({r["key"]: r["outside"] for r in rows}))


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page.

    ``text`` is empty for a null or empty page and for one without words. Repeated
    rows each give a row, and other columns are left out.
    """
    weights = weights or learn_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", weights) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
