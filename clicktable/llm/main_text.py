"""Main text of web pages, by paths that a host's pages agree on.

Each page scores its containers: those that directly hold much text and few
links.  The best one's path of tags and classes, with numbers left out, is a
vote for its host.  Every page is then read again along its host's winning
path, so a page that alone would mislead is read like its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.words import map_batches, slices
from clicktable.session import staged
from clicktable.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    # Only these may be closed by their own tag.
    r"|<(?!(?:svg|select|button|object|video|audio|canvas)\b[^>]*/>)(script|style|noscript|template|textarea|title|iframe|svg|select|button|object|video|audio|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*+(?:>|\Z))",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "mprescripts", "mspace", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Formulas are part of the line that they stand in.
INLINE |= {"annotation", "annotation-xml", "maction", "math", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "munder", "munderover", "semantics"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that a new one of the kind ends, and where that stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
ENDS |= {tag: (set(), set()) for tag in ("mtable", "mtr", "mlabeledtr", "mtd")}
ASIDE = {"nav", "aside", "footer", "form", "menu", "dialog", "head", "fieldset"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar", "form"}
#: Words in classes and ids of what isn't part of the article.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|advertising|banners?|sponsor(?:ed)?|promo(?:tion)?s?|cookies?|consent|gdpr|notices?|notification|alert"
    r"|comments?|commentlist|disqus|respond|replies|discussion|sidebars?|side-bar|widgets?|nav|navbar|navigation|menus?|breadcrumbs?|pagination|pager|footer|masthead|topbar"
    r"|site-?header|page-?header|share|sharing|social|related|recommended|newsletter|subscribe|subscription|signup|login|search|popup|modal|overlay|toolbar|skip-link)(?:$|[\s_-])",
    re.I,
)
#: Words that say nothing about what a class of such a name holds.
PLAIN_NAME = re.compile(
    r"(?:^|[\s_-]+)(?:areas?|articles?|bars?|blocks?|body|bottom|box|boxes|buttons?|center|columns?|container|content|entries|form|global|group|header|icons?|inline|inner|items?|left|links?|lists?"
    r"|main|media|outer|pages?|panel|posts?|primary|right|secondary|section|site|slot|stories|text|thread|title|top|unit|wrap|wrapper|\d+)(?=$|[\s_-])",
    re.I,
)
#: Ids of what follows an article in the same container.  Other ids there may be made from titles.
FOLLOWING = re.compile(r"(?:comments?|commentlist|disqus|respond|replies)(?:[_-](?:list|area|section|thread|wrapper))?", re.I)
ROOT = {"html", "body", "main", "article"}


def speaks_against(name: str) -> bool:
    """Whether a class name names nothing but what isn't part of an article: ``ad-box`` does, ``related-work`` doesn't."""
    while (found := ASIDE_NAME.search(name) or PLAIN_NAME.search(name)):
        name = f"{name[: found.start()]} {name[found.end() :]}".strip(" _-")
    return not name


class Page:
    """The elements of a page, as parallel lists, and its pieces of text with the element that holds each."""

    def __init__(self, html: str):
        #: A path is kept as a digest of the path around it and its own step.
        self.tags, self.paths, self.parents, self.skipped, self.pieces = [""], [""], [0], [False], []
        #: Elements whose name alone speaks against them, and whether an element is skipped or in one of such an id.
        self.doubted, self.outside = {}, [False]
        #: The block that an element is part of, whether it is part of a link there, and how many elements of a tag are open.
        self.blocks, self.linked, self.opened = [0], [False], Counter()
        open_, at = [0], 0
        for found in MARKUP.finditer(html):
            self.text(open_[-1], html[at : found.start()])
            at = found.end()
            if found[3] is None:
                continue
            tag = found[3].lower()
            if tag not in INLINE:
                self.pieces.append((open_[-1], None))
            if found[2]:
                if self.opened[tag]:
                    self.close(open_, next(d for d in range(len(open_) - 1, 0, -1) if self.tags[open_[d]] == tag))
            elif tag not in VOID:
                self.close_implied(open_, tag)
                self.open(open_, tag, found[4])
                if found[4].endswith("/>") and tag not in INLINE and tag not in ROOT and tag not in ("div", "p", "section"):
                    self.close(open_, len(open_) - 1)
        self.text(open_[-1], html[at:])

    def text(self, element: int, text: str) -> None:
        if text:
            self.pieces.append((element, text))

    def close(self, open_: list[int], depth: int) -> None:
        self.opened.subtract(self.tags[i] for i in open_[depth:])
        del open_[depth:]

    def close_implied(self, open_: list[int], tag: str) -> None:
        """End what HTML ends by itself: a paragraph before a block, a list item before the next one."""
        closed, until = ENDS.get(tag, ({"p"}, {"td", "th", "li", "div", "article", "section", "blockquote"}) if tag not in INLINE else ((), ()))
        if not any(self.opened[name] for name in closed):
            return
        for depth in range(len(open_) - 1, 0, -1):
            name = self.tags[open_[depth]]
            if name in until:
                break
            if name in closed:
                self.close(open_, depth)
                break

    def open(self, open_: list[int], tag: str, attributes: str) -> None:
        values = {m[1].lower(): (m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)} if "=" in attributes or "hidden" in attributes else {}
        parent, doubted = open_[-1], False
        aside = tag in ASIDE or values.get("role", "").lower() in ASIDE_ROLES
        if values and tag not in ROOT and tag not in INLINE and tag not in HEADINGS:
            named = [c for c in values.get("class", "").split() if ASIDE_NAME.search(c)]
            aside |= any(speaks_against(c) for c in named)
            doubted = ASIDE_NAME.search(values.get("id", "")) is not None
            if doubted or named:
                self.doubted[len(self.tags)] = values["id"] if doubted else named[0]
        aside |= tag == "header" and not (self.opened["article"] or self.opened["main"])
        aside |= "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
        general = ".".join(sorted(set(re.sub(r"\d+", "", values.get("class", "")).lower().split())))
        open_.append(len(self.tags))
        self.opened[tag] += 1
        self.blocks.append(self.blocks[parent] if tag in INLINE else len(self.tags))
        self.linked.append(tag in INLINE and (tag == "a" or self.linked[parent]))
        self.tags.append(tag)
        self.paths.append(blake2b(f"{self.paths[parent]}>{tag}.{general}".encode(errors="replace"), digest_size=12).hexdigest())
        self.parents.append(parent)
        self.skipped.append(self.skipped[parent] or aside)
        self.outside.append(self.outside[parent] or aside or doubted)

    def scores(self) -> list[float]:
        """For each element, its own and its blocks' text, less what is linked; half of it counts for the element around."""
        found = [0.0] * len(self.tags)
        for element, text in self.pieces:
            if text is None or self.outside[element] or text.isspace():
                continue
            size, block = float(-len(text) if self.linked[element] else len(text)), self.blocks[element]
            if self.tags[block] in ("p", "pre", "li", "h1", "h2", "h3", "h4", "h5", "h6", "td", "blockquote", "dd"):
                block = self.parents[block]
            found[block] += size
            found[self.parents[block]] += size / 2
        return found

    def best(self) -> int:
        """The container of most text, or the article around it."""
        scores = self.scores()
        element = best = max(range(len(scores)), key=lambda i: (scores[i], -i))
        while element:
            if self.tags[element] == "article":
                return element
            element = self.parents[element]
        return best

    def read(self, path: str | None) -> str:
        """The text along ``path``, blocks joined by one space; if the page has no text there, that of its own best container."""
        tops = {i for i, p in enumerate(self.paths) if p == path and not self.outside[i]} if path is not None else set()
        return (tops and self.inside(tops)) or self.inside({self.best()})

    def inside(self, tops: set[int]) -> str:
        within = [False] * len(self.tags)
        for i, parent in enumerate(self.parents):
            within[i] = i in tops or i > 0 and within[parent]
        dropped = self.dropped(within, {i for i in self.doubted if within[i] and i not in tops})
        return " ".join("".join(" " if t is None else unescape(t) for i, t in self.pieces if within[i] and (t is None or not dropped[i])).split())

    def dropped(self, within: list[bool], doubted: set[int]) -> list[bool]:
        """What to leave out of an article: of doubted elements, those that are mostly links, and comments after its text."""
        if not doubted:
            return self.skipped
        owner, linked = [0] * len(self.tags), [False] * len(self.tags)
        for i, parent in enumerate(self.parents):
            owner[i] = i if i in doubted else owner[parent]
            linked[i] = self.tags[i] == "a" or linked[parent]
        sizes, links, begins, last = dict.fromkeys(doubted, 0), dict.fromkeys(doubted, 0), {}, -1
        for at, (i, text) in enumerate(self.pieces):
            if text is None or not within[i] or self.skipped[i] or text.isspace():
                continue
            if owner[i]:
                begins.setdefault(owner[i], at)
                sizes[owner[i]] += len(text)
                links[owner[i]] += len(text) * linked[i]
            else:
                last = at
        found = self.skipped[:]
        for i, parent in enumerate(self.parents):
            own = i in begins and (2 * links[i] > sizes[i] or begins[i] > last and FOLLOWING.fullmatch(self.doubted[i]) is not None)
            found[i] |= own or found[parent]
        return found


def vote(batches):
    for batch in slices(batches, "_html"):
        paths, weights = [], []
        for html in batch.column("_html").to_pylist():
            page = Page(html)
            best = page.best()
            paths.append(page.paths[best])
            weights.append(max(0.0, page.scores()[best]) ** 0.5)
        yield pa.RecordBatch.from_pydict({"_host": batch.column("_host"), "path": pa.array(paths, pa.string()), "weight": pa.array(weights, pa.float64())})


def read(batches):
    for batch in slices(batches, "_html"):
        texts = [Page(html or "").read(path) for html, path in zip(batch.column("_html").to_pylist(), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names if n not in ("_html", "path", "_host")} | {"text": pa.array(texts, pa.string())})


def main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Each page's id, url and ``text``, empty where there is none (null html too).  Pages without a valid url form a host of their own."""
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit(""))
    rows = pages.select(F.col(id).alias("_id"), F.col(url).alias("_url"), host.alias("_host"), F.col(html).alias("_html"))
    votes = map_batches(rows.filter("_html IS NOT NULL").select("_host", "_html"), vote, "_host string, path string, weight double")
    votes = votes.groupBy("_host", "path").agg(F.sum("weight").alias("weight"))
    # Written, so that Spark knows its size: small tables of hosts are broadcast, large ones are not.
    chosen = staged(votes.groupBy("_host").agg(F.max(F.struct("weight", "path"))["path"].alias("path")), "host-paths")
    kinds = dict(rows.dtypes)
    texts = map_batches(rows.join(chosen, "_host", "left"), read, f"_id {kinds['_id']}, _url string, text string")
    return texts.withColumnsRenamed({"_id": id, "_url": url})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every crawled page."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
