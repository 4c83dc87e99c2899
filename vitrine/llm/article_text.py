"""Main text of web pages by composite text density.

A page becomes a small tree of elements.  Every element gets its characters
per tag, scaled down where links hold much of its text.  The element whose
children's densities sum up highest is the core of the article.  The path from
there up to ``body`` sets the thresholds: a neighbour of the path belongs to
the article if it has at least a third of the unlinked text per tag that the
path has below it, or if it is a heading.
Where the core lies inside an ``article`` or ``main`` element, that whole
element is taken.

Menus, page headers and footers, side bars, notices, adverts, forms, scripts,
styles and reader comments are left out by element, role and class name before
densities are computed.  Class names are compared word by word, and never for
the elements that hold the page or the article.  Forms and class names are
only a hint: an element they point at stays if it holds ``main`` or a titled
``article``, or most of the page's unlinked text together with its title.

Defined results for odd input: a null or empty page, or one without text, has
an empty text; end tags that were never opened are ignored and open elements
end with the page, but ``head`` ends where the first element or text of the body
starts; repeated rows each get their own row; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.markup import PageParser
from vitrine.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr
    ul""".split())
SPACES = frozenset("br td th option".split())
NOT_TEXT = frozenset("""head script style noscript template nav header footer aside button select textarea iframe
    object svg canvas audio video dialog menu""".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu".split())
NOISE_NAMES = frozenset("""ad ads adsbygoogle adsense advert adverts advertisement adbox banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo promoted related replies respond share sharing sidebar social sponsor sponsored
    subscribe toolbar""".split())
# Page builders call every block a widget; only an area of widgets is a side bar.
WIDGET_AREA = frozenset({"widget", "area"})
# Reader comments are often longer than the article.
READER_NAMES = frozenset("comment comments disqus replies respond".split())
# A class such as "has-sidebar" describes a neighbour, not the element itself.
ABOUT_OTHERS = frozenset("has with without no open closed".split())
HOLDERS = frozenset("html body main article".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An element of the first kind ends an open one of the second, unless one of the third lies between.
ENDS = {**{tag: ({"p"}, frozenset({"td", "th", "button"})) for tag in BLOCKS - {"html", "body"}},
        "li": ({"li", "p"}, frozenset({"ul", "ol"})), "dt": ({"dt", "dd", "p"}, frozenset({"dl"})),
        "dd": ({"dt", "dd", "p"}, frozenset({"dl"})), "tr": ({"tr", "td", "th"}, frozenset({"table"})),
        "td": ({"td", "th"}, frozenset({"tr", "table"})), "th": ({"td", "th"}, frozenset({"tr", "table"}))}
NEIGHBOUR_SHARE = 1 / 3
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Joints between the words of a class name: "right-sidebar", "right_sidebar" or "rightSidebar".
JOINTS = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z0-9])(?=[A-Z])")


def is_noise(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element is known not to belong to an article."""
    return tag in NOT_TEXT or tag not in HOLDERS and any(
        name == "hidden" or name == "role" and (value or "").lower() in NOISE_ROLES for name, value in attrs)


def noise_hint(tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
    """What speaks against an element: ``readers`` or ``name`` for its class names, ``form``, or nothing."""
    if tag in HOLDERS:
        return None
    hint = "form" if tag == "form" else None
    for name, value in attrs:
        if name == "role" and (value or "").lower() == "form":
            hint = hint or "form"
        elif name in ("class", "id"):
            for label in (value or "").split():
                words = set(JOINTS.sub(" ", label).lower().split())
                if words & ABOUT_OTHERS:
                    continue
                if words & READER_NAMES:
                    return "readers"
                if words & NOISE_NAMES or words >= WIDGET_AREA:
                    hint = "name"
    return hint


class Page(PageParser):
    """Elements of one page in document order, with the text pieces between their tags."""

    def __init__(self, html: str):
        super().__init__()
        self.tags, self.parents, self.noise = ["html"], [-1], [False]
        self.stack, self.opened = [0], Counter()
        self.pieces: list[tuple[int, str | None]] = []  # element and text; None ends a block
        self.hints: dict[int, str] = {}
        self.feed(html)
        self.close()
        if self.hints:
            self.weigh_hints()

    def handle_starttag(self, tag, attrs):
        if self.opened["head"] and (tag == "body" or tag not in IN_HEAD and self.tags[self.stack[-1]] == "head"):
            self.handle_endtag("head")
        if tag in ENDS:
            ended, walls = ENDS[tag]
            if any(self.opened[x] for x in ended):
                for depth in range(len(self.stack) - 1, 0, -1):
                    above = self.tags[self.stack[depth]]
                    if above in walls:
                        break
                    if above in ended:
                        self.leave(depth)
                        break
        if tag in BLOCKS:
            self.pieces.append((self.stack[-1], None))
        elif tag in SPACES:
            self.pieces.append((self.stack[-1], " "))
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.noise.append(self.noise[self.stack[-1]] or is_noise(tag, attrs))
        if not self.noise[-1] and (hint := noise_hint(tag, attrs)):
            self.hints[len(self.tags) - 1] = hint
        if tag not in VOID:
            self.stack.append(len(self.tags) - 1)
            self.opened[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.opened[tag]:
            self.leave(next(d for d in range(len(self.stack) - 1, 0, -1) if self.tags[self.stack[d]] == tag))

    def leave(self, depth: int) -> None:
        for node in self.stack[depth:]:
            self.opened[self.tags[node]] -= 1
            if self.tags[node] in BLOCKS:
                self.pieces.append((self.parents[node], None))
        del self.stack[depth:]

    def handle_data(self, data):
        if self.tags[self.stack[-1]] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.noise[self.stack[-1]]:
            self.pieces.append((self.stack[-1], data))

    def weigh_hints(self) -> None:
        """Make noise of the elements with a hint, except those that hold the article."""
        n = len(self.tags)
        in_link, plain = [False] * n, [0] * n
        title, article = [len(HEADINGS) + 1] * n, [False] * n  # highest heading inside; main or a titled article inside
        for i in range(1, n):
            in_link[i] = self.tags[i] == "a" or in_link[self.parents[i]]
        for node, text in self.pieces:
            if text and not in_link[node]:
                plain[node] += len(text.strip())
        for i in range(n - 1, 0, -1):
            tag, up = self.tags[i], self.parents[i]
            if tag in HEADINGS:
                title[i] = int(tag[1])
            article[i] = article[i] or tag == "main" or tag == "article" and title[i] == 1
            plain[up] += plain[i]
            # An article's own header holds its title.
            if not self.noise[i] or self.noise[up] or tag == "header" and self.tags[up] == "article":
                title[up] = min(title[up], title[i])
                article[up] = article[up] or article[i]
        for i in range(1, n):
            hint = self.hints.get(i)
            if self.noise[self.parents[i]]:
                self.noise[i] = True
            elif hint and not article[i]:
                titled = hint == "form" or title[i] == (1 if hint == "readers" else title[0])
                self.noise[i] = not (titled and 2 * plain[i] > plain[0])
        self.pieces = [(node, text) for node, text in self.pieces if text is None or not self.noise[node]]


def densities(page: Page) -> tuple[list[float], list[float]]:
    """Two densities of every element.

    The composite one is characters per tag, lowered by the share of link
    text; it grows with an element's size.  The plain one is unlinked
    characters per tag.
    """
    n = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = page.tags[i] == "a" or in_link[page.parents[i]]
    for node, text in page.pieces:
        if text:
            size = len(text.strip())
            chars[node] += size
            link_chars[node] += size * in_link[node]
    for i in range(n - 1, 0, -1):
        if not page.noise[i]:
            up = page.parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + in_link[i]
    shared = link_chars[0] / max(chars[0], 1)
    out = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags, strict=True):
        if not c:
            out.append(0.0)
            continue
        base = log(c / max(c - lc, 1) * lc + shared * c + e)
        out.append(c / max(t, 1) * max(log(c / max(lc, 1) * max(t, 1) / max(lt, 1)), 0.0) / log(base + e - 1))
    return out, [(c - lc) / max(t, 1) for c, lc, t in zip(chars, link_chars, tags, strict=True)]


def article_elements(page: Page) -> set[int]:
    """Topmost elements that make up the article."""
    density, plain = densities(page)
    sums, children = [0.0] * len(density), [[] for _ in density]
    for i in range(1, len(density)):
        if not page.noise[i]:
            sums[page.parents[i]] += density[i]
            children[page.parents[i]].append(i)
    core = max(range(len(sums)), key=lambda i: (sums[i], density[i]))
    path = [core]
    while path[-1] > 0:
        path.append(page.parents[path[-1]])
    for holder in ("article", "main"):
        inside = [i for i in path if page.tags[i] == holder]
        if inside:
            return {inside[-1]}
    page_body = next((k for k, i in enumerate(path) if page.tags[i] == "body"), len(path) - 1)
    chosen, least = {core}, plain[core]
    for below, above in zip(path[:page_body], path[1:page_body + 1], strict=True):
        least = min(least, plain[below])
        chosen |= {c for c in children[above] if c != below and (
            plain[c] >= NEIGHBOUR_SHARE * least or page.tags[c] in HEADINGS)}
    return chosen


def article_text(html: str | None) -> str:
    """Blocks of the article in page order, separated by an empty line."""
    page = Page(html or "")
    chosen = article_elements(page)
    inside = [False] * len(page.tags)
    for i in range(len(page.tags)):
        inside[i] = not page.noise[i] and (i in chosen or i > 0 and inside[page.parents[i]])
    blocks, block = [], []
    for node, text in [*page.pieces, (0, None)]:
        if text is None:
            words = " ".join("".join(block).split())
            if words:
                blocks.append(words)
            block = []
        elif inside[node]:
            block.append(text)
    return "\n\n".join(blocks)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Per page ``page_id, url, text, n_chars``."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [article_text(html) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_articles(read_table(spark, base_dir, "pages"))
