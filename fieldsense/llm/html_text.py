"""Extract the main text of web pages by composite text density.

Every element's density is its number of characters per tag, lowered by the
part that is link text. The element whose children have the greatest sum of
densities holds the article. The least density on the way from it up to the
body is the threshold for what else on the page counts as content.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.session import ship_package
from fieldsense.sources.tables import read_table

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that have no end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript iframe template svg xmp".split())
#: Elements that start a block of text.
_BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never belong to an article.
_ASIDE = frozenset("nav footer aside form button select menu dialog head object canvas audio video".split())
#: Words in class, id or role that mark menus, notices, adverts, comments and the like.
_ASIDE_NAME = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|
    hidden|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|recommended|related|replies|search|share|sharing|
    sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""", re.I | re.X)
#: Those of them that mark text of its own, which can be longer than the article.
_OWN_TEXT = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|comments?|consent|cookies?|disqus|footer|modal|newsletter|notices?|popup|promo\w*|
    recommended|related|replies|sponsor\w*|subscribe)(?:$|[\s_-])""", re.I | re.X)
#: Names that tell how an element is laid out, like has-sidebar or overflow-hidden.
_LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without|overflow)-\S*", re.I)
_ARTICLE = ("article", "main")


class Page:
    """Elements of a page in page order, with their parents and the text directly in them."""

    def __init__(self, html: str):
        self.tags, self.parents, self.aside, self.texts = ["html"], [-1], [False], []
        open_, at, block, named = [0], 0, 0, {}
        for m in iter(lambda: _MARKUP.search(html, at), None):
            if m.start() > at:
                self.texts.append((open_[-1], block, html[at:m.start()]))
            at, name = m.end(), (m[2] or "").lower()
            if not name:
                continue
            if name in _BLOCK:
                block += 1
            elif name == "br":
                self.texts.append((open_[-1], block, " "))
            if m[1]:
                for depth in range(len(open_) - 1, 0, -1):
                    if self.tags[open_[depth]] == name:
                        del open_[depth:]
                        break
                continue
            if name in _RAW:
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            if name in _BLOCK:  # a new block ends an open paragraph
                for depth in range(len(open_) - 1, 0, -1):
                    tag = self.tags[open_[depth]]
                    if tag == "p" or tag == name == "li":
                        del open_[depth:]
                    if tag in _BLOCK:
                        break
            self.tags.append(name)
            self.parents.append(open_[-1])
            self.aside.append(self.aside[open_[-1]] or self.set_aside(name, open_))
            if name not in ("html", "body", "main", "header") and (names := self.aside_names(m[3])):
                named[len(self.tags) - 1] = names
            if name not in _VOID and not m[3].endswith("/"):
                open_.append(len(self.tags) - 1)
        if at < len(html):
            self.texts.append((open_[-1], block, html[at:]))
        if named:
            self.set_named_aside(named)

    def set_aside(self, name: str, open_: list[int]) -> bool:
        return name in _ASIDE or name == "header" and not any(self.tags[i] in _ARTICLE for i in open_)

    @staticmethod
    def aside_names(attributes: str) -> str:
        """Class, id and role with a word that marks menus, notices and the like; empty if there is none."""
        names = (_LAYOUT.sub("", n.strip("\"'")) for n in _NAMES.findall(attributes))
        return " ".join(n for n in names if _ASIDE_NAME.search(n))

    def set_named_aside(self, named: dict[int, str]) -> None:
        """Set aside the elements with such names, but not those around the article.

        These hold the main element, an article that is long next to the text
        outside all such elements, or most of the page's text. Text in links
        doesn't count. Comments, adverts and other text of its own can be most
        of a page; their elements stay only if there is hardly anything else.
        """
        n = len(self.tags)
        chars, longest, linked, marked, own = [0] * n, [0.0] * n, [False] * n, [False] * n, [False] * n
        for i, up in enumerate(self.parents):
            linked[i] = self.tags[i] == "a" or up >= 0 and linked[up]
            marked[i] = i in named and self.tags[i] != "article" or up >= 0 and marked[up]
            own[i] = i in named and bool(_OWN_TEXT.search(named[i])) or up >= 0 and own[up]
        for node, _, text in self.texts:
            if not self.aside[node] and not linked[node]:
                chars[node] += len(text) - text.count(" ")
        total = sum(chars)
        page = sum(c for c, o in zip(chars, own) if not o) or total
        outside = sum(c for c, m in zip(chars, marked) if not m)
        for i in range(n - 1, 0, -1):
            if self.aside[i]:
                continue
            if self.tags[i] == "main" and chars[i]:
                longest[i] = float("inf")
            elif self.tags[i] == "article" and i not in named:
                longest[i] = max(longest[i], chars[i])
            elif i in named and self.tags[i] != "article":
                most = chars[i] > (total if own[i] else page) / 2 and (not _OWN_TEXT.search(named[i]) or chars[i] > 19 * outside)
                if not most and longest[i] <= max(outside, page / 2) / 2:
                    self.aside[i] = True
                    continue
            up = self.parents[i]
            chars[up] += chars[i]
            longest[up] = max(longest[up], longest[i])
        for i in range(1, n):
            self.aside[i] = self.aside[i] or self.aside[self.parents[i]]

    def densities(self) -> tuple[list[float], list[float]]:
        """Composite density of every element, and the sum over its children."""
        n = len(self.tags)
        chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
        for node, _, text in self.texts:
            if not self.aside[node]:
                chars[node] += len(text) - text.count(" ")
        for i in range(n - 1, -1, -1):
            if self.tags[i] == "a":
                link_chars[i], link_tags[i] = chars[i], 1
            up = self.parents[i]
            if up >= 0 and not self.aside[i]:
                chars[up] += chars[i]
                tags[up] += tags[i] + 1
                link_chars[up] += link_chars[i]
                link_tags[up] += link_tags[i]
        page_links = link_chars[0] / max(chars[0], 1)
        density, sums = [0.0] * n, [0.0] * n
        for i in range(n - 1, -1, -1):
            if chars[i] and not self.aside[i]:
                c, t, lc, lt = chars[i], max(tags[i], 1), link_chars[i], max(link_tags[i], 1)
                base = log(c / max(c - lc, 1) * lc + page_links * c + e)
                density[i] = c / t * max(log(c / max(lc, 1) * t / lt), 0.0) / log(base + 1)
            if self.parents[i] >= 0:
                sums[self.parents[i]] += density[i]
        return density, sums

    def content(self) -> set[int]:
        """Elements that hold the article."""
        density, sums = self.densities()
        best = max(range(len(sums)), key=lambda i: (sums[i], density[i]))
        if not sums[best]:
            best = max(range(len(density)), key=density.__getitem__)
        path = [best]
        while self.parents[path[-1]] >= 0 and self.tags[path[-1]] != "body":
            path.append(self.parents[path[-1]])
        threshold = min(density[i] for i in path)
        named = [i for i in path if self.tags[i] in _ARTICLE]
        tops = {named[-1] if named else best}
        if not named:
            tops |= {i for i in range(len(density)) if density[i] >= threshold and i not in path}
        inside: set[int] = set()
        for i, up in enumerate(self.parents):
            if not self.aside[i] and (i in tops or up in inside):
                inside.add(i)
        return inside


def main_text(html: str) -> str:
    """Text of the article, white space collapsed in each block, blocks joined by an empty line."""
    page = Page(html)
    inside, blocks = page.content(), {}
    for node, block, text in page.texts:
        if node in inside:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; null, empty and textless pages have the empty text."""
    ship_package(pages.sparkSession)

    def extract(batches):
        for b in batches:
            texts = [main_text(h.as_py() or "") for h in b["html"]]
            yield pa.RecordBatch.from_arrays([b["page_id"], b["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_text(read_table(spark, folder, "pages"))
