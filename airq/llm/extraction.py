"""The main text of web pages, with templates learned from pages of the same host.

The element trees of a host's pages are aligned by simple tree matching: the
largest ordered match of children, level by level.  An element whose text is the
same on nearly all pages is part of the host's template; one whose text varies is
content.  Templates are merged pairwise, first where the pages are, then for each
host, so a host with most of the pages costs one small tree for each task.  A node
counts its most frequent texts in bounded space, in a way that never misses one
on nearly all pages, whatever the order of the pages.

Within a page, elements made for something else than the article are left out by
their name or class: menus, adverts, forms, comments and the like.  One that
holds the `article` or `main` element, or most of the text in it or in a page
without one, is a wrapper and stays.  An `article` or `main` element, if there is one,
bounds the text.

Text is given in blocks.  White space in a block, line breaks included, becomes
one blank, and two line feeds join blocks.  Cases: a null or empty page has an
empty text; unclosed and stray tags are tolerated; a page whose whole text is the
same as on the other pages of its host keeps it.
"""

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.lineage import cut
from airq.llm.wordhash import slices
from airq.operators.enrich import sized_broadcast

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements and classes that hold something else than the article.
LEFT_OUT = frozenset("script style head title noscript template iframe object svg nav footer aside form button select textarea dialog menu".split())
LEFT_OUT_CLASS = re.compile(
    r"(?<!\S)(?!(has|no|not|with|without|is)[_-])(\S*[_-])?(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|sidebar\w*|breadcrumb\w*|cookie\w*|consent|notice\w*|popup|modal|newsletter|subscribe|share|social|related|comments?|disqus|footer|masthead|site-?header)(?![^\s_-])",
    re.I,
)
#: Elements that can be around a whole page; the others that are left out never are.
WRAPPERS = frozenset("form div section table tbody tr td center span".split())
#: Classes of text that can be longer than the article beside it.
LONG_CLASS = re.compile(r"comment|disqus|cookie|consent|related", re.I)
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}
ARTICLE = re.compile(r"(article|main)(\.|$)")
#: Elements around a block that place it in a page's tree; deeper ones don't tell blocks apart.
DEEPEST = 60
SAME_ON = 0.9
#: Texts counted for each node. A count is short by less than one in so many of its pages.
COUNTED = 10
LEAST_PAGES = 5


class _Page(HTMLParser):
    """Collects `blocks`: the path of elements around each block of text, those that may be left out, and the text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int]] = []
        self.blocks: list[tuple[tuple[str, ...], tuple[int, ...], str]] = []
        #: Name and key of each element that may be left out; `open` and `blocks` have its number, from 1.
        self.out = [("", "")]
        self.around_article: set[int] = set()
        self.parts: list[str] = []

    def flush(self):
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            path = [key for name, key, _ in self.open if name not in INLINE]
            path = (*path[:DEEPEST], *(key for key in path[DEEPEST:] if ARTICLE.match(key)))[: DEEPEST + 1]
            self.blocks.append((path, tuple(out for _, _, out in self.open if out), text))

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            self.close_until({tag, CLOSED_BY_NEXT.get(tag)} if tag in CLOSED_BY_NEXT else {"p"}, implied=True)
        if tag not in VOID:
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            inside = any(name in ("article", "main") for name, _, _ in self.open)
            out = tag in LEFT_OUT or (tag == "header" and not inside) or (tag not in ("html", "body", "article", "main") and bool(LEFT_OUT_CLASS.search(named)))
            key = f"{tag}.{named}" if named else tag
            if tag in ("article", "main"):
                self.around_article.update(n for _, _, n in self.open if n)
            if out:
                self.out.append((tag, key))
            self.open.append((tag, key, len(self.out) - 1 if out else 0))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        self.close_until({tag})

    def close_until(self, tags: set, implied: bool = False):
        """Close the innermost open element of `tags`; an implied end doesn't reach beyond a container."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in tags:
                del self.open[i:]
                return
            if implied and name not in INLINE:
                return

    def handle_data(self, data):
        self.parts.append(data)

    def wrappers(self) -> set[int]:
        """The elements that stay although their name or class speaks against them."""
        stay = {n for n in self.around_article if self.out[n][0] in WRAPPERS}
        inside = [b for b in self.blocks if _in_article(b[0])] or self.blocks
        could_stay = [(around, len(text)) for _, around, text in inside if all(self.out[n][0] in WRAPPERS for n in around)]
        # Text of classes that can be longer than the article only counts if there is no other.
        short = [(around, size) for around, size in could_stay if not any(n not in stay and LONG_CLASS.search(self.out[n][1]) for n in around)]
        sizes = Counter()
        for around, size in short or could_stay:
            sizes.update(dict.fromkeys((0, *around), size))
        return stay | {n for n, size in sizes.items() if n and size * 2 > sizes[0]}


def _in_article(path: tuple[str, ...]) -> bool:
    return any(map(ARTICLE.match, path))


def page_blocks(html: str) -> list[tuple[tuple[str, ...], bool, str]]:
    page = _Page()
    page.feed(html)
    page.close()
    page.flush()
    stay = page.wrappers() if len(page.out) > 1 else set()
    return [(path, not stay.issuperset(around), text) for path, around, text in page.blocks]


def outline(blocks) -> list:
    """The tree of a page: [element, pages, pages by hash of its text, pages that these may be short by, children].

    Neighbours of one kind are one node, so lists and paragraphs match whatever their number.
    """
    root = ["", 1, {}, 0, []]
    texts: dict[int, list[str]] = {}
    nodes = {(): root}
    for path, _, text in blocks:
        for i in range(len(path)):
            if path[: i + 1] not in nodes:
                nodes[path[: i + 1]] = node = [path[i], 1, {}, 0, []]
                nodes[path[:i]][4].append(node)
        texts.setdefault(id(nodes[path]), []).append(text)
    for node in nodes.values():
        if own := texts.get(id(node)):
            node[2] = {hashlib.md5("\n".join(own).encode()).hexdigest()[:12]: 1}
    return root


def _match(one: list, other: list) -> tuple[int, list[tuple[int, int]]]:
    """The size of the largest match of two trees, and the pairs of matching children of their roots."""
    if one[0] != other[0]:
        return 0, []
    a, b = one[4], other[4]
    sizes = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    pairs = [[_match(x, y)[0] if x[0] == y[0] else 0 for y in b] for x in a]
    for i in range(len(a)):
        for j in range(len(b)):
            sizes[i + 1][j + 1] = max(sizes[i][j + 1], sizes[i + 1][j], sizes[i][j] + pairs[i][j])
    i, j, found = len(a), len(b), []
    while i and j:
        if pairs[i - 1][j - 1] and sizes[i][j] == sizes[i - 1][j - 1] + pairs[i - 1][j - 1]:
            i, j = i - 1, j - 1
            found.append((i, j))
        elif sizes[i][j] == sizes[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return sizes[-1][-1] + 1, found[::-1]


def merged(one: list, other: list) -> list:
    """Two aligned trees as one; children without a partner stay, in their order."""
    texts = dict(one[2])
    for text, pages in other[2].items():
        texts[text] = texts.get(text, 0) + pages
    short = one[3] + other[3]
    if len(texts) > COUNTED:
        less = sorted(texts.values(), reverse=True)[COUNTED]
        texts, short = {text: pages - less for text, pages in texts.items() if pages > less}, short + less
    children, i, j = [], 0, 0
    for x, y in [*_match(one, other)[1], (len(one[4]), len(other[4]))]:
        children += one[4][i:x] + other[4][j:y]
        if x < len(one[4]):
            children.append(merged(one[4][x], other[4][y]))
        i, j = x + 1, y + 1
    return [one[0], one[1] + other[1], texts, short, children]


def template_texts(tree: list) -> set[str]:
    """The hashes of texts that are the same on nearly all pages of a host."""
    own = {text for text, pages in tree[2].items() if tree[1] >= LEAST_PAGES and pages + tree[3] >= SAME_ON * tree[1]}
    return own.union(*map(template_texts, tree[4]))


def _host_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        trees: dict[str, list] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            tree = outline(page_blocks(html or ""))
            trees[host] = merged(trees[host], tree) if host in trees else tree
        yield pa.RecordBatch.from_pydict({"host": pa.array(trees, pa.string()), "tree": pa.array(map(json.dumps, trees.values()), pa.string())})


def _merge_trees(trees: pd.DataFrame) -> pd.DataFrame:
    whole = None
    for tree in map(json.loads, trees["tree"]):
        whole = merged(whole, tree) if whole else tree
    return pd.DataFrame({"host": trees["host"].iloc[:1], "tree": [json.dumps(whole)]})


def main_text(html: str, template: set[str]) -> str:
    """The article of a page, without what is left out and without the texts of its host's template."""
    blocks = page_blocks(html)
    inside = [b for b in blocks if _in_article(b[0])]
    content = [(path, text) for path, out, text in inside or blocks if not out]
    if template and not inside:  # what an article element holds is content, also if other pages have it too
        by_path: dict[tuple, list[str]] = {}
        for path, _, text in blocks:
            by_path.setdefault(path, []).append(text)
        fixed = {path for path, texts in by_path.items() if hashlib.md5("\n".join(texts).encode()).hexdigest()[:12] in template}
        content = [b for b in content if b[0] not in fixed] or content
    return "\n\n".join(text for _, text in content)


def with_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and the main `text` of each of `pages` (page_id, url, html)."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    parts = hosted.select("host", "html").mapInArrow(_host_trees, "host string, tree string")
    share = F.pmod(F.xxhash64("tree"), F.lit(64))
    schema = "host string, tree string"
    merged_parts = parts.groupBy("host", share).applyInPandas(lambda trees: _merge_trees(trees), schema)
    templates = cut(merged_parts.groupBy("host").applyInPandas(_merge_trees, schema)).withColumnRenamed("host", "_host")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[str]] = {}
        for batch in slices(batches, "html"):
            texts = []
            for html, tree in zip(batch.column("html").to_pylist(), batch.column("tree").to_pylist()):
                if tree not in known:
                    known = {tree: template_texts(json.loads(tree)) if tree else set()} if len(known) > 1000 else known | {tree: template_texts(json.loads(tree)) if tree else set()}
                texts.append(main_text(html or "", known[tree]))
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    joined = hosted.join(sized_broadcast(templates), F.col("host") == F.col("_host"), "left").select("page_id", "url", "html", "tree")
    return joined.mapInArrow(extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
