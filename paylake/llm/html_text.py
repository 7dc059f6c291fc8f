"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, raised where few of them stand
in links.  The element whose children's densities have the largest sum holds the
article; the least density between it and the body is the threshold that neighbouring
parts must reach to belong to it as well.  Parts that are never text (scripts, forms)
or that call themselves a menu, footer, advert, notice or comment are cut beforehand,
unless they wrap the article itself or most of the page's text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

# Comments and elements without text of their own; tags, where a quote counts after "=" only and a tag
# without an end takes the rest of the page, as in browsers; declarations.  No part is ever read again.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg|select)(?=[\s/>]).*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
CUT = frozenset("nav footer aside form button dialog menu head object canvas audio video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names of classes, ids, roles and labels that mark parts around an article.
AROUND = frozenset(
    "ad ads adsbox advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disqus footer form gdpr masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices notification popup promo promoted related respond replies reply search share "
    "sharing sidebar signup skyscraper social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in a name ("site-footer", "comment-list"); any other word makes it
# a name of its own ("share-prices", "related-work").
BESIDE = frozenset(
    "area articles bar block bottom box buttons contact container content copyright email fixed global group icons inner "
    "item items left legal links list login lower main outer page panel post posts primary privacy reader readers right "
    "secondary section site slot sticky stories text thread top unit upper user wp wrap wrapper".split()
)
# Those of them that mark what readers wrote, which may be longer than the article.
REPLIES = frozenset("comment comments disqus respond replies reply".split())
WHOLE = frozenset(("article", "main", "body", "html"))
# A start tag on the left ends the open elements on the right, up to the nearest other block.
ENDS = {
    **dict.fromkeys(BLOCKS - {"tbody", "thead", "tfoot"}, frozenset(("p",))),
    "li": frozenset(("li", "p")),
    "dt": frozenset(("dt", "dd", "p")),
    "dd": frozenset(("dt", "dd", "p")),
    "tr": frozenset(("tr", "td", "th")),
    "td": frozenset(("td", "th")),
    "th": frozenset(("td", "th")),
}


class Node:
    __slots__ = ("block", "chars", "children", "cut", "items", "link_chars", "link_tags", "parent", "tag", "tags")

    def __init__(self, tag: str, parent: Node | None, cut: frozenset[str]):
        self.tag, self.parent, self.cut = tag, parent, cut
        # The nearest element, itself included, that an implied end tag can't pass.
        self.block: Node = self if parent is None or tag in BLOCKS or tag == "button" else parent.block
        self.items: list[Node | str] = []
        self.children: list[Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0


@lru_cache(4096)
def _marks(name: str) -> frozenset[str]:
    """The words that make a whole name one of an article's surroundings."""
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - {""}
    return AROUND.intersection(words) if words <= AROUND | BESIDE else frozenset()


def _around(tag: str, attributes: str, in_article: bool) -> frozenset[str]:
    """What marks an element as surroundings of an article: its tag or whole names in its attributes."""
    if tag in CUT:
        return frozenset((tag,))
    if tag in WHOLE or tag in HEADINGS:
        return frozenset()
    if tag == "header":  # an article's own header holds its title
        return frozenset() if in_article else frozenset((tag,))
    if "=" not in attributes:
        return frozenset()
    found: frozenset[str] = frozenset()
    for kind, *values in NAMES.findall(attributes):
        value = "".join(values)
        for name in value.split() if kind.lower() == "class" else [value]:
            found |= _marks(name)
    return found


def _cut_surroundings(root: Node) -> None:
    """Remove marked elements, except those that wrap the only articles or most of the text outside links."""
    nodes = _in_order(root)
    marks, plain = {id(root): 0}, {}
    for node in nodes[1:]:
        marks[id(node)] = marks[id(node.parent)] + bool(node.cut)
    for node in reversed(nodes):
        own = sum(len(item.strip()) for item in node.items if isinstance(item, str))
        plain[id(node)] = 0 if node.tag == "a" else own + sum(plain[id(child)] for child in node.children)
    articles = [node for node in nodes if node.tag in ("article", "main")]
    least = min((marks[id(node)] for node in articles), default=0)
    wrappers: set[int] = set()
    for node in articles:
        while least and marks[id(node)] <= least and id(node) not in wrappers and node.parent is not None:
            wrappers.add(id(node))
            node = node.parent
    for node in nodes:
        most = plain[id(node)] * 2 > plain[id(root)] and not (articles and node.cut & REPLIES)
        if id(node) in wrappers or most:
            node.cut = frozenset()
    for node in nodes:
        node.children = [child for child in node.children if not child.cut]
        node.items = [item for item in node.items if isinstance(item, str) or not item.cut]


def parse(page: str) -> Node:
    """The page's elements without those around its article; text is kept undecoded."""
    root = node = Node("html", None, frozenset())
    opened: Counter[str] = Counter()
    at = 0
    for found in TOKEN.finditer(page):
        if found.start() > at:
            node.items.append(page[at : found.start()])
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        last = None  # the outermost element that ends here
        if found[2]:
            if opened[tag]:
                last = node
                while last.tag != tag:
                    last = last.parent
        elif tag in ENDS:
            block = node.block
            while block.tag in ENDS[tag]:
                last, block = block, block.parent.block
        if last is not None:
            while node is not last.parent:
                opened[node.tag] -= 1
                node = node.parent
        if found[2]:
            continue
        new = Node(tag, node, _around(tag, found[4], opened["article"] + opened["main"] > 0))
        node.items.append(new)
        node.children.append(new)
        if tag not in VOID and not found[4].endswith("/"):
            opened[tag] += 1
            node = new
    if at < len(page):
        node.items.append(page[at:])
    _cut_surroundings(root)
    return root


def _in_order(root: Node) -> list[Node]:
    """All elements, each before those inside it."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    return nodes


def densities(nodes: list[Node]) -> dict[int, float]:
    """Composite text density by element; ``nodes`` has parents before children."""
    for node in reversed(nodes):
        node.chars += sum(len(item.strip()) for item in node.items if isinstance(item, str))
        node.tags += len(node.children)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if (up := node.parent) is not None:
            up.chars += node.chars
            up.tags += node.tags
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    links = nodes[0].link_chars / max(nodes[0].chars, 1)
    found = {}
    for node in nodes:
        chars, tags, link_chars = node.chars, max(node.tags, 1), max(node.link_chars, 1)
        base = math.log(chars / max(chars - node.link_chars, 1) * node.link_chars + links * chars + math.e)
        value = chars / link_chars * tags / max(node.link_tags, 1)
        found[id(node)] = chars / tags * max(math.log(value) / math.log(base + 1), 0) if chars else 0.0
    return found


def _blocks(root: Node, wanted: set[int] | None = None) -> Iterator[str]:
    """Texts of the blocks below ``root`` in page order, white space made single."""
    parts: list[str] = []
    stack: list[Node | str | None] = [root]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
            continue
        if item is None or item.tag in BLOCKS:
            if text := " ".join(html.unescape("".join(parts)).split()):
                yield text
            parts = []
        if item is None:
            continue
        if item.tag == "br":
            parts.append(" ")
        if item.tag in BLOCKS:
            stack.append(None)
        stack.extend(reversed(item.items))
    if text := " ".join(html.unescape("".join(parts)).split()):
        yield text


def main_text(page: str) -> str:
    """The article of one page, one line per block; empty if there is none."""
    nodes = _in_order(parse(page))
    density = densities(nodes)
    best = max(nodes, key=lambda node: sum(density[id(child)] for child in node.children))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    # An article is taken whole, with those inside it; a main element only where no article is marked.
    whole = next((node for tag in ("article", "main") for node in reversed(path) if node.tag == tag), None)
    if whole is not None:
        return "\n".join(_blocks(whole))
    threshold = min(density[id(node)] for node in path)
    for inner, outer in zip(path, path[1:], strict=False):
        outer.items = [
            item
            for item in outer.items
            if item is inner or (not isinstance(item, str) and density[id(item)] >= threshold) or isinstance(item, str)
        ]
    return "\n".join(_blocks(path[-1]))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html, any others) with ``text``, the main text of each page.

    A null or empty page gives an empty text.  A column named ``text`` is replaced.
    """
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                piece = batch.slice(start, 512)
                texts = pa.array([main_text(page.as_py() or "") for page in piece["html"]], pa.string())
                yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields)
    return pages.mapInArrow(run, f"{schema}, text string")
