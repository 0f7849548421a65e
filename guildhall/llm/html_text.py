"""Main text of web pages by composite text density.

Every element of a page has a density: its characters per tag, lowered by the share
of them that are links.  The element whose children's densities sum to the most holds
the article.  The lowest density on the way from it up to the page's body is the
threshold that a neighbouring element needs to belong to the article as well.

Elements named like page furniture (``class="banner"``) are left out, unless they hold
so much of the text around them that they must be a wrapper of the article.  Those named as
adverts, menus, consent notices or comments alone must hold the page's headline or article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from guildhall.llm.columns import arrow_column

#: Attributes of a tag.  A quote opens a value only right after an equals sign.
_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+"
_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?|"
    rf"<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>{_REST})>?", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s/>=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?")
_WORDS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")
#: How a line begins that only says who owns the page.
_OWNER = re.compile(r"\s*(?:©|\(c\)|copyright\s+(?:©|\(c\)|by\b|\d{4}))", re.I)

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, up to their end tag.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp template".split())
#: Elements that never belong to an article.
OUTSIDE = frozenset("nav header footer aside button select menu dialog head svg canvas "
                    "object audio video map".split()) | RAW
#: Elements that start a new block of text; every other element lies inside a line.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt "
                   "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li "
                   "listing main menu nav ol optgroup option p plaintext pre search section summary table "
                   "tbody td tfoot th thead tr ul xmp".split())
#: Words in a class, id or role that name page furniture.
FURNITURE = frozenset("sponsor sponsored promo banner sidebar footer masthead header notice popup modal toolbar "
                      "widget complementary contentinfo search alert dialog".split())
#: Such words for what is never an article, unless it holds the page's headline or article.
NEVER = frozenset("ad ads advert adverts advertisement advertising nav navigation navbar menu breadcrumb "
                  "breadcrumbs comment comments discussion respond disqus cookie cookies consent gdpr "
                  "newsletter subscribe signup login related recommended share sharing social pagination "
                  "pager skip".split())
#: What a character counts in elements that only such words name, that such words name among
#: others, and that hold the page's headline or article, against one character around them.
NAMED, PARTLY_NAMED, WRAPPER = 0.2, 0.35, 1.0
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Open elements that end when one of these starts.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
          "thead": ("tr",), "tbody": ("tr", "thead"), "tfoot": ("tr", "tbody")}
#: Elements whose end tags reach only up to the list or table around them.
_ITEMS = frozenset("li dt dd".split())
_CELLS = frozenset("table caption thead tbody tfoot tr td th".split())
_LISTS = frozenset("ul ol dl menu dir".split())
#: Share of a whole from which the rest of it is an edge.
NEARLY_ALL = 0.8


class Scopes(NamedTuple):
    """Open elements by name, as far up as an end tag of each kind may reach.

    They tell at once whether a tag closes anything, so that no tag searches the elements above it in vain.
    """

    line: dict[str, int]
    items: dict[str, int]
    blocks: dict[str, int]
    cells: dict[str, int]

    def below(self, name: str) -> Scopes:
        """The scopes for what an element of this name holds."""
        if name == "table":
            return Scopes({}, {}, {}, {})
        if name in ("td", "th", "caption"):
            return Scopes({}, {}, {}, self.cells)
        if name in _LISTS:
            return Scopes({}, {}, self.blocks, self.cells)
        return self._replace(line={}) if name in BLOCKS else self

    def of(self, name: str) -> dict[str, int]:
        """Where elements of this name are counted."""
        if name in _ITEMS:
            return self.items
        if name in _CELLS:
            return self.cells
        return self.blocks if name in BLOCKS else self.line


class Node:
    __slots__ = ("name", "parent", "children", "outside", "chars", "tags", "link_chars", "link_tags",
                 "density", "total", "article", "names", "weight", "scopes", "wraps", "owner")

    def __init__(self, name: str, parent: Node | None, outside: bool = False, article: bool = False):
        self.name, self.parent, self.outside, self.article = name, parent, outside, article
        self.names: frozenset[str] = frozenset()  # only of elements named like furniture
        self.weight = WRAPPER
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.scopes = parent.scopes.below(name) if parent else Scopes({}, {}, {}, {})
        self.wraps = name in BLOCKS  # whether it is or holds a block
        self.owner = False  # whether it holds a line that says who owns the page


def _labels(rest: str) -> tuple[bool, bool, frozenset[str], float]:
    """What a start tag says: whether it ends itself or hides its element, the words that name
    the element, and what a character in it counts by them."""
    words, hidden, weight, end = set(), False, PARTLY_NAMED, 0
    for found in _ATTRIBUTE.finditer(rest):
        name, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        end = found.end() if found[4] else 0
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            hidden = True
        elif name == "style":
            hidden |= bool(re.search(r"display\s*:\s*none", value, re.I))
        elif name in ("class", "id", "role", "itemprop"):
            for label in value.split():
                named = {w.lower() for w in _WORDS.findall(label)}
                if named and named <= FURNITURE | NEVER:
                    weight = min(weight, NAMED if named <= FURNITURE else 0)
                words |= named
    return rest.endswith("/") and end < len(rest), hidden, frozenset(words), weight


def parse(html: str) -> Node:
    """Element tree of a page, in time that grows with its length; unclosed and stray tags never hide text."""
    root = Node("body", None)
    node, at = root, 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            node.children.append(unescape(html[at:tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if tag["close"]:
            node = _close(node, name)
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>]|\Z)[^>]*+>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in BLOCKS:  # an open paragraph ends, and so do its inline elements
            for open_name in ("p", *CLOSES.get(name, ())):
                node = _close(node, open_name)
        ends, hidden, names, weight = _labels(tag["rest"]) if tag["rest"] else (False, False, frozenset(), 0)
        furniture = name == "form" or name != "h1" and not names.isdisjoint(FURNITURE | NEVER)
        child = Node(name, node, name in OUTSIDE or hidden,
                     name in ("article", "main") or not furniture and not names.isdisjoint(("main", "article")))
        if furniture:
            child.names = names | {name}
            child.weight = WRAPPER if name == "main" or name == "article" and weight == PARTLY_NAMED else (
                weight if names else PARTLY_NAMED)
        node.children.append(child)
        if name not in VOID and not ends:
            node = child
            open_names = child.scopes.of(name)
            open_names[name] = open_names.get(name, 0) + 1
    if at < len(html):
        node.children.append(unescape(html[at:]))
    return root


def _close(node: Node, name: str) -> Node:
    """Where text goes after the end of the nearest open element of this name, if there is one in reach."""
    reach = node.scopes.of(name)
    while reach.get(name):
        open_names = node.scopes.of(node.name)
        open_names[node.name] -= 1
        found = node.name == name and open_names is reach
        node = node.parent
        if found:
            break
    return node


def _measure(root: Node) -> None:
    """Characters, tags and links below every node, then densities and their sums."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in node.children if isinstance(c, Node) and not c.outside)
    for node in reversed(order):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for child in node.children:
            if isinstance(child, str) and _OWNER.match(child):
                node.owner = True
            elif isinstance(child, str):
                node.chars += len("".join(child.split()))
            elif not child.outside:
                node.owner |= child.owner
                node.wraps |= child.wraps
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.name == "a")
        if node.name == "a":
            node.link_chars = node.chars
    page = root.link_chars / max(root.chars, 1)
    for node in order:
        node.density = _density(node, page)
    for node in order:
        node.total = sum(c.density for c in node.children if isinstance(c, Node) and not c.outside)
        node.total += sum(len(c.split()) > 0 and len(c.strip()) for c in node.children if isinstance(c, str))


def _density(node: Node, page: float) -> float:
    if not node.chars:
        return 0.0
    tags, links, plain = max(node.tags, 1), node.link_chars, node.chars - node.link_chars
    base = math.log(node.chars / max(plain, 1) * links + page * node.chars + math.e)
    share = node.chars / max(links, 1) * tags / max(node.link_tags, 1)
    return max(0.0, node.chars / tags * math.log(max(share, 1.0)) / math.log(max(base, 1.0) + 1.0))


def _leave_out_furniture(root: Node) -> None:
    """Put elements named like furniture outside, except wrappers of the article.

    Each one is compared with the text around it, up to the next such element above.
    """
    within: dict[Node, list[Node]] = {root: []}
    headlines, articles = Counter(), Counter()
    stack = [(root, root)]
    while stack:
        node, around = stack.pop()
        if node.names:
            within[around].append(node)
            within[node], around = [], node
        elif node.name in ("h1", "main"):
            headlines[around] += 1
        elif node.name == "article":
            articles[around] += 1
        stack.extend((c, around) for c in reversed(node.children) if isinstance(c, Node) and not c.outside)
    if len(within) == 1:
        return
    for named in within.values():
        for node in named:
            node.outside = True
    plain = {}
    for around, named in reversed(within.items()):  # innermost first
        _measure(around)
        plain[around] = around.chars - around.link_chars
        counts = {}
        for node in named:
            headlines[around] += headlines[node]
            articles[around] += articles[node]
            counts[node] = plain[node] * (WRAPPER if headlines[node] or articles[node] == 1 else node.weight)
        most = max(named, key=counts.get, default=None)
        if most and counts[most] > plain[around]:
            for node in named:
                if node.names == most.names:  # an article can be cut into several alike
                    node.outside = False
                    plain[around] += plain[node]


def main_node(root: Node) -> list[Node]:
    """The nodes that hold the article, in page order."""
    _leave_out_furniture(root)
    _measure(root)
    best = _densest(root)
    threshold, up = best.density, best
    while up.parent is not None:
        up = up.parent
        threshold = min(threshold, up.density)
    found = [best]
    while (parent := found[0].parent) is not None:
        near = [c for c in parent.children if isinstance(c, Node) and not c.outside and c.chars]
        belong = [i for i, c in enumerate(near) if c in found or _is_heading(c) or 2 * c.link_chars < c.chars and (
            c.density >= threshold or c.name == "p" and parent is not root)]
        found = near[belong[0]:belong[-1] + 1]
        if len(found) < len(near) or parent.parent is None and any(
                isinstance(c, Node) and not c.outside and c.owner and not c.chars for c in parent.children):
            break
        found = [parent]
    return _rounded(found)


def _densest(root: Node) -> Node:
    """The block with the greatest density sum, or the one below it that gives nearly all of it."""
    best = max((n for n in _below(root) if _holds_blocks(n)), key=lambda n: n.total)
    while inner := [c for c in best.children if isinstance(c, Node) and not c.outside
                    and _holds_blocks(c) and c.total >= NEARLY_ALL * best.total > 0]:
        best = inner[0]
    return best


def _holds_blocks(node: Node) -> bool:
    return node.wraps and node.name != "p" and node.name not in HEADINGS


def _is_heading(node: Node) -> bool:
    """Whether all text of an element is one heading."""
    while node.name not in HEADINGS:
        inner = [c for c in node.children if isinstance(c, Node) and not c.outside and c.chars == node.chars]
        if not inner:
            return False
        node = inner[0]
    return True


def _rounded(found: list[Node]) -> list[Node]:
    """An element marked as article is taken whole, if nearly all of its text was found anyway."""
    up = found[0].parent
    while up is not None and not up.article:
        up = up.parent
    if up is not None and sum(n.chars for n in found) >= NEARLY_ALL * up.chars:
        return [up]
    return found


def _below(node: Node) -> list[Node]:
    found, stack = [], [node]
    while stack:
        node = stack.pop()
        found.append(node)
        stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.outside)
    return found


def blocks(node: Node) -> list[str]:
    """Text of each block below a node, with single spaces and without empty blocks."""
    found: list[str] = []
    line: list[str] = []

    def end() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            found.append(text)

    stack: list = [node]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif item.name == "br":
            line.append(" ")
        elif not item.outside:
            block = item.name in BLOCKS
            if block:
                end()
                stack.append(None)
            stack.extend(reversed(item.children))
    end()
    return found


def extract(html: str | None) -> str:
    """Main text of a page: its blocks in page order, one on each line."""
    if not html or html.isspace():
        return ""
    return "\n".join(line for node in main_node(parse(html)) for line in blocks(node))


def main_text(html: Column) -> Column:
    """The article of each page; null, empty and text-free pages give an empty text."""

    def make():
        return lambda pages: pa.array([extract(page) for page in pages.to_pylist()], pa.string())

    return arrow_column(make, "string")(html)
