"""Split a web page into blocks of text, each with its place in the page's tree."""

from __future__ import annotations

import re
import zlib
from html import unescape
from typing import NamedTuple

# Elements that begin a block of text of their own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre search section select summary
table tbody td tfoot th thead tr ul""".split())

# Elements without text or end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Elements that a page shows no article text of.
UNREAD = "script|style|template|noscript|iframe|object|svg|math|title|textarea|select|button|canvas|audio|video"

# Elements that end where another of the same list begins.
SIBLINGS = [frozenset(x.split()) for x in ("p", "li", "dt dd", "tr", "td th", "option", "thead tbody tfoot")]

APART, FURNITURE, UNMARKED, MAIN, ARTICLE = -2, -1, 0, 1, 2
"""What a page's own markup says of a block.

An article may lie inside furniture, as where one form or an unclosed menu holds a whole
page; nothing set apart holds the page's own article.
"""

APART_TAGS = frozenset("aside footer dialog".split())
FURNITURE_TAGS = frozenset("nav header form menu search".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search alert menu menubar form".split())

# Words of class names and ids that tell what an element holds.
APART_NAMES = re.compile(
    r"(?:ad|ads|advert\w*|adsense|sponsor\w*|promo\w*|comment\w*|disqus\w*|respond|replies|cookie\w*|consent|gdpr|notice\w*|"
    r"popup|modal|newsletter|subscribe|related|recommend\w*)$")
FURNITURE_NAMES = re.compile(
    r"(?:banner|nav|navbar|navigation|menu\w*|breadcrumb\w*|pagination|pager|sidebar|masthead|footer|alert|signup|login|share|"
    r"sharing|social|copyright|toolbar|search)$")
HEADER_NAMES = frozenset({"header"})
CONTENT_NAMES = frozenset("article entry post content story".split())

TOKEN = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<({UNREAD})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*+>|<[a-z][^>]*+\Z", re.S | re.I)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|style)(?=[\s=/]|\Z)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


class Block(NamedTuple):
    """Text between two block boundaries; ``branches`` are the keys of the elements around it, outermost first.

    ``template`` are those of them that a site may fill alike on every page: inside a marked
    article the elements with a class name or id, elsewhere all.
    """
    text: str
    mark: int
    branches: list[int]
    template: list[int]


class _Element:
    __slots__ = ("tag", "key", "mark", "named", "children")

    def __init__(self, tag: str, key: int, mark: int, named: bool):
        self.tag, self.key, self.mark, self.named, self.children = tag, key, mark, named, 0


def _mark(tag: str, attributes: dict[str, str], around: int) -> int:
    """What an element's tag, role and names say of its text, given what the elements around it say."""
    names = [n for n in (attributes.get("class", "") + " " + attributes.get("id", "")).split()
             if not n.startswith(("has-", "with-", "no-", "is-"))]
    words = [w.lower() for n in names for w in re.split(r"[-_:\d]+|(?<=[a-z])(?=[A-Z])", n) if w]
    role = attributes.get("role", "").lower()
    hidden = "hidden" in attributes or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    if tag in ("html", "body"):
        return UNMARKED
    if around == APART or hidden or tag in APART_TAGS or any(map(APART_NAMES.match, words)):
        return APART
    if tag == "article" or role == "article" or "articleBody" in names:
        return ARTICLE
    if tag == "main" or role == "main":
        return max(around, MAIN)
    heads_page = around < MAIN and (tag == "header" or not HEADER_NAMES.isdisjoint(words) and CONTENT_NAMES.isdisjoint(words))
    if heads_page or tag in FURNITURE_TAGS - {"header"} or role in FURNITURE_ROLES or any(map(FURNITURE_NAMES.match, words)):
        return FURNITURE
    return around


def split_page(html: str) -> tuple[list[Block], list[tuple[int, int]]]:
    """A page's blocks in order, and for each of its elements its key and that of its row of children.

    An element's key stands for the tags, class names and ids from the root down to it,
    numbers from ten disregarded, so elements that a site's template repeats have equal keys.
    White space within a block is one space, character references are decoded, and
    blocks without text are left out.  Comments, scripts, styles and form controls have no text.
    """
    root = _Element("", 0, UNMARKED, False)
    stack, seen, blocks, pieces = [root], [], [], []

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            inner = [e for e in stack[1:] if e.mark < MAIN or e.named]
            blocks.append(Block(text, stack[-1].mark, [e.key for e in stack[1:]], [e.key for e in inner]))

    def pop(size: int) -> None:
        while len(stack) > size:
            done = stack.pop()
            seen.append((done.key, done.children))

    at = 0
    for token in TOKEN.finditer(html):
        pieces.append(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        if token[2]:
            found = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in (tag, "article")), 0)
            if found and stack[found].tag == tag:
                pop(found)
            continue
        if stack[-1].tag == "p":
            pop(len(stack) - 1)
        for siblings in SIBLINGS:
            if tag in siblings and stack[-1].tag in siblings:
                pop(len(stack) - 1)
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(token[4])}
        label = re.sub(r"\d\d+", "0", f"{tag}.{attributes.get('class', '')}#{attributes.get('id', '')}").encode()
        parent = stack[-1]
        parent.children = zlib.crc32(label, parent.children)
        key = zlib.crc32(label, parent.key & 0xFFFFFFFF) | zlib.adler32(label, parent.key >> 32 & 0x7FFFFFFF) << 32 & (1 << 63) - 1
        if tag not in EMPTY:
            mark = _mark(tag, attributes, parent.mark)
            stack.append(_Element(tag, key, mark, bool(attributes.get("class") or attributes.get("id")) and tag != "article"))
    pieces.append(html[at:])
    close_block()
    pop(1)
    return blocks, seen
