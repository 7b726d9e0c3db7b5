"""Web pages as a sequence of text blocks, each with the tags and classes around it."""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

# Attributes end at the next angle bracket outside quotes, so a tag that never ends costs little.
ATTRIBUTES = r"""((?:[^<>"']++|"[^"]*+"|'[^']*+'){0,999}+)"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Content that is no text; an element that closes itself has none.
    rf"|<(?:script|style|noscript|template|svg|textarea|select|iframe)\b{ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|noscript|template|svg|textarea|select|iframe)\b{ATTRIBUTES}>.*?(?:</\2\s*+>|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*+){ATTRIBUTES}>"
    r"|<[!?][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([a-z][\w-]*)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")

# Tags that lie within a line of text; every other tag begins or ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label "
    "mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
TITLES = ("h1", "main")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A tag of the first kind ends an open one of the second kind, up to the container.
ENDS_OPEN = {"li": ("li", ("ul", "ol")), "dt": ("dd", ("dl",)), "dd": ("dt", ("dl",)),
             "tr": ("tr", ("table",)), "td": ("td", ("tr",)), "th": ("th", ("tr",)),
             "option": ("option", ("select",))}


@dataclass(eq=False, slots=True)
class Element:
    """An element of the page, with the length of all text in it."""

    tag: str
    names: frozenset[str]
    parent: Element | None
    main: bool
    length: int = 0
    titled: bool = False
    around: frozenset[str] = frozenset()


@dataclass
class Block:
    """A run of text between two block tags."""

    text: str
    leaf: str
    element: Element
    linked: float

    @property
    def main(self) -> bool:
        return self.element.main

    @property
    def around(self) -> frozenset[str]:
        """Tags and class names of the elements around the block, page wrappers left out."""
        return self.element.around


@lru_cache(maxsize=4096)
def _names(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """An element's tag and the words of its class, id and role; whether it is labelled as main content."""
    names, main = {tag}, False
    if "=" in attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            value = "".join(values).lower()
            if name.lower() in ("class", "id", "role"):
                names.update(f".{part}" for part in NAME_PART.findall(value))
            main |= name.lower() == "data-main"
    return frozenset(names), main


def _name_surroundings(elements: list[Element]) -> None:
    """Work out what is around each element.

    An element that holds the title and most of the text wraps the article and much else.  Its names
    tell of the page (``has-sidebar``, ``comments-open``), not of the texts in it, so they don't count.
    """
    for element in reversed(elements[1:]):
        element.parent.length += element.length
        element.parent.titled |= element.titled or element.tag in TITLES
    for element in elements[1:]:
        element.around = element.parent.around
        wrapper = element.titled and 2 * element.length > elements[0].length
        if not wrapper and not element.names <= element.around:
            element.around |= element.names


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.  Markup, comments, scripts and styles are left out."""
    blocks: list[Block] = []
    elements = [Element("", frozenset(), None, False)]
    stack = elements.copy()
    n_open: Counter[str] = Counter()
    texts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(entities.unescape("".join(texts)).split())
        if text:
            leaf = next((e.tag for e in reversed(stack) if e.tag not in INLINE), "")
            stack[-1].length += len(text)
            blocks.append(Block(text, leaf, stack[-1], min(1.0, linked / len(text))))
        texts.clear()
        linked = 0

    def close(depth: int) -> None:
        n_open.subtract(element.tag for element in stack[depth:])
        del stack[depth:]

    def innermost(tag: str, within: tuple[str, ...] = ()) -> int:
        """Depth of the innermost open ``tag`` inside its container, or 0."""
        if not n_open[tag]:
            return 0
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag == tag:
                return depth
            if stack[depth].tag in within:
                break
        return 0

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            texts.append(page[at : tag.start()])
            linked += (tag.start() - at) * bool(n_open["a"])
        at = tag.end()
        name = (tag[5] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            texts.append(" ")
        if tag[4]:
            depth = innermost(name)
            if depth and (name not in INLINE or all(e.tag in INLINE for e in stack[depth:])):
                close(depth)
            continue
        if name not in INLINE:
            ended = innermost(*ENDS_OPEN.get(name, ("p",)))
            if ended:
                close(ended)
        if name not in VOID and not tag[6].endswith("/"):
            names, main = _names(name, tag[6])
            parent = stack[-1]
            elements.append(Element(name, names, parent, parent.main or main))
            stack.append(elements[-1])
            n_open[name] += 1
    texts.append(page[at:])
    end_block()
    _name_surroundings(elements)
    return blocks
