"""Cut a web page into blocks of text, with what its markup says about each.

Broken markup is read as browsers read it: end tags without a start are ignored,
a new paragraph ends an open one, and a raw element such as ``script`` ends only at
its own end tag.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# elements whose text is not part of the page; the first kind hides the rest of a page if it never ends
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes"}
HIDDEN = RAW | {"template", "noscript", "svg", "select", "button", "object"}
# elements that lie within a line of text
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q ruby rb rp rt rtc s samp "
    "small span strike strong sub sup time tt u var wbr br img picture source input meta link base col area embed param track".split()
)
# an open element on the left ends where one on the right starts
IMPLIED_END = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}
ARTICLE = {"article", "main"}
BOILERPLATE = {"nav", "aside", "footer", "dialog", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu", "form"}
# words in class names and ids
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo promoted promotion recommended related respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe teaser toolbar widget".split()
)
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</[^a-zA-Z][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z].*\Z",  # a tag that never ends
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(?i)(?<![^\s\"'/])(class|id|role|hidden|aria-hidden|style)(?![\w-])(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_WORD = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_END = {name: re.compile(rf"(?i)</{name}(?=[\s/>])") for name in HIDDEN}


@dataclass
class Block:
    text: str
    linked: int  # characters in links
    tag: str
    place: int  # +1: the markup calls it the article; -1: it calls it something else; 0: it does not say
    group: int  # number of the element around the block's own
    far: int  # elements between this block and the one before it


def _place(tag: str, attributes: str, outer: int) -> int:
    """What an element says about its text, given what is known around it."""
    words, role, hidden = set(), "", False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, raw = name.lower(), "".join(values)
        value = raw.lower()
        if name in ("class", "id"):
            words.update(_WORD.findall(value), _WORD.findall(_CAMEL.sub(" ", raw).lower()))
        elif name == "role":
            role = value
        else:
            hidden |= name == "hidden" or (name == "aria-hidden" and value == "true") or "display:none" in value.replace(" ", "")
    if tag in ("html", "body"):  # their classes describe the whole page
        return outer
    if outer == -2 or hidden or role in ROLES or words & BOILERPLATE_WORDS or tag in BOILERPLATE:
        return -2  # nothing inside can be the article
    if tag in ARTICLE or role in ("main", "article"):
        return 1
    if outer == 0 and words & ARTICLE_WORDS:
        return 1
    heads = tag == "header" or "header" in words
    return -1 if tag == "form" or (heads and outer != 1) else outer  # an article may still start inside


def blocks(html: str) -> list[Block]:
    """The blocks of a page in order, white space in each turned into single spaces."""
    out: list[Block] = []
    pieces: list[str] = []
    stack = [("", 0, 0)]  # open elements: tag, what is known about the text inside, number
    open_: Counter[str] = Counter()
    endless: set[str] = set()
    linked = link_depth = number = at = 0
    before, shared = 1, 1  # depth of the last block, and of the innermost element around it and the next one

    def add_text(end: int) -> None:
        nonlocal linked
        text = unescape(html[at:end])
        pieces.append(text)
        linked += len(text) if link_depth else 0

    def end_block() -> None:
        nonlocal linked, before, shared
        text = " ".join("".join(pieces).split())
        if text:
            tag, place, _ = stack[-1]
            far = before + len(stack) - 2 * shared
            out.append(Block(text, min(linked, len(text)), tag, max(-1, place), stack[max(0, len(stack) - 2)][2], far))
            before = shared = len(stack)
        pieces.clear()
        linked = 0

    def end_element(tag: str) -> None:
        nonlocal shared, link_depth
        last = ""
        while last != tag:
            last = stack.pop()[0]
            open_[last] -= 1
        shared = min(shared, len(stack))
        link_depth = link_depth if link_depth <= len(stack) else 0

    while found := _TAG.search(html, at):
        add_text(found.start())
        at = found.end()
        if not found[2]:
            continue
        tag, ends = found[2].lower(), bool(found[1])
        if tag in HIDDEN:
            if ends or tag in endless or found[3].endswith("/"):
                continue
            if closing := _END[tag].search(html, at):
                at = closing.start()
            elif tag in RAW:
                at = len(html)
            else:
                endless.add(tag)
        elif tag == "a":
            link_depth = 0 if ends else len(stack)
        elif tag in INLINE:
            pieces.append(" " if tag == "br" else "")
        else:
            end_block()
            if ends:
                if open_[tag]:
                    end_element(tag)
                continue
            while tag in IMPLIED_END.get(stack[-1][0], ()) or stack[-1][0] == "p":
                end_element(stack[-1][0])
            if tag != "hr":
                number += 1
                stack.append((tag, _place(tag, found[3], stack[-1][1]), number))
                open_[tag] += 1
    add_text(len(html))
    end_block()
    return out
