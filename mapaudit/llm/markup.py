"""Text blocks of a web page, and what its markup says about them.

A page is walked through once, so the time grows with its length for any input: a comment,
script or tag that never ends takes the rest of the page with it, as in browsers.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_RAW = {name: re.compile(f"</{name}", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "noscript",
                                                                 "template", "iframe", "svg")}

#: Elements that stay within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that never have a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words of class, id or role, that mark what is not the page's own text.
FURNITURE = frozenset("nav footer aside form button select dialog menu head".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer menu modal nav navbar navigation newsletter notice popup promo "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = frozenset(("article", "main"))


class Block(NamedTuple):
    text: str        # character references decoded, white space single
    tag: str         # the last tag that began or ended a block before it
    article: bool    # inside an element that holds the page's own text
    furniture: bool  # inside a menu, advert, form or the like


def _pieces(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Texts and the tags that follow them; comments, scripts and the like are left out."""
    at = 0
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            yield page[at:], None
            return
        tag = _TAG.match(page, start)
        if tag:
            yield page[at:start], tag
            at = tag.end()
            raw = _RAW.get(tag[2].lower())
            if raw and not tag[1]:
                end = raw.search(page, at)
                at = end.start() if end else len(page)
        elif page.startswith(("<!", "<?", "</"), start) or page[start + 1:start + 2].isalpha():
            yield page[at:start], None
            close = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(close, start + 1)
            at = end + len(close) if end >= 0 else len(page)
        else:  # a plain less-than sign
            yield page[at:start + 1], None
            at = start + 1


def blocks(page: str) -> list[Block]:
    """The texts between block tags, in page order; blocks without text are left out."""
    found: list[Block] = []
    stack: list[tuple[str, bool, bool]] = []  # open elements: name, article, furniture
    names: Counter[str] = Counter()
    within = Counter(article=0, furniture=0)
    line: list[str] = []
    before = ""

    def close(name: str) -> None:
        while stack:
            last, article, furniture = stack.pop()
            names[last] -= 1
            within["article"] -= article
            within["furniture"] -= furniture
            if last == name:
                return

    def end_line() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            found.append(Block(text, before, within["article"] > 0, within["furniture"] > 0))

    for text, tag in _pieces(page):
        line.append(text)
        if tag is None:
            continue
        name = tag[2].lower()
        words = set(_WORD.findall(" ".join(_NAMES.findall(tag[3])).lower())) if "=" in tag[3] else ()
        marked = not FURNITURE_WORDS.isdisjoint(words) and name not in ("html", "body") and name not in ARTICLE - {"article"}
        if name in INLINE and not marked and not names[name]:
            continue
        end_line()
        before = tag[1] + name
        if tag[1]:
            if names[name]:
                close(name)
            continue
        if name not in INLINE and names["p"]:
            close("p")  # a paragraph ends where the next block begins
        if name == "body" and names["head"]:
            close("head")
        if name not in VOID:
            # A header inside the article holds its title; elsewhere it is the site's.
            furniture = marked or name in FURNITURE or name == "header" and not within["article"]
            stack.append((name, name in ARTICLE, furniture))
            names[name] += 1
            within["article"] += name in ARTICLE
            within["furniture"] += furniture
    end_line()
    return found
