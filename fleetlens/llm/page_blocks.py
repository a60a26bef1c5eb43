"""Web pages as sequences of text blocks, and made-up pages whose main text is known."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Elements whose text belongs to the line around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag, and those whose content is never text of the page.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style template svg math iframe object noembed noframes select textarea title".split())
#: Of these, the ones that can hold others of their kind.
NESTED = frozenset("template svg math object select".split())
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_VALUE = re.compile(r"=\s*([\"'])|>")
_NAMES = re.compile(r"\b(class|id|role|aria-label|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A start tag of the first kind ends an open element of the second.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # tags and name parts of the elements around it, outermost first
    linked: int  # characters inside links


@lru_cache(maxsize=20_000)
def _described(tag: str, rest: str) -> tuple[str, ...]:
    names = [f".{part.lower().rstrip('s')}" for _, value in _NAMES.findall(rest) for part in _PARTS.findall(value)]
    return (tag, *names, *[".hidden"] * bool(_HIDDEN.search(rest)))


class _Scanner:
    """Texts and tags of a page in order. Whatever is missing in the rest of the page is looked for once only."""

    def __init__(self, page: str):
        self.page, self.missing = page, set()

    def find(self, what: str, at: int) -> int:
        """Where ``what``, in lower case, comes next; -1 if it doesn't."""
        if what in self.missing:
            return -1
        found = self.page.find(what, at) if len(what) == 1 else next((m.start() for m in _ended(what).finditer(self.page, at)), -1)
        if found < 0:
            self.missing.add(what)
        return found

    def tag_end(self, at: int) -> int:
        """The ``>`` that ends a tag: not one in a quoted value."""
        while found := _VALUE.search(self.page, at):
            if not found[1]:
                return found.start()
            close = self.find(found[1], found.end())
            at = found.end() if close < 0 else close + 1
        return -1

    def after(self, tag: str, at: int) -> int:
        """The end of an unseen element whose content begins at ``at``: its own end tag, else the end of the head or page."""
        end = self.find(f"</{tag}", at)
        if end < 0:
            end = self.find("</head", at)
        elif tag in NESTED:
            depth = 1
            for found in _ended(f"</?{tag}").finditer(self.page, at):
                depth += -1 if found[0][1] == "/" else not self.page.endswith("/", found.end(), max(found.end(), self.tag_end(found.end())))
                if not depth:
                    end = found.start()
                    break
        close = self.find(">", end) if end >= 0 else -1
        return len(self.page) if close < 0 else close + 1

    def tokens(self) -> Iterator[tuple[str | None, str, str, str]]:
        """(text, "", "", "") or (None, "/" of an end tag, name, attributes); a tag that never ends is text."""
        page, at = self.page, 0
        while at < len(page):
            start = page.find("<", at)
            if start != at:
                yield page[at : None if start < 0 else start], "", "", ""
            if start < 0:
                return
            tag = _TAG.match(page, start)
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                at = len(page) if end < 0 else end + 3
            elif not tag and page[start + 1 : start + 2] not in ("!", "?", "/"):
                yield "<", "", "", ""
                at = start + 1
            else:
                end = self.tag_end(tag.end()) if tag else self.find(">", start)
                if end < 0:
                    yield page[start:], "", "", ""
                    return
                at = end + 1
                if tag:
                    name, rest = tag[2].lower(), page[tag.end() : end]
                    if tag[1] or name not in UNSEEN:
                        yield None, tag[1], name, rest
                    elif not (name in ("svg", "math") and rest.endswith("/")):
                        at = self.after(name, at)


@lru_cache
def _ended(tag: str) -> re.Pattern:
    return re.compile(rf"{tag}(?=[\s/>])", re.I)


def blocks(page: str) -> list[Block]:
    """The texts between tags that begin or end a block, with character references decoded
    and white space made single spaces. Tags may be left open or closed twice."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                found.append(Block(text, tuple(p for _, parts in stack for p in parts), min(linked, len(text))))
            pieces.clear()
        linked = 0

    for text, end, tag, rest in _Scanner(page).tokens():
        if text is not None:
            text = html.unescape(text)
            pieces.append(text)
            if in_link:
                linked += len(text)
        else:
            if tag in INLINE:
                if tag == "a":
                    in_link = not end
                elif tag == "br":
                    pieces.append(" ")
                continue
            close()
            in_link = False
            if end:
                if any(t == tag for t, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag not in EMPTY:
                if stack and (stack[-1][0] in _CLOSES.get(tag, ()) or stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6")):
                    stack.pop()
                stack.append((tag, _described(tag, rest)))
    close()
    return found


#: Names that sites give to the parts of a page around its main text, with the elements used.
AROUND = {
    "menu": ("nav div ul", "menu nav navbar navigation breadcrumbs topnav toc pagination"),
    "header": ("header div", "header masthead banner top logo branding tagline"),
    "footer": ("footer div", "footer bottom copyright legal colophon imprint"),
    "sidebar": ("aside div section", "sidebar widget related popular trending recommended archive tags share social author-box"),
    "notice": ("div section p aside", "cookie-notice consent gdpr notice alert paywall popup modal newsletter subscribe message"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo adsense commercial"),
    "form": ("form div", "form search login signup contact"),
    "comments": ("section div ol ul", "comments comment-list replies discussion responses disqus reader-comments"),
}
MAIN = ("article main div section td", "content article post entry story main body text article-body post-content page")
CUES = ("cookies subscribe advertisement sponsored copyright rights reserved privacy terms menu home login search newsletter "
        "share reply comment comments follow contact sign read more related accept").split()


def _pool(random: np.random.Generator) -> list[str]:
    return ["".join("etaoinshrdlucmfwypvbgk"[k] for k in random.integers(0, 22, n)) for n in random.integers(2, 9, 5_000)]


_POOL = _pool(np.random.default_rng(3))


def made_up_page(random: np.random.Generator) -> tuple[str, list[bool]]:
    """A page of random words in a random layout, and for each block whether it is main text."""
    out: list[str] = []
    truth: list[bool] = []

    def say(n: int, cues: float = 0.02) -> str:
        said = [_POOL[k] for k in random.integers(0, len(_POOL), n)]
        for k in np.flatnonzero(random.random(n) < cues):
            said[k] = CUES[random.integers(0, len(CUES))]
        return " ".join(said) + "." * (random.random() < 0.5)

    def pick(names: str) -> str:
        listed = names.split()
        return listed[random.integers(0, len(listed))]

    def opened(tags: str, names: str, named: float) -> str:
        tag = pick(tags)
        plain = tag in ("div", "section", "p", "ul", "ol", "td")
        attribute = f' {pick("class id")}="{pick(names)}"' if random.random() < (1.0 if plain else named) else ""
        out.append(f"<{tag}{attribute}>")
        return tag

    def around(kind: str) -> None:
        tag = opened(*AROUND[kind], 0.5)
        long = kind in ("comments", "notice", "advert", "sidebar")
        for _ in range(random.integers(1, 7)):
            words = say(int(random.integers(1, 60 if kind == "comments" else 20 if long else 8)), 0.15)
            inner = "" if tag == "p" else pick("li li p div" if kind in ("menu", "sidebar") else "p div span label h3" if long else "p div li label")
            link = random.random() < {"menu": 0.95, "sidebar": 0.6, "footer": 0.4}.get(kind, 0.1)
            if inner in ("", "span"):
                out.append(f"<div>{words}</div>" if inner else words)
                truth.append(False)
                if not inner:
                    break
            else:
                out.append(f"<{inner}><a href='#'>{words}</a></{inner}>" if link else f"<{inner}>{words}</{inner}>")
                truth.append(False)
        out.append(f"</{tag}>")

    def some(kinds: list[str], most: int) -> None:
        for kind in random.permutation(kinds)[: random.integers(0, most + 1)]:
            around(str(kind))

    out.append("<body>")
    some(["menu", "header", "notice", "advert", "form", "sidebar"], 4)
    bare = random.random() < 0.1
    tag = "" if bare else opened(*MAIN, 0.5)
    if random.random() < 0.8:
        out.append(f"<h1>{say(int(random.integers(1, 12)))}</h1>")
        truth.append(True)
    for _ in range(random.integers(0 if truth and truth[-1] else 1, 12)):
        if random.random() < 0.06:
            around(str(random.choice(["advert", "sidebar", "notice", "form"])))
        inner = pick("p p p p p p h2 h3 li blockquote pre div td figcaption")
        words = say(int(random.integers(1, 9 if inner in ("h2", "h3", "li", "td") or random.random() < 0.4 else 70)), 0.9 if random.random() < 0.05 else 0.02)
        out.append(f"<{inner}>" + (f"<a href='#'>{words}</a>" if random.random() < 0.05 else words) + f"</{inner}>")
        truth.append(True)
    if random.random() < 0.15:
        around("comments")
    out.append("" if bare else f"</{tag}>")
    some(["comments", "sidebar", "advert", "form", "footer", "footer", "menu", "notice"], 4)
    return "".join(out), truth
