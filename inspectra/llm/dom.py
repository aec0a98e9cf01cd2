"""Web pages as trees of block elements and text blocks, with features for a classifier."""

from __future__ import annotations

import html
import re

import numpy as np

# Content that is no text: comments, declarations and the insides of these elements. The name must end where it
# does here, as in <video> but not <video-js>. An svg or math element that closes itself has no inside.
_SKIPPED = "script|style|title|template|noscript|textarea|select|iframe|object|svg|math|canvas|audio|video"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*(?<=/)>"
    rf"|<(?P<raw>{_SKIPPED})(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_ATTR = re.compile(r"\b(class|id|role|data-keep)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Kinds of block elements; any other element is inline and part of its block.
KINDS = {
    "text": ("p", "blockquote", "pre", "figure", "figcaption", "details", "summary", "address", "hr", "hgroup"),
    "heading": ("h1", "h2", "h3", "h4", "h5", "h6"),
    "list": ("ul", "ol", "dl", "li", "dt", "dd", "menu"),
    "table": ("table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"),
    "group": ("html", "body", "div", "section", "center", "head"),
    "article": ("article", "main"),
    "nav": ("nav",), "header": ("header",), "footer": ("footer",), "aside": ("aside", "dialog"),
    "form": ("form", "fieldset", "legend", "button", "label", "option"),
}
_KIND = {tag: i for i, tags in enumerate(KINDS.values()) for tag in tags}
# Words that page authors use in class, id and role, by what they tell.
HINTS = {
    "content": "article content post entry story body main text prose page",
    "menu": "nav navigation menu breadcrumb breadcrumbs toolbar tabs pagination pager",
    "frame": "header masthead footer colophon copyright logo top bottom banner contentinfo",
    "side": "sidebar side aside widget related recommended more share social tags complementary trending",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion adsense commercial",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay newsletter subscribe signup login message",
    "comment": "comment comments reply replies respond discussion disqus feedback reviews",
}
_HINT = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
# An open element that a new one of these ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_STOPS = {"ul", "ol", "dl", "menu", "table", "select"}

N_FEATURES = 2 * len(KINDS) + 2 * len(HINTS) + 13


class Page:
    """The nodes of a page in page order: elements, and blocks of text (with ``texts`` set)."""

    def __init__(self, source: str):
        self.parent: list[int] = [-1]
        self.kind: list[int] = [_KIND["html"]]
        self.hints: list[tuple[int, ...]] = [()]
        self.keep: list[bool] = [False]  # marked in training pages
        self.texts: list[str | None] = [None]
        self.link_chars: list[int] = [0]
        tags, stack, parts, at = ["html"], [0], [], 0
        links, linked = 0, 0

        def close_block() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                top = stack[-1]
                self._add(top, self.kind[top], (), self.keep[top], text, min(linked, len(text)))
                tags.append("")
            linked = 0

        for m in _TAG.finditer(source):
            if at < m.start():
                parts.append(source[at:m.start()])
                linked += (m.start() - at) * (links > 0)
            at = m.end()
            tag = (m["tag"] or "").lower()
            if tag not in _KIND:
                if tag == "a":
                    links = 0 if m["end"] else 1
                elif tag in ("br", "wbr", "img", "input"):
                    parts.append(" " if tag != "wbr" else "")
                continue
            close_block()
            links = 0
            if m["end"]:
                for depth in range(len(stack) - 1, 0, -1):
                    if tags[stack[depth]] == tag:
                        del stack[depth:]
                        break
                continue
            if tags[stack[-1]] == "p":
                stack.pop()
            if ends := _ENDS.get(tag):
                for depth in range(len(stack) - 1, 0, -1):
                    if tags[stack[depth]] in _STOPS:
                        break
                    if tags[stack[depth]] in ends:
                        del stack[depth:]
                        if tag != "tr":
                            break
            hints, keep = (), False
            if m["attrs"]:
                for name, *values in _ATTR.findall(m["attrs"]):
                    if name.lower() == "data-keep":
                        keep = True
                    else:
                        hints += tuple(_HINT[w] for w in map(str.lower, _TOKEN.findall("".join(values))) if w in _HINT)
            self._add(stack[-1], _KIND[tag], hints, keep, None, 0)
            tags.append(tag)
            if tag != "hr":
                stack.append(len(self.parent) - 1)
        parts.append(source[at:])
        close_block()

    def _add(self, parent: int, kind: int, hints: tuple[int, ...], keep: bool, text: str | None, linked: int) -> None:
        self.parent.append(parent)
        self.kind.append(kind)
        self.hints.append(hints)
        self.keep.append(keep)
        self.texts.append(text)
        self.link_chars.append(linked)

    def labels(self) -> np.ndarray:
        """Whether a node is a marked text block or holds one."""
        out = np.array([k and t is not None for k, t in zip(self.keep, self.texts)], float)
        for i in range(len(out) - 1, 0, -1):
            out[self.parent[i]] = max(out[self.parent[i]], out[i])
        return out

    def features(self) -> np.ndarray:
        """One row per node: kind, attribute words, depth, siblings and what its subtree holds."""
        n, kinds, groups = len(self.parent), len(KINDS), len(HINTS)
        out = np.zeros((n, N_FEATURES))
        chars = [0 if t is None else len(t) for t in self.texts]
        before = np.cumsum([0, *chars[:-1]])
        total = max(sum(chars), 1)
        stops = [0 if t is None else t.count(".") + t.count(",") for t in self.texts]
        links, blocks = list(self.link_chars), [int(t is not None) for t in self.texts]
        nodes, children, depth, place = [1] * n, [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            p = self.parent[i]
            depth[i] = depth[p] + 1
            place[i] = children[p]
            children[p] += 1
        own = list(chars)
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            for values in (chars, stops, links, blocks, nodes):
                values[p] += values[i]
        at = np.arange(n)
        out[at, self.kind] = 1
        for i, hints in enumerate(self.hints):
            for h in hints:
                out[i, kinds + h] = 1
        inherited = slice(kinds + groups, 2 * (kinds + groups))
        for i in range(1, n):  # of all ancestors
            p = self.parent[i]
            out[i, inherited] = np.maximum(out[p, inherited], out[p, :kinds + groups])
        size, parent = np.array(chars, float), np.array([max(p, 0) for p in self.parent])
        blocks_, nodes_ = np.array(blocks), np.array(nodes)
        out[:, 2 * (kinds + groups):] = np.stack([
            np.log1p(size), size / total, before / total, np.array(links) / np.maximum(size, 1),
            np.array(stops) / np.maximum(size, 1), size / np.maximum(blocks_, 1), blocks_ / nodes_, depth,
            np.array(place) / np.maximum(np.array(children)[parent], 1), np.array(children)[parent],
            size / np.maximum(size[parent], 1), np.array(own) > 0, np.log1p(nodes_)], 1)
        return out


def decode(parent: list[int], odds: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which nothing is kept under a dropped ancestor.

    ``odds`` are log odds of keeping each node; children follow their parents.
    """
    n, odds = len(parent), odds.tolist()
    drop, keep = [-x for x in odds], list(odds)
    for i in range(n - 1, 0, -1):
        drop[parent[i]] += drop[i]
        keep[parent[i]] += max(drop[i], keep[i])
    kept = [True] * n
    for i in range(1, n):
        kept[i] = kept[parent[i]] and keep[i] > drop[i]
    return kept
