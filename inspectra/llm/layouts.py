"""Training pages: texts arranged in the layouts that web pages commonly have.

The blocks of the article carry ``data-keep``, so every node's label is known.
"""

from __future__ import annotations

import html
import random


class Layouts:
    """Makes pages from a pool of texts."""

    def __init__(self, pool: list[str], seed: int = 0):
        self.pool = pool or ["Some words, in a sentence.", "More text follows here. It has two sentences."]
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        words: list[str] = []
        size = self.rng.randint(low, high)
        while len(words) < size:
            words += self.rng.choice(self.pool).split() or ["word"]
        return html.escape(" ".join(words[:size]), quote=False)

    def box(self, tags: str, names: str, inner: str) -> str:
        """An element of one of the tags; a plain div always says what it is by a name."""
        tag = self.rng.choice(tags.split())
        name = self.rng.choice(names.split())
        name = self.rng.choice([name, name, f"site-{name}", f"{name}-box", f"block {name}"])
        attr = self.rng.choice(["class", "class", "id"])
        named = tag in ("div", "section", "ul", "p") or self.rng.random() < 0.3
        return f"<{tag}{f' {attr}="{name}"' if named else ''}>{inner}</{tag}>"

    def links(self, low: int = 2, high: int = 9) -> str:
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(self.rng.randint(low, high))]
        return f"<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>" if self.rng.random() < 0.7 else " | ".join(items)

    def some(self, part, chance: float = 0.5) -> str:
        return part() if self.rng.random() < chance else ""

    def loose(self, low: int, high: int) -> str:
        """A text with or without a paragraph around it."""
        text = self.words(low, high)
        return text if self.rng.random() < 0.5 else f"<p>{text}</p>"

    def menu(self) -> str:
        return self.box("nav nav div ul", "nav menu navigation navbar breadcrumbs", self.links())

    def header(self) -> str:
        return self.box("header header div", "header masthead top banner",
                        self.some(lambda: f"<h1>{self.words(1, 5)}</h1>") + self.loose(2, 12) + self.some(self.menu))

    def footer(self) -> str:
        return self.box("footer footer div", "footer colophon copyright bottom",
                        self.some(self.links) + "&copy; " + self.loose(2, 30))

    def sidebar(self) -> str:
        return self.box("aside aside div", "sidebar side widget related trending more",
                        f"<h3>{self.words(1, 4)}</h3>" + self.some(self.links, 0.7) + self.loose(3, 50))

    def advert(self) -> str:
        return self.box("div div aside p section", "ad ads advert advertisement sponsored promo", self.loose(2, 60))

    def notice(self) -> str:
        return self.box("div div section dialog", "cookie-notice consent notice alert popup newsletter message",
                        self.loose(4, 50) + self.some(lambda: f"<button>{self.words(1, 2)}</button>"))

    def form(self) -> str:
        return (f"<form{self.some(lambda: ' class=search')}>{self.some(lambda: self.loose(2, 15))}"
                f"<label>{self.words(1, 3)}</label><input name=q><button>{self.words(1, 2)}</button></form>")

    def comments(self) -> str:
        one = self.rng.choice(["div", "li", "article", "p"])
        name = self.rng.choice(["comment", "comment", "reply"])
        each = "".join(f'<{one} class="{name}">{self.loose(3, 90)}</{one}>' for _ in range(self.rng.randint(1, 6)))
        return self.box("section div div ul", "comments discussion replies responses-comments",
                        self.some(lambda: f"<h3>{self.words(1, 3)}</h3>") + each)

    def article(self) -> str:
        parts = [f"<h1 data-keep=1>{self.words(2, 14)}</h1>"] if self.rng.random() < 0.9 else []
        for _ in range(self.rng.choice([1, 1, 2, 3, 5, 8, 12])):
            kind, text = self.rng.random(), self.words(1, self.rng.choice([5, 30, 120, 300]))
            if kind < 0.8:
                parts.append(f"<p data-keep=1>{self.some(lambda: '<b>', 0.1)}{text}{self.some(lambda: '</p>', 0.9)}")
            elif kind < 0.86:
                parts.append(f"<h2 data-keep=1>{self.words(1, 8)}</h2>")
            elif kind < 0.92:
                items = "".join(f"<li data-keep=1>{self.words(1, 25)}</li>" for _ in range(self.rng.randint(1, 6)))
                parts.append(f"<ul>{items}</ul>")
            elif kind < 0.96:
                parts.append(f"<blockquote data-keep=1>{text}</blockquote>")
            else:
                cells = "".join(f"<td data-keep=1>{self.words(1, 5)}</td>" for _ in range(4))
                parts.append(f"<table><tr>{cells}</tr></table>")
        for part, chance in ((self.advert, 0.2), (self.notice, 0.1), (self.form, 0.1), (self.sidebar, 0.1)):
            if self.rng.random() < chance:
                parts.insert(self.rng.randint(0, len(parts)), part())
        inner = "".join(parts) + self.some(self.comments, 0.15)
        kind = self.rng.random()
        if kind < 0.55:
            inner = f"<article>{inner}</article>"
        elif kind < 0.92:
            inner = self.box("div div section", "content article post entry story article-body main-text", inner)
        else:
            inner = f"<div>{inner}</div>"
        return f"<main>{inner}{self.some(self.comments, 0.2)}</main>" if self.rng.random() < 0.3 else inner

    def page(self) -> str:
        before = [self.some(self.notice, 0.25), self.some(self.header), self.some(self.menu, 0.6),
                  self.some(self.advert, 0.4), self.some(self.sidebar, 0.2), self.some(self.form, 0.15)]
        after = [self.some(self.advert, 0.2), self.some(self.comments, 0.3), self.some(self.sidebar, 0.3),
                 self.some(self.form, 0.1), self.some(self.footer, 0.8), self.some(self.notice, 0.1)]
        self.rng.shuffle(before)
        inner = "".join([*before, self.article(), *after])
        return f"<html><body>{f'<div id=page>{inner}</div>' if self.rng.random() < 0.3 else inner}</body></html>"
