"""Generate synthetic labelled training pages by embedding real articles in random page layouts.

Pages that wrap their article in ``<article>`` provide labels for free, but a model trained only on
those would overfit to that tag. Their text is therefore also placed among menus, adverts, notices,
forms and comments, in three markup styles: semantic tags, descriptive class names, and bare
``div``s. The boilerplate reuses the articles' own words, so that language does not leak the label.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from html import escape

_TAGS, _CLASSES, _BARE = "tags", "classes", "bare"

# Maps each page section to its semantic tag (if any) and a typical class name.
_PAGE_SECTIONS = {
    "article": ("article", "post"),
    "main": ("main", "content"),
    "header": ("header", "header"),
    "menu": ("nav", "menu"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
    "advert": (None, "advert"),
    "notice": (None, "notice"),
    "comments": (None, "comments"),
    "related": (None, "related"),
    "body": (None, "entry-content"),
    "wrapper": (None, "row"),
}

# Pairs of (paragraph tag, wrapper template).
_PARAGRAPH_STYLES = (
    *[("p", "{}")] * 6,
    ("div", "{}"),
    ("p", "<div>{}</div>"),
    ("p", "<section>{}</section>"),
)


class RandomLayout:
    """A randomly generated page layout. Boilerplate text is sampled from ``paragraphs``."""

    def __init__(self, paragraphs: Sequence[str], seed: int) -> None:
        self._random = random.Random(seed)
        self._paragraphs = paragraphs
        self._style = self._random.choice(
            (_TAGS, _TAGS, _CLASSES, _CLASSES, _BARE, _BARE)
        )
        self._numbered = self._random.random() < 0.5

    def page(self, article: Sequence[str]) -> tuple[str, str]:
        """Return the page HTML and main text for these paragraphs. Some pages omit the article."""
        html, main_text = (
            self._article(article) if self._random.random() < 0.93 else ("", [])
        )
        # Pages that mark up their article often leave the surrounding boilerplate unmarked.
        if self._random.random() < 0.3 and html:
            self._style = _BARE
        column = html + self._some(
            0.4, self._related, self._advert, self._comments, self._form
        )
        column = self._maybe("main", self._some(0.2, self._menu, self._advert) + column)
        columns = self._random.sample([column, self._some(0.6, self._sidebar)], 2)
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        bottom = self._some(0.25, self._comments, self._form) + self._some(
            0.85, self._footer
        )
        if self._random.random() < 0.12:
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        else:
            body = self._maybe(
                "wrapper", top + self._maybe("wrapper", "".join(columns)) + bottom
            )
        body += self._some(0.2, self._notice)
        return f"<html><body>{body}</body></html>", "\n".join(main_text)

    def _article(self, paragraphs: Sequence[str]) -> tuple[str, list[str]]:
        rand, main_text = self._random.random, []

        def render_block(tag: str, text: str) -> str:
            main_text.append(text)
            link_end = (
                self._random.randrange(len(text) + 1)
                if tag != "h1" and rand() < 0.15
                else 0
            )
            link = f'<a href="#">{escape(text[:link_end])}</a>' if link_end else ""
            return f"<{tag}>{link}{escape(text[link_end:])}</{tag}>"

        def render_items(tag: str, max_words: int) -> str:
            return "".join(render_block(tag, self._words(max_words)) for _ in range(3))

        title = (
            render_block("h1" if rand() < 0.85 else "h2", self._words(10))
            if rand() < 0.9
            else ""
        )
        if self._style != _BARE and rand() < 0.25:
            title = self._part("header", title + self._some(0.6, lambda: self._line(5)))
        extra_renderers = (
            lambda: render_block(self._random.choice(("h2", "h3")), self._words(6)),
            lambda: render_block(
                self._random.choice(("blockquote", "pre", "p", "p")), self._words(12)
            ),
            lambda: f"<ul>{render_items('li', 12)}</ul>",
            lambda: f"<table><tr>{render_items('th', 2)}</tr><tr>{render_items('td', 3)}</tr></table>",
            lambda: f"<figure>{render_block('figcaption', self._words(10))}</figure>",
        )
        tag, template = self._random.choice(_PARAGRAPH_STYLES)
        sections = []
        aside_renderers = (self._advert, self._related, self._notice, self._sidebar)
        for paragraph in paragraphs:
            section = self._some(
                0.3, self._random.choice(extra_renderers)
            ) + render_block(tag, paragraph)
            aside = self._some(0.03, *aside_renderers) if self._style != _BARE else ""
            sections.append(template.format(section) + aside)
        halves = "".join(sections[: len(sections) // 2]), "".join(
            sections[len(sections) // 2 :]
        )
        if rand() < 0.15 and self._style != _BARE:
            body = self._advert().join(
                f'<div class="text">{half}</div>' for half in halves
            )
        else:
            body = "".join(halves)
        trailer_renderers = (self._related, self._footer, self._form, self._comments)
        trailer = self._some(0.12, *trailer_renderers) if self._style != _BARE else ""
        if rand() < 0.12:
            return title + self._part("article", body + trailer), main_text
        container = "wrapper" if rand() < 0.15 else "article"
        return (
            self._part(container, title + self._maybe("body", body, 0.3) + trailer),
            main_text,
        )

    def _header(self) -> str:
        title_template = self._random.choice(
            ('<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", "<div>{}</div>")
        )
        extra = self._some(0.5, lambda: self._line(12), self._menu)
        return self._part(
            "header", title_template.format(escape(self._words(3))) + extra
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _related(self) -> str:
        return self._part("related", self._heading("Related") + self._links(9))

    def _sidebar(self) -> str:
        content = self._some(
            0.6, lambda: self._line(40), lambda: self._links(7), self._advert
        )
        teasers = self._some(0.2, lambda: self._teaser() + self._teaser())
        return self._part("sidebar", self._heading("") + content + teasers)

    def _teaser(self) -> str:
        heading = f'<h3><a href="#">{escape(self._words(7))}</a></h3>'
        return f"<article>{heading}{self._line(30)}</article>"

    def _advert(self) -> str:
        text = escape(self._random.choice(("", "Advertisement ")) + self._words(25))
        if self._style != _BARE and self._random.random() < 0.2:
            return f'<div><span class="sponsored">{text}</span></div>'
        return self._part(
            "advert", self._random.choice((text, f'<p><a href="#">{text}</a></p>'))
        )

    def _notice(self) -> str:
        text = escape(self._random.choice(("", "We use cookies. ")) + self._words(25))
        if self._style != _BARE and self._random.random() < 0.3:
            return f'<p class="notice">{text}</p>'
        dialog = f"<p>{text}</p><button>OK</button>"
        return self._part("notice", self._random.choice((text, dialog)))

    def _form(self) -> str:
        fields = (
            f"<label>{escape(self._words(3))}</label><input><button>Subscribe</button>"
        )
        return f"<form>{self._some(0.5, lambda: self._line(25))}{fields}</form>"

    def _comments(self) -> str:
        container = self._random.choice(("article", "wrapper", "comments"))
        show_author = self._random.random() < 0.7
        max_words = 25 if self._style == _BARE else 120

        def render_comment() -> str:
            author = (
                f'<div><a href="#">{escape(self._words(2))}</a> says</div>'
                * show_author
            )
            return self._part(container, author + self._line(max_words))

        thread = "".join(render_comment() for _ in range(self._random.randint(1, 5)))
        return self._part("comments", self._heading("Comments") + thread)

    def _footer(self) -> str:
        text = self._random.choice(("&copy; ", "&copy; ", "")) + escape(self._words(30))
        links = self._some(0.4, lambda: self._links(2))
        return self._part(
            "footer", links + self._random.choice((text, f"<p>{text}</p>"))
        )

    def _links(self, max_words: int) -> str:
        count = self._random.randint(2, 7)
        links = [
            f'<a href="#">{escape(self._words(max_words))}</a>' for _ in range(count)
        ]
        return self._random.choice(
            (" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>")
        )

    def _heading(self, default_text: str) -> str:
        return f"<h3>{escape(self._random.choice((default_text, self._words(3))))}</h3>"

    def _line(self, max_words: int) -> str:
        return f"<p>{escape(self._words(max_words))}</p>"

    def _words(self, max_words: int) -> str:
        words = self._random.choice(self._paragraphs).split()
        count = self._random.randint(1, max_words)
        return " ".join(self._random.choice((words[:count], words[-count:])))

    def _some(self, probability: float, *renderers) -> str:
        return "".join(
            render() for render in renderers if self._random.random() < probability
        )

    def _maybe(self, section: str, html: str, probability: float = 0.5) -> str:
        return (
            self._part(section, html) if self._random.random() < probability else html
        )

    def _part(self, section: str, html: str) -> str:
        tag, class_name = _PAGE_SECTIONS[section]
        if self._style == _TAGS and tag:
            return f"<{tag}>{html}</{tag}>"
        wrapper_tag = (
            "section" if self._style == _TAGS and self._random.random() < 0.3 else "div"
        )
        if self._style == _BARE:
            class_name = f"b{list(_PAGE_SECTIONS).index(section)}" * self._numbered
        return (
            f'<{wrapper_tag} class="{class_name}">{html}</{wrapper_tag}>'
            if class_name
            else f"<{wrapper_tag}>{html}</{wrapper_tag}>"
        )
