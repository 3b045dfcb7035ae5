"""Segment an HTML page into leaf blocks: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Cues: an element's role, as inferred from its tag and attributes.
CONTENT, HEADER, NOISE = "C", "H", "N"

# HTML tags grouped by parsing and rendering behavior.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption summary details".split()
)
_BLOCK_TAGS = TEXT_TAGS | set(
    """div section article main header hgroup footer nav aside menu dialog center table thead tbody
    tfoot tr td th form fieldset legend label button select option search""".split()
)
_NON_RENDERED_TAGS = (
    "script style title template noscript textarea iframe svg noembed noframes".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
    "p": _BLOCK_TAGS - {"label", "button", "select"},
} | dict.fromkeys(HEADINGS, HEADINGS | {"p"})

# Tags and common class, id and role keywords that identify a page section.
_TAG_CUES = {"article": CONTENT, "main": CONTENT, "header": HEADER} | dict.fromkeys(
    "nav aside footer form menu dialog search label button select".split(), NOISE
)
_WORD_CUES = {
    NOISE: re.compile(
        r"""\b(?:nav(?:bar|igation)?|(?:top|sub|side|main)?(?:nav|menu)|breadcrumb|crumb|topbar
        |toolbar|pager|pagination|skip|toc|foot(?:er)?|contentinfo|colophon|copyright|legal|imprint
        |side(?:bar)?|aside|rail|complementary|widget|related|recommended|popular|trending|teaser
        |cookie|consent|gdpr|notice|notification|alert|banner|modal|popup|overlay|dialog|disclaimer
        |ad|advert\w*|adsbygoogle|adsense|ad(?:box|slot|unit)|sponsor\w*|promo\w*|cta|paywall
        |newsletter|subscri\w*|signup|login|search|form|share|sharing|social|tags|byline|meta
        |comment|commentlist|reply|replies|respond|discussion|disqus|feedback)s?\b""",
        re.VERBOSE,
    ),
    HEADER: re.compile(r"\b(?:head(?:er)?|masthead|logo|brand(?:ing)?)\b"),
    CONTENT: re.compile(
        r"\b(?:article|content|main|post|entry|story|prose|articlebody)\b"
    ),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element; ``cue`` is CONTENT, HEADER, NOISE or empty."""

    tag: str
    cue: str
    parent: Element | None
    attributes: str = ""

    @property
    def look(self) -> tuple:
        """A signature shared by siblings with the same tag and attributes, as templates generate."""
        return self.parent, self.tag, self.attributes


class Block(NamedTuple):
    """A leaf block, with character counts for link text (``linked``) and inline noise (``marked``)."""

    text: str
    element: Element
    linked: int
    marked: int


def parse_leaf_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements (parents first) and non-empty blocks (in document order).

    HTML entities are decoded and whitespace is collapsed. One ``<br>`` is whitespace and two in a
    row end a block. Missing end tags are implied and unmatched ones ignored, as in a browser.
    """
    elements, blocks = [Element("body", "", None)], []
    current, open_tags = elements[0], Counter()
    text_parts, link_chars, noise_chars, in_link, noise_tag, after_break = (
        [],
        0,
        0,
        False,
        "",
        False,
    )

    def flush_block() -> None:
        nonlocal link_chars, noise_chars, noise_tag
        if text := " ".join("".join(text_parts).split()):
            blocks.append(Block(text, current, link_chars, noise_chars))
        text_parts.clear()
        link_chars, noise_chars, noise_tag = 0, 0, ""

    pos = 0
    while pos < len(html):
        markup = _MARKUP_PATTERN.search(html, pos)
        if text_part := unescape(html[pos : markup.start() if markup else None]):
            text_parts.append(text_part)
            length = len(text_part.strip())
            link_chars += length * in_link
            noise_chars += length * bool(noise_tag)
            after_break &= not length
        if not markup:
            break
        pos, (closing, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            flush_block()
            if closing:
                depth = open_tags[tag]
                while depth and open_tags[tag] == depth:
                    open_tags[current.tag] -= 1
                    current = current.parent
                in_link &= tag in HEADINGS
            else:
                while tag in _IMPLICITLY_CLOSED_BY.get(current.tag, ()):
                    open_tags[current.tag] -= 1
                    current = current.parent
                current = Element(
                    tag, _detect_cue(tag, attributes), current, attributes
                )
                elements.append(current)
                open_tags[tag] += 1
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and after_break):
            flush_block()
        elif tag == "br":
            text_parts.append(" ")
            after_break = True
        elif closing:
            noise_tag = "" if tag == noise_tag else noise_tag
        elif tag in _END_TAG_PATTERNS and not attributes.endswith("/"):
            pos = _END_TAG_PATTERNS[tag].search(html, pos).end()
        elif tag in ("span", "ins", "small") and _detect_cue(tag, attributes) == NOISE:
            noise_tag = tag
    flush_block()
    return elements, blocks


def _detect_cue(tag: str, attributes: str) -> str:
    tag_cue = _TAG_CUES.get(tag, "")
    if not attributes or tag_cue == NOISE:
        return tag_cue
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        return NOISE
    # Ignore a heading's id, which repeats its text rather than describing its role.
    cue_attrs = ["class", "role", "itemprop"] + ["id"] * (tag not in HEADINGS)
    words = " ".join(
        _NAME_PART_PATTERN.findall(" ".join(values.get(name, "") for name in cue_attrs))
    ).lower()
    return next(
        (cue for cue, pattern in _WORD_CUES.items() if pattern.search(words)), tag_cue
    )
