"""Extract conditional random field (CRF) features for each leaf block of a page."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from yearloom.llm.blocks import CONTENT, HEADINGS, NOISE, TEXT_TAGS, Block, Element
from yearloom.llm.crf import PositionFeatures

# Link types between consecutive blocks: same container, same cue path only, or different cue paths.
NUM_LINK_TYPES = 3

# Keywords common in notices, ads, forms and comments.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:cookies?|privacy|copyright|rights reserved|subscribe|newsletter|sign (?:in|up)"
    r"|log ?in|advertisement|sponsored|share|comments?|reply|says|wrote|related|read more)\b"
)
_SHORT_TEXT_CHARS = 200

# A page's core is the container with the most prose, preferring containers under a CONTENT cue.
# The prose length of the container directly after the headline is multiplied by this weight.
_HEADLINE_WEIGHT = 8

_TABLE_TAGS = {"table", "thead", "tbody", "tfoot", "tr", "th", "td"}


class ElementContext(NamedTuple):
    """An element's ancestor context. Its size is bounded regardless of nesting depth.

    ``trail`` is the cue path from the root inwards, without consecutive duplicates. ``container``
    is the nearest element that groups blocks, as opposed to a paragraph, list or data table.
    ``tag`` is the element's own tag, or ``div`` if the element is only used for layout.
    """

    trail: str
    tags: frozenset[str]
    container: Element
    tag: str


class _SubtreeStats:
    """Statistics aggregated over each element's subtree."""

    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self.chars = Counter()
        self.blocks = Counter()
        self.opens_with_link = {}
        self.titled = {element for element in elements if element.tag in ("h1", "main")}
        self.with_crowded_cell = set()
        for text, element, link_chars, _ in blocks:
            self.chars[element] += len(text)
            self.blocks[element] += 1
            while element and element not in self.opens_with_link:
                self.opens_with_link[element] = 2 * link_chars > len(text)
                element = element.parent
        for element in reversed(elements[1:]):
            self.chars[element.parent] += self.chars[element]
            self.blocks[element.parent] += self.blocks[element]
            if element in self.titled:
                self.titled.add(element.parent)
            is_multi_block_cell = element.tag == "td" and self.blocks[element] > 1
            if is_multi_block_cell or element in self.with_crowded_cell:
                self.with_crowded_cell.add(element.parent)


def build_element_contexts(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, ElementContext]:
    """Build the ancestor context of every element.

    An element containing the headline and most of the text is a page wrapper, regardless of its
    cue. A table with a multi-block cell is a layout table. Repeated sibling articles that start
    with a link are teasers, and repeated single-block siblings are treated as paragraphs.
    """
    root = elements[0]
    stats = _SubtreeStats(elements, blocks)
    signature_counts = Counter(
        (element.look, stats.blocks[element] > 1) for element in elements
    )
    contexts = {root: ElementContext("", frozenset(), root, root.tag)}
    for element in elements[1:]:
        cue_path, tags, container, parent_tag = contexts[element.parent]
        tag = element.tag
        cue = element.cue
        has_title = element in stats.titled
        is_repeated = signature_counts[element.look, stats.blocks[element] > 1] > 1
        is_layout = (
            element in stats.with_crowded_cell
            if tag == "table"
            else parent_tag == "div"
        )
        if tag in _TABLE_TAGS and is_layout:
            tag = "div"
        if (
            cue == CONTENT
            and is_repeated
            and not has_title
            and stats.opens_with_link.get(element)
        ):
            tag, cue = "div", ""
        has_most_text = 2 * stats.chars[element] > stats.chars[root]
        if has_title and has_most_text and tag not in ("header", "nav"):
            cue = CONTENT if cue == CONTENT or tag in ("article", "main") else ""
        else:
            tags = tags | {f"within {tag}"}
        if not cue_path.endswith(cue):
            cue_path = (cue_path + cue)[-4:]
        is_block_wrapper = (
            stats.blocks[element] == 1 and not cue and element.parent is not root
        )
        if not (
            (is_block_wrapper and is_repeated) or tag in TEXT_TAGS or tag in _TABLE_TAGS
        ):
            container = element
        contexts[element] = ElementContext(cue_path, tags, container, tag)
    return contexts


def extract_block_features(
    elements: list[Element], blocks: list[Block]
) -> list[PositionFeatures]:
    """Extract each block's features from its ancestors, text and position relative to the core."""
    contexts = build_element_contexts(elements, blocks)
    prose_chars, headline_index, lead_container = Counter(), None, None
    for index, (text, element, link_chars, _) in enumerate(blocks):
        cue_path, _, container, _ = contexts[element]
        if NOISE not in cue_path:
            prose_chars[container] += max(len(text) - 2 * link_chars, 0)
            if element.tag == "h1" and not link_chars:
                headline_index, lead_container = index, None
            elif headline_index is not None:
                lead_container = lead_container or container

    def score_container(container: Element) -> tuple[bool, int]:
        weight = _HEADLINE_WEIGHT if container is lead_container else 1
        return CONTENT in contexts[container].trail, weight * prose_chars[container]

    core = max(prose_chars, key=score_container, default=None)
    core_cue_path, core_chars = (
        (contexts[core].trail, prose_chars[core]) if core else ("none", 0)
    )
    relations = _classify_relations_to_core(elements, core)
    core_indices = [
        index
        for index, block in enumerate(blocks)
        if relations[block.element] == "core"
    ] or [-1]

    sequence, prev_context = [], contexts[elements[0]]
    for index, (text, element, link_chars, noise_chars) in enumerate(blocks):
        cue_path, tags, container, tag = context = contexts[element]
        tag_type = "heading" if tag in HEADINGS and tag != "h1" else tag
        link_density_bin = min(4 * link_chars // len(text), 3)
        relation = relations[element]
        position = (
            "before"
            if index < core_indices[0]
            else "after" if index > core_indices[-1] else "amid"
        )
        features = [
            "bias",
            f"tag {tag_type}",
            f"trail {cue_path}",
            f"trail {cue_path} core {core_cue_path}",
            f"innermost {cue_path[-1:]} {tag_type}",
            f"{relation} {position} in {cue_path[-1:]}",
            f"{relation} {position} core {core_cue_path[-1:]} headed {headline_index in core_indices[:1]}",
            f"{relation} links {link_density_bin}",
            f"links {link_density_bin}",
            f"words {min(text.count(' ').bit_length(), 6)}",
            f"prose {min(4 * prose_chars[container] // (core_chars + 1), 3)}",
            f"ending {text[-1] in '.!?'}",
            *tags,
        ]
        if NOISE in cue_path or 2 * noise_chars > len(text):
            features.append("noise" if NOISE in cue_path else "inline noise")
        if index == headline_index:
            features += [
                f"headline {position}",
                f"headline over {relations[lead_container]}",
            ]
        if len(text) < _SHORT_TEXT_CHARS and _BOILERPLATE_PATTERN.search(text.lower()):
            features.append(f"chrome words {relation}")
        link_type = (
            2
            if cue_path != prev_context.trail
            else 0 if container is prev_context.container else 1
        )
        sequence.append(PositionFeatures(features, link_type))
        prev_context = context
    return sequence


def _classify_relations_to_core(
    elements: list[Element], core: Element | None
) -> dict[Element, str]:
    """Classify each element as within the core, a matching sibling, its article or parent, or elsewhere."""
    article = core
    while article and article.tag != "article":
        article = article.parent
    matching_siblings = [
        other
        for other in elements
        if core and core.attributes and other.look == core.look
    ]
    direct_relations = {core.parent if core else None: "beside", article: "article"}
    direct_relations |= dict.fromkeys(matching_siblings, "twin") | {core: "core"}
    relations = {None: "elsewhere"}
    for element in elements:
        inherited = relations[element.parent]
        relations[element] = direct_relations.get(element, inherited)
        if relations[element] == "beside" and inherited == "article":
            relations[element] = inherited
    return relations
