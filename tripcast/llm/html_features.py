"""Extract features from each block's ancestors, text and position on the page.

The features are purely descriptive; the sign and magnitude of their weights are learned.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

from tripcast.llm.chain_crf import Chain
from tripcast.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Keywords in tags, roles, classes and ids that commonly identify each section type.
SECTION_KEYWORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip "
    "tabs toc toolbar",
    "header": "brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser "
    "trending widget widgets",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts banner promo "
    "promotion sponsor sponsored",
    "form": "button fieldset form label login newsletter search select signup subscribe textarea",
    "comments": "comment commentlist comments discussion feedback replies reply respond "
    "responses thread",
    "trimmings": "byline meta share sharing social tags",
}
# Words that often form compounds with the section keywords, as in "topnav" or "adbox".
CONTAINER_KEYWORDS = (
    "area bar block bottom box container inner item left list page panel reader right section "
    "site slot top unit user wrap wrapper"
).split()
# Opening captions that identify a section type, in English, French, German and Spanish.
SECTION_CAPTIONS = {
    "advert": "advertisement, anzeige, publicidad, publicité, sponsored, sponsored content",
    "comments": "comentarios, comment, commentaires, comments, kommentare, leave a comment, "
    "leave a reply, reader comments, replies, user comments",
    "sidebar": "most read, read next, related, related articles, related posts, related stories",
}
CONTENT = "content"
NUM_EDGE_TYPES = 3

_SECTION_BY_KEYWORD = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_SECTION_BY_CAPTION = {
    line: section
    for section, lines in SECTION_CAPTIONS.items()
    for line in lines.split(", ")
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COMPOUND_NAME_PATTERN = re.compile(
    "({0})({0})".format("|".join([*_SECTION_BY_KEYWORD, *CONTAINER_KEYWORDS]))
)
_GROUPING_TAGS = frozenset(
    "blockquote dd dl figure hgroup li ol table tbody tfoot thead tr ul".split()
)


class _ElementContext(NamedTuple):
    """Context accumulated from an element and its ancestors.

    The flags mark elements within boilerplate (``in_furniture``), the main content container
    (``in_heart``) and the article container around the headline (``in_story``).
    """

    features: frozenset[str] = frozenset()
    nearest_part: str = "none"
    in_furniture: bool = False
    in_heart: bool = False
    in_story: bool = False


def extract_page_features(page: Page) -> Chain:
    """Return each block's features and the edge type that relates it to the previous block."""
    sections = {element: _infer_section_types(element) for element in page.elements}
    containers = _find_block_containers(page, sections)
    for element, section in _find_captioned_sections(page):
        sections[element] = sections[element] - {CONTENT} | {section}
    headline, article, main_content = _find_landmarks(page, sections, containers)
    contexts = _build_contexts(page, sections, article, main_content)
    features = []
    position = "before" if headline else "no"
    for block_idx, block in enumerate(page.blocks):
        context = contexts[block.element]
        position = (
            "at" if block is headline else "after" if position == "at" else position
        )
        region_flags = (
            f"{context.in_furniture:d}{context.in_heart:d}{context.in_story:d}"
        )
        container = block.element.container
        features.append(
            [
                *context.features,
                *_extract_text_features(block),
                f"tag={container.tag}",
                f"tag={container.tag},where={region_flags}",
                f"parent={container.parent and container.parent.tag}",
                f"nearest={context.nearest_part}",
                f"furniture={context.in_furniture}",
                f"where={region_flags}",
                f"headline={position}",
                f"headline={position},where={region_flags}",
                f"headline={position},nearest={context.nearest_part}",
                f"headline={position},is_title={page.title.startswith(block.text)}",
                f"from_end={min(len(page.blocks) - block_idx, 3)}",
            ]
        )
    return Chain(
        features,
        [
            _classify_edge(*pair)
            for pair in zip(containers[:1] + containers, containers)
        ],
    )


def _extract_text_features(block: Block) -> list[str]:
    text = block.text
    return [
        (
            f"words={(text.count(' ') + 1).bit_length()}"
            if len(text) < 1000
            else "words=many"
        ),
        f"links={int(4 * block.link_share + 0.9)}",
        f"sentence={text[-1] in '.!?。'}",
        f"copyright={'©' in text}",
    ]


def _infer_section_types(element: Element) -> set[str]:
    """Infer section types from an element's tag and attributes; the root element has none."""
    names = [element.tag] if element.parent else []
    if element.attributes or "-" in element.tag:
        attr_values = (element.attributes.get(key) or "" for key in _NAMING_ATTRIBUTES)
        words = _NAME_TOKEN_PATTERN.findall(" ".join([element.tag, *attr_values]))
        names = [name for word in words for name in _split_compound_name(word.lower())]
    sections = {
        _SECTION_BY_KEYWORD[name] for name in names if name in _SECTION_BY_KEYWORD
    }
    return sections - {CONTENT} or sections


def _split_compound_name(name: str) -> tuple[str, ...]:
    match = name not in _SECTION_BY_KEYWORD and _COMPOUND_NAME_PATTERN.fullmatch(name)
    return match.groups() if match else (name,)


def _find_captioned_sections(page: Page) -> Iterator[tuple[Element, str]]:
    """Yield (element, section type) for elements that open with a caption like "Comments (3)"."""
    seen: set[Element] = {page.elements[0]}
    for block in page.blocks:
        opened = list(
            takewhile(
                lambda element: element not in seen,
                _iter_self_and_ancestors(block.element),
            )
        )
        seen.update(opened)
        section = _SECTION_BY_CAPTION.get(block.text.strip("0123456789(): ").lower())
        parent = block.element.container.parent
        if section and parent in opened and not page.title.startswith(block.text):
            yield parent, section


def _find_landmarks(
    page: Page, sections: dict[Element, set[str]], containers: list[Element]
) -> tuple[Block | None, Element | None, Element | None]:
    """Return the most likely headline, article container and main content container.

    The article is the smallest element holding the headline and further text. The main content
    container has the most text of its own, with text down-weighted for each boilerplate ancestor.
    """
    weights: dict[Element | None, float] = {None: 1.0}
    for element in page.elements:
        factor = (
            1.0
            if not sections[element]
            else 1.5 if CONTENT in sections[element] else 0.02
        )
        weights[element] = min(4.0, weights[element.parent] * factor)

    def score_heading(heading: tuple[Block, Element]) -> tuple:
        block, container = heading
        scope = (
            container.parent
            if sections[container] == {"header"} and container.parent.parent
            else block.element
        )
        level = block.element.container.tag
        return (
            page.title.startswith(block.text),
            weights[scope] >= 1,
            level == "h1",
            weights[scope],
        )

    pairs = list(zip(page.blocks, containers))
    headings = [
        (block, container)
        for block, container in pairs
        if block.element.container.tag in HEADING_TAGS
    ]
    headline, article = max(headings, key=score_heading, default=(None, None))
    if article and sections[article] == {"header"}:
        article = article.parent.container
    text_scores: dict[Element, float] = defaultdict(float)
    for block, container in pairs:
        text_scores[container] += (
            len(block.text) * (1 - block.link_share) * weights[block.element]
        )
    return headline, article, max(text_scores, key=text_scores.get, default=None)


def _build_contexts(
    page: Page,
    sections: dict[Element, set[str]],
    article: Element | None,
    main_content: Element | None,
) -> dict[Element | None, _ElementContext]:
    # A common ancestor of both landmarks is a layout wrapper, even if it is named "with-sidebar".
    wrappers = set(_iter_self_and_ancestors(article)) & set(
        _iter_self_and_ancestors(main_content)
    )
    contexts = {None: _ElementContext()}
    for element in page.elements:
        parent_context = contexts[element.parent]
        own_sections = (
            sections[element] & {CONTENT} if element in wrappers else sections[element]
        )
        if not own_sections and element.container is not element:
            contexts[element] = parent_context
            continue
        own_features = {f"part={section}" for section in own_sections}
        if "-" not in element.tag and (own_sections or not sections[element]):
            own_features.add(f"in={element.tag}")
        contexts[element] = _ElementContext(
            parent_context.features | own_features,
            min(own_sections, default=parent_context.nearest_part),
            parent_context.in_furniture or bool(own_sections - {CONTENT}),
            parent_context.in_heart or element is main_content,
            parent_context.in_story or element is article,
        )
    return contexts


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_block_containers(
    page: Page, sections: dict[Element, set[str]]
) -> list[Element]:
    """Return, for each block, the ancestor that groups it with its sibling blocks.

    Skips lists, tables and quotes, as well as single-block divs with no section type.
    """
    block_counts = Counter(block.element for block in page.blocks)
    for element in reversed(page.elements):
        block_counts[element.parent] += block_counts[element]
    root, *descendants = page.elements
    container_by_element = {None: root, root: root}
    for element in descendants:
        is_wrapper = (
            element.tag == "div"
            and block_counts[element] == 1
            and not sections[element]
        )
        skip = (
            is_wrapper
            or element.tag in _GROUPING_TAGS
            or element.container is not element
        )
        container_by_element[element] = (
            container_by_element[element.parent] if skip else element
        )
    return [
        container_by_element[block.element.container.parent] for block in page.blocks
    ]


def _classify_edge(first: Element, second: Element) -> int:
    return (
        0
        if first is second
        else 1 if first.parent is second or second.parent is first else 2
    )
