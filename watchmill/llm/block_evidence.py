"""Page region and shape features for classifying HTML blocks as content or boilerplate."""

import math
import re
from collections import Counter
from enum import Enum

import numpy as np

from watchmill.llm.html_blocks import Element, Page


class Region(float, Enum):
    """A page region. Its value is added to the log odds that a block in it is content."""

    BOILERPLATE = -14.0
    BESIDE_ARTICLE = -3.0
    UNMARKED = 0.0
    MAIN = 1.0
    ARTICLE = 4.0


# Tags and class, id or role keywords that indicate boilerplate or content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr"
    " header masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies reply respond share sharing side sidebar social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names with these prefixes, such as "has-sidebar", describe the layout rather than the element.
LAYOUT_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NOTICE_PATTERN = re.compile(
    r"©|cookie|rights reserved|advertis|sponsored|subscribe|sign in|privacy policy"
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("blockquote p pre".split())
# Elements that hold one part of a text, as opposed to the container of the whole text.
TEXT_TAGS = HEADING_TAGS | PROSE_TAGS | frozenset("dd dl dt li ol ul".split())
SENTENCE_ENDS = tuple('.!?…。"”')

# Initial weight of each shape feature, before training on any pages.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "log_length": 0.6,
    "link_share": -6.5,
    "ends_sentence": 0.5,
    "heading": 1.0,
    "prose_tag": 0.7,
    "in_densest": 3.0,
    "notice": -2.0,
}


def extract_block_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's ``Region`` value and its feature vector in ``PRIOR_WEIGHTS`` order."""
    regions = _assign_regions(page)
    densest_subtree = _find_densest_container(page, regions)
    region_logits = np.array([regions[block.element].value for block in page.blocks])
    if (region_logits == Region.ARTICLE.value).any():
        region_logits[region_logits == Region.UNMARKED.value] = (
            Region.BESIDE_ARTICLE.value
        )
    features = [
        (
            1,
            math.log1p(min(len(text), 600) / 6),
            link_share,
            text.endswith(SENTENCE_ENDS),
            element.tag in HEADING_TAGS,
            element.tag in PROSE_TAGS,
            element in densest_subtree,
            len(text) < 300 and NOTICE_PATTERN.search(text.lower()) is not None,
        )
        for text, element, link_share, _ in page.blocks
    ]
    return region_logits, np.array(features, float).reshape(-1, len(PRIOR_WEIGHTS))


def _assign_regions(page: Page) -> dict[Element, Region]:
    """Map each element to its region. Descendants of boilerplate are always boilerplate."""
    wrappers = _find_wrappers(page)
    regions = {page.elements[0]: Region.UNMARKED}
    for element in page.elements[1:]:
        inherited = regions[element.parent]
        region = (
            inherited
            if inherited is Region.BOILERPLATE
            else _classify_element(element, inherited, wrappers)
        )
        regions[element] = (
            region if region is Region.BOILERPLATE else max(region, inherited)
        )
    return regions


def _classify_element(
    element: Element, inherited: Region, wrappers: set[Element]
) -> Region:
    if element.tag in ("html", "body"):
        return Region.UNMARKED
    tokens = (
        NAME_TOKEN_PATTERN.findall(LAYOUT_CLASS_PATTERN.sub("", element.names))
        if element.names
        else ()
    )
    words = {token.lower() for token in tokens}
    boilerplate_markers = words & BOILERPLATE_WORDS | {element.tag} & BOILERPLATE_TAGS
    if inherited is Region.ARTICLE:
        boilerplate_markers.discard("header")
    if boilerplate_markers and element not in wrappers:
        return Region.BOILERPLATE
    if element.tag == "article":
        return Region.ARTICLE
    return (
        Region.MAIN
        if element.tag == "main" or words & CONTENT_WORDS
        else Region.UNMARKED
    )


def _find_wrappers(page: Page) -> set[Element]:
    """Find forms and containers with an ``h1`` and most other text, ignoring class, id and role."""
    text_lengths, with_headline = Counter(), set()
    for block in page.blocks:
        if block.element.tag == "h1":
            with_headline.add(block.element)
        else:
            text_lengths[block.element] += len(block.text)
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
        if element in with_headline:
            with_headline.add(element.parent)
    containers = (
        e
        for e in with_headline
        if e and e.tag in ("article", "div", "form", "main", "section")
    )
    return {
        container
        for container in containers
        if 2 * text_lengths[container] > text_lengths[None]
    }


def _find_densest_container(page: Page, regions: dict[Element, Region]) -> set[Element]:
    """Return the container with the most non-link, non-boilerplate text, plus its descendants."""
    scores = Counter()
    for text, element, link_share, _ in page.blocks:
        if regions[element] is not Region.BOILERPLATE:
            score = len(text) * (1 - link_share) * (1 + regions[element].value)
            if element.tag not in TEXT_TAGS:
                scores[element] += 0.7 * score
            scores[element.parent or element] += score * (
                1 if element.tag in TEXT_TAGS else 0.5
            )
    subtree = {element for element, _ in scores.most_common(1)}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree
