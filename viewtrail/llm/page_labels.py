"""Weak block labels from a real page's markup, used as training targets and never as features."""

import numpy as np

from viewtrail.llm.page_blocks import Element, Page, name_words

MAIN, BOILERPLATE, UNKNOWN = 1, 0, -1
CONTENT, DISPUTED = "content", "disputed"

# Maps each page zone to the tags, roles and class or id keywords that indicate it.
ZONE_WORDS = {
    "comments": "comment comments commentlist disqus replies reply respond discussion",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay paywall banner",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "extras": "share sharing social related recommended popular trending newsletter subscribe",
    "sidebar": "aside sidebar side widget widgets complementary rail",
    "footer": "footer foot contentinfo copyright legal colophon",
    "form": "form search login signup",
    "header": "header masthead topbar logo",
    CONTENT: "article articlebody main content post entry story",
}

_ZONE_OF_WORD = {
    word: zone for zone, words in ZONE_WORDS.items() for word in words.split()
}


def labels_from_markup(page: Page) -> np.ndarray:
    """Label each block, using `UNKNOWN` where markup hints are missing, conflicting or unreliable.

    Content wrappers can also contain unmarked menus and teasers. A content block outside an
    `article` is therefore `UNKNOWN` if an `article` holds main text or the block is mostly links.
    """
    zones, in_article = [None], [False]
    for element in page.elements[1:]:
        parent_zone = zones[element.parent]
        own_zone = _classify_zone(element, parent_zone)
        overrides_parent = own_zone == CONTENT and (
            element.tag == "main" or parent_zone == "form"
        )
        zones.append(
            own_zone
            if own_zone
            and (parent_zone in (None, CONTENT, DISPUTED) or overrides_parent)
            else parent_zone
        )
        in_article.append(in_article[element.parent] or element.tag == "article")
    block_zones = [zones[block.element] for block in page.blocks]
    unmarked_label = BOILERPLATE if CONTENT in block_zones else UNKNOWN
    label_by_zone = {CONTENT: MAIN, DISPUTED: UNKNOWN, None: unmarked_label}
    labels = np.array(
        [label_by_zone.get(zone, BOILERPLATE) for zone in block_zones], int
    )

    is_article_block = np.array(
        [in_article[block.element] for block in page.blocks], bool
    )
    is_link_heavy = np.array(
        [2 * block.link_chars > len(block.text) for block in page.blocks], bool
    )
    is_ambiguous = ~is_article_block & (
        is_link_heavy | np.any(is_article_block & (labels == MAIN))
    )
    return np.where(is_ambiguous & (labels == MAIN), UNKNOWN, labels)


def _classify_zone(element: Element, parent_zone: str | None) -> str | None:
    """Infer an element's zone from its tag and names.

    An article section with a boilerplate name is `DISPUTED`, as the name may just be its topic.
    """
    if element.tag in ("html", "body"):
        return None
    words = [
        element.tag,
        *(word for name in element.names for word in name_words(name)),
    ]
    matched_zones = {_ZONE_OF_WORD.get(word) for word in words} - {None}
    in_content = parent_zone in (CONTENT, DISPUTED)
    boilerplate_zones = matched_zones - {CONTENT, "header" if in_content else None}
    if boilerplate_zones and (
        CONTENT in matched_zones or in_content and element.tag == "section"
    ):
        return DISPUTED
    return min(boilerplate_zones or matched_zones & {CONTENT}, default=None)
