"""Classify HTML elements as content or boilerplate from their tag, role, class and id."""

import re
from collections.abc import Mapping
from enum import IntEnum


class BoilerplateStatus(IntEnum):
    """How strongly an element's markup indicates boilerplate. ``FURNITURE`` is definite boilerplate."""

    CONTENT = 0
    # These three are suspected boilerplate: treated as such unless found to wrap the main article.
    # Each needs stronger evidence than the previous one; comments are often marked up as articles.
    LAYOUT = 1
    NAMED = 2
    COMMENTS = 3
    FURNITURE = 4


_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav", "search"}
_BOILERPLATE_ROLES = {
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
}

# Keywords that indicate boilerplate in a class or id, by category.
_ADVERT_WORDS = set("ad ads advert advertisement adverts sponsor sponsored".split())
_COMMENT_WORDS = set("comment commentlist comments disqus replies respond".split())
_BOILERPLATE_WORDS = set(
    "banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter pagination popup promo related share sharing sidebar social subscribe "
    "widget".split()
)
# Inside an article, these refer to parts of the article rather than boilerplate.
_OUTSIDE_CONTENT_BOILERPLATE_WORDS = {"alert", "discussion", "header", "notice"}
# Qualifiers allowed alongside a keyword. Any other word, as in "market-share", changes the meaning.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_LAYOUT_WORDS = set(
    "container content layout left main outer page right site wrap wrapper".split()
)
_QUALIFIER_WORDS = (
    _ARTICLE_WORDS
    | _LAYOUT_WORDS
    | set(
        "area articles bar block body bottom box buttons form global inline inner item links list "
        "media panel posts primary reader secondary section signup slot stories thread tools top unit "
        "user".split()
    )
)
# Tags whose class and id are checked even inside an article, and tags where they never are.
_CONTAINER_TAGS = {"article", "div", "ol", "p", "section", "ul"}
_NAME_EXEMPT_TAGS = {"body", "h1", "h2", "h3", "h4", "h5", "h6", "html", "main"}
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that vary between pages of the same template, such as "post-17" or "tag-cookies".
_PAGE_SPECIFIC_NAME_PATTERN = re.compile(
    r"[0-9]|^(?:author|category|has|no|tag|with|without)[-_]"
)


def classify_element(
    tag: str, attrs: Mapping[str, str | None], in_content: bool
) -> BoilerplateStatus:
    """Classify a block element, given whether it is inside an article or the main element."""
    is_page_header = tag == "header" and not in_content
    if (
        is_page_header
        or tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
    ):
        return BoilerplateStatus.FURNITURE
    keywords = set()
    if attrs and (
        tag in _CONTAINER_TAGS or not (in_content or tag in _NAME_EXEMPT_TAGS)
    ):
        keywords = _extract_boilerplate_words(attrs.get("class"))
        # A section's id is usually generated from its heading, so only comment keywords count.
        id_keywords = _extract_boilerplate_words(attrs.get("id"))
        keywords |= id_keywords & _COMMENT_WORDS if tag == "section" else id_keywords
    if tag == "form":
        return BoilerplateStatus.LAYOUT
    if not (keywords - _OUTSIDE_CONTENT_BOILERPLATE_WORDS if in_content else keywords):
        return BoilerplateStatus.CONTENT
    if not _ARTICLE_WORDS.isdisjoint((attrs.get("class") or "").split()):
        return BoilerplateStatus.LAYOUT
    if keywords & _COMMENT_WORDS:
        return BoilerplateStatus.COMMENTS
    is_layout = (
        _split_name_words(f"{attrs.get('class')} {attrs.get('id')}") & _LAYOUT_WORDS
    )
    return (
        BoilerplateStatus.LAYOUT
        if is_layout and not keywords & {"footer", "header"}
        else BoilerplateStatus.NAMED
    )


def is_advert(attrs: Mapping[str, str | None]) -> bool:
    """Return whether the class marks an advert, the only boilerplate that appears mid-sentence."""
    return not _ADVERT_WORDS.isdisjoint(_extract_boilerplate_words(attrs.get("class")))


def get_template_name(tag: str, attrs: Mapping[str, str | None]) -> str:
    """Return an element signature that is stable across pages built from the same template."""
    if not attrs or tag in ("article", "body", "html"):
        return tag
    names = attrs.get("class") or (attrs.get("id") if tag == "div" else None) or ""
    return ".".join(
        [
            tag,
            *(
                name
                for name in names.split()
                if not _PAGE_SPECIFIC_NAME_PATTERN.search(name)
            ),
        ]
    )


def _split_name_words(names: str) -> set[str]:
    return {word.lower() for word in _WORD_PATTERN.findall(names)}


def _extract_boilerplate_words(names: str | None) -> set[str]:
    """Return the keywords of class or id names made up only of boilerplate keywords and qualifiers."""
    keywords = set()
    for name in names.split() if names else ():
        words = _split_name_words(name)
        significant_words = (
            words
            - _QUALIFIER_WORDS
            - (_OUTSIDE_CONTENT_BOILERPLATE_WORDS if words & _ARTICLE_WORDS else set())
        )
        if (
            not significant_words
            - _ADVERT_WORDS
            - _COMMENT_WORDS
            - _BOILERPLATE_WORDS
            - _OUTSIDE_CONTENT_BOILERPLATE_WORDS
        ):
            keywords |= significant_words
    return keywords
