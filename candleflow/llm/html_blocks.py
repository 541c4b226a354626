"""Split an HTML page into blocks of visible text, each annotated with its DOM context."""

from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

from candleflow.llm.markup import (
    BoilerplateStatus,
    classify_element,
    is_advert,
    get_template_name,
)

# HTML elements grouped by how they are rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_LINK_DENSITY_THRESHOLD = 0.7
_MIN_SENTENCE_WORDS = 8


class Block(NamedTuple):
    """A block of visible text and its DOM context.

    ``tags`` holds the tags seen since the previous block, and ``slot`` is a hash of the element's
    DOM path. ``article`` identifies the outermost enclosing article, or is 0 if there is none.
    ``is_furniture`` flags boilerplate. ``shared_depth`` is the number of ancestor elements shared
    with the previous block.
    """

    text: str
    tags: str
    slot: int
    article: int
    in_main: bool
    is_title: bool
    is_furniture: bool
    shared_depth: int


class _Element(NamedTuple):
    """An open element on the parser stack.

    ``kind`` is the highest boilerplate status among the element and its ancestors. ``suspect``
    identifies the innermost of them that is suspected boilerplate, or is 0 if there is none.
    """

    tag: str = ""
    block_tag: str = ""
    is_visible: bool = True
    slot: int = 0
    article: int = 0
    in_main: bool = False
    kind: BoilerplateStatus = BoilerplateStatus.CONTENT
    suspect: int = 0


def page_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Outside XML a marked section is just a comment, but HTMLParser fails on unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    wrapper_ids = {0}
    suspect_id = _find_article_wrapper(parser.blocks, parser.elements)
    while suspect_id:
        wrapper_ids.add(suspect_id)
        suspect_id = parser.outer_suspects[suspect_id]
    return [
        block if element.suspect in wrapper_ids else block._replace(is_furniture=True)
        for block, element in zip(parser.blocks, parser.elements)
    ]


def _find_article_wrapper(blocks: list[Block], elements: list[_Element]) -> int:
    """Return the id of the suspected boilerplate element around the likeliest article block, or 0."""
    has_body_text = any(
        not (element.suspect or block.is_furniture)
        and block.text.count(" ") >= _MIN_SENTENCE_WORDS
        for block, element in zip(blocks, elements)
    )
    headline_required_from = (
        BoilerplateStatus.NAMED if has_body_text else BoilerplateStatus.COMMENTS
    )
    best_score, wrapper_id = (False,), 0
    for block, element, next_element in zip(blocks, elements, [*elements[1:], None]):
        is_headline = block.article > 0 and block.is_title
        is_content = not element.suspect
        if block.is_furniture or (
            element.kind >= headline_required_from and not is_headline
        ):
            continue
        precedes_text = (
            block.is_title
            and bool(next_element)
            and next_element.suspect == element.suspect
        )
        signals = (
            is_headline,
            block.article > 0,
            block.in_main,
            precedes_text,
            block.is_title,
        )
        is_high_confidence = is_headline and element.kind <= BoilerplateStatus.LAYOUT
        score = (
            is_high_confidence,
            precedes_text and is_content,
            *signals,
            -element.kind,
            is_content,
        )
        if any(signals) and score > best_score:
            best_score, wrapper_id = score, element.suspect
    return wrapper_id


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks.

    ``elements`` holds the element of each block. ``outer_suspects`` maps each suspected boilerplate
    element to its nearest suspected ancestor.
    """

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements: list[_Element] = []
        self.outer_suspects: dict[int, int] = {}
        self._stack, self._opened = [_Element()], 0
        self._open: Counter[str] = Counter()
        self._tags = ["<"]
        self._text = []
        self._linked = 0
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._stack[-1].block_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._stack[-1].block_tag)
        elif tag == "br":
            self._text.append(" ")
        self._tags.append(f"<{tag}>")
        if tag not in _VOID_TAGS:
            self._stack.append(self._child(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)
            self._tags.append(f"</{tag}>")
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self._stack[-1].is_visible:
            self._text.append(data)
            if self._open["a"]:
                self._linked += len(data.strip())

    def end_block(self) -> None:
        """Flush any buffered text as a new block."""
        if self._text and (text := " ".join("".join(self._text).split())):
            element = self._stack[-1]
            is_link_dense = (
                self._linked > _LINK_DENSITY_THRESHOLD * len(text)
                and not element.article
            )
            location = element.slot, element.article, element.in_main
            flags = (
                element.block_tag == "h1",
                element.kind == BoilerplateStatus.FURNITURE or is_link_dense,
            )
            self.blocks.append(
                Block(text, " ".join(self._tags), *location, *flags, self._shared_depth)
            )
            self.elements.append(element)
            self._tags, self._shared_depth = [], len(self._stack)
        self._text, self._linked = [], 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self._stack.pop()
            self._open[closed_tag] -= 1
        self._shared_depth = min(self._shared_depth, len(self._stack))

    def _child(
        self, parent: _Element, tag: str, attrs: dict[str, str | None]
    ) -> _Element:
        is_visible = (
            parent.is_visible and tag not in _INVISIBLE_TAGS and not _is_hidden(attrs)
        )
        if tag not in _BLOCK_TAGS:
            is_visible = is_visible and not ("class" in attrs and is_advert(attrs))
            return _Element(tag, parent.block_tag, is_visible, *parent[3:])

        self._opened += 1
        in_content = bool(parent.article or parent.in_main)
        status = (
            BoilerplateStatus.CONTENT
            if self._open["pre"]
            else classify_element(tag, attrs, in_content)
        )
        if (
            is_suspect := BoilerplateStatus.CONTENT
            < status
            < BoilerplateStatus.FURNITURE
        ):
            self.outer_suspects[self._opened] = parent.suspect
        is_main = tag == "main" or attrs.get("role") == "main"
        return _Element(
            tag,
            tag,
            is_visible,
            xxhash.xxh3_64_intdigest(get_template_name(tag, attrs), parent.slot) >> 1,
            parent.article or self._opened * (tag == "article"),
            parent.in_main or is_main,
            BoilerplateStatus.CONTENT if is_main else max(parent.kind, status),
            self._opened if is_suspect else parent.suspect,
        )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(
        " ", ""
    )
