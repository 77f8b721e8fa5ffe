"""Parse the visible text of a web page into lines, one per block, each classified by its markup.

The parser never fails on malformed HTML: unclosed and unmatched tags are handled roughly as browsers handle them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, IntEnum, auto
from typing import NamedTuple

# Elements that begin a new line.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd blockquote pre td th caption figcaption".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup html legend "
    "main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BREAK_TAGS
# Void elements (no end tag), elements with non-text content, and boilerplate elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())

# Keywords in class, id and role names: those that always indicate boilerplate, those that do unless qualified by a
# topic word as in "related-work", and neutral ones that only describe an element's position or type.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs navbar popup promo".split()
)
_BOILERPLATE_WORDS = frozenset(
    "advertising banner comment comments complementary consent contentinfo cookie cookies footer masthead menu nav "
    "navigation newsletter notice pagination related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container entry form global icons inner item left "
    "link links list main outer page post posts primary reader right secondary section signup site slot stories text "
    "thread top user wrap wrapper".split()
)
# Modifier classes such as "has-sidebar" describe an element without identifying its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|category|tag)[-_]\S+"
)
_NAME_WORD_PATTERN = re.compile("(?<![a-z0-9])[a-z0-9]*[a-z]")
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<![\w-])(?:article|entry|post|story)(?:[-_]?(?:body|content|text))?(?![\w-])"
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?![\w:-])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][\w:-]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?][^<>]*+>)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w:-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_WORD_CHAR_PATTERN = re.compile(r"\w")


class LineType(Enum):
    """The type of a line, inferred from its markup."""

    BARE = auto()
    PROSE = auto()
    LINKS = auto()
    TITLE = auto()
    IN_ARTICLE = auto()
    ARTICLE_PROSE = auto()


class BoilerplateLevel(IntEnum):
    """Confidence that a line is boilerplate, inferred from its markup."""

    NO = 0
    LIKELY = 1
    SURELY = 2


class Line(NamedTuple):
    """A line of text with its type (``cue``), boilerplate level (``aside``) and enclosing container id (``box``)."""

    text: str
    cue: LineType
    aside: BoilerplateLevel
    box: int


class _ContentSignal(IntEnum):
    """The strongest evidence found inside an element that it wraps the article."""

    NOTHING = 0
    ARTICLE = 1
    TITLED_ARTICLE = 2
    MAIN = 3


# Boilerplate levels for elements flagged by tag, by name or as a form, indexed by the element's _ContentSignal.
_BOILERPLATE_LEVELS_FOR_TAG = (
    BoilerplateLevel.SURELY,
    BoilerplateLevel.SURELY,
    BoilerplateLevel.LIKELY,
    BoilerplateLevel.NO,
)
_BOILERPLATE_LEVELS_FOR_NAME = (
    BoilerplateLevel.SURELY,
    BoilerplateLevel.LIKELY,
    BoilerplateLevel.NO,
    BoilerplateLevel.NO,
)
_BOILERPLATE_LEVELS_FOR_FORM = (
    BoilerplateLevel.LIKELY,
    BoilerplateLevel.NO,
    BoilerplateLevel.NO,
    BoilerplateLevel.NO,
)


@dataclass(slots=True)
class _BoilerplateCandidate:
    """An element that may be boilerplate. Its level can only be resolved after its content has been parsed."""

    outer: _BoilerplateCandidate | None
    verdicts: tuple[BoilerplateLevel, ...]
    content: _ContentSignal = _ContentSignal.NOTHING
    aside: BoilerplateLevel = BoilerplateLevel.NO


class _Element(NamedTuple):
    tag: str = ""
    box: int = 0
    unread: bool = False
    mark: _BoilerplateCandidate | None = None
    in_article: bool = False
    prose: bool = False
    linked: bool = False
    title: bool = False


def extract_visible_lines(markup: str) -> list[Line]:
    """Return the non-empty lines in document order, with character references decoded and whitespace collapsed."""
    lines, candidates = [], []
    blocks = list(_iter_text_blocks(markup, candidates))
    for candidate in candidates:
        candidate.aside = max(
            candidate.verdicts[candidate.content],
            _get_boilerplate_level(candidate.outer),
        )
    for fragments in blocks:
        # Keep only the text at the lowest boilerplate level, which strips inline adverts from a paragraph.
        for level in sorted(
            {_get_boilerplate_level(element.mark) for _, element in fragments}
        ):
            content_fragments = [
                fragment
                for fragment in fragments
                if _get_boilerplate_level(fragment[1].mark) <= level
            ]
            if text := _normalize_text(content_fragments):
                lines.append(
                    Line(
                        text,
                        _classify_line(content_fragments),
                        level,
                        content_fragments[-1][1].box,
                    )
                )
                break
    return lines


def _get_boilerplate_level(candidate: _BoilerplateCandidate | None) -> BoilerplateLevel:
    return candidate.aside if candidate else BoilerplateLevel.NO


def _classify_line(fragments: list[tuple[str, _Element]]) -> LineType:
    element = fragments[-1][1]
    if element.in_article and element.prose:
        return LineType.ARTICLE_PROSE
    non_link_texts = [text for text, element in fragments if not element.linked]
    if len(non_link_texts) < len(fragments) and not _WORD_CHAR_PATTERN.search(
        html.unescape("".join(non_link_texts))
    ):
        return LineType.LINKS
    if element.in_article:
        return LineType.IN_ARTICLE
    return (
        LineType.TITLE
        if element.title
        else LineType.PROSE if element.prose else LineType.BARE
    )


def _normalize_text(fragments: list[tuple[str, _Element]]) -> str:
    return " ".join("".join([html.unescape(text) for text, _ in fragments]).split())


def _iter_text_blocks(
    markup: str, candidates: list[_BoilerplateCandidate]
) -> Iterator[list[tuple[str, _Element]]]:
    """Yield each block's (text, parent element) fragments, appending to ``candidates`` in document order."""
    stack = [_Element()]
    open_tags = Counter()
    fragments = []
    position = 0
    for match in _MARKUP_PATTERN.finditer(markup):
        if match.start() > position and not stack[-1].unread:
            fragments.append((markup[position : match.start()], stack[-1]))
        position = match.end()
        _, closing, tag, attributes = match.groups("")
        if (tag := tag.lower()) in _BLOCK_TAGS and fragments:
            yield fragments
            fragments = []
        # Implied end tags: a block closes an open paragraph, and a list item or table cell closes the previous one.
        tag_to_close = (
            tag if closing or (tag in _PROSE_TAGS and stack[-1].tag == tag) else None
        )
        if not closing and open_tags["p"] and tag in _BLOCK_TAGS and tag != "br":
            tag_to_close = "p"
        while open_tags[tag_to_close]:
            open_tags[popped_tag := stack.pop().tag] -= 1
            if popped_tag == tag_to_close:
                break
        if (
            tag
            and not closing
            and tag not in _VOID_TAGS
            and not attributes.endswith("/")
        ):
            stack.append(
                _open_element(stack[-1], tag, attributes, position, candidates)
            )
            open_tags[tag] += 1
    if not stack[-1].unread:
        fragments.append((markup[position:], stack[-1]))
    yield fragments


def _open_element(
    parent: _Element,
    tag: str,
    attributes: str,
    position: int,
    candidates: list[_BoilerplateCandidate],
) -> _Element:
    is_hidden, has_boilerplate_name, has_article_name = (
        _classify_attributes(tag, attributes.lower()) if attributes else (False,) * 3
    )
    is_article = has_article_name or tag in ("article", "main")
    candidate = parent.mark
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and parent.in_article):
        candidates.append(
            candidate := _BoilerplateCandidate(candidate, _BOILERPLATE_LEVELS_FOR_TAG)
        )
    elif (has_boilerplate_name or tag == "form") and tag not in ("html", "body"):
        candidates.append(
            candidate := _BoilerplateCandidate(
                candidate,
                (
                    _BOILERPLATE_LEVELS_FOR_NAME
                    if has_boilerplate_name
                    else _BOILERPLATE_LEVELS_FOR_FORM
                ),
            )
        )
    if is_article or (tag == "h1" and parent.in_article):
        _propagate_content_signal(
            {"main": _ContentSignal.MAIN, "h1": _ContentSignal.TITLED_ARTICLE}.get(
                tag, _ContentSignal.ARTICLE
            ),
            candidate,
        )
    return _Element(
        tag=tag,
        box=position if tag in _CONTAINER_TAGS else parent.box,
        unread=parent.unread or is_hidden or tag in _IGNORED_TAGS,
        mark=candidate,
        in_article=parent.in_article or is_article,
        prose=tag in _PROSE_TAGS
        or is_article
        or (parent.prose and tag not in _CONTAINER_TAGS),
        linked=tag == "a" or (parent.linked and tag not in _BLOCK_TAGS),
        title=parent.title or tag == "h1",
    )


def _propagate_content_signal(
    signal: _ContentSignal, candidate: _BoilerplateCandidate | None
) -> None:
    while candidate and candidate.content < signal:
        candidate.content, candidate = signal, candidate.outer


def _classify_attributes(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Return three flags: whether the attributes mark the element as hidden, as boilerplate and as the article."""
    parsed_attrs = {
        name: "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", "")
    if tag in _HEADING_TAGS:
        # Ignore heading ids, which are link anchors that just repeat the heading text.
        parsed_attrs["id"] = ""
    names = _MODIFIER_CLASS_PATTERN.sub(
        "",
        " ".join(
            parsed_attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        ),
    )
    is_article = parsed_attrs.get("role") == "main" or bool(
        _ARTICLE_NAME_PATTERN.search(names)
    )
    return is_hidden, any(map(_is_boilerplate_name, names.split())), is_article


def _is_boilerplate_name(name: str) -> bool:
    words = set(_NAME_WORD_PATTERN.findall(name)) - _LAYOUT_WORDS
    return bool(
        words & _STRONG_BOILERPLATE_WORDS or (words and words <= _BOILERPLATE_WORDS)
    )
